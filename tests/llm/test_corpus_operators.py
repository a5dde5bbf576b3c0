"""Corpus operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import base64
import os
import re
import struct

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from wayfinder.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    license_scan,
    pii,
    quality,
    secret_scan,
    url_filter,
)

ODD = [None, "", " ", "\n\n", "!!!", "a", "é", "x" * 5_000, "a b c d e " * 300]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_tiktoken(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "It's  10 o'clock.\r\n\tGrüße 中文 \U0001f600\U0001d4b3 <|endoftext|>", "\u3000a\u00a0 b\x1c\x85"]
    codec = byte_bpe.Codec(spark, path)
    coded = docs_of(spark, texts).withColumn("ids", codec.encode(F.col("text")))
    for row in coded.withColumn("back", codec.decode(F.col("ids"))).collect():
        text = row["text"] or ""
        assert list(struct.unpack(f"<{len(row['ids']) // 4}I", row["ids"])) == known.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text


def test_token_stage_decodes_to_its_input(spark):
    docs = docs_of(spark, ["It's  10 o'clock.", "Grüße 中文", ""])
    coded = corpus_pipeline.tokenise(spark, docs, "").join(docs, "doc_id")
    assert coded.where(F.col("decoded_sha256") == F.sha2("text", 256)).count() == 3


def test_equal_and_near_texts_form_groups(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 900, 400)]
    texts = [" ".join(base), " ".join(base), " ".join(base).upper(), *ODD, "one two", "ONE  two"]
    for changes in (1, 5, 9, 14, 40):
        words = list(base)
        for at in random.choice(400, changes, replace=False):
            words[at] = f"new{changes}-{at}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.group_similar(docs_of(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    assert jaccard_join.group_similar(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_near_vectors_form_groups(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 150)] + random.normal(size=(150, 16)) * random.choice([0, 0.1, 0.25], (150, 1))
    labels = random.integers(0, 2, 150)
    rows = [(i, v.astype(np.float32).tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    alone = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1)]
    table = spark.createDataFrame(rows + alone, "vec_id long, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(150, dtype=bool)
    group = np.arange(150)
    for _ in rows:
        group = np.array([min(group[i], group[near[i]].min(initial=999)) for i in range(150)])
    expected = {i: (near[i].sum(), group[i]) for i in range(150)} | {r[0]: (0, r[0]) for r in alone}
    found = embedding_dedup.group_vectors(table, part=20).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_benchmark_windows_are_found_word_by_word(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(30)]
    items = {str(i): list(random.choice(words, n)) for i, n in enumerate([40, 20, 13, 5, 1])} | {"empty": []}
    texts = [list(random.choice(words, 60)) for _ in range(12)]
    texts[0][10:30], texts[1][5:18], texts[2][50:60], texts[3][:5] = items["0"][7:27], items["2"], items["1"][:10], items["3"]
    rows = spark.createDataFrame([(k, " ".join(v).upper()) for k, v in items.items()] + [("none", None), (None, "w1")], "item_id string, text string")
    docs = docs_of(spark, [", ".join(t) for t in texts] + [None, ""])
    found = decontamination.find_items(docs, rows).withColumn("n_hit", decontamination.words_covered(F.col("occurrences")))
    for row in found.collect():
        text = texts[row["doc_id"]] if row["doc_id"] < len(texts) else []
        hit, seen = set(), set()
        for name, item in items.items():
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    seen.add(name)
        assert (row["n_words"], row["n_hit"]) == (len(text), len(hit))
        assert {o["item_id"] for o in row["occurrences"]} == seen


def test_both_sides_of_a_replaced_word_are_found(spark):
    item = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([("long", " ".join(item))], "item_id string, text string")
    copy = [*item[:20], "other", *item[21:]]
    found = decontamination.find_items(docs_of(spark, [" ".join(copy)]), items)
    row = found.select("occurrences", decontamination.words_covered(F.col("occurrences")).alias("n_hit")).first()
    assert [(o["start"], o["end"]) for o in row["occurrences"]] == [(0, 20), (21, 40)]
    assert row["n_hit"] == 39


def test_identifiers_by_plain_patterns():
    # Invented values, made up for this test.
    texts = ["a.b@c.d e@f g@h-i.j.k_x@y.zz", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111-1111 1111 4111111111111112",
             "+49 (30) 1234-5678 +1 2", "@@@@a@b.c@d.e", "9" * 3_000 + " x@" * 500, ""]
    for text in texts:
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(part) <= 255 for part in m[0].split(".")):
                plain.append(("ip", *m.span()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub(r"\D", "", m[0])
            doubled = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
            if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                plain.append(("card", *m.span()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 9 <= len(re.sub(r"\D", "", m[0])) <= 15:
                plain.append(("phone", *m.span()))
        assert pii.identifiers(text) == sorted(plain, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_terms_that_go_with_an_address_are_masked(spark):
    # An invented person, made up for this test.
    random = np.random.default_rng(2)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(random.choice(words, 30)) for _ in range(200)]
    for i in range(6):
        texts[i] = f"{texts[i]} Quorvane o.q@mail.example {texts[i + 50]}"
    texts += ["seen: Quorvane", None, ""]
    found = pii.find_personal_data(docs_of(spark, texts))
    masked = {r["doc_id"]: r["t"] for r in found.select("doc_id", pii.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert masked[200] == "seen: " and masked[201] is None and masked[202] == ""
    assert "[email]" in masked[0] and "Quorvane" not in masked[0]
    assert masked[100] == texts[100]


def test_a_term_counts_by_the_entity_that_it_reveals_most(spark):
    # An invented person, made up for this test.
    random = np.random.default_rng(9)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(random.choice(words, 30)) for _ in range(3_000)]
    for i in range(60):
        # Always beside the rare number, nearly always beside the frequent address.
        entity = "+49 30 1234567" if i < 3 else "o.q@mail.example"
        texts[i] = f"{texts[i]} {'Quorvane' if i < 58 else words[i]} {entity} {texts[i + 100]}"
    (found,) = pii.revealing_terms(docs_of(spark, texts), "text")
    assert found == {b"quorvane": pii.REMOVED}


def test_copies_change_no_revealing_term(spark):
    # An invented person, made up for this test.
    random = np.random.default_rng(10)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(random.choice(words, 30)) for _ in range(200)]
    for i in range(10):
        texts[i] = f"{texts[i]} Quorvane o.q@mail.example {texts[i + 50]}"
    for copies in (0, 1_000):
        (found,) = pii.revealing_terms(docs_of(spark, texts + texts[:1] * copies), "text")
        assert found == {b"quorvane": pii.REMOVED}


def test_surroundings_keep_all_whole_words():
    # Invented addresses, made up for this test.
    cases = {
        "Alice a@b.example Quorvane": "alice quorvane",
        "one\nAlice\na@b.example\nQuorvane\ntwo": "one alice quorvane two",
        "x" * 300 + "\nAlice a@b.example Bob\n" + "y" * 300: f"{'x' * 300} alice bob {'y' * 300}",
        "x" * 9 + "," + "y" * 199 + " a@b.example " + "z" * 199 + ",z": f"{'x' * 9} {'y' * 199} {'z' * 199} z",
        "x" * 300 + " a@b.example": "x" * 300,
        "Quorvane " + "z" * 2100 + " a@b.example" + " - " * 900 + "b c d e f g": f"quorvane {'z' * 2100} b c d e f",
    }
    for text, expected in cases.items():
        start = text.index("a@b")
        assert b" ".join(pii.surroundings(text, ("email", start, start + 11))).decode() == expected


def test_secrets_of_known_and_of_learned_form(spark):
    # Invented credentials, made up for this test.
    random = np.random.default_rng(4)
    codes = ["".join(random.choice(list("0123456789abcdef"), 40)) for _ in range(60)]
    texts = [f'the token = "{c}" is here' for c in codes[:50]] + ["averyveryverylongword-of-letters/only and more"] * 30
    texts += ["key 0A" + "".join(random.choice(list("0123456789abcdef"), 28)), "Password: short", "API_KEY=abcdefgh", None, ""]
    docs = docs_of(spark, texts)
    formats = secret_scan.learn_formats(docs)
    spans = {r[0]: [tuple(s) for s in r[1]] for r in docs.select("doc_id", secret_scan.secret_spans(spark, F.col("text"), formats)).collect()}
    assert spans[0] == [("assign", 4, 53), ("hex", 13, 53)]
    assert spans[60] == [] and spans[80] == [("format", 4, 34)] and spans[81] == []
    assert spans[82] == [("assign", 0, 16)] and spans[83] == spans[84] == []


def test_languages_of_held_out_texts(spark):
    random = np.random.default_rng(6)
    syllables = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ert", "ung", "ein"], "cc": ["éau", "que", "ère", "oix"]}
    rows = [(x, " ".join("".join(random.choice(s, 3)) for _ in range(40))) for x, s in syllables.items() for _ in range(40)]
    table = spark.createDataFrame(rows, "lang string, text string")
    known = language_id.learn(table.where(F.pmod(F.xxhash64("text"), F.lit(4)) > 0))
    found = table.select("lang", language_id.predict(spark, F.col("text"), known).alias("f"))
    assert found.where("lang != f.lang").count() == 0
    odd = docs_of(spark, ODD).select(language_id.predict(spark, F.col("text"), known).alias("f")).collect()
    assert [r["f"]["lang"] == "und" for r in odd] == [t is None or not re.search(r"[^\W\d_]", t) for t in ODD]
    nothing = language_id.learn(table.limit(0))
    assert table.limit(1).select(language_id.predict(spark, F.col("text"), nothing)).first()[0]["lang"] == "und"


def test_copies_keep_no_language_out(spark):
    rows = [(x, f"{x} the only text of this language") for x in ("aa", "bb", "cc", "dd", "ee") for _ in range(100)]
    known = language_id.learn(spark.createDataFrame(rows, "lang string, text string"), sample=10)
    assert known.languages == ["aa", "bb", "cc", "dd", "ee"]


def test_quality_of_held_out_texts(spark):
    random = np.random.default_rng(8)
    rows = []
    for i in range(400):
        words = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(40)]
        rows.append((i, " ".join(words) if i % 2 else "### ".join(words[:5] * 8), float(i % 2)))
    stats = spark.createDataFrame(rows, "id long, text string, label double").withColumn("stats", quality.text_statistics(F.col("text")))
    model = quality.fit(stats.where("id < 200").withColumn("fold", (F.col("id") % 4).cast("int")))
    scored = stats.where("id >= 200").select("label", quality.score(spark, F.col("stats"), model).alias("score"))
    assert scored.where("(score >= 0.5) != (label = 1)").count() == 0
    assert quality.fit(stats.limit(0).withColumn("fold", F.lit(0))) is None
    odd = docs_of(spark, ODD).select(quality.score(spark, quality.text_statistics(F.col("text")), model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_isotonic_pools_what_falls():
    assert quality.isotonic(np.array([1.0, 0, 0, 2]), np.array([2.0, 2, 0, 2])).tolist() == [0.25, 0.25, 0.625, 1.0]


def test_longest_rule_decides():
    rule = url_filter.Rule
    trie = url_filter.RuleTrie([
        rule("allow", "com", "/"), rule("block", "example.com", "/en/"), rule("allow", "www.example.com", "/en/"),
        rule("block", "org", "/ab"), rule("allow", "org", "/ab/c/"),
    ])
    cases = {("example.com", "/en/1"): "example.com/en/", ("m.example.com", "/en"): "com/", ("www.example.com", "/en/"): "www.example.com/en/",
             ("xcom", "/"): None, ("com", ""): None, ("a.org", "/abc/d"): "org/ab", ("a.org", "/ab/c/d"): "org/ab/c/", ("", ""): None}
    for (host, path), expected in cases.items():
        found = trie.find(host, path)
        assert (found and found.host + found.path) == expected
    with pytest.raises(ValueError):
        url_filter.RuleTrie([rule("allow", "com", "/")] * 3, max_rules=2)


def test_url_parts(spark):
    urls = [("HTTP://Ex.Com/A?b#c", "ex.com", "/A"), ("x://h#f", "h", ""), ("no host/", "", ""), (None, "", ""), ("a://b://c", "b:", "//c")]
    rows = spark.createDataFrame([(u,) for u, _, _ in urls], "url string").select("url", *url_filter.host_and_path(F.col("url")))
    assert [tuple(r) for r in rows.collect()] == urls


def test_licence_notices_in_other_spelling(spark):
    texts = ["Copyright 2020 Someone\nreleased under the  MIT LICENCE", "text\nLicensed under CC BY 4.0\nmore", "a licence to write", *ODD]
    found = {r["doc_id"]: (r["document_licence"], r["notices"]) for r in license_scan.find_licences(docs_of(spark, texts), "doc_id").collect()}
    assert found[0] == ("MIT", ["MIT"]) and found[1] == (None, ["CC-BY-4.0"])
    assert all(found[i] == (None, []) for i in range(2, len(texts)))


MIT_TEXT = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BSD_TEXT = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""


def test_full_licence_texts(spark):
    # Other line breaks, also before "copyright notice", are the same text.
    texts = [MIT_TEXT, BSD_TEXT, BSD_TEXT.replace("above copyright", "above\ncopyright"), MIT_TEXT + "and more"]
    found = {r["doc_id"]: r["document_licence"] for r in license_scan.find_licences(docs_of(spark, texts), "doc_id").collect()}
    assert found == {0: "MIT", 1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: None}
    own = license_scan.find_licences(docs_of(spark, ["Do as you like.", "no"]), "doc_id", licences=[("Own", "do as you like")])
    assert {r["doc_id"]: r["document_licence"] for r in own.collect()} == {0: "Own", 1: None}
