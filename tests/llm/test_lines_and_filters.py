"""Repeated lines and overlapping filters against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import pytest

from wayfinder.llm import jobs, line_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> str:
    return line.strip(BLANKS).translate(LOWER)


def plain_lines(texts: dict[int, str | None], least_docs: int = 5) -> dict[int, tuple[int, int, str]]:
    """Per document: lines, dropped lines and the text that stays."""
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= 40:
                holders[line_key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[line_key(x)]) < least_docs or doc == max(holders[line_key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def plain_overlaps(docs, labels) -> dict[tuple[str, str, int], tuple[int, ...]]:
    """The filter report by walking through every order with sets of documents."""
    first = {}
    for doc in docs:
        text = doc["text"] or ""
        first[text] = min(first.get(text, doc["doc_id"]), doc["doc_id"])
    fails, parts = {f: set() for f in "ABCDE"}, defaultdict(set)
    for doc in docs:
        text, i = doc["text"] or "", doc["doc_id"]
        words = WORD.findall(text)
        parts[doc["source"] or ""].add(i)
        rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), i > first[text]]
        for f, failed in zip("ABCDE", rules):
            if failed:
                fails[f].add(i)
    good, toxic = ({r["doc_id"] for r in labels if r[mark] == 1} for mark in ("quality", "toxic"))
    out = {}
    for part, everything in parts.items():
        shapley, steps = defaultdict(int), {}
        for order in itertools.permutations("ABCDE"):
            left = everything
            for step, f in enumerate(order, 1):
                gone = left & fails[f]
                others = set().union(*(fails[g] for g in "ABCDE" if g != f))
                shapley[f] += len(gone)
                left = left - gone
                steps["".join(order), step] = (len(left), len(gone), len(everything & fails[f]) - len(gone),
                                               len((everything & fails[f]) - others), len(gone & good), len(gone & toxic))
        for (order, step), values in steps.items():
            out[part, order, step] = (*values, shapley[order[step - 1]])
    return out



SHARED = "This line is long enough to count and many made-up texts share it"


def test_shared_lines_stay_in_the_last_document(spark):
    wide = "é" * 39  # 78 bytes, but one character too short
    texts = {i: f"own {i}\n  {SHARED.upper() if i % 2 else SHARED}\t\r\n{SHARED}\n{wide}" for i in range(9)}
    texts |= {20: None, 21: "", 22: "\n\n", 23: SHARED, 24: "rare line, seen in only four texts of this table\n" * 3, 25: "\x00" + wide}
    texts |= {i: "rare line, seen in only four texts of this table" for i in (26, 27, 28)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(rows.repartition(5))
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in found.collect()} == plain_lines(texts)


def test_lines_with_missing_and_repeated_keys_and_other_columns(spark):
    rows = [(None, SHARED, "x"), (None, SHARED, "y"), (1, SHARED, "z"), (7, SHARED, None), (7, SHARED, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string").selectExpr("*", "1 as n_lines", "2 as id")
    found = line_dedup.drop_repeated_lines(docs)
    assert sorted(found.columns) == sorted(["doc_id", "text", "line", "id", "n_lines", "n_dropped", "kept_text"])
    assert sorted((r["doc_id"] or 0, r["n_dropped"], r["kept_text"]) for r in found.collect()) == [
        (0, 1, ""), (0, 1, ""), (1, 1, ""), (7, 0, SHARED), (7, 0, SHARED)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["given", "empty"])
def test_corpus_reports_equal_plain_versions(spark, medium_dir, scratch, tables):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    if tables == "empty":
        docs, labels = docs.limit(0), labels.limit(0)
    else:
        # Made-up rows: texts and sources that are missing, empty or repeated.
        odd = [(10**6 + i, t, s) for i, (t, s) in enumerate([(None, None), ("", ""), (SHARED, None), (SHARED, "src1"), ("A#", "src1")])]
        docs = docs.select("doc_id", "text", "source").union(spark.createDataFrame(odd, "doc_id long, text string, source string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows, marks = docs.collect(), labels.collect()

    lines = {r["doc_id"]: tuple(r)[1:] for r in jobs.documents_without_repeated_lines(spark, scratch).collect()}
    expected = plain_lines({r["doc_id"]: r["text"] for r in rows})
    assert lines == {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in expected.items()}

    steps = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.filter_overlaps(spark, scratch).collect()}
    assert steps == plain_overlaps(rows, marks)
