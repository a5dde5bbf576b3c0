"""What each stage of the corpus pipeline keeps and drops, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def docs_of(spark, texts):
    """Documents of made-up texts, with a column whose name the stages use themselves."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "own") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, words=120):
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 5000, words))


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
    return sorted(r["doc_id"] for r in docs.collect())


def test_unknown_languages_go(spark, medium_dir):
    given = spark.read.parquet(f"{medium_dir}/documents.parquet")
    odd = given.limit(3).selectExpr("doc_id + 900000 as doc_id", "cast(null as string) as text", "lang", "source", "n_chars").union(
        given.limit(1).selectExpr("cast(800000 as long)", "'0 1 2 !'", "lang", "source", "n_chars"))
    found = stages.keep_known_languages(spark, given.union(odd), medium_dir)
    assert found.where("doc_id >= 800000").count() == 0
    assert found.count() > 0.9 * given.where("text rlike '[a-z]{3}'").count()


def test_one_of_each_group_stays(spark):
    near = prose(1).split()
    texts = [prose(1), " ".join(near[:60] + ["changed"] + near[61:]), prose(2), prose(2), prose(3), None, "", " "]
    docs = docs_of(spark, texts)
    found = kept(stages.keep_one_of_each_group(spark, docs.union(docs.where("doc_id = 4")), ""))
    assert len(found) == len(set(found)) and {4, 5, 6, 7} <= set(found)
    assert len({0, 1} & set(found)) == 1 and len({2, 3} & set(found)) == 1


def test_benchmark_passages_go(spark, scratch):
    item = prose(8, 30)
    spark.createDataFrame([("q", item), ("empty", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = docs_of(spark, [item, f"{prose(9)} {item.upper()}", prose(10), f"{prose(11, 2000)} {item}", None, ""])
    assert kept(stages.drop_benchmark_passages(spark, docs, scratch)) == [2, 3, 4, 5]


def test_personal_data_is_masked(spark):
    docs = docs_of(spark, ["write to made.up@mail.example now", "nothing here", None, ""])
    found = stages.mask_personal_data(spark, docs, "")
    assert kept(found) == [0, 1, 2, 3]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert "mail.example" not in rows[0]["text"] and rows[0]["n_chars"] == len(rows[0]["text"])
    assert rows[1]["text"] == "nothing here" and not rows[2]["text"]


@pytest.mark.parametrize("stage", [f for name, f in stages.STAGES if name != "no benchmark passages"])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, docs_of(spark, ["x"]).limit(0), "").count() == 0
