"""Prepare a corpus for training: known languages, one of each near copy, no benchmark passages,
no personal data, tokens.

Each stage takes ``(spark, docs, folder)``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm import byte_bpe, decontamination, jaccard_join, language_id, pii
from wayfinder.llm.jobs import bound_batches
from wayfinder.session import work_folder

#: A text is in no known language if fewer of its n-grams than this belong to the best one.
LEAST_SHARE = 0.3
#: Bytes of text that go to Python at once.  Stages follow each other on the same executors, whose
#: workers keep much of what the stages before took.
BATCH_BYTES = 2 << 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those in no language that the corpus names."""
    bound_batches(spark, BATCH_BYTES)
    known = language_id.learn(docs)
    if not known.languages:
        return docs
    found = language_id.predict(spark, F.col("text"), known)
    return docs.where((found["lang"] != language_id.UNKNOWN) & (found["share"] >= LEAST_SHARE))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of each repeated row."""
    bound_batches(spark, BATCH_BYTES)
    # Ids may repeat or be missing, so a row is known by its id and text.
    row = F.xxhash64("doc_id", "text")
    groups = jaccard_join.group_similar(docs.select(row.alias("row"), "text"), key="row")
    rows = groups.groupBy("row").agg(F.count("*").alias("times"), F.min("component_id").alias("kept"))
    listed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    kept = listed.join(rows.where("row = kept"), "row")
    once = kept.where("times = 1").select("doc")
    repeated = kept.where("times > 1").groupBy("row").agg(F.first("doc").alias("doc")).select("doc")
    return once.union(repeated).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    bound_batches(spark, BATCH_BYTES)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_items(docs.select(F.struct(*docs.columns).alias("doc"), "text"), items)
    hit = decontamination.words_covered(F.col("occurrences"))
    return found.where(~decontamination.is_contaminated(hit, F.col("n_words"))).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    bound_batches(spark, BATCH_BYTES)
    found = pii.find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    masked = found.select("doc", pii.sanitised(F.col("text"), F.col("spans")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, packed as little-endian 32-bit integers, and the digest
    of the text that they decode to."""
    bound_batches(spark, BATCH_BYTES)
    codec = byte_bpe.Codec(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(coded.token_ids) div 4 as long)").alias("n_tokens"),
        "coded.token_ids",
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("known languages", keep_known_languages),
    ("one of each near copy", keep_one_of_each_group),
    ("no benchmark passages", drop_benchmark_passages),
    ("no personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, which the next one reads."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
