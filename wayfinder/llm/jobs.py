"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding,
label), ``pages`` (page_id, url), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    filter_audit,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    pii,
    quality,
    secret_scan,
    spans,
    url_filter,
)
from wayfinder.session import materialize


#: Texts reach Python in batches of this many bytes, which bounds a worker's memory.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Set the session's limit for batches that go to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(key: str, parts: int) -> Column:
    """Which of ``parts`` parts a row belongs to, by its id; 0 without an id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(0))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return count and digests of both."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    codec = byte_bpe.Codec(spark, ranks)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("token_ids"))
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 5) == 0
    known = language_id.learn(docs.where(~held_out))
    found = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language_id.predict(spark, F.col("text"), known).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score")
    )


#: Verdicts on parts of the web, by host and path.
PAGE_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    host, path = url_filter.host_and_path(F.col("url"))
    pages = _table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = url_filter.judge(spark, F.col("host"), F.col("path"), PAGE_RULES)
    return pages.withColumn("judged", judged).select("page_id", "host", "path", "judged.rule", "judged.verdict")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.find_licences(docs, "doc_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("occurrences", lambda o: o["item_id"])))
    counted = found.select(
        "doc_id",
        "n_words",
        decontamination.words_covered(F.col("occurrences")).alias("n_hit"),
        items.alias("items"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the direct kinds, a digest of their spans, and all spans as text."""
    counts = [F.size(spans.of_kinds(F.col("spans"), (k,))).cast("long").alias(f"n_{k}") for k in kinds]
    direct = spans.as_text(spans.of_kinds(F.col("spans"), kinds))
    return found.select("doc_id", *counts, F.sha2(direct, 256).alias("base_sha256"),
                        spans.as_text(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: those of known form and those that look like one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    formats = secret_scan.learn_formats(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(spark, F.col("text"), formats).alias("spans"))
    return _span_columns(found, secret_scan.KINDS)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: identifiers and terms that reveal them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_columns(pii.find_personal_data(docs).select("doc_id", "spans"), pii.KINDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    stats = materialize(docs.select("doc_id", quality.text_statistics(F.col("text")).alias("stats")))
    labels = _table(spark, folder, "labels").where(F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    held_out = _part("doc_id", 3) == 1
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(quality.FOLDS)).cast("int")
    labelled = stats.where(~held_out).join(labels, "doc_id").select("stats", "label", fold.alias("fold"))
    model = quality.fit(labelled.persist())
    scored = stats.select("doc_id", held_out.alias("held_out"), quality.score(spark, F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.group_similar(docs)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal directions that each vector belongs to, and whether it stays."""
    found = embedding_dedup.group_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them are repeated elsewhere, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = line_dedup.drop_repeated_lines(docs)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, per source and in every order in which they could run.

    A: under 200 words.  B: under half of the words are different.  C: over 2% capitals.
    D: symbols of markup or tables.  E: a copy of an earlier document.
    """
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    measured = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
        filter_audit.text_measures(F.col("text")).alias("m"),
    )
    m = F.col("m")
    failures = [
        m["n_words"] < 200,
        100 * m["n_distinct"] < 50 * m["n_words"],
        100 * m["n_capitals"] > 2 * m["n_chars"],
        m["n_symbols"] > 0,
    ]
    rows = measured.select("doc_id", "part", "digest", filter_audit.as_bits(failures).alias("failed"))
    rows = materialize(rows.join(labels, "doc_id", "left"))
    outcomes = filter_audit.copies_fail(rows, "doc_id", "digest", 1 << 4)
    return filter_audit.audit_orders(outcomes, "ABCDE", ["good", "toxic"])
