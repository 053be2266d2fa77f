"""One job per operator over a folder of tables: functions of (spark, data_dir) that return their whole result.

`data_dir` holds `documents` (doc_id, text, lang, source, n_chars),
`benchmark` (item_id, text), `labels` (doc_id, quality, toxic) and `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.llm import (
    centroids,
    decontaminate,
    license_scan,
    line_dedup,
    main_text,
    mixture,
    quality_rules,
    quality_vote,
    simhash,
    suffix_dedup,
    token_lengths,
    whitening,
)
from contango.llm.text import count_words, doc_id, shown_id
from contango.llm.vectors import whole_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = table(spark, data_dir, "documents")
    rows = docs.select(doc_id(docs).alias("id"), "source", count_words(docs["text"]).alias("size"))
    return mixture.mix(rows).select(
        shown_id("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("taken_copies")).alias("taken"), "source", "taken_copies")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because others hold them, with a digest of what stays."""
    return line_dedup.line_report(table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_rules.judge(table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", "quality.*")


def corpus_token_lengths(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """The histogram of encoded lengths of all documents, with the totals for every context limit."""
    docs = table(spark, data_dir, "documents")
    return token_lengths.context_totals(token_lengths.length_histogram(docs, rank_file or token_lengths.rank_path()))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents are or name."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. A third of the ids is held out: their labels are never learned from."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_vote.train(docs, labels.where(~held_out))
    return quality_vote.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one holds them, with a digest of what stays."""
    return suffix_dedup.repeat_report(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading principal components, scaled to unit variance, with the figures of the fit."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"), scale=256)
    model = whitening.fit(vectors, components=4)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [float(v / model.total) if model.total else 0.0 for v in model.variances] if model else [0.0]
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, shares)), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of 64 entries, after three rounds of moving them."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"), scale=64, size=64)
    found = centroids.cluster(vectors, centroids.draw_starts(vectors, k=16), rounds=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return found.rows.select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
