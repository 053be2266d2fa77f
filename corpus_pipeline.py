"""From raw documents to a training mix: five stages over a table of documents, each on all that the last one kept.

A stage is a function of (spark, docs, data_dir) with `docs` as (doc_id, text,
lang, source, n_chars), and all but the last return the same columns.
`data_dir` holds the benchmark that must not leak into the mix.

Any further columns, whatever their names, come out as they went in. A null
text counts as empty; the quality rules drop such documents. Rows without an id
are documents of their own. Of documents with equal ids or texts, ties go to the
smaller hash of the text, then to the row that is read first. An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.llm import decontaminate, line_dedup, mixture, quality_rules, simhash
from contango.llm.queries import table
from contango.llm.text import count_words, doc_id, unused
from contango.session import cut_lineage, remove_own, run_dir, scratch


USED = ["doc_id", "text", "lang", "source", "n_chars"]


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that the stages know, and all others in one struct, so that no name can clash with a stage's own."""
    others = [docs[c] for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("none"), *others).alias("others"))


def _columns(packed: DataFrame, names: list[str]) -> list:
    """The columns `names` of a packed table, as they were."""
    return [packed[c] if c in USED else packed["others"][c].alias(c) for c in names]


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own in `_row` for every row, as ids can be missing or repeated.

    Written and read back, so that a row has the same number whenever it is read.
    """
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbers and texts of numbered rows, with the number in place of the id."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    judged = quality_rules.judge(_packed(docs)).where("quality.kept")
    return judged.select(*_columns(judged, docs.columns))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that an earlier document holds; every document stays, with what is left of it."""
    left = line_dedup.drop_shared_lines(_packed(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*_columns(left, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; those without an id come last."""
    rows = _numbered(_packed(docs))
    groups = simhash.near_duplicates(_by_row(rows), shingle_words=4, radius=4).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    order = F.struct(doc_id(rows).alias("id"), F.xxhash64("text").alias("body"), "_row")
    first = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("group").agg(F.min("order").alias("first"))
    kept = rows.join(first.select(F.col("first._row").alias("_row")), "_row", "left_semi")
    return kept.select(*_columns(kept, docs.columns))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to 5 % or more."""
    rows = _numbered(_packed(docs))
    report = decontaminate.contamination_report(_by_row(rows), table(spark, data_dir, "benchmark"))
    leaks = report.where("contaminated").select(F.col("doc_id").alias("_row"))
    kept = rows.join(leaks, "_row", "left_anti")
    return kept.select(*_columns(kept, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that every source supplies its share.

    `copy` numbers the copies from 1; it has a longer name if there is such a column.
    """
    rows = _packed(docs)
    rows = rows.withColumns({"_id": doc_id(rows), "_size": count_words(rows["text"])})
    taken = mixture.mix(rows.select(F.col("_id").alias("id"), "source", F.col("_size").alias("size"))).where(
        "taken_copies > 0").select("id", F.col("source").alias("of"), F.col("size").alias("words"), "taken_copies")
    same = (rows["_id"] == taken["id"]) & (rows["_size"] == taken["words"]) & rows["source"].eqNullSafe(taken["of"])
    return rows.join(taken, same).select(
        *_columns(rows, docs.columns),
        F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int"))).alias(unused("copy", docs.columns)))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to `documents` in `data_dir`; each result is written and read back before the next.

    What a stage has read or written on the way is removed once its result is there.
    """
    docs, before = table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "_"))
        with scratch(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            remove_own(spark, before)
        before = path
    return docs
