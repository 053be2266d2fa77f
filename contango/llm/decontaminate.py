"""Benchmark decontamination: finds passages of test questions and answers in documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.text import doc_id, shown_id

WINDOW = 13
# Bytes of benchmark text that go into one automaton, which takes up to 150 times that in memory; more text makes more automata.
AUTOMATON_BYTES = 4 << 20

# Words are ASCII digits and letters and everything beyond ASCII; A-Z become a-z, other bytes a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

RESULT = "id long, body long, n_words long, hits array<struct<first: long, last: long, start: long, end: long>>, items array<long>"


# Every known word is written as two characters, the first from one range and the second from another, so that matches
# begin and end at words. Other words are written as two characters that no range has.
_FIRST, _SECOND, _RANGE, _OTHER = 0x10000, 0x100, 0x100, "\0\0"


class Passages(NamedTuple):
    """An automaton over the windows of all items, and how it spells words."""
    automaton: ahocorasick.Automaton
    spelling: dict[bytes, str]


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def build_passages(items: list[tuple[int, bytes | None]], size: int = WINDOW) -> Passages:
    """Runs of `size` consecutive words of every item, or all of an item that has fewer; each run knows its items."""
    spelling: dict[bytes, str] = {}
    found: dict[str, tuple[int, ...]] = {}
    same: dict[tuple[int, ...], tuple[int, ...]] = {}
    for item, text in items:
        spelled = []
        for w in words(text):
            n = len(spelling)
            spelled.append(spelling.setdefault(w, chr(_FIRST + n // _RANGE) + chr(_SECOND + n % _RANGE)))
        for i in range(max(1, len(spelled) - size + 1) if spelled else 0):
            run = "".join(spelled[i:i + size])
            ids = found.get(run, ())
            if item not in ids:
                found[run] = same.setdefault((*ids, item), (*ids, item))
    automaton = ahocorasick.Automaton()
    while found:
        run, ids = found.popitem()
        automaton.add_word(run, (len(run) // 2, ids))
    automaton.make_automaton()
    return Passages(automaton, spelling)


def _passages_of(shared: Broadcast, size: int) -> Passages:
    """Built once in each Python worker: it runs many tasks and hands all of them the same broadcast object."""
    if not hasattr(shared, "passages"):
        shared.passages = build_passages(shared.value, size)
    return shared.passages


def scan(text: bytes | None, passages: Passages) -> tuple[int, list[dict], list[int]]:
    """Word count, hit stretches and items of one text, in one pass over its words.

    A stretch gives its first and last word and its start and end in code
    points of the original text. Stretches neither overlap nor touch.
    """
    tokens = words(text)
    if not tokens or not len(passages.automaton):
        return len(tokens), [], []
    matches = list(passages.automaton.iter("".join([passages.spelling.get(t, _OTHER) for t in tokens])))
    if not matches:
        return len(tokens), [], []
    last = np.array([end // 2 for end, _ in matches])
    first, end = _stretches(last - [n - 1 for _, (n, _) in matches], last, len(tokens))
    raw = np.frombuffer(text, np.uint8)
    inside = np.diff(np.r_[0, np.frombuffer(text.translate(_FOLD), np.uint8) != 0x20, 0].astype(np.int8))
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    points = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
    hits = [{"first": int(a), "last": int(b), "start": int(points[starts[a]]), "end": int(points[ends[b]])}
            for a, b in zip(first, end)]
    return len(tokens), hits, sorted({i for _, (_, ids) in matches for i in ids})


def _stretches(first: np.ndarray, last: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last words of the unbroken stretches that ranges of words cover."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    edge = np.diff(np.r_[0, np.cumsum(change[:-1]) > 0, 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes the stretches that several automata found in a text into those that one would find."""
    for b in batches:
        rows = b.column("hits").to_pylist()
        for i, hits in enumerate(rows):
            if len(hits) > 1:
                start, end = {h["first"]: h["start"] for h in hits}, {h["last"]: h["end"] for h in hits}
                pairs = _stretches(*(np.array([h[k] for h in hits]) for k in ("first", "last")), max(end) + 1)
                rows[i] = [{"first": int(f), "last": int(l), "start": start[f], "end": end[l]} for f, l in zip(*pairs)]
        yield b.set_column(b.schema.get_field_index("hits"), "hits", pa.array(rows, b.column("hits").type))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """`(id, n_words, hits, items)` of every row of `docs`: where passages of `benchmark` occur, and of which items.

    A passage is `window` consecutive words of an item, or all of a shorter
    item. The automaton is built from the benchmark's distinct texts, which are
    small by nature; their size is checked, and a benchmark of more than
    `automaton_bytes` is cut into several automata that scan in turn, with the same result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // automaton_bytes + 1
    rows = docs.select(doc_id(docs).alias("id"), F.xxhash64("text").alias("body"),
                       docs["text"].cast("string").alias("text"))

    def scanned(shard: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard)
        shared = spark.sparkContext.broadcast([(r.item, r.text.encode()) for r in mine.toLocalIterator()])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = _passages_of(shared, window)
            for b in batches:
                found = [scan(t.as_py(), passages) for t in b.column("text").cast(pa.binary())]
                n, hits, ids = zip(*found) if found else ((), (), ())
                span = pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])
                yield pa.RecordBatch.from_arrays(
                    [b.column("id"), b.column("body"), pa.array(n, pa.int64()), pa.array(hits, pa.list_(span)),
                     pa.array(ids, pa.list_(pa.int64()))], ["id", "body", "n_words", "hits", "items"])

        return rows.mapInArrow(run, RESULT)

    if shards == 1:
        return scanned(0).drop("body")
    found = reduce(DataFrame.unionByName, map(scanned, range(shards))).groupBy("id", "body").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.explode(F.sequence(F.lit(1), (F.count("*") / shards).cast("int"))))
    return found.select("id", "n_words", "hits", "items").mapInArrow(_joined, RESULT.replace("body long, ", ""))


def contamination(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Adds `n_hit`, the words inside any passage, and `contaminated`: at least one word in `one_in` is hit."""
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)` and the `hits`, one row per row of `docs`."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return contamination(find_passages(docs, benchmark)).select(
        shown_id("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated", "hits")
