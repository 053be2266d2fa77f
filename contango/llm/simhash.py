"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.components import connected_components
from contango.llm.text import doc_id, shown_id
from contango.session import cut_lineage

HASH_SEED = 42
# Shingles counted at a time; 64 counters each, so 4 MB.
CHUNK = 1 << 16
# Distinct fingerprints of one bucket compared in one task; larger buckets are dealt out by pairs of blocks.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    tokens = (text or b"").lower().split()  # on bytes both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens)))
    starts = [0, *ends]
    ends = ends[shingle_words - 1:] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), CHUNK):
        shingles = [joined[s:e - 1] for s, e in zip(starts[at:], ends[at:at + CHUNK])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    set_bits = np.packbits(votes * 2 > len(ends), bitorder="little")
    return int(set_bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """`(id, fp)` of every row; `fp` holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").cast(pa.binary())
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(fps.view(np.int64))], ["id", "fp"])

    return docs.select(doc_id(docs).alias("id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "id long, fp long")


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Bit masks such that any two words within `radius` bits agree under at least one of them.

    Each bit position gets a non-zero vector of radius + 1 bits, each mask
    a non-zero vector v, and a mask keeps the positions whose vector has an odd
    product with v. Up to `radius` differing positions leave some v orthogonal
    to all of them, and that mask hides every difference. The positions are
    spread evenly, so every mask keeps about half of the bits.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(((i % n + 1) & v).bit_count() % 2 << i for i in range(bits)) for v in range(1, n + 1)]


def _linked(fps: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect one bucket's fingerprints exactly as all its close pairs would.

    A search that compares each fingerprint only with those not reached yet:
    a dense group is used up after a few steps, and no list of pairs is made.
    """
    edges = []
    left_fp, left_node = fps, nodes
    while len(left_fp) > 1:
        queue = [(left_fp[0], left_node[0])]
        left_fp, left_node = left_fp[1:], left_node[1:]
        while queue and len(left_fp):
            fp, node = queue.pop()
            near = np.bitwise_count(left_fp ^ fp) <= radius
            if near.any():
                found = left_node[near]
                edges.extend((int(node), int(x)) for x in found)
                queue.extend(zip(left_fp[near], found))
                left_fp, left_node = left_fp[~near], left_node[~near]
    return edges


def _close_links(radius: int):
    """Reads rows sorted by group and yields the links of each group, holding one group at a time."""

    def links(group: np.ndarray, fps: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(fps)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= radius]
        more = [e for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for e in _linked(fps[s:s + n], nodes[s:s + n],
                                                                                     radius)]
        a, b = np.array(more, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[nodes[two], a]), pa.array(np.r_[nodes[two + 1], b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [np.column_stack([batch.column(c).to_numpy() for c in ("mask", "key", "pair")]),
                   batch.column("fp").to_numpy().view(np.uint64), batch.column("node").to_numpy()]
            if kept:
                now = [np.concatenate(x) for x in zip(kept, now)]
            same = (now[0] == now[0][-1]).all(axis=1)
            last = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if last:
                yield links(*(x[:last] for x in now))
            kept = [x[last:] for x in now]
        if kept:
            yield links(*kept)

    return run


def near_links(nodes: DataFrame, radius: int = 4, block: int = BLOCK) -> DataFrame:
    """Links `(a, b)` that connect all fingerprints within `radius` bits of each other.

    `nodes` has one row `(node, fp)` per distinct fingerprint. Every
    fingerprint goes to one bucket per covering mask, so no close pair is
    missed. A bucket of more than `block` fingerprints is cut into blocks and
    each pair of blocks is compared by itself, so no task gets a whole large
    bucket and every pair still meets.
    """
    masks = F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.col("fp").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("key")) for i, m in enumerate(covering_masks(radius))])
    rows = nodes.select("node", "fp", F.explode(masks).alias("k")).select("node", "fp", "k.*")
    large = (rows.groupBy("mask", "key").count().where(F.col("count") > block)
             .select("mask", "key", F.ceil(F.col("count") / block).alias("blocks")))
    n = F.coalesce("blocks", F.lit(1)).cast("long")
    mine = F.pmod(F.xxhash64("fp"), n)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), n - 1),
                        lambda other: F.least(mine, other) * n + F.greatest(mine, other))
    dealt = rows.join(large, ["mask", "key"], "left").select("mask", "key", "fp", "node", F.explode(pairs).alias("pair"))
    return (dealt.repartition("mask", "key", "pair").sortWithinPartitions("mask", "key", "pair")
            .mapInArrow(_close_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """`(doc_id, fingerprint, component_id)` of every row of `docs`.

    Documents whose fingerprints differ in `radius` bits or fewer are linked,
    and a component is what links reach; it is named by its smallest id.
    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows give repeated rows; an empty table gives none.
    """
    fps = cut_lineage(fingerprints(docs, shingle_words))
    nodes = cut_lineage(fps.groupBy("fp").agg(F.min("id").alias("node")))
    # Two fingerprints can share a node when an id is repeated; such rows are one document.
    found = connected_components(near_links(nodes, radius))
    groups = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return fps.join(groups, "fp").select(
        shown_id("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        shown_id("component").alias("component_id"))
