"""Mixing sources to target weights: how many copies of each document a training mix takes."""

from __future__ import annotations

import hashlib
import random
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.session import cut_lineage

# Documents settled by one task at the lowest level, and groups joined by one task at each further level.
LEAF, FAN_IN = 8192, 256
# A probability this close to 0 or 1 counts as settled.
SETTLED = 1e-9
# The last rounding of a source is drawn up to so many times, until it is as near to the expected words as this share of them.
DRAWS, NEAR = 64, 0.001
# Tasks that the rows of one source are dealt to when they learn its target.
TASKS = 256


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Adds `target`, the words each source should supply.

    `sizes` has one row per source: `source`, `weight` and `source_size`. All
    sources together supply as much as they hold, split by weight. A source
    supplies at most `max_copies` times its size and the excess is shared by
    weight among the others, again and again until no source is above. That end
    state is one level: each source supplies level * weight or its own limit.
    Sorted by limit / weight, the level follows from running sums. The table
    has one row per source, so one task sorts it.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    limit = F.lit(max_copies) * F.col("source_size")
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (everything - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = sizes.withColumn("level", level).withColumn("level", F.when(limit >= F.col("level") * F.col("weight"),
                                                                         F.col("level")))
    first = F.first("level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(first * F.col("weight"), limit.cast("double"))
    return ranked.select(*sizes.columns, F.least(share, limit.cast("double")).alias("target"))


def _settler(seed: int, last: bool):
    """Pivotal rounding of one group: at most one document stays open, and none at the last level.

    Two open documents trade expected words, in a random direction, until one
    of them is taken for sure or dropped for sure. The words expected in total
    never change and each document keeps its probability on average.
    """
    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        return _settle(pdf, seed, last)

    return settle


def _settle(pdf: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    # Long documents first: what is open at the end should be short.
    pdf = pdf.sort_values(["size", "id"], ascending=[False, True], kind="stable").reset_index(drop=True)
    name = f"{seed}:{pdf['part'][0]}:{pdf['group'][0]}:{pdf['id'][0]}".encode()
    rng = random.Random(int.from_bytes(hashlib.sha256(name).digest()[:8], "big"))
    start, size = pdf["share"].tolist(), (pdf["size"] * pdf["rows"]).tolist()
    expected = sum(p * n for p, n in zip(start, size))
    best = None
    for _ in range(DRAWS if last else 1):
        share, held = _rounded(start, size, rng)
        if last and held is not None:
            share[held] = float(rng.random() < share[held])
            held = None
        miss = abs(sum(p * n for p, n in zip(share, size)) - expected)
        if best is None or miss < best[0]:
            best = miss, share, held
        if miss <= NEAR * expected:
            break
    _, pdf["share"], held = best
    pdf["open"] = [i == held for i in range(len(pdf))]
    return pdf


def _rounded(start: list[float], size: list[int], rng: random.Random) -> tuple[list[float], int | None]:
    """New probabilities, all 0 or 1 but for that of the document whose number is returned."""
    share, held = start[:], None
    for i in range(len(share)):
        if SETTLED < share[i] < 1 - SETTLED:
            if held is None:
                held = i
                continue
            up = min((1 - share[held]) * size[held], share[i] * size[i])
            down = min(share[held] * size[held], (1 - share[i]) * size[i])
            moved = up if rng.random() * (up + down) < down else -down
            share[held] += moved / size[held]
            share[i] -= moved / size[i]
            if not SETTLED < share[held] < 1 - SETTLED:
                held = i if SETTLED < share[i] < 1 - SETTLED else None
    return share, held


def copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Adds `taken_copies`, a whole number, to `units` of `(id, part, size, rows, expected)` and any other columns.

    `part` numbers the source, `rows` tells how many equal rows of `size` words
    a unit stands for, and `expected` is the wanted mean number of copies. A
    document gets its expected number rounded down or up. Groups of
    documents are settled in parallel; what stays open in each, one document
    at most, meets the others' in a tree of ever fewer groups. A source with
    most of the rows is thus spread over as many tasks as it needs. At the top
    of the tree, where each source is one group, the rounding is drawn
    several times and the draw nearest to the expected words is kept, so
    that a source of a few long documents comes near them as well. The same
    input and seed give the same copies.
    """
    whole = F.floor("expected")
    state = {"whole": whole, "share": F.col("expected") - whole, "group": F.lit(0).cast("long"), "open": F.lit(True)}
    rows = units.withColumns(state)
    pending = rows.where("size > 0")
    groups = -(-pending.count() // LEAF) or 1
    pending = pending.withColumn("group", F.pmod(F.xxhash64("id", "size"), F.lit(groups)))
    done = [rows.where("size = 0 or size is null").withColumns({"whole": F.lit(0).cast("long"), "share": F.lit(0.0)})]
    while True:
        last = groups == 1
        # Dealt out by group as well, or all groups of a large source would meet in one task.
        settled = cut_lineage(pending.repartition("part", "group").groupBy("part", "group").applyInPandas(
            _settler(seed, last), rows.schema))
        done.append(settled.where(~F.col("open")))
        if last:
            break
        pending = settled.where("open").withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups = -(-groups // FAN_IN)
    return reduce(DataFrame.unionByName, done).withColumn(
        "taken_copies", F.col("whole") + F.round("share").cast("long")).drop(*state)


def mix(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """`(id, source, size, source_size, target, taken_copies)` for rows of `(id, source, size)`.

    `weights` maps `source` to a positive `weight`; without it the sources, in
    code point order with null last, weigh 1, 2, 3, 1, 2, 3 and so on. Rows that
    repeat id, source and size are taken or left together and give one row;
    `taken_copies` is then the copies of each of them.
    Documents without words are not taken.
    """
    units = cut_lineage(docs.groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sizes = sizes.withColumn("part", order.cast("long"))
    if weights is None:
        sizes = sizes.withColumn("weight", (F.col("part") - 1) % 3 + 1)
    else:
        w = weights.select(F.col("source").alias("of"), "weight")
        sizes = sizes.join(w, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(sizes.select("source", "weight", "source_size", "part"), max_copies)
    # Every source's target is there once for each task that its rows are dealt to.
    targets = targets.select(F.col("source").alias("of"), "part", "source_size", "target", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(TASKS - 1).cast("long"))).alias("task"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("id", "size"), F.lit(TASKS)) == F.col("task"))
    rows = units.join(targets, same).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    return copies(rows.drop("of", "task"), seed).select("id", "source", "size", "source_size", "target", "taken_copies")
