"""Splicing contracts into continuous series, with optional additive back-adjustment.

`Splice` holds one lazy plan for every symbol and the requested roll rules:

    bars + chain -> chain contracts -> roll dates -> schedule (stop rule)
      -> segments -> stitched bars -> one bar per date
      -> roll legs -> gaps -> adjustment -> adjusted series

Bars are joined once to the small segment table and reduced by
(symbol, rule, trade_date) with a partial aggregation, so a deep symbol
spreads over many tasks. Windows run only on per-series tables whose length is
bounded by the number of trading days, never by the number of stored bars.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.operators import rolls as R
from contango.schemas import MEASURE_COLUMNS, PRICE_COLUMNS, ROLL_RULES
from contango.session import cut_lineage

SERIES_KEY = ["symbol", "roll_rule"]


def stitch_contracts(bars: DataFrame, segments: DataFrame) -> DataFrame:
    """Each admitted contract's bars from its entry date on; nothing is cut at the far end.

    An equi-join on the contract code with the residual `trade_date >= entry_date`.
    The segment table has one row per admitted contract and rule and is
    broadcast when under the threshold.
    """
    seg = segments.select("symbol", "roll_rule", "seq", "code", "entry_date", F.col("roll_date").alias("_roll_date"))
    joined = bars.select("code", "trade_date", *MEASURE_COLUMNS).join(seg, "code").where("trade_date >= entry_date")
    return joined.select("symbol", "roll_rule", "seq", "code", "trade_date", *MEASURE_COLUMNS, "_roll_date")


def dedupe_latest_contract(stitched: DataFrame) -> DataFrame:
    """One row per (symbol, rule, date): the whole row of the highest admitted contract.

    Where the newer contract has no bar, the older contract's bar shows through.
    `max_by` over a struct is partially aggregated before the shuffle.
    """
    row = F.struct("seq", "code", *MEASURE_COLUMNS)
    agg = stitched.groupBy("symbol", "roll_rule", "trade_date").agg(F.max_by(row, "seq").alias("r"))
    return agg.select("symbol", "roll_rule", "trade_date", "r.seq", "r.code", *[f"r.{c}" for c in MEASURE_COLUMNS])


def roll_legs(stitched: DataFrame) -> DataFrame:
    """For each admitted contract after the first: its entry bar and the previous contract's exit bar.

    Entry bar of i: first bar of i on or after e(i) = its first stitched row.
    Exit bar of p: first bar of p on or after max(e(p), r(p)) = its first
    stitched row on or after r(p). Both come from one aggregation of the
    stitched rows by contract; closes may be NULL and are not skipped.
    """
    on_or_after_roll = F.when(F.col("trade_date") >= F.col("_roll_date"), F.col("trade_date"))
    per_contract = stitched.groupBy("symbol", "roll_rule", "seq").agg(
        F.first("code").alias("code"),
        F.min("trade_date").alias("entry_date"),
        F.min_by("close", "trade_date").alias("entry_close"),
        F.min(on_or_after_roll).alias("exit_date"),
        F.min_by("close", on_or_after_roll).alias("exit_close"),
    )
    w = Window.partitionBy("symbol", "roll_rule").orderBy("seq")
    return per_contract.select(
        "symbol", "roll_rule", "seq", "entry_date", "entry_close",
        F.lag("code").over(w).alias("exit_code"),
        F.lag("exit_date").over(w).alias("exit_date"),
        F.lag("exit_close").over(w).alias("exit_close"),
    ).where(F.col("exit_code").isNotNull())


def roll_gaps(legs: DataFrame) -> DataFrame:
    """Gap at each roll: entry close minus exit close (0 when either is missing), dated at the entry bar."""
    gap = F.when(F.col("entry_close").isNotNull() & F.col("exit_close").isNotNull(),
                 F.col("entry_close") - F.col("exit_close")).otherwise(F.lit(0.0))
    return legs.select("symbol", "roll_rule", "seq", F.col("entry_date").alias("gap_date"), gap.alias("gap"))


def attach_gaps(series: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each series date's gap; of two gaps on one date the later roll's counts; 0 without a gap."""
    per_date = gaps.groupBy("symbol", "roll_rule", "gap_date").agg(F.max_by("gap", "seq").alias("gap"))
    per_date = per_date.withColumnRenamed("gap_date", "trade_date")
    return series.join(per_date, ["symbol", "roll_rule", "trade_date"], "left").withColumn(
        "gap", F.coalesce("gap", F.lit(0.0)))


def cumulative_adjustment(with_gaps: DataFrame, key=SERIES_KEY) -> DataFrame:
    """Adds `adjustment`: the sum of gaps dated strictly after the row (0 on the last date)."""
    w = Window.partitionBy(*key).orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return with_gaps.withColumn("adjustment", F.coalesce(F.sum("gap").over(w), F.lit(0.0)))


def back_adjust(series: DataFrame, amount: str = "adjustment") -> DataFrame:
    """Adds the adjustment to open, high, low and close; volume and open interest are unchanged."""
    return series.withColumns({c: F.col(c) + F.col(amount) for c in PRICE_COLUMNS})


class Splice:
    """Continuous series of every symbol for the given roll rules, as one lazy plan.

    `bars` are normalised contract bars (see `normalize_bars`), `chain` the
    expanded contract chain (see `contract_chain`).
    """

    def __init__(self, bars: DataFrame, chain: DataFrame, rules=ROLL_RULES, checkpoint: bool = True):
        self.rules = tuple(R.check_rule(r) for r in rules)
        self.bars = bars
        self.chain = chain
        self.checkpoint = checkpoint

    def _small(self, df: DataFrame) -> DataFrame:
        """Contract-level tables read by several branches are written once, so each fold runs once.

        Only the chain contracts and the segments are cut: everything after the
        splice reads just these two, and the roll tables in between are small
        projections of them.
        """
        return cut_lineage(df) if self.checkpoint else df

    @cached_property
    def contracts(self) -> DataFrame:
        return self._small(R.chain_contracts(self.chain, self.bars))

    @cached_property
    def crossovers(self) -> DataFrame:
        return R.open_interest_crossovers(self.bars, self.contracts)

    @cached_property
    def oi_rolls(self) -> DataFrame:
        return R.roll_dates_open_interest(self.contracts, self.crossovers)

    def roll_dates(self, rule: str) -> DataFrame:
        if rule == "open_interest":
            return self.oi_rolls.drop("from_crossover")
        return R.roll_dates(self.contracts, rule)

    @cached_property
    def rolls(self) -> DataFrame:
        """Roll dates of every rule before the stop rule: symbol, roll_rule, seq, code, next_code, roll_date."""
        parts = [self.roll_dates(r).withColumn("roll_rule", F.lit(r)) for r in self.rules]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("symbol", "roll_rule", "seq", "code", "next_code", "roll_date")

    @cached_property
    def schedule(self) -> DataFrame:
        return R.roll_schedule(self.rolls)

    @cached_property
    def segments(self) -> DataFrame:
        return self._small(R.chain_segments(self.contracts, self.schedule, self.rules))

    @cached_property
    def stitched(self) -> DataFrame:
        return stitch_contracts(self.bars, self.segments)

    @cached_property
    def series(self) -> DataFrame:
        """Unadjusted series: symbol, roll_rule, trade_date, seq, code and the six measures."""
        return dedupe_latest_contract(self.stitched)

    @cached_property
    def legs(self) -> DataFrame:
        return roll_legs(self.stitched)

    @cached_property
    def gaps(self) -> DataFrame:
        return roll_gaps(self.legs)

    @cached_property
    def audit(self) -> DataFrame:
        """Series with `gap` and `adjustment` per row (prices unadjusted)."""
        return cumulative_adjustment(attach_gaps(self.series, self.gaps))

    def continuous(self, backadjusted: bool) -> DataFrame:
        """symbol, roll_rule, backadjusted, trade_date, code and the six measures."""
        if backadjusted:
            s = back_adjust(self.audit)
        else:
            s = self.series
        return s.select("symbol", "roll_rule", F.lit(backadjusted).alias("backadjusted"), "trade_date", "code",
                        *MEASURE_COLUMNS)

    def variants(self, keep: bool = False) -> DataFrame:
        """Raw and adjusted series of every rule; the adjusted flag is exploded after the splice.

        With `keep`, for callers that read them several times, the splice is
        written once: a row per day with its adjustment, not one for each flag.
        """
        flag = F.explode(F.array(F.lit(False), F.lit(True))).alias("backadjusted")
        days = self.audit.drop("seq", "gap")
        both = (cut_lineage(days) if keep else days).select("*", flag)
        shift = F.when(F.col("backadjusted"), F.col("adjustment")).otherwise(F.lit(0.0))
        return both.select(
            "symbol", "roll_rule", "backadjusted", "trade_date", "code",
            *[(F.col(c) + shift).alias(c) for c in PRICE_COLUMNS], "volume", "open_interest",
        )

    def diagnostics(self) -> DataFrame:
        """Per (symbol, rule): series rows, kept rolls, show-through rows, stop-rule cut, skipped contracts."""
        rows = self.series.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("series_rows"))
        kept = self.schedule.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("rolls"))
        marks = R.stop_rule_marks(self.rolls).groupBy(*SERIES_KEY).agg(
            F.max(F.col("stop_at").isNotNull()).alias("cut_by_stop_rule"))
        segs = self.segments.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("admitted"))
        events = self.segments.select(*SERIES_KEY, F.col("entry_date").alias("trade_date"), F.lit(0).alias("kind"),
                                      "seq")
        rows_ev = self.series.select(*SERIES_KEY, "trade_date", F.lit(1).alias("kind"), "seq")
        w = Window.partitionBy(*SERIES_KEY).orderBy("trade_date", "kind").rowsBetween(Window.unboundedPreceding, 0)
        expected = F.max(F.when(F.col("kind") == 0, F.col("seq"))).over(w)
        show = (events.unionByName(rows_ev).withColumn("_expected", expected)
                .where(F.col("kind") == 1)
                .groupBy(*SERIES_KEY).agg(F.count(F.when(F.col("seq") != F.col("_expected"), 1)).alias("show_through_rows")))
        out = (rows.join(segs, SERIES_KEY).join(show, SERIES_KEY, "left").join(kept, SERIES_KEY, "left")
               .join(marks, SERIES_KEY, "left"))
        return out.select(
            *SERIES_KEY, "series_rows",
            F.coalesce("rolls", F.lit(0)).cast("bigint").alias("rolls"),
            F.coalesce("show_through_rows", F.lit(0)).cast("bigint").alias("show_through_rows"),
            F.coalesce("cut_by_stop_rule", F.lit(False)).alias("cut_by_stop_rule"),
            (F.coalesce("rolls", F.lit(0)) - (F.col("admitted") - 1)).cast("bigint").alias("skipped_contracts"),
        )


def continuous_futures(bars: DataFrame, chain: DataFrame, roll_rule: str = "open_interest",
                       backadjusted: bool = False) -> DataFrame:
    """The continuous series of every symbol in `chain` for one roll rule, raw or back-adjusted."""
    return Splice(bars, chain, (roll_rule,)).continuous(backadjusted)


def continuous_futures_audit(bars: DataFrame, chain: DataFrame, roll_rule: str = "open_interest") -> DataFrame:
    """The adjusted series with its `gap` and `adjustment` columns kept, for checking a splice by hand."""
    audit = Splice(bars, chain, (roll_rule,)).audit
    return back_adjust(audit).select("symbol", "roll_rule", F.lit(True).alias("backadjusted"), "trade_date",
                                     "code", *MEASURE_COLUMNS, "gap", "adjustment")


def roll_variants(bars: DataFrame, chain: DataFrame) -> DataFrame:
    """Six series per symbol: every roll rule, raw and back-adjusted."""
    return Splice(bars, chain, ROLL_RULES).variants()
