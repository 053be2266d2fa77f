"""Roll dates, the stop rule and the entry date of each contract in a continuous series.

All operators here work on contract-level tables (one row per chain contract
or per pair of adjacent contracts), so their size grows with the number of
contracts, not with the number of bars. The two recurrences (the
open-interest roll and the admission of contracts) are ordered folds per
symbol, written as higher-order `aggregate` expressions over the symbol's
contract summaries; a symbol has at most a few hundred chain contracts.
Crossover days, of which there are many more, are thinned out before the fold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contango.schemas import ROLL_RULES

# Start of the open-interest recurrence: no roll has happened yet.
NO_PREVIOUS_ROLL = dt.date(1900, 1, 1)


def check_rule(rule: str) -> str:
    if rule not in ROLL_RULES:
        raise ValueError(f"unknown roll rule {rule!r}; expected one of {', '.join(ROLL_RULES)}")
    return rule


def chain_contracts(chain: DataFrame, bars: DataFrame) -> DataFrame:
    """Chain contracts that have bars, renumbered `i = 0, 1, ...` per symbol in chain order.

    A chain contract without bars is dropped, so one hole does not break a
    symbol. Columns: symbol, chain_seq, i, n (contracts with bars in the
    symbol's chain), code, next_code, first_date, last_date.
    """
    life = bars.groupBy("code").agg(F.min("trade_date").alias("first_date"),
                                    F.max("trade_date").alias("last_date"))
    cc = chain.select("symbol", F.col("seq").alias("chain_seq"), "code").join(life, "code")
    w = Window.partitionBy("symbol").orderBy("chain_seq")
    return cc.select(
        "symbol", "chain_seq",
        (F.row_number().over(w) - 1).cast("int").alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol")).cast("int").alias("n"),
        "code",
        F.lead("code").over(w).alias("next_code"),
        "first_date", "last_date",
    )


def bars_on_chain(bars: DataFrame, cc: DataFrame) -> DataFrame:
    """Bars of chain contracts with their position `i`.

    The contract table is small and joins by code; Spark broadcasts it under
    its size threshold and otherwise shuffles both sides by code.
    """
    return bars.join(cc.select("code", "i"), "code")


def open_interest_crossovers(bars: DataFrame, cc: DataFrame) -> DataFrame:
    """Days on which contract i+1 has strictly more open interest than contract i.

    Bars with open interest are ordered by chain position within each
    (symbol, trade_date) and compared with the next one (`lead`); the pair
    counts only when the next row is contract i+1. One shuffle, keyed by date,
    so a deep symbol spreads over its trading days and each window holds only
    the contracts trading that day.
    """
    oi = bars_on_chain(bars.where(F.col("open_interest").isNotNull())
                       .select("code", "symbol", "trade_date", "open_interest"), cc)
    w = Window.partitionBy("symbol", "trade_date").orderBy("i")
    paired = oi.select(
        "symbol", "i", "code", "trade_date", "open_interest",
        F.lead("i").over(w).alias("_next_i"),
        F.lead("code").over(w).alias("next_code"),
        F.lead("open_interest").over(w).alias("next_open_interest"),
    )
    return (
        paired.where((F.col("_next_i") == F.col("i") + 1) & (F.col("next_open_interest") > F.col("open_interest")))
        .select("symbol", F.col("i").alias("seq"), "code", "next_code", "trade_date",
                "open_interest", "next_open_interest")
    )


def _with_successor(cc: DataFrame) -> DataFrame:
    return cc.where(F.col("i") < F.col("n") - 1)


def roll_dates_expiration(cc: DataFrame) -> DataFrame:
    """Roll on the contract's last bar date, for every contract that has a successor."""
    return _with_successor(cc).select("symbol", F.col("i").alias("seq"), "code", "next_code",
                                      F.col("last_date").alias("roll_date"))


def roll_dates_exp_month(cc: DataFrame) -> DataFrame:
    """Roll on the first of the month holding the day before the last bar (a 1st gives the previous month)."""
    return _with_successor(cc).select("symbol", F.col("i").alias("seq"), "code", "next_code",
                                      F.trunc(F.date_sub("last_date", 1), "month").alias("roll_date"))


_OI_OUT = T.ArrayType(T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("roll_date", T.DateType()),
    T.StructField("from_crossover", T.BooleanType()),
]))


def reachable_crossovers(cc: DataFrame, crossovers: DataFrame) -> DataFrame:
    """The crossovers `(symbol, seq, trade_date)` on which a roll can fall at all.

    A contract rolls on its first crossover after the previous contract's
    roll, which is one of that contract's own crossovers or its last day. So
    only a crossover that directly follows such a day can be taken; of a
    long run of days with more open interest in the next contract, one is left.
    Each pair of contracts is searched by itself, in date order.
    """
    day = lambda seq, date, kind: F.struct(seq.alias("seq"), date.alias("date"), F.lit(kind).alias("starts"))
    own = crossovers.select("symbol", F.explode(F.array(
        day(F.col("seq"), F.col("trade_date"), False), day(F.col("seq") + 1, F.col("trade_date"), True))).alias("d"))
    other = cc.select("symbol", F.explode(F.array_compact(F.array(
        F.when(F.col("i") == 0, day(F.col("i"), F.lit(NO_PREVIOUS_ROLL), True)),
        day(F.col("i") + 1, F.col("last_date"), True)))).alias("d"))
    # On one date a crossover comes first: a roll on that day can't take it.
    w = Window.partitionBy("symbol", "seq").orderBy("date", "starts")
    return (own.unionByName(other).select("symbol", "d.*").withColumn("_after", F.lag("starts").over(w))
            .where(~F.col("starts") & F.col("_after")).select("symbol", "seq", F.col("date").alias("trade_date")))


def roll_dates_open_interest(cc: DataFrame, crossovers: DataFrame) -> DataFrame:
    """Roll on the first crossover strictly after the previous roll, else on the last bar date.

    Each roll bounds the next, so this is a fold in chain order. Every
    contract is reduced to (i, last_date, the few crossovers it can roll on);
    the summaries of one symbol are folded with `aggregate`, carrying the
    previous roll date. The fallback may lie before the previous roll.
    """
    xs = reachable_crossovers(cc, crossovers).groupBy("symbol", "seq").agg(F.array_sort(F.collect_list("trade_date")).alias("xs"))
    items = _with_successor(cc).join(xs, (cc.symbol == xs.symbol) & (cc.i == xs.seq), "left").select(
        cc.symbol, F.struct(
            cc.i.alias("seq"), cc.last_date.alias("last_date"),
            F.coalesce(xs.xs, F.array().cast("array<date>")).alias("xs"),
        ).alias("item"),
    )
    per_symbol = items.groupBy("symbol").agg(F.array_sort(F.collect_list("item")).alias("items"))

    def step(acc: Column, c: Column) -> Column:
        hit = F.get(F.filter(c["xs"], lambda x: x > acc["prev"]), 0)
        roll = F.coalesce(hit, c["last_date"])
        entry = F.struct(c["seq"].alias("seq"), roll.alias("roll_date"), hit.isNotNull().alias("from_crossover"))
        return F.struct(roll.alias("prev"), F.concat(acc["out"], F.array(entry)).alias("out"))

    init = F.struct(F.lit(NO_PREVIOUS_ROLL).alias("prev"), F.array().cast(_OI_OUT).alias("out"))
    folded = per_symbol.select("symbol", F.explode(F.aggregate("items", init, step, lambda acc: acc["out"])).alias("r"))
    rolls = folded.select("symbol", F.col("r.seq").alias("seq"), F.col("r.roll_date").alias("roll_date"),
                          F.col("r.from_crossover").alias("from_crossover"))
    names = cc.select("symbol", F.col("i").alias("seq"), "code", "next_code")
    return rolls.join(names, ["symbol", "seq"]).select("symbol", "seq", "code", "next_code", "roll_date",
                                                       "from_crossover")


def roll_dates(cc: DataFrame, rule: str, crossovers: DataFrame | None = None) -> DataFrame:
    """Roll dates of one rule: symbol, seq, code, next_code, roll_date."""
    check_rule(rule)
    if rule == "expiration":
        return roll_dates_expiration(cc)
    if rule == "exp_month":
        return roll_dates_exp_month(cc)
    if crossovers is None:
        raise ValueError("the open_interest rule needs the crossovers")
    return roll_dates_open_interest(cc, crossovers).drop("from_crossover")


def stop_rule_marks(rolls: DataFrame) -> DataFrame:
    """Adds `stop_at`: the least seq >= 1 whose roll date repeats the previous one (NULL if none)."""
    w = Window.partitionBy("symbol", "roll_rule").orderBy("seq")
    repeat = F.col("roll_date") == F.lag("roll_date").over(w)
    return rolls.withColumn("_repeat", repeat).withColumn(
        "stop_at", F.min(F.when(F.col("_repeat"), F.col("seq"))).over(Window.partitionBy("symbol", "roll_rule"))
    ).drop("_repeat")


def roll_schedule(rolls: DataFrame) -> DataFrame:
    """Cuts each (symbol, rule) at the first repeated roll date, dropping both copies.

    With k the least i >= 1 with r(i) = r(i-1), rolls 0..k-2 are kept; without
    a repeat all are kept. A repeat marks the front month: contracts still
    trading share their last date.
    """
    marked = stop_rule_marks(rolls)
    return marked.where(F.col("stop_at").isNull() | (F.col("seq") <= F.col("stop_at") - 2)).select(
        "symbol", "roll_rule", "seq", F.col("code").alias("from_code"), F.col("next_code").alias("to_code"),
        "roll_date",
    )


_SEG_OUT = T.ArrayType(T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("roll_date", T.DateType()),
]))


def chain_segments(cc: DataFrame, schedule: DataFrame, rules=ROLL_RULES) -> DataFrame:
    """Admitted contracts of each (symbol, rule) with their entry date.

    With K kept rolls, contract 0 enters at its first bar and e(1) = r(0). For
    i = 1..K in order, contract i is admitted when it has a bar on or after
    e(i) (L(i) >= e(i)); then e(i+1) = r(i), otherwise e(i+1) = e(i). With no
    kept roll only contract 0 is admitted. The last admitted contract has no
    roll date.
    """
    rules_col = F.array(*[F.lit(check_rule(r)) for r in rules])
    items = cc.select("symbol", "i", "code", "first_date", "last_date", F.explode(rules_col).alias("roll_rule"))
    sched = schedule.select("symbol", "roll_rule", F.col("seq").alias("i"), "roll_date")
    items = items.join(sched, ["symbol", "roll_rule", "i"], "left")
    kept = F.count("roll_date").over(Window.partitionBy("symbol", "roll_rule"))
    items = items.withColumn("_k", kept).where(F.col("i") <= F.col("_k"))
    per_series = items.groupBy("symbol", "roll_rule").agg(
        F.array_sort(F.collect_list(F.struct("i", "code", "first_date", "last_date", "roll_date"))).alias("items")
    )

    def step(acc: Column, c: Column) -> Column:
        first = c["i"] == 0
        admit = first | F.coalesce(c["last_date"] >= acc["e"], F.lit(False))
        entry = F.when(first, c["first_date"]).otherwise(acc["e"])
        seg = F.struct(c["i"].alias("seq"), c["code"].alias("code"), entry.alias("entry_date"),
                       c["roll_date"].alias("roll_date"))
        return F.struct(
            F.when(admit, c["roll_date"]).otherwise(acc["e"]).alias("e"),
            F.when(admit, F.concat(acc["out"], F.array(seg))).otherwise(acc["out"]).alias("out"),
        )

    def finish(acc: Column) -> Column:
        out = acc["out"]
        return F.transform(out, lambda s, k: F.struct(
            s["seq"].alias("seq"), s["code"].alias("code"), s["entry_date"].alias("entry_date"),
            F.when(k < F.size(out) - 1, s["roll_date"]).alias("roll_date"),
        ))

    init = F.struct(F.lit(None).cast("date").alias("e"), F.array().cast(_SEG_OUT).alias("out"))
    segs = per_series.select("symbol", "roll_rule", F.explode(F.aggregate("items", init, step, finish)).alias("s"))
    return segs.select("symbol", "roll_rule", F.col("s.seq").alias("seq"), F.col("s.code").alias("code"),
                       F.col("s.entry_date").alias("entry_date"), F.col("s.roll_date").alias("roll_date"))
