"""Quality rules: a table of thresholds over text statistics, compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.text import WHITE, let, words


class Rule(NamedTuple):
    """A document with at least `from_words` words passes if `measure` lies within `low` and `high`.

    With `only`, the rule holds for documents where that statistic is true.
    """
    measure: str
    low: float | None
    high: float | None
    from_words: int = 0
    only: str | None = None


# Mean word length, symbols a word, distinct stop words, and the share of characters in lines that repeat an earlier one.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_words", 1, None, from_words=80, only="stop_words_known"),
    Rule("dup_char_share", None, 0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that for it with as was on are by this be at from or have an they which you
der die das und ist in von zu den mit ein eine auf für im nicht sich des dem auch
le la les de et des en un une que est pour dans du pas qui sur au plus avec
el los las del y por con para una se no su al lo como más
""".split()

LANGUAGES = ("en", "de", "fr", "es")

SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """The number of words inside any run of `window` words that occurs twice or more in the text."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s,
                                                                                  F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def starts(runs: Column) -> Column:
        """Positions whose run also starts elsewhere: neighbours once the runs are sorted."""
        placed = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        again = lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False))))
        return F.sort_array(F.transform(let(placed, again), lambda x: x["at"]))

    def runs(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(let(hashes, runs), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
        let(starts(r), covered)))


def measures(docs: DataFrame) -> DataFrame:
    """`docs` with a struct `quality` of text statistics; a null text has no words.

    `stop_words_known` is false if no stop word was found and the text is in a
    language without a list: by the column `lang`, if there is one, or as most
    of its letters are not Latin.

    Runs of words are compared by 64-bit hashes within one text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    stop = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    counted = docs.withColumn("quality", let(words(text), lambda w: let(lines, lambda at: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size(at).cast("long").alias("n_lines"),
        (F.size(at) - F.size(F.array_distinct(at))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(at, "")).cast("long").alias("line_chars"),
        (F.length(F.array_join(at, "")) - F.length(F.array_join(F.array_distinct(at), ""))).cast("long")
        .alias("dup_line_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(words(F.lower(text)), stop)).cast("long").alias("stop_words")))))
    q = counted["quality"]
    n = F.greatest(q["n_words"], F.lit(1))
    letters = lambda kind: F.length(F.regexp_replace(text, rf"[^\p{{{kind}}}]+", ""))
    listed = F.coalesce(F.lower(F.substring("lang", 1, 2)).isin(*LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    known = F.when(q["stop_words"] > 0, True).otherwise(listed & (2 * letters("IsLatin") >= letters("L")))
    return counted.withColumn("quality", F.struct(
        F.col("quality.*"), (q["word_chars"] / n).alias("mean_word_chars"),
        (q["n_symbols"] / n).alias("symbols_per_word"),
        (q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1))).alias("dup_line_share"),
        (q["dup_line_chars"] / F.greatest(q["line_chars"], F.lit(1))).alias("dup_char_share"),
        known.alias("stop_words_known")))


def passes(quality: Column, rules=RULES) -> Column:
    """The threshold table as one boolean expression."""
    verdict = F.lit(True)
    for r in rules:
        value, inside = quality[r.measure], F.lit(True)
        if r.low is not None:
            inside = inside & (value >= r.low)
        if r.high is not None:
            inside = inside & (value <= r.high)
        spared = quality["n_words"] < r.from_words
        if r.only:
            spared = spared | ~quality[r.only]
        verdict = verdict & (spared | inside)
    return verdict


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """`docs` with a struct `quality`: the statistics, `base_failed` and `kept`.

    A text fails at the base with fewer than 10 words, or if over 20 % of its
    words lie in five-word runs that repeat. Others are kept if they pass all
    `rules`. One projection, no shuffle; repeated rows are judged alike. A
    column named `quality` in `docs` is replaced.
    """
    out = measures(docs)
    q = out["quality"]
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])
    return out.withColumn("quality", F.struct(F.col("quality.*"), failed.alias("base_failed"), (~failed & passes(q, rules))
                                              .alias("kept")))
