"""The per-document operators against plain Python, over a whole small table and over odd rows made for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from contango.llm import decontaminate, line_dedup, mixture, quality_rules, simhash
from contango.llm.text import count_words
from tests.llm import brute

LINE = "A footer line that several documents share."
QUESTION = " ".join(f"w{i}" for i in range(1, 17))
# Made-up rows: nulls, empty and blank texts, copies, odd white space, letters beyond ASCII, a long text.
ODD = [
    (1, None), (2, ""), (3, " \t\n\x0b"), (4, f"  {LINE}\nÉté À PARIS\n"), (5, f"{LINE.upper()} \r\nown line here\n\n"),
    (6, "one two three"), (7, "one two three"), (8, "ONE TWO  THREE"), (9, "a b c d e f g h i j " * 30),
    (10, f"before, {QUESTION.upper()}! after"), (11, "x " * 70_000 + LINE), (12, "\n".join([LINE, LINE, "short", "short"])),
    (13, "w1-w2 w3 # $ | only a part w1 w2 w3"), (14, "été ÉTÉ naïve 漢字 \U0001F600 " * 4),
    (15, "before " + QUESTION + " and far more words " * 90), (16, "yes no"), (17, "well YES, No maybe"),
]
ITEMS = [(1, QUESTION), (2, "yes no"), (3, "?!"), (4, None), (12, "漢字")]
SCHEMA = "doc_id long, text string, pos int, quality string"


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 7, "q") for r in ODD], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module", params=["odd", "documents"])
def docs(request):
    return request.getfixturevalue(request.param)


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_fingerprints_and_groups(docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    fps = [(i, brute.simhash(t)) for i, t in pairs(docs)]
    named = brute.groups(fps)
    assert got == {i: (f"{fp:016x}", named[i]) for i, fp in fps}


def test_large_buckets_are_compared_by_blocks(spark):
    """Chains of close fingerprints made up for the test are linked whole, however small the blocks are."""
    rng = random.Random(8)
    fps = {0, (1 << 64) - 1}
    for _ in range(12):
        fp = rng.getrandbits(64)
        for _ in range(30):
            fps.add(fp)
            for _ in range(rng.randint(1, 6)):
                fp ^= 1 << rng.randrange(12)
    rows = list(enumerate(sorted(fps)))
    nodes = spark.createDataFrame([(i, fp - (1 << 64) if fp >> 63 else fp) for i, fp in rows], "node long, fp long")
    want = brute.groups(rows)
    for block in (5, 2048):
        root = {i: i for i, _ in rows}
        links = [(r.a, r.b) for r in simhash.near_links(nodes, 4, block).collect()]
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        assert root == want


def test_lines(docs):
    assert sorted(map(tuple, line_dedup.line_report(docs).collect())) == sorted(brute.line_dedup(pairs(docs)))


def test_lines_of_rows_without_an_id(spark):
    """Such rows are documents of their own: one of them keeps a line that only they share, equal texts count once."""
    rows = [(None, f"{LINE}\nfirst"), (None, f"{LINE}\nsecond"), (None, "said in one text only"), (None, "said in one text only"),
            (7, "also with an id"), (None, "also with an id\nthird")]
    left = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in left]
    assert sum(t.startswith(LINE) for t in texts) == 1 and {t.split("\n")[-1] for t in texts} >= {"first", "second"}
    assert texts.count("said in one text only") == 2
    assert {r.text for r in left if r.doc_id == 7} == {"also with an id"} and "third" in texts


def test_frequent_lines_are_dealt_out(spark, odd, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 1)
    monkeypatch.setattr(line_dedup, "TASKS", 3)
    assert sorted(map(tuple, line_dedup.line_report(odd).collect())) == sorted(brute.line_dedup(pairs(odd)))


def test_contamination(spark, docs, sf001):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string").unionByName(
        spark.read.parquet(f"{sf001}/benchmark.parquet").where("item_id >= 20"))
    items = [(r.item_id, r.text) for r in bench.collect()]
    got = {r[0]: tuple(r)[1:6] for r in decontaminate.contamination_report(docs, bench).collect()}
    if docs.count() < 100:
        assert got == {i: brute.contamination(t, items) for i, t in pairs(docs) if len(t or "") < 10_000} | {
            11: got[11]}
        assert got[11][:3] == (70_007, 0, 0)
    else:  # comparing all places is slow, so the longest texts are left to the odd rows
        some = [(i, t) for i, t in pairs(docs) if len(t) < 700]
        assert {i: got[i] for i, _ in some} == {i: brute.contamination(t, items) for i, t in some}


def test_contamination_with_several_automata(spark, odd):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    """Also the stretches are the same, where items overlap and where they only touch."""
    w = lambda a, b: " ".join(f"v{i}" for i in range(a, b + 1))
    bench = bench.unionByName(spark.createDataFrame(
        [(20, w(1, 20)), (21, w(10, 30)), (22, w(31, 50)), (23, w(60, 80))], "item_id long, text string"))
    more = spark.createDataFrame([(50, f"x {w(1, 30)}"), (51, f"é {w(1, 50)}! x {w(60, 80)}")], "doc_id long, text string")
    twice = odd.unionByName(odd).unionByName(more, allowMissingColumns=True)
    columns = ["id", "n_words", "n_hit", "items", "hits", "contaminated"]
    one, many = ([tuple(map(str, r)) for r in decontaminate.contamination(
        decontaminate.find_passages(twice, bench, automaton_bytes=n)).select(columns).collect()] for n in (1 << 20, 9))
    assert sorted(one) == sorted(many)
    assert [len(r.hits) for r in decontaminate.find_passages(more, bench, automaton_bytes=60).orderBy("id").collect()] == [1, 2]


def test_passages_map_to_the_original_text(spark, odd):
    bench = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    found = {r.id: r.hits for r in decontaminate.find_passages(odd, bench).collect()}
    text = dict(ODD)[10]
    assert [text[h.start:h.end] for h in found[10]] == [QUESTION.upper()]


def test_quality_statistics(docs):
    rows = quality_rules.judge(docs.select("doc_id", "text")).select("doc_id", "text", "quality.*").collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == brute.quality(r.text), r.doc_id
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_quality_rules_agree_with_labels(spark, data_root, folder):
    """Documents marked good stay unless they are too short or repeat themselves; most bad ones go."""
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = quality_rules.judge(documents).select("doc_id", "quality.*").join(labels, "doc_id").collect()
    assert all(r.kept for r in rows if r.label == 1 and not r.base_failed)
    bad = [r for r in rows if r.label == 0]
    assert sum(r.kept for r in bad) < 0.1 * len(bad)


def test_stop_words_of_other_languages_and_in_capitals(spark):
    """Only texts in a listed language must have a listed stop word; the texts are made up for the test."""
    say = lambda word: " ".join(f"{word}{i}" for i in range(90))
    rows = [(1, say("слово"), None), (2, say("WORD") + " THE", "en"), (3, say("word"), "en"), (4, say("slowo"), "pl"),
            (5, say("word"), None)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in judged.where("quality.kept").collect()} == {1, 2, 4}


def test_repeated_lines_count_by_their_length(spark):
    """A short line said twice is no fault, a long one is."""
    long, short = " ".join(f"the{i}" for i in range(40)), "a short line"
    rows = [(1, f"{short}\n{long}\n{short}"), (2, f"{long}\n{short}\n{long}")]
    got = {r.doc_id: r.quality for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].dup_line_chars == len(short)
    assert not got[2].kept and got[2].dup_char_share > 0.4


def mixed(docs, **kw):
    return mixture.mix(docs.select(F.col("doc_id").alias("id"), "source", count_words(F.col("text")).alias("size")), **kw)


def test_mix_meets_targets(documents):
    rows = mixed(documents).collect()
    assert len(rows) == documents.count()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed(documents).collect()))
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in rows:
        assert 0 <= r.taken_copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.taken_copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        target[r.source] = r.target
    want = brute_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= min(largest[s], 0.05 * target[s])


def brute_targets(sizes):
    """Shares by weight; what is above three times a size is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


def test_mix_of_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (2, "a", 0), (3, "a", 1000), (None, "b", 10), (4, "c", 1), (5, "é", 0)]
    got = mixture.mix(spark.createDataFrame(rows, "id long, source string, size long")).collect()
    want = brute_targets({None: 10, "a": 1000, "b": 10, "c": 1, "é": 0})
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert len(got) == 6 and all(r.taken_copies <= 3 for r in got)


def test_mix_of_repeated_rows(spark):
    """Equal rows share one number of copies, and together they meet their source's target."""
    rows = [(i, "ab"[i % 2], 10 + i % 7) for i in range(300)] * 3
    got = mixture.mix(spark.createDataFrame(rows, "id long, source string, size long")).collect()
    assert {(r.id, r.source, r.size) for r in got} == set(rows) and len(got) == 300
    for s in "ab":
        mine = [r for r in got if r.source == s]
        assert abs(sum(3 * r.size * r.taken_copies for r in mine) - mine[0].target) <= 3 * 16


def test_deep_reduction_tree(spark, monkeypatch):
    """Many small groups over several levels still meet the expected words."""
    monkeypatch.setattr(mixture, "LEAF", 10)
    monkeypatch.setattr(mixture, "FAN_IN", 4)
    units = spark.range(2000).select("id", F.lit(1).cast("long").alias("part"), (F.col("id") % 90 + 1).alias("size"),
                                     F.lit(1).cast("long").alias("rows"), F.lit(1.3).alias("expected"))
    got = mixture.copies(units).agg(F.sum(F.col("size") * F.col("taken_copies")), F.sum("size"), F.count("*")).first()
    assert abs(got[0] - 1.3 * got[1]) <= 90 and got[2] == 2000


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, line_dedup.line_report, quality_rules.judge,
    lambda d: decontaminate.contamination_report(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: mixed(d.withColumn("source", F.lit("a")))])
def test_empty_table_and_missing_ids(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "one line of text"), (None, "one line of text"), (3, "one line of text"), (None, None)]
    assert run(spark.createDataFrame(rows, "doc_id long, text string")).count() in (3, 4)
