"""Removal of repeated strings against a plain version that looks up every string of 50 bytes."""

import random

import pytest

from contango.llm import repeats, suffix_dedup
from tests.llm import brute
from tests.llm.test_documents import ODD


def report(df):
    return sorted(map(tuple, suffix_dedup.repeat_report(df).collect()))


def test_merge_of_front_coded_runs():
    rng = random.Random(3)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted({bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(12))}) for _ in range(k)]
        got = list(repeats.merge_runs([repeats.front_code(r) for r in runs]))
        assert [key for _, key, _ in got] == sorted(key for r in runs for key in r)
        assert all(n == repeats.common(a[1], b[1]) for a, b in zip(got, got[1:]) for n in [b[0]])


def test_merge_looks_at_each_key_once(monkeypatch):
    runs = [repeats.front_code([b"%06d" % i for i in range(r, 6400, 64)]) for r in range(64)]
    calls, common = [], repeats.common
    monkeypatch.setattr(repeats, "common", lambda *a: calls.append(a) or common(*a))
    assert len(list(repeats.merge_runs(runs))) == 6400 >= len(calls)


def made_texts():
    """Made-up texts: copies with edits, shared passages, repeated letters, all lengths around 50 bytes."""
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    base, passage = text(900), text(130)
    out = [base, base, base[:400] + "X" + base[401:], base[100:] + base[:100], "a" * 300, "a" * 120, "ab" * 90, None, ""]
    out += [text(200) + passage + text(150) for _ in range(6)] + [passage[:n] for n in (40, 45, 48, 50, 52, 60)]
    out += [base[i:i + 60] for i in range(0, 200, 7)]
    order = list(range(len(out)))
    rng.shuffle(order)
    return [(i, out[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [100, 1 << 20])
@pytest.mark.parametrize("frequent", [1, 4, suffix_dedup.FREQUENT])
def test_made_texts(spark, block, frequent):
    rows = made_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, brute.sha(bytes(r.kept)))
                 for r in suffix_dedup.remove_repeats(df, block_bytes=block, frequent=frequent).collect())
    assert got == sorted(brute.repeated_bytes(rows))


def test_odd_rows(spark):
    assert report(spark.createDataFrame(ODD, "doc_id long, text string")) == sorted(brute.repeated_bytes(ODD))


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert report(docs) == sorted(brute.repeated_bytes([(r.doc_id, r.text) for r in docs.collect()]))


def test_empty_table_and_missing_ids(spark):
    assert report(spark.createDataFrame([], "doc_id long, text string")) == []
    rows = [(None, "x" * 60), (None, "x" * 60), (4, "x" * 60)]
    got = suffix_dedup.repeat_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 60), (0, 60), (4, 0)]
