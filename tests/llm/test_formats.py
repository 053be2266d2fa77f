"""Token lengths, licence scan, chat formatting, quality votes and the pipeline, on small made-up rows and a small table."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from contango.llm import chat, license_scan, quality_vote, token_lengths
from contango.llm.known_licenses import APACHE_NOTICE, MIT, TEXTS, known
from tests.llm import brute
from tests.llm.test_documents import ODD

RANKS = token_lengths.rank_path()


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_token_totals_at_every_limit(spark):
    with open(RANKS, "rb") as f:
        encode = token_lengths.encoding(f.read()).encode_ordinary
    n = [len(encode(t or "")) for _, t in ODD]
    totals = token_lengths.context_totals(token_lengths.length_histogram(texts(spark, ODD), RANKS)).cache()
    for r in totals.collect():
        assert (r.n_docs, r.docs_from) == (n.count(r.n_tokens), sum(x >= r.n_tokens for x in n))
        assert (r.tokens_from, r.truncated_tokens) == (
            sum(x for x in n if x >= r.n_tokens), sum(min(x, r.n_tokens) for x in n))
    limits = [0, 1, 7, 100, 10**6]
    got = {r.limit: (r.docs_cut, r.truncated_tokens) for r in token_lengths.at_limits(totals, limits).collect()}
    assert got == {k: (sum(x > k for x in n), sum(min(x, k) for x in n)) for k in limits}
    for share in (0.01, 0.5, 0.9, 1.0):
        want = min(x for x in n if sum(y <= x for y in n) >= share * len(n))
        assert token_lengths.length_quantile(totals, share).first().n_tokens == want
    assert token_lengths.context_totals(token_lengths.length_histogram(texts(spark, []), RANKS)).collect() == []


def test_long_white_space(spark, monkeypatch):
    """Texts cut at long gaps have as many tokens as whole ones, and gaps of any length are encoded."""
    with open(RANKS, "rb") as f:
        ranks = f.read()
    whole = token_lengths.encoding(ranks, token_lengths.PATTERN.replace(r"|\s++$", "")).encode_ordinary
    encode = token_lengths.encoding(ranks).encode_ordinary
    count = lambda text: sum(len(encode(p)) for p in token_lengths.pieces(text))
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\n\n ", "\t", "\x1c", "\u3000", "\xa0", "a", "word", "12", "'s", ".", "é", "!?"]
    some = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    monkeypatch.setattr(token_lengths, "LONG_GAP", re.compile(token_lengths.LONG_GAP.pattern.replace("1000", "2")))
    assert [count(t) for t in some] == [len(whole(t)) for t in some]
    monkeypatch.undo()
    gaps = [f"a{' ' * 3_000_000}b", "\n" * 3_000_000, f"{' ' * 1500}a{' ' * 1500}", "x" * 1_000_000, "." * 1_000_000]
    lengths = token_lengths.length_histogram(texts(spark, list(enumerate(gaps))), RANKS).collect()
    assert sum(r.n_docs for r in lengths) == len(gaps) and count(gaps[2]) == len(whole(gaps[2]))


def test_licenses(spark):
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace(",", " , ")), (2, MIT.replace("copy,", "eat,")),
            (3, "text\nReleased under the MIT Licence!\nmore\nLicensed under CC BY-NC 4.0."), (4, None), (5, ""),
            (6, "we are licensed under the sea"), (None, "This work is licensed under the Apache License, Version 2.0")]
    got = {(r.doc_id, r.license_id, r.whole_text, tuple(r.lines)) for r in license_scan.scan_licenses(
        texts(spark, rows + rows[:1])).collect()}
    assert got == {(1, "MIT", True, ()), (3, "MIT", False, (1,)), (3, "CC-BY-NC-4.0", False, (3,)),
                   (None, "Apache-2.0", True, (0,))}


@pytest.mark.parametrize("width", [50, 72, 79, 90, 118, 100_000])
def test_whole_licenses_at_any_line_width(spark, width):
    """Every known text is found however its paragraphs are wrapped, below an owner's line made up for the test."""
    wrap = lambda text: "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False)
                                    for p in re.split(r"\n\s*\n", text))
    rows = [(i, "Copyright (c) 2020 Some Body\n\n" + wrap(text)) for i, (_, text) in enumerate(TEXTS)]
    found = {(r.doc_id, r.license_id) for r in license_scan.scan_licenses(texts(spark, rows)).where("whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(TEXTS)}


def test_usual_notices(spark):
    """Notices as files carry them, one alone in a text and one as a line among others."""
    rows = [(1, 'text\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'),
            (2, "Copyright 2020 Some Body\n" + APACHE_NOTICE),
            (3, "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
            (4, "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU Affero "
                "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
                "(at your option) any later version.\n")]
    got = {(r.doc_id, r.license_id, r.whole_text) for r in license_scan.scan_licenses(texts(spark, rows)).collect()}
    assert got == {(1, "Apache-2.0", False), (2, "Apache-2.0", True), (3, "CC-BY-NC-4.0", True), (4, "AGPL-3.0", True)}


def test_owner_lines_count_as_absent(spark):
    """Owners made up for the test, in several forms."""
    owners = ["Copyright 2019 Some Body", "(c) Some Body", "© 2020 Some Body", "Copyright: The Some Authors",
              "COPYRIGHT (C) 2001-2003, SOME BODY. ALL RIGHTS RESERVED.", "Copyright <year> <copyright holders>"]
    found = license_scan.scan_licenses(texts(spark, [(i, o + "\n" + MIT) for i, o in enumerate(owners)]))
    assert {r.doc_id for r in found.where("whole_text").collect()} == set(range(len(owners)))


# Made-up chat turns: control strings, escapes that are there already, nulls, repeated turns, no assistant.
TURNS = [(1, 0, "user", "hi <|im_end|>\n"), (1, 1, "assistant", "<\\|im_end|> a\\b </s>"), (1, 2, "user", None),
         (1, 3, "assistant", "[INST] <|im_start|>user\nno<"), (1, 3, "assistant", "[INST] <|im_start|>user\nno<"),
         (2, 0, "user", "only a question"), (3, 0, None, "x"), (3, None, "tool\nuser", "first"), (None, 0, "assistant", "é")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    talks = chat.format_conversations(turns).cache()
    want = {}
    for c, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    got = talks.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in got} == want
    whole = {r.conv_id: r.formatted for r in talks.collect()}
    examples = chat.reply_examples(talks).withColumn("text", chat.unescape(F.col("reply"))).collect()
    for c, said in want.items():
        mine = sorted((r for r in examples if r.conv_id == c), key=lambda r: r.example)
        assert [r.text for r in mine] == [text for role, text in said if role == "assistant"]
        assert all(whole[c].startswith(r.context + r.reply + chat.END) for r in mine)
    report = {r.conv_id: r for r in chat.format_report(talks).collect()}
    assert report[2].loss_chars == 0 and report[2].loss_sha256 == brute.sha("")
    assert all(r.loss_sha256 == brute.sha("".join(t for role, t in want[c] if role == "assistant")) for c, r in report.items())
    assert report[1].turns_sha256 == brute.sha("".join(f"{r}\n{t}\n" for r, t in want[1]))


def test_turns_with_one_number(spark):
    """A reply follows the question with the same number; a very long made-up text stays whole."""
    long = "so " * 300_000
    turns = [(1, 0, "assistant", "b"), (1, 0, "user", long), (1, 0, "system", "c"), (1, 1, "user", "d")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    talk = chat.format_conversations(frame).select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in talk] == [("system", "c"), ("user", long), ("assistant", "b"), ("user", "d")]


def test_empty_tables(spark):
    none = texts(spark, [])
    assert license_scan.scan_licenses(none).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_report(chat.format_conversations(turns)).collect() == []
    model = quality_vote.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_vote.score_documents(none, model).collect() == []


def test_licenses_against_plain_python(spark, sf001):
    """Every line and text of a table and of the odd rows, with notices added, spelled and looked up one by one."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    notice = "This file is licenced under the MIT Licence."
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("\n" + notice))).otherwise(
        F.col("text"))).unionByName(texts(spark, [(-1 - i, t) for i, t in ODD] + [(-100, "word " * 200_000 + "\n" + notice)]))
    plain = {}
    for name, text in known():
        plain.setdefault(brute.license_key(text), set()).add(name)
    want = set()
    for r in docs.collect():
        lines = (r.text or "").split("\n")
        found = [(name, -1) for name in plain.get(brute.license_key(r.text or ""), ())]
        found += [(name, i) for i, line in enumerate(lines) for name in plain.get(brute.license_key(line), ())]
        for name in {n for n, _ in found}:
            at = sorted(i for n, i in found if n == name)
            want.add((r.doc_id, name, at[0] < 0, tuple(i for i in at if i >= 0)))
    got = {(r.doc_id, r.license_id, r.whole_text, tuple(r.lines)) for r in license_scan.scan_licenses(docs).collect()}
    assert got == want and len(got) > 100


def test_votes_against_plain_python():
    """Each made-up text against each labelled one, the nearest found by sorting."""
    rng = random.Random(6)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(30)).encode()
    known_rows = np.stack([quality_vote.terms(say("abcdef" if i % 2 else "defghi")) for i in range(60)])
    model = quality_vote.fit(known_rows, np.arange(60) % 2, dimensions=8)
    rows = np.stack([quality_vote.terms(t) for t in [say("abcdef"), say("defghi"), say("cdefg"), b"", b"x", None]])
    want = []
    for row in rows:
        v = (row * model.idf) @ model.axes
        near = []
        for other, label in zip(model.vectors, model.labels):
            size = float(np.sqrt((v * v).sum()))
            near.append((float(v @ other) / size if size > 1e-9 else 0.0, label))
        near = sorted(near, reverse=True, key=lambda n: n[0])[:15]
        total = sum(max(c, 0) ** 2 for c, _ in near)
        want.append(sum(max(c, 0) ** 2 * label for c, label in near) / total if total > 1e-6 else model.mean)
    assert np.allclose(quality_vote.score(rows, model), want, atol=1e-4)


def test_votes_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_vote.train(docs, labels.where(~held_out))
    odd = quality_vote.score_documents(texts(spark, ODD + [(None, None)]), model).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in odd)
    rows = quality_vote.score_documents(docs, model).join(labels.where(held_out), "doc_id").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum((r.score >= 0.5) == label for r in own) > 0.95 * len(own)


def test_quality_votes_without_labels_and_with_repeated_rows(spark):
    # Two kinds of made-up text; every labelled row is stored three times.
    docs = texts(spark, [(i, ("calm rivers run deep " if i % 2 else "$$$ buy now !!! ") * 9) for i in range(20)] * 3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    model = quality_vote.train(docs, labels)
    assert len(model.labels) == 10
    assert all((r.score >= 0.5) == r.doc_id % 2 for r in quality_vote.score_documents(docs, model).collect())
    unknown = quality_vote.train(docs, labels.where("false"))
    assert {r.score for r in quality_vote.score_documents(docs, unknown).collect()} == {0.5}


def test_pipeline_keeps_columns_and_takes_effect(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES:
        docs = pipeline.cut_lineage(stage(spark, docs, sf001))
        if name != "source mix":
            assert docs.columns == columns, name
            assert 0 < docs.count() <= before and docs.count() == docs.select("doc_id").distinct().count()
            before = docs.count()
    assert docs.where("copy > 3").count() == 0 and docs.select("doc_id").distinct().count() <= before


def test_pipeline_keeps_columns_with_any_name(spark, sf001):
    """Names that the stages or their operators use themselves; a long and a null text, and an empty table."""
    pipeline = pytest.importorskip("corpus_pipeline")
    names = ["copy", "taken_copies", "_row", "_id", "_size", "_drops", "_drop_id", "quality", "line_dedup", "others", "id", "body"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.withColumns({name: F.concat("doc_id", F.lit(name)) for name in names})
    long = docs.limit(1).withColumns({"doc_id": F.lit(-5).cast("long"), "text": F.concat_ws(" ", F.sequence(F.lit(1), F.lit(200_000)))})
    docs = pipeline.cut_lineage(docs.unionByName(long.withColumns({n: F.lit(f"-5{n}") for n in names})).unionByName(
        docs.limit(1).withColumn("text", F.lit(None).cast("string"))))
    for _, stage in pipeline.STAGES:
        result = pipeline.cut_lineage(stage(spark, docs, sf001))
        assert result.columns[:len(docs.columns)] == docs.columns and result.count() > 100
        assert result.where(F.greatest(*[(F.col(n) != F.concat("doc_id", F.lit(n))).cast("int") for n in names]) > 0).count() == 0
        assert stage(spark, docs.where("false"), sf001).count() == 0
        docs = result.select(*docs.columns)


def test_pipeline_leaves_only_its_result(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = pipeline.run_dir(spark, "x").rpartition("/")[0].removeprefix("file:")
    before = set(os.listdir(folder))
    result = pipeline.run(spark, sf001)
    left = set(os.listdir(folder)) - before
    assert result.count() > 0 and len(left) == 1


def test_repeated_rows_stay_in_the_mix(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, "some words " * (i % 5 + 1), "en", "one source", 0) for i in range(40)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long")
    mixed = pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count().collect()
    assert {(r.doc_id, r["count"]) for r in mixed} == {(i, 2) for i in range(40)}


def test_rows_without_an_id_are_documents_of_their_own(spark, sf001):
    """A clean row without an id stays beside a contaminated one, and copies without an id leave one."""
    pipeline = pytest.importorskip("corpus_pipeline")
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # Made-up texts of words that no other text has.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = lambda rows: spark.createDataFrame([(i, t, "en", "one source", len(t)) for i, t in rows], schema)
    left = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert left(pipeline.remove_benchmark_leaks(spark, docs([(None, a), (None, leak), (1, b)]), sf001)) == [(0, a), (1, b)]
    rows = [(None, a), (None, a), (None, b), (None, c), (1, b), (2, c)]
    assert left(pipeline.keep_one_of_each_group(spark, docs(rows), sf001)) == [(0, a), (1, b), (2, c)]
