"""Streaming ingest equals the batch result, whatever the batches and across a restart."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq

from contango import schemas
from contango.sources import vendor_csv as V
from contango.streaming import ingest as ST


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def split_downloads(sf_dir: str, folder, parts: int, reverse: bool = False) -> list[str]:
    """Copies the downloads table into `parts` files, as responses would arrive over a run."""
    table = pq.read_table(os.path.join(sf_dir, "downloads.parquet"))
    n = table.num_rows
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    paths = []
    for k, (a, b) in enumerate(bounds):
        p = os.path.join(folder, f"downloads-{k:03d}.parquet")
        paths.append((p, table.slice(a, b - a)))
    return paths


def test_ingest_equals_batch_across_restart(spark, sf001, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    files = split_downloads(sf001, incoming, 3, reverse=True)
    root = str(tmp_path / "ingest")
    for p, t in files[:2]:
        pq.write_table(t, p)
    ST.stream_download_ingest(spark, str(incoming), root)
    pq.write_table(files[2][1], files[2][0])
    got = ST.stream_download_ingest(spark, str(incoming), root)
    batch = V.read_contract_bars(spark.read.schema(schemas.DOWNLOADS).parquet(os.path.join(sf001, "downloads.parquet")))
    assert sorted(map(key, got.collect())) == sorted(map(key, batch.collect()))
    quarantined = sorted(r.fetch_id for r in ST.quarantine_of(spark, root).collect())
    want = sorted(r.fetch_id for r in V.quarantine_downloads(
        spark.read.schema(schemas.DOWNLOADS).parquet(os.path.join(sf001, "downloads.parquet"))).collect())
    assert quarantined == want


def test_newer_file_without_data_lines_empties_the_contract(spark, tmp_path):
    """Made-up responses: a file with one day, then a valid one with a header only, in every order and batching."""
    head = "Date,Open,High,Low,Last,Change,Settle,Volume\n"
    rows = [(1, "AAH2027", dt.datetime(2027, 1, 5, 8), 200, "text/csv", head + "2027-01-04,1,1,1,1,,1,1\n"),
            (2, "AAH2027", dt.datetime(2027, 1, 5, 9), 200, "text/csv", head),
            (3, "AAM2027", dt.datetime(2027, 1, 5, 9), 200, "text/csv", head + "2027-01-04,2,2,2,2,,2,2\n")]
    table = spark.createDataFrame(rows, schemas.DOWNLOADS).toArrow()
    for name, batches in (("one", [[0, 1, 2]]), ("two", [[0, 2], [1]]), ("reversed", [[1], [0, 2]])):
        incoming = tmp_path / name / "incoming"
        incoming.mkdir(parents=True)
        for k, batch in enumerate(batches):
            pq.write_table(table.take(batch), incoming / f"downloads-{k}.parquet")
            got = ST.stream_download_ingest(spark, str(incoming), str(tmp_path / name / "out"))
        assert [r.code for r in got.collect()] == ["AAM2027"], name


def test_responses_in_a_table_of_several_files(spark, tmp_path):
    """Made-up responses, stored as Spark writes a table: a folder of part files."""
    head = "Date,Open,High,Low,Last,Change,Settle,Volume\n"
    rows = [(k, code, dt.datetime(2027, 1, 5, 8), 200, "text/csv", head + f"2027-01-04,{k},1,1,1,,1,1\n")
            for k, code in enumerate(["AAH2027", "AAM2027", "AAU2027"])]
    spark.createDataFrame(rows, schemas.DOWNLOADS).repartition(2).write.parquet(str(tmp_path / "in/downloads.parquet"))
    got = ST.stream_download_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), glob="downloads.parquet")
    assert sorted((r.code, r.open) for r in got.collect()) == [("AAH2027", 0.0), ("AAM2027", 1.0), ("AAU2027", 2.0)]
