"""Readers of the vendor file layouts: the instrument list CSV and per-contract vendor files."""

import datetime as dt
import math
from contango.sources import tables as T


def test_instrument_csv_keeps_list_order(spark, tmp_path):
    # A small instrument list in the CSV layout, made up for the test.
    text = ("Futures Symbol,Exchange,Name,Hold Roll Cycle,Priced Roll Cycle,CME Months,Start Year\r\n"
            "ZR,NXY,Pacific  Crude ,FGHJK,FGHJKMNQUVXZ,FGHJKMNQUVXZ,2023\r\n"
            "A,NXC,Café Lumber,HMUZ,HMUZ,HMUZ,2004\r\n"
            "AA,,Coastal Ethanol,,HKNUZ,HKNUZ,2016\r\n")
    path = tmp_path / "instruments.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = T.read_instruments(spark, str(path), format="csv").orderBy("ordinal").collect()
    assert [(r.symbol, r.ordinal) for r in rows] == [("ZR", 0), ("A", 1), ("AA", 2)]
    assert rows[0].name == "Pacific  Crude " and rows[1].name == "Café Lumber"
    assert rows[2].exchange is None and rows[2].start_year == 2016


def test_vendor_files_bind_by_position(spark, tmp_path):
    # Two vendor files with different open-interest headers, made up for the test.
    root = tmp_path / "futures"
    (root / "AA" / "daily").mkdir(parents=True)
    (root / "AA" / "daily" / "AAH2027.csv").write_text(
        "Date,Open,High,Low,Last,Change,Settle,Volume,Prev. Day Open Interest\r\n"
        "2026-01-02,1.5,2,1,,,1.75,0,10\r\n2026-01-05,NaN,2,1,1.5,0.25,1.5,3,12\r\n")
    (root / "AA" / "daily" / "AAM2027.csv").write_text(
        "Date,Open,High,Low,Last,Change,Settle,Volume\n2026-01-02,1,2,1,1.5,,1.5,4\n")
    rows = T.read_vendor_files(spark, str(root)).orderBy("code", "trade_date").collect()
    assert [(r.code, str(r.trade_date)) for r in rows] == [
        ("AAH2027", "2026-01-02"), ("AAH2027", "2026-01-05"), ("AAM2027", "2026-01-02")]
    assert rows[0].open_interest == 10.0 and rows[0].last is None and rows[0].settle == 1.75
    assert math.isnan(rows[1].open) and rows[1].open_interest == 12.0
    assert rows[2].open_interest is None and rows[2].volume == 4.0

    only = T.read_vendor_files(spark, str(root), symbols=["AA"]).count()
    assert only == 3
    assert T.read_vendor_files(spark, str(root), symbols=["ZZ", "AA"]).select("code").distinct().count() == 2


def test_cut_off_or_wrong_vendor_files_give_no_bars(spark, tmp_path):
    # Files made up for the test: one ends in mid-line, one holds a number no file should, one is in order.
    folder = tmp_path / "AA" / "daily"
    folder.mkdir(parents=True)
    head = "Date,Open,High,Low,Last,Change,Settle,Volume\n"
    (folder / "AAH2027.csv").write_text(head + "2026-01-02,1,2,1,1.5,,1.5,4\n2026-01-0")
    (folder / "AAM2027.csv").write_text(head + "2026-01-02,1d,2,1,1.5,,1.5,4\n")
    (folder / "AAU2027.csv").write_text(head + "2026-01-02,-.5,2e0,1,NaN,,1.5,4\n")
    assert [r.code for r in T.read_vendor_files(spark, str(tmp_path)).collect()] == ["AAU2027"]


def test_catalog_csv_columns_go_by_name(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text("to_date,code,name,from_date,refreshed_at,description\n"
                    "2027-01-05,AAH2027,Coastal Ethanol,2026-01-22,2027-01-06 04:29:01,none\n")
    row = T.read_catalog(spark, str(path), format="csv").first()
    assert (row.code, str(row.to_date)) == ("AAH2027", "2027-01-05")


def test_catalog_csv_with_multiline_descriptions(spark, tmp_path):
    # A catalog extract with quoted, multi-line HTML descriptions, made up for the test.
    text = ('code,name,description,refreshed_at,from_date,to_date\n'
            'AAH2027,"Coastal Ethanol, March 2027, AAH2027","<p>Line one,\nline ""two""</p>",'
            '2027-01-06 04:29:01,2026-01-22,2027-01-05\n'
            'AA3,"Coastal Ethanol continuous",,2027-01-06 04:29:01,2020-01-02,\n')
    path = tmp_path / "catalog.csv"
    path.write_text(text)
    full = T.read_catalog_table(spark, str(path), format="csv").orderBy("code").collect()
    assert [r.code for r in full] == ["AA3", "AAH2027"]
    assert full[1].description == '<p>Line one,\nline "two"</p>'
    assert full[0].to_date is None and str(full[1].to_date) == "2027-01-05"
    assert T.read_catalog(spark, str(path), format="csv").columns == ["code", "to_date"]
