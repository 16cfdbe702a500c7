"""Results that dirty input must not spoil; expected values are worked out by hand."""

import os
from datetime import datetime

from tillroll.operators import inventory, timeseries
from tillroll.plans import jobs
from tillroll.sources.tables import input_signature

CLEAN = (
    "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "Country string, Date date, TotalPrice double"
)


def lines(spark):
    day = datetime(2022, 3, 1, 9)
    rows = [
        ("1", None, "lost label", 5, day, "France", day.date(), 500.0),
        ("1", "A", "mug", 1, day, "Spain", day.date(), 3.0),
        ("2", "B", "pen", 2, day, "Spain", day.date(), 2.0),
    ]
    return spark.createDataFrame(rows, CLEAN)


def test_lines_without_a_code(spark):
    top = timeseries.sku_daily_sales(lines(spark), top_n=2).collect()
    assert {(r.StockCode, r.y) for r in top} == {("A", 3.0), ("B", 2.0)}
    facts = {r.StockCode: tuple(r)[1:] for r in inventory.sku_metadata(lines(spark)).collect()}
    assert facts[None] == ("lost label", "France", 500.0) and facts["A"] == ("mug", "Spain", 3.0)
    report = {r.StockCode: r for r in inventory.inventory_table(lines(spark)).collect()}
    assert report[None].total_revenue == 500.0 and report[None].primary_country == "France"


def test_rolling_mean_rounds_the_double(spark):
    # 100 times the double 1.09 / 2 lies just above 54.5, so it rounds up; in whole cents it would round to even.
    rows = [(datetime(2022, 1, d).date(), y) for d, y in ((1, 0.55), (2, 0.54), (3, 0.0))]
    got = timeseries.rolling_features(spark.createDataFrame(rows, "ds date, y double"), windows=[7]).orderBy("ds").collect()
    assert got[2].roll_mean_7d == 0.55


def raw_tables(spark, folder, rows):
    names = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]
    tail = "source_file string, sheet_name string, row_num bigint, loaded_at timestamp"
    for table, own in (("invoice_lines", {}), ("archive_lines", {"Price": "UnitPrice", "CustomerID": "Customer_ID"})):
        schema = ", ".join(f"{own.get(n, n)} string" for n in names) + ", " + tail
        data = [(*r, "f", "s", i, datetime(2022, 1, 9)) for i, r in enumerate(rows)] if not own else []
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{table}.parquet")


def test_no_line_survives_cleaning(spark, tmp_path):
    raw_tables(spark, tmp_path, [])
    assert jobs.clean_transactions(spark, str(tmp_path)).count() == 0
    assert jobs.overview_kpis(spark, str(tmp_path)).first().revenue == 0


def test_a_huge_quantity_does_not_stop_the_sums(spark, tmp_path):
    line = ("1", "1000123", "MUG", "99999999999999999", "2022-01-05 10:00:00", "2.5", "1", "France")
    raw_tables(spark, tmp_path, [line])
    assert jobs.overview_kpis(spark, str(tmp_path)).first().revenue > 2e17
    assert jobs.rfm_table(spark, str(tmp_path)).count() == 1


def test_a_replaced_file_of_equal_size_is_noticed(spark, tmp_path):
    (tmp_path / "t" / "part=1").mkdir(parents=True)
    file = tmp_path / "t" / "part=1" / "x"
    file.write_text("one")
    before = input_signature(spark, [str(tmp_path / "t")])
    assert before == input_signature(spark, [str(tmp_path / "t")])
    os.utime(file, (1, 1))
    assert before != input_signature(spark, [str(tmp_path / "t")])
