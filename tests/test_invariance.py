"""Results do not depend on partitioning, and empty or one-row inputs work."""

import os

from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm
from tillroll.plans import jobs


def test_rfm_table_ignores_partitioning(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    clean = jobs.clean_transactions(spark, path)
    a = rfm.rfm_table(clean).collect()
    b = rfm.rfm_table(clean.repartition(13, "Invoice")).collect()
    assert sorted(a) == sorted(b)


def test_audit_deals_many_lines_into_more_parts(spark, data_root):
    """A task of the audit holds no more lines when there are more, and they are shuffled once."""
    raw = jobs.raw_lines(spark, os.path.join(data_root, "sf0.001"))
    parts = -(-raw.count() // 100)
    dealt = cleaning.cleaning_audit(raw, lines_per_task=100)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1 and f", {parts}), REPARTITION_BY_NUM" in plan
    assert sorted(dealt.collect()) == sorted(cleaning.cleaning_audit(raw).collect())


def test_empty_and_single_line_inputs(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    raw = jobs.ingest_workbooks(spark, path)
    empty = raw.limit(0)
    assert cleaning.clean_transactions(empty).count() == 0
    report = cleaning.data_quality_report(cleaning.clean_transactions(empty)).first()
    assert report.total_rows == 0 and report.total_revenue is None
    one = cleaning.clean_transactions(raw).orderBy("InvoiceDate", "Invoice", "StockCode").limit(1)
    table = rfm.rfm_table(one).first()
    assert (table.R_Score, table.F_Score, table.M_Score, table.Recency) == (5, 1, 1, 1)
    assert table.Segment == "Recent Customers"


def test_snapshot_before_purchases_gives_negative_recency(spark, data_root):
    clean = jobs.clean_transactions(spark, os.path.join(data_root, "sf0.001"))
    first = clean.agg(F.min("InvoiceDate")).first()[0]
    m = rfm.rfm_metrics(clean, snapshot=first)
    assert m.filter("Recency < 0").count() > 0


def test_segment_migration_accounts_for_every_customer(spark, data_root):
    clean = jobs.clean_transactions(spark, os.path.join(data_root, "odd"))
    moves = rfm.segment_migration(clean, days=90).collect()
    now = {r.Segment: r["count"] for r in rfm.rfm_table(clean).groupBy("Segment").count().collect()}
    for segment, n in now.items():
        assert sum(m.customers for m in moves if m.to_segment == segment) == n
    latest = clean.agg(F.max("InvoiceDate")).first()[0]
    import datetime as dt

    cut = latest + dt.timedelta(days=1) - dt.timedelta(days=90)
    earlier_customers = clean.filter(F.col("InvoiceDate") < F.lit(cut)).select("CustomerID").distinct().count()
    total = sum(m.customers for m in moves)
    assert total - sum(m.customers for m in moves if m.from_segment == "New") == earlier_customers
