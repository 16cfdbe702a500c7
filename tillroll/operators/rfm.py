"""Customer value: recency, frequency and monetary (RFM) metrics, scores and segments.

Two scoring schemes are offered.  The rank scheme (default) bins each metric by
the customer's rank into quintiles and names nine segments from R and F.  The
value scheme bins Recency by quintile edges of the values themselves, so equal
recency always scores the same, names six compact segments and adds average
order value, items per order and main country.

Scale notes: metrics are one aggregation keyed by customer (partial
aggregation runs map-side, so a customer holding a large share of lines does
not make a hot reducer input).  Ranks are exact and global but computed by
range partitioning (``global_row_number``), never by a single-task window.
Scalars such as the snapshot and the customer count are one-row frames joined
by broadcast; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    MONEY, days_between_floor,
    money_sum,
    quintile_bin,
    round_half_even,
    scalar_row,
)
from tillroll.functions.ranking import ranks_by_columns
from tillroll.sources.tables import cut_lineage

log = logging.getLogger(__name__)

def _valid(c: Column) -> Column:
    return c.between(1, 5)


def rfm_metrics(clean: DataFrame, snapshot=None) -> DataFrame:
    """Recency (whole days to the snapshot, floored), Frequency and Monetary per customer.

    ``snapshot`` defaults to the latest invoice time plus one day.  It is
    derived from the per-customer table (each customer's latest purchase), so
    the line table is scanned once.  Lines after an explicit snapshot still
    count.
    """
    per_customer = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("Invoice").alias("Frequency"),
        money_sum("TotalPrice").alias("Monetary"),
    )
    if snapshot is None:
        snap = per_customer.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
        with_snap = per_customer.withColumns(scalar_row(snap))
    else:
        with_snap = per_customer.withColumn("_snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    return with_snap.select(
        "CustomerID",
        days_between_floor("_last", "_snapshot").alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        "Monetary",
    )


def metrics_then_and_now(clean: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Customer metrics as they were ``days`` days before the latest snapshot, and at it.

    The earlier ones come from earlier lines alone.  The later table holds every
    customer and tells by ``known`` whether it had bought before the cutoff, and by
    ``invoices_since`` how often it did from the cutoff on.
    """
    latest = scalar_row(clean.agg((F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("s")))["s"]
    cutoff = latest - F.expr(f"INTERVAL {int(days)} DAYS")
    earlier = F.col("InvoiceDate") < cutoff
    sides = clean.groupBy("CustomerID").agg(
        F.coalesce(F.bool_or(earlier), F.lit(False)).alias("known"),
        F.count_distinct(F.when(~earlier, F.col("Invoice"))).alias("invoices_since"),
    )
    then = rfm_metrics(clean.filter(earlier), snapshot=cutoff)
    return cut_lineage(then), cut_lineage(rfm_metrics(clean, snapshot=latest).join(sides, "CustomerID"))


def _with_count(df: DataFrame) -> DataFrame:
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return df.withColumns(scalar_row(n))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores from each customer's rank (ties broken by CustomerID as text).

    R_Score is reversed so recent customers score high.  Ranks use the exact
    Monetary values.  The metrics are checkpointed first: the ranks, the
    customer count and the final join all read them.
    """
    metrics = cut_lineage(metrics)
    n = metrics.agg(F.count(F.lit(1)).alias("_n"))
    ranked = (
        ranks_by_columns(metrics, "CustomerID", ["Recency", "Frequency", "Monetary"])
        .withColumns(scalar_row(n))
        .withColumnsRenamed({"_r_Recency": "_r_R", "_r_Frequency": "_r_F", "_r_Monetary": "_r_M"})
    )
    scored = ranked.withColumns(
        {
            "R_Score": (F.lit(6) - quintile_bin("_r_R", "_n")).cast("int"),
            "F_Score": quintile_bin("_r_F", "_n"),
            "M_Score": quintile_bin("_r_M", "_n"),
        }
    )
    return _finish_scores(scored).drop("_r_R", "_r_F", "_r_M", "_n")


def _finish_scores(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "RFM_Score": F.concat(
                F.col("R_Score").cast("string"), F.col("F_Score").cast("string"),
                F.col("M_Score").cast("string"),
            ),
            "RFM_Total": (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int"),
        }
    )


def recency_edges(metrics: DataFrame) -> DataFrame:
    """One row: the 20th, 40th, 60th and 80th percentiles of Recency, interpolated.

    Exact ``percentile`` keeps a count per distinct value; Recency is a day
    count, so that map stays small however many customers there are.
    """
    return metrics.agg(
        F.percentile(F.col("Recency").cast("double"), [0.2, 0.4, 0.6, 0.8]).alias("_edges")
    )


def rfm_scores_by_value(metrics: DataFrame) -> DataFrame:
    """R_Score = 5 − number of Recency edges strictly below the value; F and M by rank."""
    metrics = cut_lineage(metrics)
    edges = recency_edges(metrics)
    base = _with_count(metrics).withColumns(scalar_row(edges))
    below = sum(
        (F.when(F.element_at("_edges", i) < F.col("Recency"), 1).otherwise(0) for i in range(1, 5)),
        F.lit(0),
    )
    ranked = ranks_by_columns(base, "CustomerID", ["Frequency", "Monetary"]).withColumnsRenamed(
        {"_r_Frequency": "_r_F", "_r_Monetary": "_r_M"}
    ).withColumn("R_Score", (F.lit(5) - below).cast("int"))
    scored = ranked.withColumns(
        {"F_Score": quintile_bin("_r_F", "_n"), "M_Score": quintile_bin("_r_M", "_n")}
    )
    return _finish_scores(scored).drop("_r_F", "_r_M", "_n", "_edges")


def segment_from_grid(r: str | Column = "R_Score", f: str | Column = "F_Score") -> Column:
    """Nine-segment name from R then F; scores outside 1–5 give null."""
    R = F.col(r) if isinstance(r, str) else r
    Fs = F.col(f) if isinstance(f, str) else f
    ok = _valid(R) & _valid(Fs)
    seg = (
        F.when(R >= 4, F.when(Fs >= 4, "Champions").when(Fs == 3, "Loyal Customers")
               .otherwise("Recent Customers"))
        .when(R == 3, F.when(Fs >= 3, "Loyal Customers").otherwise("Potential Loyalists"))
        .when(R == 2, F.when(Fs == 1, "About to Sleep").otherwise("Customers Needing Attention"))
        .otherwise(F.when(Fs >= 4, "Cant Lose Them").when(Fs == 3, "At Risk").otherwise("Hibernating"))
    )
    return F.when(ok, seg)


def segment_compact(r="R_Score", f="F_Score", m="M_Score") -> Column:
    """Six compact labels, first matching rule wins."""
    R, Fs, M = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    return (
        F.when((R >= 4) & (Fs >= 4) & (M >= 4), "Champions")
        .when((R >= 3) & (Fs >= 3), "Loyal")
        .when((R >= 3) & (Fs <= 2), "Potential Loyal")
        .when((R <= 2) & (Fs >= 3), "At-Risk")
        .when((R <= 2) & (Fs <= 2), "Lost")
        .otherwise("Other")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("Segment", segment_from_grid())


def rfm_segments_compact(scores: DataFrame) -> DataFrame:
    return scores.withColumn("Segment", segment_compact())


def customer_features(clean: DataFrame) -> DataFrame:
    """Average invoice value and items per invoice, and the main country, per customer.

    Invoice totals are a partial aggregate keyed by (customer, invoice); the
    main country comes from per-(customer, country) line counts, the most
    lines winning and ties going to the smallest text.
    """
    invoices = clean.groupBy("CustomerID", "Invoice").agg(
        F.sum(F.col("TotalPrice").cast(MONEY)).alias("_t"),
        F.sum("Quantity").alias("_q"),
    )
    per_customer = invoices.groupBy("CustomerID").agg(
        round_half_even(F.avg("_t").cast("double"), 2).alias("AvgOrderValue"),
        round_half_even(F.avg(F.col("_q").cast("double")), 1).alias("AvgItemsPerOrder"),
    )
    country = (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("CustomerID")
        .agg(
            F.min_by("Country", F.struct((-F.col("_lines")).alias("a"), F.col("Country").alias("b")))
            .alias("Country")
        )
    )
    return per_customer.join(country, "CustomerID", "left")


RFM_TABLE_COLUMNS = [
    "CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score",
    "RFM_Total", "Segment",
]


def rfm_table(clean: DataFrame, snapshot=None) -> DataFrame:
    """Rank-scheme customer table: metrics, quintile scores and nine segments."""
    m = rfm_metrics(clean, snapshot)
    scored = rfm_scores(m)
    return rfm_segments(scored).select(*RFM_TABLE_COLUMNS)


def rfm_table_by_value(clean: DataFrame, snapshot=None) -> DataFrame:
    """Value-scheme customer table with compact segments and customer features."""
    m = rfm_metrics(clean, snapshot).withColumn("Monetary", round_half_even("Monetary", 2))
    scored = rfm_segments_compact(rfm_scores_by_value(m))
    feats = customer_features(clean)
    return scored.join(feats, "CustomerID", "left").select(
        "CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score",
        "RFM_Score", "RFM_Total", "Segment", "AvgOrderValue", "AvgItemsPerOrder", "Country",
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers and share per non-null segment (shares sum to 1)."""
    counts = customers.filter(F.col("Segment").isNotNull()).groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = counts.agg(F.sum("customers").alias("_all"))
    return counts.withColumns(scalar_row(total)).select(
        "Segment", "customers", (F.col("customers") / F.col("_all")).alias("share")
    )


def rfm_summary(customers: DataFrame) -> DataFrame:
    """Mean and median recency, mean and max frequency and spend."""
    return customers.agg(
        F.avg(F.col("Recency").cast("double")).alias("mean_recency"),
        F.percentile(F.col("Recency").cast("double"), 0.5).alias("median_recency"),
        F.avg(F.col("Frequency").cast("double")).alias("mean_frequency"),
        F.max("Frequency").cast("bigint").alias("max_frequency"),
        F.avg("Monetary").alias("mean_monetary"),
        F.max("Monetary").alias("max_monetary"),
    )


def segment_churn_matrix(customers: DataFrame) -> DataFrame:
    """Per (Segment, ClusterLabel): customers, mean churn score, churn rate, high-risk count."""
    return customers.groupBy("Segment", "ClusterLabel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("ChurnProb").alias("avg_churn_prob"),
        F.avg(F.col("Churned").cast("double")).alias("churn_rate"),
        F.count_if(F.col("ChurnProb") >= 0.7).alias("high_risk"),
    )


def country_segments(table: DataFrame, features: DataFrame) -> DataFrame:
    """Customers, share and revenue per (main country, segment)."""
    joined = table.select("CustomerID", "Segment", "Monetary").join(
        features.select("CustomerID", "Country"), "CustomerID", "left"
    )
    counts = joined.groupBy("Country", "Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("Monetary").cast(MONEY)).alias("_rev"),
    )
    totals = counts.groupBy("Country").agg(F.sum("customers").alias("_all")).withColumnRenamed(
        "Country", "_country"
    )
    return (
        counts.join(totals, counts["Country"].eqNullSafe(F.col("_country")))
        .select(
            "Country", "Segment", "customers",
            (F.col("customers") / F.col("_all")).alias("share"),
            round_half_even(F.col("_rev").cast("double"), 2).alias("revenue"),
        )
    )


def log_segments(table: DataFrame) -> None:
    """Log customers per segment (one row per segment)."""
    for row in table.groupBy("Segment").count().orderBy("Segment").collect():
        log.info("segment %s: %s customers", row.Segment, row["count"])


def segment_migration(clean: DataFrame, days: int = 90) -> DataFrame:
    """Customers moving between segments over the last ``days`` days.

    The later table scores every customer at the usual snapshot (latest
    invoice time plus one day); the earlier one scores the lines before
    ``days`` days earlier at that earlier snapshot.  Customers with no earlier
    line come from 'New'.  One row per (from_segment, to_segment) pair that
    occurs.  Both snapshots are scalar subqueries over the lines.
    """
    latest = clean.agg((F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("s"))
    later = scalar_row(latest)["s"]
    earlier = later - F.expr(f"INTERVAL {int(days)} DAYS")
    before = rfm_table(clean.filter(F.col("InvoiceDate") < earlier), snapshot=earlier).select(
        "CustomerID", F.col("Segment").alias("from_segment")
    )
    now = rfm_table(clean, snapshot=later).select("CustomerID", F.col("Segment").alias("to_segment"))
    moves = now.join(before, "CustomerID", "left").select(
        F.coalesce(F.col("from_segment"), F.lit("New")).alias("from_segment"), "to_segment"
    )
    return moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: who still buys, and for how much, in each later month.

    Every cohort has a row for each month up to the latest one with a sale, quiet months too.
    """
    month = F.trunc("InvoiceDate", "month")
    spent = clean.groupBy("CustomerID", month.alias("_month")).agg(F.sum(F.col("TotalPrice").cast(MONEY)).alias("_spent"))
    spent = spent.withColumn("_first", F.min("_month").over(Window.partitionBy("CustomerID")))
    active = cut_lineage(spent.groupBy("_first", "_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_spent").alias("_revenue")
    ))
    latest = active.agg(F.max("_month").alias("_latest"))
    cohorts = active.filter(F.col("_first") == F.col("_month")).select("_first", F.col("active_customers").alias("cohort_size"))
    grid = cohorts.withColumns(scalar_row(latest)).select(
        "_first", "cohort_size", F.explode(F.expr("sequence(_first, _latest, INTERVAL 1 MONTH)")).alias("_month")
    )
    seen = F.coalesce(F.col("active_customers"), F.lit(0))
    return grid.join(active, ["_first", "_month"], "left").select(
        F.date_format("_first", "yyyy-MM").alias("cohort"),
        F.round(F.months_between("_month", "_first")).cast("int").alias("months_since"),
        "cohort_size",
        seen.alias("active_customers"),
        (seen / F.col("cohort_size")).alias("retention"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
