"""DuckDB statements that state what the model-quality and monitoring jobs return."""

# AUC of the saved churn scores, ties counting one half.
ROC_AUC_SQL = """
WITH s AS (SELECT ChurnProb AS p, Churned AS y FROM customer_scores WHERE ChurnProb IS NOT NULL AND Churned IS NOT NULL),
g AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY p),
c AS (SELECT *, sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg * 0.5)) / (sum(pos) * sum(neg)) END::DOUBLE AS auc
FROM c
"""

_COUNTS = """
SELECT count(*) FILTER (WHERE ChurnProb >= 0.5 AND Churned = 1) AS tp,
       count(*) FILTER (WHERE ChurnProb >= 0.5 AND Churned <> 1) AS fp,
       count(*) FILTER (WHERE ChurnProb < 0.5 AND Churned <> 1) AS tn,
       count(*) FILTER (WHERE ChurnProb < 0.5 AND Churned = 1) AS fn
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a})::DOUBLE / ({b}) END"


def _f1(p: str, r: str) -> str:
    return f"CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2 * ({p}) * ({r}) / (({p}) + ({r})) END"


# Per-class report of the saved churn scores at 0.5.
CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS} FROM customer_scores WHERE ChurnProb IS NOT NULL),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, {_f1('p1', 'r1')} AS f1_1, {_f1('p0', 'r0')} AS f1_0, s0 + s1 AS n FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, {_div('tp + tn', 'n')}, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f1_0 * s0 + f1_1 * s1', 'n')}, n FROM f
"""

_ACTUALS = """
SELECT DISTINCT series, try_strptime(ds, '%Y-%m-%d')::DATE AS ds, y_actual, yhat, yhat_lower, yhat_upper, type
FROM forecast_rows
WHERE type = 'actual' AND regexp_matches(ds, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL
"""

# MAPE of fitted values per series.
MAPE_SQL = f"""
WITH a AS ({_ACTUALS}),
u AS (SELECT series, abs((y_actual - yhat) / y_actual) AS e FROM a
      WHERE y_actual IS NOT NULL AND yhat IS NOT NULL AND y_actual <> 0)
SELECT s.series, avg(e) * 100 AS mape, count(e) AS n
FROM (SELECT DISTINCT series FROM forecast_rows) s LEFT JOIN u ON s.series = u.series
GROUP BY s.series
"""

_Z = """
WITH x AS (SELECT *, Recency::DOUBLE AS x1, ln(1 + Frequency::DOUBLE) AS x2, ln(1 + Monetary) AS x3 FROM customer_scores),
st AS (SELECT avg(x1) m1, stddev_pop(x1) s1, avg(x2) m2, stddev_pop(x2) s2, avg(x3) m3, stddev_pop(x3) s3 FROM x),
z AS (SELECT x.*, CASE WHEN s1 > 0 THEN (x1 - m1) / s1 ELSE 0.0 END AS z_recency,
             CASE WHEN s2 > 0 THEN (x2 - m2) / s2 ELSE 0.0 END AS z_log_frequency,
             CASE WHEN s3 > 0 THEN (x3 - m3) / s3 ELSE 0.0 END AS z_log_monetary FROM x, st)
"""

# Standardised clustering features per saved customer row.
CLUSTER_FEATURES_SQL = _Z + "SELECT CustomerID, z_recency, z_log_frequency, z_log_monetary FROM z"

_SIL = _Z + """
, p AS (SELECT row_number() OVER () AS id, Cluster AS k, z_recency AS a1, z_log_frequency AS a2, z_log_monetary AS a3 FROM z),
d AS (SELECT i.id, i.k AS ki, j.k AS kj,
             sqrt((i.a1 - j.a1) ^ 2 + (i.a2 - j.a2) ^ 2 + (i.a3 - j.a3) ^ 2) AS dist
      FROM p i JOIN p j ON i.id <> j.id),
m AS (SELECT id, ki, kj, avg(dist) AS md FROM d GROUP BY id, ki, kj),
s AS (SELECT id, max(CASE WHEN ki = kj THEN md END) AS a, min(CASE WHEN ki <> kj THEN md END) AS b FROM m GROUP BY id),
sc AS (SELECT p.id, CASE WHEN s.a IS NULL THEN 0.0 ELSE (s.b - s.a) / greatest(s.a, s.b) END AS sv
       FROM p LEFT JOIN s ON p.id = s.id)
"""

# Exact mean silhouette of the saved cluster labels.
SILHOUETTE_SQL = _SIL + """
SELECT CASE WHEN (SELECT count(DISTINCT Cluster) FROM customer_scores) >= 2
            THEN round_even(avg(sv) * 10000, 0) / 10000 END AS silhouette FROM sc
"""

# Tracked silhouette row.
TRACKED_SILHOUETTE_SQL = _SIL + """
SELECT 'segmentation_kmeans' AS model, 'silhouette' AS metric, round_even(avg(sv) * 10000, 0) / 10000 AS value
FROM sc HAVING (SELECT count(DISTINCT Cluster) FROM customer_scores) >= 2
"""

# Cluster names by mean spend.
LABEL_CLUSTERS_SQL = """
SELECT Cluster, m AS avg_monetary,
       CASE WHEN r <= 6 THEN ['Champions', 'Loyal Customers', 'Potential Loyalists', 'At-Risk Customers',
                               'Hibernating', 'Lost Customers'][r] ELSE 'Segment ' || r END AS ClusterLabel
FROM (SELECT Cluster, avg(Monetary) AS m, row_number() OVER (ORDER BY avg(Monetary) DESC, Cluster) AS r
      FROM customer_scores GROUP BY Cluster)
"""

# Profile per cluster label.
CLUSTER_SUMMARY_SQL = """
SELECT ClusterLabel, count(*) AS Count, round_even(avg(Recency) * 10, 0) / 10 AS Avg_Recency,
       round_even(avg(Frequency) * 10, 0) / 10 AS Avg_Frequency, round_even(avg(Monetary) * 10, 0) / 10 AS Avg_Monetary
FROM customer_scores GROUP BY ClusterLabel
"""

_SPLIT = """
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY CustomerID NULLS FIRST, Recency NULLS FIRST, Frequency NULLS FIRST,
           Monetary NULLS FIRST, R_Score NULLS FIRST, F_Score NULLS FIRST, M_Score NULLS FIRST,
           RFM_Score NULLS FIRST, RFM_Total NULLS FIRST, Segment NULLS FIRST, Country NULLS FIRST,
           Churned NULLS FIRST, ChurnProb NULLS FIRST, ChurnLabel NULLS FIRST, Cluster NULLS FIRST,
           ClusterLabel NULLS FIRST) AS pos,
         count(*) OVER () AS n
  FROM customer_scores
),
split AS (SELECT *, CASE WHEN pos <= floor(n * 0.7) THEN 'reference' ELSE 'current' END AS side FROM o)
"""

# Baseline and current slices.
REFERENCE_CURRENT_SPLIT_SQL = _SPLIT + "SELECT CustomerID, Recency, Frequency, Monetary, Churned, ChurnProb, side FROM split"

# Monitored numeric columns.
MONITORED_COLUMNS_SQL = """
SELECT column_name AS "column", CAST(ordinal_position AS INTEGER) AS position
FROM (SELECT column_name, row_number() OVER () AS ordinal_position, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM customer_scores))
WHERE data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
  AND column_name NOT IN ('Churned', 'ChurnLabel', 'Cluster', 'R_Score', 'F_Score', 'M_Score')
"""

_LONG = _SPLIT + """
, l AS (
  SELECT 'Recency' AS col, side, Recency::DOUBLE AS value FROM split
  UNION ALL SELECT 'Frequency', side, Frequency::DOUBLE FROM split
  UNION ALL SELECT 'Monetary', side, Monetary FROM split
  UNION ALL SELECT 'RFM_Total', side, RFM_Total::DOUBLE FROM split
  UNION ALL SELECT 'ChurnProb', side, ChurnProb FROM split
),
mc AS (
  SELECT col, side, arg_min(value, (-c, value)) AS most_common
  FROM (SELECT col, side, value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY col, side, value)
  GROUP BY col, side
)
"""

# Per column and side profile.
DATA_QUALITY_PROFILE_SQL = _LONG + """
SELECT l.col AS "column", l.side, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(DISTINCT value) AS "distinct", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max, any_value(mc.most_common) AS most_common
FROM l LEFT JOIN mc ON l.col = mc.col AND l.side = mc.side GROUP BY l.col, l.side
"""

# Confusion matrix and rates per side.
CLASSIFICATION_PERFORMANCE_SQL = _SPLIT + f"""
, c AS ({_COUNTS}, side FROM split WHERE ChurnProb IS NOT NULL GROUP BY side)
SELECT side, tp, fp, tn, fn, {_div('tp + tn', 'tp + fp + tn + fn')} AS accuracy,
       {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
       {_f1(_div('tp', 'tp + fp'), _div('tp', 'tp + fn'))} AS f1
FROM c
"""

# Tracked AUC row.
TRACKED_AUC_SQL = f"""
SELECT 'churn_xgboost' AS model, 'auc_roc' AS metric, round_even(auc * 10000, 0) / 10000 AS value
FROM ({ROC_AUC_SQL}) WHERE auc IS NOT NULL
"""

# Tracked MAPE row of the total series.
TRACKED_MAPE_SQL = f"""
SELECT 'forecasting' AS model, 'mape' AS metric, round_even(avg(abs((y_actual - yhat) / y_actual)) * 100 * 100, 0) / 100 AS value
FROM ({_ACTUALS}) WHERE series = 'TOTAL' AND y_actual IS NOT NULL AND yhat IS NOT NULL AND y_actual <> 0
HAVING count(*) > 0
"""

# Flattened metric history marked against targets.
METRIC_TARGETS_SQL = """
SELECT timestamp, m.model AS model, m.metric AS metric, m.value AS value,
       CASE WHEN m.metric = 'auc_roc' THEN m.value >= 0.80 WHEN m.metric = 'mape' THEN m.value <= 15
            WHEN m.metric = 'silhouette' THEN m.value >= 0.35 ELSE true END AS meets_target
FROM (SELECT timestamp, unnest(metrics) AS m FROM metric_runs)
"""

# Churn flag at 90 days per saved customer row.
CHURN_LABELS_SQL = "SELECT CustomerID, Recency, CAST(Recency >= 90 AS INTEGER) AS churned FROM customer_scores"

# The churn model's feature rows.
CHURN_FEATURES_SQL = """
SELECT CustomerID, Recency::DOUBLE AS Recency, ln(1 + Frequency::DOUBLE) AS log_frequency,
       ln(1 + Monetary) AS log_monetary, R_Score, F_Score, M_Score, RFM_Total, Churned AS label
FROM customer_scores
"""

# The metric history with this run's metrics (run label 2024-07-01T00:00:00), marked against targets.
PERFORMANCE_TRACKING_SQL = f"""
WITH new AS (
  SELECT * FROM ({TRACKED_AUC_SQL})
  UNION ALL SELECT * FROM ({TRACKED_MAPE_SQL})
  UNION ALL SELECT * FROM ({TRACKED_SILHOUETTE_SQL})
),
flat AS (
  SELECT timestamp, m.model AS model, m.metric AS metric, m.value AS value
  FROM (SELECT timestamp, unnest(metrics) AS m FROM metric_runs)
  UNION ALL SELECT '2024-07-01T00:00:00', model, metric, value FROM new
)
SELECT timestamp, model, metric, value,
       CASE WHEN metric = 'auc_roc' THEN value >= 0.80 WHEN metric = 'mape' THEN value <= 15
            WHEN metric = 'silhouette' THEN value >= 0.35 ELSE true END AS meets_target
FROM flat
"""
