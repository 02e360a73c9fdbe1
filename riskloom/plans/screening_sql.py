"""DuckDB queries for screening and preprocessing the precomputed features."""

from riskloom.plans.fragments_sql import (
    PRECOMPUTED_FEATURES,
    cells,
    correlation,
    finite_or_null,
    divide_half_even,
    ks_statistic_sql,
)

_TRAIN_TEST_FEATURES = """(
    SELECT 'train' AS origin, * FROM features_train_revised
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM features_test_revised
)"""
_UNPIVOTED_FEATURES = f"""(
    SELECT * REPLACE ({finite_or_null("v")} AS v) FROM {cells(_TRAIN_TEST_FEATURES, "sk_id_curr, origin, target", PRECOMPUTED_FEATURES)}
)"""
_TRAIN_FEATURES = f"(FROM {_UNPIVOTED_FEATURES} WHERE origin = 'train')"
_CLIPPED_FEATURES = f"""(
    SELECT sk_id_curr, origin, target, c, CASE WHEN v < low THEN low WHEN v > high THEN high ELSE v END AS v
    FROM {_UNPIVOTED_FEATURES}
    JOIN (SELECT c, quantile_cont(v, 0.005) AS low, quantile_cont(v, 0.995) AS high FROM {_TRAIN_FEATURES} GROUP BY c) USING (c)
)"""

CHECK_NO_MISSING = f"""
SELECT origin, count(DISTINCT sk_id_curr) AS n_rows, count(c) - count(v) AS n_missing_cells,
       count(DISTINCT sk_id_curr) FILTER (v IS NULL) AS n_incomplete_rows,
       count(DISTINCT c) FILTER (v IS NULL) AS n_incomplete_features, n_missing_cells = 0 AS passed
FROM (VALUES ('train'), ('test')) AS origins(origin) LEFT JOIN {_UNPIVOTED_FEATURES} USING (origin) GROUP BY 1
"""

WINSORIZE_FEATURES = f"SELECT sk_id_curr, origin, target, list(v ORDER BY c) AS features FROM {_CLIPPED_FEATURES} GROUP BY ALL"

STANDARDIZED_TOP_FEATURES = f"""
WITH clipped AS {_CLIPPED_FEATURES},
train AS (FROM clipped WHERE origin = 'train'),
best AS (SELECT c FROM {ks_statistic_sql("train")} ORDER BY gap DESC, c LIMIT 600),
medians AS (
    SELECT c, median(v) AS middle FROM train SEMI JOIN best USING (c) GROUP BY c
    HAVING {divide_half_even("1000 * (count(*) - count(v))", "count(*)")} <= 600
),
filled AS (SELECT * REPLACE (coalesce(v, middle) AS v) FROM clipped JOIN medians USING (c)),
scales AS (
    SELECT c, CASE WHEN min(v) < max(v) THEN avg(v) ELSE min(v) END AS mean,
           CASE WHEN min(v) < max(v) THEN stddev_pop(v) ELSE 1 END AS deviation
    FROM filled WHERE origin = 'train' GROUP BY c
)
SELECT sk_id_curr, origin, target, count(*)::INT AS n_features, list((v - mean) / deviation ORDER BY c) AS features
FROM filled JOIN scales USING (c) GROUP BY ALL
"""

KS_SCORES = f"""
WITH train AS {_TRAIN_FEATURES}, present AS (FROM train WHERE v IS NOT NULL)
SELECT c AS feature, whole.ks, valued.ks AS ks_present, row_number() OVER (ORDER BY whole.gap DESC, c)::INT AS place
FROM {ks_statistic_sql("train")} AS whole LEFT JOIN {ks_statistic_sql("present")} AS valued USING (c)
"""

FEATURE_TARGET_SUMMARY = f"""
SELECT c AS feature, count(v) AS n_rows, {correlation("v", "target")} AS r,
       median(v) FILTER (target = 0) AS median_repaid, median(v) FILTER (target = 1) AS median_default
FROM {_TRAIN_FEATURES} GROUP BY 1
"""

DROP_SPARSE_COLUMNS = f"""
WITH gaps AS (
    SELECT c, greatest(count(*) FILTER (origin = 'train'), 1) AS n_train,
           greatest(count(*) FILTER (origin = 'test'), 1) AS n_test,
           count(*) FILTER (origin = 'train' AND v IS NULL) AS k_train,
           count(*) FILTER (origin = 'test' AND v IS NULL) AS k_test
    FROM {_UNPIVOTED_FEATURES} GROUP BY c
)
SELECT c AS feature, 100 * k_train / n_train AS train_percent, 100 * k_test / n_test AS test_percent,
       10 * k_train <= 9 * n_train AND 10 * k_test <= 9 * n_test AS kept_either,
       {divide_half_even("1000 * k_train", "n_train")} <= 600 AS kept_train, 5 * k_train < n_train AS kept_dense
FROM gaps
"""

DROP_DUPLICATE_COLUMNS = f"""
WITH contents AS (
    SELECT c, list(CASE WHEN NOT isnan(v) THEN v + 0 END ORDER BY sk_id_curr) AS content
    FROM {cells("features_train_revised", "sk_id_curr", PRECOMPUTED_FEATURES)} GROUP BY c
)
SELECT c AS feature, min(c) OVER (PARTITION BY content) AS same_as, same_as = c AS kept FROM contents
"""
