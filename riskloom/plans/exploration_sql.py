"""DuckDB queries for the exploratory reports."""

from collections.abc import Sequence

from riskloom.plans.applications_sql import (
    DOMAIN_RATIO_FEATURES,
    POLYNOMIAL_FEATURES,
    POLYNOMIAL_TERMS,
)
from riskloom.plans.fragments_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_CATEGORICAL_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    EXTERNAL_SCORE_COLUMNS,
    cells,
    correlation,
    expand_template,
    divide_half_even,
)

_MISSING_COUNTS = """(
    FROM (SELECT '@' AS table_name, count(*) AS n, count(*) - count(COLUMNS(*)) FROM @)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n))))
)"""
_PROFILED_TABLES = [
    "application_train",
    "bureau",
    "previous_application",
    "installments_payments",
]

MISSING_PROFILE = f"""
SELECT table_name, column_name, n_missing, {divide_half_even("1000 * n_missing", "n")} / 10 AS missing_percent,
       row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS place
FROM ({expand_template(_MISSING_COUNTS, _PROFILED_TABLES, " UNION ALL ")}) WHERE n_missing > 0
"""

MISSING_THRESHOLD_CURVE = f"""
WITH gaps AS {expand_template(_MISSING_COUNTS, ["application_train"])},
steps AS (SELECT row_number() OVER ()::INT - 1 AS step_no, count(*) OVER () AS m FROM gaps)
SELECT step_no, step_no / m AS threshold, count(*) FILTER (n_missing * m < step_no * greatest(n, 1))::INT AS n_columns
FROM steps, gaps GROUP BY 1, 2
"""

_NUMERIC_COLUMNS_BY_TABLE = {
    "application_train": ["target", *APPLICATION_NUMERIC_COLUMNS],
    "installments_payments": PAYMENT_NUMERIC_COLUMNS,
}
DESCRIBE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, c AS column_name, count(v) AS value_count, avg(v) AS value_mean,
           stddev_samp(v) AS value_std, min(v) AS value_min, quantile_cont(v, 0.25) AS q25, median(v) AS q50,
           quantile_cont(v, 0.75) AS q75, max(v) AS value_max
    FROM {cells(table, "sk_id_curr", columns)} GROUP BY c
    """ for table, columns in _NUMERIC_COLUMNS_BY_TABLE.items())

HISTOGRAMS = """
WITH doubled AS (
    SELECT 'days_employed' AS series, 2 * days_employed::BIGINT AS v, 10 AS bins, 1 AS unit FROM application_train
    UNION ALL SELECT 'days_employed_real', 2 * days_employed, 10, 1 FROM application_train WHERE days_employed < 365243
    UNION ALL SELECT 'age_years', 2 * abs(days_birth), 25, 365 FROM application_train
),
spans AS (
    SELECT series, bins, unit, unit * (min(v) = max(v))::INT AS margin, min(v) - margin AS low, max(v) + margin AS high,
           unnest(range(1, bins + 1))::INT AS bin_no
    FROM doubled WHERE v IS NOT NULL GROUP BY 1, 2, 3
)
SELECT series, bin_no, (low + (high - low) * (bin_no - 1) / bins) / (2 * unit) AS lower_edge,
       (low + (high - low) * bin_no / bins) / (2 * unit) AS upper_edge,
       count(v) FILTER (least((v - low) * bins // (high - low) + 1, bins) = bin_no) AS n_rows
FROM spans JOIN doubled USING (series, bins, unit) GROUP BY 1, 2, 3, 4
"""

VALUE_COUNTS = f"""
SELECT c AS column_name, v AS category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v)::INT AS place
FROM (
    FROM {cells("application_train", "sk_id_curr", ["target", *APPLICATION_CATEGORICAL_COLUMNS], "VARCHAR")}
    UNION ALL FROM {cells("bureau_balance", "sk_id_bureau", ["loan_state"], "VARCHAR")}
)
WHERE v IS NOT NULL GROUP BY c, v
"""

ANOMALY_TARGET_RATE = """
SELECT anomalous, count(target) AS n_rows, coalesce(n_rows / nullif(sum(n_rows) OVER (), 0), 0) AS share,
       avg(target) AS default_rate
FROM (VALUES (true), (false)) AS sides(anomalous)
LEFT JOIN application_train ON coalesce(days_employed = 365243, false) = anomalous GROUP BY 1
"""

_WITH_AGE = "(SELECT *, abs(days_birth) / 365 AS age_years FROM application_train)"

AGE_BAND_TARGET_RATE = f"""
SELECT low::INT AS age_from, low::INT + 5 AS age_to, count(target) AS n_rows, avg(age_years) AS mean_age,
       avg(target) AS default_rate
FROM range(20, 70, 5) AS bands(low) LEFT JOIN {_WITH_AGE} ON age_years > low AND age_years <= low + 5 GROUP BY low
"""

TARGET_CORRELATION = f"""
SELECT *, CASE WHEN r IS NOT NULL THEN row_number() OVER (ORDER BY r NULLS LAST, feature) END::INT AS place,
       coalesce(place <= 15, false) AS among_lowest, coalesce(place > count(r) OVER () - 15, false) AS among_highest
FROM (
    SELECT c AS feature, count(v) AS n_rows, {correlation("v", "target")} AS r
    FROM {cells("application_train", "target", APPLICATION_NUMERIC_COLUMNS)} GROUP BY 1
)
"""

CORRELATION_MATRIX = f"""
WITH aged AS (SELECT * REPLACE (abs(days_birth) AS days_birth) FROM application_train),
sides AS {cells("aged", "sk_id_curr", ["target", *EXTERNAL_SCORE_COLUMNS, "days_birth"])}
SELECT a.c AS column_a, b.c AS column_b, count(a.v + b.v) AS n_rows, {correlation("a.v", "b.v")} AS r
FROM sides AS a JOIN sides AS b USING (sk_id_curr) GROUP BY 1, 2
"""

POLYNOMIAL_CORRELATION_EXTREMES = f"""
SELECT *, row_number() OVER (ORDER BY r, feature)::INT AS place
FROM (
    SELECT c AS feature, {correlation("v", "target")} AS r
    FROM {cells(f"({POLYNOMIAL_FEATURES})", "target", POLYNOMIAL_TERMS)} GROUP BY 1
)
WHERE r IS NOT NULL QUALIFY place <= 10 OR place > count(*) OVER () - 5
"""


def _density_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
        WITH present AS (FROM {cells(table, "target", columns)} WHERE v IS NOT NULL AND target IS NOT NULL),
        spreads AS (
            SELECT c, target, stddev_samp(v) * pow(count(*), -1 / 5) AS h, min(v) AS low, max(v) AS high
            FROM present GROUP BY 1, 2 HAVING low < high
        ),
        grid AS (SELECT *, low - 3 * h + (high - low + 6 * h) * n / 99 AS x FROM spreads, range(100) AS points(n))
        SELECT c AS feature, target, n::INT AS point_no, h AS bandwidth, x,
               avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
        FROM grid JOIN present USING (c, target) GROUP BY ALL
    """


DENSITY_BY_CLASS = _density_sql(_WITH_AGE, [*EXTERNAL_SCORE_COLUMNS, "age_years"])

RATIO_DENSITY_BY_CLASS = _density_sql(
    f"({DOMAIN_RATIO_FEATURES})",
    [
        "credit_income_percent",
        "annuity_income_percent",
        "credit_term",
        "days_employed_percent",
    ],
)

PAIR_DENSITY = f"""
WITH present AS (
    FROM {cells(_WITH_AGE, "sk_id_curr, target", [*EXTERNAL_SCORE_COLUMNS, "age_years"])}
    QUALIFY count(v) OVER (PARTITION BY sk_id_curr) = 4
),
spreads AS (
    SELECT c, target, stddev_samp(v) * pow(count(*), -1 / 6) AS h, min(v) AS low, max(v) AS high
    FROM present GROUP BY 1, 2 HAVING low < high
),
kernels AS (
    SELECT sk_id_curr, c, target, n::INT AS n, low + (high - low) * n / 19 AS x,
           exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())) AS kernel
    FROM present JOIN spreads USING (c, target), range(20) AS points(n)
)
SELECT a.c AS feature_a, b.c AS feature_b, a.target, a.n AS point_a, b.n AS point_b, a.x AS x_a, b.x AS x_b,
       CASE WHEN avg(a.kernel * b.kernel) < 1e-12 THEN 0 ELSE avg(a.kernel * b.kernel) END AS density
FROM kernels AS a JOIN kernels AS b ON a.sk_id_curr = b.sk_id_curr AND a.c < b.c GROUP BY ALL
"""
