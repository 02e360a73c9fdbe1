"""DuckDB queries for the cohort-imputed tables."""

from collections.abc import Sequence

from riskloom.plans.fragments_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_CATEGORICAL_COLUMNS,
    PREVIOUS_NUMERIC_COLUMNS,
    PREVIOUS_CATEGORICAL_COLUMNS,
    cells,
    correlation,
    expand_template,
)


def _cohort_imputation_sql(
    table: str,
    id_columns: str,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> str:
    dense_levels = expand_template(
        "CASE WHEN 5 * (count(*) OVER () - count(@) OVER ()) < count(*) OVER () THEN @ END",
        categorical_columns,
    )
    return f"""
        SELECT {id_columns}, count(*) OVER alike AS cohort_size, {expand_template("coalesce(@, avg(@) OVER alike) AS @", numeric_columns)}
        FROM (SELECT *, [{dense_levels}] AS cohort FROM {table}) WINDOW alike AS (PARTITION BY cohort)
    """


COHORT_KEYS = f"""
WITH own AS (
    FROM {cells("application_train", "sk_id_curr", APPLICATION_CATEGORICAL_COLUMNS, "VARCHAR")}
    QUALIFY 5 * count(*) FILTER (v IS NULL) OVER (PARTITION BY c) < count(*) OVER (PARTITION BY c)
),
levels AS (SELECT DISTINCT c, list_position({APPLICATION_CATEGORICAL_COLUMNS}, c) AS n, v AS level FROM own WHERE v IS NOT NULL),
digits AS (
    SELECT sk_id_curr, string_agg(CASE WHEN v = level THEN '1' ELSE '0' END, '' ORDER BY n, level) AS joined
    FROM own JOIN levels USING (c) GROUP BY 1
)
SELECT sk_id_curr, coalesce(joined, '') AS cohort_key, count(*) OVER (PARTITION BY joined) AS cohort_size
FROM application_train LEFT JOIN digits USING (sk_id_curr)
"""

COHORT_IMPUTED_APPLICATIONS = _cohort_imputation_sql(
    "application_train",
    "sk_id_curr, target",
    APPLICATION_CATEGORICAL_COLUMNS,
    APPLICATION_NUMERIC_COLUMNS,
)

COHORT_IMPUTED_HISTORY = f"""
FROM (SELECT sk_id_curr, target FROM application_train)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS prev_size,
           {expand_template("avg(@) AS @_mean, min(@) AS @_min, max(@) AS @_max", PREVIOUS_NUMERIC_COLUMNS)}
    FROM ({_cohort_imputation_sql("previous_application", "sk_id_curr", PREVIOUS_CATEGORICAL_COLUMNS, PREVIOUS_NUMERIC_COLUMNS)}) GROUP BY 1
) USING (sk_id_curr)
"""

COHORT_FEATURE_SELECTION = f"""
WITH summary AS (
    SELECT c AS feature, {correlation("v", "target")} AS r,
           median(v) FILTER (target = 0) AS median_repaid, median(v) FILTER (target = 1) AS median_default
    FROM {cells(f"({COHORT_IMPUTED_APPLICATIONS})", "target", APPLICATION_NUMERIC_COLUMNS)} GROUP BY 1
)
FROM summary WHERE r IS NOT NULL
QUALIFY abs(r) > 0.002
    AND least(row_number() OVER (ORDER BY r, feature), row_number() OVER (ORDER BY r DESC, feature DESC)) <= 10
"""
