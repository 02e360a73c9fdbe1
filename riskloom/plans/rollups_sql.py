"""DuckDB queries for the full set of history aggregations."""

from riskloom.plans.fragments_sql import (
    PAYMENT_NUMERIC_COLUMNS,
    PREVIOUS_CATEGORICAL_COLUMNS,
    cells,
    expand_template,
)

_STATISTICS = ["count", "mean", "median", "std", "max", "min", "sum"]
_SUMMARY_AGGREGATES = """
    count(v) AS value_count, avg(v) AS value_mean, median(v) AS value_median, stddev_samp(v) AS value_std,
    max(v) AS value_max, min(v) AS value_min, coalesce(sum(v), 0) AS value_sum
"""
_UNPIVOTED_STATISTICS = f"""
    unnest([{expand_template("c || '_@'", _STATISTICS)}]) AS loan_feature, unnest([{expand_template("value_@::DOUBLE", _STATISTICS)}]) AS v
"""

AGG_NUMERIC = f"""
SELECT sk_id_curr, c AS column_name, {_SUMMARY_AGGREGATES}
FROM {cells("installments_payments", "sk_id_curr", PAYMENT_NUMERIC_COLUMNS)} GROUP BY 1, 2
"""

AGG_CATEGORICAL = f"""
SELECT sk_id_curr, c AS column_name, v AS category, count(*) AS occurrences,
       sum(count(*)) OVER (PARTITION BY sk_id_curr, c)::BIGINT AS group_size, occurrences / group_size AS share
FROM {cells("previous_application", "sk_id_curr", PREVIOUS_CATEGORICAL_COLUMNS, "VARCHAR")}
GROUP BY 1, 2, 3 QUALIFY v IS NOT NULL
"""


def _loan_features_sql(table: str, loan_key: str, numeric_columns: list[str]) -> str:
    return f"""
    numbers AS (SELECT {loan_key}, c, {_SUMMARY_AGGREGATES} FROM {cells(table, loan_key, numeric_columns)} GROUP BY 1, 2),
    states AS (
        SELECT {loan_key}, 'loan_state=' || state AS c, count(*) FILTER (loan_state = state) AS k, count(*) AS n
        FROM {table}, (SELECT DISTINCT loan_state AS state FROM {table} WHERE loan_state IS NOT NULL)
        GROUP BY 1, 2
    ),
    loans AS (
        SELECT {loan_key}, {_UNPIVOTED_STATISTICS} FROM numbers
        UNION ALL SELECT {loan_key}, unnest([c || '_sum', c || '_count', c || '_mean']), unnest([k, n, k / n]) FROM states
    )
    """


_MONTHLY_NUMERIC_COLUMNS = [
    "months_balance",
    "cnt_instalment",
    "cnt_instalment_future",
    "sk_dpd",
    "sk_dpd_def",
]
ROLLUP_CLIENT = f"""
WITH {_loan_features_sql("pos_cash_balance", "sk_id_prev", _MONTHLY_NUMERIC_COLUMNS)}
SELECT sk_id_curr, loan_feature, {_SUMMARY_AGGREGATES} FROM pos_cash_balance JOIN loans USING (sk_id_prev) GROUP BY 1, 2
"""

ROLLUP_BUREAU_BALANCE = f"""
WITH {_loan_features_sql("bureau_balance", "sk_id_bureau", ["months_balance"])}
SELECT sk_id_curr, loan_feature, {_SUMMARY_AGGREGATES}
FROM bureau_balance JOIN bureau USING (sk_id_bureau) JOIN loans USING (sk_id_bureau) GROUP BY 1, 2
"""

ROLLUP_CLIENT_BY_LOAN = f"""
WITH numbers AS (
    SELECT sk_id_curr, sk_id_prev, c, {_SUMMARY_AGGREGATES}
    FROM {cells("installments_payments", "sk_id_curr, sk_id_prev", PAYMENT_NUMERIC_COLUMNS)} GROUP BY 1, 2, 3
)
SELECT sk_id_curr, loan_feature, {_SUMMARY_AGGREGATES} FROM (SELECT sk_id_curr, {_UNPIVOTED_STATISTICS} FROM numbers) GROUP BY 1, 2
"""

GROUP_MODE = f"""
WITH best AS (
    SELECT sk_id_curr, c, v FROM {cells("previous_application", "sk_id_curr, sk_id_prev", PREVIOUS_CATEGORICAL_COLUMNS, "VARCHAR")}
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr, c ORDER BY v IS NULL, count(*) DESC, min(sk_id_prev)) = 1
)
SELECT sk_id_curr, {expand_template("max(v) FILTER (c = '@') AS @", PREVIOUS_CATEGORICAL_COLUMNS)} FROM best GROUP BY 1
"""

GROUP_SLOPE = """
WITH filled AS (
    SELECT sk_id_curr, sk_id_prev, coalesce(months_balance, avg(months_balance) OVER card) AS x,
           coalesce(amt_balance, avg(amt_balance) OVER card) AS y
    FROM credit_card_balance WINDOW card AS (PARTITION BY sk_id_curr, sk_id_prev)
)
SELECT sk_id_curr, sk_id_prev, count(*) AS n_rows,
       coalesce(CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END, 0) AS slope
FROM filled GROUP BY 1, 2
"""
