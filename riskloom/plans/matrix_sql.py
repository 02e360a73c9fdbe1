"""DuckDB queries for the feature matrix and its KS ranking."""

from riskloom.plans import history_sql
from riskloom.plans.applications_sql import APPLICATION_FEATURES
from riskloom.plans.fragments_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    PAY_STATUS_NUMERIC_COLUMNS,
    cells,
    expand_template,
    ks_statistic_sql,
)
from riskloom.plans.ingest_sql import STORED_TABLE_QUERY

_BUREAU_BLOCKS = ["buro", "active", "closed"]
_PREVIOUS_BLOCKS = ["prev", "approved", "refused"]
_STATISTICS_BY_BLOCK = {
    "pos": history_sql.POS_STATISTICS,
    "instal": history_sql.PAYMENT_STATISTICS,
    "cc": history_sql.CARD_STATISTICS,
}
_HISTORY_COLUMNS = {
    **{
        f"{block}_{name}": f"{block}.{name}"
        for block in _BUREAU_BLOCKS
        for name in history_sql.BUREAU_STATISTICS
    },
    **{
        f"{block}_{name}": f"{block}.{name}"
        for block in _PREVIOUS_BLOCKS
        for name in history_sql.PREVIOUS_STATISTICS
    },
    **{
        f"{block}_{name}": f"{block}_{name}"
        for block, names in _STATISTICS_BY_BLOCK.items()
        for name in [*names, "count"]
    },
}
_APPLICATION_COLUMNS = [
    *"code_gender flag_own_car flag_own_realty".split(),
    *APPLICATION_NUMERIC_COLUMNS,
    *"days_employed_perc income_credit_perc income_per_person annuity_income_perc payment_rate".split(),
]

_WIDE_TABLE = f"""(
    WITH credits_by_block AS ({history_sql.BUREAU_FEATURES}),
    earlier_by_block AS ({history_sql.PREVIOUS_APPLICATION_FEATURES})
    SELECT base.*, {", ".join(f"{expr} AS {name}" for name, expr in _HISTORY_COLUMNS.items())},
           {expand_template("@", PAY_STATUS_NUMERIC_COLUMNS)}
    FROM ({APPLICATION_FEATURES}) AS base
    {expand_template("LEFT JOIN (FROM credits_by_block WHERE block = '@') AS @ USING (sk_id_curr)", _BUREAU_BLOCKS, " ")}
    {expand_template("LEFT JOIN (FROM earlier_by_block WHERE block = '@') AS @ USING (sk_id_curr)", _PREVIOUS_BLOCKS, " ")}
    LEFT JOIN ({history_sql.POS_CASH_FEATURES}) USING (sk_id_curr)
    LEFT JOIN ({history_sql.INSTALLMENT_FEATURES}) USING (sk_id_curr)
    LEFT JOIN ({history_sql.CREDIT_CARD_FEATURES}) USING (sk_id_curr)
    LEFT JOIN ({STORED_TABLE_QUERY}) USING (sk_id_curr)
)"""

FEATURE_MATRIX = f"""
SELECT sk_id_curr, target, {expand_template("@", _APPLICATION_COLUMNS)}, indicators,
       [{expand_template("@::DOUBLE", sorted(_HISTORY_COLUMNS))}] AS history, [{expand_template("@", PAY_STATUS_NUMERIC_COLUMNS)}] AS pay_status
FROM {_WIDE_TABLE}
"""

MATRIX_KS_RANKING = f"""
WITH rounded AS (
    SELECT c, round(v, 6) AS v, target
    FROM {cells(_WIDE_TABLE, "target", [*_APPLICATION_COLUMNS, *_HISTORY_COLUMNS, *PAY_STATUS_NUMERIC_COLUMNS])} WHERE target IS NOT NULL
)
SELECT c AS feature, ks, row_number() OVER (ORDER BY gap DESC, c)::INT AS place
FROM {ks_statistic_sql("rounded")} WHERE ks IS NOT NULL QUALIFY place <= 100
"""
