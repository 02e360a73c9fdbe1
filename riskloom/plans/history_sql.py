"""DuckDB queries for the history features. Aggregates are named ``<column>_<statistic>``."""

from collections.abc import Iterable, Mapping

from riskloom.plans.fragments_sql import (
    PREVIOUS_CATEGORICAL_COLUMNS,
    cells,
    expand_template,
)

BUREAU_STATISTICS = """
    days_credit_min days_credit_max days_credit_mean days_credit_var days_credit_enddate_min days_credit_enddate_max
    days_credit_enddate_mean days_credit_update_mean credit_day_overdue_max credit_day_overdue_mean
    amt_credit_max_overdue_mean amt_credit_sum_max amt_credit_sum_mean amt_credit_sum_sum amt_credit_sum_debt_max
    amt_credit_sum_debt_mean amt_credit_sum_debt_sum amt_credit_sum_overdue_mean amt_credit_sum_limit_mean
    amt_credit_sum_limit_sum amt_annuity_max amt_annuity_mean cnt_credit_prolong_sum months_balance_min_min
    months_balance_max_max months_balance_size_mean months_balance_size_sum
""".split()
PREVIOUS_STATISTICS = """
    amt_annuity_min amt_annuity_max amt_annuity_mean amt_application_min amt_application_max amt_application_mean
    amt_credit_min amt_credit_max amt_credit_mean app_credit_perc_min app_credit_perc_max app_credit_perc_mean
    app_credit_perc_var amt_down_payment_min amt_down_payment_max amt_down_payment_mean amt_goods_price_min
    amt_goods_price_max amt_goods_price_mean hour_appr_process_start_min hour_appr_process_start_max
    hour_appr_process_start_mean rate_down_payment_min rate_down_payment_max rate_down_payment_mean days_decision_min
    days_decision_max days_decision_mean cnt_payment_mean cnt_payment_sum
""".split()
POS_STATISTICS = """
    months_balance_max months_balance_mean months_balance_size sk_dpd_max sk_dpd_mean sk_dpd_def_max sk_dpd_def_mean
""".split()
PAYMENT_STATISTICS = """
    num_instalment_version_nunique dpd_max dpd_mean dpd_sum dbd_max dbd_mean dbd_sum payment_perc_max payment_perc_mean
    payment_perc_sum payment_perc_var payment_diff_max payment_diff_mean payment_diff_sum payment_diff_var
    amt_instalment_max amt_instalment_mean amt_instalment_sum amt_payment_min amt_payment_max amt_payment_mean
    amt_payment_sum days_entry_payment_max days_entry_payment_mean days_entry_payment_sum
""".split()
CARD_STATISTICS = expand_template(
    "@_min @_max @_mean @_sum @_var",
    "months_balance amt_balance card_limit amt_drawings cnt_drawings amt_min_due amt_payment sk_dpd sk_dpd_def".split(),
    " ",
).split()

_AGGREGATE_TEMPLATES = {
    "min": "min({0})::DOUBLE",
    "max": "max({0})::DOUBLE",
    "mean": "avg({0})",
    "sum": "coalesce(sum({0}), 0)::DOUBLE",
    "var": "var_samp({0})",
    "size": "count(*)",
    "nunique": "count(DISTINCT {0})",
}


def _aggregates_sql(aggregate_names: Iterable[str], prefix: str = "") -> str:
    parts = (name.rpartition("_") for name in aggregate_names)
    return ", ".join(
        f"{_AGGREGATE_TEMPLATES[stat].format(column)} AS {prefix}{column}_{stat}"
        for column, _, stat in parts
    )


def _filtered_aggregates_sql(
    source: str, aggregate_names: Iterable[str], conditions: Mapping[str, str]
) -> str:
    return " UNION ALL ".join(f"""
        SELECT sk_id_curr, '{feature_group}' AS block, s.* EXCLUDE sk_id_curr
        FROM (SELECT DISTINCT sk_id_curr FROM {source})
        LEFT JOIN (SELECT sk_id_curr, {_aggregates_sql(aggregate_names)} FROM {source} WHERE {condition} GROUP BY 1) AS s
        USING (sk_id_curr)
        """ for feature_group, condition in conditions.items())


_CREDIT_STATUS_FILTERS = {
    "buro": "true",
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}
BUREAU_FEATURES = f"""
WITH months AS (
    SELECT sk_id_bureau, {_aggregates_sql(["months_balance_min", "months_balance_max", "months_balance_size"])}
    FROM bureau_balance GROUP BY 1
),
credits AS (FROM bureau LEFT JOIN months USING (sk_id_bureau))
{_filtered_aggregates_sql("credits", BUREAU_STATISTICS, _CREDIT_STATUS_FILTERS)}
"""

_CONTRACT_STATUS_FILTERS = {
    "prev": "true",
    "approved": "name_contract_status = 'Approved'",
    "refused": "name_contract_status = 'Refused'",
}
PREVIOUS_APPLICATION_FEATURES = f"""
WITH earlier AS (SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_perc FROM previous_application)
{_filtered_aggregates_sql("earlier", PREVIOUS_STATISTICS, _CONTRACT_STATUS_FILTERS)}
"""

POS_CASH_FEATURES = f"""
SELECT sk_id_curr, {_aggregates_sql(POS_STATISTICS, "pos_")}, count(*) AS pos_count FROM pos_cash_balance GROUP BY 1
"""

PAYMENT_DELTAS = """
SELECT *, amt_payment / nullif(amt_instalment, 0) AS payment_perc, amt_instalment - amt_payment AS payment_diff,
       CASE WHEN days_entry_payment > days_instalment THEN days_entry_payment - days_instalment ELSE 0 END AS dpd,
       CASE WHEN days_entry_payment < days_instalment THEN days_instalment - days_entry_payment ELSE 0 END AS dbd
FROM installments_payments
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {_aggregates_sql(PAYMENT_STATISTICS, "instal_")}, count(*) AS instal_count
FROM ({PAYMENT_DELTAS}) GROUP BY 1
"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr, {_aggregates_sql(CARD_STATISTICS, "cc_")}, count(*) AS cc_count FROM credit_card_balance GROUP BY 1
"""

_CATEGORICAL_COLUMNS_BY_TABLE = {
    "bureau": ["credit_active", "credit_currency", "credit_type"],
    "previous_application": PREVIOUS_CATEGORICAL_COLUMNS,
    "pos_cash_balance": ["loan_state"],
}
HISTORY_LEVEL_SHARES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, sk_id_curr, coalesce(c || '=' || v, c) AS indicator_name,
           count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, c) AS share
    FROM {cells(table, "sk_id_curr", columns, "VARCHAR")} GROUP BY sk_id_curr, c, v
    """ for table, columns in _CATEGORICAL_COLUMNS_BY_TABLE.items())

BUREAU_STATE_SHARES = """
WITH per_credit AS (
    SELECT sk_id_curr, sk_id_bureau, loan_state, count(*) / sum(count(*)) OVER (PARTITION BY sk_id_bureau) AS fraction
    FROM bureau JOIN bureau_balance USING (sk_id_bureau) GROUP BY 1, 2, 3
),
sizes AS (SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_credits FROM per_credit GROUP BY 1)
SELECT sk_id_curr, coalesce('loan_state=' || loan_state, 'loan_state') AS indicator_name, n_credits,
       sum(fraction) / n_credits AS share
FROM per_credit JOIN sizes USING (sk_id_curr) GROUP BY 1, 2, 3
"""
