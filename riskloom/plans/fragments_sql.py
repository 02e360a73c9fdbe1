"""Column lists and reusable fragments for the DuckDB queries, kept independent of the Spark jobs they validate."""

from collections.abc import Iterable

APPLICATION_CATEGORICAL_COLUMNS = """
    name_contract_type code_gender flag_own_car flag_own_realty name_income_type name_education_type name_family_status
    name_housing_type occupation_type organization_type wall_material segment
""".split()
APPLICATION_NUMERIC_COLUMNS = """
    cnt_children cnt_fam_members amt_income_total amt_credit amt_annuity amt_goods_price days_birth days_employed
    days_registration days_id_publish days_last_phone_change own_car_age region_population region_rating
    hour_appr_process_start ext_source_1 ext_source_2 ext_source_3 building_area building_floors building_age
    building_yard building_parking cnt_circle_seen cnt_circle_default cnt_enquiries_month cnt_enquiries_year
    flag_mobile flag_email flag_address_mismatch flag_document_1 flag_document_2 flag_document_3
""".split()
PREVIOUS_CATEGORICAL_COLUMNS = """
    name_contract_type name_contract_status name_loan_purpose code_reject_reason name_goods_category channel_type
    name_tariff name_companion name_seller_trade weekday_appr_process_start
""".split()
PREVIOUS_NUMERIC_COLUMNS = """
    amt_annuity amt_application amt_credit amt_down_payment amt_goods_price hour_appr_process_start rate_down_payment
    days_decision cnt_payment days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination
""".split()
PAYMENT_NUMERIC_COLUMNS = """
    num_instalment_version num_instalment_number days_instalment days_entry_payment amt_instalment amt_payment
""".split()
PAY_STATUS_NUMERIC_COLUMNS = [
    "pay_score",
    "autopay_share",
    "cnt_reminders",
    "days_last_contact",
]
EXTERNAL_SCORE_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]
PRECOMPUTED_FEATURES = [f"x{number:03d}" for number in range(1, 641)]

ALL_APPLICATIONS = """(
    SELECT 'train' AS origin, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM application_test
)"""


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for every ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def cells(
    table: str, id_columns: str, value_columns: Iterable[str], data_type: str = "DOUBLE"
) -> str:
    """Build an unpivot subquery returning ``id_columns``, the column name ``c`` and its value ``v``, nulls included."""
    value_columns = list(value_columns)
    cast_query = f"SELECT {id_columns}, {expand_template(f'@::{data_type} AS @', value_columns)} FROM {table}"
    return f"(FROM ({cast_query}) UNPIVOT INCLUDE NULLS (v FOR c IN ({expand_template('@', value_columns)})))"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def correlation(a: str, b: str) -> str:
    """Build a Pearson correlation expression over non-null pairs; null if either input is constant on those rows."""
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter} THEN corr({a}, {b}) END"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build an integer division expression that rounds half to even using exact arithmetic."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return f"({quotient} + ({twice_remainder} > ({denominator}) OR {twice_remainder} = ({denominator}) AND {quotient} % 2 = 1)::INT)"


def ks_statistic_sql(source: str) -> str:
    """Build a subquery for the Kolmogorov-Smirnov statistic ``ks`` and its exact numerator ``gap`` per column ``c``.

    ``source`` must be unpivoted and include ``target``.
    """
    return f"""(
        SELECT c, max(abs(upto0 * n1 - upto1 * n0)) AS gap, gap / nullif(max(n0 * n1), 0) AS ks
        FROM (
            SELECT c, sum(k0) OVER running AS upto0, sum(k1) OVER running AS upto1,
                   sum(k0) OVER (PARTITION BY c) AS n0, sum(k1) OVER (PARTITION BY c) AS n1
            FROM (SELECT c, v, sum(1 - target) AS k0, sum(target) AS k1 FROM {source} GROUP BY ALL)
            WINDOW running AS (PARTITION BY c ORDER BY v NULLS LAST)
        )
        GROUP BY c
    )"""


def grouped_auc_sql(group_columns: str, source: str) -> str:
    """Build a subquery for the rank-sum ``auc`` of ``score`` per group and its exact fraction ``wins/pairs``."""
    return f"""(
        SELECT {group_columns}, sum(target * (2 * lowest + tied - 1)) - sum(target) * (sum(target) + 1) AS wins,
               2 * sum(target) * sum(1 - target) AS pairs, wins / nullif(pairs, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score) AS lowest,
                   count(*) OVER (PARTITION BY {group_columns}, score) AS tied
            FROM {source} WHERE score IS NOT NULL
        )
        GROUP BY {group_columns}
    )"""
