"""DuckDB queries for table ingestion and type downcasting."""

from riskloom.plans.fragments_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_CATEGORICAL_COLUMNS,
    ALL_APPLICATIONS,
    PAY_STATUS_NUMERIC_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    PREVIOUS_NUMERIC_COLUMNS,
    PREVIOUS_CATEGORICAL_COLUMNS,
    expand_template,
    finite_or_null,
)

CSV_CHECKPOINT = "SELECT * FROM application_train"

STORED_TABLE_QUERY = f"""
SELECT sk_id_curr, origin, target, {expand_template(finite_or_null("@") + " AS @", PAY_STATUS_NUMERIC_COLUMNS)}
FROM {ALL_APPLICATIONS} LEFT JOIN (SELECT DISTINCT * FROM user_behaviour_pay_status) USING (sk_id_curr)
"""

_NUMERIC_TYPE_TEMPLATE = """
    CASE WHEN count(@) = count(*) AND count(DISTINCT @) = 2 AND min(@) = 0 AND max(@) = 1 THEN 'boolean'
         WHEN typeof(min(@)) = 'DOUBLE' THEN 'float' ELSE 'int' END
"""
_TYPE_BY_ROLE = {
    "key": "CASE WHEN min(@) < -2147483648 OR max(@) > 2147483647 THEN 'bigint' ELSE 'int' END",
    "label": _NUMERIC_TYPE_TEMPLATE,
    "categorical": "CASE WHEN count(DISTINCT @) < count(*) THEN 'category' ELSE 'string' END",
    "numeric": _NUMERIC_TYPE_TEMPLATE,
}
_COLUMNS_BY_ROLE = {
    "application_train": (
        ["sk_id_curr"],
        ["target"],
        APPLICATION_CATEGORICAL_COLUMNS,
        APPLICATION_NUMERIC_COLUMNS,
    ),
    "previous_application": (
        ["sk_id_prev", "sk_id_curr"],
        [],
        PREVIOUS_CATEGORICAL_COLUMNS,
        PREVIOUS_NUMERIC_COLUMNS,
    ),
    "installments_payments": (
        ["sk_id_prev", "sk_id_curr"],
        [],
        [],
        PAYMENT_NUMERIC_COLUMNS,
    ),
}
NARROW_TYPES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest([{expand_template("'@'", columns)}]) AS column_name, '{role}' AS column_role,
           unnest([{expand_template(type_template, columns)}]) AS narrow_type
    FROM {table}
    """
    for table, column_groups in _COLUMNS_BY_ROLE.items()
    for (role, type_template), columns in zip(_TYPE_BY_ROLE.items(), column_groups)
    if columns
)
