"""DuckDB queries for application table cleaning, encoding and feature engineering."""

from itertools import product

from riskloom.plans.fragments_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_CATEGORICAL_COLUMNS,
    ALL_APPLICATIONS,
    EXTERNAL_SCORE_COLUMNS,
    cells,
    expand_template,
)

_UNPIVOTED_CATEGORIES = cells(
    ALL_APPLICATIONS, "sk_id_curr, origin", APPLICATION_CATEGORICAL_COLUMNS, "VARCHAR"
)
_MEDIANS = expand_template("median(@::DOUBLE) AS @", APPLICATION_NUMERIC_COLUMNS)
_IMPUTED_COLUMNS = expand_template(
    "coalesce(a.@::DOUBLE, learned.@) AS @", APPLICATION_NUMERIC_COLUMNS
)

CLEAN_APPLICATIONS = f"""
WITH a AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed, abs(days_birth) AS days_birth),
           coalesce(days_employed = 365243, false)::INT AS days_employed_anom
    FROM {ALL_APPLICATIONS}
),
learned AS (SELECT {_MEDIANS} FROM a WHERE origin = 'train'),
levels AS {_UNPIVOTED_CATEGORIES},
kept AS (SELECT DISTINCT c, v FROM levels WHERE origin = 'train' QUALIFY v > min(v) OVER (PARTITION BY c)),
lists AS (
    SELECT sk_id_curr, list_sort(list(coalesce(c || '=' || v, c))) AS indicators
    FROM (FROM levels SEMI JOIN kept USING (c, v) UNION ALL FROM levels WHERE v IS NULL)
    GROUP BY ALL
)
SELECT sk_id_curr, origin, target, {_IMPUTED_COLUMNS}, days_employed_anom, coalesce(indicators, []) AS indicators
FROM a LEFT JOIN lists USING (sk_id_curr), learned
"""

_LABEL_ENCODED_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
_INDICATOR_LABELS = expand_template(
    "'@=' || @",
    (
        name
        for name in APPLICATION_CATEGORICAL_COLUMNS
        if name not in _LABEL_ENCODED_COLUMNS
    ),
)

APPLICATION_FEATURES = f"""
WITH a AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed),
           row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS appearance
    FROM {ALL_APPLICATIONS} WHERE code_gender IS DISTINCT FROM 'XNA'
),
codes AS (
    SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY min(appearance)) - 1 AS code
    FROM {cells("a", "appearance", _LABEL_ENCODED_COLUMNS, "VARCHAR")} WHERE v IS NOT NULL GROUP BY c, v
)
SELECT sk_id_curr, target,
       {expand_template("coalesce((SELECT code FROM codes WHERE c = '@' AND v = a.@), -1)::INT AS @", _LABEL_ENCODED_COLUMNS)},
       {expand_template("@", APPLICATION_NUMERIC_COLUMNS)},
       days_employed / nullif(days_birth, 0) AS days_employed_perc,
       amt_income_total / nullif(amt_credit, 0) AS income_credit_perc,
       amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
       amt_annuity / nullif(amt_income_total, 0) AS annuity_income_perc,
       amt_annuity / nullif(amt_credit, 0) AS payment_rate,
       list_sort(list_distinct([{_INDICATOR_LABELS}])) AS indicators
FROM a
"""

ONE_HOT_COMMON_LEVELS = f"""
WITH levels AS {_UNPIVOTED_CATEGORIES},
common AS (SELECT c, v FROM levels WHERE v IS NOT NULL GROUP BY ALL HAVING count(DISTINCT origin) = 2),
lists AS (
    SELECT sk_id_curr, list_sort(list(c || '=' || v)) AS indicators
    FROM levels SEMI JOIN common USING (c, v) GROUP BY ALL
)
SELECT sk_id_curr, origin, target, coalesce(indicators, []) AS indicators,
       (SELECT count(*) FROM common)::INT AS n_indicators
FROM {ALL_APPLICATIONS} LEFT JOIN lists USING (sk_id_curr)
"""

LABEL_ENCODE = f"""
WITH codes AS (
    SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v)::INT - 1 AS code
    FROM (SELECT DISTINCT c, coalesce(v, 'nan') AS v FROM {_UNPIVOTED_CATEGORIES} WHERE origin = 'train')
)
SELECT sk_id_curr, origin, target,
       {expand_template("(SELECT code FROM codes WHERE c = '@' AND v = coalesce(a.@, 'nan')) AS @", APPLICATION_CATEGORICAL_COLUMNS)}
FROM {ALL_APPLICATIONS} AS a
"""

IMPUTE_BY_TYPE = f"""
WITH learned AS (SELECT {_MEDIANS} FROM application_train),
modes AS (
    SELECT c, v FROM {_UNPIVOTED_CATEGORIES} WHERE origin = 'train' AND v IS NOT NULL GROUP BY c, v
    QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) = 1
)
SELECT sk_id_curr, origin, target,
       {expand_template("coalesce(a.@, (SELECT v FROM modes WHERE c = '@')) AS @", APPLICATION_CATEGORICAL_COLUMNS)}, {_IMPUTED_COLUMNS}
FROM {ALL_APPLICATIONS} AS a, learned
"""

SCALE_MINMAX = f"""
WITH low AS (SELECT {expand_template("min(@)::DOUBLE AS @", APPLICATION_NUMERIC_COLUMNS)} FROM application_train),
high AS (SELECT {expand_template("max(@)::DOUBLE AS @", APPLICATION_NUMERIC_COLUMNS)} FROM application_train)
SELECT sk_id_curr, origin, target,
       {expand_template("(a.@ - low.@) / coalesce(nullif(high.@ - low.@, 0), 1) AS @", APPLICATION_NUMERIC_COLUMNS)}
FROM {ALL_APPLICATIONS} AS a, low, high
"""

SCALE_STANDARD = f"""
WITH centre AS (SELECT {expand_template("avg(@) AS @", APPLICATION_NUMERIC_COLUMNS)} FROM application_train),
deviation AS (
    SELECT {expand_template("CASE WHEN min(@) < max(@) THEN stddev_pop(@) ELSE 1 END AS @", APPLICATION_NUMERIC_COLUMNS)}
    FROM application_train
)
SELECT sk_id_curr, origin, target, {expand_template("(a.@ - centre.@) / deviation.@ AS @", APPLICATION_NUMERIC_COLUMNS)}
FROM {ALL_APPLICATIONS} AS a, centre, deviation
"""

_POLYNOMIAL_INPUTS = [*EXTERNAL_SCORE_COLUMNS, "days_birth"]
_EXPONENTS = sorted(
    (powers for powers in product((3, 2, 1, 0), repeat=4) if sum(powers) <= 3), key=sum
)
POLYNOMIAL_TERMS = {
    "poly_"
    + expand_template("@", powers, ""): " * ".join(
        f"pow({name}, {n})" for name, n in zip(_POLYNOMIAL_INPUTS, powers) if n
    )
    or "1"
    for powers in _EXPONENTS
}

POLYNOMIAL_FEATURES = f"""
WITH a AS (SELECT * REPLACE (abs(days_birth) AS days_birth) FROM {ALL_APPLICATIONS}),
learned AS (SELECT {_MEDIANS} FROM a WHERE origin = 'train')
SELECT sk_id_curr, origin, target, {", ".join(f"({expr})::DOUBLE AS {name}" for name, expr in POLYNOMIAL_TERMS.items())}
FROM (SELECT sk_id_curr, origin, target, {_IMPUTED_COLUMNS} FROM a, learned)
"""

DOMAIN_RATIO_FEATURES = f"""
SELECT sk_id_curr, origin, target,
       amt_credit / nullif(amt_income_total, 0) AS credit_income_percent,
       amt_annuity / nullif(amt_income_total, 0) AS annuity_income_percent,
       amt_annuity / nullif(amt_credit, 0) AS credit_term,
       days_employed / nullif(abs(days_birth), 0) AS days_employed_percent
FROM {ALL_APPLICATIONS}
"""
