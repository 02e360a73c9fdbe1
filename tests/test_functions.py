import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import scalars
from riskloom.functions.names import indicator_names
from riskloom.functions.sql import finite_or_null, literal, quoted
from riskloom.functions.statistics import statistic


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a_b"]), st.none() | st.text("aAb _-énN", max_size=4)
        ),
        unique=True,
    )
)
def test_indicator_names_are_valid_and_unique(levels):
    names = indicator_names(levels, taken=["a_a"])
    assert len({name.lower() for name in [*names, "a_a"]}) == len(levels) + 1
    assert all(re.fullmatch(r"[a-z0-9_]+", name) for name in names)


def test_literals_and_identifiers_round_trip_through_spark_sql(spark):
    constants = [
        "",
        "it's",
        'a"b\\',
        "${env:HOME}",
        "two\nlines",
        "é",
        0.1,
        -1e-300,
        float("inf"),
        7,
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
    assert spark.range(1).selectExpr(f"id AS {quoted('a.`b')}").columns == ["a.`b"]


def test_sentinel_is_replaced_with_null_and_flagged(table):
    df = table("days int", (365243,), (-10,), (None,))
    assert values(df, scalars.sentinel_to_null("days", 365243)) == [None, -10, None]
    assert values(df, scalars.is_sentinel("days", 365243)) == [True, False, False]


def test_non_finite_values_become_null(table):
    df = table("x double", (float("nan"),), (float("-inf"),), (1e308,), (None,))
    assert values(df, F.expr(finite_or_null("x"))) == [None, None, 1e308, None]


def test_ratio_is_null_for_zero_divisor_or_null_operand(table):
    df = table("a double, b double", (1.0, 0.0), (0.0, 0.0), (None, 2.0), (1.0, 4.0))
    assert values(df, scalars.ratios({"q": ("a", "b")})["q"]) == [
        None,
        None,
        None,
        0.25,
    ]


def test_days_late_and_early_are_floored_at_zero(table):
    df = table("due double, paid double", (-10.0, -7.0), (-10.0, -12.0), (-10.0, None))
    assert values(df, scalars.positive_difference("paid", "due")) == [3, 0, 0]
    assert values(df, scalars.positive_difference("due", "paid")) == [0, 2, 0]


def test_bins_are_left_open_and_right_closed(table):
    df = table("days int", (-20 * 365,), (-25 * 365,), (-70 * 365,), (-71 * 365,))
    bins = scalars.right_closed_bin(scalars.days_to_years("days"), range(20, 71, 5))
    assert values(df, bins) == [None, 0, 9, None]


def test_monomials_are_null_only_when_a_factor_is_null(table):
    products = scalars.monomials([F.col("a"), F.col("b")], 2)
    row = (
        table("a double, b double", (3.0, None))
        .withColumns(products)
        .select(*products)
        .first()
    )
    assert row.asDict() == {
        "poly_00": 1,
        "poly_10": 3,
        "poly_01": None,
        "poly_20": 9,
        "poly_11": None,
        "poly_02": None,
    }


def test_format_percent_rounds_half_to_even(table):
    df = table("x double", (0.674,), (1 / 32,), (3 / 32,), (1.0,), (None,))
    assert values(df, scalars.format_percent(F.col("x"))) == [
        "67.40%",
        "3.12%",
        "9.38%",
        "100.00%",
        None,
    ]


def test_unknown_statistic_is_rejected():
    with pytest.raises(ValueError, match="skewness"):
        statistic("skewness", "x")
