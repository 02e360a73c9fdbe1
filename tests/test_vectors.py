"""Tests for assembling feature columns into vectors."""

from riskloom.models.vectors import MISSING_SENTINEL, Vectorize
from riskloom.operators.cleaning import Clip
from tests.helpers import get_physical_plan


def test_vectorizes_wide_clipped_rows_without_interpreted_lambda(table):
    feature_cols = [f"x{i}" for i in range(600)]
    values = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        1e300,
        -7.0,
        0.0,
        0.5,
    ] * 75
    df = table(
        ", ".join(f"{name} double" for name in feature_cols), values
    ).repartition(2, "x7")
    features_df = (
        Vectorize(feature_cols)
        .transform(Clip(dict.fromkeys(feature_cols[8:], [-1.0, 1.0])).transform(df))
        .select("features")
    )
    expected = (
        [MISSING_SENTINEL] * 5
        + [-7, 0, 0.5]
        + ([MISSING_SENTINEL] * 4 + [1, -1, 0, 0.5]) * 74
    )
    assert [row.features.toArray().tolist() for row in features_df.collect()] == [
        expected
    ]
    assert "lambdafunction" not in get_physical_plan(features_df)
