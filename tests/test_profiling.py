import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.operators.density import class_densities, pair_densities
from tests.helpers import assert_rows_equal


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(table):
    df = table(
        "x int, constant double, y int",
        (1, 0.1, 1),
        (2, 0.1, 3),
        (4, 0.1, 4),
        (None, 0.1, 9),
    )
    assert_rows_equal(
        profiling.label_correlations(df, ["x", "constant"], "y"),
        [("x", 3, 13 / 14), ("constant", 4, None)],
    )


def test_histogram_includes_max_in_last_bin_and_pads_constant_column_range(table):
    df = table(
        "x int, constant int, empty int", (0, 7, None), (1, 7, None), (3, 7, None)
    )
    specs = {
        name: profiling.HistogramSpec(F.col(name), n_bins)
        for name, n_bins in (("x", 3), ("constant", 2), ("empty", 2))
    }
    expected = [
        ("x", 1, 0.0, 1.0, 1),
        ("x", 2, 1.0, 2.0, 1),
        ("x", 3, 2.0, 3.0, 1),
        ("constant", 1, 6.5, 7.0, 0),
        ("constant", 2, 7.0, 7.5, 3),
    ]
    assert_rows_equal(profiling.histograms(df, specs), expected)


def test_label_rates_include_empty_groups(table):
    df = table("x int, y int", (None, 1), (3, 0))
    assert_rows_equal(
        profiling.label_rate_by_flag(df, F.col("x") > 5, "y"),
        [(True, 0, 0.0, None), (False, 2, 1.0, 0.5)],
    )
    rates_df = profiling.label_rate_by_band(df, F.col("x"), [0, 3, 6], "y")
    assert_rows_equal(rates_df, [(0.0, 3.0, 1, 3.0, 0.0), (3.0, 6.0, 0, None, None)])


def test_density_integrates_to_one_and_skips_zero_variance_class(spark):
    df = spark.range(300).selectExpr(
        "int(id % 2) AS y", "IF(id % 2 = 0, sqrt(id), 1) AS x", "sin(id) AS other"
    )
    curve = class_densities(df, ["x"], "y").toPandas().sort_values("point_no")
    assert set(curve.y) == {0}
    assert curve.density.sum() * np.diff(curve.x).mean() == pytest.approx(1, abs=1e-3)
    assert pair_densities(df, ["x", "other"], "y").groupBy("y").count().collect() == [
        (0, 400)
    ]
