"""Test column encoding, imputation, scaling, alignment and pruning."""

import pytest
from pyspark.ml import PipelineModel
from riskloom.operators.cleaning import Clip, Fill, Scale
from riskloom.operators.columns import (
    align_common,
    align_to_train,
    column_groups,
    split_labelled,
    union_train_test,
)
from riskloom.operators.encoding import MAX_LEVELS, OneHot, learn_levels
from riskloom.operators.narrowing import downcast_columns, infer_downcast_types
from tests.helpers import assert_rows_equal

NAN, INF = float("nan"), float("inf")


def test_one_hot_encodes_dropped_and_unseen_levels_as_zeros(table):
    encoder = OneHot.fit(
        table("c string", ("a",), ("b",), ("c",)),
        ["c"],
        with_null=True,
        drop_first=True,
    )
    encoded_df = encoder.transform(table("c string", ("a",), ("b",), ("d",), (None,)))
    assert encoded_df.columns == ["c_b", "c_c", "c_nan"]
    assert encoded_df.collect() == [(0, 0, 0), (1, 0, 0), (0, 0, 0), (0, 0, 1)]


def test_one_hot_distinguishes_similar_levels(table):
    levels = ["a", "A", "a ", "", "nan", None, "é", "é", "it's", "`", "x" * 600]
    df = table("c string", *((level,) for level in levels))
    encoder = OneHot.fit(df, ["c"], with_null=True)
    rows = encoder.transform(df).select(encoder.active_labels()).collect()
    assert [labels for (labels,) in rows] == [
        ["c" if level is None else f"c={level}"] for level in levels
    ]


def test_learn_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="levels"):
        learn_levels(spark.range(MAX_LEVELS + 1).selectExpr("string(id) AS c"), ["c"])


def test_fitted_pipeline_round_trips_through_save_and_load(table, tmp_path):
    df = table(
        "x int, c string", (1, "b"), (2, "a"), (3, None), (4, None), (None, None)
    )
    stages = [
        Clip.to_quantiles(df, ["x"], 0.005, 0.995),
        Fill.with_medians(df, ["x"]),
        Fill.with_modes(df, ["c"]),
    ]
    PipelineModel(stages).save(str(tmp_path / "steps"))
    expected = [(1.015, "b"), (2.0, "a"), (3.0, "a"), (3.985, "a"), (2.5, "a")]
    assert_rows_equal(
        PipelineModel.load(str(tmp_path / "steps")).transform(df), expected
    )


def test_scaling_divides_constants_by_one_and_does_not_clip(table):
    schema = "x double, constant double, empty double"
    columns = ["x", "constant", "empty"]
    train = table(schema, (1.0, 0.1, None), (5.0, 0.1, None))
    test = table(schema, (9.0, 1.1, 3.0))
    assert_rows_equal(
        Scale.to_range(train, columns).transform(test), [(2.0, 1.0, None)]
    )
    assert_rows_equal(
        Scale.to_standard(train, columns).transform(test), [(3.0, 1.0, None)]
    )


def test_aligns_unions_and_splits_train_and_test(table):
    train = table("a int, b int, y int", (1, 2, 0))
    test = table("c int, a int", (3, 4))
    assert align_to_train(train, test, "y").first().asDict() == {"a": 4, "b": 0}
    assert [df.columns for df in align_common(train, test, "y")] == [["a", "y"], ["a"]]
    labelled, unlabelled = split_labelled(union_train_test(train, test), "y")
    assert (labelled.collect(), unlabelled.collect()) == (
        [(1, 2, 0, "train", None)],
        [(4, None, "test", 3)],
    )


@pytest.mark.parametrize("width", [0, 1, 80, 81, 641])
def test_column_groups_cover_every_column_once(width):
    columns = list(range(width))
    groups = column_groups(columns)
    assert [name for _, names in groups for name in names] == columns
    assert all(
        len(names) <= 80 and names == columns[start : start + len(names)]
        for start, names in groups
    )


def test_downcasting_preserves_keys_and_nulls(table):
    df = table(
        "small bigint, large bigint, flag double, gappy_flag int, amount double, kind string, note string",
        (0, 2**40, 1.0, 1, 0.5, "x", "p"),
        (1, 1, 0.0, None, None, "x", "q"),
    )
    types = infer_downcast_types(df, ["small", "large"])
    assert list(types.values()) == [
        "int",
        "bigint",
        "boolean",
        "int",
        "float",
        "category",
        "string",
    ]
    assert downcast_columns(df, types).collect() == df.collect()
