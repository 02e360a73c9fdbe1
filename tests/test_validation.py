"""Tests for data splits and evaluation metrics."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskloom.operators.metrics import (
    approximate_auc,
    evaluate,
    build_fold_report,
    build_split_report,
)
from riskloom.operators.splits import assign_folds, assign_holdout
from tests.helpers import assert_rows_equal, pairwise_auc


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(20_003).selectExpr("id", "int(pmod(hash(id), 12) = 0) AS y")


def test_folds_have_exact_sizes_and_ignore_id_order(labelled):
    folds_pdf = assign_folds(labelled, "id", 5, seed=1).toPandas()
    assert folds_pdf.groupby("fold").size().tolist() == [4001, 4001, 4001, 4000, 4000]
    assert abs(folds_pdf.fold.corr(folds_pdf.id)) < 0.03


def test_folds_depend_on_seed_but_not_on_partitioning_or_row_order(labelled):
    def collect_folds(df, seed):
        return sorted(assign_folds(df, "id", 5, seed).collect())

    assert (
        collect_folds(labelled, 1)
        == collect_folds(labelled.repartition(3).sortWithinPartitions(F.desc("id")), 1)
        != collect_folds(labelled, 2)
    )


def test_stratified_folds_balance_class_counts_and_fold_sizes(labelled):
    sizes = (
        assign_folds(labelled, "id", 7, 1, stratify_by="y")
        .toPandas()
        .groupby(["y", "fold"])
        .size()
        .unstack()
    )
    assert all(
        np.ptp(fold_counts) <= 1
        for fold_counts in [*sizes.to_numpy(), sizes.sum().to_numpy()]
    )


def test_fewer_rows_than_folds_fill_the_first_folds(spark):
    assert sorted(
        row.fold for row in assign_folds(spark.range(3), "id", 5, 1).collect()
    ) == [1, 2, 3]


def test_holdout_samples_rounded_fraction_of_each_class(labelled):
    for _, class_pdf in (
        assign_holdout(labelled, "id", "y", 0.33, 42).toPandas().groupby("y")
    ):
        assert (class_pdf.split == "valid").sum() == round(0.33 * len(class_pdf))


def test_metrics_match_hand_computed_values(table):
    df = table("y int, score double", (0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None))
    assert_rows_equal(
        evaluate(df, "y"), [(2, 2, 0.875, 0.75, float(-np.log([0.9, 0.5]).mean()))]
    )


def test_auc_is_null_for_one_class_and_log_loss_stays_finite(table):
    metrics = evaluate(table("y int, score double", (1, 0.0)), "y").first()
    assert metrics.auc is None and metrics.log_loss == pytest.approx(-np.log(1e-15))


def test_auc_over_many_score_ranges_matches_mllib_and_is_within_approximate_bounds(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "int(id % 9 = 0) AS y", "round(sin(id) + int(id % 9 = 0) / 2, 6) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", numBins=0
    ).evaluate(df)
    assert evaluate(df, "y").first().auc == pytest.approx(expected, abs=1e-10)
    bounds = approximate_auc(df, ["score"], "y", 0.002).first()
    assert bounds.auc_low <= expected <= bounds.auc_high <= bounds.auc_low + 0.002


def test_split_report_accepts_single_or_multiple_metrics(table):
    df = table(
        "split string, y int, score double",
        ("train", 0, 0.2),
        ("train", 1, 0.4),
        ("valid", 1, 0.9),
    )
    assert_rows_equal(
        build_split_report(df, "y", "auc"), [("auc", 1.0, None, "100.00%", None)]
    )
    assert_rows_equal(
        build_split_report(df, "y").where("metric = 'accuracy'"),
        [("accuracy", 0.5, 1.0, "50.00%", "100.00%")],
    )
    with pytest.raises(ValueError, match="recall"):
        build_split_report(df, "y", ["auc", "recall"])


def test_overall_validation_auc_pools_out_of_fold_scores(table):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=60)
    folds = rng.integers(2, size=60)
    scores = rng.random((60, 3))
    df = table(
        "y int, fold int, scores array<double>",
        *zip(labels.tolist(), folds.tolist(), scores.tolist()),
    )
    train_aucs = [
        pairwise_auc(labels[folds != k], scores[folds != k, k]) for k in range(3)
    ]
    valid_aucs = [
        pairwise_auc(labels[folds == k], scores[folds == k, k]) for k in range(2)
    ]
    overall_row = (
        "overall",
        float(np.mean(train_aucs)),
        pairwise_auc(labels, scores[np.arange(60), folds]),
    )
    assert_rows_equal(
        build_fold_report(df, "y", range(3)),
        [*zip("012", train_aucs, [*valid_aucs, None]), overall_row],
    )
