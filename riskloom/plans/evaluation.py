"""Validation splits for the labelled applications and evaluation of the external credit scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lending import APPLICANT_KEY, EXTERNAL_SCORE_COLUMNS, TARGET
from riskloom.operators.columns import melt, name_at, pad_positions
from riskloom.operators.metrics import SCORE, approximate_auc, evaluate, evaluate_by_row
from riskloom.operators.splits import (
    SPLIT,
    ClassBalance,
    assign_folds,
    assign_holdout,
    split_sizes,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table

_CLASS_NAMES = {"n_positive": "n_default", "n_negative": "n_repaid"}


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, TARGET
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Create a reproducible holdout split stratified by target, and report both splits as ``split_sizes``."""
    split_df = assign_holdout(
        _read_labels(spark, data_dir), APPLICANT_KEY, TARGET, fraction, seed
    )
    sizes = split_sizes(split_df, TARGET)
    Store(spark, out_dir, "stratified_split").report("split_sizes", sizes)
    rate = F.lit(None).cast("double")
    for split_name, stats in sizes.items():
        rate = F.when(F.col(SPLIT) == split_name, stats["default_rate"]).otherwise(rate)
    return split_df.withColumn("split_default_rate", rate)


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 1001
) -> DataFrame:
    """Assign the labelled applications to reproducible, shuffled folds of equal size."""
    return assign_folds(_read_labels(spark, data_dir), APPLICANT_KEY, n_folds, seed)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 1001
) -> DataFrame:
    """Assign the labelled applications to reproducible, shuffled folds stratified by target."""
    return assign_folds(
        _read_labels(spark, data_dir), APPLICANT_KEY, n_folds, seed, stratify_by=TARGET
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced and positive-class weights to each labelled application to correct for class imbalance."""
    labels_df = _read_labels(spark, data_dir)
    balance = ClassBalance.of(labels_df, TARGET)
    return labels_df.withColumns(
        {
            "balanced_weight": balance.balanced_weight(),
            "positive_weight": balance.positive_weight(),
            "default_rate": balance.positive_rate(),
        }
    )


def _read_external_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external scores as risk scores (``1 - score``), since a higher raw score means lower risk."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df.select(
        TARGET, *((1 - F.col(name)).alias(name) for name in EXTERNAL_SCORE_COLUMNS)
    )


def _evaluate_external_scores(
    spark: SparkSession, data_dir: str, measure: Callable[..., DataFrame]
) -> DataFrame:
    scores_df = melt(
        _read_external_risk_scores(spark, data_dir), [TARGET], EXTERNAL_SCORE_COLUMNS
    ).withColumnRenamed("value", SCORE)
    metrics_df = measure(
        pad_positions(scores_df, len(EXTERNAL_SCORE_COLUMNS)), TARGET, ["position"]
    )
    return metrics_df.withColumn(
        "scorer", name_at(EXTERNAL_SCORE_COLUMNS)
    ).withColumnsRenamed(_CLASS_NAMES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external credit score."""
    return _evaluate_external_scores(spark, data_dir, evaluate).select(
        "scorer", "n_default", "n_repaid", "auc"
    )


def accuracy_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss for each external score, using ``1 - score`` as the probability of default."""
    return _evaluate_external_scores(spark, data_dir, evaluate_by_row).select(
        "scorer", "n_rows", "accuracy", "log_loss"
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, error: float = 0.002
) -> DataFrame:
    """Estimate the ROC AUC of each external credit score from compact sketches, with guaranteed error bounds."""
    return approximate_auc(
        _read_external_risk_scores(spark, data_dir),
        EXTERNAL_SCORE_COLUMNS,
        TARGET,
        error,
    ).withColumnsRenamed(_CLASS_NAMES)
