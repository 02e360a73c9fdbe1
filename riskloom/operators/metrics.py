"""Binary classification metrics for multiple groups of predictions in one job. Rows with a null score are excluded."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import format_percent
from riskloom.operators.columns import name_at
from riskloom.operators.distributions import column_statistics
from riskloom.operators.splits import FOLD, SPLIT
from riskloom.operators.value_ranges import Series, ValueRange
from riskloom.sources.tables import create_small_dataframe

SCORE = "score"
METRICS = ("auc", "accuracy", "log_loss")

# Clip probabilities to at least this distance from 0 and 1 to keep log loss finite.
MIN_PROBABILITY = 1e-15

_THRESHOLD = 0.5


def predicted_label_column() -> Column:
    """Return the ``predicted`` column: 1 if the score is strictly greater than 0.5, otherwise 0."""
    return (F.col(SCORE) > _THRESHOLD).cast("int").alias("predicted")


def _log_loss_sql(probability: str) -> str:
    return f"-ln(least(greatest({probability}, {MIN_PROBABILITY}D), 1 - {MIN_PROBABILITY}D))"


def evaluate_by_row(
    scored: DataFrame, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and ``log_loss`` per group in a single aggregation, as none requires a sort."""
    is_positive = f"int({label}) = 1"
    loss_expr = _log_loss_sql(f"IF({is_positive}, score, 1 - score)")
    return scored.groupBy(*groups).agg(
        F.count(SCORE).alias("n_rows"),
        F.expr(f"avg(int((score > {_THRESHOLD}D) = ({is_positive}))) AS accuracy"),
        F.expr(f"avg(IF(score IS NOT NULL, {loss_expr}, NULL)) AS log_loss"),
    )


def evaluate(scored: DataFrame, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, exact ``auc``, ``accuracy`` and ``log_loss`` per group.

    Undefined metrics are null. Groups can be any size because rows are counted per distinct score and scores are
    range-partitioned across the cluster. ``wins`` is twice the number of concordant pairs plus the number of tied
    pairs, so ties count as half in the AUC. Adjacent score ranges are merged by summing their wins and adding those
    of cross-range pairs, first within each partition and then within each group.
    """

    def merge_partials(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cross_range_wins = (
            2.0
            * F.col("pos")
            * F.coalesce(F.sum("neg").over(preceding_window), F.lit(0))
        )
        totals = (
            F.sum(name).alias(name)
            for name in ("pos", "neg", "wins", "correct", "loss")
        )
        return (
            df.withColumn("wins", F.col("wins") + cross_range_wins)
            .groupBy(*keys)
            .agg(*totals)
        )

    has_score = F.col(SCORE).isNotNull()
    is_positive = F.col(label).cast("int") == 1
    counts = scored.groupBy(*groups, SCORE).agg(
        F.count_if(has_score & is_positive).alias("pos"),
        F.count_if(has_score & ~is_positive).alias("neg"),
    )
    partials_df = counts.repartitionByRange(*groups, SCORE).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "double(pos) * neg AS wins",
        f"IF(score > {_THRESHOLD}D, pos, neg) AS correct",
        f"pos * {_log_loss_sql('score')} + neg * {_log_loss_sql('1 - score')} AS loss",
    )
    return merge_partials(
        merge_partials(partials_df, [*groups, "_range"], SCORE), groups, "_range"
    ).selectExpr(
        *groups,
        "coalesce(pos, 0) AS n_positive",
        "coalesce(neg, 0) AS n_negative",
        "try_divide(wins, 2D * pos * neg) AS auc",
        "try_divide(correct, pos + neg) AS accuracy",
        "try_divide(loss, pos + neg) AS log_loss",
    )


def evaluate_series(scores: Series) -> DataFrame:
    """Compute exact ``auc`` and ``log_loss``, as in ``evaluate``, for each non-empty series, keyed by ``position``.

    Use this when each row has many scores and shuffling one row per score would be too expensive.
    """
    partials_df = scores.measure(
        _compute_partial_metrics,
        "wins double, pairs double, loss double, n_rows bigint",
    )
    metric_exprs = (
        "try_divide(sum(wins), max(pairs)) AS auc",
        "try_divide(sum(loss), max(n_rows)) AS log_loss",
    )
    return partials_df.groupBy("position").agg(*map(F.expr, metric_exprs))


def _compute_partial_metrics(part: ValueRange) -> dict:
    probabilities = np.clip(
        [1 - part.values, part.values], MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    return {
        "wins": np.sum(part.counts[1] * (part.upto()[0] - part.counts[0] / 2)),
        "pairs": part.present.prod(dtype=float),
        "loss": -np.sum(part.counts * np.log(probabilities)),
        "n_rows": part.present.sum(),
    }


def approximate_auc(
    df: DataFrame, score_cols: Sequence[str], label: str, error: float
) -> DataFrame:
    """Compute ``auc_estimate`` per score column, with guaranteed bounds ``auc_low`` and ``auc_high`` on the true AUC.

    The bounds are less than ``error`` apart. Tasks shuffle only a sketch of each class's scores, and the AUC error is
    bounded by the sketch's relative rank error.
    """
    tolerance = 0.45 * error
    estimate = F.col("auc")
    return column_statistics(df, score_cols, label, error=tolerance).select(
        F.col("feature").alias("scorer"),
        "n_positive",
        "n_negative",
        estimate.alias("auc_estimate"),
        (estimate - F.least(F.lit(tolerance), estimate)).alias("auc_low"),
        (estimate + F.least(F.lit(tolerance), 1 - estimate)).alias("auc_high"),
    )


def build_split_report(
    scored: DataFrame, label: str, metrics: str | Sequence[str] = ("auc", "accuracy")
) -> DataFrame:
    """Return one row per metric with its 'train' and 'valid' split values, as numbers and formatted percentages."""
    metrics = [metrics] if isinstance(metrics, str) else list(metrics)
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(f"Metrics must be among {METRICS}, not {metrics}")

    def get_value(metric: str, split: str) -> Column:
        return F.max(F.when(F.col(SPLIT) == split, F.col(metric))).alias(
            f"{split}_value"
        )

    structs = (
        F.struct(
            F.lit(name).alias("metric"),
            get_value(name, "train"),
            get_value(name, "valid"),
        )
        for name in metrics
    )
    report = (
        evaluate(scored, label, [SPLIT])
        .agg(F.array(*structs).alias("lines"))
        .select(F.inline("lines"))
    )
    return report.withColumns(
        {
            f"{split}_text": format_percent(F.col(f"{split}_value"))
            for split in ("train", "valid")
        }
    )


def build_fold_report(
    scored: DataFrame, label: str, folds: Sequence[int], scores_col: str = "scores"
) -> DataFrame:
    """Return ``train_auc`` and ``valid_auc`` for each fold's model, plus an 'overall' row.

    Each input row contains its ``fold`` and an array of model scores in the order of ``folds``. The overall train AUC
    is the mean across folds, while the overall validation AUC is computed on the pooled out-of-fold predictions.
    """
    model_scores_df = scored.select(
        label, FOLD, F.posexplode(scores_col).alias("position", SCORE)
    )
    model_fold = name_at([str(fold) for fold in folds])
    is_held_out = F.col(FOLD).cast("string") == model_fold
    eval_df = model_scores_df.select(
        label,
        SCORE,
        is_held_out.alias("held_out"),
        F.explode(
            F.when(is_held_out, F.array(model_fold, F.lit("overall"))).otherwise(
                F.array(model_fold)
            )
        ).alias(FOLD),
    )
    # Each train AUC also contributes to the overall mean. Padding rows keep empty folds in the report.
    report_folds = F.when(F.col("held_out"), F.array(FOLD)).otherwise(
        F.array(FOLD, F.lit("overall"))
    )
    padding_df = create_small_dataframe(
        scored.sparkSession,
        [(str(fold),) for fold in (*folds, "overall")],
        f"{FOLD} string",
    )
    return (
        evaluate(eval_df, label, [FOLD, "held_out"])
        .withColumn(FOLD, F.explode(report_folds))
        .unionByName(padding_df, allowMissingColumns=True)
        .groupBy(FOLD)
        .agg(
            F.expr("avg(IF(NOT held_out, auc, NULL)) AS train_auc"),
            F.expr("max(IF(held_out, auc, NULL)) AS valid_auc"),
        )
    )
