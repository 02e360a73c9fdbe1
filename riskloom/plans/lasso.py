"""L1-regularized, class-balanced logistic regression on the precomputed features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lending import APPLICANT_KEY, TARGET
from riskloom.models.classifiers import coefficients, fit_lasso, lasso_objective
from riskloom.models.vectors import TrainingTable
from riskloom.operators.metrics import SCORE, evaluate
from riskloom.operators.splits import SPLIT, assign_holdout, split_sizes
from riskloom.plans.screening import LinearPreparation, read_ready_features
from riskloom.sources.store import Store
from riskloom.sources.tables import create_small_dataframe, repartition_small_table

# Weight of the summed log loss relative to the L1 penalty.
LASSO_LOSS_WEIGHT = 0.01


def _fit(train: DataFrame, n_features: int) -> tuple[TrainingTable, PipelineModel]:
    training_table = TrainingTable(
        repartition_small_table(train, APPLICANT_KEY),
        APPLICANT_KEY,
        TARGET,
        LinearPreparation.fit(train, n_features),
    )
    return training_table, fit_lasso(training_table, LASSO_LOSS_WEIGHT)


def ks_lasso_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = 600,
    fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Evaluate the lasso model on a holdout set.

    Clipping, feature selection, imputation, scaling and the model are all fitted on the training split only.
    Writes the ``scores`` table and the ``split_sizes`` report. Every returned row includes the holdout AUC.
    """
    split_df = assign_holdout(
        read_ready_features(spark, data_dir), APPLICANT_KEY, TARGET, fraction, seed
    )
    store = Store(spark, out_dir, "lasso_holdout")
    store.report("split_sizes", split_sizes(split_df, TARGET))
    _, model = _fit(split_df.where(F.col(SPLIT) == "train"), n_features)
    predictions_df = model.transform(repartition_small_table(split_df, APPLICANT_KEY))
    scores_df = store.write(
        "scores", predictions_df.select(APPLICANT_KEY, TARGET, SPLIT, SCORE)
    )
    auc = evaluate(scores_df.where(F.col(SPLIT) == "valid"), TARGET).first().auc
    return scores_df.withColumn("valid_auc", F.lit(auc).cast("double"))


def lasso_coefficients(
    spark: SparkSession, data_dir: str, n_features: int = 600
) -> DataFrame:
    """Fit the lasso model on all labelled rows and return each feature's coefficient with the final objective value."""
    training_table, model = _fit(read_ready_features(spark, data_dir), n_features)
    objective = lasso_objective(model, training_table, LASSO_LOSS_WEIGHT)
    rows = [
        (name, weight, objective)
        for name, weight in coefficients(model, training_table.features).items()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, coefficient double, objective double"
    )
