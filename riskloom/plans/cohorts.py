"""Cohort mean imputation. A cohort is a group of rows with the same values in all dense categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lending import (
    APPLICANT_KEY,
    TARGET,
    categories,
    key_columns,
    numeric_feature_columns,
)
from riskloom.operators.aggregation import aggregate, build_aggregates
from riskloom.operators.cohorts import (
    COHORT_KEY,
    COHORT_SIZE,
    cohort_key,
    fill_by_cohort,
)
from riskloom.operators.columns import select_columns
from riskloom.operators.distributions import column_statistics
from riskloom.operators.encoding import Levels, OneHot, learn_levels
from riskloom.operators.gaps import dense_columns
from riskloom.operators.joins import attach_blocks
from riskloom.operators.ordering import flag_extremes
from riskloom.plans.applications import read_train
from riskloom.sources.store import Store
from riskloom.sources.tables import (
    read_table,
    create_small_dataframe,
    compute_table_fingerprint,
)

# A categorical column is used in the cohort key only if its missing percentage is below this threshold.
DENSE_PERCENT = 20


def get_cohort_levels(rows: DataFrame) -> Levels:
    """Return the levels of the dense categorical columns, in column order."""
    return learn_levels(rows, dense_columns(rows, categories(rows), DENSE_PERCENT))


def impute_by_cohort(
    rows: DataFrame, table_name: str, version: str, store: Store
) -> DataFrame:
    """Return the imputed numeric columns, the one-hot cohort indicators, ``cohort_key`` and ``cohort_size``.

    The encoded table is checkpointed as ``<table_name>_encoded`` and reused by later runs with the same ``version``.
    """

    def encode() -> DataFrame:
        levels = get_cohort_levels(rows)
        keyed_df = rows.withColumn(COHORT_KEY, cohort_key(levels))
        return (
            OneHot.of(levels, keyed_df.columns)
            .transform(keyed_df)
            .drop(*categories(rows))
        )

    salt_columns = [*key_columns(rows), *numeric_feature_columns(rows)]
    return fill_by_cohort(
        store.resume(f"{table_name}_encoded", encode, [version, DENSE_PERCENT]),
        numeric_feature_columns(rows),
        salt_columns,
    )


def cohort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort key and cohort size for each application."""
    train_df = read_train(spark, data_dir)
    keyed_df = train_df.select(
        APPLICANT_KEY, cohort_key(get_cohort_levels(train_df)).alias(COHORT_KEY)
    )
    return fill_by_cohort(keyed_df, [], spread_by=[APPLICANT_KEY]).select(
        APPLICANT_KEY, COHORT_KEY, COHORT_SIZE
    )


def cohort_imputed_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric application values with cohort means and write ``application_train_imputed``."""
    train_df = read_train(spark, data_dir)
    version = compute_table_fingerprint(spark, data_dir, "application_train")
    store = Store(spark, out_dir, "cohort_applications")
    imputed_df = store.write(
        "application_train_imputed",
        impute_by_cohort(train_df, "application_train", version, store),
    )
    return select_columns(
        imputed_df,
        [APPLICANT_KEY, TARGET, COHORT_SIZE, *numeric_feature_columns(train_df)],
    )


def cohort_imputed_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "previous_application",
    prefix: str = "prev",
) -> DataFrame:
    """Impute a history table by cohort and join its per-applicant mean, min and max to the applications.

    Also writes ``<table>_imputed``, which includes all application columns.
    """
    history_df = read_table(spark, data_dir, table)
    train_df = read_train(spark, data_dir)
    store = Store(spark, out_dir, "cohort_history")
    aggregates = {f"{prefix}_size": "count(1)"} | build_aggregates(
        dict.fromkeys(numeric_feature_columns(history_df), ("mean", "min", "max"))
    )
    imputed_df = impute_by_cohort(
        history_df, table, compute_table_fingerprint(spark, data_dir, table), store
    )
    aggregated_df = aggregate(imputed_df, [APPLICANT_KEY], aggregates)
    output_df = store.write(
        f"{table}_imputed", attach_blocks(train_df, [aggregated_df], [APPLICANT_KEY])
    )
    return select_columns(output_df, [APPLICANT_KEY, TARGET, *aggregates])


def cohort_feature_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_end: int = 10,
    least_r: float = 0.002,
) -> DataFrame:
    """Select the cohort-imputed features with the lowest and highest target correlations and return their statistics.

    Writes ``application_train_imputed`` and ``selected_features`` (the key, the label and the selected features).
    """
    store = Store(spark, out_dir, "cohort_selection")
    imputed_df = cohort_imputed_applications(spark, data_dir, store.folder).drop(
        COHORT_SIZE
    )
    summary_df = column_statistics(
        imputed_df, numeric_feature_columns(imputed_df), TARGET
    )
    extremes_df = flag_extremes(summary_df, "r", "feature", per_end, per_end).where(
        "among_lowest OR among_highest"
    )
    selected_df = extremes_df.where(F.abs("r") > least_r).selectExpr(
        "feature",
        "r",
        "median_negative AS median_repaid",
        "median_positive AS median_default",
    )
    selected_stats = {row.feature: row for row in selected_df.collect()}

    features = [name for name in imputed_df.columns if name in selected_stats]
    store.write(
        "selected_features",
        select_columns(imputed_df, [APPLICANT_KEY, TARGET, *features]),
    )
    return create_small_dataframe(spark, selected_stats.values(), selected_df.schema)
