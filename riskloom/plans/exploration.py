"""Exploratory analysis of the raw tables: missing values, distributions and relationships with the target."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import (
    DAYS_PER_YEAR,
    days_to_years,
    elapsed_days,
    is_sentinel,
)
from riskloom.lending import (
    DATE_SENTINEL,
    EXTERNAL_SCORE_COLUMNS,
    TARGET,
    categories,
    key_columns,
    numeric_feature_columns,
)
from riskloom.operators import gaps, profiling
from riskloom.operators.columns import melt, name_at, numeric_columns
from riskloom.operators.density import class_densities, pair_densities
from riskloom.operators.distributions import column_statistics
from riskloom.operators.ordering import flag_extremes
from riskloom.plans.applications import PolynomialScoreFeatures, lending_ratio_exprs
from riskloom.session import run_concurrently
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table

APPLICATIONS = "application_train"
AGE_BAND_EDGES = range(20, 71, 5)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(table: str) -> DataFrame:
        return profile(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(profile_table, table) for table in tables)),
    )


def missing_profile(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (
        APPLICATIONS,
        "bureau",
        "previous_application",
        "installments_payments",
    ),
) -> DataFrame:
    """List the columns with missing values in each table, ranked by descending missing count."""
    return _profile_tables(spark, data_dir, tables, gaps.missing_profile)


def missing_threshold_curve(
    spark: SparkSession, data_dir: str, table: str = APPLICATIONS
) -> DataFrame:
    """Count the columns retained at each missing-rate threshold, to help choose a threshold."""
    return gaps.threshold_curve(read_table(spark, data_dir, table))


def describe_columns(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (APPLICATIONS, "installments_payments"),
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric non-key column."""

    def describe(df: DataFrame) -> DataFrame:
        columns = numeric_columns(df.drop(*key_columns(df)))
        return column_statistics(
            df, columns, probabilities=(0.25, 0.5, 0.75)
        ).selectExpr(
            "feature AS column_name",
            "n_values AS value_count",
            "mean AS value_mean",
            "std AS value_std",
            "low AS value_min",
            "quantiles[0] AS q25",
            "quantiles[1] AS q50",
            "quantiles[2] AS q75",
            "high AS value_max",
        )

    return _profile_tables(spark, data_dir, tables, describe)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of age and of employment length, with and without the "no job" sentinel."""
    days_employed = F.col("days_employed")
    series = {
        "days_employed": profiling.HistogramSpec(days_employed),
        "days_employed_real": profiling.HistogramSpec(
            F.when(days_employed < DATE_SENTINEL, days_employed)
        ),
        "age_years": profiling.HistogramSpec(
            elapsed_days("days_birth"), bins=25, unit=DAYS_PER_YEAR
        ),
    }
    return profiling.histograms(read_table(spark, data_dir, APPLICATIONS), series)


def value_counts(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (APPLICATIONS, "bureau_balance"),
) -> DataFrame:
    """Compute value counts for each categorical column and the label, ranked by descending frequency."""
    source_dfs = [read_table(spark, data_dir, table) for table in tables]
    return profiling.value_counts(
        [(df, categories(df) + [TARGET] * (TARGET in df.columns)) for df in source_dfs]
    )


def anomaly_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rate of applications with and without the ``days_employed`` sentinel value."""
    train_df = read_table(spark, data_dir, APPLICATIONS)
    rates_df = profiling.label_rate_by_flag(
        train_df, is_sentinel("days_employed", DATE_SENTINEL), TARGET
    )
    return rates_df.withColumnsRenamed({"flag": "anomalous", "rate": "default_rate"})


def age_band_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each five-year age band from 20 to 70."""
    train_df = read_table(spark, data_dir, APPLICATIONS)
    return profiling.label_rate_by_band(
        train_df, days_to_years("days_birth"), AGE_BAND_EDGES, TARGET
    ).selectExpr(
        "int(low) AS age_from",
        "int(high) AS age_to",
        "n_rows",
        "mean_value AS mean_age",
        "rate AS default_rate",
    )


def target_correlation(
    spark: SparkSession, data_dir: str, per_end: int = 15
) -> DataFrame:
    """Correlate each numeric application feature with the target and flag the lowest and highest correlations."""
    train_df = read_table(spark, data_dir, APPLICATIONS)
    return flag_extremes(
        profiling.label_correlations(
            train_df, numeric_feature_columns(train_df), TARGET
        ),
        "r",
        "feature",
        per_end,
        per_end,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the target, the external scores and age."""
    train_df = read_table(spark, data_dir, APPLICATIONS).withColumn(
        "days_birth", elapsed_days("days_birth")
    )
    return profiling.correlation_matrix(
        train_df, [TARGET, *EXTERNAL_SCORE_COLUMNS, "days_birth"]
    )


def polynomial_correlation_extremes(
    spark: SparkSession, data_dir: str, n_lowest: int = 10, n_highest: int = 5
) -> DataFrame:
    """Return the polynomial features of the external scores and age with the lowest and highest target correlations."""
    train_df = read_table(spark, data_dir, APPLICATIONS)
    polynomial_terms = PolynomialScoreFeatures.fit(train_df).products()
    correlations_df = profiling.label_correlations(
        train_df.withColumns(polynomial_terms), list(polynomial_terms), TARGET
    )
    flagged_df = flag_extremes(correlations_df, "r", "feature", n_lowest, n_highest)
    return flagged_df.where("among_lowest OR among_highest").select(
        "feature", "r", "place"
    )


def _read_scores_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, APPLICATIONS)
    return train_df.select(
        TARGET, *EXTERNAL_SCORE_COLUMNS, days_to_years("days_birth").alias("age_years")
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the external scores and age for each target class."""
    df = _read_scores_and_age(spark, data_dir)
    return class_densities(df, numeric_feature_columns(df), TARGET)


def ratio_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the four lending ratios for each target class."""
    ratio_exprs = lending_ratio_exprs()
    return class_densities(
        read_table(spark, data_dir, APPLICATIONS).withColumns(ratio_exprs),
        list(ratio_exprs),
        TARGET,
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise joint densities of the external scores and age for each target class, using complete rows."""
    df = _read_scores_and_age(spark, data_dir)
    return pair_densities(df, numeric_feature_columns(df), TARGET)


def application_exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the raw applications: nulls, distributions, the employment anomaly, correlations, ages and densities.

    Writes each section to its own table and returns their union as ``(section, subject, measure, value)``.
    """
    table_kwargs = {"tables": (APPLICATIONS,)}
    sections = {
        "gaps": (partial(missing_profile, **table_kwargs), ["column_name"]),
        "numeric_columns": (partial(describe_columns, **table_kwargs), ["column_name"]),
        "categories": (
            partial(value_counts, **table_kwargs),
            ["column_name", "category"],
        ),
        "histograms": (histograms, ["series", "bin_no"]),
        "employment_anomaly": (anomaly_target_rate, ["anomalous"]),
        "target_correlation": (target_correlation, ["feature"]),
        "correlation_matrix": (correlation_matrix, ["column_a", "column_b"]),
        "age_bands": (age_band_target_rate, ["age_from", "age_to"]),
        "densities": (density_by_class, ["feature", TARGET, "point_no"]),
    }
    store = Store(spark, out_dir, "exploration")

    def run_section(name: str) -> DataFrame:
        job, subject_columns = sections[name]
        section_df = store.write(name, job(spark, data_dir))
        measure_columns = [
            column
            for column in numeric_columns(section_df)
            if column not in subject_columns
        ]
        melted_df = melt(
            section_df.withColumn("subject", F.concat_ws(" / ", *subject_columns)),
            ["subject"],
            measure_columns,
        )
        return melted_df.select(
            F.lit(name).alias("section"),
            "subject",
            name_at(measure_columns).alias("measure"),
            "value",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(run_section, name) for name in sections)),
    )
