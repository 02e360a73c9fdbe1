"""Incremental job entry points. New Parquet files arrive in ``landing_dir``; static tables are in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from riskloom.streaming.applications import (
    clean_application_stream,
    score_application_stream,
)
from riskloom.streaming.arrivals import read_landing_stream
from riskloom.streaming.history import (
    PosCashFeatures,
    stream_bureau_months,
    stream_installment_features,
)


def update_installment_features(
    spark: SparkSession, landing_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Update each applicant's payment features as payments arrive."""
    payments_df = read_landing_stream(spark, landing_dir, "installments_payments")
    return stream_installment_features(payments_df, Store(spark, out_dir), interval)


def update_bureau_months(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each applicant's bureau history length as monthly reports arrive for known credits."""
    reports_df = read_landing_stream(spark, landing_dir, "bureau_balance")
    bureau_df = read_table(spark, data_dir, "bureau")
    return stream_bureau_months(reports_df, bureau_df, Store(spark, out_dir), interval)


def clean_new_applications(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming applications using medians and category levels fitted once on the training set."""
    applications_df = read_landing_stream(spark, landing_dir, "application_test")
    return clean_application_stream(
        applications_df,
        read_table(spark, data_dir, "application_train"),
        Store(spark, out_dir),
        interval,
    )


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming applications using the ridge baseline fitted once on the training set."""
    applications_df = read_landing_stream(spark, landing_dir, "application_test")
    return score_application_stream(
        applications_df,
        read_table(spark, data_dir, "application_train"),
        Store(spark, out_dir),
        interval,
    )


def merge_pos_cash_delivery(
    spark: SparkSession, landing_dir: str, out_dir: str, number: int
) -> DataFrame:
    """Merge one numbered delivery of monthly loan records into the stored loan features."""
    features = PosCashFeatures(Store(spark, out_dir))
    features.merge(spark.read.parquet(str(landing_dir)), number)
    return features.read()
