"""Shared DataFrame helpers for the corpus operators: checkpointing, row keys and a skew-tolerant lookup join."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import configured
from riskloom.sources.folders import new_checkpoint_path

HOT_KEYS = 4096
BATCH_BYTES = 8 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    # Match the type read back from Parquet. Otherwise a join would add a cast, causing an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def materialize(
    df: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Checkpoint the DataFrame to Parquet in shared storage, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_checkpoint_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key_col: str, value_col: str, weight: str
) -> DataFrame:
    """Left join ``value_col`` from a materialized lookup table with one row per key. Unmatched rows get null.

    ``weight`` names the lookup column holding each key's row count in ``df``. The ``HOT_KEYS`` most frequent keys are
    resolved by a broadcast join and their rows are salted, so no lookup key sends more than ``1 / HOT_KEYS`` of the
    rows to a single task.
    """
    hot_value_col = temp_column_name("hot")
    salt_col = temp_column_name("salt")
    hot_lookup = (
        lookup.orderBy(F.desc(weight), key_col)
        .limit(HOT_KEYS)
        .select(key_col, F.col(value_col).alias(hot_value_col))
    )
    salted = df.join(F.broadcast(hot_lookup), key_col, "left").withColumn(
        salt_col,
        F.when(F.col(hot_value_col).isNull(), 0).otherwise(F.xxhash64(*df.columns)),
    )
    # Derive the lookup's salt from a column, since a literal would be constant-folded out of the join key.
    salted_lookup = lookup.select(
        key_col,
        value_col,
        F.least(F.col(weight).cast("long"), F.lit(0)).alias(salt_col),
    )
    return salted.join(salted_lookup, [key_col, salt_col], "left").select(
        *df.columns, F.coalesce(hot_value_col, value_col).alias(value_col)
    )
