"""Register tables in the session catalog and query them with SQL."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quoted
from riskloom.sources.folders import new_checkpoint_path
from riskloom.sources.store import Store


def write_and_register_table(store: Store, name: str, rows: DataFrame) -> None:
    """Write the rows to the store and register them as the temp view ``name``."""
    store.write(name, rows)
    register_temp_view(store, name)


def register_temp_view(store: Store, name: str) -> None:
    """Register the latest version of a stored table as a session-scoped temp view. The metastore is not modified."""
    store.read(name).createOrReplaceTempView(quoted(name))


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a bucketed copy of the rows, saved in the checkpoint directory, so joins on ``key`` need not shuffle it."""
    spark = rows.sparkSession
    table_name = f"riskloom_{key}_{uuid.uuid4().hex[:12]}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
        table_name, path=new_checkpoint_path(spark, "buckets")
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def query_tables(
    spark: SparkSession, query: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query over stored or catalog tables and lowercase the result's column names.

    Named parameter markers (``:name``) are bound from ``params``.
    """
    df = spark.sql(query, args=dict(params) if params else None)
    return df.toDF(*(name.lower() for name in df.columns))
