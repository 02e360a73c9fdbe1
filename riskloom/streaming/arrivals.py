"""Helpers for reading Parquet streams from a landing directory and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import configured
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.store import Store

# State grows with the number of applicants, so store it off-heap and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a lending table's Parquet files from the landing directory, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(landing_dir))
    )


def run_stream(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> None:
    """Process all available data and return, or run until stopped if given a trigger interval such as '1 minute'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{store.folder}/checkpoints/{name}"
    with configured(store.spark, _ROCKSDB_STATE_STORE_CONF):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def append_stream(
    stream_df: DataFrame, store: Store, name: str, interval: str | None
) -> DataFrame:
    """Append a stream to the Parquet directory ``name`` with exactly-once semantics and return the full table."""
    output_dir = f"{store.folder}/{name}"
    run_stream(
        stream_df.writeStream.format("parquet").option("path", output_dir),
        store,
        name,
        interval,
    )
    return store.spark.read.schema(stream_df.schema).parquet(output_dir)
