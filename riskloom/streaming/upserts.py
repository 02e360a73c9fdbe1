"""A merge-on-read table with one row per key, updated by sequentially numbered batches of upserts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.store import Store
from riskloom.sources.tables import create_small_dataframe
from riskloom.streaming.arrivals import run_stream


class UpsertTable:
    """A table that writes each batch as a delta version and resolves the latest row per key on read.

    Upsert cost scales with batch size rather than table size, and an interrupted write leaves the last committed
    table intact. Once a read spans ``max_layers`` versions, the next upsert compacts them into one. Versions older
    than the last compaction are never read again and can be removed by external cleanup.
    """

    def __init__(self, store: Store, name: str, key: str, max_layers: int = 16):
        self.store = store
        self.name = name
        self.key = key
        self.max_layers = max_layers

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Batch IDs start at 0; skipping one raises ``ValueError``."""
        last_batch_id = (self.store.notes(self.name) or {"batch": -1})["batch"]
        if batch_id > last_batch_id + 1:
            raise ValueError(
                f"{self.name} is waiting for batch {last_batch_id + 1}, not {batch_id}"
            )
        return batch_id <= last_batch_id

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys. Replayed batches are ignored."""
        if self.holds(batch_id):
            return
        base_versions = self._versions()
        if len(base_versions) >= self.max_layers:
            updates_df = self._newest([*self._layers(), updates_df])
            base_versions = []
        self.store.write(self.name, updates_df, batch=batch_id, beneath=base_versions)

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """Return the current rows, optionally filtered to ``keys``, or None if no batch has been committed."""
        layers = self._layers()
        return self._newest(layers, keys) if layers else None

    def follow(self, aggregated_df: DataFrame, interval: str | None) -> DataFrame:
        """Upsert each micro-batch of a streaming aggregation and return the table when the query terminates."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if self.holds(batch_id):
                # The query stopped between the upsert and the checkpoint. Evaluate the batch to update the state store.
                updates_df.write.format("noop").mode("append").save()
            self.upsert(updates_df, batch_id)

        run_stream(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            self.store,
            self.name,
            interval,
        )
        current_df = self.read()
        return (
            create_small_dataframe(self.store.spark, [], aggregated_df.schema)
            if current_df is None
            else current_df
        )

    def _versions(self) -> list[str]:
        metadata = self.store.notes(self.name)
        return [*metadata["beneath"], metadata["version"]] if metadata else []

    def _layers(self) -> list[DataFrame]:
        return [self.store.read(self.name, version) for version in self._versions()]

    def _newest(
        self, layers: list[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        df = reduce(
            DataFrame.unionByName,
            (layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)),
        )
        if keys is not None:
            df = df.join(keys.select(self.key), self.key, "semi")
        if len(layers) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(self.key).orderBy(F.desc("_layer"))
            )
            df = df.withColumn("_age", recency_rank).where("_age = 1")
        return df.drop("_layer", "_age")
