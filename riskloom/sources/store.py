"""Versioned storage for job outputs."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import run_concurrently
from riskloom.sources import folders

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v\d{6}")
_COMMIT_MARKER = "_COMPLETE.json"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so keep each file small.
_CSV_ROWS_PER_FILE = 500_000


class Store:
    """Versioned tables, models and reports stored by name under one directory.

    Every write goes to a new directory ``<name>/v<number>`` and ends by adding a commit marker. Readers use the latest
    committed version. A job can therefore be stopped at any point and rerun against the same directory: nothing is
    overwritten or deleted, and a partially written version is never read. Only one job may write to a store at a time.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str | None = None, label: str = "run"
    ):
        self.spark = spark
        self.folder = (
            str(base_dir).rstrip("/")
            if base_dir
            else folders.new_checkpoint_path(spark, label)
        )

    def latest(self, name: str) -> str | None:
        """Return the path of the latest committed version, if any."""
        paths = (
            f"{self.folder}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next((path for path in paths if self._marker(path) is not None), None)

    def write(self, name: str, df: DataFrame, **notes) -> DataFrame:
        """Write Parquet and return the written table. Any ``notes`` are committed with it as metadata."""
        path = self._next(name)
        df.write.parquet(path)
        self._finish(
            path, {"format": "parquet", "schema": df.schema.jsonValue(), "notes": notes}
        )
        return self._parquet(path, df.schema)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently and return them in the given order."""
        return run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def write_folder(
        self, name: str, table_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> str:
        """Write tables as ``<table>.parquet`` in one version and return its directory, which jobs can use as input."""
        path = self._next(name)

        def write_table(table_name: str) -> None:
            table_builders[table_name]().write.parquet(f"{path}/{table_name}.parquet")

        run_concurrently(
            self.spark,
            *(partial(write_table, table_name) for table_name in table_builders),
        )
        self._finish(path, {"format": "folder"})
        return path

    def write_csv(self, name: str, df: DataFrame, **notes) -> DataFrame:
        """Write lossless CSV with a header and return the written table."""
        path = self._next(name)
        df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)
        self._finish(
            path, {"format": "csv", "schema": df.schema.jsonValue(), "notes": notes}
        )
        return self._csv(path, df.schema)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Read a table version with the schema it was written with. Defaults to the latest committed version."""
        path = f"{self.folder}/{name}/{version}" if version else self._require(name)
        marker = self._marker(path)
        reader = self._csv if marker["format"] == "csv" else self._parquet
        return reader(path, StructType.fromJson(marker["schema"]))

    def notes(self, name: str) -> dict | None:
        """Return the notes and ``version`` of a table's latest committed version, if any."""
        path = self.latest(name)
        return path and self._marker(path).get("notes", {}) | {
            "version": path.rpartition("/")[2]
        }

    def was_made_from(self, name: str, source: list) -> bool:
        """Return whether the latest committed version was built from ``source`` (input versions and parameters)."""
        return (self.notes(name) or {}).get("source") == source

    def resume(
        self,
        name: str,
        build: Callable[[], DataFrame],
        source: list,
        as_csv: bool = False,
    ) -> DataFrame:
        """Reuse the stored table if it was built from the same source, or call ``build`` and write the result."""
        if self.was_made_from(name, source):
            log.info("Resuming from %s/%s", self.folder, name)
            return self.read(name)
        return (self.write_csv if as_csv else self.write)(name, build(), source=source)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline in MLlib's format."""
        path = self._next(name)
        model.save(path)
        self._finish(path, {"format": "model"})

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest committed version of a model."""
        return PipelineModel.load(self._require(name))

    def resume_model(
        self, name: str, fit: Callable[[], PipelineModel]
    ) -> PipelineModel:
        """Load the model saved by an earlier run, or call ``fit`` and save the result."""
        if self.latest(name):
            return self.load_model(name)
        model = fit()
        self.save_model(name, model)
        return model

    def report(self, name: str, metrics: dict | list) -> None:
        """Log a small set of metrics and save them as a JSON report."""
        path = self._next(name)
        log.info("%s: %s", name, json.dumps(metrics))
        folders.write_text(
            self.spark, f"{path}/report.json", json.dumps(metrics, indent=1)
        )
        self._finish(path, {"format": "report"})

    def read_report(self, name: str) -> dict | list:
        """Read the metrics from the latest committed report."""
        return json.loads(
            folders.read_text(self.spark, f"{self._require(name)}/report.json")
        )

    def _parquet(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _csv(self, path: str, schema: StructType) -> DataFrame:
        # Null is written as an empty field and an empty string as "". The reader distinguishes them only if
        # nullValue, which it substitutes for empty fields, never occurs in the data.
        options = _CSV_DIALECT | {
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return self.spark.read.schema(schema).options(**options).csv(path)

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in folders.list_directory(self.spark, f"{self.folder}/{name}")
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _next(self, name: str) -> str:
        max_version = max(
            (int(version[1:]) for version in self._versions(name)), default=0
        )
        return f"{self.folder}/{name}/v{max_version + 1:06d}"

    def _finish(self, path: str, marker: dict) -> None:
        folders.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(marker))
        log.info("Wrote %s", path)

    def _marker(self, path: str) -> dict | None:
        if not folders.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
            return None
        try:
            return json.loads(folders.read_text(self.spark, f"{path}/{_COMMIT_MARKER}"))
        except json.JSONDecodeError:
            return None

    def _require(self, name: str) -> str:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds no complete version of {name}"
            )
        return path
