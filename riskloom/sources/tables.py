"""Read raw tables from a directory of Parquet files or CSV files with headers."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.csv_files import read_csv
from riskloom.sources.folders import exists, list_directory
from riskloom.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the directory, falling back to ``<name>.csv``."""
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    return read_csv_table(spark, data_dir, name)


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.csv`` (case-insensitive), using the table's declared schema if it has one."""
    return read_csv(spark, _find_csv_path(spark, data_dir, name), SCHEMAS.get(name))


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        path if exists(spark, path) else _find_csv_path(spark, data_dir, name)
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _find_csv_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for entry in list_directory(spark, str(data_dir)):
        if entry.lower() == f"{name}.csv":
            return f"{data_dir}/{entry}"
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or fitted values, with exact size statistics for the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_small_table(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table of 1 to 64 MiB across the available cores before expensive per-row work.

    Such a table is usually a single Parquet row group, read by one task. Tables outside this range are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_mib = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) / 2**20
    )
    return (
        df.repartition(min(cores, math.ceil(4 * size_mib)), key)
        if 1 <= size_mib <= 64
        else df
    )
