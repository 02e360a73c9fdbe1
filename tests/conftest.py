"""Shared fixtures for the Spark session and the lending test datasets."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.operators.skew import ROWS_PER_TASK_CONF
from riskloom.session import local_session
from riskloom.sources.tables import create_small_dataframe

UNIQUE_KEY_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "previous_application",
    "features_train_revised",
    "features_test_revised",
)
NON_UNIQUE_KEY_TABLES = (
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
UNMODIFIED_TABLES = ("user_behaviour_pay_status", "application_csv_lines")


@pytest.fixture(scope="session")
def spark():
    session = local_session(8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def rows_per_task(spark):
    """Yield a setter for the group and column split threshold, so small tables can exercise large-table code paths."""
    yield lambda limit: spark.conf.set(ROWS_PER_TASK_CONF, str(limit))
    spark.conf.unset(ROWS_PER_TASK_CONF)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset with shuffled rows, extra nulls, an all-null column, duplicate rows and a hot key."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in (*UNIQUE_KEY_TABLES, *NON_UNIQUE_KEY_TABLES, *UNMODIFIED_TABLES):
        arrow_table = pq.read_table(f"{small_dir}/{name}.parquet")
        columns = {}
        for column, values in zip(arrow_table.column_names, arrow_table.columns):
            if column == "sk_id_curr" and "sk_id_prev" in arrow_table.column_names:
                values = pc.if_else(
                    rng.random(len(arrow_table)) < 0.3, values[0], values
                )
            elif (
                not column.startswith(("sk_id", "target", "x"))
                and name not in UNMODIFIED_TABLES
            ):
                null_mask = rng.random(len(arrow_table)) < (
                    1 if column == "building_yard" else 0.05
                )
                values = pc.if_else(null_mask, pa.scalar(None, values.type), values)
            columns[column] = values
        duplicate_indices = rng.integers(
            len(arrow_table),
            size=len(arrow_table) // 20 * (name in NON_UNIQUE_KEY_TABLES),
        )
        row_indices = rng.permutation(
            np.concatenate([np.arange(len(arrow_table)), duplicate_indices])
        )
        pq.write_table(
            pa.table(columns).take(row_indices), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def edited_dir(tiny_dir, tmp_path):
    """Return a factory that copies the tiny dataset, applying Arrow table transforms keyed by table name."""

    def copy_tables(**transforms) -> str:
        output_dir = tmp_path / f"tables-{len(list(tmp_path.iterdir()))}"
        output_dir.mkdir()
        for name in (*UNIQUE_KEY_TABLES, *NON_UNIQUE_KEY_TABLES, *UNMODIFIED_TABLES):
            arrow_table = pq.read_table(f"{tiny_dir}/{name}.parquet")
            pq.write_table(
                transforms[name](arrow_table) if name in transforms else arrow_table,
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return copy_tables
