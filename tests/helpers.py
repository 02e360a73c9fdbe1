"""Assertion helpers and brute-force reference implementations."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.plans.screening_sql import STANDARDIZED_TOP_FEATURES

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def is_close(a, b) -> bool:
    """Compare values recursively, with a float tolerance for differences in summation order."""
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual_df: DataFrame, expected: Sequence[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    float_mask = [
        data_type in ("double", "array<double>") for _, data_type in actual_df.dtypes
    ]

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, (int, float)) else ""
            for value in row
        ]

    actual_rows = sorted(map(tuple, actual_df.collect()), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(
                actual_df.columns, actual_row, expected_row, strict=True
            )
            if not is_close(a, b)
        }
        assert not mismatches, f"Row {actual_row[:3]} differs in {mismatches}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(dtype)
            or f"array<{_DUCKDB_TO_SPARK_TYPES[dtype[:-2]]}>"
            for dtype in map(str, result.types)
        ]
        assert actual_df.dtypes == list(
            zip(result.columns, expected_types)
        ), f"{actual_df.dtypes} instead of {result.columns}"
        assert_rows_equal(actual_df, result.fetchall())


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_ridge_scores(data_dir: Path | str) -> pd.Series:
    """Compute ridge baseline scores for all applications, using Newton's method on features built in pandas."""
    splits = [
        pd.read_parquet(f"{data_dir}/application_{split}.parquet")
        for split in ("train", "test")
    ]
    applications = pd.concat(splits).set_index("sk_id_curr")
    labels = applications.pop("target").dropna().to_numpy()
    is_train = np.arange(len(applications)) < len(splits[0])
    features = pd.get_dummies(applications, dtype=float)
    features = features.fillna(features[is_train].median()).dropna(axis=1)
    train_min = features[is_train].min()
    train_max = features[is_train].max()
    design = np.c_[
        (features - train_min) / (train_max - train_min).replace(0, 1),
        np.ones(len(applications)),
    ]

    train_design = design[is_train]
    beta = np.zeros(design.shape[1])
    penalty = np.diag([*np.full(len(beta) - 1, 10_000.0), 0])
    for _ in range(12):
        probability = 1 / (1 + np.exp(-train_design @ beta))
        hessian = (
            train_design.T * probability * (1 - probability)
        ) @ train_design + penalty
        beta -= np.linalg.solve(
            hessian, train_design.T @ (probability - labels) + penalty @ beta
        )
    return pd.Series(1 / (1 + np.exp(-design @ beta)), applications.index)


def assert_lasso_is_optimal(coefficients_df: DataFrame, data_dir: Path | str) -> None:
    """Assert that the fit is sparse, reports the correct objective and is as good as accelerated proximal descent."""
    with connect_duckdb(data_dir) as connection:
        train_pdf = (
            connection.sql(STANDARDIZED_TOP_FEATURES).filter("origin = 'train'").df()
        )
    design = np.c_[np.stack(train_pdf.features), np.ones(len(train_pdf))]
    labels = train_pdf.target.to_numpy(int)
    sample_weight = 0.01 * len(labels) / (2 * np.bincount(labels)[labels])
    is_penalized = np.arange(design.shape[1]) < design.shape[1] - 1

    def objective(beta):
        return np.abs(beta[is_penalized]).sum() + sample_weight @ np.logaddexp(
            0, (1 - 2 * labels) * (design @ beta)
        )

    step_size = 4 / np.linalg.norm(design * np.sqrt(sample_weight)[:, None], 2) ** 2
    reference_beta = previous_beta = np.zeros(design.shape[1])
    for n in range(500):
        extrapolated = reference_beta + n / (n + 3) * (reference_beta - previous_beta)
        updated = extrapolated - step_size * (
            (sample_weight * (1 / (1 + np.exp(-(design @ extrapolated))) - labels))
            @ design
        )
        reference_beta, previous_beta = (
            np.sign(updated)
            * np.maximum(np.abs(updated) - step_size * is_penalized, 0),
            reference_beta,
        )

    actual_pdf = coefficients_df.toPandas().set_index("feature")
    beta = actual_pdf.coefficient[
        [*sorted(actual_pdf.index.drop("intercept")), "intercept"]
    ].to_numpy()
    assert np.allclose(actual_pdf.objective, objective(beta), rtol=1e-9, atol=0)
    assert objective(beta) <= 1.0001 * objective(
        reference_beta
    ), f"{objective(beta)} against {objective(reference_beta)}"
    assert 0 < np.count_nonzero(beta) < len(beta)
