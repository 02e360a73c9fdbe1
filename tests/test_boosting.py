"""Test boosting against per-round NumPy calculations, MLlib scores and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from riskloom.models.vectors import MISSING_SENTINEL, TrainingTable

FEATURES = ["signal", "gappy", "noise", "constant"]


@pytest.fixture(scope="module")
def data():
    rng, n = np.random.default_rng(5), 3000
    signal = rng.normal(size=n)
    is_missing = rng.random(n) < 0.3
    return {
        "id": np.arange(n),
        "fold": np.arange(n, dtype=np.int32) % 3,
        "y": (
            rng.random(n) < 1 / (1 + np.exp(1.5 - 1.5 * signal - 2 * is_missing))
        ).astype(np.int32),
        "signal": signal,
        "gappy": np.where(
            is_missing, rng.choice([np.nan, np.inf, -np.inf], n), rng.random(n)
        ),
        "noise": rng.random(n),
        "constant": np.ones(n),
    }


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(pa.table(data))


def compute_round_contributions(fit, df) -> np.ndarray:
    """Return each boosting round's contribution to the log-odds of each row."""
    leaves = (
        PipelineModel(fit.model.stages[:-1])
        .transform(df)
        .orderBy("id")
        .select("leaves")
        .collect()
    )
    leaf_ids_by_round = np.array([row.leaves.toArray() for row in leaves], int).T
    return np.array(
        [
            np.take(values, leaf_ids)
            for values, leaf_ids in zip(fit.ensemble.leaf_values, leaf_ids_by_round)
        ]
    )


def test_missing_values_become_sentinel_in_sparse_and_dense_vectors(table):
    records = [
        (0, 1, 0.0, 0.0, 0.0, 0.0),
        (1, 0, 1.0, 2.0, None, 4.0),
        (2, 0, 0.0, 0.0, float("inf"), 0.0),
    ]
    training_table = TrainingTable(
        table("id int, y int, a double, b double, c double, d double", *records),
        "id",
        "y",
        "abcd",
    )
    vectors = [row.features.toArray().tolist() for row in training_table.rows.collect()]
    assert vectors == [
        [0, 0, 0, 0],
        [1, 2, MISSING_SENTINEL, 4],
        [0, 0, MISSING_SENTINEL, 0],
    ]


@pytest.mark.parametrize(("n_fits", "expected"), [(1, 8), (2, 4), (10, 3)])
def test_concurrent_fits_reduce_partition_count(rows, monkeypatch, n_fits, expected):
    monkeypatch.setattr("riskloom.models.vectors._CELLS_IN_ONE_PARTITION", 200)
    training_table = TrainingTable(rows, "id", "y", FEATURES, n_fits)
    assert (
        training_table.rows.rdd.getNumPartitions(),
        training_table.rows.count(),
    ) == (expected, 3000)
