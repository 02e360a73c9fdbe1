"""Test feature screening and exploration jobs against independent pandas implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import cohorts, exploration
from riskloom.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture
def stored(awkward_dir):
    return lambda name: pd.read_parquet(f"{awkward_dir}/{name}.parquet")


def reference_ks_statistic(values: pd.Series, labels: pd.Series) -> float:
    cdfs = pd.crosstab(
        values.astype(float).round(6).fillna(np.inf), labels, normalize="columns"
    ).cumsum()
    return (cdfs[0] - cdfs[1]).abs().max()


def test_value_counts(spark, awkward_dir, stored):
    counts_by_column = (
        exploration.value_counts(spark, awkward_dir)
        .toPandas()
        .sort_values("place")
        .groupby("column_name")
    )
    for values in (
        stored("application_train").organization_type,
        stored("bureau_balance").loan_state,
    ):
        actual = counts_by_column.get_group(values.name)
        expected = values.value_counts().items()
        assert list(zip(actual.category, actual.n_rows)) == sorted(
            expected, key=lambda item: (-item[1], item[0])
        )


def test_correlation_matrix(spark, awkward_dir, stored):
    actual = exploration.correlation_matrix(spark, awkward_dir).toPandas()
    actual = actual.pivot(index="column_a", columns="column_b", values="r")
    train = stored("application_train")
    assert actual.shape == (5, 5) and np.allclose(
        actual, train[actual.columns].abs().corr()
    )


def test_cohort_feature_selection_returns_highest_and_lowest_correlations(
    spark, awkward_dir, store
):
    actual = cohorts.cohort_feature_selection(
        spark, awkward_dir, store.folder, per_end=3
    ).toPandas()
    columns = (
        pd.read_parquet(f"{awkward_dir}/application_test.parquet")
        .select_dtypes("number")
        .columns[1:]
    )
    imputed = store.read("application_train_imputed").toPandas()
    correlations = (
        imputed[[*columns, "target"]]
        .astype(float)
        .corr()
        .target.drop("target")
        .dropna()
    )
    assert dict(zip(actual.feature, actual.r)) == pytest.approx(
        {**correlations.nsmallest(3), **correlations.nlargest(3)}
    )
