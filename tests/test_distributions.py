"""Test column statistics against NumPy, with single and multiple range partitions."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators.distributions import (
    select_top_by_ks,
    column_statistics,
    quantiles,
    rank_by_ks,
)
from tests.helpers import pairwise_auc

PROBABILITIES = (0.005, 0.25, 0.5, 0.995)


@pytest.fixture(scope="module")
def sample():
    rng, n = np.random.default_rng(1), 6000
    labels = (rng.random(n) < 0.2).astype(np.int32)
    with_missing = rng.normal(size=n)
    with_missing[rng.random(n) < 0.2 + 0.2 * labels] = np.nan
    with_missing[:3] = np.inf, -np.inf, -0.0
    columns = {
        "smooth": rng.normal(size=n) + labels / 2,
        "mostly_zero": np.where(rng.random(n) < 0.7, 0.0, rng.exponential(size=n)),
        "few_values": rng.integers(4, size=n) + labels * 1.0,
        "far_from_zero": 1e9 + rng.normal(size=n),
        "sorted": np.arange(n) ** 2.0,
        "gappy": with_missing,
    }
    return labels, columns


@pytest.fixture(scope="module")
def rows(spark, sample):
    labels, columns = sample
    return spark.createDataFrame(pa.table(columns | {"label": labels})).coalesce(5)


def reference_ks_statistic(values, labels):
    values = np.where(np.isfinite(values), values, np.inf)
    cdfs = [
        np.searchsorted(np.sort(values[labels == k]), values, "right")
        / np.sum(labels == k)
        for k in (0, 1)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


@pytest.mark.parametrize("limit", [1_000_000, 200])
def test_exact_statistics(rows, sample, rows_per_task, limit):
    rows_per_task(limit)
    labels, columns = sample
    for stats in column_statistics(
        rows, list(columns), "label", PROBABILITIES
    ).collect():
        is_finite = np.isfinite(columns[stats.feature])
        values = columns[stats.feature][is_finite]
        classes = labels[is_finite]
        assert (stats.n_rows, stats.n_values, stats.low, stats.high) == (
            len(labels),
            len(values),
            min(values),
            max(values),
        )
        assert stats.quantiles == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12
        )
        assert stats.median_positive == pytest.approx(
            np.median(values[classes == 1]), rel=1e-12
        )
        assert stats.median_negative == pytest.approx(
            np.median(values[classes == 0]), rel=1e-12
        )
        assert (stats.mean, stats.std) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        assert stats.r == pytest.approx(np.corrcoef(values, classes)[0, 1], abs=1e-6)
        assert stats.ks == pytest.approx(
            reference_ks_statistic(columns[stats.feature], labels)
        )
        assert stats.ks_present == pytest.approx(
            reference_ks_statistic(values, classes)
        )
        assert stats.auc == pytest.approx(pairwise_auc(classes, values))


@pytest.mark.parametrize("limit", [1_000_000, 300])
def test_clipped_statistics_match_numpy(rows, sample, rows_per_task, limit):
    rows_per_task(limit)
    labels, columns = sample
    for stats in column_statistics(
        rows, list(columns), "label", clip_at=(0.75, 0.9)
    ).collect():
        values = np.where(
            np.isfinite(columns[stats.feature]), columns[stats.feature], np.nan
        )
        clipped = np.clip(values, *np.nanquantile(values, (0.75, 0.9)))
        assert stats.ks == pytest.approx(reference_ks_statistic(clipped, labels))
        assert stats.clipped.mean == pytest.approx(np.nanmean(clipped))
        assert stats.clipped.squares / stats.clipped.n == pytest.approx(
            np.nanvar(clipped), rel=1e-5
        )


@pytest.mark.parametrize("limit", [1_000_000, 500])
def test_sketch_estimates_are_within_error_bound(rows, sample, rows_per_task, limit):
    rows_per_task(limit)
    labels, columns = sample
    feature_stats = column_statistics(
        rows, list(columns), "label", PROBABILITIES, error=0.05
    ).collect()
    ks_errors = [
        abs(stats.ks - reference_ks_statistic(columns[stats.feature], labels))
        for stats in feature_stats
    ]
    assert 0 < max(ks_errors) < 0.05
    for stats in feature_stats:
        is_finite = np.isfinite(columns[stats.feature])
        values = columns[stats.feature][is_finite]
        assert stats.n_values == len(values)
        assert abs(stats.auc - pairwise_auc(labels[is_finite], values)) < 0.05
        for probability, estimate in zip(PROBABILITIES, stats.lower_quantiles):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.05
            assert np.mean(values <= estimate) >= probability - 0.05


def test_quantiles_interpolate_and_are_none_for_all_null_column(table):
    df = table("x int, empty double", *((x, None) for x in (1, 2, 3, 4, None)))
    actual = quantiles(df, ["x", "empty"], 0.005, 0.5, 0.995)
    assert actual == {"x": pytest.approx([1.015, 2.5, 3.985]), "empty": [None] * 3}


def test_ks_ranking_treats_nulls_as_highest_and_breaks_ties_by_name(table):
    pairs = [(0, 1.0), (0, 2.0), (1, 1.0), (1, 2.0), (1, None), (1, None)]
    df = table(
        "label int, b double, a double, constant double",
        *((label, x, x, 1.0) for label, x in pairs),
    )
    ranking_df = rank_by_ks(column_statistics(df, ["constant", "b", "a"], "label"))
    assert sorted(
        ranking_df.select("place", "feature", "ks", "ks_present").collect()
    ) == [
        (1, "a", 0.5, 0.0),
        (2, "b", 0.5, 0.0),
        (3, "constant", 0.0, 0.0),
    ]
    assert select_top_by_ks(df, ["constant", "b", "a"], "label", 2) == ["a", "b"]


@pytest.mark.parametrize("content", [[], [(0, 1.0), (0, 2.0)]])
def test_separation_metrics_are_null_without_both_classes(table, content):
    (stats,) = column_statistics(
        table("label int, x double", *content), ["x"], "label"
    ).collect()
    assert (stats.n_rows, stats.ks, stats.auc, stats.r, stats.median_positive) == (
        len(content),
        None,
        None,
        None,
        None,
    )
