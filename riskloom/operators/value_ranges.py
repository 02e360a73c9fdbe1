"""Distributed sorting of many large series in a single shuffle.

Each task sorts its portion of a series, run-length encodes it and splits the result at the series' range bounds. Data
is shuffled as packed sorted runs instead of one row per value, so even a heavily skewed value takes only one entry per
run. When a series spans several ranges, the per-range totals let each merge task compute the global ranks of its
values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.operators.skew import get_rows_per_task, estimate_num_tasks
from riskloom.sources.folders import checkpoint_dataframe

# Extracts ``(position, values, labels)`` for each series in a chunk of rows.
SeriesReader = Callable[[pa.Table], Iterable[tuple[int, np.ndarray, np.ndarray]]]

_ENTRY_DTYPE = np.dtype([("value", "f8"), ("count", "i8")])
_RUN_SCHEMA = "position int, part int, label int, n_rows bigint, n_present bigint, n_below bigint, entries binary"
_CHUNK_BYTES = 64 << 20
_SAMPLES_PER_RANGE = 50

# Fixed cost of merging one series, expressed as an equivalent number of values.
_OVERHEAD_PER_SERIES = 10_000

# Caps the number of range bounds collected to the driver and sent to every task.
_MAX_RANGES = 16_384


@dataclass(frozen=True)
class ValueRange:
    """The distinct values in one range of a series, in ascending order. All counts are indexed by label (0 or 1).

    ``counts`` holds the frequency of each value and ``below`` the number of values in all lower ranges. ``present`` is
    the non-missing count of the whole series, and ``rows`` is its row count including missing values.
    """

    values: np.ndarray
    counts: np.ndarray
    below: np.ndarray
    present: np.ndarray
    rows: np.ndarray

    def upto(self) -> np.ndarray:
        """Return the series-wide cumulative counts per label, up to and including each value."""
        return self.below[:, None] + np.cumsum(self.counts, axis=1)

    def auc_share(self) -> float | None:
        """Return the contribution of this range's positive rows to the series AUC, or None if a class is absent."""
        n_pairs = float(self.present[0]) * float(self.present[1])
        return (
            float(np.sum(self.counts[1] * (self.upto()[0] - self.counts[0] / 2)))
            / n_pairs
            if n_pairs
            else None
        )


@dataclass(frozen=True)
class Series:
    """``n_series`` indexed series of at most ``n_rows`` labelled values each. NaN and infinities count as missing."""

    scans: Sequence[tuple[DataFrame, SeriesReader]]
    n_series: int
    n_rows: int

    def measure(
        self,
        metric_fn: Callable[[ValueRange], dict],
        schema: str,
        error: float | None = None,
    ) -> DataFrame:
        """Apply ``metric_fn`` and return one row per series and range, with ``position`` and the ``schema`` fields.

        If ``error`` is set, runs are lossily compressed before the shuffle and each series is merged as a single range.
        The cumulative distribution of each class is then underestimated by less than ``error``, never overestimated.
        """
        n_parts = min(math.ceil(self.n_rows / self._values_per_task()), _MAX_RANGES)
        if error is None:
            runs = (
                _with_series_counts(self._runs(self._bounds(n_parts)))
                if n_parts > 1
                else self._runs({})
            )
            return self._merge(runs, metric_fn, schema)
        if not 0 < error < 1:
            raise ValueError(f"The error must lie between 0 and 1, not {error}")
        runs = self._runs({}, error / 2, max(n_parts, 1))
        if n_parts > 1:
            runs = runs.groupBy("position", "part", "label").applyInArrow(
                _make_run_compactor(error / 2), _RUN_SCHEMA
            )
        return self._merge(runs, metric_fn, schema)

    def _values_per_task(self) -> int:
        # A packed value is much smaller than a row, so more of them fit in a task.
        return 4 * get_rows_per_task(self.scans[0][0])

    def _merge(
        self, runs: DataFrame, metric_fn: Callable[[ValueRange], dict], schema: str
    ) -> DataFrame:
        output_schema = StructType.fromDDL(f"position int, {schema}")
        arrow_schema = to_arrow_schema(output_schema)

        def compute_range_metrics(key, group):
            return pa.Table.from_pylist(
                [{"position": key[0].as_py(), **metric_fn(_merge_runs(group))}],
                arrow_schema,
            )

        n_values = self.n_series * max(self.n_rows, _OVERHEAD_PER_SERIES)
        n_tasks = estimate_num_tasks(
            runs, n_values, least=40 * _OVERHEAD_PER_SERIES, most=16_000_000
        )
        grouped = runs.repartition(n_tasks, "position", "part").groupBy(
            "position", "part"
        )
        return grouped.applyInArrow(compute_range_metrics, output_schema)

    def _bounds(self, n_ranges: int) -> dict[int, np.ndarray]:
        """Estimate bounds for similarly sized ranges from a sample. They affect partitioning only, not correctness."""
        fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / self.n_rows)
        scans = [(df.sample(fraction, seed=0), reader) for df, reader in self.scans]
        sample = Series(scans, self.n_series, math.ceil(fraction * self.n_rows))

        def compute_bounds(full_range: ValueRange) -> dict:
            ranks = np.arange(1, n_ranges) * full_range.present.sum() / n_ranges
            indices = np.unique(np.searchsorted(full_range.upto().sum(axis=0), ranks))
            return {
                "cuts": full_range.values[
                    indices[indices < len(full_range.values)]
                ].tobytes()
            }

        packed_bounds = sample._merge(
            sample._runs({}), compute_bounds, "cuts binary"
        ).collect()
        return {position: np.frombuffer(packed) for position, packed in packed_bounds}

    def _runs(
        self, bounds: Mapping[int, np.ndarray], error: float = 0.0, n_salts: int = 1
    ) -> DataFrame:
        def build_runs(
            reader: SeriesReader, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            salt = TaskContext.get().partitionId() % n_salts
            for chunk in _iter_chunks(batches):
                for position, values, labels in reader(chunk):
                    for label in (0, 1):
                        subset = values[labels == label]
                        if len(subset):
                            entries = _compress_entries(
                                *np.unique(
                                    subset[np.isfinite(subset)], return_counts=True
                                ),
                                error,
                            )
                            yield _partition_entries(
                                entries,
                                bounds.get(position, ()),
                                position,
                                salt,
                                label,
                                len(subset),
                            )

        return reduce(
            DataFrame.union,
            (
                df.mapInArrow(partial(build_runs, reader), _RUN_SCHEMA)
                for df, reader in self.scans
            ),
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_entries(
    values: np.ndarray, counts: np.ndarray, error: float
) -> np.ndarray:
    """Compress sorted values into entries, adding each dropped value's count to the next retained value."""
    step = int(error * counts.sum())
    if step > 1:
        cumulative_counts = np.cumsum(counts)
        keep_mask = np.diff(cumulative_counts // step, prepend=0) > 0
        keep_mask[-1] = True
        values = values[keep_mask]
        counts = np.diff(cumulative_counts[keep_mask], prepend=0)
    entries = np.empty(len(values), _ENTRY_DTYPE)
    entries["value"], entries["count"] = values, counts
    return entries


def _partition_entries(
    entries: np.ndarray,
    bounds: Sequence[float],
    position: int,
    part: int,
    label: int,
    n_rows: int,
):
    """Build a batch of one run per non-empty range, numbered from ``part``. The first run also counts missing rows."""
    offsets = np.concatenate(
        [[0], np.searchsorted(entries["value"], bounds), [len(entries)]]
    )
    non_empty_ranges = (
        np.flatnonzero(np.diff(offsets)) if len(entries) else np.zeros(1, np.int64)
    )
    offsets = np.append(offsets[non_empty_ranges], len(entries))
    n_runs = len(non_empty_ranges)
    n_present = np.diff(np.concatenate([[0], np.cumsum(entries["count"])])[offsets])
    buffers = [
        None,
        pa.py_buffer((offsets * _ENTRY_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.record_batch(
        {
            "position": np.full(n_runs, position, np.int32),
            "part": (part + non_empty_ranges).astype(np.int32),
            "label": np.full(n_runs, label, np.int32),
            "n_rows": np.append(n_rows - n_present[1:].sum(), n_present[1:]),
            "n_present": n_present,
            "n_below": np.zeros(n_runs, np.int64),
            "entries": pa.Array.from_buffers(pa.binary(), n_runs, buffers),
        }
    )


def _with_series_counts(runs: DataFrame) -> DataFrame:
    """Zero the per-run counts and append an empty run per range and label that holds the series-wide counts."""
    runs = checkpoint_dataframe(runs)
    sum_exprs = (
        F.expr(f"sum(IF(label = side, {name}, 0)) AS {name}")
        for name in ("n_rows", "n_present")
    )
    totals = (
        runs.withColumn("side", F.explode(F.lit([0, 1])))
        .groupBy("position", "part", "side")
        .agg(*sum_exprs)
    )
    series_window = Window.partitionBy("position", "side")
    counts = totals.select(
        "position",
        "part",
        "side",
        F.sum("n_rows").over(series_window),
        F.sum("n_present").over(series_window),
        F.sum("n_present").over(series_window.orderBy("part")) - F.col("n_present"),
        F.lit(b""),
    )
    return runs.withColumns(
        dict.fromkeys(("n_rows", "n_present", "n_below"), F.lit(0).cast("bigint"))
    ).union(counts)


def _merge_runs(runs: pa.Table) -> ValueRange:
    labels = runs["label"].to_numpy()
    packed = runs["entries"].to_numpy()
    by_label = [
        np.frombuffer(b"".join(packed[labels == label]), _ENTRY_DTYPE)
        for label in (0, 1)
    ]
    values, inverse = np.unique(
        np.concatenate([entries["value"] for entries in by_label]), return_inverse=True
    )
    counts = np.zeros((2, len(values)), np.int64)
    for label_counts, entries, indices in zip(
        counts, by_label, np.split(inverse, [len(by_label[0])])
    ):
        np.add.at(label_counts, indices, entries["count"])

    def sum_by_label(name: str) -> np.ndarray:
        return np.array(
            [runs[name].to_numpy()[labels == label].sum() for label in (0, 1)]
        )

    return ValueRange(
        values,
        counts,
        sum_by_label("n_below"),
        sum_by_label("n_present"),
        sum_by_label("n_rows"),
    )


def _make_run_compactor(error: float) -> Callable[[tuple, pa.Table], pa.Table]:
    def compact_runs(key, runs):
        position, _, label = (field.as_py() for field in key)
        merged = _merge_runs(runs)
        entries = _compress_entries(merged.values, merged.counts[label], error)
        return pa.Table.from_batches(
            [_partition_entries(entries, (), position, 0, label, merged.rows[label])]
        )

    return compact_runs
