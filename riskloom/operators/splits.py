"""Deterministic holdout and k-fold splits with exact sizes, and class weights.

Rows are ordered by a seeded hash of their key, so splits are independent of input order and partitioning. No sort is
needed: a few small aggregations find the hash boundaries between splits, and rows are then assigned by a projection.
Keys must be unique for the sizes to be exact.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLD = "fold"
SPLIT = "split"

# Each scan resolves up to 12 more bits of the 64-bit hash, so it collects at most 4,096 counts per boundary.
_SHIFTS = (52, 40, 28, 16, 4, 0)

PartSizes = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def assign_holdout(
    df: DataFrame, key: str, label: str, fraction: float, seed: int
) -> DataFrame:
    """Add a stratified ``split`` column: 'valid' for the rounded fraction of each class, and 'train' for the rest."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")

    def compute_holdout_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        ratio = Decimal(str(fraction))
        n_valid = {
            stratum: int((ratio * count).to_integral_value(ROUND_HALF_UP))
            for stratum, count in counts.items()
        }
        return {
            stratum: [n_valid[stratum], count - n_valid[stratum]]
            for stratum, count in counts.items()
        }

    split_index = _assign_split_index(
        df, key, seed, F.col(label).cast("int"), compute_holdout_sizes
    )
    return df.withColumn(SPLIT, F.when(split_index == 0, "valid").otherwise("train"))


def assign_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    seed: int,
    stratify_by: str | None = None,
    first_fold: int = 1,
) -> DataFrame:
    """Add ``fold``, numbered from ``first_fold``. Fold sizes differ by at most one, with the larger folds first.

    With ``stratify_by``, the row counts of each class also differ by at most one across folds.
    """
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, not {n_folds}")

    def compute_fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        # Assign remainders round-robin, continuing from the previous class, to keep the total fold sizes balanced.
        n_assigned, fold_sizes = 0, {}
        for stratum, count in sorted(counts.items()):
            base_size, remainder = divmod(count, n_folds)
            fold_sizes[stratum] = [
                base_size + ((fold - n_assigned) % n_folds < remainder)
                for fold in range(n_folds)
            ]
            n_assigned += count
        return fold_sizes

    stratum = F.col(stratify_by).cast("int") if stratify_by else F.lit(0)
    return df.withColumn(
        FOLD,
        _assign_split_index(df, key, seed, stratum, compute_fold_sizes) + first_fold,
    )


def _assign_split_index(
    df: DataFrame, key: str, seed: int, stratum: Column, compute_sizes: PartSizes
) -> Column:
    """Return each row's 0-based split index, dividing each stratum in hash order into splits of the given sizes."""
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    hashes = df.select(stratum.alias("stratum"), key_hash.alias("draw")).where(
        "stratum IS NOT NULL"
    )
    index = F.lit(None).cast("int")
    for value, bounds in _find_split_boundaries(hashes, compute_sizes).items():
        index = F.when(
            stratum == value,
            sum(((key_hash >= b).cast("int") for b in bounds), F.lit(0)),
        ).otherwise(index)
    return index


def _find_split_boundaries(
    hashes: DataFrame, compute_sizes: PartSizes
) -> dict[int, list[int]]:
    """Find the hash values at which a new split starts in each stratum, using radix selection.

    A pending boundary is a tuple of its stratum, its known hash prefix, and its rank among the hashes with that prefix.
    """
    buckets = _count_buckets(hashes, _SHIFTS[0], F.lit(0))
    totals = {
        stratum: sum(count for _, count in counts)
        for (stratum, _), counts in buckets.items()
    }
    bounds = {stratum: [] for stratum in totals}
    pending = [
        (stratum, 0, rank)
        for stratum, sizes in compute_sizes(totals).items()
        for rank in accumulate(sizes[:-1])
        if rank < totals[stratum]
    ]
    for shift, next_shift in zip(_SHIFTS, (*_SHIFTS[1:], None)):
        unresolved = []
        for stratum, prefix, rank in pending:
            for bucket, count in buckets[stratum, prefix]:
                if rank < count:
                    break
                rank -= count
            if rank == 0 or next_shift is None:
                bounds[stratum].append(bucket << shift)
            else:
                unresolved.append((stratum, bucket, rank))
        if not unresolved:
            break
        pending = unresolved
        high_bits = F.shiftright("draw", shift)
        buckets = _count_buckets(
            hashes.where(high_bits.isin([prefix for _, prefix, _ in pending])),
            next_shift,
            high_bits,
        )
    return bounds


def _count_buckets(
    hashes: DataFrame, shift: int, prefix: Column
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    bucketed = hashes.select(
        "stratum", prefix.alias("prefix"), F.shiftright("draw", shift).alias("bucket")
    )
    buckets = defaultdict(list)
    for stratum, high_bits, bucket, count in sorted(
        bucketed.groupBy(*bucketed.columns).count().collect()
    ):
        buckets[stratum, high_bits].append((bucket, count))
    return buckets


def split_sizes(df: DataFrame, label: str, split_col: str = SPLIT) -> dict[str, dict]:
    """Return the row count and positive label rate of each split."""
    stats = (
        df.groupBy(split_col)
        .agg(F.count("*"), F.avg(F.col(label).cast("double")))
        .collect()
    )
    return {
        split: {"n_rows": n_rows, "default_rate": rate} for split, n_rows, rate in stats
    }


@dataclass(frozen=True)
class ClassBalance:
    """Class counts for a binary ``label``, and sample weights that correct for class imbalance."""

    label: str
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label: str):
        """Create an instance by counting the negative and positive rows."""
        return cls(
            label,
            *df.agg(
                *(F.count_if(F.col(label).cast("int") == value) for value in (0, 1))
            ).first(),
        )

    def positive_rate(self) -> Column:
        """Return the fraction of rows with a positive label."""
        return F.try_divide(
            F.lit(self.positives), F.lit(self.negatives + self.positives)
        )

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to the row count, with each class contributing half."""
        return F.try_divide(
            F.lit((self.negatives + self.positives) / 2), self._class_size()
        )

    def positive_weight(self) -> Column:
        """Return sample weights that keep negative rows at 1 and scale positive rows to the same total weight."""
        return F.try_divide(F.lit(self.negatives), self._class_size())

    def _class_size(self) -> Column:
        return F.when(F.col(self.label).cast("int") == 1, self.positives).otherwise(
            self.negatives
        )
