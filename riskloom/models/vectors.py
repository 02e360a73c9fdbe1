"""Assemble feature columns into MLlib feature vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.sql import literal, quoted
from riskloom.operators.fitted import FittedTransformer
from riskloom.operators.splits import FOLD
from riskloom.sources.folders import checkpoint_dataframe

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"

# MLlib trees do not support missing values. This sentinel is below all other values, so a single split isolates it.
MISSING_SENTINEL = -1e300

_CELLS_IN_ONE_PARTITION = 250_000
_MAX_CELLS_PER_PARTITION = 32_000_000

# A straggler among concurrent fits, or a later refit, should still be able to use several cores.
_MIN_SHARED_PARTITIONS = 3


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing null, NaN and infinities with ``MISSING_SENTINEL``."""
    # Avoid a lambda over the array: Spark would evaluate it, and the column expressions feeding it, without codegen.
    cast_exprs = (f"double({quoted(name)})" for name in columns)
    return F.expr(
        sql.array(
            f"IF(abs({expr}) < {literal(-MISSING_SENTINEL)}, {expr}, {literal(MISSING_SENTINEL)})"
            for expr in cast_exprs
        )
    )


class Vectorize(FittedTransformer):
    """Adds the dense vector column ``features``. The fitted state is the list of input columns."""

    def cells(self) -> Column:
        """Return the feature values as an array column."""
        return feature_array(self.learned)

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(FEATURES, array_to_vector(self.cells()))


def _compressed(rows: DataFrame, n_features: int) -> DataFrame:
    """Convert vectors to sparse format where it saves space, as it does for indicators and level frequencies."""
    sized_df = VectorSizeHint(
        inputCol=FEATURES, size=n_features, handleInvalid="optimistic"
    ).transform(rows)
    assembled_df = VectorAssembler(
        inputCols=[FEATURES], outputCol="_compressed"
    ).transform(sized_df)
    return (
        assembled_df.withColumn(FEATURES, F.col("_compressed"))
        .withMetadata(FEATURES, {})
        .drop("_compressed")
    )


@dataclass(frozen=True)
class Weighting:
    """SQL expressions for one model's training filter and sample weight, plus the total weight and its log-odds."""

    is_fitted: str
    weight: str
    total: float
    log_odds: float


class TrainingTable:
    """Training data with ``fold``, ``label`` and ``features`` columns, vectorized once and reused across fits.

    Rows are checkpointed to the shared folder, so executor loss never triggers recomputation from the raw tables.
    Partitioning and order depend only on the key, table size and ``n_fits``, so seeded sampling is independent of the
    input's order and partitioning and of the cluster. ``n_fits`` is the number of concurrent fits. If there is no
    ``fold`` column, all rows are assigned to fold 0.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        features: Sequence[str] | Vectorize,
        n_fits: int = 1,
    ):
        self.vectorizer = (
            features if isinstance(features, Vectorize) else Vectorize(list(features))
        )
        self.features = list(self.vectorizer.learned)
        fold_and_label = (F.col(FOLD) if FOLD in rows.columns else F.lit(0)).alias(
            FOLD
        ), F.col(label).cast("int").alias(LABEL)
        self._sizes = rows.groupBy(*fold_and_label).count().collect()
        self.n_rows = sum(self.class_sizes())
        if not self.n_rows or not self.features:
            raise ValueError(
                "There is nothing to learn from: training needs labelled rows and features"
            )

        vectorized_df = _compressed(
            self.vectorizer.transform(rows).select(key, *fold_and_label, FEATURES),
            len(self.features),
        )
        n_partitions = _n_partitions(self.n_rows * len(self.features), n_fits)
        partitioned_df = vectorized_df.repartition(
            n_partitions, key
        ).sortWithinPartitions(key)
        self.rows = checkpoint_dataframe(partitioned_df.drop(key))

    def class_sizes(self, holdout_fold: int | None = None) -> tuple[int, int]:
        """Return the negative and positive row counts, excluding the holdout fold."""
        train_counts = [
            (label, size) for fold, label, size in self._sizes if fold != holdout_fold
        ]
        return tuple(
            sum(size for label, size in train_counts if label == class_label)
            for class_label in (0, 1)
        )

    def weighting(
        self, holdout_fold: int | None, balanced: bool, positive_weight: float
    ) -> Weighting:
        """Compute class weights for the rows outside the holdout fold. See ``BoostingSettings`` for the options."""
        sizes = self.class_sizes(holdout_fold)
        if not any(sizes):
            raise ValueError(
                f"No rows are left to learn from once fold {holdout_fold} is held out"
            )
        weights = [
            sum(sizes) / (2 * max(size, 1)) if balanced else 1.0 for size in sizes
        ]
        weights[1] *= positive_weight
        negative_total, positive_total = (
            size * weight for size, weight in zip(sizes, weights)
        )
        log_odds = math.log(max(positive_total, 1e-12) / max(negative_total, 1e-12))
        train_filter = f"NOT ({FOLD} <=> {literal(holdout_fold)})"
        return Weighting(
            train_filter,
            sql.lookup(weights, LABEL),
            negative_total + positive_total,
            log_odds,
        )


def _n_partitions(n_cells: int, n_fits: int) -> int:
    """Choose the partition count for a training table.

    Every training pass sends a full set of aggregates from each partition, so partition size grows with the table.
    Concurrent fits share the number of tasks that a single fit would get.
    """
    single_fit_partitions = math.sqrt(n_cells / _CELLS_IN_ONE_PARTITION)
    return math.ceil(
        max(
            single_fit_partitions / n_fits,
            min(single_fit_partitions, _MIN_SHARED_PARTITIONS),
            n_cells / _MAX_CELLS_PER_PARTITION,
        )
    )
