"""Incrementally updated history features that match the output of a batch job over the same rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.lending import APPLICANT_KEY, CREDIT_KEY
from riskloom.operators.aggregation import aggregate, build_aggregates
from riskloom.plans.history import INSTALLMENT_SPEC, POS_CASH_SPEC, payment_measures
from riskloom.sources.catalog import bucketed
from riskloom.sources.store import Store
from riskloom.streaming.upserts import UpsertTable


def _with_first_seen_markers(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``_first`` marker row to the stream for the first occurrence of each distinct combination of ``columns``.

    Streaming aggregations do not support exact distinct counts. Counting the markers provides them, using one small
    state entry per combination. Streaming deduplication would shuffle every row, so tasks deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    keys_df = stream_df.select(*columns).dropna()
    first_seen_df = keys_df.mapInArrow(
        deduplicate_batches, keys_df.schema
    ).dropDuplicates()
    return stream_df.unionByName(
        first_seen_df.withColumn("_first", F.lit(True)), allowMissingColumns=True
    )


def stream_installment_features(
    payments_df: DataFrame, store: Store, interval: str | None = None
) -> DataFrame:
    """Incrementally update ``installment_features`` from a stream of payments."""
    # Adding zero normalizes -0.0 to 0.0, since batch aggregation treats them as the same value.
    version_cols = {"num_instalment_version": F.col("num_instalment_version") + 0.0}
    marked_df = _with_first_seen_markers(
        payments_df.withColumns(payment_measures() | version_cols),
        [APPLICANT_KEY, *version_cols],
    )
    agg_exprs = build_aggregates(INSTALLMENT_SPEC, "instal") | {
        "instal_num_instalment_version_nunique": "count(_first)",
        "instal_count": "count_if(_first IS NULL)",
    }
    features_df = aggregate(marked_df, [APPLICANT_KEY], agg_exprs)
    return UpsertTable(store, "installment_features", APPLICANT_KEY).follow(
        features_df, interval
    )


def stream_bureau_months(
    reports_df: DataFrame,
    bureau_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``bureau_months`` (bureau history length per applicant) from a stream of monthly reports.

    ``bureau_df`` is the static credits table. Reports with no matching credit are ignored. Its credit and applicant
    keys are written once, bucketed by credit, so each micro-batch shuffles only its own reports.
    """

    # AQE skew handling does not apply to streaming plans, so pre-aggregate reports in each task before the join.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [
            ("months_balance", "min"),
            ("months_balance", "max"),
            ([], "count_all"),
        ]
        for batch in batches:
            yield from pa.table(batch).group_by(
                CREDIT_KEY, use_threads=False
            ).aggregate(aggregations).to_batches()

    partials_df = reports_df.select(CREDIT_KEY, "months_balance").mapInArrow(
        pre_aggregate,
        f"{CREDIT_KEY} bigint, months_balance_min int, months_balance_max int, count_all bigint",
    )
    first_seen_df = (
        partials_df.select(CREDIT_KEY)
        .dropDuplicates()
        .withColumn("_first", F.lit(True))
    )
    agg_exprs = {
        "n_credits": "count(_first)",
        "months_min": "min(months_balance_min)",
        "months_max": "max(months_balance_max)",
        "size_sum": "sum(count_all)",
        "size_mean": "try_divide(sum(count_all), count(_first))",
    }
    with bucketed(
        bureau_df.select(CREDIT_KEY, APPLICANT_KEY), CREDIT_KEY
    ) as applicant_lookup_df:
        joined_df = partials_df.unionByName(
            first_seen_df, allowMissingColumns=True
        ).join(applicant_lookup_df, CREDIT_KEY)
        months_df = aggregate(joined_df, [APPLICANT_KEY], agg_exprs)
        return UpsertTable(store, "bureau_months", APPLICANT_KEY).follow(
            months_df, interval
        )


class PosCashFeatures:
    """The ``pos_cash_features`` table, updated incrementally from monthly deliveries.

    The table also stores the sums and counts used to compute its means, so earlier deliveries are never reread.
    """

    def __init__(self, store: Store):
        self._table = UpsertTable(store, "pos_cash_features", APPLICANT_KEY)

    def merge(self, delivery_df: DataFrame, delivery_number: int) -> None:
        """Upsert features for the applicants in a delivery without rewriting other applicants.

        Deliveries are numbered consecutively from 0. Merging the same delivery again is a no-op.
        """
        if self._table.holds(delivery_number):
            return
        agg_exprs = build_aggregates(
            dict.fromkeys(POS_CASH_SPEC, ("max", "sum", "count")), "pos"
        ) | {"pos_count": "count(1)"}
        totals_df = aggregate(delivery_df, [APPLICANT_KEY], agg_exprs)
        existing_df = self._table.read(keys=totals_df)
        if existing_df is not None:
            merge_exprs = {
                name: f"{'max' if name.endswith('_max') else 'sum'}({name})"
                for name in agg_exprs
            }
            totals_df = aggregate(
                totals_df.unionByName(existing_df.select(APPLICANT_KEY, *agg_exprs)),
                [APPLICANT_KEY],
                merge_exprs,
            )
        mean_exprs = (
            f"try_divide(pos_{name}_sum, pos_{name}_count) AS pos_{name}_mean"
            for name in POS_CASH_SPEC
        )
        derived_exprs = (
            *mean_exprs,
            "pos_count AS pos_months_balance_size",
            f"{int(delivery_number)} AS last_delivery",
        )
        self._table.upsert(totals_df.selectExpr("*", *derived_exprs), delivery_number)

    def read(self) -> DataFrame:
        """Return the features across all merged deliveries, with the last delivery that updated each applicant."""
        current_df = self._table.read()
        if current_df is None:
            raise FileNotFoundError("No delivery has been merged yet")
        return current_df.select(
            APPLICANT_KEY,
            *build_aggregates(POS_CASH_SPEC, "pos"),
            "pos_count",
            "last_delivery",
        )
