"""Test that incremental jobs match batch results on the same rows when restarted between input files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans import applications_sql, history_sql
from riskloom.session import configured
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs
from riskloom.streaming.upserts import UpsertTable
from tests.helpers import assert_matches_sql, assert_rows_equal, reference_ridge_scores


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def deliver(awkward_dir, landing):
    """Return a function that writes the first (0) or second (1) half of a table to the landing directory."""

    def write_half(table_name, half):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        pq.write_table(
            (
                arrow_table[len(arrow_table) // 2 :]
                if half
                else arrow_table[: len(arrow_table) // 2]
            ),
            landing / f"{half}.parquet",
        )

    return write_half


def fail_after(method):
    def call_then_raise(*args, **kwargs):
        method(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    return call_then_raise


def test_installment_features_recover_from_failure_between_upsert_and_checkpoint(
    spark, awkward_dir, deliver, landing, out_dir, monkeypatch
):
    deliver("installments_payments", 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(UpsertTable, "upsert", fail_after(UpsertTable.upsert))
        jobs.update_installment_features(spark, landing, out_dir)
    deliver("installments_payments", 1)
    result_df = jobs.update_installment_features(spark, landing, out_dir)
    assert_matches_sql(result_df, history_sql.INSTALLMENT_FEATURES, awkward_dir)
    assert (
        "RocksDBStateStoreProvider"
        in (out_dir / "checkpoints/installment_features/offsets/1").read_text()
    )


def test_credit_in_multiple_batches_is_counted_once(
    spark, awkward_dir, deliver, landing, out_dir
):
    assert jobs.update_bureau_months(spark, awkward_dir, landing, out_dir).count() == 0
    for half in (0, 1):
        deliver("bureau_balance", half)
        result_df = jobs.update_bureau_months(spark, awkward_dir, landing, out_dir)
    expected_sql = """
        SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_credits, min(months_balance) AS months_min,
               max(months_balance) AS months_max, count(*) AS size_sum, size_sum / n_credits AS size_mean
        FROM bureau JOIN bureau_balance USING (sk_id_bureau) GROUP BY 1
    """
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_stream_static_join_does_not_shuffle_bureau_table(
    spark, awkward_dir, deliver, landing, out_dir, monkeypatch, capsys
):
    await_termination = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query: (await_termination(query), query.explain()),
    )
    deliver("bureau_balance", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.update_bureau_months(spark, awkward_dir, landing, out_dir)
    plan = capsys.readouterr().out
    static_side = plan[plan.rindex("months_balance") :]
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in static_side
        and "Exchange" not in static_side
    )


def test_cleaning_reuses_initial_model_after_restart(
    spark, awkward_dir, tiny_dir, deliver, landing, out_dir
):
    for half, train_dir in enumerate((awkward_dir, tiny_dir)):
        deliver("application_test", half)
        result_df = jobs.clean_new_applications(spark, train_dir, landing, out_dir)
    expected_sql = f"SELECT * EXCLUDE (origin, target) FROM ({applications_sql.CLEAN_APPLICATIONS}) WHERE origin = 'test'"
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_scoring_reuses_initial_model_after_restart(
    spark, awkward_dir, tiny_dir, deliver, landing, out_dir
):
    for half, train_dir in enumerate((awkward_dir, tiny_dir)):
        deliver("application_test", half)
        scores = jobs.score_new_applications(
            spark, train_dir, landing, out_dir
        ).toPandas()
    assert len(scores) == 200 and scores.sk_id_curr.is_unique
    assert scores.score.tolist() == pytest.approx(
        reference_ridge_scores(awkward_dir)[scores.sk_id_curr].tolist()
    )


def test_upsert_compacts_layers_and_rejects_batch_id_gaps(spark, table, out_dir):
    store = Store(spark, out_dir)
    upsert_table = UpsertTable(store, "t", "k", max_layers=2)
    for batch_id in range(4):
        upsert_table.upsert(
            table("k int, v int", (0, batch_id), (batch_id + 1, batch_id)), batch_id
        )
    assert_rows_equal(upsert_table.read(), [(0, 3), (1, 0), (2, 1), (3, 2), (4, 3)])
    assert store.notes("t")["beneath"] == ["v000003"]
    with pytest.raises(ValueError, match="waiting for batch 4"):
        upsert_table.upsert(table("k int, v int"), 5)
