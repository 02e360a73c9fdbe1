"""Test the artifacts that jobs write in addition to their returned results."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.operators.encoding import MAX_LEVELS, learn_common_levels
from riskloom.plans import applications, cohorts, evaluation, exploration
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


def test_cleaned_tables_have_matching_columns_and_no_nulls(spark, small_dir, store):
    applications.clean_applications(spark, small_dir, store.folder)
    train = store.read("train").toPandas()
    test = store.read("test").toPandas()
    assert list(train.columns.drop("target")) == list(test.columns)
    assert (
        train.notna().all(axis=None)
        and test.select_dtypes("number").shape == test.dropna().shape
    )
    assert store.read_report("shapes")["test"] == {
        "rows": len(test),
        "columns": len(test.columns),
    }


def test_imputation_resumes_from_checkpoint_only_for_same_input(
    spark, tiny_dir, small_dir, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cohorts, "fill_by_cohort", lambda *_: 1 / 0)
        cohorts.cohort_imputed_applications(spark, tiny_dir, store.folder)
    assert (
        cohorts.cohort_imputed_applications(spark, tiny_dir, store.folder).count()
        == 120
    )
    assert store.notes("application_train_encoded")["version"] == "v000001"
    assert (
        cohorts.cohort_imputed_applications(spark, small_dir, store.folder).count()
        == 1200
    )


def test_accuracy_and_log_loss_use_one_scan_and_one_shuffle(spark, tiny_dir):
    plan = get_physical_plan(evaluation.accuracy_log_loss(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_learns_common_levels_from_high_cardinality_column(spark):
    train, test = (
        spark.range(*bounds).selectExpr("string(id) AS trade")
        for bounds in ((MAX_LEVELS + 9,), (-5, 3))
    )
    assert learn_common_levels(train, test, ["trade"]) == {"trade": ["0", "1", "2"]}


def test_exploration_report_stores_every_section(spark, tiny_dir, store):
    report = exploration.application_exploration_report(
        spark, tiny_dir, store.folder
    ).toPandas()
    assert report.section.nunique() == 9 and all(
        map(store.latest, report.section.unique())
    )
    assert not report.duplicated(["section", "subject", "measure"]).any()


def test_cli_runs_job_and_stores_result(tiny_dir, store, capsys):
    cli.main(["kfold_assign", tiny_dir, "--n-folds", "3", "--out-dir", store.folder])
    assert store.read("result").select("fold").distinct().count() == 3
    assert "sk_id_curr" in capsys.readouterr().out
