"""Test the error bounds and size guarantees of jobs with approximate or randomized output."""

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import evaluation, evaluation_sql
from tests.helpers import connect_duckdb


def run_reference_query(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def test_approx_auc_bounds_contain_exact_auc(spark, awkward_dir):
    merged = (
        evaluation.approx_roc_auc(spark, awkward_dir)
        .toPandas()
        .merge(run_reference_query(awkward_dir, evaluation_sql.ROC_AUC))
    )
    assert (
        len(merged) == 3 and merged.auc.between(merged.auc_low, merged.auc_high).all()
    )
    assert (merged.auc_high - merged.auc_low <= 0.002).all()


def test_stratified_split_and_folds_preserve_default_rate(spark, awkward_dir):
    split = evaluation.stratified_split(spark, awkward_dir).toPandas()
    assert split.split_default_rate.tolist() == pytest.approx(
        split.groupby("split").target.transform("mean").tolist()
    )
    assert all(
        (group.split == "valid").sum() == round(len(group) / 5)
        for _, group in split.groupby("target")
    )
    folds = evaluation.stratified_kfold_assign(spark, awkward_dir).toPandas()
    assert all(
        np.ptp(np.bincount(group.fold)[1:]) <= 1 for _, group in folds.groupby("target")
    )
