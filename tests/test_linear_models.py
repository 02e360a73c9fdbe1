"""Test logistic regression jobs against an independent NumPy minimization of their objectives."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from riskloom.models.vectors import Vectorize
from riskloom.plans import lasso
from riskloom.sources.store import Store
from tests.helpers import assert_lasso_is_optimal, pairwise_auc


class PackedFeatures(Vectorize):
    def cells(self):
        return F.col("cells")


def test_lasso_converges_to_sparse_optimum(spark, small_dir):
    coefficients_df = lasso.lasso_coefficients(spark, small_dir)
    assert_lasso_is_optimal(coefficients_df, small_dir)
    assert (
        coefficients_df.where("coefficient != 0").count() < coefficients_df.count() / 2
    )


def test_lasso_holdout_auc_matches_recomputed_auc(spark, awkward_dir, tmp_path):
    predictions = lasso.ks_lasso_holdout(
        spark, awkward_dir, tmp_path, n_features=50
    ).toPandas()
    validation = predictions[predictions.split == "valid"]
    assert predictions.valid_auc.to_numpy() == pytest.approx(
        pairwise_auc(validation.target, validation.score)
    )
    assert predictions.valid_auc[0] > 0.65
    assert Store(spark, tmp_path).read_report("split_sizes")["valid"]["n_rows"] == len(
        validation
    )
