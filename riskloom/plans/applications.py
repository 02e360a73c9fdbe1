"""Cleaning, encoding and feature engineering for the application tables. Transformers are fit on train unless noted."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import (
    elapsed_days,
    is_sentinel,
    monomials,
    ratios,
    sentinel_to_null,
)
from riskloom.lending import (
    APPLICANT_KEY,
    DATE_SENTINEL,
    EXTERNAL_SCORE_COLUMNS,
    TARGET,
    categories,
    numeric_feature_columns,
)
from riskloom.operators.cleaning import Fill, Scale
from riskloom.operators.code_tables import CodeTable, fit_label_codes, require_known
from riskloom.operators.columns import (
    ORIGIN,
    align_common,
    align_to_train,
    select_columns,
    union_train_test,
)
from riskloom.operators.encoding import (
    LevelCodes,
    OneHot,
    learn_common_levels,
    learn_levels_in_order,
)
from riskloom.operators.fitted import FittedTransformer
from riskloom.session import run_concurrently
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, repartition_small_table

IDENTITY = (APPLICANT_KEY, ORIGIN, TARGET)
ANOMALY_FLAG = "days_employed_anom"
ENCODINGS = ("one_hot", "label")
FEATURE_SETS = ("base", "polynomial", "ratios")

# Categorical columns with two valid levels, which are label encoded instead of one-hot encoded.
TWO_LEVEL_CATEGORIES = ("code_gender", "flag_own_car", "flag_own_realty")

# Numerator and denominator of the ratios in the feature matrix.
AFFORDABILITY_RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled applications, partitioned for the wide projections used in encoding."""
    return repartition_small_table(
        read_table(spark, data_dir, "application_train"), APPLICANT_KEY
    )


def read_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw train and test applications."""
    return read_train(spark, data_dir), read_table(spark, data_dir, "application_test")


class RepairAnomalies(FittedTransformer):
    """Stateless transformer that flags and nulls the "no job" sentinel in ``days_employed`` and makes age positive."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                ANOMALY_FLAG: is_sentinel("days_employed", DATE_SENTINEL).cast("int"),
                "days_employed": sentinel_to_null("days_employed", DATE_SENTINEL),
                "days_birth": elapsed_days("days_birth"),
            }
        )


def fit_cleaning_pipeline(train: DataFrame) -> PipelineModel:
    """Fit a pipeline that repairs anomalies, imputes missing numeric values with medians, and one-hot encodes.

    The encoder is the last stage. It adds a null indicator and drops the first level of each column.
    """
    repair = RepairAnomalies()
    repaired = repair.transform(train)
    imputer, encoder = run_concurrently(
        train.sparkSession,
        partial(Fill.with_medians, repaired, numeric_feature_columns(train)),
        partial(
            OneHot.fit, repaired, categories(train), with_null=True, drop_first=True
        ),
    )
    return PipelineModel([repair, imputer, encoder])


def clean_train_test(
    train: DataFrame, test: DataFrame
) -> tuple[DataFrame, DataFrame, OneHot]:
    """Return cleaned train and test with the same feature columns in the same order, and the fitted encoder."""
    pipeline = fit_cleaning_pipeline(train)
    cleaned_train = pipeline.transform(train)
    return (
        cleaned_train,
        align_to_train(cleaned_train, pipeline.transform(test), TARGET),
        pipeline.stages[-1],
    )


def collapse_indicators(encoded: DataFrame, encoder: OneHot) -> DataFrame:
    """Replace the data-dependent set of indicator columns with an array of the active indicators."""
    return encoded.withColumn("indicators", encoder.active_labels()).drop(
        *encoder.names
    )


def clean_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw applications into aligned numeric tables with missing values imputed.

    Writes ``train``, ``test`` and the ``shapes`` report. Returns the union of both tables, with indicators as an array.
    """
    store = Store(spark, out_dir, "clean_applications")
    raw_train, raw_test = read_applications(spark, data_dir)
    train, test, encoder = clean_train_test(raw_train, raw_test)
    train, test = store.write_all(train=train, test=test)

    tables = {
        "raw_train": raw_train,
        "raw_test": raw_test,
        "train": train,
        "test": test,
    }
    counts = run_concurrently(spark, *(df.count for df in tables.values()))
    shapes = (
        {"rows": count, "columns": len(df.columns)}
        for df, count in zip(tables.values(), counts)
    )
    store.report("shapes", dict(zip(tables, shapes)))
    collapsed = collapse_indicators(union_train_test(train, test), encoder)
    return select_columns(
        collapsed,
        [*IDENTITY, *numeric_feature_columns(raw_train), ANOMALY_FLAG, "indicators"],
    )


def build_application_features(
    train: DataFrame,
    test: DataFrame,
    with_null: bool = False,
    with_indicators: bool = True,
) -> tuple[DataFrame, OneHot]:
    """Return the base feature matrix (encoded eligible applications with affordability ratios) and its encoder.

    Levels are learned from train and test combined. Codes are assigned by first appearance: train before test, then by
    id. If ``with_indicators`` is false, the columns that would be one-hot encoded are dropped before learning levels.
    """
    eligible = union_train_test(train, test).where(~is_sentinel("code_gender", "XNA"))
    sort_keys = [
        F.when(F.col(ORIGIN) == "train", F.col(APPLICANT_KEY)),
        F.col(APPLICANT_KEY),
    ]
    if not with_indicators:
        eligible = eligible.drop(
            *(name for name in categories(train) if name not in TWO_LEVEL_CATEGORIES)
        )
    levels = learn_levels_in_order(eligible, categories(eligible), sort_keys)
    label_encoder = LevelCodes.of(
        {name: levels.pop(name) for name in TWO_LEVEL_CATEGORIES}
    )
    one_hot_encoder = OneHot.of(
        {name: sorted(values) for name, values in levels.items()},
        train.columns,
        with_null,
    )
    enriched = (
        eligible.drop(ORIGIN)
        .withColumn("days_employed", sentinel_to_null("days_employed", DATE_SENTINEL))
        .withColumns(ratios(AFFORDABILITY_RATIOS))
    )
    return one_hot_encoder.transform(label_encoder.transform(enriched)), one_hot_encoder


def application_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union train and test, drop applications with unknown gender, encode categories and add affordability ratios.

    Writes ``application_features`` with one column per indicator, and returns it with indicators as an array.
    """
    df, encoder = build_application_features(*read_applications(spark, data_dir))
    return collapse_indicators(
        Store(spark, out_dir, "application_features").write("application_features", df),
        encoder,
    )


def encode_train_test(
    train: DataFrame, test: DataFrame, encoding: str
) -> tuple[DataFrame, DataFrame, OneHot | LevelCodes | CodeTable]:
    """Encode the columns shared by raw train and test, and return both tables and the fitted encoder.

    ``'one_hot'`` keeps the levels present in both tables. ``'label'`` assigns codes fit on train.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    train, test = align_common(train, test, TARGET)
    if encoding == "label":
        encoder = fit_label_codes(train, categories(train), APPLICANT_KEY)
    else:
        encoder = OneHot.of(
            learn_common_levels(train, test, categories(train)), train.columns
        )
    return encoder.transform(train), encoder.transform(test), encoder


def one_hot_common_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the levels that occur in both train and test.

    Writes ``train`` and ``test``, and returns each application's active indicators as an array.
    """
    train, test, encoder = encode_train_test(
        *read_applications(spark, data_dir), "one_hot"
    )
    encoded = union_train_test(
        *Store(spark, out_dir, "one_hot").write_all(train=train, test=test)
    )
    n_indicators = F.lit(len(encoder.names)).alias("n_indicators")
    return encoded.select(
        *IDENTITY, encoder.active_labels().alias("indicators"), n_indicators
    )


def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Label encode the categorical columns with integer codes fit on train.

    Levels found only in test are encoded as null and written to ``unseen_levels``; with ``strict`` they raise an error.
    """
    train, test = read_applications(spark, data_dir)
    encoder = fit_label_codes(train, categories(train), APPLICANT_KEY)
    unseen = Store(spark, out_dir, "label_encode").write(
        "unseen_levels", encoder.unseen_levels(test)
    )
    if strict:
        require_known(unseen)
    return encoder.transform(union_train_test(train, test)).select(
        *IDENTITY, *categories(train)
    )


def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the train median and categorical columns with the train mode."""
    train, test = read_applications(spark, data_dir)
    imputers = run_concurrently(
        spark,
        partial(Fill.with_modes, train, categories(train)),
        partial(Fill.with_medians, train, numeric_feature_columns(train)),
    )
    imputed = PipelineModel(imputers).transform(union_train_test(train, test))
    return select_columns(
        imputed, [*IDENTITY, *categories(train), *numeric_feature_columns(train)]
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric columns of train and test using the train range."""
    train, test = read_applications(spark, data_dir)
    scaled = Scale.to_range(train, numeric_feature_columns(train)).transform(
        union_train_test(train, test)
    )
    return select_columns(scaled, [*IDENTITY, *numeric_feature_columns(train)])


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns of train and test using the train mean and population standard deviation."""
    train, test = read_applications(spark, data_dir)
    scaled = Scale.to_standard(train, numeric_feature_columns(train)).transform(
        union_train_test(train, test)
    )
    return select_columns(scaled, [*IDENTITY, *numeric_feature_columns(train)])


class PolynomialScoreFeatures(FittedTransformer):
    """Adds polynomial features of the external scores and age, up to degree three. State: ``{input: train median}``.

    Missing values are imputed with the median only when computing the terms; the input columns are left unchanged.
    """

    @staticmethod
    def _inputs() -> dict[str, Column]:
        return {name: F.col(name) for name in EXTERNAL_SCORE_COLUMNS} | {
            "days_birth": elapsed_days("days_birth")
        }

    @classmethod
    def fit(cls, train: DataFrame):
        """Fit the transformer by computing the median of each input."""
        inputs = cls._inputs()
        return cls(Fill.with_medians(train.withColumns(inputs), list(inputs)).learned)

    def products(self) -> dict[str, Column]:
        """Return the 35 polynomial terms keyed by name, starting with the constant term."""
        return monomials(
            [
                F.coalesce(value, F.lit(self.learned[name]))
                for name, value in self._inputs().items()
            ],
            3,
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self.products())


def polynomial_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add polynomial and interaction terms for the external scores and age.

    Writes ``train`` and ``test`` with the terms appended to the original columns, and returns the terms.
    """
    train, test = read_applications(spark, data_dir)
    terms = PolynomialScoreFeatures.fit(train).products()
    store = Store(spark, out_dir, "polynomial_features")
    outputs = store.write_all(
        train=train.withColumns(terms), test=test.withColumns(terms)
    )
    return select_columns(union_train_test(*outputs), [*IDENTITY, *terms])


def lending_ratio_exprs() -> dict[str, Column]:
    """Return credit-to-income, annuity-to-income, annuity-to-credit and employment-to-age ratios of raw columns."""
    return ratios(
        {
            "credit_income_percent": ("amt_credit", "amt_income_total"),
            "annuity_income_percent": ("amt_annuity", "amt_income_total"),
            "credit_term": ("amt_annuity", "amt_credit"),
            "days_employed_percent": ("days_employed", elapsed_days("days_birth")),
        }
    )


def feature_set_exprs(train: DataFrame, feature_set: str) -> dict[str, Column]:
    """Return the expressions that a feature set adds: none (``'base'``), ``'polynomial'`` terms or ``'ratios'``."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(
            f"feature_set must be one of {FEATURE_SETS}, not {feature_set!r}"
        )
    if feature_set == "polynomial":
        return PolynomialScoreFeatures.fit(train).products()
    return lending_ratio_exprs() if feature_set == "ratios" else {}


def domain_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four lending ratios for every raw application."""
    exprs = lending_ratio_exprs()
    return (
        union_train_test(*read_applications(spark, data_dir))
        .withColumns(exprs)
        .select(*IDENTITY, *exprs)
    )
