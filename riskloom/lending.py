"""Naming conventions shared by the lending tables."""

from pyspark.sql import DataFrame

from riskloom.operators.columns import ORIGIN, numeric_columns, text_columns

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
CREDIT_KEY = "sk_id_bureau"
KEY_MARKER = "sk_id"

# Label column: 1 means the loan was not repaid.
TARGET = "target"

# Sentinel day count that source systems use for "never" or "not applicable".
DATE_SENTINEL = 365243

EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")


def key_columns(df: DataFrame) -> list[str]:
    """Return the application, loan and credit key columns."""
    return [name for name in df.columns if KEY_MARKER in name]


def numeric_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding keys and the label."""
    return [
        name
        for name in numeric_columns(df)
        if KEY_MARKER not in name and name != TARGET
    ]


def categories(df: DataFrame) -> list[str]:
    """Return the string columns, excluding keys and the train/test indicator."""
    return [
        name for name in text_columns(df) if KEY_MARKER not in name and name != ORIGIN
    ]
