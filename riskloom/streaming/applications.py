"""Clean and score streaming applications.

Pipelines are fitted on the training data once and saved, so rows are processed identically across restarts. Both
streams are stateless projections with no shuffle.
"""

from pyspark.sql import DataFrame

from riskloom.lending import APPLICANT_KEY
from riskloom.operators.metrics import SCORE
from riskloom.plans.applications import fit_cleaning_pipeline, collapse_indicators
from riskloom.plans.baselines import fit_ridge_baseline
from riskloom.sources.store import Store
from riskloom.streaming.arrivals import append_stream


def clean_application_stream(
    stream_df: DataFrame,
    train_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Clean and median-impute incoming applications and append them to ``cleaned``, with indicators as a list."""
    cleaning_model = store.resume_model(
        "cleaning", lambda: fit_cleaning_pipeline(train_df)
    )
    return append_stream(
        collapse_indicators(
            cleaning_model.transform(stream_df), cleaning_model.stages[-1]
        ),
        store,
        "cleaned",
        trigger_interval,
    )


def score_application_stream(
    stream_df: DataFrame,
    train_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score incoming applications with the ridge baseline and append their default probabilities to ``scored``."""
    model = store.resume_model("model", lambda: fit_ridge_baseline(train_df))
    return append_stream(
        model.transform(stream_df).select(APPLICANT_KEY, SCORE),
        store,
        "scored",
        trigger_interval,
    )
