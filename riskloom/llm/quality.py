"""Quality filtering with weak supervision.

Each rule votes a document good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each
rule's accuracy on good and bad documents from the agreement between rules, without labels. Documents are filtered on
their posterior probability given all votes, so one weak rule cannot reject a document as it would if all had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import limit_arrow_batch_size, temp_column_name
from riskloom.llm.text_statistics import STATISTICS, text_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The driver collects one count per vote pattern, which is at most 531,441 rows for this many rules.
MAX_RULES = 12

# Priors, each weighted as _PRIOR_DOCS pseudo-documents. They also determine which latent class is the good one.
# A rule rarely votes against a good document, but it checks for a single defect and so misses many bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_DOCS = 20
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-10


@dataclass(frozen=True)
class Rule:
    """Labelling function on the ratio of two text statistics, ``counted / per``.

    Votes good within ``usual``, votes bad outside ``tolerable``, and abstains otherwise.
    """

    name: str
    counted: str
    per: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(self.counted, self.per)
        return (
            F.when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", usual=(0, 0.02), tolerable=(0, 0.1)),
    Rule("word_length", "word_chars", "n_words", usual=(3.5, 7), tolerable=(3, 10)),
    Rule("plain_words", "n_plain_words", "n_words", usual=(0.9, 1), tolerable=(0.7, 1)),
    Rule(
        "letter_words", "n_letter_words", "n_words", usual=(0.9, 1), tolerable=(0.8, 1)
    ),
    Rule("capitals", "n_upper_words", "n_words", usual=(0, 0.1), tolerable=(0, 0.3)),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        usual=(0.15, 0.6),
        tolerable=(0.08, 0.8),
    ),
    Rule("variety", "n_distinct_words", "n_words", usual=(0.25, 1), tolerable=(0.1, 1)),
    Rule("top_word", "n_top_word", "n_words", usual=(0, 0.15), tolerable=(0, 0.25)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        usual=(0, 0.2),
        tolerable=(0, 0.4),
    ),
    Rule(
        "repeated_lines", "n_dup_lines", "n_lines", usual=(0, 0.1), tolerable=(0, 0.3)
    ),
    Rule(
        "sentence_ends", "n_ended_lines", "n_lines", usual=(0.6, 1), tolerable=(0.2, 1)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each rule's log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its text statistics columns."""
        log_odds, pos_weights, neg_weights = self.evidence()
        for rule, w_pos, w_neg in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds = (
                F.when(rule.vote() == GOOD, w_pos)
                .when(rule.vote() == BAD, w_neg)
                .otherwise(0.0)
                + log_odds
            )
        return 1 / (1 + F.exp(-log_odds))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add one column per text statistic."""
    limit_arrow_batch_size(docs.sparkSession)
    stats_col = temp_column_name("statistics")
    columns = {name: F.col(stats_col)[name] for name in STATISTICS}
    return (
        docs.withColumn(stats_col, text_statistics())
        .withColumns(columns)
        .drop(stats_col)
    )


def fit_label_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from the votes on all rows."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(
        statistics.groupBy(*(rule.vote() for rule in rules)).count().collect()
    )
    table = np.array(pattern_counts, np.int64).reshape(-1, len(rules) + 1)
    return expectation_maximisation(rules, table[:, :-1], table[:, -1])


def expectation_maximisation(
    rules: Sequence[Rule], votes: np.ndarray, n_docs: np.ndarray
) -> LabelModel:
    """Fit the maximum a posteriori model to vote patterns (one per row of ``votes``) with frequencies ``n_docs``."""
    positive = (votes == GOOD).astype(float)
    negative = (votes == BAD).astype(float)
    voted = positive + negative
    ones = np.ones(len(rules))

    def estimate_rate(successes, trials, prior):
        return (successes + prior * _PRIOR_DOCS) / (trials + _PRIOR_DOCS)

    model = LabelModel(
        rules,
        _PRIOR_GOOD_SHARE,
        _PRIOR_ACCURACY_ON_GOOD * ones,
        _PRIOR_ACCURACY_ON_BAD * ones,
    )
    posterior = np.zeros(len(votes))
    for _ in range(_MAX_ITERATIONS):
        log_odds, pos_weights, neg_weights = model.evidence()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(log_odds + positive @ pos_weights + negative @ neg_weights))
        )
        good_counts = n_docs * posterior
        bad_counts = n_docs * (1 - posterior)
        model = LabelModel(
            rules,
            estimate_rate(good_counts.sum(), n_docs.sum(), _PRIOR_GOOD_SHARE),
            estimate_rate(
                good_counts @ positive, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
            ),
            estimate_rate(
                bad_counts @ negative, bad_counts @ voted, _PRIOR_ACCURACY_ON_BAD
            ),
        )
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    statistics: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the posterior), ``base_failed`` (too short or too repetitive) and ``kept``."""
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = statistics.withColumns(
        {"quality": model.probability(), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def keep_good(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass the quality filter, unchanged.

    Text statistics are computed twice, for fitting and for scoring, and the text is never shuffled. Null or empty text
    gets no votes and fails the minimum length check. Rows are scored on text alone, so ids may be null and duplicate
    rows get the same result. The ``min_probability`` threshold is inclusive.
    """
    model = fit_label_model(with_text_statistics(docs.select("text")), rules)
    passthrough_cols = [name for name in docs.columns if name != "text"]
    renamed_docs = docs.withColumnsRenamed(
        {name: temp_column_name("column") for name in passthrough_cols}
    )
    filtered_docs = score_quality(
        with_text_statistics(renamed_docs), model, min_probability
    ).where("kept")
    return filtered_docs.select(renamed_docs.columns).toDF(*docs.columns)
