import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.automaton import PRIOR_GROWTH, PRIOR_MASS
from riskloom.llm.blocks import PartitionConfig
from riskloom.llm.language_model import score_documents
from tests.llm.corpora import Doc, to_multiset, with_conflicting_columns, split_words


class ReferenceLanguageModel:
    """Reference model that applies the smoothing formula recursively to n-gram counts, without an automaton."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for length in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(length))))
        self.vocabulary = [
            ngram[0]
            for ngram in self.counts
            if len(ngram) == 1 and ngram != (" begin",)
        ]
        self.n_tokens = sum(self.counts[word,] for word in self.vocabulary)

    @staticmethod
    def tokens(text):
        return (" begin", *split_words(text, lower=True), " end")

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + len(self.vocabulary) + 1)
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior_mass = PRIOR_MASS * context_count**PRIOR_GROWTH
        return (
            (self.counts[ngram] + prior_mass * backoff_prob)
            / (context_count + prior_mass)
            if context_count
            else backoff_prob
        )

    def score(self, text, order):
        tokens = self.tokens(text)
        return sum(
            math.log10(self.probability(tokens[max(end - order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )


@pytest.mark.parametrize("order, fan_out", [(1, 100), (3, 2), (4, 100)])
def test_sharded_automaton_scores_match_reference(corpus, odd_docs, order, fan_out):
    def is_held_out(doc):
        return doc.doc_id is not None and doc.doc_id % 4 == 0

    model = ReferenceLanguageModel(
        [doc.text for doc in odd_docs if not is_held_out(doc)], order
    )
    expected = [
        (
            doc.doc_id,
            is_held_out(doc),
            len(tokens),
            sum(model.counts[token,] > 0 for token in tokens),
            model.n_tokens,
        )
        + (model.score(doc.text, 1), model.score(doc.text, order))
        for doc in odd_docs
        for tokens in [model.tokens(doc.text)[1:]]
    ]
    docs_df = with_conflicting_columns(corpus(odd_docs), "score", "block", "held_out")
    scores_df = score_documents(
        docs_df, F.col("doc_id") % 4 == 0, order, PartitionConfig(20_000, 7000, fan_out)
    )
    actual = sorted(
        map(tuple, scores_df.drop("perplexity").collect()), key=lambda row: str(row[:4])
    )
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=lambda row: str(row[:4])), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_reference_probabilities_sum_to_one_in_each_context():
    model = ReferenceLanguageModel(["a b a b c", "b a", ""], 3)
    for context in [(" begin",), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.vocabulary, "unseen"]
        ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out_pdf = (
        jobs.language_model_scores(spark, small_dir).where("held_out").toPandas()
    )
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.5


def test_empty_training_set(corpus):
    scores_df = score_documents(corpus([Doc(1, "some words")]), F.lit(True))
    assert to_multiset(scores_df) == {(1, True, 3, 0, 0, 0.0, 0.0, 1.0): 1}
    assert score_documents(corpus([]), F.lit(False)).count() == 0
