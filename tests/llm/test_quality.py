import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import jobs, quality
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    Doc,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(corpus, odd_docs):
    texts = ["a b c x a b c\n \n \n<a|b>\n<a|b>\n<a|b> \nA b c", "b c", "a a a a"]
    docs = [*odd_docs, *(Doc(*id_and_text) for id_and_text in enumerate(texts, 900))]
    stats_df = quality.with_text_statistics(
        with_conflicting_columns(corpus(docs), "n_words")
    )
    actual = to_multiset(
        stats_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == Counter(
        (doc.doc_id, *reference_quality_counts(doc.text)) for doc in docs
    )


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.85, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = quality.expectation_maximisation(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_predictions_match_held_out_labels(spark, small_dir):
    predictions_df = jobs.quality_verdicts(spark, small_dir).join(
        read_table(spark, small_dir, "labels").withColumnRenamed("quality", "label"),
        "doc_id",
    )
    long_docs = predictions_df.where("n_words >= 50").toPandas()
    assert long_docs.kept[long_docs.label == 1].mean() > 0.97
    assert long_docs.kept[long_docs.label == 0].mean() < 0.1


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_docs(corpus):
    rng = random.Random(5)
    clean_docs = [Doc(n, generate_text(rng, 200)) for n in range(40)]
    good_docs = [
        *clean_docs,
        clean_docs[0],
        Doc(None, generate_text(rng, 200), None, None),
        Doc(50, generate_text(rng, 200).replace(".", "")),
    ]
    # Synthetic low-quality documents.
    bad_docs = [
        Doc(60 + n, generate_text(rng, 200).replace(" ", filler))
        for n, filler in enumerate(["### ", " | "])
    ]
    docs = [
        *good_docs,
        *bad_docs,
        Doc(70, None),
        Doc(71, ""),
        Doc(72, generate_text(rng, 49)),
        Doc(73, "Buy it now. " * 50),
    ]
    result_df = quality.keep_good(
        with_conflicting_columns(corpus(docs), "kept", "quality", "n_words")
    )
    assert to_multiset(result_df) == Counter(
        (*doc, "unrelated", "unrelated", "unrelated") for doc in good_docs
    )


def test_empty_corpus(corpus):
    assert quality.keep_good(corpus([])).count() == 0
