"""Per-document text statistics used as inputs to the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from riskloom.llm.arrays import lengths_to_segment_ids, segment_sums
from riskloom.llm.texts import (
    Words,
    dictionary_encode_lists,
    numbers,
    per_text,
    split_words,
)

STATISTICS = {
    "n_words": "words, which are runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_plain_words": "words of letters or digits, with no more than ordinary punctuation",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_short_words": "words of two or three letters and nothing else, as function words are",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in any three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_ended_lines": "such lines that end as a sentence does",
}

_SYMBOLS = "#*$%&|<>"
_PLAIN_WORD = r"""^[("'“‘«¿¡\[]*[\pL\pM\pN]+([-'’.,/][\pL\pM\pN]+)*[)"'”’»\]]*[.,;:!?]?[)"'”’»]*$"""
_SENTENCE_END = r"""[.!?。！？…][)"'”’»]*[ \t\r]*$"""


def text_statistics() -> Column:
    """Return a struct column with all ``STATISTICS`` of ``text``. All counts are zero for null or empty text."""
    return per_text(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    counts = (
        _word_shape_counts(words) | _word_repeat_counts(words) | _line_counts(texts)
    )
    counts["n_symbols"] = sum(
        numbers(pc.count_substring(texts, symbol)) for symbol in _SYMBOLS
    )
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in STATISTICS], list(STATISTICS)
    )


def _sum_per_text(tokens: Words, vocab_values: pa.Array) -> np.ndarray:
    return segment_sums(numbers(vocab_values)[tokens.codes], tokens.per_text)


def _word_shape_counts(words: Words) -> dict[str, np.ndarray]:
    return {
        "n_words": words.per_text,
        "word_chars": _sum_per_text(words, pc.utf8_length(words.vocabulary)),
        "n_plain_words": _sum_per_text(
            words, pc.match_substring_regex(words.vocabulary, _PLAIN_WORD)
        ),
        "n_letter_words": _sum_per_text(
            words, pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": _sum_per_text(words, pc.utf8_is_upper(words.vocabulary)),
        "n_short_words": _sum_per_text(
            words, pc.match_substring_regex(words.vocabulary, r"^\pL{2,3}$")
        ),
    }


def _word_repeat_counts(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.per_text)
    n_codes = max(len(words.vocabulary), 1)
    text_ids = lengths_to_segment_ids(words.per_text)
    unigram_ids, distinct_keys = pd.factorize(text_ids * n_codes + words.codes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_keys // n_codes, np.bincount(unigram_ids))

    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = unigram_ids[starts]
    for offset in (1, 2):
        ngram_ids = pd.factorize(ngram_ids * n_codes + words.codes[starts + offset])[0]
        is_repeated_ngram = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated_ngram]
        ngram_ids = ngram_ids[is_repeated_ngram]
    in_repeated_trigram = np.zeros(len(text_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return {
        "n_distinct_words": np.bincount(distinct_keys // n_codes, minlength=n_texts),
        "n_top_word": top_word_counts,
        "n_repeat_words": segment_sums(in_repeated_trigram, words.per_text),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(~numbers(pc.ascii_is_space(lines.vocabulary)))
    is_duplicate = pd.Index(
        lengths_to_segment_ids(lines.per_text) * len(lines.vocabulary) + lines.codes
    ).duplicated()
    endings = pc.utf8_slice_codeunits(lines.vocabulary, -8)
    return {
        "n_lines": lines.per_text,
        "n_dup_lines": segment_sums(is_duplicate, lines.per_text),
        "n_ended_lines": _sum_per_text(
            lines, pc.match_substring_regex(endings, _SENTENCE_END)
        ),
    }
