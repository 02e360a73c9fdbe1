"""Score documents with an n-gram language model trained on the corpus itself.

N-grams are not pruned, so the model grows with the corpus and is never collected to a single node. Counts are sharded
by hash. Each block of documents fetches the counts for its own n-grams, then builds and traverses its part of the
backoff automaton.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import blocks
from riskloom.llm.arrays import (
    lengths_to_offsets,
    flag_run_starts,
    extend_hash,
    segment_sums,
    concat_ranges,
)
from riskloom.llm.automaton import BackoffAutomaton, NGrams
from riskloom.llm.blocks import PartitionConfig
from riskloom.llm.parcels import pack
from riskloom.llm.texts import numbers, split_words

ORDER = 3

_BEGIN, _END = 0, 1
# Boundary tokens contain a space, so they cannot collide with real words.
_BOUNDARY_TOKENS = [b" begin", b" end"]
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


class _Block(NamedTuple):
    """Documents concatenated into one stream of indices into ``word_hashes``, each wrapped in begin and end tokens."""

    doc_ids: np.ndarray
    id_is_null: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    word_hashes: np.ndarray
    tokens: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Train on the documents that are not held out, then score all documents.

    Tokens are the ASCII-lowercased words followed by one end token; a null or empty text has only the end token.
    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one smoothed unigram model), ``score`` (under the full model) and
    ``perplexity``.

    A null ``held_out`` is treated as false, duplicate rows are each counted, and other columns are ignored. With no
    training data, every token maps to the single unknown word and scores zero. N-grams are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("The order of a language model is at least one")
    flagged_docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)), "text"
    )
    flagged_docs = flagged_docs.toDF("doc_id", "held_out", "text")
    corpus = blocks.stage_blocks(
        flagged_docs, _to_block, "n_tokens long, train_tokens long", config
    )
    n_tokens = blocks.total(corpus, "n_tokens")
    train_tokens = blocks.total(corpus, "train_tokens")
    counts, n_distinct = [], {}
    for length in range(1, order + 1):
        responses, n_distinct[length] = blocks.aggregate_key_counts(
            corpus, partial(_count_training_ngrams, length), n_tokens, config
        )
        counts.append(responses.withColumn("length", F.lit(length)))
    # The begin token is counted as a context but excluded from the vocabulary.
    vocab_size = max(n_distinct[1] - 1, 0)
    score_block = partial(
        _score_block, order, train_tokens, train_tokens + vocab_size + 1
    )
    scores = blocks.map_blocks_with_responses(
        corpus, reduce(DataFrame.union, counts), score_block, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _to_block(docs: pa.RecordBatch) -> dict:
    words = split_words(pc.ascii_lower(docs["text"]))
    vocabulary = [*_BOUNDARY_TOKENS, *numbers(words.vocabulary.cast(pa.binary()))]
    lengths = words.per_text + len(_BOUNDARY_TOKENS)
    held_out = numbers(docs["held_out"])
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(offsets[-1], _END, np.uint32)
    tokens[offsets[:-1]] = _BEGIN
    tokens[concat_ranges(offsets[:-1] + 1, words.per_text)] = words.codes + len(
        _BOUNDARY_TOKENS
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    doc_ids = docs["doc_id"]
    block = _Block(
        numbers(doc_ids.fill_null(0)),
        numbers(doc_ids.is_null()),
        held_out,
        lengths,
        word_hashes,
        tokens,
    )
    return {
        "content": pack(*block),
        "n_tokens": int((lengths - 1).sum()),
        "train_tokens": int((lengths - 1)[~held_out].sum()),
    }


def _extract_ngrams(block: _Block, length: int) -> NGrams:
    ends = concat_ranges(
        lengths_to_offsets(block.lengths)[:-1] + length - 1,
        np.maximum(block.lengths - length + 1, 0),
    )
    token_hashes = block.word_hashes[block.tokens]
    hashes = reduce(
        extend_hash, (token_hashes[ends - offset] for offset in reversed(range(length)))
    )
    sort_order = np.argsort(hashes)
    hashes, ends = hashes[sort_order], ends[sort_order]
    is_run_start = flag_run_starts(hashes)
    return NGrams(
        hashes[is_run_start], ends[is_run_start], ends, np.cumsum(is_run_start) - 1
    )


def _count_training_ngrams(
    length: int, content: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    block = _Block(*content)
    ngrams = _extract_ngrams(block, length)
    is_training = np.repeat(~block.held_out, block.lengths)
    return ngrams.keys, np.bincount(
        ngrams.which[is_training[ngrams.ends]], minlength=len(ngrams.keys)
    )


def _score_block(
    order: int,
    train_tokens: int,
    unigram_mass: int,
    _number: int,
    content: list[np.ndarray],
    answers: pa.Table,
) -> pa.Table:
    block = _Block(*content)

    def get_counts(length: int) -> np.ndarray:
        return blocks.unpack_totals(answers.filter(pc.equal(answers["length"], length)))

    def iter_ngram_counts() -> Iterator[tuple[NGrams, np.ndarray]]:
        yield unigrams, unigram_counts
        for length in range(2, order + 1):
            yield _extract_ngrams(block, length), get_counts(length)

    def sum_per_document(log_probs: np.ndarray) -> np.ndarray:
        log_probs[doc_starts] = 0
        return np.add.reduceat(log_probs, doc_starts)

    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    unigrams = _extract_ngrams(block, 1)
    unigram_counts = get_counts(1)
    token_counts = np.empty(len(block.tokens), np.int64)
    token_counts[unigrams.ends] = unigram_counts[unigrams.which]
    token_counts[doc_starts] = 0
    automaton = BackoffAutomaton(block.tokens, iter_ngram_counts(), order, unigram_mass)
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.id_is_null),
            "held_out": block.held_out,
            "n_tokens": block.lengths - 1,
            "n_known": segment_sums(token_counts > 0, block.lengths),
            "train_tokens": np.full(len(doc_starts), train_tokens),
            "base_score": sum_per_document(np.log10((token_counts + 1) / unigram_mass)),
            "score": sum_per_document(automaton.traverse(block.tokens)),
        }
    )
