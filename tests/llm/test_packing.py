import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from tests.llm.corpora import to_multiset, with_conflicting_columns


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_packer_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    packer, bin_loads = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        load = max((load for load in bin_loads if load + length <= 20), default=0)
        if load:
            bin_loads.remove(load)
        if load + length < 20:
            bin_loads = sorted(bin_loads)[: max_open_bins - 1] + [load + length]
        assert packer.place(length)[1] == load
        assert packer.n_open == len(bin_loads)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        BestFitPacker(20, 2).place(21)


def test_every_token_is_packed_once_without_gaps(corpus, odd_docs):
    vocabulary = jobs.load_word_vocabulary(0)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = Counter()
    for doc in odd_docs:
        token_ids = np.array(
            tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(token_ids), 256)):
            expected[
                doc.doc_id,
                piece_idx,
                start,
                len(token_ids[start : start + 256]),
                token_ids[start : start + 256].tobytes(),
            ] += 1

    pieces_df = split_documents(
        with_conflicting_columns(corpus(odd_docs), "length", "offset"), vocabulary, 256
    ).cache()
    packed_df = pack_pieces(pieces_df, n_streams=3, capacity=256, open_bins=16)
    assert to_multiset(packed_df, *pieces_df.columns) == expected
    assert to_multiset(
        pack_pieces(pieces_df.repartition(5), n_streams=3, capacity=256, open_bins=16)
    ) == to_multiset(packed_df)
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 256
        )
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_sequence_count_is_near_optimal(spark, small_dir):
    plan_pdf = jobs.sequence_packing(spark, small_dir).toPandas()
    assert plan_pdf.sequence_id.nunique() <= 1.01 * math.ceil(
        plan_pdf.length.sum() / 2048
    )


def test_empty_corpus(corpus):
    assert jobs.packing_plan(corpus([])).count() == 0
