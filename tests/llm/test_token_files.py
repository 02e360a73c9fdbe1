import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import simple8b
from riskloom.llm.jobs import load_word_vocabulary
from riskloom.llm.token_files import read_frames, read_token_files, write_token_files
from riskloom.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import with_conflicting_columns

TOKEN_ID_RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(-2, 0), st.integers(1, 300)), max_size=12
)


@settings(max_examples=200, deadline=None)
@given(TOKEN_ID_RUNS, st.sampled_from([1, 15, 60]))
def test_simple8b_round_trips_at_bit_width_boundaries(runs, inline_bits):
    ids = np.array(
        [
            min(max(2**bits + offset, 0), 2**32 - 1)
            for bits, offset, n in runs
            for _ in range(n)
        ],
        np.uint32,
    )
    encoded = simple8b.encode(ids, inline_bits)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        assert (
            simple8b.decode(encoded, block, block + 1).tolist()
            == ids[start : start + simple8b.BLOCK_IDS].tolist()
        )


def test_simple8b_selectors_pack_max_ids_per_word():
    assert simple8b.encode(np.zeros(360)).words.tolist() == [0, 1 << 60]
    assert simple8b.encode(np.array([5000, 1, 2, 3])).words.tolist() == [
        12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 5000
    ]
    encoded = simple8b.encode(np.array([1] * 29 + [4_000_000_000]))
    assert len(encoded.words) == 1 and encoded.escapes.tolist() == [4_000_000_000]


def test_per_word_encoding_matches_tokenizer():
    rng = np.random.default_rng(0)
    vocabulary = load_word_vocabulary(0)
    fragments = [*map(chr, range(1, 0x180)), *" .,!aZé\n" * 30]
    fragments += ["'s", "'LL", "\u0301", "ΟΣ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(fragments, rng.integers(40))) for _ in range(3000)]
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(vocabulary, vocabulary.definition())
    for _ in ("new words", "remembered words"):
        assert encoder.encode(pa.array(texts))[0].tolist() == [
            token_id for encoding in encodings for token_id in (*encoding.ids, 0)
        ]


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, corpus, odd_docs, tmp_path, by_word
):
    byte_vocabulary = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256
    )
    vocabulary = load_word_vocabulary(1) if by_word else byte_vocabulary
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = []
    stream = []
    for doc in sorted(
        odd_docs,
        key=lambda d: (
            d.doc_id is None,
            d.doc_id or 0,
            zlib.crc32((d.text or "").encode()),
        ),
    ):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [
            vocabulary.end_id
        ]
        expected.append(
            (doc.doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        stream += ids

    write_token_files(
        with_conflicting_columns(corpus(odd_docs), "ids", "frame"),
        str(tmp_path / "out"),
        vocabulary,
    )
    assert [
        tuple(row)
        for row in read_token_files(spark, str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    ] == expected
    content = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out/data").glob("part-*"))
    )
    assert (
        np.concatenate(
            [simple8b.decode(frame.coded) for frame in read_frames(content)]
        ).tolist()
        == stream
    )
    assert len(content) < 2.6 * len(stream)
    with pytest.raises(ValueError):
        list(read_frames(content[:-3]))


def test_empty_corpus(spark, corpus, tmp_path):
    write_token_files(corpus([]), str(tmp_path / "out"), load_word_vocabulary(1))
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
