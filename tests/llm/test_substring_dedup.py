import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.blocks import PartitionConfig
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import Doc, to_multiset, generate_text, with_conflicting_columns


def reference_substring_dedup(docs, min_length):
    seen = set()
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    for doc_id, text in sorted(
        texts, key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32(row[1]))
    ):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                is_duplicate[start : start + min_length] = True
            seen.add(text[start : start + min_length])
        spans = [
            list(offsets)
            for duplicate, offsets in groupby(
                range(len(text)), is_duplicate.__getitem__
            )
            if duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(text), tuple(
            (span[0], len(span)) for span in spans
        ), retained_bytes


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\x00", b"ab" * 9, b"a" * 30]), max_size=40
    ),
    st.integers(8, 60),
)
def test_deep_shallow_sort_builds_suffix_array(chunks, depth):
    text = b"".join(chunks)
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffix_array, is_new_prefix = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts == 0, depth
    )
    assert suffix_array.tolist() == sorted(
        starts.tolist(), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert is_new_prefix.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    "layout",
    [PartitionConfig(), PartitionConfig(9000, 320, fan_out=12)],
    ids=["whole", "crowded and relayed"],
)
def test_removed_spans_match_brute_force(corpus, odd_docs, layout):
    rng = random.Random(3)
    passage = generate_text(rng, 70)
    line = "A line of some seventy bytes that stands in a great many documents here."
    docs = [
        *odd_docs,
        *(
            Doc(
                1000 + n,
                f"{generate_text(rng, 20)} {passage[: rng.randint(80, 500)]} {generate_text(rng, n % 3)}",
            )
            for n in range(50)
        ),
        *(
            Doc(
                2000 + n,
                f"{generate_text(rng, n % 9)} {line} {generate_text(rng, n % 7)}",
            )
            for n in range(60)
        ),
        Doc(3000, "a" * 40_000),
        *(Doc(3001 + n, "b" * size) for n, size in enumerate([99, 99, 100, 100, 101])),
    ]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(corpus(docs), "kept", "checksum", "block"),
        layout=layout,
    )
    assert collect_dedup_results(deduped_df) == Counter(
        reference_substring_dedup(docs, 100)
    )


def test_deduplicates_short_strings_with_small_alphabet(corpus):
    rng = random.Random(4)
    docs = [
        Doc(n, "".join(rng.choices("aé", k=rng.randint(0, 120)))) for n in range(80)
    ]
    assert collect_dedup_results(
        remove_duplicate_substrings(corpus(docs), 19, PartitionConfig(3000))
    ) == Counter(reference_substring_dedup(docs, 19))


def test_split_multibyte_character_becomes_replacement_character(corpus):
    deduped_df = remove_duplicate_substrings(
        corpus([Doc(1, "0123456789é"), Doc(2, "0123456789è!")]), 10
    )
    assert to_multiset(deduped_df, "doc_id", "text") == {
        (1, "0123456789é"): 1,
        (2, "�!"): 1,
    }


def test_empty_corpus_and_null_text(corpus):
    assert remove_duplicate_substrings(corpus([])).count() == 0
    assert collect_dedup_results(
        remove_duplicate_substrings(corpus([Doc(1, None)]))
    ) == {(1, 0, (), b""): 1}
