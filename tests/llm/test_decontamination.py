import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.benchmark_index import BenchmarkIndex
from riskloom.llm.cgk import fewest_edits
from riskloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpora import Doc, to_multiset, generate_text, with_conflicting_columns

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def plain(text):
    return text.lower().replace(".", "").split()


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        operation = rng.choice(["insert", "delete", "replace"])
        words[position : position + (operation != "insert")] = (
            [] if operation == "delete" else [f"typo{rng.random()}"]
        )
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert fewest_edits(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("edit_share, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.97)])
def test_recall_against_brute_force(edit_share, least_recall):
    rng = random.Random(9)
    items = [
        generate_text(rng, rng.choice([rng.randint(8, 64), rng.randint(8, 200)]))
        for _ in range(300)
    ]
    edited_items = [
        apply_random_edits(rng, item, int(edit_share * len(item.split())))
        for item in items
    ]
    texts = [
        f"{generate_text(rng, n % 3 * 10)} {item} {generate_text(rng, n % 5 * 5)}"
        for n, item in enumerate(edited_items)
    ]
    matches = BenchmarkIndex(pa.array(items), 0.2, 0.99).search(pa.array(texts))
    assert len(matches) >= least_recall * len(items)
    for (text_idx, item_idx), distance in matches.items():
        assert text_idx == item_idx and distance == reference_edit_distance(
            plain(items[item_idx]), plain(texts[text_idx])
        )


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_drops_and_flags_only_contaminated_documents(
    corpus, table, odd_docs, block_bytes
):
    rng = random.Random(10)
    first_item, second_item, null_id_item = (
        generate_text(rng, n_words) for n_words in (20, 40, 15)
    )
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Xylophone"),
    ]
    halves = second_item.split()[:20], second_item.split()[20:]
    clean = [
        *odd_docs,
        Doc(500, " ".join(halves[0])),
        Doc(501, " ".join(halves[1])),
        Doc(602, "Shares a leak's id"),
    ]
    contaminated = {
        Doc(600, first_item.upper().replace(" ", "!! ")): ((1,), 0),
        Doc(
            601,
            f"{generate_text(rng, 20_000)} {apply_random_edits(rng, second_item, 1)}\n{first_item}",
        ): ((1, 2), 0),
        Doc(602, " ".join(halves[0] + ["extra", "words"] + halves[1])): ((2,), 2),
        Doc(None, null_id_item, None, None): ((), 0),
        Doc(603, "A xylophone."): ((6,), 0),
    }
    docs_df = with_conflicting_columns(
        corpus([*clean, *contaminated, *contaminated]), "doc", "matches", "contaminated"
    )
    matches_df = find_contamination(
        docs_df, table(BENCHMARK_SCHEMA, *items), block_bytes=block_bytes
    )
    assert to_multiset(drop_contaminated(docs_df, matches_df), *Doc._fields) == Counter(
        clean
    )
    actual_flags = Counter(
        (*row[:2], tuple(row.item_ids), row.fewest_edits)
        for row in flag_contaminated(docs_df, matches_df).collect()
    )
    expected_flagged = [
        (doc.doc_id, True, *match_details)
        for doc, match_details in contaminated.items()
    ]
    assert actual_flags == Counter(
        [(doc.doc_id, False, (), None) for doc in clean] + 2 * expected_flagged
    )


def test_empty_corpus_or_benchmark(corpus, table):
    assert (
        find_contamination(
            corpus([]), table(BENCHMARK_SCHEMA, (1, "some item"))
        ).count()
        == 0
    )
    assert (
        find_contamination(
            corpus([Doc(1, "some text")]), table(BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
