"""Small corpus fixtures for the corpus operator tests."""

import random

import pytest

from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import DOCUMENT_SCHEMA, Doc, generate_text


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a multi-partition DataFrame from ``Doc`` rows."""
    return lambda docs: create_small_dataframe(
        spark, docs, DOCUMENT_SCHEMA
    ).repartition(3)


@pytest.fixture(scope="session")
def odd_docs() -> list[Doc]:
    """Return regular documents plus edge cases: nulls, duplicate texts, rows and IDs, odd whitespace and a long text."""
    rng = random.Random(1)
    docs = [
        Doc(3 * i, generate_text(rng, rng.randint(1, 300)), source=f"site{i % 5}")
        for i in range(60)
    ]
    long_text = generate_text(rng, 30_000)
    return [
        *docs,
        Doc(1, None, None, None, None),
        Doc(2, ""),
        Doc(4, " \t\n\x0b\x0c\r "),
        Doc(5, "one"),
        Doc(
            -7,
            "Ünï  CÖDÉ stays whole é ́ 日本語 🙂\r\nit's <|endoftext|> 12345 \x1c ΟΔΟΣ "
            * 9,
        ),
        Doc(8, "ha " * 500),
        Doc(10, long_text),
        Doc(2**40, long_text[1000:3000]),
        Doc(11, docs[20].text),
        docs[7],
        docs[7],
        docs[9]._replace(text=generate_text(rng, 80)),
        Doc(None, docs[11].text),
        Doc(None, generate_text(rng, 90)),
    ]
