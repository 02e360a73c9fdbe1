"""Synthetic documents and pure-Python reference helpers shared across tests."""

import random
import re
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is it as on by".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "site0"
    n_chars: int | None = 0


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text with random sentence and line breaks."""
    parts = []
    for _ in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        parts.append(word + rng.choices([" ", ". ", ".\n"], [25, 2, 1])[0])
    return "".join(parts).rstrip(". \n").capitalize() + "."


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in names})
