"""Executor-side encoding of texts into token ids."""

import os
import string
from array import array
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from riskloom.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges
from riskloom.llm.texts import Words, numbers, split_words

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 4096
# Latin-1 letters, which all Unicode versions classify and case-fold identically, and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` definition file and the end-of-document token id.

    Set ``by_word`` only for byte-level BPE that folds case, drops whitespace and encodes each run of letters
    independently. Each distinct word is then encoded once per task, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def definition(self) -> str:
        """Read the tokenizer definition. It is shipped with the job, so executors do not need a copy of the file."""
        with open(self.path, encoding="utf-8") as file:
            return file.read()


class Encoder:
    """Encodes the texts of one task. The end-of-document token is the only special token added."""

    def __init__(self, vocabulary: Vocabulary, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        if self._vocabulary.by_word:
            words = split_words(texts)
            pretokens = _pretokenize(words.vocabulary)
            ids, lengths = _expand_word_ids(
                words,
                *_expand_word_ids(
                    pretokens, *_concatenate(self._recall(pretokens.vocabulary))
                ),
            )
        else:
            ids, lengths = _concatenate(
                self._tokenize(numbers(texts.fill_null("")).tolist(), 1)
            )
        return np.insert(ids, np.cumsum(lengths), self._vocabulary.end_id), lengths + 1

    def _recall(self, words: pa.Array) -> list[bytes]:
        word_strings = numbers(words)
        is_alpha = numbers(pc.equal(pc.utf8_ltrim(words, _LETTERS), ""))
        encoded = np.fromiter(
            map(self._known.get, word_strings), object, len(word_strings)
        )
        is_cache_miss = np.equal(encoded, None)
        encoded[is_cache_miss & is_alpha] = self._merge(
            word_strings[is_cache_miss & is_alpha].tolist()
        )
        encoded[is_cache_miss & ~is_alpha] = self._tokenize(
            word_strings[is_cache_miss & ~is_alpha].tolist(), _WORDS_PER_CALL
        )
        self._known.update(
            islice(
                zip(word_strings[is_cache_miss], encoded[is_cache_miss]),
                _WORD_CACHE_SIZE - len(self._known),
            )
        )
        return encoded.tolist()

    def _merge(self, words: list[str]) -> list[bytes]:
        """Encode lowercase alphabetic words directly with the BPE model.

        This skips the tokenizer's normalization and pre-tokenization, which would dominate the runtime.
        """
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            to_byte_level(" ".join(words)).split(to_byte_level(" ")) if words else []
        )
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in byte_level_words
        ]

    def _tokenize(self, texts: list[str], batch_size: int) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]


def id_column(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` into binary values of little-endian unsigned 32-bit integers."""
    offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _pretokenize(words: pa.Array) -> Words:
    """Split simple words into lowercased letters and trailing punctuation, leaving other words unchanged."""
    words = words.cast(pa.string())
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_simple_word = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    return split_words(
        pc.if_else(
            is_simple_word,
            pc.binary_join_element_wise(pc.utf8_lower(letters), suffixes, " "),
            words,
        )
    )


def _concatenate(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), np.uint32), sizes // ID_TYPE.itemsize


def _expand_word_ids(
    words: Words, ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand token ids and counts per vocabulary entry into token ids and counts per text."""
    starts = lengths_to_offsets(lengths)[words.codes]
    lengths = lengths[words.codes]
    return ids[concat_ranges(starts, lengths)], segment_sums(lengths, words.per_text)
