"""Pack documents into training sequences with bounded-space online best-fit (Csirik and Johnson, 2001)."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.arrays import lengths_to_segment_ids, concat_ranges, run_slices
from riskloom.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    temp_column_name,
)
from riskloom.llm.texts import split_batches, numbers
from riskloom.llm.tokens import Encoder, Vocabulary, id_column

SEQUENCE_TOKENS = 2048
OPEN_BINS = 8192
DOCS_PER_STREAM = 32_768

_SEQUENCES_PER_STREAM = 2**36


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open bins.

    Bit ``f`` of the bitset is set when an open bin has exactly ``f`` tokens of free space.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._bitset = 0
        self._bins_by_free: dict[int, list[int]] = {}
        self.n_open = 0
        self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest open bin that fits it and return the bin id and offset.

        If none fits, start a new bin, closing the fullest open bin if needed to stay within ``max_open``.
        """
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        if remaining := free_space - length:
            if self.n_open == self._max_open:
                self._take(_lowest_bit(self._bitset))
            self._bins_by_free.setdefault(remaining, []).append(bin_id)
            self._bitset |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split any longer than ``capacity`` into full-length pieces and a remainder.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids`` (32 bits each). Null
    or empty text yields one piece containing only the end token. Every row is processed regardless of its id; other
    columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = vocabulary.definition()

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, definition)
        for chunk in split_batches(batches):
            token_ids, doc_lengths = encoder.encode(chunk["text"])
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = lengths_to_segment_ids(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": id_column(token_ids, lengths),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def estimate_stream_count(docs: DataFrame) -> int:
    """Estimate how many independent packing streams to use. Each may leave about one sequence partially filled."""
    return max(math.ceil(docs.count() / DOCS_PER_STREAM), 1)


def pack_pieces(
    pieces: DataFrame,
    n_streams: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece, including duplicates, a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are partitioned into streams and sorted by content hash, so the result does not depend on the input
    partitioning. Each stream is packed in batches of ``open_bins`` pieces, longest first within a batch.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stream_col = temp_column_name("stream")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            (stream, batch[run])
            for batch in batches
            for stream, run in run_slices(numbers(batch[stream_col]))
        )
        for stream, stream_runs in groupby(runs, itemgetter(0)):
            packer = BestFitPacker(capacity, open_bins)
            for chunk in _rebatch(open_bins, map(itemgetter(1), stream_runs)):
                lengths = numbers(chunk["length"])
                longest_first = np.argsort(-lengths, kind="stable")
                placements = np.empty((len(lengths), 2), np.int64)
                placements[longest_first] = [
                    packer.place(length) for length in lengths[longest_first].tolist()
                ]
                sequence_ids = pa.array(
                    stream * _SEQUENCES_PER_STREAM + placements[:, 0]
                )
                packed = chunk.drop_columns(stream_col).append_column(
                    "sequence_id", sequence_ids
                )
                yield packed.append_column("offset", pa.array(placements[:, 1]))

    content_hash = F.xxhash64(*pieces.columns)
    streams = pieces.withColumn(
        stream_col, F.pmod(content_hash, F.lit(n_streams))
    ).repartition(n_streams, stream_col)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return streams.sortWithinPartitions(stream_col, content_hash).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    yield buffer
