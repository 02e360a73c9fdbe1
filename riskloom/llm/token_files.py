"""Read and write a tokenized corpus as binary files of Simple-8b words.

The corpus is range-partitioned into shards by ``doc_id``. ``data/`` contains each shard's files, whose names sort in
corpus order. ``manifest.json`` is written last and records each shard's token offset. A file is a sequence of frames of
whole documents. All numbers are little-endian, and every section of a frame is padded to a multiple of eight bytes:

* sixteen 64-bit integers: the shard, the frame's token offset in that shard, and each section's item size and count;
* per document: its id, a null flag for that id, and its token count;
* the encoded token ids: words, escapes, and each block's offsets into both;
* the eight-byte ``FRAME_END`` marker.
"""

import json
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import simple8b
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
)
from riskloom.llm.texts import split_batches, numbers
from riskloom.llm.tokens import Encoder, Vocabulary, id_column
from riskloom.sources.folders import read_text, write_text

FRAME_END = "S8B-END\n"
MAX_SHARDS = 100_000

_FRAMES_PER_FILE = 8
# NumPy dtype kind of each frame section: signed integer, boolean or unsigned integer.
_SECTION_KINDS = "ibuuuuu"
_HEADER_FIELDS = 2 + 2 * len(_SECTION_KINDS)


class Frame(NamedTuple):
    """Consecutive documents of one shard. ``start`` is the frame's token offset within the shard."""

    shard: int
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedIds


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, docs_per_shard: int = 20_000
) -> None:
    """Tokenize every document and write the token ids to a new folder, in ascending ``doc_id`` order.

    Null or empty text produces only the end-of-document token. Null ids sort last. Rows that share an id are all
    written, ordered by the CRC-32 of their text. Other columns are ignored. Empty input gives a folder with no frames.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    tokenizer_json = vocabulary.definition()
    limit_arrow_batch_size(spark)
    n_shards = min(
        max(
            math.ceil(docs.count() / docs_per_shard),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_SHARDS,
    )

    def encode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, tokenizer_json)
        shard = TaskContext.get().partitionId()
        start = 0
        for chunk in split_batches(batches):
            ids, lengths = encoder.encode(chunk["text"])
            frame = Frame(shard, start, chunk["doc_id"], lengths, simple8b.encode(ids))
            yield pa.record_batch({"frame": [_serialize_frame(frame)]})
            start += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.crc32("text")]
    sharded_df = docs.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    frames_df = sharded_df.mapInArrow(encode_frames, "frame binary")
    # The text sink writes bytes unchanged on any file system, and only commits output from successful tasks.
    writer = frames_df.select(F.col("frame").cast("string")).write.option(
        "maxRecordsPerFile", _FRAMES_PER_FILE
    )
    with eager_shuffle_cleanup(spark):
        writer.text(f"{folder}/data", compression="none", lineSep=FRAME_END)
    manifest = {
        "end_id": vocabulary.end_id,
        "block_ids": simple8b.BLOCK_IDS,
        "shard_starts": lengths_to_offsets(_shard_sizes(spark, folder)).tolist(),
    }
    write_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (32-bit)."""
    limit_arrow_batch_size(spark)
    shard_starts = json.loads(read_text(spark, f"{folder}/manifest.json"))[
        "shard_starts"
    ]

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            yield pa.record_batch(
                {
                    "doc_id": frame.doc_ids,
                    "start": shard_starts[frame.shard]
                    + frame.start
                    + lengths_to_offsets(frame.lengths)[:-1],
                    "n_tokens": frame.lengths,
                    "ids": id_column(simple8b.decode(frame.coded), frame.lengths),
                }
            )

    return _read_binary_files(spark, folder).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Yield the frames of one file without copying their encoded words. Raises if the file is corrupt or truncated."""
    position = 0
    while position < len(content):
        shard, start, *layout = np.frombuffer(
            content, "<i8", _HEADER_FIELDS, position
        ).tolist()
        position += 8 * _HEADER_FIELDS
        sections = []
        for kind, size, count in zip(_SECTION_KINDS, layout[::2], layout[1::2]):
            sections.append(np.frombuffer(content, f"<{kind}{size}", count, position))
            position += 8 * math.ceil(size * count / 8)
        if bytes(content[position : position + len(FRAME_END)]) != FRAME_END.encode():
            raise ValueError(f"No frame ends at byte {position} of the token file")
        position += len(FRAME_END)
        doc_ids, is_null, lengths, *encoded = sections
        yield Frame(
            shard,
            start,
            pa.array(doc_ids, mask=is_null),
            lengths.astype(np.int64),
            simple8b.EncodedIds(*encoded),
        )


def _serialize_frame(frame: Frame) -> bytes:
    doc_ids = numbers(frame.doc_ids.fill_null(0))
    is_null = numbers(frame.doc_ids.is_null())
    sections = [doc_ids, is_null, frame.lengths.astype(np.uint32), *frame.coded]
    layout = [
        value for section in sections for value in (section.itemsize, len(section))
    ]
    header = np.array([frame.shard, frame.start, *layout], "<i8")
    return b"".join(
        section.tobytes() + bytes(-section.nbytes % 8)
        for section in (header, *sections)
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/data").select("content")


def _iter_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[Frame]:
    for batch in batches:
        for content in batch["content"]:
            yield from read_frames(memoryview(content.as_buffer()))


def _shard_sizes(spark: SparkSession, folder: str) -> np.ndarray:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            yield pa.record_batch(
                {"shard": [frame.shard], "n_ids": [frame.lengths.sum()]}
            )

    counts_df = _read_binary_files(spark, folder).mapInArrow(
        count_tokens, "shard long, n_ids long"
    )
    totals = dict(counts_df.groupBy("shard").sum("n_ids").collect())
    return np.array(
        [totals.get(shard, 0) for shard in range(max(totals, default=-1) + 1)], np.int64
    )
