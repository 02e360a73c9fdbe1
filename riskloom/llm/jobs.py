"""Jobs that run each corpus operator on a folder of tables with production settings and return a compact report."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    decontamination,
    html_extraction,
    language_model,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    token_files,
)
from riskloom.llm.example_pages import generate_example_pages
from riskloom.llm.frames import materialize
from riskloom.llm.tokens import Vocabulary
from riskloom.sources.folders import new_checkpoint_path
from riskloom.sources.tables import read_table


def load_word_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id,
        by_word=True,
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by many sources and return each document with its original and removed line counts."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out one seventh of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_table(spark, folder, "documents"), held_out
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence of each.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_export(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    out_dir = out_dir or new_checkpoint_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"),
        out_dir,
        load_word_vocabulary(1, tokenizer_dir),
    )
    exported = token_files.read_token_files(spark, out_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, its probability of being high quality, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = materialize(
        quality.with_text_statistics(docs).drop("text"), "text-statistics"
    )
    scored = quality.score_quality(statistics, quality.fit_label_model(statistics))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main content as plain text and report its length."""
    classifier = html_extraction.train_block_classifier(generate_example_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_table(spark, folder, "pages"), classifier
    )
    return extracted.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = packing.split_documents(docs, load_word_vocabulary(0, tokenizer_dir))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        packing.estimate_stream_count(docs),
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and return each chunk's placement."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def corpus_sharding(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as size-bounded shards, then read them back to report each document's shard."""
    sharded = sharding.write_shards(
        read_table(spark, folder, "documents"),
        out_dir or new_checkpoint_path(spark, "shards"),
    )
    return sharded.select("doc_id", "shard", "shard_depth", "n_bytes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains near duplicates of benchmark items, and which items matched."""
    docs = read_table(spark, folder, "documents")
    return decontamination.flag_contaminated(
        docs,
        decontamination.find_contamination(
            docs, read_table(spark, folder, "benchmark")
        ),
    )
