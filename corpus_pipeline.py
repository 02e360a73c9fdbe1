"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, jobs, line_dedup, quality, simhash
from riskloom.llm.frames import materialize
from riskloom.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    return quality.keep_good(docs.select(*DOCUMENT_COLUMNS))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. No rows are dropped; null text stays null."""
    cleaned_df = line_dedup.remove_boilerplate(docs.select(*DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", F.char_length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words form a single group."""
    return simhash.keep_one_per_group(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a near duplicate of a benchmark item. Null and empty texts never match."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return decontamination.drop_contaminated(
        docs,
        decontamination.find_contamination(
            docs, read_table(spark, sf_dir, "benchmark")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. A null or empty text counts as one token."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
