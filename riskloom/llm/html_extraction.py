"""Main-text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into text blocks. A decision tree classifies each block using its word count and link density,
those of its two neighbours, and features of the enclosing markup. Pages are independent, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import limit_arrow_batch_size
from riskloom.llm.html_blocks import FEATURES, extract_features, flatten
from riskloom.llm.texts import per_text
from riskloom.sources.folders import new_checkpoint_path

MAX_TRAINING_PAGES = 2000
MAX_DEPTH = 12


class BlockClassifier(NamedTuple):
    """A fitted decision tree stored as arrays indexed by node, with the root at 0. Leaves have ``left`` set to -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_content: np.ndarray

    def classify(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each block is part of the main text."""
        nodes = np.zeros(len(features), np.int64)
        while len(active_rows := np.flatnonzero(self.left[nodes] >= 0)):
            active_nodes = nodes[active_rows]
            goes_left = (
                features[active_rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            nodes[active_rows] = np.where(
                goes_left, self.left[active_nodes], self.right[active_nodes]
            )
        return self.is_content[nodes]


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return features for each block in ``html``, with ``label`` 1 if the block appears in the row's ``main_text``."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            blocks, main_text = flatten(page["html"] or ""), " ".join(
                ["", *(page["main_text"] or "").split(), ""]
            )
            labels = np.array(
                [f" {block.text} " in main_text for block in blocks], float
            )
            yield pa.record_batch(
                dict(zip(FEATURES, extract_features(blocks).T), label=labels)
            )

    schema = ", ".join(f"{name} double" for name in (*FEATURES, "label"))
    return labelled_pages.select("html", "main_text").mapInArrow(label_batches, schema)


def train_block_classifier(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BlockClassifier:
    """Fit the decision tree on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash."""
    spark = labelled_pages.sparkSession
    blocks = label_blocks(labelled_pages.orderBy(F.xxhash64("html")).limit(max_pages))
    examples = (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(blocks)
        .cache()
    )
    estimator = DecisionTreeClassifier(
        maxDepth=MAX_DEPTH,
        maxBins=64,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=0,
    )
    model = estimator.fit(examples)
    examples.unpersist()
    # MLlib only exposes tree nodes to Python through the saved model.
    model.save(model_path := new_checkpoint_path(spark, "block-tree"))
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "id",
        "split.featureIndex",
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)),
        "leftChild",
        "rightChild",
        F.col("prediction") == 1,
    )
    _, *fields = map(np.array, zip(*sorted(nodes.collect())))
    return BlockClassifier(*fields)


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's ``html``, in page order and joined by single spaces.

    Character references are decoded. Pages that are null, empty or have no content yield an empty string. Pages are
    never truncated. Rows are processed independently, so other columns may contain nulls or duplicates. An existing
    ``text`` column is replaced.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        page_blocks = [
            flatten(html.decode(errors="replace"))
            for html in htmls.cast(pa.binary()).to_pylist()
        ]
        predictions = iter(
            classifier.classify(
                np.concatenate([extract_features(blocks) for blocks in page_blocks])
            ).tolist()
        )
        return pa.array(
            [
                " ".join(block.text for block in blocks if next(predictions))
                for blocks in page_blocks
            ]
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", per_text(extract_batch, "string", "html"))
