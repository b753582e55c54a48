"""Text quality scoring with a byte-level network trained on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.byte_network import ByteNetwork, train
from starsift.llm.columns import to_utf8_bytes, named
from starsift.llm.tasks import with_computed_column
from starsift.llm.workspace import Workspace

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 24 << 20
TRAINING_STEPS = 250


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier using the full text as the only feature.

    Rows are sampled by hash, up to ``max_rows`` texts and ``max_bytes`` bytes. Texts larger than 1/16 of the byte
    budget are excluded, as are rows with a null key or a label other than 0 or 1. Rows are deduplicated, and null
    text is treated as empty. With no training examples, the network accepts every text.
    """
    sample_hash = F.xxhash64(named(key), to_utf8_bytes(text), F.lit(seed))
    texts = docs.select(named(key), sample_hash, to_utf8_bytes(text)).toDF(
        "key", "lot", "bytes"
    )
    valid_labels = (
        labels.select(named(key), named(label).try_cast("double"))
        .toDF("key", "label")
        .filter("label IN (0, 1)")
    )
    text_sizes = texts.select("key", "lot", F.length("bytes").alias("size")).filter(
        F.col("size") <= max_bytes // 16
    )
    candidates = (
        text_sizes.join(valid_labels.distinct(), "key")
        .distinct()
        .orderBy("lot", "label")
        .limit(max_rows)
    )
    within_budget = F.sum("size").over(Window.orderBy("lot", "label")) <= max_bytes

    workspace = Workspace(docs.sparkSession, "training-sample")
    sampled_keys = workspace.store(
        candidates.withColumn("fits", within_budget).filter("fits")
    )
    # At most max_rows keys are broadcast, and at most max_bytes of text are collected to the driver.
    sampled_texts = texts.join(F.broadcast(sampled_keys), ["key", "lot"]).select(
        "lot", "label", "bytes"
    )
    sample = sorted(sampled_texts.distinct().collect())
    workspace.release(sampled_keys)
    return train(
        [bytes(row.bytes) for row in sample],
        [int(row.label) for row in sample],
        steps,
        seed,
    )


def score(
    docs: DataFrame,
    network: ByteNetwork,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full text without truncation.

    Null text is treated as empty, and identical texts get identical scores. Returns one row per input row.
    ``keep`` lists the columns to pass through (all by default); an existing ``score`` column is replaced.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts.to_pylist()))

    return with_computed_column(
        docs, to_utf8_bytes(text), predict_batch, "score double", keep
    )
