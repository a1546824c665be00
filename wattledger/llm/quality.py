"""Training and inference for a document quality classifier based on a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from wattledger.llm.batches import limit_arrow_batch_size, text_slices
from wattledger.llm.bytenet import Network, predict_proba, train, init_network
from wattledger.llm.rows import sanitize_text

# Below 0.5 to favour recall: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 2**25,
    steps: int = 500,
) -> Network:
    """Train a binary classifier on full texts, using ``labels`` with a ``doc_id`` and a ``label`` of 0 or 1.

    The training set is a deterministic pseudorandom sample of at most ``max_examples`` documents and
    ``max_bytes`` of text. Texts larger than 1% of ``max_bytes`` are excluded. Null ids, other label
    values and ids with conflicting labels are ignored. If an id has several texts, the first in
    code-point order is used. With no training examples, the network scores every text 0.5.
    """
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    sample_df = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(
            broadcast(valid_labels_df.orderBy(*sample_order).limit(max_examples)),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .filter(octet_length("text") <= max_bytes // 100)
        .withColumn(
            "bytes_so_far",
            F.sum(octet_length("text")).over(Window.orderBy(*sample_order)),
        )
        .filter(col("bytes_so_far") <= max_bytes)
    )

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        network = train(
            examples["text"].combine_chunks(), examples["label"].to_numpy(), steps
        )
        return pa.table(
            {name: [weights.ravel()] for name, weights in network._asdict().items()}
        )

    # Train on the bounded sample in a single task and collect only the weights to the driver.
    schema = ", ".join(f"{name} array<float>" for name in Network._fields)
    weight_rows = sample_df.groupBy().applyInArrow(fit, schema).collect()
    initial_network = init_network()
    if not weight_rows:
        return initial_network
    return Network(
        *[
            np.float32(weights).reshape(template.shape)
            for weights, template in zip(weight_rows[0], initial_network, strict=True)
        ]
    )


def quality_score(network: Network, text: Column | str = "text") -> Column:
    """Return the predicted probability of label 1, based only on the full ``text``. Null is treated as empty."""

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        predict_proba(network, texts[text_slice])
                        for text_slice in text_slices(texts)
                    ]
                )
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every reference to the column.
    return score_udf.asNondeterministic()(sanitize_text(text))


def score_quality(
    docs: DataFrame, network: Network, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if the score is at least ``threshold``, else 0.

    Null, empty and long texts are all scored. Rows are scored independently, so duplicate rows are
    preserved and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.withColumn("score", quality_score(network))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, network: Network, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, without changing their columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(network) >= threshold)
