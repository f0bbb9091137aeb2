"""Quality classifier: a byte-level neural network trained on a sample and applied with Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bunchwatch.llm.batches import with_arrow_columns
from bunchwatch.llm.byte_network import (
    ByteNetwork,
    sigmoid,
    predict_logits,
    train_network,
)
from bunchwatch.llm.ragged import Ragged
from bunchwatch.llm.samples import sample_labelled_docs


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    excerpt_chars: int = 2000,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train on at most ``sample_rows`` excerpts of ``docs``, using ``labels (doc_id, quality)``.

    Labels other than 0 and 1 are ignored. With a single class, the model predicts the smoothed
    class prior for every text; with no labels, it predicts 0.5.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS label")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = sample_labelled_docs(docs, valid_labels, sample_rows, excerpt_chars)
    texts = Ragged.of_bytes(sample["text"].combine_chunks())
    return train_network(texts, sample["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score`` (the probability of quality 1) and ``predicted`` (0 or 1) for each full text.

    Null texts are treated as empty, and rows are scored independently. Existing columns with these
    two names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        scores = sigmoid(predict_logits(network, Ragged.of_bytes(texts)))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_arrow_columns(docs, predict_batch, "score double, predicted int")
