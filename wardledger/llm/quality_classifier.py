"""Supervised quality scoring with pooled word vectors and a small calibrated neural network."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardledger.llm.executors import map_texts
from wardledger.llm.network import Network, fit_network
from wardledger.llm.samples import collect_labelled_features
from wardledger.llm.word_vectors import learn_word_vectors, pool_texts

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """A broadcast word vector table (fixed at 17 MB) and its classification network."""

    vectors: Broadcast
    network: Network


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Train word vectors on all `docs` and the network on at most `max_training_rows` of them.

    `labels` maps `doc_id` to 1 or 0 in `label_col`. With no labels, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))
    features, targets = collect_labelled_features(
        docs,
        labels,
        label_col,
        lambda texts: pool_texts(texts, vectors.value),
        max_training_rows,
    )
    return QualityClassifier(vectors, fit_network(features, targets))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on each row's full `text`.

    Null, empty and blank texts all get the same score. Duplicate rows are preserved, and an existing
    `score` column is overwritten. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        embeddings = pool_texts(texts, classifier.vectors.value)
        return pa.array(classifier.network.probabilities(embeddings))

    return docs.withColumn("score", map_texts(docs, "text", score_batch, "double"))
