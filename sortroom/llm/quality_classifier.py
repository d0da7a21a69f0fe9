"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.llm import batches
from sortroom.llm.byte_network import ForwardPass, Weights, descend, init_weights
from sortroom.llm.documents import repartition_small_input, text_or_empty
from sortroom.llm.staging import Staging

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on the full texts of up to `max_documents` ids, sampled by hash.

    The sample is partitioned across `n_workers` tasks. In each of `n_passes` epochs, every task
    starts from the same weights and trains on `n_steps` mini-batches of `batch_size` texts. The
    resulting weights are then averaged.
    """

    max_documents: int = 4000
    n_workers: int = 4
    n_passes: int = 5
    n_steps: int = 80
    batch_size: int = 16
    learning_rate: float = 0.02
    seed: int = 0


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Fit the network to the binary (0/1) column `label` of `labels`, joined to `docs` on `doc_id`.

    Null ids and labels are dropped. Duplicate ids use their mean label and their lexicographically
    greatest text. With no training data, all scores are 0.5.
    """
    weights = init_weights(training.seed)
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(training.seed)), "doc_id")
        .limit(training.max_documents)
    )
    with Staging(docs.sparkSession) as staging:
        train_docs = staging.write(
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(staging.write(sampled_labels)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn(
                "worker", F.pmod(F.xxhash64("doc_id"), F.lit(training.n_workers))
            )
        )
        for epoch in range(training.n_passes):
            weights = _run_averaged_epoch(train_docs, weights, epoch, training)
    return weights


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given the full text.

    Null texts are treated as empty, and identical texts get the same score.
    """

    def score_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(batch_iter, _BATCH_BYTES):
            scores = ForwardPass(weights, batch["text"]).probabilities
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return repartition_small_input(texts).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _run_averaged_epoch(
    train_docs: DataFrame, weights: Weights, epoch: int, training: TrainingConfig
) -> Weights:
    learning_rate = training.learning_rate * (1 - epoch / training.n_passes)

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        texts = examples["text"].combine_chunks()
        labels = examples["label"].to_numpy()
        rng = np.random.default_rng(
            [training.seed, epoch, examples["worker"][0].as_py()]
        )
        batch_indices = rng.integers(
            len(labels), size=(training.n_steps, training.batch_size)
        )
        local_weights = descend(
            weights,
            ((texts.take(rows), labels[rows]) for rows in batch_indices),
            learning_rate,
        )
        return pa.table(
            {name: [values.ravel()] for name, values in local_weights.items()}
        )

    schema = ", ".join(f"{name} array<double>" for name in weights)
    worker_groups = train_docs.repartitionByRange(training.n_workers, "worker").groupBy(
        "worker"
    )
    worker_weights = sorted(worker_groups.applyInArrow(train, schema).collect())
    if not worker_weights:
        return weights
    return {
        name: np.mean([row[name] for row in worker_weights], axis=0).reshape(
            values.shape
        )
        for name, values in weights.items()
    }
