"""Bounded training samples of labelled documents, and a small logistic fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.text_arrays import bounded_slices


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: splits documents into folds that never change."""
    return F.crc32(doc_id.cast("string")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``limit`` bounds what reaches the driver. Only the chosen ids are sent to the scan of the documents.
    """
    chosen = (labels.select(F.col("doc_id").alias("_chosen"), F.col(label).cast("int").alias("_label")).dropna()
              .filter(F.col("_label").isin(0, 1)).dropDuplicates(["_chosen"])
              .orderBy(F.xxhash64("_chosen"), "_chosen").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen"))
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "_label").toArrow().sort_by("doc_id"))
    return rows.column("text").to_pylist(), rows.column("_label").to_numpy().astype(np.float64)


def text_slices(texts: list[str]) -> Iterator[pa.Array]:
    """The texts a few megabytes at a time, as what is worked out on the way to their features takes many times that."""
    for rows in bounded_slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]), "text"):
        yield rows.column("text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``x`` should be ones."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(y) else 0):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights
