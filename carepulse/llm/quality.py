"""Text quality by the votes of the most similar labelled texts.

Texts are described by their runs of three bytes, hashed to a fixed number of features, so case and punctuation
count as well as words, and by how many words repeat the one before. Latent-semantic analysis of a bounded sample of labelled texts reduces these to
a short vector. The sample's vectors and labels go to every task, which computes the cosine of each of its
documents with all of them and lets the nearest vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.shingles import word_hashes

FEATURES, DIMENSIONS, NEIGHBOURS = 4096, 48, 25
TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 21


class Voters(NamedTuple):
    """Labelled texts in latent space. ``weights`` are the features' inverse document frequencies."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _counts(texts: list[bytes]) -> np.ndarray:
    """(texts, FEATURES + 1) number of times each feature occurs, and the share of words like the one before."""
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    words, bounds = word_hashes(texts)
    same = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    out[:, -1] = (same[bounds[1:]] - same[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    for row, text in enumerate(texts):
        for at in range(0, len(text), BYTES_AT_ONCE):
            data = np.frombuffer(text[at:at + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
            code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            out[row, :-1] += np.bincount(code * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([_unit(np.log1p(counts[:, :-1]) * weights), np.sqrt(counts[:, -1])])


def fit_voters(counts: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent space of the rows of ``counts``, by a few rounds of subspace iteration."""
    weights = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _weighted(counts, weights)
    axes = np.random.default_rng(5).standard_normal((FEATURES + 1, DIMENSIONS), np.float32)
    for _ in range(6):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0].astype(np.float32)
    return Voters(weights, axes, _unit(rows @ axes), labels.astype(np.float32))


def vote(counts: np.ndarray, voters: Voters) -> np.ndarray:
    """Share of label 1 among the nearest voters, by similarity; one voter's worth of weight goes to the average."""
    usual = voters.labels.mean() if len(voters.labels) else 0.5
    k = min(NEIGHBOURS, len(voters.labels))
    if not k:
        return np.full(len(counts), usual)
    near = _unit(_weighted(counts, voters.weights) @ voters.axes) @ voters.vectors.T
    top = np.argpartition(near, len(voters.labels) - k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4
    return (((weight * voters.labels[top]).sum(axis=1) + 0.1 * usual) / (weight.sum(axis=1) + 0.1)).astype(float)


def _texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        part = batch.slice(at, TEXTS_AT_ONCE)
        yield part, _counts([t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, counts in _texts(batch):
            packed = [row.tobytes() for row in np.minimum(counts, 65504).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], names=["label", "counts"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Voters:
    """Voters from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the ids and labels 0 or 1; rows with a null label or without a document teach nothing.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id", F.lit(3)), "_id").limit(sample)
    texts = chosen.join(docs.select(F.col(id_col).alias("_id"), text_col), "_id").select("_label", text_col)
    rows = texts.mapInArrow(_described, "label int, counts binary").collect()
    if not rows:
        return Voters(*[np.zeros((0, 0), np.float32)] * 3, np.zeros(0, np.float32))
    rows.sort(key=lambda r: (bytes(r.counts), r.label))
    counts = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]).astype(np.float32)
    return fit_voters(counts, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the chance, 0 to 1, that its whole text has label 1.

    Null, empty and very short texts resemble no other and score the average label; without any voters all score
    0.5. Only the text counts. Repeated rows score alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in _texts(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(vote(counts, shared.value), pa.float64())],
                                                 names=["_id", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "_id long, score double").withColumnRenamed("_id", id_col)


def good_documents(docs: DataFrame, voters: Voters, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``threshold``; see ``score_quality``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(voters), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in _texts(batch, at):
                yield part.filter(pa.array(vote(counts, shared.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, by checksum of the id, that teach nothing and so can test the scores."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def corpus_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every corpus document, and 1 where it reaches ``threshold``."""
    docs = corpus_table(spark, folder, "documents")
    voters = learn_quality(docs, corpus_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, voters).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= threshold).cast("int").alias("predicted"))
