"""Document quality by Bradley-Terry ranking.

Labels are turned into preferences: a document labelled 1 beats one labelled 0.  The chance
that one document beats another is the logistic function of the difference of their scores,
and scores are linear in surface features, so fitting is logistic regression on the feature
differences of all pairs.  A document is accepted if it lies above a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.fitting import sigmoid
from pressbox.llm.quality_rules import surface_measures
from pressbox.llm.utf8 import Texts, slices
from pressbox.sinks.workspace import write_through

ship_by_value(__name__)

#: Score given to a document at the accepting quantile.
ACCEPTED = 0.7

#: What all preferences together weigh against the penalty, points of the grid of scores, and most steps of the fit.
PREFERENCES = 80_000
GRID = 1024
STEPS = 30

BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"?", b".", b",", b"#", b"*", b"$", b"%", b"&", b"|",
               b"<>", b"@", b"/\\", b":;", b"()[]{}", b"-_=+~^", b"'\"`", b"\n"]


def features(texts: Texts) -> np.ndarray:
    """One row of surface features per text, all between 0 and about 1."""
    found = surface_measures(texts)
    words = np.maximum(found["n_words"], 1)
    size = np.maximum(np.diff(texts.offsets) - 1, 1)
    group = np.full(256, len(BYTE_GROUPS), np.int64)
    for k, members in enumerate(BYTE_GROUPS):
        group[list(members)] = k
    owner = np.repeat(np.arange(texts.count), np.diff(texts.offsets))
    width = len(BYTE_GROUPS) + 1
    shares = np.bincount(owner * width + group[texts.data], minlength=texts.count * width).reshape(-1, width)[:, :-1]
    shares[:, -1] -= 1  # the line feed that ends every text
    owner, lengths = texts.text_of_word(), texts.ends - texts.starts
    first = texts.data[texts.starts]
    hashes = texts.span_hashes(texts.starts, texts.ends)
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    stuttered = np.bincount(owner[1:][same], minlength=texts.count)
    capital = np.bincount(owner[(first >= 65) & (first <= 90)], minlength=texts.count)
    long = np.bincount(owner[lengths > 20], minlength=texts.count)
    return np.column_stack([
        np.sqrt(shares / size[:, None]), np.log1p(found["n_words"]) / 10, found["word_chars"] / words / 10,
        found["n_dup_lines"] / np.maximum(shares[:, -1] + 1, 1), found["n_repeat_words"] / words, capital / words,
        long / words, stuttered / words, found["n_words"] > 0])


def measured(texts: DataFrame, kept: str, text_column: str = "text") -> DataFrame:
    """The column ``kept`` and the features ``x`` of every text."""
    rows = texts.select(F.col(kept).alias("kept"), F.col(text_column).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array(list(features(Texts(part.column("text")))))], ["kept", "x"])

    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, x array<double>").withColumnRenamed("kept", kept)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(features, labels)`` over all rows; the driver gets the finished sum alone."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(_matrix(batch), batch.column("label").to_numpy()) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([sum(found).tobytes()], pa.binary())], ["part", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(data, np.float64) for batch in batches for data in batch.column("total").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.tobytes()], pa.binary())], ["part", "total"])

    parts = rows.mapInArrow(run, "part bigint, total binary").groupBy("part").applyInArrow(add, "part bigint, total binary")
    return np.frombuffer(parts.first()["total"], np.float64)


def _places(scores: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The grid point below each score, and the share that the point above it gets."""
    place = np.clip((scores / reach + 1) / 2, 0, 1) * (GRID - 1)
    below = np.minimum(place.astype(np.int64), GRID - 2)
    return below, place - below


def fit_ranking(rows: DataFrame, penalty: float = 1.0) -> tuple[np.ndarray, float] | None:
    """Score weights and the accepting threshold, from all labelled documents (features ``x``, ``label``).

    Every document labelled 1 is preferred to every one labelled 0.  A preference depends on two scores alone, so
    the sums over all pairs follow from sums of documents at the points of a grid of scores, by Newton's method.
    The threshold is the quantile of the scores that leaves as many documents below it as are labelled 0.
    Returns None if either label is missing.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return None
    width = len(rows.first()["x"])
    weights, share = np.zeros(width), PREFERENCES / (counts[0] * counts[1])
    for _ in range(STEPS):
        reach = max(np.abs(weights).sum(), 1.0)

        def on_grid(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
            below, above = _places(x @ weights, reach)
            held = np.column_stack([np.ones(len(x)), x])
            found = np.zeros((2 * GRID, width + 1))
            np.add.at(found, labels * GRID + below, held * (1 - above)[:, None])
            np.add.at(found, labels * GRID + below + 1, held * above[:, None])
            return found.ravel()

        bad, good = _total(rows, on_grid).reshape(2, GRID, width + 1)
        points = np.linspace(-reach, reach, GRID)
        missed = sigmoid(points[None, :] - points[:, None])  # chance that the bad document of a pair is preferred
        curve = missed * (1 - missed)
        slope = penalty * weights - share * (good[:, 1:].T @ (missed @ bad[:, 0]) - bad[:, 1:].T @ (missed.T @ good[:, 0]))
        bends = np.stack([curve.T @ good[:, 0], curve @ bad[:, 0]])  # by label

        def bent(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
            below, above = _places(x @ weights, reach)
            bend = bends[labels, below] * (1 - above) + bends[labels, below + 1] * above
            return ((x * bend[:, None]).T @ x).ravel()

        crossed = good[:, 1:].T @ curve @ bad[:, 1:]
        hessian = share * (_total(rows, bent).reshape(width, width) - crossed - crossed.T) + penalty * np.eye(width)
        step = np.linalg.solve(hessian, slope)
        # A bounded step keeps the method stable on separable labels.
        weights = weights - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    score = F.aggregate(F.zip_with("x", F.lit(weights.tolist()), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    below = counts[0] / (counts[0] + counts[1])
    around = F.array(F.lit(below), F.lit(min(1.0, below + 1 / (counts[0] + counts[1]))))
    return weights, float(np.mean(rows.agg(F.percentile_approx(score, around, 1_000_000)).first()[0]))


def _scored(rows: DataFrame, id_column: str, fitted: tuple[np.ndarray, float] | None) -> DataFrame:
    offset = np.log(ACCEPTED / (1 - ACCEPTED))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.full(batch.num_rows, 0.5) if fitted is None else sigmoid(_matrix(batch) @ fitted[0] - fitted[1] + offset)
                yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(scores)], [id_column, "score"])

    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Quality of every text: the id and ``score``, at least ACCEPTED for accepted documents.

    Learns from all rows of ``labelled``: (``text``, ``label``), or (``id_column``, ``label``) for texts of ``docs``.
    A score is the chance of being preferred to a reference document, placed so that texts at the
    accepting quantile get exactly ACCEPTED.  Null and empty texts are scored from their
    features like any other; without preferences every score is 0.5.  Repeated rows get equal scores.
    """
    rows = measured(docs, id_column, text_column)
    if "text" in labelled.columns:
        known = measured(labelled, "label")
    else:
        rows = write_through(rows, "text-features")
        known = rows.join(labelled, id_column).select("label", "x")
    return _scored(rows, id_column, fit_ranking(write_through(known, "labelled-features")))
