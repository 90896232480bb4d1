"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share, where each letter
skipped in between halves a subsequence's weight; so "idioot" still resembles "idiot".  Landmark words
span the feature space (the Nystroem method) and a linear machine is trained in it.  Its
decision is a weighted sum of kernels with the landmarks, which folds into one weight per
subsequence: scoring a word is a sum of table entries and equals the kernel expansion exactly.

Labels are known for whole documents, so learning is multi-instance: the machine starts from
words found mostly in toxic documents, then each round takes the words it finds most toxic
in every labelled document as that label's new examples.  A document's score is a logistic
function of its words' decisions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.fitting import logistic, sigmoid, squared_hinge
from pressbox.llm.storage import stored
from pressbox.llm.utf8 import Texts, slices

ship_by_value(__name__)

#: Weight of a subsequence for each letter it skips; at most one between neighbours.
DECAY = 0.5

LANDMARKS = 400
#: Most words of each kind that the machine starts from, and that it is refitted on.
FIRST_WORDS = 3_000
MOST_WORDS = 8_000
#: Rounds of refitting, and the words of each document that are taken as examples in a round.
ROUNDS = 6
WITNESSES = 3

GAPS = [(1, 2, 1.0), (1, 3, DECAY), (2, 3, DECAY), (2, 4, DECAY * DECAY)]


def letter_classes() -> np.ndarray:
    """Code point to one of 127 classes: ASCII in lower case as it is, others shared out over the free ones."""
    points = np.arange(1 << 16)
    lower = np.array([ord(chr(p).lower()[0]) for p in points])
    free = np.array([*range(1, 9), *range(14, 32), *range(65, 91)])
    classes = np.where(lower < 128, lower, free[lower % len(free)])
    classes[[0, 9, 10, 11, 12, 13, 32]] = 0
    return classes.astype(np.int32)


class Letters:
    """The words of a slice as letter classes, with the subsequences that start at each letter."""

    def __init__(self, texts: Texts, classes: np.ndarray):
        points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        position = np.cumsum((texts.data & 0xC0) != 0x80) - 1
        self.letters = np.append(classes[points & 0xFFFF], np.zeros(4, np.int32))
        self.starts, ends = position[texts.starts], position[texts.ends]
        self.lengths = ends - self.starts
        left = np.zeros(len(points), np.int64)
        inside = np.repeat(self.starts - np.cumsum(self.lengths) + self.lengths, self.lengths) + np.arange(self.lengths.sum())
        left[inside] = np.repeat(ends, self.lengths) - inside
        self.left = left

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern of gaps: subsequence code by letter, whether it lies in one word, and its weight."""
        count = len(self.left)
        first = self.letters[:count] << 14
        for second, third, weight in GAPS:
            yield (first | self.letters[second:second + count] << 7 | self.letters[third:third + count],
                   self.left > third, weight)

    def norms(self) -> np.ndarray:
        """Length of each word's feature vector if no subsequence occurs twice."""
        squares = sum(np.maximum(self.lengths - third, 0) * weight ** 2 for _, third, weight in GAPS)
        return np.sqrt(np.maximum(squares, 1e-9))

    def decisions(self, table: np.ndarray, bias: float) -> np.ndarray:
        """Decision value of each word."""
        total = np.zeros(len(self.left), np.float32)
        for code, valid, weight in self.subsequences():
            total += np.where(valid, table[code], 0) * np.float32(weight)
        sums = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
        return (sums[self.starts + self.lengths] - sums[self.starts]) / self.norms() + bias


def _vectors(words: list[str], classes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Feature vectors of ``words`` over the given subsequence codes."""
    letters = Letters(Texts(pa.array([" ".join(words)])), classes)
    owner = np.repeat(np.arange(len(words)), letters.lengths)
    inside = np.flatnonzero(letters.left)
    out = np.zeros((len(words), len(codes)), np.float32)
    for code, valid, weight in letters.subsequences():
        code, valid = code[inside], valid[inside]
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        hit = valid & (codes[at] == code)
        np.add.at(out, (owner[hit], at[hit]), weight)
    return out / letters.norms()[:, None]


def fit_machine(toxic: dict[str, float], clean: dict[str, float], landmarks: int = LANDMARKS) -> tuple[np.ndarray, float]:
    """Table of subsequence weights and bias of the machine that tells two weighted lists of words apart.

    The first words of both lists are the landmarks.
    """
    classes = letter_classes()
    chosen = list(toxic)[:landmarks * 3 // 4]
    chosen += list(clean)[:landmarks - len(chosen)]
    letters = Letters(Texts(pa.array([" ".join(chosen)])), classes)
    codes = np.unique(np.concatenate([code[valid] for code, valid, _ in letters.subsequences()]))
    anchors = _vectors(chosen, classes, codes)
    values, vectors = np.linalg.eigh((anchors @ anchors.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    words = [*toxic, *clean]
    mapped = np.concatenate([_vectors(words[i:i + 500], classes, codes) @ anchors.T for i in range(0, len(words), 500)]) @ whiten
    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = np.concatenate([np.array(list(side.values())) / sum(side.values()) for side in (toxic, clean)]) * len(words) / 2
    weights = squared_hinge(np.column_stack([mapped, np.ones(len(mapped))]), signs, costs, 0.1)
    table = np.zeros(1 << 21, np.float32)
    table[codes] = anchors.T @ (whiten @ weights[:-1])
    return table, float(weights[-1])


def first_words(sample: DataFrame, most: int = FIRST_WORDS) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, at most ``most``, and frequent or random words of others, at most twice as many."""
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word"))
    counts = stored(words.where(F.length("word").between(3, 40)).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")), "toxicity-words")
    base = sample.agg(F.avg("label")).first()[0] or 0.5
    share = F.col("toxic") / F.col("texts")
    gain = F.col("toxic") * F.log(share / base)
    toxic = (counts.where((share > 0.6) & (F.col("toxic") > 1)).select("word", gain.alias("gain"))
             .orderBy(F.desc("gain"), "word").limit(most).collect())
    mild = counts.where(share < max(2 * base, 0.3))
    common = mild.orderBy(F.desc("texts"), "word").limit(most).collect()
    others = mild.orderBy(F.xxhash64("word"), "word").limit(most).collect()
    return [r["word"] for r in toxic], sorted({r["word"] for r in common + others})


def strongest_words(texts: Texts, decisions: np.ndarray, most: int = WITNESSES) -> list[list[str]]:
    """The words of highest decision value of each text, in lower case."""
    found = []
    for start, end in zip(texts.word_offsets, texts.word_offsets[1:]):
        top = np.argsort(-decisions[start:end], kind="stable")[:most] + start
        found.append([texts.data[texts.starts[i]:texts.ends[i]].tobytes().decode("utf-8", "replace").lower() for i in top])
    return found


def document_features(texts: Texts, classes: np.ndarray, table: np.ndarray, bias: float) -> np.ndarray:
    """Per text: its strongest word's decision, and how many and what share of its words are decided toxic."""
    decisions, owner = Letters(texts, classes).decisions(table, bias), texts.text_of_word()
    highest = np.full(texts.count, -1.5)
    filled = np.flatnonzero(np.diff(texts.word_offsets))
    if len(filled):
        highest[filled] = np.maximum.reduceat(decisions, texts.word_offsets[:-1][filled])
    hits = np.bincount(owner, weights=np.clip(decisions + 0.5, 0, 1), minlength=texts.count)
    share = hits / np.maximum(texts.words_per_text(), 20)
    return np.column_stack([np.clip(highest, -1.5, 1.5), np.log1p(hits), np.minimum(10 * share, 2), np.ones(texts.count)])


class ToxicityModel:
    """A fitted machine with the logistic weights that turn word decisions into a document's score."""

    def __init__(self, sample: DataFrame, rounds: int = ROUNDS):
        """Fit on labelled texts (``text``, ``label``); without both labels every score is 0.

        Equal texts count once.  The sample must be bounded: a few words of each text reach the driver.
        """
        self.weights = None
        sample = stored(sample.where("text is not null").groupBy("text").agg(F.max("label").alias("label")), "toxicity-sample")
        toxic, clean = first_words(sample)
        if not toxic or not clean:
            return
        self.weights = np.zeros(4)
        self.table, self.bias = fit_machine(dict.fromkeys(toxic, 1.0), dict.fromkeys(clean, 1.0))
        against = Counter(clean)
        for _ in range(rounds):
            _, labels, words = self._survey(sample)
            claimed = Counter(w for label, top in zip(labels, words) if label for w in top)
            against.update(w for label, top in zip(labels, words) if not label for w in top)
            kept = {w: n for w, n in sorted(claimed.items(), key=lambda x: (-x[1], x[0])) if 2 * n > against[w]}
            if not kept:
                break
            hardest = dict(sorted(against.items(), key=lambda x: (-x[1], x[0]))[:MOST_WORDS])
            self.table, self.bias = fit_machine(kept, hardest)
        values, labels, _ = self._survey(sample)
        order = np.lexsort((*values.T, labels))  # the fit must not depend on the order of arrival
        self.weights = logistic(values[order], labels[order], 0.1)

    def _survey(self, sample: DataFrame) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Features, label and strongest words of each text under the machine as it is now."""
        fitted = self.broadcast(sample)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes = letter_classes()
            table, bias, _ = fitted.value
            for batch in batches:
                for part in slices(batch, "text"):
                    texts = Texts(part.column("text"))
                    words = strongest_words(texts, Letters(texts, classes).decisions(table, bias))
                    values = document_features(texts, classes, table, bias)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("label"), pa.array(list(values)), pa.array(words, pa.list_(pa.string()))], ["label", "x", "words"])

        rows = sample.select("label", "text").mapInArrow(run, "label int, x array<double>, words array<string>").toArrow()
        return np.array(rows["x"].to_pylist()), rows["label"].to_numpy(), rows["words"].to_pylist()

    def broadcast(self, docs: DataFrame):
        """The fitted parameters, sent to the tasks of ``docs``' session (about 8 MB)."""
        fitted = None if self.weights is None else (self.table, self.bias, self.weights)
        return docs.sparkSession.sparkContext.broadcast(fitted)


def score_texts(column: pa.Array, classes: np.ndarray, fitted: tuple | None) -> np.ndarray:
    """Toxicity score of each text of an Arrow column."""
    if fitted is None:
        return np.zeros(len(column))
    table, bias, weights = fitted
    return sigmoid(document_features(Texts(column), classes, table, bias) @ weights)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every whole text.

    Null and empty texts hold no word and score low; repeated rows score alike.
    """
    fitted = model.broadcast(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = letter_classes()
        for batch in batches:
            for part in slices(batch, "text"):
                scores = score_texts(part.column("text"), classes, fitted.value)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_column))


def keep_clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    fitted = model.broadcast(docs)
    at = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = letter_classes()
        for batch in batches:
            named = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
            for part in slices(named, str(at)):
                kept = part.filter(pa.array(score_texts(part.column(at), classes, fitted.value) < threshold))
                yield pa.RecordBatch.from_arrays(kept.columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
