"""Rule-based quality filter: surface rules and a language-model likelihood ratio.

Every text gets exact surface counts (repeated words, repeated lines, signs) and a
log-likelihood ratio between two multinomials over hashed word n-grams: one counted
on trusted documents, one on the whole corpus.  The ratio is divided by the number of
n-grams, so long and short texts meet the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.sampling import labelled_documents
from pressbox.llm.utf8 import Texts, mix, repeated, slices

ship_by_value(__name__)

#: Hash buckets of the n-gram counts; fixes the size of all that is sent to tasks.
BUCKETS = 1 << 15

#: Words in the windows that are searched for repetition.
WINDOW = 5

#: Least mean log-likelihood ratio (nats per n-gram) of a kept document.
THRESHOLD = -0.25

#: Most trusted documents that the target counts are taken from.
TRUSTED_LIMIT = 20_000

SIGNS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the text each belongs to."""
    words, owner = texts.span_hashes(texts.starts, texts.ends), texts.text_of_word()
    pair = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[pair]
    buckets = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][pair]])


def surface_measures(texts: Texts) -> dict[str, np.ndarray]:
    """Exact counts per text; see ``quality_rules`` for their meaning."""
    owner = texts.text_of_word()
    salt = mix(np.arange(1, texts.count + 1, dtype=np.uint64))
    # Lines that hold a word, compared within their text.
    line_ends = np.flatnonzero(texts.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]).astype(np.int64)[:len(line_ends)]
    filled = np.searchsorted(texts.starts, line_ends) > np.searchsorted(texts.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    _, again = repeated(texts.span_hashes(line_starts, line_ends) ^ salt[line_text])
    # Words covered by a window that the text holds twice or more.
    words = texts.span_hashes(texts.starts, texts.ends)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        count = len(words) - WINDOW + 1
        windows = np.zeros(count, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
        at = np.flatnonzero(owner[:count] == owner[WINDOW - 1:])
        shared, _ = repeated(mix(windows[at]) ^ salt[owner[at]])
        at = at[shared]
        covered[at] += 1
        covered[at + WINDOW] -= 1
    covered = np.cumsum(covered[:-1]) > 0
    return {
        "n_words": texts.words_per_text(),
        "word_chars": texts.per_text(texts.in_word & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(SIGNS[texts.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=texts.count),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts.count),
    }


def ngram_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Occurrences of each n-gram bucket over all texts: ``bucket``, ``n``.

    Each task adds up its texts in one array of BUCKETS counts, so what is shuffled
    depends on the number of tasks, not of words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(ngram_buckets(Texts(part.column("text")))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "bucket int, n bigint")
    return rows.groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratios(trusted: DataFrame, docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log ratio of the trusted to the corpus probability of each bucket, add-one smoothed."""
    def logs(counts: DataFrame) -> np.ndarray:
        found = np.ones(BUCKETS)
        for row in counts.collect():
            found[row["bucket"]] += row["n"]
        return np.log(found / found.sum())

    return logs(ngram_counts(trusted, text_column)) - logs(ngram_counts(docs, text_column))


def _judge(part: pa.RecordBatch, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    texts = Texts(part.column("_text"))
    found = surface_measures(texts)
    buckets, owner = ngram_buckets(texts)
    sums = np.bincount(owner, weights=ratios[buckets], minlength=texts.count)
    found["llr"] = sums / np.maximum(np.bincount(owner, minlength=texts.count), 1)
    words = found["n_words"]
    found["base_failed"] = (words < 10) | (100 * found["n_repeat_words"] > 20 * words)
    found["kept"] = ~found["base_failed"] & (found["llr"] >= threshold)
    return found


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``trusted`` holds texts (column ``text_column``) of the wanted kind.  One row per
    input row: the id; ``n_words``; ``word_chars``, code points in words; ``n_symbols``, signs
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside five-word windows that the text holds twice or more;
    ``base_failed``, fewer than ten words or over a fifth of them repeated; ``llr``;
    ``kept``.  Null and empty texts have no words and fail; repeated rows are judged
    alike; without trusted texts their multinomial is uniform.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(trusted, docs, text_column))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = _judge(part, ratios.value, threshold)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found.values())], ["id", *found])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, {MEASURES}, llr double, base_failed boolean, kept boolean")
            .withColumnRenamed("id", id_column))


def keep_good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                        text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(trusted, docs, text_column))
    columns = docs.columns
    at = columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(len(columns))])
            for part in slices(named, str(at)):
                texts = pa.RecordBatch.from_arrays([part.column(at)], ["_text"])
                kept = part.filter(pa.array(_judge(texts, ratios.value, threshold)["kept"]))
                yield pa.RecordBatch.from_arrays(kept.columns, columns)

    return docs.mapInArrow(run, docs.schema)


def trusted_documents(docs: DataFrame, labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """Texts of at most ``limit`` documents labelled as good."""
    return labelled_documents(docs, labels.where("quality = 1"), "quality", limit).select("text")
