"""Packing whole documents into fixed windows at target proportions of their sources.

Every source is a queue of documents.  The windows are filled in rounds, one round a window:
in a round each queue may send its share of the window, as whole documents, and what it sent too much or
too little is carried over to later rounds (deficit round-robin).  The round in which a document's turn comes has a
closed form in the tokens before it in its queue, so every task places its documents without having seen those of
others, and the deficits are carried across windows and partitions alike.  The documents are then laid end to end in
the order of their rounds, so no window is left unfilled but the last.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.storage import stored
from pressbox.llm.token_counts import byte_symbols
from pressbox.llm.utf8 import slices
from pressbox.llm.workers import kept_by_worker

ship_by_value(__name__)

WINDOW_TOKENS = 4096

#: Rounds that are laid end to end by one task: 8 MB of packed ids.
ROUNDS_AT_ONCE = 1024

#: Word encodings that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000

#: A sign that stands alone between new words, which are encoded this many at a time.
SEPARATOR = b"\x01"
JOINED = 2_000


#: Signs that often follow a word; they are tokens of their own.
CLOSING = b".,;:!?"

#: Stands for the end of a word in the plain ranks.
WORD_END = b"\x01"


def plain_ranks(definition: str) -> dict[bytes, int] | None:
    """The vocabulary as byte strings whose ids are the order of merging, or None if its ids have another order."""
    model = json.loads(definition)["model"]
    vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix")
    merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if not suffix or merges != sorted(set(merges)):
        return None
    of_symbol = {symbol: byte for byte, symbol in byte_symbols().items()}
    ranks = {}
    for entry, number in vocabulary.items():
        body = entry.removesuffix(suffix)
        if all(c in of_symbol for c in body):
            ranks[bytes(of_symbol[c] for c in body) + (WORD_END if body != entry else b"")] = number
    singles = [number for entry, number in ranks.items() if len(entry.removesuffix(WORD_END) or entry) == 1]
    return ranks if len(singles) == 512 and max(singles) < merges[0] else None


class WordEncoder:
    """Token ids of texts under a vocabulary that never joins words across white space."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[bytes, bytes] = {}
        ranks = plain_ranks(definition)
        self.plain = None
        if ranks:
            from tiktoken import Encoding

            self.plain = Encoding("words", pat_str=r"[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})
            self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
            self.ends_word[[number for entry, number in ranks.items() if entry.endswith(WORD_END)]] = True
        self.separator = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids

    def learn_plain(self, words: list[bytes]) -> None:
        """Remember the ids of words of ASCII letters, closing signs after them included."""
        bodies = [w.rstrip(CLOSING) for w in words]
        text = b"".join(b + WORD_END if len(b) == len(w) else b + WORD_END + w[len(b):] + WORD_END for b, w in zip(bodies, words))
        ids = np.array(self.plain.encode_ordinary(text.lower().decode()), self.kind)
        parts = np.fromiter((1 if len(b) == len(w) else 2 for b, w in zip(bodies, words)), np.int64, len(words))
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum(parts) - 1] * self.kind.itemsize).tolist()
        data = ids.tobytes()
        self.known.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends[:-1]], ends, strict=True))

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``: encoded as one text, then cut at the separator's id."""
        if self.plain:
            plain = [w for w in words if w.rstrip(CLOSING).isalpha()]
            if plain:
                self.learn_plain(plain)
                words = [w for w in words if w not in self.known]
        alone = [w for w in words if SEPARATOR in w] if len(self.separator) == 1 else words
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        joined = [w for w in words if w not in self.known]
        groups = [joined[first:first + JOINED] for first in range(0, len(joined), JOINED)]
        texts = [b"".join(w + b" " + SEPARATOR + b" " for w in group).decode() for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            ends = np.flatnonzero(ids == self.separator[0])
            data, size = ids.tobytes(), self.kind.itemsize
            for word, start, end in zip(group, [0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True):
                self.known[word] = data[start * size:end * size]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end id, as packed unsigned integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = [t.split() for t in texts]
        self.learn(list(set().union(*words).difference(self.known)))
        look = self.known.__getitem__
        return [b"".join(map(look, w)) + self.end for w in words]


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str, text_column: str,
                      source_column: str) -> DataFrame:
    """Ids of every document with its place in its task's share of its source's queue.

    ``part`` is the task, ``at`` the tokens of the same source before the document in that task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition, key = docs.sparkSession.sparkContext.broadcast(file.read()), uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = kept_by_worker(key, lambda: WordEncoder(definition.value, end_id))
        part, sent = TaskContext.get().partitionId(), {}
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = encoder.encode(pc.fill_null(piece.column("text").cast(pa.binary()), b"").to_pylist())
                counts = [len(i) // encoder.kind.itemsize for i in ids]
                starts = []
                for source, count in zip(piece.column("source").to_pylist(), counts):
                    starts.append(sent.get(source, 0))
                    sent[source] = starts[-1] + count
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), piece.column("source"), pa.array([part] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "source", "part", "at", "n", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, source string, part int, at bigint, n bigint, ids binary")


def sending_curves(totals: list[int], weights: list[float]) -> list[list[tuple[float, float, float]]]:
    """When each queue sends its tokens, as straight pieces.

    ``totals`` are the queues' tokens and ``weights`` their target proportions.  A piece (tokens, clock, pace) says that
    from the queue's token number ``tokens`` on, sent at ``clock`` tokens of all queues together, each further
    token takes ``pace`` of them.  When a queue runs dry, the others share its part in proportion to their weights.
    """
    weight, held = np.maximum(np.array(weights, np.float64), 1e-12), np.array(totals, np.float64)
    curves: list[list[tuple[float, float, float]]] = [[] for _ in totals]
    sent, clock, left = np.zeros(len(totals)), 0.0, held > 0
    while left.any():
        pace = weight[left].sum() / weight
        for queue in np.flatnonzero(left):
            curves[queue].append((float(sent[queue]), clock, float(pace[queue])))
        spans = np.where(left, (held - sent) * pace, np.inf)
        first = spans.min()
        done = left & (spans <= first * (1 + 1e-12))
        sent = np.where(done, held, np.where(left, sent + first / pace, sent))
        clock, left = clock + float(first), left & ~done
    return curves


def queue_places(shares: DataFrame, proportions: dict[str, float]) -> DataFrame:
    """Where each task's documents of a source begin in the source's queue, and when the source sends.

    ``shares`` holds (source, part, n).  Every source with a proportion has a curve of its own.  All others send evenly over
    the curve that they share, each at the pace of what it holds, so they too keep their proportions in every
    window however many they are; ``scale`` stretches a source's tokens to that curve.  Sources start at different points of
    their first document, or many small ones would all send at once.
    """
    spark = shares.sparkSession
    named = F.col("source").isin(list(proportions)) if proportions else F.lit(False)
    totals = shares.groupBy("source").agg(F.sum("n").alias("total"))
    held = {row["queue"]: row["n"] for row in totals.groupBy(F.when(named, F.col("source")).alias("queue")).agg(F.sum("total").alias("n")).collect()}
    everything, own = sum(held.values()), [source for source in held if source is not None]
    # The named sources together keep what they hold, divided among them as asked.
    asked, theirs = sum(proportions[source] for source in own) or 1.0, sum(held[source] for source in own)
    queues = [*own, None]
    curves = sending_curves([held.get(q, 0) for q in queues], [*[proportions[q] / asked * theirs for q in own], everything - theirs])
    rows = [(queue, curve, held.get(queue, 0)) for queue, curve in zip(queues, curves)]
    curve_table = F.broadcast(spark.createDataFrame(rows, "queue string, curve array<struct<tokens: double, clock: double, pace: double>>, held bigint"))
    ahead = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    return (shares.withColumn("ahead", ahead).join(totals, "source").withColumn("_queue", F.when(named, F.col("source")))
            .join(curve_table, F.col("_queue").eqNullSafe(F.col("queue")))
            .select("source", "part", "ahead", "curve", (F.col("held") / F.col("total")).alias("scale"),
                    (F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)).alias("phase")))


def with_rounds(encoded: DataFrame, places: DataFrame, window_tokens: int) -> DataFrame:
    """``encoded`` with the ``round`` in which each document is sent, and the ``block`` of rounds."""
    due = (F.col("ahead") + F.col("at") + F.col("phase") * F.col("n")) * F.col("scale")
    piece = F.element_at(F.filter("curve", lambda c: c["tokens"] <= F.col("_due")), -1)
    clock = F.col("_piece.clock") + (F.col("_due") - F.col("_piece.tokens")) * F.col("_piece.pace")
    return (encoded.join(places, ["source", "part"]).withColumn("_due", due).withColumn("_piece", piece)
            .withColumn("round", F.floor(clock / window_tokens)).withColumn("block", F.expr(f"round div {ROUNDS_AT_ONCE}"))
            .select(*encoded.columns, "round", "block"))


def cut_at_windows(place: np.ndarray, count: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents that lie at ``place`` at the windows: document number, tokens before the piece, length."""
    cuts = (place + count - 1) // size - place // size + 1
    doc = np.repeat(np.arange(len(place)), cuts)
    window = (place // size)[doc] + np.arange(len(doc)) - (np.cumsum(cuts) - cuts)[doc]
    begin, end = np.maximum(place[doc], window * size), np.minimum((place + count)[doc], (window + 1) * size)
    return doc, begin - place[doc], end - begin


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window_tokens: int = WINDOW_TOKENS,
                   proportions: dict[str, float] | None = None, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """Pack the tokens of all documents into windows of ``window_tokens``.

    One row per piece: the id; ``start``, tokens of the document before the piece; ``length``; ``ids``, the
    piece's token ids as little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id`` and ``offset``, its
    window and place there.  Each document ends with ``end_id`` and is only cut where a window ends.  ``proportions``
    gives target weights by source; sources without one, and all by default, weigh what they hold, so the windows
    mirror the corpus.  A null text is a document of ``end_id`` alone; null sources are one source; repeated
    rows are packed each; other columns are not read.  All windows but the last are full.
    """
    encoded = stored(encoded_documents(docs, tokenizer_path, end_id, id_column, text_column, source_column), "encoded-documents")
    shares = stored(encoded.groupBy("source", "part").agg(F.sum("n").alias("n")), "queue-shares")
    places = stored(queue_places(shares, proportions or {}), "queue-places")
    # One number for each block of rounds, that is for each four million tokens of the corpus.
    sizes = with_rounds(encoded.drop("ids", "id"), places, window_tokens).groupBy("block").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(sizes["block"].to_numpy())
    begins = np.zeros(int(sizes["block"].to_numpy().max(initial=-1)) + 1, np.int64)
    counts = sizes["n"].to_numpy()[order]
    begins[sizes["block"].to_numpy()[order]] = np.cumsum(counts) - counts
    block_begins = docs.sparkSession.sparkContext.broadcast(begins)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, end = -1, 0  # the block of the document before, and where that document ended
        for batch in batches:
            for part in slices(batch, "ids"):
                if not part.num_rows:
                    continue
                n, block = part.column("n").to_numpy(), part.column("block").to_numpy()
                first = np.flatnonzero(np.diff(block, prepend=last))
                origin = block_begins.value[block[first]]
                if not len(first) or first[0]:
                    first, origin = np.append(0, first), np.append(end, origin)
                before = np.cumsum(n) - n
                place = before + np.repeat(origin - before[first], np.diff(np.append(first, len(n))))
                last, end = block[-1], place[-1] + n[-1]
                doc, start, length = cut_at_windows(place, n, window_tokens)
                ids = part.column("ids").to_pylist()
                wide = [np.frombuffer(i, "<u2" if len(i) == 2 * c else "<u4").astype("<u4").tobytes() for i, c in zip(ids, n.tolist())]
                pieces = [wide[d][4 * s:4 * (s + k)] for d, s, k in zip(doc.tolist(), start.tolist(), length.tolist())]
                at = place[doc] + start
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()),
                    pa.array(n[doc]), pa.array(at // window_tokens), pa.array(at % window_tokens)],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = encoded.schema["id"].dataType.simpleString()
    return (with_rounds(encoded, places, window_tokens).repartition("block").sortWithinPartitions("block", "round", "source", "part", "at")
            .select("id", "block", "n", "ids")
            .mapInArrow(run, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_column))
