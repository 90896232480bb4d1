"""Alignment of the tokens that two tokenizers make of the same text.

Where a byte-level token and a SentencePiece token end at the same byte, both sides are cut, which gives
groups of tokens that cover the same bytes.  Tokens of one group are linked, and a pair of ids counts
the documents that hold it linked; so the pairs show which tokens stand for each other.

Both tokenizers treat words apart, so texts are cut at single spaces and each distinct word of a Python worker is
aligned once.  All words of a slice are aligned as Arrow columns: token lists are flattened, running
sums of their lengths give the byte where each token ends, a hash join on these ends finds the common
cuts, and a second one on the group between two cuts links the tokens.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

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

#: Aligned words that a Python worker remembers before it starts afresh.
REMEMBERED = 400_000

#: Linked pairs that a task gathers before it adds them up.
GATHERED = 4_000_000

#: Pairs whose counts are sent to the tasks at a time (16 bytes each); more pairs take more passes.
PAIRS_AT_ONCE = 6_000_000

SPACE = "▁"


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given lengths, 0 for empty ones."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def _lists(found: list[list[int]]) -> pa.ListArray:
    """Lists of token ids as an Arrow column."""
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))))


def _joined(values: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Texts of consecutive runs, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), separator)


class TokenAligner:
    """Aligned words, numbered as they are met, with the tokens, groups and links of each."""

    def __init__(self, definition: str, model: bytes, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        """``counts`` holds known pairs in order, the documents of each, and whether that is its first token's highest."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_str(definition)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=model)
        of_symbol = {symbol: byte for byte, symbol in byte_symbols().items()}
        entries = [self.left.id_to_token(i) or "" for i in range(self.left.get_vocab_size())]
        self.left_bytes = pa.array([bytes(of_symbol[c] for c in e) if all(c in of_symbol for c in e) else e.encode() for e in entries], pa.binary())
        self.right_size = self.right.get_piece_size()
        pieces = [self.right.id_to_piece(i) for i in range(self.right_size)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that join words across spaces are not supported")
        self.right_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(SPACE, " ").encode()
                                     for i, p in enumerate(pieces)], pa.binary())
        self.loose_space = re.compile(r" (?:\s|\Z)")
        self.cut = re.compile(r"(?<=\S) (?=\S)")
        self.counts = counts
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        none = np.zeros(0, np.int64)
        #: Per word: whether both sides give its bytes back; tokens left and right, groups, links; best links and their counts.
        self.values = {name: none for name in ("valid", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")}
        self.first_link, self.codes = none, none

    def learn(self, words: list[str]) -> None:
        """Align new words, each as it stands after a space."""
        spaced = [" " + w for w in words]
        left = _lists([e.ids for e in self.left.encode_batch_fast(spaced, add_special_tokens=False)])
        right = _lists(self.right.encode(words, num_threads=1))
        whole = pa.array(spaced, pa.string()).cast(pa.binary())
        valid = np.ones(len(words), bool)
        for side, pieces in ((left, self.left_bytes), (right, self.right_bytes)):
            back = pc.binary_join(pa.ListArray.from_arrays(side.offsets, pieces.take(side.flatten())), b"")
            valid &= pc.equal(back, whole).to_numpy(zero_copy_only=False)
        sides = []
        for side, pieces in ((left, self.left_bytes), (right, self.right_bytes)):
            # Words that one side does not give back have no tokens.
            ids, word = pc.list_flatten(side), pc.list_parent_indices(side)
            kept = pa.array(valid[word.to_numpy()])
            ids, word = ids.filter(kept), word.filter(kept)
            sides.append((ids, word.to_numpy(), pc.cumulative_sum(pc.binary_length(pieces.take(ids)).cast(pa.int64()))))
        (ids_a, word_a, ends_a), (ids_b, word_b, ends_b) = sides
        # Both sides cover the same bytes, so running ends can be compared across all words.
        cuts = np.sort(pa.table({"end": ends_a}).join(pa.table({"end": ends_b}), "end", join_type="inner", use_threads=False)["end"].to_numpy())
        group_a, group_b = np.searchsorted(cuts, ends_a.to_numpy()), np.searchsorted(cuts, ends_b.to_numpy())
        linked = pa.table({"group": group_a, "a": ids_a}).join(
            pa.table({"group": group_b, "b": ids_b}), "group", join_type="inner", use_threads=False).sort_by("group")
        codes = linked["a"].to_numpy().astype(np.int64) * self.right_size + linked["b"].to_numpy()

        bounds_a, bounds_b = (np.searchsorted(g, np.arange(len(cuts) + 1)) for g in (group_a, group_b))
        owner = word_a[bounds_a[:-1]]
        n_groups, n_links = np.bincount(owner, minlength=len(words)), np.bincount(owner[linked["group"].to_numpy()], minlength=len(words))
        if self.counts is not None:  # the texts of the groups are only shown once the pairs are counted
            texts = pc.binary_join_element_wise(_joined(ids_a.cast(pa.string()), bounds_a, ","), _joined(ids_b.cast(pa.string()), bounds_b, ","), "|")
            self.groups += _joined(texts, np.concatenate([[0], np.cumsum(n_groups)]), ";").to_pylist()
        new = {"valid": valid, "n_a": np.bincount(word_a, minlength=len(words)), "n_b": np.bincount(word_b, minlength=len(words)),
               "n_groups": n_groups, "n_links": n_links, "n_best": np.zeros(len(words), np.int64), "count_sum": np.zeros(len(words), np.int64)}
        if self.counts is not None and len(self.counts[0]):
            pairs, documents, best = self.counts
            at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
            found = pairs[at] == codes
            new["n_best"] = _sums(found & best[at], n_links)
            new["count_sum"] = _sums(np.where(found, documents[at], 0), n_links)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.first_link = np.concatenate([self.first_link, len(self.codes) + np.cumsum(n_links) - n_links])
        self.codes = np.concatenate([self.codes, codes])
        self.values = {name: np.concatenate([self.values[name], new[name].astype(np.int64)]) for name in self.values}

    def words_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, end to end, and how many each text has: none if a side does not give it back."""
        if len(self.known) > REMEMBERED:
            self.forget()
        words = [[] if not t else self.cut.split(t) if self.loose_space.search(t) else t.split(" ") for t in texts]
        # A text that begins with a space has an empty first word, which only means something with what follows.
        words = [[" " + w[1], *w[2:]] if len(w) > 1 and not w[0] else w for w in words]
        new = set().union(*words).difference(self.known)
        if new:
            self.learn(list(new))
        numbers = np.array([self.known[w] for part in words for w in part], np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        whole = _sums(self.values["valid"][numbers], lengths) == lengths
        return numbers[np.repeat(whole, lengths)], np.where(whole, lengths, 0)

    def pairs(self, texts: list[str]) -> np.ndarray:
        """The linked pairs of each text, each once a text."""
        numbers, lengths = self.words_of(texts)
        held = _distinct(np.repeat(np.arange(len(texts)), lengths) << 32 | numbers)
        text, word = held >> 32, held & 0xFFFFFFFF
        links = self.values["n_links"][word]
        return _distinct(np.repeat(text, links) << 32 | self.codes[_runs(self.first_link[word], links)]) & 0xFFFFFFFF


def _files(byte_path: str, piece_path: str) -> tuple[str, bytes]:
    with open(byte_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        return definition.read(), model.read()


def linked_pairs(docs: DataFrame, byte_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """How many documents hold each pair of ids linked: ``a``, ``b``, ``documents``, and ``best``, whether no pair of ``a`` has more."""
    files, key = docs.sparkSession.sparkContext.broadcast(_files(byte_path, piece_path)), uuid.uuid4().hex

    def added_up(held: list[np.ndarray]) -> list[pa.RecordBatch]:
        counts = pa.table({"pair": np.concatenate(held)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        return counts.select(["pair", "count_all"]).rename_columns(["pair", "documents"]).combine_chunks().to_batches()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = kept_by_worker(key, lambda: TokenAligner(*files.value)), []
        for batch in batches:
            for part in slices(batch, "text"):
                held.append(aligner.pairs(pc.fill_null(part.column("text"), "").to_pylist()))
                if sum(map(len, held)) > GATHERED:
                    yield from added_up(held)
                    held = []
        if held:
            yield from added_up(held)

    size = TokenAligner(*files.value).right_size
    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = counts.select("pair", F.expr(f"int(pair div {size})").alias("a"), F.expr(f"int(pair % {size})").alias("b"), "documents")
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text",
                   pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """The aligned tokens of every document under a byte-level vocabulary and a SentencePiece model.

    One row per input row: the id; ``n_a`` and ``n_b``, tokens of either side; ``n_groups``; ``n_links``; ``n_best``, links of a pair that is
    its left token's most frequent one in the corpus (ties included); ``count_sum``, the pairs' documents summed over the links; and
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``.  The byte-level side reads a text after a space, as the other does by itself.

    Null and empty texts, and texts that either side does not give back byte by byte, have no tokens: zeros and an empty ``groups``.
    Repeated rows count each; other columns are not read.
    """
    spark = docs.sparkSession
    pairs = stored(linked_pairs(docs, byte_path, piece_path, text_column), "linked-pairs")
    # Whole left tokens go into blocks of bounded size; as a rule there is one block.
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n")).orderBy("a").toArrow()
    block = np.cumsum(sizes["n"].to_numpy()) // pairs_at_once if sizes.num_rows else np.zeros(0, np.int64)
    ids = sizes["a"].to_numpy()
    ranges = [(int(ids[block == b][0]), int(ids[block == b][-1])) for b in np.unique(block)] or [(0, 0)]
    files = spark.sparkContext.broadcast(_files(byte_path, piece_path))

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("bigint").alias("n_best"),
                       F.lit(0).cast("bigint").alias("count_sum"))
    kind = rows.schema["id"].dataType.simpleString()
    for first, last in ranges:
        part = pairs.where(F.col("a").between(first, last)).orderBy("pair").select("pair", "documents", "best").toArrow()
        counts = spark.sparkContext.broadcast(tuple(part[c].to_numpy() for c in ("pair", "documents", "best")))
        final, key = last == ranges[-1][1], uuid.uuid4().hex

        def run(batches: Iterable[pa.RecordBatch], counts=counts, final=final, key=key) -> Iterator[pa.RecordBatch]:
            aligner = kept_by_worker(key, lambda: TokenAligner(*files.value, counts.value))
            for batch in batches:
                for piece in slices(batch, "text"):
                    numbers, lengths = aligner.words_of(pc.fill_null(piece.column("text"), "").to_pylist())
                    sums = {name: _sums(values[numbers], lengths) for name, values in aligner.values.items() if name != "valid"}
                    for name in ("n_best", "count_sum"):
                        sums[name] = sums[name] + piece.column(name).to_numpy()
                    if not final:
                        yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("text"), *map(pa.array, (sums["n_best"], sums["count_sum"]))],
                                                         ["id", "text", "n_best", "count_sum"])
                        continue
                    ends, look = np.cumsum(lengths).tolist(), list(map(aligner.groups.__getitem__, numbers.tolist()))
                    groups = [";".join(look[e - n:e]) for e, n in zip(ends, lengths.tolist())]
                    yield pa.RecordBatch.from_arrays([piece.column("id"), *map(pa.array, sums.values()), pa.array(groups, pa.string())], ["id", *sums, "groups"])

        if final:
            sums = ", ".join(f"{name} bigint" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
            return rows.mapInArrow(run, f"id {kind}, {sums}, groups string").withColumnRenamed("id", id_column)
        rows = stored(rows.mapInArrow(run, rows.schema), "aligned-tokens")
