"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct new pre-tokens of a slice are held as
one ragged array of symbols.  In each round every sequence finds its lowest-ranked
adjacent pair and all sequences merge theirs at the same time; what is left after
the last round is counted.  Counts equal those of the ``tokenizers`` library for
the same file, without begin, end or other special tokens added.  A special token's
string inside a text counts as that one token, as the library treats it by default.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.utf8 import slices

ship_by_value(__name__)

#: Splits a text into pre-tokens: contractions, letters, digits, other signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-token counts that a task remembers before it starts afresh.
REMEMBERED = 1_000_000

NO_PAIR = np.iinfo(np.int32).max


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairMerger:
    """Ranks of the vocabulary's merges, applied to many symbol sequences at once."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["model"]["merges"]]
        self.size = np.int64(max(vocabulary.values()) + 1)
        self.of_byte = np.array([vocabulary[s] for _, s in sorted(byte_symbols().items())], dtype=np.int64)
        keys = np.array([vocabulary[a] * int(self.size) + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.order = keys[order], order.astype(np.int32)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.of_bytes = self.rank(np.add.outer(self.of_byte * self.size, self.of_byte).ravel())
        self.special = [t["content"] for t in model.get("added_tokens", [])]

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NO_PAIR for pairs that never merge."""
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[found] == pairs, self.order[found], NO_PAIR)

    def counts(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left of each byte sequence (of ``lengths``, end to end in ``data``) when no pair merges any more."""
        result = lengths.copy()
        live = np.arange(len(lengths))
        symbols = self.of_byte[data]
        ranks = np.append(self.of_bytes[data[:-1].astype(np.int32) * 256 + data[1:]], NO_PAIR)
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(live):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == np.repeat(best, lengths)) & (ranks != NO_PAIR))
            # In a run such as "aaa" the pairs overlap; the left-most ones win.
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            # The merged symbol takes over whether its sequence ends after it.
            last = np.zeros(len(symbols), bool)
            last[starts + lengths - 1] = True
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            left = lengths - np.add.reduceat(~keep, starts, dtype=np.int64)
            result[live] = left
            going = (best != NO_PAIR) & (left > 1)
            keep &= np.repeat(going, lengths)
            symbols, ranks, last, changed = symbols[keep], ranks[keep], last[keep], changed[keep]
            live, lengths = live[going], left[going]
            changed[:-1] |= changed[1:]
            ranks[last] = NO_PAIR
            anew = np.flatnonzero(changed & ~last)
            ranks[anew] = self.rank(symbols[anew] * self.size + symbols[anew + 1])
        return result


class TokenCounter:
    """Counts tokens of texts, remembering the counts of space-separated chunks.

    A single space before a visible character always belongs to the pre-token it
    precedes, so a text without other white space next to a space can be cut at its
    spaces and each chunk counted on its own, whatever text it stands in.
    """

    def __init__(self, definition: str):
        import re

        import regex

        self.merger = PairMerger(definition)
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.loose_space = re.compile(r" (?:\s|\Z)")
        self.cut = re.compile(r"(?<=\S) (?=\S)")
        special = "|".join(map(re.escape, sorted(self.merger.special, key=len, reverse=True)))
        self.special = re.compile(f"({special})") if special else None
        #: Tokens of chunks after a space, and of chunks that begin a text.
        self.known: dict[str, int] = {}
        self.bare: dict[str, int] = {"": 0}

    def chunks(self, text: str) -> list[str]:
        """Chunks counted alike everywhere; a leading space is left out of all but the first."""
        return self.cut.split(text) if self.loose_space.search(text) else text.split(" ")

    def learn(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk (none of them empty)."""
        found = list(map(self.pre_tokens.findall, chunks))
        parts = [p for f in found for p in f]
        data = np.frombuffer("".join(parts).encode(), dtype=np.uint8)
        first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = first_bytes[np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))]
        counts = self.merger.counts(data, np.diff(ends, prepend=0))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.add.reduceat(counts, np.cumsum(sizes) - sizes).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.known) + len(self.bare) > REMEMBERED:
            self.known, self.bare = {}, {"": 0}
        added, segments, owner = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            added[i] = len(parts) // 2
            segments += parts[::2]
            owner += [i] * len(parts[::2])
        cut = [self.chunks(s) for s in segments]
        # The first chunk has no space before it and counts for itself.
        bare = {c[0] for c in cut}.difference(self.bare)
        rest = set().union(*[c[1:] for c in cut]).difference(self.known)
        if bare or rest:
            learnt = self.learn([*bare, *(" " + c for c in rest)])
            self.bare.update(zip(bare, learnt))
            self.known.update(zip(rest, learnt[len(bare):]))
        look = self.known.__getitem__
        for i, c in zip(owner, cut):
            added[i] += self.bare[c[0]] + sum(map(look, c[1:]))
        return added


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row: the id, ``n_bytes``, ``n_tokens``, ``over_limit``.  A null text counts as
    empty (0 bytes, 0 tokens); repeated rows are counted each; other columns are not read.
    ``tokenizer_path`` is read where the job is started and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pc.binary_length(texts).cast(pa.int64()),
                    pa.array(counter.count(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
