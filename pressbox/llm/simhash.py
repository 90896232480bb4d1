"""SimHash near-duplicates by covering the fingerprint space with anchor points.

A fingerprint is 64 bits.  Two that differ in at most two bits differ in at most one bit
of their lower or of their upper half.  The anchors of a half are the words of the perfect
Hamming code on 31 of its bits: every value lies within one bit (the covering radius) of
exactly one anchor.  A fingerprint is at home at that anchor, and is also sent to every
anchor within the covering radius plus one, sixteen at most; so it meets at their home every
fingerprint it can be linked to.  Pairs are compared in full there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.components import connected_components
from pressbox.llm.quality_rules import FOLD
from pressbox.llm.storage import stored
from pressbox.llm.utf8 import WHITE, Texts, slices

ship_by_value(__name__)

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42


def fingerprints_of(texts: Texts, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text as a signed 64-bit integer (zero without words)."""
    import xxhash

    # Lower-case the bytes and keep one space after each word.
    ended = np.zeros(len(texts.data), bool)
    ended[texts.ends] = True
    kept = FOLD[texts.data[texts.in_word | ended]]
    kept[WHITE[kept]] = 32
    data = memoryview(kept.tobytes())
    ends = np.cumsum(texts.ends - texts.starts + 1) - 1
    starts = ends - (texts.ends - texts.starts)
    sizes = texts.words_per_text()
    shingles = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    owner = np.repeat(np.arange(texts.count), shingles)
    first = texts.word_offsets[:-1][owner] + np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner]
    last = np.minimum(first + words, texts.word_offsets[1:][owner]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(data[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())],
                         np.uint64, len(owner))
    result = np.zeros(texts.count, np.int64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[filled], axis=0, dtype=np.int32)
        result[filled] = np.packbits(2 * ones > shingles[filled, None], axis=1).view(">i8").ravel()
    return result


def simhash_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (signed 64-bit integer) of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = fingerprints_of(Texts(part.column("text")), shingle_words)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def anchor_flips() -> list[list[int]]:
    """For each syndrome of the 31-bit Hamming code, the bits to flip to reach the anchors near a value.

    The home anchor comes first; the others are two flips away.
    """
    flips = [[0]]
    for syndrome in range(1, 32):
        pairs = [(i, i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome]
        flips.append([1 << (syndrome - 1), *((1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs)])
    return flips


def syndrome(half: Column) -> Column:
    """Exclusive or of the positions (1 to 31) of the set bits: the parity of five bit masks."""
    found = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        found = found.bitwiseOR(F.shiftleft((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2).cast("int"), k))
    return found


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs of distinct fingerprints that differ in one or two bits, each pair at least once.

    ``prints`` has one row per fingerprint: ``fingerprint`` and ``node``.  Returns ``a`` and ``b``, nodes.
    A fingerprint has at most 2,080 others so near, which bounds the pairs whatever the corpus.
    """
    flips = F.array(*(F.array(*map(F.lit, f)) for f in anchor_flips()))
    halves = prints.select("fingerprint", "node", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(0x7FFFFFFF)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(0x7FFFFFFF)))).alias("side", "half"))
    placed = halves.select("fingerprint", "node", "side", "half", flips[syndrome(F.col("half"))].alias("flips"))
    anchor = lambda flip: (F.col("half").bitwiseXOR(flip.cast("bigint")) * 2 + F.col("side")).alias("anchor")
    home = placed.select(anchor(F.col("flips")[0]), F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    sent = placed.select("fingerprint", F.col("node").alias("a"), "side", "half", F.explode("flips").alias("flip")).select(
        anchor(F.col("flip")), "fingerprint", "a")
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return sent.join(home, "anchor").where((F.col("a") > F.col("b")) & (differing <= MOST_BITS)).select("a", "b")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most two bits.

    One row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links reach, its own included.  Documents of equal fingerprint are one
    node, so a large group of copies costs one comparison.  Texts with fewer words than a
    shingle are one shingle; null and empty texts have fingerprint zero and are linked like
    others.  Only fingerprints link: rows that share an id can be in different groups, and rows with a
    null id link like others but name a component only if no row of it has an id.
    """
    found = stored(simhash_fingerprints(docs, shingle_words, id_column, text_column), "simhash")
    prints = found.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(near_fingerprints(prints.select("fingerprint", F.col("fingerprint").alias("node"))))
    linked = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    names = linked.where("component is not null").groupBy("component").agg(F.min("least").alias("name"))
    labels = linked.join(names, "component", "left").select("fingerprint", F.coalesce("name", "least").alias("component_id"))
    return found.join(labels, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest id, with all its columns.

    Among rows of the same id in a group, the one of smallest text hash stays; rows with a null id come last.
    """
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    groups = simhash_components(docs.select(row.alias("_key"), F.col(text_column).alias("_text")), shingle_words, "_key", "_text")
    kept = groups.where("_key = component_id").select("_key").distinct()
    # Rows of equal id and text are the same document.
    rows = docs.select(row.alias("_key"), F.struct("*").alias("_row")).join(kept, "_key", "left_semi")
    return rows.groupBy("_key").agg(F.first("_row").alias("_row")).select(*(F.col("_row")[c].alias(c) for c in docs.columns))
