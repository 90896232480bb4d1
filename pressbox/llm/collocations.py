"""Phrases whose words meet more often than chance, mined per language by counting pairs in tiles.

Tasks count buffers of some million words each.  The words of a buffer are numbered by falling
frequency, so the pairs of common words fall into few tiles of the pair matrix.  A tile that many pairs
hit is counted by direct address, in one dense array with a cell for each possible pair; all other
pairs are counted as sorted coordinates.  Pairs that are frequent in the corpus are then numbered by
frequency themselves and meet their next word in the same way, which gives the phrases of three words.
Spark adds up the buffers' counts, so memory depends on neither the corpus nor its vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.storage import stored
from pressbox.llm.utf8 import Texts, mix, slices

ship_by_value(__name__)

#: Side of a tile, and the share of its cells that must be hit for a dense count to pay.
TILE = 1 << 10
DENSE = 1 / 8

#: Words that a task buffers before it counts them.
BUFFER = 4_000_000

#: Rows of word counts that a task adds up at a time.
WORD_ROWS = 1_000_000

#: Bits of the sieve that lets frequent words or pairs through; when full it saves less and loses nothing.
SIEVE_BITS = 1 << 26

#: Bytes that separate words, and those that also end a phrase.
BLANKS = b" \t"
STOPS = b".,;:!?\n\x0b\x0c\r"


class Words:
    """The words of a slice: a 64-bit id made of language and spelling, and which ones the next word follows directly."""

    def __init__(self, texts: pa.Array, salts: np.ndarray, seed: int):
        self.texts = Texts(pc.ascii_lower(pc.fill_null(texts, "")))
        kind = np.zeros(256, np.int8)
        kind[list(BLANKS)], kind[list(STOPS)] = 1, 2
        kind = kind[self.texts.data]
        edge = np.diff((kind == 0).astype(np.int8), prepend=np.int8(0))
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.owner = np.searchsorted(self.texts.offsets, self.starts, side="right") - 1
        spelled = self.texts.span_hashes(self.starts, self.ends)
        self.ids = mix(spelled + mix(salts.astype(np.uint64) + np.uint64(seed))[self.owner]).astype(np.int64)
        piece = np.cumsum(kind == 2)[self.starts] if len(self.starts) else self.starts
        self.followed = np.append(piece[1:] == piece[:-1], False)[:len(piece)]

    def spellings(self, chosen: np.ndarray) -> pa.Array:
        """The texts of the words at the given positions."""
        starts, lengths = self.starts[chosen], (self.ends - self.starts)[chosen]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(
            len(chosen), pa.py_buffer(offsets), pa.py_buffer(self.texts.data[at].tobytes())).cast(pa.string())


def by_frequency(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each key, 0 for the most frequent, and the key of each number."""
    names, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[inverse], names[order]


def count_pairs(left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two columns of numbers, each with its count; full tiles are counted by direct address."""
    row, column = left // tile, right // tile
    width = int(column.max(initial=0)) + 1
    place = row * width + column
    tiles, hits = np.unique(place, return_counts=True)
    found, rest = [], np.ones(len(left), bool)
    for number in tiles[hits >= DENSE * tile * tile].tolist():
        inside = place == number
        cells = np.bincount(left[inside] % tile * tile + right[inside] % tile, minlength=tile * tile)
        hit = np.flatnonzero(cells)
        found.append((hit // tile + number // width * tile, hit % tile + number % width * tile, cells[hit]))
        rest &= ~inside
    codes, counts = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found.append((codes >> 32, codes & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for a pair of ids, for the sieve alone."""
    return left ^ (right << 21) ^ (right >> 43 & 0x1FFFFF)


def passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be frequent."""
    at = keys & (SIEVE_BITS - 1)
    return (sieve[at >> 6] >> (at & 63)) & 1 == 1


def two_words(ids: np.ndarray, followed: np.ndarray, sieve: np.ndarray) -> list[np.ndarray]:
    """First word, second word and count of the pairs of neighbours in a buffer whose words may be frequent."""
    may = passes(sieve, ids)
    at = np.flatnonzero(followed[:-1] & may[:-1] & may[1:])
    numbers, names = by_frequency(ids)
    left, right, counts = count_pairs(numbers[at], numbers[at + 1])
    return [names[left], names[right], counts]


def three_words(ids: np.ndarray, followed: np.ndarray, sieve: np.ndarray) -> list[np.ndarray]:
    """The words and the count of the phrases of three in a buffer whose two pairs may be frequent."""
    at = np.flatnonzero(followed[:-1])
    may = np.zeros(len(ids) + 1, bool)
    may[at] = passes(sieve, pair_key(ids[at], ids[at + 1]))
    at = np.flatnonzero(may[:-1] & may[1:])
    numbers, names = by_frequency(ids)
    pairs, pair_names = by_frequency(numbers[at] << 32 | numbers[at + 1])
    left, right, counts = count_pairs(pairs, numbers[at + 2])
    pair = pair_names[left]
    return [names[pair >> 32], names[pair & 0xFFFFFFFF], names[right], counts]


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of every word; a row with an empty word holds its language's total."""
    names = ["id", "lang", "word", "n"]

    def added_up(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by(names[:3], use_threads=False).aggregate([("n", "sum")])
        yield from sums.select([*names[:3], "n_sum"]).rename_columns(names).to_batches()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), part.column("salt").to_numpy(), seed)
                ids, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
                lang = part.column("lang")
                held.append(pa.table([pa.array(ids), lang.take(pa.array(words.owner[first])), words.spellings(first), pa.array(counts)], names))
                totals = np.bincount(words.owner, minlength=len(lang))
                held.append(pa.table([pa.array(np.zeros(len(lang), np.int64)), lang, pa.array([""] * len(lang), pa.string()), pa.array(totals)], names))
                if sum(map(len, held)) > WORD_ROWS:
                    yield from added_up(held)
                    held = []
        if held:
            yield from added_up(held)

    rows = texts.mapInArrow(run, "id bigint, lang string, word string, n bigint")
    return rows.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, seed: int, keys: list[str], sieve: np.ndarray, count: Callable) -> DataFrame:
    """``keys`` (word ids) and ``n`` of all phrases that ``count`` finds in buffers of words."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), part.column("salt").to_numpy(), seed)
                held.append((words.ids, words.followed))
                size += len(words.ids)
                if size >= BUFFER:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, count(*map(np.concatenate, zip(*held)), shared.value))), [*keys, "n"])
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, count(*map(np.concatenate, zip(*held)), shared.value))), [*keys, "n"])

    rows = texts.mapInArrow(run, ", ".join(f"{k} bigint" for k in [*keys, "n"]))
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def sieve_of(keys: DataFrame) -> np.ndarray:
    """A bit for each possible remainder of the column ``key``, set where a key has it (8 MB at most)."""
    at = F.col("key").bitwiseAND(F.lit(SIEVE_BITS - 1))
    words = keys.select(F.shiftright(at, 6).alias("at"), F.expr("shiftleft(1L, int(key & 63))").alias("bit"))
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS >> 6, np.int64)
    sieve[found["at"].to_numpy()] = found["bits"].to_numpy()
    return sieve


def lowest_cut(count: Column, cuts: list[tuple[Column, Column]]) -> Column:
    """``score``, ``k``, ``l`` and ``r`` of a phrase's lowest-scoring cut, the first of equals.

    The score, a million times the squared count over the product of the parts' counts, is computed in whole numbers of up to 38 digits.
    """
    wide = lambda column: column.cast("decimal(18,0)")
    found = []
    for k, (left, right) in enumerate(cuts, 1):
        product = (wide(count) * wide(count)).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
        score = F.call_function("div", product, wide(left) * wide(right))
        found.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*found))


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language that meet more often than chance.

    Texts are put in lower case (A to Z only) and cut into pieces at punctuation and line ends, then into words
    at blanks.  Phrases found at least ``least`` times within pieces are scored by their weakest cut; one that a
    longer such phrase holds in ``absorbed`` percent of its occurrences is left out.  One row per phrase: ``lang``,
    ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the parts' counts), ``n`` (the language's words) and ``score``.

    Null texts are empty and a null language is ``und``.  Repeated rows count each.  Texts of any length are read whole,
    other columns are not read, and an empty table gives no rows.
    """
    lang = F.coalesce(F.col(lang_column), F.lit("und"))
    texts = docs.select(F.col(text_column).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    seed = 0
    while True:
        words = stored(word_counts(texts, seed), "collocation-words")
        rows, ids = words.where("word <> ''").agg(F.count("*"), F.count_distinct("id")).first()
        if rows == ids:
            break
        seed += 1  # two words share an id: number all of them anew
    frequent = words.where((F.col("word") != "") & (F.col("n") >= least)).select("id", "lang", "word", "n")
    pairs = stored(phrase_counts(texts, seed, ["a", "b"], sieve_of(frequent.select(F.col("id").alias("key"))), two_words)
                   .where(F.col("n") >= least), "collocation-pairs")
    # What pair_key computes.
    both = F.col("a").bitwiseXOR(F.shiftleft("b", 21)).bitwiseXOR(F.shiftrightunsigned("b", 43))
    triples = stored(phrase_counts(texts, seed, ["a", "b", "c"], sieve_of(pairs.select(both.alias("key"))), three_words)
                     .where(F.col("n") >= least), "collocation-triples")

    word = lambda key: frequent.select(F.col("id").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
    first = word("a").join(frequent.select(F.col("id").alias("a"), "lang"), "a")
    longer = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    two = (pairs.join(longer, ["a", "b"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n")))
           .join(first, "a").join(word("b"), "b")
           .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", lowest_cut(F.col("n"), [(F.col("n_a"), F.col("n_b"))]).alias("cut")))
    three = (triples.join(pairs.select("a", "b", F.col("n").alias("n_ab")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
             .join(first, "a").join(word("b"), "b").join(word("c"), "c")
             .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n",
                     lowest_cut(F.col("n"), [(F.col("n_a"), F.col("n_bc")), (F.col("n_ab"), F.col("n_c"))]).alias("cut")))
    found = two.union(three).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    # Each language is ranked in parts first, so that no task sorts all phrases of a large one.
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("place") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= top)
    totals = words.where("word = ''").select("lang", F.col("n").alias("total"))
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
