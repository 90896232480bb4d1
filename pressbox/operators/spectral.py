"""Truncated SVD of sparse matrices of any size by a randomised block Krylov method.

The matrix is packed into groups of whole rows, and every tall factor is a DataFrame with one dense block of rows in
each record.  A step multiplies a block of WIDTH vectors with the matrix and its transpose and makes the product
orthogonal to the vectors found before.  The driver keeps a record of every shuffle, so each job of a step has two at
most, however many factors it reads.  What these vectors span holds the leading
singular vectors ever more exactly; they are read off a small projected matrix.  When BASIS vectors are held, the
best third stays and the search goes on from there.  Only small matrices, BASIS x BASIS at most, reach the driver,
whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.sinks.workspace import write_through

ship_by_value(__name__)

#: Rows of a block, vectors that are multiplied at a time, and most vectors that are kept before a restart.
BLOCK = 2048
WIDTH = 128
BASIS = 1024

#: Entries from which a tile is multiplied as a dense matrix, and vectors that a sparse one is multiplied with at a time.
DENSE_TILE = 80_000
SLICE = 32

#: Entries of a group of rows and of all groups that one task multiplies, on average, and entries multiplied at a time.
GROUP = 250_000
SHARE = 8_000_000
PIECE = 65_536

#: Most vectors, and most numbers of them, that one task multiplies with its rows.
STRIP = 16
HELD = 8_000_000

#: Share of cells from which a group of rows is multiplied as a dense matrix.
DENSE = 1 / 16

#: An entry of a group: its row within the group, its column and its value.
ENTRY = np.dtype([("r", np.int32), ("c", np.int32), ("v", np.float64)])

#: Share of the largest singular value below which one counts as zero.
RANK = 1e-7

#: Share of the largest singular value below which a scaled row is zero but for rounding.
ZERO = 1e-10

#: Share of a vector's length that rounding can leave of it.
ROUNDING = 1e-7

#: Accuracy of the singular vectors, as a share of the largest squared singular value, and restarts to reach it.
TOLERANCE = 1e-11
RESTARTS = 30


def scattered_ids(column: str, count: int) -> Column:
    """Ids for the ``count`` distinct values of a column that fill blocks evenly but for a few gaps, without a dictionary."""
    buckets = count * 11 // (10 * BLOCK) + 1
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets))
    place = F.dense_rank().over(Window.partitionBy(bucket).orderBy(column)) - 1
    return (bucket + buckets * F.floor(place / BLOCK)) * BLOCK + place % BLOCK


def tiles_of(entries: DataFrame) -> DataFrame:
    """Tiles (``i``, ``j``, ``cells``) of a matrix given as (``row_idx``, ``col_idx``, ``value``) with ids from 0 that leave few gaps."""
    cell = F.struct((F.col("row_idx") % BLOCK).cast("int").alias("r"), (F.col("col_idx") % BLOCK).cast("int").alias("c"),
                    F.col("value").cast("double").alias("v"))
    block = lambda column: F.expr(f"int({column} div {BLOCK})")
    return entries.groupBy(block("row_idx").alias("i"), block("col_idx").alias("j")).agg(F.collect_list(cell).alias("cells"))


class Factor(NamedTuple):
    """A tall matrix: ``rows`` holds one dense block in each record (``b``, ``x``), zero where there is none."""

    rows: DataFrame
    width: int


def _block(data: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.float64).reshape(BLOCK, width) if data.is_valid else np.zeros((BLOCK, width))


def _tile_product(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, block: np.ndarray) -> np.ndarray:
    if len(values) >= DENSE_TILE:
        tile = np.zeros((BLOCK, BLOCK))
        np.add.at(tile, (rows, columns), values)
        return tile @ block
    out = np.zeros(block.shape)
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    columns, values = columns[order], values[order, None]
    for start in range(0, block.shape[1], SLICE):
        part = slice(start, start + SLICE)
        out[found, part] = np.add.reduceat(values * block[:, part][columns], first)
    return out


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the matrices of a group."""
    total, number = None, None
    for batch in batches:
        for number, data in zip(batch.column("b").to_pylist(), batch.column("x").to_pylist()):
            part = np.frombuffer(data, np.float64)
            total = part if total is None else total + part
    yield _record(number, total)


def _record(number: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([matrix.tobytes()], pa.binary())], ["b", "x"])


def multiply(tiles: DataFrame, factor: Factor) -> Factor:
    """The matrix times a tall factor."""
    width = factor.width

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[int, np.ndarray] = {}
            for n, target in enumerate(batch.column("i").to_pylist()):
                cells = batch.column("cells")[n].values
                part = _tile_product(*(cells.field(f).to_numpy() for f in ("r", "c", "v")), _block(batch.column("x")[n], width))
                sums[target] = sums[target] + part if target in sums else part
            for target, total in sums.items():
                yield _record(target, total)

    met = tiles.join(factor.rows, tiles["j"] == factor.rows["b"]).select("i", "cells", "x")
    return Factor(met.mapInArrow(run, "b int, x binary").groupBy("b").applyInArrow(_add_up, "b int, x binary"), width)


class RowGroups(NamedTuple):
    """A matrix as records of whole rows: ``share`` is the task they belong to, ``x`` their entries, sorted by row."""

    rows: DataFrame
    shares: int
    columns: int


def row_groups(tiles: DataFrame, columns: int) -> RowGroups:
    """The matrix of ``tiles``, written in groups of about GROUP entries."""
    count = tiles.agg(F.sum(F.size("cells"))).first()[0] or 0
    groups, shares = -(-count // GROUP) or 1, -(-count // SHARE) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        rows, places = np.unique(table["row"].to_numpy(), return_inverse=True)
        order = np.argsort(places, kind="stable")
        entries = np.empty(len(order), ENTRY)
        entries["r"], entries["c"], entries["v"] = places[order], table["col"].to_numpy()[order], table["v"].to_numpy()[order]
        yield pa.RecordBatch.from_arrays([pa.array([table["g"][0].as_py() % shares], pa.int32()), pa.array([entries.tobytes()], pa.binary())],
                                         ["share", "x"])

    entries = tiles.select("i", "j", F.inline("cells")).select(
        (F.col("i").cast("bigint") * BLOCK + F.col("r")).alias("row"), (F.col("j") * BLOCK + F.col("c")).alias("col"), "v")
    packed = entries.withColumn("g", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).groupBy("g").applyInArrow(pack, "share int, x binary")
    return RowGroups(write_through(packed, "svd-rows"), shares, columns)


def _add_products(total: np.ndarray, to: np.ndarray, by: np.ndarray, values: np.ndarray, block: np.ndarray) -> None:
    """Add to the rows ``to`` of ``total``, in rising order, the rows ``by`` of ``block`` times ``values``."""
    for start in range(0, len(to), PIECE):
        part = slice(start, start + PIECE)
        first = np.flatnonzero(np.diff(to[part], prepend=-1))
        total[to[part][first]] += np.add.reduceat(values[part, None] * block[by[part]], first)


def _add_squared(total: np.ndarray, entries: np.ndarray, block: np.ndarray) -> None:
    """Add to ``total`` the transpose of a group of rows times the group times ``block``."""
    rows, columns, values = (np.ascontiguousarray(entries[f]) for f in ("r", "c", "v"))
    height = int(rows[-1]) + 1
    if len(entries) > DENSE * height * len(block):
        dense = np.zeros((height, len(block)))
        np.add.at(dense, (rows, columns), values)
        total += dense.T @ (dense @ block)
        return
    image = np.zeros((height, block.shape[1]))
    _add_products(image, rows, columns, values, block)
    order = np.argsort(columns, kind="stable")
    _add_products(total, columns[order], rows[order], values[order], image)


def squared_times(matrix: RowGroups, factor: Factor) -> Factor:
    """The transpose of the matrix times the matrix times a tall factor.

    A task holds a strip of a few vectors in full length and meets its share of the rows one group after another.
    """
    width, shares, blocks = factor.width, matrix.shares, -(-matrix.columns // BLOCK)
    strip = max(1, min(STRIP, HELD // matrix.columns))
    strips = [slice(start, min(start + strip, width)) for start in range(0, width, strip)]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, number in enumerate(batch.column("b").to_pylist()):
                block = _block(batch.column("x")[n], width)
                for s, part in enumerate(strips):
                    yield pa.RecordBatch.from_pydict(
                        {"share": pa.array(range(shares), pa.int32()), "s": pa.array([s] * shares, pa.int32()),
                         "b": pa.array([number] * shares, pa.int32()), "x": pa.array([block[:, part].tobytes()] * shares, pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block, total = None, None, None

        def done() -> Iterator[pa.RecordBatch]:
            for number in range(blocks if at else 0):
                found = total[number * BLOCK:(number + 1) * BLOCK]
                if found.any():
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([at[1]], pa.int32()),
                                                      pa.array([found.tobytes()], pa.binary())], ["b", "s", "x"])

        for batch in batches:
            for n, key in enumerate(zip(batch.column("share").to_pylist(), batch.column("s").to_pylist())):
                if key != at:
                    yield from done()
                    size = strips[key[1]].stop - strips[key[1]].start
                    at, block, total = key, np.zeros((blocks * BLOCK, size)), np.zeros((blocks * BLOCK, size))
                number, data = batch.column("b")[n].as_py(), batch.column("x")[n].as_buffer()
                if number < blocks:
                    block[number * BLOCK:(number + 1) * BLOCK] = np.frombuffer(data).reshape(BLOCK, size)
                else:
                    _add_squared(total, np.frombuffer(data, ENTRY), block)
        yield from done()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = None, np.zeros((BLOCK, width))
        for batch in batches:
            for number, s, data in zip(*(batch.column(c).to_pylist() for c in ("b", "s", "x"))):
                total[:, strips[s]] += np.frombuffer(data).reshape(BLOCK, -1)
        yield _record(number, total)

    vectors = factor.rows.select("b", "x").mapInArrow(cut, "share int, s int, b int, x binary")
    # The rows of a share come after all blocks of the strip.
    rows = matrix.rows.select("share", F.explode(F.sequence(F.lit(0), F.lit(len(strips) - 1))).alias("s"), F.lit(blocks).alias("b"), "x")
    met = vectors.union(rows).repartition("share", "s").sortWithinPartitions("share", "s", "b")
    return Factor(met.mapInArrow(run, "b int, s int, x binary").groupBy("b").applyInArrow(join, "b int, x binary"), width)


def _by_block(factors: list[Factor], compute: Callable[[int, list[np.ndarray]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``compute`` makes of each block number and the factors' blocks of that number, zero where there is none."""
    widths = [f.width for f in factors]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = None, {}
        for batch in batches:
            for n, (number, factor) in enumerate(zip(batch.column("b").to_pylist(), batch.column("f").to_pylist())):
                found[factor] = _block(batch.column("x")[n], widths[factor])
        yield from compute(number, [found[f] if f in found else np.zeros((BLOCK, w)) for f, w in enumerate(widths)])

    rows = reduce(DataFrame.union, [f.rows.select("b", F.lit(n).alias("f"), "x") for n, f in enumerate(factors)])
    return rows.groupBy("b").applyInArrow(run, "b int, x binary")


def product(left: list[Factor], right: Factor) -> np.ndarray:
    """The small matrix of all inner products between the vectors of the factors in ``left`` and of ``right``, their last."""
    def compute(number: int, blocks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, block in enumerate(blocks):
            yield _record(i, block.T @ blocks[-1])

    # Each factor's part is added up where it is grouped, so the driver gets the finished sums alone.
    parts = _by_block(left, compute).groupBy("b").applyInArrow(_add_up, "b int, x binary").toArrow()
    found = dict(zip(parts["b"].to_pylist(), parts["x"].to_pylist()))
    return np.concatenate([np.frombuffer(found[i], np.float64).reshape(f.width, right.width) for i, f in enumerate(left)])


def combine(factors: list[Factor], weights: list[np.ndarray], job: str) -> Factor:
    """The sum of the factors, each times a small matrix."""
    def compute(number: int, blocks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield _record(number, sum(block @ m for block, m in zip(blocks, weights)))

    return Factor(write_through(_by_block(factors, compute), job), weights[0].shape[1])


def orthogonal(basis: list[Factor], factor: Factor) -> tuple[Factor | None, np.ndarray, np.ndarray]:
    """What ``factor`` adds to the orthonormal vectors of ``basis``, as orthonormal vectors; None if it adds nothing.

    Also returns the inner products of ``basis`` and ``factor``, and the small matrix that leads from the new vectors to what was added.
    """
    size = sum(f.width for f in basis)
    first, change = None, np.eye(factor.width)
    for least in (ROUNDING, 0.5):  # the second time removes what rounding left of vectors that now have length one
        found = product([*basis, factor], factor)
        inside, own = found[:size], found[size:]
        first = inside if first is None else first
        values, vectors = np.linalg.eigh(own - inside.T @ inside)
        kept = np.sqrt(np.maximum(values, 0)) > least * np.sqrt(own.diagonal().max())
        if not kept.any():
            return None, first, np.zeros((0, change.shape[1]))
        lengths = np.sqrt(values[kept])
        turn = vectors[:, kept] / lengths
        change = (vectors[:, kept] * lengths).T @ change
        weights = np.split(-inside @ turn, np.cumsum([f.width for f in basis])[:-1]) if basis else []
        factor = combine([*basis, factor], [*weights, turn], "svd-vectors")
    return factor, first, change


def leading_vectors(tiles: DataFrame, columns: int, k: int, width: int = WIDTH, most: int = BASIS) -> tuple[np.ndarray, Factor]:
    """The ``k`` largest singular values, 0 beyond the rank, and their right singular vectors."""
    numbers = tiles.sparkSession.range(-(-columns // BLOCK)).select(F.col("id").cast("int").alias("b"))
    width = min(width, columns)

    def start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each row goes into one vector with a random sign, which makes the vectors orthonormal from the outset.
        for batch in batches:
            for number in batch.column("b").to_pylist():
                rows = np.arange(min(BLOCK, columns - number * BLOCK))
                into = (rows + number * BLOCK) % width
                drawn = np.zeros((BLOCK, width))
                drawn[rows, into] = np.random.default_rng(number).choice([-1.0, 1.0], len(rows)) / np.sqrt(-(-(columns - into) // width))
                yield _record(number, drawn)

    matrix = row_groups(tiles, columns)
    fresh = Factor(write_through(numbers.mapInArrow(start, "b int, x binary"), "svd-start"), width)
    basis, projected, restarts = [], np.zeros((0, 0)), 0
    while True:
        basis.append(fresh)
        size = sum(f.width for f in basis)
        image = Factor(write_through(squared_times(matrix, fresh).rows, "svd-image"), fresh.width)
        fresh, inside, rest = orthogonal(basis, image)
        # The matrix as the basis sees it; it is symmetric.
        grown = np.zeros((size, size))
        grown[:len(projected), :len(projected)] = projected
        grown[:, -image.width:] = inside
        grown[-image.width:] = inside.T
        projected = grown
        values, vectors = np.linalg.eigh(projected)
        values, vectors = values[::-1], vectors[:, ::-1]
        missing = np.linalg.norm(rest @ vectors[-image.width:, :k], axis=0).max()
        if fresh is None or (size >= k and missing <= TOLERANCE * max(values[0], 0.0)):
            break
        if size + fresh.width > most:
            if restarts == RESTARTS:
                break
            restarts += 1
            kept = max(k, most // 3)
            basis = [combine(basis, np.split(vectors[:, :kept], np.cumsum([f.width for f in basis])[:-1]), "svd-restart")]
            projected = np.diag(values[:kept])
    singular, chosen = np.zeros(k), np.zeros((size, k))
    found = min(k, size)
    singular[:found] = np.sqrt(np.maximum(values[:found], 0))
    singular[singular <= RANK * singular[0]] = 0
    chosen[:, :found] = vectors[:, :found]
    chosen[:, singular == 0] = 0
    return singular, combine(basis, np.split(chosen, np.cumsum([f.width for f in basis])[:-1]), "svd-factors")


def _rows(factor: Factor, compute: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    width = factor.width

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, number in enumerate(batch.column("b").to_pylist()):
                block = compute(_block(batch.column("x")[n], width))
                held = np.flatnonzero(block.any(axis=1))
                loadings = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * width, pa.int32()), pa.array(block[held].ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(number * BLOCK + held), loadings], ["idx", "loadings"])

    return factor.rows.mapInArrow(run, "idx bigint, loadings array<double>")


def factor_rows(factor: Factor) -> DataFrame:
    """(``idx``, ``loadings``) for every row of a factor that is not zero."""
    return _rows(factor, lambda block: block)


def unit_rows(factor: Factor, scales: np.ndarray, least: float) -> DataFrame:
    """The rows of a factor times ``scales``, each divided by its length; rows shorter than ``least`` are left out."""
    def unit(block: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(block * scales, axis=1)
        return block * scales * np.divide(1.0, lengths, out=np.zeros(len(block)), where=lengths > least)[:, None]

    return _rows(factor, unit)


def signs(factor: Factor) -> np.ndarray:
    """For each vector of a factor 1 or -1, the sign of its largest absolute entry."""
    width = factor.width

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("x"):
                block = _block(data, width)
                lead = block[np.abs(block).argmax(axis=0), np.arange(width)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(lead)], ["c", "x"])

    found = factor.rows.mapInArrow(run, "c int, x double").groupBy("c").agg(F.max_by("x", F.abs("x")).alias("x")).collect()
    lead = dict(map(tuple, found))
    return np.array([-1.0 if lead.get(c, 0) < 0 else 1.0 for c in range(width)])
