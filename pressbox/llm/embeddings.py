"""Near-duplicate embeddings by product quantisation with exact reranking.

Unit vectors are kept in inverted lists by their nearest coarse centre; their residuals are coded
by the nearest codeword in each of several subspaces.  Partners in two lists lie on either side of the
plane between the centres, and their distances to it add up to at most their own distance.  So one of them
is within half the linking radius of the plane: a vector searches all lists whose plane is that near, and
each pair is met from at least one side.  In a list, table lookups give the distance from the exact vector
to each coded one; adding the code's known error gives a bound that no linked pair exceeds, and
what passes is compared by exact cosine in double precision.  So no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.components import connected_components
from pressbox.llm.storage import stored

ship_by_value(__name__)

SIMILARITY = 0.95

#: Vectors that the centres and codewords are fitted on; all vectors are indexed.
FIT_LIMIT = 20_000

#: Vectors on each side of a compared pair of blocks.
BLOCK = 1024

SUBSPACES = 8
CODEWORDS = 256


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """At most ``count`` centres of ``points``; the same for the same points."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:count]]
    for _ in range(steps):
        home = nearest(points, centres)
        sizes = np.bincount(home, minlength=len(centres))
        order = np.argsort(home, kind="stable")
        filled = sizes > 0
        sums = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        centres = sums / sizes[filled][:, None]
    return centres


class Quantiser:
    """Coarse centres and, for their residuals, codewords by subspace."""

    def __init__(self, points: np.ndarray, lists: int):
        self.centres = k_means(points, lists)
        residuals = points - self.centres[nearest(points, self.centres)]
        self.cuts = np.linspace(0, points.shape[1], min(SUBSPACES, points.shape[1]) + 1).astype(int)
        self.books = [k_means(residuals[:, a:b], CODEWORDS) for a, b in zip(self.cuts, self.cuts[1:])]
        # Distances between the centres, rounded up so that no list is missed.
        squares = (self.centres ** 2).sum(axis=1)
        self.gaps = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 0)) + 1e-7

    def code(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, subspace codes and coding error of each point."""
        home = nearest(points, self.centres)
        residuals = points - self.centres[home]
        codes = np.column_stack([nearest(residuals[:, a:b], book) for a, b, book in zip(self.cuts, self.cuts[1:], self.books)])
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return home, codes.astype(np.uint8), np.sqrt(((residuals - coded) ** 2).sum(axis=1))

    def probes(self, points: np.ndarray, home: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and list, the own one included, whose plane is within half of ``radius``; ordered by point."""
        squares = (self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T
        # The difference of the squared distances is twice the gap times the distance to the plane.
        near = squares - squares[np.arange(len(points)), home][:, None] <= radius * self.gaps[home] + 1e-9
        return np.nonzero(near)

    def distances(self, points: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point to each coded vector of list ``place``, from one table per subspace."""
        shifted = points - self.centres[place]
        total = (shifted ** 2).sum(axis=1)[:, None]
        for i, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            table = (book ** 2).sum(axis=1) - 2 * shifted[:, a:b] @ book.T
            total = total + table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` at unit length, in double precision and without overflow."""
    if not len(vectors):
        return np.zeros((0, 0))
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that can be linked, and their unit vectors in double precision."""
    vectors = [np.array([np.nan if x is None else x for x in v], np.float64) if v else np.zeros(0) for v in column.to_pylist()]
    good = [i for i, v in enumerate(vectors) if len(v) and np.isfinite(v).all() and v.any()]
    return np.array(good, np.int64), scaled(np.array([vectors[i] for i in good]))


def _roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Smallest node reachable from each of ``count`` nodes over links ``left`` to ``right``."""
    roots = np.arange(count)
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def embedding_links(vectors: DataFrame, similarity: float = SIMILARITY, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Links and groups of vectors with cosine of at least ``similarity``.

    One row per input row: the id; ``n_links``, other rows linked directly; ``component_id``, the smallest id that
    links reach; ``kept``, whether that is its own.  Equal vectors are compared once for all their rows.  Within a
    compared pair of blocks links are counted and reduced to one row per vector, so a large group of near copies
    yields no list of its pairs.  Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do rows without an id.  All other vectors must have the same length.  Ids must be numbers.
    """
    spark = vectors.sparkSession
    radius = float(np.sqrt(2 - 2 * similarity))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    classes = stored(rows.where("id is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    sample = classes.orderBy(F.xxhash64("node")).limit(FIT_LIMIT).select("vector").toArrow()
    _, points = unit_vectors(sample["vector"].combine_chunks()) if sample.num_rows else (None, np.zeros((0, 0)))
    if not len(points):
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    lists = int(min(4096, max(1, 4 * classes.count() ** 0.5)))
    index = spark.sparkContext.broadcast(vars(Quantiser(points, lists)))

    component = np.dtype(np.float32 if "float" in rows.schema["vector"].dataType.simpleString() else np.float64)

    def quantiser() -> Quantiser:
        found = Quantiser.__new__(Quantiser)
        found.__dict__.update(index.value)
        return found

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = quantiser()
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                good, units = unit_vectors(part.column("vector"))
                if not len(good):
                    continue
                raw = [np.array(v, component).tobytes() for v in part.column("vector").take(pa.array(good)).to_pylist()]
                home, codes, error = model.code(units)
                point, searched = model.probes(units, home, radius)
                take = np.concatenate([np.arange(len(good)), point])
                side = np.repeat([0, 1], [len(good), len(point)])
                lists_of = np.split(searched.astype(np.int32), np.cumsum(np.bincount(point, minlength=len(good)))[:-1])
                chosen = part.take(pa.array(good[take]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([home, searched]).astype(np.int32)), pa.array(side.astype(np.int32)),
                    chosen.column("node"), chosen.column("copies"), pa.array([raw[g] for g in take], pa.binary()),
                    pa.array([c.tobytes() for c in codes[take]], pa.binary()), pa.array(error[take]), pa.array(home[take].astype(np.int32)),
                    pa.array([x.tobytes() for x in lists_of] + [b""] * len(point), pa.binary())],
                    ["list", "side", "node", "copies", "raw", "code", "error", "home", "searched"])

    placed = stored(classes.mapInArrow(
        place, "list int, side int, node bigint, copies bigint, raw binary, code binary, error double, home int, searched binary"), "vector-lists")
    # Both sides of a long list are cut into blocks, and each block meets every block of the other side.
    sizes = placed.groupBy("list").agg(*(F.ceil(F.sum((F.col("side") == s).cast("int")) / BLOCK).cast("int").alias(f"blocks{s}") for s in (0, 1)))
    block = lambda s: F.pmod(F.xxhash64("node"), F.col(f"blocks{s}")).cast("int")
    every = lambda s: F.explode(F.sequence(F.lit(0), F.col(f"blocks{s}") - 1))
    spread = placed.join(F.broadcast(sizes), "list").where("blocks0 > 0 and blocks1 > 0")
    columns = ["list", "side", "node", "copies", "raw", "code", "error", "home", "searched"]
    pairs = (spread.where("side = 0").select(*columns, block(0).alias("members"), every(1).alias("searchers"))
             .unionByName(spread.where("side = 1").select(*columns, block(1).alias("searchers"), every(0).alias("members"))))

    def compare(table: pa.Table) -> pa.Table:
        model = quantiser()
        side = table["side"].to_numpy()
        nodes, copies, error = table["node"].to_numpy(), table["copies"].to_numpy(), table["error"].to_numpy()
        members, searchers = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        units = scaled(np.frombuffer(b"".join(table["raw"].to_pylist()), component).reshape(len(side), -1))
        codes = np.array([np.frombuffer(c, np.uint8) for c in table["code"].to_pylist()])
        left, right = [], []
        for start in range(0, len(searchers) if len(members) else 0, 64):
            some = searchers[start:start + 64]
            near = model.distances(units[some], table["list"][0].as_py(), codes[members]) <= radius + error[members] + 1e-9
            s, m = np.nonzero(near)
            s, m = some[s], members[m]
            linked = (nodes[s] != nodes[m]) & ((units[s] * units[m]).sum(axis=1) >= similarity)
            left.append(s[linked])
            right.append(m[linked])
        left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        # A member that searches the other's list counts the link there; for all others it is counted here.
        home, searched = table["home"].to_numpy().astype(np.int64), table["searched"].to_pylist()
        both = np.repeat(np.arange(len(side)), [len(x) // 4 for x in searched]) * len(model.centres) + np.frombuffer(b"".join(searched), np.int32)
        once = ~np.isin(right * len(model.centres) + home[left], both)
        links = (np.bincount(left, weights=copies[right], minlength=len(side))
                 + np.bincount(right[once], weights=copies[left[once]], minlength=len(side))).astype(np.int64)
        touched = np.union1d(left, right)
        roots = _roots(left, right, len(side))[touched]
        return pa.table({"a": nodes[touched], "b": nodes[roots], "links": links[touched]})

    found = stored(pairs.groupBy("list", "members", "searchers").applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    counted = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    nodes = (classes.join(counted, classes["node"] == counted["a"], "left").drop("a").join(groups, "node", "left")
             .select("vector", "node", "copies", "links", "component"))
    # Rows of unusable vectors stand alone, however many share the same value.
    usable = F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    joined = rows.where(usable).join(nodes, "vector").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
