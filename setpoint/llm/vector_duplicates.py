"""Near-duplicate embeddings through an inverted file with product quantisation.

Vectors are scaled to length 1, so a cosine of at least t is a distance of at
most sqrt(2 - 2t), the search radius.  Distances from a query to quantised
vectors are added up from tables of its products with the centres.  They are
compared with the radius plus the vector's own quantisation error, and every
list that can hold a vector within the radius is probed, so no link is missed.
Where vectors form no clusters that is most lists, and the comparisons grow with
the square of the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.operators.graph import connected_components
from setpoint.session import stored

MIN_COSINE = 0.9
SAMPLE, MAX_LISTS, CODES, BLOCK, ROWS = 20_000, 1024, 64, 8192, 256
SLACK = 1e-4  # for rounding in the bounds


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre."""
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, started from the first points."""
    centres = points[:k].copy()
    for _ in range(rounds):
        member = _nearest(points, centres)
        counts = np.bincount(member, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, member, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantizer:
    """Coarse list centres and a small codebook for every four dimensions of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.lists = _centres(sample, lists)
        residuals = sample - self.lists[_nearest(sample, self.lists)]
        parts = np.array_split(np.arange(sample.shape[1]), max(1, sample.shape[1] // 4))
        self.parts = [(part, _centres(residuals[:, part], min(CODES, len(sample)))) for part in parts]

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Each vector's list and codes.

        Also the square of its quantised form's length, its distance to that form
        (error) and to the list's centre (distance).
        """
        member = _nearest(vectors, self.lists)
        residuals = vectors - self.lists[member]
        codes = np.stack([_nearest(residuals[:, part], book) for part, book in self.parts], axis=1).astype(np.uint8)
        quantised = self.lists[member]
        for i, (part, book) in enumerate(self.parts):
            quantised[:, part] += book[codes[:, i]]
        return {
            "list": member, "codes": codes, "square": (quantised**2).sum(1),
            "error": np.linalg.norm(vectors - quantised, axis=1), "distance": np.linalg.norm(residuals, axis=1),
        }

    def products(self, queries: np.ndarray, member: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The inner products of quantised vectors (rows), given by list and codes, with whole queries (columns).

        They are sums of entries of one table for the lists and one for each codebook,
        added up for ROWS vectors at a time, which stay in the processor's cache.
        """
        queries = queries.T.astype(np.float32)
        lists = self.lists.astype(np.float32) @ queries
        tables = [book.astype(np.float32) @ queries[part] for part, book in self.parts]
        found = np.empty((len(member), queries.shape[1]), np.float32)
        for start in range(0, len(member), ROWS):
            some = slice(start, start + ROWS)
            found[some] = lists[member[some]]
            for table, column in zip(tables, codes[some].T):
                found[some] += table[column]
        return found

    def probes(self, vectors: np.ndarray, radius: float, farthest: np.ndarray) -> np.ndarray:
        """Which lists (columns) can hold a vector within ``radius`` of each vector (rows).

        ``farthest`` is the distance of each list's farthest member from its
        centre.  A list is left out if its centre is farther away than that plus
        the radius, or if the plane halfway between its centre and the vector's
        nearest one, which no member lies beyond, is farther away than the radius.
        """
        squares = (self.lists**2).sum(1)
        distances = np.maximum((vectors**2).sum(1)[:, None] + squares - 2 * vectors @ self.lists.T, 0)
        own = distances.argmin(axis=1)
        between = np.sqrt(np.maximum(squares[own, None] + squares - 2 * self.lists[own] @ self.lists.T, 0))
        beyond = distances - distances[np.arange(len(own)), own][:, None] > 2 * radius * between + SLACK
        return (np.sqrt(distances) <= radius + farthest + SLACK) & ~beyond


class Blocks:
    """The lists laid end to end and cut into blocks of about BLOCK vectors."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.first, self.last = self.starts // BLOCK, (self.starts + np.maximum(sizes, 1) - 1) // BLOCK

    def of_members(self, member: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The block of each vector, which ``node`` spreads over its list's blocks."""
        return (self.starts[member] + _scattered(node) % self.sizes[member]) // BLOCK

    def of_lists(self, probed: np.ndarray) -> np.ndarray:
        """The blocks that the probed lists lie in."""
        edges = np.zeros(self.last.max() + 2, np.int64)
        np.add.at(edges, self.first[probed], 1)
        np.add.at(edges, self.last[probed] + 1, -1)
        return np.flatnonzero(np.cumsum(edges[:-1]))


def _scattered(node: np.ndarray) -> np.ndarray:
    return ((node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)).astype(np.int64)


def _unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(float)
    # The squares of very small or large numbers do not fit a double; those of shares of the largest one do.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(index: pd.DataFrame, queries: pd.DataFrame, quantizer: Quantizer, min_cosine: float) -> pd.DataFrame:
    """Link the queries to the vectors of one block.

    Returns (a, b, n): per linked query its number of links, and enough of the
    links to keep connected what they connect.
    """
    empty = pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    if index.empty or queries.empty:
        return empty
    radius = np.sqrt(2 - 2 * min_cosine)
    vectors, nodes, copies = _unit_vectors(index["vector"]), index["node"].to_numpy(), index["copies"].to_numpy()
    codes = np.stack([np.frombuffer(c, np.uint8) for c in index["codes"]])
    member = index["list"].to_numpy()
    # |q - x|^2 <= reach^2 for a query q of length 1 is q.x >= (1 + |x|^2 - reach^2) / 2.
    least = ((1 + index["square"] - (radius + index["error"]) ** 2) / 2 - SLACK).to_numpy(np.float32)
    asked, asking = _unit_vectors(queries["vector"]), queries["node"].to_numpy()
    group, rows = np.arange(len(index)), []
    for start in range(0, len(asked), ROWS):
        block = slice(start, start + ROWS)
        close = (quantizer.products(asked[block], member, codes) >= least[:, None]).T
        some = np.flatnonzero(close.any(axis=0))
        linked = close[:, some] & (asked[block] @ vectors[some].T >= min_cosine)
        linked &= asking[block, None] != nodes[some]
        for i in np.flatnonzero(linked.any(axis=1)):
            near = some[linked[i]]
            groups, first = np.unique(group[near], return_index=True)
            node, counts = asking[start + i], np.zeros(len(first), np.int64)
            counts[0] = copies[near].sum()
            rows.append(np.stack([np.full(len(first), node), nodes[near[first]], counts]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return pd.DataFrame(np.concatenate(rows, axis=1).T, columns=["a", "b", "n"]) if rows else empty


def _links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(a, b, n) as in ``_search`` between distinct vectors (node, vector, copies) of one length."""
    count = classes.count()
    sample = classes.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()["vector"]
    quantizer = Quantizer(_unit_vectors(sample), min(MAX_LISTS, len(sample), int(np.ceil(np.sqrt(count)))))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = quantizer.encode(_unit_vectors(batch["vector"]))
            yield batch.assign(**encoded | {"codes": [c.tobytes() for c in encoded["codes"]]})

    columns = "node long, vector array<double>, copies long, list long, codes binary, square double, error double"
    index = stored(classes.mapInPandas(assign, f"{columns}, distance double"), "vector-lists")
    # One row per list, so at most MAX_LISTS.
    lists = index.groupBy("list").agg(F.count(F.lit(1)).alias("size"), F.max("distance").alias("farthest")).toPandas()
    sizes, farthest = np.zeros(len(quantizer.lists), np.int64), np.full(len(quantizer.lists), -np.inf)
    sizes[lists["list"]], farthest[lists["list"]] = lists["size"], lists["farthest"]
    blocks, radius = Blocks(sizes), np.sqrt(2 - 2 * min_cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(block=blocks.of_members(batch["list"].to_numpy(), batch["node"].to_numpy()))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.iloc[start:start + ROWS]
                probed = quantizer.probes(_unit_vectors(some["vector"]), radius, farthest)
                yield some.assign(blocks=[blocks.of_lists(row) for row in probed])

    index = index.drop("distance").mapInPandas(place, f"{columns}, block long")
    asked = stored(
        classes.select("node", "vector").mapInPandas(probe, "node long, vector array<double>, blocks array<long>"),
        "vector-queries",
    )
    # One row per block: how many tasks share its queries.
    parts = asked.select(F.explode("blocks").alias("block")).groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")
    )
    parts = F.broadcast(stored(parts, "vector-blocks"))
    asked = asked.select("node", "vector", F.explode("blocks").alias("block")).join(parts, "block").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int")
    )
    index = index.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return index.drop("parts").groupBy("block", "part").cogroup(
        asked.drop("parts").groupBy("block", "part")
    ).applyInPandas(lambda x, y: _search(x, y, quantizer, min_cosine), "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of at least ``min_cosine``.

    Equal vectors are searched for once and counted as often as they occur.  The
    list centres and codebooks come from a sample of at most SAMPLE distinct
    vectors; every vector is indexed and every vector is a query.  A task holds
    about BLOCK vectors and BLOCK queries.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link
    with nothing, nor do vectors of different lengths with each other.  Rows that
    repeat a vec_id are vectors of their own.  Other columns are left out.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links) and kept (whether that is
    its own).
    """
    embedding = F.col("embedding").cast("array<double>")
    usable = (
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    keys = ["_key1", "_key2"]
    rows = vectors.select("vec_id", embedding.alias("vector")).withColumn("_usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumns({k: F.when(F.col("_usable"), F.xxhash64(F.lit(k), "vector")) for k in keys})
    classes = stored(
        rows.where("_usable").groupBy(*keys).agg(
            F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest")
        ).withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    lengths = [row[0] for row in classes.select(F.size("vector")).distinct().collect()]
    links = classes.sparkSession.createDataFrame([], "a long, b long, n long")
    for length in lengths:
        links = links.union(_links(classes.where(F.size("vector") == length).select("node", "vector", "copies"), min_cosine))
    links = stored(links, "vector-links")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("vertex", "node")
    nodes = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = stored(
        nodes.join(smallest, "component").join(counts, "node", "left")
        .select(*keys, "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "vector-components",
    )
    return rows.join(found, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings repeat another one closely, and which one of each group to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
