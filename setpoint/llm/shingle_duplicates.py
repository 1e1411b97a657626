"""Near-duplicate documents by the overlap of their word shingles.

Documents that may be similar are brought together by banded min-hashes, and a
T-occurrence search over the inverted lists of their shingles decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.text_batches import map_texts
from setpoint.operators.graph import connected_components
from setpoint.session import sent_if_short, stored

SHINGLE_WORDS = 5
PERCENT = 75
# Two documents at 75 % meet in a band with probability 0.75**4, so 64 bands miss a pair in 4e10.
# They share 20 bands on average, and fewer than SHARED_BANDS once in 8e7.
BANDS, ROWS, SHARED_BANDS = 64, 4, 3
BLOCK_SETS, BLOCK_QUERIES = 1000, 2000
TILE, CELL_ROWS, PAIRS_AT_ONCE = 2000, 20_000, 100_000
PROBES_AT_ONCE = 1_000_000
_DRAW = np.random.default_rng(75)
_FACTORS = (_DRAW.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text of fewer than SHINGLE_WORDS words is one shingle, one without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for start in range(width):
        shingles = _mix(shingles) + hashes[start:start + count]
    shingles = np.sort(_mix(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, equal for two sets whose smallest hashes agree in all rows of the band."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(BANDS * ROWS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(low), 1024):
        np.minimum(smallest, (low[start:start + 1024] * _FACTORS).min(axis=1), out=smallest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in smallest.astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = _mix(keys) + row
    return _mix(keys).view(np.int64)


def _signatures(texts: list[str | None]) -> dict[str, pa.Array]:
    """The size of each text's shingle set, a digest of the set (NULL if it is empty) and its band keys."""
    sets = [shingle_set(text) for text in texts]
    nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
    return {
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "node": pa.array(nodes, pa.int64()),
        "keys": pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
    }


def _packed_sets(texts: list[str | None]) -> dict[str, pa.Array]:
    return {"shingles": pa.array([shingle_set(text).tobytes() for text in texts], pa.binary())}


class InvertedLists:
    """For every shingle of a block of sets, the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, shingles))
        self.owners = owners[order]
        self.shingles, self.starts, ranks = np.unique(shingles[order], return_index=True, return_inverse=True)
        self.ends = np.append(self.starts[1:], len(order))
        # One sorted number per posting, so that a single binary search covers many lists and sets.
        self.postings = ranks * len(sets) + self.owners

    def _probe(self, lists: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """In how many of the lists each of the sets occurs, by binary search."""
        counts, step = np.zeros(len(owners), np.int64), max(1, PROBES_AT_ONCE // max(1, len(lists)))
        for start in range(0, len(owners), step):
            sought = lists[:, None] * len(self.sizes) + owners[start:start + step]
            places = np.minimum(np.searchsorted(self.postings, sought), len(self.postings) - 1)
            counts[start:start + step] = (self.postings[places] == sought).sum(axis=0)
        return counts

    def similar(self, query: np.ndarray, percent: int = PERCENT, wanted: np.ndarray | None = None) -> list[int]:
        """The sets whose intersection with ``query`` is at least ``percent`` of the union.

        ``wanted`` says for each set whether it is looked for; by default all are.

        Such a set shares at least T = percent of the query's shingles.  The
        longest lists, fewer than T, are set aside; the others are merged, and a
        set that occurs in them often enough for its size is looked up in the long
        lists by binary search (DivideSkip).
        """
        needed = -(-percent * len(query) // 100)
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        if len(at) < needed:
            return []
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        aside = int(needed / (0.01 * np.log2(lengths.max() + 1) + 1)) if lengths.max() > 1 else 0
        aside = min(aside, needed - 1)
        # Ascending lists keep the binary searches close together.
        short, long = at[:len(at) - aside], np.sort(at[len(at) - aside:])
        listed = np.concatenate([self.owners[i:j] for i, j in zip(self.starts[short], self.ends[short])])
        if wanted is not None:
            listed = listed[wanted[listed]]
        # The stable sort merges the lists, which are in order already; a heap in Python takes far longer.
        owners, times = np.unique(np.sort(listed, kind="stable"), return_counts=True)
        most = np.minimum(times + aside, self.sizes[owners])
        often = 100 * most >= percent * (len(query) + self.sizes[owners] - most)
        owners, shared = owners[often], times[often]
        if not len(owners):
            return []
        shared = shared + self._probe(long, owners)
        return owners[100 * shared >= percent * (len(query) + self.sizes[owners] - shared)].tolist()


def _search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Enough links between the queries and the indexed sets to connect what all their links connect."""
    rows = []
    if len(index) and len(queries):
        nodes, group = index["node"].to_numpy(), np.arange(len(index))
        lists = InvertedLists([np.frombuffer(s, np.uint64) for s in index["shingles"]])
        for node, shingles in zip(queries["node"], queries["shingles"]):
            near = np.array(lists.similar(np.frombuffer(shingles, np.uint64)), int)
            groups, first = np.unique(group[near], return_index=True)
            rows += [(node, nodes[i]) for i in near[first] if nodes[i] != node]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The links (a, b) that a search finds for every a among the sets b it is paired with."""
    blocks = _parts(sets.count(), BLOCK_SETS)
    routed = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(blocks)).alias("block"))
    asked = stored(routed.select("block", F.col("a").alias("node")).distinct(), "shingle-queries")
    # One row per block: how many tasks share its queries.
    parts = asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("parts"))
    asked = asked.join(parts, "block").select("block", "node", F.pmod(F.hash("node"), "parts").alias("part"))
    index = routed.select("block", F.col("b").alias("node")).distinct().join(parts, "block").select(
        "block", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    renamed = sets.select(F.col("node").alias("node"), F.col("shingles").alias("shingles"))
    return index.join(renamed, "node").groupBy("block", "part").cogroup(
        asked.join(sets, "node").groupBy("block", "part")
    ).applyInPandas(_search, "a long, b long")


def _meeting_again(cells: pd.DataFrame) -> pd.DataFrame:
    """The rows of sets that may be similar to one of another component that they meet in the same cell.

    Two such sets share at least SHARED_BANDS bands.  Only the cell of the first of these keeps them.
    """
    cells = cells.sort_values(["key", "tile"], ignore_index=True)
    keys = np.stack(cells["keys"].to_numpy())
    component, wanted = cells["component"].to_numpy(), np.zeros(len(cells), bool)
    for rows in cells.groupby(["key", "tile"], sort=False).indices.values():
        here, members = cells["key"].iat[rows[0]], keys[rows]
        step = max(1, PAIRS_AT_ONCE // len(rows))
        for start in range(0, len(rows), step):
            some = slice(start, start + step)
            equal = members[some, None] == members
            first = np.take_along_axis(members[some], equal.argmax(axis=2), axis=1) == here
            apart = component[rows[some], None] != component[rows]
            wanted[rows] |= (apart & first & (equal.sum(axis=2) >= SHARED_BANDS)).any(axis=0)
    return cells.loc[wanted, ["key", "tile", "node", "component"]]


def _joining_links(block: pd.DataFrame) -> pd.DataFrame:
    """Enough links between the sets of a block to join all components that they link."""
    block = block.drop_duplicates("node", ignore_index=True)
    nodes, group, rows = block["node"].to_numpy(), block["component"].to_numpy(copy=True), []
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    lists = InvertedLists(sets)
    for i, shingles in enumerate(sets):
        # Earlier sets have found their links to this one, and a link within a group joins nothing.
        wanted = group != group[i]
        wanted[:i] = False
        if wanted.any():
            near = np.array(lists.similar(shingles, wanted=wanted), int)
            groups, first = np.unique(group[near], return_index=True)
            rows += [(nodes[i], nodes[j]) for j in near[first]]
            group[np.isin(group, groups)] = group[i]
    return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")


def _between_components(cells: DataFrame, signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join components, among sets that share a band but are in different components.

    ``cells`` has key, node and component.  Large cells are cut into parts, and a
    task gets two parts of a cell at a time.  Tasks return sets or joining links,
    never more than they were given, and no pairs that are merely compared.
    """
    sizes = cells.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("key", "parts")
    part, other = F.pmod(F.hash("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiled = stored(
        cells.join(sizes, "key").select("key", "node", "component", "parts", part.alias("part"), other.alias("other"))
        .select("key", "node", "component", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).cast("int").alias("tile")),
        "shingle-open-bands",
    )
    keys = signed.join(tiled.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("keys").alias("keys"))
    buckets = _parts(tiled.count(), CELL_ROWS)
    near = tiled.join(keys, "node").groupBy(F.pmod(F.xxhash64("key", "tile"), F.lit(buckets))).applyInPandas(
        _meeting_again, "key long, tile int, node long, component long"
    )
    near = stored(near, "shingle-open-sets")
    blocks = _parts(near.count(), BLOCK_SETS)
    placed = near.select("node", "component", F.pmod(F.xxhash64("key", "tile"), F.lit(blocks)).alias("block")).distinct()
    return placed.join(sets, "node").groupBy("block").applyInPandas(_joining_links, "a long, b long")


def _parts(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, digest (of the text), n_shingles, component (NULL without shingles) and component_id per document."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    signed = stored(
        map_texts(texts, lambda: _signatures, "n_shingles long, node long, keys array<long>"),
        "shingle-signatures",
    )
    known = signed.where(F.col("node").isNotNull())
    banded = known.groupBy("node").agg(F.first("keys").alias("keys")).select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    cells = stored(banded.join(shared, "key"), "shingle-bands")

    wanted = known.join(cells.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("digest").alias("digest"))
    wanted = stored(wanted, "shingle-candidates")
    wanted_texts = texts.select("digest", "text").join(sent_if_short(wanted), "digest").groupBy("node").agg(F.first("text").alias("text"))
    sets = stored(map_texts(wanted_texts, lambda: _packed_sets, "shingles binary"), "shingle-sets")
    ends = F.explode(F.array("first", "last"))
    # Sets that share fewer bands with a leader are hardly similar to it; the second search finds the others' links.
    led = cells.select(F.col("node").alias("a"), ends.alias("b")).where("a != b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("bands")
    ).where(F.col("bands") >= SHARED_BANDS).select("a", "b")
    links = stored(_verified(led, sets), "shingle-links")
    groups = connected_components(links).withColumnRenamed("vertex", "node")

    grouped = cells.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    links = stored(links.union(_between_components(grouped, signed, sets)), "shingle-all-links")

    groups = connected_components(links).withColumnRenamed("vertex", "node")
    smallest = known.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    named = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Stored, so that its size is known to the join and the copies of one text can be split over tasks.
    named = stored(smallest.join(named, "component").select("node", "component", "component_id"), "shingle-groups")
    return signed.drop("keys").join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked, directly or through others.

    Two documents link when their sets of distinct shingles share at least
    PERCENT per cent of the union.  Documents with equal sets are searched for
    once.  Each band's documents are first compared with one of them, so a large
    group of copies costs a comparison per copy.  Documents that share a band but
    are in different groups after that are then searched for links between these.

    NULL texts and texts without words have no shingles and link with nothing.
    Rows that repeat a doc_id are documents of their own.  Other columns are
    left out.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    of the document's group.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id; all columns stay.

    Documents without shingles are all kept.  Of rows that repeat both doc_id and text one is kept.
    """
    groups = _grouped(docs)
    smallest = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = groups.where(F.col("component").isNotNull()).groupBy("component").agg(F.min(smallest).alias("kept")).select("kept.*")
    # The same three keys serve the join and the removal of repeated rows, so the texts are shuffled once.
    key = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "_unnamed": F.col("doc_id").isNull()}
    kept = stored(
        first.select("doc_id", "digest").union(groups.where(F.col("component").isNull()).select("doc_id", "digest"))
        .withColumns(key).select(*key, F.col("digest").alias("_digest")).distinct(),
        "documents-kept",
    )
    keyed = docs.withColumns(key | {"_digest": F.xxhash64("text")})
    names = [*key, "_digest"]
    return keyed.join(kept, names, "left_semi").dropDuplicates(names).drop(*names)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
