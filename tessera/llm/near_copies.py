"""Groups of nearly equal documents, by a similarity join on their word shingles.

The join follows chosen paths. A document is reduced to the smallest shingle hash in each of a
fixed number of ranges. From the root of a tree each node picks one or more ranges, and documents
that agree on the hash there go on together; after a few steps only similar documents still share
a node. Several independent trees let hardly any similar pair slip through. Documents of a node
are compared on their full sets of shingles: first all with the smallest, which settles groups of
thousands of copies in as many comparisons, then those that are still apart with each other. Where
many are still apart, as pages that share a template, paths first go on until few meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import Texts, mixed, shingles, slices, words
from tessera.operators.graph import components
from tessera.operators.skew import flag_hot_split

SHINGLE_WORDS = 5
#: Two documents are linked if they share so many percent of all their shingles.
MIN_PERCENT = 80

RANGES = 256
TREES = 16
STEPS = 4
#: A node with more sets than that outside its largest group of near copies is branched further,
#: unless that group is the larger part: its members would all go on together.
CROWDED = 1000
MORE_STEPS = 12


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, hashed and ascending; a shorter text is one shingle as a whole."""
    found = words(texts, lower=True)
    n = len(texts.offsets) - 1
    n_words = np.bincount(found.text, minlength=n)
    first, hashes = shingles(found.text, found.hash, size)
    text = found.text[first]
    for length in range(1, size):
        own = np.flatnonzero(n_words[found.text] == length)
        first, short = shingles(found.text[own], found.hash[own], length)
        text, hashes = np.append(text, found.text[own][first]), np.append(hashes, short)
    order = np.argsort(text, kind="stable")
    return [np.unique(x) for x in np.split(hashes[order], np.cumsum(np.bincount(text, minlength=n))[:-1])]


def _orders() -> np.ndarray:
    """For each range, all ranges in an order of its own."""
    return np.stack([np.random.default_rng(k).permutation(RANGES) for k in range(RANGES)])


def smallest_in_ranges(sets: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """A row for each set: its smallest hash in each range. An empty range takes that of the first
    other range, in its own order, that has one. The share of equal entries of two rows estimates
    the sets' similarity."""
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets)
    place = np.repeat(np.arange(len(sets)) * RANGES, sizes) + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    out, filled = np.zeros(len(sets) * RANGES, np.uint64), np.zeros(len(sets) * RANGES, bool)
    out[place[first]], filled[place[first]] = hashes[first], True
    empty = np.flatnonzero(~filled)
    taken = out.copy()
    for step in range(RANGES):
        source = empty - empty % RANGES + orders[empty % RANGES, step]
        has = filled[source]
        taken[empty[has]] = out[source[has]]
        empty = empty[~has]
        if not len(empty):
            break
    return taken.reshape(-1, RANGES)


def follow_paths(
    row: np.ndarray, node: np.ndarray, smallest: np.ndarray, branch: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Row of ``smallest`` and node of each path after so many ``steps`` from the given nodes.

    Where rows agree on any range with a chance of ``1 / branch``, one of the ``branch`` ranges
    that a node picks on average keeps them together.
    """
    whole = int(branch)
    for _ in range(steps):
        more = (node >> np.uint64(40)).astype(float) / 2**24 < branch - whole
        others = [mixed(node + np.uint64(k)) for k in range(1, whole)]
        row = np.concatenate([*[row] * whole, row[more]])
        node = mixed(np.concatenate([node, *others, mixed(node[more] + np.uint64(whole))]))
        node = mixed(node ^ smallest[row, (node % np.uint64(RANGES)).astype(np.int64)])
    return row, node


def chosen_paths(smallest: np.ndarray, branch: float, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Row and node for each node, over all trees, that a row of ``smallest`` comes to."""
    n = len(smallest)
    roots = np.tile(mixed(np.arange(1, TREES + 1, dtype=np.uint64)), n)
    return follow_paths(np.repeat(np.arange(n), TREES), roots, smallest, branch, steps)


def sketch(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, nodes`` of each document; the last two are null without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _orders()
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets = shingle_sets(texts, size)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                ids, nodes = np.zeros(len(sets), np.uint64), [None] * len(sets)
                if len(full):
                    own = [sets[k] for k in full]
                    ids[full] = [mixed(s).sum(dtype=np.uint64) for s in own]
                    row, node = chosen_paths(smallest_in_ranges(own, orders), 100 / percent)
                    order = np.argsort(row, kind="stable")
                    for k, x in zip(full, np.split(node[order].view(np.int64), np.cumsum(np.bincount(row))[:-1])):
                        nodes[k] = x
                columns = [
                    batch.column("doc_id").slice(texts.first, len(sets)),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids.view(np.int64), mask=sizes == 0),
                    pa.array(nodes, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "nodes"])

    none = [F.lit(0).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("set_id")]
    schema = documents.select("doc_id", *none, F.lit(None).cast("array<long>").alias("nodes")).schema
    return documents.select("doc_id", "text").mapInArrow(sketched, schema)


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """``set_id, shingles`` of each document that has words."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets = [s for s in shingle_sets(texts, size) if len(s)]
                ids = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                columns = [pa.array(ids), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles"])

    return documents.select("text").mapInArrow(made, "set_id long, shingles array<long>")


def _similar(shared: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (one + other - shared)


def links_to_smallest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, other`` of the sets that are similar to the smallest set of a node they are in."""
    smallest = members.groupBy("node").agg(F.min("set_id").alias("other"))
    pairs = members.join(smallest, "node").where("set_id > other").select("set_id", "other").distinct()
    both = pairs.join(sets, "set_id").join(sets.toDF("other", "other_shingles"), "other")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    return both.where(_similar(shared, F.size("shingles"), F.size("other_shingles"), percent)).select("set_id", "other")


def links_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, block: int = 500) -> DataFrame:
    """``group, other``: groups, of those that share a node, with sets that are similar.

    In each node, the sets outside its largest group are compared with all its sets of other
    groups. Both sides are cut into blocks, so no task holds more than two of them.
    """
    placed = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    shares = placed.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n"))
    nodes = shares.groupBy("node").agg(
        F.sum("n").alias("n"), F.max("n").alias("largest"), F.max_by("group", F.struct("n", "group")).alias("main")
    )
    # Of two sets, the smallest is one, so they have been compared.
    mixed_nodes = nodes.where("n > 2 AND largest < n").select(
        "node", "main", F.ceil(F.col("n") / block).alias("blocks"), F.ceil((F.col("n") - F.col("largest")) / block).alias("queries")
    )
    rows = placed.join(mixed_nodes, "node").withColumn("at", F.abs(F.xxhash64("set_id") % (1 << 40)))

    def dealt(own: str, across: str) -> DataFrame:
        """Each row in a block of its own side, once for each block of the other."""
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)).alias(across)
        asks = F.lit(own == "queries").alias("asks")
        return rows.select("node", "set_id", "group", "main", (F.col("at") % F.col(own)).alias(own), asks, copies)

    cells = dealt("queries", "blocks").where("group <> main").unionByName(dealt("blocks", "queries"))

    def compared(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        group = cell["group"].to_numpy()
        shingles_ = cell["shingles"].combine_chunks()
        sizes = np.diff(shingles_.offsets.to_numpy())
        values = shingles_.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        rest = np.flatnonzero(~asks)
        distinct, place = np.unique(values, return_inverse=True)
        marked = np.zeros(len(distinct), bool)
        begin = starts[rest[0]] if len(rest) else len(values)
        links = set()
        for k in np.flatnonzero(asks) if len(rest) else ():
            own = place[starts[k] : starts[k] + sizes[k]]
            marked[own] = True
            shared = np.add.reduceat(marked[place[begin:]], starts[rest] - begin, dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (sizes[rest] + sizes[k] - shared)
            links.update((group[k], other) for other in group[rest[near]] if other != group[k])
        return pa.table({"group": [int(a) for a, _ in links], "other": [int(b) for _, b in links]}, schema=links_schema)

    def ordered(cell: pa.Table) -> pa.Table:
        return compared(cell.sort_by([("asks", "descending")]))

    links_schema = pa.schema([("group", pa.int64()), ("other", pa.int64())])
    full = cells.join(sets, "set_id").select("node", "blocks", "queries", "asks", "group", "shingles")
    return full.groupBy("node", "blocks", "queries").applyInArrow(ordered, "group long, other long").distinct()


def meetings(nodes: DataFrame) -> DataFrame:
    """``node, n, who`` of each node of ``node, set_id`` with two or more sets; equal ``n, who`` mean equal sets."""
    alike = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who"))
    return alike.where("n > 1")


def members_once(nodes: DataFrame) -> DataFrame:
    """``nodes`` where sets meet. Trees often put the same sets together; once is enough."""
    met = meetings(nodes).groupBy("n", "who").agg(F.min("node").alias("node")).select("node")
    return stored(nodes.join(met, "node"), "nodes")


def crowded_nodes(members: DataFrame, groups: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``node`` of those with more than ``crowded`` sets outside their largest group, and most of all their sets."""
    large = members.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("node")
    placed = members.join(large, "node").join(groups, "set_id", "left")
    shares = placed.groupBy("node", F.coalesce("group", "set_id").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    sizes = shares.groupBy("node").agg(F.sum("n").alias("n"), F.max("n").alias("largest"))
    return sizes.where((F.col("n") - F.col("largest") > crowded) & (F.col("n") > 2 * F.col("largest"))).select("node")


def branched_further(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, set_id`` where the paths of all sets in ``nodes`` lead after more steps."""

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _orders()
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                own = [np.asarray(x.values).view(np.uint64) for x in batch.column("shingles")]
                starts = [np.asarray(x.values).view(np.uint64) for x in batch.column("nodes")]
                row = np.repeat(np.arange(len(own)), [len(x) for x in starts])
                row, node = follow_paths(
                    row, np.concatenate(starts), smallest_in_ranges(own, orders), 100 / percent, MORE_STEPS
                )
                ids = batch.column("set_id").to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids)], names=["node", "set_id"])

    # A set has at most as many nodes as its paths through all trees.
    asked = nodes.groupBy("set_id").agg(F.collect_list("node").alias("nodes")).join(sets, "set_id")
    return asked.select("set_id", "nodes", "shingles").mapInArrow(followed, "node long, set_id long").distinct()


def group_near_copies(
    documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, crowded: int = CROWDED
) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    A document's shingles are its distinct runs of ``size`` words (A-Z lower-cased, split at
    blanks), or all its words if it has fewer. Documents are linked if at least ``percent`` of
    all their shingles are in both; ``component_id`` is the smallest id that links lead to, and
    the document with that id is kept. Null, empty and blank texts have no shingles and no links.
    Rows that repeat a ``doc_id`` are grouped by their own texts; other columns are ignored.
    """
    sketches = stored(sketch(documents, size, percent), "sketches")
    distinct = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("nodes", "doc_id").alias("nodes")
    )
    nodes = distinct.select("set_id", F.explode("nodes").alias("node"))
    members = members_once(nodes)
    compared = members.select("set_id").distinct().join(distinct.select("set_id", "doc_id"), "set_id")
    texts = documents.select("doc_id", "text").join(compared.select("doc_id").distinct(), "doc_id")
    sets = stored(full_sets(texts, size), "shingle-sets")

    near = stored(links_to_smallest(members, sets, percent), "near-copies")
    groups = components(near).toDF("set_id", "group")
    full = stored(crowded_nodes(members, groups, crowded), "crowded-nodes")
    apart = members
    if not full.isEmpty():
        # Every tree that has these sets in one node goes on from there.
        met = meetings(nodes).where(F.col("n") > crowded)
        same = met.join(met.join(full, "node").select("n", "who").distinct(), ["n", "who"]).select("node")
        deeper = members_once(stored(branched_further(nodes.join(same, "node"), sets, percent), "deeper-nodes"))
        groups = components(near.unionByName(links_to_smallest(deeper, sets, percent))).toDF("set_id", "group")
        apart = members.join(full, "node", "left_anti").unionByName(deeper)
    bridges = components(links_between_groups(apart, groups, sets, percent)).toDF("group", "joined")
    linked = members.select("set_id").distinct().join(groups, "set_id", "left")
    linked = linked.withColumn("group", F.coalesce("group", "set_id")).join(bridges, "group", "left")
    linked = linked.select("set_id", F.coalesce("joined", "group").alias("group")).join(compared, "set_id")
    first = linked.groupBy("group").agg(F.min("doc_id").alias("first"))
    firsts = linked.join(first, "group").select("set_id", "first")
    named = distinct.select("set_id", "doc_id").join(firsts, "set_id", "left")
    named = named.select("set_id", F.coalesce("first", "doc_id").alias("component_id"))
    found = flag_hot_split(sketches.select("doc_id", "n_shingles", "set_id"), named, "set_id")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def keep_one_of_each(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near copies, with all its columns.

    Where a ``doc_id`` repeats, each row goes or stays by its own text. Rows without words all stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = group_near_copies(documents.select(key.alias("doc_id"), "text"), size, percent)
    keys = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("key"))
    found = keys.agg(F.bool_and("kept").alias("one_stays"), F.count(F.lit(1)).alias("n"))
    found = stored(found.where("NOT one_stays OR n > 1").select("key", "one_stays"), "near-copies")
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"))
    repeated = rows.join(found.where("one_stays"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(found, "key", "left_anti").unionByName(repeated).select("row.*")


def group_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal stored documents, on shingles of four words."""
    return group_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)
