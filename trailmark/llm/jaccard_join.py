"""Similarity join of documents by their sets of word shingles.

Two documents are linked if the Jaccard similarity of their sets reaches a threshold. Each set is sorted by
hash. If two sets differ in few shingles, then some ``n`` shingles that follow each other in one also follow
each other in the other, and the first such run stands near the start of both: the more shingles a run has,
the longer the prefix that must hold one. So every document begins with a short prefix and short runs. For
those whose runs also occur elsewhere, and which would have to be compared with others, the prefix is
lengthened, and more shingles must be shared in turn. That leaves hardly any documents but true near copies
to be verified, although no shingle's frequency has to be known.

Documents that still share a run, directly or through others, come together once with their whole sets. A
large group is cut into blocks, and every two blocks are compared in a task of their own. Of the pairs that
reach the threshold only as many are returned as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.components import connected_components
from trailmark.llm.text import stored, words

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Bytes kept of each shingle's hash.
WIDTH = 5
#: Bytes of sets in one block of a group.
BLOCK = 2 << 20
#: Keys that hold more than one row in so many are dealt out to several tasks. There can't be more of them.
SHARE = 10_000
SALTS = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words in lower case (A-Z); a shorter text is one run."""
    found = words(text and text.lower())
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * ODD[0] + hashes[k:k + len(total)] * ODD[1] + ODD[2])
    return np.unique(total)


def packed(hashes: np.ndarray) -> np.ndarray:
    """The distinct values of the hashes' first bytes, in order."""
    return np.unique(hashes >> np.uint64(64 - 8 * WIDTH))


def to_bytes(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes()


def from_bytes(blob: bytes) -> np.ndarray:
    wide = np.zeros((len(blob) // WIDTH, 8), np.uint8)
    wide[:, :WIDTH] = np.frombuffer(blob, np.uint8).reshape(-1, WIDTH)
    return wide.view("<u8").ravel()


def run_lengths(percent: int) -> tuple[int, int, int]:
    """Shingles in the runs of the first prefix, and of the lengthened one for small and for other sets."""
    longest = max(1, 80 // (100 - percent))
    return max(1, 3 * longest // 8), max(1, longest // 2), longest


def least_size(run: int, percent: int) -> int:
    """Sets from this size on have a common run with every other set that reaches the threshold."""
    return -(-100 * run // (100 - run * (100 - percent)))


def run_keys(values: np.ndarray, run: int, percent: int) -> np.ndarray:
    """Keys of the runs in a set's prefix.

    Take two sets r and s with a and b shingles of their own. Each of these breaks at most ``run - 1`` runs of
    common shingles, so of the first (a + b)(run - 1) + 1 of them one is whole, and in r at most a other
    shingles come before it. With the threshold t, a + t b <= (1 - t)|r|, so it starts among the first
    run (1 - t)|r| + 1 places, as long as run <= 1 / (1 - t)."""
    count = min(run * (100 - percent) * len(values) // 100 + 1, len(values) - run + 1)
    keys = np.full(max(count, 0), run, np.uint64)
    for k in range(run):
        keys = mixed(keys * ODD[0] + values[k:k + len(keys)] * ODD[1] + ODD[2])
    return keys


def first_keys(values: np.ndarray, percent: int) -> np.ndarray:
    return run_keys(values, run_lengths(percent)[0], percent)


def longer_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of longer runs. Small sets have shorter ones, and so have those that could match a small set."""
    _, small, other = run_lengths(percent)
    least = least_size(other, percent)
    keys = []
    if len(values) >= least:
        keys.append(run_keys(values, other, percent))
    if len(values) * percent <= 100 * least:
        keys.append(run_keys(values, small, percent))
    return np.unique(np.concatenate(keys))


def keyed(sets: DataFrame, make, percent: int) -> DataFrame:
    """(key, node) for each set in columns ``node`` and ``shingles``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                keys = [make(from_bytes(x.as_py()), percent) for x in batch.column("shingles")]
                nodes = np.repeat(batch.column("node").to_numpy(), [len(x) for x in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes)],
                                                 names=["key", "node"])

    return sets.select("node", "shingles").mapInArrow(deal, "key long, node long")


def met(rows: DataFrame) -> DataFrame:
    """(node, least) for each row whose key also occurs with other nodes; ``least`` is the key's least node.

    Only counts are gathered by key, and what a task counts is added up before it is sent."""
    shared = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most"))
    shared = stored(shared.where("least < most").drop("most"), "shared_keys")
    return join_large(rows, shared, "key", "node").select("node", "least").distinct()


def join_large(rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with a stored table that holds each key once, and in ``n`` how many of the rows have it.

    Keys with more than one row in SHARE, of which there are fewer than SHARE, are known to every task. Their
    rows are dealt out to several tasks by column ``spread``, and their entry in the table is repeated for each."""
    total = table.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > max(total // SHARE, 1000)
    known = F.broadcast(table.where(large).select(key, F.lit(SALTS).alias("salts")))
    rows = rows.join(known, key, "left").withColumn("salt", F.coalesce(F.pmod(F.xxhash64(spread), "salts"), F.lit(0))).drop("salts")
    salts = F.sequence(F.lit(0).cast("long"), F.when(large, SALTS - 1).otherwise(0).cast("long"))
    table = table.withColumn("salt", F.explode(salts))
    return rows.join(table, [key, "salt"], how).drop("salt", "n")


def close_pairs(nodes: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes that connect all those whose sets reach the threshold. If there are two sides, only
    pairs across them are compared."""
    sizes = np.array([len(x) for x in sets], np.int32)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place, owner = (np.cumsum(common) - 1)[place[common[place]]], owner[common[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    left = np.flatnonzero(side == side[0])
    right = np.flatnonzero(side != side[0]) if side.any() and not side.all() else left
    shared = np.zeros((len(left), len(right)), np.int32)
    # Counts of common shingles, some shingles at a time.
    total = int(common.sum())
    width = min(total, max(256, (4 << 20) // len(sets)))
    for start in range(0, total, max(width, 1)):
        a, b = np.searchsorted(place, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], place[a:b] - start] = 1
        shared += (holds[left] @ holds[right].T).astype(np.int32)
    # 100 * shared >= percent * (both sizes - shared), with small numbers only: the matrix is large.
    close = shared >= -(-percent * (sizes[left][:, None] + sizes[right][None]) // (100 + percent))
    # The least node on the left of each on the right, and the other way round, until nothing changes.
    group_left, group_right = left.astype(np.int32), right.astype(np.int32)
    none = np.int32(len(sets))
    while True:
        new_right = np.minimum(group_right, np.where(close, group_left[:, None], none).min(axis=0))
        new_left = np.minimum(group_left, np.where(close, new_right[None], none).min(axis=1))
        if (new_right == group_right).all() and (new_left == group_left).all():
            break
        group_left, group_right = new_left, new_right
    members, groups = np.concatenate([left, right]), np.concatenate([group_left, group_right])
    linked = members != groups
    return nodes[members[linked]], nodes[groups[linked]]


def verified(grouped: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within the groups in column ``component`` of a table of sets."""
    weight = F.octet_length("shingles") + 1000
    sizes = grouped.groupBy("component").agg(F.ceil(F.sum(weight) / BLOCK).cast("int").alias("blocks"))
    rows = grouped.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       (F.col("own") > F.col("other")).alias("side"), "node", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for component, i, j, side, node, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (component, i, j):
                    yield from links(held)
                    at, held = (component, i, j), []
                held.append((node, from_bytes(shingles), side))
        yield from links(held)

    def links(held: list) -> Iterator[pa.RecordBatch]:
        if len(held) > 1:
            nodes, sets, side = zip(*held)
            a, b = close_pairs(np.array(nodes), list(sets), np.array(side), percent)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (rows.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
            .mapInArrow(compare, "a long, b long"))


def group_similar(df: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` (default: all) with ``n_shingles``, the number of distinct runs of ``size``
    words, and ``component_id``, the least key among all documents that can be reached by links, which
    replace columns of the same name.

    Documents are linked if their common shingles are at least ``percent`` (75 to 95) of all that either
    has. A text of fewer words is one shingle. A text without words, or a null one, is linked with none and
    has its own key as component. Rows with equal texts are linked, also if they repeat a key; null keys
    come after all others. Exact up to collisions of 64-bit hashes of whole sets."""
    if not 75 <= percent <= 95:
        raise ValueError("percent must be from 75 to 95")
    results = ["n_shingles", "component_id"]
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in results]
    rows = df.select(*[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)], F.col(key).alias("id"),
                     F.monotonically_increasing_id().alias("row"), F.col(text).cast("binary").alias("shingles"))
    kinds = rows.withColumns({"n_shingles": F.lit(0).cast("long"), "node": F.lit(0).cast("long")}).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                counts, blobs, nodes = [], [], []
                for number, value in zip(batch.column("row").to_pylist(), batch.column("shingles")):
                    hashes = shingle_hashes(value.as_py(), size)
                    counts.append(len(hashes))
                    blobs.append(to_bytes(packed(hashes)))
                    nodes.append(xxhash.xxh3_64_intdigest(hashes.tobytes() or b"%d" % number))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(blobs, pa.binary()), pa.array(counts, pa.int64()),
                     pa.array(np.array(nodes, np.uint64).view(np.int64))], names=[*batch.schema.names, "n_shingles", "node"])

    rows = stored(rows.mapInArrow(measure, kinds), "shingle_sets")
    texts = rows.where("n_shingles > 0")
    # A set this small can't be close to another one: a single shingle more or less is too much.
    large = texts.where(F.col("n_shingles") * (100 - percent) >= percent)
    company = stored(met(keyed(large, first_keys, percent)).select("node").distinct(), "in_company")

    one_each = large.groupBy("node").agg(F.min("row").alias("row")).join(company, "node")
    sets = stored(rows.select("row", "shingles").join(one_each, "row").select("node", "shingles"), "sets_in_company")
    groups = connected_components(met(keyed(sets, longer_keys, percent)).select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = verified(sets.join(groups, "node"), percent)
    linked = connected_components(links)

    rank = F.struct(F.col("id").isNull().alias("no_id"), "id")
    distinct = texts.groupBy("node").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
    member = distinct.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("members"))
    found = member.select("node", "component", "n").join(least.where("members > 1"), "component")
    found = stored(found.select("node", "n", F.lit(True).alias("found"), F.col("first.id").alias("least")), "similar_sets")
    return join_large(rows.drop("shingles"), found, "node", "row", "left").select(
        *[F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)], "n_shingles",
        F.when(F.col("found"), F.col("least")).otherwise(F.col("id")).alias("component_id"))
