"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each decided by a majority of its word shingles' hashes, so
similar texts differ in few bits. Fingerprints that differ in at most ``radius`` bits are linked, and
linked documents form groups.

Equal fingerprints are first reduced to one. To find the links, the 64 bits are cut into 8 blocks:
if two fingerprints differ in 2 bits, at least 6 blocks agree. Every fingerprint is dealt out once for
each choice of blocks, so that only those meet that agree in all of them. That leaves few bits free,
which bounds how many different fingerprints can ever meet in one place, however large a group of
near copies is. There, bit planes are compared: plane p holds bit p of all fingerprints side by side,
one exclusive-or updates the distances of 64 pairs, kept in carry-save counters, and a block of 64
pairs is given up once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.components import connected_components
from trailmark.llm.text import stored, words

SEED = 42
BLOCKS = 8
PART = 1 << 15


def fingerprint_of(features: list[bytes]) -> int:
    """64 bits, each set if it is set in over half of the features' hashes; 0 without features."""
    ones = np.zeros(64, np.int64)
    for k in range(0, len(features), PART):
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in features[k:k + PART]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(features)).tobytes(), "big")


def shingles(text: bytes | None, size: int) -> list[bytes]:
    """Runs of ``size`` words in lower case (A-Z), repeats included; a shorter text is one."""
    found = words(text and text.lower())
    if 0 < len(found) < size:
        return [b" ".join(found)]
    return [b" ".join(x) for x in zip(*(found[k:] for k in range(size)))]


def fingerprint(text: Column, size: int) -> Column:
    """The SimHash of a text's word shingles as a signed long; 0 for a text without words."""

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint_of(shingles(t.as_py(), size)) for t in batch],
                                    np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def block_masks(radius: int, blocks: int) -> list[int]:
    """For every choice of ``blocks - radius`` blocks, the mask of their bits as a signed long."""
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row p holds bit p of all values, 64 to a word, the first value in the lowest bit."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return packed(bits.T)


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words, filled up with zeros and one more word."""
    fill = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64 + 64)]
    return np.ascontiguousarray(np.packbits(np.pad(bits, fill), axis=-1, bitorder="little")).view("<u8")


def bit_sliced(values: np.ndarray, radius: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function of sorted positions and a distance: those of the positions whose value differs in at
    most ``radius`` bits from the value that many places on."""
    planes = bit_planes(values)
    last = planes.shape[1] - 1
    levels = max(1, radius.bit_length())
    # The counters start so high that they overflow when the radius is exceeded.
    start = (1 << levels) - 1 - radius

    def close(positions: np.ndarray, distance: int) -> np.ndarray:
        word = positions >> 6
        first = np.flatnonzero(np.diff(word, prepend=-1))
        block = word[first]
        asked = np.bitwise_or.reduceat(np.uint64(1) << (positions & 63).astype(np.uint64), first)
        skip, shift = divmod(distance, 64)
        counters = [np.full(len(block), (1 << 64) - 1 if start >> k & 1 else 0, np.uint64) for k in range(levels)]
        for p, plane in enumerate(planes):
            other = plane[np.minimum(block + skip, last)] >> np.uint64(shift)
            if shift:
                other = other | plane[np.minimum(block + skip + 1, last)] << np.uint64(64 - shift)
            carry = plane[block] ^ other
            for k in range(levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            asked = asked & ~carry
            if p % 8 == 7:
                left = asked != 0
                if not left.all():
                    block, asked, counters = block[left], asked[left], [c[left] for c in counters]
                if not len(block):
                    return block
        lane = np.unpackbits(asked.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(lane)
        return block[at] * 64 + bit

    return close


def one_by_one(values: np.ndarray, radius: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """The same as ``bit_sliced``, by counting the bits of each pair; better where few positions are
    asked for."""
    return lambda positions, distance: positions[
        np.bitwise_count(values[positions] ^ values[positions + distance]) <= radius]


def spanning_links(values: np.ndarray, groups: np.ndarray, radius: int, compare=bit_sliced) -> list[tuple[int, int]]:
    """Enough pairs of positions to connect all values of a group that are linked, directly or not.

    ``groups`` is sorted. Each distance between positions is looked at for all groups together."""
    root = np.arange(len(values))
    close = compare(values, radius)
    found = []

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    distance, positions = 1, np.arange(len(values))
    while True:
        positions = positions[positions + distance < len(values)]
        positions = positions[groups[positions] == groups[positions + distance]]
        if not len(positions):
            return found
        asked = positions[root[positions] != root[positions + distance]]
        at = close(asked, distance) if len(asked) else asked
        for i in at.tolist():
            a, b = top(i), top(i + distance)
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, i + distance))
        if len(at):
            while (root[root] != root).any():
                root = root[root]
        distance += 1


def fingerprint_links(fingerprints: DataFrame, radius: int, blocks: int = BLOCKS, compare=bit_sliced) -> DataFrame:
    """Links (a, b) that connect the distinct longs in column ``fingerprint`` wherever they differ in
    at most ``radius`` bits. Of a closely linked group only as many as connect it are returned. More
    blocks mean more rows to deal out and fewer comparisons."""
    if not 0 <= radius < blocks:
        raise ValueError(f"the radius must be from 0 to {blocks - 1}")
    dealt = fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, block_masks(radius, blocks))))
                                .alias("choice", "mask"))
    dealt = dealt.select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(k).to_numpy() for k in range(3)])
            rows = np.concatenate([rest, rows])
            last = np.flatnonzero((rows[:, :2] != rows[-1:, :2]).any(axis=1))
            end = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            yield within(rows[:end])
            rest = rows[end:]
        yield within(rest)

    def within(rows: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        group = np.cumsum(new)
        several = np.bincount(group, minlength=1)[group] > 1
        values = rows[several, 2]
        pairs = np.array(spanning_links(values.view(np.uint64), group[several], radius, compare), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(values[pairs[:, 0]]), pa.array(values[pairs[:, 1]])],
                                          names=["a", "b"])

    # Sorted by the shared bits first: they decide nearly every comparison of two rows.
    return (dealt.repartition("choice", "shared").sortWithinPartitions("shared", "choice")
            .mapInArrow(links, "a long, b long"))


def group_near_duplicates(df: DataFrame, size: int = 3, radius: int = 2, key: str = "doc_id",
                          text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The rows of ``df``, with the columns in ``carry`` (default: all), ``fingerprint`` (16 hex
    digits), ``component_id`` (the least key in the row's group) and ``is_first``, true for one row of
    each group, which has that key.

    Texts without a word, null ones too, have fingerprint zero and are linked like others. Rows with
    equal or null keys all stay; a null key comes after all others. Columns named like a result are
    replaced."""
    results = ["fingerprint", "component_id", "is_first"]
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in results]
    rows = df.select(*[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)], F.col(key).alias("id"),
                     fingerprint(F.col(text), size).alias("fingerprint"),
                     F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "fingerprints")  # row numbers are fixed from here on

    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    distinct = rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    group = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = (distinct.join(group, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    found = members.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return rows.join(found, "fingerprint").select(
        *[F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)],
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("is_first"))
