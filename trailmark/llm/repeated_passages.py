"""Exact substring dedup: remove every passage of 50 bytes or more that an earlier document has too.

Sorting all suffixes of a corpus would move each byte many times over. Only a sample of the suffixes is
sorted here, and what holds for the others is derived from it. In every window of 50 bytes the least
hash of a short string marks one position, its anchor. Equal windows have equal anchors at the same
place, so a repeated passage is always sampled in the same way, and about one position in 16 is enough.

1. Neighbouring windows with one anchor form a stretch. Stretches are sorted, outside memory by Spark's
   shuffle, by the string at the anchor, then by a hash of all their bytes. Where an earlier document has
   the whole stretch, all its windows are repeated.
2. Windows of other stretches can only be repeated if their anchor's string is in another document as
   well, together with the bytes before it (for windows that start early) or after it (for the others).
   These few, mostly at the edges of repeated passages, are compared one by one.
3. The repeated windows are cut out of the documents.

Within a batch of documents only the first document of equal stretches is sent on, so a passage that
half of the corpus shares burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import stored, with_fields

PIECE = 1_000_000
PLACE_BITS = np.uint64((1 << 26) - 1)
LAST = (1 << 63) - 1
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Packed, since as many rows are shuffled as there are stretches. ``meet`` has 48 bits of the hash of the
#: string to meet by, then 16 of the hash of all bytes; ``rest`` has 25 more of these, whether the row is
#: settled, the number of windows (6 bits) and the first window (32 bits). ``sides`` is made by ``sides_of``.
ROWS = "meet long, rest long, doc long, version long, sides int"
SETTLED = "doc long, version long, first int, windows int, repeated boolean"
SETTLED_BIT = 1 << 38
SIDE_BITS = 13


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(32)


class Hashes:
    """Hashes of any substrings of some bytes, all at once."""

    def __init__(self, data: np.ndarray):
        table = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
        ones = np.ones(1, np.uint64)
        powers = np.concatenate([ones, np.cumprod(np.full(len(data), BASE))])
        self.inverse = np.concatenate([ones, np.cumprod(np.full(len(data), INVERSE))])
        self.sums = np.concatenate([ones - ones, np.cumsum(table[data] * powers[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def sides_of(hashes: Hashes, at: np.ndarray, first: np.ndarray, count: np.ndarray, size: int, sample: int) -> np.ndarray:
    """What the early and the late windows of each stretch have in common besides the anchor's string.

    A window that starts at least ``half`` bytes before the anchor has those bytes, any other has as many (or one
    more) after the string. Packed: a short hash for the early windows, one for the late ones, and how many are early."""
    half = (size - sample) // 2
    early = np.clip(at - half - first + 1, 0, count)
    before = hashes.of(np.maximum(at - half, 0), at)
    after = hashes.of(at + sample, np.minimum(at + size - half, len(hashes.sums) - 1))
    short = np.uint64(64 - SIDE_BITS)
    before, after = np.where(early > 0, before >> short, 0), np.where(early < count, after >> short, 0)
    return (before.astype(np.int64) | after.astype(np.int64) << SIDE_BITS | early << 2 * SIDE_BITS).astype(np.int32)


def stretches(data: np.ndarray, ends: np.ndarray, size: int, sample: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, hash at the anchor, hash of all bytes and sides of each stretch.
    ``ends`` has, for each byte, the end of the text it is in; windows don't cross it."""
    hashes = Hashes(data)
    starts = np.arange(len(data) - sample + 1)
    strings = hashes.of(starts, starts + sample)
    least = strings & ~PLACE_BITS | starts.astype(np.uint64)  # of equal hashes the first counts
    width, wanted = 1, size - sample + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & PLACE_BITS).astype(np.int64)
    anchor[np.arange(len(anchor)) + size > ends[:len(anchor)]] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    count = np.diff(first, append=len(anchor))
    there = anchor[first] >= 0
    first, count = first[there], count[there]
    at = anchor[first]
    whole = hashes.of(first, first + count + size - 1) + (at - first).astype(np.uint64) * MIX
    return first, count, strings[at], whole, sides_of(hashes, at, first, count, size, sample)


def firsts(*keys: np.ndarray) -> np.ndarray:
    """True where any of the sorted keys differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def after_first(new: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows are of a later document than the first row of their group."""
    return doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]


def to_send(string: np.ndarray, whole: np.ndarray, count: np.ndarray, first: np.ndarray, doc: np.ndarray,
            version: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
    """Rows for ``settle``. Those that an earlier document of this batch has are settled already, and
    dealt out at random."""
    u = np.uint64
    meet = string & ~u(0xFFFF) | whole >> u(48)
    rest = (whole >> u(23) & u((1 << 25) - 1)) << u(39) | count.astype(u) << u(32) | first.astype(u)
    order = np.lexsort((doc, rest >> u(32), meet))
    meet, rest, doc, version, sides = meet[order], rest[order], doc[order], version[order], sides[order]
    settled = after_first(firsts(meet, rest >> u(32)), doc)
    meet = np.where(settled, mixed(rest + doc.view(u)), meet)
    rest = rest | np.where(settled, SETTLED_BIT, 0).astype(u)
    sides = np.where(settled, 0, sides).astype(np.int32)
    return pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in (meet, rest, doc, version)), pa.array(sides)],
                                      names=["meet", "rest", "doc", "version", "sides"])


def in_several(groups: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows are of a group with more than one document."""
    order = np.lexsort((doc, groups))
    groups, doc = groups[order], doc[order]
    starts = np.flatnonzero(firsts(groups))
    ends = np.append(starts, len(groups))[1:]
    found = np.empty(len(groups), bool)
    found[order] = np.repeat(doc[ends - 1] > doc[starts], ends - starts)
    return found


def settle(rows: DataFrame) -> DataFrame:
    """Which stretches an earlier document has, and which windows of the others must be looked at closely."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.empty((5, 0), np.int64)
        for batch in batches:
            both = np.concatenate([left, [c.to_numpy() for c in batch.columns]], axis=1)
            changes = np.flatnonzero(both[0] >> 16 != both[0, -1:] >> 16)
            end = changes[-1] + 1 if len(changes) else 0  # the last string may go on in the next batch
            yield of_whole_groups(*both[:, :end])
            left = both[:, end:]
        yield of_whole_groups(*left)

    def of_whole_groups(meet, rest, doc, version, sides) -> pa.RecordBatch:
        repeated = rest & SETTLED_BIT > 0
        first, windows = rest & (1 << 32) - 1, rest >> 32 & 63
        if len(meet):
            repeated = repeated | after_first(firsts(meet, rest >> 32), doc)
            string = np.cumsum(firsts(meet >> 16)) - 1
            mask = (1 << SIDE_BITS) - 1
            early = sides >> 2 * SIDE_BITS & 63
            close = []
            for there, side in ((early > 0, sides & mask), (early < windows, sides >> SIDE_BITS & mask)):
                rows = np.flatnonzero(there & ~repeated)
                close.append(np.zeros(len(meet), bool))
                close[-1][rows] = in_several((string << SIDE_BITS | side)[rows], doc[rows])
            first = np.where(repeated | close[0], first, first + early)
            windows = np.where(repeated, windows, close[0] * early + close[1] * (windows - early))
        wanted = windows > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[wanted]), pa.array(version[wanted]), pa.array(first[wanted].astype(np.int32)),
             pa.array(windows[wanted].astype(np.int32)), pa.array(repeated[wanted])],
            names=["doc", "version", "first", "windows", "repeated"])

    return (rows.repartition(F.shiftright("meet", 16)).sortWithinPartitions("meet", F.shiftright("rest", 32), "doc")
            .mapInArrow(judge, SETTLED))


def pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts side by side, up to a fixed number of bytes; longer texts in parts that overlap so that every
    window is in one of them. Yields the bytes and, for each, its text's end, row and offset."""
    parts, rows, offsets, total = [], [], [], 0

    def joined():
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths) - lengths
        return (np.frombuffer(b"".join(parts), np.uint8), np.repeat(starts + lengths, lengths), np.repeat(rows, lengths),
                np.arange(lengths.sum()) - np.repeat(starts - offsets, lengths))

    for row, value in enumerate(batch.column("text")):
        text = value.as_py() or b""
        for start in range(0, max(len(text) - size + 1, 0), PIECE):
            part = text[start:start + PIECE + size - 1]
            parts.append(part)
            rows.append(row)
            offsets.append(start)
            total += len(part)
            if total >= PIECE:
                yield joined()
                parts, rows, offsets, total = [], [], [], 0
    if parts:
        yield joined()


def remove_repeated(df: DataFrame, size: int = 50, sample: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``kept``: the text as bytes without those in any window of ``size`` bytes that also
    starts in a document with a smaller key; and ``n_bytes``, ``n_removed`` and ``n_spans``.

    Null texts are empty. Keys are whole numbers; null comes after all others. Documents with equal keys
    don't affect each other, and equal rows all stay. Columns named like a result are replaced.
    ``sample`` is the length of the strings at anchors; ``size - sample`` must be below 63."""
    if not 0 < size - sample < 63:
        raise ValueError("the sampled string must be shorter than the window, by less than 63")
    doc, version = F.coalesce(F.col(key).cast("long"), F.lit(LAST)), F.lit(0).cast("long")
    if df.groupBy(doc.alias("doc")).count().where("count > 1").limit(1).count():
        version = F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0))  # tells texts of one key apart
    texts = df.select(doc.alias("doc"), version.alias("version"), F.col(text).cast("binary").alias("text"))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            found = []
            for data, ends, row, offset in pieces(batch, size):
                first, count, string, whole, sides = stretches(data, ends, size, sample)
                found.append((string, whole, count, offset[first], docs[row[first]], versions[row[first]], sides))
            if found:
                yield to_send(*map(np.concatenate, zip(*found)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            found = []
            for k, (value, ranges) in enumerate(zip(batch.column("text"), batch.column("ranges"))):
                data = np.frombuffer(value.as_py(), np.uint8)
                first, count = ranges.values.field("first").to_numpy(), ranges.values.field("windows").to_numpy()
                at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                for start in np.unique(at // PIECE) * PIECE:
                    own = at[(at >= start) & (at < start + PIECE)] - start
                    low = own.min()
                    own = own - low
                    hashes = Hashes(data[start + low:start + low + own.max() + size])
                    found.append((hashes.of(own, own + size), hashes.of(own, own + size // 2), np.ones_like(own),
                                  own + low + start, np.full(len(own), docs[k]), np.full(len(own), versions[k]), np.zeros_like(own)))
            if found:
                yield to_send(*map(np.concatenate, zip(*found)))

    def by_text(found: DataFrame) -> DataFrame:
        return found.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))

    settled = stored(settle(texts.mapInArrow(sampled, ROWS)), "sampled_passages")
    close = texts.join(by_text(settled.where("NOT repeated")), ["doc", "version"]).dropDuplicates(["doc", "version"])
    compared = stored(settle(close.mapInArrow(windows, ROWS)).where("repeated"), "compared_passages")
    repeated = by_text(settled.where("repeated").unionByName(compared)).toDF("of_doc", "of_version", "ranges")

    @F.arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, windows in zip(texts, ranges):
            data = value.as_py() or b""
            kept, spans = data, 0
            if windows.is_valid:
                first, count = windows.values.field("first").to_numpy(), windows.values.field("windows").to_numpy()
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + count + size - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
            out.append((kept, len(data), len(data) - len(kept), spans))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["kept", "n_bytes", "n_removed", "n_spans"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)], names=names)

    rows = df.select(F.struct(*df.columns).alias("row"), doc.alias("own_doc"), version.alias("own_version"), F.col(text).cast("binary").alias("own_text"))
    joined = rows.join(repeated, (F.col("own_doc") == F.col("of_doc")) & (F.col("own_version") == F.col("of_version")), "left")
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    return with_fields(joined, cut("own_text", "ranges"), results).select(
        *[F.col("row")[c].alias(c) for c in df.columns if c.lower() not in results], *results)
