"""Line dedup: of lines that are equal or nearly so, anywhere in the corpus, one occurrence stays.

Lines are normalised (case, ASCII digits and signs, and white space don't count) and equal ones reduced to
one. Each distinct line gets a fingerprint of its words and several keys, of which lines with most words
in common share some. Lines with a common key meet, and chains of close fingerprints make up candidate
groups. Then the lines of each group are fetched, once each, and compared word by word. Similar ones make up
connected groups, and of each of these only the first occurrence, by document key and line number, is kept.

The pairs that are passed on connect a group without listing all its pairs, so they never outnumber the lines.
Short lines take part with exact copies only. Texts are never shuffled to find the groups, only hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.components import connected_components
from trailmark.llm.text import stored

NO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Texts are hashed in pieces of about so many characters.
PIECE = 1 << 17
#: A line of more bytes is long even if it has few words, as in scripts that write no spaces.
LONG = 60
#: An odd number whose powers weigh the bytes of a word.
BASE = 0x9E3779B97F4A7C15
#: A table of up to so many hashes is sent to all executors; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Keys of a line, and hash functions in each. Of two lines with an edit similarity of 0.8, at least two
#: thirds of all words are common, so they share a key with a probability of 1 - (1 - (2/3)^4)^16 = 97 %.
BANDS, IN_BAND = 16, 4
#: Lines of more words are compared edit by edit.
MANY_WORDS = 1000
#: Longs of a fingerprint with its keys.
PRINT = 3 + BANDS // 2
#: Fingerprints of lines to compare differ in at most so many of their 64 places. With a fifth of the words
#: replaced, 19 are expected.
RADIUS = 28
#: Groups of more lines are dealt out over several tasks.
PART = 10_000
#: In groups of up to so many lines, each pair is compared at once.
FEW = 12


def normal_words(line: str) -> list[bytes]:
    """The words of a line in lower case; ASCII digits and signs divide them like white space."""
    return line.lower().encode().translate(NO_LETTERS).split()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes with every bit dependent on all bits of the input."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        hashes = (hashes ^ hashes >> np.uint64(33)) * np.uint64(factor)
    return hashes ^ hashes >> np.uint64(33)


#: The hash functions multiply the hash of a word by one of these.
FACTORS = mixed(np.arange(1, BANDS * IN_BAND + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, from the first on."""
    return np.cumprod(np.full(n, base, np.uint64))


INVERSE = pow(BASE, -1, 1 << 64)
#: Powers for all pieces but those that end in a very long word.
POWERS, INVERSE_POWERS = powers_of(BASE, PIECE + 4096), powers_of(INVERSE, PIECE + 4096)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start, and their hashes. Only spaces divide words.

    A word's hash comes from the polynomial of its bytes. All are read off one pass over the text, which
    is done in pieces to bound the memory."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(text):
        end = text.find(b" ", at + PIECE) + 1 or len(text)
        letters = np.frombuffer(text, np.uint8, end - at, at) - np.uint8(32)
        first = np.flatnonzero((letters != 0) & (np.concatenate([[0], letters[:-1]]) == 0))
        if len(first):
            if len(letters) <= len(POWERS):
                powers, inverse = POWERS[:len(letters)], INVERSE_POWERS
            else:
                powers, inverse = powers_of(BASE, len(letters)), powers_of(INVERSE, len(letters))
            hashes.append(mixed(np.add.reduceat(letters * powers, first) * inverse[first]))
            starts.append(first + at)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def least_hashes(flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of word hashes, none empty: ``BANDS`` keys, two to a long, and a fingerprint of three longs.

    Both come from the least values of the run's words under 64 hash functions. Two runs agree in one with
    the share of their words that are common, in whatever order; a word's repeats count as further words.
    A key joins ``IN_BAND`` of these values, the fingerprint has
    three bits of each, one in each long."""
    first = np.cumsum(lengths) - lengths
    flat = flat.view(np.uint64)
    own = flat ^ np.repeat(mixed(~np.arange(len(lengths), dtype=np.uint64)), lengths)  # small numbers stand for words of one letter
    order = np.argsort(own)
    place = np.arange(len(own))
    new = np.diff(own[order], prepend=~own[order[:1]]) != 0
    repeat = np.empty(len(own), np.uint64)
    repeat[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    words = (mixed(flat + repeat * np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((BANDS * IN_BAND, len(lengths)), np.uint32)
    values = np.empty_like(words)
    for k, factor in enumerate(FACTORS):
        np.minimum.reduceat(np.multiply(words, factor, out=values), first, out=least[k])
    keys = np.zeros((BANDS, len(lengths)), np.uint64)
    for k in range(IN_BAND):
        keys = mixed(keys + least[k::IN_BAND] + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
    bits = least >> np.arange(10, 13, dtype=np.uint32)[:, None, None] & np.uint32(1)
    prints = np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1).astype(bool), axis=2, bitorder="little")).view(np.uint64)[..., 0]
    return (keys[::2] << np.uint64(32) | keys[1::2] & np.uint64(0xFFFFFFFF)).T.view(np.int64), prints.T.view(np.int64)


def differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of 64 places the fingerprints in the rows of ``a`` and ``b`` differ."""
    return np.bitwise_count(np.bitwise_or.reduce(a ^ b, axis=1).view(np.uint64))


def measured_lines(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """The lines with a word in some texts: the number of the text and of the line in it, the line's hash,
    and whether it is long; then the fingerprints of the long ones, with their keys.

    A line is long from ``min_words`` words or ``LONG`` bytes. The hash of a short one stands for the
    whole line in lower case, digits and signs included, that of a long one for its words."""
    raw = b"\n".join([t.encode().lower() if t.isascii() else t.lower().encode() for t in texts])  # bytes are quicker
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    starts, hashes = word_hashes(raw.translate(NO_LETTERS))
    lengths = np.diff(np.searchsorted(starts, breaks), prepend=0, append=len(starts))
    in_text = np.array([t.count("\n") + 1 for t in texts], np.int64)
    of_text = np.repeat(np.arange(len(texts)), in_text)
    number = np.arange(len(lengths)) - np.repeat(np.cumsum(in_text) - in_text, in_text)
    long = (lengths > 0) & ((lengths >= min_words) | (np.diff(breaks, prepend=-1, append=len(raw)) > LONG))
    whole = np.zeros(len(lengths), np.uint64)
    short = np.flatnonzero((lengths > 0) & ~long)
    if len(short):
        lines = raw.split(b"\n")
        whole[short] = [xxhash.xxh64_intdigest(lines[k].strip()) for k in short]
    prints = np.empty((0, PRINT), np.int64)
    if long.any():
        hashes, words = hashes[np.repeat(long, lengths)], lengths[long]
        first = np.cumsum(words) - words
        place = (np.arange(len(hashes)) - np.repeat(first, words)).astype(np.uint64)
        whole[long] = np.add.reduceat(mixed(hashes + (place + np.uint64(1)) * np.uint64(BASE)), first)
        keys, prints = least_hashes(hashes, words)
        prints = np.column_stack([prints, keys])
    some = lengths > 0
    return of_text[some], number[some], whole[some].view(np.int64), long[some], prints


def edit_similarity(a: list[bytes], b: list[bytes], least: float) -> float:
    """One minus the words to delete and insert, by the words of both; 0 if that is below ``least``.

    In lines of up to ``MANY_WORDS`` the longest common sequence of words is found with one step for each word:
    the places where it grows are the zeros of one number. In longer ones the number of edits is tried upwards,
    so that close lines are quick at any length."""
    total = len(a) + len(b)
    if 0 < total <= 2 * MANY_WORDS:
        places: dict[bytes, int] = {}
        for k, word in enumerate(a):
            places[word] = places.get(word, 0) | 1 << k
        row = full = (1 << len(a)) - 1
        for word in b:
            found = row & places.get(word, 0)
            row = (row + found | row - found) & full
        edits = total - 2 * (len(a) - row.bit_count())
        return 1 - edits / total if edits <= int((1 - least) * total + 1e-9) else 0.0
    if 2 * sum((Counter(a) & Counter(b)).values()) < least * total - 1e-9:
        return 0.0  # too few words in common, in whatever order
    furthest = {1: 0}
    for edits in range(int((1 - least) * total + 1e-9) + 1):
        for diagonal in range(-edits, edits + 1, 2):
            if diagonal == -edits or (diagonal != edits and furthest[diagonal - 1] < furthest[diagonal + 1]):
                x = furthest[diagonal + 1]
            else:
                x = furthest[diagonal - 1] + 1
            while x < len(a) and x - diagonal < len(b) and a[x] == b[x - diagonal]:
                x += 1
            furthest[diagonal] = x
            if x >= len(a) and x - diagonal >= len(b):
                return 1 - edits / total if total else 1.0
    return 0.0


def line_occurrences(df: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """A row for each line with a word: where it stands (``at``: key, version of the text, and line number),
    its hash, and its fingerprint, which is empty for short lines. Null keys come last."""

    @F.arrow_udf("array<struct<no:int,hash:long,fingerprint:array<long>>>")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found, group, size, first = [], [], 0, 0
            for k, value in enumerate(batch):
                group.append(value.as_py() or "")
                size += len(group[-1])
                if size > PIECE or k == len(batch) - 1:
                    of_text, *figures = measured_lines(group, min_words)
                    found.append((of_text + first, *figures))
                    group, size, first = [], 0, k + 1
            of_text, number, whole, long, prints = map(np.concatenate, zip(*found)) if found else measured_lines([], 1)
            ends = np.searchsorted(of_text, np.arange(len(batch) + 1))
            prints = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long)) * PRINT, pa.int32()), pa.array(prints.ravel()))
            lines = pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(whole), prints],
                                               names=["no", "hash", "fingerprint"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)

    lines = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), measured(F.col(text)).alias("lines"))
    return (lines.select("key", "version", F.inline("lines"))
            .select(F.struct(F.col("key").isNull().alias("no_key"), "key", "version", "no").alias("at"), "hash", "fingerprint"))


def in_parts(rows: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """``rows`` with large groups dealt out over several, so that no task gets more than two parts of one.

    ``sizes`` has the groups of more than ``PART`` rows and their ``n_parts``. Each of their rows goes to one
    new group for every part, and any two rows still meet in one of them."""
    if not sizes.count():
        return rows
    part = F.pmod(F.xxhash64("hash"), F.col("n_parts"))
    pair = F.struct(F.least(part, F.col("other")), F.greatest(part, F.col("other")))
    split = (rows.join(F.broadcast(sizes), group, "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("n_parts", F.lit(1)) - 1))))
    return split.withColumn(group, F.when(F.col("n_parts").isNull(), F.col(group)).otherwise(F.xxhash64(group, pair))).select(*rows.columns)


def parts(rows: DataFrame, group: str) -> DataFrame:
    """The groups of more than ``PART`` rows and into how many parts they go."""
    return stored(rows.groupBy(group).agg(F.ceil(F.count("*") / PART).alias("n_parts")).where("n_parts > 1"), "large_groups")


def close_pairs(rows: np.ndarray) -> np.ndarray:
    """Pairs of hashes that connect all lines with close fingerprints, from rows of key, hash and fingerprint,
    sorted by key.

    In every group of one key, a line that was reached is compared with all that were not, and the close ones
    are reached from it. So the pairs never outnumber the lines, yet lines that a chain of close ones
    connects stay connected. All groups take their steps together."""
    key, code = rows[:, 0], rows[:, 1]
    left, reached, found = np.arange(len(rows)), np.empty(0, np.int64), [np.empty((0, 2), np.int64)]
    while len(left):
        new = np.diff(key[left], prepend=~key[left[:1]]) != 0
        leader = left[new]
        place = np.searchsorted(key[leader], key[reached])
        open_still = key[leader[np.minimum(place, len(leader) - 1)]] == key[reached]
        reached, place = reached[open_still], place[open_still]
        leader[place[::-1]] = reached[::-1]
        of_line = leader[np.cumsum(new) - 1]
        close = (of_line != left) & (differences(rows[of_line, 2:], rows[left, 2:]) <= RADIUS)
        found.append(np.column_stack([code[of_line[close]], code[left[close]]]))
        reached = np.concatenate([reached[leader[place] != reached], left[close]])
        left = left[~close & (of_line != left)]
    return np.concatenate(found)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut anew so that no group of equal values is divided."""
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        column = batch.column(0).to_numpy()
        end = int(np.searchsorted(column, column[-1]))
        if end or (rest and rest[-1].column(0)[-1].as_py() != column[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, end)])
            rest = []
        rest.append(batch.slice(end))
    if rest:
        yield pa.Table.from_batches(rest)


def repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose first column has the same value as another row's; they are sorted by it."""
    last, repeated = [], False
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*last, batch])
        key = rows.column(0).to_numpy()
        same = key[1:] == key[:-1]
        several = np.append(repeated, same)
        several[:-1] |= same
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(several[:-1])).to_batches()
        last, repeated = [batch.slice(len(batch) - 1)], bool(several[-1])
    if repeated:
        yield from last


def close_lines(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of hashes that connect all lines with close fingerprints and a common key.

    Most keys belong to one line only. So the keys are dealt out with no more than the line's hash, and only
    lines that share one are joined with their fingerprints."""
    keys = lines.select("hash", F.explode(F.slice("fingerprint", 4, BANDS // 2)).alias("keys"))
    keys = keys.select(F.explode(F.array(F.shiftrightunsigned("keys", 32), F.col("keys").bitwiseAND(F.lit(0xFFFFFFFF)))).alias("shared"), "hash")
    met = stored(keys.repartition("shared").sortWithinPartitions("shared").mapInArrow(repeated_keys, "shared long, hash long"), "shared_keys")
    prints = lines.select("hash", *[F.get("fingerprint", F.lit(k)).alias(f"part_{k}") for k in range(3)])
    rows = met.join(prints, "hash").select("shared", "hash", "part_0", "part_1", "part_2")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            pairs = close_pairs(np.column_stack([c.to_numpy() for c in table.columns]))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (in_parts(rows, "shared", parts(met, "shared")).repartition("shared").sortWithinPartitions("shared")
            .mapInArrow(links, "a long, b long"))


def alike_groups(lines: list[list[bytes]], similarity: float) -> list[int]:
    """For each line, the number of the first line that a chain of similar ones connects it with.

    Lines that were reached are compared with all that were not. The words that two lines have in common
    are counted for all lines at once; only pairs with enough of them are compared in order."""
    group, left = list(range(len(lines))), np.arange(1, len(lines))
    if len(lines) > FEW:
        numbers: dict[tuple[bytes, int], int] = {}
        ids = []
        for line in lines:
            seen: Counter = Counter()
            for word in line:
                ids.append(numbers.setdefault((word, seen[word]), len(numbers)))
                seen[word] += 1
        ids, lengths = np.array(ids), np.array([len(line) for line in lines])
        ends, marked = np.cumsum(lengths), np.zeros(len(numbers), bool)
        flat, sizes = ids[lengths[0]:], lengths[1:]
    reached = [0]
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            if len(lines) > FEW:
                flat, sizes = flat[sizes[0]:], sizes[1:]
            left = left[1:]
            continue
        one = reached.pop()
        tried = np.ones(len(left), bool)
        if len(lines) > FEW:
            own = ids[ends[one] - lengths[one]:ends[one]]
            marked[own] = True
            common = np.add.reduceat(marked[flat], np.cumsum(sizes) - sizes, dtype=np.int64)
            marked[own] = False
            tried = 2 * common >= similarity * (sizes + lengths[one]) - 1e-9
        joined = np.zeros(len(left), bool)
        for k in np.flatnonzero(tried):
            if edit_similarity(lines[one], lines[left[k]], similarity):
                joined[k] = True
                group[left[k]] = group[one]
                reached.append(int(left[k]))
        if joined.any():
            if len(lines) > FEW:
                flat, sizes = flat[np.repeat(~joined, sizes)], sizes[~joined]
            left = left[~joined]
    return group


def similar_lines(df: DataFrame, lines: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """(node, component) for the hashes of lines that have similar ones; ``lines`` has a row for each distinct
    line, with its first occurrence ``at``."""
    wanted = stored(connected_components(close_lines(lines)).withColumnRenamed("node", "hash").join(lines, "hash")
                    .select("hash", "component", "at.key", "at.version", "at.no"), "lines_to_compare")
    large = parts(wanted, "component")
    small = wanted.count() <= BROADCAST_ROWS
    texts = df.select(F.col(key).alias("own_key"), F.xxhash64(text).alias("own_version"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(wanted) if small else wanted,
                       F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_version") == F.col("version")))
    found = found.select("component", "hash", F.get(F.split("text", "\n"), F.col("no")).alias("line"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups, hashes = table.column(0).to_numpy(), table.column(1).to_numpy()
            a, b = [], []
            bounds = [*np.flatnonzero(np.diff(groups, prepend=~groups[:1]) != 0), len(groups)]
            for start, end in zip(bounds, bounds[1:]):
                own = hashes[start:end]
                near = alike_groups([normal_words(x) for x in table.column(2).slice(start, end - start).to_pylist()], similarity)
                a += own[near].tolist()
                b += own.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    links = in_parts(found, "component", large).repartition("component").sortWithinPartitions("component", "hash").mapInArrow(compared, "a long, b long")
    if large.count():
        return connected_components(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))


def dedup_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """``df`` with the repeated lines taken out of its texts, and ``n_removed_lines``.

    Long lines, of at least ``min_words`` words or 60 bytes, are alike if their edit similarity is at least
    ``similarity``; below 0.8, fewer of them are found. Shorter ones, such as headings and notices, are only alike
    if they are equal but for case and outer white space. Lines without any letter always stay. All rows stay; a text may end up empty. Null texts stay null. Rows that are
    equal in key and text are one document. A column ``n_removed_lines`` is replaced."""
    seen = stored(line_occurrences(df, key, text, min_words), "line_occurrences")
    lines = stored(seen.groupBy("hash").agg(F.min("at").alias("at"), F.first("fingerprint").alias("fingerprint")), "distinct_lines")
    groups = similar_lines(df, lines, key, text, similarity).withColumnRenamed("node", "hash")
    members = lines.join(groups, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    firsts = members.groupBy("component").agg(F.min("at").alias("first"))
    removed = (seen.join(members.select("hash", "component").join(firsts, "component").select("hash", "first"), "hash")
               .where(F.col("at") != F.col("first")).select("at.key", "at.version", "at.no")
               .groupBy(F.col("key").alias("of_key"), F.col("version").alias("of_version"))
               .agg(F.collect_set("no").alias("removed_nos")))
    others = [c for c in df.columns if c.lower() not in (text.lower(), "n_removed_lines")]
    rows = df.select(F.struct(*others, F.lit(0).alias("n_removed_lines")).alias("row"), F.col(key).alias("own_key"), F.col(text).alias("own_text"))
    joined = rows.join(removed, F.col("own_key").eqNullSafe(F.col("of_key"))
                       & (F.xxhash64("own_text") == F.col("of_version")), "left")
    # A lambda variable holds the lines, so that a text is split once and not again for every line.
    left = F.transform(F.array(F.split("own_text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_nos")), lambda i: F.get(lines, i)), "\n"))[0]
    new = {text.lower(): F.when(F.col("removed_nos").isNull(), F.col("own_text")).otherwise(left)}
    columns = [new.get(c.lower(), F.col("row")[c]).alias(c) for c in df.columns if c.lower() != "n_removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("removed_nos"), F.lit(0)).alias("n_removed_lines"))
