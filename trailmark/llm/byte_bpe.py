"""Byte-level BPE: texts to token ids, and ids back to bytes.

Encoding replays the merges over a whole vocabulary of words at once. The distinct words of many
texts are laid out in one sequence of bytes. An inverted index holds, for every rank, the positions
of the pairs that merge to it. The ranks are gone through in order; a merge is applied at all its
positions together and touches only the two new neighbours of each. So the work for a word is done
once however often it occurs.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import with_fields

#: How the vocabulary's publishers divide a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Distinct words that are gathered before the merges are replayed over them.
VOCABULARY_WORDS = 250_000
#: Positions whose first pairs are looked up at once, and ids that are handed on at once.
PIECE = 1 << 18


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids. One base64 text and number a line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class MergeReplay:
    """Applies the merges of a rank table to many words together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {ranks[t[:k]] << 32 | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.end = max(ranks.values()) + 1

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the joined pairs; ``end`` where two tokens don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], self.end)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word.

        The result is as if every word was merged by itself, the lowest rank and the leftmost of
        equal ranks first. Two kinds of words need that order to be kept exactly, and are merged by
        themselves: those where two places of one merge overlap, as in ``aaa``, and those where a
        merge brings up a pair of no higher rank."""
        lengths = np.array([len(w) for w in words], np.int64)
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        n = len(tokens)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = n  # position n stands for "none"
        before[ends - lengths[lengths > 0]] = n
        tokens, after, before = (np.append(x, np.int32(e)) for x, e in ((tokens, -1), (after, n), (before, n)))
        rank_at = np.full(n + 1, self.end, np.int32)
        for start in range(0, n, PIECE):
            inner = start + np.flatnonzero(after[start:min(start + PIECE, n)] < n)
            rank_at[inner] = self.ranks_of(tokens[inner], tokens[inner + 1])
        where: list[list[np.ndarray | int]] = [[] for _ in range(self.end)]
        order = np.flatnonzero(rank_at[:n] < self.end).astype(np.int32)
        order = order[np.argsort(rank_at[order], kind="stable")]
        present, first = np.unique(rank_at[order], return_index=True)
        first_places = {int(r): x for r, x in zip(present, np.split(order, first[1:]))}
        alone = np.zeros(len(words), bool)

        for rank in range(self.end):
            if rank not in first_places and not where[rank]:
                continue
            at = np.array(where[rank], np.int64)
            if rank in first_places:
                at = np.concatenate([first_places[rank], at])
            where[rank] = []
            at = np.unique(at[rank_at[at] == rank])  # others lost a token to an earlier merge
            if not len(at):
                continue
            nxt = after[at]
            overlap = rank_at[nxt] == rank
            if overlap.any():
                alone[word[at[overlap]]] = True
                at = at[~alone[word[at]]]
                nxt = after[at]
            left, right = before[at], after[nxt]
            tokens[at], tokens[nxt] = rank, -1
            after[at], before[right] = right, at
            after[n] = before[n] = n
            rank_at[nxt] = self.end
            for a, b, exists in ((left, at, left < n), (at, right, right < n)):
                new = np.full(len(at), self.end)
                new[exists] = self.ranks_of(tokens[a[exists]], tokens[b[exists]])
                rank_at[a] = new
                rank_at[n] = self.end
                early = new <= rank
                if early.any():
                    alone[word[at[early]]] = True
                later = (new > rank) & (new < self.end)
                for r, p in zip(new[later].tolist(), a[later].tolist()):
                    where[r].append(p)

        starts = np.cumsum(lengths) - lengths
        for k in np.flatnonzero(alone):
            ids = self.encode_alone(words[k])
            own = tokens[starts[k]:starts[k] + lengths[k]]
            own[:] = -1
            own[:len(ids)] = ids
        there = tokens[:n] >= 0
        return tokens[:n][there], np.bincount(word[there], minlength=len(words))

    def encode_alone(self, word: bytes) -> list[int]:
        """The ids of one word, by a queue of its pairs."""
        tokens = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        def rank(p: int) -> int | None:
            q = after[p]
            return self.pairs.get(tokens[p] << 32 | tokens[q]) if q < len(tokens) else None

        queue = [(r, p) for p in range(len(tokens)) if (r := rank(p)) is not None]
        heapq.heapify(queue)
        while queue:
            r, p = heapq.heappop(queue)
            if tokens[p] < 0 or rank(p) != r:
                continue
            q = after[p]
            tokens[p], tokens[q], after[p] = r, -1, after[q]
            if after[p] < len(tokens):
                before[after[p]] = p
            for a in (before[p], p):
                if a >= 0 and (new := rank(a)) is not None:
                    heapq.heappush(queue, (new, a))
        return [t for t in tokens if t >= 0]


def encode_texts(texts: Iterable[pa.Array], ranks: dict[bytes, int]) -> Iterator[pa.ListArray]:
    """The token ids of batches of texts; null texts are empty.

    The lists come in the order of the texts, but in smaller batches: ids take more room than the words they
    are put together from."""
    replay = MergeReplay(ranks)
    split = regex.compile(SPLIT_PATTERN).findall

    def lists(vocabulary: dict[str, int], rows: list[np.ndarray]) -> Iterator[pa.ListArray]:
        flat, counts = replay.encode([w.encode() for w in vocabulary])
        flat, starts = flat.astype(np.int32), np.cumsum(counts) - counts
        values, size = [], 0
        for k, row in enumerate(rows):
            values.append(flat[ragged(starts[row], counts[row])])
            size += len(values[-1])
            if size >= PIECE or k == len(rows) - 1:
                ends = np.cumsum([0, *map(len, values)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
                values, size = [], 0

    for batch in texts:
        rows = []
        vocabulary: dict[str, int] = defaultdict(lambda: len(vocabulary))
        for value in batch:
            rows.append(np.array([vocabulary[w] for w in split(value.as_py() or "")], np.int32))
            if len(vocabulary) >= VOCABULARY_WORDS:
                yield from lists(vocabulary, rows)
                rows = []
                vocabulary.clear()
        yield from lists(vocabulary, rows)


def decode_ids(lists: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes of a batch of id lists; null for null."""
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) if there else None
                     for a, b, there in zip(ends, ends[1:], lists.is_valid().to_pylist())],
                    pa.binary())


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``df`` with the ids of its texts in ``token_ids``, without special tokens.

    Null texts are empty and have no ids. A column of this name is replaced."""

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_texts(texts, ranks)

    return df.withColumn("token_ids", ids(F.col(text)))


def decode(df: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids") -> DataFrame:
    """``df`` with the bytes that the ids stand for in ``decoded``; null for null.

    They are bytes since ids may end inside a character. A column of this name is replaced."""

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: t for t, rank in ranks.items()}
        return (decode_ids(batch, tokens) for batch in batches)

    return df.withColumn("decoded", joined(F.col(token_ids)))


def encode_and_decode(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` and ``decoded``, as ``encode`` and ``decode`` give them, in one pass
    over the texts."""

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: t for t, rank in ranks.items()}
        for ids in encode_texts(texts, ranks):
            yield pa.StructArray.from_arrays([ids, decode_ids(ids, tokens)],
                                             names=["token_ids", "decoded"])

    return with_fields(df, both(F.col(text)), ["token_ids", "decoded"])
