"""Token counts of greedy word pieces, by a linear longest-match automaton.

Greedy tokenizers take, again and again, the longest piece of the vocabulary that the rest of the
word starts with. Done naively, a word is read several times. Here the vocabulary's trie has a
failure link for every node: where the match cannot go on, the link leads to the node for what
remains after the longest pieces are taken off, and the number of pieces taken off is stored with
it. Each character is read once, and no piece is ever built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import with_fields, words

WORD_START = b" "
REMEMBERED_WORDS = 300_000


def read_pieces(path: str) -> list[bytes]:
    """The byte strings of a rank file: one base64 text and one number to a line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


class PieceCounter:
    """Counts the pieces of words. Word pieces at the start of a word begin with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        parents, last, is_piece = [-1], [0], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                at = node << 8 | byte
                if at not in self.next:
                    self.next[at] = len(parents)
                    parents.append(node)
                    last.append(byte)
                    is_piece.append(False)
                node = self.next[at]
            is_piece[node] = node > 0
        #: Where matching goes on after a node's longest pieces; -1 if its text cannot be divided.
        self.link = [-1] * len(parents)
        #: How many pieces are taken off on the way there.
        self.popped = [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if is_piece[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            at, taken = self.link[parents[node]], self.popped[parents[node]]
            while at >= 0 and (at << 8 | last[node]) not in self.next:
                taken += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.next[at << 8 | last[node]], taken

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary cannot spell counts as one."""
        node, total = 0, 0
        follow, link, popped = self.next.get, self.link, self.popped
        for byte in word:
            while (to := follow(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = to
        while node > 0:
            total += popped[node]
            node = link[node]
        return 1 if node < 0 else total


def count_tokens(df: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``n_tokens`` of the text, which is divided at white space.

    Null and empty texts have none. Columns of these names are replaced. Counts of recent words
    are remembered, up to a fixed number, since most words of a text are frequent ones."""

    @F.arrow_udf("struct<n_words:long,n_tokens:long>")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, known = PieceCounter(pieces), {}
        for batch in texts:
            n_words, n_tokens = [], []
            for value in batch:
                found = words(value.as_py())
                total = 0
                for w in found:
                    n = known.get(w)
                    if n is None:
                        n = counter.count(WORD_START + w)
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        if len(w) < 100:
                            known[w] = n
                    total += n
                n_words.append(len(found))
                n_tokens.append(total)
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["n_words", "n_tokens"])

    return with_fields(df, counts(F.col(text).cast("binary")), ["n_words", "n_tokens"])
