"""Byte-level BPE: exact encoding by tree reduction, exact counts by prefix tables.

A vocabulary is a :class:`Merges` object, read from a rank file (``.tiktoken``)
or from a tokenizer description (``.json``).  Texts are first cut into pieces by
the split pattern, and BPE runs inside each piece.

Both algorithms rest on one property of BPE: a token sequence is the encoding of
its bytes exactly if every two neighbours are the encoding of *their* bytes
(:meth:`Merges.adjacent`).  So a boundary, once two neighbours fit, is final
whatever lies further away.

* :meth:`Merges.encode` encodes the halves of a piece and joins them.  A join
  re-encodes a window around the seam and doubles it until the window's outer
  tokens fit their neighbours.
* :meth:`Merges.prefix_counts` fills a table with the exact number of tokens of
  every prefix of a piece: the last token of a prefix is the one vocabulary entry
  that ends there and fits the last token of what precedes it.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space, as the inside of a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is cut into pieces: contractions, words, numbers, symbols, white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: White space and the word after it.  No piece spans two chunks and a chunk's
#: pieces do not depend on its surroundings, so a chunk's tokens can be remembered.
CHUNK = re.compile(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LEADING_WHITE = re.compile(rf"[{WHITE}]*")

LEAF_BYTES = 48
REMEMBERED = 500_000
REMEMBERED_CHARS = 40


class Memory(dict):
    """Results by short key, emptied when full so that a task's memory stays bounded."""

    def __init__(self, make, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class Merges:
    """A BPE vocabulary: token ids by their bytes, and the order in which pairs merge."""

    def __init__(self, ids: dict[bytes, int], order: dict[tuple[bytes, bytes], int] | None = None,
                 special: dict[str, int] | None = None):
        """``order`` ranks the pairs that may merge; without it, any two tokens whose
        joined bytes are a token may, lowest id first.  ``special`` texts are one token."""
        self.ids, self.order, self.special = ids, order, special or {}
        self.longest = max(map(len, ids))
        self.bytes_of = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.fits = Memory(lambda pair: self.merge(pair[0] + pair[1]) == [*pair], 1_000_000)

    @classmethod
    def load(cls, path: str) -> "Merges":
        """Read a ``.tiktoken`` rank file, or a byte-level BPE description in ``.json``."""
        if not path.endswith(".json"):
            with open(path, "rb") as lines:
                return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Stored tokens show bytes as printable characters: printable Latin-1 bytes
        # as themselves, the others as the characters from U+0100 on, in order.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        shown = {chr(b): b for b in plain} | {
            chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        raw = lambda token: bytes(map(shown.__getitem__, token))
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        return cls({raw(t): i for t, i in stored["model"]["vocab"].items() if t not in special},
                   {(raw(a), raw(b)): n for n, (a, b) in enumerate(pairs)}, special)

    def rank(self, left: bytes, right: bytes) -> int | None:
        return self.ids.get(left + right) if self.order is None else self.order.get((left, right))

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the best-ranked neighbours, leftmost first, until none can be joined."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        if len(parts) > 4 * LEAF_BYTES:
            return self._merge_long(parts)
        never = len(self.ids) + len(self.order or ())
        rank = (lambda a, b: self.ids.get(a + b, never)) if self.order is None else \
            (lambda a, b: self.order.get((a, b), never))
        ranks = list(map(rank, parts, parts[1:]))
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = rank(parts[i], parts[i + 1])
        return parts

    def _merge_long(self, parts: list[bytes]) -> list[bytes]:
        """The same with a heap of candidate pairs, for long windows."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := self.rank(parts[i], parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] is not left or j >= n or parts[j] is not right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := self.rank(parts[i], parts[after[i]])) is not None:
                    heapq.heappush(heap, (r, i, parts[i], parts[after[i]]))
            if before[i] >= 0 and (r := self.rank(parts[before[i]], parts[i])) is not None:
                heapq.heappush(heap, (r, before[i], parts[before[i]], parts[i]))
        return [p for p in parts if p is not None]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours' joined bytes."""
        if not left or not right or self.fits[left[-1], right[0]]:
            return left + right
        reach = 1
        while True:
            reach *= 2
            head, tail = left[:-reach], right[reach:]
            seam = self.merge(b"".join(left[-reach:] + right[:reach]))
            if (not head or self.fits[head[-1], seam[0]]) and (not tail or self.fits[seam[-1], tail[0]]):
                return head + seam + tail

    def encode(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece, by encoding and joining its halves."""
        if len(piece) <= LEAF_BYTES:
            return [piece] if piece in self.ids else self.merge(piece)
        half = len(piece) // 2
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, concatenated up a tree of halves."""
        if len(ids) <= 4096:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def prefix_counts(self, piece: bytes) -> list[int]:
        """The exact number of tokens of every prefix of one piece, from the empty one on."""
        counts, last = [0], [b""]
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in self.ids and (start == 0 or self.fits[last[start], token]):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts


@lru_cache(maxsize=4)
def _merges(path: str) -> Merges:
    return Merges.load(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, vocabulary: str) -> Column:
    """``array<int>`` of the token ids of a text; a NULL text counts as empty.

    Texts of any length are encoded whole; special texts inside them are plain text.
    """
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = _merges(vocabulary)
        ids = merges.ids
        piece_ids = Memory(lambda piece: array("i", [ids[t] for t in merges.encode(piece.encode())]).tobytes())
        chunk_ids = Memory(lambda chunk: b"".join(map(piece_ids.__getitem__, PIECE.findall(chunk))))
        for batch in batches:
            coded = [b"".join(map(chunk_ids.__getitem__, CHUNK.findall(value.as_py() or "")))
                     for value in batch]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(coded), np.int32)))
    return ids_of(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """``binary``: the bytes that token ids stand for; NULL ids give no bytes."""
    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = _merges(vocabulary)
        for batch in batches:
            offsets, flat = batch.offsets.to_pylist(), batch.values.to_numpy()
            yield pa.array([merges.decode(flat[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.binary())
    return bytes_of(ids)


class TokenCounter:
    """Exact token counts of texts and of their prefixes, without encoding them."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.special = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")") \
            if merges.special else None
        self.of_piece = Memory(lambda piece: merges.prefix_counts(piece.encode())[-1])
        self.of_chunk = Memory(lambda chunk: sum(map(self.of_piece.__getitem__, PIECE.findall(chunk))))

    def chunks(self, text: str) -> Iterator[tuple[str, int]]:
        """Chunks of a text with their token counts; a special text is one token."""
        for n, part in enumerate(self.special.split(text) if self.special else [text]):
            if n % 2:
                yield part, 1
            else:
                found = CHUNK.findall(part)
                yield from zip(found, map(self.of_chunk.__getitem__, found))

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            return sum(n for _, n in self.chunks(text))
        return sum(map(self.of_chunk.__getitem__, CHUNK.findall(text)))

    def prefixes(self, chunk: str) -> list[int]:
        """Token counts of a chunk's first 0, 1, 2, ... characters, read from its pieces' tables."""
        def table(piece: str) -> list[int]:
            if len(piece) <= 3:  # a contraction cut short is no longer one piece
                return [self.count(piece[:k]) for k in range(len(piece) + 1)]
            counts = self.merges.prefix_counts(piece.encode())
            return [counts[at] for at in accumulate((len(c.encode()) for c in piece), initial=0)]
        # White space is one piece as long as no word follows it.
        white = LEADING_WHITE.match(chunk)[0]
        counts, used, at = table(white), 0, 0
        for piece in PIECE.findall(chunk):
            if at + len(piece) <= len(white):
                used += self.of_piece[piece]
            else:
                own = table(piece)
                counts += [used + n for n in own[max(len(white) - at, 0) + 1:]]
                used += own[-1]
            at += len(piece)
        return counts

    def fit(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        used = end = 0
        for chunk, n in self.chunks(text):
            if used + n > budget:
                return end + max(k for k, part in enumerate(self.prefixes(chunk)[:-1]) if used + part <= budget)
            used, end = used + n, end + len(chunk)
        return end


def token_counts(text: Column, vocabulary: str, budget: int) -> Column:
    """``struct<n_tokens: bigint, fit_chars: bigint>`` of a text.

    ``n_tokens`` is the whole text's token count, ``fit_chars`` the length in
    characters of its longest prefix of at most ``budget`` tokens.  Special texts
    are one token each; a NULL text counts as empty.
    """
    @F.arrow_udf("struct<n_tokens: bigint, fit_chars: bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(_merges(vocabulary))
        for batch in batches:
            counts, fits = [], []
            for value in batch:
                value = value.as_py() or ""
                counts.append(n := counter.count(value))
                fits.append(len(value) if n <= budget else counter.fit(value, budget))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(fits, pa.int64())],
                                             ["n_tokens", "fit_chars"])
    return counted(text)
