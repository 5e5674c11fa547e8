"""Packing documents into token sequences of one length by best-fit decreasing.

Tokens of a document longer than a sequence first fill whole sequences.  What is
left of it, and every shorter document, is a piece that stays in one place: the
pieces are placed from the longest to the shortest, each into the open sequence
with the least room that still holds it.  A segment tree over the possible
remaining capacities finds that sequence in logarithmic time.

Every input partition is packed by the task that reads it, so the documents are
neither shuffled nor gathered, and no key can make one task larger than its
partition.  A task keeps lengths and checksums, not tokens, and packs them
whenever ``POOL_PIECES`` have come together.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

POOL_PIECES = 200_000
REMEMBERED_WORDS = 800_000
#: Words of characters that composing leaves alone and that have one lower-case form.
PLAIN_WORD = re.compile("[!-~\u00c0-\u00ff]+")
#: Characters that Python's ``split`` takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Capacities:
    """A segment tree over capacities 0..size that counts the open sequences of each."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, capacity: int, by: int = 1) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def tightest(self, need: int) -> int | None:
        """The smallest capacity of at least ``need`` that an open sequence has."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """For each piece, the sequence it goes to and its offset there."""
    rooms, tree = defaultdict(list), Capacities(size)
    placed, opened = [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        room = tree.tightest(lengths[i])
        if room is None:
            room, sequence, opened = size, opened, opened + 1
        else:
            sequence = rooms[room].pop()
            tree.add(room, -1)
        placed[i] = sequence, size - room
        if room > lengths[i]:
            rooms[room - lengths[i]].append(sequence)
            tree.add(room - lengths[i])
    return placed


def _piece_pattern(path: str) -> regex.Pattern | None:
    """The pattern that cuts words into pieces, if the tokenizer only folds and cuts its words.

    That is: it composes characters, lower-cases them, keeps the matches of one pattern
    and encodes each by itself.  Any other tokenizer gives None.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    folding = [(step["type"], step.get("content")) for step in (spec["normalizer"] or {}).get("normalizers", [])]
    match (spec["pre_tokenizer"] or {}).get("pretokenizers"):
        case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
              {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}] \
                if folding == [("NFC", None), ("Replace", " "), ("Lowercase", None)]:
            return regex.compile(pattern)
    return None


class Pieces(dict):
    """The ids of pieces of words, each encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.as_bytes = {ord(c): "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c))
                         for c in map(chr, range(0xC0, 0x100))}

    def __missing__(self, piece: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(piece.translate(self.as_bytes))]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class WordTokenizer:
    """Token ids of whole texts by a tokenizer whose tokens never span white space.

    A text's ids are those of its words in a row, so the ids of recent words are
    remembered and only new words are encoded.  New words of plain Latin letters, digits
    and signs are cut into pieces here, and the tokenizer's model sees only new pieces;
    the tokenizer itself encodes all others, which takes it four times as long.
    """

    def __init__(self, path: str):
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.pattern = _piece_pattern(path)
        self.pieces = Pieces(self.tokenizer) if self.pattern else {}
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)

    def _learn(self, words: list[str]) -> None:
        others = words
        if self.pattern:
            others, cut, ids_of = [], self.pattern.findall, self.pieces.__getitem__
            for word in words:
                if PLAIN_WORD.fullmatch(word) and not self.added.search(word):
                    self.known[word] = b"".join(map(ids_of, cut(word.lower())))
                else:
                    others.append(word)
        for i in range(0, len(others), 10_000):
            for word, coded in zip(others[i:i + 10_000],
                                   self.tokenizer.encode_batch_fast(others[i:i + 10_000], add_special_tokens=False)):
                self.known[word] = np.array(coded.ids, "<u4").tobytes()

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for remembered in (self.known, self.pieces):
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
        words = [re.split(r"[^\S\x1c-\x1f]+", t) if SEPARATORS.search(t) else t.split() for t in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _slices(texts: list[str], characters: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Runs of texts of about so many characters together."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A NULL or empty
    text is the end token alone.  Repeated rows and NULL ids are packed like any
    other row; an empty table gives no rows.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64())] + [(name, pa.int64()) for name in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, sequence = _tokenizer(tokenizer_file), [], 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, pieces
            whole = [p for p in pieces if p[2] == size]
            part = [p for p in pieces if p[2] < size]
            rows = [(*p, sequence + i, 0) for i, p in enumerate(whole)]
            places = best_fit_decreasing([p[2] for p in part], size)
            rows += [(*p, sequence + len(whole) + s, at) for p, (s, at) in zip(part, places)]
            sequence += len(whole) + 1 + max((s for s, _ in places), default=-1)
            pieces = []
            for i in range(0, len(rows), 20_000):
                columns = list(zip(*rows[i:i + 20_000]))
                columns[5] = [base + s for s in columns[5]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        base = None
        for batch in batches:
            if base is None and batch.num_rows:
                base = batch.column(2)[0].as_py() << 33
            doc_ids = batch.column(0).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in _slices(texts):
                for doc_id, ids in zip(doc_ids[first:last], tokenizer.ids(texts[first:last])):
                    ids += end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start:start + 4 * size]
                        pieces.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            if len(pieces) >= POOL_PIECES:
                yield from close()
        if pieces:
            yield from close()

    return docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task")) \
        .mapInArrow(packed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                            "sequence_id long, offset long")
