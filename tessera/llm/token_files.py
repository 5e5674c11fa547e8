"""Token ids of documents as ORC tables that can be read by stripe and by document.

:func:`write` encodes every document and stores it in ascending ``doc_id`` order, one
sorted range of ids per file.  ORC packs the ids with its integer run-length encoding,
and every stripe carries row indexes and a Bloom filter on ``doc_id``.  So
:func:`read` spreads over tasks stripe by stripe, and :func:`find` skips the files,
stripes and row groups that cannot hold the documents asked for.

Files know nothing of each other: a row stores its file's place in the order and the
ids before it in that file.  A document's position in the whole corpus is that plus
the sizes of earlier files, which :func:`read` sums from two narrow columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import WHITE

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000
#: Bytes of text that a task encodes together.
BATCH_BYTES = 4 << 20
#: Ids after which a task passes on what it has encoded.
BATCH_IDS = 1 << 20
REMEMBERED_PIECES = 300_000
REMEMBERED_BYTES = 32 << 20
#: Pieces that the tokenizer's model encodes as one text.
RUN_PIECES = 100
#: A byte of no text, so no token joins it to its neighbours.
GAP = 0xFF
#: Marks the end of a piece; texts that hold it are encoded by the tokenizer itself.
CUT = "\x01"
SPACES = WHITE.encode().decode("unicode_escape")
#: A space after white space that does not begin a word.
SPACE_IN_RUN = rf"[{SPACES}] (?:[{SPACES}]|\z)"
#: The last white space before a word is no part of the run before it.
RUN_BEFORE_WORD = rf"([{SPACES}]+)([{SPACES}][^{SPACES}])"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}{CUT}]+|[{SPACES}]+"
#: How byte-level vocabularies write bytes: printable ones of Latin-1 as themselves, the
#: others as the characters from U+0100 on, in order.
PLAIN = [b for b in range(256) if chr(b).isprintable() and b != 32]
SHOWN = {b: chr(b) for b in PLAIN} | {
    b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in PLAIN)}
CHARACTERS = np.array([ord(SHOWN[b]) for b in range(256)], "<u4")


def _lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


class Encoder:
    """Token ids of whole texts by a byte-level BPE tokenizer, each different piece encoded once.

    No piece spans two words, and a space belongs to the word after it unless it ends a
    run of white space.  So texts are cut at their spaces, their different words into pieces, and
    the tokenizer's model encodes the different pieces, many at a time.  Recent pieces are remembered.
    The tokenizer itself encodes texts that hold one of its special texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = Tokenizer(self.tokenizer.model)
        self.gap = self.tokenizer.token_to_id(SHOWN[GAP])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _merged(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of pieces by the tokenizer's model."""
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64)
        joined = np.insert(np.frombuffer("".join(pieces.to_numpy(False)).encode(), np.uint8), ends, GAP)
        shown = CHARACTERS[joined].tobytes().decode("utf-32-le")
        cuts = [0, *(ends + np.arange(1, len(ends) + 1))[RUN_PIECES - 1:-1:RUN_PIECES].tolist(), len(shown)]
        # One call for each run: an encoding takes far more memory than its ids.
        ids = np.concatenate([np.array(self.model.encode_batch_fast([shown[a:b]])[0].ids, np.int32)
                              for a, b in zip(cuts, cuts[1:])])
        gaps = np.flatnonzero(ids == self.gap)
        return _lists(np.delete(ids, gaps), np.concatenate([[0], gaps - np.arange(len(gaps))]))

    def _pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of different pieces, remembered or new."""
        if len(self.known) > REMEMBERED_PIECES or self.known.nbytes > REMEMBERED_BYTES:
            self._forget()
        place = pc.index_in(pieces, self.known)
        new = pieces.filter(place.is_null())
        if len(new):
            place = pc.replace_with_mask(place, place.is_null(), pa.array(
                np.arange(len(self.known), len(self.known) + len(new)), pa.int32()))
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, self._merged(new)])
        return self.known_ids.take(place)

    def _stretches(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of texts without special texts."""
        marked = pc.replace_substring_regex(texts, RUN_BEFORE_WORD, rf"\1{CUT}\2")
        cut = pc.split_pattern(pc.replace_substring_regex(marked, PIECES, rf"\0{CUT}"), CUT)
        pieces = cut.values.dictionary_encode()
        ids = self._pieces(pieces.dictionary).take(pieces.indices)
        return _lists(ids.values, ids.offsets.to_numpy()[cut.offsets.to_numpy()])

    def ids(self, text: str) -> bytes:
        """The ids of one text, 32 bits each."""
        return self.encode(pa.array([text])).values.to_numpy().tobytes()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text."""
        special = pc.match_substring(texts, CUT)
        for text in self.special:
            special = pc.or_(special, pc.match_substring(texts, text))
        whole = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(special).to_pylist()]
        texts = pc.if_else(special, "", texts)
        uncut = pc.match_substring_regex(texts, SPACE_IN_RUN)
        cut = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        bounds = cut.offsets.to_numpy()
        words = cut.values.dictionary_encode()
        # A text begins with a word that follows no space, or is not cut at all.
        begins = pc.if_else(uncut, texts, cut.values.take(cut.offsets[:-1]))
        spaced = pc.binary_join_element_wise("", words.dictionary, " ")
        ids = pa.concat_arrays([self._stretches(pa.concat_arrays([spaced, begins])), pa.array(whole, pa.list_(pa.int32()))])
        index = words.indices.to_numpy().copy()
        index[bounds[:-1]] = np.arange(len(spaced), len(spaced) + len(texts))
        index[bounds[:-1][special.to_numpy(False)]] = np.arange(len(ids) - len(whole), len(ids))
        found = ids.take(pa.array(index))
        return _lists(found.values, found.offsets.to_numpy()[bounds])


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _runs(sizes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Where runs of items of about ``size`` together begin and end."""
    run = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    return zip(cuts, cuts[1:])


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int,
          stripe_bytes: int = STRIPE_BYTES, index_rows: int = INDEX_ROWS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Every text is encoded whole and followed by ``end_id``; a NULL or empty text is that id
    alone.  Rows are stored by ascending ``doc_id``, NULL first, and rows that share one by a hash
    of their text; repeated rows are all kept.  Other columns are ignored, and an
    empty table gives a table without rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("file", pa.int32()), ("before", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(vocabulary), 0
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for first, last in _runs(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
                coded = encoder.encode(texts.slice(first, last - first).cast(pa.string()))
                bounds = coded.offsets.to_numpy()
                ids = np.insert(coded.values.to_numpy(), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                rows = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), batch.column(2).slice(first, last - first),
                    pa.array(before + bounds[:-1], pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                    _lists(ids, bounds)], schema=schema)
                before += len(ids)
                for a, b in _runs(np.diff(bounds), BATCH_IDS):
                    yield rows.slice(a, b - a)

    # Sorting moves texts, not ids: a range sort runs its input twice, once for a sample of the keys.
    order = ["doc_id", "tie"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text", F.spark_partition_id().alias("file"))
     .mapInArrow(encoded, "doc_id long, file int, before long, n_tokens long, ids array<int>")
     .write.option("orc.stripe.size", stripe_bytes).option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", "doc_id").orc(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id.
    """
    stored = spark.read.orc(path)
    sizes = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    starts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("file_start"))
    return stored.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def find(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``(doc_id, ids)`` of the named documents, reading only row groups that may hold them."""
    return spark.read.orc(path).where(F.col("doc_id").isin(*doc_ids)).select("doc_id", "ids")


def checksum(ids: Column) -> Column:
    """The unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("long")
    def crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets, flat = batch.offsets.to_pylist(), batch.values.to_numpy().astype("<u4")
            yield pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())
    return crc32(ids)
