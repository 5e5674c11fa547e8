"""Toxicity scores from a learned lexicon, misspellings included.

Labelled documents teach a lexicon: words that occur almost only in toxic ones,
and stems that do so with many endings.  It is held as a trie.  A word of a text
is matched by walking the trie together with the word's Levenshtein automaton,
whose states are bit masks, so that one walk finds every term within one edit.

A match alone is not abuse: words around it count as well.  A window on both sides
tells whether further terms stand close by, and a pair of quotation marks around a
few words whether the term is quoted.  A logistic model over these sums gives the score.  Only the lexicon and the model's
weights travel to the tasks, and every text is scored whole where it is read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import Memory
from tessera.session import materialize

WORD = re.compile(r"[^\W_]+")
WINDOW_WORDS = 8
QUOTES = re.compile("[\"“”„«»]")
#: Marks of one kind can form a pair, in either direction: „a“, “a”, «a» and »a«.
QUOTE_KINDS = {"\"": 0, "“": 1, "”": 1, "„": 1, "«": 2, "»": 2}
#: Marks with more words between them are no pair.
QUOTED_WORDS = 32
STEM_LENGTHS = range(4, 9)
FEATURES = 6
#: Tasks among which the labelled sample is dealt, whatever few files it came from.
SAMPLE_TASKS = 24


#: Terms of so many letters are also recognised with one letter changed, added or left out.
MISSPELT_LETTERS = 5


class Trie:
    """A node of the lexicon's trie."""
    __slots__ = ("next", "term", "stem")

    def __init__(self) -> None:
        self.next: dict[str, Trie] = {}
        self.term = 0  # length of the term that ends here, 0 if none does
        self.stem = False


class Lexicon:
    """Terms, and stems that also match every word beginning with them."""

    def __init__(self) -> None:
        self.root, self.size = Trie(), 0
        #: One edit leaves the first or the last half of a term as it is, so a word
        #: that begins and ends with none of these halves needs no search.
        self.heads: set[str] = set()
        self.tails: set[str] = set()
        self.head_sizes: list[int] = []
        self.tail_sizes: list[int] = []

    def add(self, term: str, stem: bool = False) -> None:
        node = self.root
        for letter in term:
            node = node.next.setdefault(letter, Trie())
        node.term, node.stem = len(term), stem
        self.size += 1
        half = len(term) // 2 if len(term) >= MISSPELT_LETTERS else len(term)
        self.heads.add(term[:half])
        self.tails.add(term[half:] or term)
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_sizes = sorted({len(t) for t in self.tails})

    def edits(self, word: str) -> int | None:
        """Edits (0 or 1) between a word and the nearest term, None if none is near enough."""
        for size in self.head_sizes:
            if word[:size] in self.heads:
                return self._walk(word)
        for size in self.tail_sizes:
            if word[-size:] in self.tails:
                return self._walk(word)
        return None

    def _walk(self, word: str) -> int | None:
        """Walk the trie together with the word's Levenshtein automaton.

        Its state is two masks of the word's positions: those reached by the trie's
        letters so far without an edit and with at most one.
        """
        end = 1 << len(word)
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        best, open_nodes = None, [(self.root, 1, 3)]
        while open_nodes:
            node, exact, edited = open_nodes.pop()
            if node.term:
                if exact and (exact & end or node.stem):
                    return 0
                if edited & end and node.term >= MISSPELT_LETTERS:
                    best = 1
            for letter, child in node.next.items():
                at = places.get(letter, 0)
                kept = (exact & at) << 1
                # The letter as it is, left out of the word, changed in it, or followed by one more.
                changed = (edited & at) << 1 | exact | exact << 1 | kept << 1
                if changed:
                    open_nodes.append((child, kept, changed & (2 * end - 1)))
        return best


def quoted_words(text: str) -> set[int]:
    """Places of the words that a pair of quotation marks encloses.

    A mark that only touches what follows opens a quotation, one that only touches what
    precedes it closes one.  Marks without a partner, as for inches, enclose nothing.
    """
    starts = [word.start() for word in WORD.finditer(text)]
    quoted: set[int] = set()
    opened: dict[int, int] = {}
    for mark in QUOTES.finditer(text):
        kind, place = QUOTE_KINDS[mark[0]], bisect_left(starts, mark.start())
        before, after = text[max(mark.start() - 1, 0):mark.start()], text[mark.end():mark.end() + 1]
        touches = bool(before.strip()), bool(after.strip())
        if touches != (False, True) and place - opened.get(kind, -QUOTED_WORDS - 1) <= QUOTED_WORDS:
            quoted.update(range(opened.pop(kind), place))
        elif touches != (True, False) and not before.isalnum():
            opened[kind] = place
    return quoted


class Reader:
    """Turns texts into the sums that the model weighs."""

    def __init__(self, lexicon: Lexicon, harmless: frozenset[str]):
        self.edits = Memory(lambda word: None if word in harmless else lexicon.edits(word))

    def features(self, text: str) -> list[float]:
        """Exact and misspelt terms, those quoted, their share, how close they stand, and 1."""
        words = WORD.findall(text.lower())
        edits = list(map(self.edits.__getitem__, words))
        hits = list(compress(count(), (e is not None for e in edits)))
        if not hits:
            return [0.0] * (FEATURES - 1) + [1.0]
        quoted = quoted_words(text.lower()) if QUOTES.search(text) else ()
        abuse = [i for i in hits if i not in quoted]
        exact = sum(edits[i] == 0 for i in abuse)
        close = sum(b - a <= WINDOW_WORDS for a, b in zip(abuse, abuse[1:]))
        return [np.log1p(exact), np.log1p(len(abuse) - exact), np.log1p(len(hits) - len(abuse)),
                float(np.sqrt(exact / len(words))), np.log1p(close), 1.0]


def _features(text: Column, lexicon: Lexicon, harmless: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(lexicon, harmless)
        for batch in batches:
            yield pa.array([reader.features(t.as_py() or "") for t in batch], pa.list_(pa.float64()))
    return read(text)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    harmless: frozenset[str]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """``double`` from 0 to 1, higher for texts likelier to be toxic; NULL counts as empty."""
        features = _features(text, self.lexicon, self.harmless)
        weighted = F.zip_with(features, F.array(*map(F.lit, map(float, self.weights))), lambda a, b: a * b)
        return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)))


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, none negative but the last."""
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + decay * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1, 2 / (np.abs(step).max() + 1e-12))
        w[:-1] = np.maximum(w[:-1], 0)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, max_terms: int = 500,
          min_documents: int = 4, min_share: float = 0.01, clean_share: float = 0.02) -> ToxicityModel:
    """Learn lexicon and weights from ``labels (doc_id, toxic)`` of ``docs (doc_id, text)``.

    At most ``sample_rows`` labelled documents take part, chosen by a hash of their
    id.  A term is a word of at least ``min_documents`` and ``min_share`` of the toxic
    documents with at most ``clean_share`` of its documents clean; the ``max_terms``
    most frequent stay.  A stem must have eight such words.  A document labelled twice counts as
    toxic if one label says so; rows with NULLs are left out.  Without labels of
    both kinds every text gets their common share as its score.
    """
    chosen = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
                         .repartition(SAMPLE_TASKS), "toxicity-sample")
    words = materialize(
        sample.select("toxic", F.explode(F.array_distinct(
            F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).where("word != ''")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "toxicity-words")
    enough = max(min_documents, min_share * sample.where("toxic = 1").count())
    telling = (F.col("toxic") >= enough) & (F.col("clean") <= clean_share * F.col("toxic"))
    frequent = lambda frame: frame.where(telling) \
        .orderBy(F.desc("toxic"), F.col("word")).limit(max_terms).collect()
    stems = words.select(F.explode(F.array(*[F.substring("word", 1, n) for n in STEM_LENGTHS])).alias("stem"),
                         "word", "toxic", "clean").where("length(word) > length(stem)") \
        .groupBy(F.col("stem").alias("word")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
            F.count_if(F.col("toxic") >= 2).alias("endings")).where("endings >= 8")
    lexicon, support = Lexicon(), {r.word: r.toxic for r in frequent(stems)}
    for stem, toxic in support.items():
        longer = [s for s in support if s.startswith(stem) and len(s) == len(stem) + 1]
        if all(support[s] < 0.9 * toxic for s in longer):  # else the longer one says the same
            lexicon.add(stem, stem=True)
    terms = [r.word for r in frequent(words)]
    for term in terms:
        if lexicon.edits(term) != 0:
            lexicon.add(term)
    # Words of clean documents that happen to lie near a term are no misspellings.
    near = F.arrow_udf(_near(lexicon), "boolean")
    harmless = frozenset(r.word for r in words.where("clean > toxic AND clean > 2")
                         .repartition(SAMPLE_TASKS).where(near("word"))
                         .orderBy(F.desc("clean"), "word").limit(10 * max_terms).collect())
    rows = sample.select(_features(F.col("text"), lexicon, harmless).alias("x"), "toxic").toPandas()
    if rows.empty:
        return ToxicityModel(lexicon, harmless, np.zeros(FEATURES))
    return ToxicityModel(lexicon, harmless, _logistic(np.stack(rows.x), rows.toxic.to_numpy(float)))


def _near(lexicon: Lexicon):
    def near(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in words:
            yield pa.array([lexicon.edits(w.as_py()) is not None for w in batch])
    near.__annotations__ = {"words": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return near
