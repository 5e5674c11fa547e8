"""Main text of web pages from a graphical model over the DOM tree.

Every element and every block of text is a node that is either content or not.
What a node looks like (its tag, the words of its class, id and role, a block's
length and share of links) speaks for one or the other, and a potential between
parent and child makes both likely to agree.  Sum-product messages, first from
the leaves to the root and then back, give each node its exact probability given
the whole page, and the blocks that are more likely content than not are the text.

The weights are counts over labelled pages: pages that mark their main part with
``<article>`` or ``<main>``.  What HTML itself says about its elements, and what
common class names mean, enters as a few hundred counts seen in advance.  So the model also reads
pages whose parts the labelled ones lack, and enough labelled pages overrule it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("""head script style template noscript title svg math iframe object canvas select
textarea button datalist""".split())
#: Elements that a page's head may hold; any other ends a head that was left open.
HEAD_PARTS = frozenset("head base link meta title style script noscript template".split())
#: A class that starts with one of these tells what a part has or lacks, not what it is.
ABOUT_OTHERS = frozenset("has with without no not".split())
#: An element that may stay open until one of these begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "p": BLOCKS}
CONTENT_WORDS = frozenset("article main content post entry story body text".split())
OTHER_WORDS = frozenset("""nav menu footer header aside form ad ads advert advertisement sponsored sponsor
banner promo sidebar comment comments respond reply replies cookie cookies consent notice notices alert
popup modal newsletter subscribe signup share social related recommended breadcrumb breadcrumbs pagination
navigation contentinfo complementary search login widget disclaimer toolbar""".split())
SEEN_BEFORE = 400.0
SMOOTHING = 5.0
#: The most that a name can say, in nats, and that each other look can over a whole page.
NAMED, HINTED = 6.0, 0.3

#: A name that says so many nats decides without the part around it.
TELLING = 1.0
#: What a parent says that says nothing, such as the page as a whole.
NEUTRAL = ((0.5, 0.5), (0.5, 0.5))


class Node:
    __slots__ = ("tag", "parent", "looks", "words", "text", "linked")

    def __init__(self, tag: str, parent: int, looks: list[str], words: set[str]):
        self.tag, self.parent, self.looks, self.words = tag, parent, looks, words
        self.text, self.linked = "", 0


def names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of an element's class, id and role."""
    found = set()
    for name in " ".join(value for key, value in attrs if key in ("class", "id", "role") and value).split():
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in ABOUT_OTHERS:
            found.update(words)
    return found


class Page(HTMLParser):
    """The nodes of a page in document order, parents first; text blocks are leaves."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, ["tag:html"], set())]
        self.open, self.silent, self.links = [0], [], 0
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            share = self.linked / len(text)
            node = Node("#text", self.open[-1], [
                f"size:{min(8, len(text).bit_length())}", f"links:{min(3, int(share * 4))}"], set())
            node.text = text
            self.nodes.append(node)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in HEAD_PARTS:
            self.silent = []
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "body":
            self.silent = []
        if self.silent:
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS or tag in ("html", "body"):
            return
        words = names(attrs)
        if any(self.nodes[i].tag in ("article", "main") for i in self.open):
            # An article's own header holds its title.
            tag = "headline" if tag == "header" else tag
            words = {"headline" if word == "header" else word for word in words}
        self.end_block()
        while tag in CLOSED_BY.get(self.nodes[self.open[-1]].tag, ()):
            self.open.pop()
        self.nodes.append(Node(tag, self.open[-1], [f"tag:{tag}", *(f"word:{w}" for w in sorted(words))], words))
        if tag != "hr":
            self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag):]
            return
        if tag == "a":
            self.links = 0
        if self.silent or tag not in BLOCKS:
            return
        self.end_block()
        if tag == "header" and any(self.nodes[i].tag == "headline" for i in self.open):
            tag = "headline"
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.parts.append(data)
            self.linked += self.links * len(data)


def own_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes a page's own markup calls content; None if it marks no main part."""
    if sum(n.tag == "article" for n in nodes) != 1 and not any(n.tag == "main" for n in nodes):
        return None
    root = "article" if any(n.tag == "article" for n in nodes) else "main"
    content = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        content[i] = node.tag == root or content[node.parent]
        if {node.tag, *node.words} & OTHER_WORDS:
            content[i] = False
    return content


class ContentModel:
    """Log potentials from counts of what nodes of either kind look like."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        counts = Counter(counts)
        for word in CONTENT_WORDS | OTHER_WORDS:
            for look in (f"tag:{word}", f"word:{word}"):
                counts[look, int(word in CONTENT_WORDS)] += SEEN_BEFORE
        for kind, seen in (("part", ((60.0, 12.0), (6.0, 60.0))), ("text", ((60.0, 0.0), (0.0, 60.0)))):
            for parent, numbers in enumerate(seen):
                for child, n in enumerate(numbers):
                    counts[f"{kind}-under:{parent}", child] += n
        self.speaks: dict[str, float] = {}
        totals = [sum(n for (look, kind), n in counts.items() if kind == k and look.startswith("size:"))
                  + SEEN_BEFORE for k in (0, 1)]
        for look in {look for look, _ in counts if "-under:" not in look}:
            no, yes = ((counts[look, k] + SMOOTHING) / (totals[k] + SMOOTHING) for k in (0, 1))
            limit = NAMED if self.is_name(look) else HINTED
            self.speaks[look] = max(-limit, min(limit, math.log(yes / no)))
        # How often a part or a text is of either kind under a parent of either kind.  A share
        # is kept for exceptions, so that marked parts stand out.
        self.edges = {}
        for kind, least in (("part", 0.05), ("text", 0.01)):
            seen = [[counts[f"{kind}-under:{k}", c] for c in (0, 1)] for k in (0, 1)]
            shares = [min(1 - least, max(least, yes / (no + yes))) for no, yes in seen]
            self.edges[kind] = [(1 - p, p) for p in shares]

    @staticmethod
    def is_name(look: str) -> bool:
        """Whether a look is a class name, or an element that says what it is for."""
        kind, value = look.split(":")
        return kind == "word" or kind == "tag" and value in CONTENT_WORDS | OTHER_WORDS

    def potentials(self, nodes: list[Node]) -> tuple[list[float], list]:
        """Every node's own log odds of being content, and its table of odds given its parent.

        Hints are shared out over the page, so that many comments together do not outweigh their name.
        A part whose name says what it is stands for itself: an advert in an article makes
        neither the advert text nor the article an advert.
        """
        odds, edges = [], []
        for node in nodes:
            named = sum(self.speaks.get(look, 0.0) for look in node.looks if self.is_name(look))
            hints = sum(self.speaks.get(look, 0.0) for look in node.looks if not self.is_name(look))
            odds.append(named + hints / len(nodes))
            edges.append(NEUTRAL if not node.parent or abs(named) >= TELLING
                         else self.edges["text" if node.tag == "#text" else "part"])
        return odds, edges

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Every node's probability of being content, by one pass up and one down the tree."""
        odds, edge = self.potentials(nodes)
        own = [(1 / (1 + math.exp(x)), 1 / (1 + math.exp(-x))) for x in odds]
        up = [(0.5, 0.5)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            no, yes = own[i]
            up[i] = [edge[i][k][0] * no + edge[i][k][1] * yes for k in (0, 1)]
            a, b = own[nodes[i].parent][0] * up[i][0], own[nodes[i].parent][1] * up[i][1]
            own[nodes[i].parent] = (a / (a + b), b / (a + b))
        belief = [own[0][1]] + [0.0] * (len(nodes) - 1)
        for i in range(1, len(nodes)):
            yes = belief[nodes[i].parent]
            no, yes = (1 - yes) / up[i][0], yes / up[i][1]
            a = own[i][0] * (no * edge[i][0][0] + yes * edge[i][1][0])
            b = own[i][1] * (no * edge[i][0][1] + yes * edge[i][1][1])
            belief[i] = b / (a + b)
        return belief

    def text(self, html: str) -> str:
        nodes = Page(html).nodes
        return "\n".join(n.text for n, p in zip(nodes, self.marginals(nodes)) if n.text and p > 0.5)


def train(pages: DataFrame, sample_rows: int = 2_000) -> ContentModel:
    """Count looks and parent-child pairs over about ``sample_rows`` pages, those of them that are labelled.

    The pages are chosen by a hash of their html and counted where they lie; only counts move.
    Without a labelled page the model knows only what HTML and common class names say.
    """
    share = min(1.0, sample_rows / max(1, pages.count())) * (1 << 30)
    chosen = pages.where((F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share)
                         & F.lower("html").rlike("<(article|main)[\\s>]")).select("html")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                nodes = Page(html.as_py()).nodes
                if (labels := own_labels(nodes)) is None:
                    continue
                for node, label in zip(nodes, labels):
                    counts.update((look, int(label)) for look in node.looks)
                    if node.parent > 0:
                        kind = "text" if node.tag == "#text" else "part"
                        counts[f"{kind}-under:{int(labels[node.parent])}", int(label)] += 1
        if counts:
            looks, kinds = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(looks), pa.array(kinds, pa.int32()),
                                              pa.array(counts.values(), pa.int64())], names=["look", "kind", "n"])
    rows = chosen.mapInArrow(counted, "look string, kind int, n long").groupBy("look", "kind") \
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "look", "kind").limit(20_000).collect()
    return ContentModel({(r.look, r.kind): float(r.n) for r in rows})


def main_text(html: Column, model: ContentModel) -> Column:
    """``string``: a page's article, one block per line; empty for NULL or if there is none."""
    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.text(h.as_py() or "") for h in batch], pa.string())
    return read(html)
