"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.schemas import with_id

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text runs on from their surroundings; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Elements that are never part of an article.
LEFT_OUT = frozenset("head script style noscript template nav footer aside button select textarea input iframe object "
                     "svg canvas dialog menu audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form".split())
# Words of class names and ids that mark page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                      "cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
                      "notices popup promo promoted related respond share sharing sidebar signup social sponsor sponsored "
                      "subscribe toolbar widget".split())
# Words that say nothing of the content beside them, as in "ad-slot" but not in "ad-hoc".
LAYOUT = frozenset("area bar block bottom box button buttons container content form group inner item items label left link links "
                   "list module outer panel post posts right row section slot text title top unit wrap wrapper".split())
# An open element of the first kind ends when one of the second kind begins.
BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                   "ol p pre section table ul".split())
ENDED_BY = {"p": BLOCKS, "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
            "tr": frozenset({"tr"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"}),
            "option": frozenset({"option"})}
# Anything else ends an open head.
HEAD_PARTS = frozenset("base link meta title script style noscript template".split())
COMMENTS = frozenset({"comment", "comments"})
# How surely an element is page furniture: always; unless it holds the article; unless it holds the article or most text.
ALWAYS, UNLESS_ARTICLE, UNLESS_MOST = 3, 2, 1
CONTAINERS = frozenset("html body main article section div td center".split())
WHOLE = frozenset({"article", "main"})


class PageTree(HTMLParser):
    """A page's elements in page order with their texts; ``dropped`` tells which of them are page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends, self.furniture, self.dropped = ["html"], [-1], [0], [0], []
        self.chars, self.link_chars, self.n_tags, self.link_tags = [0], [0], [0], [0]
        self.open, self.pieces, self.links = [0], [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        while len(self.open) > 1 and self._is_ended_by(tag):
            self._close()
        furniture = self._furniture(tag, attrs)
        if furniture or tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ends.append(len(self.tags))
        self.furniture.append(furniture)
        for counts in (self.chars, self.link_chars, self.n_tags, self.link_tags):
            counts.append(0)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.links += tag == "a"

    def _is_ended_by(self, tag: str) -> bool:
        """Whether ``tag`` ends the innermost open block; inline elements left open inside it don't shield it."""
        for node in reversed(self.open):
            if self.tags[node] == "head":
                return tag not in HEAD_PARTS
            if self.tags[node] not in INLINE:
                return tag in ENDED_BY.get(self.tags[node], ())
        return False

    def _furniture(self, tag: str, attrs: list) -> int:
        if tag in LEFT_OUT:
            return ALWAYS
        inside = any(self.tags[node] in WHOLE for node in self.open)
        if tag == "header":
            return 0 if inside else ALWAYS
        named = {key: (value or "").lower() for key, value in attrs}
        if "hidden" in named:
            return ALWAYS
        words = set(re.split(r"[^a-z]+", f"{named.get('class', '')} {named.get('id', '')}"))
        if words & COMMENTS and tag != "body":
            return UNLESS_ARTICLE
        if tag in WHOLE or tag == "body":
            return 0
        marked = words & FURNITURE
        if marked and inside:
            # In an article "market-share" or "related-work" names a topic.
            names = [set(re.findall("[a-z]+", name)) for name in f"{named.get('class', '')} {named.get('id', '')}".split()]
            marked = any(name & FURNITURE - {"header"} and name <= FURNITURE | LAYOUT for name in names)
        return UNLESS_MOST if marked or tag == "form" or named.get("role") in ROLES else 0

    def _close(self) -> None:
        node = self.open.pop()
        self.ends[node] = len(self.tags)
        self.links -= self.tags[node] == "a"
        if self.tags[node] not in INLINE:
            self.pieces.append((node, " "))

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and any(self.tags[node] == tag for node in self.open[1:]):
            while self.tags[self.open[-1]] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        size = len("".join(data.split()))
        if size and self.tags[self.open[-1]] == "head":
            self._close()
        node = self.open[-1]
        self.pieces.append((node, data))
        self.chars[node] += size
        self.link_chars[node] += size if self.links else 0

    def finish(self) -> None:
        self.close()
        while len(self.open) > 1:
            self._close()
        self.ends[0] = len(self.tags)
        self._drop_furniture()

    def _drop_furniture(self) -> None:
        """Drop marked elements, but not those around the longest article or main element.

        Those around most of its unlinked text, or of the page's if there is no article, stay as well.
        """
        nodes = range(1, len(self.tags))
        plain = [chars - linked for chars, linked in zip(self.chars, self.link_chars, strict=True)]
        for node in reversed(nodes):
            plain[node] *= self.furniture[node] != ALWAYS
            plain[self.parents[node]] += plain[node]
        articles = [node for node in nodes if self.tags[node] in WHOLE and not self.furniture[node] and plain[node]]
        article = max(articles, key=plain.__getitem__, default=0)
        self.dropped = [False] * len(self.tags)
        for node in nodes:
            needed = (self.furniture[node] < ALWAYS and node < article < self.ends[node]
                      or self.furniture[node] == UNLESS_MOST and article <= node < (self.ends[article] if article else node + 1)
                      and 2 * plain[node] > plain[article])
            self.dropped[node] = self.dropped[self.parents[node]] or self.furniture[node] > 0 and not needed
            if self.dropped[node]:
                self.chars[node] = self.link_chars[node] = 0


def _densities(tree: PageTree) -> list[float]:
    """Characters per tag of every element's subtree, lowered by its share of linked text and of links."""
    for node in range(len(tree.tags) - 1, 0, -1):
        if tree.dropped[node]:
            continue
        parent = tree.parents[node]
        tree.chars[parent] += tree.chars[node]
        tree.link_chars[parent] += tree.link_chars[node]
        tree.n_tags[parent] += tree.n_tags[node] + 1
        tree.link_tags[parent] += tree.link_tags[node] + (tree.tags[node] == "a")
    body_share = tree.link_chars[0] / max(1, tree.chars[0])

    def density(node: int) -> float:
        chars, linked = tree.chars[node], tree.link_chars[node]
        tags, links = max(1, tree.n_tags[node]), max(1, tree.link_tags[node])
        if not chars:
            return 0.0
        base = math.log(chars / max(1, chars - linked) * linked + body_share * chars + math.e)
        return chars / tags * math.log(1 + chars / max(1, linked) * tags / links) / base

    return [density(node) for node in range(len(tree.tags))]


def _selected(tree: PageTree) -> list[int]:
    """Roots of the subtrees that hold the main text.

    The container whose children have the largest sum of densities is the core. The lowest
    density between it and the body is the threshold: containers beside that path which
    reach it belong to the text as well. An enclosing article is always taken whole.
    """
    densities = _densities(tree)
    sums = [0.0] * len(densities)
    for node in range(1, len(densities)):
        sums[tree.parents[node]] += densities[node]
    core = max((node for node in range(len(sums)) if tree.tags[node] in CONTAINERS), key=lambda node: (sums[node], -node))
    path = [core]
    while path[-1]:
        path.append(tree.parents[path[-1]])
    whole = [node for node in path if tree.tags[node] in WHOLE]
    if whole:
        path = path[path.index(whole[-1]):]
    threshold = min(densities[node] for node in path)
    on_path = set(path)
    beside = [node for node in range(1, len(sums)) if node not in on_path and tree.parents[node] in on_path
              and tree.parents[node] != path[0] and densities[node] >= threshold]
    return sorted([path[0], *beside])


def main_text(html: str | None) -> str:
    """The page's main text on one line, its blocks joined by single spaces; empty without any."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    spans = [(root, tree.ends[root]) for root in _selected(tree)]
    chosen = (piece for node, piece in tree.pieces if not tree.dropped[node] and any(a <= node < b for a, b in spans))
    return " ".join("".join(chosen).split())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per page its id, url and ``text``, the article without page furniture.

    Null and empty pages give an empty text; repeated rows are each kept; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return (rows.mapInArrow(extract, with_id(rows, "url string, text string"))
            .withColumnsRenamed({"id": id_col, "url": url_col}))
