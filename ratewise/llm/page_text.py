"""Main text of web pages, from containers that pages of a host agree on.

Pages of one site share a template, so the container that holds the article is
best decided together. Each page scores its containers and votes for one, named
by the tags and classes on the way to it, with numbers generalised. Every page
is then read again and gives the text of its container with most votes, widened
to the article that the container is a part of.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.tables import load
from ratewise.session import materialize

UNSEEN = "script style title textarea iframe"  # no tags are read inside, and the page's end may close them
SKIPPED = set("""nav footer aside form dialog menu noscript template svg math object canvas select
button""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
CONTAINERS = set("article blockquote body div main section table td".split())
RUNNING = 80  # least characters of a block that is surely running text
# An opening tag ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
        "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class names, ids and roles of what isn't part of an article.
CLUTTER = set("""ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu
modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended
related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription
toolbar widget widgets""".split())
# Those that parts of an article are named by, too, such as a section on market share.
TOPICS = set("""alert banner cookie cookies copyright login menu navigation promotion recommended reply respond search
share sharing social sponsor sponsored subscription widget widgets""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:" + "|".join(f"{t}\\b.*?(?:</{t}\\s*>|\\Z)" for t in UNSEEN.split()) + r")"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/<>]*)([^>]*)>|<[!?/][^>]*>",
    re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")


@dataclass
class Element:
    tag: str
    path: str        # of the container it is or lies in
    clutter: bool    # by its tag, or hidden
    article: bool    # in an element that is the article by its tag
    linked: bool
    block: str       # tag of the innermost block around, itself included
    suspect: int = 0  # the innermost element around, itself included, that its names call clutter


@dataclass
class Suspect:
    """An element whose names call it clutter; the first one of a page stands for the page."""

    around: int            # the suspect it lies in
    named: bool            # by a whole name, not by a word of one
    topic: bool = False    # in an article, by words that may tell what a part of it is about
    article: bool = False  # holds an article or main element directly
    holds: bool = False    # holds one at any depth
    size: int = 0          # of its running text
    inner: list[int] = field(default_factory=list)


def _cleared(suspects: list[Suspect]) -> set[int]:
    """The suspects that hold what the page is about, from the outside in.

    Words in names are weak evidence: ``no-sidebar`` may name the whole page.
    While no article is found outside of suspects, the one that holds an article
    or most of the text is cleared. A whole name such as ``comments`` takes more.
    Within an article, running text is cleared if its names may tell its topic.
    """
    for i in range(len(suspects) - 1, 0, -1):
        outer = suspects[suspects[i].around]
        outer.size += suspects[i].size
        outer.holds |= suspects[i].holds
        outer.inner.append(i)
    at, cleared = 0, {0}
    while not suspects[at].article:
        likely = [i for i in suspects[at].inner if suspects[i].size > suspects[0].size * (
            (0.5 if suspects[i].holds else 0.95) if suspects[i].named else 0 if suspects[i].holds else 0.5)]
        if not likely:
            break
        at = max(likely, key=lambda i: (suspects[i].holds, suspects[i].size))
        cleared.add(at)
    for i, suspect in enumerate(suspects):
        if suspect.topic and suspect.around in cleared and suspect.size >= 2 * RUNNING:
            cleared.add(i)
    return cleared


@dataclass
class Page:
    """The blocks of a page that aren't clutter: (container path, text, characters in links)."""

    blocks: list[tuple[str, str, int]] = field(default_factory=list)
    prose: list[bool] = field(default_factory=list)  # for each block: a heading or paragraph of an article

    def containers(self) -> dict[str, float]:
        """Score of each container: its running text, and half of that one level below."""
        scores: dict[str, float] = {}
        for path, text, linked in self.blocks:
            worth = len(text) - 2.0 * linked
            scores[path] = scores.get(path, 0) + worth
            parent = path.rpartition("/")[0]
            if parent:
                scores[parent] = scores.get(parent, 0) + worth / 2
        return scores

    def vote(self) -> str | None:
        scores = self.containers()
        return max(scores, key=lambda p: (scores[p], p)) if scores else None

    def text(self, votes: dict[str, int]) -> str:
        """Blocks of the container with most votes, or of the page's own choice, and of the article around it."""
        scores = self.containers()
        known = [p for p in scores if p in votes and scores[p] > 0]
        chosen = max(known, key=lambda p: (votes[p], scores[p], p)) if known else self.vote()
        if chosen is None:
            return ""
        whole = self._article_around(chosen)
        return "\n\n".join(t for (p, t, linked), prose in zip(self.blocks, self.prose)
                           if _within(p, chosen) or _within(p, whole) and (prose or 2 * linked <= len(t)))

    def _article_around(self, path: str) -> str:
        """The article or main element around a container, or else the last ancestor that adds running text."""
        steps = path.split("/")
        for i in range(len(steps), 0, -1):
            if steps[i - 1].partition(".")[0] in ("article", "main"):
                return "/".join(steps[:i])
        while path:
            outer = path.rpartition("/")[0]
            added = [(len(t), linked) for p, t, linked in self.blocks if _within(p, outer) and not _within(p, path)]
            running = sum(n for n, linked in added if n >= RUNNING and 3 * linked <= n)
            if added and 2 * running <= sum(n for n, _ in added):
                break
            path = outer
        return path


def _within(path: str, container: str) -> bool:
    return not container or path == container or path.startswith(f"{container}/")


def _open(tag: str, attributes: str, inside: Element, suspects: list[Suspect]) -> Element:
    names = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(attributes)] if attributes else []
    classes = sorted({re.sub(r"\d+", "#", c.lower()) for kind, v in names if kind == "class" for c in v.split()})
    path = f"{inside.path}/{'.'.join([tag, *classes])}" if tag in CONTAINERS else inside.path
    article = inside.article or tag in ("article", "main")
    if tag in HEADINGS:  # their ids are made of their text
        names = [(kind, v) for kind, v in names if kind != "id"]
    whole = {w.lower() for _, v in names for w in v.split()}
    if tag in ("html", "body", "main"):
        words = whole = set()
    elif tag == "article":  # whole names only: a list of comments may be made of articles
        words = whole
    else:
        words = {w.lower() for _, v in names for w in PARTS.findall(v)}
    clutter = (inside.clutter or tag in SKIPPED or not article and tag == "header"
               or bool(attributes and HIDDEN.search(attributes)))
    suspect = inside.suspect
    if not clutter and (words & CLUTTER or not article and "header" in words):
        named = bool(whole & CLUTTER) or "header" in whole
        suspects.append(Suspect(suspect, named, inside.article and not named and words & CLUTTER <= TOPICS))
        suspect = len(suspects) - 1
    elif not clutter and tag in ("article", "main"):
        suspects[suspect].article = suspects[suspect].holds = True
    return Element(tag, path.lstrip("/"), clutter, article, inside.linked or tag == "a",
                   tag if tag in BLOCKS else inside.block, suspect)


def read_page(source: str | None) -> Page:
    """Split a page into blocks of text, with its clutter left out."""
    stack, at, source = [Element("", "", False, False, False, "")], 0, source or ""
    suspects, found = [Suspect(0, False)], []
    parts: list[tuple[int, str, bool]] = []  # suspect, text, linked

    def add(piece: str) -> None:
        inside = stack[-1]
        if piece and not inside.clutter:
            parts.append((inside.suspect, html.unescape(piece) if "&" in piece else piece, inside.linked))
            if not inside.linked:
                suspects[inside.suspect].size += len(piece.strip())

    def flush() -> None:
        if parts:
            found.append((stack[-1], parts.copy()))
            parts.clear()

    for token in TAG.finditer(source):
        add(source[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append((0, " ", False))
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag not in VOID and not (tag in ("svg", "math") and attributes.endswith("/")):
            for i in range(len(stack) - 1, 0, -1) if tag in BLOCKS else ():
                if stack[i].tag in ENDS.get(tag, {"p"}):
                    del stack[i:]
                    break
                if stack[i].tag in BLOCKS:
                    break
            stack.append(_open(tag, attributes, stack[-1], suspects))
    add(source[at:])
    flush()
    page, cleared = Page(), _cleared(suspects)
    for inside, pieces in found:
        seen = [(text, linked) for suspect, text, linked in pieces if suspect in cleared]
        if text := " ".join("".join(t for t, _ in seen).split()):
            page.blocks.append((inside.path, text, sum(len(t) for t, linked in seen if linked)))
            page.prose.append(inside.article and (inside.block == "p" or inside.block in HEADINGS))
    return page


def host_votes(pages: DataFrame) -> DataFrame:
    """For each host (``_host``), how many of its pages vote for which container path."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [read_page(source.as_py()).vote() for source in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.string())], ["_host", "path"])

    return (pages.mapInArrow(vote, "_host string, path string").where("path IS NOT NULL")
            .groupBy("_host", "path").count()
            .groupBy("_host").agg(F.map_from_entries(F.collect_list(F.struct("path", "count"))).alias("_votes")))


def add_main_text(pages: DataFrame, url: str = "url", source: str = "html",
                  text: str = "text") -> DataFrame:
    """Add the main text of each page, blocks in page order with an empty line between.

    The text is empty if a page has none or its source is null. Pages without a
    readable host vote together. A column named as the new one is replaced.
    """
    pages = pages.drop(text)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = materialize(host_votes(pages.select(host.alias("_host"), source)), "host-paths")
    kept = pages.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(page.as_py()).text(dict(paths.as_py() or ()))
                     for page, paths in zip(batch.column(source), batch.column("_votes"))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())],
                                             kept + [text])

    return (pages.withColumn("_host", host).join(votes, "_host", "left").select(*kept, "_votes")
            .mapInArrow(extract, T.StructType(pages.schema.fields + [T.StructField(text, T.StringType())])))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address, main text and the text's length in characters."""
    return add_main_text(load(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
