"""Main text of web pages, by what the pages of a host have in common.

Every page scores its containers by the text that stands directly in them and
names the path of the best one, as a digest of the tags and of the classes
without numbers that lead there.  The pages of a host vote on these paths, and
all of them are then read again at the winning ones.  A page that has none of
these is read at its own best.  As the best container may hold only the body of
an article, the text is that of the whole article around it.

Menus, sidebars and the like are known by their tags and by the words of their
classes.  As such words also name layouts ("content-with-sidebar"), an element
that holds the article or most of the text is never taken for one of them.
Time and memory grow with the length of a page, however its tags are nested.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged

#: A tag with its attributes, or a comment.  What is never closed ends with the page; a quote that is never closed is plain text.
_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"(?:[^"]*+")?+|'(?:[^']*+')?+)?+)*+)(?:>|\Z)
    |!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
_LONG_NUMBER = re.compile(r"(?<=&#)\d{8,}")

#: Elements without content, elements whose content is not markup, and elements that end a line of text.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
_BLOCK = frozenset("""html body main article section div header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
    table caption thead tbody tfoot tr td th blockquote pre figure figcaption address form fieldset details summary hr
    center dialog menu""".split())
_CONTAINER = frozenset("body main article section div td blockquote center".split())
#: A new one of these ends an open one of the same set, but not beyond the element named here.
_SIBLINGS = {tag: (group, limit) for group, limit in [
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("tr", "table")), (("tr",), ("table",)),
    (("option",), ("select",))] for tag in group}

#: What never belongs to an article: by element, by role, and by the words of a class or id.
_FOREIGN = frozenset("nav footer aside button select menu dialog template svg object canvas".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
_FOREIGN_WORDS = frozenset("""ad ads adsense cookie cookies consent gdpr popup comment comments replies disqus respond
    breadcrumb breadcrumbs related recommended share sharing social newsletter subscribe subscription signup login pagination
    pager skip""".split())
_FOREIGN_STARTS = ("advert", "sponsor", "promo")
#: What surrounds an article, unless it holds the article itself.
_LAYOUT = frozenset("header form".split())
_LAYOUT_WORDS = frozenset("""banner notice notices modal overlay sidebar menu nav navbar navigation header masthead footer
    search toolbar""".split())
#: Words that turn a class into a remark on the page ("no-sidebar", "comments-open"), and those of an article's own header.
_REMARKS = frozenset("no not has with without".split())
_STATES = frozenset("open closed enabled disabled".split())
_STORY = frozenset("entry post article story".split())
_HOLDS = {"main": 1, "article": 2, "h1": 4}
_HIDDEN = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    number: int = 0
    path: str = ""
    in_title: bool = False
    foreign: bool = False
    layout: bool = False
    left_out: bool = False
    container: _Element | None = None  # the closest one, which may be the element itself
    article: _Element | None = None  # likewise, an article or main element
    holds: int = 0  # sum of _HOLDS for what stands in it
    size: int = 0  # characters in it
    fair_size: int = 0  # those outside foreign elements
    worth: int = 0  # characters of its kept text less those of links, twice


@dataclass(slots=True)
class _Block:
    element: _Element
    parts: list[tuple[_Element, str, bool]] = field(default_factory=list)
    text: str = ""
    worth: int = 0


class Page:
    """Elements and blocks of text of a page, in page order, without menus, forms, adverts and the like.

    Unclosed and stray tags are read as browsers do, near enough for text.
    """

    def __init__(self, page: str) -> None:
        root = _Element("", None)
        self.elements, self.blocks = [root], [_Block(root)]
        self._stack = [root]
        self._places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag stand in the stack
        self._parse(page)
        self._leave_out()
        self._join()

    def _parse(self, page: str) -> None:
        stack, places, at = self._stack, self._places, 0
        while at < len(page):
            match = _TAG.search(page, at)
            if text := page[at:match.start() if match else len(page)]:
                self.blocks[-1].parts.append((stack[-1], text, bool(places["a"])))
                stack[-1].size += len(text.strip())
                stack[-1].fair_size = stack[-1].size
            if not match:
                break
            at, tag = match.end(), (match[2] or "").lower()
            if not tag:
                continue
            if tag == "br":
                self.blocks[-1].parts.append((stack[-1], " ", False))
            if match[1]:
                self._close((tag,))
            elif tag in _RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
            elif tag not in _EMPTY:
                if tag in _BLOCK and places["p"]:
                    self._close(("p",))
                if tag in _SIBLINGS:
                    self._close(*_SIBLINGS[tag])
                places[tag].append(len(stack))
                stack.append(_opened(tag, match[3], stack[-1], len(self.elements)))
                self.elements.append(stack[-1])
            if tag in _BLOCK:
                self.blocks.append(_Block(stack[-1]))

    def _close(self, tags: Collection[str], limits: Collection[str] = ()) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``limits`` stands in between."""
        depth, limit = (max((self._places[tag][-1] for tag in some if self._places[tag]), default=0) for some in (tags, limits))
        if depth > limit:
            while len(self._stack) > depth:
                self._places[self._stack.pop().tag].pop()

    def _leave_out(self) -> None:
        """Mark the elements that are not part of an article.  In ``elements``, parents come before their children."""
        total = sum(element.size for element in self.elements)
        for element in reversed(self.elements):
            holds = element.holds | _HOLDS.get(element.tag, 0)
            if element.foreign and (holds & 1 or (holds & 4 and 2 * element.size > total)):
                element.foreign = False
            if parent := element.parent:
                parent.size += element.size
                if not element.foreign:
                    parent.holds |= holds
                    parent.fair_size += element.fair_size
        for element in self.elements[1:]:
            around = element.layout and not element.holds & 3 and 2 * element.fair_size <= self.elements[0].fair_size
            element.left_out = element.parent.left_out or element.foreign or around

    def _join(self) -> None:
        """Text of the blocks, and how much of it each element holds."""
        self.blocks = [block for block in self.blocks if block.parts]
        for block in self.blocks:
            kept = [(text, linked) for element, text, linked in block.parts if not element.left_out]
            written = _LONG_NUMBER.sub(lambda digits: digits[0].lstrip("0")[:8] or "0", "".join(text for text, _ in kept))
            block.text = " ".join(html.unescape(written).split())
            block.worth = max(0, len(block.text) - 2 * sum(len(text) for text, linked in kept if linked))
            block.element.worth += block.worth
        self.blocks = [block for block in self.blocks if block.text]
        for element in reversed(self.elements[1:]):
            element.parent.worth += element.worth

    def best_path(self) -> str | None:
        """Path of the container with the most text of its own; half of it also counts for the next one up."""
        scores: dict[int, float] = defaultdict(float)
        paths = {}
        for block in self.blocks:
            inner = block.element.container
            outer = inner and inner.parent.container
            for share, element in ((1.0, inner), (0.5, outer)):
                if element:
                    scores[element.number] += share * block.worth
                    paths[element.number] = element.path
        best = max(scores, key=lambda number: (scores[number], -number), default=None)
        return paths[best] if best is not None and scores[best] else None

    def text_at(self, paths: Collection[str]) -> str:
        """Text of the articles at the first of ``paths`` that has any; without such a path, of the page's own best."""
        filled = set()
        for block in self.blocks:
            element = block.element
            while element and element.number not in filled:
                filled.add(element.number)
                element = element.parent
        for path in [*paths, self.best_path()]:
            if parts := [element for element in self.elements if element.path == path and element.number in filled]:
                return self._text(self._articles(parts))
        return self._text({0})

    def _text(self, whole: set[int]) -> str:
        inside = set(whole)
        for element in self.elements[1:]:
            if element.parent.number in inside:
                inside.add(element.number)
        return "\n".join(block.text for block in self.blocks if block.element.number in inside)

    def _articles(self, parts: list[_Element]) -> set[int]:
        """Numbers of the elements that hold the whole articles of which ``parts`` are parts.

        That is the closest article or main element.  Without one it is the
        closest container below the body that has the title, or else one that
        has further text besides links.
        """
        titled = set()
        for block in self.blocks:
            element = block.element
            if element.in_title:
                while element and element.number not in titled:
                    titled.add(element.number)
                    element = element.parent
        whole = set()
        for part in parts:
            if part.article:
                whole.add(part.article.number)
                continue
            above, wider = part.container, None
            while above and above.tag != "body" and above.number not in titled:
                wider = wider or (above if above.worth > part.worth else None)
                above = above.parent.container
            whole.add((above if above and above.tag != "body" else wider or part).number)
        return whole


def _opened(tag: str, written: str, parent: _Element, number: int) -> _Element:
    element = _Element(tag, parent, number, in_title=parent.in_title or tag == "h1")
    element.article = element if tag in ("article", "main") else parent.article
    element.container = element if tag in _CONTAINER else parent.container
    attributes = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(written)} if "=" in written else {}
    classes = attributes.get("class", "").lower()
    name = ".".join([tag, *sorted({re.sub(r"\d+", "", word) for word in classes.split()} - {""})]) if classes else tag
    above = "" if tag in ("html", "body") else parent.path
    element.path = blake2b(f"{above}/{name}".encode(errors="replace"), digest_size=12).hexdigest()
    if tag in ("html", "body", "main"):
        return element
    element.foreign = tag in _FOREIGN or ("hidden" in written and bool(re.search(r"(?<!\S)hidden(?!\S)", written)))
    element.layout = tag in _LAYOUT and not (tag == "header" and parent.article)
    if attributes:
        foreign, layout = _named(f"{classes} {attributes.get('id', '').lower()}", parent.article is not None)
        element.foreign |= (foreign or attributes.get("role", "").lower() in _ROLES or attributes.get("aria-hidden") == "true"
                            or bool(_HIDDEN.search(attributes.get("style", ""))))
        element.layout |= layout
    return element


def _named(names: str, within: bool) -> tuple[bool, bool]:
    """Whether a word of some classes names something foreign to an article, and whether one names a part of the layout."""
    foreign = layout = False
    for name in names.split():
        words = [word.rstrip("0123456789") for word in name.replace("_", "-").split("-")]
        if words[-1] in _STATES or not _REMARKS.isdisjoint(words[:-1]):
            continue
        if words[-1] == "header" and (within or words[0] in _STORY):
            continue
        foreign = foreign or not _FOREIGN_WORDS.isdisjoint(words) or any(word.startswith(_FOREIGN_STARTS) for word in words)
        layout = layout or not _LAYOUT_WORDS.isdisjoint(words)
    return foreign, layout


def host(url: str = "url") -> Column:
    """Lower-case host of a URL, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_paths(pages: DataFrame, most: int = 3, least_share: float = 0.2) -> DataFrame:
    """``host, paths``: up to ``most`` container paths that at least ``least_share`` of the host's pages voted for.

    The path with the most votes always counts.  Only paths with a large share
    are gathered, so a host whose classes differ on every page stays small.
    """

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([Page(text).best_path() for text in texts], dtype=object)

    votes = staged(pages.select(host().alias("host"), vote(F.coalesce("html", F.lit(""))).alias("path"))
                   .where("path IS NOT NULL").groupBy("host", "path").agg((-F.count("*")).alias("votes")), "host-votes")
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"), F.min(F.struct("votes", "path")).alias("first"))
    return (votes.join(totals, "host").where((F.col("votes") <= least_share * F.col("total")) | (F.col("path") == F.col("first.path")))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("votes", "path"))).alias("paths"))
            .select("host", F.slice("paths.path", 1, most).alias("paths")))


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` (url, html) with the main text of each page; an older column of that name is replaced.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  NULL and empty pages give an
    empty text.  Pages without a host form a group of their own.
    """

    @F.pandas_udf("string")
    def read(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(text).text_at([] if known is None else list(known))
                          for text, known in zip(texts, paths, strict=True)], dtype=object)

    known = staged(host_paths(pages), "host-paths").select(F.col("host").alias("_host"), F.col("paths").alias("_paths"))
    return (pages.withColumn("_host", host()).join(known, "_host", "left")
            .withColumn(name, read(F.coalesce("html", F.lit("")), "_paths")).drop("_host", "_paths"))
