"""Main text of web pages by composite text density.

Each block element of a page gets a density: its characters per tag, lowered by
the share that links have of both.  The element whose children have the largest
sum of densities holds the main text; the smallest density on its path to the
body tells which neighbours of that path belong to it.  Elements that say what
they are (menus, footers, adverts, comments and the like) are left out first;
forms and elements that only their class or id names so stay where they hold
most of the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import read_table
from incident_streams.runtime import ship_package

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea noscript template iframe noembed noframes xmp svg annotation annotation-xml title".split())
LEFT_OUT = frozenset("aside button dialog footer form head menu nav search select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice popup promo recommended related respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
# Words that tell as much where they are only part of a name, as in "ad-slot"; names of states, as "has-sidebar", don't count.
PARTS_OF_NAMES = COMMENT_WORDS | frozenset("ad ads advert advertisement adverts banner consent cookie cookies newsletter popup promo sidebar sponsor sponsored".split())
STATES = ("has", "with", "no")
# Elements that a new one of the same group ends, and those that keep it from reaching further out.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
FENCES = {"ul", "ol", "dl", "table", "select", "menu", "dir"}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s>/]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/]|\Z)""", re.I)


class Element:
    """A block element: its place in the tree and what its subtree holds."""

    __slots__ = ("name", "parent", "out", "aside", "chars", "link_chars", "tags", "link_tags", "density", "children_density", "number")

    def __init__(self, name: str, parent: Element | None, out: bool, aside: int, number: int):
        self.name, self.parent, self.out, self.aside, self.number = name, parent, out, aside, number
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.children_density = 0.0


def _name_words(name: str, value: str) -> set[str]:
    """What a class or id says of an element: whole names, and for elements without a meaning of their own also their parts."""
    names = set(value.split())
    if name in ("div", "ul"):
        parts = [re.split("[-_]+", n) for n in names]
        names |= PARTS_OF_NAMES.intersection(word for words in parts if words[0] not in STATES for word in words)
    return names


def _says_left_out(name: str, attributes: str, in_article: bool) -> tuple[bool, int]:
    """Whether an element is surely not part of the text, and whether a form or a name suggests so: 1, or 2 for comments."""
    out, aside = name in LEFT_OUT and name != "form" or name == "header" and not in_article, int(name == "form")
    named = name in ("html", "body", "article", "main") or name in HEADINGS or name == "section" and in_article
    for key, value in ATTRIBUTE.findall(attributes) if attributes.strip(" /") else ():
        key, value = key.lower(), value.strip("\"'").lower()
        out = (out or key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in LEFT_OUT_ROLES
               or key == "style" and bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value)))
        if key in ("class", "id") and not named:
            words = _name_words(name, value)
            aside = max(aside, 2 * (not COMMENT_WORDS.isdisjoint(words)), int(not LEFT_OUT_WORDS.isdisjoint(words)))
    return out, aside


def _leave_out(elements: list[Element]) -> None:
    """Leave out elements that seem no part of the text, with all inside them.

    Those that hold the article or the main heading stay; comments may hold
    articles of their own and go.  Where nothing is left, the largest one stays.
    """
    held, main = [0 if e.out else e.chars for e in elements], [e.name in ("article", "main", "h1") and not e.out for e in elements]
    for e in reversed(elements[1:]):
        held[e.parent.number] += held[e.number]
        main[e.parent.number] |= main[e.number] and e.aside < 2
    kept = set()
    while True:
        left = [e.out for e in elements]
        outermost = []
        for e in elements[1:]:
            seems = e.aside == 2 or e.aside == 1 and not main[e.number]
            if seems and e.number not in kept and not left[e.number] and not left[e.parent.number]:
                outermost.append(e.number)
                left[e.number] = True
            left[e.number] = left[e.number] or left[e.parent.number]
        largest = max(outermost, key=held.__getitem__, default=None)
        if largest is None or not held[largest] or any(e.chars for e in elements if not left[e.number]):
            break
        kept.add(largest)
    for e in elements:
        e.out = left[e.number]


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's block elements in page order, and its text blocks with the element each stands in."""
    root = Element("html", None, False, 0, 0)
    elements, blocks, at, pieces = [root], [], root, []
    link_depth = place = 0

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not at.out:
            blocks.append((at, text))

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            pieces.append(text)
            n = len(text) - text.count(" ")
            at.chars += n
            at.link_chars += n if link_depth else 0

    def close(names: set[str], fences: set[str]) -> None:
        nonlocal at, link_depth
        up = at
        while up.parent and up.name not in names and up.name not in fences:
            up = up.parent
        if up.parent and up.name in names:
            at, link_depth = up.parent, 0

    while match := MARKUP.search(page, place):
        add(page[place:match.start()])
        place = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if not match[1]:
            at.tags += 1
        if name in RAW and not match[1]:
            if not match[3].endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(page, place)
                place = end.end() if end else len(page)
        elif name == "a":
            link_depth = 0 if match[1] else 1
            at.link_tags += not match[1]
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS or name in LEFT_OUT:
            flush()
            if match[1]:
                close({name}, set())
                continue
            if name in VOID or name in ("html", "body") and at is not root:
                continue
            close({"p"}, FENCES | {"div", "article", "section", "td", "li"})
            if name in SIBLINGS:
                close(SIBLINGS[name], FENCES)
            up = at
            while up and up.name not in ("article", "main"):
                up = up.parent
            out, aside = _says_left_out(name, match[3], up is not None)
            at = Element(name, at, at.out or out, aside, len(elements))
            elements.append(at)
        elif not match[1] and _says_left_out(name, match[3], True)[0]:  # hidden inline parts
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, place)
            place = end.end() if end else place
    add(page[place:])
    flush()
    _leave_out(elements)
    return elements, [(e, text) for e, text in blocks if not e.out]


def weigh(elements: list[Element]) -> None:
    """Composite densities of all elements, children before parents."""
    kept = [e for e in elements if not e.out]
    for e in reversed(kept):
        if e.parent:
            for count in ("chars", "link_chars", "tags", "link_tags"):
                setattr(e.parent, count, getattr(e.parent, count) + getattr(e, count))
    body_links = kept[0].link_chars / max(kept[0].chars, 1)
    for e in reversed(kept):
        if e.chars:
            tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + body_links * e.chars + math.e)
            e.density = e.chars / tags * max(math.log(e.chars / links * tags / link_tags), 0.0) / max(math.log(base), 1.0)
        if e.parent:
            e.parent.children_density += e.density


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for null, empty and textless pages.

    White space inside a block becomes one space.  Headings and every paragraph
    of the chosen element stay, however short.
    """
    elements, blocks = read_blocks(page or "")
    if not blocks:
        return ""
    weigh(elements)
    best = max((e for e in elements if not e.out), key=lambda e: (e.children_density or e.density, -e.number))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    whole = [e for e in path if e.name in ("article", "main")]
    if whole:
        path = path[path.index(whole[0]):]
    threshold = min(e.density for e in path)
    chosen, outer = path[0], set(path[1:])

    def belongs(e: Element) -> bool:
        while e is not chosen and e.parent and e.parent not in outer:
            e = e.parent
        return e is chosen or not whole and (e in outer or e.density >= threshold or e.name in ("h1", "h2", "h3"))

    return "\n".join(text for e, text in blocks if belongs(e))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The pages with their main text in place of their html: page_id, url, text.

    Repeated rows are extracted each time; other columns are left out.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
