"""Main text of web pages by wrappers that are inferred for each site.

A wrapper is a regular expression without unions over the tags of a site's pages.  It starts as the
first page and is aligned with one page after the other: a tag that one side lacks becomes
optional, a return to an earlier tag makes what lies between a repeated group, and texts become slots.
Wrappers of parts of a site are aligned in the same way, so tasks infer them side by side.

As every page of a site fits its wrapper, a text belongs to the slot that its enclosing tags name.  What
the pages put into a slot tells whether it holds content: slots in menus, headers, footers, sidebars,
notices, adverts, forms and comments do not, nor do slots of links or of one text that all pages share.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.storage import stored
from pressbox.llm.utf8 import slices

ship_by_value(__name__)

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?(?=\s|/|$)""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag; elements whose content is no markup; elements that do not break a line of text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split())

#: Open elements that a start tag ends: a paragraph by any block, others by their like.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements that hold no main text, and words that name such elements in classes, ids and roles.
ASIDE_TAGS = frozenset("nav footer aside form button select dialog menu svg canvas object audio video datalist head".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices
    alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead topbar
    toolbar footer related recommended recommendations share sharing social pagination pager search widget teaser hidden complementary contentinfo""".split())
COMMENT_WORDS = frozenset("comment comments commentlist respond replies discussion disqus".split())

#: Elements nested deeper than this count as part of the one around them.
DEPTH = 100

#: Sites and page shapes that a task holds before it passes its wrappers on.
SITES = 2_000
SHAPES = 20_000

#: Share of linked characters that makes a slot a menu, and pages that must agree on a text that belongs to the template.
LINKED = 0.8
AGREEING = 4


class Level:
    """What an element holds: tags (and ``#`` for text) in order, each once, with marks for optional and repeated ones."""

    __slots__ = ("names", "optional", "again", "tied", "inside", "seen")

    def __init__(self, saved: list | None = None):
        #: ``tied[i]`` says that tag i and the next one lie in the same repeated group.
        self.names, self.optional, self.again, self.tied, inside, self.seen = saved or ([], [], [], [], [], False)
        self.inside = [Level(i) if i else None for i in inside]

    def saved(self) -> list:
        return [self.names, self.optional, self.again, self.tied, [i.saved() if i else None for i in self.inside], self.seen]

    def align(self, other: Level) -> None:
        """Generalise this level so that it also covers ``other``."""
        at, met, places = 0, set(), []
        for name, optional, again, inside in zip(other.names, other.optional, other.again, other.inside):
            if name in self.names:
                place = self.names.index(name)
                if place < at - 1:
                    # Back to an earlier tag: from there to here is one repeated group.
                    self.tied[place:at - 1] = [True] * (at - 1 - place)
                elif place == at - 1:
                    self.again[place] = True
            else:
                place = at
                within = 0 < at < len(self.names) and self.tied[at - 1]
                for column, value in ((self.names, name), (self.optional, self.seen), (self.again, False), (self.tied, within), (self.inside, None)):
                    column.insert(place, value)
                places = [p + (p >= place) for p in places]
            self.optional[place] |= optional
            self.again[place] |= again
            if inside:
                if self.inside[place] is None:
                    self.inside[place] = Level()
                self.inside[place].align(inside)
            met.add(name)
            places.append(place)
            at = place + 1
        for first, second, tied in zip(places, places[1:], other.tied):
            if tied:
                low, high = min(first, second), max(first, second)
                self.tied[low:high] = [True] * (high - low)
        if other.seen:
            for place, name in enumerate(self.names):
                self.optional[place] |= self.seen and name not in met
            self.seen = True

    def expression(self) -> str:
        """The level as a regular expression over tags; ``#`` stands for text."""
        parts, group = [], []
        for place, name in enumerate(self.names):
            inside = self.inside[place].expression() if self.inside[place] else ""
            part = name + (f"({inside})" if inside else "")
            group.append(part + ("*" if self.again[place] and self.optional[place] else "+" if self.again[place] else "?" if self.optional[place] else ""))
            if not self.tied[place]:
                parts.append(f"({' '.join(group)})+" if len(group) > 1 else group[0])
                group = []
        return " ".join(parts + group)


class Reader:
    """Reads pages as nested tags and blocks of text."""

    def __init__(self):
        self.labels: dict[tuple[str, str], str] = {}
        self.raw_end = {name: re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.IGNORECASE) for name in RAW}

    def label(self, tag: str, attributes: str) -> str:
        """The tag with the words of its class, id and role."""
        known = self.labels.get((tag, attributes))
        if known is None:
            words = []
            for name, value in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), value.strip("\"'")
                if name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
                    words.append("hidden")
                elif name != "style":
                    words += [w.lower() for w in NAME.findall(value)]
            if len(self.labels) > SHAPES:
                self.labels = {}
            known = self.labels[tag, attributes] = ".".join(dict.fromkeys([tag, *words]))
        return known

    def read(self, page: str) -> tuple[tuple, list[tuple[str, str, int]]]:
        """The page's shape, and its blocks: slot, text and linked characters.

        A shape is nested tuples of tag, whether it is repeated, and what it holds.
        """
        blocks, line, links, in_link = [], [], 0, False
        stack = [("", "", [])]  # tag, slot and content of each open element

        def end_block() -> None:
            nonlocal links
            text = " ".join("".join(line).split()) if line else ""
            if text:
                _, slot, content = stack[-1]
                blocks.append((slot, text, min(links, len(text))))
                if not content or content[-1][0] != "#":
                    content.append(("#", False, ()))
            line.clear()
            links = 0

        def close() -> None:
            tag, slot, content = stack.pop()
            shape, around = (slot.rpartition("/")[2], tuple(content)), stack[-1][2]
            if around and (around[-1][0], around[-1][2]) == shape:
                around[-1] = (shape[0], True, shape[1])
            else:
                around.append((shape[0], False, shape[1]))

        at, end = 0, len(page)
        while at < end:
            found = TAG.search(page, at)
            text = page[at:found.start() if found else end]
            if text:
                text = html.unescape(text) if "&" in text else text
                line.append(text)
                links += len(text) if in_link else 0
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in RAW:
                if not closing:
                    last = self.raw_end[tag].search(page, at)
                    at = last.end() if last else end
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    line.append(" ")
                # A word such as "hidden" sets an inline element apart from its line.
                if tag != "span" or closing and stack[-1][0] != "span" or not closing and ASIDE_WORDS.isdisjoint(self.label(tag, attributes).split(".")):
                    continue
            end_block()
            if closing:
                if any(tag == name for name, _, _ in stack):
                    while stack[-1][0] != tag:
                        close()
                    close()
                continue
            if tag in EMPTY:
                continue
            ended = ENDED.get(tag, ())
            while stack[-1][0] == "p" or stack[-1][0] in ended:
                close()
            if len(stack) < DEPTH:
                stack.append((tag, f"{stack[-1][1]}/{self.label(tag, attributes)}", []))
        end_block()
        while len(stack) > 1:
            close()
        return tuple(stack[0][2]), blocks


def level_of(shape: tuple) -> Level:
    """A page's shape as a level; aligning it with itself folds what repeats."""
    plain, level = Level(), Level()
    for name, again, inside in shape:
        plain.names.append(name)
        plain.optional.append(False)
        plain.again.append(again)
        plain.tied.append(False)
        plain.inside.append(level_of(inside) if inside else None)
    plain.seen = True
    level.align(plain)
    return level


class Wrapper:
    """The wrapper of a site's pages, with what they put into its slots."""

    def __init__(self, saved: str | None = None):
        level, self.slots = json.loads(saved) if saved else (None, {})
        self.level, self.shapes = Level(level), set()

    def saved(self) -> str:
        return json.dumps([self.level.saved(), self.slots])

    def add_page(self, shape: tuple, blocks: list[tuple[str, str, int]]) -> None:
        if shape not in self.shapes:
            self.shapes.add(shape)
            self.level.align(level_of(shape))
        held: dict[str, list] = {}
        for slot, text, links in blocks:
            known = held.get(slot)
            if known is None:
                held[slot] = [1, len(text), links, text]
            else:
                known[1] += len(text)
                known[2] += links
                known[3] = None if known[3] != text else text
        self.add_slots(held)

    def add_slots(self, slots: dict[str, list]) -> None:
        """Per slot: pages, characters, linked characters, and the text if it is always the same."""
        for slot, (pages, size, links, text) in slots.items():
            known = self.slots.get(slot)
            if known is None:
                self.slots[slot] = [pages, size, links, text]
            else:
                known[0] += pages
                known[1] += size
                known[2] += links
                known[3] = text if known[3] == text else None

    def align(self, other: Wrapper) -> None:
        self.level.align(other.level)
        self.add_slots(other.slots)

    def content_slots(self) -> list[list[str]]:
        """Slots of main text, in sets of falling preference: of articles, of the page's main part, and all."""
        total = sum(size - links for _, size, links, _ in self.slots.values()) or 1
        aside: dict[str, bool] = {"": False}

        def is_aside(path: str) -> bool:
            if path not in aside:
                around, _, label = path.rpartition("/")
                tag, *words = label.split(".")
                in_article = any(p.partition(".")[0] in ("article", "main") for p in around.split("/"))
                if tag in ("html", "body", "main"):
                    found = False
                elif tag in ASIDE_TAGS or tag == "header" and not in_article:
                    found = True
                else:
                    named = not ASIDE_WORDS.isdisjoint(words) or "header" in words and not in_article
                    remarks = not COMMENT_WORDS.isdisjoint(words)
                    found = named or remarks
                    if found:
                        # A wide element can be named after something that it merely holds.
                        below = [(slot[len(path):], size - links) for slot, (_, size, links, _) in self.slots.items() if slot == path or slot.startswith(path + "/")]
                        holds = any(part.partition(".")[0] in ("main", "h1") for slot, _ in below for part in slot.split("/"))
                        found = not holds and (remarks or sum(size for _, size in below) <= total / 2)
                aside[path] = is_aside(around) or found
            return aside[path]

        kept = {slot: values for slot, values in self.slots.items() if not is_aside(slot)}
        within = lambda tag: [s for s in kept if any(p.partition(".")[0] == tag for p in s.split("/"))]
        varied = sum(size for _, size, _, text in kept.values() if text is None)
        fixed = lambda pages, size, text: text is not None and pages >= AGREEING and size < varied
        rest = [slot for slot, (pages, size, links, text) in kept.items() if links <= LINKED * size and not fixed(pages, size, text)]
        return [slots for slots in (within("article"), within("main"), rest) if slots]


def site(url: Column) -> Column:
    """The host of an address; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def site_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The wrapper of each ``site``: ``expression``, the regular expression over its tags, and ``slots``, those of main text as JSON."""
    def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, wrappers, shapes = Reader(), {}, 0
        passed_on = lambda: pa.RecordBatch.from_arrays([pa.array(list(wrappers)), pa.array([w.saved() for w in wrappers.values()])], ["site", "wrapper"])
        for batch in batches:
            for part in slices(batch, "html"):
                for name, page in zip(part.column("site").to_pylist(), part.column("html").to_pylist()):
                    wrapper = wrappers.setdefault(name, Wrapper())
                    shapes -= len(wrapper.shapes)
                    wrapper.add_page(*reader.read(page or ""))
                    shapes += len(wrapper.shapes)
                    if len(wrappers) > SITES or shapes > SHAPES:
                        yield passed_on()
                        wrappers, shapes = {}, 0
        if wrappers:
            yield passed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, whole = None, Wrapper()
        for batch in batches:
            for name, saved in zip(batch.column("site").to_pylist(), batch.column("wrapper").to_pylist()):
                whole.align(Wrapper(saved))
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([whole.saved()], pa.string())], ["site", "wrapper"])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Wrapper(saved) for saved in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("site"), pa.array([w.level.expression() for w in found], pa.string()),
                                              pa.array([json.dumps(w.content_slots()) for w in found], pa.string())], ["site", "expression", "slots"])

    rows = pages.select(site(F.col(url_column)).alias("site"), F.col(html_column).alias("html"))
    parts = rows.mapInArrow(infer, "site string, wrapper string").withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    # A site that all tasks have met is put together in two steps.
    parts = parts.groupBy("site", "part").applyInArrow(merge, "site string, wrapper string")
    return parts.groupBy("site").applyInArrow(merge, "site string, wrapper string").mapInArrow(describe, "site string, expression string, slots string")


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: the id, the address and ``text``, its blocks in order with a line feed between them.

    Character references are decoded and white space inside a block becomes one space.  A page without main text, and a null page, give an
    empty text; pages without an address are one site.  Repeated rows are read each, and other columns are not read.
    """
    wrappers = stored(site_wrappers(pages, url_column, html_column), "site-wrappers")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = Reader(), {}
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                for page, slots in zip(part.column("html").to_pylist(), part.column("slots").to_pylist()):
                    if slots not in known:
                        known = known if len(known) < SITES else {}
                        known[slots] = [frozenset(s) for s in json.loads(slots or "[]")]
                    blocks = reader.read(page or "")[1]
                    found = (["\n".join(text for slot, text, _ in blocks if slot in chosen)] for chosen in known[slots])
                    texts.append(next((text for text, in found if text), ""))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), site(F.col(url_column)).alias("site"))
    rows = rows.join(wrappers.select("site", "slots"), "site", "left").select("id", "url", "html", "slots")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "url")}
    return (rows.mapInArrow(run, f"id {kinds['id']}, url {kinds['url']}, text string")
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text"))
