"""Main text of web pages by paths that a host's pages agree on.

Pages of one host share a template.  Every page scores its containers by the
plain text directly below them and votes for the path of the best one, written
as tags and classes with digits generalised.  Spark adds up the votes per host,
and every page is then read again with its host's winning path, widened by the
heading, lead or last paragraphs that stand around it.  A page that lacks the
path falls back to its own best container, so a host with several templates
loses nothing.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from campaignlens.llm.text import unused_names
from campaignlens.session import materialize

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article.
ASIDE = set("nav footer aside form button select textarea script style noscript iframe object svg math "
            "template dialog menu head title canvas audio video".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words in a class name or id that mark menus, adverts, notices, comments and the like.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|"
    r"comments?|commentlist|disqus|replies|respond|sidebar|side-bar|widgets?|menu|nav|navbar|navigation|"
    r"breadcrumbs?|pagination|pager|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|"
    r"popup|modal|footer|masthead|topbar|site-header|page-header|skip-link)(?:$|[\s_-])", re.IGNORECASE)
#: Names that only say whether the page has such a part, as in has-sidebar.
STATES = re.compile(r"(?:^|[_-])(?:has|no|with|without)[_-]", re.IGNORECASE)
#: Readers' comments are often longer than the article.
COMMENTS = re.compile(r"comment|disqus|replies|respond", re.IGNORECASE)
#: An open paragraph ends where one of these begins.
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                       "h6 header hr main menu nav ol p pre section table ul".split())
#: A new item ends an open one of the same list or table.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose text belongs to the article rather than to the page around it.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd".split())
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body"}


def aside_names(names: str) -> list[str]:
    """Those of the class names and ids that mark an aside."""
    return [name for name in names.split() if ASIDE_NAMES.search(name) and not STATES.search(name)]


class Page(HTMLParser):
    """The text blocks of a page, each with the containers around it, read in time linear in the page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int]] = []
        #: Where in ``open`` the elements of each tag stand, those that are no inline elements, and those of SCOPES.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.block_places: list[int] = []
        self.scope_places: list[int] = []
        #: Of every container its tag with classes, the container around it, its depth and whether it is (in) an article.
        self.labels, self.parents, self.depths, self.in_article = [""], [0], [0], [False]
        self.blocks: list[tuple[int, str, int, bool]] = []
        #: Asides by name: the one around each, and the share of the page's plain text that clears it.
        self.named: list[tuple[int, float]] = [(0, 0.0)]
        self.named_of: list[int] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_named()

    def drop_named(self) -> None:
        """Drop the asides known only by name, except those that hold most of the page's plain text.

        Where article or main elements have text, only theirs counts, so an advert next to a short article goes.
        """
        plain = [0.0] * len(self.named)
        if len(plain) == 1:
            return
        everywhere = not any(self.in_article[container] for container, *_ in self.blocks)
        for at, (container, text, linked, _) in zip(self.named_of, self.blocks):
            if everywhere or self.in_article[container]:
                plain[at] += max(0, len(text) - linked)
        for at in range(len(plain) - 1, 0, -1):
            plain[self.named[at][0]] += plain[at]
        stays = [True] * len(plain)
        for at, (around, share) in enumerate(self.named[1:], 1):
            stays[at] = stays[around] and plain[at] > share * plain[0]
        self.blocks = [block for at, block in zip(self.named_of, self.blocks) if stays[at]]

    @property
    def container(self) -> int:
        return self.open[-1][1] if self.open else 0

    @property
    def aside(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            prose = bool(self.block_places) and self.open[self.block_places[-1]][0] in PROSE
            self.blocks.append((self.container, text, self.linked, prose))
            self.named_of.append(self.open[-1][3] if self.open else 0)
        self.text, self.linked = [], 0

    def close_tag(self, at: int) -> None:
        if self.block_places and self.block_places[-1] >= at:
            self.end_block()
        for tag, *_ in self.open[at:]:
            self.places[tag].pop()
        for places in (self.block_places, self.scope_places):
            while places and places[-1] >= at:
                places.pop()
        del self.open[at:]

    def close_before(self, tag: str) -> None:
        """Close the paragraph, item, row or cell that the new tag ends."""
        ends = ("p",) if tag in CLOSES_PARAGRAPH else SIBLINGS.get(tag, ())
        while ends:
            at = max((self.places[end][-1] for end in ends if self.places[end]), default=-1)
            if at < 0 or self.scope_places and self.scope_places[-1] > at:
                return
            self.close_tag(at)
            if tag != "tr":
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        self.close_before(tag)
        given = {name: value or "" for name, value in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}"
        inside_article = self.places["article"] or self.places["main"]
        aside = (self.aside or tag in ASIDE or tag == "header" and not inside_article
                 or given.get("role", "").lower() in ASIDE_ROLES or "hidden" in given)
        marks = [] if aside or tag in ("html", "body", "article", "main") else aside_names(names)
        aside = aside or bool(marks) and tag in INLINE
        named = self.open[-1][3] if self.open else 0
        container = self.container
        if tag not in INLINE:
            self.end_block()
            if tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"):
                self.labels.append(".".join([tag, *sorted(re.sub(r"\d+", "#", given.get("class", "")).split())[:3]]))
                self.parents.append(container)
                self.depths.append(self.depths[container] + 1)
                self.in_article.append(self.in_article[container] or tag in ("article", "main"))
                container = len(self.labels) - 1
            if marks:
                self.named.append((named, 0.9 if any(map(COMMENTS.search, marks)) else 0.5))
                named = len(self.named) - 1
            self.block_places.append(len(self.open))
        if tag in SCOPES:
            self.scope_places.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append((tag, container, aside, named))

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            at = self.places[tag][-1]
            if tag not in INLINE or not self.block_places or self.block_places[-1] < at:
                self.close_tag(at)

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.text.append(data)
            if self.places["a"]:
                self.linked += len(data)

    def summed(self, values: Iterable[tuple[int, float]], passed_on: float = 1.0) -> list[float]:
        """Per container the sum of its own values and of the share that each container inside passes on."""
        sums = [0.0] * len(self.labels)
        for container, value in values:
            sums[container] += value
        for at in range(len(sums) - 1, 0, -1):
            sums[self.parents[at]] += passed_on * sums[at]
        return sums

    def best(self) -> tuple[str, float]:
        """Path and score of the container with most plain text; text counts less the further down it lies."""
        scores = self.summed(((at, max(0.0, len(text) - 2.0 * linked)) for at, text, linked, _ in self.blocks), 0.7)
        for at, label in enumerate(self.labels):
            if label.split(".")[0] in ("article", "main"):
                scores[at] *= 1.5
        top = max(range(len(scores)), key=lambda i: (scores[i], -i))
        path, at = [], top
        while at:
            path.append(self.labels[at])
            at = self.parents[at]
        return " ".join(reversed(path)), scores[top]

    def at_path(self, path: str) -> set[int]:
        """The containers that ``path`` leads to."""
        steps = path.split(" ") if path else []
        on_path = [True] + [False] * (len(self.labels) - 1)
        for at in range(1, len(self.labels)):
            depth = self.depths[at]
            on_path[at] = on_path[self.parents[at]] and depth <= len(steps) and self.labels[at] == steps[depth - 1]
        return {at for at, on in enumerate(on_path) if on and self.depths[at] == len(steps)}

    def widened(self, chosen: set[int]) -> set[int]:
        """The containers around the chosen ones that hold the rest of the article, such as its heading.

        Paragraphs and headings outside count for a wider container, linked text there against it.  An article or
        main element is whole as it is.
        """
        prose = self.summed((at, len(text) - linked) for at, text, linked, is_prose in self.blocks if is_prose)
        links = self.summed((at, linked) for at, _, linked, _ in self.blocks)
        around = chosen
        while 0 not in around and not any(self.in_article[at] for at in around):
            around = {self.parents[at] for at in around}
            more, linked = (sum(of[at] for at in around) - sum(of[at] for at in chosen) for of in (prose, links))
            if more > linked:
                chosen = around
        return chosen

    def main_text(self, path: str | None) -> str:
        """The blocks of the article around the containers of ``path``, or around the page's own best one."""
        chosen = set() if path is None else self.at_path(path)
        # Every page has a root, but only where text lies right in it can it be the template's container.
        if not chosen or not path and all(container for container, *_ in self.blocks):
            chosen = self.at_path(self.best()[0])
        chosen = self.widened(chosen)
        inside = [False] * len(self.labels)
        for at in range(len(inside)):
            inside[at] = at in chosen or inside[self.parents[at]]
        return "\n\n".join(text for container, text, *_ in self.blocks if inside[container])


def mapped(frame: DataFrame, columns: list[str], schema: StructType, make) -> DataFrame:
    """Replace the named input columns by those that ``make(*values)`` returns for each row."""
    kept = [f.name for f in schema.fields if f.name in frame.columns and f.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                get = lambda name: batch.column(batch.schema.get_field_index(name))
                made = [make(*(v.as_py() for v in row)) for row in zip(*map(get, columns))]
                new = schema.fields[len(kept):]
                arrays = [pa.array([m[i] for m in made], pa.float64() if isinstance(f.dataType, DoubleType)
                                   else pa.string()) for i, f in enumerate(new)]
                yield pa.RecordBatch.from_arrays([*map(get, kept), *arrays], schema.names)

    return frame.mapInArrow(run, schema)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port; an empty string where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)),
                      F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host: columns ``host`` and ``path``."""
    schema = StructType().add("host", StringType()).add("path", StringType()).add("score", DoubleType())
    votes = mapped(pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html"), ["html"],
                   schema, lambda html: Page(html).best())
    # Every page has one vote; scores only decide between paths with equally many.
    return (votes.where("score > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("s"))
            .groupBy("host").agg(F.max_by("path", F.struct("n", "s", "path")).alias("path")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``main_text``, the article without menus, adverts, forms and the like.

    Blocks stand in page order with an empty line between them, and white
    space inside a block is one space.  NULL, empty and text-free pages give an
    empty text.  Pages without a host vote together.  Very long and
    deeply nested pages are read whole, in linear time.  Repeated rows are extracted alike, and an input column ``main_text`` is replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("html", "main_text")]
    host, path = unused_names(pages.columns, "host", "path")
    winners = materialize(host_paths(pages), "host-paths").toDF(host, path)
    rows = pages.select(*kept, "html", host_of(F.col("url")).alias(host)).join(winners, host, "left")
    schema = StructType([pages.schema[c] for c in kept]).add("main_text", StringType())
    return mapped(rows.select(*kept, "html", path), ["html", path], schema,
                  lambda html, path: (Page(html).main_text(path) if html else "",))
