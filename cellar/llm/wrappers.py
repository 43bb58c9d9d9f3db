"""Extract the main text of web pages with one learned wrapper per host.

Pages of a host share a template.  Every page becomes a small tree of slots:
elements of the same kind under the same parent share a slot.  Simple tree
matching aligns it with the tree of the host's reference page.  A text block that
stands in the same slot on nearly all different pages of the host is template,
whatever else the slot holds; any other block is content, unless its element or
the names of that mark it as page furniture (menus, adverts, forms, comments and
the like).  Names alone mark neither an element that holds the page's main part
nor text, tables and figures inside an article.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.llm.url_rules import url_host
from cellar.sources.tables import read_table

# A text block is template if it stands in a slot on this share of at least so many different pages of the host.
CONSTANT_SHARE = 0.8
MIN_PAGES = 5

# Elements that never hold main text.
FURNITURE = frozenset(
    "head nav header footer aside form dialog menu".split()
)
# Elements without text of their own that may stand in the middle of a sentence.
SILENT = frozenset("script style noscript template iframe object svg canvas button select textarea".split())
# Words in class, id or role that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|side-?bar|aside|"
    r"comments?(?:list|area|section|thread|box|form)?|disqus|replies|cookies?(?:bar|banner|notice)?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|complementary|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names such as "with-sidebar" or "no-comments" tell what a layout has, not what an element is.
LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:with|without|no|has)[_-]+[^\s_-]+", re.IGNORECASE)
# Where a small letter meets a capital, as in "commentList", a new word begins.
NEW_WORD = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Inside an article these are content, whatever they are called.
CONTENT = frozenset("p table thead tbody tr td th figure figcaption pre blockquote dl dt dd h1 h2 h3 h4 h5 h6".split())
# A page's own heading may be marked as header inside these.
ARTICLE = frozenset(("article", "main"))
# Names of these describe the whole page, not a part of it.
UNNAMED = ARTICLE | {"body", "html"}

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that an opening tag of the same group ends.
ENDED_BY = {
    **{name: frozenset(("p",)) for name in "p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside nav header footer form blockquote pre main hr".split()},
    "li": frozenset(("li", "p")), "dt": frozenset(("dt", "dd", "p")), "dd": frozenset(("dt", "dd", "p")),
    "tr": frozenset(("tr", "td", "th", "p")), "td": frozenset(("td", "th", "p")), "th": frozenset(("td", "th", "p")), "option": frozenset(("option",)),
}
BARRIERS = frozenset("div ul ol dl table section article aside nav header footer form blockquote main body html".split())
MAX_DEPTH = 60
# Number that stands for a whole page where slots are counted.
WHOLE_PAGE = -1


@dataclass
class Slot:
    """Elements of one kind under one parent."""

    name: str
    furniture: bool = False
    in_article: bool = False
    children: dict[str, Slot] = field(default_factory=dict)
    parent: Slot | None = None
    # Marked as furniture by names only.
    named: bool = False
    # An article that is not named as a comment or the like; within is also true for all inside it.
    article: bool = False
    within: bool = False
    # Whether a main or h1 element is inside, and the characters of all text and of the articles inside.
    heart: bool = False
    size: int = 0
    article_size: int = 0


class SlotTree(HTMLParser):
    """Builds a page's slots and, in page order, its text blocks with the slot of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Slot("")
        self.slots: list[Slot] = []
        self.open: list[tuple[str, Slot]] = [("", self.root)]
        self.blocks: list[tuple[Slot, str]] = []
        self.text: list[str] = []
        self.text_slot = self.root
        self.silent = Slot("silent", furniture=True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT or self.open[-1][1] is self.silent:
            if tag not in VOID:
                self.open.append((tag, self.silent))
            return
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in ENDED_BY:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ENDED_BY[tag]:
                    del self.open[at:]
                elif self.open[at][0] in BARRIERS:
                    break
        if tag in VOID:
            return
        parent = self.open[-1][1]
        marks = {name: value for name, value in attrs if name in ("class", "id", "role") and value}
        furniture = tag in FURNITURE and not (tag == "header" and parent.in_article)
        names = NEW_WORD.sub("-", " ".join(marks.values()))
        marked = FURNITURE_NAMES.search(names) is not None and FURNITURE_NAMES.search(LAYOUT_NAMES.sub("", names)) is not None
        named = marked and tag not in UNNAMED and not (parent.in_article and tag in CONTENT)
        # Class names without their numbers tell kinds of elements apart; ids would give each its own slot.
        kind = re.sub(r"[\d\s]+", " ", marks.get("class", "")).strip()
        label = f"{tag} {kind} {'furniture' if furniture or named else ''}".strip()
        slot = parent.children.get(label)
        if slot is None:
            article = tag == "article" and not marked
            slot = Slot(
                label, parent.furniture or furniture, parent.in_article or tag in ARTICLE, parent=parent, named=named,
                article=article, within=parent.within or article, heart=tag in ("main", "h1"),
            )
            self.slots.append(slot)
            if len(self.open) < MAX_DEPTH:
                parent.children[label] = slot
        self.open.append((tag, slot))

    def handle_endtag(self, tag: str) -> None:
        within = self.open[-1][1] is self.silent
        if tag in INLINE and not within:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if self.open[at][1] is not self.silent:
                    self.end_block()
                del self.open[at:]
                return
        if not within:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is self.silent:
            return
        self.text_slot = self.open[-1][1]
        self.text.append(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.text_slot, text))

    def settle_names(self) -> None:
        """Mark elements with furniture names, now that it is known which of them hold the page's main part."""
        if not any(slot.named for slot in self.slots):
            return
        for slot, text in self.blocks:
            slot.size += len(text)
        # Parents come before their children.
        for slot in reversed(self.slots):
            if not slot.furniture:
                slot.parent.size += slot.size
                slot.parent.article_size += slot.size if slot.article else slot.article_size
                slot.parent.heart |= slot.heart
        for slot in self.slots:
            slot.furniture |= slot.parent.furniture or (slot.named and not self.holds_main_part(slot))

    def holds_main_part(self, slot: Slot) -> bool:
        """An h1 or main element, most text of the page's articles or, outside of which there is no article, most text."""
        return (
            slot.heart
            or 2 * slot.article_size > self.root.article_size
            or (2 * slot.size > self.root.size and (slot.within or not self.root.article_size))
        )


def parse_page(html: str) -> SlotTree:
    """Read a page; a tag that is cut off at the end is left out."""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[/!a-zA-Z]|<$", html[last:]):
        html = html[:last]
    tree = SlotTree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    tree.settle_names()
    return tree


def outline(slot: Slot) -> str:
    """A slot tree without texts, one line per slot: its depth and name."""
    lines: list[str] = []
    waiting = [(0, slot)]
    while waiting:
        depth, slot = waiting.pop()
        lines.append(f"{depth} {slot.name}")
        waiting.extend((depth + 1, child) for child in reversed(slot.children.values()))
    return "\n".join(lines)


@dataclass
class Template:
    """A slot of a reference page, numbered in page order."""

    number: int
    name: str
    children: list[Template] = field(default_factory=list)


def read_outline(text: str) -> Template:
    path: list[Template] = []
    for number, line in enumerate(text.split("\n")):
        depth, _, name = line.partition(" ")
        node = Template(number, name)
        del path[int(depth) :]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def match(slot: Slot, template: Template) -> tuple[int, list[tuple[Slot, int]]]:
    """Simple tree matching: the largest ordered alignment of two trees with equal roots.

    Returns its size and the aligned slots with their number in the template.
    """
    if slot.name != template.name:
        return 0, []
    left, right = list(slot.children.values()), template.children
    best: list[list[tuple[int, list]]] = [[(0, [])] * (len(right) + 1)]
    for child in left:
        row = [(0, [])]
        for j, other in enumerate(right):
            size, pairs = match(child, other)
            options = [row[j], best[-1][j + 1]]
            if size:
                options.append((best[-1][j][0] + size, [best[-1][j], pairs]))
            row.append(max(options, key=lambda option: option[0]))
        best.append(row)
    size, linked = best[-1][-1]
    aligned = [(slot, template.number)]
    while linked:
        (_, earlier), pairs = linked
        aligned.extend(pairs)
        linked = earlier
    return size + 1, aligned


class Aligner:
    """Aligns pages with their host's reference; keeps the outlines it has read."""

    def __init__(self) -> None:
        self.known: dict[str, Template] = {}

    def align(self, tree: SlotTree, reference: str | None) -> dict[int, int]:
        """Template number by ``id`` of the page's slot."""
        if reference is None:
            return {}
        if reference not in self.known:
            if len(self.known) > 1000:
                self.known.clear()
            self.known[reference] = read_outline(reference)
        return {id(slot): number for slot, number in match(tree.root, self.known[reference])[1]}


def main_text(
    html: str | None, reference: str | None = None, constant: list[dict[str, int]] | None = None, aligner: Aligner | None = None
) -> str:
    """The page's content blocks in page order, joined by an empty line.

    ``constant`` has the slot and text_key of the host's template texts.
    """
    tree = parse_page(html or "")
    numbers = (aligner or Aligner()).align(tree, reference) if constant else {}
    template = {(one["slot"], one["text_key"]) for one in constant or ()}
    return "\n\n".join(
        text
        for slot, text in tree.blocks
        if not slot.furniture and not (id(slot) in numbers and (numbers[id(slot)], text_key(text)) in template)
    )


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Per host with ``MIN_PAGES`` different pages or more: the reference outline and its constant slots with their texts.

    ``pages`` has page_id, host and html.  All pages of a host are counted, but
    pages with the same text outside page furniture count once: copies of one
    article do not make it template.
    """
    chosen = pages.where("html IS NOT NULL").groupBy("host").agg(
        F.min_by("html", F.struct("page_id", F.xxhash64("html"))).alias("html"), F.count(F.lit(1)).alias("n_pages")
    )

    @F.arrow_udf("string")
    def outlines(html: pa.Array) -> pa.Array:
        return pa.array([outline(parse_page(page).root) for page in html.to_pylist()], pa.string())

    references = staged(
        chosen.where(F.col("n_pages") >= MIN_PAGES).select("host", outlines("html").alias("reference")), "reference_pages"
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner()
        for batch in batches:
            hosts, slots, texts, pages = [], [], [], []
            for host, html, reference in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                tree = parse_page(html)
                numbers = aligner.align(tree, reference)
                page = text_key("\n".join(text for slot, text in tree.blocks if not slot.furniture))
                hosts.append(host)
                slots.append(WHOLE_PAGE)
                texts.append(0)
                pages.append(page)
                for number, text in {(numbers[id(slot)], text) for slot, text in tree.blocks if not slot.furniture and id(slot) in numbers}:
                    hosts.append(host)
                    slots.append(number)
                    texts.append(text_key(text))
                    pages.append(page)
            yield pa.record_batch(
                [pa.array(hosts, pa.string()), pa.array(slots, pa.int32()), pa.array(texts, pa.int64()), pa.array(pages, pa.int64())],
                ["host", "slot", "text_key", "page_key"],
            )

    filled = pages.where("html IS NOT NULL").join(references, "host").select("host", "html", "reference").mapInArrow(
        fill, "host string, slot int, text_key long, page_key long"
    )
    counted = staged(filled.distinct().groupBy("host", "slot", "text_key").count().where(F.col("count") >= CONSTANT_SHARE * MIN_PAGES), "slot_texts")
    different = counted.where((F.col("slot") == WHOLE_PAGE) & (F.col("count") >= MIN_PAGES)).select("host", F.col("count").alias("n_pages"))
    constant = (
        counted.where(F.col("slot") != WHOLE_PAGE).join(different, "host")
        .where(F.col("count") >= CONSTANT_SHARE * F.col("n_pages"))
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("slot", "text_key"))).alias("constant"))
    )
    return staged(references.join(constant, "host").select("host", "reference", "constant"), "wrappers")


def text_key(text: str) -> int:
    """64-bit key of a text, equal in every task."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A NULL or empty html, or one without content, gives an empty text.  Hosts
    with fewer than ``MIN_PAGES`` different pages have no wrapper; there only the marks of
    page furniture decide.  Pages without a host are taken as one host;
    repeated rows are extracted each.
    """
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = learn_wrappers(pages.select("page_id", "host", "html"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, reference: pa.Array, constant: pa.Array) -> pa.Array:
        aligner = Aligner()
        rows = zip(html.to_pylist(), reference.to_pylist(), constant.to_pylist(), strict=True)
        return pa.array([main_text(*row, aligner) for row in rows], pa.string())

    texts = pages.join(wrappers, "host", "left").select("page_id", "url", extract("html", "reference", "constant").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
