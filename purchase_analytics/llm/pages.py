"""Main text of web pages, from containers that the pages of a host agree on.

A page's containers are scored by their running text, links counting against it. An article element, or else a
main element, around the best one is the article. Pages without either are judged together with the other
pages of their host: each page votes on every part beside its best container, described by the tags and classes that
lead to it, without numbers. A part belongs to the article if most pages that have it say so, and if its
text differs from article to article; notices, adverts and teasers come back. All pages are then read by the outcome.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from purchase_analytics.llm.components import written
from purchase_analytics.llm.texts import column, compute_columns
from purchase_analytics.llm.urls import host_and_path

#: What follows the < of a tag; the rest of the tag, in which quoted text may hold a >.
NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
AROUND_PARAGRAPHS = BLOCKS - {"p"}
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("iframe noscript script style textarea title".split())
DROPPED = frozenset("aside button dialog footer form head menu nav object select svg template".split())
#: Words of classes, ids and roles of elements that are not part of the article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer header login menu modal nav navbar navigation newsletter notice popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe widget".split())
#: Elements that no name drops: whole pages and articles, and headings, whose ids are only anchors.
KEPT = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Names of layouts tell what a part has or lacks, not what it is.
LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
ARTICLE_WORDS = frozenset("article entry post story".split())
#: What an element ends when it begins inside it, and where the search for that stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements inside each other that are told apart; deeper ones count as part of the last.
DEEPEST = 200


class Element(NamedTuple):
    tag: str
    place: int  # of the innermost container around it in the page's outline
    label: str
    dropped: bool
    linked: bool


class Block(NamedTuple):
    place: int
    label: str
    text: str
    linked: int


class Outline:
    """The containers of a page as a tree; neighbours with the same tag and classes are one. Number 0 is the page.

    A parent's number is smaller than its children's. `articles` and `mains` give the outermost such element around each.
    """

    def __init__(self) -> None:
        self.parents, self.depths, self.keys, self.articles, self.mains = [0], [0], [b""], [0], [0]
        self.known: dict[tuple[int, str], int] = {}

    def child(self, parent: int, tag: str, label: str) -> int:
        number = self.known.setdefault((parent, label), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.keys.append(blake2b(self.keys[parent] + label.encode("utf-8", "replace"), digest_size=8).digest())
            self.articles.append(self.articles[parent] or (number if tag == "article" else 0))
            self.mains.append(self.mains[parent] or (number if tag == "main" else 0))
        return number

    def inside(self, container: int) -> list[bool]:
        """Whether each container lies in this one."""
        found = [container == 0]
        for number in range(1, len(self.parents)):
            found.append(number == container or found[self.parents[number]])
        return found


def left_out(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element is not part of the article. A header inside an article holds its title."""
    words = {tag} if tag == "header" else set()
    if tag not in KEPT:
        words.update(w for name in names for w in re.findall("[a-z]+", LAYOUT.sub("", name)))
    if "header" in words and (in_article or words & ARTICLE_WORDS):
        words.discard("header")
    return tag in DROPPED or not DROPPED_NAMES.isdisjoint(words)


def opened(tag: str, attributes: str, parent: Element, outline: Outline) -> Element:
    named = [(k.lower(), v.strip("\"'").lower()) for k, v in ATTRIBUTE.findall(attributes)] if attributes else []
    in_article = bool(outline.articles[parent.place] or outline.mains[parent.place])
    dropped = parent.dropped or left_out(tag, [v for _, v in named], in_article)
    place, label = parent.place, parent.label
    if tag in BLOCKS or tag in CONTAINERS:
        classes = sorted({re.sub(r"[\d_/-]+", "", c) for k, v in named if k == "class" for c in v.split()} - {""})
        label = ".".join([tag, *classes])
        if tag in CONTAINERS:
            place = outline.child(place, tag, label)
    return Element(tag, place, label, dropped, parent.linked or tag == "a" and parent.tag != "h1")  # titles often link to their page


class Stack:
    """The open elements, and how many there are of each tag. Elements below the deepest level are only counted."""

    def __init__(self, outline: Outline) -> None:
        self.outline, self.elements = outline, [Element("", 0, "", False, False)]
        self.open: dict[str, int] = {}
        self.deeper: dict[str, int] = {}

    def push(self, tag: str, attributes: str) -> None:
        if len(self.elements) > DEEPEST:
            self.deeper[tag] = self.deeper.get(tag, 0) + 1
            return
        self.elements.append(opened(tag, attributes, self.elements[-1], self.outline))
        self.open[tag] = self.open.get(tag, 0) + 1

    def close(self, tags: Iterable[str], stop: set[str] | frozenset[str]) -> None:
        """End the innermost open element with one of these tags, unless one of `stop` is around it."""
        if self.deeper:
            for tag in tags:
                if self.deeper.get(tag):
                    self.deeper[tag] -= 1
                    return
        if not any(map(self.open.get, tags)):
            return
        for i in range(len(self.elements) - 1, 0, -1):
            if self.elements[i].tag in tags:
                for element in self.elements[i:]:
                    self.open[element.tag] -= 1
                del self.elements[i:]
                self.deeper = {}
                return
            if self.elements[i].tag in stop:
                return


def text_blocks(html: str) -> tuple[list[Block], Outline]:
    """The blocks of text outside dropped elements, in page order, with white space joined; and the page's outline.

    Every part of the page is read once, whatever its markup: where quotes or tags never end, they are not looked for again.
    """
    blocks: list[Block] = []
    outline = Outline()
    stack = Stack(outline)
    pieces: list[str] = []
    linked = at = 0
    quotes_end, raw_ends = True, {}

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack.elements[-1].dropped:
            pieces.append(text)
            linked += len(text) * stack.elements[-1].linked

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(stack.elements[-1].place, stack.elements[-1].label, text, linked))
        pieces.clear()
        linked = 0

    while True:
        begin = html.find("<", at)
        over = html.find(">", begin) + 1 if begin >= 0 else 0
        if not over and not html.startswith("<!--", begin):  # no tag is left
            add(html[at:])
            flush()
            return blocks, outline
        add(html[at:begin])
        named = NAME.match(html, begin + 1)
        if not named:
            if html.startswith("<!--", begin):
                over = html.find("-->", begin + 4) + 3
                at = over if over > 2 else len(html)
            elif html[begin + 1] in "!?/":
                at = over
            else:
                add("<")
                at = begin + 1
            continue
        rest = REST.match(html, named.end()) if quotes_end else None
        quotes_end = rest is not None
        at = rest.end() if rest else html.find(">", named.end()) + 1
        closing, tag = named[1], named[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            add(" ")
        if closing:
            stack.close((tag,), frozenset() if tag in BLOCKS or tag in ("td", "th") else BLOCKS)
        elif tag in RAW:
            if raw_ends.get(tag) != -1:
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                raw_ends[tag] = end.end() if end else -1
            at = raw_ends[tag] if raw_ends[tag] > 0 else len(html)
        elif tag not in VOID:
            if tag in BLOCKS:
                stack.close(("p",), AROUND_PARAGRAPHS)
            if tag in ENDS:
                stack.close(*ENDS[tag])
            stack.push(tag, html[named.end():at - 1])


def best_containers(blocks: list[Block], outline: Outline, share: float = 0.5) -> tuple[int, int]:
    """The container that surely belongs to the article, and the one that the page takes for all of it; links count against text.

    The first is the innermost container with at least `share` of the running text, or the whole article or main
    element around that. Where there is none, the article reaches as far up as more running text than links comes in:
    titles, leads and ends that stand beside.
    """
    scores = [0] * len(outline.parents)
    for block in blocks:
        scores[block.place] += len(block.text) - 2 * block.linked
    for number in range(len(scores) - 1, 0, -1):
        scores[outline.parents[number]] += scores[number]
    most = max(scores[1:], default=0)
    if most <= 0:
        return 0, 0
    core = max((n for n in range(1, len(scores)) if scores[n] >= share * most), key=lambda n: (outline.depths[n], scores[n], -n))
    whole = outline.articles[core] or outline.mains[core]
    if whole:
        return whole, whole
    around = [core]
    while outline.parents[around[-1]]:
        around.append(outline.parents[around[-1]])
    return core, max(around, key=scores.__getitem__)


class Part(NamedTuple):
    text: str
    path: int | None  # what the pages of a host vote on; null for what surely belongs to the article
    own: bool         # the page's own vote


def article_parts(html: str) -> tuple[list[Part], int | None]:
    """The parts of a page that may belong to its article, and a digest of what surely does, if others are in question."""
    blocks, outline = text_blocks(html)
    core, article = best_containers(blocks, outline)
    sure, likely = outline.inside(core), outline.inside(article)
    if core == article and (core == 0 or outline.articles[core] or outline.mains[core]):
        return [Part("\n".join(b.text for b in blocks if sure[b.place]), None, True)], None
    parts = []
    for block in blocks:
        if not sure[block.place]:
            path = blake2b(outline.keys[block.place] + b">" + block.label.encode("utf-8", "replace"), digest_size=8).digest()
            parts.append(Part(block.text, int.from_bytes(path, "little", signed=True), likely[block.place]))
        elif parts and parts[-1].path is None:
            parts[-1] = Part(parts[-1].text + "\n" + block.text, None, True)
        else:
            parts.append(Part(block.text, None, True))
    text = "\n".join(p.text for p in parts if p.path is None)
    return parts, int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


PART = StructType([StructField("text", StringType()), StructField("path", LongType()), StructField("own", BooleanType())])


def host_votes(parsed: DataFrame, least_articles: int) -> DataFrame:
    """For each host a map from paths to whether they belong to the article, where enough different articles have them."""
    beside = parsed.where("`page host` <> ''").select("page host", "core", F.explode(F.filter("parts", lambda p: p["path"].isNotNull())).alias("part"))
    seen = beside.select("page host", "core", "part.path", F.col("part.own").cast("int").alias("own"), F.xxhash64("part.text").alias("digest")).distinct()
    texts = seen.groupBy("page host", "path", "digest").agg(F.count("*").alias("articles"), F.sum("own").alias("votes"))
    paths = texts.groupBy("page host", "path").agg(F.sum("articles").alias("articles"), F.sum("votes").alias("votes"),
                                                   F.sum(F.when(F.col("articles") > 1, F.col("articles")).otherwise(0)).alias("repeated"))
    belongs = (F.col("votes") * 2 > F.col("articles")) & (F.col("repeated") * 2 <= F.col("articles"))
    return paths.where(F.col("articles") >= least_articles).groupBy("page host").agg(
        F.map_from_entries(F.collect_list(F.struct("path", belongs.alias("belongs")))).alias("page paths"))


def extract_pages(spark: SparkSession, pages: DataFrame, keep: list[str], *, url: str = "url", html: str = "html",
                  least_articles: int = 3) -> DataFrame:
    """The `keep` columns of every page with its main `text`, one line per block.

    A host decides on a path if at least `least_articles` different articles have text there; otherwise, and on
    pages without a host, a page's own choice counts. Copies of a page count once. Null html gives an empty text.
    """
    host = F.lower(host_and_path("url")[0])
    keep = [c for c in keep if c.lower() not in {"text", "page host", "page html", "page paths", "parts", "core"}]
    source = pages.withColumn("url", column(url)) if url != "url" else pages
    rows = source.select(*(column(c) for c in keep), host.alias("page host"), column(html).alias("page html"))

    def parse():
        kind = pa.list_(pa.struct([("text", pa.string()), ("path", pa.int64()), ("own", pa.bool_())]))

        def work(pages: pa.Array) -> list:
            found = [article_parts(p or "") for p in pages.to_pylist()]
            return [pa.array([[p._asdict() for p in parts] for parts, _ in found], kind), pa.array([core for _, core in found], pa.int64())]
        return work

    parsed = written(spark, compute_columns(rows, ["page html"], [*keep, "page host"], [StructField("parts", ArrayType(PART)), StructField("core", LongType())],
                                            parse), "pages")
    paths = written(spark, host_votes(parsed, least_articles), "host-paths")
    chosen = F.filter("parts", lambda p: p["path"].isNull() | F.coalesce(F.try_element_at("page paths", p["path"]), p["own"]))
    return parsed.join(paths, "page host", "left").select(*(column(c) for c in keep), F.array_join(F.transform(chosen, lambda p: p["text"]), "\n").alias("text"))


def run_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its main text."""
    found = extract_pages(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
