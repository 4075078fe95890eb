"""The main text of web pages, by the templates that the pages of a host share."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.scratch import stored
from courtside.operators.joins import left_join

#: An element's attributes. A quoted value may hold ``>``; a quote that is never closed is an ordinary character.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select|button)(?=[\s/>]).*?(?:</\1\s*>|$)"
    rf"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold others and are closed.
CONTAINERS = frozenset("html head body main article section div header footer nav aside form ul ol dl table blockquote figure details dialog center".split())
#: What an element's name, class, id or role says about parts that are not the article.
ASIDE = frozenset(
    "head nav navbar navigation menu header banner masthead footer aside sidebar form ad ads advert adverts advertisement sponsor sponsored promo notice notices"
    " cookie cookies consent popup modal newsletter subscribe comment comments respond reply replies related share social breadcrumb breadcrumbs widget dialog".split()
)
#: Words that say nothing about the content beside a word of ``ASIDE``, as in "ad-slot".
LAYOUT = frozenset("area articles bar block bottom box container group inner item items left links list posts right section signup site slot top unit wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
#: Part of a host's text that the main element of a page without an article has to hold.
MOST = 0.8
#: Text belongs to a host's template if it stands in this share of its pages, and in this many.
REPEATED_SHARE = 0.8
REPEATED_PAGES = 3

PARTS = "host string, path string, text long, page long, times int, chars long"


class Block(NamedTuple):
    """A stretch of text and the containers around it, outermost first, then its own element if that has attributes."""

    path: str
    text: str


def _container(name: str, attributes: str) -> str:
    """An element with its classes and role, and with its id if it is a container: other ids are link targets."""
    names = []
    for kind, *values in NAMES.findall(attributes):
        if kind.lower() != "id" or name in CONTAINERS:
            names += ["-".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", n)).lower() for n in "".join(values).split()]
    return ".".join([name, *filter(None, names)])


def read_page(page: str | None) -> tuple[list[Block], Counter]:
    """The blocks of a page in order, and how often each path of containers opens.

    Comments, scripts, styles and controls are skipped. Missing end tags and a
    page that breaks off do no harm.
    """
    blocks, opened, stack = [], Counter(), [""]
    pieces: list[str] = []
    at, own = 0, ""

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(stack[-1] + own, text))
        pieces.clear()

    page = page or ""
    for token in TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE:
            continue
        close()
        own = f"/{_container(name, token[4])}" if token[4] and name not in CONTAINERS else ""
        if name in CONTAINERS and not token[2]:
            stack.append(f"{stack[-1]}/{_container(name, token[4])}")
            opened[stack[-1]] += 1
        elif name in CONTAINERS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if re.split(r"[/.]", stack[i].rpartition("/")[2])[0] == name), len(stack))
            del stack[depth:]
    pieces.append(page[at:])
    close()
    return blocks, opened


def _marked(name: str) -> bool:
    words = set(name.split("-"))
    return bool(words & ASIDE) and words <= ASIDE | LAYOUT


@lru_cache(100_000)
def is_aside(path: str, below: str = "") -> bool:
    """Whether a container between ``below`` and the end of ``path`` is marked as no part of the article.

    A name counts as a whole: "ad-slot" marks an advert, "share-price" marks nothing.
    """
    return any(map(_marked, re.split(r"[/.]", path[len(below) :])))


def token_of(block: Block) -> int:
    """A number for the text of a block and its place in the page, never 0."""
    return xxhash.xxh64_intdigest(f"{block.path}\n{block.text}") - (1 << 63) or 1


def main_path(blocks: list[Block]) -> str:
    """The container that a page by itself shows to be its main one."""
    sizes = Counter()
    for path, text in blocks:
        if not is_aside(path):
            for end in [i for i, c in enumerate(path + "/") if c == "/"]:
                sizes[path[:end]] += len(text)
    articles = [p for p in sizes if re.split(r"[/.]", p.rpartition("/")[2])[0] in ARTICLE]
    enough = articles or [p for p, n in sizes.items() if n >= MOST * sizes[""]]
    return min(enough, key=lambda p: (p.count("/") * (1 if articles else -1), -sizes[p], p), default="")


def main_text(page: str | None, path: str | None, repeated: Collection[int] = ()) -> str:
    """The blocks inside the first containers called ``path``, or inside the page's own main one if it lacks that.

    Leaves out blocks whose number is in ``repeated``.
    """
    blocks, opened = read_page(page)
    if not path or path not in opened:
        path = main_path(blocks)
    inside = (b for b in blocks if (b.path + "/").startswith(path + "/") and not is_aside(b.path, path))
    return "\n".join(b.text for b in inside if token_of(b) not in repeated)


def page_tokens(pages: DataFrame) -> DataFrame:
    """The occurrence vector of every token of each host, summed up in one row.

    A token is a container's path (``text`` is 0) or a text at its path.
    ``vector`` is a sum of hashes over the pages that have it and how often,
    so no task sees a whole host. Pages of one text count as one page.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"], strict=True):
                blocks, opened = read_page(page)
                best = main_path(blocks)
                own = [b for b in blocks if not is_aside(b.path)]
                chars = sum(len(b.text) for b in own if (b.path + "/").startswith(best + "/"))
                number = xxhash.xxh64_intdigest("\n".join(b.text for b in own)) - (1 << 63)
                rows += [(host, path, 0, number, times, chars * (path == best)) for path, times in opened.items()]
                rows += [(host, b.path, token_of(b), number, times, 0) for b, times in Counter(own).items()]
            yield pd.DataFrame(rows, columns=["host", "path", "text", "page", "times", "chars"])

    found = pages.select("host", "html").mapInPandas(parts, PARTS)
    once = found.groupBy("host", "path", "text", "page").agg(F.max("times").alias("times"), F.max("chars").alias("chars"))
    vector = F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector")
    return once.groupBy("host", "path", "text").agg(
        vector, F.count("*").alias("pages"), F.max("times").alias("times"), F.sum("chars").alias("chars"), F.count_if(F.col("chars") > 0).alias("mains")
    )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, path, repeated): where the main text of each host's pages is, and the texts that its template puts there.

    Containers with one occurrence vector form a class. The class that holds
    the main container of the most pages is the frame of the template, so that
    a few odd pages do not decide for their host. Of the frame's slots, the one
    that is the main container most often is taken.

    Texts nest in that slot if they stand inside it. They can only occur on
    pages that have the slot, so their number of pages tells how far their
    vectors agree with its own. Texts on nearly all of these pages are part of
    the template. They are no more than fit on a page or two. A host with fewer
    than ``REPEATED_PAGES`` different pages has no such texts.
    """
    tokens = stored(page_tokens(pages), "page-tokens")
    paths = tokens.where("text = 0")
    members = Window.partitionBy("host", "vector")
    classed = paths.withColumns({"members": F.count("*").over(members), "held": F.sum("mains").over(members)})
    frame = Window.partitionBy("host").orderBy(F.desc("held"), (F.col("times") == 1).desc(), F.desc("pages"), F.desc("members"), F.desc("mains"), F.desc("chars"), "path")
    slots = classed.withColumn("place", F.row_number().over(frame)).where("place = 1 AND chars > 0")
    slots = stored(slots.select("host", F.col("path").alias("slot"), F.col("pages").alias("slot_pages")), "slots")
    texts = tokens.where((F.col("text") != 0) & (F.col("pages") >= REPEATED_PAGES)).select("host", "path", "text", "pages")
    nested = F.startswith(F.concat("path", F.lit("/")), F.concat("slot", F.lit("/")))
    repeated = left_join(texts, slots, "host").where(nested & (F.col("pages") >= REPEATED_SHARE * F.col("slot_pages")))
    listed = repeated.groupBy("host").agg(F.collect_set("text").alias("repeated"))
    return slots.join(listed.hint("shuffle_merge"), "host", "left").select("host", F.col("slot").alias("path"), "repeated")


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with its main text in ``text``, one line a block; empty if there is none.

    Reads ``page_id``, ``url`` and ``html``; other columns are dropped. Null
    html is an empty page. Pages without a host in their url share a template,
    and repeated rows count once for it. A page that lacks its host's main
    container is judged by itself.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    joined = left_join(hosted, stored(deduce_templates(hosted), "templates"), "host")

    def texts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, path, repeated in batches:
            known = (() if r is None else frozenset(r.tolist()) for r in repeated)
            yield pd.Series([main_text(*row) for row in zip(page, path, known, strict=True)], dtype=object)

    return joined.select("page_id", "url", F.pandas_udf(texts, "string")("html", "path", "repeated").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
