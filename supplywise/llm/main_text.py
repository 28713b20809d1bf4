"""The main text of web pages, by the template that pages of a host share.

Elements and text runs that occur on exactly the same pages of a host, in the
same numbers, form a class; classes that hold elements and occur on most
pages are nested by their elements' places and make up the host's template.
What the template leaves open are slots.  The text of a page is what stands
in its slots outside menus, notices and the like, without the template's own
text.  A marked article counts as a slot as a whole; if most of the text is
in it, the rest is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supplywise.llm.common import free_name, python_ready, settle
from supplywise.llm.url_rules import split_url
from supplywise.sources.erp import table_path

# A class belongs to the template if it is on this many pages and on half of the host's pages.
MIN_PAGES = 3
# Less text than this many characters is no main text beside an article.
LEAST_MAIN = 100

# Elements that hold others; only these nest, so forgotten ends of paragraphs do no harm.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table figure details dialog fieldset blockquote".split())
# Elements whose beginning and end part blocks of text, besides the containers.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption summary pre address hr legend option".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without page text.
SILENT = "script|style|title|noscript|template|textarea|select|button|iframe|svg|annotation|annotation-xml|object"
BESIDE = frozenset("head nav header footer aside dialog".split())
BESIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert".split())
# No article stands in these, so one that begins in them shows that their end was forgotten.
WITHOUT_ARTICLE = frozenset("head nav header".split())
# Text that a container lets through: all, none, or headings only, as in an article's own header.
ALL, NOTHING, HEADINGS = range(3)
# Words in an element's class or id that hint that it is no part of the article; its text has to confirm it.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav"
    " navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split())

# Such words say nothing about these: they name the layout of the page.
NEVER_BESIDE = frozenset("html body main article".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(?P<silent>{SILENT})(?=[\s/>])[^>]*>.*?(?:</(?P=silent)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


def _beside(tag: str, rest: str) -> tuple[bool, bool, str]:
    """Whether an element stands beside the article, whether its names hint at that, and its class for telling it apart."""
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(rest)} if "=" in rest else {}
    words = _WORDS.findall(names.get("class", "") + " " + names.get("id", ""))
    # Some sites put the whole page into a form.
    hinted = tag == "form" or tag not in NEVER_BESIDE and not BESIDE_WORDS.isdisjoint(words)
    return tag in BESIDE or names.get("role") in BESIDE_ROLES, hinted, names.get("class", "")


def _token(*parts: object) -> int:
    return xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - (1 << 63)


class Block(NamedTuple):
    """A run of text, a token of text and place, whether it is in an article, and its innermost hinted element."""

    text: str
    token: int
    inside: bool
    within: int


class Hinted(NamedTuple):
    """The next hinted element around a hinted element, and whether an article begins in it."""

    around: int
    has_article: bool


def read_page(page: str | None) -> tuple[Counter, list[Block], list[Hinted]]:
    """Element tokens of a page with their numbers, its text blocks outside menus and the like, and its hinted elements.

    A token names an element by its place among containers.  The first hinted
    element stands for the whole page.
    """
    tokens: Counter = Counter()
    blocks: list[Block] = []
    hinted = [Hinted(0, False)]
    # Open containers: tag, token, the text they let through, inside an article, innermost hinted element.
    stack = [("", 0, ALL, False, 0)]
    held: list[str] = []
    at, in_heading = 0, False

    def heard() -> bool:
        return stack[-1][2] == ALL or stack[-1][2] == HEADINGS and in_heading

    def close_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append(Block(text, _token(stack[-1][1], text), stack[-1][3], stack[-1][4]))

    page = page or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at and heard():
            held.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            close_block()
            in_heading = tag in HEADING_TAGS and not m["end"]
            if stack[-1][0] == "head":
                stack.pop()
        elif tag in CONTAINERS:
            close_block()
            if m["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                del stack[depth or len(stack) :]
            else:
                beside, hint, name = _beside(tag, m["rest"])
                open_tags = [s[0] for s in stack]
                if tag in ("article", "main") and not WITHOUT_ARTICLE.isdisjoint(open_tags):
                    del stack[next(k for k, t in enumerate(open_tags) if t in WITHOUT_ARTICLE) :]
                elif open_tags[-1] == "head":
                    stack.pop()
                _, around, passes, inside, within = stack[-1]
                if beside and passes == ALL:
                    passes = HEADINGS if tag == "header" and inside else NOTHING
                token = _token(around, tag, name)
                tokens[token] += 1
                if tag in ("article", "main"):
                    inside = True
                    hinted[within] = Hinted(hinted[within].around, True)
                if hint:
                    hinted.append(Hinted(within, False))
                    within = len(hinted) - 1
                stack.append((tag, token, passes, inside, within))
    if heard():
        held.append(page[at:])
    close_block()
    return tokens, blocks, hinted


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"]):
            tokens, blocks, _ = read_page(page)
            # The page's share of each occurrence vector: pages are told apart by their content.
            mark = xxh64_intdigest((page or "").encode("utf-8", "surrogatepass"))
            rows.append((host, 0, True, _token(mark)))
            rows += [(host, t, True, _token(mark, n)) for t, n in tokens.items()]
            texts = Counter(b.token for b in blocks)
            rows += [(host, t, False, _token(mark, n)) for t, n in texts.items()]
        yield pd.DataFrame(rows, columns=["host", "token", "is_element", "share"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host, the text tokens that belong to its template; ``pages`` has host and html."""
    tokens = pages.select("host", "html").mapInPandas(_page_tokens, "host string, token long, is_element boolean, share long")
    # Equal sums of shares stand for equal occurrence vectors; the modulus keeps sums in range.
    vector = F.sum(F.pmod("share", F.lit(1 << 31))).alias("vector")
    counted = tokens.groupBy("host", "token", "is_element").agg(F.count("*").alias("pages"), vector, F.bit_xor("share").alias("mark"))
    counted = settle(counted.where((F.col("pages") >= MIN_PAGES) | (F.col("token") == 0)))
    sizes = counted.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    common = counted.where("token <> 0").join(sizes, "host").where("2 * pages >= host_pages")
    classes = common.groupBy("host", "pages", "vector", "mark").agg(
        F.max("is_element").alias("nested"), F.collect_list(F.when(~F.col("is_element"), F.col("token"))).alias("texts"))
    return classes.where("nested").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template")).where(F.size("template") > 0)


def _without_hinted(blocks: list[Block], hinted: list[Hinted], template: frozenset[int]) -> list[Block]:
    """The blocks outside those hinted elements that their text shows to be no article.

    That is so if as much text stands around the element, or if it has little
    text and no marked article.  The template's own text does not count.
    """
    direct = [0] * len(hinted)
    for b in [b for b in blocks if b.token not in template] or blocks:
        direct[b.within] += len(b.text)
    own, has_article = direct.copy(), [h.has_article for h in hinted]
    for k in range(len(hinted) - 1, 0, -1):
        own[hinted[k].around] += own[k]
        has_article[hinted[k].around] |= has_article[k]
    beside, near = [False], [0]
    for k, (around, _) in enumerate(hinted[1:], 1):
        near.append(near[around] + direct[around])
        beside.append(beside[around] or near[k] >= own[k] or own[k] < LEAST_MAIN and not has_article[k])
    return [b for b in blocks if not beside[b.within]]


def _main_blocks(blocks: list[Block], template: frozenset[int]) -> list[str]:
    """The texts that stand in the slots of the main text."""
    # A marked article keeps headings and the like that all pages share; pages that are copies of each other are all template and keep their text.
    slots = [b for b in blocks if b.inside or b.token not in template] or blocks
    article = [b.text for b in slots if b.inside]
    beside = sum(len(b.text) for b in slots if not b.inside)
    if article and beside <= max(sum(map(len, article)), LEAST_MAIN):
        return article
    return [b.text for b in slots]


def page_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of one page, given its host's template text."""
    _, blocks, hinted = read_page(page)
    return "\n".join(_main_blocks(_without_hinted(blocks, hinted, template), template))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the main text of each page, its blocks joined by line breaks.

    Character references are decoded and white space inside a block becomes
    one space.  Null and empty pages give an empty text.  Pages without a host
    count as one host.
    """
    python_ready(pages.sparkSession)
    host = split_url(F.col(url_col))[0]
    templates = settle(host_templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))))

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, known in batches:
            yield pd.Series([page_text(h, frozenset(() if t is None else t)) for h, t in zip(htmls, known)], dtype=object)

    key = free_name(pages, "page_host")
    template = free_name(pages, "page_template")
    joined = pages.withColumn(key, host).join(templates.select(F.col("host").alias(key), F.col("template").alias(template)), key, "left")
    return joined.withColumn(out, texts(html_col, template)).drop(key, template)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    texts = extract_main_text(spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
