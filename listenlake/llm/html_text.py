"""Main text of web pages: markup tells the article, a host's suffix array tells boilerplate.

Each page is cut into blocks of text.  Blocks inside an article or main element
belong to the article, except where a menu, header, footer, sidebar, notice, advert,
form or comment section holds them; such chrome is left out everywhere.  What markup
does not tell apart - plain text outside any article on a page that declares none -
is judged by repetition: the words of all blocks outside articles form the token
streams of the host, and every word covered by a run of at least eight words that
also stands on another page of the host is boilerplate.  The unique runs stay.

The suffix array of a host's streams is only asked whether neighbouring suffixes from
different pages share eight words.  So suffixes are cut at that depth, equal ones are
merged where they are read, and no host has to fit one task.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize
from listenlake.llm.texts import blocks, shingles, signed, words

RUN_WORDS = 8

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
_CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navs navbar navigation navmenu"
    " newsletter notice notices popup promo promos promotion promotions related respond search share sharing sidebar social"
    " sponsor sponsors sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name without changing what it names; "has-sidebar" names no sidebar.
_BESIDE_WORDS = frozenset(
    "area bar block body bottom box button buttons container form global inner item items left link links list main outer"
    " page post posts primary right secondary section site top wrap wrapper".split()
)
_HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "textarea", "iframe", "object", "select"}
_RAW = {"script", "style", "title", "textarea"}
_CHROME = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "td", "th", "time", "u", "var", "wbr",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WHITE = re.compile(r"\s+")
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _RAW}

ARTICLE, PLAIN, CHROME = "article", "plain", "chrome"
#: An article inside chrome that only a class or id tells: the article of the page if there is no other.
_WRAPPED = "wrapped"


class _Element(NamedTuple):
    """An open element; ``told`` says that it or one around it is chrome by its tag."""

    name: str
    role: str
    hidden: bool
    told: bool
    #: Number in the stack of the innermost element that is not chrome.
    outside: int


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments and declarations have no name.

    A ``>`` within quotes does not end a tag.  Where quotes are so broken that a tag would
    never end, they mean nothing for the rest of the page.  Each character is looked at a
    few times at most, however many tags or quotes stay open.
    """
    at, pattern = 0, _TAG
    while (start := html.find("<", at)) >= 0:
        following = html[start + 1 : start + 3]
        if tag := pattern.match(html, start):
            at = tag.end()
            yield start, at, bool(tag[1]), tag[2].lower(), tag[3]
        elif following[:1] in ("!", "?"):
            comment = html.startswith("<!--", start)
            end = html.find("-->", start + 4) if comment else html.find(">", start)
            if end < 0 and not comment:
                return
            at = len(html) if end < 0 else end + (3 if comment else 1)
            yield start, at, False, "", ""
        elif not re.match("/?[a-zA-Z]", following):
            at = start + 1
        elif pattern is _TAG:
            at, pattern = start, _UNQUOTED_TAG
        else:
            return


@lru_cache(maxsize=4096)
def _names(attributes: str) -> tuple[str, bool]:
    """Class, id and role of a tag, and whether one of them is that of a menu, advert or other chrome."""
    found = {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    names = " ".join(found[name] for name in ("class", "id", "role") if name in found)
    for name in names.lower().split():
        parts = set(re.split("[_-]+", name))
        if parts & _CHROME_WORDS and all(p in _CHROME_WORDS or p in _BESIDE_WORDS or p.isdigit() for p in parts):
            return names, True
    return names, False


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its role: article, plain or chrome."""
    out: list[tuple[str, str]] = []
    stack = [_Element("", PLAIN, False, False, 0)]
    n_open: Counter[str] = Counter()
    text: list[str] = []

    def close_block() -> None:
        block = _WHITE.sub(" ", entities.unescape("".join(text))).strip()
        if block:
            out.append((stack[-1].role, block))
        text.clear()

    at = skipped = 0
    for start, end, closing, name, attributes in _tags(html):
        if start < skipped:
            continue
        if not stack[-1].hidden:
            text.append(html[at:start])
        at = end
        if not name:
            continue
        if name not in _INLINE:
            close_block()
        elif name in ("br", "td", "th"):
            text.append(" ")
        if closing:
            if n_open[name]:
                depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name)
                if stack[depth].role != stack[depth - 1].role:
                    close_block()
                n_open.subtract(element.name for element in stack[depth:])
                del stack[depth:]
            continue
        if name in _VOID or attributes.endswith("/") and name in ("path", "use"):
            continue
        if name not in _INLINE and stack[-1].name == "p":
            n_open["p"] -= 1
            stack.pop()
        inner = stack[-1]
        role = inner.role
        names, names_chrome = _names(attributes) if "=" in attributes else ("", False)
        if name in ("article", "main") or names in ("main", "articleBody"):
            inside = role if role == _WRAPPED else ARTICLE
            if role == CHROME:
                inside = CHROME if inner.told or names_chrome else _WRAPPED
        elif name in _HEADINGS and role == CHROME and (article := _article_of_header(stack)):
            inside = article
        elif name in _CHROME or names_chrome and name not in ("html", "body"):
            inside = CHROME
        else:
            inside = role
        if inside != role:
            close_block()
        if name in _RAW:
            close = _RAW_END[name].search(html, at)
            at = skipped = close.end() if close else len(html)
            continue
        n_open[name] += 1
        outside = inner.outside if inside == CHROME else len(stack)
        stack.append(_Element(name, inside, inner.hidden or name in _HIDDEN, inner.told or name in _CHROME, outside))
    if not stack[-1].hidden:
        text.append(html[at:])
    close_block()
    wrapped = CHROME if any(role == ARTICLE for role, _ in out) else ARTICLE
    return [(wrapped if role == _WRAPPED else role, block) for role, block in out]


def _article_of_header(stack: list[_Element]) -> str | None:
    """The role of the article whose header is the innermost chrome, as its headline is part of it."""
    before = stack[-1].outside
    is_header = stack[before + 1].name == "header" and stack[before].role in (ARTICLE, _WRAPPED)
    return stack[before].role if is_header else None


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: (id_col, url_col, text, n_repeated_words).

    White space inside a block becomes one space, and blocks are joined by line feeds.
    ``n_repeated_words`` counts the words removed because other pages of the host have
    them too, which only happens to pages without an article.  A null page reads as an
    empty one, and pages without a host are one host.  Rows that repeat a page id are one page for repetition.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}
    parsed = materialize(
        pages.select(
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host"),
            F.xxhash64(id_col, url_col, html_col).alias("page_key"),
            F.col(html_col).alias("html"),
        ).mapInArrow(
            _parse,
            f"id {kinds[id_col]}, url {kinds[url_col]}, host string, page_key long, text string, rest string, judged boolean",
        ),
        "pages",
    )
    loose = parsed.select("host", "id", "page_key", "rest").where("rest <> ''")
    runs = loose.mapInArrow(_runs, f"host string, id {kinds[id_col]}, page_key long, run long, place int")
    repeated = runs.groupBy("host", "run").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    covered = (
        runs.join(repeated.select("host", "run"), ["host", "run"])
        .groupBy("page_key")
        .agg(F.collect_set("place").alias("places"))
    )
    unsure = parsed.where("judged").join(covered, "page_key", "left").select("id", "url", "rest", "places")
    unsure = unsure.mapInArrow(
        lambda batches: _keep_unique(batches, [id_col, url_col]),
        f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_repeated_words long",
    )
    declared = parsed.where("NOT judged").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.lit(0).cast("long").alias("n_repeated_words")
    )
    return declared.unionByName(unsure)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, rests, judged = [], [], []
        for page in batch.column(4):
            found = page_blocks(page.as_py() or "")
            article = [text for role, text in found if role == ARTICLE]
            plain = [text for role, text in found if role == PLAIN]
            chrome = [text for role, text in found if role == CHROME]
            # Without an article the plain blocks come first, to be judged; chrome is only evidence.
            texts.append("\n".join(article))
            judged.append(not article and bool(plain))
            rests.append("\n".join(plain) + "\n\n" + "\n".join(chrome) if plain or chrome else "")
        columns = [*batch.columns[:4], pa.array(texts, pa.string()), pa.array(rests, pa.string()), pa.array(judged)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "url", "host", "page_key", "text", "rest", "judged"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of eight words of the text outside articles."""
    for batch in batches:
        for block in blocks(batch.column(3)):
            found = words(block, lower=False)
            runs = [shingles(found.hash[a:b], RUN_WORDS) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            sizes = np.array([len(r) for r in runs])
            rows = pa.array(np.repeat(np.arange(block.first, block.last), sizes))
            places = np.concatenate([np.arange(n) for n in sizes])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(rows) for c in range(3)),
                    signed(np.concatenate(runs)),
                    pa.array(places, pa.int32()),
                ],
                ["host", "id", "page_key", "run", "place"],
            )


def _keep_unique(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The plain text of pages without an article, less its repeated runs."""
    for batch in batches:
        texts, repeated = [], []
        for rest, places in zip(batch.column(2), batch.column(3)):
            covered = {p + k for p in places.as_py() or () for k in range(RUN_WORDS)}
            plain = rest.as_py().partition("\n\n")[0]
            repeated.append(sum(k in covered for k in range(len(plain.split()))))
            texts.append(_unique_lines(plain, covered))
        columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(repeated, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*names, "text", "n_repeated_words"])


def _unique_lines(plain: str, covered: set[int]) -> str:
    number, out = 0, []
    for line in plain.split("\n"):
        own = line.split(" ")
        kept = [word for k, word in enumerate(own, number) if k not in covered]
        number += len(own)
        if kept:
            out.append(" ".join(kept))
    return "\n".join(out)
