"""Main text of web pages by tag-path ratios.

A page is read once into blocks of text, each with its path of tags from the root.
Elements that never hold an article (scripts, forms, navigation, and those whose class, id
or role says so) are left out.  For every tag path the text length and the punctuation
per block are aggregated; running text is long and punctuated, lists of links are
neither.  Both ratios are smoothed over neighbouring paths in page order, so that a short
paragraph among long ones counts with them, and fused into one score.  Paths that reach a
share of the best score are content.  The smallest element that holds most of their
text is the article, and its blocks, headings included, are the result.  Paths within an
``article`` or ``main`` element weigh more.

Character references are decoded, white space within a block becomes one space, and blocks
are joined by one space in page order.  Null and empty pages, and pages without text, give
an empty string.  Unclosed and misplaced tags are closed as browsers do; a page that
breaks off is read to its end.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CONTENT_SHARE = 0.1  # of the best fused score, from which a path is content
ARTICLE_WEIGHT = 20.0  # of paths within an element that the page marks as its article
HELD_SHARE = 0.75  # of the content paths' text that the article element holds

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*+)(?:>|\Z)"
    r"|[^<]+|<", re.S | re.I)
_MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr img".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CLOSES_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}
NEVER = frozenset("head nav footer aside form menu dialog button select object canvas audio video".split())
# Words in a class, id or role that mark an element as no part of the article.
ASIDE = frozenset("ad ads advert adverts advertisement banner promo sponsor sponsored sidebar menu nav navbar navigation "
                  "breadcrumb breadcrumbs footer cookie cookies consent notice popup modal newsletter subscribe share "
                  "social related comment comments disqus contentinfo complementary search dialog alert".split())
ARTICLE = ("main", "article")


@dataclass
class Block:
    path: str
    within: tuple[int, ...]  # the open elements, from the root
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _set_aside(tag: str, rest: str, within_article: bool) -> bool:
    if tag in NEVER or (tag == "header" and not within_article):
        return True
    if tag in ARTICLE and "comment" not in rest.lower() or tag in ("html", "body") or "=" not in rest:
        return False
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(rest)).lower()
    return not ASIDE.isdisjoint(re.split(r"[^a-z]+", marks))


def read_blocks(page: str) -> tuple[list[Block], dict[int, str]]:
    """The blocks of text outside set-aside elements, and the article elements by number."""
    blocks: list[Block] = []
    articles: dict[int, str] = {}
    tags: list[str] = []
    numbers: list[int] = []
    hidden: list[bool] = []
    count, fresh = 0, True

    def close(depth: int) -> None:
        del tags[depth:], numbers[depth:], hidden[depth:]

    for token in _TOKEN.finditer(page):
        text = token[0]
        if text[0] != "<" or len(text) == 1:
            if hidden and hidden[-1]:
                continue
            if fresh or not blocks:
                if text.isspace():
                    continue
                blocks.append(Block("/".join(tags), tuple(numbers)))
                fresh = False
            blocks[-1].parts.append(html.unescape(text))
            continue
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag == "br" and blocks:
            blocks[-1].parts.append(" ")
            continue
        fresh = fresh or tag not in INLINE
        if token["end"] or token["end2"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tag in ENDS_PARAGRAPH and "p" in tags:
            close(len(tags) - 1 - tags[::-1].index("p"))
        elif tag in CLOSES_SAME and tags and tags[-1] in CLOSES_SAME[tag]:
            close(len(tags) - 1)
        if tag in VOID or text.endswith("/>") and tag not in ENDS_PARAGRAPH:
            continue
        count += 1
        out = bool(hidden and hidden[-1]) or _set_aside(tag, token["rest"] or token["rest2"] or "",
                                                       not articles.keys().isdisjoint(numbers))
        if tag in ARTICLE and not out:
            articles[count] = tag
        tags.append(tag)
        numbers.append(count)
        hidden.append(out)
    return [b for b in blocks if b.text], articles


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]


def content_paths(blocks: list[Block], articles: dict[int, str]) -> set[str]:
    """The tag paths whose smoothed and fused ratios reach a share of the best."""
    lengths: dict[str, list[int]] = defaultdict(list)
    marks: dict[str, int] = defaultdict(int)
    weight: dict[str, float] = {}
    for block in blocks:
        lengths[block.path].append(len(block.text))
        marks[block.path] += len(_PUNCTUATION.findall(block.text))
        weight[block.path] = 1 if articles.keys().isdisjoint(block.within) else ARTICLE_WEIGHT
    text = _smooth([sum(n) / len(n) for n in lengths.values()])
    punctuation = _smooth([(marks[path] + 1) / len(n) for path, n in lengths.items()])
    fused = [a * b * w for a, b, w in zip(text, punctuation, weight.values(), strict=True)]
    return {path for path, score in zip(lengths, fused, strict=True) if score >= CONTENT_SHARE * max(fused)}


def main_text(page: str | None) -> str:
    """The text of the page's article."""
    blocks, articles = read_blocks(page or "")
    if not blocks:
        return ""
    paths = content_paths(blocks, articles)
    held: dict[int, int] = defaultdict(int)
    total = 0
    for block in blocks:
        if block.path in paths:
            total += len(block.text)
            for number in block.within:
                held[number] += len(block.text)
    holders = [n for n, size in held.items() if size >= HELD_SHARE * total]
    if holders:
        # Later elements are deeper; a marked article is not narrowed further.
        article = min((n for n in holders if n in articles), default=max(holders))
        blocks = [b for b in blocks if article in b.within]
    return " ".join(b.text for b in blocks)


def extract_main_text(page: Column) -> Column:
    """String column with the main text of each page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)
