"""Main text of web pages, as the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags.  Words count in favour of a
stretch and tags against it, by how often each tag stands outside the main
text of labelled pages: those that mark it themselves, with an ``article`` or
``main`` element.  One linear scan finds the stretch with the highest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is data, not text.
_RAW = ("script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "select")
# Elements that never hold the main text, and words for it in class, id and role attributes.
_ASIDE = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"))
_ASIDE_ROLES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer disqus footer form masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promoted reader-comments related reply replies search share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget""".split())
# Of these, words that can also name a part of the text, such as a share price or a search for something.
_DOUBTFUL = frozenset("banner form notice notices reply search share sharing social subscription widget".split())
# Of these, words for lists of other texts, which may be articles themselves.
_OTHER_TEXTS = frozenset("comment comments disqus promo promoted related reply replies sponsor sponsored".split())
# "has-sidebar" or "no-comments" tells of an element beside or inside, not of the one so named.
_TELLING = re.compile(r"(?:^|[-_])(?:has|have|hide|no|not|show|with|without)[-_].*")
# Elements that stand within a line of text; all others end a block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of one of these ends an open paragraph.
_BLOCKS = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
    header hr main menu nav ol p pre section table ul""".split())
_TAGS = _INLINE | _VOID | _BLOCKS | _ASIDE | frozenset("""body caption center dd dt figcaption html legend li option
    picture summary tbody td tfoot th thead tr video audio canvas""".split())

# Attributes up to the end of a tag.  Only a value can be quoted; nothing is read twice, also where a quote never ends.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(_RAW) + r")\b" + _ATTRIBUTES + r"(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>" + _ATTRIBUTES + r")(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

_WORD = 1.0  # what a word adds to a stretch
_LEAST, _MOST = 0.001, 2.0  # what a tag takes off at least and at most
_AHEAD = 400  # characters of an element with a doubtful name that are looked at
_PROSE = 5  # words for each link or control in it that make it a part of the text
_CONTROL = re.compile(r"<(?:a|button|form|input|li|select)\b", re.IGNORECASE)


_NAMED, _ASIDE_FOR_SURE = 1, 2


def _is_prose(tag: str, ahead: str) -> bool:
    """Whether the first words of an element are running text rather than links and controls."""
    inside = re.split(f"</{re.escape(tag)}", ahead, maxsplit=1, flags=re.IGNORECASE)[0]
    return len(re.sub("<[^>]*>?", " ", inside).split()) >= _PROSE * (len(_CONTROL.findall(inside)) + 1)


def _aside_level(tag: str, attributes: str, in_article: bool, ahead: str) -> int:
    """0 for none, ``_NAMED`` if only part of a name says so, as in "sidebar-layout", which may be a wrapper.

    In an article a doubtful name counts only if the element begins with links or controls.
    """
    if tag in _ASIDE and not (tag == "header" and in_article):
        return _ASIDE_FOR_SURE
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return 0
    roles = " ".join("".join(m) for m in _ROLE.findall(attributes)).lower().split()
    asides = _ASIDE_ROLES
    if in_article and not _DOUBTFUL.isdisjoint(w for r in roles for w in re.split("[-_]+", r)) and _is_prose(tag, ahead):
        asides = _ASIDE_ROLES - _DOUBTFUL
    if not asides.isdisjoint(roles):
        return _ASIDE_FOR_SURE
    found = asides.intersection(w for r in roles for w in re.split("[-_]+", _TELLING.sub("", r)))
    return 0 if not found else _NAMED if found.isdisjoint(_OTHER_TEXTS) else _ASIDE_FOR_SURE


def read_page(html: str, least: int = _NAMED) -> Iterator[tuple[str, str, bool, bool]]:
    """The parts of a page in order: (tag or "", text, aside, marked); end tags begin with a slash.

    ``aside``: inside an element that never holds the main text, by a level of
    at least ``least``; ``marked``: inside an ``article`` or ``main`` element.
    An article shows that a ``_NAMED`` element around it is a wrapper, and
    ``main`` is never part of an aside.  Missing end tags are made up for.
    """
    open_: list[tuple[str, int, bool]] = []  # (tag, aside, marked), each with what holds around it
    names: Counter = Counter()  # of the open tags, so that a stray end tag costs nothing
    at, aside, marked = 0, 0, False

    def close(tag: str) -> None:
        nonlocal aside, marked
        while True:
            last = open_.pop()[0]
            names[last] -= 1
            if last == tag:
                break
        aside, marked = open_[-1][1:] if open_ else (0, False)

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            yield "", html[at:m.start()], aside >= least, marked
        at = m.end()
        tag = (m["tag"] or m["raw"] or "").lower()
        if not m["tag"]:
            if tag:
                yield tag, "", True, marked
            continue
        if m["end"]:
            if names[tag]:
                close(tag)
            yield f"/{tag}", "", aside >= least, marked
            continue
        if tag in _BLOCKS and names["p"]:
            around = next((t for t, _, _ in reversed(open_[-4:]) if t not in _INLINE or t == "p"), "")
            if around == "p":
                close("p")
        if tag not in _VOID and not m["attributes"].endswith("/"):
            if tag == "main" or tag == "article" and aside == _NAMED:
                aside = 0
            if aside < _ASIDE_FOR_SURE:
                aside = max(aside, _aside_level(tag, m["attributes"], marked, html[at:at + _AHEAD]))
            marked = marked or tag in ("article", "main")
            open_.append((tag, aside, marked))
            names[tag] += 1
        yield tag, "", aside >= least, marked
    if at < len(html):
        yield "", html[at:], aside >= least, marked


def count_tags(pages: DataFrame, html: str) -> DataFrame:
    """How often each known tag stands inside and outside the marked text of labelled pages."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for tag, _, aside, marked in read_page(page):
                    if tag in _TAGS:
                        seen[tag, marked and not aside] += 1
        yield pd.DataFrame([(t, i, n) for (t, i), n in seen.items()], columns=["tag", "inside", "n"])

    labelled = pages.select(F.col(html).alias("html")).filter(F.lower("html").rlike(r"<(article|main)\b"))
    return (labelled.mapInPandas(count, "tag string, inside boolean, n long")
            .groupBy("tag").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                                F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside")))


def tag_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """What each tag takes off a stretch: the log odds of standing outside the
    main text, near zero for tags that mostly stand inside.  One entry per known tag."""
    return {r["tag"]: min(_MOST, max(_LEAST, log((r["outside"] + 1) / (r["inside"] + 1))))
            for r in count_tags(pages, html).collect()}


def main_text(html: str, weights: dict[str, float], least: int = _NAMED) -> str:
    """The best stretch of a page without its tags and without asides in it.

    Asides are left out anyway, so they neither add nor take anything.  Where
    the page marks its main text, all other text counts as an aside, and lists
    and links in the marked text don't count against it.  If nothing is left,
    parts of names don't make an aside.
    """
    page = list(read_page(html, least))
    marks = any(marked and not aside and text and not text.isspace() for _, text, aside, marked in page)
    parts: list[str] = []
    best, total, start = (0.0, 0, 0), 0.0, 0  # best: sum, first part, end
    for tag, text, aside, marked in page:
        aside = aside or marks and not marked
        if tag:
            total -= _LEAST if aside or marked or tag[0] == "/" else weights.get(tag, _LEAST)
            parts.append("" if tag.lstrip("/") in _INLINE else " ")
        else:
            text = "" if aside else unescape(text)
            total += _WORD * len(text.split())
            parts.append(text)
        if total <= 0 and not marks:
            total, start = 0.0, len(parts)
        elif total > best[0]:
            best = (total, start, len(parts))
    text = " ".join("".join(parts[best[1]:best[2]]).split())
    return text if text or least > _NAMED else main_text(html, weights, _ASIDE_FOR_SURE)


def extract_main_text(pages: DataFrame, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``carry``, ``text`` and ``n_chars`` for every page.

    Character references are decoded, white space becomes one space, blocks
    are joined by one space.  NULL, empty and text-free pages give an empty
    text.  A page that ends in the middle of a tag is read up to there.
    """
    weights = tag_weights(pages, html)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page or "", weights))

    return (pages.select(*carry, extract(F.coalesce(html, F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
