"""Main text of web pages by the distribution of text over lines.

Markup that never holds the article (scripts, menus, footers, forms, adverts, comments, ...) is cut
out, the rest is stripped to one line per block element, and the text lengths in a sliding window of
lines are summed. The article starts where that sum surges and ends where it dives to nothing; the
text between those points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose whole content is dropped.
DROPPED = ("script style noscript template svg math iframe object canvas video audio head nav footer aside form button select "
           "textarea dialog menu").split()

#: Elements that take part in a line; every other tag ends one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())

#: Elements that hold a part of a page.
DIVISIONS = frozenset("div section article main td form blockquote".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Names in an element's class, id or role that mark it as something other than the article, alone or as part of a longer name.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widgets?|"
    r"footer|copyright|cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscri\w+|signup|sharing|disqus|commentlist|complementary|contentinfo|"
    r"pagination|pager)(?:$|[\s_-])", re.IGNORECASE)
#: Names that do so only alone, at the end of a longer name, or with a word for a box: ``social-science`` is a topic.
ASIDE_ALONE = re.compile(
    r"(?:^|[\s_-])(?:aside|notices?|alerts?|login|search|social|related|recommend\w*|comments?|discussion|respond|repl(?:y|ies))"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|posts?|section|wrap\w*))?(?:$|\s)", re.IGNORECASE)
#: The same for what belongs to a page's head, but not to an article's.
PAGE_HEAD = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.IGNORECASE)
#: Names such as ``with-sidebar`` say what an element stands beside.
BESIDE = re.compile(r"\b(?:has|with|without|no)[_-]\w+", re.IGNORECASE)

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*>", re.DOTALL)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
#: Elements whose content is no markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea", "iframe")}

#: Lines in the sliding window, and the text in it that makes a surge.
WINDOW, SURGE = 3, 60


@dataclass
class Element:
    """An open element: lines of text before it, the nearest division around its text, and what it is set aside for."""

    name: str
    start: int
    division: int
    aside: bool = False
    inner: int | None = None  # lines before the first element of the same name in it


class Line(NamedTuple):
    """A line of text: ``mark`` is 2 inside ``<article>``, 1 inside ``<main>``, else 0; ``division`` tells apart what holds it."""

    text: str
    mark: int
    division: int


def _set_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element and all it holds is no part of the article."""
    if name in DROPPED or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main"):
        return False
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), BESIDE.sub("", value.strip("\"'"))
        if key in ("class", "id", "role"):
            if ASIDE.search(value) or ASIDE_ALONE.search(value) or not in_article and PAGE_HEAD.search(value):
                return True
        elif key == "hidden" or value == "true" or re.search(r"display\s*:\s*none", value):
            return True
    return False


def lines_of(html: str) -> list[Line]:
    """The page's lines of text without those that are set aside.

    Some pages leave elements open. A closing tag then ends all that was opened since its element, and an element that never
    ended itself is only set aside up to the first element of its kind in it: of a menu that was left open, the menu. So is one
    that would leave no text of any length on the page. A form that holds all of the page is no form to fill in.
    """
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[Element] = []
    is_open: Counter[str] = Counter()
    asides: list[tuple[Element, int, bool]] = []  # set aside, lines up to its end, whether it ended itself
    muted = divisions = at = 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, 2 if is_open["article"] else 1 if is_open["main"] else 0, stack[-1].division if stack else 0))

    def end_element(ended: bool) -> None:
        nonlocal muted
        element = stack.pop()
        is_open[element.name] -= 1
        if element.aside:
            if element.name in INLINE:
                muted -= 1
            else:
                asides.append((element, len(lines), ended))

    while True:
        tag = TAG.search(html, at)
        if not muted:
            parts.append(html[at:tag.start()] if tag else html[at:])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in RAW and not closing:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in INLINE:
            end_line()
            if stack and (stack[-1].name == "p" or stack[-1].name == name == "li") and not closing:
                end_element(True)  # ends where the next one starts
        if closing:
            if is_open[name]:
                while stack[-1].name != name:
                    end_element(False)
                end_element(True)
        elif name not in VOID:
            aside = _set_aside(name, tag[3], is_open["article"] > 0)
            if name in INLINE and not aside and not muted:
                continue
            if is_open[name]:
                same = next(element for element in reversed(stack) if element.name == name)
                same.inner = len(lines) if same.inner is None else same.inner
            if name in DIVISIONS:
                divisions += 1
            division = divisions if name in DIVISIONS else stack[-1].division if stack else 0
            stack.append(Element(name, len(lines), division, aside))
            is_open[name] += 1
            muted += aside and name in INLINE
    end_line()
    while stack:
        end_element(False)
    return _without(lines, asides)


def _without(lines: list[Line], asides: list[tuple[Element, int, bool]]) -> list[Line]:
    lengths = [len(line.text) for line in lines]
    kept = [True] * len(lines)

    def drop(first: int, last: int) -> None:
        kept[first:last] = [False] * (last - first)

    doubtful = []
    for element, end, ended in sorted(asides, key=lambda aside: aside[0].name == "form"):
        if element.name == "form" and not any(kept[:element.start] + kept[end:]):
            continue  # it holds the whole page
        if ended:
            drop(element.start, end)
            doubtful += [(element, end)] if element.inner is not None and 2 * sum(lengths[element.start:end]) > sum(lengths) else []
        elif element.inner is not None and not _surges(lengths[element.start:element.inner]):
            drop(element.start, element.inner)
    if doubtful and not _surges([length for length, keep in zip(lengths, kept, strict=True) if keep]):
        # what holds all of the page's text was left open, and the end of something around it was taken for its own
        element, end = max(doubtful, key=lambda held: held[1] - held[0].start)
        if not _surges(lengths[element.start:element.inner]):
            kept[element.inner:end] = [True] * (end - element.inner)
            for other, last, ended in asides:
                if ended and element.inner <= other.start and last <= end and other is not element:
                    drop(other.start, last)
    return [line for line, keep in zip(lines, kept, strict=True) if keep]


def _surges(lengths: list[int]) -> bool:
    return any(sum(lengths[i:i + WINDOW]) >= SURGE for i in range(len(lengths)))


def surge_and_dive(lengths: list[int]) -> tuple[int, int]:
    """The range of lines from the first surge of text to the last dive.

    A surge is a line from which on a window of lines holds much text, so a title before the first
    paragraph belongs to it. If there is none, the range spans all lines.
    """
    surging = [i for i, length in enumerate(lengths) if length and sum(lengths[i:i + WINDOW]) >= SURGE]
    return (surging[0], surging[-1] + 1) if surging else (0, len(lengths))


def main_text(html: str | None) -> str:
    """The article of a whole page: its blocks in page order, joined by one space; empty if there is none.

    Surge and dive are found in the lengths of all lines. ``<article>``, or else ``<main>``, is a hint: if
    it holds at least half of the text found, what lies outside is left out, and short lines in it beside the
    text belong to it. Elsewhere, lines beside the text in the same division do, and on pages without divisions short sentences after
    the last dive. Character references are decoded and white space inside a block becomes one space.
    """
    lines = lines_of(html or "")
    first, last = surge_and_dive([len(line.text) for line in lines])
    held = [sum(len(line.text) for line in lines[first:last] if line.mark >= least) for least in range(3)]
    hint = max(mark for mark in range(3) if 2 * held[mark] >= held[0])
    if hint:
        first, last = surge_and_dive([len(line.text) if line.mark >= hint else 0 for line in lines])
    divisions = {line.division for line in lines[first:last]} - {0}

    def belongs(line: Line) -> bool:
        return line.mark == hint if hint else line.division in divisions

    while first and belongs(lines[first - 1]):
        first -= 1
    while last < len(lines) and (belongs(lines[last]) or not hint and not lines[last].division and lines[last].text[-1] in ".!?\u2026\u201d\""):
        last += 1
    return " ".join(line.text for line in lines[first:last] if line.mark >= hint)


def extract_text(html: Column | str) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(html)
