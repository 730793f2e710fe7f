"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line. Text outside links is summed
over a sliding window of lines: where the sum surges, running text begins, and where it dives
to nothing, as in a list of links, it ends. All lines between stay, short paragraphs too. Short
lines before the first surge or after the last one stay if they share its section of the page.
Elements that are never part of an article are left out beforehand. Where a page marks its
articles, only their lines are looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3  # lines summed
SURGE = 100  # characters outside links in a window that make running text

_TAG = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*(?:>|\Z)"
)
_LABEL = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

RAW = frozenset("script style noscript template title textarea iframe svg math object canvas".split())
NOT_ARTICLE = frozenset("nav footer aside button select dialog menu head".split())
LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related replies respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, labels that never name a wrapper around the page: what readers wrote, and other articles.
NEVER_WRAPPERS = frozenset("comment comments disqus related replies respond".split())
# Words that may stand beside a label in a name such as site-footer. A name with any other word,
# such as has-sidebar or no-comments, tells how a page is laid out.
BESIDE_LABELS = frozenset(
    "area bar block body bottom box btn button buttons container form global inner items left link links list main media "
    "message page posts primary right section signup site slot top unit wrap wrapper".split()
)
SECTIONS = frozenset("body article main section div td center".split())
ARTICLES = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An element of these kinds ends where the next one of its kind begins.
ENDED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}


def _labels(attributes: str) -> set[str]:
    """Labels of something beside the article, from each class name, id or role that is one as a whole."""
    found = set()
    for a, b, c in _LABEL.findall(attributes):
        for name in (a or b or c).lower().split():
            words = set(_WORD.findall(name))
            if words <= LABELS | BESIDE_LABELS:
                found |= words & LABELS
    return found


def page_lines(html: str) -> list[tuple[str, int, int, bool]]:
    """(text, characters outside links, section, in an article element) of each block.

    Forms and labelled elements are left out, unless they turn out to hold an article element
    or most of the page's text: then they are wrappers around the page. Reader comments and
    related articles are left out in any case, however long and whatever they hold."""
    lines: list[tuple[str, int, int, bool, int]] = []
    # name, section, article, left out, link, innermost doubtful element
    open_tags: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
    around = [0]  # the doubtful element around each doubtful one; 0 is the page
    wraps = [True]
    text: list[str] = []
    plain, at, sections = 0, 0, 0

    def end_line() -> None:
        nonlocal plain
        joined = " ".join("".join(text).split())
        if joined:
            lines.append((joined, plain, open_tags[-1][1], open_tags[-1][2], open_tags[-1][5]))
        text.clear()
        plain = 0

    def add(part: str) -> None:
        nonlocal plain
        if part and not open_tags[-1][3]:
            part = unescape(part)
            text.append(part)
            plain += 0 if open_tags[-1][4] else len(part.strip())

    def close(index: int) -> None:
        if any(t[0] not in INLINE for t in open_tags[index:]):
            end_line()
        del open_tags[index:]

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    close(i)
                    break
                if open_tags[i][0] in SECTIONS and name not in SECTIONS and not open_tags[i][3]:
                    break  # a stray end tag doesn't reach beyond its section
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            if name in INLINE:
                add(" " if name == "br" else "")
            else:
                end_line()
            continue
        if name in ENDED_BY_NEXT:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] in ENDED_BY_NEXT[name].split():
                    close(i)
                    break
                if open_tags[i][0] in SECTIONS or open_tags[i][0] in ("ul", "ol", "table"):
                    break
        _, section, article, out, link, doubt = open_tags[-1]
        if name not in INLINE:
            end_line()
        if name in SECTIONS and not article:
            sections += 1
            section = sections
        labelled = _labels(tag[3]) if tag[3] and name not in ("body", "html") else set()
        out = out or name in NOT_ARTICLE or (name == "header" and not article) or bool(labelled & NEVER_WRAPPERS)
        if name in ARTICLES:
            holder = doubt if not (article or out or labelled) else 0
            while not wraps[holder]:
                wraps[holder] = True
                holder = around[holder]
        elif not out and (name == "form" or labelled):
            around.append(doubt)
            wraps.append(False)
            doubt = len(around) - 1
        open_tags.append((name, section, article or name in ARTICLES, out, link or name == "a", doubt))
    add(html[at:])
    end_line()
    held = [0] * len(around)
    for _, n, _, _, doubt in lines:
        held[doubt] += n
    for i in range(len(around) - 1, 0, -1):
        held[around[i]] += held[i]
    return [line[:4] for line in lines if wraps[line[4]] or 2 * held[line[4]] > held[0]]


def _window_sums(lines: list[tuple[str, int, int, bool]]) -> list[int]:
    n = [line[1] for line in lines]
    return [sum(n[i : i + WINDOW]) for i in range(len(n))]


def _running(lines: list[tuple[str, int, int, bool]], surge: int = SURGE) -> Iterator[str]:
    """The lines from each surge of running text to the dive that ends it."""
    n = [line[1] for line in lines]
    sections = [line[2] for line in lines]
    sums = _window_sums(lines)
    last_window = max(0, len(n) - WINDOW)  # the shorter ones after it make no dive of their own
    part = list(accumulate(sums[min(i, last_window)] == 0 for i in range(len(n))))  # a dive begins a new part
    surging = (i for i, s in enumerate(sums) if s >= surge and n[i])
    for here, surges in groupby(surging, part.__getitem__):
        first, *more = surges
        last = more[-1] if more else first
        length = n[last]
        while length < surge:
            last += 1
            length += n[last]
        while first and part[first - 1] == here and sections[first - 1] == sections[first]:
            first -= 1
        while last + 1 < len(n) and part[last + 1] == here and sections[last + 1] == sections[last]:
            last += 1
        if sums[first] == 0:  # the links of the dive before
            first = next(i for i in range(first, last + 1) if n[i])
        yield from (line[0] for line in lines[first : last + 1])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    On a page of short blocks, the longest ones count as running text. Lists of links go, also in
    a marked article, as do short articles beside a long one. An article of links alone stays."""
    lines = page_lines(html or "")
    marked = [line for line in lines if line[3]]
    highest = max(_window_sums(marked or lines), default=0)
    if not highest:
        return "\n\n".join(line[0] for line in marked)
    return "\n\n".join(_running(marked or lines, min(SURGE, highest)))


def extract_text(html: Column | str) -> Column:
    """Main text of a page's whole html; empty for NULL, for an empty page and for one without
    running text. Character references are decoded, white space in a block is one space."""

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
