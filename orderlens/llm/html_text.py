"""Main text of web pages by line-block distribution.

Markup is stripped and each block of text becomes a line. Lines of page furniture (menus, headers,
footers, adverts, forms, comments and the like, told by their elements and class names) and the text
of links outside the article count as empty. An element that holds the article is never furniture. The lengths of neighbouring lines are summed over a
sliding window; the main text begins where these sums surge and ends where they dive, and every line
between is kept.

An article or main part that a page marks is a hint. If most of the text that surges lies in it, its
borders are those of the text, so that short first and last lines stay; if not, as on a page that
marks only teasers, the surges and dives of the whole page decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
# Characters in a window that make a surge, or those of the longest line if that is shorter.
SURGE_CHARS = 80
ROWS_AT_ONCE = 500

# Elements whose text is never shown or never part of an article.
FURNITURE = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav header footer aside form"
    " button select textarea input label fieldset dialog menu".split()
)
# Class, id and role values that mark page furniture, each as a whole name with hyphens: a part such as
# the sidebar in "has-sidebar" says nothing about the element itself.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo promotion banner cookie cookies consent gdpr notice notices"
    " alert popup modal newsletter subscribe subscription signup login sidebar side-bar aside nav navbar navigation menu"
    " breadcrumb breadcrumbs header masthead footer copyright comment comments commentlist reply replies respond disqus share"
    " sharing social related recommended pagination pager search toolbar widget complementary contentinfo"
    " ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice gdpr-banner"
    " newsletter-signup newsletter-form site-header page-header site-footer page-footer main-nav main-navigation site-navigation"
    " main-menu top-menu nav-menu nav-links left-sidebar right-sidebar sidebar-left sidebar-right widget-area comment-list"
    " comment-form comments-area comments-section disqus-thread share-buttons social-links social-share related-posts"
    " related-articles recommended-posts search-form".split()
)
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their closing tag, whatever it looks like.
RAW = frozenset("script style template noscript textarea title iframe xmp noembed noframes".split())
# Names of parts that hold what readers wrote.
COMMENTS = re.compile(
    r"(?:(?:post|article|page|entry|blog|story|user|reader|visitor|fb|disqus|wp)-?)?comments?"
    r"(?:-?(?:section|area|list|thread|wrap|wrapper|container|holder|box|block|body|content|text|form|item|feed|widget))?"
)
TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
# In a tag, a quote only opens a value right after an equals sign; other values end at white space.
VALUE_OR_END = re.compile(r"=\s*(?:([\"'])|[^\s>]*)|>")
ATTRIBUTE = re.compile(r"([^\s=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")


class Part(NamedTuple):
    """A piece of a page: a tag with its lower-case name and attributes, or text, which has no ``tag``."""

    text: str
    tag: str = ""
    closes: bool = False
    attributes: str = ""


def _tag_end(page: str, at: int, quotes: bool) -> int:
    """The position after the ``>`` that ends the tag whose attributes begin at ``at``; -1 if none does."""
    while quotes and (found := VALUE_OR_END.search(page, at)):
        if found[0] == ">":
            return found.end()
        at = found.end()
        if found[1]:
            at = page.find(found[1], at) + 1
            if not at:
                return -1
    return -1 if quotes else page.find(">", at) + 1 or -1


def parts_of(page: str) -> Iterator[Part]:
    """The tags and texts of a page in order, without comments and the content of raw elements.

    Each character is passed at most twice, so the time grows with the page, however malformed it is. A
    raw element or comment that is not closed runs to the end. If the quotes of a tag leave it without
    an end, quotes count as plain characters from there on, so that no text is lost to them.
    """
    at, quotes, last_end = 0, True, page.rfind(">")
    while at < len(page):
        start = page.find("<", at)
        if start < 0 or start > last_end:
            yield Part(page[at:].partition("<!--")[0])
            return
        if start > at:
            yield Part(page[at:start])
        found = TAG.match(page, start + 1)
        if found:
            end = _tag_end(page, found.end(), quotes)
            if end < 0:
                quotes = False
                end = _tag_end(page, found.end(), quotes)
            if end < 0:
                yield Part(page[start:])
                return
            tag = found[2].lower()
            yield Part("", tag, bool(found[1]), page[found.end() : end - 1])
            if tag in RAW and not found[1]:
                closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, end)
                if not closing:
                    return
                end = closing.start()
            at = end
        elif page.startswith("<!--", start):
            at = page.find("-->", start + 2) + 3
            if at < 3:
                return
        elif page[start + 1 : start + 2] in ("!", "?", "/"):
            at = page.find(">", start) + 1
        else:
            yield Part("<")
            at = start + 1


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    values = ["".join(found[1:]) for found in ATTRIBUTE.findall(attributes) if found[0].lower() in ("class", "id", "role")]
    names = {name for value in values for name in value.lower().replace("_", "-").split()}
    return not names.isdisjoint(FURNITURE_NAMES) or any(map(COMMENTS.fullmatch, names))


def _closings(parts: list[Part]) -> dict[int, int]:
    """For each opening tag that is closed, the position of its closing tag."""
    waiting: dict[str, list[int]] = {}
    ends = {}
    for i, part in enumerate(parts):
        if not part.tag or part.tag in VOID:
            continue
        if not part.closes:
            waiting.setdefault(part.tag, []).append(i)
        elif waiting.get(part.tag):
            ends[waiting[part.tag].pop()] = i
    return ends


def _main_parts(parts: list[Part], ends: dict[int, int]) -> list[int]:
    """The positions of the longest article and the longest main element, of those that there are."""
    openings = [(part.tag, i) for i, part in enumerate(parts) if part.tag in ("article", "main") and not part.closes]
    if not openings:
        return []
    before = [0, *accumulate(len(part.text) for part in parts)]
    longest = {tag: i for _, tag, i in sorted((before[ends.get(i, len(parts))] - before[i], tag, i) for tag, i in openings)}
    return list(longest.values())


def lines_of(page: str) -> tuple[list[str], list[int], list[bool]]:
    """The lines of a page without furniture, the characters of each that are not in links, and
    whether it lies in the article or main part."""
    parts = list(parts_of(page))
    ends = _closings(parts)
    main_parts = _main_parts(parts, ends)
    lines, plain, marked = [], [], []
    text: list[str] = []
    outside_links = link_end = main_end = i = 0

    def end_line() -> None:
        nonlocal outside_links
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append(line)
            plain.append(min(outside_links, len(line)))
            marked.append(i <= main_end)
        text.clear()
        outside_links = 0

    while i < len(parts):
        part = parts[i]
        tag = part.tag
        if not tag:
            text.append(part.text)
            outside_links += len(part.text.strip()) if i >= link_end else 0
        elif not part.closes and i in ends and _is_furniture(tag, part.attributes, i < main_end) and not any(i < k < ends[i] for k in main_parts):
            if tag not in ("button", "label", "input"):
                end_line()
            i = ends[i]
        else:
            if tag in BLOCKS:
                end_line()
            elif tag == "br":
                text.append(" ")
            if not part.closes:
                if tag == "a":
                    link_end = ends.get(i, i)
                if tag in ("article", "main"):
                    main_end = max(main_end, ends.get(i, len(parts)))
        i += 1
    end_line()
    return lines, plain, marked


def main_text(page: str | None) -> str:
    """The lines from the first surge of text to the last dive, joined by line ends; empty if none."""
    lines, plain, marked = lines_of(page or "")
    sizes = [len(line) if inside else outside_links for line, outside_links, inside in zip(lines, plain, marked)]
    surge = min(SURGE_CHARS, max(sizes, default=0)) or 1
    sums = [sum(sizes[i : i + WINDOW_LINES]) for i in range(len(sizes))]
    high = [i for i, total in enumerate(sums) if total >= surge]
    if not high:
        return ""
    surging = {k for i in high for k in range(i, min(i + WINDOW_LINES, len(lines)))}
    if 2 * sum(sizes[k] for k in surging if marked[k]) >= sum(sizes[k] for k in surging):
        return "\n".join(line for line, inside in zip(lines, marked) if inside)
    first, last = high[0], max(surging)
    # A window reaches beyond the text at both ends; lines that add nothing there are not part of it.
    # Short lines that adjoin the text are, up to the next line that has no text of its own.
    while first < last and not sizes[first]:
        first += 1
    while last > first and not sizes[last]:
        last -= 1
    while first and sizes[first - 1]:
        first -= 1
    while last + 1 < len(sizes) and sizes[last + 1]:
        last += 1
    return "\n".join(lines[first : last + 1])


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, ``text`` (the main text) and ``n_chars`` (its code points).

    A null or empty page, or one with nothing but furniture, gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [main_text(page) for page in batch.column("_html").to_pylist()]
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.record_batch({c: batch.column(c) for c in keep} | {"text": pa.array(texts, pa.string()), "n_chars": sizes})

    rows = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*keep).schema)
    return rows.mapInArrow(run, fields + "text string, n_chars long")
