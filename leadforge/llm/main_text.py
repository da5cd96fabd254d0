"""Extract the main text of web pages by tag-path ratios.

The text of a page is gathered by root-to-leaf tag path. Menus and other page furniture
have many short pieces without punctuation on their paths, an article has few long ones
with plenty. Both ratios are smoothed over neighbouring paths, fused and compared with a
threshold; the element that holds most of the text on the paths above it is the content
element, and its blocks are the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log1p, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadforge.llm.common import map_rows

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Formatting inside a block: no step of a tag path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is no text of the page.
UNSEEN = frozenset("title script style noscript template iframe object svg canvas".split())
# Elements that hold page furniture, unless the article turns out to be in them.
FURNITURE = frozenset("head nav footer aside form button select textarea dialog menu".split())
# Classes, ids and roles that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area comments-section cookie-banner cookie-consent cookie-notice "
    "disqus_thread main-menu main-nav main-navigation nav-menu page-footer page-header related-articles related-posts "
    "share-buttons site-footer site-header site-nav site-navigation social-links social-share widget-area".split()
)
# Furniture with sentences of its own, which may be longer than the article beside it.
BESIDE = frozenset(
    "aside footer nav comment comments cookie cookies disqus related sidebar comment-list comments-area comments-section cookie-banner "
    "cookie-consent cookie-notice disqus_thread page-footer related-articles related-posts site-footer widget-area".split()
)
# Words that name furniture within a longer name, such as sidebar-right; not beside those of what holds the article too.
COMMENT_WORDS = frozenset(("comment", "comments", "commentlist", "commenter", "disqus"))
FURNITURE_WORDS = frozenset(
    "advert advertisement breadcrumb breadcrumbs consent cookie cookies gdpr newsletter notice popup promo sidebar sponsored subscribe".split()
)
HOLDER_WORDS = frozenset("article body content layout main page post wrap".split())
STATES = frozenset("closed enabled has is no open with without".split())
BESIDE_WORDS = COMMENT_WORDS | {"consent", "cookie", "cookies", "gdpr", "notice", "sidebar"}
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that a start tag of the same kind closes, and where that search ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CLOSABLE = frozenset({"p"}.union(*CLOSES.values()))
SCOPE = frozenset("article aside body div footer header html main nav section table ul ol dl td th blockquote".split())

PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
# A path belongs to the content when its fused ratio reaches this share of the page's spread.
THRESHOLD = 0.5
LINK_SHARE = 0.6


# One piece of markup. What is never closed runs to the end of the page, as in a browser, so each character is read once.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?<![^\s/"'])(class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>"']++))""", re.IGNORECASE)
# Elements whose content is text up to their own end tag, whatever it holds.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}


def names_furniture(name: str) -> bool:
    """Whether a class, id or role names page furniture, as a whole or by one of its words."""
    if name in FURNITURE_NAMES:
        return True
    words = set(re.split("[-_]+", name))
    if words & STATES:
        return False
    return bool(words & COMMENT_WORDS or (words & FURNITURE_WORDS and not words & HOLDER_WORDS))


class _Open(NamedTuple):
    """An open element: its place in the tree of tag paths and what holds for all within it."""

    tag: str
    path: int
    unseen: bool
    furniture: int
    in_article: bool
    closable: dict[str, int]  # where the innermost open elements stand that a start tag may close


class _Page:
    """The blocks of text of a page as ``(path, text, link characters, furniture)``.

    Tag paths are numbered, each after the path around it; 0 is the page itself. The last entry is
    the number of the innermost piece of page furniture around the block, 0 if there is none.
    """

    def __init__(self, html: str) -> None:
        self.numbers: dict[tuple[int, str], int] = {}
        self.parent, self.tags, self.article = [0], [""], [0]
        self.stack = [_Open("", 0, False, 0, False, {})]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int, int]] = []
        # For each piece of furniture: the one around it, whether its text stands beside an article, articles and mains in it.
        self.furniture = [[0, False, 0, 0]]
        self.pieces: list[str] = []
        self.links = self.link_chars = 0
        self.read(html)

    def read(self, html: str) -> None:
        at = 0
        while markup := MARKUP.search(html, at):
            self.add_text(html[at : markup.start()])
            at = markup.end()
            end, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self.end_tag(tag)
                continue
            self.start_tag(tag, attributes)
            if tag in RAW:
                close = RAW[tag].search(html, at)
                self.add_text(html[at : close.start()])
                at = close.start()
        self.add_text(html[at:])
        self.flush()

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].unseen:
            text = unescape(text)
            self.pieces.append(text)
            if self.links:
                self.link_chars += len(text)

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.stack[-1].path, text, self.link_chars, self.stack[-1].furniture))
        self.pieces.clear()
        self.link_chars = 0

    def pop(self, down_to: int) -> None:
        self.open.subtract(element.tag for element in self.stack[down_to:])
        del self.stack[down_to:]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.flush()
        closes = max((self.stack[-1].closable.get(t, 0) for t in CLOSES.get(tag, ("p",))), default=0)
        if closes:
            self.pop(closes)
        if tag in VOID:
            return
        around = self.stack[-1]
        values: dict[str, str] = {}
        for name, *value in NAMED.findall(attributes):
            values.setdefault(name.lower(), unescape("".join(value)))
        names = {name for value in values.values() for name in value.lower().split()}
        found = {name for name in names if names_furniture(name)}
        furniture = tag in FURNITURE or (tag == "header" and not around.in_article)
        # A heading's id repeats its words.
        furniture = furniture or bool(found) and tag not in ("html", "body", *ARTICLE, *HEADINGS)
        at = around.furniture
        if furniture:
            beside = tag in BESIDE or any(name in BESIDE or set(re.split("[-_]+", name)) & BESIDE_WORDS for name in found)
            self.furniture.append([at, beside, 0, 0])
            at = len(self.furniture) - 1
        if tag in ARTICLE:
            self.furniture[at][2] += 1
            self.furniture[at][3] += tag == "main"
        closable = {} if tag in SCOPE else around.closable
        if tag in CLOSABLE:
            closable = {**closable, tag: len(self.stack)}
        path = self.path_of(around.path, tag, values.get("class", ""))
        self.stack.append(_Open(tag, path, around.unseen or tag in UNSEEN, at, around.in_article or tag in ARTICLE, closable))
        self.open[tag] += 1

    def path_of(self, parent: int, tag: str, label: str) -> int:
        number = self.numbers.setdefault((parent, f"{tag}.{label}"), len(self.parent))
        if number == len(self.parent):
            self.parent.append(parent)
            self.tags.append(tag)
            self.article.append(number if tag in ARTICLE else self.article[parent])
        return number

    def end_tag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        if tag in VOID:
            return
        self.flush()
        if self.open[tag] > 0:
            at = len(self.stack) - 1
            while self.stack[at].tag != tag:
                at -= 1
            self.pop(at)

    def shown(self) -> list[tuple[int, str, int]]:
        """``(path, text, link characters)`` of the blocks outside page furniture.

        What looks like furniture but holds the page's article, or most of its text and sentences, is none.
        """
        own, chars = [0] * len(self.furniture), [0] * len(self.furniture)
        for _, text, _, at in self.blocks:
            chars[at] += len(text)
            own[at] += len(text) if PUNCTUATION.search(text) else 0
        within, articles, mains = list(own), [f[2] for f in self.furniture], [f[3] for f in self.furniture]
        for at in range(len(own) - 1, 0, -1):
            for sums in (within, chars, articles, mains):
                sums[self.furniture[at][0]] += sums[at]
        shown, seen, seen_articles = {0}, own[0], self.furniture[0][2]
        for at, (around, beside, own_articles, _) in enumerate(self.furniture):
            if at and around in shown:
                most = 2 * within[at] > within[0] and 2 * chars[at] > chars[0]
                if mains[at] or (most and not seen if beside else most or (articles[at] and not seen_articles)):
                    shown.add(at)
                    seen += own[at]
                    seen_articles += own_articles
        return [(path, text, links) for path, text, links, at in self.blocks if at in shown]

    def content_paths(self, blocks: list[tuple[int, str, int]]) -> set[int]:
        """The tag paths of the page's main text.

        These are all paths within the content element, and those elsewhere that reach the
        threshold or hold sentences, with all that their own elements hold. Where the content element is an
        article, only the elements around it add to it: other articles are other texts.
        """
        ratio = fused_ratios(blocks)
        mean = sum(ratio.values()) / len(ratio)
        least = mean - THRESHOLD * sqrt(sum((r - mean) ** 2 for r in ratio.values()) / len(ratio))
        chars, links, sentences = (dict.fromkeys(ratio, 0) for _ in range(3))
        for path, text, link_chars in blocks:
            chars[path] += len(text)
            links[path] += link_chars
            sentences[path] += 1 if PUNCTUATION.search(text) else -1
        # Of few paths with text, the lesser ones miss any threshold that is drawn from their spread.
        reached = [p for p in ratio if ratio[p] >= least or sentences[p] > 0]
        # Lists of links choose no content element, unless there is nothing else.
        reached = [p for p in reached if links[p] <= LINK_SHARE * chars[p]] or reached
        # The element that holds a path's text; an article element stands for all within it.
        holder = {p: self.article[p] or self.parent[p] or p for p in reached}
        held: dict[int, int] = {}
        for path, element in holder.items():
            held[element] = held.get(element, 0) + chars[path]
        content = max(held, key=held.get)
        around, at = {0, content}, content
        while at:
            at = self.parent[at]
            around.add(at)
        if self.tags[content] in ARTICLE:
            elements, single = {content}, {p for p, element in holder.items() if element in around and self.tags[element] in ARTICLE}
        else:
            elements, single = {content, *(e for e in held if self.tags[e] not in ("html", "body", ""))}, set(reached)
        # The page's title may stand beside the content element.
        single |= {p for p in ratio if self.tags[p] == "h1" and self.parent[p] in around}
        inside = [0 in elements]
        for path in range(1, len(self.parent)):
            inside.append(path in elements or inside[self.parent[path]])
        return single | {p for p in ratio if inside[p]}


def fused_ratios(blocks: list[tuple[int, str, int]]) -> dict[int, float]:
    """For each tag path: text and punctuation per block, smoothed over the neighbouring paths and fused."""
    sums: dict[int, list[int]] = {}
    for path, text, _ in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += len(text)
        s[1] += len(PUNCTUATION.findall(text))
        s[2] += 1
    raw = [(chars / n, marks / n) for chars, marks, n in sums.values()]

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]

    chars, marks = (smooth([r[k] for r in raw]) for k in (0, 1))
    return {path: sqrt(c) * log1p(m) for path, c, m in zip(sums, chars, marks, strict=True)}


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty for a null, empty or textless page."""
    page = _Page(html or "")
    blocks = page.shown()
    if not blocks:
        return ""
    kept = page.content_paths(blocks)
    lines, follows = [], False
    for path, text, _ in reversed(blocks):
        # A heading belongs to the text that it introduces.
        follows = path in kept or (follows and page.tags[path] in HEADINGS)
        if follows:
            lines.append(text)
    return "\n".join(reversed(lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, null pages with an empty text; repeated rows stay."""

    def start():
        def each(page_id: int, url: str, html: str | None) -> Iterator[tuple]:
            text = main_text(html)
            yield page_id, url, text, len(text)

        return each

    return map_rows(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", start)
