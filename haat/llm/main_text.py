"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters for each tag inside it, lowered the
more of them are link text.  The element whose children's densities add up to the most holds
the article.  From there, the choice moves up as long as the enclosing element is denser than
the page body, so that an article in several sections stays whole.  Other parts of the page that are
running text belong to it too, and so do the headings before them."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attributes of a tag.  A quote counts only after an equals sign; one that never closes runs to the end.
ATTRIBUTES = r"""(?:[^>=]|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+"""
#: A comment, an element whose content is not markup, a tag, or text.  Whatever opens and never closes runs
#: to the end, so each character is read once, however broken the page is.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|title|noscript|iframe|svg|math)\b" + ATTRIBUTES + r"(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(" + ATTRIBUTES + r")(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|([^<]++|<)", re.S | re.I)
SPACES = re.compile(r"[ \t-\r]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Running text has so many characters for each tag, at least.
TEXT_PER_TAG = 40
#: Elements that never hold the article, by tag, and those that rarely do, by words of their class, id or role.
ASIDE_TAGS = frozenset("nav header footer aside button select menu head dialog".split())
ASIDE_WORDS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|popup|modal"""
    r"""|menu|nav\w*|notices?|breadcrumbs?|sidebar|side-bar|widget|header|masthead|footer|comments?|disqus|replies|respond"""
    r"""|subscribe|newsletter|login|complementary|contentinfo)(?![a-z])""", re.I)
#: Words that name link lists and buttons, but also what a text is about.
TOPIC_WORDS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:related|share|sharing|social|search)(?![a-z])""", re.I)
#: Adverts and reader comments, which can be longer than the article.
NEVER_TEXT = re.compile(
    r"""\b(?:class|id)\s*=\s*["']?(?:[^"'>]*\s)?(?:ads?|advert\w*|sponsor\w*|(?:(?:user|reader|visitor|guest|article|post|page)s?[-_])?(?:comments?|disqus|replies|respond))"""
    r"""(?:[-_](?:list|area|section|thread|wrapper|container))?(?=["'\s]|$)|\bclass\s*=\s*["']?(?:[^"'>]*\s)?discussions?(?=["'\s]|$)""", re.I)
#: How surely an element is an aside: by a word that may be its topic, by its kind, or whatever its length.
TOPIC, ASIDE, NEVER = 1, 2, 3
#: An end tag that is missing is implied by the next tag of these.
IMPLIED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("article aside body div html main section table td th ul ol dl blockquote".split())


class Page:
    """The elements of a page, each after its parent, and its text blocks."""

    def __init__(self, source: str):
        self.tag, self.parent, self.chars, self.link_chars, self.links = ["body"], [0], [0], [0], [0]
        self.blocks: list[list[tuple[int, str]]] = []
        self.asides: dict[int, int] = {}  # elements that may be asides
        self.fresh = True
        stack, hidden = [0], None
        # Open elements by tag, in all and since each element that bounds a search, so no search is in vain.
        self.open, scopes = Counter(), [Counter()]

        def close(at: int) -> None:
            while len(stack) > at:
                gone = self.tag[stack.pop()]
                self.open[gone] -= 1
                scopes[-1][gone] -= 1
                if gone in SCOPES:
                    scopes.pop()

        for found in TOKEN.finditer(source):
            text = found[5]
            if text is not None:
                if hidden is None:
                    self._text(stack, text)
                continue
            name = (found[3] or "").lower()
            if not name or name in ("html", "body"):
                continue
            if name in VOID:
                if name == "br" and hidden is None:
                    self._text(stack, " ")
                self.fresh |= name == "hr"
                continue
            self.fresh |= name in BLOCKS
            if found[2]:
                if self.open[name]:
                    close(next(k for k in range(len(stack) - 1, 0, -1) if self.tag[stack[k]] == name))
            else:
                closes = IMPLIED.get(name, ("p",) if name in BLOCKS else ())
                if any(scopes[-1][tag] for tag in closes):
                    close(next(k for k in range(len(stack) - 1, 0, -1) if self.tag[stack[k]] in closes))
                self.tag.append(name)
                self.parent.append(stack[-1])
                self.chars.append(0)
                self.link_chars.append(0)
                self.links.append(0)
                stack.append(len(self.tag) - 1)
                self.open[name] += 1
                if name in SCOPES:
                    scopes.append(Counter())
                scopes[-1][name] += 1
            if hidden is not None and (len(stack) <= hidden or stack[hidden] != hidden_node):
                hidden = None
            if hidden is None and not found[2]:
                if name in ASIDE_TAGS:
                    hidden, hidden_node = len(stack) - 1, stack[-1]
                elif kind := self._aside(name, found[4]):
                    self.asides[stack[-1]] = kind

    @staticmethod
    def _aside(name: str, attributes: str) -> int:
        if name in ("article", "main") or name in HEADINGS:
            return 0
        if not attributes:
            return ASIDE * (name == "form")
        return NEVER if NEVER_TEXT.search(attributes) else ASIDE if name == "form" or ASIDE_WORDS.search(attributes) else TOPIC * bool(TOPIC_WORDS.search(attributes))

    def _text(self, stack: list[int], text: str) -> None:
        if self.fresh or not self.blocks:
            self.blocks.append([])
            self.fresh = False
        self.blocks[-1].append((stack[-1], text))
        size = len(SPACES.sub(" ", text).strip())
        self.chars[stack[-1]] += size
        if self.open["a"]:
            self.link_chars[stack[-1]] += size

    def drop_asides(self) -> list[bool]:
        """Which elements are in an aside; their text no longer counts.  An element that holds most
        of the page is none (many servers wrap whole pages in a form), nor is running text whose name may
        be its topic."""
        n, dropped = len(self.tag), [False] * len(self.tag)
        if not self.asides:
            return dropped
        chars, link_chars, tags = self.chars[:], self.link_chars[:], [0] * n
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            tags[up] += tags[k] + 1
        page = chars[0]
        for k in range(1, n):
            dropped[k] = self.asides.get(k) == NEVER or dropped[self.parent[k]]
            page -= chars[k] if dropped[k] and not dropped[self.parent[k]] else 0
        for k in range(1, n):
            if k in self.asides and not dropped[k] and not dropped[self.parent[k]]:
                text = chars[k] >= TEXT_PER_TAG * max(1, tags[k]) and 10 * link_chars[k] <= chars[k]
                dropped[k] = 2 * chars[k] <= page and not (text and self.asides[k] == TOPIC)
            dropped[k] = dropped[k] or dropped[self.parent[k]]
            if dropped[k]:
                self.chars[k] = self.link_chars[k] = 0
        return dropped

    def main_element(self) -> int:
        n = len(self.tag)
        tags = [0] * n
        chars, link_chars, links = self.chars, self.link_chars, self.links
        for k in range(n - 1, 0, -1):  # children come after their parents
            up = self.parent[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            tags[up] += tags[k] + 1
            links[up] += links[k] + (self.tag[k] == "a")
        share = link_chars[0] / max(1, chars[0])
        density = [0.0] * n
        for k in range(n):
            if chars[k]:
                c, lc, t, lt = chars[k], max(1, link_chars[k]), max(1, tags[k]), max(1, links[k])
                base = math.log(c / max(1, c - link_chars[k]) * link_chars[k] + share * c + math.e)
                density[k] = c / t * math.log(max(1.0, c / lc * t / lt) + 1e-9) / math.log(max(base, 1.0) + 1)
        total = [0.0] * n
        for k in range(1, n):
            total[self.parent[k]] += density[k]
        best = max(range(n), key=lambda k: (total[k], -k))
        up = best
        while up:
            up = self.parent[up]
            if up and density[up] > density[0]:
                best = up
        return best

    def text(self) -> str:
        dropped = self.drop_asides()
        best, n = self.main_element(), len(self.tag)
        above, up = [False] * n, best
        while up:
            up = self.parent[up]
            above[up] = True
        tags, inside, heading = [0] * n, [False] * n, [""] * n
        for k in range(n - 1, 0, -1):
            tags[self.parent[k]] += tags[k] + 1
        inside[best] = True
        for k in range(1, n):
            text = self.tag[k] in BLOCKS and self.chars[k] >= TEXT_PER_TAG * max(1, tags[k]) and 3 * self.link_chars[k] <= self.chars[k]
            inside[k] = inside[k] or inside[self.parent[k]] or text and not above[k]
            heading[k] = self.tag[k] if self.tag[k] in HEADINGS else heading[self.parent[k]]
        found, follows = [], False
        for block in reversed(self.blocks):
            parts = [(node, text) for node, text in block if not dropped[node]]
            text = " ".join(SPACES.sub(" ", html.unescape("".join(text for _, text in parts))).split())
            if text:
                node = parts[0][0]
                follows = inside[node] or heading[node] and follows or heading[node] == "h1" and found or above[node] and len(text) >= TEXT_PER_TAG
                if follows:
                    found.append(text)
        return "\n".join(reversed(found))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of whole pages (``page_id``, ``url``, ``html``).

    Returns one row for each row of ``pages``: ``page_id``, ``url`` and ``text``, its blocks in
    page order, one a line.  Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments are left out.  A null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [Page(source).text() if source else "" for source in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
