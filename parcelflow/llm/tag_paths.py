"""Main text of web pages, chosen by the paths of tags that lead to it.

A page's text nodes are grouped by tag path, such as ``html/body/article/p``. Each path
is rated by its text: characters per node, weighted by their punctuation, as articles
hold long, punctuated runs and menus and teasers hold short, bare ones. Ratings are
smoothed over neighbouring paths of one container; paths that reach a share of the
page's typical rating hold the article, wherever on the page they lie.

Short headings, lists and one-word paragraphs rate low. They stay where they belong to
chosen text: in its container, in an ``article`` element that is mostly chosen text,
between two chosen blocks, or as the heading right before one.

Scripts, styles, menus and the like never count; their tags tell them. Forms, and elements
that ``class``, ``id`` or ``role`` call a header, footer, sidebar, notice, advert or comment,
are left out unless they hold the article: an ``article`` or ``main`` element or, on pages
without one, most of the rated text.

Null, empty and text-free pages give an empty text. Unclosed and stray tags are taken as
browsers take them: a new block ends an open paragraph, and the first element or text of
the body ends an open head.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import text_or_empty
from parcelflow.session import ship_library

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# A new one of these ends an open one of its kind, or an open paragraph.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
EXCLUDED_TAGS = frozenset("aside button canvas dialog footer head iframe input menu nav noscript object script select style svg template textarea".split())
EXCLUDED_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav navbar
    navigation newsletter notice notices pagination popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# However much text these hold, it isn't the article's.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
# Class names such as with-sidebar describe a layout, not the element itself.
_LAYOUT_NAME = re.compile(r"(?<![\w-])(?:with|without|no|has)[-_][\w-]+")
EXCLUDED_ROLES = frozenset("banner complementary contentinfo dialog form menu navigation search".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
# All that a page's head can hold.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# What a text is made of; all other blocks are containers of texts.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 header hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption details summary address".split()
)
CONTENT_SHARE = 0.4
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")
_NAME_WORDS = re.compile(r"[a-z]+")


@dataclass
class _Path:
    """A tag path: its last tag, the path without the texts at its end, and the path down to its innermost article."""

    tag: str
    container: int
    article: int


@dataclass
class _Doubtful:
    """An element that its name or tag marks as no part of an article."""

    parent: int
    comments: bool
    holds_article: bool = False


class _Blocks(HTMLParser):
    """Text blocks of a page, each with the path of block tags that leads to it.

    Paths are numbers, given as they are first met, so that deep nesting costs no more
    than flat pages; 0 is the empty path. Each block also has the innermost doubtful
    element around it, -1 for none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths = [_Path("", 0, 0)]
        self.known_paths: dict[tuple[int, str], int] = {}
        self.doubtful: list[_Doubtful] = []
        self.open: list[tuple[str, int, bool, int]] = []  # tag, path, whether its text is left out, innermost doubtful element
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[tuple[int, str]] = []
        self.doubts: list[int] = []
        self.text: list[str] = []

    def _state(self) -> tuple[int, bool, int]:
        return self.open[-1][1:] if self.open else (0, False, -1)

    def _close(self, first: int) -> None:
        """Close the open elements from the given one on."""
        self.open_tags.subtract(tag for tag, *_ in self.open[first:])
        del self.open[first:]

    def _in_article(self) -> bool:
        return any(self.open_tags[t] for t in ARTICLE_TAGS)

    def _path_to(self, parent: int, tag: str, name: str) -> int:
        label = f"{tag}.{name}" if name else tag
        found = self.known_paths.setdefault((parent, label), len(self.paths))
        if found == len(self.paths):
            above = self.paths[parent]
            self.paths.append(_Path(tag, above.container if tag in TEXT_TAGS else found, found if tag == "article" else above.article))
        return found

    def _excluding_words(self, tag: str, known: dict[str, str | None]) -> set[str]:
        names = _LAYOUT_NAME.sub(" ", f"{known.get('class') or ''} {known.get('id') or ''}".lower())
        words = EXCLUDED_WORDS.intersection(_NAME_WORDS.findall(names))
        if self._in_article():
            # An article's own header holds its title.
            words -= {"header", "footer"} if tag in HEADING_TAGS else {"header"}
        return words

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        path, out, doubt = self._state()
        if text and not out:
            self.blocks.append((path, text))
            self.doubts.append(doubt)

    def _leave_head(self) -> None:
        """Close a head whose end tag is left out, as the first element or text of the body does."""
        if not self.open_tags["head"]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == "head":
                self.end_block()
                self._close(k)
                return
            if self.open[k][0] in HEAD_TAGS and self.open[k][0] != "title":
                return

    def handle_starttag(self, tag, attributes):
        if tag not in HEAD_TAGS:
            self._leave_head()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        known = dict(attributes)
        words = self._excluding_words(tag, known)
        out = tag in EXCLUDED_TAGS or tag == "header" and not self._in_article() or "hidden" in known and tag not in ("html", "body")
        doubted = tag == "form" or bool(words) or (known.get("role") or "").lower() in EXCLUDED_ROLES
        doubted = doubted and tag not in ARTICLE_TAGS and tag not in ("html", "body")
        if tag not in INLINE or out or doubted:
            self.end_block()
        if tag not in INLINE:
            closes = {"p", tag} if tag in ENDS_ITSELF else {"p"}
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in closes:
                    self._close(k)
                    break
                if self.open[k][0] not in INLINE:
                    break
        path, was_out, doubt = self._state()
        if tag in ARTICLE_TAGS and not words:
            above = doubt
            while above >= 0 and not self.doubtful[above].holds_article:
                self.doubtful[above].holds_article = True
                above = self.doubtful[above].parent
        if doubted:
            in_comments = doubt >= 0 and self.doubtful[doubt].comments
            self.doubtful.append(_Doubtful(doubt, in_comments or not COMMENT_WORDS.isdisjoint(words)))
            doubt = len(self.doubtful) - 1
        self.open.append((tag, path if tag in INLINE else self._path_to(path, tag, known.get("class") or ""), was_out or out, doubt))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                before = self.open[k - 1][1:] if k else (0, False, -1)
                if tag not in INLINE or self.open[k][1:] != before:
                    self.end_block()
                    self._close(k)
                else:
                    self.open_tags[tag] -= 1
                    del self.open[k]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._leave_head()
        self.text.append(data)

    def close(self):
        super().close()
        self.end_block()

    def undoubted(self) -> list[tuple[int, str]]:
        """The blocks outside doubtful elements, or in those that hold the article."""
        ratings = path_ratings(self.blocks, self.paths)
        held = [0.0] * len(self.doubtful)
        for (path, text), doubt in zip(self.blocks, self.doubts, strict=True):
            if doubt >= 0:
                held[doubt] += ratings[path] * len(text)
        for i in range(len(held) - 1, -1, -1):
            if self.doubtful[i].parent >= 0:
                held[self.doubtful[i].parent] += held[i]
        half = sum(ratings[path] * len(text) for (path, text), doubt in zip(self.blocks, self.doubts, strict=True) if doubt < 0 or not self.doubtful[doubt].comments) / 2
        marked = any(p.tag in ARTICLE_TAGS for p in self.paths)
        fine: list[bool] = []
        for element, weight in zip(self.doubtful, held, strict=True):
            holds = element.holds_article if marked else weight > half and not element.comments
            fine.append(holds and (element.parent < 0 or fine[element.parent]))
        return [block for block, doubt in zip(self.blocks, self.doubts, strict=True) if doubt < 0 or fine[doubt]]


def path_ratings(blocks: list[tuple[int, str]], known: list[_Path]) -> dict[int, float]:
    """Smoothed rating of each path: characters per block, raised by punctuation."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    paths = list(count)  # in page order
    raw = [length[p] / count[p] * math.log(2 + marks[p] / count[p]) for p in paths]
    held = [known[p].container for p in paths]
    around = lambda i: [raw[k] for k in range(max(i - 1, 0), min(i + 2, len(paths))) if held[k] == held[i]]
    return {p: (raw[i] + sum(around(i)) / len(around(i))) / 2 for i, p in enumerate(paths)}


def content_paths(blocks: list[tuple[int, str]], known: list[_Path]) -> set[int]:
    """Paths whose rating reaches ``CONTENT_SHARE`` of the page's mean, in which long and well rated text counts most."""
    ratings = path_ratings(blocks, known)
    weight = sum(ratings[p] * len(text) for p, text in blocks)
    mean = sum(ratings[p] ** 2 * len(text) for p, text in blocks) / weight if weight else 0
    return {p for p, rating in ratings.items() if rating >= CONTENT_SHARE * mean}


def content_blocks(blocks: list[tuple[int, str]], known: list[_Path]) -> list[str]:
    """Texts of the blocks on content paths and of the short ones that belong to them, in page order."""
    chosen = content_paths(blocks, known)
    containers, articles = {p: known[p].container for p, _ in blocks}, {p: known[p].article for p, _ in blocks}
    # Text in each article element, and how much of it is chosen.
    whole, good = defaultdict(int), defaultdict(int)
    for path, text in blocks:
        whole[articles[path]] += len(text)
        good[articles[path]] += len(text) * (path in chosen)
    # Menus may lie right in the body, beside an article's paragraphs.
    homes = {containers[p] for p in chosen if known[containers[p]].tag not in ("", "html", "body")}
    belongs = {p: p in chosen or containers[p] in homes or bool(articles[p]) and 2 * good[articles[p]] >= whole[articles[p]] for p in containers}
    kept = [belongs[p] for p, _ in blocks]
    sure = [i for i, (p, _) in enumerate(blocks) if p in chosen]
    for i, k in zip(sure, sure[1:], strict=False):
        home = containers[blocks[i][0]]
        if home == containers[blocks[k][0]]:
            kept[i + 1 : k] = [x or containers[p] == home for x, (p, _) in zip(kept[i + 1 : k], blocks[i + 1 : k], strict=True)]
    for i in range(len(blocks) - 2, -1, -1):
        path, after = blocks[i][0], blocks[i + 1][0]
        if kept[i + 1] and known[path].tag in ("h1", "h2") and articles[path] in (0, articles[after]):
            kept[i] = True
    return [text for (_, text), keep in zip(blocks, kept, strict=True) if keep]


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    page = _Blocks()
    page.feed(html)
    page.close()
    return "\n\n".join(content_blocks(page.undoubted(), page.paths))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, the page's main text and its length in characters."""
    ship_library(pages.sparkSession)
    extract = F.arrow_udf(lambda html: pa.array([main_text(h) for h in html.to_pylist()], pa.string()), "string")
    return pages.select("page_id", "url", extract(text_or_empty(F.col("html"))).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
