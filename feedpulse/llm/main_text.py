"""Extract the main text of web pages from the text and punctuation on each tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST = 0.8  # of the score: an element with so much of it holds the article
ARTICLE_WEIGHT = 2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr ruby rt rp".split()
)
# Parts of a page that never hold the article's text.
LEFT_OUT = set(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg canvas"
    " audio video dialog menu".split()
)
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words that name such parts in class and id, also with others around them, as in "page-sidebar".
PART_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar side menu nav navbar"
    " navigation breadcrumb breadcrumbs footer header masthead comment comments replies disqus cookie cookies consent"
    " notice notices alert popup modal overlay share sharing social related newsletter subscribe widget toolbar"
    " pagination pager login signup".split()
)
READERS_WORDS = {"comment", "comments", "replies", "disqus"}  # can be longer than the article
ARTICLE_WORDS = set("article content entry post story".split())
# With these, a name tells of something else: "with-sidebar", "category-social", "comments-open".
ASIDE_WORDS = set("has with no without".split())
TOPIC_WORDS = {"category", "tag"}
STATE_WORDS = set("open closed enabled disabled".split())
PLACE_WORDS = set("in inside inline mid before after below above".split())
LONG = 250  # characters; notices and ads are shorter
CLOSED_BY_SAME = {"li", "td", "th", "tr", "dt", "dd", "option", "p"}
ARTICLE = {"article", "main"}
# Elements that can hold an article; others, such as paragraphs and lists, are pieces of one.
CONTAINERS = ARTICLE | set("html body div section center table tbody tr td".split())
PAGE = {"", "html", "body"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
NEVER_PARTS = ARTICLE | PAGE | HEADINGS  # whatever their names
PUNCTUATION = re.compile(r"[.,;:!?…。，！？、؟।]")


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    parent: int
    plain: int = 0  # characters outside links; this and the rest with all that is inside
    linked: int = 0
    score: float = 0.0
    part: bool = False  # named like a part that is no article
    readers: bool = False  # named like readers' comments
    title: bool = False  # is or holds a first-level heading
    article: bool = False  # is or holds an article element with text


def _part_words(name: str) -> set[str]:
    """The words in class and id that say an element is no article; none if others say it is one."""
    found: set[str] = set()
    article = False
    for token in name.lower().split():
        words = [w for w in re.split("[-_]+", token) if w]
        if not words or ASIDE_WORDS & set(words) or words[0] in TOPIC_WORDS or words[-1] in STATE_WORDS:
            continue
        parts = PART_WORDS & set(words)
        if words[-1] != "side":
            parts.discard("side")  # as in "side-effects"
        if len(words) == 1 and parts:
            return parts
        if words[-1] in ARTICLE_WORDS and not PART_WORDS & {words[0], *words[-2:-1]} and not PLACE_WORDS & set(words):
            article = True  # as in "widget-post-content" after a prefix
        elif not (words[-1] == "header" and words[-2] in ARTICLE_WORDS):
            found |= parts
    return set() if article else found


class _Blocks(HTMLParser):
    """Collects a page's elements and text blocks, outside the parts that their tags leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", "", 0)]  # the page itself, then each after its parent
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters outside links
        self._open: list[tuple[str, int, bool]] = []  # tag, element, left out
        self._text: list[str] = []
        self._plain = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._text.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag in INLINE:
            self._in_link |= tag == "a"
            return
        self._end_block()
        if tag not in INLINE and self._open and self._open[-1][0] == "p":
            self._open.pop()  # a block element ends an open paragraph
        if tag in CLOSED_BY_SAME and self._open and self._open[-1][0] == tag:
            self._open.pop()
        _, parent, out = self._open[-1] if self._open else ("", 0, False)
        given = {k: v or "" for k, v in attrs}
        name = f"{given.get('class', '')} {given.get('id', '')}".strip()
        if not out and tag not in ("html", "body"):
            out = (
                tag in LEFT_OUT
                or given.get("role", "").lower() in LEFT_OUT_ROLES
                or "hidden" in given
            )
        path = f"{self.elements[parent].path}/{tag}"
        self._open.append((tag, len(self.elements), out))
        element = _Element(tag, f"{path}.{name}" if name else path, parent, title=tag == "h1")
        if name and not out and tag not in NEVER_PARTS:
            words = _part_words(name)
            element.part, element.readers = bool(words), bool(words & READERS_WORDS)
        self.elements.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside foreign markup a slash does not close an element

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link &= tag != "a"
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._end_block()
                del self._open[at:]
                return

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][2]:
            return
        self._text.append(data)
        if not self._in_link:
            self._plain += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._open[-1][1] if self._open else 0, text, min(self._plain, len(text))))
            self._text = []
        self._plain, self._in_link = 0, False

    def close(self) -> None:
        super().close()
        self._end_block()


def _holds_article(element: _Element, page: _Element) -> bool:
    """Whether so much of the page's text is inside that the element's name must mean its layout."""
    if element.title and 2 * element.plain > page.plain:
        return True
    return element.plain >= max(LONG, page.plain * (1 if element.readers else MOST))


def _without_parts(elements: list[_Element], blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks outside the parts that class and id name."""
    if not any(element.part for element in elements):
        return blocks
    _add_up(elements, blocks)
    out = [False]
    for element in elements[1:]:
        out.append(out[element.parent] or element.part and not _holds_article(element, elements[0]))
    return [block for block in blocks if not out[block[0]]]


def _add_up(elements: list[_Element], blocks: list[tuple[int, str, int]]) -> None:
    """Give every element the amount of text inside, and say whether a title is there."""
    for element in elements:
        element.plain = element.linked = 0
    for at, text, plain in blocks:
        elements[at].plain += plain
        elements[at].linked += len(text) - plain
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.plain += element.plain
        parent.linked += element.linked
        parent.title |= element.title


def _score(elements: list[_Element], blocks: list[tuple[int, str, int]]) -> None:
    """Give every element the amount of text and the score of the blocks inside.

    Text length (outside links) and punctuation are averaged per tag path, multiplied, and
    smoothed over neighbouring blocks.
    """
    by_path: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for at, text, plain in blocks:
        sums = by_path[elements[at].path]
        sums[0] += 1
        sums[1] += plain
        sums[2] += len(PUNCTUATION.findall(text))
    fused = {path: length / n * (0.1 + marks / n) for path, (n, length, marks) in by_path.items()}
    raw = [fused[elements[at].path] for at, _, _ in blocks]
    padded = [*raw[:1], *raw, *raw[-1:]]
    _add_up(elements, blocks)
    for i, (at, _, _) in enumerate(blocks):
        elements[at].score += min((padded[i] + 2 * raw[i] + padded[i + 2]) / 4, 2 * raw[i])
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.score += element.score
        element.article |= element.tag in ARTICLE and element.plain > 0
        parent.article |= element.article


def _apart(element: _Element, best: _Element, around: _Element) -> bool:
    """Whether ``element``, beside the ``best`` one, is no piece of the same article."""
    if element.linked > element.plain or element.article or element.tag == "h1":
        return True
    return element.tag == "div" and (around.tag in PAGE or best.article and around.tag not in ARTICLE)


def _article(elements: list[_Element]) -> int:
    """The element that holds the article: from the page inwards, the one with most of the score.

    Article elements weigh more than those beside them. An element is not left for one inside it
    if that would part pieces of one article, such as a long section from a short one.
    """
    inside = defaultdict(list)
    for i, element in enumerate(elements[1:], 1):
        if element.plain or element.linked:
            inside[element.parent].append(i)
    at = 0
    while elements[at].tag != "article" and inside[at]:
        scores = {i: elements[i].score * (ARTICLE_WEIGHT if elements[i].tag in ARTICLE else 1) for i in inside[at]}
        best = max(scores, key=scores.__getitem__)
        own = elements[at].score - sum(elements[i].score for i in inside[at])
        if elements[best].tag not in CONTAINERS or scores[best] < MOST * (own + sum(scores.values())):
            break
        if not all(_apart(elements[i], elements[best], elements[at]) for i in inside[at] if i != best):
            break
        at = best
    return at


def _within(elements: list[_Element], top: int) -> list[bool]:
    """Of each element, whether it is ``top`` or inside it."""
    found = [top == 0]
    for i, element in enumerate(elements[1:], 1):
        found.append(i == top or found[element.parent])
    return found


def extract_main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none.

    The scores of the tag paths choose the element that holds the article, and all text inside
    it stays, however short. A title that stands before that element belongs to it.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    elements = parser.elements
    blocks = _without_parts(elements, parser.blocks)
    _score(elements, blocks)
    top = _article(elements)
    within = _within(elements, top)
    kept = [i for i, (at, _, _) in enumerate(blocks) if within[at]]
    if elements[top].tag in PAGE:  # links above the first text lead elsewhere
        while kept and elements[blocks[kept[0]][0]].tag not in HEADINGS and 2 * blocks[kept[0]][2] < len(blocks[kept[0]][1]):
            del kept[0]
    titles = [i for i, (at, _, _) in enumerate(blocks) if elements[at].tag == "h1"]
    if kept and not set(titles) & set(kept):
        kept = [i for i in titles if i < kept[0]][-1:] + kept
    return "\n".join(blocks[i][1] for i in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; null html gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((extract_main_text(html.as_py()) for html in batch["html"]), pa.string(), size=len(batch))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable text of every crawled page and its length."""
    texts = extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
