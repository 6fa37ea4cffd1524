"""The main text of web pages, by scoring the tree of elements.

Every paragraph gives points for its length and commas to the elements around it, less
for text inside links. The element with the most points holds the article. If it lies in
an article or main element, all of that is the article; otherwise siblings that score well
belong to it too, as do headings, paragraphs, lists, tables and quotations with few links. What pages put inside or
beside an article without being part of it (menus, forms, notices, adverts, comments)
is left out by element and by the words of class and id, unless the words stand on a
wrapper that holds the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.sources.tables import read_table

#: Elements without a text of the article, whatever is in them.
SKIPPED = frozenset("script style noscript template head title nav aside footer form button select option textarea input "
                    "iframe object embed svg canvas audio video map dialog menu".split())
#: Words in class or id that mark parts beside the article.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar menu nav "
                        "navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond reply replies cookie cookies "
                        "consent gdpr notice newsletter subscribe subscription signup login share sharing social related recommended "
                        "recommendations popup modal overlay widget pagination pager toolbar search skip".split())
#: Those that mark notices and dialogs, which can be all the text of a page without an article.
NOTICE_WORDS = frozenset("cookie cookies consent gdpr login signup popup modal overlay".split())
#: Words in class or id that speak for the article.
ARTICLE_WORDS = frozenset("article body content entry main page post story text".split())
#: Elements that stand on lines of their own.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
                   "hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul aside dialog footer form head menu nav title".split())
#: Elements that only an end tag of their own, or of one around them, closes.
CONTAINERS = BLOCKS | SKIPPED | {"td", "th"}
#: What a head can hold; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Headings and paragraphs, whose ids are often made from their own words.
LINES = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that mark lists of links. As the id of a section with few links they name its subject.
LINK_WORDS = frozenset("banner menu navigation promotion related recommended recommendations search sharing social subscription skip".split())
#: Which open element a new one ends, if only inline elements are in between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that belong to the article beside them, however short they are, unless they are mostly links.
BESIDE = frozenset("p h1 h2 h3 h4 h5 h6 hgroup ul ol dl table blockquote pre figure section".split())
KEPT_WHOLE = frozenset(("html", "body", "article", "main"))

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "parts", "words", "hidden", "score", "aside", "within", "titled", "holder", "open_tags")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent, self.parts, self.score = tag, parent, [], 0.0
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}"
        self.words = {w.lower() for w in _WORD.findall(names)} if names.strip() else frozenset()
        style = (attributes.get("style") or "").replace(" ", "").lower()
        self.hidden = "hidden" in attributes or "display:none" in style
        self.aside = tag not in KEPT_WHOLE and tag not in LINES and not ASIDE_WORDS.isdisjoint(self.words)
        #: A section marked by its id alone, which may be made from the words of its heading.
        self.titled = False
        if self.aside and tag == "section" and not attributes.get("class") and not attributes.get("role"):
            listed = ASIDE_WORDS & self.words
            self.aside = 3 * len(listed) > len(self.words)
            self.titled = self.aside and listed <= LINK_WORDS
        #: The closest container, from this element upwards, and the tags that an end tag
        #: can close here: those of all containers, and of what is open inside the closest.
        self.holder: Element = self if tag in CONTAINERS or parent is None else parent.holder
        around = frozenset() if parent is None else (parent.holder if self.holder is self else parent).open_tags
        self.open_tags: frozenset[str] = around if tag in around else around | {tag}
        #: The closest element, from this one upwards, whose words mark it as beside the article.
        self.within: Element | None = self if self.aside else parent and parent.within

    def left_out(self) -> bool:
        if self.tag in KEPT_WHOLE:
            return False
        if self.tag == "header":  # a page's header; an article's own one holds its title
            up = self.parent
            while up is not None and up.tag not in ("article", "main"):
                up = up.parent
            return up is None
        return self.hidden or self.tag in SKIPPED or self.aside


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, mending tags that are left open as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, {})
        self.asides: list[Element] = []
        self.articles: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body" or self.open.tag == "head" and tag not in IN_HEAD:
            self.open = self.root
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        at = self.open.holder
        if at.tag in ended and at.parent is not None:
            self.open = at.parent
            if tag == "tr" and at.tag != "tr" and self.open.tag == "tr" and self.open.parent is not None:
                self.open = self.open.parent
        element = Element(tag, self.open, dict(attrs))
        self.open.parts.append(element)
        if element.aside:
            self.asides.append(element)
        elif tag in ("article", "main") and ASIDE_WORDS.isdisjoint(element.words):
            self.articles.append(element)
        if tag not in EMPTY:
            self.open = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in self.open.open_tags:
            return
        at = self.open
        while at is not None and at.tag != tag and (tag in CONTAINERS or at.tag not in CONTAINERS):
            at = at.parent
        if at is not None and at.tag == tag and at.parent is not None:
            self.open = at.parent

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """The blocks of text below an element: (element, text, characters inside links)."""
    owner, text, linked = top, [], 0
    stack: list[tuple[Element, int, bool]] = [(top, 0, False)]
    while stack:
        element, at, link = stack.pop()
        if at == 0 and element.tag in BLOCKS or at == len(element.parts) and element.tag in BLOCKS:
            line = " ".join("".join(text).split())
            if line:
                yield owner, line, linked
            text, linked = [], 0
            owner = element if at == 0 and element.parts else (element.parent or element)
        if at == len(element.parts):
            if element.tag in ("td", "th", "br"):
                text.append(" ")
            continue
        part = element.parts[at]
        stack.append((element, at + 1, link))
        if isinstance(part, str):
            text.append(part)
            linked += len(part) * link
        elif part.tag == "br":
            text.append(" ")
        elif part is not top and not part.left_out():
            if not part.parts and part.tag not in BLOCKS:
                continue
            stack.append((part, 0, link or part.tag == "a"))
    line = " ".join("".join(text).split())
    if line:
        yield owner, line, linked


def text_points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, linked / len(text)))


def keep_wrappers(page: TreeBuilder) -> None:
    """Keep elements whose words mark them as beside the article, but which hold it: those
    around a main element, and those with far more text than the page has outside of
    marked elements, or with more if an article element is among it. Sections with few links
    that only their id marks stay as well."""
    if not page.asides:
        return
    for element in page.asides:
        element.aside = False
    points = {id(element): 0.0 for element in (None, *page.asides)}
    chars, links = dict(points), dict(points)
    for owner, text, linked in blocks(page.root):
        points[id(owner.within)] += text_points(text, linked)
        chars[id(owner.within)] += len(text)
        links[id(owner.within)] += linked
    for element in page.asides:
        element.aside = not (element.titled and 4 * links[id(element)] < chars[id(element)])
    around = {id(e.within): e.tag for e in sorted(page.articles, key=lambda e: e.tag)}
    outside, most = points[id(None)], max(points.values())
    for element in page.asides:
        own, held = points[id(element)], around.get(id(element))
        if not held and not NOTICE_WORDS.isdisjoint(element.words):
            continue
        if held == "main" or own >= most / 4 and own > outside * (1 if held else 4):
            outside += own
            up: Element | None = element
            while up is not None:
                up.aside = False
                up = up.parent and up.parent.within


def main_elements(root: Element) -> list[Element]:
    """The article or main element around the best container, or else the container
    itself, and those of its siblings that belong to the article."""
    scored: dict[int, Element] = {}

    def standing(element: Element) -> float:
        """Points, and what the tag or the words of class and id add to them."""
        return element.score + (25.0 if element.tag in ("article", "main") else 5.0 * (not ARTICLE_WORDS.isdisjoint(element.words)))

    for owner, text, linked in blocks(root):
        points = text_points(text, linked)
        up = owner.parent if owner.tag in ("p", "pre", "blockquote", "li", "h1", "h2", "h3", "h4", "h5", "h6") and owner.parent else owner
        for share in (1.0, 0.5, 0.25):
            if up is None:
                break
            if id(up) not in scored:
                scored[id(up)] = up
            up.score += points * share
            up = up.parent
    if not scored:
        return []
    best = around = max(scored.values(), key=standing)
    while around.parent is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around if around.tag in ("article", "main") else best
    if best.parent is None or best.tag in ("body", "main"):
        return [best]
    kept = []
    for other in best.parent.parts:
        if other is best:
            kept.append(best)
        elif isinstance(other, Element) and not other.left_out():
            lines = list(blocks(other)) if other.tag in BESIDE or other.tag == best.tag else []
            size = sum(len(text) for _, text, _ in lines)
            links = sum(linked for _, _, linked in lines)
            beside = other.tag == "p" and size > 80 if best.tag == "article" else other.tag in BESIDE
            if size and (other.score >= max(10.0, best.score * 0.2) or beside and links < size / 4):
                kept.append(other)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    keep_wrappers(builder)
    return "\n".join(text for top in main_elements(builder.root) for _, text, _ in blocks(top))


def extract_pages(pages: DataFrame) -> DataFrame:
    """For each row: page_id, url, text and n_chars (its code points).

    A NULL or empty page, or one without text, has an empty text; repeated rows are
    extracted alike and other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                texts = [main_text(html.as_py()) for html in rows.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))
