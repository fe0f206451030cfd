"""Main text of web pages by scoring the tree of elements.

Each paragraph earns points for its length and its commas. It passes them to its parent, and half of them to its
grandparent, and so on in shrinking shares. A container's total is discounted by its link density, the share of
its characters that are link texts. The best container is kept, with those siblings that score well themselves
or are paragraphs with few links. Menus, forms, notices and reader comments are removed before scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import map_batches

# Elements by their role in HTML.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("""script style noscript template head title nav footer aside form iframe object svg canvas button
    select option textarea input menu dialog audio video map datalist""".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2
    h3 h4 h5 h6 header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6".split())
# A start tag in the first set ends an open element of the second, up to the nearest element of the third.
IMPLIED_ENDS = (
    (frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header
        hr main menu nav ol p pre section table ul""".split()), frozenset({"p"}), frozenset("td th table button".split())),
    (frozenset({"li"}), frozenset({"li"}), frozenset({"ul", "ol"})),
    (frozenset({"dt", "dd"}), frozenset({"dt", "dd"}), frozenset({"dl"})),
    (frozenset({"tr"}), frozenset({"tr"}), frozenset({"table"})),
    (frozenset({"td", "th"}), frozenset({"td", "th"}), frozenset({"table", "tr"})),
    (frozenset({"option"}), frozenset({"option"}), frozenset({"select"})),
)
# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*$")
# An element holds the article, whatever its name, if it has so many times the text of all the rest, and so many characters.
WRAPPER_SHARE, LEAST_ARTICLE = 10, 250
# Words of a class, id or role that name something other than the article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe"
    r"|sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|site-header|page-header|toolbar|pager|pagination"
    r"|comments?|commentlist|respond|replies|disqus|discussion|share|sharing|social|related|recommended|complementary"
    r"|contentinfo|search|login|signup|hidden|skip)(?:$|[\s_-])", re.I)


class Element:
    __slots__ = ("tag", "parent", "children", "points", "dropped", "doubtful")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped or doubtful, doubtful and not dropped
        self.children: list[Element | str] = []
        self.points = 0.0


class TreeBuilder(HTMLParser):
    """Builds a tree from markup that may be cut off or leave elements open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("#root", None)
        self.opened: Counter = Counter()  # open elements by tag, so that no search goes up for one that isn't there

    def _leave(self, upto: Element) -> None:
        """Close the open elements below ``upto``."""
        while self.open is not upto:
            self.opened[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for starts, ends, stops in IMPLIED_ENDS:
            if tag in starts and any(self.opened[e] for e in ends):
                at = self.open
                while at.parent and at.tag not in ends and at.tag not in stops:
                    at = at.parent
                if at.tag in ends and at.parent:
                    self._leave(at.parent)
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        article = tag in ("html", "body", "main", "article")
        header = tag == "header" and not self.opened["article"]
        new = Element(tag, self.open, tag in DROPPED or header or "hidden" in given
                      or given.get("aria-hidden") == "true", bool(names) and not article and bool(UNWANTED.search(names)))
        self.open.children.append(new)
        if tag not in VOID:
            self.open = new
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash of elements that aren't void

    def handle_endtag(self, tag: str) -> None:
        at = self.open if self.opened[tag] else self.root
        while at.parent and at.tag != tag:
            if at.tag in ("td", "th", "table") and tag not in ("tr", "tbody", "thead", "tfoot", "table", "body", "html"):
                return  # a stray end tag doesn't leave its cell
            at = at.parent
        if at.parent:
            self._leave(at.parent)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(_CUT_TAG.sub("", html))
    builder.close()
    keep_wrappers(builder.root)
    return builder.root


def keep_wrappers(root: Element) -> None:
    """Take back elements that were dropped for their names alone, if next to nothing would be left without them.

    Layout names such as ``has-sidebar`` often stand on the element that holds the whole article. The largest goes first,
    so that comments are not taken for the article.
    """
    order, stack = [], [root]
    while stack:
        at = stack.pop()
        order.append(at)
        stack.extend(c for c in at.children if not isinstance(c, str) and (c.doubtful or not c.dropped) and c.tag != "a")
    inside, shown = {}, {}  # characters outside links: with, and without, what the names tell to drop
    for at in reversed(order):
        own = sum(len(c.strip()) for c in at.children if isinstance(c, str))
        parts = [c for c in at.children if id(c) in inside]
        inside[id(at)] = own + sum(inside[id(c)] for c in parts)
        shown[id(at)] = own + sum(shown[id(c)] for c in parts if not c.dropped)
    left = shown[id(root)]
    doubtful = [(-inside[id(e)], i, e) for i, e in enumerate(order) if e.doubtful]
    for size, _, at in sorted(doubtful):
        if -size <= WRAPPER_SHARE * left:
            break
        if -size >= LEAST_ARTICLE:
            at.dropped = False
            left += shown[id(at)]


def link_densities(root: Element) -> Callable[[Element], float]:
    """The share of link texts in the characters below any element of the tree; dropped elements have none."""
    order, stack, sizes = [], [root], {}
    while stack:
        at = stack.pop()
        order.append(at)
        stack.extend(c for c in at.children if not isinstance(c, str) and not c.dropped)
    for at in reversed(order):
        total = sum(len(c.strip()) for c in at.children if isinstance(c, str))
        below = [sizes[id(c)] for c in at.children if id(c) in sizes]
        total += sum(n for n, _ in below)
        sizes[id(at)] = total, total if at.tag == "a" else sum(links for _, links in below)

    def density(element: Element) -> float:
        total, links = sizes[id(element)]
        return links / total if total else 0.0

    return density


def own_text(element: Element) -> str:
    """Text of a paragraph without the blocks inside it."""
    parts, stack = [], [element]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            parts.append(at)
        elif not at.dropped and (at is element or at.tag not in BLOCKS):
            stack.extend(reversed(at.children))
    return " ".join("".join(parts).split())


def main_elements(root: Element) -> list[Element]:
    """The best container with the siblings that belong to it, in page order."""
    scored: dict[int, Element] = {}
    stack, link_density = [root], link_densities(root)
    while stack:
        at = stack.pop()
        stack.extend(c for c in at.children if not isinstance(c, str) and not c.dropped)
        bare = at.tag not in PARAGRAPHS and at.tag in BLOCKS and any(isinstance(c, str) and c.strip() for c in at.children)
        if at.tag not in PARAGRAPHS and not bare:
            continue
        text = own_text(at)
        if not text:
            continue
        points, share, up = 1 + text.count(",") + min(len(text) / 100, 3), 1.0, at if bare else at.parent
        while up and share > 0.1:
            up.points += points * share
            scored[id(up)] = up
            up, share = up.parent, share / 2
    if not scored:
        return [root]
    final = {k: e.points * (1 - link_density(e)) for k, e in scored.items()}
    best = max(scored.values(), key=lambda e: final[id(e)])  # the first one seen among equals
    around, at = {}, best
    while at.parent:
        around.setdefault(at.tag, at)
        at = at.parent
    best = around.get("article") or around.get("main") or best  # an author's own mark of the article, if it holds the best
    while best.parent and best.parent.parent and best.tag not in ("article", "main", "section", "div", "body"):
        best = best.parent  # a list, a quotation or a row of a table is part of what surrounds it
    if best.parent is None:
        return [best]
    least, kept = max(10.0, 0.2 * final.get(id(best), 0.0)), []
    for near in best.parent.children:
        if isinstance(near, str) or near.dropped:
            continue
        marked = best.tag in ("article", "main")
        paragraph = not marked and near.tag in PARAGRAPHS and own_text(near) and link_density(near) < 0.25
        if near is best or paragraph or final.get(id(near), 0.0) >= least and (not marked or near.tag == best.tag):
            kept.append(near)
    return kept


def main_text(html: str | None) -> str:
    """Text of the article of a page: one line per block, white space inside a block as single blanks."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    stack: list = list(reversed(main_elements(parse(html or ""))))
    while stack:
        at = stack.pop()
        if at is None:
            end_block()
        elif isinstance(at, str):
            line.append(at)
        elif not at.dropped:
            if at.tag == "br":
                line.append(" ")
            elif at.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(at.children))
    end_block()
    return "\n".join(blocks)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page; a page that is null or has no text gives an empty text.

    Rows come out as they go in, repeated ones too; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def work(cols: dict) -> dict:
        texts = [main_text(h) for h in cols["html"].to_pylist()]
        return {"page_id": cols["page_id"], "url": cols["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(rows, "page_id bigint, url string, text string, n_chars bigint", work)
