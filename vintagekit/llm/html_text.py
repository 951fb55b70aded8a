"""Main text of web pages by tree scoring.

A page becomes a small tree.  What is never part of an article goes first: scripts and
styles, menus, headers, footers, side columns, forms, and elements whose class, id or role
names an advert, a notice or reader comments, unless they hold the article itself.  Then every paragraph gives points for its
length and its commas to its ancestors, fewer the farther up, and a container's points are
discounted by the share of its text that lies in links.  The best container wins, or the
whole article or main element around it, together with those of its siblings that are text
and not links.  Without such an element, headings and longer texts in neighbouring branches
of the page belong to it as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, texts
from vintagekit.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
DROPPED = frozenset((
    "head script style noscript template nav header footer aside form button select textarea input iframe svg canvas "
    "object dialog menu title xmp noembed noframes video audio math"
).split())
BLOCKS = frozenset((
    "html body main article section div p pre blockquote h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
    "tfoot tr td th figure figcaption address details summary hr center fieldset"
).split())
#: An open element of the key closes when one of the values starts.
CLOSED_BY = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "thead", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option", "optgroup"]),
}
#: Elements that keep what is inside them from closing anything outside.
WALLS = frozenset("table td th ul ol dl div article section main aside nav header footer blockquote form body html".split())
#: Words in class, id or role that mark what isn't part of the article.
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adbox|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: Whole class names, ids and roles that mark it on any element, articles included.
WHOLE_NOISE = re.compile(r"(?:^|\s)(?:(?:site-|page-)?header|top-?bar|comments?|reply|teaser|banner)(?:$|\s)", re.I)
#: An element named so stays if it holds more than this share of the text, or than the second where
#: the whole name says so or an article stands elsewhere.
MOST, NEARLY_ALL = 0.5, 0.9
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li td dd".split())

#: Elements nested deeper become siblings, as in browsers.
DEEPEST = 512

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CAPITAL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Node:
    """An element with its children, which are nodes and pieces of decoded text."""

    __slots__ = ("tag", "parent", "children", "noise", "points", "depth", "named")

    def __init__(self, tag: str, parent: Node | None, noise: bool = False, named: tuple[str, bool] | None = None) -> None:
        self.tag, self.parent, self.noise, self.named = tag, parent, noise, named
        self.children: list[Node | str] = []
        self.points = 0.0
        self.depth = parent.depth + 1 if parent else 0


def _noise_name(name: str, attributes: str) -> tuple[str, bool] | None:
    """The word in an element's class, id or role that names something beside the article,
    and whether it is a whole name."""
    marks = NOISE if name not in ("article", "main") else WHOLE_NOISE
    named = [_CAPITAL.sub("-", m[1] or m[2] or m[3] or "") for m in _NAMED.finditer(attributes)]
    whole = next(filter(None, map(WHOLE_NOISE.search, named)), None)
    found = whole or next(filter(None, map(marks.search, named)), None)
    return (found[0].strip(" \t\r\n_-").lower(), whole is not None) if found else None


def parse(html: str) -> Node:
    """The tree of a page; tags that are missing or misplaced are mended as browsers do
    for common cases, and anything else that looks like a tag but isn't stays text."""
    root = at = Node("html", None)
    pos, size = 0, len(html)
    while pos < size:
        found = _TOKEN.search(html, pos)
        if found is None:
            at.children.append(unescape(html[pos:]))
            break
        if found.start() > pos:
            at.children.append(unescape(html[pos : found.start()]))
        pos = found.end()
        name = found[2]
        if name is None:
            continue
        name = name.lower()
        if found[1]:
            node = at
            while node is not root and node.tag != name:
                node = None if node.tag in WALLS and name not in WALLS else node.parent
                if node is None:
                    break
            if node is not None and node is not root:
                at = node.parent
            continue
        node = at
        while node is not root:  # close what can't go on beside the new element
            if name in CLOSED_BY.get(node.tag, ()):
                at = node.parent
            if node.tag in WALLS and node.tag not in CLOSED_BY:
                break
            node = node.parent
        attributes = found[3]
        judged = bool(attributes) and name not in ("html", "body")
        node = Node(name, at, name in DROPPED or judged and bool(_HIDDEN.search(attributes)),
                    _noise_name(name, attributes) if judged else None)
        at.children.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, pos)
            pos = end.end() if end else size
        elif name not in VOID and not attributes.endswith("/") and node.depth < DEEPEST:
            at = node
    _cut_named(root)
    return root


def _walk(node: Node) -> Iterator[tuple[Node, bool]]:
    """Elements below ``node`` that aren't noise, before (True) and after their content."""
    stack: list[tuple[Node, bool]] = [(node, True)]
    while stack:
        at, opens = stack.pop()
        yield at, opens
        if opens:
            stack.append((at, False))
            stack.extend((c, True) for c in reversed(at.children) if isinstance(c, Node) and not c.noise)


def _measure(root: Node) -> tuple[dict[Node, int], dict[Node, int]]:
    """Characters of text, and of link text, below every element."""
    chars: dict[Node, int] = {}
    linked: dict[Node, int] = {}
    for node, opens in _walk(root):
        if not opens:
            inner = [c for c in node.children if isinstance(c, Node) and not c.noise]
            chars[node] = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(chars[c] for c in inner)
            linked[node] = chars[node] if node.tag == "a" else sum(linked[c] for c in inner)
    return chars, linked


def _above(node: Node) -> Iterator[Node]:
    while node := node.parent:
        yield node


def _cut_named(root: Node) -> None:
    """Mark as noise what a name says is beside the article.

    Wrappers have such names too.  An element stays if it holds a main element, the
    longest article or most of the text, and so do all that share a word if together they
    hold most of it, as in pages built from widgets.
    """
    chars, linked = _measure(root)
    named = [n for n, opens in _walk(root) if opens and n.named]
    if not named:
        return
    text = {n: chars[n] - linked[n] for n in chars}
    article = max((n for n in text if n.tag == "article" and not n.named and not any(up.named and up.named[1] for up in _above(n))),
                  key=text.get, default=None)
    holders = {up for n in text if n is article or n.tag == "main" and not n.named for up in _above(n)}
    shares: dict[str, float] = {}
    for node in named:
        if node in holders:
            continue
        word, whole = node.named
        above = list(_above(node))
        inside = article is None or article in above
        of = text[article if article in above else root]
        share = text[node] / max(1, of) / (NEARLY_ALL if whole or not inside else MOST)
        if share <= 1:
            node.noise = True
            if not any(up.noise and up.named[0] == word for up in above):
                shares[word] = shares.get(word, 0.0) + share
    for node in named:
        if node.noise and shares.get(node.named[0], 0.0) > 1:
            node.noise = False


def _own_text(node: Node) -> str:
    """Text of a paragraph without the blocks inside it."""
    out, stack = [], list(reversed(node.children))
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            out.append(at)
        elif not at.noise and at.tag not in BLOCKS:
            stack.extend(reversed(at.children))
    return "".join(out)


def best_containers(root: Node) -> list[Node]:
    """The element that holds the article, and siblings that belong to it, in page order."""
    chars, linked = _measure(root)
    for node, opens in _walk(root):
        holds_text = node.tag in PARAGRAPHS or node.tag in ("div", "section", "article", "main", "body") and any(
            isinstance(c, str) and not c.isspace() for c in node.children)
        if not opens or not holds_text or not (text := _own_text(node).strip()):
            continue
        points = 1 + min(len(text) / 100, 3) + text.count(",") + text.count("，")
        up, share = node.parent if node.tag in PARAGRAPHS else node, 1.0
        for _ in range(4):
            if up is None:
                break
            up.points += points * share
            up, share = up.parent, share / 2
    scored = [n for n, opens in _walk(root) if opens and n.points and n.tag not in ("ul", "ol", "tr", "dl", "p", "b")]
    if not scored:
        return [root]
    score = lambda n: n.points * (1 - linked[n] / max(1, chars[n]))
    best = up = max(scored, key=score)
    while up := up.parent:
        if up.tag in ("article", "main"):
            best = up
    least = max(5.0, 0.2 * max(map(score, scored)))

    def belongs(node: Node | str, beside: bool) -> bool:
        if not isinstance(node, Node) or node.noise or not chars.get(node):
            return False
        dense = linked[node] / chars[node]
        if score(node) >= least or chars[node] > 80 and dense < 0.25:
            return True
        return dense == 0 and chars[node] <= 80 and (beside or node.tag in HEADINGS)

    # Beside the best container short texts belong, too; in branches farther up only headings and longer ones.
    chosen, at, whole = [best], best, best.tag in ("article", "main")
    while at.parent and (at is best or not whole):
        place = at.parent.children.index(at)
        before, after = ([c for c in part if belongs(c, at is best)] for part in (at.parent.children[:place], at.parent.children[place + 1 :]))
        chosen, at = [*before, *chosen, *after], at.parent
    return chosen


def blocks(nodes: list[Node]) -> list[str]:
    """Text of each block below the nodes, in page order, with single spaces."""
    out, held = [], []

    def close() -> None:
        if text := " ".join("".join(held).split()):
            out.append(text)
        held.clear()

    stack: list[Node | str | None] = list(reversed(nodes))
    while stack:
        at = stack.pop()
        if at is None:
            close()
        elif isinstance(at, str):
            held.append(at)
        elif at.tag == "br":
            held.append(" ")
        elif not at.noise:
            if at.tag in BLOCKS:
                close()
                stack.append(None)
            stack.extend(reversed(at.children))
    close()
    return out


def main_text(html: str) -> str:
    """Article text of a page: its blocks, one a line; empty if there is none."""
    return "\n".join(blocks(best_containers(parse(html)))) if html else ""


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    Null and empty pages, and pages without text, give an empty text.  Repeated rows are
    read each for itself; an empty table gives no rows.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            found = [main_text(html) for html in texts(batch, "html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                              pa.array(map(len, found), pa.int64())], schema=schema)

    narrow = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).alias("html"))
    return narrow.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
