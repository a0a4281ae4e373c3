"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into blocks of text between block-level tags. A logistic
classifier, trained on generated pages, scores each block as content or
boilerplate; its costs are the terminal capacities of a flow network.
Neighbouring blocks, and blocks that follow each other in one container, are
joined by smoothness edges, and the minimum cut separates the article from
menus, headers, footers, sidebars, notices, adverts, forms and comments.

Null and empty pages give an empty text; repeated rows and null ids keep their
own rows; other columns are not read.
"""

from __future__ import annotations

import random
import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queuecast.plans.common import load

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>|<[!?][^>]*>""",
                  re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SELF_CLOSED = re.compile(r"""(?:^|[\s"']|\s[^\s=]+)/$""")  # an unquoted value would include the slash
_MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)\s*(!\s*important)?", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
SKIPPED = frozenset("script style noscript template textarea select button svg math iframe object canvas title".split())
# Those that hold plain text up to their first end tag, not elements.
PLAIN = frozenset("script style noscript textarea iframe title".split())
CONTENT_TAGS, CONTENT_NAMES = frozenset(["article", "main"]), re.compile(
    r"(?<![a-z])(?:main|content|article|post|entry|story|body-?text)(?![a-z])", re.IGNORECASE)
BOILERPLATE_TAGS = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
_PART = (r"(?:ads?|advert[a-z0-9]*|banner|promo[a-z0-9]*|sponsor[a-z0-9]*|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|"
         r"subscri[a-z0-9]*|shar(?:e|ing)|social|related|recommend[a-z0-9]*|sidebar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|"
         r"comments?|replies|respond|disqus|login|signup|search|footer|header|masthead|copyright|pagination|toolbar)")
# A whole name stands for boilerplate: the part's word, alone or with words that say which one or what it consists of.
# Names such as has-sidebar or content-sidebar-wrap describe a page around such a part.
BOILERPLATE_NAMES = re.compile(
    rf"(?<!\S)(?:(?:[a-z]|site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky|js|post|entry|article|"
    rf"blog|user|email|the|wp|block|section)[-_]+)*{_PART}(?:[-_]+(?:{_PART}|area|section|box|block|bar|banner|list|links?|"
    r"items?|buttons?|icons?|posts?|articles?|stories|content|body|text|title|form|inner|container|wrap|wrapper|top|bottom|"
    r"left|right|primary|secondary|main|media|message|overlay|slot|unit|thread|policy|signup|[0-9]+))*(?!\S)", re.IGNORECASE)
_HEADER_NAMES = re.compile(r"(?<!\S)(?:(?:post|entry|article|story|content)[-_]+)?header(?!\S)", re.IGNORECASE)
# A start tag of one of these ends an open element of the first set, looked for below elements of the second.
_ENDS = {tag: (frozenset(ended), INLINE | frozenset(passed)) for tags, ended, passed in (
    (("li",), ("li",), ("p", "div", "address")), (("dt", "dd"), ("dt", "dd"), ("p", "div", "address")),
    (("td", "th"), ("td", "th"), ("p", "div", "li")), (("tr", "tbody", "tfoot"), ("tr",), ("p", "div", "li", "td", "th")),
    (("option",), ("option",), ())) for tag in tags}
# These end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre search section summary table ul".split())
# Elements that end with their parent when they have no end tag.
_OPEN_ENDED = frozenset("p li dt dd td th tr tbody thead tfoot".split())

SMOOTHNESS = 0.6  # capacity between neighbouring blocks
SIBLING_SMOOTHNESS = 0.4  # capacity between blocks that follow each other in one container


class Block(NamedTuple):
    """A text block, its container and the evidence for its label."""

    text: str
    container: int
    features: tuple[float, ...]


class _Tag(NamedTuple):
    name: str  # empty for comments and declarations
    start: int
    end: int
    closing: bool
    attributes: str


class _Element(NamedTuple):
    tag: str
    number: int
    content: bool  # nearest telling ancestor marks content
    boilerplate: bool  # nearest telling ancestor marks boilerplate


def _hides(attributes: str) -> bool:
    """Whether a start tag hides its element: by its style's display, or else by a hidden attribute other than "false"."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    if displays := _DISPLAY.findall(values.get("style", "")):
        # The last important declaration holds, or else the last one.
        return max(enumerate(displays), key=lambda d: (bool(d[1][1]), d[0]))[1][0].lower() == "none"
    return values.get("hidden", "false").lower() != "false"


def _ended(stack: list, name: str) -> Iterator[int]:
    """Depths in the stack, whose items start with their tag, of the elements that a start tag ends; innermost first."""
    for ended, passed in [*([(("p",), INLINE)] if name in _ENDS_P else []), *([_ENDS[name]] if name in _ENDS else [])]:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ended:
                yield depth
                break
            if stack[depth][0] not in passed:
                break


def _tags(html: str) -> list[_Tag]:
    """The page's tags and comments in order; elements of plain text count as one tag.

    One without an end tag reaches to the next tag, so that the page after it is kept.
    """
    found, at = [], 0
    endless: set[str] = set()
    last = html.rfind(">") + 1  # nothing after it is a tag; looking there for the end of each "<" takes long
    while tag := _TAG.search(html, at, last):
        at, name = tag.end(), (tag[2] or "").lower()
        if at == last and tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(html)
        if name in PLAIN and not tag[1]:
            close = None if name in endless else re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            if close:
                at = close.end()
            else:
                endless.add(name)
                following = html.find("<", at)
                at = following if following >= 0 else len(html)
        found.append(_Tag(name, tag.start(), at, bool(tag[1]), tag[3] or ""))
    if (comment := html.find("<!--", at)) >= 0:
        found.append(_Tag("", comment, len(html), False, ""))
    return found


def _unseen(tags: list[_Tag], size: int) -> dict[int, tuple[int, int]]:
    """For the start tag of each element that is not shown, the next tag after the element and where its text starts.

    An element that never ends is left out of account: only its tag is skipped.
    """
    unseen = {i: (i + 1, tag.end) for i, tag in enumerate(tags) if not tag.closing and tag.name not in VOID
              and tag.name not in PLAIN and (tag.name in SKIPPED or _hides(tag.attributes))}
    if not unseen:
        return unseen
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    for i, tag in enumerate(tags):
        if not tag.name or tag.name in VOID or tag.name in PLAIN:
            continue
        if not tag.closing:
            for depth in _ended(stack, tag.name):
                while len(stack) > depth:
                    name, start = stack.pop()
                    opened[name] -= 1
                    if start in unseen and name in _OPEN_ENDED:
                        unseen[start] = i, tag.start
            if not (tag.name in ("svg", "math") and _SELF_CLOSED.search(tag.attributes)):
                stack.append((tag.name, i))
                opened[tag.name] += 1
        elif opened[tag.name]:
            name = ""
            while name != tag.name:
                name, start = stack.pop()
                opened[name] -= 1
                if start in unseen and name in _OPEN_ENDED:
                    unseen[start] = i, tag.start
            if start in unseen:
                unseen[start] = i + 1, tag.end
    for name, start in stack:
        if start in unseen and name in _OPEN_ENDED:
            unseen[start] = len(tags), size
    return unseen


def _entered(tag: str, attributes: str, parent: _Element, number: int, own_articles: bool) -> _Element:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    if tag == "main":
        return _Element(tag, number, True, False)
    if parent.content and _HEADER_NAMES.search(names):
        return _Element(tag, number, True, False)  # holds an article's title
    if tag in BOILERPLATE_TAGS or tag == "header" and not parent.content or BOILERPLATE_NAMES.search(names):
        return _Element(tag, number, False, tag != "body")
    if tag == "article" and own_articles:
        return _Element(tag, number, True, False)
    if tag in CONTENT_TAGS or names and CONTENT_NAMES.search(names):
        return _Element(tag, number, not parent.boilerplate, parent.boilerplate)
    return _Element(tag, number, parent.content, parent.boilerplate)


def blocks(html: str, own_articles: bool = False) -> list[Block]:
    """The page's text blocks in order.

    Article elements inside boilerplate are teasers or comments, unless the page
    has no others: then what surrounds them is a wrapper of the whole page, and
    they are read as its own articles.
    """
    found: list[Block] = []
    stack = [_Element("", 0, False, False)]
    texts: list[str] = []
    links, in_link, number, at = 0, 0, 0, 0
    opened: Counter[str] = Counter()
    articles: set[bool] = set()  # whether each lies in boilerplate

    def finish() -> None:
        nonlocal links
        text = " ".join(unescape("".join(texts)).split())
        if text:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag not in INLINE), 0)
            top, parent = stack[depth], stack[max(0, depth - 1)]
            size = len(text)
            found.append(Block(text, parent.number, (
                1.0, top.content, top.boilerplate, 0.0 if top.content else min(1.0, links / size), min(size, 400) / 400, size < 30,
                text[-1] in ".!?:;\"'»”。", top.tag in ("h1", "h2", "h3", "h4"), top.tag == "li", "©" in text)))
        texts.clear()
        links = 0

    def leave(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    tags = _tags(html)
    unseen = _unseen(tags, len(html))
    i = 0
    while True:
        text = html[at:tags[i].start if i < len(tags) else len(html)]
        if text:
            texts.append(text)
            links += len(text) if in_link else 0
        if i >= len(tags):
            break
        name, _, at, closing, attributes = tags[i]
        i += 1
        if not name:
            continue
        if closing:
            if name == "a":
                in_link = 0
            if name not in INLINE:
                finish()
            if opened[name]:
                depth = next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == name)
                leave(depth)
            continue
        if name in PLAIN or i - 1 in unseen:
            i, at = unseen.get(i - 1, (i, at))
            texts.append(" ")
            continue
        if name in VOID:
            if name not in INLINE:
                texts.append(" ")
            continue
        if name == "a":
            in_link = 1
        if name not in INLINE:
            finish()
            for depth in _ended(stack, name):
                leave(depth)
        number += 1
        stack.append(_entered(name, attributes, stack[-1], number, own_articles))
        opened[name] += 1
        if name in CONTENT_TAGS:
            articles.add(stack[-1].boilerplate)
    finish()
    return blocks(html, True) if articles == {True} and not own_articles else found


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Source-side membership in the minimum cut.

    A positive cost is paid for leaving node i on the sink side, a negative one
    for the source side, and an edge's weight for parting its two nodes. Nodes
    whose own cost exceeds all their edges are settled first; the rest is
    solved by augmenting shortest paths.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    costs, side = list(costs), [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(costs[i]) >= sum(near[i].values()):
            side[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if side[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    free = [i for i, settled in enumerate(side) if settled is None]
    if not free:
        return side
    source, sink = -1, -2
    left: dict[int, dict[int, float]] = {i: dict(near[i]) for i in free} | {source: {}, sink: {}}
    for i in free:
        start, end = (source, i) if costs[i] > 0 else (i, sink)
        left[start][end] = abs(costs[i])
        left[end].setdefault(start, 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, room in left[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            break
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path[:-1], strict=True))
        flow = min(left[i][j] for i, j in steps)
        for i, j in steps:
            left[i][j] -= flow
            left[j][i] = left[j].get(i, 0.0) + flow
    for i in free:
        side[i] = i in came
    return side


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The page's article text, its blocks joined by one space."""
    found = blocks(html or "")
    if not found:
        return ""
    costs = (np.array([block.features for block in found], dtype=float) @ weights).tolist()
    edges = {(i, i + 1): SMOOTHNESS for i in range(len(found) - 1)}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.container in last:
            pair = (last[block.container], i)
            edges[pair] = edges.get(pair, 0) + SIBLING_SMOOTHNESS
        last[block.container] = i
    return " ".join(block.text for block, kept in zip(found, minimum_cut(costs, edges), strict=True) if kept)


def _example_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its text blocks, whether it belongs to the article."""
    def words(low, high):
        return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def boilerplate(inside=False):
        kind = rng.randrange(6)
        wrap = rng.choice(['<div class="{}">%s</div>'.format(name) for name in (
            "sidebar", "ad", "cookie-notice", "share", "related", "comments", "newsletter", "menu", "x1")]
            + ["<aside>%s</aside>", "<form>%s</form>"] + ([] if inside else [
                "<nav>%s</nav>", "<footer>%s</footer>", "<header>%s</header>", "<div>%s</div>"]))
        n = rng.randint(1, 6)
        if kind < 3:
            body = "<ul>" + "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(n)) + "</ul>"
        elif kind == 3 and "x1" not in wrap and "<div>" not in wrap:
            body = "".join(f"<p>{words(5, 60)}.</p>" for _ in range(n))
        else:
            n, body = 1, rng.choice([f"<p>© {words(2, 6)}</p>", f"<p><a href=x>{words(2, 5)}</a></p>"])
        return wrap % body, [False] * n

    def article():
        parts, labels = [f"<h1>{words(3, 9)}</h1>"], [True]
        for _ in range(rng.randint(1, 9)):
            if rng.random() < 0.08:
                part, label = boilerplate(inside=True)
            elif rng.random() < 0.15:
                part, label = f"<ul><li>{words(3, 12)}</li><li>{words(1, 12)}</li></ul>", [True, True]
            else:
                end = rng.choice([".", ".", "!", ""])
                part, label = f"<p>{words(1, 80)}{end}</p>", [True]
            parts.append(part)
            labels += label
        wrap = rng.choice(["<article>%s</article>", "<main>%s</main>", '<div class="post-content">%s</div>', "<div>%s</div>"])
        return wrap % "".join(parts), labels
    pieces = [*(boilerplate() for _ in range(rng.randint(0, 3))), article(),
              *(boilerplate() for _ in range(rng.randint(0, 3)))]
    wrap = rng.choice(["%s", "%s", '<div class="has-sidebar">%s</div>', '<div class="content-sidebar-wrap">%s</div>',
                       '<div class="page with-menu">%s</div>'])
    return wrap % "".join(p for p, _ in pieces), [label for _, labels in pieces for label in labels]


@lru_cache(maxsize=1)
def trained_weights(pages: int = 1_500, seed: int = 5) -> np.ndarray:
    """Logistic regression weights fitted on generated pages."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        html, truth = _example_page(rng)
        found = blocks(html)
        rows += [block.features for block in found]
        labels += truth
    x, y = np.array(rows, dtype=float), np.array(labels, dtype=float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.5 * weights)
    return weights


def extracted_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html)."""
    weights = trained_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(text) for text in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])
    pages = pages.select("page_id", "url", "html")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields[:2])
    return pages.mapInArrow(run, f"{kept}, text string, n_chars long")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every stored page."""
    return extracted_pages(load(spark, sf_dir, "pages", "page_id", "url", "html"))
