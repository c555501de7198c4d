"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text.  A classifier says how much each block looks
like content or boilerplate; these costs become capacities to the two terminals of a
flow network.  Neighbouring blocks, and blocks below the same element, are joined by
smoothness edges.  The minimum cut then separates the article from everything
around it: a short line inside an article stays with its neighbours, and a long
sentence inside a menu goes with the menu.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages from which the classifier learns, at most.
SAMPLE_PAGES = 5_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are no text of the page.
UNREAD = frozenset("script style title textarea noscript iframe noframes noembed xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr img".split()
)
#: Opening the element on the left closes an open one on the right, up to the nearest of the last group.
CLOSES = (
    {"li": ({"li"}, {"ul", "ol", "menu"})}
    | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
    | {"tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select", "datalist"})}
)

# What the elements around a block say about it.
ARTICLE, NAMED_CONTENT, NEUTRAL, INTERRUPTIBLE, BOILERPLATE = range(5)
#: Evidence for content (positive) or boilerplate (negative), in natural logarithms of odds.
REGION_EVIDENCE = {ARTICLE: 6.0, NAMED_CONTENT: 2.0, NEUTRAL: 0.0, INTERRUPTIBLE: -10.0, BOILERPLATE: -10.0}
#: The same for blocks outside an article on a page that has one.
BESIDE_ARTICLE = -4.0
REGION_OF_TAG = (
    dict.fromkeys(("article", "main"), ARTICLE)
    | dict.fromkeys(("nav", "menu", "form", "header", "dialog"), INTERRUPTIBLE)
    | dict.fromkeys(("aside", "footer", "button", "select", "datalist", "svg", "object", "template", "canvas", "audio", "video"), BOILERPLATE)
)
REGION_OF_ROLE = (
    dict.fromkeys(("main", "article"), ARTICLE)
    | dict.fromkeys(("navigation", "banner", "search", "dialog", "menu", "menubar", "toolbar"), INTERRUPTIBLE)
    | dict.fromkeys(("complementary", "contentinfo", "alert", "alertdialog", "form"), BOILERPLATE)
)
#: Parts of class names and ids that mark boilerplate, and those that mark the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " overlay pager pagination popup promo promoted promotion recommendations recommended related replies reply respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar".split()
)
CONTENT_NAMES = frozenset("article content entry post story".split())
#: A class name with such a part describes the layout, not the element ("has-sidebar", "comments-open").
LAYOUT_NAMES = frozenset("closed enabled has hide layout no open with without".split())

#: Blocks that each value of a feature is taken to have been seen in, as content and as boilerplate, before any page is read.
PRIOR = (
    {("words", k): (1 + 2 * k, 11 - 2 * k) for k in range(6)}
    | {("linked", k): pair for k, pair in enumerate(((8, 4), (4, 4), (2, 5), (1, 7), (1, 8)))}
    | {("sentence", True): (8, 3), ("sentence", False): (4, 8)}
)
_MOST_EVIDENCE = 1.5
#: Smoothness between blocks under one element, between other neighbours, and between siblings that are no neighbours.
TOGETHER, ADJACENT, SIBLINGS = 1.0, 0.25, 0.5


class Block:
    """A run of text that no block-level element interrupts."""

    __slots__ = ("linked", "parent", "region", "runs", "tag")

    def __init__(self, tag: str, parent: int, region: int):
        self.tag, self.parent, self.region = tag, parent, region
        self.runs: list[str] = []
        self.linked = 0

    def text(self) -> str:
        return " ".join("".join(self.runs).split())


def _region_of_names(value: str) -> int | None:
    found = None
    for name in value.split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts & LAYOUT_NAMES:
            continue
        if parts & BOILERPLATE_NAMES:
            return BOILERPLATE
        if "header" in parts and not parts & CONTENT_NAMES:
            found = INTERRUPTIBLE
        elif parts & CONTENT_NAMES and found is None:
            found = NAMED_CONTENT
    return found


def _region(tag: str, attributes: str, around: int) -> int:
    """The region inside an element that opens within the region ``around``."""
    own = REGION_OF_TAG.get(tag)
    if attributes and tag not in ("html", "body"):
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        if "hidden" in given or re.search(r"display\s*:\s*none", given.get("style", "")):
            return BOILERPLATE
        named = _region_of_names(f"{given.get('class', '')} {given.get('id', '')}")
        by_role = REGION_OF_ROLE.get(given.get("role", "").lower())
        own = BOILERPLATE if BOILERPLATE in (named, by_role, own) else by_role if by_role is not None else own if own is not None else named
    if around == BOILERPLATE or own is None:
        return around
    if around == INTERRUPTIBLE:  # an unclosed menu, or a form around the whole page
        return own if own in (ARTICLE, BOILERPLATE) else around
    if around == ARTICLE and (own == NAMED_CONTENT or own == INTERRUPTIBLE and tag not in ("nav", "menu", "form", "dialog")):
        return around  # the article's own header
    return own


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order; tolerates tags that are missing, crossed or cut off."""
    blocks: list[Block] = []
    # Open elements: tag, number, region, whether inside a link, nearest block-level tag and number, and that one's parent.
    stack = [("", 0, NEUTRAL, False, "", 0, 0)]
    open_tags: Counter = Counter()
    elements, at, size = 0, 0, len(html)
    block: Block | None = None

    def pop(down_to: int) -> None:
        for entry in stack[down_to:]:
            open_tags[entry[0]] -= 1
        del stack[down_to:]

    def close(tags: set[str] | frozenset[str], limits: set[str]) -> None:
        if any(open_tags[tag] for tag in tags):
            for place in range(len(stack) - 1, 0, -1):
                if stack[place][0] in tags:
                    return pop(place)
                if stack[place][0] in limits:
                    return None
        return None

    while at < size:
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else size]
        if text:
            _, _, region, linked, tag, _, parent = stack[-1]
            if block is None or block.region != region:
                blocks.append(block := Block(tag, parent, region))
            text = unescape(text) if "&" in text else text
            block.runs.append(text)
            if linked:
                block.linked += len(text)
        if not found:
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in ("br", "hr"):
            if block is not None:
                block.runs.append("\n")
            continue
        if tag not in INLINE:
            block = None
        if found["end"]:
            if open_tags[tag]:
                place = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag)
                if tag not in INLINE or all(entry[0] in INLINE for entry in stack[place:]):
                    pop(place)
            continue
        if tag in VOID:
            continue
        if tag in UNREAD:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag not in INLINE:
            close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in CLOSES:
            close(*CLOSES[tag])
        elements += 1
        _, _, around, linked, block_tag, block_number, parent = stack[-1]
        if tag not in INLINE:
            block_tag, parent, block_number = tag, block_number, elements
        stack.append((tag, elements, _region(tag, found["attributes"], around), linked or tag == "a", block_tag, block_number, parent))
        open_tags[tag] += 1
    return [one for one in blocks if any(run and not run.isspace() for run in one.runs)]


def features(block: Block, text: str) -> list[tuple]:
    """What the classifier sees of a block: its length, links, last character and element, not its region."""
    return [
        ("words", min(5, (text.count(" ") + 1).bit_length())),
        ("linked", min(4, 4 * block.linked // max(1, len(text)))),
        ("sentence", text[-1] in ".!?:;\"'”»…。！？"),
        ("tag", block.tag),
    ]


def learn_evidence(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[tuple, float]:
    """Log-odds for content of every value of a feature.

    Learns from the blocks of about ``sample_pages`` pages, chosen by a hash of their
    ids, whose place in the markup tells what they are.  Pages without such markup
    teach nothing; then the prior decides.
    """
    total = pages.count()
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_pages / max(1, total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                for block in read_blocks(html.as_py() or ""):
                    if block.region not in (NEUTRAL, NAMED_CONTENT):
                        seen.update((*feature, block.region == ARTICLE) for feature in features(block, block.text()))
        rows = [(kind, str(value), content, n) for (kind, value, content), n in seen.items()]
        names = ["kind", "value", "content", "n"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
            [("kind", pa.string()), ("value", pa.string()), ("content", pa.bool_()), ("n", pa.int64())]))

    counted = pages.where(chosen).select("html").mapInArrow(count, "kind string, value string, content boolean, n long")
    # Tags are the only feature without a fixed set of values; rare ones tell little.
    summed = counted.groupBy("kind", "value", "content").agg(F.sum("n").alias("n")).where(F.col("n") >= 5).collect()
    seen = {(kind, str(value)): list(pair) for (kind, value), pair in PRIOR.items()}
    for row in summed:
        seen.setdefault((row["kind"], row["value"]), [1, 1])[0 if row["content"] else 1] += row["n"]
    totals: dict[str, list[int]] = {}
    for (kind, _), pair in seen.items():
        totals[kind] = [a + b for a, b in zip(totals.get(kind, [0, 0]), pair)]
    return {key: math.log(pair[0] / totals[key[0]][0]) - math.log(pair[1] / totals[key[0]][1]) for key, pair in seen.items()}


def smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbouring blocks and between those below the same element."""
    edges, last_below = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, TOGETHER if blocks[k - 1].parent == block.parent else ADJACENT))
        sibling = last_below.get(block.parent)
        if sibling is not None and sibling < k - 1:
            edges.append((sibling, k, SIBLINGS))
        last_below[block.parent] = k
    return edges


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut separates it from the sink.

    A positive cost is the capacity from the source, a negative one that to the sink;
    ``edges`` (node, node, capacity) hold both ways.  Nodes whose own cost outweighs all
    their edges are settled first and pass their edges on; only the rest needs a flow.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    costs, side = list(costs), [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(costs[node]) >= sum(near[node].values()):
            side[node] = costs[node] >= 0
            for other, capacity in near[node].items():
                costs[other] += capacity if side[node] else -capacity
                del near[other][node]
                waiting.append(other)
    if None in side:
        _push_flow(costs, near, side)
    return side


def _push_flow(costs: list[float], near: list[dict[int, float]], side: list[bool | None]) -> None:
    """Label the unsettled nodes by a maximum flow over shortest augmenting paths, searched from all sources at once."""
    tiny = 1e-9
    unsettled = [k for k, s in enumerate(side) if s is None]
    while True:
        came_from = {k: None for k in unsettled if costs[k] > tiny}
        waiting, pushed = deque(came_from), False
        used: set[int] = set()
        while waiting:
            node = waiting.popleft()
            if costs[node] < -tiny:
                path = [node]
                while came_from[path[-1]] is not None:
                    path.append(came_from[path[-1]])
                if used.isdisjoint(path):
                    steps = [(b, a) for a, b in zip(path, path[1:])]
                    flow = min(-costs[node], costs[path[-1]], *(near[a][b] for a, b in steps))
                    costs[node] += flow
                    costs[path[-1]] -= flow
                    for a, b in steps:
                        near[a][b] -= flow
                        near[b][a] += flow
                    used.update(path)
                    pushed = True
                continue
            for other, capacity in near[node].items():
                if capacity > tiny and other not in came_from:
                    came_from[other] = node
                    waiting.append(other)
        if not pushed:
            for k in unsettled:
                side[k] = k in came_from
            return


class MainTextExtractor:
    """Separates the article of a page from its boilerplate with learned evidence."""

    def __init__(self, evidence: dict[tuple, float]):
        self.evidence = evidence

    def cost(self, block: Block, text: str, has_article: bool) -> float:
        """How much speaks for content, from the block itself and from the elements around it."""
        own = (self.evidence.get((kind, str(value)), 0.0) for kind, value in features(block, text))
        inside = BESIDE_ARTICLE if has_article and block.region in (NEUTRAL, NAMED_CONTENT) else REGION_EVIDENCE[block.region]
        return inside + sum(max(-_MOST_EVIDENCE, min(_MOST_EVIDENCE, x)) for x in own)

    def extract(self, html: str | None) -> str:
        blocks = read_blocks(html or "")
        texts = [block.text() for block in blocks]
        has_article = any(block.region == ARTICLE for block in blocks)
        costs = [self.cost(block, text, has_article) for block, text in zip(blocks, texts)]
        return " ".join(text for text, kept in zip(texts, minimum_cut(costs, smoothness(blocks))) if kept)


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """The main text of every page in ``pages`` (page_id, url, html): ``text`` and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out.  Character references are decoded, white space
    inside a block becomes one blank, and blocks follow each other in page order with
    one blank between them.

    A page that is null, empty or without an article has an empty text.  Repeated rows
    give repeated results, other columns are ignored, and an empty table gives an empty
    result.
    """
    evidence = learn_evidence(pages, sample_pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = MainTextExtractor(evidence)
        for batch in batches:
            texts = [extractor.extract(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
