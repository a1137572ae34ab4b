"""The main text of web pages, by a minimum cut between content and boilerplate.

A page's text blocks are nodes. What a linear classifier says of a block becomes the
capacities of its edges to the two terminals, and smoothness edges tie blocks that follow
each other or share a parent element. The minimum cut labels all blocks at once: a short
paragraph goes with its neighbours, a menu stays out between two of them.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What may follow an element's name. A tag without an end stops at the next one, so no text is scanned twice.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title|button)\b" + ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+(?:>|(?=<)|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)(" + ATTRIBUTES + r")(?:>|(?=<)|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 dt dd".split())

#: What class names, ids and roles call the parts around an article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|aside|menu|nav\w*|breadcrumbs?|head(?:er)?|masthead|foot(?:er)?"
    r"|comments?|replies|disqus|cookies?|consent|notices?|alert|pop-?up|modal|newsletter|subscri\w*|sign-?up|login|search|share|sharing"
    r"|social|related|recommend\w*|widget|copyright|legal|contentinfo|complementary|navigation|pagination|pager|toolbar|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|main|story|post|entry|content|body-?text)(?:$|[\s_-])", re.IGNORECASE)

#: The classifier: positive weights speak for content, negative ones for boilerplate.
ELEMENT_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "dialog": -9.0, "menu": -9.0, "header": -7.0, "head": -20.0}
NAMED_BOILERPLATE, NAMED_CONTENT = -9.0, 2.0
LINK_SHARE, SHORT_TEXT, LONG_TEXT = -4.0, -0.5, 2.0
LEAST_FLOW = 1e-9
#: Smoothness between blocks that follow each other, and between those of one parent.
NEXT_BLOCK, SAME_PARENT = 0.5, 1.0


def blocks_of(html: str) -> list[tuple[str, float, int]]:
    """(text, classifier score, number of the parent element) of each block, in page order."""
    out: list[tuple[str, float, int]] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    pieces: list[str] = []
    opened: Counter[str] = Counter()
    elements = linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            holder = next((x for x in reversed(stack) if x[0] not in ENDED_BY_BLOCKS and x[0] != "li"), stack[0])
            size = len(text)
            score = stack[-1][1] + LINK_SHARE * min(1.0, linked / size) + (LONG_TEXT if size >= 80 else SHORT_TEXT)
            out.append((text, score, holder[2]))
        pieces.clear()
        linked = 0

    for tag in TAG.finditer(html):
        if tag.start() > at:
            piece = html[at : tag.start()]
            pieces.append(piece)
            if links:
                linked += len(piece)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[2] else 1
            elif name == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag[2]:
            if opened[name]:
                links, closed = 0, ""
                while closed != name:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
            continue
        while stack[-1][0] in ENDED_BY_BLOCKS or (name == "li" and stack[-1][0] == "li"):
            opened[stack.pop()[0]] -= 1
        if name in VOID or tag[4].endswith("/"):
            continue
        elements += 1
        score = stack[-1][1] + ELEMENT_WEIGHTS.get(name, 0.0)
        if name == "header" and opened["article"]:
            score = stack[-1][1]  # an article's own heading
        for names in NAMES.findall(tag[4]) if tag[4] and name not in ("html", "body") else ():
            text = "".join(names)
            score += NAMED_BOILERPLATE if BOILERPLATE.search(text) else NAMED_CONTENT if CONTENT.search(text) else 0.0
        stack.append((name, score, elements))
        opened[name] += 1
    pieces.append(html[at:])
    end_block()
    return out


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    Positive scores are capacities from the content terminal, negative ones to the other. Each
    round ranks the nodes by their distance from the content terminal and fills all shortest paths.
    """
    spare = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    near = [list(x) for x in room]
    while True:
        sources = [i for i, x in enumerate(spare) if x > LEAST_FLOW]
        level = dict.fromkeys(sources, 0)
        queue, reached = deque(sources), False
        while queue:
            i = queue.popleft()
            reached = reached or spare[i] < -LEAST_FLOW
            for j in near[i]:
                if j not in level and room[i][j] > LEAST_FLOW:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for source in sources:
            path = [source]
            while path and spare[source] > LEAST_FLOW:
                i = path[-1]
                if spare[i] < -LEAST_FLOW:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min(spare[source], -spare[i], *(room[a][b] for a, b in steps))
                    spare[source] -= flow
                    spare[i] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [source]
                    continue
                while tried[i] < len(near[i]):
                    j = near[i][tried[i]]
                    if level.get(j) == level[i] + 1 and room[i][j] > LEAST_FLOW:
                        path.append(j)
                        break
                    tried[i] += 1
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def main_text(html: str) -> str:
    """The blocks of the article, joined by blank lines."""
    blocks = blocks_of(html)
    last: dict[int, int] = {}
    edges = []
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    scores = [score for _, score, _ in blocks]
    inside = content_side(scores, edges)
    if not any(inside):  # a page of short texts: those without marks are its content
        inside = content_side([x - 2 * SHORT_TEXT for x in scores], edges)
    return "\n\n".join(text for (text, _, _), keep in zip(blocks, inside, strict=True) if keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """Pages with `text`, their main text, and `n_chars`, its code points.

    pages: html and any other columns; all but html are kept, and input columns named as the
    added ones are replaced. Character references are decoded and white space within a block
    becomes one space. Null, empty and textless pages have an empty text.
    """
    kept = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(len(kept)).to_pylist()]
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_chars"])

    chosen = pages.select(*[F.col(f"`{c}`") for c in kept], "html")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name.lower() != "html"]
    return chosen.mapInArrow(extract, ", ".join([*schema, "text string", "n_chars long"]))
