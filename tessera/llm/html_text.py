"""Main text of web pages by minimum cut.

The text blocks of a page are labelled content or boilerplate together.  A
linear classifier gives each block its cost of either label; these are the
capacities to the two terminals.  Neighbours on the page, and blocks of the
same container, pay for different labels.  The cheapest labelling is a
minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.texts import map_texts

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b
        (?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[!?/][^>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_SPACES = re.compile(r"\s+")

#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag or content of their own.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is rarely part of an article.
FRAME = frozenset("nav footer aside form menu dialog header head".split())
#: Words in class names, ids and roles of menus, adverts, notices, comments and the like.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar warning widget".split())
#: Words in the names of elements that hold an article.
CONTENT_WORDS = frozenset("article content entry main post story".split())
#: First and last words of names that tell how a page looks, not what an element is.
LOOKS = frozenset("has no with without is not hide show".split())
STATES = frozenset("active closed disabled enabled fixed open visible".split())
_WORD = re.compile(r"[a-z]+")

#: Costs of text in an element of the frame by its tag or hidden, and by its
#: name alone, which long text of an article with few links outweighs.
FRAME_COST, NAMED_COST = 8.0, 4.6
ARTICLE_GAIN, BESIDE, TOGETHER = 2.5, 0.6, 0.4


class _Element:
    __slots__ = ("tag", "cost", "article", "node")

    def __init__(self, tag, cost, article, node):
        self.tag, self.cost, self.article, self.node = tag, cost, article, node


def _named(names: str) -> tuple[bool, bool]:
    """Whether one of the names is that of a frame, and of an article.

    The first or last word of a name tells: ``comment-list`` and
    ``site-footer`` are frames.  ``has-sidebar`` and ``menu-open`` are not, nor
    is ``entry-header``, which holds the headline."""
    frame = article = False
    for name in names.lower().split():
        words = _WORD.findall(name)
        if not words or words[0] in LOOKS or len(words) > 1 and words[-1] in STATES:
            continue
        headline = words[-1] == "header" and words[0] in CONTENT_WORDS
        if words[0] in FRAME_WORDS or words[-1] in FRAME_WORDS and not headline:
            frame = True
        else:
            article = article or not CONTENT_WORDS.isdisjoint(words)
    return frame, article


def _place(tag: str, attributes: str, within: _Element) -> tuple[float, bool]:
    """The cost of text in an element for being part of the page's frame, and
    whether it is part of an article.  A frame inside an article, such as its
    comments, is no part of it, whatever the names further inside."""
    cost = within.cost
    if tag in FRAME and not (tag == "header" and within.article):
        cost = FRAME_COST
    article = within.article or tag in ("article", "main")
    if cost == FRAME_COST or not attributes or tag in ("html", "body"):
        return cost, article
    if _HIDDEN.search(attributes) or _HIDDEN_ATTRIBUTE.search(_QUOTED.sub('""', attributes)):
        return FRAME_COST, article
    frame, content = _named(" ".join(a or b or c for a, b, c in _NAMES.findall(attributes)))
    if frame and not content:
        return max(cost, NAMED_COST), False
    return max(cost, NAMED_COST * frame), article or content and not cost


def text_blocks(html: str) -> tuple[list[str], list[float], list[int]]:
    """The blocks of a page in order: text, score (above 0: likely content)
    and number of the container element."""
    top = _Element("", 0.0, False, 0)
    stack, texts, scores, owners = [top], [], [], []
    words: list[str] = []
    linked = in_link = containers = 0

    def end_block():
        nonlocal linked
        text = _SPACES.sub(" ", unescape("".join(words))).strip()
        if text:
            own = stack[-1]
            share = min(1.0, linked / len(text))
            score = (min(len(text), 300) / 100 - 0.8 - 4 * share + 0.5 * (text[-1] in ".!?:;\"»”")
                     + ARTICLE_GAIN * own.article - own.cost)
            texts.append(text)
            scores.append(score)
            owners.append(own.node)
        words.clear()
        linked = 0

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            words.append(html[at: found.start()])
            linked += in_link and found.start() - at
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                words.append(" ")
            continue
        end_block()
        in_link = 0
        if found[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
        elif tag not in EMPTY:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].tag == tag:
                stack.pop()  # these end where the next one starts
            own = stack[-1]
            cost, article = _place(tag, found[4], own)
            if tag != "p" and not re.fullmatch("h[1-6]", tag):
                containers += 1
                node = containers
            else:
                node = own.node
            stack.append(_Element(tag, cost, article, node))
            if len(stack) > 500:  # unclosed elements by the thousand nest no further
                del stack[1]
    words.append(html[at:])
    end_block()
    return texts, scores, owners


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The side of each node in the cheapest labelling: True costs
    ``-score`` where the score is negative, False costs ``score`` where it is
    positive, and an edge costs its weight if its ends differ.

    A node whose score outweighs all its edges is settled at once and
    passes its edges on as score to its neighbours.  Maximum flow over
    shortest paths settles the rest: nodes from which no flow gets through
    to a negative score are True.
    """
    score = list(scores)
    near: list[dict[int, float]] = [{} for _ in score]
    for a, b, weight in edges:
        if a != b:
            near[a][b] = near[a].get(b, 0.0) + weight
            near[b][a] = near[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * len(score)
    load = [sum(x.values()) for x in near]
    queue = deque(range(len(score)))
    while queue:
        a = queue.popleft()
        if side[a] is None and abs(score[a]) >= load[a] - 1e-12:
            side[a] = score[a] > 0
            for b, weight in near[a].items():
                if side[b] is None:
                    score[b] += weight if side[a] else -weight
                    load[b] -= weight
                    queue.append(b)
    left = [a for a in range(len(score)) if side[a] is None]
    room = {a: {b: w for b, w in near[a].items() if side[b] is None} for a in left}
    for source in left:
        while score[source] > 1e-9 and side[source] is None:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and side[b] is None:
                        came[b] = a
                        if score[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink is None:  # nothing leaves these nodes any more
                for a in came:
                    side[a] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(score[source], -score[sink],
                       *(room[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
            score[source] -= flow
            score[sink] += flow
    return [bool(x) for x in side]


def main_text(html: str) -> str:
    """The content blocks of a page, joined by blank lines."""
    texts, scores, owners = text_blocks(html)
    n = len(texts)
    nodes = {owner: n + k for k, owner in enumerate(dict.fromkeys(owners))}
    edges = [(i, i + 1, BESIDE) for i in range(n - 1)]
    edges += [(i, nodes[owner], TOGETHER) for i, owner in enumerate(owners)]
    side = minimum_cut(scores + [0.0] * len(nodes), edges)
    return "\n\n".join(t for t, ok in zip(texts, side) if ok)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` per row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one
    space, and nothing of a content block is cut.  A null or empty page, or
    one without content, gives an empty text.  Broken markup is read as far
    as it goes.  Other columns are ignored.
    """

    def work(rows, _):
        return {"page_id": rows.column("page_id"), "url": rows.column("url"),
                "text": pa.array([main_text(h or "") for h in rows.column("html").to_pylist()],
                                 pa.string())}

    return map_texts(pages.select("page_id", "url", "html"), "html",
                     "page_id long, url string, text string", work)
