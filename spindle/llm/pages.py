"""Main text of web pages by the container that the pages of a host agree on.

Every page scores its containers by the text that lies directly in them, away from links. Their paths,
such as ``html/body/div.post-#``, are votes: numbers are generalised, so that the pages of one
template vote alike. The winning path of a host then says where the text of each of its pages is: in
the article around it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import stage

# Matched up to the last ">" of a page, every "<name" ends somewhere, so no part of a page is scanned twice. A quote
# that isn't closed before a space, "/" or ">" is taken as a plain character.
TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|["'])*+)>|<!--(?:-?>|.*?--!?>|(?P<open>))|<[!?][^>]*>""", re.S
)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NUMBER = re.compile(r"\d+")
# Elements whose content is no markup: without an end tag they last to the end of the page.
RAW = frozenset("script style textarea title iframe".split())
# Other elements whose content isn't text of the page. They count as closed only if their end tag comes before another such element.
UNREAD = frozenset("noscript template svg object select button annotation annotation-xml".split())
NEXT = {name: re.compile(f"<(/?){name}(?![a-zA-Z0-9:-])[^>]*>", re.I) for name in [*UNREAD, "a"]}
RAW_END = {name: re.compile(f"</{name}(?![a-zA-Z0-9:-])[^>]*>", re.I) for name in RAW}
# Containers nested deeper than this count as part of the one at this depth.
DEEPEST = 512
# Elements that rarely hold the article's text; their names count like the words below.
ASIDE = frozenset("nav header footer aside form dialog menu".split())
CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl li dd blockquote figure details center".split()) | ASIDE
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 hr pre dt address figcaption caption summary thead tfoot fieldset head".split())
# Words in a class, id or role that mark menus, notices, adverts, forms and comments.
MARKS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo promotion banner cookie cookies consent notice alert popup modal overlay "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead footer share sharing social related recommended "
    "comment comments reply replies disqus newsletter subscribe subscription signup login search pagination pager widget".split()
)
# Words that may stand beside those in an id. Other ids, such as "related-work", name what a section is about.
BESIDE_MARKS = frozenset(
    "site page main user reader post posts article articles story stories news item items link links button buttons top bottom left right "
    "box bar area block list section wrap wrapper container inner content holder slot unit more global primary secondary google".split()
)
ALWAYS_KEPT = frozenset("html body main article".split())
NO_MARKS: frozenset[str] = frozenset()


def marking(name: str, named: dict[str, str], in_article: bool) -> frozenset[str]:
    """The words that mark a container as a menu, notice or the like; an article's own header isn't one."""
    if name in ALWAYS_KEPT:
        return NO_MARKS
    words = set(re.split(r"[^a-z]+", named.get("class", "") + " " + named.get("role", "")))
    about = set(re.split(r"[^a-z]+", named.get("id", ""))) - {""}
    if about <= MARKS | BESIDE_MARKS:
        words |= about
    found = words & MARKS | {name} & ASIDE
    return frozenset(found - {"header"} if in_article else found)


def blocks(page: str) -> list[tuple[str, str, float]]:
    """Text blocks outside menus, notices and the like: container path, text, weight.

    The weight is the text's length less twice that of its links, halved within marked containers
    that stay. These are the ones that hold an article or main element, and those marked by words
    whose containers hold most of the page's text: there such a word names the layout.

    Broken pages are read in time proportional to their length. A link without an end tag lasts to the
    next block, and an anchor without an address is no link.
    """
    found: list[tuple[str, str, int, int]] = []  # path, text, characters in links, container
    stack: list[tuple[str, str, int, bool]] = []  # tag, path, container, within an article
    open_tags: Counter[str] = Counter()
    around: list[int] = []  # for each container the next one out, or -1
    marks: list[frozenset[str]] = []
    holds_article: set[int] = set()
    parts: list[str] = []
    linked, in_link, link_closes, at = 0, False, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((stack[-1][1] if stack else "", text, linked, stack[-1][2] if stack else -1))
        parts.clear()
        linked = 0

    def open_container(name: str, attributes: str) -> None:
        _, path, outer, in_article = stack[-1] if stack else ("", "", -1, False)
        named = {k.lower(): v.strip("\"'").lower() for k, v in NAMED.findall(attributes)} if attributes else {}
        if name in ("article", "main"):
            inner = outer
            while inner >= 0 and inner not in holds_article:
                holds_article.add(inner)
                inner = around[inner]
        if len(stack) < DEEPEST:
            label = ".".join([name, *sorted(NUMBER.sub("#", named.get("class", "")).replace("/", "|").split())])
            around.append(outer)
            marks.append(marking(name, named, in_article))
            path, outer = f"{path}/{label}" if stack else label, len(marks) - 1
        stack.append((name, path, outer, in_article or name in ("article", "main")))
        open_tags[name] += 1

    def close_container(name: str) -> None:
        while open_tags[name]:
            closed = stack.pop()[0]
            open_tags[closed] -= 1
            if closed == name:
                return

    position, last = 0, page.rfind(">") + 1
    while tag := TAG.search(page, position, last):
        if tag.start() > at:
            text = html.unescape(page[at : tag.start()])
            parts.append(text)
            linked += len(text) * in_link
        at = position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            if tag["open"] is not None:
                at = position = len(page)
        elif name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                close = RAW_END[name].search(page, at)
                at = position = close.end() if close else len(page)
        elif name in UNREAD:
            if not tag[1] and not tag[3].endswith("/"):
                close = NEXT[name].search(page, at)
                if close and close[1]:
                    at = position = close.end()
        elif name == "a":
            in_link = not tag[1] and "href" in tag[3].lower()
            if in_link:
                close = NEXT["a"].search(page, at)
                link_closes = bool(close and close[1])
        elif name == "br":
            parts.append(" ")
        elif name in BREAKS:
            end_block()
            in_link = in_link and link_closes
            if name in CONTAINERS:
                if tag[1]:
                    close_container(name)
                else:
                    open_container(name, tag[3])
    parts.append(html.unescape(page[at:].partition("<!--")[0]))
    end_block()
    return _weighed(found, around, marks, holds_article)


def _weighed(found: list[tuple[str, str, int, int]], around: list[int], marks: list[frozenset[str]], holds_article: set[int]) -> list[tuple[str, str, float]]:
    hiding, doubted = [NO_MARKS], [False]  # by container + 1, with those of the containers around it
    for i, own in enumerate(marks):
        outer = around[i] + 1
        hiding.append(hiding[outer] if i in holds_article or not own else hiding[outer] | own)
        doubted.append(doubted[outer] or bool(own))
    covered: dict[str, int] = {}
    whole = 0
    for _, text, linked, i in found:
        weight = max(len(text) - 2 * linked, 0)
        whole += weight
        for word in hiding[i + 1]:
            covered[word] = covered.get(word, 0) + weight
    layout = {word for word, weight in covered.items() if 2 * weight > whole}
    return [(path, text, max(len(text) - 2 * linked, 0) / (1 + doubted[i + 1])) for path, text, linked, i in found if hiding[i + 1] <= layout]


def scores(found: list[tuple[str, str, float]]) -> dict[str, float]:
    """Share of a page's text that speaks for each container: fully for the one around a block,
    half for the next one out."""
    total: dict[str, float] = {}
    for path, _, weight in found:
        total[path] = total.get(path, 0) + weight
        if "/" in path:
            outer = path.rpartition("/")[0]
            total[outer] = total.get(outer, 0) + weight / 2
    whole = sum(total.values())
    return {path: score / whole for path, score in total.items() if score} if whole else {}


def within(found: list[tuple[str, str, float]], path: str) -> list[tuple[str, str, float]]:
    return [block for block in found if block[0] == path or block[0].startswith(path + "/")]


def widened(found: list[tuple[str, str, float]], path: str) -> str:
    """The outermost container around ``path`` that still holds mainly the article.

    That is the outermost article element, else the main element. Without either, it is the
    outermost container whose text lies mostly in the one at ``path``; the page's body only
    counts if it holds unlinked text itself, as it also holds all that isn't the article. Where
    the text of a page is spread over several containers, the one around most of it is taken.
    """
    steps = path.split("/")
    outer = ["/".join(steps[: i + 1]) for i in range(len(steps))]
    for name in ("article", "main"):
        for at, step in zip(outer, steps, strict=True):
            if step.split(".")[0] == name:
                return at
    # Weight and length of the text within each of these containers: first what only it holds, then all.
    weights, lengths = [0.0] * (len(steps) + 1), [0] * (len(steps) + 1)
    own_text = set()
    for where, text, weight in found:
        depth = bisect_left(outer, True, key=lambda at: where != at and not where.startswith(at + "/"))
        weights[depth] += weight
        lengths[depth] += len(text)
        if weight:
            own_text.add(where)
    weights, lengths = (list(accumulate(reversed(x)))[::-1] for x in (weights, lengths))
    core = len(steps)
    while 2 * weights[core] < weights[0] and core > 1:
        core -= 1
    for i, (at, step) in enumerate(zip(outer[:core], steps, strict=False), 1):
        name = step.split(".")[0]
        if name == "html" or name == "body" and at not in own_text:
            continue
        if 2 * weights[core] > lengths[i]:
            return at
    return outer[core - 1]


def text_in(found: list[tuple[str, str, float]], path: str | None) -> str:
    """The blocks of the article around ``path``, or around the page's own best container if it has no such path."""

    def inside(where: str | None) -> list[str]:
        return [text for _, text, _ in within(found, widened(found, where))] if where is not None and within(found, where) else []

    own = scores(found)
    best = max(own, key=lambda p: (own[p], p)) if own else None
    return "\n\n".join(inside(path) or inside(best) or [text for _, text, _ in found])


def _votes(pages):
    import pyarrow as pa

    return pa.array([list(scores(blocks(p or "")).items()) for p in pages.to_pylist()], pa.map_(pa.string(), pa.float64()))


def _texts(pages, paths):
    import pyarrow as pa

    return pa.array([text_in(blocks(p or ""), path) for p, path in zip(pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``text`` is the main text: white space within a block is one space, blocks are joined by an
    empty line in page order, character references are decoded. It is all of the article around the
    winning container, with its title, sections, lists and tables. A page without the winning
    container of its host is read by its own best one.

    Null and empty pages have an empty text. Pages without a readable host form one host. Repeated
    rows and ids are kept as they are, other columns are ignored, and an empty table gives an
    empty table.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    read = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = read.select("host", F.explode(F.arrow_udf(_votes, "map<string,double>")("html")).alias("path", "score")).groupBy("host", "path").agg(F.sum("score").alias("score"))
    winners = stage(votes.groupBy("host").agg(F.max_by("path", F.struct(F.round("score", 6), "path")).alias("path")), "host-paths")
    text = read.join(winners, "host", "left").select("page_id", "url", F.arrow_udf(_texts, "string")("html", "path").alias("text"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
