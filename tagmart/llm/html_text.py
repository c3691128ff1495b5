"""Main text of web pages, from the place where their host keeps it.

Every page votes for the innermost container that holds all of its headlines and
running text. The votes are counted per host over the containers' generalised paths
(tags and classes, without numbers), and each page is then read again at the path
that won.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.llm.tables import store
from tagmart.llm.url_filter import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S | re.I)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "aside", "nav",
              "header", "footer", "form", "ul", "ol", "dl", "figure", "blockquote", "select", "button", "dialog"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption",
                       "caption", "th", "address", "summary", "details", "option", "head"}
# Containers that hold no article text, by tag and by a word of their class.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "select", "button", "dialog"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "widget"}
# Words that may stand beside those in a class without changing what it means.
PLAIN_WORDS = {"area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "center", "container",
               "content", "count", "form", "group", "has", "header", "icons", "inner", "is", "item", "items", "js", "left",
               "link", "links", "list", "main", "media", "module", "outer", "page", "panel", "post", "posts", "right",
               "section", "signup", "site", "slot", "text", "title", "top", "unit", "wrap", "wrapper"}
# A container whose class only partly names one of these (related-work) is left
# out if so much of its text is in links.
MOSTLY_LINKS = 0.5


def role_of(names: str) -> str:
    """What a container's classes say: ``aside``, ``doubtful`` or nothing."""
    verdict = ""
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if not words.isdisjoint(ASIDE_WORDS):
            if words <= ASIDE_WORDS | PLAIN_WORDS:
                return "aside"
            verdict = "doubtful"
    return verdict


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int, bool]]:
    """(path of containers, text, characters inside links, whether it is a
    headline) of each text block outside menus, adverts and the like, in page
    order."""
    found: list = []
    path: list[tuple[str, bool, int]] = []  # (tag and classes, whether to skip it, number if doubtful)
    doubts: list[list[int]] = [[0, 0]]  # characters and those in links of each doubtful container
    parts: list[str] = []
    state = {"links": 0, "in_link": False, "headline": False}

    def flush() -> None:
        text = " ".join(markup.unescape("".join(parts)).split())
        if text and not (path and path[-1][1]):
            inside = {doubt for *_, doubt in path if doubt}
            found.append((tuple(step for step, *_ in path), text, state["links"], state["headline"], inside))
            for doubt in inside:
                doubts[doubt][0] += len(text)
                doubts[doubt][1] += state["links"]
        parts.clear()
        state["links"] = 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            state["links"] += state["in_link"] * (token.start() - at)
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            state["in_link"] = not closing
        elif tag in BLOCKS:
            flush()
            state["headline"] = tag == "h1" and not closing
            if tag not in CONTAINERS:
                continue
            if closing:
                opened = [step.partition(".")[0] for step, *_ in path]
                if tag in opened:
                    del path[len(opened) - 1 - opened[::-1].index(tag):]
                continue
            names = " ".join(m.strip("\"'") for m in CLASS.findall(token[4])).lower() if token[4] else ""
            inside = any(step.partition(".")[0] in ("article", "main") for step, *_ in path)
            role = role_of(names) if tag not in ("html", "body", "main", "article") else ""
            skip = (path and path[-1][1]) or tag in ASIDE_TAGS or (tag == "header" and not inside) or role == "aside"
            if role == "doubtful":
                doubts.append([0, 0])
            label = re.sub(r"[0-9]+", "#", ".".join([tag, *sorted(names.split())]))
            path.append((label, bool(skip), len(doubts) - 1 if role == "doubtful" else 0))
    parts.append(page[at:])
    flush()
    linked = {k for k, (size, links) in enumerate(doubts) if size and links >= MOSTLY_LINKS * size}
    return [block for *block, inside in found if linked.isdisjoint(inside)]


def best_container(found: list) -> tuple[str, float]:
    """Path of the innermost container that holds all headlines and all text
    outside links, and how much that is."""
    weights: dict[tuple[str, ...], int] = defaultdict(int)
    headlines: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, links, headline in found:
        for depth in range(len(path) + 1):
            weights[path[:depth]] += max(0, len(text) - 2 * links)
            headlines[path[:depth]] += headline
    holding = [path for path, weight in weights.items()
               if 0 < weight == weights[()] and headlines[path] == headlines[()]]
    best = max(holding, key=lambda path: (len(path), weights[path], path), default=())
    return "/".join(best), weights[best]


def text_at(page: str, path: str | None) -> str:
    """Blocks under ``path``, joined by empty lines. If the page has none there,
    or keeps its text in a wider container around it, those under its own best
    container."""
    found = blocks(page)
    own = best_container(found)[0]

    def under(place: str) -> list[str]:
        return [text for steps, text, *_ in found if ("/".join(steps) + "/").startswith(place + "/") or not place]

    wider = path is None or not own or path.startswith(own + "/")
    return "\n\n".join(([] if wider else under(path)) or under(own))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and ``n_chars``.

    A NULL page is empty and has the text ''. Pages without a host vote among
    themselves. Repeated rows all appear; no pages give no rows. Other columns are
    not read.
    """
    @F.pandas_udf("path string, score double")
    def vote(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(blocks(h or "")) for h in htmls], columns=["path", "score"])

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([text_at(h or "", p) for h, p in zip(htmls, paths)], dtype="object")

    host = host_of(F.col(url_col))
    votes = pages.select(host.alias("host"), vote(html_col).alias("vote")).groupBy("host", "vote.path") \
        .agg(F.sum("vote.score").alias("score")).where("score > 0")
    winners = store(votes.groupBy(F.col("host").alias("of")).agg(
        F.max(F.struct("score", "path"))["path"].alias("winner")), "host-paths")
    placed = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("page"), host.alias("host")) \
        .join(winners, F.col("host") == F.col("of"), "left")
    return placed.select(id_col, url_col, extract("page", "winner").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
