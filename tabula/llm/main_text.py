"""Main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabula.llm.html_blocks import CONTENT, DOUBTED, FOREIGN, FURNITURE, HINTED, NEUTRAL, Block, page_blocks

#: Log-odds that a block is content, by its place in the page.
PLACE_ODDS = {CONTENT: 5.0, HINTED: 2.0, NEUTRAL: 0.0, DOUBTED: -0.8, FURNITURE: -5.0, FOREIGN: -8.0}
#: What it costs to label two neighbours differently: next in page order, next under the same element.
NEXT_COST, SIBLING_COST = 0.15, 0.25
#: Capacities at or below this count as used up.
EMPTY = 1e-9


def content_odds(block: Block) -> float:
    """Log-odds that a block is content: its place first, then length, sentence marks and links."""
    words = block.text.count(" ") + 1
    score = min(words, 40) / 20 - 0.6
    if block.text[-1] in ".!?…\"”»":
        score += 0.4
    if block.tag in ("h1", "h2", "h3", "p", "blockquote", "pre"):
        score += 0.3
    return PLACE_ODDS[block.place] + score - 3.0 * block.linked


def minimum_cut(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A positive terminal capacity ties a node to the source, a negative one to
    the sink; edges are undirected. Flow is pushed in rounds: distances from
    the nodes with source capacity left are found, then every shortest path to
    a node with sink capacity left is filled.
    """
    left: list[dict[int, float]] = [{} for _ in terminal]
    for a, b, c in edges:
        left[a][b] = left[a].get(b, 0.0) + c
        left[b][a] = left[b].get(a, 0.0) + c
    tied = [max(t, 0.0) for t in terminal]
    open_to_sink = [max(-t, 0.0) for t in terminal]
    while True:
        level = {i: 0 for i, s in enumerate(tied) if s > EMPTY}
        front, reached = list(level), False
        while front and not reached:
            following = []
            for a in front:
                for b, c in left[a].items():
                    if c > EMPTY and b not in level:
                        level[b] = level[a] + 1
                        reached = reached or open_to_sink[b] > EMPTY
                        following.append(b)
            front = following
        if not reached:
            return [i in level for i in range(len(terminal))]
        untried = {a: iter(list(left[a])) for a in level}
        for start in [i for i, s in enumerate(tied) if s > EMPTY]:
            path = [start]
            while path and tied[start] > EMPTY:
                a = path[-1]
                if open_to_sink[a] > EMPTY:
                    steps = list(zip(path, path[1:]))
                    flow = min(tied[start], open_to_sink[a], *(left[x][y] for x, y in steps))
                    tied[start] -= flow
                    open_to_sink[a] -= flow
                    for x, y in steps:
                        left[x][y] -= flow
                        left[y][x] += flow
                    path = [start]
                    continue
                for b in untried[a]:
                    if left[a][b] > EMPTY and level.get(b) == level[a] + 1:
                        path.append(b)
                        break
                else:
                    path.pop()


def extract_main_text(html: str | None) -> str:
    """The article of one page: its content blocks in page order, joined by one space."""
    blocks = page_blocks(html) if html else []
    edges = [(i - 1, i, NEXT_COST) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING_COST))
        last[block.parent] = i
    content = minimum_cut([content_odds(b) for b in blocks], edges)
    return " ".join(b.text for b, keep in zip(blocks, content) if keep)


@F.pandas_udf(StringType())
def main_text(html: pd.Series) -> pd.Series:
    """Column form of :func:`extract_main_text`."""
    return html.map(extract_main_text)


def page_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, main text and its length in characters.

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments. A null or empty page gives empty text;
    repeated rows each give a row; other columns are ignored.
    """
    return pages.select(id_col, url_col, main_text(html_col).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
