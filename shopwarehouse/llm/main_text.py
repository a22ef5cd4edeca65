"""Main text of web pages: a linear-chain conditional random field over the pages' text blocks.

A page is cut into leaf blocks, the text between block-level tags.  Each block has features
from its ancestors (tags, and the words of their class, id and role) and from its text.  The
model gives a score for belonging to the article and scores for following a block of either
kind; Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.labelled_pages import PAGES

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset
    h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript title textarea iframe object svg math".split())
# A start tag of the second kind ends an open element of the first.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option", "optgroup"},
            "p": BLOCKS - {"button", "label", "caption", "option"}}
# Tags that say nothing about their content.
NEUTRAL = frozenset("html body div p table tbody tr td thead tfoot th ul ol li dl dt dd section center".split())

# A quote that never ends is an ordinary character, so a tag always ends before the last ">" of the page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    element: int
    linked: int


class Page(NamedTuple):
    """parents and kinds (tag, attributes) by element; an element's parent stands before it.  Element 0 is the page."""
    parents: list[int]
    kinds: list[tuple[str, str]]
    blocks: list[Block]


def parse(source: str | None) -> Page:
    """Elements and text blocks of a page.  References are decoded, white space is one space, blocks without text are left out.

    One forward pass: tags that never end are text, and end tags without a start are skipped without looking for one.
    """
    source = source or ""
    parents, kinds, blocks = [-1], [("", "")], []
    open_elements, held, linked, in_link, at = [0], [], 0, False, 0
    open_names: Counter[str] = Counter()
    last = source.rfind(">") + 1

    def take(until: int) -> None:
        nonlocal linked
        if until > at:
            held.append(source[at:until])
            linked += in_link * (until - at)

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks.append(Block(text, open_elements[-1], linked))
        held.clear()
        linked = 0

    while tag := _TAG.search(source, at, last):
        take(tag.start())
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(source)
            continue
        name = tag[2].lower()
        if name in HIDDEN:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(source, at, last)
                at = end.end() if end else len(source)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            held.append(" ")
        elif name in BLOCKS:
            finish()
            in_link = False
            if tag[1]:
                while open_names[name]:
                    ended = kinds[open_elements.pop()][0]
                    open_names[ended] -= 1
                    if ended == name:
                        break
            elif name != "hr":
                if len(open_elements) > 1 and name in ENDED_BY.get(kinds[open_elements[-1]][0], ()):
                    open_names[kinds[open_elements.pop()][0]] -= 1
                parents.append(open_elements[-1])
                kinds.append((name, tag[3]))
                open_elements.append(len(kinds) - 1)
                open_names[name] += 1
    take(len(source))
    finish()
    return Page(parents, kinds, blocks)


def element_features(kind: tuple[str, str]) -> list[str]:
    name, attributes = kind
    found = {word.lower() for value in _NAMED.findall(attributes) for word in _WORD.findall("".join(value))}
    return [f"<{name}>"] * (name not in NEUTRAL and name != "") + sorted(found)


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    share = block.linked / (len(block.text) + 1)
    return ["always", "long" if words > 40 else "short", "links" if share > 0.5 else "few links" if share else "no links",
            "sentence" if block.text[-1] in ".!?:\"" else "no sentence"]


class Model(NamedTuple):
    """weights: by feature, for being main text; follows[a][b]: for label b after label a."""
    weights: dict[str, float]
    follows: list[list[float]]


def _chances(scores: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block's label, and summed chances of neighbouring pairs, by the forward-backward sums."""
    n = len(scores)
    own = np.exp(np.column_stack([np.zeros(n), scores]) - np.maximum(scores, 0)[:, None])
    step = np.exp(follows)
    ahead, back = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = own[0] / own[0].sum()
    for t in range(1, n):
        ahead[t] = ahead[t - 1] @ step * own[t]
        ahead[t] /= ahead[t].sum()
    for t in range(n - 2, -1, -1):
        back[t] = step @ (own[t + 1] * back[t + 1])
        back[t] /= back[t].sum()
    each = ahead * back
    pairs = np.zeros((2, 2))
    for t in range(1, n):
        pair = ahead[t - 1][:, None] * step * (own[t] * back[t])
        pairs += pair / pair.sum()
    return each / each.sum(axis=1, keepdims=True), pairs


def train(pages: list[str] = PAGES, penalty: float = 0.02, steps: int = 200) -> Model:
    """Fit the model to pages whose main text begins with "* " in every block."""
    rows, labels = [], []
    for page in map(parse, pages):
        inherited: list[list[str]] = []
        for parent, kind in zip(page.parents, page.kinds):
            inherited.append((inherited[parent] if parent >= 0 else []) + element_features(kind))
        labels.append(np.array([block.text.startswith("* ") for block in page.blocks], int))
        rows.append([inherited[block.element] + text_features(block._replace(text=block.text.removeprefix("* "))) for block in page.blocks])
    names = sorted({name for page in rows for row in page for name in row})
    place = {name: k for k, name in enumerate(names)}
    tables = []
    for page in rows:
        table = np.zeros((len(page), len(names)))
        for t, row in enumerate(page):
            for name in row:
                table[t, place[name]] += 1
        tables.append(table)
    weights, follows = np.zeros(len(names)), np.zeros((2, 2))
    squares, follow_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        slope, follow_slope = -penalty * weights, -penalty * follows
        for table, label in zip(tables, labels):
            each, pairs = _chances(table @ weights, follows)
            slope += table.T @ (label - each[:, 1])
            np.add.at(follow_slope, (label[:-1], label[1:]), 1)
            follow_slope -= pairs
        squares += slope ** 2
        follow_squares += follow_slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        follows += 0.5 * follow_slope / np.sqrt(follow_squares)
    return Model(dict(zip(names, weights.tolist())), follows.tolist())


def best_labels(scores: list[float], follows: list[list[float]]) -> list[int]:
    """The labelling with the highest total score (Viterbi)."""
    other, main, came = 0.0, 0.0, []
    for t, score in enumerate(scores):
        if t:
            to_other = (other + follows[0][0], main + follows[1][0])
            to_main = (other + follows[0][1], main + follows[1][1])
            came.append((int(to_other[1] > to_other[0]), int(to_main[1] > to_main[0])))
            other, main = max(to_other), max(to_main)
        main += score
    out = [int(main > other)] if scores else []
    for back in reversed(came):
        out.append(back[out[-1]])
    return out[::-1]


def main_text(source: str | None, model: Model, known: dict[tuple[str, str], float]) -> str:
    """The page's main text; known keeps the scores of elements by kind."""
    page = parse(source)
    inherited: list[float] = []
    for parent, kind in zip(page.parents, page.kinds):
        if kind not in known:
            if len(known) > 100_000:
                known.clear()
            known[kind] = sum(model.weights.get(name, 0.0) for name in element_features(kind))
        inherited.append((inherited[parent] if parent >= 0 else 0.0) + known[kind])
    scores = [inherited[block.element] + sum(model.weights.get(name, 0.0) for name in text_features(block)) for block in page.blocks]
    return "\n\n".join(block.text for block, label in zip(page.blocks, best_labels(scores, model.follows)) if label)


def extract(page: Column, model: Model) -> Column:
    """Main text of each page; empty for a null or empty page, or one without main text."""
    held = SparkSession.active().sparkContext.broadcast(tuple(model))

    @arrow_udf("string")
    def extracted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned, known = Model(*held.value), {}
        for column in columns:
            yield pa.array([main_text(source.as_py(), learned, known) for source in column], pa.string())

    return extracted(page)
