"""Main text of web pages by a linear-chain conditional random field.

A page is read as its sequence of leaf blocks: stretches of text without a block
element inside. Each is described by the tags and class names around it and by
its text; the model also knows how often main text and the rest follow on each
other. It is trained on labelled pages, and Viterbi's algorithm finds the most
likely labelling of a whole page. Blocks labelled as main text are kept whole.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by a line feed. Scripts, styles, comments and markup never
count as text. Null or empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.labelled_pages import PAGES

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
CLOSED_BY_SAME = frozenset("li dt dd td th tr option".split())
_names = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I).findall
_words = re.compile(r"[a-z]+").findall
_marks = re.compile(r"\s(main|aside)(?=[\s>/]|$)").findall


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool = False  # as labelled


@lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> tuple[str, tuple[str, ...], str | None]:
    """A block element's tag, what its attributes say, and the label it carries in training pages."""
    plain = re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)
    names = {w for value in _names(attributes) for w in _words(value.lower())}
    mark = _marks(plain.lower())
    return tag, tuple([f"in {tag}", *(f"named {n}" for n in sorted(names))]), mark[0] if mark else None


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with their features."""
    found, stack, text, linked, in_link = [], [], [], 0, False

    def flush() -> None:
        nonlocal linked
        value = " ".join(html.unescape("".join(text)).split())
        if value:
            label = next((e[2] for e in reversed(stack) if e[2]), None)
            features = {f for e in stack for f in e[1]}
            words = value.count(" ") + 1
            features |= {f"leaf {stack[-1][0] if stack else ''}", f"length {min(words, 64).bit_length()}",
                         f"links {round(2 * min(1, linked / len(value)))}", f"sentence {value[-1] in '.!?…'}", "always"}
            found.append(Block(value, sorted(features), label == "main"))
        text.clear()
        linked = 0

    for token in TOKENS.finditer(page):
        if piece := token["text"]:
            text.append(piece)
            linked += len(piece) * in_link
        elif tag := token["tag"]:
            tag = tag.lower()
            if tag not in BLOCKS:
                in_link = (not token["end"]) if tag == "a" else in_link
                text.append(" " if tag in ("br", "img", "hr", "input") else "")
                continue
            flush()
            tags = [e[0] for e in stack]
            if token["end"]:
                if tag in tags:
                    del stack[len(tags) - 1 - tags[::-1].index(tag):]
                continue
            if tags and (tags[-1] == "p" or tags[-1] == tag and tag in CLOSED_BY_SAME):
                stack.pop()
            if not token["attributes"].endswith("/"):
                stack.append(_element(tag, token["attributes"]))
    flush()
    return found


class MainTextModel:
    """Weights of features and of transitions between the labels 0 (rest) and 1 (main text)."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def label(self, blocks: Sequence[Block]) -> list[int]:
        """The most likely labels of all blocks together."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        rest, main, back = 0.0, 0.0, []
        for block in blocks:
            own = sum([self.weights.get(f, 0.0) for f in block.features])
            to_rest, to_main = rest + stay0 >= main + down, main + stay1 >= rest + up
            back.append((0 if to_rest else 1, 1 if to_main else 0))
            rest, main = (rest + stay0 if to_rest else main + down), (main + stay1 if to_main else rest + up) + own
        labels, at = [], int(main > rest)
        for came in reversed(back):
            labels.append(at)
            at = came[at]
        return labels[::-1]

    def extract(self, page: str | None) -> str:
        blocks = blocks_of(page or "")
        return "\n".join(b.text for b, main in zip(blocks, self.label(blocks)) if main)


def train(pages: Sequence[str] = PAGES, rounds: int = 300, rate: float = 0.3, decay: float = 0.01) -> MainTextModel:
    """Fits the model by gradient ascent on the labelled pages' likelihood, forward and backward over each page."""
    pages = [blocks for page in pages if (blocks := blocks_of(page))]
    names = sorted({f for blocks in pages for b in blocks for f in b.features})
    index = {n: i for i, n in enumerate(names)}
    tables = []
    for blocks in pages:
        table = np.zeros((len(blocks), len(names)))
        for row, block in zip(table, blocks):
            row[[index[f] for f in block.features]] = 1
        tables.append((table, np.array([b.main for b in blocks], int)))
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen = [np.full(x.shape, 1e-8) for x in (weights, moves)]
    for _ in range(rounds):
        slopes = [-decay * weights, -decay * moves]
        for table, labels in tables:
            own = np.stack([np.zeros(len(labels)), table @ weights], 1)
            ahead, behind = own.copy(), np.zeros_like(own)
            for t in range(1, len(labels)):
                ahead[t] = own[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + moves, 0)
            for t in range(len(labels) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(moves + own[t + 1] + behind[t + 1], 1)
            total = np.logaddexp.reduce(ahead[-1])
            slopes[0] += table.T @ (labels - np.exp(ahead + behind - total)[:, 1])
            for t in range(1, len(labels)):
                slopes[1][labels[t - 1], labels[t]] += 1
                slopes[1] -= np.exp(ahead[t - 1][:, None] + moves + own[t] + behind[t] - total)
        for values, slope, past in zip((weights, moves), slopes, seen):
            past += slope ** 2
            values += rate * slope / np.sqrt(past)
    return MainTextModel(dict(zip(names, weights.tolist())), moves)


def main_text(page: Column | str, model: MainTextModel) -> Column:
    """The main text of a column of HTML pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(p) for p in pages.to_pylist()], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return (pages.select("page_id", "url", main_text("html", train()).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
