"""Main text of web pages: flat text blocks, kept or dropped by a decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section select summary table tbody tfoot thead "
    "title tr ul".split()
)
CONTAINERS = frozenset("article aside body button details dialog div figure footer form head header main menu nav ol section select table ul".split())
# Containers of page furniture, by tag and by the words of class, id and role.  Names
# such as "has-sidebar" describe a layout around the text, not the furniture itself.
FURNITURE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|notification|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![a-z])"
)
# Furniture that is never the text of a page that has one elsewhere, however long it is.
# The other names also occur around articles, such as "related-work".
APART_TAGS = frozenset("aside dialog footer header menu nav".split())
APART_NAMES = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|replies|sidebar)(?![a-z])"
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Comments and elements whose content isn't page text (an open one runs to the end), tags, text.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|object|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)

# Blocks judged by hand: words and share of linked words of the block before, the
# block and the block after; whether it lies in page furniture, and whether in the
# page's article; words in that piece of furniture, and words a block there, as long
# text in it tells an article from comments and banners; whether it is main text.
FEATURES = ["words_before", "links_before", "words", "links", "words_after", "links_after", "furniture", "article", "room_words", "room_mean"]
# Words outside links that make a page's text, whatever the names of what it lies in.
LEAST_WORDS = 50
LABELLED_BLOCKS = """
0 0.0 1 1.0 1 1.0 1 0 12 6 0
1 1.0 1 1.0 2 1.0 1 0 12 6 0
3 1.0 2 1.0 9 0.0 1 0 12 6 0
1 1.0 9 0.0 12 0.0 1 0 12 6 0
0 0.0 40 0.0 60 0.0 1 0 200 25 0
60 0.0 14 0.1 0 0.0 1 0 180 25 0
45 0.0 30 0.0 25 0.0 1 1 220 25 0
80 0.0 55 0.0 4 0.5 1 1 240 30 0
12 0.0 3 1.0 3 1.0 1 1 12 6 0
9 0.0 12 0.0 70 0.0 0 1 0 0 1
12 0.0 70 0.0 85 0.0 0 1 0 0 1
70 0.0 1 0.0 90 0.0 0 1 0 0 1
90 0.0 2 0.0 8 0.2 0 1 0 0 1
85 0.1 40 0.3 20 0.0 0 1 0 0 1
30 0.0 3 1.0 30 0.0 0 1 0 0 1
2 1.0 1 0.0 0 0.0 0 1 0 0 1
60 0.0 45 0.0 1 1.0 0 1 0 0 1
4 1.0 35 0.0 2 1.0 0 1 0 0 1
20 0.0 1 1.0 5 1.0 0 1 0 0 1
3 1.0 6 0.9 4 0.6 0 1 0 0 1
0 0.0 2 0.5 1 1.0 0 1 0 0 1
1 1.0 55 0.0 40 0.0 1 1 200 30 0
70 0.0 65 0.0 80 0.0 1 0 300 30 0
5 1.0 8 0.0 60 0.0 0 0 0 0 1
8 0.0 65 0.0 80 0.0 0 0 0 0 1
65 0.0 90 0.1 75 0.0 0 0 0 0 1
80 0.0 25 0.0 45 0.1 0 0 0 0 1
40 0.0 12 0.0 50 0.0 0 0 0 0 1
0 0.0 30 0.0 0 0.0 0 0 0 0 1
0 0.0 15 0.0 0 0.0 0 0 0 0 1
2 1.0 3 1.0 2 1.0 0 0 0 0 0
4 0.8 6 0.9 5 1.0 0 0 0 0 0
50 0.0 5 1.0 6 1.0 0 0 0 0 0
6 1.0 20 0.8 3 1.0 0 0 0 0 0
3 1.0 2 0.0 2 1.0 0 0 0 0 0
5 1.0 4 0.5 0 0.0 0 0 0 0 0
0 0.0 60 0.0 1 0.0 1 0 60 60 0
1 1.0 75 0.1 90 0.0 1 0 75 75 0
0 0.0 2 0.0 80 0.0 1 0 260 50 1
2 0.0 80 0.0 95 0.0 1 0 260 50 1
80 0.0 60 0.0 75 0.0 1 0 400 55 1
60 0.1 30 0.0 70 0.0 1 1 180 45 1
70 0.0 90 0.1 0 0.0 1 1 160 80 1
64 0.0 64 0.0 1 1.0 1 0 130 65 1
90 0.0 4 1.0 2 1.0 1 0 260 45 0
80 0.0 60 0.9 5 1.0 1 0 260 50 0
5 1.0 90 0.9 60 0.0 1 1 180 60 0
"""


@dataclass
class Block:
    text: str
    words: int
    links: float  # share of its words inside links
    furniture: int  # pieces of page furniture around it
    article: bool
    room: int  # number of the innermost of these; 0 without any
    apart: bool  # whether one of them is never part of an article


def blocks(page: str) -> Iterator[Block]:
    """The page's text blocks in order; white space inside one is a single space."""
    open_tags = [("", 0, False, 0, False)]  # containers: tag, then as in a block
    rooms = 0
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def flush() -> Iterator[Block]:
        if text := " ".join(html.unescape("".join(parts)).split()):
            count = text.count(" ") + 1
            in_links = len(html.unescape(" ".join(linked)).split())
            yield Block(text, count, min(in_links / count, 1.0), *open_tags[-1][1:])
        parts.clear()
        linked.clear()

    for token in TOKENS.finditer(page):
        text, tag = token[5], token[3]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token[2]
        elif tag in BLOCK_TAGS:
            yield from flush()
            in_link = False
            if tag not in CONTAINERS:
                continue
            if token[2]:
                at = max((i for i, t in enumerate(open_tags) if t[0] == tag), default=0)
                del open_tags[at or len(open_tags) :]
            else:
                if tag == "body":
                    del open_tags[1:]
                _, furniture, article, room, apart = open_tags[-1]
                if tag == "main":
                    furniture = room = 0
                    apart = False
                elif tag != "body":
                    names = " ".join(NAMES.findall(token[4])).lower() if token[4] else ""
                    if tag in FURNITURE_TAGS or names and FURNITURE_NAMES.search(names):
                        furniture += 1
                        room = rooms = rooms + 1
                        apart = apart or tag in APART_TAGS or bool(APART_NAMES.search(names))
                open_tags.append((tag, furniture, article or tag in ("article", "main"), room, apart))
        elif tag in ("br", "td", "th", "img"):
            parts.append(" ")
    yield from flush()


@dataclass(frozen=True)
class Split:
    """A step of the decision tree: up to the threshold left, else right; leaves are verdicts."""

    feature: int
    threshold: float
    left: Split | bool
    right: Split | bool

    def keeps(self, row: tuple[float, ...]) -> bool:
        node: Split | bool = self
        while isinstance(node, Split):
            node = node.left if row[node.feature] <= node.threshold else node.right
        return node


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS) -> Split | bool:
    """The decision tree that Spark learns from the labelled blocks."""
    rows = [[float(x) for x in line.split()] for line in labelled.strip().splitlines()]
    table = spark.createDataFrame(rows, [*FEATURES, "label"])
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=6, minInfoGain=0.0, seed=1).fit(table)
    lines = iter(model.toDebugString.strip().splitlines()[1:])

    def read() -> Split | bool:
        line = next(lines)
        if found := re.search(r"If \(feature (\d+) <= ([-+.\deE]+)\)", line):
            left = read()
            next(lines)  # the matching "Else"
            return Split(int(found[1]), float(found[2]), left, read())
        return float(line.split("Predict:")[1]) > 0.5

    return read()


def _text_rooms(found: list[Block]) -> set[int]:
    """The pieces of furniture that hold the page's text itself, such as a form around all of it; 0 stands for none."""
    clear: Counter[tuple[int, int]] = Counter()
    for b in found:
        clear[b.furniture, b.room] += round(b.words * (1 - b.links))
    if any(b.article and not b.furniture for b in found):
        return {0}
    long = [place for place, count in clear.items() if count >= LEAST_WORDS]
    return {0, *(room for level, room in long if level == min(long)[0])}


def main_text(page: str | None, tree: Split | bool) -> str:
    """The main text of one page: kept blocks in page order, with an empty line between."""
    none = Block("", 0, 0.0, 0, False, 0, False)
    found = list(blocks(page or ""))
    own = [b for b in found if not b.apart]
    if any(b.article and not b.furniture for b in own) or sum(b.words * (1 - b.links) for b in own) >= LEAST_WORDS:
        found = own
    text_rooms = _text_rooms(found)
    rooms: dict[int, list[int]] = {}
    for b in found:
        rooms.setdefault(b.room, []).append(b.words)
    found = [none, *found, none]
    kept = []
    for before, block, after in zip(found, found[1:], found[2:], strict=False):
        furniture = block.room not in text_rooms
        room = rooms[block.room] if furniture else [0]
        row = (before.words, before.links, block.words, block.links, after.words, after.links, furniture, block.article, sum(room), sum(room) / len(room))
        if tree.keeps(row) if isinstance(tree, Split) else tree:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages with ``text``, their main text, instead of ``html``.

    Null or empty html, and pages without main text, give an empty text.  A column
    of the name ``text`` is replaced; all others stay.
    """
    tree = train_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, tree) for page in batch], dtype=object)

    return pages.withColumn("text", extract("html")).drop("html")
