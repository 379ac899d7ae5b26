"""Main text of web pages: a recurrent network labels every block with the whole page in view."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.sequence_labels import SequenceLabeller, padded
from laborlake.sources.tables import read_table

# Pages that the network is trained on.
TRAINING_PAGES = 300

# Elements inside a block of text; all others end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in tags, classes, ids and roles that tell what a part of a page is for.
MAIN_NAMES = ("article", "main", "content", "post", "story", "entry")
OTHER_NAMES = (
    "nav", "menu", "navigation", "breadcrumb", "header", "banner", "footer", "aside", "sidebar", "related", "ad", "ads", "advert", "promo", "sponsored",
    "notice", "cookie", "consent", "popup", "form", "search", "login", "subscribe", "newsletter", "comment", "comments", "respond", "share", "social", "head",
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PATH_SIZE, _WORD_SIZE = 256, 32
FEATURES = _PATH_SIZE + _WORD_SIZE + 3


def page_blocks(source: str | None) -> list[tuple[tuple[str, ...], bool, str]]:
    """The page's blocks of text in order: names on the tag path, whether it is all links, text."""
    blocks, stack, pieces, linked, at = [], [], [], [], 0
    source = source or ""

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            names = tuple(name for element in stack for name in element[1])
            blocks.append((names, all(on for on, piece in zip(linked, pieces) if piece.strip()), text))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            linked.append(any(element[0] == "a" for element in stack[-3:]))

    for token in _TOKEN.finditer(source):
        add(source[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name not in INLINE:
            end_block()
        if token[2]:
            if any(element[0] == name for element in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if name not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or stack[-1][0] == "p"):
                    stack.pop()
            named = " ".join("".join(x) for x in _NAMED.findall(token[4])).lower()
            stack.append((name, (name, *re.split(r"[\s_-]+", named)) if named else (name,)))
    add(source[at:])
    end_block()
    return blocks


@cache
def _place(name: str) -> int:
    return crc32(name.encode("utf-8", "surrogatepass")) % _PATH_SIZE


def block_features(blocks: list[tuple[tuple[str, ...], bool, str]]) -> np.ndarray:
    """A row for each block: names on its path, hashed words, length and links."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (names, links, text) in zip(rows, blocks):
        row[[_place(name) for name in names]] = 1
        words = text.encode("utf-8", "surrogatepass").split()
        row[_PATH_SIZE:-3] = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % _WORD_SIZE, minlength=_WORD_SIZE) / len(words)
        row[-3:] = links, min(1.0, len(words) / 50), text[-1] in ".!?"
    return rows


def _purpose(names: tuple[str, ...]) -> int | None:
    """1 or 0 if the path's names tell that it is main text or isn't."""
    if any(name in OTHER_NAMES for name in names):
        return 0
    return 1 if any(name in MAIN_NAMES for name in names) else None


def _examples(blocks: list, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Features and labels of a page whose tags tell every block's purpose.

    Main parts are renamed and other parts are added at random, so that the network
    learns all the names, and learns to do without them.
    """
    blocks = [(names, links, text, _purpose(names)) for names, links, text in blocks]
    blocks = [block for block in blocks if block[3] is not None]
    main_name = str(rng.choice(MAIN_NAMES))
    made = []
    for names, links, text, label in blocks:
        if label:
            names = tuple(main_name if name in MAIN_NAMES else name for name in names)
        made.append((names, links, text, label))
        if rng.random() < 0.15:
            inside = names if label else ("html", "body")
            extra = (*inside, "div", str(rng.choice(OTHER_NAMES)), str(rng.choice(["p", "li", "div"])))
            made.append((extra, bool(rng.random() < 0.3), str(rng.choice([block[2] for block in blocks])), 0))
    if not made:
        return None
    return block_features([block[:3] for block in made]), np.array([block[3] for block in made], np.float32)


def train_block_labeller(pages: DataFrame, sample: int = TRAINING_PAGES) -> SequenceLabeller:
    """A network that tells main text from other blocks, learned from ``sample`` pages.

    Labels come from the pages' own tags, where these tell a part's purpose. The sample
    is spread over all pages by a hash of page_id.
    """
    chosen = pages.select("page_id", "html").where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    rng = np.random.default_rng(0)
    made = [_examples(page_blocks(row.html), rng) for row in chosen.toLocalIterator()]
    made = [example for example in made if example]
    labeller = SequenceLabeller(FEATURES)
    if made:
        labeller.fit([features for features, _ in made], [labels for _, labels in made])
    return labeller


def _main_texts(sources: list[str | None], labeller: SequenceLabeller) -> list[str]:
    pages = [page_blocks(source) for source in sources]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length together, about 20,000 blocks at a time.
        own = order[-max(1, 20_000 // len(pages[order[-1]])) :]
        del order[-len(own) :]
        main = labeller.predict(*padded([block_features(pages[i]) for i in own])) >= 0.5
        for column, i in enumerate(own):
            texts[i] = "\n".join(text for (_, _, text), keep in zip(pages[i], main[:, column]) if keep)
    return texts


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """``pages`` (page_id, url, html) with text instead of html, the blocks labelled as main text, one a line.

    Character references are decoded and white space in a block is one space. A page
    that is null, empty or has no main text gives an empty text. Each row gives one row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = pa.array(_main_texts(part.column("html").to_pylist(), shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, base, "pages")
    texts = extract_main_text(pages, train_block_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
