"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page becomes a list of text blocks. Each is described by its number of words, the share of words in
links, the same two figures of the blocks before and after it, and a hint from the elements around it:
whether their kind or name suggests article text or page furniture. A decision tree learned from a small
labelled table of such blocks then tells article text from the rest. Names that only describe the page
give no hint, nor do those of elements that hold most of its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.common import map_rows

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "hint")

#: Labelled blocks: the features in order (hint: 1 article, -1 page furniture, 0 none), then 1 for article text.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 9 0.0 -1 0
12 0.0 1 1.0 8 0.0 -1 0
10 0.0 1 1.0 90 0.0 -1 0
5 0.0 1 1.0 60 0.0 -1 0
6 0.0 1 1.0 40 0.0 -1 0
15 0.0 0 0.0 30 0.0 -1 0
40 0.0 9 0.0 60 0.0 -1 0
40 0.0 0 0.0 0 0.0 -1 0
60 0.0 70 0.0 50 0.0 -1 0
120 0.0 60 0.0 14 0.0 -1 0
14 0.1 90 0.0 0 0.0 -1 0
25 0.0 70 0.0 30 0.0 -1 0
7 0.0 50 0.0 80 0.0 -1 0
30 0.0 3 1.0 40 0.0 -1 0
80 0.0 2 1.0 3 1.0 -1 0
3 0.0 5 0.0 4 0.0 -1 0
6 0.0 9 0.0 80 0.0 1 1
1 0.0 60 0.0 1 0.0 1 1
1 0.0 1 0.0 45 0.0 1 1
2 0.0 12 0.0 14 0.1 1 1
2 0.0 2 1.0 4 0.0 1 1
4 0.0 3 1.0 2 1.0 1 1
5 0.0 0 0.0 0 0.0 1 1
9 0.0 0 0.0 3 1.0 1 1
8 0.1 40 0.0 9 0.9 1 1
75 0.0 10 0.0 90 0.0 1 1
200 0.0 75 0.0 8 0.0 1 1
30 0.2 40 0.0 50 0.1 1 1
12 0.5 60 0.0 40 0.0 1 1
40 0.6 50 0.0 30 0.0 1 1
9 0.9 60 0.0 30 0.0 1 0
3 1.0 40 0.0 50 0.0 1 0
8 1.0 70 0.0 0 0.0 1 0
7 1.0 8 1.0 6 1.0 1 0
30 0.9 60 0.0 60 0.0 1 0
1 1.0 0 0.0 1 1.0 0 0
2 1.0 1 1.0 2 1.0 0 0
3 1.0 2 1.0 9 0.0 0 0
20 0.9 3 1.0 15 0.8 0 0
60 0.8 10 1.0 40 0.9 0 0
35 0.6 20 0.9 25 0.7 0 0
4 0.0 2 1.0 3 1.0 0 0
5 0.0 0 0.0 3 1.0 0 0
8 0.0 3 1.0 6 0.0 0 0
6 0.0 8 0.0 0 0.0 0 0
7 0.0 3 0.5 5 0.0 0 0
9 0.1 2 1.0 7 0.5 0 0
3 1.0 80 0.0 2 1.0 0 0
2 1.0 60 0.0 90 0.0 0 0
30 0.9 70 0.0 60 0.0 0 0
24 0.7 90 0.0 80 0.1 0 0
5 0.0 90 0.0 2 1.0 0 0
4 0.0 3 0.0 4 0.0 0 0
7 0.0 4 1.0 70 0.0 0 1
6 0.0 50 0.0 80 0.0 0 1
3 0.0 45 0.0 60 0.0 0 1
2 0.0 90 0.0 35 0.0 0 1
25 0.0 7 0.0 40 0.0 0 1
60 0.0 25 0.0 30 0.1 0 1
150 0.0 60 0.0 12 0.0 0 1
45 0.1 3 1.0 70 0.0 0 1
22 0.2 60 0.0 4 1.0 0 1
18 0.0 80 0.0 5 0.0 0 1
30 0.0 5 0.0 6 0.0 0 1
40 0.0 2 1.0 36 0.0 0 1
50 0.0 0 0.0 0 0.0 0 1
80 0.0 1 1.0 3 1.0 0 1
28 0.1 4 1.0 2 1.0 0 1
100 0.2 5 0.0 200 0.0 0 1
"""

#: Text inside these elements is never shown as part of a page's text.
_HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)|[^<]++|<""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that don't end a text block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that have no end tag often enough; they don't hold other blocks.
_LEAVES = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6 thead tbody tfoot".split())
_FURNITURE = frozenset("nav header footer aside form menu dialog button fieldset head".split())
#: Names of page furniture that never wraps an article.
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|comments?|replies|respond|disqus|cookies?|consent|gdpr"
    r"|newsletter|subscribe|subscription|signup|login|related|recommended|teasers?)(?=$|[\s_-])",
    re.IGNORECASE,
)
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|notice|notification"
    r"|alert|popup|modal|overlay|share|sharing|social|search|widget|pagination|pager|copyright|legal|disclaimer)(?=$|[\s_-])",
    re.IGNORECASE,
)
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|story|post|entry|main|body|content)(?=$|[\s_-])", re.IGNORECASE)
#: Names that tell what a page has or is about, not what the element is; and the heading of an article.
_OTHER_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|with|no|without|category|tag|topic)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)"
    r"|(?:article|story|post|entry|content)[_-]+header)(?!\S)",
    re.IGNORECASE,
)
_SITE_NAMES = re.compile(r"(?:^|[\s_-])(?:site|masthead|global|top|nav|navbar)(?=$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

Element = tuple[int, str, str]


def _names(attributes: str) -> str:
    return " ".join("".join(x) for x in _NAMES.findall(attributes)) if "=" in attributes else ""


def _hint(tag: str, attributes: str, around: int) -> int:
    """What an element says about its text: 1 article, -1 page furniture; else what stands around it."""
    names = _names(attributes)
    if tag == "header" and (around == 1 or _OTHER_NAMES.search(names)) and not _SITE_NAMES.search(names):
        return max(around, 0)  # an article's own heading
    if tag in _FURNITURE:
        return -1
    if names and tag not in ("html", "body"):
        own = _OTHER_NAMES.sub(" ", names)
        if _APART_NAMES.search(own) or tag not in ("article", "main") and _FURNITURE_NAMES.search(own):
            return -1
    if around != -1 and (tag in ("article", "main") or names and _ARTICLE_NAMES.search(names)):
        return 1
    return around


def _hints(elements: list[Element], wrappers: frozenset[int] = frozenset()) -> list[int]:
    """The hint of every element, given as parent, tag and attributes; wrappers are never furniture."""
    hints = [0]
    for i, (parent, tag, attributes) in enumerate(elements[1:], 1):
        hints.append(max(0, hints[parent]) if i in wrappers else _hint(tag, attributes, hints[parent]))
    return hints


def _wrappers(elements: list[Element], hints: list[int], blocks: list[tuple[str, int, float, int]]) -> frozenset[int]:
    """Elements that look like furniture by name, or are forms, but hold the page's own text.

    They hold over half of the words outside links. Where the page has an article or main element that
    doesn't look like furniture, there are none.
    """
    if any(tag in ("article", "main") and hint != -1 for (_, tag, _), hint in zip(elements, hints)):
        return frozenset()
    words = [0.0] * len(elements)
    for _, n, links, i in blocks:
        words[i] += n * (1 - links)
    total = sum(words)
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i][0]] += words[i]
    found: set[int] = set()
    for i, (parent, tag, attributes) in enumerate(elements[1:], 1):
        apart = tag in _FURNITURE and tag != "form" or _APART_NAMES.search(_OTHER_NAMES.sub(" ", _names(attributes)))
        if hints[i] == -1 and 2 * words[i] > total and not apart and (hints[parent] != -1 or parent in found):
            found.add(i)
    return frozenset(found)


def text_blocks(page: str | None) -> list[tuple[str, int, float, int]]:
    """The page's text blocks in order: text, number of words, share of words in links, and hint."""
    blocks: list[tuple[str, int, float, int]] = []
    elements = [(0, "", "")]
    opened = [0]
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, links / len(words)), opened[-1]))
        parts.clear()
        linked.clear()

    for found in _TOKEN.finditer(page or ""):
        text, tag = found[0], found[3]
        if tag is None:
            if found[1] is None and (text[0] != "<" or text == "<"):
                parts.append(text)
                if in_link:
                    linked.append(text)
            elif found[1] is not None:
                parts.append(" ")
            continue
        tag, ends = tag.lower(), found[2] == "/"
        if tag in _INLINE:
            if tag == "a":
                in_link = not ends and elements[opened[-1]][1] != "h1"  # a headline may link to its own page
            elif tag == "br":
                parts.append(" ")
            if tag in ("a", "br", "img") or "=" not in found[4]:
                continue
        close()
        in_link = in_link and tag in _INLINE
        if tag in _VOID:
            continue
        if ends:
            at = next((i for i in range(len(opened) - 1, 0, -1) if elements[opened[i]][1] == tag), 0)
            if at:
                del opened[at:]
        else:
            if tag in _LEAVES:
                while elements[opened[-1]][1] == tag:
                    opened.pop()
            elements.append((opened[-1], tag, found[4]))
            opened.append(len(elements) - 1)
    close()
    hints = _hints(elements)
    if -1 in hints and (wrappers := _wrappers(elements, hints, blocks)):
        hints = _hints(elements, wrappers)
    return [(text, words, links, hints[i]) for text, words, links, i in blocks]


def learn_tree(rows: list[tuple[float, ...]]):
    """A decision tree over rows of features and a last column of 0 or 1.

    A leaf is the more frequent label; an inner node is ``(feature, limit, at_most, above)``, split
    where the labels of both sides mix least.
    """
    labels = [row[-1] for row in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def mixed(part: list[tuple[float, ...]]) -> float:
        ones = sum(row[-1] for row in part)
        return ones * (len(part) - ones) / len(part)

    best = None
    for k in range(len(rows[0]) - 1):
        values = sorted({row[k] for row in rows})
        for a, b in zip(values, values[1:]):
            limit = (a + b) / 2
            sides = [r for r in rows if r[k] <= limit], [r for r in rows if r[k] > limit]
            cost = mixed(sides[0]) + mixed(sides[1])
            if best is None or cost < best[0]:
                best = cost, k, limit, sides
    if best is None:
        return max(set(labels), key=labels.count)
    return best[1], best[2], learn_tree(best[3][0]), learn_tree(best[3][1])


def _decide(tree, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return bool(tree)


def main_text(page: str | None, tree) -> str:
    """The page's article text, one line per block."""
    blocks = text_blocks(page)
    figures = [(0, 0.0), *((words, links) for _, words, links, _ in blocks), (0, 0.0)]
    return "\n".join(
        text
        for i, (text, _, _, hint) in enumerate(blocks)
        if _decide(tree, (*figures[i + 1], *figures[i], *figures[i + 2], hint))
    )


def extract_texts(pages: DataFrame, labelled_blocks: str = LABELLED_BLOCKS) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``labelled_blocks`` holds the table that the tree learns from, a row of features and label per
    line. A null or empty page, and a page without article text, has an empty text. Repeated rows each
    keep their row, other columns are not read, and an empty table gives an empty result.
    """
    tree = learn_tree([tuple(map(float, line.split())) for line in labelled_blocks.strip().splitlines()])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(
        pages.select("page_id", "url", "html"), convert, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_texts(spark.read.parquet(f"{folder}/pages.parquet"))
