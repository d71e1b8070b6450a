"""Main text of web pages by shallow text features and a small decision tree.

A page is cut into flat blocks of text.  Each block is described by its own and its neighbours'
word count and link density (Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using
shallow text features", WSDM 2010), and by whether it stands inside an article or inside page
furniture such as a menu.  A decision tree, trained on a small table of labelled blocks, tells
which blocks are main text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import text_slices
from larder.tables import load

#: Labelled pages, made up for training: one per line, its blocks in order.  A block is written as
#: place, words, linked words and "+" if it is main text.  Places: a article, f page furniture, b neither.
LABELLED_PAGES = """
f6/6 f14/0 a9/0+ a1/0+ a38/0+ a5/0+ a120/2+ a2/0+ f12/1
f1/1 f1/1 f1/1 f11/0 a7/0+ a22/0+ f9/0 a64/5+ a1/0+ a16/0+ f30/3 f8/0
f2/2 f40/0 a12/12+ a3/0+ a8/8+ a75/10+ f25/0 f60/0 f5/2
b4/0 b12/12 a6/0+ a210/4+ a18/0+ b9/9 b14/0 b55/0
b3/3 b60/2 a1/0+ a2/0+ a4/1+ b31/0 b1/1
f5/5 a350/12+ a1/1+ f18/0 f22/11 b7/0
b1/1 b2/2 b6/0+ b45/1+ b80/3+ b12/0+ b66/0+ b2/2 b5/4 b9/0
b3/3 b4/4 b2/2 b31/0+ b28/2+ b110/0+ b14/14 b11/10 b6/0
f7/7 b8/0+ b52/0+ b33/4+ b9/0+ b71/0+ f44/0 f16/0 b3/3
f3/0 b5/5 b25/24 b95/0+ b18/0+ b40/1+ b20/19 b4/0
f90/0 f35/0 a5/0+ a15/15+ a27/0+ f70/0 f120/0 f33/33
"""

#: Elements whose text belongs to the text around them.
INLINE = {*"a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
          "strong sub sup time tt u var wbr".split()}
VOID = {*"area base br col embed hr img input link meta source track wbr".split()}
FURNITURE = {*"head nav footer aside form button select dialog menu".split()}
ROLES = {*"navigation banner contentinfo complementary search dialog alertdialog alert".split()}
_ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main)(?:$|[\s_-])", re.I)
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|cookies?|consent|"
    r"notice|gdpr|popup|modal|newsletter|subscribe|signup|login|share|social|related|recommend\w*|comments?|disqus|replies|respond|"
    r"toolbar|pager|pagination|copyright|hidden)(?:$|[\s_-])", re.I)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<skip>script|style|noscript|template|svg|textarea|iframe|object)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Names that tell how a wrapper is laid out, not what it is: has-sidebar, no-comments, overflow-hidden.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|no|not|with|without|overflow|backface)[_-]\S*", re.I)

FEATURES = ("article", "furniture", "page has article", "words", "link density",
            "words before", "link density before", "words after", "link density after")


def _place(tag: str, rest: str, article: bool) -> str | None:
    """What an element makes of the text in it: "a" article, "f" furniture, "w" furniture unless it wraps the article, None no change."""
    given = [(name.lower(), "".join(values)) for name, *values in _ATTRIBUTE.findall(rest)] if len(rest) > 5 else []
    if any(name == "hidden" for name, _ in given):
        return "f"
    if tag == "form":
        return "w"
    if tag in FURNITURE or (tag == "header" and not article):
        return "f"
    if tag in ("article", "main"):
        return "a"
    for name, value in given:
        if name == "role" and value.lower() in ROLES:
            return "f"
        if name in ("class", "id") and tag not in ("html", "body"):
            if _FURNITURE_NAME.search(_LAYOUT_NAME.sub("", value)):
                return "w"
            if tag in ("div", "section") and _ARTICLE_NAME.search(value):
                return "a"
    return None


def blocks(page: str) -> list[tuple[str, str, int, int]]:
    """(text, place, words, linked words) of every block of a page that has text, in order."""
    found, pieces, linked = [], [], []
    stack: list[tuple[str, str]] = []
    place, link, at, articles = "b", False, 0, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, "f" if place == "w" else place, text.count(" ") + 1, len(html.unescape(" ".join(linked)).split())))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if link:
                linked.append(text)

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link = not token["end"]
            continue
        flush()
        if token["end"]:
            if any(name == tag for name, _ in stack):
                while stack:
                    name, place = stack.pop()
                    if name == tag:
                        break
        elif tag not in VOID and not token["rest"].endswith("/>"):
            stack.append((tag, place))
            inner = _place(tag, token["rest"], place == "a") if place != "f" else None
            if place != "w":
                place = inner or place
            elif inner == "a" and (tag == "main" or (tag == "article" and not articles)):
                # What holds the main part or the first article is a wrapper; later articles in furniture are comments or teasers.
                for i, (name, outer) in enumerate(stack):
                    if outer == "w":
                        stack[i] = name, stack[i - 1][1]
                place = "a"
            elif inner == "f":
                place = "f"
            articles += tag == "article" and place == "a"
    add(page[at:])
    flush()
    return found


def features(pages: list[list[tuple[str, int, int]]]) -> np.ndarray:
    """A row of FEATURES for each block, given as (place, words, linked words), page after page."""
    rows = []
    for page in pages:
        article = any(place == "a" for place, _, _ in page)
        shape = [(0, 0.0), *((words, linked / max(words, 1)) for _, words, linked in page), (0, 0.0)]
        rows += [(place == "a", place == "f", article, *shape[i + 1], *shape[i], *shape[i + 2]) for i, (place, _, _) in enumerate(page)]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def train(spark: SparkSession, labelled_pages: str = LABELLED_PAGES) -> np.ndarray:
    """The nodes of a decision tree: (feature, threshold, node if not above, node if above, prediction).

    A leaf has the feature -1.
    """
    pages, labels = [], []
    for line in labelled_pages.split("\n"):
        written = [re.fullmatch(r"([abf])(\d+)/(\d+)(\+?)", block).groups() for block in line.split()]
        pages.append([(place, int(words), int(linked)) for place, words, linked, _ in written])
        labels += [float(bool(main)) for *_, main in written]
    table = spark.createDataFrame([(Vectors.dense(row), label) for row, label in zip(features(pages).tolist(), labels, strict=True)],
                                  ["features", "label"])
    root = DecisionTreeClassifier(maxDepth=5, seed=1).fit(table)._call_java("rootNode")
    nodes: list[tuple] = []

    def add(node) -> int:
        index = len(nodes)
        nodes.append((-1, 0.0, 0, 0, node.prediction()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[index] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return index

    add(root)
    return np.array(nodes)


def classify(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row of features for main text."""
    node = np.zeros(len(rows), int)
    while len(inner := np.flatnonzero(tree[node, 0] >= 0)):
        at = tree[node[inner]]
        above = rows[inner, at[:, 0].astype(int)] > at[:, 1]
        node[inner] = np.where(above, at[:, 3], at[:, 2])
    return tree[node, 4] > 0.5


def _extract(tree):
    def run(batches):
        for batch, pages in text_slices(batches, "html"):
            found = [blocks(page.decode()) for page in pages]
            main = iter(classify(tree.value, features([[b[1:] for b in page] for page in found])).tolist())
            texts = ["\n".join([text for text, *_ in page if next(main)]) for page in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])
    return run


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, address and ``text``, the main blocks joined by line breaks.

    White space within a block becomes single spaces, and character references are decoded.
    Null and empty pages, and pages without main text, give an empty text.  Broken markup is read
    as far as it goes: unclosed elements end with the page.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    tree = pages.sparkSession.sparkContext.broadcast(train(pages.sparkSession))
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "url")) + ", text string"
    return rows.mapInArrow(_extract(tree), schema).withColumnsRenamed({"id": id_col, "url": url_col})


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    return extract(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
