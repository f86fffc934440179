"""Main text of web pages, with each site's recurring parts removed.

What a site repeats shows by recurring: the subtrees of every page are hashed, by their text and by
their elements alone, and counted per host. Subtrees found on many pages of the host are left out of
its texts. So a menu is found even if its links change from page to page. Sites with few pages have
nothing to compare; there, parts that the markup itself names as menus, footers, adverts and so on
are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import WHITE_SPACE_RUN, filled
from daytally.session import new_workspace

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head button select textarea noscript template iframe object svg canvas".split())
#: Elements that are no part of the article.
LEFT_OUT = frozenset("nav header footer aside menu dialog".split())
#: Names in class, id or role that adverts have, links for sharing, and other parts beside the article.
ADVERTS = frozenset("ad ads advert advertisement banner promo sponsor sponsored".split())
SHARING = frozenset("share sharing social subscribe".split())
BESIDE = frozenset(
    "breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies dialog disqus footer header menu modal "
    "nav navbar navigation newsletter notice popup related search sidebar widget".split()
)
#: Words that only tell where a part stands: "comment-list" is named as "comments" is, "share-story" isn't.
PLACES = frozenset("area bar block bottom box container inner left links list main outer page right section site slot top wrap wrapper".split())
#: Elements that run on within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output picture q ruby rb rp rt s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
#: What may stand in the head; any other element or text ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The article's own words: a paragraph that recurs is not a template.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption article main body html".split())

_CELLS = frozenset("td th caption object template button".split())
_TABLE = frozenset(["table"])
_ENDS_PARAGRAPH = (
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre search section summary table ul"
).split()
#: Start tags that end open elements whose end tag may be missing: which ones, and within what.
#: Text formatting runs on in the block that follows a paragraph, so it keeps the paragraph open.
ENDED_BY = {name: (frozenset("p"), _CELLS | frozenset("a b big code em font i s small strike strong tt u".split())) for name in _ENDS_PARAGRAPH} | {
    "a": (frozenset("a"), _CELLS),
    "body": (frozenset(["head"]), frozenset()),
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "td": (frozenset(["td", "th"]), _TABLE),
    "th": (frozenset(["td", "th"]), _TABLE),
    "tr": (frozenset("tr td th caption colgroup".split()), _TABLE),
} | {name: (frozenset("thead tbody tfoot tr td th caption colgroup".split()), _TABLE) for name in ("thead", "tbody", "tfoot")}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MAIN_ROLE = re.compile(r"\brole\s*=\s*[\"']?main\b", re.IGNORECASE)
_SPACE = re.compile(WHITE_SPACE_RUN)


class Page(NamedTuple):
    text: str
    subtrees: set[int]
    article: int  # hash of the main part's text, the same for copies of an article


class _Element:
    """An open or closed element; its text is in the blocks from ``first`` to before ``end``."""

    __slots__ = ("name", "parent", "kind", "hidden", "out", "beside", "main", "first", "end", "parts", "shapes", "kinds", "inner", "keys")

    def __init__(self, name: str, parent: _Element | None, kind: str, first: int):
        self.name, self.parent, self.kind, self.first, self.end = name, parent, kind, first, first
        self.hidden = self.out = self.beside = self.main = False
        self.parts: list[bytes] = []  # texts and digests of what is in it
        self.shapes: dict[bytes, None] = {}  # digests of the elements in it, repeated ones once
        self.kinds: Counter[str] = Counter()
        self.inner = 0  # open inline elements of the same name within this one
        self.keys = (0, 0)  # hashes by text and by elements


def _named(attributes: str) -> tuple[str, set[str]]:
    """An element's classes and role as written, and the words of those names that may tell what part it is."""
    kind, telling = [], set()
    for attribute, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if attribute.lower() != "id":
            kind.append(value)
        for name in value.split():
            found = set(re.findall("[a-z0-9]+", name)) - PLACES
            if found <= ADVERTS | SHARING | BESIDE:
                telling |= found
    return " ".join(kind), telling


def _hash(*parts: bytes) -> bytes:
    return xxhash.xxh3_64_digest(b"\0".join(parts))


def _signed(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


def _main_part(elements: list[_Element], lengths: list[int]) -> _Element:
    """The innermost element with most of a page's text; of repeated siblings, what holds them all."""
    found = elements[-1]
    for element in reversed(elements[:-1]):
        if element.parent is found and 2 * (lengths[element.end] - lengths[element.first]) > lengths[-1]:
            if element.name in PROSE - {"html", "body"} or found.kinds[element.kind] > 1:
                break
            found = element
    return found


def _choose(blocks: list[str], elements: list[_Element], templates: Collection[int]) -> Page:
    """Leave out what is no part of the article; ``elements`` are in the order of their ends, the page last."""
    keep = bytearray(b"\1") * len(blocks)

    def drop(element: _Element) -> None:
        keep[element.first : element.end] = bytes(element.end - element.first)

    for element in elements:
        if element.out:
            drop(element)
    lengths = [0, *accumulate(len(text) * kept for text, kept in zip(blocks, keep))]
    mains = [e for e in elements if e.main and not e.parent.main and not e.out]
    part = mains or [_main_part(elements, lengths)]
    in_main = bytearray(len(blocks))
    for element in part:
        in_main[element.first : element.end] = b"\1" * (element.end - element.first)
    article = _hash(*(text.encode("utf-8", "surrogatepass") for text, kept, here in zip(blocks, keep, in_main) if kept and here))
    main_before = [0, *accumulate(in_main)]

    subtrees: set[int] = set()
    within = {id(element) for element in part}  # elements inside the main part, and that part itself
    for element in reversed(elements):
        inside = id(element.parent) in within
        if inside:
            within.add(id(element))
        if element.first == element.end or not inside and main_before[element.end] > main_before[element.first]:
            continue  # empty, or the main part lies in it
        by_text, by_elements = element.keys
        prose = element.name in PROSE
        keys = {by_text} if not prose or not mains or not inside else set()
        if not inside and not prose:
            keys.add(by_elements)
        subtrees |= keys
        if element.beside or not keys.isdisjoint(templates):
            drop(element)
    return Page(" ".join(text for text, kept, here in zip(blocks, keep, in_main) if kept and (here or not mains)), subtrees, _signed(article))


def read_page(html: str, templates: Collection[int] = ()) -> Page:
    """Text of a page's main part, and hashes of the subtrees that may belong to a template.

    The main part lies in ``article`` or ``main`` elements; without them it is the element that holds
    most of the page's text. Subtrees whose hash is in ``templates`` are left out, but never the main
    part itself; within it, only those that repeat their text count. Elements whose end tag is optional end
    where the next one starts; other unclosed elements end with their parent.
    """
    blocks: list[str] = []
    elements: list[_Element] = []
    run: list[str] = []
    root = _Element("", None, "", 0)
    stack = [root]
    opened: Counter[str] = Counter()  # names on the stack

    def close_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(run))).strip(" ") if run else ""
        run.clear()
        if text:
            blocks.append(text)
            stack[-1].parts.append(text.encode("utf-8", "surrogatepass"))

    def close_element() -> None:
        element = stack.pop()
        opened[element.name] -= 1
        element.end = len(blocks)
        if element.hidden or not element.parts:
            return
        name = element.name.encode("utf-8", "surrogatepass")
        by_text = _hash(name, *element.parts)
        by_elements = _hash(b"<", name, element.kind.encode("utf-8", "surrogatepass"), *element.shapes)
        element.keys = _signed(by_text), _signed(by_elements)
        stack[-1].parts.append(by_text)
        stack[-1].shapes[by_elements] = None
        elements.append(element)

    def close_ended(name: str) -> None:
        """Close the elements that the start of ``name`` ends."""
        ended, within = ENDED_BY.get(name, ((), ()))
        if not any(opened[other] for other in ended):
            return
        keep = len(stack)
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in within:
                break
            if stack[i].name in ended:
                keep = i
        while len(stack) > keep:
            close_element()

    def add_text(text: str) -> None:
        if stack[-1].name == "head" and not text.isspace():
            close_element()
        if not stack[-1].hidden:
            run.append(text)

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add_text(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if stack[-1].name == "head" and not token["end"] and name not in IN_HEAD:
            close_element()
        kind, telling = _named(token["attributes"]) if token["attributes"] and not token["end"] else ("", set())
        if name in INLINE:
            # Within a sentence only adverts are left out: its links belong to it, whatever they are called.
            in_sentence = any(not text.isspace() for text in run)
            plain = not token["end"] and (name in VOID or telling.isdisjoint(ADVERTS if in_sentence else ADVERTS | SHARING))
            if not opened[name]:
                if plain or token["end"]:
                    continue
            elif plain and name != "a" or token["end"]:
                same = next(element for element in reversed(stack) if element.name == name)
                if plain or same.inner:
                    same.inner += 1 if plain else -1
                    continue
        else:
            plain = False
        close_block()
        if token["end"]:
            if opened[name]:
                while stack[-1].name != name:
                    close_element()
                close_element()
            continue
        close_ended(name)
        if not plain and name not in VOID:
            parent = stack[-1]
            element = _Element(name, parent, f"{name} {kind}", len(blocks))
            main = name in ("article", "main") or bool(_MAIN_ROLE.search(token["attributes"]))
            whole = name in ("html", "body") or main and not parent.main
            element.main = parent.main or main
            element.hidden = parent.hidden or name in HIDDEN
            element.out = parent.out or name in LEFT_OUT or not whole and (not telling.isdisjoint(ADVERTS) or name in INLINE)
            element.beside = not whole and (name == "form" or bool(telling))
            parent.kinds[element.kind] += 1
            stack.append(element)
            opened[name] += 1
    if at < len(html):
        add_text(html[at:])
    close_block()
    while len(stack) > 1:
        close_element()
    root.end = len(blocks)
    return _choose(blocks, [*elements, root], templates)


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages = [read_page(html) for html in batch["html"]]
        yield batch.assign(article=[p.article for p in pages], subtree=[list(p.subtrees) for p in pages]).drop(columns="html")


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        templates = [() if found is None else set(found) for found in batch["templates"]]
        texts = [read_page(html, leave).text for html, leave in zip(batch["html"], templates)]
        yield batch.assign(text=texts)[["page_id", "url", "text"]].astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """Main text of web pages (page_id, url, html) as (page_id, url, text).

    A subtree is part of a host's template if pages with at least ``min_pages`` different articles, and a
    share of ``min_share`` of the host's articles, have it. So copies of an article count once, and what
    they have in common stays. Null html is empty and gives an empty text; pages with a null url form one
    host. Each row is treated alike, whether or not its id is repeated; further columns are ignored.
    """
    spark = pages.sparkSession
    folder = new_workspace(spark, "templates")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", filled(F.col("html")).alias("html"), host.alias("host"))
    parsed = keyed.select("host", "html").mapInPandas(_subtrees, "host string, article long, subtree array<long>")
    found = parsed.select("host", "article", F.explode_outer("subtree").alias("subtree")).distinct().checkpoint()
    sizes = found.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("n_articles"))
    many = F.col("n") >= F.lit(min_share) * F.col("n_articles")
    on_articles = found.groupBy("host", "subtree").agg(F.count("*").alias("n"))
    templates = on_articles.filter(F.col("n") >= min_pages).join(sizes, "host").filter(many)
    # Stored, so that Spark knows their size and leaves the pages where they are unless it is large.
    templates.groupBy("host").agg(F.collect_set("subtree").alias("templates")).write.parquet(f"{folder}/hosts")
    return (
        keyed.join(spark.read.parquet(f"{folder}/hosts"), "host", "left")
        .select("page_id", "url", "html", "templates")
        .mapInPandas(_texts, "page_id long, url string, text string")
    )
