"""Main text of web pages by deducing each host's page template.

The tokens of a page are its containers (``article``, ``div.post``, ...), named by their
path, and the texts in them. Tokens that occur equally often on the same pages of a host
share an occurrence vector and form one equivalence class. Classes that span most pages of
the host make up its template, nested by path. A text in the class of its own container
stands wherever the container does, so it belongs to the template: menus, notices and
other fixed text. A container whose texts are in other classes is a slot that pages fill.
If the template has an article or main element, that is the slot whose text is taken from
every page. Otherwise it is all slots together.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.arrays import slices
from paddock.llm.lookups import look_up
from paddock.llm.tables import read_table, stored

#: Share of a host's pages that the classes of its template span.
TEMPLATE_SHARE = 0.5
#: Pages whose text is fixed to this share or more are copies of one page, not filled templates.
COPIES = 0.8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
LABEL = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table figure details dialog".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong"
                   " sub sup time tt u var wbr".split())
OUTSIDE = frozenset("nav footer aside form dialog".split())
#: Containers that hold the text of a page, whatever their labels say.
MAIN = frozenset("body main article".split())
SIDE = (r"(?:ads?|advert(?:s|isements?|ising)?|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menus?|modal"
        r"|nav|navbar|navigation|newsletter|notices?|popup|promos?|promotions?|related|replies|search|share|sharing|sidebar|social"
        r"|sponsor(?:s|ed)?|subscribe|widgets?)")
#: Names of side blocks: one of the words above, alone or with words that say where it belongs or what kind of box it is.
#: Other compounds, such as has-sidebar or comments-open, describe a page that has such a block.
SIDE_MATTER = re.compile(
    rf"(?:(?:site|page|post|entry|article|main|primary|secondary|global|top|bottom|header|mobile)[-_]+)*{SIDE}(?:[-_]+(?:{SIDE}|area"
    r"|bar|block|body|box|buttons?|container|(?<!sidebar.)content|form|icons?|inner|items?|links?|list|panel|posts?|articles|primary"
    r"|secondary|section|signup|slot|text|title|unit|wrap|wrapper|x))*[-_]*", re.I)


@lru_cache(maxsize=50_000)
def _step(tag: str, attributes: str) -> str:
    """A container's name in paths, with its class, id and role; digits are left out."""
    labels = " ".join(a or b or c for _, a, b, c in LABEL.findall(attributes))
    return tag + ("." + re.sub(r"\d+|/", "", " ".join(labels.split())) if labels else "")


@lru_cache(maxsize=50_000)
def is_side_matter(path: str) -> bool:
    """Whether a path leads into menus, notices, adverts, forms, comments and the like."""
    inside = False
    for step in path.split("/"):
        tag, _, labels = step.partition(".")
        if tag in OUTSIDE or (tag == "header" and not inside):
            return True
        if tag not in MAIN and any(map(SIDE_MATTER.fullmatch, labels.split())):
            return True
        inside |= tag in ("article", "main")
    return False


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of every block of a page in order, and (path, "") where a container opens."""
    stack, path, text = [], "", []
    for found in TOKEN.finditer(page):
        _, closing, tag, attributes, words = found.groups()
        if words is not None:
            text.append(words)
            continue
        tag = (tag or "").lower()
        if not tag or tag in INLINE:
            continue
        if text:
            yield path, " ".join(html.unescape("".join(text)).split())
            text = []
        if tag in CONTAINERS:
            if not closing:
                stack.append((tag, path))
                path = f"{path}/{_step(tag, attributes)}" if path else _step(tag, attributes)
                yield path, ""
            elif any(t == tag for t, _ in stack):
                while True:
                    top, path = stack.pop()
                    if top == tag:
                        break
    if text:
        yield path, " ".join(html.unescape("".join(text)).split())


def article_slot(template: dict[str, int]) -> str:
    """The path of the template's article or main element, the outermost if they are nested; "" if it has none.

    ``template`` has the characters directly in each container. Of several such elements the one with most text counts.
    """
    paths = [p for p in template if not is_side_matter(p)]
    named = [p for p in paths if re.search(r"(?:^|/)(?:article|main)(?:\.[^/]*)?$", p)]
    inside = lambda top: sum(template[p] for p in paths if p == top or p.startswith(top + "/"))
    return max(named, key=lambda p: (inside(p), -p.count("/"), p), default="")


def text_key(text: str) -> int:
    """A 64-bit hash of a text, never 0."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) or 1


def fixed_texts(template: list[Mapping]) -> frozenset[tuple[str, int]]:
    """The texts of a template as (path, text_key), none if the host's pages are copies of one another.

    ``template`` has for each container its path, the characters directly in it on all pages, and
    how many of these are fixed, with the keys of these texts.
    """
    own = [t for t in template if not is_side_matter(t["path"])]
    if sum(t["fixed_chars"] for t in own) >= COPIES * sum(t["chars"] for t in own):
        return frozenset()
    return frozenset((t["path"], key) for t in own for key in t["fixed"])


def main_text(page: str, slot: str, fixed: frozenset[tuple[str, int]] = frozenset()) -> str:
    """The text in the slot; without one, or on a page that lacks it, all text that is neither side matter nor fixed."""
    found = [(path, text) for path, text in blocks(page) if not is_side_matter(path)]
    if slot and any(path == slot for path, _ in found):
        found = [(path, text) for path, text in found if path == slot or path.startswith(slot + "/")]
    elif fixed:
        found = [(path, text) for path, text in found if text and (path, text_key(text)) not in fixed]
    return " ".join(text for _, text in found if text)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token (a container, or a text in it): pages, characters, and a hash of how often each page holds it."""
    for batch in batches:
        found: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "key", "html"))):
            counts, chars = Counter([("", 0)]), Counter()
            for path, text in blocks(page):
                token = (path, text_key(text) if text else 0)
                counts[token] += 1
                chars[token] += len(text)
            for (path, text), count in counts.items():
                entry = found[host, path, text]
                entry[0] += 1
                entry[1] += chars[path, text]
                entry[2] ^= crc32(f"{key} {count}".encode()) << 31 | crc32(f"{count} {key}".encode()) >> 1
        keys, values = list(found), list(found.values())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in keys], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            + [pa.array([v[i] for v in values], pa.int64()) for i in (0, 1, 2)],
            names=["host", "path", "text", "pages", "chars", "vector"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the containers of each host's template, with their characters and fixed texts (see ``fixed_texts``).

    Texts are combined per container and vector before classes are formed, so that a host
    contributes one row per class and container, whatever the number of its pages.
    """
    tokens = pages.mapInArrow(_vectors, "host string, path string, text long, pages long, chars long, vector long").groupBy(
        "host", "path", "text").agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.bit_xor("vector").alias("vector"))
    tokens = stored(tokens, "page-tokens")
    # The empty path stands on every page of a host.
    total = tokens.where("path = '' and text = 0").select("host", F.col("pages").alias("all_pages"))
    containers = tokens.where("text = 0 and path <> ''").join(total, "host").where(
        (F.col("pages") > 1) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))).select("host", "path", "pages", "vector")
    texts = tokens.where("text <> 0")
    chars = texts.groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    fixed = texts.where("pages > 1").join(containers, ["host", "path", "pages", "vector"], "left_semi").groupBy("host", "path").agg(
        F.sum("chars").alias("fixed_chars"), F.array_sort(F.collect_list("text")).alias("fixed"))
    members = containers.join(chars, ["host", "path"], "left").join(fixed, ["host", "path"], "left")
    return members.groupBy("host").agg(F.array_sort(F.collect_list(F.struct(
        "path", F.coalesce("chars", F.lit(0)).alias("chars"), F.coalesce("fixed_chars", F.lit(0)).alias("fixed_chars"),
        F.coalesce("fixed", F.array().cast("array<long>")).alias("fixed")))).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url and ``text``, the page's article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments
    are left out, and on hosts without article elements the fixed texts of the template. White
    space inside a block becomes one space, and blocks are joined by one space. A null
    or empty page has an empty text; pages without a host in their url share one
    template. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = host_templates(rows.select("host", F.xxhash64("page_id", "url").alias("key"), "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, tuple[str, frozenset[tuple[str, int]]]] = {}
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                for name, template, page in zip(*(part.column(c) for c in ("host", "template", "html"))):
                    name = name.as_py()
                    if name not in slots:
                        found = template.as_py() or []
                        slots[name] = article_slot({t["path"]: t["chars"] for t in found}), fixed_texts(found)
                    texts.append(main_text(page.as_py(), *slots[name]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Pages of large hosts, a few thousand at most, stay where they are and meet a broadcast of the templates.
    return look_up(rows, stored(templates, "templates"), "host").select("page_id", "url", "host", "html", "template").mapInArrow(
        extract, rows.select("page_id", "url").schema.add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every row of ``pages`` and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
