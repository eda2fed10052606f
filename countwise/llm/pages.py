"""The main text of web pages.

A page's mark-up says which text belongs to the article and which to menus, footers, adverts and
the like.  The site then tells which text is boilerplate: the word streams of the host's pages are
joined and their suffixes sorted, and long runs that recur on another page stand next to each other.

* Where pages mark an article, the streams hold what stands beside it.  Blocks inside articles that
  runs of these cover are boilerplate as well if most of the site's articles have them, such as a
  notice put between two paragraphs.  Other repeats are none: articles quote each other.
* Where pages mark no article, the streams hold all that may belong to one.  Blocks that repeated
  runs cover are boilerplate, and the unique ones are the article.

Suffixes are sorted by their first RUN words, which is enough: a longer repeat is a chain of such
runs and covers the same words.  The pages of a large host are dealt over several suffix arrays,
whose runs are added up, so it is never gathered in one place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from countwise.llm.tables import sized, written
from countwise.llm.words import find_words, slices

#: Words of a run, and the number of different pages that make it boilerplate.
RUN, PAGES = 8, 2
#: Characters of one suffix array, about; a host with more text has several.
PART = 8_000_000

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: The rest of a tag: a > ends it unless it stands in a quoted value.
_REST = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "source", "area", "base", "col", "embed", "track", "wbr"}
_ASIDE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head", "fieldset"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr img".split())
#: Words of a class, id or role that mark text beside the article.
_BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|"
                     r"footer|masthead|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|respond|share|sharing|"
                     r"sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_ARTICLE = re.compile(r"(?:^|\s)(?:main|article|articleBody)(?:$|\s)")
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}


def tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Each tag and comment: where it starts and ends, "/" for a closing tag, the name in lower case
    (empty for a comment) and its attributes.  The content of elements that hold no text belongs to their tag.

    The scan never goes back, so broken pages take no longer: once a quote isn't closed before the
    end of the page, quotes don't count any more.
    """
    at, quotes, last = 0, True, html.rfind(">")
    while 0 <= (start := html.find("<", at)) < last:
        if html.startswith(("<!", "<?"), start):
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            at = len(html) if end < 0 else end + (3 if comment else 1)
            yield start, at, "", "", ""
            continue
        tag = _TAG.match(html, start)
        if not tag:
            at = start + 1
            continue
        rest = _REST.match(html, tag.end()) if quotes else None
        quotes = rest is not None
        end = rest.end() if rest else html.find(">", tag.end()) + 1
        name, attributes, at = tag[2].lower(), html[tag.end():end - 1], end
        if name in _RAW and not tag[1] and not attributes.endswith("/"):
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = (html.find(">", close.end()) + 1 if close else 0) or len(html)
        yield start, at, tag[1], name, attributes


def page_blocks(html: str) -> tuple[list[str], list[str]]:
    """A page's text blocks: of the article, and others that may belong to one."""
    return page_parts(html)[:2]


def page_parts(html: str) -> tuple[list[str], list[str], list[str]]:
    """A page's text blocks: of the article, others that may belong to one, and all but the article's.

    A name such as sidebar can also describe the layout of an element that holds the article.  So
    articles inside named elements count, but only those inside the fewest: the comments or
    related posts of a page are often articles as well, one element further in.  Likewise, the other
    blocks are those inside no more named elements than most of the page's unmarked text.  Menus,
    footers, forms and the like are in neither of these.
    """
    found: list[tuple[int, int, str]] = []
    # Open elements: tag, zone (0 article, 1 beside it by name, 2 not marked, 3 beside it by kind), names around it.
    stack: list[tuple[str, int, int]] = [("", 2, 0)]
    opened: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            found.append((*stack[-1][1:], block))
        text.clear()

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    at = 0
    for start, end, closing, tag, attributes in tags(html):
        text.append(html[at:start])
        at = end
        if not tag or tag in _RAW:
            continue
        named = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        words = " ".join(named.get(name, "") for name in ("class", "id", "role"))
        beside = tag not in ("html", "body") and bool(_BESIDE.search(words))
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        if tag in _INLINE and not (beside or hidden) and not opened[tag]:
            continue
        flush()
        if tag in _VOID:
            continue
        if closing:
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        if stack[-1][0] == "p" and tag not in _INLINE:
            close()
        if stack[-1][0] in _CLOSED_BY.get(tag, ()):
            close()
        _, zone, names = stack[-1]
        if zone != 3:
            names += beside
            if hidden or tag in _ASIDE or tag == "header" and zone == 2:
                zone = 3
            elif tag in ("article", "main") or not beside and _ARTICLE.search(
                    f"{named.get('role', '')} {named.get('itemprop', '')}"):
                zone = 0
            elif beside:
                zone = 1
        stack.append((tag, zone, names))
        opened[tag] += 1
    text.append(html[at:])
    flush()
    fewest = min((names for zone, names, _ in found if zone == 0), default=-1)
    letters: Counter[int] = Counter()
    for zone, names, block in found:
        letters[names] += len(block) * (zone in (1, 2))
    most = max(letters, key=lambda names: (letters[names], -names), default=0)
    return ([block for zone, names, block in found if zone == 0 and names == fewest],
            [block for zone, names, block in found if zone in (1, 2) and names <= most],
            [block for zone, names, block in found if zone or names != fewest])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (page_id, url, marked, blocks, beside): the blocks of the article and those beside it; for a page
    that marks no article, all that may belong to one."""
    for batch in batches:
        marked, blocks, beside = [], [], []
        for html in batch["html"]:
            article, others, rest = page_parts(html.as_py() or "")
            marked.append(bool(article))
            blocks.append(article or others)
            beside.append(rest if article else [])
        lists = [pa.array(column, pa.list_(pa.string())) for column in (blocks, beside)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(marked, pa.bool_()), *lists],
                                         names=["page_id", "url", "marked", "blocks", "beside"])


def _runs(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks' runs of RUN words (of a shorter block, all): block, first word, hash."""
    parts = []
    for row, _, data, offsets in slices(blocks):
        words = find_words(data, offsets)
        block, at, run = words.shingles(words.hashes(), RUN)
        parts.append((block + row, at - words.first[block], run))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, int),) * 3


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last run of every block that has RUN words: page, host, content, block, first, last."""
    for batch in batches:
        blocks = batch["blocks"]
        begins = blocks.offsets.to_numpy() - blocks.offsets[0].as_py()
        block, at, run = _runs(blocks.flatten())
        order = np.lexsort((at, block))
        block, run = block[order], run[order].astype(np.uint64).view(np.int64)
        new = np.diff(block, prepend=-1) != 0
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
        # A shorter block has one run.  Names and headings stand in menus by nature.
        long = first < last
        first, last = first[long], last[long]
        page = np.searchsorted(begins, block[first], "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*(batch[name].take(pa.array(page)) for name in ("page", "host", "content")),
             pa.array(block[first] - begins[page], pa.int64()), pa.array(run[first]), pa.array(run[last])],
            names=["page", "host", "content", "block", "first", "last"])


def suffix_ranks(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Each suffix's place in the order of their first RUN words; equal ones share a place.

    ``left`` is the number of words up to the end of the suffix's block, where it ends.  Ranks by one
    word give those by two, these by four, and so on.
    """
    rank, size = np.unique(words, return_inverse=True)[1] + 1, 1
    while size < RUN:
        step = min(size, RUN - size)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        after[left <= step] = 0
        rank, size = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1, size + step
    return rank


def _site_runs(host: tuple, pages: pa.Table) -> pa.Table:
    """Rows (host, run, pages) for the runs of some of a host's pages, which are all different."""
    blocks = pages["blocks"].combine_chunks()
    page_of = np.repeat(np.arange(len(blocks)), np.diff(blocks.offsets.to_numpy()))
    parts, first = [], 0
    for row, _, data, offsets in slices(blocks.flatten()):
        words = find_words(data, offsets)
        block, at, run = words.shingles(words.hashes(), RUN)
        left = words.first[words.text] + words.counts[words.text] - np.arange(len(words.text))
        parts.append((words.hashes(), left, page_of[words.text + row], at + first, run))
        first += len(words.text)
    if not first:
        return pa.table({"host": pa.array([], pa.string()), "run": pa.array([], pa.int64()), "pages": pa.array([], pa.int64())})
    hashes, left, page, at, run = map(np.concatenate, zip(*parts))
    rank = suffix_ranks(hashes, left)[at]
    order = np.lexsort((page[at], rank))
    new_run = np.diff(rank[order], prepend=-1) != 0
    new_page = new_run | (np.diff(page[at][order], prepend=-1) != 0)
    starts = np.flatnonzero(new_run)
    return pa.table({"host": pa.array([host[0].as_py()] * len(starts), pa.string()),
                     "run": run[order][starts].astype(np.uint64).view(np.int64),
                     "pages": np.add.reduceat(new_page.astype(np.int64), starts)})


def _block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, host, blocks in zip(batch["page"], batch["host"], batch["blocks"]):
            block, _, run = _runs(blocks.values)
            yield pa.RecordBatch.from_pydict({
                "page": pa.array([page.as_py()] * len(block), pa.int64()),
                "host": pa.array([host.as_py()] * len(block), pa.string()), "block": block.astype(np.int64),
                "run": run.astype(np.uint64).view(np.int64)})


def _repeated(pages: DataFrame) -> DataFrame:
    """The runs that stand on PAGES or more different pages of a host: host, run, pages.  ``pages``: host, content, blocks.

    Copies of a page, which have the same ``content``, count once.
    """
    different = pages.dropDuplicates(["host", "content"])
    parts = different.groupBy("host").agg(F.ceil(F.sum(F.length(F.array_join("blocks", " ")) + 1) / PART).alias("parts"))
    return (different.join(parts, "host").select("host", F.pmod("content", "parts").alias("part"), "blocks")
            .groupBy("host", "part").applyInArrow(_site_runs, "host string, run long, pages long")
            .groupBy("host", "run").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= PAGES))


def _covered(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """The blocks (page, block) of which most runs are repeated.  ``pages``: page, host, blocks."""
    return (pages.select("page", "host", "blocks").mapInArrow(_block_runs, "page long, host string, block long, run long")
            .join(repeated.withColumn("again", F.lit(1)), ["host", "run"], "left")
            .groupBy("page", "block").agg(F.avg(F.coalesce("again", F.lit(0))).alias("share"))
            .where("share > 0.5").select("page", "block"))


def _notices(marked: DataFrame) -> DataFrame:
    """The blocks (page, block) inside articles that repeat what the site's pages have beside theirs.

    Such a block starts and ends with a repeated run, which few blocks do, and only those are read as a
    whole.  It stands in most of the site's articles, and in PAGES at least: adverts and lists beside articles
    also show titles and lines of single ones.
    """
    repeated = written(_repeated(marked.where("size(beside) > 0").select("host", "content", F.col("beside").alias("blocks"))),
                       "site-runs")
    ends = marked.select("page", "host", "content", "blocks").mapInArrow(
        _ends, "page long, host string, content long, block long, first long, last long")
    for end in ("first", "last"):
        ends = ends.join(repeated.select("host", F.col("run").alias(end)), ["host", end], "left_semi")
    ends = written(ends, "notice-ends")
    several = (ends.groupBy("host", "first", "last").agg(F.count_distinct("content").alias("articles"))
               .join(marked.groupBy("host").agg(F.count_distinct("content").alias("all")), "host")
               .where((F.col("articles") >= PAGES) & (2 * F.col("articles") > F.col("all"))))
    found = ends.join(several, ["host", "first", "last"], "left_semi").select("page", "block")
    read = marked.join(sized(found.select("page").distinct(), "pages-with-notices"), "page", "left_semi")
    return _covered(read, repeated).join(found, ["page", "block"], "left_semi")


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (blocks joined by line breaks) and n_chars.

    White space inside a block becomes one space, character references are decoded, and a line
    break element ends a block.  A null or empty page has an empty text; pages without a host in their
    url form one site.  A page that has no block of its own keeps them all, since it is rather a copy than
    nothing but boilerplate.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/]+://([^/?#]+)", 1), F.lit("")))
    lists = ArrayType(StringType())
    read = written(pages.select("page_id", "url", "html").mapInArrow(
        _read, pages.select("page_id", "url").schema.add("marked", "boolean").add("blocks", lists).add("beside", lists))
        .withColumns({"host": host, "content": F.xxhash64("blocks"), "page": F.monotonically_increasing_id()}), "page-blocks")
    unmarked = read.where("NOT marked AND size(blocks) > 0")
    alike = _covered(unmarked, _repeated(unmarked.select("host", "content", "blocks")))
    boilerplate = sized(alike.unionByName(_notices(read.where("marked")))
                        .groupBy("page").agg(F.collect_set("block").alias("boilerplate")), "boilerplate")
    own = F.filter("blocks", lambda _, at: ~F.array_contains("boilerplate", at.cast("long")))
    kept = F.when(F.col("boilerplate").isNotNull() & (F.size(own) > 0), own).otherwise(F.col("blocks"))
    return (read.join(boilerplate, "page", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
