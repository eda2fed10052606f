"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are read as templates: a number becomes one placeholder, a capitalised word inside a
sentence another, and a unit after a number a third; other words count without case or
punctuation.  Windows of a template are looked up among the benchmark's by hash, then joined.
A document is reported for an item when enough of the item's windows appear in it.  A window
doesn't count if it changes a name to another one than most of the copy does.  Numbers and units are
free to change, since two quantities can share a number by chance.

Windows that consist mostly of placeholders are looked up by their exact words.  An item shorter than a
window is one window as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import sized, written
from countwise.llm.words import byte_table, find_words, lower_case, slices

WINDOW = 8
#: Placeholders a window may hold; with more, too little of the wording is left to tell, and its
#: exact words count.
MOST_SLOTS = 4
#: Shorter items, such as "Yes" or "Not given", stand in any text and are never reported.  A short item is a
#: template if as many words of it aren't placeholders.
LEAST_WORDS = 4
#: Least share of an item's windows that a document must hold, or else so many words in a row unchanged.
LEAST_PERCENT, LONG_RUN = 50, 13
#: Benchmark windows looked up in one pass over the corpus (16 MB); more take further passes.
BLOCK = 1 << 21
UNITS = ("mm cm m km g kg mg t l ml s min h hr hrs mph kmh hz w kw v a c f inch inches foot feet yard yards mile "
         "miles meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms "
         "pound pounds ounce ounces ton tons liter liters litre litres gallon gallons second seconds minute minutes "
         "hour hours day days week weeks month months year years percent degree degrees dollar dollars cent cents "
         "euro euros").split()

_APART = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_DIGIT = byte_table(b"0123456789")
_STOP = byte_table(b".!?:\n")
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_EXACT = np.uint64(0x5851F42D4C957F2D)
_WINDOWS = "id long, at int, window long, size int, exact boolean, slots array<long>"


def _word_hashes(texts: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), _APART).hashes()


def templates(texts: pa.Array) -> Iterator[tuple]:
    """Per slice: first row, words, each word's own hash, its hash or placeholder, its value (odd for names
    only), which words are placeholders, the windows' first words and hashes, and which have few placeholders."""
    units = np.sort(_word_hashes(UNITS))
    for row, _, data, offsets in slices(texts):
        lower = lower_case(data)
        words = find_words(lower, offsets, _APART)
        own = words.hashes()
        if not len(own):
            continue
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        number = digits[words.end] - digits[words.start] == words.end - words.start
        inside = np.zeros(len(own), bool)
        inside[1:] = (words.text[1:] == words.text[:-1]) & (stops[words.start[1:]] == stops[words.end[:-1]])
        second = np.minimum(words.start + 1, len(data) - 1)
        name = inside & ((data[words.start] != lower[words.start])
                         | (data[words.start] == 0xC3) & (data[second] != lower[second]))
        unit = np.zeros(len(own), bool)
        unit[1:] = inside[1:] & number[:-1]
        unit &= units[np.minimum(np.searchsorted(units, own), len(units) - 1)] == own
        placed = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, own)))
        slot = number | unit | name
        at, windows = words.windows(placed, WINDOW)
        held = np.concatenate([[0], np.cumsum(slot)])
        few = held[np.minimum(at + WINDOW, len(slot))] - held[at] <= MOST_SLOTS
        values = own & ~np.uint64(1) | (placed == _NAME)
        yield row, words, own, placed, values, slot, at, windows, few


def _rows(ids: np.ndarray, words, at: np.ndarray, windows: np.ndarray, size: int, exact: bool, values: list) -> pa.RecordBatch:
    text = words.text[at]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[text], pa.int64()), pa.array((at - words.first[text]).astype(np.int32)),
         pa.array(windows.view(np.int64)), pa.array(np.full(len(at), size, np.int32)), pa.array(np.full(len(at), exact)),
         pa.array(values, pa.list_(pa.int64()))], names=["id", "at", "window", "size", "exact", "slots"])


def _held(values: np.ndarray, slot: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The values of each window's placeholders."""
    return [values[k: k + size][slot[k: k + size]].view(np.int64) for k in at]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the items once, as a template or by its exact words."""
    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False)
        for row, words, own, placed, values, slot, at, windows, few in templates(batch["text"]):
            yield _rows(ids[row:], words, at[few], windows[few], WINDOW, False, _held(values, slot, at[few], WINDOW))
            at, windows = words.windows(own, WINDOW)
            yield _rows(ids[row:], words, at[~few], windows[~few] ^ _EXACT, WINDOW, True, [[]] * int((~few).sum()))
            for size in range(LEAST_WORDS, WINDOW):
                whole = words.first[:-1][words.counts == size]
                slots = np.array([slot[k: k + size].sum() for k in whole], int)
                template = (slots > 0) & (size - slots >= LEAST_WORDS)
                for exact, hashes, chosen in ((False, placed, whole[template]), (True, own, whole[~template])):
                    at, windows = words.windows(hashes, size)
                    windows = windows[np.searchsorted(at, chosen)] ^ (_EXACT if exact else np.uint64(0))
                    yield _rows(ids[row:], words, chosen, windows, size, exact,
                                [[]] * len(chosen) if exact else _held(values, slot, chosen, size))


def _found_windows(wanted: np.ndarray, kinds: list[tuple[int, bool]]):
    """The texts' windows that are in ``wanted`` (sorted): templates of WINDOW words, and others of these
    ``kinds``, their numbers of words and whether they are exact."""
    def among(windows: np.ndarray) -> np.ndarray:
        return wanted[np.minimum(np.searchsorted(wanted, windows), len(wanted) - 1)] == windows

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for row, words, own, placed, values, slot, at, windows, few in templates(batch["text"]):
                hit = few & among(windows)
                yield _rows(ids[row:], words, at[hit], windows[hit], WINDOW, False, _held(values, slot, at[hit], WINDOW))
                for size, exact in kinds:
                    at, windows = words.windows(own if exact else placed, size)
                    windows = windows ^ (_EXACT if exact else np.uint64(0))
                    hit = np.flatnonzero(among(windows))
                    if size < WINDOW:
                        # A whole item: its first place in each text is enough.
                        order = hit[np.lexsort((at[hit], windows[hit], words.text[at[hit]]))]
                        new = np.ones(len(order), bool)
                        new[1:] = ((windows[order[1:]] != windows[order[:-1]])
                                   | (words.text[at[order[1:]]] != words.text[at[order[:-1]]]))
                        hit = order[new]
                    yield _rows(ids[row:], words, at[hit], windows[hit], size, exact,
                                [[]] * len(hit) if exact else _held(values, slot, at[hit], size))
    return scan


def leaks(documents: DataFrame, benchmark: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, covered_percent (of
    the item's windows) and changed (how many
    values differ from the benchmark's).

    An item is found by ``least_percent`` of its windows, or by LONG_RUN of its words in a row.  One
    with four to seven words is found wherever these stand in a row, with other values if at least four
    are no values; a shorter one is never found.  Null and empty texts, and rows without an id, find nothing.
    """
    items = (benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("id"), "text")
             .mapInArrow(_item_windows, _WINDOWS))
    items = written(items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "window", "size", "exact",
                                 F.col("slots").alias("item_slots")), "benchmark-windows")
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    kinds = sorted(map(tuple, items.where(F.col("exact") | (F.col("size") < WINDOW)).select("size", "exact").distinct().collect()))
    found, after = None, None
    while True:
        block = items.select("window").distinct().orderBy("window")
        block = block if after is None else block.where(F.col("window") > int(after))
        wanted = block.limit(BLOCK).toArrow()["window"].to_numpy()
        if not len(wanted) and found is not None:
            break
        after = wanted[-1] if len(wanted) else 0
        matched = (texts if len(wanted) else texts.limit(0)).mapInArrow(
            _found_windows(np.sort(wanted.view(np.uint64)), kinds), _WINDOWS).drop("size", "exact")
        found = matched if found is None else found.unionByName(matched)
        if len(wanted) < BLOCK:
            break
    # Windows of one copy keep their distance to the item's.
    copy = ["doc_id", "item_id", "apart"]
    met = written(found.join(items, "window").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("apart"), "item_at", "exact",
        F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("is")).alias("values")), "met-windows")
    renamed = met.select(*copy, "item_at", F.explode(F.filter("values", lambda v: (v["was"] != v["is"]) & (
        v["was"].bitwiseAND(F.lit(1)) == 1))).alias("v")).select(*copy, "item_at", "v.was", "v.is")
    usual = (renamed.groupBy(*copy, "was", "is").count()
             .groupBy(*copy, "was").agg(F.max(F.struct("count", "is"))["is"].alias("usual")))
    contradicting = renamed.join(usual, [*copy, "was"]).where(F.col("is") != F.col("usual")).select(*copy, "item_at")
    same = F.forall("values", lambda v: v["was"] == v["is"])
    copies = met.join(contradicting, [*copy, "item_at"], "left_anti").groupBy(*copy).agg(
        F.collect_set("item_at").alias("places"), F.collect_set(F.when(~F.col("exact"), F.col("item_at"))).alias("templates"),
        F.sort_array(F.collect_set(F.when(same, F.col("item_at")))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
    changed = F.size(F.filter("values", lambda v: v["was"] != v["is"]))
    more = LONG_RUN - WINDOW
    long_run = F.exists(F.transform("same", lambda at, k: F.get("same", k + more) == at + more), lambda x: F.coalesce(x, F.lit(False)))

    def number(places: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    pairs = copies.groupBy("doc_id", "item_id").agg(
        number("places").alias("windows"), number("templates").alias("templates"), F.max(changed).alias("changed"),
        F.bool_or(long_run).alias("long_run"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("all_windows"),
                                         F.count_if(~F.col("exact")).alias("all_templates"))
    # Exact windows can't be found once their values change, so templates alone may do.
    covered = F.floor(F.greatest(100 * F.col("windows") / F.col("all_windows"),
                                 F.try_divide(100 * F.col("templates"), F.col("all_templates"))))
    return (pairs.join(sizes, "item_id").where((covered >= least_percent) | F.col("long_run"))
            .select("doc_id", "item_id", covered.cast("int").alias("covered_percent"), "changed"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaked = leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(sized(leaked, "leaked"), "doc_id", "left_anti").select(*documents.columns)
