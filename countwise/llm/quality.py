"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Each text is measured (words, symbols, repeated lines and passages, words said twice in a row).  For every
language and source, mergeable quantile sketches of the measures give an upper fence: the
upper quartile plus a multiple of the spread between the quartiles.  Fences are joined back
to the texts, and a text beyond one of them is rejected, together with texts that fail two
rules that hold everywhere (too few words, too much repetition).

The fence of a language and source is blended with that of its language, and this one with that of the
whole corpus: the fewer texts a group has, the more the wider group counts.  Null and empty languages or sources form one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from countwise.llm.words import IS_SPACE, RunningHash, byte_table, find_words, mix, slices, sum_by_text
from countwise.session import checkpoint_root

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters"]
MEASURED = StructType([StructField(name, LongType()) for name in MEASURES])
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: The wider group's fence counts like this many texts of the group's own.
WIDER_TEXTS = 200
#: Fence: upper quartile + SPREADS * max(quartile distance, the rate's least distance).
SPREADS = 4.0
RATES = {"symbol_rate": 0.06, "word_length": 1.0, "dup_line_rate": 0.2, "repeat_rate": 0.05, "stutter_rate": 0.1}
#: A fences table of up to this many rows (some 100 bytes each) may be broadcast.
BROADCAST_GROUPS = 50_000

_IS_SYMBOL = byte_table(b"#*$%&|<>")


def _own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that differ between texts."""
    return mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _slice_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = find_words(data, offsets)
    hashing = RunningHash(data)
    in_word = ~IS_SPACE[data]
    characters = sum_by_text(in_word & ((data & 0xC0) != 0x80), offsets)
    symbols = sum_by_text(_IS_SYMBOL[data], offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    line_text = np.repeat(np.arange(len(offsets) - 1),
                          np.diff(np.searchsorted(breaks, offsets)) + 1)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    line_text = line_text[filled]
    lines = np.bincount(line_text, minlength=len(offsets) - 1)
    _, kept = np.unique(_own(hashing.of(starts[filled], ends[filled]), line_text), return_index=True)
    repeated = lines - np.bincount(line_text[kept], minlength=len(offsets) - 1)

    hashes = hashing.of(words.start, words.end)
    stutters = np.zeros(len(hashes), bool)
    stutters[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    at, windows = words.windows(hashes, WINDOW)
    windows = _own(windows, words.text[at])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + WINDOW, -1)
    covered = sum_by_text(np.cumsum(cover[:-1]) > 0, words.first)
    return [words.counts, characters, symbols, lines, repeated, covered, sum_by_text(stutters, words.first)]


@F.arrow_udf(MEASURED)
def measure(texts: pa.Array) -> pa.Array:
    """The measures of each text; zeros for a null or empty one."""
    parts = [_slice_measures(data, offsets) for _, _, data, offsets in slices(texts)]
    columns = [np.concatenate(column) if parts else [] for column in (zip(*parts) if parts else [[]] * len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=MEASURES)


def _rates(m: str) -> dict:
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    lines = F.greatest(F.col(f"{m}.n_lines"), F.lit(1))
    return {
        "symbol_rate": F.col(f"{m}.n_symbols") / words,
        "word_length": F.col(f"{m}.word_chars") / words,
        "dup_line_rate": F.col(f"{m}.n_dup_lines") / lines,
        "repeat_rate": F.col(f"{m}.n_repeat_words") / words,
        "stutter_rate": F.col(f"{m}.n_stutters") / words,
    }


def _group(name: str):
    return F.coalesce(F.col(name), F.lit(""))


def fences(documents: DataFrame, accuracy: int = 1000) -> DataFrame:
    """One row per language and source (group_lang, group_source) with a fence per rate."""
    rates = documents.select(_group("lang").alias("group_lang"), _group("source").alias("group_source"),
                             measure("text").alias("m")).where(f"m.n_words >= {MIN_WORDS}")
    rates = rates.select("group_lang", "group_source", *[c.alias(name) for name, c in _rates("m").items()])
    sketched = [F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), F.lit(accuracy)).alias(name)
                for name in RATES]
    levels = rates.rollup("group_lang", "group_source").agg(
        F.grouping_id().alias("level"), F.count("*").alias("n"), *sketched)
    limits = F.struct(*[(F.col(name)[1] + SPREADS * F.greatest(F.col(name)[1] - F.col(name)[0], F.lit(least)))
                        .alias(name) for name, least in RATES.items()])
    checkpoint_root(documents.sparkSession)
    levels = levels.select("group_lang", "group_source", "level", "n", limits.alias("limits")).checkpoint()
    own = levels.where("level = 0").select("group_lang", "group_source", "n", F.col("limits").alias("own"))
    by_lang = levels.where("level = 1").select("group_lang", F.col("n").alias("n_lang"), F.col("limits").alias("by_lang"))
    overall = levels.where("level = 3").select(F.col("limits").alias("overall"))

    def blended(n: str, own: Column, wider: Column) -> Column:
        return (F.col(n) * own + WIDER_TEXTS * wider) / (F.col(n) + WIDER_TEXTS)
    limits = F.struct(*[blended("n", F.col("own")[name], blended("n_lang", F.col("by_lang")[name], F.col("overall")[name]))
                        .alias(name) for name in RATES])
    return (own.join(by_lang, "group_lang").join(F.broadcast(overall))
            .select("group_lang", "group_source", limits.alias("limits")))


def judge(documents: DataFrame) -> DataFrame:
    """Every document with ``m`` (its measures), ``base_failed`` and ``kept``.

    Documents need text, lang and source; other columns pass through, unless they carry one
    of the added names, which are replaced.  A null text has zero words and fails.
    """
    documents = documents.drop("m", "base_failed", "kept", "limits", "group_lang", "group_source")
    limits = fences(documents).checkpoint()
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    measured = documents.withColumns({"m": measure("text"), "group_lang": _group("lang"),
                                      "group_source": _group("source")})
    failed = ((F.col("m.n_words") < MIN_WORDS)
              | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words")))
    within = F.lit(True)
    for name, rate in _rates("m").items():
        within = within & (rate <= F.coalesce(F.col(f"limits.{name}"), rate))
    joined = measured.join(limits, ["group_lang", "group_source"], "left")
    return (joined.withColumns({"base_failed": failed, "kept": ~failed & within})
            .drop("limits", "group_lang", "group_source"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns, whatever these are called."""
    judged = judge(documents.select("text", "lang", "source", F.struct("*").alias("document")))
    return judged.where("kept").select("document.*")
