"""Lines that recur in a corpus, also with a few characters changed.

Equal lines are one text.  Two different texts are linked when at most EDITS single characters
have to be inserted, deleted or replaced.  A text is cut into EDITS + 1 segments; of a linked text
at least one must appear unchanged, close to its old place.  So every text looks up its own
substrings of the right length and place in an index of all segments, and only texts that meet
there are compared, with an edit distance that handles a band of the matrix as bits of one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.jaccard import near_duplicate_groups
from countwise.llm.tables import components, discard, free_name, sized, spread, written
from countwise.llm.words import RunningHash, mix

EDITS = 2
#: Shorter lines are linked with equal ones only: an edit changes too much of them.
LEAST_CHARACTERS = 32
#: Shorter lines that are removed as repeats: sentences.  Brackets, headings and list entries recur by nature.
_SENTENCE = r"^\s*(?:(?:\S+\s+){2,}\S*[.!?…]|\S{4,}[。！？])\s*$"
#: Rounds in which lines that meet are compared with one of them only.
LEADER_ROUNDS = 2
#: Characters, or pairs of texts, that are handled at once.
SLICE, PAIRS = 1 << 18, 4096

_ONE = np.uint64(1)
_LETTER_BITS = 24


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """Runs of lines, without white space around them: row, line, number in the text."""
    rows, lines, numbers, size = [], [], [], 0
    for row, text in enumerate(texts):
        for number, line in enumerate((text.as_py() or "").split("\n")):
            rows.append(row)
            lines.append(line.strip())
            numbers.append(number)
            size += len(line)
        if size >= SLICE:
            yield np.array(rows), lines, np.array(numbers)
            rows, lines, numbers, size = [], [], [], 0
    if rows:
        yield np.array(rows), lines, np.array(numbers)


class Texts:
    """Many texts as one run of code points."""

    def __init__(self, texts: list[str]):
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.size) - self.size
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.hashing = RunningHash(self.codes)

    def keys(self) -> np.ndarray:
        return self.hashing.of(self.start, self.start + self.size)

    def sketches(self) -> np.ndarray:
        """One word for each text: which letters, and which pairs of neighbours, occur an odd
        number of times.  One edit changes at most 2 bits of the first kind and 4 of the second."""
        codes = self.codes.astype(np.uint64)
        letters = _ONE << mix(codes) % np.uint64(_LETTER_BITS)
        pairs = np.zeros(len(codes) + 1, np.uint64)
        pairs[1:-1] = _ONE << np.uint64(_LETTER_BITS) + mix(codes[:-1] * np.uint64(1 << 21) + codes[1:]) % np.uint64(
            64 - _LETTER_BITS)
        pairs = np.bitwise_xor.accumulate(pairs)
        letters = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, np.uint64), letters]))
        end = self.start + self.size
        inside = np.maximum(end - 1, self.start)
        return (letters[end] ^ letters[self.start]) | (pairs[inside] ^ pairs[self.start])


def segment_keys(texts: Texts, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' entries in the segment index: text, key."""
    return _keys(texts, edits, 0, lambda number, start: (start, start), own=True)


def substring_keys(texts: Texts, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which each text finds linked texts that are as long or shorter, besides those of its own
    segments: text, key."""
    found = []
    for less in range(edits + 1):
        def places(number: int, start: np.ndarray, less: int = less) -> tuple[np.ndarray, np.ndarray]:
            # A segment moves by the edits before it, and by those after it seen from the end.
            after = edits - number
            return np.maximum(start - number, start + less - after), np.minimum(start + number, start + less + after)
        found.append(_keys(texts, edits, less, places))
    return tuple(map(np.concatenate, zip(*found)))


def _keys(texts: Texts, edits: int, less: int, places, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys of substrings for an index of texts shorter by ``less``.  ``own``: with the texts' own segments."""
    indexed = texts.size - less
    who, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for number in range(edits + 1):
        start, end = indexed * number // (edits + 1), indexed * (number + 1) // (edits + 1)
        first, last = places(number, start)
        for shift in range(int((last - first).max(initial=-1)) + 1):
            at = first + shift
            fits = np.flatnonzero((at <= last) & (at >= 0) & (at + end - start <= texts.size) & (own or less > 0 or at != start))
            begin = texts.start[fits] + at[fits]
            part = texts.hashing.of(begin, begin + (end - start)[fits])
            who.append(fits)
            keys.append(mix(part ^ mix(indexed[fits].astype(np.uint64) * np.uint64(64) + np.uint64(number))))
    return np.concatenate(who), np.concatenate(keys)


def within_edits(first: list[str], second: list[str], edits: int) -> np.ndarray:
    """Whether each pair of texts is at most ``edits`` edits apart.

    Bit-parallel edit distance over a diagonal band: one word holds the differences between the
    2 * edits + 1 neighbouring cells of a column, and all pairs advance by one column together.
    """
    swap = [len(a) < len(b) for a, b in zip(first, second)]
    long, short = Texts([b if s else a for a, b, s in zip(first, second, swap)]), \
        Texts([a if s else b for a, b, s in zip(first, second, swap)])
    result = long.size - short.size <= edits
    order = np.flatnonzero(result)
    order = order[np.argsort(-short.size[order], kind="stable")]
    rows, columns = long.size[order], short.size[order]
    one, top = np.uint64(1), np.uint64(2 * edits)
    # Bit d of a word is the cell of row (column - edits + d); the lowest row is the highest bit.
    up = np.full(len(order), ((1 << (edits + 1)) - 1) << edits, np.uint64)
    down = np.zeros(len(order), np.uint64)
    distance = np.full(len(order), edits, np.int64)
    for column in range(int(columns.max(initial=0))):
        alive = int(np.searchsorted(-columns, -column, "left"))
        letter = short.codes[short.start[order[:alive]] + column]
        equal = np.zeros(alive, np.uint64)
        for d in range(2 * edits + 1):
            row = column - edits + d
            if row >= 0:
                inside = np.flatnonzero(rows[:alive] > row)
                same = long.codes[long.start[order[inside]] + row] == letter[inside]
                equal[inside[same]] |= np.uint64(1 << d)
        vp, vn = up[:alive], down[:alive]
        diagonal = (((equal & vp) + vp) ^ vp) | equal | vn
        right_up, right_down = vn | ~(diagonal | vp), diagonal & vp
        # Down the band's lowest diagonal while it is inside the matrix, then along the last row.
        slant = column + edits < rows[:alive]
        last = np.clip(rows[:alive] - 1 - column + edits, 0, 2 * edits).astype(np.uint64)
        distance[:alive] += np.where(slant, 1 - ((diagonal >> top) & one).astype(np.int64),
                                     ((right_up >> last) & one).astype(np.int64)
                                     - ((right_down >> last) & one).astype(np.int64))
        moved = diagonal >> one
        up[:alive], down[:alive] = right_down | ~(moved | right_up), moved & right_up
    result[order] = distance <= edits
    return result


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line: turn, doc_id, text_hash, line_no, size and, unless it is blank, line."""
    for batch in batches:
        for rows, lines, numbers in _lines(batch["text"]):
            texts = Texts(lines)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name].take(pa.array(rows)) for name in ("turn", "doc_id", "text_hash")), pa.array(numbers),
                 pa.array(texts.size), pa.array(texts.keys().view(np.int64), mask=texts.size == 0)],
                names=["turn", "doc_id", "text_hash", "line_no", "size", "line"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, line, sketch, held): the keys under which each line looks for others, and whether it is held there."""
    for batch in batches:
        for _, lines, _ in _lines(batch["text"]):
            texts = Texts(list({line for line in lines if len(line) >= LEAST_CHARACTERS}))
            names, sketches = texts.keys(), texts.sketches()
            for held, find in ((True, segment_keys), (False, substring_keys)):
                who, keys = find(texts, EDITS)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column.view(np.int64)) for column in (keys, names[who], sketches[who])),
                     pa.array(np.full(len(who), held))], names=["key", "line", "sketch", "held"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, held (first) and line: one for each line, and only keys that hold a line and have another."""
    last, joined, holds = None, False, False
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
        key, line = rows["key"].to_numpy(), rows["line"].to_numpy()
        new = np.ones(len(rows), bool)
        new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
        rows, key = rows.filter(pa.array(new)), key[new]
        same = np.concatenate([[joined], key[1:] == key[:-1], [False]])
        held = rows["held"].to_numpy(zero_copy_only=False)
        if last is not None:
            held[0] = holds
        start = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(rows))))
        kept = (same[:-1] | same[1:]) & held[start]
        last, joined, holds = rows.slice(len(rows) - 1), bool(same[-2]), bool(held[start[-1]])
        yield rows.slice(0, len(rows) - 1).filter(pa.array(kept[:-1]))
    if joined and holds:
        yield last


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, lines, _ in _lines(batch["text"]):
            lines = list({line for line in lines if len(line) >= LEAST_CHARACTERS})
            yield pa.RecordBatch.from_arrays([pa.array(Texts(lines).keys().view(np.int64)), pa.array(lines, pa.string())],
                                             names=["line", "spelled"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, PAIRS):
            part = batch.slice(row, PAIRS)
            close = within_edits(part["first"].to_pylist(), part["second"].to_pylist(), EDITS)
            yield part.select(["a", "b"]).filter(pa.array(close))


def _linked(pairs: DataFrame, texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines that are within EDITS edits of each other."""
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    wanted = written(pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
                     .withColumnRenamed("a", "line"), "wanted-lines")
    # One document that holds each of these lines is enough to read their texts.
    where = sized(lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.min("doc_id").alias("doc_id"))
                  .select("doc_id").distinct(), "line-documents")
    spelled = written(texts.join(where, "doc_id", "left_semi").select("text").mapInArrow(_spelled, "line long, spelled string")
                      .join(wanted, "line", "left_semi").dropDuplicates(["line"]), "line-texts")
    both = (pairs.join(spelled.select(F.col("line").alias("a"), F.col("spelled").alias("first")), "a")
            .join(spelled.select(F.col("line").alias("b"), F.col("spelled").alias("second")), "b"))
    both = both.select("a", "b", "first", "second").repartition(spread(texts.sparkSession))
    found = written(both.mapInArrow(_compare, "a long, b long"), "line-links")
    discard(pairs, wanted, spelled)
    return found


def groups(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Groups of different lines that are linked by at most EDITS edits, over any number of links: node,
    component.  Lines without a link are left out.

    Where many lines meet under one key, each is first compared with one of them, a different one in
    each round; that joins most of a large group of variants.  Then all that meet and are still in
    different groups are compared, which finds every link that could join two groups.
    """
    # Most keys belong to one line alone.
    order = ["key", F.desc("held"), "line"]
    kept = written(texts.select("text").mapInArrow(_keyed, "key long, line long, sketch long, held boolean")
                   .repartition(spread(texts.sparkSession), "key").sortWithinPartitions(*order)
                   .mapInArrow(_shared, "key long, line long, sketch long, held boolean"), "shared-line-keys")
    differing = F.col("held.sketch").bitwiseXOR(F.col("sought.sketch"))
    letters = (1 << _LETTER_BITS) - 1
    alike = ((F.bit_count(differing.bitwiseAND(F.lit(letters))) <= 2 * EDITS)
             & (F.bit_count(differing.bitwiseAND(F.lit(~letters))) <= 4 * EDITS))
    pair = [F.col("held.line").alias("a"), F.col("sought.line").alias("b")]
    links, found = None, texts.sparkSession.createDataFrame([], "node long, component long")
    for number in range(LEADER_ROUNDS + 1):
        named = kept.join(found.withColumnRenamed("node", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
        one = named.where("held")
        if number < LEADER_ROUNDS:
            one = (one.groupBy("key").agg(F.min(F.struct(F.xxhash64("line", F.lit(number)).alias("turn"), "line", "sketch", "component"))
                                          .alias("first")).select("key", "first.*"))
        meeting = (F.col("held.key") == F.col("sought.key")) & (F.col("held.component") != F.col("sought.component")) & alike
        new = _linked(one.alias("held").join(named.alias("sought"), meeting).select(*pair), texts, lines)
        links = new if links is None else links.unionByName(new)
        found = components(links)
    discard(kept)
    return found


def line_classes(documents: DataFrame) -> DataFrame:
    """One row per line: doc_id, text_hash, line_no (from 0), size (characters without white space
    around the line), class_doc_id and class_line_no (the first line, by doc_id and line number,
    of those linked with it), n_texts (different texts in its class) and repeats (whether it isn't
    that first line).

    Lines under LEAST_CHARACTERS are in one class when they are equal.  Blank lines belong to no
    class: null, 0 and false.  A null text is one blank line.  Documents without a doc_id are left out; rows that repeat a document count as one.
    """
    return _classes(documents.where("doc_id IS NOT NULL").select(
        F.lit(0).alias("turn"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"))


def _classes(texts: DataFrame) -> DataFrame:
    """``line_classes`` of texts (turn, doc_id, text_hash, text), of which those with a lower turn come first."""
    lines = written(texts.mapInArrow(_index, "turn int, doc_id long, text_hash long, line_no long, size long, line long"), "lines")
    taking_part = lines.where("line IS NOT NULL")
    known = groups(texts, taking_part).withColumnRenamed("node", "line")
    # The first place of each text, then of each class.
    place = F.struct("turn", "doc_id", "line_no")
    firsts = (taking_part.groupBy("line").agg(F.min(place).alias("first")).join(known, "line", "left")
              .withColumn("component", F.coalesce("component", "line")))
    firsts = firsts.join(firsts.groupBy("component").agg(F.min("first").alias("class"), F.count("*").alias("n_texts")), "component")
    classed = lines.join(firsts.select("line", "class", "n_texts"), "line", "left")
    return classed.select("doc_id", "text_hash", "line_no", "size", F.col("class.doc_id").alias("class_doc_id"),
                          F.col("class.line_no").alias("class_line_no"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
                          F.coalesce(F.col("class") != place, F.lit(False)).alias("repeats"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that stand in an earlier one, or earlier in the same; of lines
    under LEAST_CHARACTERS, only sentences are removed.

    For a near duplicate of an earlier document, copy_of (null for all others) names the first document of its
    group, so that it can be removed even where that one lost lines.  Copies lose their repeated lines as well,
    but come after all other documents: no line is removed because only a copy has it, which may go as a whole.
    Documents without a doc_id come last.  n_chars, if there, follows the text.
    """
    text_hash, found, key = (free_name(documents, name) for name in ("text_hash", "flags", "key"))
    copies = sized(near_duplicate_groups(documents).where("doc_id <> component_id")
                   .groupBy("doc_id").agg(F.min("component_id").alias("copy_of")), "copies")
    marked = (documents.drop("copy_of").join(copies, "doc_id", "left").withColumn(text_hash, F.xxhash64("text"))
              .withColumn(key, F.coalesce(F.col("doc_id").cast("long"), text_hash)))
    turn = F.when(F.col("doc_id").isNull(), 2).when(F.col("copy_of").isNotNull(), 1).otherwise(0)
    flags = (_classes(marked.select(turn.alias("turn"), F.col(key).alias("doc_id"), F.col(text_hash).alias("text_hash"), "text"))
             .groupBy("doc_id", "text_hash")
             .agg(F.bool_or("repeats").alias("any"),
                  F.sort_array(F.collect_set(F.struct("line_no", "repeats", "size"))).alias("flags"))
             .where("any").select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash), F.col("flags").alias(found)))

    def removed(line: Column, flag: Column) -> Column:
        return flag["repeats"] & ((flag["size"] >= LEAST_CHARACTERS) | line.rlike(_SENTENCE))
    cut = F.zip_with(F.split("text", "\n", -1), found, lambda line, flag: F.when(~removed(line, flag), line))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.array_join(cut, "\n"))
    changed = marked.join(flags, [key, text_hash], "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast("long")))
    return changed.select(*documents.drop("copy_of").columns, "copy_of")
