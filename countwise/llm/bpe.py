"""Byte-pair encoding of texts, and decoding, with a vocabulary file of public form.

The vocabulary is one of lower-case words with word ends (``</w>``).  Frequent words of the
corpus (runs without white space) are encoded once and compiled into a lexicon that every task maps into memory; other
words are merged pair by pair, lowest rank first, which gives the same ids.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.lexicon import Lexicon, compile_lexicon
from countwise.llm.tables import spread, write_bytes
from countwise.session import new_work_dir

#: Words in the lexicon (some 15 MB), and words that a task keeps at hand.
LEXICON_WORDS, CACHED_WORDS = 1 << 19, 1 << 18
_WORD_END = "</w>"
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_NO_MERGE = 1 << 62
#: Up to this length, merging by looking at every pair is faster than a queue.
_SHORT = 40


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 characters for themselves, the
    other bytes in turn for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a vocabulary file's text (JSON, as the tokenizers library writes it)."""

    def __init__(self, text: str):
        content = json.loads(text)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [self.ids[a + b] for a, b in model["merges"]]
        rules = next(p for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(rules["pattern"]["Regex"])
        letters = _byte_letters()
        self.letters = [self.ids[letter] for letter in letters]
        self.last_letters = [self.ids[letter + _WORD_END] for letter in letters]

    @cached_property
    def tokens(self) -> list[str]:
        tokens = [""] * (max(*self.ids.values(), *self.special.values()) + 1)
        for token, number in [*self.ids.items(), *self.special.items()]:
            tokens[number] = token
        return tokens

    @cached_property
    def specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def split(self, text: str) -> list[str]:
        """A text without special tokens, normalised and cut at white space, which no token spans."""
        if not text.isascii():
            # A capital sigma is lower-cased by itself, whatever follows it.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # These four separate words for Python, but not for the vocabulary's rules.
        return regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()

    def parts(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        """Words between special tokens, and the special tokens themselves (marked true)."""
        if "<|" not in text or not self.special:
            yield False, self.split(text)
            return
        for k, part in enumerate(self.specials.split(text)):
            yield (True, [part]) if k % 2 else (False, self.split(part))

    def encode_word(self, word: str) -> list[int]:
        return [number for piece in self.pieces.findall(word) for number in self.merge(piece.encode())]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a word: pairs are merged by rank, the leftmost first."""
        symbols = [self.letters[b] for b in piece[:-1]] + [self.last_letters[piece[-1]]]
        if len(symbols) > _SHORT:
            return self._merge_long(symbols)
        rank = self.ranks.get
        ranks = [rank(pair, _NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            at = ranks.index(best)
            symbols[at: at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), _NO_MERGE)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a queue of pairs, in n log n steps."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue = [(self.ranks[pair], at)
                 for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            to = after[at]
            if symbols[at] < 0 or to < 0 or self.ranks.get((symbols[at], symbols[to])) != rank:
                continue
            symbols[at], symbols[to] = self.merged[rank], -1
            after[at] = after[to]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0 and (pair := (symbols[left], symbols[after[left]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], left))
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class Encoder:
    """Encodes texts with a lexicon; words met before are kept, up to a bound."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {"": b""}
        for token, number in vocabulary.special.items():
            self.known[token] = number.to_bytes(4, "little")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.__init__(self.vocabulary, self.lexicon)
            new = [word for word in words if word not in self.known]
        if self.lexicon:
            places = self.lexicon.find([word.encode() for word in new])
            listed = np.flatnonzero(places >= 0)
            self.known.update(zip(map(new.__getitem__, listed.tolist()), self.lexicon.ids_of(places[listed])))
            new = [new[k] for k in np.flatnonzero(places < 0).tolist()]
        for word in new:
            self.known[word] = array("I", self.vocabulary.encode_word(word)).tobytes()
        return self.known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as unsigned 32-bit integers."""
        # Special tokens can't be mistaken for words here: a text that holds one is cut at it.
        split = [[word for _, words in self.vocabulary.parts(text) for word in words] for text in texts]
        known = self._learn(set().union(*split))
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _vocabulary(content: Broadcast) -> Vocabulary:
    vocabulary = Vocabulary(content.value)
    # It lives as long as the worker; the garbage collector needn't walk it again and again.
    gc.freeze()
    return vocabulary


def _slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters; a null is empty."""
    run, length = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        length += len(run[-1])
        if length >= size:
            yield run
            run, length = [], 0
    if run:
        yield run


def _count_words(content: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        vocabulary = _vocabulary(content)
        for batch in batches:
            for texts in _slices(batch["text"]):
                for text in texts:
                    for special, words in vocabulary.parts(text):
                        if not special:
                            counts.update(words)
                if len(counts) > CACHED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()),
                                          "n": pa.array(list(counts.values()), pa.int64())})
    return scan


def _encode_words(content: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content)
        for batch in batches:
            words = batch["word"].to_pylist()
            yield pa.RecordBatch.from_pydict({"word": words, "ids": pa.array(map(vocabulary.encode_word, words),
                                                                             pa.list_(pa.int64()))})
    return scan


def frequent_words(documents: DataFrame, content: Broadcast, size: int = LEXICON_WORDS) -> str:
    """Compile the corpus's most frequent words; the name of the file that every task can open."""
    spark = documents.sparkSession
    top = (documents.select("text").mapInArrow(_count_words(content), "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).where("length(word) <= 64 AND n > 1")
           .orderBy(F.desc("n"), "word").limit(size).select("word"))
    encoded = top.repartition(spread(spark)).mapInArrow(_encode_words(content), "word string, ids array<long>").toArrow()
    entries = dict(zip((word.as_py().encode() for word in encoded["word"]), encoded["ids"].to_pylist()))
    path = f"{new_work_dir(spark, 'lexicon')}-{uuid.uuid4().hex}.bin"
    write_bytes(spark, path, compile_lexicon(entries))
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _prepared(documents: DataFrame, vocabulary_path: str) -> tuple[Broadcast, str]:
    """The vocabulary for all tasks, and the name of the corpus's lexicon."""
    with open(vocabulary_path, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    return content, frequent_words(documents, content)


_TOKENS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64())])


def encode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: doc_id, ids (unsigned 32-bit integers, little-endian) and n_tokens.

    The ids are those that the tokenizers library gives with the same file and no added special
    tokens; special tokens written in a text keep their own id.  A null text counts as empty.
    """
    content, lexicon = _prepared(documents, vocabulary_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(content), Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            row = 0
            for texts in _slices(batch["text"]):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.array(ids, pa.binary()),
                     pa.array([len(i) // 4 for i in ids], pa.int64())], schema=_TOKENS)
                row += len(texts)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, ids binary, n_tokens long"))


def round_trip(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document what ``encode`` and ``decode`` give, as digests: doc_id, n_tokens, ids_sha256 and decoded_sha256 (of
    the text in UTF-8).  Both run in one pass, so ids and texts never leave the task."""
    content, lexicon = _prepared(documents, vocabulary_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content)
        encoder = Encoder(vocabulary, Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            row = 0
            for texts in _slices(batch["text"]):
                rows = []
                for ids in encoder.encode(texts):
                    decoded = vocabulary.decode(np.frombuffer(ids, "<u4")).encode()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                n_tokens, of_ids, of_text = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.array(n_tokens, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                row += len(texts)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``encoded`` with the column text: the tokens of ids, joined by spaces."""
    with open(vocabulary_path, encoding="utf-8") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(content)
        return pa.array([vocabulary.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in ids], pa.string())
    return encoded.withColumn("text", decoded("ids"))
