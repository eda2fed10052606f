"""Languages of texts, word by word, with a linear-chain conditional random field.

A word speaks for a language through its beginnings and endings, its three-byte sequences and,
as a lexicon, the whole word; learned transitions say how rarely a text changes language.  The
forward-backward algorithm gives every word a probability for each language, so text that
switches between languages is told apart, and a text's language is the one with most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.words import RunningHash, Words, byte_table, find_words, lower_case, mix, slices

#: Texts to learn from, at most, over all languages, and the longest that is taken (in characters).
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1500, 50_000
#: Feature weights, and steps of the fit.
BUCKETS, STEPS, RATE = 1 << 18, 20, 0.3
#: A chain covers this many words; a longer text is a row of chains.
CHAIN = 256
UNKNOWN = "und"

_APART = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def word_features(words: Words, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' features (bucket, number of the distinct word), and each word's number."""
    hashing = RunningHash(lower)
    _, one, number = np.unique(hashing.of(words.start, words.end), return_index=True, return_inverse=True)
    start, end = words.start[one], words.end[one]
    own = np.arange(len(start))
    features = [(hashing.of(start, end), own, 1)]
    for size in (1, 2, 3, 4):
        features.append((hashing.of(start, np.minimum(start + size, end)), own, 2))
        features.append((hashing.of(np.maximum(end - size, start), end), own, 3))
    inner = np.maximum(end - start - 2, 0)
    at = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + np.repeat(start, inner)
    features.append((hashing.of(at, at + 3), np.repeat(own, inner), 4))
    buckets = np.concatenate([mix(h ^ mix(np.uint64(kind) + np.zeros(1, np.uint64))) for h, _, kind in features])
    return (buckets % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([who for _, who, _ in features]), number


def chains(first: np.ndarray) -> np.ndarray:
    """Starts (and the end) of the chains of texts whose words start at ``first``."""
    counts = -(-np.diff(first) // CHAIN)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(np.repeat(first[:-1], counts) + at * CHAIN, first[-1])


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of each transition, over all chains.

    Chains are handled side by side, longest first, one word of each at a time."""
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = starts[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(steps), "left")  # chains longer than each step
    ahead, back = weights.copy(), np.ones_like(weights)
    for t in range(steps):
        at = begin[:alive[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(steps - 1, 0, -1):
        at = begin[:alive[t]] + t
        coming = weights[at] * back[at]
        reached = coming @ moves.T
        total = (ahead[at - 1] * reached).sum(axis=1, keepdims=True)
        expected += (ahead[at - 1] / total).T @ coming * moves
        back[at - 1] = reached / reached.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), expected


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray      # bucket x language
    transitions: np.ndarray  # from x to

    def scores(self, buckets: np.ndarray, who: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Each word's score for each language."""
        size = int(number.max()) + 1 if len(number) else 0
        return np.stack([np.bincount(who, self.weights[buckets, k], size) for k in range(len(self.languages))],
                        axis=1)[number]

    def label(self, texts: pa.Array) -> Iterator[tuple[int, Words, np.ndarray]]:
        """Per slice of texts: its first row, the words, and each word's language probabilities."""
        for row, _, data, offsets in slices(texts):
            lower = lower_case(data)
            words = find_words(lower, offsets, _APART)
            scores = self.scores(*word_features(words, lower)) if len(words.start) else np.zeros((0, len(self.languages)))
            yield row, words, forward_backward(scores, self.transitions, chains(words.first))[0]


def fit(texts: list[str], languages: list[str], seed: int = 7) -> Model:
    """Learn from texts of one language each.  Parts of them are put in turn, so that changes of
    language occur and their cost can be learned."""
    names = sorted({*languages})
    if not names:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    random = np.random.default_rng(seed)
    parts: list[tuple[str, int]] = []
    for text, language in zip(texts, languages):
        pieces = text.split(" ")
        cut = int(random.integers(0, len(pieces) + 1))
        parts += [(" ".join(pieces[:cut]), names.index(language)), (" ".join(pieces[cut:]), names.index(language))]
    parts = [parts[k] for k in random.permutation(len(parts))]
    data = np.frombuffer(" ".join(part for part, _ in parts).encode(), np.uint8)
    ends = np.cumsum([len(part.encode()) + 1 for part, _ in parts])
    lower = lower_case(data)
    words = find_words(lower, np.array([0, len(data)]), _APART)
    truth = np.array([label for _, label in parts])[np.searchsorted(ends, words.start, "right")]
    buckets, who, number = word_features(words, lower)
    starts = chains(words.first)
    inside = np.ones(len(truth), bool)
    inside[starts[:-1]] = False
    seen = np.zeros((len(names), len(names)))
    np.add.at(seen, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)

    model = Model(names, np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names))))
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(STEPS):
        probabilities, expected = forward_backward(model.scores(buckets, who, number), model.transitions, starts)
        probabilities[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(number, column) for column in probabilities.T], axis=1)
        slope = np.stack([np.bincount(buckets, column[who], BUCKETS) for column in by_word.T], axis=1)
        # A light pull to zero keeps rare features from deciding alone.
        for value, change, square in ((model.weights, slope + 0.1 * model.weights, squares[0]),
                                      (model.transitions, expected - seen + 0.1 * model.transitions, squares[1])):
            square += change ** 2
            value -= RATE * change / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def sample(labelled: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``size`` texts (text, lang), as many of each language as there are, chosen by hash."""
    labelled = labelled.where(f"lang IS NOT NULL AND length(text) BETWEEN 1 AND {SAMPLE_CHARACTERS}")
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "lang").limit(size).collect()}
    if not counts:
        return labelled.select("text", "lang").limit(0)
    each = size / len(counts)
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, each / n)))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(drawn < share[F.col("lang")]).select("text", "lang").limit(2 * size)


def learn(labelled: DataFrame) -> Model:
    rows = sample(labelled).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the share of its words in that language)
    and shares (of every language with at least a hundredth of the words).

    A text that is null or has no letter gives ``und``, 0 and no shares; so do all texts when
    there was nothing to learn from.
    """
    content = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = content.value
        names = model.languages
        for batch in batches:
            for row, words, probabilities in model.label(batch["text"]) if names else [(0, None, None)]:
                if words is None:
                    shares = np.zeros((batch.num_rows, 1))
                else:
                    sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(probabilities, axis=0)])
                    shares = np.diff(sums[words.first], axis=0) / np.maximum(words.counts, 1)[:, None]
                    # Bytes beyond ASCII may be signs only.
                    for k in np.flatnonzero(shares.any(axis=1)):
                        part = words.data[words.offsets[k]: words.offsets[k + 1]]
                        if not _HAS_LETTER[part].any() and not any(map(str.isalpha, part.tobytes().decode())):
                            shares[k] = 0
                best = shares.argmax(axis=1)
                score = np.clip(shares[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, len(best)),
                    "lang_pred": [names[b] if s > 0 else UNKNOWN for b, s in zip(best, score)],
                    "score": score,
                    "shares": pa.array([[(names[k], float(line[k])) for k in np.flatnonzero(line >= 0.01)]
                                        for line in shares], pa.map_(pa.string(), pa.float64()))})
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, lang_pred string, score double, shares map<string,double>"))


_HAS_LETTER = ~_APART & (np.arange(256) < 128)
