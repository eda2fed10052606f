"""Groups from the signature forest against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from countwise.llm import forest

VOCABULARY = [a + b for a in ("ta", "ro", "min", "sel", "va", "or", "pe", "lu") for b in ("ko", "ra", "ne", "dis", "um", "il")]


def prose(rng, n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY) + "x"
    return words


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def all_pairs(rows, size, percent):
    """Smallest doc_id reachable from every row, by comparing all pairs."""
    sets = {k: shingles(text, size) for k, text in rows}
    low = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if before == low:
            return {k: (len(sets[k]), low[k]) for k in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies of one original that are often closer to it than to each other, a shared
    passage in otherwise different texts, chains, short and very long texts, and odd ones."""
    rng = random.Random(5)
    original, passage, long = prose(rng, 150), prose(rng, 60), prose(rng, 30_000)
    rows = [" ".join(original)] + [" ".join(changed(rng, original, 3)) for _ in range(150)]
    rows += [" ".join(prose(rng, 80) + passage) for _ in range(60)]
    step = prose(rng, 120)
    for _ in range(12):
        rows.append(" ".join(step))
        step = changed(rng, step, 2)
    rows += [None, "", " \n", "One", "one", "one two", "One two three four five", "one two three four six"]
    rows += [" ".join(long), " ".join(changed(rng, long, 300)), rows[0].upper(), rows[0]]
    return list(enumerate(rows))


def test_groups_equal_those_of_all_pairs(spark, texts):
    documents = spark.createDataFrame([(k, text, "x") for k, text in texts], "doc_id long, text string, component string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"])
             for row in forest.near_duplicate_texts(documents, size=4, percent=80).collect()}
    assert found == all_pairs(texts, 4, 80)


def test_missing_and_repeated_ids(spark):
    text = "a text of some words that stands in the table a few times"
    rows = [(None, text), (7, text), (7, text), (None, "another text without any number")]
    found = forest.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0) for row in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert forest.near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2 ** 64, 1300, dtype=np.uint64)
    a, b = np.sort(values[:1000]), np.sort(values[100:1100])
    rows = forest.signatures(np.array([1000, 0, 1000]), np.concatenate([a, b]))
    assert abs((rows[0] == rows[2]).mean() - 900 / 1100) < 0.1 and not rows[1].any()
    assert forest.least_agreement(80) < 0.8 * forest.HASHES
