"""Classes of lines against comparing all pairs."""

import random

from countwise.llm import lines
from tests.llm.test_corpus import distance


def test_classes_of_many_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    letters = "abcdefgh ijklmn"
    others = ["".join(rng.choices(letters, k=40)).strip() + "x" * 5 for _ in range(40)]
    # Made-up lines: a large group that differs in a number, one very common line, changed lines in a chain.
    texts = [f"Entry number {k:04} of the register of visitors" for k in rng.sample(range(3000), 150)]
    chain = others[0]
    for _ in range(10):
        at = rng.randrange(len(chain))
        chain = chain[:at] + rng.choice("xyz") + chain[at + rng.choice([0, 1]):]
        texts.append(chain)
    texts = list(dict.fromkeys(texts + others))
    rows = [(k, text + "\nThis line stands in every one of the documents") for k, text in enumerate(texts)]
    found = {row["doc_id"]: row["class_doc_id"] for row in lines.line_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).where("line_no = 0").collect()}
    low = list(range(len(texts)))
    close = [(a, b) for a in range(len(texts)) for b in range(a)
             if abs(len(texts[a]) - len(texts[b])) <= lines.EDITS and sum(x != y for x, y in zip(texts[a], texts[b])) < 99
             and distance(texts[a], texts[b]) <= lines.EDITS]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    assert found == dict(enumerate(low))
