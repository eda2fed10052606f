"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds notice phrases and identifier tags in a text's word sequence.
What follows a tag is read as a licence expression with and, or, with and brackets: a
shunting-yard parser turns it into postfix order, which is then evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases (as words, lower case) and the labels they give.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases of the method's own.
PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "all rights reserved": "all-rights-reserved",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
#: Identifiers (lower case) whose text may be reused without conditions on derived works.
PERMISSIVE = {"mit", "mit-0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0",
              "0bsd", "bsl-1.0", "cc-by-4.0", "cc-by-3.0", "python-2.0", "postgresql"}
#: How far a phrase, or an expression with or without only permissive terms, supports reuse.
PHRASE_SCORE, PERMISSIVE_SCORE, RESTRICTED_SCORE = 0.8, 1.0, 0.9

_RANK = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()), b" " * 66)
_TAGGED = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.ASCII)
_TERM = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*", re.ASCII)


def postfix(expression: str) -> list[str]:
    """A licence expression (lower case) in postfix order; empty if it isn't well formed.

    Reading stops at the first word that can't continue the expression, so prose after an
    identifier on the same line does no harm.
    """
    output: list[str] = []
    waiting: list[str] = []
    term_next = True
    for term in _TERM.findall(expression):
        if term == "(" and term_next:
            waiting.append(term)
        elif term == ")" and not term_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif term in _RANK and not term_next:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[term]:
                output.append(waiting.pop())
            waiting.append(term)
            term_next = True
        elif term not in _RANK and term not in "()" and term_next:
            output.append(term.rstrip(".:-") if term[-1] in ".:-" else term)
            term_next = False
        else:
            break
    if term_next or "(" in waiting:
        return []
    return output + waiting[::-1]


def evaluate(terms: list[str]) -> bool:
    """Whether a postfix expression can be met with permissive licences alone: or needs one
    side, and needs both, with keeps the verdict of its licence."""
    stack: list[bool] = []
    for term in terms:
        if term in _RANK:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if term == "or" else left and right if term == "and" else left)
        else:
            stack.append(term.rstrip("+") in PERMISSIVE)
    return stack.pop()


def identifiers(terms: list[str]) -> list[str]:
    """The licences a postfix expression names, without the exceptions after with."""
    stack: list[list[str]] = []
    for term in terms:
        if term in _RANK:
            right, left = stack.pop(), stack.pop()
            stack.append(left if term == "with" else left + right)
        else:
            stack.append([term])
    return stack.pop() if stack else []


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**PHRASES, **BASE_PHRASES, TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> dict:
    """Words, places of the base phrases, labels, expressions and score of one text."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_WORDS).split()
    # One character for each byte; phrases are ASCII, so places stay right.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, labels, base, expressions, score, tagged = [], set(), set(), [], 0.0, False
    for end, (phrase, label) in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        labels.add(label)
        score = max(score, PHRASE_SCORE)
        if phrase in BASE_PHRASES:
            base.add(label)
            places.append(end - len(phrase))
    if places:
        gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        places = (np.searchsorted(gaps, places) - 1).tolist()
    if tagged:
        for found in _TAGGED.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text)):
            if terms := postfix(found):
                expressions.append(" ".join(terms))
                labels.update(identifiers(terms))
                score = max(score, PERMISSIVE_SCORE if evaluate(terms) else RESTRICTED_SCORE)
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "expressions": expressions, "score": score}


_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("expressions", pa.list_(pa.string())), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"doc_id": doc_id.as_py()} | scan_text(text.as_py())
                for doc_id, text in zip(batch["doc_id"], batch["text"])]
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def license_scan(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of the base phrases), first_word
    and last_word (their smallest and largest start, counted from 0), base_labels, labels (with
    those of the other phrases and of tagged expressions), expressions (in postfix order), score.

    A null text counts as empty: no words, no labels, score 0.  A null doc_id stays null.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, expressions array<string>, score double")
