"""A lexicon of words with token ids, as a minimal acyclic transducer in one flat file.

Words that end alike share their last states.  Each arc carries a number; the numbers along a
word's path add up to the word's index, under which its token ids are stored.  The file holds
plain arrays of numbers, which all tasks of a machine map into memory and share, and many words
are looked up together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: The file's arrays, after eight numbers with their lengths.  Arcs are 64-bit numbers, state and label in one,
#: in order; all others have 32 bits.
_ARRAYS = ("arcs", "final", "target", "skip", "begin", "ids")
_HEAD = 8


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The file's content for words (as bytes) and their token ids."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, arcs as (label, target)) of each state that is done
    sizes: list[int] = []     # words that can be completed from it

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, *arcs)
        if key not in register:
            register[key] = len(states)
            states.append((final, arcs))
            sizes.append(final + sum(sizes[target] for _, target in arcs))
        return register[key]

    path: list[list] = [[False, []]]  # open states of the last word: final, arcs that are done
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        same = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(same)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    close(0)
    root = settle(*path.pop())

    final, arcs, target, skip = [], [], [], []
    # The root comes first; targets move along by one, the root's own number by all.
    order = [root, *(k for k in range(len(states)) if k != root)]
    place = {state: k for k, state in enumerate(order)}
    for number, state in enumerate(order):
        before = int(states[state][0])
        final.append(before)
        for byte, to in states[state][1]:
            arcs.append(number << 8 | byte)
            target.append(place[to])
            skip.append(before)
            before += sizes[to]
    begin = np.cumsum([0, *(len(entries[word]) for word in words)])
    ids = [k for word in words for k in entries[word]]
    arrays = [np.asarray(arcs, np.uint64).view(np.uint32), *(np.asarray(a, np.uint32) for a in (final, target, skip, begin, ids))]
    head = [len(a) for a in arrays] + [0] * (_HEAD - len(arrays))
    return np.array(head, np.uint32).tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        content = np.memmap(path, np.uint32, "r")
        ends = _HEAD + np.cumsum(content[:len(_ARRAYS)].astype(np.int64))
        for name, start, end in zip(_ARRAYS, [_HEAD, *ends[:-1]], ends):
            setattr(self, name, content[start:end])
        self.arcs = self.arcs.view(np.uint64)
        self.content = memoryview(self.ids).cast("B") if len(self.ids) else memoryview(b"")

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's index in the lexicon, or -1."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        found = np.full(len(words), -1)
        state, index = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
        alive, step = np.arange(len(words)), 0
        while len(alive):
            over = sizes[alive] == step
            done = alive[over]
            final = self.final[state[done]] == 1
            found[done[final]] = index[done[final]]
            alive = alive[~over]
            if not len(alive) or not len(self.arcs):
                break
            wanted = state[alive] << np.uint64(8) | data[starts[alive] + step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            alive, arc = alive[known], arc[known]
            state[alive] = self.target[arc]
            index[alive] += self.skip[arc]
            step += 1
        return found

    def ids_of(self, places: np.ndarray) -> list[bytes]:
        """The token ids of the words at these indices, as little-endian unsigned 32-bit integers."""
        return [self.content[a:b].tobytes() for a, b in zip((4 * self.begin[places].astype(np.int64)).tolist(),
                                                  (4 * self.begin[places + 1].astype(np.int64)).tolist())]
