"""Count who met whom at a place without listing the pairs.

At a busy place the number of pairs grows with the square of its visitors.  Here only visitors are shuffled: each of a
place's parts holds some of its entities as partners, and all of its entities pass by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Meetings looked at together.  One entity with more of them is still counted in one go.
MEETINGS_AT_ONCE = 2_000_000

#: Rows of a batch of results, at least (but for the last).
BATCH_ROWS = 10_000

_LEAST, _GREATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _changes(column: pa.Array) -> np.ndarray:
    """Where a value differs from the one before (NaN equals NaN)."""
    one, other = column[1:], column[:-1]
    same = pc.equal(one, other)
    if pa.types.is_floating(column.type):
        same = pc.or_(same, pc.and_(pc.is_nan(one), pc.is_nan(other)))
    return ~same.to_numpy(zero_copy_only=False)


def _stays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, earliest and latest time of each stay."""
    stays = rows["__stays"]
    first, last = (times.to_numpy(zero_copy_only=False) for times in stays.flatten().flatten())
    return np.repeat(np.arange(len(rows)), pc.list_value_length(stays).to_numpy(zero_copy_only=False)), first, last


class _Partners:
    """The entities of one part of a place, by the times of their stays."""

    def __init__(self, rows: pa.RecordBatch, gap: int):
        number, first, last = _stays(rows)
        early, late = np.argsort(first), np.argsort(last)
        self.first, self.last = first[early], last[late]
        self.who = np.concatenate([number[early], number[late]])
        self.size, self.gap = len(rows), gap

    def met(self, rows: pa.RecordBatch) -> np.ndarray:
        """For each row's entity, the number of these partners that it met, itself included."""
        number, first, last = _stays(rows)
        offset = np.mod(first, max(self.gap, 1))
        bucket = np.maximum(first, _LEAST + offset) - offset
        # those of the same bucket and of the next that came soon enough, then those of the one before that stayed long enough
        starts = np.concatenate([np.searchsorted(self.first, bucket),
                                 np.searchsorted(self.last, np.maximum(first, _LEAST + self.gap) - self.gap) + len(self.first)])
        ends = np.concatenate([np.searchsorted(self.first, np.minimum(last, _GREATEST - self.gap) + self.gap, "right"),
                               np.searchsorted(self.last, bucket) + len(self.first)])
        number = np.concatenate([number, number])
        order = np.argsort(number, kind="stable")
        number, starts, lengths = number[order], starts[order], np.maximum(ends - starts, 0)[order]
        upto = np.cumsum(np.bincount(number, lengths, len(rows)))
        cuts = [0, *(np.flatnonzero(np.diff(upto // MEETINGS_AT_ONCE)) + 1), len(rows)]
        return np.concatenate([self._distinct(number, starts, lengths, low, high) for low, high in zip(cuts, cuts[1:])])

    def _distinct(self, number: np.ndarray, starts: np.ndarray, lengths: np.ndarray, low: int, high: int) -> np.ndarray:
        some = slice(*np.searchsorted(number, [low, high]))
        number, starts, lengths = number[some] - low, starts[some], lengths[some]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        pairs = np.repeat(number * self.size, lengths) + self.who[places]
        pairs.sort()
        new = np.diff(pairs, prepend=-1) != 0
        return np.bincount(pairs[new] // self.size, minlength=high - low)


def _one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def count_partners(keys: list[str], entity: str, gap: int):
    """For mapInArrow, over rows (keys, ``__own``, entity, ``__stays``) that come in order of the keys, the part's own entities
    first: how many of the part's own entities each entity met, if any (keys, entity, ``__met``)."""
    def counted(rows: pa.RecordBatch, partners: _Partners) -> pa.RecordBatch:
        met = partners.met(rows) - rows["__own"].to_numpy(zero_copy_only=False)
        found = pa.RecordBatch.from_arrays([*[rows[name] for name in [*keys, entity]], pa.array(met, pa.int64())],
                                           names=[*keys, entity, "__met"])
        return found.filter(pa.array(met > 0))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[pa.RecordBatch] = []  # of the current part, until the first other entity comes
        partners, before = None, None
        for batch in batches:
            if not len(batch):
                continue
            joined = batch if before is None else _one_batch([before, batch])
            new_part = np.logical_or.reduce([_changes(joined[name]) for name in keys])
            cut = new_part | _changes(joined["__own"])
            if before is None:
                new_part, cut = np.append(True, new_part), np.append(True, cut)
            before = batch.slice(len(batch) - 1)
            starts = np.flatnonzero(cut)
            if not len(starts) or starts[0]:
                starts = np.append(0, starts)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.slice(start, end - start)
                if new_part[start]:
                    if own:
                        whole = _one_batch(own)
                        yield counted(whole, _Partners(whole, gap))
                    own, partners = [], None
                if rows["__own"][0].as_py():
                    own.append(rows)
                    continue
                if own:
                    whole = _one_batch(own)
                    own, partners = [], _Partners(whole, gap)
                    yield counted(whole, partners)
                if partners:
                    yield counted(rows, partners)
        if own:
            whole = _one_batch(own)
            yield counted(whole, _Partners(whole, gap))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in results(batches):
            if len(found):
                held.append(found)
                size += len(found)
            if size >= BATCH_ROWS:
                yield _one_batch(held)
                held, size = [], 0
        if held:
            yield _one_batch(held)
    return count
