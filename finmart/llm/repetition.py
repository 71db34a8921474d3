"""Stretches of text that repeat themselves word for word: loops, stuck lines, padded tables.

A run is a stretch of words with a period: words that far apart are equal, and no neighbouring word
goes on so. Runs are found through the text's suffixes. Suffixes with a common beginning form classes,
which a union-find unites by falling length of that beginning, as Kruskal's algorithm takes edges in
order. Each class keeps its positions sorted; where a union makes two positions neighbours that are
close enough for the length they share, their distance is the period of a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finmart.llm.words import slices, text_buffer

MIN_WORDS = 6
"""Words of the shortest run."""
MIN_PERIODS = 4
"""How many periods long a run is at least; the search needs three or more."""


def _refine(rank: np.ndarray, open_: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes of one rank by the rank `length` words on; returns those that still share a rank.

    A rank is the number of suffixes before its class, so suffixes that stand alone never change.
    """
    own, after = rank[open_], rank[open_ + length]
    order = np.argsort(own * np.int64(len(rank)) + after)
    own, after, at = own[order], after[order], open_[order]
    new_class = np.diff(own, prepend=-1) != 0
    new_part = new_class | (np.diff(after, prepend=-1) != 0)
    index = np.arange(len(at))
    first = np.maximum.accumulate(np.where(new_part, index, 0))
    rank[at] = own + first - np.maximum.accumulate(np.where(new_class, index, 0))
    alone = new_part & np.append(new_part[1:], True)
    return at[~alone]


def shared_beginnings(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that begin with the same `shortest` words or more: one, other, words shared.

    `words` are numbers from 0; each text has its own and ends with one that occurs nowhere else, so
    nothing is shared between texts. Ranks by the first 1, 2, 4, ... words are kept to measure what
    two suffixes share.
    """
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words]
    open_, length, levels = np.flatnonzero(counts[words] > 1), 1, [rank.astype(np.int32)]
    repeated = open_
    while len(open_):
        open_ = _refine(rank, open_, length)
        length *= 2
        if length <= shortest:
            repeated = open_
        if len(open_):
            levels.append(rank.astype(np.int32))
    suffixes = repeated[np.argsort(rank[repeated])]
    one, other = suffixes[:-1], suffixes[1:]
    shared = np.zeros(len(one), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared[levels[k][one + shared] == levels[k][other + shared]] += 1 << k
    found = shared >= shortest
    return one[found], other[found], shared[found]


def find_periods(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period; see `shared_beginnings` for `words`."""
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can hide from their neighbours")
    shortest = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))
    one, other, shared = shared_beginnings(words, max(shortest, 1))
    order = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}

    def seed(low: int, high: int, common: int) -> None:
        period, end = high - low, high + common
        if end - low >= max(min_words, min_periods * period):
            starts[end, period] = min(low, starts.get((end, period), low))

    for a, b, common in zip(one[order].tolist(), other[order].tolist(), shared[order].tolist(), strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        classes[large[0]] = large
        for x in small:
            insort(large, x)
            classes[x] = large
        moved = set(small)
        for x in small:
            k = bisect_left(large, x)
            if k and large[k - 1] not in moved:
                seed(large[k - 1], x, common)
            if k + 1 < len(large) and large[k + 1] not in moved:
                seed(x, large[k + 1], common)
    return sorted((start, end - start, period) for (end, period), start in starts.items())


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Adds `runs` and `collapsed` to every row; all other columns stay.

    Words are separated by ASCII white space and compared exactly. `runs` lists every stretch of at
    least `min_words` words and `min_periods` periods as (start, length, period), counted in words,
    by start, then period; the period is the smallest that the stretch has. `collapsed` is the text
    with only the first period of each run, its words joined by one blank. Null and empty texts have
    no runs and collapse to an empty text. Texts are read whole; earlier columns of the two names are
    replaced.
    """
    kept = documents.drop("runs", "collapsed")
    at = kept.columns.index("text")
    names = [*kept.columns, "runs", "collapsed"]
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(at))
            for low, high in slices(offsets) if batch.num_rows else ():
                texts = [data[offsets[i] : offsets[i + 1]].tobytes().split() for i in range(low, high)]
                numbers, used = [], 0
                for words in texts:
                    own: dict[bytes, int] = {}
                    numbers += [used + own.setdefault(w, len(own)) for w in words]
                    used += len(own) + 1
                    numbers.append(used - 1)
                first = np.cumsum([0] + [len(words) + 1 for words in texts])
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for start, length, period in find_periods(np.array(numbers, dtype=np.int64), min_words, min_periods):
                    row = int(np.searchsorted(first, start, side="right")) - 1
                    runs[row].append((start - int(first[row]), length, period))
                collapsed = [b" ".join(_first_periods(words, own)) for words, own in zip(texts, runs, strict=True)]
                ends = np.cumsum([0] + [len(own) for own in runs]).astype(np.int32)
                columns = zip(*[r for own in runs for r in own], strict=True) if ends[-1] else ((), (), ())
                found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run_type))
                columns = [c.slice(low, high - low) for c in batch.columns]
                columns += [pa.ListArray.from_arrays(pa.array(ends), found), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    runs = "CAST(array() AS array<struct<start: bigint, length: bigint, period: bigint>>) runs"
    return kept.mapInArrow(search, kept.selectExpr("*", runs, "'' collapsed").schema)


def _first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats."""
    if not runs:
        return words
    repeats = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
