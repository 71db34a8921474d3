"""Token counts of whole texts under a byte-level BPE, by merging ragged arrays of symbols.

All distinct pieces of a slice of texts lie in one flat array of symbols. Each round finds every
piece's lowest-ranked adjacent pair and merges all its places at once, until no piece has a pair
left; the symbols that survive are counted. A merge only makes pairs of higher rank, so this
gives the same tokens as merging one pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.pretokens import Splitter, added_tokens, byte_characters, read_tokenizer
from finmart.llm.words import slices, text_buffer

REMEMBERED_PIECES = 250_000
"""Counts of distinct pieces kept by a task between slices; when full it starts anew."""


class MergeTable:
    """Ranks of adjacent pairs as one sorted array of pair keys."""

    def __init__(self, spec: dict) -> None:
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.first = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        result = lengths.copy()
        symbols = self.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        none = len(self.keys)
        ranks = np.full(len(symbols), none, dtype=np.int64)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), none)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == none
            result[owner[starts[done]]] = sizes[done]
            if done.any():
                keep = np.repeat(~done, sizes)
                symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # in a run such as "aaa" every second place merges, from the left
            run = hits - np.arange(len(hits))
            hits = hits[(np.arange(len(hits)) - np.searchsorted(run, run)) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            hits -= np.arange(len(hits))
            touched = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
            last = touched == len(symbols) - 1
            ranks[touched[last]] = none
            touched = touched[~last]
            inside = owner[touched] == owner[touched + 1]
            ranks[touched] = np.where(inside, self.rank(symbols[touched], symbols[touched + 1]), none)
        return result


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Adds `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to (doc_id, text).

    Returns doc_id and the three columns, a row for each input row, in a single pass without a
    shuffle. A null text counts as empty: 0 bytes, 0 tokens. Null and repeated ids are kept as
    they are; other columns are not read. Texts are never cut.
    """
    spec = read_tokenizer(tokenizer_path)
    table, added = MergeTable(spec), added_tokens(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = Splitter(added), dict.fromkeys(added, 1)
        for batch in batches:
            column = batch.column(1)
            _, offsets = text_buffer(column)
            tokens = np.zeros(len(column), dtype=np.int64)
            for first, last in slices(offsets) if len(column) else ():
                texts = [split(t) if t else [] for t in column.slice(first, last - first).to_pylist()]
                new = list(set().union(*texts).difference(known))
                if len(known) + len(new) > REMEMBERED_PIECES:
                    known = dict.fromkeys(added, 1)
                    new = list(set().union(*texts).difference(known))
                if new:
                    known.update(zip(new, table.counts([p.encode() for p in new]).tolist(), strict=True))
                tokens[first:last] = [sum(map(known.__getitem__, pieces)) for pieces in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
