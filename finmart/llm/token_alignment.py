"""How the tokens of two tokenizers lie over each other, and how often each pair of ids meets.

Both tokenizers encode every whole text. Where a token of each ends at the same byte and the next of
both begins with a blank, the text is cut; between two such anchors lies a window, mostly a word. A
window is aligned once for each pair of its id tuples and remembered, as words repeat. Pairs are counted
over all texts, and each text is then told how common its own pairs are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.bpe_codec import piece_bytes
from finmart.llm.pretokens import SPLIT, read_tokenizer
from finmart.llm.words import slices, text_buffer
from finmart.session import new_work_path, staged

FREQUENT_PAIRS = 1_000_000
"""At most this many of the most common id pairs go to every task with their counts (17 MB)."""
TASK_WINDOWS = 300_000
"""Aligned windows that a task remembers between slices; when full it starts anew."""
LONG_BLANK = 5_000
"""White space in a row from which on a text is encoded by the slower library."""
COUNTED_PAIRS = 2_000_000
"""Id pairs that a task gathers before it adds them up."""

PACKED_BYTES = 4_000_000
"""Packed pairs are read in slices of about this size."""


def sentence_pieces(path: str) -> tuple[bytes, list[bytes]]:
    """A sentencepiece model's content, and the bytes that each of its ids stands for."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        content = file.read()
    model = SentencePieceProcessor(model_proto=content)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    return content, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


class WholeTexts:
    """Token ids of whole texts under a byte-level BPE; strings of special tokens are plain text.

    The faster of two libraries is used where it can be: if the vocabulary numbers its tokens in the
    order of their merges, and for texts without very long blanks, which its matcher cannot take.
    """

    def __init__(self, content: dict) -> None:
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        parts = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self._spec, self._slow, self._fast = content, None, None
        if all(vocabulary[a + b] == 256 + i for i, (a, b) in enumerate(parts)):
            from tiktoken import Encoding

            ranks = {piece: i for i, piece in enumerate(piece_bytes(content)[: 256 + len(merges)])}
            self._fast = Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._long_blank = re.compile(r"\s{%d}" % LONG_BLANK)

    def __call__(self, text: str) -> list[int]:
        if self._fast and (len(text) < LONG_BLANK or not self._long_blank.search(text)):
            return self._fast.encode_ordinary(text)
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_str(json.dumps(self._spec))
            self._slow.encode_special_tokens = True
            self._slow.no_truncation()
            self._slow.no_padding()
        return self._slow.encode(text, add_special_tokens=False).ids


class Vocabulary:
    """The bytes of all tokens of one tokenizer."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self.spaced = np.array([p[:1] == b" " for p in pieces])
        self._bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._first = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.sizes[ids]
        at = np.repeat(self._first[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self._bytes[at + np.arange(len(at))].tobytes()


class Windows:
    """Aligned windows by the id tuples of both sides."""

    def __init__(self, left: Vocabulary, right: Vocabulary) -> None:
        self.left, self.right = left, right
        ids = [[str(i) for i in range(len(v.sizes))] for v in (left, right)]
        self._signs = [i + end for side, ends in zip(ids, (",|", ",;"), strict=True) for end in ends for i in side]
        self.clear()

    def clear(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.texts: list[str] = []
        self.groups, self.links, self.pairs = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def look_up(self, packed: list[bytes], cuts: list[list[int]]) -> np.ndarray:
        """The number of each window between the cuts; new ones are aligned."""
        (left, right), (p, q), known, before = packed, cuts, self.known, len(self.known)
        number = known.setdefault
        found = [
            number((left[i:j], right[k:m]), len(known)) for i, j, k, m in zip(p, p[1:], q, q[1:], strict=False)
        ]
        if before and len(known) > TASK_WINDOWS:
            self.clear()
            return self.look_up(packed, cuts)
        if len(known) > before:
            self._align_new(list(islice(reversed(known), len(known) - before))[::-1])
        return np.array(found, dtype=np.int64)

    def _align_new(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Cut all windows at the bytes where a token of either side ends.

        Each stretch between two cuts lies in one token of each side, which is a link; where tokens of
        both sides end, a group ends.
        """
        ids = [np.frombuffer(b"".join(side), dtype="<u4").astype(np.int64) for side in zip(*windows, strict=True)]
        ends = [np.cumsum(v.sizes[i]) for v, i in zip((self.left, self.right), ids, strict=True)]
        last = np.cumsum([len(w[0]) // 4 for w in windows])
        ended = np.zeros((2, ends[0][-1] + 1), dtype=bool)
        ended[0, ends[0]] = ended[1, ends[1]] = True
        cuts = np.flatnonzero(ended[0] | ended[1])
        ended = ended[:, cuts]
        shared = ended[0] & ended[1]
        token = np.cumsum(ended, axis=1) - ended
        group = np.cumsum(shared) - shared
        edges = np.searchsorted(cuts, ends[0][last - 1], side="right")
        self.links = np.append(self.links, np.diff(edges, prepend=0))
        self.groups = np.append(self.groups, np.diff(np.cumsum(shared)[edges - 1], prepend=0))
        self.pairs = np.append(self.pairs, ids[0][token[0]] * len(self.right.sizes) + ids[1][token[1]])

        # the groups as text: ids of the left side, then of the right side, each with the sign after it
        size = len(self.left.sizes), len(self.right.sizes)
        signs = [
            ids[0] + size[0] * shared[ended[0]],
            ids[1] + size[1] * shared[ended[1]] + 2 * size[0],
        ]
        order = np.argsort(np.concatenate([2 * group[ended[0]], 2 * group[ended[1]] + 1]), kind="stable")
        written = list(map(self._signs.__getitem__, np.concatenate(signs)[order].tolist()))
        stops = (last + np.cumsum([len(w[1]) // 4 for w in windows])).tolist()
        self.texts += ["".join(written[i:j]) for i, j in zip([0, *stops], stops, strict=False)]

    def align(self, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For texts that both sides spell alike: groups as text and number; text and pair of every link."""
        ids = [np.concatenate(side).astype("<u4") for side in (left, right)]
        sizes = [v.sizes[i] for v, i in zip((self.left, self.right), ids, strict=True)]
        begins = [np.cumsum(s) - s for s in sizes]
        anchors = np.zeros((2, int(sizes[0].sum()) + 1), dtype=bool)
        for own, vocabulary, i, begin in zip(anchors, (self.left, self.right), ids, begins, strict=True):
            own[begin[vocabulary.spaced[i]]] = True
        anchors = anchors[0] & anchors[1]
        cuts = [np.append(np.flatnonzero(anchors[b]), len(b)) for b in begins]
        window = self.look_up([i.tobytes() for i in ids], [(4 * c).tolist() for c in cuts])
        edges = [0, *np.searchsorted(cuts[0], np.cumsum([len(t) for t in left])).tolist()]
        written = list(map(self.texts.__getitem__, window.tolist()))
        texts = ["".join(written[i:j])[:-1] for i, j in zip(edges, edges[1:], strict=False)]
        owner = np.repeat(np.arange(len(left)), np.diff(edges))
        groups = np.bincount(owner, weights=self.groups[window], minlength=len(left)).astype(np.int64)
        links = self.links[window]
        first = (np.cumsum(self.links) - self.links)[window]
        at = np.repeat(first - (np.cumsum(links) - links), links) + np.arange(links.sum())
        return texts, groups, np.repeat(owner, links), self.pairs[at]


def _packed(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """Binary column with each row's values."""
    ends = np.searchsorted(owner, np.arange(rows + 1)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _offsets(column: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)


def _unpacked(pairs: pa.Array, times: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of times from the packed columns; pairs are stored as steps from the last one."""
    sizes = np.diff(_offsets(pairs)) // np.dtype(kind).itemsize
    steps = np.frombuffer(b"".join(pairs.to_pylist()), dtype=kind).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(steps)])
    first = np.cumsum(sizes) - sizes
    found = sums[1:] - np.repeat(sums[first], sizes)
    return np.repeat(np.arange(len(sizes)), sizes), found, np.frombuffer(b"".join(times.to_pylist()), dtype="<u4").astype(np.int64)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_texts(documents: DataFrame, tokenizer_path: str, pieces_path: str, with_groups: bool = False) -> DataFrame:
    """Encode and align every whole text; `pairs` and `times` hold its distinct id pairs.

    `with_groups` adds the groups themselves. See `align_tokens` for the other columns.
    """
    content = read_tokenizer(tokenizer_path)
    model, right_pieces = sentence_pieces(pieces_path)
    left_pieces = piece_bytes(content)
    kind = pair_kind(len(left_pieces), len(right_pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encode, processor = WholeTexts(content), SentencePieceProcessor(model_proto=model)
        left, right = Vocabulary(left_pieces), Vocabulary(right_pieces)
        windows = Windows(left, right)
        for batch in batches:
            column = batch.column(1)
            _, offsets = text_buffer(column)
            for low, high in slices(offsets) if len(column) else ():
                texts = [t or "" for t in column.slice(low, high - low).to_pylist()]
                both = [encode(" " + t) if t else [] for t in texts], processor.encode(texts, num_threads=1)
                ids = [[np.array(i, dtype="<u4") for i in side] for side in both]
                for row, text in enumerate(texts):
                    plain = (" " + text).encode()
                    if not text or left.spell(ids[0][row]) != plain or right.spell(ids[1][row]) != plain:
                        ids[0][row] = ids[1][row] = np.zeros(0, dtype="<u4")
                groups, counts, owner, pair = windows.align(*ids)
                links = np.bincount(owner, minlength=len(texts))
                space = len(left_pieces) * len(right_pieces)
                found, times = np.unique(owner * space + pair, return_counts=True)
                owner, pair = found // space, found % space
                steps = np.diff(pair, prepend=0)
                new_row = np.diff(owner, prepend=-1) != 0
                steps[new_row] = pair[new_row]
                columns = [
                    pa.array([len(i) for i in ids[0]], pa.int64()),
                    pa.array([len(i) for i in ids[1]], pa.int64()),
                    pa.array(counts),
                    pa.array(links),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                    _packed(owner, steps.astype(kind), len(texts)),
                    _packed(owner, times.astype("<u4"), len(texts)),
                    *([pa.array(groups)] if with_groups else []),
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *columns], names)

    schema = ALIGNED + ", pairs binary, times binary" + (", groups string" if with_groups else "")
    names = [field.split()[0] for field in schema.split(", ")]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(align, schema)


def pair_kind(left: int, right: int) -> str:
    """Numpy type that holds every pair of ids as one number."""
    return "<u4" if left * right <= 1 << 32 else "<i8"


def count_pairs(aligned: DataFrame, right_size: int, kind: str) -> DataFrame:
    """How often each id pair meets in all texts: (pair, n, best).

    `best` says that no other left id meets the right id more often.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, held = [], [], 0

        def total() -> pa.RecordBatch:
            found, at = np.unique(np.concatenate(pairs), return_inverse=True)
            sums = np.bincount(at, weights=np.concatenate(times)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums)], ["pair", "n"])

        for batch in batches:
            for low, high in slices(_offsets(batch.column(0)), PACKED_BYTES) if batch.num_rows else ():
                _, pair, n = _unpacked(*(c.slice(low, high - low) for c in batch.columns), kind)
                pairs.append(pair)
                times.append(n)
                held += len(pair)
                if held > COUNTED_PAIRS:
                    yield total()
                    pairs, times, held = [], [], 0
        if held:
            yield total()

    counts = aligned.select("pairs", "times").mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = staged(counts, "pair-counts").withColumn("right", F.col("pair") % right_size)
    highest = counts.groupBy("right").agg(F.max("n").alias("highest"))
    return counts.join(highest, "right").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def frequent_pairs(counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split the table of pairs into its most common ones, `limit` at most, and the rest.

    The border is a class of counts, so that no task has to sort all pairs.
    """
    level = F.floor(F.log2("n") * 16)
    room, border = limit, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        border = row["level"]
    common = F.lit(False) if border is None else level >= border
    return counts.where(common), counts.where(~common)


def align_tokens(documents: DataFrame, tokenizer_path: str, pieces_path: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE (left) and of a sentencepiece model (right) in every text.

    Both read the text with a blank before it, and strings of special tokens as plain text. Returns a
    row for each input row: doc_id, `n_a` and `n_b` (tokens), `n_groups` (stretches between bytes where
    tokens of both end), `n_links` (pairs of tokens that share a byte), `n_best` (links whose right id
    meets no other left id more often in all texts), `count_sum` (over the links, how often their ids
    meet in all texts) and `groups_sha256` (of the groups as `1,2|3;4|5`). Null and empty texts, and
    those that a tokenizer does not spell out exactly, have no tokens: zeros and an empty text. Null
    and repeated ids are kept as they are; other columns are not read.

    Counts of the `frequent` most common pairs go to every task; the other pairs are joined.
    """
    spark = documents.sparkSession
    path = new_work_path(spark, "alignment")
    aligned = align_texts(documents, tokenizer_path, pieces_path).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)

    left_size, right_size = len(piece_bytes(read_tokenizer(tokenizer_path))), len(sentence_pieces(pieces_path)[1])
    kind = pair_kind(left_size, right_size)
    common, rest = frequent_pairs(staged(count_pairs(aligned, right_size, kind), "pairs"), frequent)
    table = common.orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            for low, high in slices(_offsets(batch.column(0)), PACKED_BYTES) if batch.num_rows else ():
                part = batch.slice(low, high - low)
                owner, pair, times = _unpacked(part.column(0), part.column(1), kind)
                at = np.searchsorted(known, pair)
                hit = np.zeros(len(pair), dtype=bool)
                hit[at < len(known)] = known[at[at < len(known)]] == pair[at < len(known)]
                n = np.zeros(part.num_rows, dtype=np.int64), np.zeros(part.num_rows, dtype=np.int64)
                np.add.at(n[0], owner[hit], times[hit] * best[at[hit]])
                np.add.at(n[1], owner[hit], times[hit] * counts[at[hit]])
                ends = np.searchsorted(owner[~hit], np.arange(part.num_rows + 1)).astype(np.int32)
                others = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(times[~hit])], ["pair", "times"])
                columns = [*part.columns[2:], *map(pa.array, n), pa.ListArray.from_arrays(pa.array(ends), others)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"{ALIGNED}, row long, n_best long, count_sum long, others array<struct<pair: long, times: long>>"
    names = [field.split()[0] for field in schema.split(", ")[:-1]]
    scored = aligned.select("pairs", "times", *names[:7]).mapInArrow(score, schema)
    if not rest.isEmpty():
        others = scored.select("row", F.inline("others")).join(rest, "pair").groupBy("row").agg(
            F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.expr("times * n")).alias("more_sum")
        )
        scored = scored.join(others, "row", "left").withColumns(
            {"n_best": F.expr("n_best + coalesce(more_best, 0)"), "count_sum": F.expr("count_sum + coalesce(more_sum, 0)")}
        )
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
