"""Shards of near-equal bytes by histogram sort, with one exchange of the rows.

Rows have one order: by the text's checksum, then by a hash of the id, so that equal texts lie
together and yet even a very large group of them can be divided. Boundaries between shards are
found by counting the exact bytes below candidate keys, again and again with finer candidates
around each boundary, until every boundary is near enough to its target. Only then do rows move.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import staged

ROW_BYTES = 16
"""Bytes that a row takes besides its text."""
TOLERANCE = 0.001
"""Bytes by which a boundary may miss its target, as a share of a shard."""
PIECE_BYTES = 1 << 30
"""Shards are put together from pieces of about this size, so that no task sorts a whole large shard."""
MOST_PIECES = 1024
"""Boundaries that are searched for at a time; beyond it pieces grow."""
_KEY_BITS = 63


def order_key(text: Column, doc_id: Column) -> Column:
    """63 bits: the text's CRC-32, then 31 bits of the id's hash."""
    checksum = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    return F.shiftleft(checksum, 31).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(0x7FFFFFFF)))


def find_splitters(keyed: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Keys that divide the rows of (key, size) into parts of equal size; part k starts at splitter k."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / parts for k in range(1, parts)]
    splitters = [0] * len(targets)
    open_cells: dict[int, tuple[int, list[int]]] = {0: (0, list(range(len(targets))))}  # cell: bytes below, targets
    shift = _KEY_BITS
    while open_cells and total:
        step = min(shift, max(4, 16 - len(open_cells).bit_length()))  # at most about 65,000 candidates a round
        inside = F.shiftright("key", shift).isin(list(open_cells)) if shift < _KEY_BITS else F.lit(True)
        shift -= step
        counted = keyed.where(inside).groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("n"))
        histogram: dict[int, list[tuple[int, int]]] = {}
        for row in counted.collect():
            histogram.setdefault(row.cell >> step, []).append((row.cell, row.n))
        finer: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, waiting) in open_cells.items():
            cells = sorted(histogram.get(parent, []))
            sums = list(accumulate((n for _, n in cells), initial=below))
            for k in waiting:
                at = min(bisect_right(sums, targets[k]) - 1, len(cells) - 1)
                low, high = sums[at], sums[at + 1]
                upper = high - targets[k] < targets[k] - low
                splitters[k] = (cells[at][0] + upper) << shift
                if min(targets[k] - low, high - targets[k]) > tolerance and shift:
                    finer.setdefault(cells[at][0], (low, []))[1].append(k)
        open_cells = finer
    return splitters


def part_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, as a binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < splitters[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(splitters))


def assign_shards(documents: DataFrame, shards: int = 40, keep: tuple[str, ...] = ()) -> DataFrame:
    """Put every row into one of `shards` shards of near-equal bytes.

    Returns a row for each input row: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32,
    shard (from 0), slot (gapless from 0 within a shard) and the columns named in `keep`. A null
    text has no bytes and the checksum of an empty one. Null and repeated ids are ordered like
    others. With fewer rows than shards some shards stay empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        order_key(F.col("text"), F.col("doc_id")).alias("key"),
        *(F.col(c) for c in keep),
    )
    keyed = staged(rows.select("key", "size"), "keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    each = max(1, min(-(-total // shards // PIECE_BYTES), MOST_PIECES // shards))
    splitters = find_splitters(keyed, shards * each, TOLERANCE * total / shards / each)
    splitters = list(accumulate(splitters, max))
    counts = keyed.groupBy(part_of(F.col("key"), splitters).alias("piece")).count().collect()  # a row for each piece
    held = {r.piece: r["count"] for r in counts}
    before = [sum(held.get(p, 0) for p in range(p - p % each, p)) for p in range(shards * each)]

    piece = part_of(F.col("key"), splitters).alias("piece")
    within = Window.partitionBy("piece").orderBy("key", "doc_id")
    offset = F.get(F.array(*(F.lit(n).cast("long") for n in before)), F.col("piece"))
    return rows.select("*", piece).select(
        "doc_id",
        "size",
        "text_crc32",
        F.floor(F.col("piece") / each).cast("int").alias("shard"),
        (offset + F.row_number().over(within) - 1).alias("slot"),
        *keep,
    )


def write_shards(documents: DataFrame, path: str, shards: int = 40) -> None:
    """Write doc_id and text as Parquet with a folder for each shard, in slot order."""
    placed = assign_shards(documents, shards, keep=("text",))
    placed.select("doc_id", "text", "slot", "shard").write.partitionBy("shard").parquet(path)
