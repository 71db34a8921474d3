"""Benchmark passages in a corpus, found by SimHash fingerprints of item-sized windows.

A window as long as a benchmark item is fingerprinted wherever a text holds one of the item's
five-word shingles; without a common shingle the two have nothing in common, so no passage is
missed. Fingerprints are cut into blocks and every item is indexed under all block values near its
own. By the pigeonhole principle all items within the radius of a window share a block with it.
Candidates are then compared exactly, by their shingles weighted by how often they occur.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.session import staged

SHINGLE = 5
"""Words in a shingle."""
RADIUS = 23
"""Bits in which a fingerprint may differ; similar passages stay far below it."""
BLOCKS = 8
"""Blocks of a fingerprint; within the radius some block differs in at most two bits."""
SIMILARITY = 0.8
ANCHOR_BITS = 128
"""Bits per benchmark shingle in the filter that finds places to look at."""
ANCHOR_SLICES = (0, 21, 42)
"""Where the parts of a shingle's hash begin that set its bits in the filter."""

_WORDS = r"filter(split(lower(text), '[ \\t\\n\\x0B\\f\\r]+'), w -> w <> '')"


def shingled(texts: DataFrame) -> DataFrame:
    """Adds `grams`, the hashes of all runs of five words; empty for shorter and null texts."""
    words = texts.withColumn("words", F.expr(_WORDS))
    run = ", ".join(f"words[i + {k}]" for k in range(SHINGLE))
    grams = f"if(size(words) >= {SHINGLE}, transform(sequence(0, size(words) - {SHINGLE}), i -> xxhash64({run})), array())"
    return words.withColumn("grams", F.expr(grams)).drop("words")


def fingerprint(grams: Column) -> Column:
    """64-bit SimHash: each bit is what most shingles have there."""
    half = F.size(grams) / 2

    def bit(k: Column) -> Column:
        votes = F.aggregate(grams, F.lit(0), lambda a, g: a + F.call_function("getbit", g, k).cast("int"))
        return F.when(votes > half, F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda a, k: a.bitwiseOR(bit(k)))


def _block(print_: Column, k: Column) -> Column:
    width = 64 // BLOCKS
    return F.call_function("shiftrightunsigned", print_, k * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def _near_values(value: Column) -> Column:
    """A block's value and all that differ from it in one or two bits."""
    width = 64 // BLOCKS
    flips = sorted({(1 << a) | (1 << b) for a in range(width) for b in range(width)} | {0})
    return F.transform(F.array(*map(F.lit, flips)), lambda f: value.bitwiseXOR(f))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which each counts as often as it occurs."""

    def times(grams: Column, gram: Column) -> Column:
        return F.size(F.filter(grams, lambda x: x == gram))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, g: n + F.least(times(a, g), times(b, g)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of `documents` (doc_id, text) that repeat an item of `benchmark` (item_id, text).

    Returns a row for each document and item at least `similarity` alike in five-word shingles:
    doc_id, item_id, first_word and n_words of the most similar window (the earliest among equals),
    bits_apart and similarity. Clean documents have no row. Items under five words say too little
    to be searched for. Null texts match nothing; rows with null or repeated ids are searched like
    others, and rows with equal ids count as one document. Other columns are not read.
    """
    items = shingled(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))).drop("text")
    items = staged(items.withColumn("print", fingerprint(F.col("grams"))), "items").where(F.size("grams") > 0)
    spots = items.select("item_id", F.size("grams").alias("size"), F.posexplode("grams").alias("at", "gram"))
    total = spots.count()
    bits = max(12, (ANCHOR_BITS * total).bit_length())

    # a Bloom filter of the benchmark's shingles: its size follows the benchmark, not the corpus
    def places(gram: Column) -> list[Column]:
        shifted = (F.call_function("shiftrightunsigned", gram, F.lit(k)) for k in ANCHOR_SLICES)
        return [x.bitwiseAND(F.lit((1 << bits) - 1)) for x in shifted]

    place = spots.select(F.explode(F.array(*places(F.col("gram")))).alias("place"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    words = dict(place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(mask)).collect())
    filled = ",".join(str(words.get(k, 0)) for k in range(1 << (bits - 6)))
    table = F.split(F.lit(filled), ",").cast("array<long>")  # Spark folds this into one constant

    def is_anchor(gram: Column) -> Column:
        held = (
            F.call_function("getbit", F.get(table, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
            for at in places(gram)
        )
        return reduce(and_, held)

    texts = shingled(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).drop("text")
    numbered = F.transform("grams", lambda g, i: F.when(is_anchor(g), i))
    # the row number also keeps Spark from working out the anchors a second time for the filter
    touched = texts.select("doc_id", "grams", F.array_compact(numbered).alias("anchors"), F.monotonically_increasing_id().alias("row"))
    touched = staged(touched.where(F.size("anchors") > 0), "touched")

    anchors = touched.select("row", F.size("grams").alias("length"), F.explode(F.transform("anchors", lambda i: F.struct(i.alias("i"), F.get("grams", i).alias("gram")))).alias("a"))
    first = F.greatest(F.lit(0), F.least(F.col("a.i") - F.col("at"), F.col("length") - F.col("size")))
    windows = anchors.join(spots, F.col("a.gram") == F.col("gram")).select("row", "size", first.alias("first")).distinct()
    window = F.slice("grams", F.col("first") + 1, F.col("size"))
    windows = touched.join(windows, "row").select("doc_id", "first", "size", window.alias("grams"))
    windows = staged(windows.withColumn("print", fingerprint(F.col("grams"))), "windows")

    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    asked = windows.select("*", blocks).withColumn("value", _block(F.col("print"), F.col("block"))).alias("w")
    index = items.select("*", F.size("grams").alias("size"), blocks)
    index = index.withColumn("value", F.explode(_near_values(_block(F.col("print"), F.col("block"))))).alias("i")
    apart = F.bit_count(F.col("w.print").bitwiseXOR(F.col("i.print")))
    same = [F.col(f"w.{c}") == F.col(f"i.{c}") for c in ("size", "block", "value")]
    alike = weighted_similarity(F.col("w.grams"), F.col("i.grams"))
    found = asked.join(index, [*same, apart <= RADIUS]).select(
        "w.doc_id", "i.item_id", "w.first", "w.size", apart.alias("bits_apart"), alike.alias("similarity")
    )
    best = F.max_by(F.struct("first", "size", "bits_apart", "similarity"), F.struct("similarity", -F.col("first")))
    return (
        found.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("b"))
        .select("doc_id", "item_id", F.col("b.first").alias("first_word"), (F.col("b.size") + SHINGLE - 1).alias("n_words"), "b.bits_apart", "b.similarity")
    )
