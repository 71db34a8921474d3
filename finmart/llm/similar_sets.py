"""Documents linked by the Jaccard similarity of their five-word shingles, with a prefix tree.

Shingles have one global order: rare ones first, then by hash. Two similar sets then share a
shingle among their first few (the prefix), so only documents that meet under a prefix shingle are
compared. Sets to compare are stored in a tree over the ordered shingles; a probing set walks the
tree, sharing the overlap counted so far between all sets below a node, and leaves a subtree as
soon as what remains cannot reach the similarity.

Equal sets are one set from the start. In a first round every document is compared with one other:
of the smallest documents under its prefix shingles and those next smaller than itself, the one it
meets most often. The second round takes the others of these that still lie in another component.
Further rounds draw a few pairs from different components that meet, as long as this brings many of
them together; the last round takes all documents that meet and still lie in different components.
Groups of copies, equal or near, thus hardly ever become lists of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.components import connected_components
from finmart.session import remove_staged, small_batches, staged
from finmart.llm.words import hashed_words, mix, rolling

SHINGLE = 5
"""Words in a shingle."""
FREQUENT_SHINGLES = 400_000
"""Shingles that go to the end of the global order; any choice gives the same links."""
PARITY_WORDS = 8
"""64-bit words of a set's parity bits."""
GROUP_PARTS = 16
"""Tasks that may share the documents compared with one and the same document."""
FILTER_BITS = 23
"""Two to this power are the bits of the filter that spares documents without a partner."""


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text under five words is one shingle."""
    for words in hashed_words(column):
        hashes, at = rolling(words, SHINGLE)
        bounds = np.searchsorted(at, words.starts)
        for row, count in enumerate(words.counts.tolist()):
            if count >= SHINGLE:
                yield np.unique(hashes[bounds[row] : bounds[row + 1]])
            elif count:
                own = words.hashes[words.starts[row] : words.starts[row + 1]].tobytes()
                yield mix(np.frombuffer(hashlib.blake2b(own, digest_size=8).digest(), dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _frequent(texts: DataFrame, limit: int) -> np.ndarray:
    """The most frequent shingles among those that different texts of a batch share.

    Near copies mostly have the same smallest hash, and of such texts only the first one counts:
    what only copies share may stay early in the order, where it brings them together.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, held = {}, 0
            for k, one in enumerate(shingle_sets(batch.column(1)), 1):
                if len(one) and int(one[0]) not in sets:
                    sets[int(one[0])] = one
                    held += len(one)
                if sets and (held > 1_000_000 or k == batch.num_rows):
                    values, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                    often = counts > 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
                    )
                    sets, held = {}, 0

    counted = texts.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one of any similar set's first shingles."""
    return size + (-percent * size // 100) + 1 if size else 0


def _signed(texts: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, parity, prefix) for each document."""
    frequent = _frequent(texts, FREQUENT_SHINGLES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 64 * PARITY_WORDS
        for batch in batches:
            sizes, keys, parities, prefixes = [], [], [], []
            for one in shingle_sets(batch.column(1)):
                late = np.zeros(len(one), dtype=bool)
                if len(frequent) and len(one):
                    late = frequent[np.minimum(np.searchsorted(frequent, one), len(frequent) - 1)] == one
                ordered = np.concatenate([one[~late], one[late]])
                sizes.append(len(one))
                keys.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest())
                odd = np.bincount((one % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                prefixes.append(ordered[: prefix_length(len(one), percent)].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            parity = np.array(parities, dtype=np.int64).reshape(-1, PARITY_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    *(pa.array(parity[:, k]) for k in range(PARITY_WORDS)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_key", *_PARITY, "prefix"],
            )

    parity = "".join(f"{p} long, " for p in _PARITY)
    return texts.mapInArrow(sign, f"doc_id long, n_shingles long, set_key binary, {parity}prefix array<long>")


_PARITY = [f"p{k}" for k in range(PARITY_WORDS)]


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only where sizes or parity bits prove that two sets are not similar.

    Each shingle of one set alone flips one parity bit, so the bits that differ are at most the
    shingles not shared.
    """
    low, high = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    apart = reduce(add, (F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in _PARITY))
    return (100 * low >= percent * high) & ((100 + percent) * apart <= (100 - percent) * (low + high))


def parity_bytes(shingles: np.ndarray) -> bytes:
    """Parity bits of a set, at least one for each shingle."""
    bits = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """Parity bits in which two sets differ; the longer one is folded to the shorter one's size."""
    x, y = (np.frombuffer(v, dtype=np.uint64) for v in sorted((a, b), key=len))
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


class PrefixTree:
    """Sets of ordered shingles that share their common beginnings."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]

    def similar(self, probe: np.ndarray, percent: int) -> list[int]:
        """Positions of the sets whose Jaccard similarity to the probe is at least `percent`."""
        found, open_nodes = [], [(0, len(self.sets), 0, 0)]
        while open_nodes:
            first, last, depth, overlap = open_nodes.pop()
            low, high = self.sets[first], self.sets[last - 1]
            # in sorted order the first and the last set bound what all sets below the node share
            reach = min(len(low), len(high))
            differ = np.flatnonzero(low[depth:reach] != high[depth:reach])
            end = depth + int(differ[0]) if len(differ) else reach
            if end > depth:
                edge = low[depth:end]
                at = np.searchsorted(probe, edge)
                overlap += int((probe[np.minimum(at, len(probe) - 1)] == edge).sum())
                left = len(probe) - int(at[-1])
            else:
                left = len(probe) - (int(np.searchsorted(probe, low[depth - 1])) if depth else 0)
            # union = sizes - overlap, so this overlap is needed with the smallest set that may follow
            most = overlap + left
            if (100 + percent) * most < percent * (len(probe) + max(end, most)):
                continue
            while first < last and len(self.sets[first]) == end:
                if (100 + percent) * overlap >= percent * (len(probe) + end):
                    found.append(self.order[first])
                first += 1
            while first < last:  # one child for each next shingle
                step = self.sets[first][end]
                stop = first + 1
                while stop < last and self.sets[stop][end] == step:
                    stop += 1
                open_nodes.append((first, stop, end, overlap))
                first = stop
        return found


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, stored."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    wanted = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    rows = words.toArrow()  # the filter has a fixed size
    wanted[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(wanted.view(np.uint64))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            hit = (shared.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1)
            batch = batch.filter(pa.array(hit.astype(bool)))
            kept = list(shingle_sets(batch.column(1)))
            columns = [[len(s) for s in kept], [parity_bytes(s) for s in kept], [s.tobytes() for s in kept]]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n", "parity", "shingles"])

    found = texts.select("doc_id", "text", place.alias("place")).mapInArrow(
        sets, "doc_id long, n long, parity binary, shingles binary"
    )
    found = staged(found.where("n > 0"), "sets")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            parities = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)
            near = [(100 + percent) * bits_apart(x, y) <= (100 - percent) * n for (x, y), n in zip(parities, sizes, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    # whole sets only travel for pairs that parity bits in proportion to their size do not rule out
    one, two = (found.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    sized = pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", "parity_a", "parity_b")
    pairs = staged(sized.mapInArrow(possible, "a long, b long"), "pairs")
    # each set goes once to every group it is compared in: the common partner b first, then the others
    groups = pairs.select("b", F.pmod(F.xxhash64("a"), F.lit(GROUP_PARTS)).alias("part"), F.col("a").alias("doc_id"))
    groups = groups.union(groups.select("b", "part", F.col("b").alias("doc_id")).distinct())
    members = groups.join(found.select("doc_id", "shingles"), "doc_id").select("b", "part", "doc_id", "shingles")
    members = members.repartition("b", "part").sortWithinPartitions("b", "part", F.col("doc_id") != F.col("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, probes = None, []
        for batch in batches:
            b, part, ids = (batch.column(k).to_numpy() for k in range(3))
            new = np.flatnonzero((b[1:] != b[:-1]) | (part[1:] != part[:-1])) + 1
            keep: list[int] = []
            for start, end in zip([0, *new], [*new, len(b)] if len(b) else [], strict=False):
                if group != (b[start], part[start]):
                    group, probes = (b[start], part[start]), []
                middle = start + int((ids[start:end] == b[start]).sum())
                sets = [np.frombuffer(x, dtype=np.uint64) for x in batch.column(3).slice(start, end - start).to_pylist()]
                probes += sets[: middle - start]
                if middle < end:
                    tree = PrefixTree(sets[middle - start :])
                    keep += sorted({middle + i for probe in probes for i in tree.similar(probe, percent)})
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(b[keep])], ["a", "b"])

    links = staged(members.mapInArrow(compare, "a long, b long"), "links")
    remove_staged(found, pairs)
    return links


def _reach(a: str, b: str, percent: int) -> Column:
    """Under their first common shingle, two sets share at most what follows it in either."""
    left = F.least(*(F.col(f"{x}.n_shingles") - F.col(f"{x}.at") for x in (a, b)))
    return (100 + percent) * left >= percent * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _divided(placed: DataFrame) -> DataFrame:
    """The rows of shingles whose documents still lie in different components."""
    own = Window.partitionBy("shingle")
    ends = {"low": F.min("component").over(own), "high": F.max("component").over(own), "n": F.count("*").over(own)}
    return placed.withColumns(ends).where("low <> high and n > 2").drop(*ends)


def _across_components(rows: DataFrame, seed: int, percent: int) -> DataFrame:
    """A few pairs (a, b) from different components: one document of each under a shingle with two others.

    These are one of the component with most documents there and one of the component before it.
    Documents are drawn anew for each shingle and seed, so components of one group of near copies meet
    many others, and the pairs are never more than twice the rows.
    """
    drawn = rows.repartition("shingle").groupBy("shingle", "component").agg(
        F.max_by(F.struct("doc_id", "n_shingles", "at"), F.xxhash64("doc_id", "shingle", F.lit(seed))).alias("x"), F.count("*").alias("n")
    )
    order = Window.partitionBy("shingle").orderBy(F.desc("n"), F.xxhash64("component", "shingle", F.lit(seed)), "component")
    others = F.array_distinct(F.array(F.first("x").over(order), F.lag("x").over(order)))
    pairs = drawn.withColumns({"others": others, "place": F.row_number().over(order)}).where("place > 1")
    pairs = pairs.select("x", F.explode("others").alias("y")).where(_reach("x", "y", percent))
    return pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def link_similar(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents by links between texts whose shingle sets are similar.

    Words are runs without ASCII white space, A-Z as a-z; a set holds a text's distinct runs of
    five words, or the whole text if it has fewer. Two documents link when 100 x common shingles
    >= percent x shingles of either. Returns a row for each input row: doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links. Null, empty and blank texts have no
    shingles and link with nothing; a row with a null id has a null component. Rows that repeat an
    id have a row each. Other columns are not read.
    """
    with small_batches(documents.sparkSession):
        return _link_similar(documents, percent)


def _link_similar(documents: DataFrame, percent: int) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = staged(_signed(texts, percent), "shingles")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    columns = ["n_shingles", "prefix"]
    chosen = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", *columns)).alias("r")).select("r.*")

    posted = chosen.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "shingle"))
    under = Window.partitionBy("shingle").orderBy("n_shingles", "doc_id")
    one = F.struct("doc_id", "n_shingles", "at")
    posted = posted.withColumns({"own": one, "first": F.first(one).over(under), "next": F.lead("doc_id").over(under), "last": F.lag(one).over(under)})
    met = F.array_distinct(F.array(*(F.when(_reach("own", p, percent), F.col(f"{p}.doc_id")) for p in ("first", "last"))))
    met = F.when(F.col("last").isNotNull(), F.array_compact(met))
    shared = posted.where("last is not null or next is not null")
    shared = staged(shared.select("shingle", "doc_id", "n_shingles", "at", F.col("first.doc_id").alias("first"), met.alias("met")), "postings")

    sizes = usable.select("doc_id", "n_shingles", *_PARITY).dropDuplicates(["doc_id"])
    pairs = shared.select(F.col("doc_id").alias("a"), F.explode("met").alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("met"))

    def likely_pairs(pairs: DataFrame) -> DataFrame:
        """The pairs that sizes and parity bits do not rule out, stored."""
        found = pairs.join(sizes.alias("x"), F.col("a") == F.col("x.doc_id")).join(sizes.alias("y"), F.col("b") == F.col("y.doc_id"))
        return staged(found.where(_may_be_similar("x", "y", percent)).select(*pairs.columns), "pairs")

    likely = likely_pairs(pairs)
    nearest = likely.groupBy("a").agg(F.max_by("b", F.struct("met", -F.col("b"))).alias("b"))
    nearest = staged(nearest, "pairs")
    components = staged(connected_components(_verified(nearest, texts, percent)), "components")

    def joined(pairs: DataFrame) -> DataFrame:
        """The components after a comparison of further pairs."""
        if pairs.isEmpty():
            return components
        # links between the same two components are one link
        one, two = (components.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
        links = _verified(pairs, texts, percent).join(one, "a", "left").join(two, "b", "left")
        links = links.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
        merged = staged(connected_components(links), "merged")
        moved = components.alias("c").join(merged.alias("m"), F.col("c.component") == F.col("m.node"), "left")
        moved = moved.select("c.node", F.coalesce("m.component", "c.component").alias("component"))
        return staged(moved.union(merged.join(components, "node", "left_anti")), "components")

    one, two = (components.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    others = likely.join(nearest, ["a", "b"], "left_anti").join(one, "a", "left").join(two, "b", "left")
    others = others.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    others = staged(others, "pairs")
    remove_staged(likely, nearest)
    components = joined(others)

    # documents under one shingle that no link has brought together yet
    open_rows, former = shared.drop("met").withColumn("component", F.col("doc_id")), None
    while True:
        moved = open_rows.drop("component").join(components, F.col("doc_id") == F.col("node"), "left").drop("node")
        moved = staged(_divided(moved.withColumn("component", F.coalesce("component", "doc_id"))), "open")
        remove_staged(shared)
        open_rows = shared = moved
        apart = open_rows.select("component").distinct().count()
        if not apart or (former and 50 * apart > 49 * former):  # the rounds grow with the logarithm of the components
            break
        former = apart
        components = joined(likely_pairs(_across_components(open_rows, apart, percent)).select("a", "b"))

    open_rows = staged(open_rows.join(sizes.drop("n_shingles"), "doc_id"), "open")
    remove_staged(shared)
    x, y = open_rows.alias("x"), open_rows.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.doc_id") < F.col("y.doc_id"))
    untested = (F.col("x.first") != F.col("y.doc_id")) & (F.col("y.first") != F.col("x.doc_id"))
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & untested & _reach("x", "y", percent) & _may_be_similar("x", "y", percent))
    components = joined(staged(across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), "pairs"))
    remove_staged(open_rows)

    copies = usable.groupBy("set_key").agg(F.min("doc_id").alias("copy_of"))
    copies = copies.join(components, F.col("copy_of") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "copy_of").alias("component_id")
    )
    linked = (F.col("s.set_key") == F.col("c.set_key")) & (F.col("s.n_shingles") > 0) & F.col("s.doc_id").isNotNull()
    return signed.alias("s").join(copies.alias("c"), linked, "left").select(
        "s.doc_id", "s.n_shingles", F.coalesce("c.component_id", "s.doc_id").alias("component_id")
    )
