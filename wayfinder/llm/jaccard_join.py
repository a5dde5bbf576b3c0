"""Groups of texts whose word shingles are nearly the same.

Two texts link when their shingle sets share at least 85 % of their union.  The join is exact:

1. Equal sets are one node, so copies cost nothing further.
2. Shingles have one order for all texts: frequent ones last, else by hash.  Linked sets share
   one of their first ``n - ceil(0.85 n) + 1`` shingles, so only texts with such a shingle in
   common are candidates.  Passages that many texts contain come last and bring none together.
3. Texts with a shingle in common are first compared with one of them, and then, in turns, with
   a few others by chance, which joins the bulk of any group of near copies at a cost that grows
   with its size alone.  What is in different groups after that meets in tiles of one shingle
   and one band of sizes.  Each set has a bitmap of its hashed shingles; every bit in which two
   bitmaps differ is a shingle that only one set has, which bounds the overlap from above.
4. Candidates within the bound are decided by intersecting their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.llm.components import components
from wayfinder.llm.shingles import shingle_sets
from wayfinder.session import materialize

PERCENT = 85
#: A shingle in more texts than this comes late in the order.
FREQUENT = 4
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 16
#: The same for candidates that are still open after the first bound: long texts fill a small bitmap.
WIDE_WORDS = 512
#: Texts of the same shingle that each text is compared with by chance in a turn.
PARTNERS = 12
#: Only texts that differ by less than this share of what is allowed count as likely links there: a
#: candidate that fails keeps others from being passed on.
CLEARLY = 0.95
#: Turns end when one finds fewer links, or likely ones, than this share of the groups that still meet.
LEAST_JOINED = 0.02
#: Bits of the tables that tell tasks about frequent shingles and about candidates.  A full
#: table costs time, never a link.
TABLE_BITS = 24


def _positions(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _bit_table(hashes: DataFrame, column: str) -> Broadcast:
    """A table of bits, sent to every task, in which the places of the given hashes are set."""
    place = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    words = hashes.groupBy(F.shiftright(place, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(32)).cast("int"))).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    for row in words.toLocalIterator():
        table[row["word"]] = row["bits"]
    bits = np.unpackbits(table.view(np.uint8), bitorder="little")
    return hashes.sparkSession.sparkContext.broadcast(np.packbits(bits))


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = _positions(hashes)
    return (table[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def _frequent(docs: DataFrame) -> Broadcast:
    """Shingles in many texts, among the quarter of all with the smallest hashes.

    Only small hashes come early enough in the order to matter.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [s[: np.searchsorted(s, np.uint64(1 << 62))] for s in shingle_sets(batch.column(0))]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *low]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": values.view(np.int64), "n": counts.astype(np.int32)})

    counts = docs.select("text").mapInArrow(counted, "shingle long, n int").groupBy("shingle").agg(F.sum("n").alias("n"))
    return _bit_table(counts.where(F.col("n") > FREQUENT), "shingle")


def _node(shingles: np.ndarray) -> int:
    """A number for the set; never negative, so that it sorts as such."""
    if not len(shingles):
        return -1
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (shingles ^ places) * np.uint64(0xD6E8FEB86659FD93)
    return int(np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1))


def _bitmap(shingles: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """Each shingle flips one bit."""
    counts = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _described(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's set: node, size, number of rare shingles, bitmap and the shingles that
    candidates are found by."""
    frequent = _frequent(docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, rare, bitmaps, firsts = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                n = len(shingles)
                nodes.append(_node(shingles))
                sizes.append(n)
                bitmaps.append(_bitmap(shingles))
                needed = n - -(-percent * n // 100) + 1 if n else 0
                late = _marked(frequent.value, shingles)
                rare.append(n - int(late.sum()))
                early = shingles[~late][:needed]
                firsts.append(np.concatenate([early, shingles[late][: needed - len(early)]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.int64()),
                 pa.array(bitmaps, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "node", "size", "rare", "bitmap", "firsts"],
            )

    return docs.mapInArrow(
        described, "doc_id long, node long, size long, rare long, bitmap array<long>, firsts array<long>"
    )


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of shingle and node without repeats, of shingles that several nodes have; ``first``
    is the one of these nodes with the fewest rare shingles.  Among edited copies of one text that
    is the text itself, or the copy closest to it, which most of the others link to."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, first = None, None  # of the row before
        last = None
        for batch in batches:
            tokens = np.asarray(batch.column("shingle"))
            nodes = np.asarray(batch.column("node"))
            if not len(tokens):
                continue
            opens = np.ones(len(tokens), bool)
            opens[1:] = tokens[1:] != tokens[:-1]
            opens[0] = tokens[0] != shingle
            again = np.zeros(len(tokens), bool)
            again[1:] = ~opens[1:] & (nodes[1:] == nodes[:-1])
            again[0] = not opens[0] and nodes[0] == last
            heads = np.where(opens, np.arange(len(tokens)), -1)
            heads = np.maximum.accumulate(heads)
            centres = np.where(heads >= 0, nodes[heads], first if first is not None else 0)
            kept = ~opens & ~again & (centres != nodes)
            shingle, last, first = tokens[-1], nodes[-1], centres[-1]
            yield pa.RecordBatch.from_pydict(
                {"shingle": tokens[kept], "node": nodes[kept], "first": centres[kept]}
            )

    return (
        rows.repartition("shingle").sortWithinPartitions("shingle", "rare", "node")
        .mapInArrow(streamed, "shingle long, node long, first long")
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Do sizes and bitmaps of ``a`` and ``b`` leave room for enough overlap?"""
    n, m = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum(
        (F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0)
    )
    # An overlap of o is enough if (100 + percent) * o >= percent * (n + m).  The bitmaps stand in
    # the condition only once: the JVM does not compile the join's loop when it gets too long.
    least = percent * (n + m)
    return ((100 + percent) * F.least(n, m) >= least) & ((100 + percent) * (n + m - differ) >= 2 * least)


def _chance_links(rows: DataFrame, percent: int) -> DataFrame:
    """Candidates ``a`` and ``b`` from different groups that share a shingle, a few for each text.

    Two bitmaps tell about how many shingles two sets do not share, even if the texts are long,
    and only likely links count: what is missed here, the tiles find.  A task passes on only candidates that would join two groups which it has not joined yet, so
    there are fewer of them than texts.
    """

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while (above := joined.get(x, x)) != x:
                joined[x] = joined.get(above, above)
                x = above
            return x

        for batch in batches:
            shingle, node, component, size = (np.asarray(batch.column(i)) for i in range(4))
            bitmap = batch.column(4).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, BITMAP_WORDS)
            found = []
            for step in range(1, min(PARTNERS, len(node) - 1) + 1):
                x = np.flatnonzero((shingle[step:] == shingle[:-step]) & (component[step:] != component[:-step]))
                total = size[x] + size[x + step]
                odd = np.bitwise_count(bitmap[x] ^ bitmap[x + step]).sum(axis=1, dtype=np.int64) / (32 * BITMAP_WORDS)
                # Several shingles may flip the same bit, up to half of all bits.
                differ = -32 * BITMAP_WORDS * np.log(np.maximum(1 - odd, 1e-9))
                x = x[(100 + percent) * differ <= CLEARLY * (100 - percent) * total]
                for a, b in zip(x.tolist(), (x + step).tolist()):
                    one, other = root(int(component[a])), root(int(component[b]))
                    if one != other:
                        joined[one] = other
                        found.append((int(node[a]), int(node[b])))
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    dealt = rows.select("shingle", "node", "component", "size", "bitmap", F.xxhash64("node", "shingle").alias("place"))
    return (
        dealt.repartition("shingle").sortWithinPartitions("shingle", "place").drop("place")
        .mapInArrow(met, "a long, b long").distinct()
    )


def _within_bound(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that bitmaps wide enough for long texts leave over."""
    bitmaps = materialize(_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), WIDE_WORDS))
    left = bitmaps.select(F.col("node").alias("a"), F.col("size").alias("n"), F.col("shingles").alias("left"))
    right = bitmaps.select(F.col("node").alias("b"), F.col("size").alias("m"), F.col("shingles").alias("right"))
    flipped = F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    most = F.floor((F.col("n") + F.col("m") - F.aggregate(flipped, F.lit(0), lambda total, x: total + x)) / 2)
    enough = 100 * most >= percent * (F.col("n") + F.col("m") - most)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose sets overlap enough."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - both
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def _sets(docs: DataFrame, nodes: DataFrame, bitmap_words: int = 0) -> DataFrame:
    """The sizes and whole shingle sets of the given nodes, or their bitmaps of so many words."""
    wanted = _bit_table(nodes.select(F.shiftleft("node", 1).alias("node")), "node")

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch.column(0)):
                node = _node(shingles)
                if node >= 0 and node not in found and _marked(wanted.value, np.array([node << 1], np.uint64))[0]:
                    values = _bitmap(shingles, bitmap_words) if bitmap_words else shingles.view(np.int64)
                    found[node] = len(shingles), values
            sizes, values = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(sizes, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                ["node", "size", "shingles"],
            )

    return docs.select("text").mapInArrow(selected, "node long, size long, shingles array<long>").groupBy("node").agg(
        F.first("size").alias("size"), F.first("shingles").alias("shingles")
    )


def _stars(groups: DataFrame) -> DataFrame:
    """Links that hold the same groups together, one for each node."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """For each document: ``key``, ``n_shingles`` and ``component_id``, the smallest key that it
    reaches over links, itself included.

    Texts that are null or without words have no shingles and stand alone.  Rows that repeat a
    key are documents of their own.  Keys are whole numbers.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = materialize(_described(docs, percent))
    nodes = described.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap")
    )
    described_nodes = nodes.select("node", "size", "bitmap")
    shared = materialize(_shared(described.select("node", "rare", F.explode("firsts").alias("shingle"))))

    # Near copies of the first node of any shingle.
    pairs = shared.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    a, b = described_nodes.alias("x"), described_nodes.alias("y")
    pairs = pairs.join(a, F.col("a") == F.col("x.node")).join(b, F.col("b") == F.col("y.node"))
    pairs = materialize(pairs.where(_may_link("x", "y", percent)).select("a", "b"))
    groups = components(_linked(docs, pairs, percent))

    # The others, where a tile holds several groups.
    def band(size: Column) -> Column:
        return F.floor(F.log2(size)).cast("int")

    members = materialize(shared.select("shingle", "node").union(shared.select("shingle", "first").distinct()))
    while True:
        rows = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
            F.count("*").alias("groups"), F.max_by("component", "count").alias("largest")
        )
        rows = materialize(rows.join(mixed.where("groups > 1"), "shingle"))
        crowded = rows.where(F.col("groups") > PARTNERS)
        met = materialize(_chance_links(crowded.join(described_nodes, "node"), percent))
        least = LEAST_JOINED * rows.select("component").distinct().count()
        if met.count() <= least:
            break
        found = materialize(_linked(docs, met, percent))
        groups = components(_stars(groups).union(found))
        if found.count() <= least:
            break
    # Only members of smaller groups look for partners, in each band that can hold links to them.
    rows = rows.join(described_nodes, "node").withColumn("band", band(F.col("size")))
    bands = F.array_distinct(F.array(band(F.col("size") * percent / 100), band(F.col("size") * 100 / percent)))
    seekers = rows.where("component != largest").withColumn("tile", F.explode(bands))
    met = seekers.alias("x").join(
        rows.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.tile") == F.col("y.band"))
        & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent),
    )
    late = met.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    tried = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    late = materialize(late.join(tried, ["a", "b"], "left_anti"))
    late = materialize(_within_bound(docs, late, percent))
    groups = components(_stars(groups).union(_linked(docs, late, percent)))

    named = groups.join(nodes.select("node", "doc_id"), "node")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = named.join(names, "component").select("node", "component_id")
    alone = nodes.join(grouped, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return described.join(alone, "node", "left").select(
        F.col("doc_id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
