"""Spread documents over a fixed number of shards without parting equal texts.

Groups of equal texts are packed best fit decreasing: sorted by size, each
enters the shard with the least room that still holds it, found in a
balanced tree.  The capacity is the smallest for which the given number of
shards is enough, so shards come out nearly equal.

Only a bounded list of items is packed in one place.  A group larger than a
few thousandths of a shard is an item of its own, and there can only be so
many of those; smaller groups share a fixed number of bundles by a hash of
their text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.numbering import numbered
from delaylens.operators.storing import stored

#: Bundles of small groups per shard; groups of at least a bundle's mean size are packed alone.
BUNDLES_PER_SHARD = 256


class RoomTree:
    """Bins ordered by room in a two-level balanced tree: sorted leaves of bounded size."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.highest: list[tuple[int, int]] = []

    def add(self, room: int, bin_: int) -> None:
        if not self.leaves:
            self.leaves.append([])
            self.highest.append((room, bin_))
        at = min(bisect_left(self.highest, (room, bin_)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, bin_))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.highest[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.highest[at] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.highest, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[at] = leaf[-1]
        else:
            del self.leaves[at], self.highest[at]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, bins numbered in the order they are opened.

    Equal sizes are packed in the order given.  An item larger than
    ``capacity`` has a bin to itself.
    """
    bins, tree, opened = [0] * len(sizes), RoomTree(), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, at = tree.take(sizes[i]) or (capacity, opened)
        opened += at == opened
        bins[i] = at
        if room > sizes[i]:
            tree.add(room - sizes[i], at)
    return bins


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best fit decreasing into ``bins`` bins at the smallest capacity that does.

    Items larger than an even share get a bin of their own first, so that
    they do not loosen the others' capacity.
    """
    place = [0] * len(sizes)
    rest = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    total, first = sum(sizes), 0
    while rest and first < bins - 1 and sizes[rest[0]] * (bins - first) >= total:
        place[rest[0]] = first
        total -= sizes[rest[0]]
        rest, first = rest[1:], first + 1
    own, left = [sizes[i] for i in rest], bins - first
    low, high = -(-total // left), total
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(own, middle), default=0) < left and (not own or own[0] <= middle):
            high = middle
        else:
            low = middle + 1
    for i, b in zip(rest, best_fit_decreasing(own, low)):
        place[i] = first + b
    return place


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): the place of every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as an
    empty one.  Equal texts are in one shard.  ``slot`` numbers a shard's
    documents from 0 without gaps.  Other columns are not read, rows with a
    repeated or null id each get a place, and an empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("_text")), "texts")
    group = ["_text", "text_crc32", "size"]
    sizes = stored(rows.groupBy(*group).agg(F.sum("size").alias("bytes")), "text-groups")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bundles = shards * BUNDLES_PER_SHARD
    large = F.col("bytes") > F.lit(total // bundles)
    bundle = F.pmod(F.hash("_text"), F.lit(bundles)).cast("long")
    alone = sizes.where(large).orderBy(F.desc("bytes"), *group).collect()
    shared = (sizes.where(~large).groupBy(bundle.alias("_bundle")).agg(F.sum("bytes").alias("bytes"))
              .orderBy("_bundle").collect())
    places = even_bins([r["bytes"] for r in alone] + [r["bytes"] for r in shared], shards)
    spark = docs.sparkSession
    of_groups = spark.createDataFrame(
        [(r["_text"], r["text_crc32"], r["size"], p) for r, p in zip(alone, places)],
        "_text long, text_crc32 long, size long, _own int")
    of_bundles = spark.createDataFrame(
        [(r["_bundle"], p) for r, p in zip(shared, places[len(alone):])], "_bundle long, _shared int")
    # both lists hold at most `bundles` rows, whatever the number of documents
    placed = (rows.join(F.broadcast(of_groups), group, "left")
              .withColumn("_bundle", bundle).join(F.broadcast(of_bundles), "_bundle", "left")
              .select(id_col, "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard")))
    return numbered(stored(placed, "shards"), "shard", [id_col], "slot")
