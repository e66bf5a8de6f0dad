"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of word shingles.  A shingle weighs as much as
the share of its words that differ from each other, so that runs of repeated
words, as in junk and tables, hardly make documents candidates.  Each shingle owns a region
as wide as its weight, into which a hash throws darts at the same places in
every document.  A dart also names a coordinate of the signature, and the
earliest dart of each coordinate is kept.  Two documents agree on a
coordinate with a probability equal to their weighted Jaccard similarity,
and a signature takes time in proportion to the shingles plus its own
length, not to their product.

Documents that agree on a whole band of coordinates are candidates.  These
are gathered into groups by connected components, and within a group every
pair is compared exactly, in blocks of bounded size.  Documents with the
same weighted shingles are treated as one, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.graph import local_components
from delaylens.operators.components import connected_components
from delaylens.operators.storing import stored

#: Bands and their length: at a similarity of 0.8, one pair in 9,000 agrees on no band.
BANDS, BAND_ROWS = 30, 6
#: Documents signed at a time, and documents of a group that are compared at a time.
SLICE_ROWS, BLOCK_ROWS = 1_000, 512
_LOW = np.uint64(0xFF)
_WORD = re.compile(r"\w+")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = x + np.uint64(salt * int(_ODD[1]) % 2**64)
    x = (x ^ (x >> np.uint64(33))) * _ODD[4]
    x = (x ^ (x >> np.uint64(33))) * _ODD[5]
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of them; the empty word is 0."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word) if word else 0
        return found


def _marked(hashes: np.ndarray, different: np.ndarray) -> np.ndarray:
    return hashes & ~_LOW | different


def shingle_weights(hashes: np.ndarray, size: int) -> np.ndarray:
    """The share of different words in each shingle of ``size`` words, at most 255."""
    return (hashes & _LOW).astype(float) / size


def shingle_sets(texts: pd.Series, known: WordHashes, size: int = 5,
                 counted: bool = False) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words.

    Words are runs of letters, digits and underscores in lower case.  A
    shorter text is one shingle, and one without words, but not blank,
    counts as a single word.  The lowest byte of a hash is the number of
    different words in the shingle (see ``shingle_weights``).  With ``counted``, the n-th occurrence of a
    shingle is an element of its own, so that set sizes are weights.
    """
    words = []
    for text in texts:
        own = _WORD.findall((text or "").lower()) or (text or "").split()
        words.append(own + [""] * (size - len(own)) if 0 < len(own) < size else own)
    ends = np.cumsum([0, *map(len, words)])
    flat = np.fromiter((known[w] for own in words for w in own), np.uint64, ends[-1])
    rolled = np.zeros(max(len(flat) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled += mixed(flat[i:len(flat) - size + 1 + i], i + 1) * _ODD[i % len(_ODD)]
    different = np.ones(len(rolled), np.uint64)
    for i in range(1, size):
        word = flat[i:len(rolled) + i]
        different += ~np.any([word == flat[j:len(rolled) + j] for j in range(i)], axis=0)
    rolled = _marked(mixed(rolled), different)
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        own = np.sort(rolled[a:max(b - size + 1, a)])
        if counted and len(own):
            nth = (np.arange(len(own)) - np.searchsorted(own, own)).astype(np.uint64)
            own = np.sort(_marked(mixed(own + nth * _ODD[2]), own & _LOW))
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int,
                    size: int) -> np.ndarray:
    """A row of ``size`` 32-bit values for each of the weighted sets 0 to ``owners - 1``.

    ``elements`` are hashes with positive ``weights``; ``owner`` tells whose
    they are.  A set without elements has zeros.  An element's region is cut
    into cells of width 1.  In each cell darts land at the times of a Poisson
    process, so those before a time ``reach`` are thrown without knowing the
    others.  Should a coordinate stay empty, the set is thrown again, twice
    as far.
    """
    cells = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), cells)
    column = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    key = mixed(elements[at] + column.astype(np.uint64) * _ODD[3])
    room, whose = weights[at] - column, owner[at]
    total = np.bincount(owner, weights, owners)
    reach = size * (np.log(size) + 3) / np.maximum(total, 1e-300)
    result = np.zeros((owners, size), np.uint32)
    open_ = total > 0
    while open_.any():
        earliest = np.full(owners * size, np.iinfo(np.uint64).max, np.uint64)
        live = np.flatnonzero(open_[whose])
        time, throw = np.zeros(len(live)), 0
        while len(live):
            dart = mixed(key[live], 2 * throw + 1)
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2**53)
            early = time <= reach[whose[live]]
            live, time = live[early], time[early]
            spot = mixed(key[live], 2 * throw + 2)
            hit = (spot >> np.uint64(40)).astype(float) / 2**24 < room[live]
            landed = live[hit]
            coordinate = (spot[hit] & np.uint64(0xFFFFF)).astype(np.int64) % size
            # order by time; the low half tells darts apart
            value = (time[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                     | mixed(spot[hit]) >> np.uint64(32))
            np.minimum.at(earliest, whose[landed] * size + coordinate, value)
            throw += 1
        earliest = earliest.reshape(owners, size)
        full = open_ & (earliest != np.iinfo(np.uint64).max).all(axis=1)
        result[full] = earliest[full].astype(np.uint32)
        open_ = open_ & ~full
        reach = reach * 2
    return result


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    cut = signatures[:, :bands * rows].reshape(len(signatures), bands, rows).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)[None].repeat(len(cut), 0)
    for i in range(rows):
        keys = mixed(keys * _ODD[0] + cut[:, :, i])
    return keys.view(np.int64)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b), a < b, of sets whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(s) for s in sets], float)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[column] > 1
    row, column = row[several], np.unique(column[several], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    together = sizes[:, None] + sizes[None] - shared
    return np.nonzero(np.triu(shared >= threshold * together - 1e-6, 1) & (shared > 0))


def near_duplicate_documents(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
                             counted: bool = False, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(id, component_id, kept) for every row of ``docs`` with an id.

    Documents are linked when the Jaccard similarity of their word shingles
    is at least ``threshold``; with ``counted``, shingles count as often as
    they occur.  Weights only serve to find the candidates.  ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the document that bears it.  Null, empty and blank texts
    are linked with nothing.  Rows with the same id are one document, and
    rows without an id are left out.  Ids must be whole numbers; other columns
    are not read, and an empty table gives no rows.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = batch[at:at + SLICE_ROWS]
                sets = shingle_sets(rows.text, known, shingle_words, counted)
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                flat = np.concatenate(sets)
                signs = dart_signatures(flat, shingle_weights(flat, shingle_words), owner, len(sets), BANDS * BAND_ROWS)
                yield pd.DataFrame({"id": rows.id, "bands": list(band_keys(signs, BANDS, BAND_ROWS)),
                                    "content": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]})

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                         F.col(text_col).alias("text"))
    signed = stored(texts.mapInPandas(sign, "id long, bands array<long>, content binary"), "signatures")
    # equal shingles give equal bands, so any row's may stand for all
    distinct = stored(signed.where("content is not null").groupBy("content")
                      .agg(F.min("id").alias("rep"), F.first("bands").alias("bands")), "distinct-texts")
    banded = distinct.select("rep", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("band", "first"), "shared-bands")
    candidates = banded.join(shared, "band").where("rep != first").select(
        F.col("rep").alias("src"), F.col("first").alias("dst"))
    nodes = distinct.select(F.col("rep").alias("node"))
    groups = stored(connected_components(nodes, candidates), "candidate-groups")
    blocks = stored(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("component", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")), "candidate-blocks")
    members = (groups.join(blocks, "component")
               .select(F.col("node").alias("id"), "component", "blocks",
                       F.pmod(F.xxhash64("node"), "blocks").alias("own")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = similar_pairs(shingle_sets(rows.text, WordHashes(), shingle_words, counted), threshold)
        root = local_components(len(rows), a, b)
        ids, linked = rows.id.to_numpy(), root != np.arange(len(rows))
        return pd.DataFrame({"src": ids[linked], "dst": ids[root[linked]]})

    met = (texts.join(members, "id")
           .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
           .select("id", "text", "component", F.least("own", "other").alias("a"),
                   F.greatest("own", "other").alias("b")))
    links = stored(met.groupBy("component", "a", "b").applyInPandas(compare, "src long, dst long"), "text-links")
    classes = connected_components(nodes, links).withColumnRenamed("node", "rep")
    of_content = stored(distinct.select("content", "rep").join(classes, "rep").select("content", "component"),
                        "text-classes")
    component = F.coalesce("component", "id")
    return (signed.select("id", "content").join(of_content, "content", "left")
            .select(F.col("id").alias(id_col), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))
