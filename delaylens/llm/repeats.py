"""Remove passages that occur earlier in a corpus, with a family of suffix indexes.

A byte is removed when a string of ``length`` bytes that covers it also
starts earlier: in a document with a smaller id, or before in the same one.

A suffix array of every position would be many times larger than the text.
Here it is sparse: among the short grams inside each such string, the one
with the smallest hash is the string's anchor.  Equal strings have equal
anchors, so suffixes are indexed at anchors only, sorted by gram, along with
a hash of all the strings that share the anchor (its context).

Documents arrive in batches.  A batch's sorted suffixes are merged with
those of each level of the index and scanned once for equal grams; then they
become a level, and levels of similar size are merged, so that there are
only logarithmically many.  An equal context is a repeat as a whole.  Where
only part of a context may be repeated, at the ends of a passage, its text is
sent to the others with its gram; there the suffixes of all of them are sorted
by their text and scanned for neighbours that begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.minhash import mixed
from delaylens.operators.storing import stored

GRAM = 24
#: Bytes of text that a task indexes at a time, and contexts with one gram that a task compares at most.
SLICE_BYTES, GRAM_ROWS = 1_000_000, 20_000
_BASE = 0x5851F42D4C957F2D
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)


class Rolling:
    """Hashes of any stretch of a byte string, from sums over its beginning."""

    def __init__(self, data: bytes) -> None:
        n = len(data)
        steps = np.full(n + 1, _BASE, np.uint64)
        back = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * np.cumprod(steps)[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _slices(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    part = rows.text.map(len).cumsum() // SLICE_BYTES
    for _, own in rows.groupby(part.to_numpy(), sort=False):
        yield own


def _starts(texts: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every start of a full string in the joined texts, its text's row and its place there."""
    sizes = texts.map(len).to_numpy()
    counts = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.cumsum(sizes) - sizes)[row] + place, row, place


def anchored_suffixes(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The sparse suffixes of some documents: (gram, context, id, start, n).

    ``n`` strings from ``start`` on share an anchor.  A suffix whose context
    was seen earlier among these documents is marked ``known``, and its gram
    is replaced so that repeats do not gather in one place.
    """
    columns = ["gram", "context", "id", "start", "n", "known"]
    at, row, place = _starts(rows.text, length)
    if not len(at):
        return pd.DataFrame(columns=columns)
    hashes = Rolling(b"".join(rows.text))
    first = np.arange(len(hashes.sums) - GRAM)
    grams = hashes(first, first + GRAM)
    # smallest of the grams in each string, the first of equals
    least = grams & np.uint64(0xFFFFFFFF00000000) | first.astype(np.uint64)
    window, span = length - GRAM + 1, 1
    while span * 2 <= window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    n = np.diff(np.append(new, len(at)))
    start = at[new]
    ids, start_in = rows.id.to_numpy()[row[new]], place[new]
    gram, context = grams[anchor[new]], hashes(start, start + n - 1 + length)
    order = np.lexsort([start_in, ids, context, gram])
    gram, context, ids, start_in, n = (x[order] for x in (gram, context, ids, start_in, n))
    known = np.concatenate([[False], (gram[1:] == gram[:-1]) & (context[1:] == context[:-1])])
    gram = np.where(known, mixed(ids.astype(np.uint64) + start_in.astype(np.uint64) * np.uint64(_BASE)), gram)
    return pd.DataFrame(dict(zip(columns, (gram.view(np.int64), context.view(np.int64), ids,
                                           start_in.astype(np.int32), n.astype(np.int32), known))))


def repeated_strings(contexts: pd.DataFrame, length: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Runs (id, start, n) of strings that an earlier row or place holds, and which rows hold a new one.

    All suffixes of the rows' ``body`` that are long enough are sorted by
    their first ``length`` bytes, equal ones in the order of the rows.
    """
    at, row, place = _starts(contexts.body, length)
    data = np.frombuffer(b"".join(contexts.body), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    again = np.zeros(len(at), bool)
    again[order[1:]] = ordered[1:] == ordered[:-1]
    goes_on = again[1:] & again[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(again & ~np.concatenate([[False], goes_on]))
    last = np.flatnonzero(again & ~np.concatenate([goes_on, [False]]))
    runs = pd.DataFrame({"id": contexts.id.to_numpy()[row[first]],
                         "start": contexts.start.to_numpy()[row[first]] + place[first], "n": last - first + 1})
    return runs, np.bincount(row[~again], minlength=len(contexts)) > 0


class RepeatIndex:
    """Levels of suffixes of the batches so far, the largest first."""

    def __init__(self, length: int = 100) -> None:
        self.length, self.levels = length, []

    def add(self, batch: DataFrame, last: bool = False) -> DataFrame:
        """Index ``id`` and ``text`` (binary) of a batch; return the suffixes that matter for repeats.

        Ids must be larger than in earlier batches.  In the result, rows with
        ``whole`` are repeats as a whole; the others, possibly of earlier
        batches, share their gram with different contexts.  After the
        ``last`` batch the index is not needed and not written.
        """
        length = self.length

        def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for own in _slices(rows):
                    yield anchored_suffixes(own, length)

        fields = "gram long, context long, id long, start int, n int, known boolean"
        rows = batch.mapInPandas(suffixes, fields).withColumn("old", F.lit(False))
        for _, level in self.levels:
            rows = rows.unionByName(level.withColumns({"known": F.lit(False), "old": F.lit(True)}))
        place = F.struct("id", "start")
        same, gram = Window.partitionBy("gram", "context"), Window.partitionBy("gram")
        # by gram first, so that the rows are shuffled only once
        scanned = (rows.withColumn("mixed", F.min("context").over(gram) != F.max("context").over(gram))
                   .withColumn("first", F.min(place).over(same) == place)
                   .withColumn("whole", F.col("known") | ~F.col("first")))
        matters = F.col("whole") | F.col("mixed")
        found = ["id", "start", "n", "whole", F.when(~F.col("whole"), F.col("gram")).alias("gram")]
        if last:
            return stored(scanned.where(matters).select(*found), "repeats")
        scanned = stored(scanned.where(~F.col("old") | matters), "suffixes")
        level = scanned.where("first and not known and not old").select("gram", "context", "id", "start", "n")
        self.levels.append((level.count(), level))
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            (a, older), (b, newer) = self.levels[-2:]
            self.levels[-2:] = [(a + b, stored(older.unionByName(newer), "suffix-level"))]
        return scanned.where(matters).select(*found)


def _partly_repeated(touched: DataFrame, mixed_runs: DataFrame, length: int) -> DataFrame:
    """(id, start, n): runs of repeated strings in contexts that are not repeated as a whole.

    Contexts meet by gram.  Those of a gram that very many share are first
    cut into single strings, which meet by their own hash.
    """
    contexts = touched.select("id", F.explode(F.expr(
        "transform(filter(runs, r -> not r.whole), r -> struct(r.gram as key, r.start as start,"
        f" substring(text, r.start + 1, r.n + {length - 1}) as body))")).alias("context")).select("id", "context.*")
    frequent = stored(mixed_runs.groupBy(F.col("gram").alias("key")).count().where(F.col("count") > GRAM_ROWS)
                      .select("key"), "frequent-grams")
    single = (contexts.join(frequent, "key", "left_semi")
              .select("id", "start", F.explode(F.expr(
                  f"transform(sequence(0, octet_length(body) - {length}), i -> struct(i, substring(body, i + 1, {length})"
                  " as body))")).alias("string"))
              .select(F.xxhash64("string.body").alias("key"), "id", (F.col("start") + F.col("string.i")).alias("start"),
                      "string.body"))
    together = contexts.join(frequent, "key", "left_anti").select("key", "id", "start", "body").unionByName(single)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if len(held):
                runs, new = repeated_strings(held, length)
                yield runs
                # the next batch may go on with the last key
                held = held[new & (held.key == held.key.iloc[-1]).to_numpy()]

    return (together.repartition("key").sortWithinPartitions("key", "id", "start")
            .mapInPandas(scan, "id long, start int, n int"))


def remove_repeats(docs: DataFrame, length: int = 100, batches: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    ``n_spans`` counts the runs of removed bytes.  ``kept`` holds the
    remaining bytes of documents that lose some and is null for the others,
    whose text stays as it is; a cut may part a character.  A null text is
    an empty one.  Ids must be whole numbers that tell documents apart; rows
    equal in id and text are one document and each get its result.  A row
    without an id keeps its text and repeats nothing.  Other columns are not
    read, and an empty table gives no rows.
    """
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    long_enough = texts.where((F.octet_length("text") >= length) & F.col("id").isNotNull())
    repeated = stored(texts.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    if not repeated.isEmpty():
        long_enough = stored(long_enough.join(repeated, "id", "left_anti").unionByName(
            long_enough.join(repeated, "id", "left_semi").distinct()), "distinct-documents")
    # each batch is four times as large as the one before, so that rereading levels adds a third at most
    shares = [(4**i - 1) / (4**batches - 1) for i in range(1, batches)]
    bounds = sorted(long_enough.agg(F.percentile_approx("id", shares, 1_000)).first()[0] or []) if shares else []
    index, found = RepeatIndex(length), None
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = long_enough if low is None else long_enough.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        part = index.add(batch, last=high is None)
        found = part if found is None else found.unionByName(part)
    runs = found.groupBy("id").agg(F.collect_set(F.struct("start", "n", "whole", "gram")).alias("runs"))
    touched = stored(long_enough.join(runs, "id"), "texts-with-repeats")
    again = (_partly_repeated(touched, found.where("not whole"), length)
             .groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("parts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, data, runs_, parts in zip(rows.id, rows.text, rows.runs, rows.parts):
                edges = np.zeros(len(data) + 1, np.int64)
                repeated = [r for r in runs_ if r["whole"]] + ([] if parts is None else list(parts))
                start, n = np.array([(r["start"], r["n"]) for r in repeated], np.int64).reshape(-1, 2).T
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n - 1 + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                if gone.any():
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((doc, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["id", "n_removed", "n_spans", "sha", "kept"])

    changed = (touched.join(again, "id", "left")
               .mapInPandas(cut, "id long, n_removed long, n_spans long, sha string, kept binary"))
    return (texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("all"))
            .join(changed, "id", "left")
            .select(F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("sha", "all").alias("kept_sha256"), "kept"))
