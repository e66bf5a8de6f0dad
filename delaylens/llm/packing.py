"""Pack tokenized documents into training sequences of fixed length.

A document becomes a run of token ids with a closing id; only one longer
than a sequence is cut.  Pieces above a third of a sequence fit at most
twice into one, so they are matched greedily first: the longest with the
longest that fits beside it.  Smaller pieces then fill the remaining gaps,
longest first, each into the tightest gap that holds it.

How pieces are packed depends only on how many there are of each length.
The plan is therefore made from those counts, at most one per possible
length, and says for the n-th piece of a length where it goes; the pieces
themselves are numbered and placed by all tasks.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from delaylens.llm.numbering import numbered
from delaylens.operators.storing import stored

#: Bytes of text tokenized at a time, words whose ids a worker remembers, and words encoded at a time.
#: Together they bound a worker's memory, however long or many the documents are.
SLICE_BYTES, KNOWN_WORDS, ENCODED_WORDS = 1_000_000, 400_000, 1_000

_ALPHANUMERIC = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))


def part_openers(tokenizer) -> np.ndarray:
    """For every byte, whether it is a mark that ``tokenizer`` never joins to a letter or digit before it."""
    special = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())

    def apart(text: str) -> bool:
        coded = tokenizer.encode(text, add_special_tokens=False)
        return coded.char_to_word(0) != coded.char_to_word(1)

    marks = [mark for mark in string.punctuation if mark not in special
             and all(apart(before + mark + after) for before in "aZ0" for after in ("", "a", "Z", "0", mark))]
    return np.isin(np.arange(256), list("".join(marks).encode()))


def takes_letters(tokenizer) -> bool:
    """Whether ``tokenizer`` only lower-cases a word of ASCII letters before its model gets it."""
    letters, small = string.ascii_letters, string.ascii_letters.lower()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return (tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(letters) == small
            and tokenizer.pre_tokenizer is not None
            and tokenizer.pre_tokenizer.pre_tokenize_str(small) == [(small, (0, len(small)))]
            and not any(content.isalpha() for content in special))


class _KnownWords:
    """The ids of words met before, kept in flat arrays by each worker from batch to batch."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.openers, self.takes_letters = part_openers(self.tokenizer), takes_letters(self.tokenizer)
        self._clear()

    def _clear(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  The model alone gives those of plain words, several times faster."""
        plain = [self.takes_letters and word.isascii() and word.isalpha() for word in words]
        others = iter(self.tokenizer.encode_batch_fast([word for word, is_plain in zip(words, plain) if not is_plain],
                                                       add_special_tokens=False))
        model = self.tokenizer.model
        return [[token.id for token in model.tokenize(word.lower())] if is_plain else next(others).ids
                for word, is_plain in zip(words, plain)]

    def _learn(self, words: pa.Array) -> None:
        found = [self.ids]
        sizes = []
        for row in range(0, len(words), ENCODED_WORDS):
            coded = self._encoded(words.slice(row, ENCODED_WORDS).to_pylist())
            found.append(np.array([i for word in coded for i in word], "<u4"))
            sizes += [len(word) for word in coded]
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate(found)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words stands among the known ones."""
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = at < 0
        if new.any() and len(self.words) + new.sum() > KNOWN_WORDS:
            self._clear()
            new[:] = True
        if new.any():
            at[new] = len(self.words) + np.arange(new.sum())
            self._learn(words.filter(pa.array(new)))
        return at


_known_words = lru_cache(maxsize=1)(_KnownWords)


def word_parts(words: pa.LargeStringArray, openers: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """``words`` cut before each of ``openers`` that follows a letter or digit, and where each word's parts begin."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64, len(words) + 1, words.offset * 8)
    text = np.frombuffer(data or b"", np.uint8, ends[-1])
    cut = np.zeros(len(text) + 1, bool)
    cut[1:-1] = _ALPHANUMERIC[text[:-1]] & openers[text[1:]]
    cut[ends] = True
    at = np.flatnonzero(cut)
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), data), np.searchsorted(at, ends)


def _joined(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ids`` one after another, and where each begins (and the last ends)."""
    ends = np.concatenate([[0], np.cumsum(length)])
    return ids[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])], ends


def token_ids(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in one array, and where each text's ids begin (and the last end).

    For tokenizers that drop white space and never join what it separates:
    every distinct word is encoded once, without the punctuation behind it
    if the tokenizer parts the two.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    known = _known_words(tokenizer_file)
    parts, begin = word_parts(coded.dictionary, known.openers)
    parts = parts.dictionary_encode()
    place = known.places(parts.dictionary)[parts.indices.to_numpy()]
    ids, ends = _joined(known.ids, known.ends[place], known.ends[place + 1] - known.ends[place])
    word, begin = coded.indices.to_numpy(), ends[begin]
    ids, ends = _joined(ids, begin[word], begin[word + 1] - begin[word])
    at = words.offsets.to_numpy()
    return ids, ends[at - at[0]]


def text_slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``SLICE_BYTES`` of text in column number ``text``, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        end = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), row + 1)
        yield batch.slice(row, end - row)
        row = end


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids in pieces of ``capacity``.

    A null or empty text has the closing id alone.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                ids, ends = token_ids(part.column(1), tokenizer_file)
                out = []
                for doc, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    total = b - a + 1
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        crc = zlib.crc32(ids[a + start:min(a + start + length, b)].tobytes())
                        if start + length == total:
                            crc = zlib.crc32(closing, crc)
                        out.append((doc, piece, start, length, crc))
                doc, piece, start, length, crc = np.array(out, np.int64).T
                yield pa.record_batch([part.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                                       pa.array(start), pa.array(length), pa.array(crc)], schema.names)

    schema = T.StructType([docs.schema[id_col], T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in few sequences.

    Rows are (length, first, number, sequence, each, offset): of the pieces
    of that length, number ``first`` and the ``number - 1`` after it go to
    ``sequence`` and the ones after it, ``each`` of them to a sequence,
    starting at ``offset``.
    """
    plan, left, used, opened = [], dict(counts), dict.fromkeys(counts, 0), 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences that have it
    rooms: list[int] = []

    def place(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, used[length], number, sequence, each, offset))
        used[length] += number
        left[length] -= number

    def leave(room: int, sequence: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((sequence, number))

    large = sorted(x for x in counts if 3 * x > capacity)
    for a in reversed(large):
        while left[a]:
            mate = next((b for b in reversed(large[:bisect_left(large, min(a, capacity - a) + 1)])
                         if left[b] > (a == b)), None)
            number = left[a] if mate is None else left[a] // 2 if mate == a else min(left[a], left[mate])
            place(a, number, opened, 1, 0)
            if mate is not None:
                place(mate, number, opened, 1, a)
            leave(capacity - a - (mate or 0), opened, number)
            opened += number
    for a in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[a]:
            at = bisect_left(rooms, a)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // a
            wanted = -(-left[a] // each)
            if at < len(rooms):
                sequence, number = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
                if number > wanted:
                    leave(room, sequence + wanted, number - wanted)
                    number = wanted
            else:
                sequence, number = opened, wanted
                opened += number
            full = min(number, left[a] // each)
            if full:
                place(a, full * each, sequence, each, capacity - room)
                leave(room - each * a, sequence, full)
            if number > full:  # the last sequence takes what is left
                rest = left[a]
                place(a, rest, sequence + full, rest, capacity - room)
                leave(room - rest * a, sequence + full, 1)
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of every piece.

    Every row of ``docs`` is packed, also those with a repeated or null id or
    a null or empty text (the closing id alone).  Other columns are not read.
    An empty table gives no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 6)
    key = plan[:, 0] << 48 | plan[:, 1]
    kept = pieces.columns

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "_nth"))
            _, first, _, sequence, each, offset = plan[np.searchsorted(key, length << 48 | nth, "right") - 1].T
            nth = nth - first
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(sequence + nth // each),
                                   pa.array(offset + nth % each * length)],
                                  [*kept, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered(pieces, "length", [id_col, "piece"], "_nth").mapInArrow(put, schema)
