"""Byte-level BPE: texts to token ids and back, by a table of ranked byte strings.

A text is split by a pattern, and each distinct piece of a batch is encoded
once: starting from single bytes, the two neighbours whose joined bytes have the
smallest rank are merged until no joined pair has one. The merges of all pieces run
side by side on NumPy arrays. Decoding looks every id up in an array of
the table's byte strings and concatenates them, inside Spark's own expressions.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words

#: How byte-level vocabularies of 50,000 entries split text before merging. Letters and numbers are as the regex package knows them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text encoded together, or one longer text. More share more repeats, but take more memory.
BYTES_AT_ONCE = 6_000_000
NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (one base64 string and its rank a line), in order of rank."""
    with open(path, "rb") as lines:
        entries = dict(line.split() for line in lines if line.strip())
    ranked = sorted((int(rank), base64.b64decode(text)) for text, rank in entries.items())
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path} skips or repeats ranks")
    return [text for _, text in ranked]


class Merges(NamedTuple):
    """``single[b]``: id of byte b; ``bytes[a << 8 | b]``: what bytes a and b become.

    ``pairs``: sorted ``left id << 32 | right id`` of all pairs that can be merged;
    ``merged``: what each becomes.
    """

    single: np.ndarray
    bytes: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Merges:
        ids = {token: i for i, token in enumerate(tokens)}
        found = [(ids[t[:cut]] << 32 | ids[t[cut:]], i) for i, t in enumerate(tokens)
                 for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids]
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        single = [bytes([b]) for b in range(256)]
        return cls(np.array([ids[b] for b in single], np.int64), np.array([ids.get(a + b, NEVER) for a in single for b in single]),
                   table[:, 0].copy(), table[:, 1].copy())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair becomes, which is also its rank; ``NEVER`` if it can't be merged."""
        if not len(self.pairs):
            return np.full(len(left), NEVER)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NEVER)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte strings ``data[offsets[i]:offsets[i + 1]]``, and where each string's ids begin.

        Every round merges, in each string, all places of its best pair from left to
        right. A merge never makes a better pair than the one just merged, because
        a table holds a byte string only after its parts.
        """
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        parts = self.single[data]
        rank = self.bytes[data[:-1].astype(int) << 8 | data[1:]] if len(data) else parts
        rank = np.where(owner[1:] == owner[:-1], rank, NEVER)
        rank = np.append(rank, [NEVER] * min(len(data), 1))  # of each part with the next
        done = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(parts):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(parts)))
            best = np.minimum.reduceat(rank, first)
            going = np.repeat(best < NEVER, sizes)
            done.append((owner[~going], parts[~going]))
            at = np.flatnonzero(going & (rank == np.repeat(best, sizes)))
            # places next to each other overlap: of each row of them, take every other one
            row = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(row, np.diff(np.append(row, len(at))))) % 2 == 0]
            parts[at] = rank[at]
            going[at + 1] = False
            changed = np.zeros(len(parts) + 1, bool)
            changed[at] = changed[at - 1] = True
            owner, parts, rank, changed = owner[going], parts[going], rank[going], np.flatnonzero(changed[:-1][going])
            rank[changed] = NEVER
            inner = changed[changed < len(parts) - 1]
            inner = inner[owner[inner] == owner[inner + 1]]
            rank[inner] = self.ranks(parts[inner], parts[inner + 1])
        owner, parts = map(np.concatenate, zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return parts[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(offsets)))


def encode_texts(texts: DataFrame, tokens: list[bytes], text_col: str = "text", into: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``texts`` with ``into``, the token ids of the whole text as ``array<int>``, in place of ``text_col``.

    A null text counts as empty and has no ids. No string stands for a special
    token. Other columns pass through; one already named ``into`` is replaced.
    """
    merges = texts.sparkSession.sparkContext.broadcast(Merges.of(tokens))
    others = [name for name in texts.columns if name not in (text_col, into)]
    rows = texts.select(F.struct(F.lit(True), *others).alias("row"), F.col(text_col).cast("string").alias("text"))

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for part, _, _ in words.pieces(batch["text"], BYTES_AT_ONCE):
            found = [split(text or "") for text in batch["text"].slice(part.start, part.stop - part.start).to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            distinct = pa.array(chain.from_iterable(found), pa.large_string(), size=int(ends[-1])).dictionary_encode()
            offsets = np.frombuffer(distinct.dictionary.buffers()[1], np.int64)[:len(distinct.dictionary) + 1]
            ids, first = merges.value.encode(np.frombuffer(distinct.dictionary.buffers()[2] or b"", np.uint8)[:offsets[-1]], offsets)
            used = distinct.indices.to_numpy()
            counts = np.diff(first)[used]
            total = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(total[-1]) + np.repeat(first[used] - total[:-1], counts)
            lists = pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), pa.array(ids[at]))
            yield pa.RecordBatch.from_arrays([batch["row"].slice(part.start, part.stop - part.start), lists], names=["row", "ids"])

    kind = rows.schema["row"].dataType.simpleString()
    encoded = rows.mapInArrow(words.batched(encode), f"row {kind}, ids array<int>")
    return encoded.select(*(F.col("row")[name].alias(name) for name in others), F.col("ids").alias(into))


def decoded(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that the token ids stand for; null ids give null."""
    pieces = F.split(F.lit(" ".join(token.hex() for token in tokens)), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: pieces[i]), ""))
