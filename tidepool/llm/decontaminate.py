"""Benchmark decontamination with a positional inverted index of the training documents.

The index is dealt out by document: each segment holds some documents and, for
every word in them, the sorted list of its positions. Test items are cut into
windows of consecutive words. For a window, a segment starts from the lists of
its rarest words, shifts each position back by the word's place in the window
and looks the other words up at theirs. A frequent word is thus never read from
end to end, and no word's list crosses the network. Where all words are in
place the phrase is there exactly; where up to a fifth are not, it is near.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import kept

SEGMENT_BYTES = 3_000_000
FOUND = "found array<struct<start:int,size:int,exact:boolean,item:string>>"
FOUND_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("exact", pa.bool_()), ("item", pa.string())]))
POSTINGS = ["terms", "lengths", "positions"]


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index segments: document ids, each one's first word, and words with their lists of positions, written to shared storage."""
    def index(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in words.pieces(batch["text"], SEGMENT_BYTES):
            w = words.split(data, offsets, words.NOT_TERM)
            h = w.hashes()
            order = np.argsort(h, kind="stable")
            begins = np.flatnonzero(np.concatenate([[True], h[order][1:] != h[order][:-1]])) if len(h) else np.zeros(0, np.int64)
            lengths = np.diff(np.append(begins, len(h)))
            ids = batch["id"].slice(rows.start, rows.stop - rows.start)
            packed = [w.first.astype(np.int32), h[order][begins], lengths.astype(np.int32), order.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([x.tobytes()], pa.binary()) for x in packed),
                 pa.array([[]], FOUND_TYPE)], names=["ids", "first", *POSTINGS, "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return kept(rows.mapInArrow(words.batched(index), f"ids array<{kind}>, first binary, terms binary, lengths binary, positions binary, {FOUND}"))


class Windows(NamedTuple):
    """Test windows: ``words[i, j]`` numbers the window's j-th word in ``terms`` (-1 past its end), ``items[i]`` lists who has it."""

    terms: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def test_windows(items: list[tuple[str, str]], length: int) -> Windows:
    """Distinct windows of ``length`` words of (id, text) pairs; a shorter text, unless empty, is one window."""
    _, data, offsets = next(words.pieces(pa.array([text for _, text in items], pa.string()), 1 << 62))
    w = words.split(data, offsets, words.NOT_TERM)
    terms, numbers = np.unique(w.hashes(), return_inverse=True)
    holders: dict[tuple, set[str]] = {}
    for (item, _), a, b in zip(items, w.first[:-1], w.first[1:], strict=True):
        for i in range(a, max(b - length, a) + 1 if b > a else a):
            holders.setdefault(tuple(numbers[i:min(i + length, b)].tolist()), set()).add(item)
    table = np.full((len(holders), length), -1)
    for row, window in zip(table, holders, strict=True):
        row[:len(window)] = window
    return Windows(terms, table, [sorted(x) for x in holders.values()])


def find_windows(windows: Windows, first: np.ndarray, terms: np.ndarray, lengths: np.ndarray, positions: np.ndarray,
                 missing_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, start and whether exact of every place in a segment where at most ``missing_share`` of a window's words are not in place.

    With m words missing at most, one of any m + 1 words is in place: the lists
    of the m + 1 rarest give every candidate.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    if not len(terms) or not len(windows.words):
        return nothing
    begins = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    known = terms[at] == windows.terms
    used = windows.words >= 0
    size = used.sum(axis=1)
    allowed = np.floor(size * missing_share).astype(int)
    occurrences = np.where(used, np.where(known, lengths[at], 0)[windows.words], np.iinfo(np.int32).max)
    possible = np.flatnonzero((occurrences == 0).sum(axis=1) <= allowed)
    rarest = np.argsort(occurrences[possible], axis=1, kind="stable")
    candidates = []
    for turn in range(int(allowed.max()) + 1):
        rows = possible[turn <= allowed[possible]]
        place = rarest[turn <= allowed[possible], turn]
        n = occurrences[rows, place]
        term = at[windows.words[rows, place]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = positions[np.repeat(begins[term], n) + within] - np.repeat(place, n)
        candidates.append(np.stack([np.repeat(rows, n), start])[:, start >= 0])
    key = np.unique(np.concatenate([c[0] << 32 | c[1] for c in candidates]))
    row, start = key >> 32, key & 0xFFFFFFFF
    text = np.searchsorted(first, start, "right") - 1
    inside = start + size[row] <= first[np.minimum(text + 1, len(first) - 1)]
    row, start = row[inside], start[inside]
    # lists in the order of their words: one sorted array of (word, position)
    postings = np.repeat(np.arange(len(terms)), lengths) << 32 | positions.astype(np.int64)
    missing = np.zeros(len(row), int)
    for j in range(windows.words.shape[1]):
        word = windows.words[row, j]
        wanted = at[word] << 32 | start + j
        there = known[word] & (postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted)
        missing += (word >= 0) & ~there
        stays = missing <= allowed[row]
        row, start, missing = row[stays], start[stays], missing[stays]
    return row, start, missing == 0


def search_index(index: DataFrame, windows: Windows, missing_share: float, last: bool) -> DataFrame:
    """Add what is found of ``windows`` to each segment; the ``last`` search leaves the lists of positions behind."""
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for n in range(batch.num_rows):
            segment = batch.slice(n, 1)
            arrays = [np.frombuffer(segment[name][0].as_py(), kind) for name, kind in
                      [("first", np.int32), ("terms", np.uint64), ("lengths", np.int32), ("positions", np.int32)]]
            found = segment["found"][0].as_py()
            sizes = (shared.value.words >= 0).sum(axis=1)
            for row, start, exact in zip(*find_windows(shared.value, *arrays, missing_share), strict=True):
                found += [{"start": int(start), "size": int(sizes[row]), "exact": bool(exact), "item": item} for item in shared.value.items[row]]
            postings = [pa.array([None], pa.binary()) if last else segment[name] for name in POSTINGS]
            yield pa.RecordBatch.from_arrays([segment["ids"], segment["first"], *postings, pa.array([found], FOUND_TYPE)], names=segment.schema.names)

    return index.mapInArrow(words.batched(search), index.schema)


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The test items as (id, text), at most ``block_bytes`` of text at a time (or one longer text)."""
    block, size = [], 0
    for item, text in items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.coalesce(text_col, F.lit(""))).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10, missing_share: float = 0.2, block_bytes: int = 8_000_000) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_hit, n_items, items_sha256, contaminated, n_near.

    ``n_hit`` counts the words inside any exact occurrence of a test window,
    ``n_items`` the items with such windows, whose ids, sorted and joined by
    commas, give ``items_sha256``. ``contaminated`` says whether any word is
    hit. ``n_near`` counts places where a window stands with up to
    ``missing_share`` of its words replaced; those don't contaminate. Null texts
    have no words, and test items without words match nothing; a null item id
    counts as ``null``. Repeated rows stay, other columns are ignored. Items are
    searched in blocks of ``block_bytes``, each against the whole index.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    index = positional_index(docs, id_col, text_col)
    blocks = item_blocks(items, item_col, item_text_col, block_bytes)
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        index = search_index(index, test_windows(block, window), missing_share, last=following is None)
        block = following

    def report(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for ids, packed, found in zip(batch["ids"], batch["first"], batch["found"].to_pylist(), strict=True):
            first = np.frombuffer(packed.as_py(), np.int32)
            cover, held, near = np.zeros(first[-1] + 1, np.int64), [set() for _ in ids], [set() for _ in ids]
            for place in found:
                text = int(np.searchsorted(first, place["start"], "right")) - 1
                if place["exact"]:
                    cover[place["start"]] += 1
                    cover[place["start"] + place["size"]] -= 1
                    held[text].add(place["item"])
                else:
                    near[text].add(place["start"])
            hit = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])[first])
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array(np.diff(first).astype(np.int64)), pa.array(hit.astype(np.int64)), pa.array([len(x) for x in held], pa.int64()),
                 pa.array([sha256(",".join(sorted(x)).encode()).hexdigest() for x in held], pa.string()), pa.array(hit > 0),
                 pa.array([len(x) for x in near], pa.int64())],
                names=[id_col, "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "n_near"])

    return index.select("ids", "first", "found").mapInArrow(
        words.batched(report), f"{id_col} {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_near long")
