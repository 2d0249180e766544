"""N-gram Jaccard join: documents linked by the share of five-word shingles they have in common.

Texts with equal shingle sets are one to begin with. A text whose partner must
share three quarters of its shingles needs three quarters of them to stand in
other texts at all; counting that for every text, exactly, leaves only those
near copies among which a search can find something. Their sets are put in order,
rare shingles first, and those that share one of the first are brought together, so a passage
that many texts quote doesn't join them all. Each such neighbourhood is searched by T-occurrence:
each text's short inverted lists are merged, the long ones only probed for
candidates that can still reach the required overlap (DivideSkip). Texts already
linked to a component are taken out of the lists, so a group of thousands of near copies
doesn't cost thousands squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import in_small_batches, kept
from tidepool.llm.graph import connected_components

SHINGLE = 5
#: Shingles that one search task holds at most; larger neighbourhoods are searched in pairs of blocks.
TASK_SHINGLES = 3_000_000
#: Hashes are counted by this many of their upper bits, in a table of fixed size that every task gets.
SLOT_BITS = 21
BLOCKS = 256
#: Sets that a task puts in order at a time.
ORDERED_SETS = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles text by text, where each text's begin, a digest of each set, and an order that sorts the shingles."""
    w = words.split(data, offsets, words.SPACE)
    shingles, first = words.runs(w.hashes(), w.first, SHINGLE)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(shingles, kind="stable")
    again = np.zeros(len(shingles), bool)
    again[order[1:]] = (shingles[order[1:]] == shingles[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    place = np.cumsum(~again) - 1
    order = place[order[~again[order]]]
    shingles, begins = shingles[~again], np.concatenate([[0], np.cumsum(~again)])[first]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles), dtype=np.uint64)])
    digest = words.mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64))
    return shingles, begins, digest, order


def pack(shingles: np.ndarray) -> np.ndarray:
    """The upper half of each hash. Two of a hash range that then look alike let a text be searched in vain, never be missed."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def small(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes each as the largest needs, after a byte that tells how many; ``large`` reads them."""
    kind = np.min_scalar_type(counts.max(initial=0))
    return np.concatenate([np.array([kind.itemsize], np.uint8), counts.astype(kind).view(np.uint8)])


def large(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, f"u{blob[0]}", offset=1).astype(np.int64)


def names(digest: np.ndarray, part: int) -> np.ndarray:
    """Half a digest, for one hash range. Two texts may look alike in a range, but then differ in the others."""
    return pack(words.mix(digest + np.uint64(part)))


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(hashes: DataFrame) -> np.ndarray:
    """How many hashes of the only column (array of long) fall into each slot."""
    schema = "block int, counts binary"

    def blocks(numbers, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], names=["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for start in range(0, len(batch), ORDERED_SETS * 16):
                some = batch.column(0).slice(start, ORDERED_SETS * 16).flatten().to_numpy(zero_copy_only=False)
                np.add(total, np.bincount(slots(some), minlength=len(total)), out=total, casting="unsafe")
        parts = total.reshape(BLOCKS, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield blocks(used, parts[used])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_py(), np.int32) for x in table["counts"]], axis=0, dtype=np.int32)
        return pa.Table.from_batches([blocks([table["block"][0].as_py()], [total])])

    counts = np.zeros((BLOCKS, (1 << SLOT_BITS) // BLOCKS), np.int32)
    for row in hashes.mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, np.int32)
    return counts.ravel()


MESSAGE = "piece long, part int, ids array<long>, digests binary, sizes binary, shingles binary"


def message(piece: int, part: int, ids, *arrays) -> pa.RecordBatch:
    listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids) if ids is not None else pa.nulls(1, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([part], pa.int32()), listed, *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                                      names=["piece", "part", "ids", "digests", "sizes", "shingles"])


def sent_shingles(docs: DataFrame, ranges: int) -> DataFrame:
    """What each piece of ``docs`` (id, text) sends to the hash ranges, and a row about its own texts.

    A range is sent only the names of texts that have shingles in it, so this
    grows with the shingles, hardly with the number of ranges.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.pieces(batch["text"]):
                shingles, begins, digest, order = shingle_sets(data, offsets)
                ids, n = batch["id"].slice(rows.start, rows.stop - rows.start), np.diff(begins)
                # the same input makes the same pieces, so a repeated task sends the same
                piece = int(words.mix(np.add.reduce(digest * words.powers(words.BASE, len(digest))[:len(digest)], keepdims=True)).view(np.int64)[0])
                text = np.repeat(np.arange(len(n)), n)
                shared = np.zeros(len(shingles), bool)
                multiple = np.zeros(0, np.uint64)
                if len(shingles):
                    in_order = shingles[order]
                    starts = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
                    holder = digest[text[order]]
                    several = np.minimum.reduceat(holder, starts) != np.maximum.reduceat(holder, starts)
                    shared[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
                    multiple = in_order[starts[several]]
                known = np.bincount(text[shared], minlength=len(n)).astype(np.int32)
                yield message(piece, piece % ranges, ids, digest, n.astype(np.int32), known)
                # two holders that no text has stand for what several texts of this piece share
                alone = np.concatenate([shingles[~shared], multiple, multiple])
                owner = np.concatenate([text[~shared], np.repeat([len(n), len(n) + 1], len(multiple))])
                holders = np.concatenate([digest, np.array([0, 1], np.uint64)])
                part = (alone % np.uint64(ranges)).astype(np.int64)
                by_part = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[by_part], np.arange(ranges + 1))
                for p in range(ranges):
                    at = by_part[bounds[p]:bounds[p + 1]]
                    if len(at):
                        sizes = np.bincount(owner[at], minlength=len(holders))
                        yield message(piece, p, None, names(holders[sizes > 0], p), small(sizes), pack(alone[at]))
        words.give_back()

    return docs.mapInArrow(send, MESSAGE)


def count_shared(docs: DataFrame) -> DataFrame:
    """id, digest and n_shingles of each text, and how many of its shingles another text has too.

    Each piece of the input sends its shingles to the tasks of their hash
    ranges, which reply with a count for each text. What two texts of a piece
    share is known at once and sent only as such, once a piece, so a shingle
    that all texts have doesn't flood its range.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        pieces = table["piece"].to_pylist()
        blobs = [(n, np.frombuffer(d.as_py(), np.uint32), large(s.as_py()), np.frombuffer(x.as_py(), np.uint32))
                 for n, (i, d, s, x) in enumerate(zip(table["ids"], table["digests"], table["sizes"], table["shingles"], strict=True)) if not i.is_valid]
        answers = [table.filter(table["ids"].is_valid())]
        if blobs:
            shingles = np.concatenate([x for *_, x in blobs])
            holder = np.concatenate([np.repeat(d, s[s > 0]) for _, d, s, _ in blobs])
            shared = np.zeros(len(shingles), bool)
            for top in range(16):  # a sixteenth at a time needs little memory
                order = np.flatnonzero(shingles >> np.uint32(28) == top)
                if len(order):
                    order = order[np.argsort(shingles[order])]
                    in_order, held = shingles[order], holder[order]
                    starts = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
                    several = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
                    shared[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
            done = 0
            for n, _, s, x in blobs:
                text = np.repeat(np.arange(len(s)), s)
                counts = np.bincount(text[shared[done:done + len(x)]], minlength=len(s))[:-2]
                done += len(x)
                if counts.any():
                    answers.append(pa.Table.from_batches([message(pieces[n], -1, None, np.zeros(0), np.zeros(0), small(counts))]).cast(table.schema))
            del shingles, holder, shared
            words.give_back()
        return pa.concat_tables(answers)

    def add_up(table: pa.Table) -> pa.Table:
        own = [i for i, ids in enumerate(table["ids"]) if ids.is_valid]
        counts = {}
        for i, blob in enumerate(table["shingles"]):
            counts.setdefault(i in own, []).append(np.frombuffer(blob.as_py(), np.int32) if i in own else large(blob.as_py()))
        found = counts[True][0] + sum(counts.get(False, [0])) // len(own)  # pieces with the same texts get each other's answers as well
        parts = []
        for i in own:
            parts.append(pa.table({"id": table["ids"][i].values, "digest": np.frombuffer(table["digests"][i].as_py(), np.int64),
                                   "n_shingles": np.frombuffer(table["sizes"][i].as_py(), np.int32).astype(np.int64), "shared": found.astype(np.int64)}))
        return pa.concat_tables(parts)

    return (sent_shingles(docs, ranges).groupBy("part").applyInArrow(compare, MESSAGE)
            .groupBy("piece").applyInArrow(add_up, "id long, digest long, n_shingles long, shared long"))


def linked(shingles: np.ndarray, begins: np.ndarray, percent: int) -> np.ndarray:
    """For each of some texts the first text of its component: a search from text to text among those not yet found."""
    n, root = np.diff(begins), np.full(len(begins) - 1, -1)
    order = np.argsort(shingles, kind="stable")
    starts = np.concatenate([[True], np.diff(shingles[order]) != 0])[:len(order)]
    number = np.empty(len(order), np.int32)
    number[order] = np.cumsum(starts) - 1
    holders, lists = np.repeat(np.arange(len(n), dtype=np.int32), n)[order], np.append(np.flatnonzero(starts), len(order))
    del order, starts
    left = len(n)
    listed = left
    for seed in range(len(n)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        open_texts = [seed]
        while open_texts and left:
            if left * 2 < listed:  # take the texts already found out of the lists
                stay = root[holders] < 0
                lists = np.concatenate([[0], np.cumsum(stay)])[lists]
                holders, listed = holders[stay], left
            x = open_texts.pop()
            own = number[begins[x]:begins[x + 1]]
            length = lists[own + 1] - lists[own]
            own = own[np.argsort(length, kind="stable")]
            needed = -(-percent * len(own) // 100)
            n_long = int(needed / (0.3 * np.log2(length.max() + 2) + 1))
            short, long = own[:len(own) - n_long], own[len(own) - n_long:]
            size = lists[short + 1] - lists[short]
            merged = holders[np.arange(size.sum()) + np.repeat(lists[short] - np.cumsum(size) + size, size)]
            count = np.bincount(merged, minlength=len(n))
            found = np.flatnonzero((count >= max(needed - n_long, 1)) & (root < 0))
            overlap = count[found]
            for shingle in long:
                entries = holders[lists[shingle]:lists[shingle + 1]]
                if len(entries) and len(found):
                    overlap = overlap + (entries[np.minimum(np.searchsorted(entries, found), len(entries) - 1)] == found)
            found = found[100 * overlap >= percent * (n[x] + n[found] - overlap)]
            root[found] = seed
            left -= len(found)
            open_texts += found.tolist()
    return root


@in_small_batches
def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    Two documents are linked when at least ``percent`` of the shingles that
    either has are in both. ``component_id`` is the smallest id that links lead
    to. A text with fewer than five words is one shingle; a null text, or one
    without words, has none, is linked with nothing and keeps its own id. A null
    id never is a component's id unless no other is there. Repeated rows stay;
    other columns of ``docs`` are ignored. ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counted = kept(count_shared(texts))
    classes = counted.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("id").alias("id"), F.max("shared").alias("shared"))
    near = classes.where(F.col("shared") * 100 >= F.col("n_shingles") * percent).select("digest", "id")

    # only texts whose id may be wanted are looked at again, where they are read
    context = docs.sparkSession.sparkContext
    wanted = context.broadcast(slot_counts(near.select(F.array(F.xxhash64("id")))) > 0)

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.filter(pa.array(wanted.value[slots(batch["key"].to_numpy())]))
        for _, data, offsets in words.pieces(batch["text"]):
            shingles, begins, digest, _ = shingle_sets(data, offsets)
            for i in range(len(digest)):
                yield pa.RecordBatch.from_arrays([pa.array(digest[i:i + 1].view(np.int64)), pa.array([np.sort(shingles[begins[i]:begins[i + 1]]).view(np.int64)], pa.list_(pa.int64()))],
                                                 names=["digest", "shingles"])

    found = texts.select(F.xxhash64("id").alias("key"), "text").mapInArrow(words.batched(sets), "digest long, shingles array<long>")
    found = kept(found.join(near.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]))

    # of two linked texts' sets in the same order, the first quarters (and one more) have a shingle in common
    counts = slot_counts(found.select("shingles"))
    rank = context.broadcast(np.where(counts > 1, np.minimum(8 * np.log2(np.maximum(counts, 1)), 255), 0).astype(np.uint8))

    def first(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), ORDERED_SETS):
            part = batch.slice(start, ORDERED_SETS)
            size = part["shingles"].value_lengths().to_numpy()
            shingles, text = part["shingles"].flatten().to_numpy(), np.repeat(np.arange(len(size)), size)
            ranks = rank.value[slots(shingles)]
            order = np.lexsort((ranks, text))
            at = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
            # rank 0: no other text has it
            order = order[(at <= np.repeat(size - -(-percent * size // 100), size)) & (ranks[order] > 0)]
            yield pa.RecordBatch.from_arrays([part["digest"].take(pa.array(text[order])), pa.array(shingles[order])], names=["a", "shingle"])

    edges = found.mapInArrow(words.batched(first), "a long, shingle long").select("a", F.min("a").over(Window.partitionBy("shingle")).alias("b"))
    near_by = connected_components(edges)

    # a neighbourhood that is too large for one task is cut into blocks, and each pair of blocks is a task
    whole = found.join(near_by.withColumnRenamed("node", "digest"), "digest")
    blocks = whole.groupBy("root").agg(F.ceil(F.sum(F.size("shingles")) * 2 / TASK_SHINGLES).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    own = F.pmod("digest", "blocks")
    tasks = whole.join(blocks, "root").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "digest", "shingles")

    def search(table: pa.Table) -> pa.Table:
        sets = table["shingles"].combine_chunks()
        begins = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        digest = table["digest"].to_numpy()
        root = linked(sets.flatten().to_numpy(zero_copy_only=False), begins, percent)
        return pa.table({"a": digest, "b": digest[root]})

    links = kept(tasks.groupBy("root", "i", "j").applyInArrow(search, "a long, b long"))
    roots = connected_components(links)
    members = classes.select("digest", "id").join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    smallest = members.groupBy("root").agg(F.min("id").alias("component_id"))
    component = members.join(smallest, "root").select("digest", "component_id")
    return (counted.withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest"))).join(component, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
