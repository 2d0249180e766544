"""Language-model scoring by online logistic context mixing.

Every word, known or new, and every text's end is coded in two parts, both bit by
bit. The first eight bits name the word's class, one of 256 by its hash; the last
word, the last two words and the corpus as a whole each predict them. The rest
tells the word within its class: by its count in training, or for new words by
spelling, where hashed contexts of one to five bytes predict the next bit. In both
parts, weights gated by the bit's position and the contexts' experience combine
the predictions, an adaptive table refines the result, and both learn on as the
words go by. Repeats of the last word are predicted by the text's own habit, and
whole texts that training documents repeat by how often they do.

Counts of all words are gathered by hash range: each piece of the input sends
each of its distinct words once to the task of the word's range, which replies
with the word's probability and count, and the piece adds them up over its own
texts. A frequent word thus costs its range no more than a rare one. Contexts share tables of fixed size, so only they are
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import kept

ORDERS = (1, 2, 3, 5)
SLOT_BITS = 18
#: A word's class has eight bits. The contexts of the last word and the last two words have this many slots each.
CLASS_SLOT_BITS = 19
BLOCKS = 64
SKETCH = 4096
PIECE = 4_000_000
BATCH_WORDS = 20_000
CLASS_BATCH = 5_000
#: Training tokens for which there is one hash range at least.
RANGE_TOKENS = 10_000_000
END = 10  # ends each spelled word; no word holds white space
#: For the eight bits of every class, highest first: the bit, and the bits before it as a number from 1 to 255.
CLASS_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
CLASS_NODES = (np.arange(256)[:, None] | 256) >> np.arange(8, 0, -1)


class Corpus(NamedTuple):
    """What one pass over the training texts gathers: counts of contexts in words [order, slot, bit] and of classes after words
    [last one or two, slot, bit], tokens by class, tokens, texts and roughly how many words differ."""

    counts: np.ndarray
    after: np.ndarray
    classes: np.ndarray
    tokens: int
    texts: int
    distinct: float


def spelled(w: words.Words, chosen: np.ndarray) -> np.ndarray:
    """The bytes of some words, lower-cased, each with END after it."""
    length = w.ends[chosen] - w.starts[chosen] + 1
    stops = np.cumsum(length)
    at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(w.starts[chosen] - stops + length, length)
    out = w.data[np.minimum(at, len(w.data) - 1)]
    out[(out >= 65) & (out <= 90)] += 32
    out[stops - 1] = END
    return out


def bit_steps(stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the eight bits of every byte, highest first: each order's context slot, and the bit."""
    n = len(stream)
    ends = np.flatnonzero(stream == END)
    start = np.repeat(np.concatenate([[0], ends[:-1] + 1]), np.diff(np.concatenate([[-1], ends])))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.CODES[stream] * words.powers(words.BASE, n)[:n], dtype=np.uint64)])
    contexts = []
    for order in ORDERS:
        since = np.maximum(start, np.arange(n) - order)
        contexts.append(words.mix((sums[:-1] - sums[since]) * words.powers(words.INVERSE, n)[since] + np.uint64(order)))
    node = np.ones(n, np.uint64)
    for bit in range(7, -1, -1):
        value = (stream >> bit) & 1
        yield np.stack([((c ^ node) * np.uint64(words.BASE)) >> np.uint64(64 - SLOT_BITS) for c in contexts]).astype(np.int64), value
        node = node * np.uint64(2) + value


def in_order(w: words.Words, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's class, slots of the last word and the last two words before it, and each text's first token.

    Tokens are the words, of hashes ``h``, and one end a text. Slots leave room for the class's bits.
    """
    first = w.first + np.arange(len(w.first))
    own = np.zeros(first[-1], np.uint64)
    own[np.arange(len(h)) + w.text] = h
    last, second = np.zeros_like(own), np.zeros_like(own)
    last[1:], second[2:] = own[:-1], own[:-2]
    second[last == 0] = 0  # an end has hash 0, and so has what comes before a text
    before = np.stack([words.mix(last + np.uint64(1)), words.mix(last + words.mix(second + np.uint64(2)))])
    return (own >> np.uint64(56)).astype(np.int64), (before >> np.uint64(64 - CLASS_SLOT_BITS)).astype(np.int64), first


def learn_corpus(docs: DataFrame) -> Corpus:
    """Count contexts over ``docs`` (text).

    Contexts within words count every distinct word once for each partition that has it, classes count every token.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int32)
        after, classes = np.zeros((2, 2 << CLASS_SLOT_BITS), np.int32), np.zeros(256, np.int64)
        seen, tokens, texts = np.zeros(0, np.uint64), 0, 0
        for batch in batches:
            for _, data, offsets in words.pieces(batch["text"]):
                w = words.split(data, offsets, words.SPACE)
                tokens, texts = tokens + len(w.starts), texts + len(offsets) - 1
                h = w.hashes()
                own, before, _ = in_order(w, h)
                classes += np.bincount(own, minlength=256)
                for row, slot in zip(after, before, strict=True):
                    np.add(row, np.bincount(((slot[:, None] ^ CLASS_NODES[own]) * 2 + CLASS_BITS[own]).ravel(), minlength=len(row)), out=row, casting="unsafe")
                h, chosen = np.unique(h, return_index=True)
                new = ~np.isin(h, seen, assume_unique=True)
                seen = np.union1d(seen, h[new])
                for slots, bit in bit_steps(spelled(w, chosen[new])):
                    for row, slot in zip(counts, slots, strict=True):
                        row += np.bincount(slot * 2 + bit, minlength=len(row)).astype(np.int32)
        parts = np.split(np.concatenate([counts.ravel(), after.ravel()]), BLOCKS)
        blobs = [np.concatenate([np.array([tokens, texts, *classes], np.uint64), seen[:SKETCH]]).tobytes(), *(part.tobytes() for part in parts)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BLOCKS, dtype=np.int32)), pa.array(blobs, pa.binary())], names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        block, blobs = table["block"][0].as_py(), [x.as_py() for x in table["counts"]]
        if block >= 0:
            total = np.sum([np.frombuffer(x, np.int32) for x in blobs], axis=0).astype(np.int32)
        else:
            rows = [np.frombuffer(x, np.uint64) for x in blobs]
            total = np.concatenate([np.sum([r[:258] for r in rows], axis=0), np.unique(np.concatenate([r[258:] for r in rows]))[:SKETCH]])
        return pa.table({"block": pa.array([block], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    found = {r.block: r.counts for r in docs.mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()}
    if not found:
        return Corpus(np.zeros((len(ORDERS), 1 << SLOT_BITS, 2), np.int32), np.zeros((2, 1 << CLASS_SLOT_BITS, 2), np.int32), np.zeros(256), 0, 0, 0.0)
    counts, after = np.split(np.frombuffer(b"".join(bytes(found[b]) for b in range(BLOCKS)), np.int32), [len(ORDERS) * 2 << SLOT_BITS])
    tokens, texts, *classes = np.frombuffer(found[-1], np.uint64)[:258].tolist()
    about = np.frombuffer(found[-1], np.uint64)[258:]
    # the smallest hashes of all words lie as close together as there are words
    distinct = len(about) if len(about) < SKETCH else (SKETCH - 1) * 2.0 ** 64 / float(about[-1])
    return Corpus(counts.reshape(len(ORDERS), -1, 2), after.reshape(2, -1, 2), np.array(classes, float), tokens, texts, float(distinct))


class Mixer:
    """Weights by gate and the refining table of one task; both learn from every batch of words."""

    def __init__(self, counts: np.ndarray, rate: float = 0.3, start: tuple[float, ...] = (0.4,) * len(ORDERS)):
        self.counts, self.rate = counts, rate
        self.weights = np.tile(np.array(start, np.float32), (8 * 4, 1))
        self.refined = 1 / (1 + np.exp(-np.tile(np.linspace(-8, 8, 33, dtype=np.float32), (8, 1))))

    def predict(self, step: int, level: np.ndarray, inputs: np.ndarray, bit: np.ndarray, learns: np.ndarray) -> np.ndarray:
        """Log10 probability of each ``bit``, from what every context says (``inputs``); then learn from those that ``learns`` marks."""
        weights, bit = self.weights[step * 4:step * 4 + 4], bit.astype(np.float32)
        mixed = np.clip((np.take(weights.T, level, axis=1) * inputs).sum(axis=0), -8, 8)
        p = 1 / (1 + np.exp(-mixed))
        bucket = np.rint((mixed + 8) * 2).astype(int)
        final = np.clip((p + self.refined[step][bucket]) / 2, 1e-5, 1 - 1e-5)
        if learns.any():
            gates = (level == np.arange(4)[:, None]) & learns
            weights += self.rate * np.einsum("gn,kn->gk", gates * (bit - p), inputs) / np.maximum(np.count_nonzero(gates, axis=1)[:, None], 20)
            hits, ones = np.bincount(bucket, learns, 33), np.bincount(bucket, learns * bit, 33)
            self.refined[step] = (self.refined[step] * 50 + ones) / (50 + hits)
        return np.log10(np.abs(final + bit - 1))

    def spell(self, stream: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Log10 probability of each spelled word; ``seen`` counts its training occurrences.

        A word seen once is predicted without its own part in the counts, and
        such words are what the weights learn from.
        """
        word = np.cumsum(stream == END) - (stream == END)
        once, total = seen[word] == 1, np.zeros(len(stream))
        for step, (slots, bit) in enumerate(bit_steps(stream)):
            n = np.stack([table[slot] for table, slot in zip(self.counts, slots, strict=True)]).astype(float)
            own = np.stack([once & (bit == 0), once & (bit == 1)], axis=1)
            n = np.maximum(n - own, 0) + 0.2
            level = np.minimum(np.log2(n[-1].sum(axis=1) + 1).astype(int) // 2, 3)
            total += self.predict(step, level, np.log(n[:, :, 1] / n[:, :, 0]), bit, once)
        return np.add.reduceat(total, np.concatenate([[0], np.flatnonzero(stream == END)[:-1] + 1])) if len(stream) else total


class ClassMixer(Mixer):
    """Predicts the class of each token from the words before it."""

    def __init__(self, after: np.ndarray, classes: np.ndarray):
        # both counts of a slot side by side in one number
        super().__init__(np.ascontiguousarray(after, np.int32).view(np.int64)[..., 0], start=(0.8, 0.2, 0.2))
        self.classes = classes
        nodes = np.zeros((256, 2))
        np.add.at(nodes, (CLASS_NODES, CLASS_BITS), classes[:, None])
        self.overall = np.log((nodes[:, 1] + 0.2) / (nodes[:, 0] + 0.2)).astype(np.float32)

    def gain(self, w: words.Words, h: np.ndarray, training: np.ndarray, unseen: float) -> np.ndarray:
        """By how much, in log10, the words before it make each token's class likelier than it is in the whole corpus.

        New words, of which the share ``unseen`` is expected, fall into all classes alike. Tokens of
        ``training`` texts are predicted without their own part in the counts, and the weights learn from them.
        """
        own, before, first = in_order(w, h)
        learns = np.repeat(training, np.diff(first))
        total = -np.log10((1 - unseen) * self.classes / max(self.classes.sum(), 1) + unseen / 256)[own]
        for at in range(0, len(own), CLASS_BATCH):
            some = slice(at, at + CLASS_BATCH)
            node, bits = CLASS_NODES[own[some]], CLASS_BITS[own[some]]
            # the slots of a word's class lie close together, so they are read together
            n = np.stack([np.take(table, slot[:, None] ^ node) for table, slot in zip(self.counts, before[:, some], strict=True)])
            n -= learns[some, None] * (1 << 32 * bits)
            zeros, ones = ((x.transpose(2, 0, 1)).astype(np.float32, order="C") for x in (n & 0xFFFFFFFF, n >> 32))
            said, known = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))), ones + zeros > 2
            for step in range(8):
                inputs = np.concatenate([self.overall[None, node[:, step]], said[step]])
                total[some] += self.predict(step, known[step, 0] + 2 * known[step, 1], inputs, bits[:, step], learns[some])
        return total


def repeat_score(w: words.Words, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words repeat the one before, and each text's log10 probability of its pattern of repeats, learnt as it goes."""
    again = np.zeros(len(h), bool)
    again[1:] = h[1:] == h[:-1]
    again[w.first[:-1][np.diff(w.first) > 0]] = False
    before = np.concatenate([[0], np.cumsum(again)])
    at = np.arange(len(h)) - w.first[:-1][w.text]
    p = (before[:-1] - before[w.first[:-1]][w.text] + 0.01) / (at + 1.01)
    chance = np.where(again, p, 1 - p)
    return again, np.diff(np.concatenate([[0], np.cumsum(np.log10(chance))])[w.first])


def questions(w: words.Words, h: np.ndarray, training: np.ndarray, ranges: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """What a piece asks each hash range: its distinct words, spelled, and their numbers in training texts.

    Also each token's place among the distinct words in the order of the questions.
    """
    distinct, chosen, of = np.unique(h, return_index=True, return_inverse=True)
    trained = np.bincount(of, training[w.text], len(distinct)).astype(np.int32)
    part = (distinct % np.uint64(ranges)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[by_part], np.arange(ranges + 1))
    place = np.empty(len(distinct), np.int64)
    place[by_part] = np.arange(len(distinct))
    asked = [(p, by_part[bounds[p]:bounds[p + 1]]) for p in np.flatnonzero(np.diff(bounds)).tolist()]
    return place[of], [(p, spelled(w, chosen[mine]), trained[mine]) for p, mine in asked]


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out_fold: int = 2,
                    copy_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Tokens are the words of the lower-cased text and one end. The model learns
    from the texts whose id's checksum leaves another remainder than
    ``held_out_fold``. ``score`` is its log10 probability of the text's tokens,
    ``base_score`` that of single token counts with one added. A null text is
    empty: only its end counts. A null id's checksum is that of an empty text.
    Repeated rows stay and count each; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    held_out = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == held_out_fold
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    corpus = learn_corpus(texts.where(~F.col("held_out")).select("text"))
    shared = spark.sparkContext.broadcast(corpus)
    n = corpus.tokens + corpus.texts
    unseen = (corpus.distinct + 1) / (corpus.distinct + n + 1)
    ranges = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")), n // RANGE_TOKENS)
    kind = docs.schema[id_col].dataType.simpleString()
    person = f"struct<id:{kind},held_out:boolean,digest:bigint,n_bytes:bigint,n_words:bigint,in_order:double>"
    schema = f"piece long, part int, texts array<{person}>, words binary, counts binary, new long"
    columns = ["piece", "part", "texts", "words", "counts", "new"]

    def row(piece, part, people, values, counts, new=0) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array([part], pa.int32()), people, pa.array([values.tobytes()], pa.binary()),
                                           pa.array([counts.tobytes()], pa.binary()), pa.array([new], pa.int64())], names=columns)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = ClassMixer(shared.value.after, shared.value.classes)
        for batch in batches:
            for rows, data, offsets in words.pieces(batch["text"], PIECE):
                w = words.split(data, offsets, words.SPACE)
                own = batch.slice(rows.start, rows.stop - rows.start)
                h, size = w.hashes(), np.diff(w.first)
                again, repeats = repeat_score(w, h)
                training = ~own["held_out"].to_numpy(zero_copy_only=False)
                gain = mixer.gain(w, h, training, unseen)
                gain[np.flatnonzero(again) + w.text[again]] = 0  # a repeat of the last word is already told
                repeats += np.add.reduceat(gain, w.first[:-1] + np.arange(len(size)))
                people = pa.StructArray.from_arrays(
                    [own["id"], own["held_out"], own["digest"], pa.array(np.diff(offsets)), pa.array(size), pa.array(repeats)],
                    names=["id", "held_out", "digest", "n_bytes", "n_words", "in_order"])
                listed = pa.ListArray.from_arrays(pa.array([0, len(people)], pa.int32()), people)
                # the same input makes the same pieces, so a repeated task sends the same
                numbers = own["digest"].to_numpy(zero_copy_only=False).view(np.uint64) + np.arange(len(people), dtype=np.uint64)
                piece = int(words.mix(np.add.reduce(words.mix(numbers), keepdims=True)).view(np.int64)[0])
                places, asked = questions(w, h, training, ranges)
                yield row(piece, piece % ranges, listed, (places * 2 + again).astype(np.uint32), np.zeros(0))
                for part, spelling, trained in asked:
                    yield row(piece, part, pa.nulls(1, listed.type), spelling, trained)

    def judge(table: pa.Table) -> pa.Table:
        own = table["texts"].is_valid()
        asked = table.filter(pa.compute.invert(own))
        answers = [table.filter(own)]
        if len(asked):
            blobs = [np.frombuffer(x.as_py(), np.uint8) for x in asked["words"]]
            stream = np.concatenate(blobs)
            w = words.split(stream, np.array([0, len(stream)]), words.SPACE)
            h, chosen, of = np.unique(w.hashes(), return_index=True, return_inverse=True)
            seen = np.bincount(of, np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in asked["counts"]]), len(h))
            mixer, spelling = Mixer(shared.value.counts), []
            for at in range(0, len(h), BATCH_WORDS):
                spelling.append(mixer.spell(spelled(w, chosen[at:at + BATCH_WORDS]), seen[at:at + BATCH_WORDS]))
            word = np.log10((1 - unseen) * seen / max(n, 1) + unseen * 10.0 ** np.maximum(np.concatenate(spelling), -280))
            done, nobody = 0, pa.nulls(1, table.schema.field("texts").type)
            for i, blob in enumerate(blobs):
                number = of[done:done + int((blob == END).sum())]
                done += len(number)
                answers.append(pa.Table.from_batches([row(
                    asked["piece"][i].as_py(), asked["part"][i].as_py(), nobody, word[number], seen[number].astype(np.int64),
                    int((seen > 0).sum()) if i == 0 else 0)]).cast(table.schema))
        return pa.concat_tables(answers)

    def add_up(table: pa.Table) -> pa.Table:
        own = table["texts"].is_valid()
        pieces, answers = table.filter(own), table.filter(pa.compute.invert(own))
        # pieces with the same texts have the same number and get the same answers
        by_part = {part: i for i, part in enumerate(answers["part"].to_pylist())}
        joined = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(answers[name][by_part[p]].as_py(), kind) for p in sorted(by_part))])
        word, seen = joined("words", float), joined("counts", np.int64)
        places = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in pieces["words"]])
        number, again = places // 2, places % 2 == 1
        flat = pieces["texts"].combine_chunks().flatten()
        fields = {name: flat.field(name) for name in ["id", "held_out", "digest", "n_bytes", "n_words", "in_order"]}
        bounds = np.concatenate([[0], np.cumsum(fields["n_words"].to_numpy())])
        per_text = lambda values: np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[bounds])
        distinct = np.zeros(len(flat), np.int64)
        distinct[0] = sum(answers["new"].to_pylist())
        return pa.table(fields | {"base": per_text(np.log10(seen + 1)[number]), "spelling": per_text(np.where(again, 0.0, word[number])),
                                  "known": per_text((seen > 0).astype(np.int64)[number]), "distinct": distinct})

    fields = person[len("struct<"):-1].replace(":", " ").replace(",", ", ")
    pieces = texts.withColumn("digest", F.xxhash64("text")).mapInArrow(send, schema)
    scored = kept(pieces.groupBy("part").applyInArrow(judge, schema).groupBy("piece").applyInArrow(
        add_up, f"{fields}, base double, spelling double, known long, distinct long"))
    ended = int(corpus.texts > 0)
    distinct = (scored.agg(F.sum("distinct")).first()[0] or 0) + ended
    copies = scored.where(~F.col("held_out")).groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    end = float(np.log10((1 - unseen) * corpus.texts / n)) if n else 0.0
    tokens = F.col("n_words") + 1
    by_words = F.col("in_order") + F.col("spelling") + end + float(np.log10(1 - copy_share))
    others = F.coalesce("copies", F.lit(0)) - F.when(F.col("held_out"), 0).otherwise(1)  # a training text isn't its own copy
    by_copies = F.log10(others * copy_share / max(corpus.texts, 1))
    best = F.greatest(by_words, by_copies)
    score = F.when(others <= 0, by_words).otherwise(best + F.log10(1 + F.pow(F.lit(10.0), -F.abs(by_words - by_copies))))
    return (scored.join(copies, "digest", "left").withColumn("score", score).select(
        F.col("id").alias(id_col), "held_out", tokens.alias("n_tokens"), (F.col("known") + ended).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(corpus.texts + 1)) - tokens * float(np.log10(n + distinct + 1))).alias("base_score"),
        "score", F.when(F.col("n_bytes") > 0, -F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte")))
