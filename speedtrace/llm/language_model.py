"""Scoring texts with a hashed maximum-entropy language model.

A word is predicted in two factors: its class given the words before it, then the word within its class. The most
frequent words are classes of their own; all others share classes by their last letters. The class softmax adds up the
weights of an n-gram and skip features: the word before, the word before that, and both together, hashed. A class is
divided into 16 parts, these into 16 again, and so on down to a few words. Each division has a softmax over its parts
with weights of its own for the same features, added to what the counts say, so the words before also decide which word
of a class it is. Divisions and weights grow with the training text.

The weights are trained by gradient updates in all tasks at once and averaged. Word counts cover the whole training text,
however many words it has: frequent words go to every task, the counts of rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.language_id import held_out
from speedtrace.llm.shingles import hashed_words, mixed, word_codes
from speedtrace.llm.tables import corpus_table, shielded, stored

OWN_CLASS, TAILS = 32, 32
CLASSES = OWN_CLASS + TAILS
FREQUENT_WORDS = 1 << 18  # counts sent to every task
CONTEXT_WORDS = 4096  # at least so many words have a weight row of their own
PARTS, PART_BITS = 16, 4
LEAF_WORDS = 8  # the most words in a smallest part, on average, while there are fewer than MAX_DEPTH divisions
MAX_DEPTH = 5  # 33 million smallest parts, whose counts go to every task
ROW_BLOCK = 512
ROUNDS = 2
STEP = 0.5
BATCH = 4096
SLICE_BYTES = 3_000_000
END = np.uint64(1)
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)  # odd factors that spread keys over all bits


class Vocabulary(NamedTuple):
    """The most frequent words in ascending order of hash, with rank and count, and the totals of the training text.

    `leaves` has the sum of counts, with one added to each, of every smallest part of a class, and `shares` its logarithm
    for the parts of every division, from the classes down."""

    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    depth: int
    leaves: np.ndarray
    shares: np.ndarray

    @property
    def context_words(self) -> int:
        """Words with a weight row of their own: they grow with the root of the text, as every task sends its weights."""
        return 1 << int(np.ceil(np.log2(max(self.tokens, 4 * CONTEXT_WORDS**2)) / 2 - 1))

    @property
    def ids(self) -> int:
        """Context words, endings of other words, the start of a text."""
        return self.context_words + TAILS + 1

    @property
    def class_rows(self) -> int:
        return 2 * self.ids + 2 * self.context_words

    @property
    def part_rows(self) -> int:
        return 16 * self.context_words


class Tokens(NamedTuple):
    """The tokens of some texts: distinct ones (hash, tail) by number, all of them end to end, and offsets."""

    words: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    """Words, then one end for each text, for some texts at a time."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
        words, codes, offsets = word_codes(texts.slice(at, to - at))
        _, places, data = words.buffers()
        places = np.frombuffer(places, np.int64)[words.offset : words.offset + len(words) + 1]
        last = places[1:]
        data = np.concatenate([np.zeros(2, np.uint8), np.frombuffer(data or b"", np.uint8)]).astype(np.uint64)
        tails = mixed(np.where(np.diff(places) > 1, data[last], np.uint64(0)) << np.uint64(8) | data[last + 1]) % np.uint64(TAILS)
        yield at, Tokens(np.append(hashed_words(words), END), np.append(tails, np.uint64(0)).astype(np.int64),
                         np.insert(codes.astype(np.int64), offsets[1:], len(words)), offsets + np.arange(len(offsets)))
        at = to


def count_words(docs: DataFrame) -> DataFrame:
    """(word, tail, many) for every token of the texts; `word` is a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, t in _tokens(batch["text"]):
                many = np.bincount(t.codes, minlength=len(t.words))
                seen = many > 0
                yield pa.RecordBatch.from_arrays([pa.array(t.words[seen].view(np.int64)), pa.array(t.tails[seen].astype(np.int32)), pa.array(many[seen])],
                                                 ["word", "tail", "many"])

    return docs.select("text").mapInArrow(count, "word long, tail int, many long").groupBy("word", "tail").agg(F.sum("many").alias("many"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("many"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("many"), "word").limit(FREQUENT_WORDS).toPandas()
    words, many = top["word"].to_numpy(np.int64).view(np.uint64), top["many"].to_numpy(np.int64)
    depth = 1
    while depth < MAX_DEPTH and LEAF_WORDS * TAILS * PARTS**depth < distinct:
        depth += 1
    leaves = np.zeros(TAILS * PARTS**depth)
    sums = counts.groupBy(F.expr(f"int(tail * {PARTS**depth} + pmod(word, {PARTS**depth}))").alias("leaf")).agg(F.sum(F.col("many") + 1).alias("total")).toArrow()
    leaves[sums["leaf"].to_numpy()] = sums["total"].to_numpy()
    np.subtract.at(leaves, _leaf(words, top["tail"].to_numpy(np.int64), depth)[:OWN_CLASS], many[:OWN_CLASS] + 1)
    levels = [leaves.reshape(-1, PARTS)]
    while len(levels[0]) > TAILS:
        levels.insert(0, levels[0].sum(1).reshape(-1, PARTS))
    parts = np.concatenate(levels)
    shares = np.where(parts > 0, np.log(np.maximum(parts, 1)), -1e30).astype(np.float32)
    order = np.argsort(words)
    return Vocabulary(words[order], order, many[order], tokens, distinct, depth, leaves, shares)


def _leaf(words: np.ndarray, tails: np.ndarray, depth: int) -> np.ndarray:
    """The smallest part that each word is in."""
    return tails * PARTS**depth + (words % np.uint64(PARTS**depth)).astype(np.int64)


def _ranked(t: Tokens, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Rank and count of each distinct token; rank -1 if it isn't among the frequent words."""
    if not len(vocab.words):
        return np.full(len(t.words), -1), np.zeros(len(t.words), np.int64)
    at = np.minimum(np.searchsorted(vocab.words, t.words), len(vocab.words) - 1)
    found = vocab.words[at] == t.words
    return np.where(found, vocab.ranks[at], -1), np.where(found, vocab.counts[at], 0)


def _examples(t: Tokens, ranks: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token, and the three weight rows of what stands before it."""
    own = (ranks >= 0) & (ranks < OWN_CLASS)
    classes = np.where(own, ranks, OWN_CLASS + t.tails)[t.codes]
    ids = np.where((ranks >= 0) & (ranks < vocab.context_words), ranks, vocab.context_words + t.tails)[t.codes]
    start = vocab.ids - 1
    before, skipped = np.append(start, ids[:-1]), np.concatenate([[start, start], ids])[: len(ids)]
    before[t.offsets[:-1]] = start
    skipped[t.offsets[:-1]] = start
    second = t.offsets[:-1] + 1
    skipped[second[second < t.offsets[1:]]] = start
    pair = mixed((before * vocab.ids + skipped).astype(np.uint64)) % np.uint64(2 * vocab.context_words)
    return classes, np.stack([before, vocab.ids + skipped, 2 * vocab.ids + pair.astype(np.int64)], 1)


def _divisions(leaves: np.ndarray, rows: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every division on the way to the leaves, one after the other: the part taken, the weight rows, the shares by count."""
    shifts = PART_BITS * np.arange(vocab.depth, 0, -1)[:, None]
    firsts = TAILS * (PARTS ** np.arange(vocab.depth) - 1) // (PARTS - 1)
    nodes = firsts[:, None] + (leaves >> shifts)
    keys = (rows.astype(np.uint64) * SPREAD[0])[None] ^ (nodes.astype(np.uint64) * SPREAD[1])[:, :, None]
    hashed = (keys * SPREAD[2] >> np.uint64(65 - vocab.part_rows.bit_length())).astype(np.int64)
    return (leaves >> shifts - PART_BITS & PARTS - 1).ravel(), hashed.reshape(-1, 3), vocab.shares[nodes.ravel()]


def _logits(weights: np.ndarray, rows: np.ndarray, shares: np.ndarray | float = 0) -> np.ndarray:
    logits = weights[rows[:, 0]]
    logits += shares
    logits += weights[rows[:, 1]]
    logits += weights[rows[:, 2]]
    logits -= logits.max(1, keepdims=True)
    return logits


def _log_chances(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray, shares: np.ndarray | float = 0) -> np.ndarray:
    """log10 of the softmax at the given classes."""
    logits = _logits(weights, rows, shares)
    chosen = logits[np.arange(len(rows)), classes]
    return (chosen - np.log(np.exp(logits, out=logits).sum(1))) / np.log(10)


def _grouped_sums(values: np.ndarray, sources: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows of each group, whose numbers stand end to end in `sources`; faster than reduceat on wide rows."""
    sums = values[sources[firsts]]
    for group in np.flatnonzero(sizes > 16):
        sums[group] = values[sources[firsts[group] : firsts[group] + sizes[group]]].sum(0)
    open_groups = np.flatnonzero((sizes > 1) & (sizes <= 16))
    for k in range(1, 16):
        open_groups = open_groups[sizes[open_groups] > k]
        sums[open_groups] += values[sources[firsts[open_groups] + k]]
    return sums


def _train_step(weights: np.ndarray, visits: np.ndarray, classes: np.ndarray, rows: np.ndarray, shares: np.ndarray | float = 0) -> None:
    """One gradient update; a row's steps shrink with the root of its visits."""
    slope = _logits(weights, rows, shares)
    np.exp(slope, out=slope)
    slope /= slope.sum(1, keepdims=True)
    slope[np.arange(len(rows)), classes] -= 1
    flat = rows.ravel()
    order = np.argsort(flat.astype(np.uint16) if len(weights) <= 1 << 16 else flat, kind="stable")  # short keys sort in linear time
    firsts = np.flatnonzero(np.diff(flat[order], prepend=-1))
    touched = flat[order[firsts]]
    sizes = np.diff(np.append(firsts, len(flat)))
    visits[touched] += sizes
    weights[touched] -= _grouped_sums(slope, order // 3, firsts, sizes) * (STEP / np.sqrt(visits[touched])).astype(np.float32)[:, None]


def _updated(docs: DataFrame, vocab, weights: list[np.ndarray]) -> list[np.ndarray]:
    """Let every task train on its texts, and average the changes of each row by visits."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, own, visits = vocab.value, [w.copy() for w in shared.value], [np.zeros(len(w)) for w in shared.value]
        for batch in batches:
            for _, t in _tokens(batch["text"]):
                classes, rows = _examples(t, _ranked(t, v)[0], v)
                leaves = _leaf(t.words, t.tails, v.depth)[t.codes]
                for at in range(0, len(rows), BATCH):
                    some = slice(at, at + BATCH)
                    _train_step(own[0], visits[0], classes[some], rows[some])
                    divided = classes[some] >= OWN_CLASS
                    if divided.any():
                        _train_step(own[1], visits[1], *_divisions(leaves[some][divided], rows[some][divided], v))
        for table, (new, old, seen) in enumerate(zip(own, shared.value, visits)):
            change = np.concatenate([(new - old) * seen[:, None], seen[:, None]], 1).astype(np.float32)
            blocks = [at for at in range(0, len(new), ROW_BLOCK) if seen[at : at + ROW_BLOCK].any()]
            yield pa.RecordBatch.from_arrays([pa.array([table] * len(blocks), pa.int32()), pa.array(blocks, pa.int32()),
                                              pa.array([change[at : at + ROW_BLOCK].tobytes() for at in blocks], pa.binary())], ["table", "block", "change"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for table, block, change in zip(batch["table"].to_pylist(), batch["block"].to_pylist(), batch["change"]):
                sums[table, block] = sums.get((table, block), 0) + np.frombuffer(change.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([table for table, _ in sums], pa.int32()), pa.array([block for _, block in sums], pa.int32()),
                                          pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())], ["table", "block", "change"])

    schema = "table int, block int, change binary"
    updated = [w.copy() for w in weights]
    # Every task sends its weights, so small partitions are trained on together.
    texts = docs.select("text").coalesce(2 * context.defaultParallelism)
    # One row for each block of weights, however many tasks there are.
    for table, block, change in texts.mapInArrow(train, schema).repartition("table", "block").mapInArrow(add, schema).collect():
        total = np.frombuffer(change, np.float32).reshape(-1, weights[table].shape[1] + 1)
        updated[table][block : block + ROW_BLOCK] += total[:, :-1] / np.maximum(total[:, -1:], 1)
    return updated


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score, in place of text.

    Tokens are the lower-cased words of the whole text and one end. `score` is the model's log10 probability of the
    text, `base_score` that of counts alone, with one added to each. An unknown word has the probability of the one
    place that its class keeps for such words. Null texts are empty ones: they score their end. If there is no training
    text, all words are unknown. Own columns of these names are replaced."""
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs, unshielded = shielded(docs.drop(*added))
    others = [f for f in docs.schema.fields if f.name != "text"]
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(training), "word-counts")
    vocab = context.broadcast(vocabulary(counts))
    weights = [np.zeros((vocab.value.class_rows, CLASSES), np.float32), np.zeros((vocab.value.part_rows, PARTS), np.float32)]
    for turn in range(ROUNDS):
        weights = _updated(training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn), vocab, weights)
    model = context.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        v, row = vocab.value, TaskContext.get().partitionId() << 33
        places = v.leaves.reshape(TAILS, -1).sum(1)  # each class keeps one more for unknown words
        for batch in batches:
            for at, t in _tokens(batch["text"]):
                ranks, many = _ranked(t, v)
                classes, rows = _examples(t, ranks, v)
                known, rare = np.log10(many + 1), ranks[t.codes] < 0
                leaves = _leaf(t.words, t.tails, v.depth)
                # What a word of the training text has beyond the place of an unknown one, but for its own count.
                gains = (np.log10(np.maximum(places[t.tails], 1)) - np.log10(np.maximum(v.leaves[leaves], 1)))[t.codes]
                leaves, within = leaves[t.codes], np.where(classes < OWN_CLASS, 0, -np.log10(places + 1)[t.tails][t.codes])
                for a in range(0, len(rows), BATCH):
                    some = slice(a, a + BATCH)
                    within[some] += _log_chances(model.value[0], rows[some], classes[some])
                    divided = np.flatnonzero(classes[some] >= OWN_CLASS) + a
                    if len(divided):
                        taken, features, shares = _divisions(leaves[divided], rows[divided], v)
                        gains[divided] += _log_chances(model.value[1], features, taken, shares).reshape(v.depth, -1).sum(0)
                within += np.where(rare | (classes < OWN_CLASS), 0, gains + known[t.codes])
                sums = [np.add.reduceat(x, t.offsets[:-1]) for x in ((ranks >= 0)[t.codes].astype(np.int64), known[t.codes], within)]
                ends = pa.array(np.concatenate([[0], np.cumsum(rare)])[t.offsets].astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (t.words[t.codes[rare]].view(np.int64), gains[rare])]
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name].slice(at, n) for f in others), pa.array(row + np.arange(n)), pa.array(np.diff(t.offsets)), *map(pa.array, sums), *lists],
                    [*(f.name for f in others), "_row", "n_tokens", "_known", "_base", "_score", "_rare", "_gains"])
                row += n

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    scored = stored(docs.mapInArrow(score, f"{columns}_row long, n_tokens long, _known long, _base double, _score double, _rare array<long>, _gains array<double>"), "scores")
    rare = scored.select("_row", F.inline(F.arrays_zip(F.col("_rare").alias("word"), F.col("_gains").alias("gain")))).join(counts.select("word", "many"), "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("many") + 1)).alias("_sum"), F.sum("gain").alias("_gain"))
    more, extra, gain = F.coalesce("_more", F.lit(0)), F.coalesce("_sum", F.lit(0.0)), F.coalesce("_gain", F.lit(0.0))
    size = float(np.log10(vocab.value.tokens + vocab.value.distinct + 1))
    return unshielded(scored.join(rare, "_row", "left").select(
        *(f"`{f.name}`" for f in others), "n_tokens", (F.col("_known") + more).alias("n_known"), F.lit(vocab.value.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + extra - F.col("n_tokens") * size).alias("base_score"), (F.col("_score") + extra + gain).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of six of the seven folds of the corpus."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id"), 7))
    return score_texts(docs, docs.where("NOT held_out"))
