"""Language-model scores by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it, the
word itself being hidden.  The log-probabilities of all words of a document add
up to its score: fluent text scores high per word, shuffled or odd text low.

The vocabulary comes from the counts of all words of the whole table.  Words
are grouped by rank, and the network first predicts the group and then the
word within it, so that a prediction costs two small softmaxes.  It is first trained
in numpy on documents chosen by a hash, about `max_words` words in all.  Tasks
then go on from there, each with its share of the whole table, and their weights
are averaged, so that all text shapes the model.  Every document is scored whole.

Words outside the vocabulary have hashed vectors as neighbours of other words, and
share one entry as words to predict.  Its probability is divided among them by their counts, which stay in a table and are joined to the
words of the documents, so the model knows every word of its corpus.

Defined cases: a null or blank text has no words, a log_prob of 0 and no mean;
a word that the corpus lacks counts as seen `UNSEEN` times; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored
from atmoslake.llm.textarrays import hashed_words, lower_ascii, text_blocks

SIDE = 64
VOCABULARY = SIDE * SIDE
#: Entries that are not words: beyond the text's ends, and any word outside the vocabulary.
EDGE, RARE = 0, 1
OFFSETS = (-2, -1, 1, 2)
#: The count of a word that is not in the corpus: less than any word there has.
UNSEEN = 0.5
#: Vectors that the words outside the vocabulary have as neighbours, by their hashes.
RARE_VECTORS = 4096
WIDTH = 32
_TRAINED = ("inputs", "groups", "group_bias", "members", "member_bias")
#: Words that the first training on the driver may take.
MAX_WORDS = 500_000
#: Words for each of the trainers that go on from there with the whole table: about
#: half a minute's work.  Give more where a table would need over 100,000 trainers.
TRAINER_WORDS = 4_000_000
_PIECE = 1 << 13


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) for the hashed words of each batch."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text"), 1 << 22):
            words, counts = np.unique(hashed_words(lower_ascii(data), offsets)[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts.astype(np.int64))], ["word", "n"])


@dataclass
class WindowNetwork:
    """The vocabulary (sorted hashes with their entries) and the weights."""

    hashes: np.ndarray
    entries: np.ndarray
    inputs: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    def tokens(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(words), RARE)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.entries[at], RARE)

    def windows(self, words: np.ndarray, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per word, the input vectors at OFFSETS around it, with EDGE beyond its text."""
        hashed = VOCABULARY + (words % np.uint64(RARE_VECTORS)).astype(np.int64)
        at = np.arange(len(tokens)) + 2 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        padded = np.full(len(tokens) + 2 * len(bounds), EDGE)
        padded[at] = np.where(tokens == RARE, hashed, tokens)
        return np.stack([padded[at + o] for o in OFFSETS], 1)

    def weights(self) -> np.ndarray:
        """All trained numbers in one row."""
        return np.concatenate([getattr(self, name).ravel() for name in _TRAINED])

    def with_weights(self, weights: np.ndarray) -> WindowNetwork:
        parts, begin = {}, 0
        for name in _TRAINED:
            old = getattr(self, name)
            parts[name] = weights[begin : begin + old.size].reshape(old.shape)
            begin += old.size
        return replace(self, **parts)


@dataclass(frozen=True)
class LanguageModel:
    """The network, the stored counts of all words (word, n), and the sum of those outside the vocabulary."""

    net: WindowNetwork
    counts: DataFrame
    rare_total: int


def new_network(words: np.ndarray, counts: np.ndarray, total: int) -> WindowNetwork:
    """An untrained network; words come most frequent first, and total counts all words of the corpus."""
    random = np.random.default_rng(11)
    share = np.full(VOCABULARY, 0.5)
    share[RARE] += max(0, total - counts.sum())
    share[2 : 2 + len(counts)] += counts
    share = share.reshape(SIDE, SIDE)
    order = np.argsort(words)
    return WindowNetwork(words[order], 2 + order, random.normal(0, 0.05, (len(OFFSETS), VOCABULARY + RARE_VECTORS, WIDTH)).astype(np.float32),
                         np.zeros((WIDTH, SIDE), np.float32), np.log(share.sum(1) / share.sum()).astype(np.float32),
                         np.zeros((SIDE, WIDTH, SIDE), np.float32), np.log(share / share.sum(1, keepdims=True)).astype(np.float32))


def _log_chances(scores: np.ndarray, target: np.ndarray, learn: bool) -> np.ndarray:
    """Log-probability of each row's target; to learn, leaves in scores how it grows with each of them."""
    # Row by row only where a score is too large or too small for its exponential.
    if max(scores.max(), -scores.min()) > 60:
        scores -= scores.max(1, keepdims=True)
    rows = np.arange(len(target))
    wanted = scores[rows, target]
    np.exp(scores, out=scores)
    # A product with ones adds up short rows faster than a sum.
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    if learn:
        scores *= (-1 / total)[:, None]
        scores[rows, target] += 1
    return wanted - np.log(total)


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to its place in table; places may repeat."""
    # Two neighbouring numbers are added as one complex number, which halves the work.
    pairs = WIDTH // 2
    cells = at[:, None] * pairs + np.arange(pairs)
    np.add.at(table.reshape(-1).view(np.complex64), cells.reshape(-1), rows.reshape(-1).view(np.complex64))


def _step(net: WindowNetwork, around: np.ndarray, target: np.ndarray, rate: float = 0.0) -> np.ndarray:
    """Log-probability of each target; with a rate, also one step of gradient ascent."""
    # Numbers of one byte are sorted in linear time.
    order = np.argsort((target // SIDE).astype(np.uint8), kind="stable")
    around, (group, member) = around.take(order, 0).T.copy(), np.divmod(target[order], SIDE)
    hidden = net.inputs[0].take(around[0], 0)
    for k in range(1, len(OFFSETS)):
        hidden += net.inputs[k].take(around[k], 0)
    np.tanh(hidden, out=hidden)
    edges = np.searchsorted(group, np.arange(SIDE + 1))
    parts = [(g, slice(edges[g], edges[g + 1])) for g in range(SIDE) if edges[g] < edges[g + 1]]
    by_group = hidden @ net.groups
    by_group += net.group_bias
    within = net.member_bias.take(group, 0)
    for g, own in parts:
        within[own] += hidden[own] @ net.members[g]
    scores = np.empty(len(target), np.float32)
    scores[order] = _log_chances(by_group, group, rate > 0) + _log_chances(within, member, rate > 0)
    if rate:
        slope, back, ones = within, np.empty_like(hidden), np.ones(len(target), np.float32)
        for g, own in parts:
            back[own] = slope[own] @ net.members[g].T
            net.members[g] += rate * (hidden[own].T @ slope[own])
            net.member_bias[g] += rate * (ones[own] @ slope[own])
        slope = by_group
        back += slope @ net.groups.T
        net.groups += rate * (hidden.T @ slope)
        net.group_bias += rate * (ones @ slope)
        back *= rate * (1 - hidden * hidden)
        for k in range(len(OFFSETS)):
            _add_rows(net.inputs[k], around[k], back)
    return scores


def _examples(net: WindowNetwork, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(windows, targets) of all words, one block of texts at a time."""
    for _, _, data, offsets in text_blocks(texts):
        words, bounds = hashed_words(lower_ascii(data), offsets)
        targets = net.tokens(words)
        yield net.windows(words, targets, bounds), targets


def _pass(net: WindowNetwork, around: np.ndarray, targets: np.ndarray, batch: int, rate: float, random: np.random.Generator) -> None:
    order = random.permutation(len(targets))
    for begin in range(0, len(order), batch):
        own = order[begin : begin + batch]
        _step(net, around.take(own, 0), targets[own], rate)


def train(net: WindowNetwork, texts: pa.Array, epochs: int = 3, batch: int = 512, rate: float = 0.015) -> None:
    """Several passes over texts that fit in memory."""
    random = np.random.default_rng(5)
    found = [(np.zeros((0, len(OFFSETS)), np.int64), np.zeros(0, np.int64)), *_examples(net, texts)]
    around, targets = (np.concatenate(part) for part in zip(*found, strict=True))
    for epoch in range(epochs):
        _pass(net, around, targets, batch, rate / (1 + epoch), random)


def text_scores(net: WindowNetwork, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text, its number of words, how many are outside the vocabulary, and the sum of the log-probabilities of all entries."""
    counts, rare, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for first, end, data, offsets in text_blocks(texts):
        words, bounds = hashed_words(lower_ascii(data), offsets)
        target = net.tokens(words)
        around = net.windows(words, target, bounds)
        scores = np.concatenate([np.zeros(1), *(_step(net, around[i : i + _PIECE], target[i : i + _PIECE]) for i in range(0, len(target), _PIECE))])
        total = np.cumsum(scores, dtype=np.float64)
        counts[first:end] = np.diff(bounds)
        rare[first:end] = np.diff(np.concatenate(([0], np.cumsum(target == RARE)))[bounds])
        sums[first:end] = total[bounds[1:]] - total[bounds[:-1]]
    return counts, rare, sums


def _merged(one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """The mean of two sets of weights, each counting by the words it was trained on."""
    words = one[0] + other[0]
    return (words, one[1] + (other[1] - one[1]) * np.float32(other[0] / words)) if words else one


def refine(net: WindowNetwork, texts: DataFrame, trainers: int, batch: int = 8192, rate: float = 0.001) -> WindowNetwork:
    """One more pass over all texts: each trainer goes on from net with its share, and their weights are averaged.

    The texts are dealt out evenly, since averaging wants trainers that have seen
    the same mixture and stored files are often in order of source or language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words, random = deepcopy(shared.value), 0, np.random.default_rng(3)
        for texts_ in batches:
            for around, targets in _examples(own, texts_.column("text")):
                _pass(own, around, targets, batch, rate, random)
                words += len(targets)
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([own.weights().tobytes()], pa.binary())], ["words", "weights"])

    trained = texts.repartition(trainers).mapInArrow(learn, "words long, weights binary")
    # A tree of merges: no task and not the driver ever holds more than a few networks.
    _, weights = trained.rdd.map(lambda row: (row.words, np.frombuffer(row.weights, np.float32))).treeAggregate(
        (0, net.weights()), _merged, _merged, depth=4)
    return net.with_weights(weights)


def fit_network(documents: DataFrame, max_words: int = MAX_WORDS, trainer_words: int = TRAINER_WORDS) -> LanguageModel:
    """Count all words of the table, start the network on a hashed choice of its texts, then refine it on all of them."""
    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = stored(texts.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - 2).toArrow()
    net = new_network(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), total)
    share = min(1.0, max_words / max(1, total))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct().toArrow().sort_by("text")
    if chosen.num_rows:
        train(net, chosen.column("text").combine_chunks())
    return LanguageModel(refine(net, texts, 1 + total // trainer_words), counts, total - (pc.sum(top.column("n")).as_py() or 0))


def _rare_shares(rows: DataFrame, model: LanguageModel, vocabulary: Broadcast) -> DataFrame:
    """(of, share): per key of a row, the mean log of its rare words' shares in their common entry.

    A mean, since rows that are equal throughout have one key.
    """
    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, end, data, offsets in text_blocks(batch.column("text")):
                words, bounds = hashed_words(lower_ascii(data), offsets)
                rare = ~np.isin(words, vocabulary.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys[first:end], np.diff(bounds))[rare]), pa.array(words[rare].view(np.int64))], ["of", "rare"])

    found = rows.select("key", "text").mapInArrow(rare_words, "of long, rare long")
    share = F.log(F.coalesce(F.col("n"), F.lit(UNSEEN)) / F.lit(model.rare_total + UNSEEN))
    return found.join(model.counts, F.col("rare") == F.col("word"), "left").groupBy("of").agg(F.avg(share).alias("share"))


def masked_scores(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, n_words, log_prob (summed over its words) and mean_log_prob."""
    context = documents.sparkSession.sparkContext
    shared, vocabulary = context.broadcast(model.net), context.broadcast(model.net.hashes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), *map(pa.array, text_scores(shared.value, batch.column("text")))],
                                             ["key", "doc_id", "n_words", "n_rare", "entries"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    scored = rows.mapInArrow(score, "key long, doc_id long, n_words long, n_rare long, entries double")
    shares = _rare_shares(rows, model, vocabulary)
    return (scored.join(shares, F.col("key") == F.col("of"), "left")
            .select("doc_id", "n_words", (F.col("entries") + F.col("n_rare") * F.coalesce("share", F.lit(0.0))).alias("log_prob"))
            .withColumn("mean_log_prob", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words"))))
