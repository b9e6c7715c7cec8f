"""Score whole texts with a gated recurrent language model trained on the corpus itself.

A token's probability has up to three factors. A small recurrent network predicts the token's class
from all tokens before it in the text, and, in a second softmax, which of the class's common words it
is, or that it is another. Another word then has its share of the class's other words, which comes
from counts over all training texts. The commonest words are classes of their own; the others are
classed by their last letters. The network's state is carried on from window to window to the end of
a text, however long.

Texts are split into tokens and these numbered once; training and scoring read the numbers. Training is
spread over the data: in each round every task trains the same network on its part with
truncated backpropagation, and the averaged weights start the next round. Every training text is
used in one of the rounds. The counts of common words, a bounded table, go to every task; rarer
tokens meet their counts in a shuffle, where no key is frequent by construction.

Tokens are runs of anything but ASCII blanks, with A-Z in lower case, and one end of text. Null texts
count as empty and have the end only. Repeated rows are scored each on its own. Without training
texts the network stays as it began and every token is an unseen one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

END = b" "
#: A word is common if it makes up at least this part of the training tokens, so that there are at most as many.
COMMON_WORDS = 1_000_000
#: Classes: the commonest tokens, then groups by last letters.
OWN_CLASSES, LETTER_CLASSES = 48, 80
CLASSES = OWN_CLASSES + LETTER_CLASSES
#: Places in a class: the first for all words without a place, the others for the class's commonest words.
PLACES = 16
UNITS = 16
#: Weight of a place that no token takes.
UNUSED = 1e-3
ONES = np.ones(CLASSES, dtype=np.float32)
LOG2_E = np.float32(math.log2(math.e))
#: Tokens in a training piece, in a window of backpropagation, and pieces trained on together.
PIECE, WINDOW, TOGETHER = 256, 16, 1024
#: States that wait until their tokens' chances are computed together.
SCORED_TOGETHER = 1 << 14
ROUNDS, RATE = 2, 0.01
#: Tokens remembered by a task; a full memory is emptied.
REMEMBERED = 500_000


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def token_hash(token: bytes) -> int:
    """Signed 64-bit hash of a token."""
    value = xxhash.xxh3_64_intdigest(token)
    return value - (1 << 64) if value >> 63 else value


def letter_class(token: bytes) -> int:
    """The class by last letters, for tokens without a class of their own."""
    return OWN_CLASSES + xxhash.xxh32_intdigest(token.rstrip(b".,;:!?")[-3:]) % LETTER_CLASSES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def blocks(n: int) -> Iterator[slice]:
    """Runs of rows whose scores for all classes stay in the processor's cache."""
    return (slice(start, start + 1024) for start in range(0, n, 1024))


def with_ones(states: np.ndarray) -> np.ndarray:
    """``states`` with a column of ones at the end."""
    return np.concatenate([states, np.ones((len(states), 1), dtype=states.dtype)], axis=1)


class GatedNetwork:
    """A gated recurrent unit that predicts the next token from the tokens so far.

    Tokens are given by cell: the number of their class times ``PLACES``, plus their place in it.
    The last row of ``output`` is added to all scores, so states come to it with a one at their end.
    """

    SHAPES = (
        (CLASSES * PLACES, 3 * UNITS), (UNITS, 2 * UNITS), (UNITS, UNITS), (3 * UNITS,), (UNITS + 1, CLASSES),
        (CLASSES, UNITS, PLACES), (CLASSES, PLACES),
    )

    def __init__(self, weights: np.ndarray):
        cuts = np.cumsum([math.prod(shape) for shape in self.SHAPES])[:-1]
        self.flat = np.asarray(weights, dtype=np.float32)
        self.inputs, self.gates, self.candidate, self.offset, self.output, self.places, self.place_bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, cuts), self.SHAPES, strict=True)
        )

    @classmethod
    def fresh(cls, mass: np.ndarray) -> GatedNetwork:
        """Small random weights; at first every cell has its share of the tokens, given by ``mass``."""
        random = np.random.default_rng(7)
        network = cls(np.concatenate([random.normal(0, 0.2, shape).ravel() for shape in cls.SHAPES]))
        network.offset[:] = 0
        network.output[:UNITS] *= 0.1
        network.places *= 0.1
        by_class = mass.reshape(CLASSES, PLACES)
        network.output[UNITS] = np.log(by_class.sum(axis=1) / mass.sum())
        network.place_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return network

    def step(self, state: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after tokens whose rows of ``inputs`` plus ``offset`` are ``x``, with what backpropagation needs."""
        both = _sigmoid(x[:, :2 * UNITS] + state @ self.gates)
        update, reset = both[:, :UNITS], both[:, UNITS:]
        held = reset * state
        new = np.tanh(x[:, 2 * UNITS:] + held @ self.candidate)
        return state + update * (new - state), update, reset, held, new

    def class_scores(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exponentials of the classes' scores, which the bounded state keeps small, and their sums."""
        scores = states @ (self.output * LOG2_E)
        np.exp2(scores, out=scores)
        return scores, scores @ ONES

    def place_scores(self, states: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]], np.ndarray, np.ndarray]:
        """For the tokens in classes of several words: their rows ordered by class, each class's part, their states and places' chances."""
        rows = np.flatnonzero(kinds >= OWN_CLASSES)
        rows = rows[np.argsort(kinds[rows].astype(np.int16), kind="stable")]
        ordered, states = kinds[rows], states[rows, :UNITS]
        cuts = np.flatnonzero(np.diff(ordered, prepend=-1)).tolist()
        parts = [(int(ordered[start]), slice(start, end)) for start, end in pairwise([*cuts, len(rows)])]
        scores = self.place_bias[ordered]
        for kind, part in parts:
            scores[part] += states[part] @ self.places[kind]
        np.exp(scores, out=scores)
        scores /= (scores @ ONES[:PLACES])[:, None]
        return rows, parts, states, scores

    def chances(self, states: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Natural log-probability of each cell after the state beside it."""
        kinds, places = cells // PLACES, cells % PLACES
        found = np.empty(len(cells), dtype=np.float32)
        for part in blocks(len(cells)):
            scores, sums = self.class_scores(states[part])
            found[part] = scores[np.arange(len(sums)), kinds[part]] / sums
        rows, _, _, shares = self.place_scores(states, kinds)
        found[rows] *= shares[np.arange(len(rows)), places[rows]]
        return np.log(np.maximum(found, 1e-30))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole sequence of cells."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        total, state = np.zeros(len(texts)), np.zeros((len(texts), UNITS), dtype=np.float32)
        flat, starts = np.concatenate(texts), (np.cumsum(lengths) - lengths)[order]
        given, active = np.zeros(len(texts), dtype=np.int64), len(texts)
        ordered, last = lengths[order], int(lengths.max()) - 1
        waiting, n_waiting = [], 0
        inputs = self.inputs + self.offset
        for at in range(last + 1):
            while ordered[active - 1] <= at:
                active -= 1
            state = self.step(state[:active], inputs.take(given[:active], axis=0))[0]
            given = flat[starts[:active] + at]
            waiting.append((state, given, order[:active]))
            n_waiting += active
            if n_waiting >= SCORED_TOGETHER or at == last:
                states, cells, owners = map(np.concatenate, zip(*waiting, strict=True))
                total += np.bincount(owners, self.chances(with_ones(states), cells), len(texts))
                waiting, n_waiting = [], 0
        return total

    def gradient(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State after a window and the gradient of its mean loss; ``wanted`` is -1 after a piece's end."""
        grads = GatedNetwork(np.zeros_like(self.flat))
        cells = given.T.ravel()
        inputs = (self.inputs + self.offset).take(cells, axis=0).reshape(given.shape[1], len(state), 3 * UNITS)
        kept = []
        for x in inputs:
            before = state
            state, *others = self.step(state, x)
            kept.append((before, *others, state))
        slopes = self._output_gradient(grads, with_ones(np.concatenate([after for *_, after in kept])), wanted.T.ravel())
        slopes = slopes.reshape(len(kept), *state.shape)
        d_inputs = inputs  # each step's inputs give way to their slopes
        back = np.zeros_like(state)
        for at in range(len(kept) - 1, -1, -1):
            before, update, reset, _, new, _ = kept[at]
            back += slopes[at]
            d_new, d_gates = d_inputs[at, :, 2 * UNITS:], d_inputs[at, :, :2 * UNITS]
            carried = back * update
            np.multiply(carried, 1 - new * new, out=d_new)
            d_held = d_new @ self.candidate.T
            d_held *= reset
            back -= carried
            d_gates[:, :UNITS] = carried * (new - before) * (1 - update)
            d_gates[:, UNITS:] = d_held * before * (1 - reset)
            back += d_held
            back += d_gates @ self.gates.T
        d_inputs = d_inputs.reshape(-1, 3 * UNITS)
        befores, helds = (np.concatenate([step[i] for step in kept]) for i in (0, 3))
        grads.gates[:] = befores.T @ d_inputs[:, :2 * UNITS]
        grads.candidate[:] = helds.T @ d_inputs[:, 2 * UNITS:]
        grads.offset[:] = d_inputs.sum(axis=0)
        order = np.argsort(cells.astype(np.int16), kind="stable")
        first = np.flatnonzero(np.diff(cells[order], prepend=-1))
        grads.inputs[cells[order[first]]] = np.add.reduceat(d_inputs.take(order, axis=0), first, axis=0)
        return state, grads.flat

    def _output_gradient(self, grads: GatedNetwork, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The mean loss's slope in each of ``states``; those of the output weights go to ``grads``."""
        there = (wanted >= 0) / np.float32(max(1, int((wanted >= 0).sum())))
        kinds, places = np.maximum(wanted, 0) // PLACES, np.maximum(wanted, 0) % PLACES
        slopes = np.empty((len(states), UNITS), dtype=np.float32)
        for part in blocks(len(kinds)):
            scores, sums = self.class_scores(states[part])
            scores[np.arange(len(sums)), kinds[part]] -= sums
            share = (there[part] / sums)[:, None]
            grads.output[:] += (states[part] * share).T @ scores
            np.multiply(scores @ self.output[:UNITS].T, share, out=slopes[part])
        rows, parts, states, shares = self.place_scores(states, kinds)
        shares[np.arange(len(rows)), places[rows]] -= 1
        shares *= there[rows, None]
        back = np.empty_like(states)
        for kind, part in parts:
            grads.places[kind] = states[part].T @ shares[part]
            grads.place_bias[kind] = shares[part].sum(axis=0)
            back[part] = shares[part] @ self.places[kind].T
        slopes[rows] += back
        return slopes


class Trainer:
    """Trains a network on sequences of cells as they come, with adaptive steps."""

    def __init__(self, weights: np.ndarray):
        self.network = GatedNetwork(weights.copy())
        self.mean, self.square, self.steps, self.tokens = np.zeros_like(weights), np.zeros_like(weights), 0, 0
        self.pieces: list[np.ndarray] = []

    def add(self, cells: np.ndarray) -> None:
        for start in range(0, len(cells), PIECE):
            self.pieces.append(cells[start:start + PIECE])
            if len(self.pieces) == TOGETHER:
                self.train()

    def train(self) -> None:
        pieces, self.pieces = sorted(self.pieces, key=len, reverse=True), []
        if not pieces:
            return
        wanted = np.full((len(pieces), len(pieces[0])), -1, dtype=np.int64)
        for row, piece in zip(wanted, pieces, strict=True):
            row[:len(piece)] = piece
        given = np.concatenate([np.zeros((len(pieces), 1), dtype=np.int64), np.maximum(wanted[:, :-1], 0)], axis=1)
        lengths = np.array([len(piece) for piece in pieces])
        self.tokens += int(lengths.sum())
        state = np.zeros((len(pieces), UNITS), dtype=np.float32)
        for start in range(0, wanted.shape[1], WINDOW):
            active = int((lengths > start).sum())
            state, slope = self.network.gradient(state[:active], given[:active, start:start + WINDOW], wanted[:active, start:start + WINDOW])
            self.steps += 1
            self.mean += 0.1 * (slope - self.mean)
            self.square += 0.01 * (slope * slope - self.square)
            scale = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.network.flat -= RATE * min(1.0, active / 64) * scale * self.mean / (np.sqrt(self.square) + 1e-8)


class Vocabulary(dict):
    """Numbers tokens as they come; arrays hold each number's cell, hash, and count or 0 if the token isn't common.

    ``common`` has the hashes, counts and cells of common tokens, in the order of the hashes.
    """

    def __init__(self, common: np.ndarray):
        super().__init__()
        self.common = common
        self.facts, self.new = np.zeros((3, 1024), dtype=np.int64), []

    def __missing__(self, token: bytes) -> int:
        number = self[token] = len(self)
        self.new.append(token)
        return number

    def _describe_new(self) -> None:
        hashes = np.fromiter(map(token_hash, self.new), dtype=np.int64, count=len(self.new))
        cells = np.fromiter(map(letter_class, self.new), dtype=np.int64, count=len(self.new)) * PLACES
        known, counts, places = self.common
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        same = known[at] == hashes
        counts, cells = np.where(same, counts[at], 0), np.where(same, places[at], cells)
        start = len(self) - len(self.new)
        while len(self) > self.facts.shape[1]:
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)], axis=1)
        self.facts[:, start:len(self)] = cells, hashes, counts
        self.new = []

    def look_up(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Cells, hashes and counts of each text's tokens."""
        for start in range(0, len(texts), 100):
            if len(self) > REMEMBERED:
                self.clear()
            numbers = []
            for text in texts[start:start + 100]:
                tokens = tokens_of(text)
                numbers.append(np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens)))
            self._describe_new()
            yield from (self.facts[:, n] for n in numbers)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        columns = ([token_hash(t) for t in counts], [letter_class(t) for t in counts], list(counts.values()))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["token", "letters", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens_of(text))
            if len(counts) > REMEMBERED:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def cells_of_common(common: pd.DataFrame, letters: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, counts and cells of common tokens, and the mass of every cell.

    ``common`` (token, letters, n) holds the end of text. ``letters`` is the mass of all training
    tokens of each letter class: their counts, and a half for each different one.
    """
    end = token_hash(END)
    common = common.assign(first=common["token"] == end).sort_values(["first", "n", "token"], ascending=[False, False, True])
    own = np.arange(len(common)) < OWN_CLASSES
    rank = common[~own].groupby("letters").cumcount().to_numpy() + 1
    cells = common["letters"].to_numpy(dtype=np.int64) * PLACES
    cells[own] = np.arange(own.sum()) * PLACES
    cells[~own] += np.where(rank < PLACES, rank, 0)
    mass = np.zeros(CLASSES * PLACES)
    mass[letters.index.to_numpy(dtype=np.int64) * PLACES] = letters
    # Tokens with a cell of their own leave the cell of their letters, which keeps room for an unseen one.
    alone = own | (cells % PLACES > 0)
    there = alone & (common["n"] > 0).to_numpy()
    np.subtract.at(mass, common["letters"].to_numpy(dtype=np.int64)[there] * PLACES, common["n"].to_numpy()[there] + 0.5)
    mass[OWN_CLASSES * PLACES::PLACES] += 0.5
    mass[cells[alone]] = common["n"].to_numpy()[alone] + 0.5
    order = np.argsort(common["token"].to_numpy())
    return np.stack([common["token"], common["n"], cells]).astype(np.int64)[:, order], np.maximum(mass, UNUSED)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (doc_id, text), learnt from the rows where ``training`` holds.

    ``score`` is the model's; ``base_score`` has each token by its smoothed count alone.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")
    learnt = docs.where(training)
    learnt.select("text").mapInArrow(_count, "token long, letters long, n long").groupBy("token").agg(
        F.first("letters").alias("letters"), F.sum("n").alias("n")
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    end = token_hash(END)
    common = counts.where((F.col("n") * COMMON_WORDS >= total) | (F.col("token") == end)).toPandas()
    if not (common["token"] == end).any():
        common.loc[len(common)] = end, letter_class(END), 0
    letters = counts.groupBy("letters").agg(F.sum(F.col("n") + 0.5).cast("double").alias("mass")).toPandas()
    known, mass = cells_of_common(common, letters.set_index("letters")["mass"])
    table = spark.sparkContext.broadcast(known)

    log_mass = np.log10(mass)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(table.value)
        for batch in batches:
            rows = []
            for cells, hashes, numbers in words.look_up(batch.column(3).to_pylist()):
                known = numbers[numbers > 0]
                rows.append((
                    len(cells), len(known), float(np.log10(known + 0.5).sum()), float(log_mass[cells].sum()),
                    hashes[numbers == 0], cells.astype(np.int16).tobytes(),
                ))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=names)

    schema = "row long, doc_id long, turn long, n_tokens long, n_common long, common double, masses double, rare array<long>, cells binary"
    names = [field.split()[0] for field in schema.split(", ")]
    turn = F.when(training, F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)))
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", turn.alias("turn"), "text").mapInArrow(encode, schema).write.parquet(f"{folder}/cells")
    encoded = spark.read.parquet(f"{folder}/cells")

    weights = GatedNetwork.fresh(mass).flat
    for turn in range(ROUNDS):
        weights = _train(encoded.where(F.col("turn") == turn), weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GatedNetwork(weights)
        for batch in batches:
            texts = cells_of(batch.column("cells"))
            model = network.log_likelihoods(texts) / math.log(10) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model)], names=batch.schema.names)

    scored = encoded.select("row", "doc_id", "n_tokens", "n_common", "common", "masses", "cells").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_common long, common double, masses double, cells double"
    )
    rare = encoded.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"))
    shares = F.col("common") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (shares - F.col("n_tokens") * math.log10(total + 0.5 * (types + 1))).alias("base_score"),
        (shares - F.col("masses") + F.col("cells")).alias("score"),
    )


def cells_of(column: pa.Array) -> list[np.ndarray]:
    """Each text's cells, as they are kept between the steps."""
    return [np.frombuffer(cells, dtype=np.int16) for cells in column.to_pylist()]


def _train(encoded: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Weights after one round: every task's own, averaged by its number of tokens."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(weights)
        for batch in batches:
            for cells in cells_of(batch.column(0)):
                trainer.add(cells)
        trainer.train()
        if not trainer.tokens:
            return
        values = trainer.network.flat.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values))), pa.array(values * trainer.tokens), pa.array(np.full(len(values), trainer.tokens))],
            names=["at", "value", "tokens"],
        )

    parts = encoded.select("cells").mapInArrow(train, "at long, value double, tokens long")
    rows = parts.groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value")).toPandas()
    return rows.sort_values("at")["value"].to_numpy(dtype=np.float32) if len(rows) == len(weights) else weights


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one fifth of them is held out from learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
