"""Find toxic passages and score documents by them.

Every word has a weight: its log-odds between toxic and clean labelled documents, smoothed by a
Dirichlet prior. The prior of a word is what its longest known beginning says, whose prior is that of a shorter
beginning in turn, so inflected forms and new compounds share their evidence. Ordinary words have small or
negative weights. One linear scan over all words finds all maximal-scoring passages. A word that
was said shortly before adds no further evidence.

Chance gives a clean text passages, too, whose scores follow an extreme-value law. The best passages of
a document are judged together by the law for sums of such scores, so several weak passages count as one
strong one does. A logistic curve turns this evidence into a probability. It is fitted on documents
whose words were weighed by other documents.

Null texts count as empty; an empty text has no passage and gets the score of a clean one.
Repeated rows are scored each on its own. Without any labelled document of either kind no
word has evidence and every score is the share of toxic labels (one half if there are none).
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

WORD = re.compile(r"\w+")
#: Marks the end of a whole word among the beginnings of words.
END = "$"
#: Letters of the shortest beginning that is counted.
SHORTEST = 4
#: Labelled documents used for fitting, at most; those with the smallest hash of their id.
FIT_DOCUMENTS = 50_000
#: Uses below which a word or beginning says no more than a shorter beginning.
LEAST_USES = 5
#: Strength of the prior, in uses.
PRIOR_USES = 20.0
#: Weights that differ by less from that of the next shorter beginning are not stored.
LEAST_CHANGE = 0.2
#: Cost of every word, in nats, which ends a passage that gains no more.
WORD_COST = 0.5
#: Words within which a repeated word adds no evidence.
NEAR = 200
#: Passages judged together, at most.
JUDGED_PASSAGES = 20
#: Expected chance passages below which a passage is significant.
SIGNIFICANT = 0.05
#: Rows handled at a time in a task.
ROWS_AT_ONCE = 500


class WordWeights:
    """Log-odds by word (with its end mark) or beginning, and the decay rate of chance passages' scores.

    ``stored`` has the columns term and weight. It is small enough to be sent around; only who looks up words unpacks it.
    """

    def __init__(self, stored: pa.Table | None = None, decay: float = 1.0):
        self.stored = pa.table({"term": pa.array([], pa.string()), "weight": pa.array([], pa.float64())}) if stored is None else stored
        self.decay = decay
        self.known: dict[str, float] = {}

    @functools.cached_property
    def weights(self) -> dict[str, float]:
        return dict(zip(self.stored["term"].to_pylist(), self.stored["weight"].to_pylist(), strict=True))

    def of(self, word: str) -> float:
        """The weight of the longest stored beginning of ``word``."""
        found = self.known.get(word)
        if found is None:
            found = self.weights.get(word + END)
            for n in range(len(word), SHORTEST - 1, -1):
                if found is not None:
                    break
                found = self.weights.get(word[:n])
            if len(self.known) >= 100_000:
                self.known.clear()
            found = self.known[word] = found or 0.0
        return found


@dataclass
class ToxicityModel:
    """Word weights and the logistic curve over a document's evidence and its logarithm (bias, then slopes)."""

    words: WordWeights = field(default_factory=WordWeights)
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, score).

    Only positive scores can begin or end one. A candidate keeps the running totals before and after it
    and a link to the nearest earlier one that starts lower, so the scan is linear.
    """
    totals, gains = np.cumsum(scores), np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, link
    for last, before, total in zip(gains.tolist(), (totals[gains] - scores[gains]).tolist(), totals[gains].tolist(), strict=True):
        first = last
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, last, before, total, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def passages(text: str, words: WordWeights) -> tuple[int, list[tuple[int, int, float, float]]]:
    """Word count, and each maximal passage as (first word, last word, score, expected chance passages)."""
    scores, last = [], {}
    for at, word in enumerate(WORD.findall(text.lower())):
        weight = words.of(word)
        if weight > 0:
            if at - last.get(word, -NEAR - 1) <= NEAR:
                weight = 0.0
            last[word] = at
        scores.append(weight - WORD_COST)
    n = len(scores)
    return n, [(a, b, s, n * math.exp(-words.decay * s)) for a, b, s in maximal_segments(np.array(scores))]


def evidence(found: list[tuple[int, int, float, float]]) -> float:
    """How unlikely the best passages are by chance: minus the logarithm of that probability, for the best choice of their number.

    The sum t of the r best normalised scores exceeds a high t with probability
    exp(-t) * t ** (r - 1) / (r! * (r - 1)!).
    """
    best = total = 0.0
    for r, expected in enumerate(sorted(e for *_, e in found)[:JUDGED_PASSAGES], 1):
        total -= math.log(max(expected, 1e-300))
        if total > r - 1:
            best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r))
    return min(best, 50.0)


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Weights of a ridge logistic regression with a bias, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def _decay(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) over clean words is one."""
    def excess(rate: float) -> float:
        return float((shares * np.exp(rate * weights)).sum()) - 1

    low, high = 1e-6, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def weigh(terms: list[str], toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of words and beginnings from their uses in toxic and clean documents, and the clean uses they stand for.

    ``terms`` are sorted by length and hold all beginnings of each other. A weight that says little more than that of the
    longest stored beginning is NaN.
    """
    overall = n_toxic / (n_toxic + n_clean)
    base = math.log(overall / (1 - overall))
    weights, own = np.full(len(terms), np.nan), np.zeros(len(terms))
    #: By term: smoothed share of toxic uses, weight and place of the longest stored beginning.
    seen: dict[str, tuple[float, float, int]] = {}
    for at, (term, bad, good) in enumerate(zip(terms, toxic.tolist(), clean.tolist(), strict=True)):
        before, stored, place = seen.get(term[:-1], (overall, 0.0, -1))
        share = min(max((bad + PRIOR_USES * before) / (bad + good + PRIOR_USES), 1e-6), 1 - 1e-6)
        weight = math.log(share / (1 - share)) - base
        if abs(weight - stored) >= LEAST_CHANGE:
            weights[at], own[at] = weight, good
            if place >= 0:
                own[place] -= good
            stored, place = weight, at
        seen[term] = share, stored, place
    return weights, own


def _load_weights(terms: DataFrame, name: str, n_clean: int) -> WordWeights:
    """The stored weights of one of the two models, with the decay rate over its clean words."""
    stored = terms.where(F.col(f"{name}_weight").isNotNull())  # Arrow turns NaN from pandas into null
    common = stored.groupBy(F.round(f"{name}_weight", 2).alias("weight")).agg(F.sum(f"{name}_own").alias("own")).toPandas()
    shares = np.maximum(common["own"].to_numpy(), 0) / n_clean
    scores = np.append(common["weight"].to_numpy(), 0.0) - WORD_COST
    decay = _decay(scores, np.append(shares, max(0.0, 1 - shares.sum())))
    return WordWeights(stored.select("term", F.col(f"{name}_weight").alias("weight")).toArrow(), decay)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), ROWS_AT_ONCE):
            yield frame.iloc[start:start + ROWS_AT_ONCE]


def _word_uses(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that use a word, by half and label."""
    for frame in _slices(frames):
        uses = [Counter() for _ in range(4)]
        for toxic, half, text in zip(frame["toxic"], frame["half"], frame["text"], strict=True):
            uses[2 * half + toxic].update(set(WORD.findall((text or "").lower())))
        words = list(set().union(*uses))
        yield pd.DataFrame({"word": words} | {f"u{i}": [found[word] for word in words] for i, found in enumerate(uses)})


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    The fit uses at most ``fit_documents`` labelled documents. Their ids are sent to all tasks, so the texts stay where
    they are. Words are counted and weighed on the executors. The driver receives the stored weights and two
    numbers for each document of the half that the curve is fitted on; the other half weighs its words.
    """
    picked = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
        .withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2)).cast("int"))
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "half", "text")
    sides = rows.groupBy("toxic").count().collect()
    n_bad, n_good = (sum(r["count"] for r in sides if r["toxic"] == side) for side in (1, 0))
    if not n_bad or not n_good:
        share = 0.5 if n_bad == n_good else float(n_bad > 0)
        return ToxicityModel(curve=(math.log((share + 0.01) / (1.01 - share)), 0.0, 0.0))

    columns = [f"u{i}" for i in range(4)]
    total = [F.sum(c).alias(c) for c in columns]
    words = rows.mapInPandas(_word_uses, "word string, u0 long, u1 long, u2 long, u3 long").groupBy("word").agg(*total)
    beginnings = f"transform(sequence({SHORTEST}, greatest(length(word), {SHORTEST})), n -> left(word, n))"
    term = F.expr(f"explode(array_append(if(length(word) < {SHORTEST}, array(), {beginnings}), concat(word, '{END}')))")
    terms = words.select(term.alias("term"), *columns).groupBy("term").agg(*total).where(f"u0 + u1 + u2 + u3 >= {LEAST_USES}")
    uses = words.agg(*total).first()
    if not uses[0] or not uses[1]:
        return ToxicityModel(curve=(math.log(n_bad / n_good), 0.0, 0.0))

    def weigh_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*frames, pd.DataFrame({name: [] for name in ["term", *columns]})])
        rows = rows.iloc[np.argsort(rows["term"].map(len).to_numpy(dtype=int), kind="stable")]
        names, (u0, u1, u2, u3) = rows["term"].tolist(), (rows[c].to_numpy(dtype=float) for c in columns)
        half = weigh(names, u1, u0, uses[1], uses[0])
        whole = weigh(names, u1 + u3, u0 + u2, uses[1] + uses[3], uses[0] + uses[2])
        yield pd.DataFrame({"term": names, "half_weight": half[0], "half_own": half[1], "whole_weight": whole[0], "whole_own": whole[1]})

    # Beginnings of one another start with the same letters, so each task has all it needs.
    path = f"{new_work_dir(docs.sparkSession, 'toxicity')}/weights"
    terms.repartition(F.left("term", F.lit(SHORTEST))).mapInPandas(
        weigh_all, "term string, half_weight double, half_own double, whole_weight double, whole_own double"
    ).write.parquet(path)
    terms = docs.sparkSession.read.parquet(path)
    shared = docs.sparkSession.sparkContext.broadcast(_load_weights(terms, "half", uses[0]))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _slices(frames):
            found = [evidence(passages(text or "", shared.value)[1]) for text in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"].to_numpy(), "evidence": found})

    seen = rows.where("half = 1").mapInPandas(measure, "toxic int, evidence double").toPandas()
    shared.destroy()
    found = seen["evidence"].to_numpy(dtype=float)
    curve = _logistic(np.column_stack([found, np.log1p(found)]), seen["toxic"].to_numpy(dtype=float))
    return ToxicityModel(_load_weights(terms, "whole", uses[0] + uses[2]), curve)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``: the significant passages' text spans and scores.

    Spans are code points, end exclusive. All columns of ``docs`` stay; columns of these two names are replaced.
    """
    base = docs.drop("toxicity", "toxic_passages")
    spans = T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType()),
    ]))
    schema = T.StructType([*base.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_passages", spans)])
    at, shared = base.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        bias, slope, log_slope = model.curve
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            scores, found = [], []
            for text in batch.column(at).to_pylist():
                _, segments = passages(text or "", model.words)
                found_evidence = evidence(segments)
                z = bias + slope * found_evidence + log_slope * math.log1p(found_evidence)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
                strong = [x for x in segments if x[3] < SIGNIFICANT]
                words = [m.span() for m in WORD.finditer(text)] if strong else []
                found.append([{"start": words[a][0], "end": words[b][1], "score": s} for a, b, s, _ in strong])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(found, to_arrow_type(spans))], names=schema.names
            )

    return base.mapInArrow(score, schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from learning: the CRC-32 of its id's text decides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(5, 0))
    scored = score_documents(docs, fit(docs, labels))
    return scored.select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
