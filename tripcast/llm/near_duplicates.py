"""Group documents whose texts are equal or nearly equal.

Two texts are near-duplicates when aligning their five-word shingles in order matches at least 80
percent of all shingles of both. Classes are the connected groups of such texts.

Candidates come from order MinHash: every shingle is labelled with how often it occurred before in
its text, so repetition counts. Each sketch keeps the labelled shingles with the smallest hashes in
the order in which they stand in the text, and so reacts to edits and to moved passages alike.
Texts that share a sketch meet in a bucket. Its members are first compared with a few leaders, which
joins large classes without expanding them into pairs. All texts that still share a bucket with
another class are then settled exactly: similar texts have a shingle in common among the rarest
fifth of each, so every pair of different classes that has one is compared.

Null texts count as empty; all empty texts form one class. Words are lower-cased runs of letters and
digits. Texts with one to four words have one shingle. Repeated rows belong to one class.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.columns import free_names
from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Sketches of a text, and labelled shingles in each.
SKETCHES, SKETCH_SHINGLES = 24, 5
#: Sketches whose buckets are compared in each turn: most links come from a few, and linked texts need no more.
SKETCHES_BY_TURN = (1, 4, SKETCHES)
#: Leaders of a bucket from the third turn on, and turns with leaders. They only save comparisons later.
LEADERS, LEADER_TURNS = 4, 4
#: Share of all shingles of two texts that near-duplicates must have in common.
MIN_COMMON = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
WORD = re.compile(r"[^\W_]+")
#: Shingles hashed at once, so that very long texts need little memory.
CHUNK = 1 << 16
SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        data = word.encode("utf-8", "replace")
        value = self[word] = zlib.crc32(data) << 32 | zlib.crc32(data, 0x9E3779B9)
        return value


HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def labelled_shingles(text: str) -> np.ndarray:
    """Hashes of the text's shingles in order, the n-th occurrence of one different from the others."""
    words = np.fromiter(map(HASHES.__getitem__, WORD.findall(text.lower())), dtype=np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        shingles = mixed(shingles + words[i:len(words) - width + 1 + i])
    order = np.argsort(shingles, kind="stable")
    new = np.r_[True, np.diff(shingles[order]) != 0]
    if not new.all():
        at = np.arange(len(order))
        before = np.empty(len(order), dtype=np.uint64)
        before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        shingles = np.where(before > 0, mixed(shingles + before), shingles)
    return shingles


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash for each sketch: its smallest-hashed shingles, in text order."""
    best = np.empty((SKETCHES, 0), dtype=np.uint64)
    places = np.empty((SKETCHES, 0), dtype=np.int64)
    for start in range(0, len(shingles), CHUNK):
        part = shingles[start:start + CHUNK]
        best = np.concatenate([best, mixed(part[None, :] ^ SEEDS[:, None])], axis=1)
        places = np.concatenate([places, np.broadcast_to(np.arange(start, start + len(part)), (SKETCHES, len(part)))], axis=1)
        if best.shape[1] > SKETCH_SHINGLES:
            least = np.argpartition(best, SKETCH_SHINGLES - 1, axis=1)[:, :SKETCH_SHINGLES]
            best, places = np.take_along_axis(best, least, axis=1), np.take_along_axis(places, least, axis=1)
    picked = shingles[np.sort(places, axis=1)]
    found = SEEDS.copy()
    for column in picked.T:
        found = mixed(found + column)
    return found


def alignment_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Matched share of all shingles in the best in-order alignment, or 0 if it can not reach the minimum.

    Labelled shingles are distinct, so an alignment is an increasing chain of equal pairs. Pairs
    off the band that a sufficient alignment can use are left out.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    needed = MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (len(left) + len(right))
    if min(len(left), len(right)) < needed - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    inside = np.abs(i - j) <= max(len(left), len(right)) - needed + 1
    chain = j[inside][np.argsort(i[inside])]
    if (np.diff(chain) < 0).any():
        ends: list[int] = []
        for place in chain.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    else:
        matched = len(chain)
    return matched / (len(left) + len(right) - matched)


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for all nodes of ``links`` (a, b): the smallest node of the group that each belongs to.

    Stars are merged round by round; every round is written to ``folder``, so that a lost executor
    costs one round at most.
    """
    spark, turn, seen = links.sparkSession, 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        links.write.parquet(f"{folder}/links-{turn}")
        links = spark.read.parquet(f"{folder}/links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [labelled_shingles(text) for text in batch.column(1).to_pylist()]
        sketches = [order_sketches(s).view(np.int64) if len(s) else None for s in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.list_(pa.int64())), pa.array([len(s) for s in found], pa.int64())], names=["text_key", "buckets", "size"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [labelled_shingles(text).view(np.int64) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["text_key", "shingles"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2), batch.column(3), strict=True)
        near = pa.array([alignment_similarity(a.values.to_numpy(), b.values.to_numpy()) >= MIN_SIMILARITY for a, b in pairs], pa.bool_())
        yield pa.RecordBatch.from_arrays([column.filter(near) for column in batch.columns[:2]], names=["a", "b"])


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text keys whose shingles in ``texts`` align well enough."""
    left, right = (texts.select(F.col("text_key").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    # No alignment matches more than the shingles that both texts have, which are quick to count.
    common = F.size(F.array_intersect("of_a", "of_b"))
    enough = common >= MIN_COMMON * (F.size("of_a") + F.size("of_b")) - 1e-9
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b", "of_a", "of_b").mapInArrow(_align, "a long, b long")


def possible_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``texts`` (text_key, root, shingles) with different roots that can be similar enough.

    Each text's shingles are ordered from rare to common. The first shingle that two similar texts
    share stands so early in both that enough others can follow. Shingles of one text only come first
    of all and need no comparison.
    """
    rows = texts.select("text_key", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = rows.join(counts, "shingle").groupBy("text_key", "root", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    )
    # Shingles from a place on, that shingle included, must be at least MIN_SIMILARITY of the text.
    early = F.size("shared") - F.ceil(MIN_SIMILARITY * F.col("size") - 1e-9) + 1
    ordered = ordered.where(early > 0).select(
        "text_key", "root", "size", F.size("shared").alias("n_shared"), F.posexplode(F.slice("shared", 1, early.cast("int"))).alias("at", "s")
    ).select("text_key", "root", "size", F.col("s.shingle").alias("shingle"), (F.col("n_shared") - F.col("at")).alias("left"))
    a, b = ordered.alias("a"), ordered.alias("b")
    fitting = F.least("a.left", "b.left") >= MIN_COMMON * (F.col("a.size") + F.col("b.size")) - 1e-9
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.text_key") < F.col("b.text_key")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, met & fitting).select(F.col("a.text_key").alias("a"), F.col("b.text_key").alias("b")).distinct()


def similar_texts(docs: DataFrame) -> DataFrame:
    """(node, root): text keys of near-duplicate texts and the key that stands for their class."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text <> ''")
    texts.mapInArrow(_sketch, "text_key long, buckets array<long>, size long").select(
        "text_key", "size", F.posexplode("buckets").alias("sketch", "value")
    ).select("text_key", "size", "sketch", F.xxhash64("sketch", "value").alias("bucket")).distinct().write.parquet(f"{folder}/all-buckets")
    members = spark.read.parquet(f"{folder}/all-buckets")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    texts.join(members.select("text_key").distinct(), "text_key").groupBy("text_key").agg(
        F.first("text").alias("text")
    ).mapInArrow(_shingles, "text_key long, shingles array<long>").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    groups = members.select(F.col("text_key").alias("node"), F.col("text_key").alias("root")).where("false")
    compared, links = None, None
    for turn in range(LEADER_TURNS):
        now = members.where(F.col("sketch") < SKETCHES_BY_TURN[min(turn, len(SKETCHES_BY_TURN) - 1)])
        known = now.join(groups, now["text_key"] == groups["node"], "left").select(
            "bucket", "text_key", "size", F.coalesce("root", "text_key").alias("root")
        )
        # The same orders of preference in all buckets give a text few different leaders.
        leader = lambda i: F.min(F.struct(F.xxhash64("text_key", F.lit(turn), F.lit(i)).alias("rank"), "text_key", "size", "root"))
        leaders = known.groupBy("bucket").agg(F.array(*map(leader, range(LEADERS if turn > 1 else 1))).alias("all"))
        leaders = leaders.select("bucket", F.explode("all").alias("leader"))
        # Texts whose sizes differ too much can not be similar enough.
        fitting = F.least("size", "leader.size") >= MIN_SIMILARITY * F.greatest("size", "leader.size")
        pairs = known.join(leaders, "bucket").where("root <> leader.root").where(fitting).select(
            F.col("leader.text_key").alias("a"), F.col("text_key").alias("b")
        ).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs.write.parquet(f"{folder}/compared-{turn}")
        pairs = spark.read.parquet(f"{folder}/compared-{turn}")
        compared = pairs if compared is None else compared.unionByName(pairs)
        similar_pairs(pairs, texts).write.parquet(f"{folder}/near-{turn}")
        found = spark.read.parquet(f"{folder}/near-{turn}")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = connected_groups(links, f"{folder}/groups-{turn}")

    known = members.join(groups, members["text_key"] == groups["node"], "left").select(
        "bucket", "text_key", F.coalesce("root", "text_key").alias("root")
    )
    mixed_buckets = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    known.join(mixed_buckets, "bucket").select("text_key", "root").distinct().write.parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled").join(texts, "text_key")
    possible_pairs(unsettled).join(compared, ["a", "b"], "left_anti").write.parquet(f"{folder}/possible")
    similar_pairs(spark.read.parquet(f"{folder}/possible"), texts).write.parquet(f"{folder}/near")
    found = spark.read.parquet(f"{folder}/near")
    if found.isEmpty():
        return groups
    return connected_groups(found if links is None else links.unionByName(found), f"{folder}/groups")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, class_size) for every row of ``docs``; class_id is the class's smallest doc_id.

    ``keeper`` marks the rows of the one text and id that stand for the class.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = similar_texts(rows)
    named = rows.select("doc_id", F.xxhash64("text").alias("text_key"))
    named = named.join(groups, named["text_key"] == groups["node"], "left").select(
        "doc_id", "text_key", F.coalesce("root", "text_key").alias("root")
    )
    classes = named.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"), F.count("*").alias("class_size")
    )
    return named.join(classes, "root").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("keeper"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class; all columns stay."""
    same_id, key, own = free_names(docs, "same_id", "text_key", "own_key")
    kept = duplicate_classes(docs).where("keeper").select(F.col("doc_id").alias(same_id), F.col("text_key").alias(key)).distinct()
    rows = docs.withColumn(own, F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.col(own) == F.col(key)))
    return rows.dropDuplicates([same_id, key]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and the number of documents in it."""
    classes = duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
    return classes.select("doc_id", "class_id", "class_size")
