"""Find benchmark items inside documents, however long the documents are.

Texts are compared as sets of five-word shingles over lower-cased words. An item counts as
contained when at least 80 percent of its shingles occur in the document. A short item hardly
changes the MinHash of a long text, so documents are partitioned by size and sketches grow with it:
hashes are cut into ranges, at least four for every shingle of the partition's largest document,
and the sketch keeps the smallest hash of each range. An item's hash is comparable with a partition
if it is the smallest of its range there too. Documents that share enough sketch hashes with an item
are candidates, and an exact comparison of shingles decides.

Null texts count as empty. Texts with one to four words have one shingle, their whole text; an
empty text has none and matches nothing. Repeated rows are reported once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.columns import free_names
from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Share of an item's shingles that must meet in the sketches to compare exactly.
CANDIDATE_SHARE = 0.25
#: Sketch hashes of the items up to which their table is sent to every task; beyond, both sides are shuffled.
BROADCAST_HASHES = 1_000_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is evaluated once and not again for each element that ``use`` visits."""
    return F.get(F.transform(F.array(value), use), 0)


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(text: Column, join: Callable[[list[Column]], Column]) -> Column:
    """Each five words in a row of ``text``, put together by ``join``; shorter texts give one shingle."""
    def shingles(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: join([F.get(words, i + n) for n in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) > 0, parts)

    return F.array_distinct(bound(words_of(text), shingles))


def sketch_of(text: Column) -> Column:
    """Distinct shingle hashes in order."""
    return F.sort_array(shingles_of(text, lambda words: F.xxhash64(*words)))


def hashes_of(sketched: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` with each ``hash`` of the column ``sketch`` and the hash ``before`` it, null for the first."""
    before = F.concat(F.array(F.lit(None).cast("bigint")), "sketch")
    # Moved on by one place, the hashes before are one longer: that last row has no hash.
    return sketched.select(*columns, F.inline(F.arrays_zip("sketch", before)).alias("hash", "before")).where("hash IS NOT NULL")


def smallest_of_part(before: str) -> Column:
    """Whether ``hash`` is the smallest of its part once the range of hashes is halved ``partition`` times.

    It is if its leading bits are not those of the hash before it.
    """
    return F.expr(f"{before} IS NULL OR shiftrightunsigned(hash ^ {before}, CAST(64 - partition AS INT)) != 0")


def items_in_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, containment) for every item of ``items`` (item_id, text) found in ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "decontamination")
    asked = items.select(F.xxhash64("text").alias("item_key"), "text").where("text IS NOT NULL").dropDuplicates(["item_key"])
    asked_sketches = asked.select("item_key", sketch_of(F.col("text")).alias("sketch"))
    hashes_of(asked_sketches, "item_key", F.size("sketch").alias("item_size")).withColumnRenamed("before", "item_before").write.parquet(f"{folder}/items")
    item_hashes = spark.read.parquet(f"{folder}/items")
    if item_hashes.count() <= BROADCAST_HASHES:
        item_hashes = F.broadcast(item_hashes)

    sketched = docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch_of(F.col("text")).alias("sketch"))
    partition = F.ceil(F.log2(F.size("sketch") + 1)) + 2
    kept = hashes_of(sketched, "doc_id", "text_key", partition.alias("partition")).where(smallest_of_part("before"))
    met = kept.join(item_hashes, "hash").where(smallest_of_part("item_before"))
    met.groupBy("doc_id", "text_key", "item_key", "item_size").count().where(
        F.col("count") >= CANDIDATE_SHARE * F.col("item_size")
    ).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "item_key").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    exact = lambda text: shingles_of(text, lambda words: F.concat_ws(" ", *words))
    item_texts = items.select("item_id", F.xxhash64("text").alias("item_key"), exact(F.col("text")).alias("item_shingles"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    pairs = docs.select("doc_id", "text").join(candidates, same).select("doc_id", F.col("_key").alias("text_key"), "item_key", exact(F.col("text")).alias("shingles"))
    shared = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    found = pairs.join(item_texts, "item_key").select("doc_id", "text_key", "item_id", shared.alias("containment"))
    return found.where(F.col("containment") >= MIN_CONTAINMENT)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every item of ``items`` found in ``docs``, once for each id."""
    return items_in_texts(docs, items).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; all columns stay. Clean texts with the id of another stay too."""
    same_id, key = free_names(docs, "same_id", "text_key")
    found = items_in_texts(docs, items).select(F.col("doc_id").alias(same_id), F.col("text_key").alias(key)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.xxhash64("text") == F.col(key)), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return contained_items(docs, items)
