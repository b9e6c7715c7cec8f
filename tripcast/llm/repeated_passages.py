"""Remove passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts at another place, in the
same text or another one. Strings never cross texts, overlaps count, and all are judged on the
texts as given.

Suffix arrays find the repeats, but only where there can be any, and in shards that fit one task.
Each string of ``length`` bytes is assigned to one of its own short grams, the one with the
smallest hash, so equal strings are assigned to equal grams. Neighbouring strings mostly
share their gram, and together they form a fragment. Fragments whose gram occurs once are dropped.
The others are sorted in shards by gram, each different fragment once with its number of copies.
A gram with very many different fragments is dealt over several shards; for these, strings are
compared by hash once more across its shards, in bands of neighbours first and singly where those meet.

Null texts count as empty. Texts shorter than ``length`` stay whole. Repeated rows are repeats of
each other. Texts are read as UTF-8, and what remains of one may begin or end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

GRAM = 64
#: Strings of a text looked at together, and bytes of fragments sorted together.
SEGMENT, SHARD_BYTES = 1 << 20, 2_000_000
#: Different fragments of one gram that go to one shard.
SHARD_FRAGMENTS = 2_000
#: Neighbouring strings compared together between the shards of one gram.
BAND = 16
ROOT = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
PLACE_BITS = np.uint64((1 << 21) - 1)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Rolling:
    """Hashes of any stretch of a byte string, from one running sum."""

    up, down = powers(ROOT, 4096), powers(pow(ROOT, -1, 1 << 64), 4096)

    def __init__(self, data: np.ndarray):
        while len(Rolling.up) <= len(data):
            Rolling.up = powers(ROOT, 2 * len(Rolling.up))
            Rolling.down = powers(pow(ROOT, -1, 1 << 64), 2 * len(Rolling.down))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Rolling.up[:len(data)], out=self.sums[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Rolling.down[starts])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all stretches of ``n`` bytes."""
        return mixed((self.sums[n:] - self.sums[:-n]) * Rolling.down[:len(self.sums) - n])


def fragments(data: np.ndarray, length: int) -> list[tuple[np.ndarray, ...]]:
    """(gram, fragment hash, first string, last string) of each fragment, for each segment of a text."""
    found = []
    for start in range(0, len(data) - length + 1, SEGMENT):
        part = data[start:start + SEGMENT + length - 1]
        rolling = Rolling(part)
        grams = rolling.grams(GRAM)
        # The last of equal grams is preferred: its place makes the lower bits smaller.
        least = (grams & ~PLACE_BITS) | (PLACE_BITS - np.arange(len(grams), dtype=np.uint64))
        width, seen = length - GRAM + 1, 1
        while seen * 2 <= width:
            least = np.minimum(least[:-seen], least[seen:])
            seen *= 2
        if width > seen:
            least = np.minimum(least[:seen - width], least[width - seen:])
        chosen = (PLACE_BITS - (least & PLACE_BITS)).astype(np.int64)
        last = np.flatnonzero(np.r_[chosen[1:] != chosen[:-1], True])
        first = np.r_[0, last[:-1] + 1]
        whole = rolling.stretches(first, last + length) + mixed((last - first).astype(np.uint64))
        found.append((grams[chosen[first]], whole, first + start, last + start))
    return found


def _column(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())


def shard_repeats(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece: which of its strings of ``length`` bytes start anywhere else in the pieces too."""
    parts = []
    for piece in pieces:
        parts += [np.frombuffer(piece, dtype=np.uint8) + np.uint8(2), np.ones(1, dtype=np.uint8)]
    text = np.concatenate([*parts, np.zeros(1, dtype=np.uint8)])
    order = suffix_array(text, length)
    shared = permuted_common_prefixes(text, order, length) >= length
    repeated = shared.copy()
    repeated[order[:-1]] |= shared[order[1:]]
    ends = np.cumsum([len(piece) + 1 for piece in pieces])
    return [repeated[end - len(piece) - 1:end - length] for end, piece in zip(ends, pieces, strict=True)]


def string_bands(data: bytes, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """A fragment's strings in bands of neighbours: first, end, hash of the bytes that all have in common, hashes of each.

    Bands are counted from the gram, so equal strings lie in bands with equal common bytes.
    """
    rolling, n = Rolling(np.frombuffer(data, dtype=np.uint8)), len(data) - length + 1
    at = np.flatnonzero(rolling.grams(GRAM)[:length - GRAM + 1].view(np.int64) == gram)[-1]
    highest = at - BAND * np.arange((at - n + 1) // BAND if at >= n else 0, at // BAND + 1)
    common = rolling.stretches(highest, highest - BAND + 1 + length)
    lows, highs = np.maximum(highest - BAND + 1, 0), np.minimum(highest + 1, n)
    each = rolling.grams(length).view(np.int64)
    return lows, highs, common, [each[a:b] for a, b in zip(lows, highs, strict=True)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, spans): stretches of bytes (start, end) covered by repeated strings, by row of ``docs`` (row_key, text)."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys = [], []
            for key, text in zip(batch.column(0).to_numpy(), batch.column(1).to_pylist(), strict=True):
                for part in fragments(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), length):
                    found.append(part)
                    keys.append(np.full(len(part[0]), key))
            yield pa.RecordBatch.from_arrays(
                [_column(keys), *(_column([part[i] for part in found]) for i in range(4))],
                names=["row_key", "gram", "fragment", "first", "last"],
            )

    docs.mapInArrow(cut, "row_key long, gram long, fragment long, first long, last long").write.parquet(f"{folder}/fragments")
    places = spark.read.parquet(f"{folder}/fragments")
    different = places.groupBy("gram", "fragment").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last")).alias("at"))
    common = different.groupBy("gram").agg(F.sum("copies").alias("n"), F.count("*").alias("kinds")).where("n > 1")
    shards = F.ceil(F.col("kinds") / SHARD_FRAGMENTS)
    different.join(common, "gram").select(
        "gram", "fragment", "copies", "at.*", F.pmod("fragment", shards).alias("shard"), (shards > 1).alias("spread")
    ).write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted").groupBy("row_key").agg(
        F.collect_list(F.struct("gram", "shard", "fragment", "spread", "copies", "first", "last")).alias("wanted")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = text.encode("utf-8", "replace")
                rows = [{**w, "bytes": data[w["first"]:w["last"] + length]} for w in wanted]
                yield pa.RecordBatch.from_pylist(rows, schema=cut_schema).select(names)

    names = ["gram", "shard", "fragment", "spread", "copies", "bytes"]
    cut_schema = pa.schema([*((n, pa.int64()) for n in ("gram", "shard", "fragment")), ("spread", pa.bool_()), ("copies", pa.int64()), ("bytes", pa.binary())])
    pieces = docs.join(wanted, "row_key").select("text", "wanted").mapInArrow(
        extract, "gram long, shard long, fragment long, spread boolean, copies long, bytes binary"
    )

    def sort(pending: list[tuple]) -> pa.RecordBatch:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        strings: list[np.ndarray | None] = []
        for (gram, shard, fragment, spread, copies, data), flags in zip(
            pending, shard_repeats([p[5] for p in pending], length), strict=True
        ):
            starts, ends = runs(flags | (copies > 1))
            bands, found = np.zeros(len(starts), dtype=np.uint64), [None] * len(starts)
            if spread:
                lows, highs, keys, found_there = string_bands(data, gram, length)
                starts, ends, bands = np.r_[starts, lows], np.r_[ends, highs], np.r_[bands, keys]
                found += found_there
            strings += found
            for column, values in zip(columns, (np.full(len(starts), fragment), starts, ends, bands, np.full(len(starts), shard)), strict=True):
                column.append(values)
        return pa.RecordBatch.from_arrays(
            [*(_column(c) for c in columns), pa.array(strings, pa.list_(pa.int64()))],
            names=["fragment", "from", "to", "band", "shard", "strings"],
        )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if last is not None and row[:3] == last[:3]:
                    continue  # the same fragment from a repeated row
                if size > SHARD_BYTES and row[:2] != last[:2]:
                    yield sort(pending)
                    pending, size = [], 0
                pending.append(row)
                size, last = size + len(row[5]), row
        if pending:
            yield sort(pending)

    pieces.repartition("gram", "shard").sortWithinPartitions("gram", "shard", "fragment").mapInArrow(
        match, "fragment long, `from` long, `to` long, band long, shard long, strings array<long>"
    ).write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")
    apart = repeats.where("strings IS NOT NULL")
    in_several = lambda rows, key: rows.groupBy(key).agg(F.min("shard").alias("a"), F.max("shard").alias("b")).where("a <> b").select(key)
    single = apart.join(in_several(apart, "band"), "band").select("fragment", "from", "shard", F.posexplode("strings").alias("at", "string"))
    across = single.join(in_several(single, "string"), "string").select(
        "fragment", (F.col("from") + F.col("at")).alias("from"), (F.col("from") + F.col("at") + 1).alias("to")
    )
    repeats = repeats.where("strings IS NULL").select("fragment", "from", "to").unionByName(across)
    # One row per fragment here, and so one per place below.
    repeats = repeats.groupBy("fragment").agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    covered = F.transform("parts", lambda p: F.struct(
        (F.col("first") + p["from"]).alias("start"), (F.col("first") + p["to"] + (length - 1)).alias("end"),
    ))
    return places.join(repeats, "fragment").groupBy("row_key").agg(F.flatten(F.collect_list(covered)).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each row's doc_id and ``kept`` bytes, with its size before, bytes removed and number of removed stretches."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_strings(rows.select("row_key", "text"), length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, parts, at, n = text.encode("utf-8", "replace"), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not n:
                        n += 1
                        parts.append(data[at:start])
                    at = max(at, end)
                kept.append(b"".join([*parts, data[at:]]))
                counts.append((len(data), len(data) - len(kept[-1]), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return rows.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere, as counts and a digest."""
    kept = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
