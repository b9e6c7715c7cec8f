"""Find personal data in texts, and the terms that give it away, and sanitise both.

Four kinds of personal data have a fixed form: e-mail addresses, IP addresses, payment cards and
phone numbers. Around them stand terms such as names, and a term that keeps appearing with the
same protected entity reveals it even after the entity itself is gone. How much is measured over
the whole corpus: with p(e) the share of documents that hold entity e, the information of e is
-log p(e), and a term t discloses log(p(e | t) / p(e)) of it. p(e | t) is taken over whole documents and
smoothed towards p(e). Terms that stand right beside an entity in several documents are weighed. One that
discloses more than a set share of the entity's information is marked as kind ``term`` wherever it
stands in the documents that hold the entity.

Spans are code points, end exclusive. Null texts count as empty. Copies of a text count as one
document, so they neither hide nor add evidence. Sanitising replaces every span by its kind in brackets.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripcast.llm.columns import free_names
from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of an entity that are weighed as terms.
WINDOW_WORDS = 5
#: Documents in which a term must stand beside the same entity to be weighed: once may be chance.
MIN_BESIDE = 2
#: Strength of the smoothing, in documents that hold the term.
PRIOR_DOCUMENTS = 1.0
#: Share of an entity's information that a term may disclose.
MAX_DISCLOSURE = 0.8

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\w+")
BASE_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))
NEAR_TYPE = T.ArrayType(T.StructType([T.StructField("entity", T.StringType()), T.StructField("term", T.StringType())]))
#: Characters looked at on each side of an entity to find its neighbouring words.
WINDOW_CHARS = 120
#: Rows handled at a time in a task.
ROWS_AT_ONCE = 500


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from their at signs so that long words cost no more than their length."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and (c := text[begin - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            begin -= 1
        match = DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            found.append((begin, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_byte(digits: str) -> bool:
    """Whether a number, leading zeros or not, is at most 255."""
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data with a fixed form, by kind, then start."""
    found = [("email", a, b) for a, b in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(is_byte, m.groups()))]
    found += [
        ("card", *m.span()) for m in CARD.finditer(text)
        if m.end() - m.start() >= 13 and 13 <= len(d := only_digits(m[0])) <= 19 and passes_luhn(d)
    ]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return found


def nearby_terms(text: str, start: int, end: int, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans of the words just before and after an entity, without words that are personal data themselves."""
    low, high = max(0, start - WINDOW_CHARS), min(len(text), end + WINDOW_CHARS)
    while low and (text[low - 1].isalnum() or text[low - 1] == "_"):
        low += 1
        if low >= start:
            break
    before = [(m.start() + low, m.end() + low) for m in WORD.finditer(text[low:start])][-WINDOW_WORDS:]
    after = [(m.start() + end, m.end() + end) for m in WORD.finditer(text[end:high])]
    if high < len(text) and after and after[-1][1] == high:
        after.pop()
    return [(a, b) for a, b in before + after[:WINDOW_WORDS] if not any(a < y and x < b for _, x, y in taken)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        base, near = [], []
        for text in batch.column(2).to_pylist():
            text = text or ""
            spans = personal_spans(text)
            base.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            near.append([])
            for kind, start, end in spans:
                value = text[start:end].lower() if kind == "email" else only_digits(text[start:end])
                entity = hashlib.sha256(f"{kind}:{value}".encode()).hexdigest()[:32]
                near[-1] += [
                    {"entity": entity, "term": text[a:b].lower()} for a, b in nearby_terms(text, start, end, spans)
                ] or [{"entity": entity, "term": None}]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(base, to_arrow_type(BASE_TYPE)), pa.array(near, to_arrow_type(NEAR_TYPE))],
            names=["doc_id", "text_key", "base", "near"],
        )


def _disclosed(together: Column, documents: Column, holding: Column, total: Column) -> Column:
    """Whether a term tells more of an entity than it may, from numbers of documents."""
    share = holding / total
    known = (together + PRIOR_DOCUMENTS * share) / (documents + PRIOR_DOCUMENTS)
    return (share < 1) & (F.log(known) - F.log(share) >= -MAX_DISCLOSURE * F.log(share))


def revealing_terms(docs: DataFrame, found: DataFrame, path: str) -> DataFrame:
    """For each text (``text_key``) of ``found`` the ``terms`` that reveal an entity in it, judged over all of ``docs``.

    Copies of one text count once everywhere. Most words beside entities are too frequent to reveal one,
    which shows already beside the entities; only the documents of the others are counted. Their list, their uses and the
    result are written below ``path``, so that Spark knows their size and sends them to all tasks only if it is small.
    """
    spark = docs.sparkSession
    beside = found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.entity", "n.term").distinct()
    held = beside.select("entity", "text_key").distinct()
    holding = held.groupBy("entity").agg(F.count("*").alias("holding"))
    total = found.select("text_key").distinct().agg(F.count("*").alias("total"))
    often = beside.where("term IS NOT NULL").groupBy("entity", "term").agg(F.count("*").alias("times")).where(F.col("times") >= MIN_BESIDE)
    at_least = beside.select("term", "text_key").distinct().groupBy("term").agg(F.count("*").alias("at_least"))
    possible = often.join(holding, "entity").join(at_least, "term").join(F.broadcast(total))
    possible = possible.where(_disclosed(F.col("holding"), F.col("at_least"), F.col("holding"), F.col("total")))
    possible.select("entity", "term", "holding", "total").write.parquet(f"{path}/possible")
    possible = spark.read.parquet(f"{path}/possible")

    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("term")
    uses = docs.select(F.xxhash64("text").alias("text_key"), words).join(possible.select("term").distinct(), "term")
    uses = uses.groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    entities = held.groupBy("text_key").agg(F.collect_set("entity").alias("entities"))
    uses.join(entities, "text_key", "left").write.parquet(f"{path}/uses")
    uses = spark.read.parquet(f"{path}/uses")
    documents = uses.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    # A text holds few entities however large the corpus is, while a term may stand for ever more of them.
    pairs = uses.select("text_key", "terms", F.explode("entities").alias("entity")).select("text_key", "entity", F.explode("terms").alias("term"))
    pairs.join(possible, ["entity", "term"]).write.parquet(f"{path}/both")
    both = spark.read.parquet(f"{path}/both")
    together = both.groupBy("entity", "term").agg(F.count("*").alias("together"))
    revealing = possible.join(together, ["entity", "term"]).join(documents, "term").where(
        _disclosed(*map(F.col, ("together", "documents", "holding", "total")))
    )
    marked = both.join(revealing.select("entity", "term"), ["entity", "term"]).groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    marked.write.parquet(f"{path}/terms")
    return spark.read.parquet(f"{path}/terms")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each text's revealing terms outside its personal data."""
    for batch in _slices(batches):
        found = []
        for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            wanted, taken = set(terms), sorted((a, b) for _, a, b in personal_spans(text))
            starts, spans = [a for a, _ in taken], []
            furthest = list(accumulate((b for _, b in taken), max))
            for m in WORD.finditer(text):
                if m[0].lower() in wanted:
                    before = bisect_left(starts, m.end())
                    if not before or furthest[before - 1] <= m.start():
                        spans.append({"kind": "term", "start": m.start(), "end": m.end()})
            found.append(spans)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, to_arrow_type(BASE_TYPE))], names=["text_key", "terms"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each row's doc_id and text_key (hash of its text) with all ``spans`` (kind, start, end), by kind, then start.

    The scan's findings, without texts, are written once to the shared folder and used from there.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    path = new_work_dir(docs.sparkSession, "personal-data")
    rows.mapInArrow(_scan, T.StructType([
        *rows.schema.fields[:2], T.StructField("base", BASE_TYPE), T.StructField("near", NEAR_TYPE),
    ])).write.parquet(f"{path}/found")
    found = docs.sparkSession.read.parquet(f"{path}/found")
    marked = rows.select("text_key", "text").join(revealing_terms(docs, found, path), "text_key")
    places = marked.mapInArrow(_locate, T.StructType([T.StructField("text_key", T.LongType()), T.StructField("terms", BASE_TYPE)]))
    places.dropDuplicates(["text_key"]).write.parquet(f"{path}/places")
    places, none = docs.sparkSession.read.parquet(f"{path}/places"), F.array().cast(BASE_TYPE)
    return found.join(places, "text_key", "left").select(
        "doc_id", "text_key", F.concat("base", F.coalesce("terms", none)).alias("spans")
    )


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span and revealing term in ``text`` replaced by its kind; all columns stay."""
    key, same_id, spans = free_names(docs, "text_key", "same_id", "spans")
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias(same_id), F.col("text_key").alias(key), F.col("spans").alias(spans))
    same = F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.xxhash64("text") == F.col(key))
    joined = docs.join(found, same, "left").select(*docs.columns, spans)
    names, at = docs.columns, docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            *columns, spans = batch.columns
            texts = [_redact(*pair) for pair in zip(columns[at].to_pylist(), spans.to_pylist(), strict=True)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(redact, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, span list and digest of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *map(of_kind, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
        of_kind("term"),
    )
