"""Exact token counts for every prefix of a text, so that budgets need no second encoding.

BPE has one encoding for every string, and the encoding of a prefix that ends with some token is the
encoding of what is before this token plus the token itself. So the last token of every prefix
follows from shorter prefixes: a token may follow a prefix if BPE leaves it and the prefix's
last token apart. One pass over a piece's bytes finds last token and count for all its prefixes.
Pieces are the words, numbers, signs and blanks into which the vocabulary's rule cuts a text; they are encoded
separately, so their counts add up. The counts of common pieces are remembered.

A prefix is cut as a text of its own: a run of blanks is one piece as long as the prefix ends in it,
and a half contraction such as ``'r`` is a sign and a letter.

The vocabulary's special strings are one token each where they stand whole in a text. Null texts count as
empty. Repeated rows are counted each on its own, and other columns stay.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from tripcast.llm.tokenization import TokenAutomaton, byte_letters
from tripcast.plans.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Contractions, words, numbers and signs with one blank before them, and runs of blanks.
PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+")
BLANKS = regex.compile(r"\s+")
#: No piece goes beyond a blank that a sign or letter follows, so a text's runs can be counted one by one.
RUN_STARTS = regex.compile(r" (?=\S)")
#: Blanks that start no run.
OTHER_BLANKS = re.compile(r" (?:\s|\Z)")
#: Runs and pieces remembered by each Python worker, and the longest of them; a full memory is emptied.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 400_000, 64
#: Tokens that a training sequence may have.
TOKEN_LIMIT = 512


@functools.cache
def newer_characters() -> re.Pattern:
    """Characters without a category in Python's Unicode tables; Unicode versions disagree whether they are letters."""
    runs = []
    for code in range(0x80, 0x110000):
        if unicodedata.category(chr(code)) == "Cn":
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in runs) + "]")


class PrefixCounter:
    """Token counts of texts and of all their prefixes, for the contents of a byte-level BPE vocabulary file."""

    def __init__(self, contents: str):
        spec = json.loads(contents)
        model = spec["model"]
        self.automaton = TokenAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], "")
        self.specials = re.compile("(" + "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        self.letters = {b: letter for b, letter in byte_letters().items() if chr(b) != letter}
        self.library_pieces = ByteLevel(add_prefix_space=False)
        self.totals: dict[str, int] = {}
        self.runs: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or not newer_characters().search(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.library_pieces.pre_tokenize_str(text)]

    def piece_prefixes(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece, each taken as one piece."""
        data = piece.encode()
        letters = data.decode("latin-1").translate(self.letters)
        n, known, arcs, may_follow = len(letters), self.automaton.prefixes.get, self.automaton.table.get, self.automaton.has_arc
        last, counts = [-1] * (n + 1), [0] * (n + 1)
        for begin in range(n):
            before, count = last[begin], counts[begin] + 1
            for end in range(begin + 1, n + 1):
                token = known(letters[begin:end])
                if token is None:
                    break
                if token < 0 or counts[end]:
                    continue
                if (found := arcs((before, token))) or (found is None and may_follow(before, token)):
                    last[end], counts[end] = token, count
        if n == len(piece):
            return counts[1:]
        return [counts[end] for end in range(1, n + 1) if end == n or data[end] & 0xC0 != 0x80]

    def _count_piece(self, piece: str) -> int:
        found = self.piece_prefixes(piece)[-1]
        self._remember(self.totals, piece, found)
        return found

    def _count_run(self, run: str) -> int:
        """Tokens of a run and the blank before it."""
        found = self._count_pieces(f" {run}")
        self._remember(self.runs, run, found)
        return found

    def _count_pieces(self, text: str) -> int:
        known, count = self.totals.get, self._count_piece
        return sum([known(piece) or count(piece) for piece in self.pieces(text)])

    @staticmethod
    def _remember(memory: dict[str, int], key: str, found: int) -> None:
        if len(key) <= REMEMBERED_LENGTH:
            if len(memory) >= REMEMBERED_PIECES:
                memory.clear()
            memory[key] = found

    def total(self, text: str) -> int:
        """Tokens of the whole text: the count of its last prefix."""
        tokens, known, count = 0, self.runs.get, self._count_run
        for turn, part in enumerate(self.specials.split(text)):
            if turn % 2:
                tokens += 1
                continue
            first, *runs = RUN_STARTS.split(part) if OTHER_BLANKS.search(part) else part.split(" ")
            tokens += self._count_pieces(first) + sum([known(run) or count(run) for run in runs])
        return tokens

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of a text."""
        found, before, ordinary = [np.zeros(0, dtype=np.int32)], 0, ""
        for turn, part in enumerate(self.specials.split(text)):
            if turn % 2:
                # Until it is complete, a special string goes on with the ordinary text before it.
                begun = self._ordinary_prefixes(ordinary + part)[len(ordinary):] + before
                before += self.total(ordinary) + 1
                begun[-1] = before
                found.append(begun)
            else:
                ordinary = part
                found.append(self._ordinary_prefixes(part) + before)
        return np.concatenate(found)

    def _ordinary_prefixes(self, text: str) -> np.ndarray:
        counts, at, before = np.zeros(len(text), dtype=np.int32), 0, 0
        for piece in self.pieces(text):
            own = self.piece_prefixes(piece)
            counts[at:at + len(piece)] = own
            if piece in ("'re", "'ve", "'ll"):
                counts[at + 1] = 2
            counts[at:at + len(piece)] += before
            at, before = at + len(piece), before + own[-1]
        for blanks in BLANKS.finditer(text):
            start, end = blanks.span()
            counts[start:end] = self.piece_prefixes(blanks[0])
            counts[start:end] += counts[start - 1] if start else 0
        return counts


@functools.lru_cache(maxsize=2)
def load_counter(vocabulary: str) -> PrefixCounter:
    """The counter of a vocabulary file's contents, built once in each Python worker."""
    return PrefixCounter(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """Contents of the vocabulary file in ``folder`` (by default the one ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def with_prefix_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``prefix_tokens``: the token counts of the first 1, 2, ... characters of ``text``.

    A column of that name is replaced.
    """
    base = docs.drop("prefix_tokens")
    schema = T.StructType([*base.schema.fields, T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))])
    at, spec = base.columns.index("text"), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(spec.value)
        for batch in batches:
            # A few texts at a time, since every character gets a number.
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                counts = [counter.prefixes(text or "") for text in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.list_(pa.int32()))], names=schema.names)

    return base.mapInArrow(count, schema)


def characters_within(prefix_tokens: Column | str, budget: int | Column) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens, read off the stored counts."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.reverse(F.transform(counts, lambda count: count <= budget))
    return F.when(F.array_contains(fits, True), F.size(counts) + 1 - F.array_position(fits, True)).otherwise(0)


def token_totals(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, UTF-8 bytes and tokens of every whole text, and whether it has more than ``limit`` tokens."""
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(spec.value)
        for batch in batches:
            totals = [counter.total(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and byte-level BPE tokens of every document, and whether it exceeds a training sequence."""
    return token_totals(spark.read.parquet(table_path(data_dir, "documents")), read_vocabulary())
