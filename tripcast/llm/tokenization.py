"""Encode texts with a word-end BPE vocabulary through a token automaton, and decode them again.

The vocabulary file's merges are compiled, in order, into a deterministic automaton over tokens:
a sequence of tokens is what BPE produces exactly when the automaton accepts it. It starts as one
state with an arc for every character. The gadget of a merge (a, b) takes the arc b away from the
state that a leads to, and adds an arc ab that leads where b led. So the state after a token is
described by the arcs it has lost, which it inherits from the token's last part, and an arc ab is
lost wherever a was lost before. Arcs are kept in that inherited form and written into a table
when first used.

A word is encoded by following the table: for each prefix of the word exactly one last token is
reachable, so one pass over the characters finds the only accepted path. Decoding emits the
labels of the path's arcs.

Null texts count as empty and give no tokens. Repeated rows are encoded each on its own. A
character without a token of its own is left out, as the vocabulary has no unknown token.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripcast.plans.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
#: Separators that str.split knows but the vocabulary's rules take as text.
OTHER_BLANKS = re.compile("[\x1c-\x1f]")
#: Runs and words remembered by each Python worker; a full memory is emptied.
REMEMBERED_WORDS = 300_000
#: The same where token ids and texts are returned, which need the worker's memory themselves.
REMEMBERED_BESIDE_RESULTS = 60_000
#: Rows handled at a time where token ids and texts are returned.
ROWS_AT_ONCE = 500


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of a merge list. States and arcs are token ids; the start state is -1."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.ids = vocabulary
        self.labels = {i: t for t, i in vocabulary.items()}
        self.word_end = word_end
        self.longest = max(map(len, vocabulary), default=0)
        #: Every beginning of a token, with the token's id or -1 if it is none itself.
        self.prefixes = {t[:n]: -1 for t in vocabulary for n in range(1, len(t))} | vocabulary
        #: For a merged token: when it was made and its two parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        #: Arcs that merges took away from the state after a token, with the merge's turn.
        self.lost: dict[tuple[int, int], int] = {}
        self.table: dict[tuple[int, int], bool] = {}
        for turn, (left, right) in enumerate(merges):
            self._add_merge(turn, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def _add_merge(self, turn: int, left: int, right: int, merged: int) -> None:
        self.lost.setdefault((left, right), turn)
        self.made.setdefault(merged, (turn, left, right))

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, the last token read (-1 at a word's start)."""
        if state < 0:
            return True
        found = self.table.get((state, token))
        if found is None:
            found = self.table[state, token] = self._derive_arc(state, token)
        return found

    def _derive_arc(self, state: int, token: int) -> bool:
        # A state has lost what its last part had lost before the state's own merge. An arc is
        # missing where its first part was missing, its own merge included.
        lost, made, never = self.lost.get, self.made, len(self.lost)
        before = never
        while True:
            arc, until = token, never
            while True:
                turn = lost((state, arc), never)
                if turn < before and turn <= until and turn != never:
                    return False
                if arc not in made:
                    break
                turn, arc, _ = made[arc]
                until = min(until, turn)
            if state not in made:
                return True
            turn, _, state = made[state]
            before = min(before, turn)

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of one pre-split word, given as byte letters without its end mark.

        Follows the longest arcs first. A position is reached by one accepted path at most, so one
        that led nowhere is never tried again.
        """
        table, n = self.table.get, len(letters)
        path, ends, choices, dead = [], [0], [self._arcs_at(letters, 0)], set()
        while ends[-1] < n:
            left = choices[-1]
            while left:
                end, token = left.pop()
                if end in dead:
                    continue
                if not path or (found := table((path[-1], token))) or (found is None and self.has_arc(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    choices.append(self._arcs_at(letters, end))
                    break
            else:
                dead.add(ends.pop())
                choices.pop()
                path.pop()
        return path

    def _arcs_at(self, letters: str, begin: int) -> list[tuple[int, int]]:
        """(end, token) for every token that the word spells from ``begin`` on, shortest first."""
        found, prefixes, n = [], self.prefixes.get, len(letters)
        for end in range(begin + 1, n):
            token = prefixes(letters[begin:end])
            if token is None:
                break
            if token >= 0:
                found.append((end, token))
        last = self.ids.get(letters[begin:] + self.word_end) if n - begin <= self.longest else None
        return found if last is None else [*found, (n, last)]


class WordTokenizer:
    """Whole-text encoding and decoding with a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, contents: str, remembered: int = REMEMBERED_WORDS):
        spec, self.remembered = json.loads(contents), remembered
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton = TokenAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.pieces = regex.compile(split)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = byte_letters()
        #: Ids in decimal and their decoded text, for runs between blanks and for pre-split words.
        self.runs: dict[str, tuple[str, str]] = {}
        self.words: dict[str, tuple[str, str]] = {}

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids``, joined by spaces as the library does without a decoder."""
        special = {i: t for t, i in self.special.items()}
        return " ".join(special.get(i) or self.automaton.labels[i] for i in ids)

    def _word(self, word: str) -> tuple[str, str]:
        plain = word.isascii() and word.isalnum()
        letters = word if plain else "".join(map(self.letters.__getitem__, word.encode("utf-8", "replace")))
        path = self.automaton.encode_word(letters)
        if len(self.words) >= self.remembered:
            self.words.clear()
        found = self.words[word] = (" ".join(map(str, path)), " ".join(map(self.automaton.labels.__getitem__, path)))
        return found

    def _run(self, run: str) -> tuple[str, str]:
        words = self.words.get
        pairs = [words(word) or self._word(word) for word in self.pieces.findall(run)]
        found = pairs[0] if len(pairs) == 1 else (" ".join([a for a, _ in pairs]), " ".join([b for _, b in pairs]))
        if len(self.runs) >= self.remembered:
            self.runs.clear()
        self.runs[run] = found
        return found

    def _plain(self, text: str) -> list[tuple[str, str]]:
        """Pairs for the runs of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        runs = OTHER_BLANKS.search(text) and re.split(r"[^\S\x1c-\x1f]+", text) or text.split()
        known = self.runs.get
        return [known(run) or self._run(run) for run in runs]

    def round_trip(self, text: str) -> tuple[str, str]:
        """The text's ids in decimal and the text decoded from them, each joined by spaces."""
        if "<|" in text and self.specials.search(text):
            pairs = []
            for part in self.specials.split(text):
                if part in self.special:
                    pairs.append((str(self.special[part]), self.decode([self.special[part]])))
                else:
                    pairs += self._plain(part)
        else:
            pairs = self._plain(text)
        return " ".join([a for a, _ in pairs if a]), " ".join([b for _, b in pairs if b])


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """The tokenizer of a vocabulary file's contents, built once in each Python worker."""
    return WordTokenizer(spec, remembered)


def read_vocabulary(folder: str | None = None) -> str:
    """Contents of the vocabulary file in ``folder`` (by default the one ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text that decoding them gives.

    All other columns stay; columns of these two names are replaced.
    """
    base = docs.drop("token_ids", "decoded")
    schema = T.StructType([
        *base.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()),
    ])
    at, spec = base.columns.index("text"), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec.value, REMEMBERED_BESIDE_RESULTS)
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            pairs = [tokenizer.round_trip(text or "") for text in batch.column(at).to_pylist()]
            ids = [np.array(a.split(), dtype=np.int32) for a, _ in pairs]
            columns = [pa.array(ids, pa.list_(pa.int32())), pa.array([b for _, b in pairs], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)
        # Python workers live on for other jobs, which need the memory more than the next task needs the words.
        del tokenizer
        load_tokenizer.cache_clear()
        pa.default_memory_pool().release_unused()

    return base.mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by spaces) and of the decoded text, by document."""
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec.value)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids, decoded = tokenizer.round_trip(text or "")
                n = ids.count(" ") + 1 if ids else 0
                rows.append((n, *(hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (ids, decoded))))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-end vocabulary and decode it again; counts and digests of both."""
    return encoding_digests(spark.read.parquet(table_path(data_dir, "documents")), read_vocabulary())
