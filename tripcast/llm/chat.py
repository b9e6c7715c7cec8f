"""Format conversations for training, with a loss mask that covers exactly the assistant's words.

A conversation is rendered whole, encoded once with character offsets, and the mask is found by
binary search of the turns' text spans among the token spans. Turn marks are special tokens, so no
token reaches from a mark into a text. Inside roles and texts a control string can not occur: one
backslash is put into every ``<`` + backslashes + ``|``, and taken out when reading back.

Turns are ordered by ``turn`` (null first), then role, then text; repeated rows are repeated turns.
Null roles and texts count as empty. Only role "assistant" is learnt from.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


@dataclass
class FormattedChat:
    """A rendered conversation, its token ids, the tokens' character spans and the loss mask (1: learn)."""

    text: str
    ids: list[int]
    offsets: list[tuple[int, int]]
    mask: list[int]

    def turns(self) -> list[tuple[str, str]]:
        """Roles and texts read back from the rendered text."""
        return [(unescape(role), unescape(text)) for role, text in TURN.findall(self.text)]

    def learnt_text(self) -> str:
        """All text under the mask, read back through the tokens' spans."""
        spans = [(a, b) for (a, b), on in zip(self.offsets, self.mask, strict=True) if on]
        runs: list[list[int]] = []
        for a, b in spans:
            if runs and a <= runs[-1][1]:
                runs[-1][1] = max(b, runs[-1][1])
            else:
                runs.append([a, b])
        return "".join(unescape(self.text[a:b]) for a, b in runs)


@functools.lru_cache(maxsize=2)
def chat_tokenizer(vocabulary: str) -> Tokenizer:
    """The byte-level tokenizer of a vocabulary file's contents with the turn marks as special tokens."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (START, BODY, END)])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def format_chat(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> FormattedChat:
    """Render and encode one conversation of (role, text) turns."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        parts += [head, body, END, "\n"]
        if role == LEARNT_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END) + 1
    rendered = "".join(parts)
    encoded = tokenizer.encode(rendered, add_special_tokens=False)
    offsets = encoded.offsets
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    mask = [0] * len(offsets)
    for a, b in spans:
        first, last = bisect_right(ends, a), bisect_left(starts, b)
        mask[first:last] = [1] * (last - first)
    return FormattedChat(rendered, encoded.ids, offsets, mask)


def read_vocabulary(folder: str | None = None) -> str:
    """Contents of the vocabulary file in ``folder`` (by default the one ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    rows = chain.from_iterable(zip(f["conv_id"], f["role"], f["text"], strict=True) for f in frames)
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield conv_id, [(role or "", text or "") for _, role, text in turns]


def _ordered(conversations: DataFrame) -> DataFrame:
    """Every conversation's turns together and in order, with nothing gathered into one value."""
    rows = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: the rendered text, token ids and loss mask."""
    spec = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(spec.value)
        for conv_id, turns in _conversations(frames):
            chat = format_chat(turns, tokenizer)
            yield pd.DataFrame({"conv_id": [conv_id], "formatted": [chat.text], "token_ids": [chat.ids], "loss_mask": [chat.mask]})

    return _ordered(conversations).mapInPandas(
        run, "conv_id long, formatted string, token_ids array<int>, loss_mask array<int>"
    )


def formatted_digests(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Counts and SHA-256 digests of each formatted conversation's turns and learnt text, read back from the output."""
    spec = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(conv_id: int, chat: FormattedChat) -> tuple:
        turns, learnt = chat.turns(), chat.learnt_text()
        joined = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (joined, learnt)]
        return conv_id, len(turns), sha[0], len(learnt), sha[1], len(chat.text), len(chat.ids)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, rows = chat_tokenizer(spec.value), []
        for conv_id, turns in _conversations(frames):
            rows.append(digest(conv_id, format_chat(turns, tokenizer)))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_tokens long"
    )
    columns = [field.split()[0] for field in schema.split(", ")]
    return _ordered(conversations).mapInPandas(run, schema)
