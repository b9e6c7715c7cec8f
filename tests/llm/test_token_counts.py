"""Token counts against the tokenizers library. All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tripcast.llm import token_counts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(token_counts.read_vocabulary())


def random_texts(n):
    letters = random.Random(3)
    parts = ["the", " and", "'re", "'ll", "'s", "'", " ", "  ", "\n", "\t", "é", "漢字", "😀", "12", "½", "!", "--", "<|endoftext|>", "<|endof", "ing", "࢏", "q"]
    return ["".join(letters.choice(parts) for _ in range(letters.randint(0, 14))) for _ in range(n)]


def test_every_prefix_counts_as_the_library_encodes_it(library, counter):
    encode = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in ["", "a" * 300, "internationalisation", " <|endoftext|><|endoftext|> x", *random_texts(400)]:
        counts = counter.prefixes(text).tolist()
        assert counts == [encode(text[:n]) for n in range(1, len(text) + 1)], text
        assert counter.total(text) == encode(text)


def test_budgets_are_answered_from_stored_counts(spark, library):
    rows = [(1, "Hello there, internationalisation!", 5), (2, None, 5), (3, "", 5), (1, "Hello there, internationalisation!", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens int")
    counted = token_counts.with_prefix_tokens(docs, token_counts.read_vocabulary())
    found = counted.withColumn("n", token_counts.characters_within("prefix_tokens", 4)).orderBy("doc_id").collect()
    text = rows[0][1]
    longest = max(n for n in range(len(text) + 1) if len(library.encode(text[:n], add_special_tokens=False).ids) <= 4)
    assert [r.n for r in found] == [longest, longest, 0, 0]
    totals = token_counts.token_totals(docs, token_counts.read_vocabulary(), 4).orderBy("doc_id").collect()
    assert [tuple(r) for r in totals[2:]] == [(2, 0, 0, False), (3, 0, 0, False)] and totals[0].over_limit
    assert token_counts.token_totals(docs.limit(0), token_counts.read_vocabulary()).count() == 0


def test_long_texts_without_blanks(library, counter):
    text = "".join(random.Random(1).choice("abcdefghij") for _ in range(100_000))
    assert counter.total(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_a_run_seen_before_is_not_cut_again(library, monkeypatch):
    own, cut = token_counts.PrefixCounter(token_counts.read_vocabulary()), []
    monkeypatch.setattr(own, "pieces", lambda text, pieces=own.pieces: cut.append(text) or pieces(text))
    text = "so it's said, twice-told  tales \n end"
    for _ in range(2):
        assert own.total(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert cut.count(" twice-told ") == 1
