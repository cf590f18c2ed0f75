"""Counts against the tokenizers library, ties included."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from changetide.llm.token_counts import PieceCounter, count_tokens


def _library(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("seed", range(20))
def test_counts_equal_the_library(seed):
    rng = random.Random(seed)
    draw = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    pieces = {draw(rng.randint(1, 4), "▁abc"): -float(rng.randint(1, 4)) for _ in range(15)}
    pieces = [(p, s) for p, s in sorted(pieces.items())]
    counter, library = PieceCounter(pieces), _library(pieces)
    for _ in range(100):
        text = draw(rng.randint(0, 14), "abcd \né")
        assert counter.count(text) == library(text), text


def test_documents_of_every_kind(spark):
    rows = [(1, None), (2, ""), (3, "ab ab"), (3, "ab ab"), (4, "ab " * 50000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, [("▁ab", -1.0), ("▁", -2.0)]).collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 0), (3, 2), (3, 2), (4, 50001)]
