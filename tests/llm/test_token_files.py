"""Token files: exact round trip of whole texts, order and positions."""

import os

import numpy as np
from tokenizers import Tokenizer

from changetide.llm import token_files


def test_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {5: "Hello\tworld ́x  it's A B", 1: None, 9: "", 3: "\n\n <|endoftext|> 12 3\r\n", 7: "Straße ΣΣ " * 3000}
    rows = [(i, t, 0) for i, t in texts.items()] + [(5, texts[5], 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, out, end_id=2)
    tokens = token_files.read_tokens(spark, out)
    got = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 5, 5, 7, 9]
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in got:
        text = "x" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert row.start == start
        start += len(row.ids)
    import zlib

    sums = {r.start: r.ids_crc32 for r in token_files.digests(tokens).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_chunks_have_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["it's", "a", "É", "e\u0301", "İ", "क़", "ŉ", "ß", "12", "½", "<|endoftext|>", "x>", "\x00", "", "'", "Σ", "가"]
    text = " ".join(w + end for w in words for end in ("", ",", "...", ",'", ").\x00", "&&&$", ".a", "!\u0338"))
    (ids,) = token_files.ChunkEncoder(path).encode([text])
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == whole


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, path, str(tmp_path / "none"), end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
