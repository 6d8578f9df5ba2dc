import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import grammar
from larder.llm.token_store import read_tokens, write_tokens
from tests.llm.rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_grammar_round_trips():
    rng = np.random.default_rng(1)
    for _ in range(300):
        ids = rng.integers(0, int(rng.integers(1, 6)), int(rng.integers(0, 200))).astype(np.uint32)
        symbols, rules = grammar.compress(ids, 7, least=2)
        assert len(symbols) <= len(ids)
        assert np.array_equal(grammar.expand(symbols, rules, 7), ids)
        start, stop = sorted(rng.integers(0, len(ids) + 1, 2))
        if stop > start:
            part = grammar.expand_range(symbols, rules, grammar.lengths(rules, 7), 7, start, stop)
            assert np.array_equal(part, ids[start:stop])


def test_long_repeats_become_few_symbols():
    ids = np.tile(np.arange(1, 101, dtype=np.uint32), 512)
    symbols, rules = grammar.compress(ids, 200)
    assert len(symbols) < 16 and np.array_equal(grammar.expand(symbols, rules, 200), ids)


@pytest.mark.parametrize("plain_text", [False, True])
def test_files_hold_every_document_in_order(spark, tokenizer_file, tmp_path, plain_text):
    texts = {30: "later text", 2: None, 7: "Some words, some WORDS. " * 50, 11: "É \n<|endoftext|>", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "tokens"), tokenizer_file, plain_text=plain_text)
    got = {row.doc_id: row for row in read_tokens(spark, str(tmp_path / "tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    tokenizer.encode_special_tokens = plain_text
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[doc_id].tokens) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_odd_rows(spark, tokenizer_file, tmp_path):
    docs = odd_documents(spark)
    write_tokens(docs, str(tmp_path / "odd"), tokenizer_file)
    found = read_tokens(spark, str(tmp_path / "odd")).collect()
    assert len(found) == docs.count()
    assert max(r.start + r.n_tokens for r in found) == sum(r.n_tokens for r in found)
    write_tokens(no_documents(spark), str(tmp_path / "none"), tokenizer_file)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
