"""Token ids: the store's round trip, and packing without loss, against the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mintscope.llm.encoding import WordEncoder
from mintscope.llm.packing import pack_documents, pack_lengths
from mintscope.llm.token_store import Codes, encode_ids, read_token_store, write_token_store

FILES = [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)]
PARTS = ["a", "The", "don't", " ", "  ", "\n", "\n\n", "\t", "ß", "é", "́", "中文", "12", "...", "###", "<|endoftext|>", "<|EndOfText|>", "\xa0", "İ", "_", "🙂"]


def _plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name, spaced", FILES)
def test_word_encoder_equals_tokenizer(name, spaced):
    plain, rng = _plain(name), random.Random(4)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), spaced, limit=50)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS + [" "] * 12) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_codes_give_any_id():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.array([0]), rng.integers(0, 50_000, 3000), rng.integers(0, 2**32, 700)):
        codes = Codes(encode_ids(ids))
        assert len(codes) == len(ids) and codes.all().tolist() == ids.tolist()
        assert [codes[i] for i in range(0, len(ids), 97)] == ids[::97].tolist()


def test_store_round_trip(spark, odd_docs, scratch):
    write_token_store(odd_docs, f"{scratch}/t", os.path.join(os.environ["TOKENIZER_DIR"], FILES[0][0]), end_id=2)
    plain = _plain(FILES[0][0])
    rows = sorted(read_token_store(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    wanted = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in wanted]
    start = 0
    for row, (_, text) in zip(rows, wanted, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == plain(text) + [2] and row.start == start and row.n_tokens == len(ids)
        start += len(ids)


def test_store_of_nothing(spark, no_docs, scratch):
    write_token_store(no_docs, f"{scratch}/t", os.path.join(os.environ["TOKENIZER_DIR"], FILES[0][0]), end_id=2)
    assert read_token_store(spark, f"{scratch}/t").count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_packing_fills_every_window_but_one(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 64, [0, 1, 40, 900][seed])
    sequences = pack_lengths(lengths, 64)
    totals = [sum(n for *_, n in s) for s in sequences]
    assert sum(t < 64 for t in totals) <= 1 and max(totals, default=0) <= 64
    ids = sorted((i, first + k) for s in sequences for i, first, n in s for k in range(n))
    assert ids == [(i, k) for i, n in enumerate(lengths) for k in range(n)]


def test_packed_documents_hold_every_id_once(odd_docs, no_docs):
    path, plain = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1][0]), _plain(FILES[1][0])
    rows = pack_documents(odd_docs, path, end_id=1, window=128).collect()
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id != 5)
    whole: dict = {}
    for i, start, ids in got:
        assert start == len(whole.setdefault(i, []))
        whole[i] += ids
    assert whole == {-1 if r.doc_id is None else r.doc_id: plain(r.text) + [1] for r in odd_docs.collect() if r.doc_id != 5}
    assert sum(r.length for r in rows if r.doc_id == 5) == 2 * len(plain("same") + [1])
    assert pack_documents(no_docs, path, end_id=1).count() == 0
