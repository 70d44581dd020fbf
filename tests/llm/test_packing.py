"""Packed sequences hold every token once and waste little room."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, frame
from tickstats.llm.packing import balance, pack_documents
from tickstats.llm.tokens import WordTokens, tokenizer_path


@given(st.lists(st.integers(1, 300), min_size=1, max_size=40))
def test_balance_places_every_token_once(sizes):
    pieces = balance(np.array(sizes), 64)
    ends = defaultdict(int)
    for _, _, n, s, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == ends[s] and n > 0
        ends[s] += n
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(sizes) // 64)
    at = defaultdict(int)
    for d, start, n, _, _ in sorted(pieces):
        assert start == at[d]
        at[d] += n
    assert [at[d] for d in range(len(sizes))] == sizes


@pytest.fixture(scope="module")
def tokens():
    return WordTokens(open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB's1. \n\t\r\x00\x1c\x85\xa0ΣσİẞÉé́漢<|endoftext|>"), max_size=30))
def test_words_have_the_ids_of_the_text(tokens, text):
    assert tokens([text])[0] == np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pack_documents(spark, tokens):
    rows = documents(5)
    got = pack_documents(frame(spark, rows), tokenizer_path("word_bpe_49k.json"), 256, pack_bytes=20_000).collect()
    parts, used = defaultdict(dict), defaultdict(int)
    for r in got:
        used[r.sequence_id] += r.length
        assert len(r.ids) == 4 * r.length
        parts[r.doc_id].setdefault(r.start, []).append(bytes(r.ids))
    single = {i: t for i, t in rows if i != 2}
    for i, t in single.items():
        ids = tokens.tokenizer.encode(t or "", add_special_tokens=False).ids
        assert b"".join(parts[i][s][0] for s in sorted(parts[i])) == np.array([*ids, 2], "<u4").tobytes()
    assert max(used.values()) <= 256 and sum(used.values()) > 0.9 * 256 * len(used)
    assert pack_documents(frame(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0
