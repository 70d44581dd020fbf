"""Token groups and links against a token-at-a-time version."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.rows import documents, frame
from tickstats.llm import alignment
from tickstats.llm.tokens import tokenizer_path


def plain(rows):
    """Expected result, in the order of the rows, from the tokenizers themselves."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in printable} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in printable)}
    found = []
    for _, text in rows:
        groups, cut = [], [[], []]
        whole = f" {text}".encode()
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if text and all(b"".join(side) == whole for side in tokens):
            at, end = [0, 0], [0, 0]
            while at[0] < len(ids[0]) or at[1] < len(ids[1]):
                side = int(end[1] < end[0] or at[0] == len(ids[0]))
                cut[side].append(ids[side][at[side]])
                end[side] += len(tokens[side][at[side]])
                at[side] += 1
                if end[0] == end[1]:
                    groups.append(cut)
                    cut = [[], []]
        found.append(groups)
    held = Counter()
    for groups in found:
        held.update({(x, y) for one, other in groups for x in one for y in other})
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = []
    for (i, _), groups in zip(rows, found):
        all_links = [(x, y) for one, other in groups for x in one for y in other]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.append((i or -1, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(all_links),
                     sum(held[p] == most[p[0]] for p in all_links), sum(held[p] for p in all_links), sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(want)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("slices", [16, 1])
def test_against_plain_version(spark, monkeypatch, slices):
    monkeypatch.setattr(alignment, "SLICES", slices)
    rows = [*documents(4), (900, "a ▁ b"), (901, "<|endoftext|> <s> 日本語 🙂🙂 \x00 é"), (902, "🙂" * 400), (903, " "), (904, "zz  ﻿1234567 \r\n")]
    files = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    got = alignment.align_tokens(frame(spark, rows), *files)
    assert sorted((r.doc_id or -1, *r[1:]) for r in got.collect()) == plain(rows)
    assert alignment.align_tokens(frame(spark, []), *files).count() == 0


@pytest.mark.parametrize("part", [1, 7, 1 << 21])
def test_links_written_out_in_parts(monkeypatch, part):
    monkeypatch.setattr(alignment, "LINKS", part)
    rng = np.random.default_rng(1)
    groups = [np.sort(rng.integers(0, 9, n)) for n in (60, 50)]
    ids = [rng.integers(0, 5, len(g)) for g in groups]
    doc = np.arange(9) // 4
    want = Counter((int(doc[g]), int(x) * 5 + int(y)) for g, x in zip(groups[0], ids[0]) for h, y in zip(groups[1], ids[1]) if g == h)
    where, pair, times = alignment.links(groups[0], ids[0], groups[1], ids[1], doc, (5, 5))
    assert dict(zip(zip(where.tolist(), pair.tolist()), times.tolist())) == want
