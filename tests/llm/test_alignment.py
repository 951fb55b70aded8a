"""Token alignment against a plain version that encodes each whole text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vintagekit.llm.token_alignment import BYTE_LEVEL, PIECES, Aligner, alignment_measures
from vintagekit.llm.word_ids import tokenizer_file

PARTS = ["a", "b", " ", "  ", "\n", "'re", "12", "é", ".", "word ", " the ", "\t", "\r", "漢", "　", "🙂", "\x1c", "\x85", "ing", "{", " ﬁ"]


@pytest.fixture(scope="module")
def plain():
    """Texts to lists of (a ids, b ids) groups, straight from the libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    first.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        want = (" " + text).encode()
        coded = first.encode(" " + text, add_special_tokens=False)
        # Offsets count characters; bytes of one character share an end, so count bytes by the vocabulary.
        stands_for = {c: b for b, c in _byte_characters().items()}
        a = [(i, bytes(stands_for[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(x[1] for x in a) != want or b"".join(x[1] for x in b) != want:
            return []
        out, ends = [], []
        for row in (a, b):
            at, found = 0, []
            for _, piece in row:
                at += len(piece)
                found.append(at)
            ends.append(found)
        done = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [found.index(end, k) + 1 for found, k in zip(ends, done)]
            out.append(tuple([i for i, _ in row[k:n]] for row, k, n in zip((a, b), done, upto)))
            done = upto
        return out

    return groups


def _byte_characters():
    """The character for each byte in byte-level vocabularies, as their format defines it."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    table, extra = {b: chr(b) for b in shown}, 0
    for b in range(256):
        if b not in table:
            table[b] = chr(256 + extra)
            extra += 1
    return table


def _measures(rows, groups):
    held = {i: Counter((x, y) for a, b in groups(t) for x in a for y in b) for i, (_, t) in enumerate(rows)}
    documents = Counter(pair for links in held.values() for pair in links)
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    out = Counter()
    for i, (doc_id, text) in enumerate(rows):
        found = groups(text)
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        out[(doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(held[i].values()),
             sum(n for p, n in held[i].items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in held[i].items()),
             hashlib.sha256(written.encode()).hexdigest() if found else "")] += 1
    return out


def test_measures_equal_the_plain_version(docs, odd, plain):
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    rows += [(100 + k, t) for k, t in enumerate([*made, "has ▁ inside", "x<|endoftext|></s>", "0123456789" * 400, "copy of one", *["copy of one"] * 40])]
    got = Counter(tuple(r) for r in alignment_measures(docs(rows)).collect())
    assert got == _measures(rows, plain)


def test_empty_table_and_long_groups(docs, plain):
    assert alignment_measures(docs([(1, "x")]).limit(0)).count() == 0
    from vintagekit.llm.token_alignment import align

    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 200)  # made-up ids in a single group
    written = np.array([f"{i}{s}" for i in range(9) for s in ",|;"], object)
    found = align(a, np.r_[np.arange(1, 300), 1000], b, np.r_[np.arange(400, 599), 1000], written)
    want = Counter((int(x) << 32 | int(y)) for x in a for y in b)
    assert dict(zip(found.pairs.tolist(), found.times.tolist())) == want and found.n_groups == 1 and found.n_links == 60_000
