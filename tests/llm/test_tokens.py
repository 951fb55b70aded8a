"""Token operators against the tokenizer libraries, on whole texts."""

from __future__ import annotations

import io
import random

import numpy as np
import pytest

from vintagekit.llm.byte_pairs import BytePairs, decode_documents, encode_documents
from vintagekit.llm.packing import best_cuts, pack_documents, powers_of_two
from vintagekit.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from vintagekit.llm.token_trees import RANKS, CountTree, encoding, recount, token_trees
from vintagekit.llm.word_ids import VOCABULARY, WordEncoder, tokenizer_file
from vintagekit.session import fresh_dir

PARTS = ["a", "b", " ", "  ", "\n", "'re", "1", "é", ".", "word ", "x y ", "\t", "漢", "　", "🙂"]


def _texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def word_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_equal_the_library():
    path = tokenizer_file(RANKS)
    own, library = BytePairs(path), encoding(path)
    for text in [*_texts(3000), "a" * 3000, "thequickbrown" * 20, "é" * 70]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_encoded_documents_round_trip(odd):
    rows = decode_documents(encode_documents(odd)).collect()
    want = sorted((r.text or "").encode() for r in odd.collect())
    assert sorted(bytes(r.decoded) for r in rows) == want
    assert encode_documents(odd.limit(0)).count() == 0


def test_tree_counts_follow_edits():
    count = lambda text: len(encoding(tokenizer_file(RANKS)).encode_ordinary(text))
    rng = random.Random(2)
    for text in [" ".join(_texts(40, seed)) for seed in range(40)]:
        tree = CountTree.build(text, count)
        for _ in range(3):
            at = sorted(rng.randrange(len(text) + 1) for _ in range(6))
            edits = [(a, b, rng.choice(PARTS)) for a, b in zip(at[::2], at[1::2])]
            want = text
            for a, b, new in reversed(edits):
                want = want[:a] + new + want[b:]
            text, encoded = tree.apply(text, edits, count)
            assert text == want and tree.tokens[1] == count(want) and encoded <= len(want)


def test_stored_trees_take_edits(spark, odd):
    trees = token_trees(odd).selectExpr("*", "array(struct(0 as start, 0 as end, 'new ' as text)) as edits")
    count = lambda text: len(encoding(tokenizer_file(RANKS)).encode_ordinary(text))
    for r in recount(trees).collect():
        assert r.text.startswith("new ") and r.n_tokens == count(r.text) and r.n_tokens_before == count(r.text[4:])


def test_token_files_hold_every_document_in_order(spark, odd, word_tokenizer):
    files = write_token_files(odd, fresh_dir(spark, "tokens"))
    rows = sorted(read_token_files(spark, files).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    want = sorted(((r.doc_id is not None, r.doc_id or 0), [*word_tokenizer(r.text), 1]) for r in odd.collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [w[1] for w in want]
    assert [r.start for r in rows] == np.cumsum([0, *(len(w[1]) for w in want)])[:-1].tolist()
    assert write_token_files(odd.limit(0), fresh_dir(spark, "tokens")) == []
    assert read_token_files(spark, []).count() == 0


def test_reader_takes_single_documents_and_sees_damage():
    import zstandard

    out = io.BytesIO()
    writer = TokenFileWriter(out)
    for k in range(5):
        writer.add(10 * k, np.arange(k * 3))
    writer.close()
    data = out.getvalue()
    reader = TokenFileReader(io.BytesIO(data), len(data))
    assert [(i, x.tolist()) for i, x in reader.find([20, 40])] == [(20, list(range(6))), (40, list(range(12)))]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(np.arange(k * 3, dtype="<u2").tobytes() for k in range(5))
    broken = bytearray(data)  # a deliberately corrupted file
    broken[int(reader.starts[4]) + 12] ^= 1
    with pytest.raises(Exception):
        TokenFileReader(io.BytesIO(bytes(broken)), len(data)).ids(4)


def test_word_ids_equal_the_library(word_tokenizer):
    """Made-up words of letters from all of Unicode, among them those whose lower-case form ends in a mark."""
    rng = random.Random(8)
    letters = [c for c in map(chr, [*range(0x250), *range(0x250, 0x30000, 7)]) if c.isalpha()] + ["İ", "ǰ", "ŉ", "ΐ", "Σ", "ß"] * 99
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 4))) + rng.choice(["", "", ".", ",", ".,", "\u0307", "'s", "1"])
    texts = ["KADİ, İ. İ", *(" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3000))]
    encoder = WordEncoder(tokenizer_file(VOCABULARY), most_words=5000)
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == word_tokenizer(text), text


def test_words_of_known_letters_skip_the_preparing_rules(word_tokenizer):
    """Made-up text: upper case and punctuation behind a word cost no preparation of the word."""
    encoder = WordEncoder(tokenizer_file(VOCABULARY))
    encoder.encode_all(["É é"])  # from now on known as letters
    prepared, direct = [], encoder._direct
    encoder._direct = lambda text: prepared.append(text) or direct(text)
    text = "The the STATE%%% state*** Été, été!! (x)"
    [ids] = encoder.encode_all([text])
    assert np.frombuffer(ids, "<u4").tolist() == word_tokenizer(text)
    assert sorted(prepared) == ["!!", "%%%", "(x)", "***", ","]


def test_a_word_is_encoded_once_in_all_its_spellings(word_tokenizer):
    """Made-up texts: a later one has the same words in upper case and with other punctuation."""
    encoder = WordEncoder(tokenizer_file(VOCABULARY))
    encoder.encode_all(["some été, words"])
    encoded, lowered = [], encoder._lowered
    encoder._lowered = lambda text: encoded.append(text) or lowered(text)
    texts = ["Some ÉTÉ. WORDS!", "“Some” WORDS; 漢 Été: Σας"]
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == word_tokenizer(text)
    assert encoded == []


def test_pieces_hold_every_token_once(odd, word_tokenizer):
    rows = pack_documents(odd.where("doc_id not in (4) or doc_id is null"), length=64).collect()
    held, sequences = {}, {}
    for r in rows:
        held.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in odd.where("doc_id != 4 or doc_id is null").collect():
        want = [*word_tokenizer(r.text), 2]
        assert [i for _, ids, _ in sorted(held[r.doc_id]) for i in ids] == want
        assert {n for _, _, n in held[r.doc_id]} == {len(want)}
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 64


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(200):
        at = np.cumsum([rng.randrange(1, 7) for _ in range(9)]).tolist()
        penalty = [rng.randrange(4) for _ in at]

        def cost(cuts):
            total = 0
            for a, b in zip([0, *cuts], cuts):
                if b - a > 10:
                    return 10**6
                total += 10 - (b - a) + penalty[at.index(b)]
            return total

        ways = [[x for k, x in enumerate(at[:-1]) if mask >> k & 1] + at[-1:] for mask in range(1 << len(at) - 1)]
        assert cost(best_cuts(at, penalty, 10, True)) == min(map(cost, ways))
        # Without an end, the cheapest windows that leave less than one window over.
        open_ends = [[x for k, x in enumerate(at) if mask >> k & 1] for mask in range(1, 1 << len(at))]
        found = best_cuts(at, penalty, 10, False)
        assert at[-1] - found[-1] < 10
        assert cost(found) == min(cost(w) for w in open_ends if at[-1] - w[-1] < 10)
    assert powers_of_two(5, 5 + 22) == [21, 25, 27]
