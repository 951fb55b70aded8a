"""Token ids of whole texts for a tokenizer that never joins words across blanks.

Word-level vocabularies drop white space, so the ids of a text are the ids of its
blank-separated words in a row.  A task therefore encodes each distinct word once and
keeps its ids; a text is then a series of dictionary lookups.  The kept words are
bounded: beyond ``MOST_WORDS`` the dictionary starts anew.  Python workers outlive their
tasks, so an operator that starts to keep words first drops those of all others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np

VOCABULARY = "word_bpe_49k.json"
#: Distinct words kept by one Python worker, about 200 bytes each.
MOST_WORDS = 250_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_KEPT: list[dict] = []


def only_words(*kept: dict) -> None:
    """Empty all other dictionaries that operators keep in this Python worker."""
    for other in _KEPT:
        if not any(other is k for k in kept):
            other.clear()
    _KEPT[:] = kept


class WordEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers in ``bytes``."""

    def __init__(self, path: str, most_words: int = MOST_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence = self.ends_word.copy()
        for token, i in vocabulary.items():
            self.ends_word[i] = token.endswith("</w>")
            self.ends_sentence[i] = token.endswith((".</w>", "!</w>", "?</w>"))
        self.most_words = most_words
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.letters = set(ascii_letters)
        # The same vocabulary without the rules that prepare a text, which take half the time.
        # Lower-case words of Latin letters don't need them, those of ASCII letters nor their bytes renamed.
        self.latin, self.ascii = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.latin.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # A text without unusual characters can be put in lower case before it is split.  Usual are
        # ASCII, Latin letters that the rules only lower-case, and common quotes, dashes and signs.
        usual = "".join(c for c in map(chr, range(0x80, 0x250)) if not c.isalpha() or (
            len(c.lower()) == 1 and self._direct(c) == self._lowered(c.lower())))
        self.unusual = re.compile(f"[^\x00-\x7f{usual}\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]").search

    @staticmethod
    def _ids(tokenizer, text: str) -> bytes:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _direct(self, text: str) -> bytes:
        return self._ids(self.tokenizer, text)

    def _lowered(self, text: str) -> bytes:
        """Ids of lower-case words made of usual letters."""
        return self._ids(self.ascii if text.isascii() else self.latin, text)

    def _are_letters(self, core: str) -> bool:
        return core.isalpha() and (self.letters.issuperset(core) or all(map(self._is_letter, core)))

    def _is_letter(self, c: str) -> bool:
        """Whether the tokenizer, too, takes ``c`` for a letter: it joins the letters around
        it and no stop behind it.  The lower-case form of some letters ends in a mark."""
        if c not in self.letters:
            joined = self.ends_word[np.frombuffer(self._direct(f"a{c}a"), "<u4")].sum() == 1
            if joined and self._direct(f"{c},") == self._direct(c) + self._direct(","):
                self.letters.add(c)
        return c in self.letters

    def _each(self, encode: Callable[[str], bytes], cores: list[str]) -> Iterable[bytes]:
        """Ids of words of letters, in one call: each gives one run that closes with a word end."""
        if not cores:
            return []
        raw = encode(" ".join(cores))
        ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(raw, "<u4")]) + 4).tolist()
        if len(ends) != len(cores):
            return map(encode, cores)
        return map(raw.__getitem__, map(slice, [0, *ends], ends))

    def _learn(self, new: set[str], are_letters: Callable[[str], bool], encode: Callable[[str], bytes]) -> None:
        """Encode new words.  Words of letters share one call, and any punctuation behind
        them is encoded once."""
        words, ended = self.words, []
        cores = set(filter(are_letters, new))
        for word in new.difference(cores):
            core = word.rstrip(punctuation)
            if are_letters(core):
                ended.append((word, core, word[len(core):]))
            else:
                words[word] = self._direct(word)
        cores.update({core for _, core, _ in ended}.difference(words))
        ascii = set(filter(str.isascii, cores))
        for group in (list(ascii), list(cores - ascii)):
            words.update(zip(group, self._each(encode, group)))
        for word, core, tail in ended:
            if tail not in self.tails:
                self.tails[tail] = self._direct(tail)
            words[word] = words[core] + self.tails[tail]

    def _learn_unusual(self, new: set[str]) -> None:
        """Encode new words of a text with unusual characters, which keeps its upper case."""
        lower = {word: word.lower() for word in new if not self.unusual(word)}
        self._learn(set(lower.values()).difference(self.words), str.isalpha, self._lowered)
        self.words.update({word: self.words[low] for word, low in lower.items()})
        self._learn(new.difference(lower), self._are_letters, self._direct)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, the same as encoding the whole text at once."""
        only_words(self.words)
        out = []
        for text in texts:
            if len(self.words) > self.most_words:
                self.words.clear()
                self.tails.clear()
            unusual = self.unusual(text)
            known, words = self.words, (text if unusual else text.lower()).replace("\n", " ").split(" ")
            new = set(words).difference(known)
            if unusual:
                self._learn_unusual(new)
            elif new:
                self._learn(new, str.isalpha, self._lowered)
            out.append(b"".join(map(known.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str, most_words: int = MOST_WORDS) -> WordEncoder:
    """One encoder for each Python worker, kept across its tasks."""
    return WordEncoder(path, most_words)
