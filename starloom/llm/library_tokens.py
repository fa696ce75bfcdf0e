"""Token ids of whole texts by fast public libraries.

Both kinds of vocabulary start a new token at a single space between other characters, so a text's
ids are those of its words in turn. A worker asks the library once per word and keeps the answer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

# The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_LETTERS = 3_000_000  # letters of the words whose ids a worker keeps at hand

_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)").search  # white space that a vocabulary reads as one run
_AT_SPACE = re.compile(r"(?<=\S) (?=\S)").split
_RUNS = re.compile(r" +[^ ]*").findall


class _Words:
    """Packed 32-bit ids of words, asked for in batches."""

    def __init__(self, ask: Callable[[list[str]], list[list[int]]]) -> None:
        self.ask, self.ids, self.letters = ask, {}, 0

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text's words, joined."""
        used = set().union(*texts)
        new = used.difference(self.ids)
        if self.letters + sum(map(len, new)) > KEPT_LETTERS:
            self.ids, self.letters, new = {}, 0, used
        if new:
            words = list(new)
            self.ids.update(zip(words, (array("i", ids).tobytes() for ids in self.ask(words))))
            self.letters += sum(map(len, words))
        return [b"".join(map(self.ids.__getitem__, words)) for words in texts]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(texts), np.int32),
            np.cumsum([0, *(len(t) // 4 for t in texts)]))


class ByteLevelTokens:
    """A byte-level vocabulary (``tokenizers`` JSON whose ids follow the order of its merges), run by
    tiktoken, which gives the same ids in a quarter of the time. ``specials``: whether the spelling of
    a special token inside a text stands for that token; otherwise it is ordinary text."""

    def __init__(self, spec: str, specials: bool) -> None:
        library = Tokenizer.from_str(spec)
        letters = sorted(pre_tokenizers.ByteLevel.alphabet())
        plain = [ord(c) for c in letters if ord(c) < 256]  # these letters stand for themselves
        byte = dict(zip(letters, plain + sorted(set(range(256)).difference(plain))))
        added = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.ranks = {bytes(byte[c] for c in t): i for t, i in library.get_vocab().items() if t not in added}
        self.specials = added if specials else {}
        self.library = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                         special_tokens=added)
        self.words = _Words(lambda words: [self.library.encode_ordinary(" " + word) for word in words])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the places where each text begins and ends in it."""
        begun, words = [], []
        for text in texts:
            if any(t in text for t in self.specials):
                first, rest = self.library.encode(text, allowed_special="all"), []
            else:
                first, *rest = _AT_SPACE(text) if _WIDE_SPACE(text) else text.split(" ")
                first = self.library.encode_ordinary(first)
            begun.append(array("i", first).tobytes())
            words.append(rest)
        return _joined([a + b for a, b in zip(begun, self.words.encode(words))])

    def spellings(self) -> list[bytes]:
        """The bytes that each token id stands for."""
        spelt = {i: t for t, i in self.ranks.items()}
        return [spelt.get(i, b"") for i in range(self.library.max_token_value + 1)]


class PieceTokens:
    """A ``sentencepiece`` model with byte fallback, which puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.words = _Words(self._ask)

    def _ask(self, words: list[str]) -> list[list[int]]:
        space = self.library.piece_to_id("▁")  # an empty word is a space at the end of a text
        return [ids or [space] for ids in self.library.encode(words, num_threads=1)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the places where each text begins and ends in it."""
        return _joined(self.words.encode([self._split(text) if text else [] for text in texts]))

    @staticmethod
    def _split(text: str) -> list[str]:
        text = text.replace("▁", " ")  # the model takes both for the same sign
        if "  " in text or text[0] == " ":
            return [run[1:] for run in _RUNS(" " + text)]
        return text.split(" ")

    def spellings(self) -> list[bytes]:
        """The bytes that each token id stands for."""
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        return [bytes([int(p[1:-1], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)]


@cache
def byte_level(spec: str, specials: bool = True) -> ByteLevelTokens:
    """One encoder per worker and vocabulary; its words stay for the worker's later tasks."""
    return ByteLevelTokens(spec, specials)


@cache
def piece_level(model: bytes) -> PieceTokens:
    """One encoder per worker and model."""
    return PieceTokens(model)
