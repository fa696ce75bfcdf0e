"""Byte-pair encoding as a token automaton.

A state of the automaton is the token just read; its arcs are the tokens that may follow. It starts
as one loop over single bytes. Each merge, in order of priority, adds a gadget: an arc for the
merged token wherever its left part could be read, and the loss of the arc that would spell the
same pair unmerged. Exactly one path of the finished automaton spells a word, and it is the word's
encoding. Arcs are worked out from the gadgets when first used and kept in a transition table.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.text_arrays import chunks

# The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space between other white space belongs to a longer run; any other space starts a new word.
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)").search
_START = (1 << 20) - 1  # the state before the first token of a word
KEPT_WORDS = 1_000_000  # encodings a worker keeps at hand
KEPT_ARCS = 2_000_000


def _letters() -> dict[str, int]:
    """The vocabulary file's letter for each byte: printable ones stand for themselves, the others
    follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """Encoder and decoder for one vocabulary file (``tokenizers`` JSON, byte-level BPE)."""

    def __init__(self, text: str) -> None:
        spec, letter = json.loads(text), _letters()
        spell = {t: bytes(letter[c] for c in t) for t in spec["model"]["vocab"]}
        self.label = {i: spell[t] for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.label |= {i: t.encode() for t, i in self.special.items()}
        self.token = {spell[t]: i for t, i in spec["model"]["vocab"].items()}
        ids = spec["model"]["vocab"]
        self.parts: dict[int, tuple[int, int]] = {}  # merged token: its left and right part
        self.made: dict[int, int] = {}  # merged token: the number of its gadget
        self.merge: dict[tuple[int, int], int] = {}
        for n, pair in enumerate(spec["model"]["merges"], 1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[left + right]
            self.merge[ids[left], ids[right]] = n
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = (ids[left], ids[right]), n
        self.within: dict[bytes, int] = {}  # beginning of a token: longest token it begins with
        for t in sorted(self.token, key=len):
            for n in range(1, len(t)):
                self.within.setdefault(t[:n], self.within.get(t[:n - 1], 0))
            self.within[t] = len(t)
        self.arcs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # by what follows a space
        cut = [regex.escape(t) for t in sorted(self.special, key=len, reverse=True)]
        self.cut = regex.compile("(" + "|".join(cut) + ")") if cut else None
        self.split = regex.compile(SPLIT).findall
        size = max(self.label) + 1
        self.spelling = _Labels([self.label.get(i, b"") for i in range(size)])
        self.decimal = _Labels([b"%d," % i for i in range(size)])

    def follows(self, state: int, token: int, gadgets: int) -> bool:
        """Whether ``token`` is an arc of ``state`` once the first ``gadgets`` are in place."""
        while True:
            if self.merge.get((state, token), gadgets + 1) <= gadgets:
                return False
            s, t = self.made.get(state, 0), self.made.get(token, 0)
            if s == t == 0:
                return True
            if s > t:  # the state was copied from that of its right part
                state, gadgets = self.parts[state][1], s - 1
            else:  # the arc was added where the token's left part could be read; pairs merge from
                # the left, so the same gadget may already have taken that part
                token, gadgets = self.parts[token][0], t

    def encode_word(self, word: str) -> bytes:
        """Follow the one path that spells ``word`` and return its ids as packed 32-bit integers.

        Longer arcs are tried first; a byte position is reached by one path at most, so a dead end
        is never entered twice."""
        raw = word.encode()
        size, token, within, arcs = len(raw), self.token, self.within, self.arcs
        path, at, dead, state, start, length = [], [], set(), _START, 0, 0
        while start < size:
            if not length:  # the longest token that begins here
                stop = start + 1
                while stop <= size and (found := within.get(raw[start:stop])):
                    length = found
                    stop += 1
            while length > 0:
                t = token[raw[start:start + length]]
                ok = arcs.get(state << 20 | t)
                if ok is None:
                    ok = self._arc(state, t)
                if ok and start + length not in dead:
                    break
                length = within[raw[start:start + length - 1]] if length > 1 else -1
            if length > 0:
                path.append(t)
                at.append(start)
                state, start, length = t, start + length, 0
            else:
                dead.add(start)
                stop = start
                path.pop()
                start = at.pop()
                state = path[-1] if path else _START
                length = within[raw[start:stop - 1]] if stop - start > 1 else -1
        return array("i", path).tobytes()

    def _arc(self, state: int, token: int) -> bool:
        """Fill one place of the transition table."""
        if len(self.arcs) > KEPT_ARCS:
            self.arcs.clear()
        ok = self._reachable(token) and (
            state == _START or self.follows(state, token, len(self.merge)))
        self.arcs[state << 20 | token] = ok
        return ok

    def _reachable(self, token: int) -> bool:
        """Whether the parts of a token may stand next to each other when it is merged."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return (self._reachable(left) and self._reachable(right)
                and self.follows(left, right, self.made[token] - 1))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens are recognised by their spelling."""
        found: list[bytes] = []
        for piece in self.cut.split(text) if self.cut else [text]:
            if piece in self.special:
                found.append(array("i", [self.special[piece]]).tobytes())
            elif _WIDE_SPACE(piece):
                found += [self.encode_word(w) for w in self.split(piece)]
            elif piece:
                first, *rest = piece.split(" ")
                found += [self.encode_word(w) for w in self.split(first)]
                try:
                    found += [self.words[w] for w in rest]
                except KeyError:
                    if len(self.words) > KEPT_WORDS:
                        self.words.clear()
                    for w in set(rest).difference(self.words):
                        self.words[w] = b"".join(map(self.encode_word, self.split(" " + w)))
                    found += [self.words[w] for w in rest]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of the arcs in turn, in UTF-8; broken characters become U+FFFD."""
        return self.spelling.join(ids).decode("utf-8", "replace").encode()


class _Labels:
    """Labels that are joined by token id without a loop over tokens."""

    def __init__(self, labels: list[bytes]) -> None:
        self.size = np.array([len(x) for x in labels])
        self.start = np.append(0, np.cumsum(self.size))[:-1]
        self.data = np.frombuffer(b"".join(labels), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        shift = self.start[ids] - (np.cumsum(size) - size)
        return self.data[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


def digests(automaton: Automaton, ids: np.ndarray) -> tuple[int, str, str]:
    """Number of tokens, SHA-256 of the decimal ids joined by commas and of the decoded text."""
    return (len(ids), sha256(automaton.decimal.join(ids)[:-1]).hexdigest(),
            sha256(automaton.decode(ids)).hexdigest())


def token_ids(automaton: Automaton, ids: np.ndarray) -> tuple[list[int]]:
    """The ids themselves."""
    return (ids.tolist(),)


@cache
def load(text: str) -> Automaton:
    """One automaton per worker and vocabulary; its tables stay for the worker's later tasks."""
    return Automaton(text)


def encode_documents(docs: DataFrame, vocabulary: str,
                     outputs: Callable[[Automaton, np.ndarray], tuple] = token_ids,
                     schema: str = "tokens array<int>") -> DataFrame:
    """Encode each whole ``text`` (null counts as empty) with the vocabulary file at ``vocabulary``.

    ``outputs(automaton, ids)`` turns one text's token ids into a tuple of the added columns, which
    ``schema`` declares; by default the ids. Other columns are kept, ``text`` is not.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    new = StructType.fromDDL(schema)
    names, kinds = new.names, [to_arrow_type(f.dataType) for f in new]
    kept = [c for c in docs.columns if c != "text" and c not in names]
    added = StructType([*(docs.schema[c] for c in kept), *new])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = load(spec.value)
        for batch in batches:
            for part in chunks(batch):
                rows = [outputs(automaton, automaton.encode(t or ""))
                        for t in part.column("text").to_pylist()]
                columns = [part.column(c) for c in kept]
                columns += [pa.array(v, k) for v, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *names])

    return docs.select(*kept, "text").mapInArrow(encode, added)

