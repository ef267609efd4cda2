"""Byte-level BPE: texts to token ids and back, equal to merging by rank but in linear time.

A split pattern cuts a text into pieces, and each piece is encoded alone.  Merging pairs by
rank takes time that grows with the square of a piece's length.  Here an Aho-Corasick
automaton finds the longest token at every byte, and the encoder takes the longest one that is
compatible with the token before it: two adjacent tokens are compatible if merging their joined
bytes gives just these two.  This is told by undoing the merges on both sides of their border,
the latest first, and asking each time whether a merge across it would have come earlier.  A
sequence whose neighbours are all compatible is the one that merging gives, so the encoder steps
back when no token fits.  Bytes are held as Latin-1 text, one character per byte, since the
automaton works on text.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crowdlens.llm.columns import add_columns

#: The public split pattern of the rank files: contractions, words, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Strings whose values are remembered per Python worker and kind, at most twice this number.
#: A worker takes up to about 250 MB for them; with fewer, rare words are encoded more often.
REMEMBERED = 400_000
#: A rank after all merges.
NEVER = 1 << 60
#: Longer pieces are encoded each time.
REMEMBERED_CHARS = 64

#: Where cutting a text before each space would cut a piece: inside a run of white space.
_RUN = re.compile(r"\s\s\s|\s\s\Z")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token per line, base64, then its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Memory(dict):
    """Values of short strings, computed when first asked for.

    When it is full, what is asked for again moves to a new generation and the rest is forgotten.
    """

    def __init__(self, compute, most: int = REMEMBERED):
        self.compute, self.most = compute, most
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.older = {}


class BytePairs:
    """The merges of one vocabulary, on Latin-1 text.

    ``compatible[a, b]`` tells whether merging leaves two tokens as they are, side by side.
    """

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.shorter = Memory(self._shorter, remembered)
        self.halves = Memory(self._halves, remembered)
        self.compatible = Memory(self._compatible, remembered)

    def merged(self, text: str, below: int = NEVER) -> list[str]:
        """Merge adjacent parts, lowest rank first, by all merges of a rank under ``below`` (for short texts)."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: str) -> tuple[str, ...]:
        """The two parts that a token's last merge joins; none if merging never makes the token."""
        parts = self.merged(token, self.ranks[token])
        return tuple(parts) if len(parts) == 2 else ()

    def _compatible(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        ranks, before = self.ranks, NEVER
        while ranks.get(left + right, NEVER) >= before:
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left == made_right == -1:
                return True
            # Of equal merges the left one comes first, so the right one is undone first.
            halves = self.halves[left if made_left > made_right else right]
            if not halves:
                return False
            if made_left > made_right:
                left, before = halves[1], made_left
            else:
                right, before = halves[0], made_right + 1
        return False

    def _shorter(self, token: str) -> str:
        """The next shorter token that ``token`` starts with; empty if there is none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def longest_at(self, piece: str, at: int) -> str:
        """The longest token that starts at a position."""
        ahead = piece[at : at + self.longest]
        token = ahead[: self.automaton.longest_prefix(ahead)]
        return token if token in self.ranks else self.shorter[token]

    def encode(self, piece: str) -> list[str]:
        """The tokens of one piece."""
        if piece in self.ranks:
            return [piece]
        compatible, shorter, size = self.compatible, self.shorter, len(piece)
        token = last = self.longest_at(piece, 0)
        out, at = [token], len(token)
        closed = set()  # positions from which no encoding reaches the end
        while at < size:
            token = self.longest_at(piece, at)
            while True:
                while token and (at + len(token) in closed or out and not compatible[last, token]):
                    token = shorter[token]
                if token:
                    break
                if not out:
                    raise ValueError("the vocabulary lacks single bytes")
                closed.add(at)
                at -= len(last)
                token = shorter[out.pop()]
                last = out[-1] if out else ""
            out.append(token)
            last = token
            at += len(token)
        return out


class Encoder:
    """Encodes texts by one rank file and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, remembered: int = REMEMBERED):
        self.pairs = BytePairs(ranks, remembered)
        self.pieces = regex.compile(pattern).findall
        self.by_piece = Memory(self._piece, remembered)
        self.by_word = Memory(lambda word: self._run(" " + word), remembered)

    def _piece(self, piece: str) -> bytes:
        return array("i", map(self.pairs.ranks.__getitem__, self.pairs.encode(piece.encode().decode("latin-1")))).tobytes()

    def _run(self, text: str) -> bytes:
        pieces = self.pieces(text)
        if len(pieces) == 1:  # remembered as a word already
            return self._piece(text)
        return b"".join(map(self.by_piece.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit integers one after another.

        No piece crosses the start of a space unless white space stands on both sides of it, so
        a text without such runs is looked up word by word.
        """
        if _RUN.search(text):
            return self._run(text)
        first, *words = text.split(" ")
        return self._run(first) + b"".join(map(self.by_word.__getitem__, words))

    def forget(self) -> None:
        """Give back the memory of words, tokens and pairs; the vocabulary stays."""
        for memory in (self.by_word, self.by_piece, self.pairs.compatible, self.pairs.halves, self.pairs.shorter):
            memory.forget()


@lru_cache(maxsize=2)
def encoder(path: str, pattern: str = SPLIT, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of a rank file, made once per Python worker."""
    return Encoder(read_ranks(path), pattern, remembered)


class Decoder:
    """Turns token ids back into bytes; needs the tokens alone, not what encoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a rank file, made once per Python worker."""
    return Decoder(read_ranks(path))


def encode(df: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids", pattern: str = SPLIT, remembered: int = REMEMBERED, intact: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    A null or empty text has an empty array.  Special tokens are not known: their strings are
    ordinary text.  ``ranks_path`` must be readable on every machine.  ``remembered`` bounds the
    words whose ids each Python worker keeps.  ``intact`` names a column that tells whether decoding
    the ids gives the text again, worked out in the same worker.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        of = encoder(ranks_path, pattern, remembered)
        ids = [of.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        made = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))]
        if intact:
            back = decoder(ranks_path).decode
            made.append(pa.array([back(memoryview(x).cast("i")) == (t or "").encode() for x, t in zip(ids, texts.to_pylist())], pa.bool_()))
        return made

    return add_columns(df, text, f"`{into}` array<int>" + (f", `{intact}` boolean" if intact else ""), compute, lambda: encoder(ranks_path, pattern, remembered).forget())


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; a null array has none."""

    def compute(column: pa.Array) -> list[pa.Array]:
        of = decoder(ranks_path)
        return [pa.array([of.decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in column], pa.binary())]

    return add_columns(df, ids, f"`{into}` binary", compute)
