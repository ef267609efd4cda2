"""Exact token counts of texts and of all their prefixes, without encoding anything twice.

For each piece of a text a table holds the token count of every prefix: the last token of a
prefix is the one vocabulary entry ending there that is compatible with the last token of what
precedes it, so each prefix takes its count from a shorter one.  The tables answer how many
tokens a text has and where to cut it so that it fits a budget.
"""

from __future__ import annotations

import json
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crowdlens.llm.byte_bpe import _RUN, SPLIT, BytePairs, Memory
from crowdlens.llm.columns import add_columns

_last = itemgetter(-1)
_white = regex.compile(r"\s").match


def read_tokenizer(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Read a byte-level BPE tokenizer file: ranks in merge order, and the special tokens.

    In such a file a printable Latin-1 character stands for its own byte, and the characters
    from U+0100 on stand for the other bytes in order.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    tokens = [*byte, *(a + b for a, b in merges)]
    ranks = {bytes(map(byte.__getitem__, t)): rank for rank, t in reversed([*enumerate(tokens)])}
    return ranks, [t["content"] for t in spec["added_tokens"]]


class PrefixCounts:
    """Token counts of every prefix of a text, by code points."""

    def __init__(self, ranks: dict[bytes, int], special: list[str] = (), pattern: str = SPLIT):
        self.pairs = BytePairs(ranks)
        self.pieces = regex.compile(pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.by_piece = Memory(self._piece)
        self.by_word = Memory(lambda word: self.prefixes(" " + word))

    def _piece(self, piece: str) -> bytes | list[int]:
        """The counts of the prefixes of one piece, from the shortest on."""
        data = piece.encode()
        compatible = self.pairs.compatible
        count, last = [0] * (len(data) + 1), [""] * (len(data) + 1)
        text = data.decode("latin-1")
        for end, n in self.pairs.automaton.iter(text):
            end += 1
            if not count[end]:
                token = text[end - n : end]
                if n == end or count[end - n] and compatible[last[end - n], token]:
                    count[end], last[end] = count[end - n] + 1, token
        if len(data) > len(piece):
            count = [0, *(c for c, after in zip(count[1:], [*data[1:], 0]) if after & 0xC0 != 0x80)]
        return bytes(count[1:]) if count[-1] < 200 else count[1:]

    def prefixes(self, text: str) -> bytes | list[int]:
        """The count of each prefix of a text without special tokens, as if it stood alone."""
        out: list[int] = []
        before, white = 0, ""
        for piece in self.pieces(text):
            table = self.by_piece[piece]
            if len(piece) == 3 and piece[0] == "'" and piece in ("'re", "'ve", "'ll"):
                table = (1, 2, _last(table))  # an unfinished contraction is a mark and a letter
            out.extend([before + n for n in table] if before else table)
            if white and _white(piece):  # up to here, the white space is one piece
                out[-len(piece)] = before - _last(self.by_piece[white]) + _last(self.by_piece[white + piece[0]])
            before += _last(table)
            white = piece if piece.isspace() and _white(piece) else ""
        return bytes(out) if max(out, default=0) < 256 else out

    def _segment(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of a text without special tokens, and the code points of its longest prefix within the limit."""
        if not text:
            return 0, 0
        first, *words = [text] if _RUN.search(text) else text.split(" ")
        tables = [self.prefixes(first) or b"\0", *map(self.by_word.__getitem__, words)]
        totals = list(map(_last, tables))
        n = sum(totals)
        if n <= limit:
            return n, len(text)
        i = int(np.searchsorted(np.cumsum(totals), limit, "right"))  # the word in which the limit is passed
        room = limit - sum(totals[:i])
        at = sum(map(len, words[: i - 1])) + i - 1 + len(first) if i else 0
        return n, at + max((k for k, c in enumerate(tables[i], 1) if c <= room), default=0)

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of a text, and the code points of its longest prefix that has at most ``limit`` tokens.

        A special token counts as one and is never cut.
        """
        tokens = at = fits = 0
        for m in [*self.special.finditer(text), None]:
            n, k = self._segment(text[at : m.start()] if m else text[at:], limit - tokens)
            if tokens <= limit:
                fits = at + k
            tokens += n
            if m:
                tokens, at = tokens + 1, m.end()
                if tokens <= limit:
                    fits = at
        return tokens, fits


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounts:
    """The tables of one tokenizer file, made once per Python worker."""
    return PrefixCounts(*read_tokenizer(path))


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, and ``chars_within_limit``: how much of the text has at most ``limit`` tokens.

    Special tokens that occur in a text count as one token each.  A null or empty text has no
    tokens.  ``tokenizer_path`` must be readable on every machine.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        of = counter(tokenizer_path)
        made = np.array([of.count(t, limit) if t else (0, 0) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
        return [pa.array(made[:, 0]), pa.array(made[:, 1])]

    return add_columns(df, text, "n_tokens long, chars_within_limit long", compute)
