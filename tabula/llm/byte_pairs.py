"""Byte-level BPE: texts to token ids and back, for vocabularies given as rank files.

Merging pairs in rank order and the search used here give the same tokens. A
row of tokens is what the merges leave exactly if every two neighbours are, so
the search takes the longest token at each place, shortens it until it suits
the token before it, and steps back where none does. Places given up once are
never tried again, which keeps the time linear in the text.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded on their own.
PIECES = regex.compile(r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: New pieces remembered by each Python worker before the oldest are forgotten, and the longest of them in characters.
MOST_CACHED, LONGEST_CACHED = 200_000, 40
#: Neighbouring tokens whose fit is remembered.
MOST_PAIRS = 1 << 19


@lru_cache
def stand_ins() -> dict[int, str]:
    """For characters that the tokenizer library classes otherwise than ``regex`` does, one that both class alike.

    The two may follow different versions of Unicode, in which more or fewer
    characters are letters or numbers.
    """
    single = {bytes([i]): i for i in range(256)}
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found = {}
    for kind, plain in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        library = tiktoken.Encoding(kind, pat_str=kind + "+", mergeable_ranks=single, special_tokens={})
        theirs = set(bytes(library.encode_ordinary(every)).decode())
        ours = set(regex.findall(kind, every))
        found |= {ord(c): "\ue000" for c in ours - theirs} | {ord(c): plain for c in theirs - ours}
    return found


@lru_cache
def has_stand_in() -> re.Pattern:
    """Finds characters that may have a stand-in: all from the first that has one."""
    return re.compile(f"[{chr(min(stand_ins(), default=0x10FFFF))}-\U0010ffff]")


def pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    if text.isascii() or not has_stand_in().search(text):
        return PIECES.findall(text)
    return [text[m.start() : m.end()] for m in PIECES.finditer(text.translate(stand_ins()))]


@lru_cache(maxsize=2)
def tokens_by_id(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token; a line of the file holds them in base 64, and the id."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): b64decode(token) for token, rank in lines}


class BytePairs(dict):
    """Encodes pieces of text; as a dictionary, it remembers the packed ids of short ones."""

    def __init__(self, rank_file: bytes) -> None:
        self.older: dict[str, bytes] = {}
        self.tokens = tokens_by_id(rank_file)
        self.ids = {t: i for i, t in self.tokens.items()}
        self.sizes = {i: len(t) for i, t in self.tokens.items()}
        self.most_bytes = max(self.sizes.values())
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.fits = lru_cache(MOST_PAIRS)(self.stay_apart)
        self.longest = ahocorasick.Automaton()
        for i, token in sorted(self.tokens.items()):
            if len(token) > 1:
                cuts = ((self.ids.get(token[:n]), self.ids.get(token[n:])) for n in range(1, len(token)))
                whole = next((c for c in cuts if None not in c and max(c) < i and self.stay_apart(*c)), None)
                if whole is None:  # no merges lead to this token, so only a whole piece can be it
                    continue
                self.parts[i], self.merged[whole] = whole, i
            self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        # For each token the next shorter one that starts like it.
        self.shorter: dict[int, int | None] = {}
        for i, token in self.tokens.items():
            starts = (self.ids.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[i] = next((s for s in starts if s in self.parts or s is not None and len(self.tokens[s]) == 1), None)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging in rank order ends with these two tokens side by side.

        Undoes their merges, latest first. At each moment the two parts that
        touch must not have had a merge of their own before one of them went
        into a larger token.
        """
        until = len(self.tokens) + 1
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < until:
                return False
            if left > right:
                if left not in self.parts:
                    return True
                until, left = left, self.parts[left][1]
            else:
                if right not in self.parts:
                    return True
                # Of two equal merges the left one comes first.
                until, right = right + 1, self.parts[right][0]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ids:
            return [self.ids[piece]]
        text, end_of_text = piece.decode("latin-1"), len(piece)
        fits, sizes, shorter, matches = self.fits, self.sizes, self.shorter, self.longest.iter_long
        found: list[int] = []
        given_up = set()
        at, last = 0, None
        while at < end_of_text:
            _, token = next(matches(text[at : at + self.most_bytes]))
            while True:
                if token is None:  # nothing suits the last token, so that is shortened
                    given_up.add(at)
                    token = found.pop()
                    at -= sizes[token]
                    last = found[-1] if found else None
                elif at + sizes[token] not in given_up and (last is None or fits(last, token)):
                    break
                token = shorter[token]
            found.append(token)
            at, last = at + sizes[token], token
        return found

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.encode(piece.encode())
            packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                # Pieces in use move over from the older half again.
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def pack_text(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, pieces(text)))


def unpack_text(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """One encoder for each vocabulary and Python worker."""
    return BytePairs(rank_file)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The rank file ``name`` from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ids(text: Column, rank_file: bytes) -> Column:
    """Ids of a text column as packed little-endian unsigned 32-bit integers; null counts as empty.

    Special tokens are ordinary text. The packed form is that of token files
    which training jobs map into memory; four bytes are one token.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(rank_file)
        for texts in batches:
            yield texts.map(pairs.pack_text)

    return encode(F.coalesce(text, F.lit("")))


def token_bytes(packed: Column, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = tokens_by_id(rank_file)
        for ids in batches:
            yield ids.map(lambda packed: unpack_text(packed, tokens))

    return decode(packed)


def token_round_trip(text: Column, rank_file: bytes) -> Column:
    """A struct of ``ids``, as ``token_ids`` gives them, and ``decoded``, the bytes that they stand for.

    One Python worker does both, which takes half the memory of one after the other.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(rank_file)
        for texts in batches:
            ids = texts.map(pairs.pack_text)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(lambda packed: unpack_text(packed, pairs.tokens))})

    return encode_and_decode(F.coalesce(text, F.lit("")))
