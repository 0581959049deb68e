"""Token ids of texts, equal to those of the tokenizers library and found faster.

Byte-level vocabularies are handed to a faster encoder. Others work on pieces that
never reach across a blank, so a text's ids are its pieces' ids in a row; pieces
repeat, and remembering their ids saves most of the encoding work.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from souk.llm.words import LOWER

TOKENIZER_DIR = "TOKENIZER_DIR"

# Pieces remembered by one worker, and the longest piece worth remembering.
REMEMBERED = 500_000
_LONG_PIECE = 40

# Longer runs of white space are divided by rules that look beyond a piece.
_ODD_BLANKS = re.compile(r"\s\s\s|\s\s\Z")
_SPACE = "\t-\r \x85\xa0  -     　"
# Pieces of one word and the punctuation behind it, which need no further division.
_PLAIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")
# How byte-level vocabularies divide texts into words.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PROBES = ["the", "The,", "Straße", "été.", "Ñandú!?", "x", "tokenisation;"]
# Stands for the end of a word in the faster encoder of vocabularies that mark it.
_END = "\x01"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: as itself if it prints, else as a letter from 256 up."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in prints)}


class PieceEncoder:
    """Encodes texts to token ids; equal to encoding each whole text by the tokenizers library."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content)
        parts = json.loads(content)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        # A tokenizer that drops white space sees the same piece with and without a leading blank.
        self.keeps_blanks = bool(self.tokenizer.encode(" a  b", add_special_tokens=False).ids
                                 != self.tokenizer.encode("a b", add_special_tokens=False).ids)
        self.lowers = bool(self.tokenizer.encode("AZ", add_special_tokens=False).ids
                           == self.tokenizer.encode("az", add_special_tokens=False).ids)
        # Pieces seen lately, and those seen before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        ranks = self._ranks(parts)
        byte_level = self.keeps_blanks and not parts["normalizer"] and (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        self.texts = self.words = None
        if byte_level:
            encoding = tiktoken.Encoding("texts", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
            if all(encoding.encode_to_numpy(p).tobytes() == self._whole([p])[0] for p in _PROBES):
                self.texts = encoding
        elif self.lowers and not self.keeps_blanks and len(ranks) > 256:
            self.words = tiktoken.Encoding("words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={})
            self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
            self.ends_word[[i for token, i in ranks.items() if token.endswith(_END.encode())]] = True
            if self._plain(_PROBES) != self._whole(_PROBES):
                self.words = None

    @staticmethod
    def _ranks(parts: dict) -> dict[bytes, int]:
        """The vocabulary as bytes, for a faster encoder; the end of a word is written as the character ``_END``."""
        bytes_of = {chr(b): b for b in range(256)} | {letter: b for b, letter in _byte_letters().items()}
        added = {t["content"] for t in parts["added_tokens"]}
        end = parts["model"].get("end_of_word_suffix") or ""
        ranks = {}
        for token, i in parts["model"]["vocab"].items():
            stem = token.removesuffix(end)
            if token not in added and all(c in bytes_of for c in stem):
                ranks[bytes(map(bytes_of.get, stem)) + _END.encode() * (stem != token)] = i
        return ranks

    def _whole(self, pieces: list[str]) -> list[bytes]:
        """Ids of any pieces, by all steps of the tokenizer."""
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _plain(self, pieces: list[str]) -> list[bytes]:
        """Ids of words with punctuation behind them, all in one go."""
        parts = [_PLAIN_WORD.fullmatch(piece).groups() for piece in pieces]
        joined = "".join(f"{word}{_END}{marks}{_END}" if marks else f"{word}{_END}" for _, word, marks in parts).lower()
        ids = self.words.encode_to_numpy(joined)
        word_ends = np.flatnonzero(self.ends_word[ids]) + 1
        last = word_ends[np.cumsum([2 if marks else 1 for *_, marks in parts]) - 1].tolist() if parts else []
        data = ids.astype("<u4").tobytes()
        return [data[4 * start:4 * end] for start, end in zip([0, *last], last)]

    def _pieces(self, text: str) -> list[str]:
        if self.lowers:
            text = text.encode().translate(LOWER).decode()
        if not self.keeps_blanks:
            return text.replace("\n", " ").split(" ")
        if _ODD_BLANKS.search(text):
            return _SPACED_WORD.findall(text)
        pieces: list[str] = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            pieces += ["\n", first, *map(" ".__add__, rest)]
        return pieces[1:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers.

        No special tokens are added; those written out in a text count as such.
        """
        odd = [i for i, text in enumerate(texts) if self.special.search(text)]
        if odd:
            ordinary = list(texts)
            for i in odd:
                ordinary[i] = ""
            out = self._encode(ordinary)
            for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
                out[i] = np.frombuffer(ids, np.uint32)
            return out
        return self._encode(texts)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.texts:
            return [self.texts.encode_to_numpy(text).astype(np.uint32, copy=False) for text in texts]
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set(chain.from_iterable(pieces)).difference(known)
        known.update((piece, older[piece]) for piece in new & older.keys())
        new -= older.keys()
        plain = [p for p in new if len(p) <= _LONG_PIECE and _PLAIN_WORD.fullmatch(p)] if self.words else []
        known.update(zip(plain, self._plain(plain)) if plain else ())
        other = list(new.difference(plain))
        for at in range(0, len(other), 10_000):
            part = other[at:at + 10_000]
            known.update(zip(part, self._whole(part)))
        out = [np.frombuffer(b"".join(map(known.__getitem__, p)), np.uint32) for p in pieces]
        for piece in other:
            if len(piece) > _LONG_PIECE:
                del known[piece]
        return out


@lru_cache(1)
def encoder(content: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content; what it remembers serves later tasks too."""
    return PieceEncoder(content)


def tokenizer_content(path: str) -> str:
    """A tokenizer file's content, which jobs hand to their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
