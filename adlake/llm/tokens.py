"""Token ids of whole texts by a public tokenizer file, cached by word."""

from __future__ import annotations

import codecs
import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 200_000  # twice, with those of the earlier cache: about 70 MB
_CUT = re.compile(r" (?=\S)")
_CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # a run of these is one piece; apostrophes may begin another

# Byte-level tokenizers write each byte as a printable character: printable Latin-1
# stands for itself, the others follow from 256 on in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_VISIBLE = "".join(chr(_OTHERS.get(b, b)) for b in range(256))
_BLANK = _VISIBLE[32]


class _NoCut(Exception):
    """A blank before more white space, where words can't be encoded apart."""


class Encoder(dict):
    """Encodes texts to the ids of a byte-level BPE tokenizer, adding no special tokens.

    Such a tokenizer never joins a blank that precedes a word with what stands before
    it, so words can be encoded apart; most words repeat, so a cache of words saves most
    of the work. When it is full, it becomes the earlier cache, from which words are taken
    over as they return, so that common words stay and rare ones go. A text that holds the
    string of an added token, such as an end mark, gets that token's id there, so the
    tokenizer encodes it as a whole.
    As a dictionary, it holds the ids of each word with what is before it: a line end, if
    the word starts with one, or else a blank.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.whole = tokenizer.encode
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.split, self.tokenize = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.closing = functools.lru_cache(1000)(self._ids)
        self.line = self._encode("\n")
        self.earlier: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.tokenize(piece)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return b"".join([self._ids(piece) for piece, _ in self.split(text)])

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self._word(word)
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(_CLOSING)
        end = self.closing(word[len(stem) :]) if len(stem) < len(word) else b""
        if word[:1] == "\n":
            blank, stem = "", stem[1:]
        else:
            blank = _BLANK
            if end and (known := self.get(stem) or self.earlier.get(stem)) and stem.isalpha():
                return known + end
        if not (stem or end) or stem[:1].isspace():
            raise _NoCut
        if stem.isalpha() and (stem.isascii() or max(stem) < "ɐ"):  # one run of Latin letters is one piece
            letters = stem if stem.isascii() else codecs.charmap_decode(stem.encode(), "strict", _VISIBLE)[0]
            ids = self._ids(blank + letters) + end
            return ids if blank else self.line + ids
        return self._encode(" " + word if blank else word)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a null text counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return np.array(self.whole(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, rest))
        except _NoCut:
            first, *rest = _CUT.split(text)
            return self._encode(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, shared by all tasks a worker runs."""
    return Encoder(path)
