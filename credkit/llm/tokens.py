"""Token ids of whole texts, from a tokenizers file, at the cost of its distinct words.

Byte-pair tokenizers cut a text at white space before they merge, so a text's
ids are the ids of its white-space-delimited pieces in a row. Each Python
worker remembers the pieces it has met; texts whose white space would make
pieces depend on their neighbours are cut more carefully or encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered by a worker before it starts afresh; bounds its memory, not its results.
REMEMBERED = 600_000

_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CAREFUL_PIECES = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WIDE_SPACE_BYTES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
_RUNS = (b"  ", b"\n\n", b" \n", b"\n ", b"\t", b"\r", b"\x0b", b"\x0c", b"\x00")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceEncoder:
    """Encodes UTF-8 texts to packed little-endian ids, exactly as the tokenizer itself does.

    Strings of special tokens in a text get the tokens' ids, as the tokenizer
    does by default; with ``plain_specials`` they are ordinary text. ``ids`` of
    a text are bytes of ``dtype`` (16 bits if the vocabulary fits, else 32).
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [] if plain_specials else [token.content.encode() for token in added]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        # Does white space leave ids of its own? If not, the tokenizer drops it and lower-cases.
        self.keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.lowers = self._whole("A") == self._whole("a")

    def token_bytes(self) -> list[bytes]:
        """What each id of a byte-level tokenizer stands for in a text."""
        byte_of = {letter: bytes([b]) for b, letter in self.letters.items()}
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [b"".join(byte_of.get(letter, letter.encode()) for letter in token) for token in tokens]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _pieces(self, text: bytes) -> list[bytes] | None:
        """Pieces whose ids do not depend on each other; None: encode the text whole."""
        if not self.keeps_spaces:
            return (text.lower() if self.lowers else text).split()
        if any(s in text for s in _WIDE_SPACE_BYTES) and _WIDE_SPACE.search(text.decode()):
            return None
        if any(run in text for run in _RUNS):
            return _CAREFUL_PIECES.findall(text)
        return text.replace(b"\n", b"\x00\n").replace(b" ", b"\x00 ").split(b"\x00")

    def _learn(self, piece: bytes) -> bytes:
        if piece in self.known:
            return self.known[piece]
        text = piece.decode()
        if _LETTERS.fullmatch(text):
            # One word of letters: straight to the merges, without the cost of an Encoding.
            letters = (text.lower() if self.lowers else text).encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], self.dtype).tobytes()
        elif piece[-1:] in (b".", b",") and _LETTERS.fullmatch(text[:-1]):
            ids = self._learn(piece[:-1]) + self._learn(piece[-1:])
        elif piece[:1] == b"\n" and len(piece) > 1 and text[1].isalpha():
            ids = self._learn(b"\n") + self._learn(piece[1:])
        else:
            ids = self._whole(text)
        self.known[piece] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        if any(special in text for special in self.specials):
            self.tokenizer.encode_special_tokens = False
            try:
                return self._whole(text.decode())
            finally:
                self.tokenizer.encode_special_tokens = True
        pieces = self._pieces(text)
        if pieces is None:
            return self._whole(text.decode())
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self._learn(piece)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str, plain_specials: bool = False) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, kept from task to task."""
    return PieceEncoder(path, plain_specials)
