"""Token ids of texts, by a tokenizer file of the `tokenizers` library.

Encoding words anew each time is slow, and most words of a corpus have been seen before.
Texts are therefore cut where no token can reach across, and each worker process keeps the
ids of the pieces it has met. Texts that can't be cut that simply are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

from .text import kept_by_worker

#: Pieces whose ids a worker process keeps at most; later ones are encoded each time.
KEPT_PIECES = 1 << 19

#: Marks that are one unit of the model when they follow a word.
MARKS = '-.,;:!?|*#$%&()"'
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN_WORD = re.compile(rf"(\n?)([{_LETTERS}]+)([{re.escape(MARKS)}]*)")


class _Pieces(dict):
    """Ids of pieces as little-endian bytes. A piece stands for itself with the space before
    it, or begins with the line break before it; None for one that can't stand alone."""

    def __init__(self, tokenizer, encode) -> None:
        self.encode, self.tokenize = encode, tokenizer.model.tokenize
        # How the model spells the letters of a plain word, and the space before one.
        spell = lambda text: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self.letters = {c: spell(chr(c)) for c in range(0xC0, 0x250) if c not in (0xD7, 0xF7)}
        self.space = spell(" a")[:-1]
        self.rest = {"": b"", "\n": encode("\n")}

    def word(self, spelled: str) -> bytes:
        return array("I", [t.id for t in self.tokenize(spelled)]).tobytes()

    def after(self, marks: str) -> bytes:
        ids = self.rest.get(marks)
        if ids is None:
            ids = self.encode(marks)
            if len(marks) < 4:
                self.rest[marks] = ids
        return ids

    def plain(self, line_break: str, word: str, marks: str) -> bytes:
        """A word of common letters is one unit of the model, and so are the marks after it."""
        spelled = word if word.isascii() else word.translate(self.letters)
        return self.rest[line_break] + self.word(spelled if line_break else self.space + spelled) + self.after(marks)

    def __missing__(self, piece: str) -> bytes | None:
        bare = piece.rstrip(MARKS)
        if bare.isascii() and bare.isalpha():  # most pieces: a word, and perhaps marks after it
            ids = self[bare] + self.after(piece[len(bare) :]) if len(bare) < len(piece) else self.word(self.space + bare)
        elif found := _PLAIN_WORD.fullmatch(piece):
            ids = self.plain(*found.groups())
        elif re.fullmatch(r"\n?\S+", piece):
            ids = self.encode(piece if piece[0] == "\n" else " " + piece)
        else:
            return None
        if len(self) < KEPT_PIECES and len(piece) <= 40:
            self[piece] = ids
        return ids


class Encoder:
    """Turns a text into its token ids, as little-endian unsigned 32-bit integers.

    Cutting is right for byte-level tokenizers whose words take one space before them, which
    is checked; with any other tokenizer every text is encoded whole."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self._cuts = tokenizer.normalizer is None and re.fullmatch(
            r"ByteLevel\(add_prefix_space=False, trim_offsets=\w+, use_regex=True\)", str(tokenizer.pre_tokenizer)) is not None
        self._pieces = _Pieces(tokenizer, self._whole) if self._cuts else None

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._cuts and " \n" not in text:
            first, *rest = text.replace("\n", " \n").split(" ")
            if re.fullmatch(r"\S+", first):
                try:
                    return self._whole(first) + b"".join(map(self._pieces.__getitem__, rest))
                except TypeError:  # some white space belongs together
                    pass
        return self._whole(text)


def encoder(path: str) -> Encoder:
    """The worker process's encoder for a file."""
    return kept_by_worker(Encoder, path)
