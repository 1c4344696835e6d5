"""Token ids of whole texts, with every distinct word encoded once per process.

Byte-pair tokenizers split a text before white space and encode each piece on
its own, so a text's ids are those of its pieces in a row.  The pieces of a
corpus repeat far more than its texts do; their ids are kept as bytes and
joined.  Texts with rarer white space are split by pattern.  Those with control
characters that not every library counts as space, or with a token that the file
adds to its model, such as <|endoftext|>, are encoded whole.

This holds for tokenizers that never join characters across white space and
treat letters one by one before the pair merges, as byte-level ones do.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

from transitkit.llm.rows import kept_in_process

_PIECES = re.compile(r"\s*\S+|\s+$")
_UNSURE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"\s")

#: A Western European word and the punctuation that follows it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?|]*)")


class _Ids(dict):
    """Ids by piece of text, as little-endian unsigned 32-bit integers.

    A piece is kept from its second time on, so that the many pieces that come
    once do not drive out the common ones.  One byte per hash value notes the
    first time."""

    MARKS = 1 << 22

    def __init__(self, find, limit: int):
        super().__init__()
        self.find, self.limit = find, limit
        self.seen, self.n_seen = bytearray(self.MARKS), 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        mark = hash(piece) % self.MARKS
        if self.seen[mark]:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        else:
            if self.n_seen >= self.MARKS // 2:
                self.seen, self.n_seen = bytearray(self.MARKS), 0
            self.seen[mark] = 1
            self.n_seen += 1
        return ids


class TokenIds:
    """``TokenIds(path)(text)``: the ids that the tokenizer file gives ``text``
    without putting special tokens around it, as little-endian unsigned 32-bit
    integers.  Added tokens that ``text`` spells out get their own ids.
    ``limit`` bounds how many words are remembered."""

    def __init__(self, path: str, limit: int = 700_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added]
        if self.tokenizer.normalizer and any(token.normalized for token in added):
            self.added = [""]                             # sought in normalised text, so any text may hold one
        letters = [chr(c) for c in range(256) if re.match(f"[{_LETTERS}]", chr(c))]
        self.letters = {ord(c): self._split(c)[0] for c in letters}
        self.space = self._split(" a")[0].removesuffix(self._split("a")[0])
        self.words = _Ids(self._after_space, limit)       # a word that follows a space or starts with a line end
        self.pieces = _Ids(self._piece, limit // 4)       # any piece, as it is

    def _split(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        return b"".join([self._merge(word) for word in self._split(piece)])

    def _after_space(self, piece: str) -> bytes:
        if simple := _WORD.fullmatch(piece):
            word, marks = simple.groups()
            if marks:
                return self.words[word] + self.pieces[marks]
            return self._merge(self.space + word.translate(self.letters))
        if not piece or _SPACE.search(piece, 1) or piece == "\n" or piece[0] != "\n" and _SPACE.match(piece):
            raise ValueError("white space that needs its neighbours")
        return self._piece(piece if piece[0] == "\n" else f" {piece}")

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        if first and not _SPACE.search(first):
            try:
                return self.pieces[first] + b"".join(map(self.words.__getitem__, words))
            except ValueError:
                pass
        if _UNSURE.search(text):
            return self._whole(text)
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))


def token_ids(path: str) -> TokenIds:
    """The encoder for a tokenizer file, kept for later tasks of the process."""
    return kept_in_process(f"tokens {path}", lambda: TokenIds(path))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
