"""Token ids of whole texts, with each distinct piece of text tokenised once per worker.

A byte-pair tokenizer never merges across the point where white space begins,
so a text can be cut there and its pieces tokenised apart. Most pieces repeat;
a worker keeps their ids, which makes a corpus several times cheaper to
tokenise than calling the tokenizer on every text. The ids are the same.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Characters that the tokenizers' patterns take for white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the blank before it, or white space up to there.
PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Behind the last letter of the Latin blocks.
LATIN_END = "\u0250"
#: How byte-level vocabularies spell each byte: those that are no visible Latin-1 characters take the code points from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
SPELLING = [chr(256 + HIDDEN_BYTES.index(b)) if b in HIDDEN_BYTES else chr(b) for b in range(256)]
#: A worker keeps the ids of so many pieces (about 200 bytes each); further ones are tokenised each time.
KEPT_PIECES = 600_000


class PieceIds(dict):
    """word -> ids of the piece that it makes behind a blank, as little-endian unsigned 32-bit integers.

    Works with byte-level BPE tokenizers. The ids are those of the tokenizer
    as it stands, so strings of its special tokens become those tokens.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        first, later = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", " a"))
        self.drops_blanks = first == later
        self.lowers = first == self.tokenizer.encode("A", add_special_tokens=False).ids
        self.model = self.tokenizer.model
        self.blank = "" if self.drops_blanks else SPELLING[32]
        self.bare: dict[str, bytes] = {}
        self.line_end = self.whole("\n")
        self.marks = {m: self.whole(m) for m in ",."}
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def letters(self, word: str, blank: str) -> bytes | None:
        """Ids of a word of Latin letters, which is one piece to every tokenizer, so that its merges alone decide; None for other words."""
        if not word.isalpha():
            return None
        if self.lowers:
            word = word.lower()
        if not word.isascii():
            # lower-casing turns some letters into a letter and a mark
            if max(word) >= LATIN_END or not word.isalpha():
                return None
            word = "".join([SPELLING[b] for b in word.encode()])
        return array("I", [t.id for t in self.model.tokenize(blank + word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.letters(word, self.blank)
        if ids is None:
            if len(word) > 1 and word[-1] in self.marks and word[-2] < LATIN_END and word[-2].lower().isalpha():
                # letters never merge with punctuation
                ids = self[word[:-1]] + self.marks[word[-1]]
            else:
                ids = self.whole(" " + word)
        if len(self) < KEPT_PIECES:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        """Ids of one of the PIECES of a text."""
        if piece[0] == " " and not piece.isspace():
            return self[piece[1:]]
        ids = self.bare.get(piece)
        if ids is None:
            ids = self.letters(piece, "") or self.whole(piece)
            if len(self.bare) < KEPT_PIECES // 4:
                self.bare[piece] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text (null: none)."""
        text = text or ""
        if self.special.search(text):
            return self.whole(text)
        # str.split also cuts at four control characters that tokenizers take for symbols
        if self.drops_blanks and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return b"".join(map(self.__getitem__, text.split()))
        # otherwise there is just one blank or line end between any two words
        if self.drops_blanks or not text or text.split() != text.replace("\n", " ").split(" "):
            return b"".join(map(self.piece, PIECES.findall(text)))
        ids = []
        for line in text.split("\n"):
            first, *words = line.split(" ")
            ids.append(self.piece(first))
            ids += map(self.__getitem__, words)
            ids.append(self.line_end)
        return b"".join(ids[:-1])


@cache
def piece_ids(path: str) -> PieceIds:
    """The worker's own :class:`PieceIds` of a tokenizer file."""
    return PieceIds(path)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name that :func:`shipped_ids` takes."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_ids(name: str) -> PieceIds:
    return piece_ids(SparkFiles.get(name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
