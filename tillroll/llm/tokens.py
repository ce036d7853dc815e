"""Token ids of whole texts with a tokenizer file that splits text into words."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.words import word_hashes

#: The word tokenizer's split pattern, for lower-case text of the characters below.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Anything but printable ASCII, white space and composed Latin letters.
UNUSUAL = re.compile("[^\t\n\r -~À-ÖØ-öø-įı-ſ]")
#: Byte-level vocabularies write printable bytes as themselves and the others as the letters from U+0100 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}
#: Words and pieces kept by one process, about 200 bytes each.
MAX_WORDS, MAX_PIECES = 250_000, 400_000
BATCH_BYTES = 1 << 21


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes many texts at once, each distinct word only once.

    The tokenizer never merges over the borders of a piece of a word, so the
    ids equal those of the whole text. A text with unusual characters, which
    the tokenizer may normalise in context, is encoded whole. The cache of
    words belongs to the Python process: later tasks there find it filled.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        caches = sys.modules.setdefault("_tillroll_token_caches", ModuleType("_tillroll_token_caches"))
        self.words, self.pieces = caches.__dict__.setdefault(path, ({}, {}))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        found = PIECE.findall(word)
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        for piece in found:
            if piece not in self.pieces:
                self.pieces[piece] = self._piece(piece)
        return b"".join([self.pieces[p] for p in found])

    def _usual(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of texts without unusual characters, in order."""
        buffers = [t.lower().encode() for t in texts]
        joined = b"\n".join(buffers)
        starts, ends, hashes = word_hashes(np.frombuffer(joined, np.uint8))
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        ids = [self.words.get(h) for h in distinct.tolist()]
        for i, known in enumerate(ids):
            if known is None:
                at = first[i]
                ids[i] = self._word(joined[starts[at]:ends[at]].decode())
                if len(self.words) < MAX_WORDS:
                    self.words[int(distinct[i])] = ids[i]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = (np.cumsum(sizes) - sizes)[place]
        sizes = sizes[place]
        done = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.frombuffer(b"".join(ids), "<u4")[np.repeat(begin - done[:-1], sizes) + np.arange(done[-1])]
        borders = np.cumsum([0] + [len(b) + 1 for b in buffers])
        cuts = done[np.searchsorted(starts, borders)]
        for a, b in zip(cuts, cuts[1:]):
            yield tokens[a:b]

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of every text as unsigned 32-bit numbers; NULL counts as empty."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if UNUSUAL.search(text) or "<|" in text:
                yield from self._usual(waiting)
                yield self._whole(text)
                waiting, size = [], 0
                continue
            waiting.append(text)
            size += len(text)
            if size >= BATCH_BYTES:
                yield from self._usual(waiting)
                waiting, size = [], 0
        yield from self._usual(waiting)
