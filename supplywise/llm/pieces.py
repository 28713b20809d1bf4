"""Splitting text into the pieces of a SentencePiece model.

A byte-pair model builds its pieces by merging neighbours in a fixed order.
The result can be told locally: a row of pieces is the model's own split of
a text exactly if every two neighbours are the model's own split of the two.
So a search over all vocabulary matches finds it, with weight 0 between
neighbours that fit and minus infinity between others; one path remains.
"""

from __future__ import annotations

import math
import re
from functools import cache, cached_property

import ahocorasick
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Results that a memory gathers before it lets older ones go; a worker's memory stays bounded.
REMEMBERED = 250_000


class Memory(dict):
    """Remembers a function's results: the last ``REMEMBERED``, and those before them as long as they are used."""

    def __init__(self, of):
        super().__init__()
        self.of = of
        self.older = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.of(key)
        self[key] = value
        return value


class PieceModel:
    """Pieces, merges and byte fallback of a model, given as the bytes of its file.

    The model has to be of the byte-pair kind, leave text as it is but for
    spaces, and hold no piece with a space mark after another character.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        if any(SPACE in p.lstrip(SPACE) for p in map(self.processor.id_to_piece, range(size))):
            raise ValueError("the model has pieces that go on after a space")
        # Pieces are kept with plain spaces; a mark in a text counts as a space too.
        self.pieces = [self.processor.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        special = {i for i in range(size) if self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = {p: self.processor.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # What each piece stands for; the special ones stand for nothing.
        self.texts = [p.encode() if p in self.ids else b"" for p in self.pieces]
        for byte, i in enumerate(self.bytes):
            self.texts[i] = bytes([byte])
        self.letters = {p for p in self.ids if len(p) == 1}
        if self.processor.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE * 2}x":
            raise ValueError("the model changes text before splitting it")
        # A line break that is no piece parts words as a space does.
        edge = " " if any("\n" in p for p in self.ids) else " \n"
        self.words = re.compile(f" +[^{edge}]*|[^{edge}]+|\n").findall
        self._fits: dict[int, bool] = {}
        self._edges = [Memory(lambda i, side=side: self._edge(self.pieces[i], side)) for side in (0, 1)]

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text: at each end, the longest first."""
        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        return found

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts of a piece's last merge: the best-scored pair merges first, the leftmost of equals."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(max(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stood at one side of a piece while it was built, each with the score of the merge that ended it."""
        edge, ended = [], -math.inf
        while True:
            edge.append((piece, ended))
            halves = self.halves(piece)
            if halves is None:
                return edge
            piece, ended = halves[side], self.scores[piece]

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side.

        They cannot if parts at their common border would have merged first.
        Merges go by falling score, and of equal ones the leftmost comes first.
        """
        key = left << 32 | right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            ends, starts = self._edges[1][left], self._edges[0][right]
            known = self._fits[key] = not any(
                ended_a < score >= ended_b
                for a, ended_a in ends for b, ended_b in starts if (score := self.scores.get(a + b)) is not None)
        return known

    def fallback(self, letter: str) -> list[int]:
        """The byte pieces of a character outside the vocabulary."""
        return [self.bytes[b] for b in letter.encode("utf-8", "replace")]

    def known_runs(self, word: str) -> list[str]:
        """``word`` cut so that characters outside the vocabulary stand alone."""
        if self.letters.issuperset(word):
            return [word]
        runs = [""]
        for letter in word:
            if letter in self.letters:
                runs[-1] += letter
            else:
                runs += [letter, ""]
        return [r for r in runs if r]


@cache
def load_model(model: bytes) -> PieceModel:
    """The model of a file's bytes, built once until the cache is cleared."""
    return PieceModel(model)


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    The driver reads it and ships it with the functions, so executors need no file.
    """
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
