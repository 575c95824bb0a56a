"""SentencePiece encoding and decoding by streaming Viterbi.

A vocabulary of pieces with scores defines the best segmentation of a text: the one whose scores sum
highest. The Viterbi search only ever looks back as far as the longest piece, so it keeps a window of
that size. Whenever all paths that are still alive go back to one boundary, everything before it is
decided, its ids are handed out and forgotten. Memory does not grow with the text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a space in pieces.
SPACE = "▁"

#: Words with all spaces before them, and spaces at the end.
WORD = re.compile(f"{SPACE}+[^{SPACE}]+|{SPACE}+")

#: Score of a place that no path reaches.
MISSING = -math.inf

#: How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0

#: Words whose ids a worker keeps, and the longest such word.
CACHED_WORDS, CACHED_LENGTH = 300_000, 64


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model file.

    Characters outside the vocabulary become their UTF-8 bytes' pieces if the model has them, else the
    unknown id. As the models do, encoding puts a space before the text, and decoding takes it away.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.unknown = model.unk_id()
        self.pieces: list[bytes] = []
        self.scored: dict[str, tuple[float, int]] = {}
        self.bytes: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.pieces.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                self.scored[piece] = (model.get_score(i), i)
                self.pieces.append(piece.replace(SPACE, " ").encode())
        #: Every beginning of a piece, with the score and id if it is one itself.
        self.begun = {piece[:end]: (MISSING, -1) for piece in self.scored for end in range(1, len(piece))} | self.scored
        self.longest = max(map(len, self.scored), default=1)
        self.unknown_score = min((score for score, _ in self.scored.values()), default=0.0) - UNKNOWN_PENALTY
        #: Whether some piece goes on after a word's end, so words can't be searched on their own.
        self.crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.scored)
        self.words: dict[str, bytes] = {}

    def search(self, text: str) -> Iterator[int]:
        """The best segmentation's ids, each handed out as soon as it is decided.

        Pieces are followed forward from each start, as far as some piece goes on.
        """
        begun, longest, unknown = self.begun, self.longest, self.unknown_score
        best = [0.0]  # best[i]: score of the best path to position base + i, as far as pieces from earlier starts reach
        back: list[tuple[int, int]] = [(0, -1)]  # where its last piece starts, and the piece's id
        base = decided = 0
        for start in range(len(text)):
            here, at, end = best[start - base], start - base + 1, start + 1
            if at == len(best):
                best.append(MISSING)
                back.append((start, -1))
            if here + unknown > best[at]:  # any piece of one character is better than that
                best[at], back[at] = here + unknown, (start, -1)
            found = begun.get(text[start:end])
            while found is not None:
                if at == len(best):
                    best.append(MISSING)
                    back.append((start, -1))
                if here + found[0] > best[at]:
                    best[at], back[at] = here + found[0], (start, found[1])
                end += 1
                at += 1
                found = begun.get(text[start:end]) if end <= len(text) else None
            if start == len(text) - 1 or len(best) > 3 * longest:
                boundary = len(text) if start == len(text) - 1 else self._meeting(best, back, base, start + 1)
                if boundary > decided:
                    yield from self._ids(text, back, base, decided, boundary)
                    decided = boundary
                    drop = boundary - base
                    # only differences count, so the scores can start anew
                    best, back, base = [score - best[drop] for score in best[drop:]], back[drop:], boundary

    def search_word(self, text: str) -> list[int]:
        """The same ids for a text that is so short that the window holds all of it."""
        begun, unknown, size = self.begun.get, self.unknown_score, len(text)
        best, origin, piece = [0.0] + [MISSING] * size, [0] * (size + 1), [-1] * (size + 1)
        for start in range(size):
            here, end = best[start], start + 1
            if here + unknown > best[end]:
                best[end], origin[end], piece[end] = here + unknown, start, -1
            found = begun(text[start:end])
            while found is not None:
                total = here + found[0]
                if total > best[end]:
                    best[end] = total
                    origin[end] = start
                    piece[end] = found[1]
                if end == size:
                    break
                end += 1
                found = begun(text[start:end])
        ids, at = [], size
        while at:
            if piece[at] < 0:  # an unknown character, which can have several ids
                return self._ids(text, list(zip(origin, piece, strict=True)), 0, 0, size)
            ids.append(piece[at])
            at = origin[at]
        return ids[::-1]

    def _meeting(self, best: list[float], back: list[tuple[int, int]], base: int, end: int) -> int:
        """The last boundary on every path that reaches ``end`` or, with a piece begun before, a later place."""
        alive = {place for place in range(end, base + len(best)) if best[place - base] > MISSING}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last - base][0])
        return alive.pop()

    def _ids(self, text: str, back: list[tuple[int, int]], base: int, first: int, last: int) -> list[int]:
        ids: list[int] = []
        while last > first:
            start, piece = back[last - base]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[byte] for byte in reversed(text[start:last].encode("utf-8", "replace"))]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            last = start
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """A whole text's ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if self.crossing or not self.bytes:
            return _packed(self.search(text))
        # no piece spans a word's end, so all paths meet there and each word has the same ids everywhere
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        words = text.split(SPACE)[1:]
        if "" in words:
            words = WORD.findall(text)
        known = list(map(self.words.get, words))
        for place in [place for place, ids in enumerate(known) if ids is None]:
            word = words[place]
            spaced = word if word[0] == SPACE else SPACE + word
            if len(word) > CACHED_LENGTH:
                known[place] = _packed(self.search(spaced))
            else:
                known[place] = self.words[word] = _packed(self.search_word(spaced))
        return b"".join(known)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put first."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file, loaded once."""
    return PieceCodec(model_file)


def encode(text: Column | str, model_file: str) -> Column:
    """A text column's ids as binary: little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(map(codec(model_file).encode, batch)), dtype=object)

    return compute(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text of a column that ``encode`` made; null stays null."""

    @F.pandas_udf("string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if own is None else codec(model_file).decode(np.frombuffer(own, "<u4").tolist())
                             for own in batch], dtype=object)

    return compute(ids)
