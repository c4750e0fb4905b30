"""Encoding and decoding with a SentencePiece vocabulary of byte-pair merges.

A text is cut into marked words: a word and the mark for the space before it. No
piece reaches over such a cut, so each distinct word is encoded once. Distinct
words are sorted, which is the depth-first order of their trie, and one forward
pass runs along it: for every prefix it keeps the last piece of the best path,
and words that share a prefix share those states.

For merges, a path is the right one exactly if each two neighbouring pieces, merged on
their own, come out as these two pieces. So each prefix has one valid last
piece, and its forward state is that piece instead of a summed score.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.blocks import add_columns
from ratewise.llm.tables import load

MODEL = "piece_bpe_32k.model"
MARK = "\u2581"  # stands for a space
WORDS = re.compile(f"{MARK}+[^{MARK}]*")
NONE = (1 << 31) - 1       # in place of a piece's id
CACHED_WORDS = 250_000     # distinct words whose pieces a task remembers
CACHED_PAIRS = 500_000      # neighbouring pieces whose fit a task remembers
BLOCK_CHARACTERS = 2_000_000


class Pieces:
    """A vocabulary with its merges, for one Python process."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.bytes, self.table = {}, {}, {}, []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.table.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.table.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, vocabulary.get_score(i)
                self.table.append(piece.replace(MARK, " ").encode())
        self.table = np.array(self.table, dtype=object)
        self.names = {i: piece for piece, i in self.ids.items()}
        # Every ending of a piece, with the piece's id where the ending is a whole piece.
        self.ends = {piece[k:]: NONE for piece in self.ids for k in range(len(piece))} | self.ids
        self.neighbours: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}  # ids of each word as 32-bit numbers

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts) and (both := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[both], left, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, both = heapq.heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right], after[left] = both, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are when merged on their own."""
        first, second = self.names.get(left, ""), self.names[right]
        return self.merged(first + second) == [first, second][not first:]

    def _numbers(self, pieces: list[str]) -> bytes:
        out = array("i")
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:  # a character outside the vocabulary is spelt in bytes
                out.extend(self.bytes[b] for b in piece.encode())
        return out.tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode distinct marked words along their trie."""
        neighbours = self.neighbours
        find, known_pair = self.ends.get, neighbours.get
        last, sizes, previous = [NONE], [0], ""  # last piece of each prefix of the previous word
        for word in sorted(words):
            if word.startswith(MARK * 2):  # runs of equal merges depend on their left end
                self.known[word] = self._numbers(self.merged(word))
                continue
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], sizes[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                found, start = NONE, end - 1
                while start >= 0 and (piece := find(word[start:end])) is not None:
                    if piece != NONE:
                        pair = last[start] << 32 | piece
                        fits = known_pair(pair)
                        if fits is None:
                            fits = neighbours[pair] = self._fits(last[start], piece)
                        if fits:
                            found = piece
                            break
                    start -= 1
                last.append(found)  # none: the last character is outside the vocabulary
                sizes.append(end - start if found != NONE else 1)
            numbers, end = [], len(word)
            while end:
                if last[end] != NONE:
                    numbers.append(last[end])
                else:  # spelt in bytes, last byte first
                    numbers += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= sizes[end]
            numbers.reverse()
            self.known[word], previous = array("i", numbers).tobytes(), word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = set().union(*words)
        if len(self.neighbours) > CACHED_PAIRS:
            self.neighbours.clear()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.known.clear()
        self.learn(distinct - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), np.int32) for row in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; broken byte sequences become replacement characters."""
        return b"".join(self.table[ids].tolist()).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encode(content: bytes, texts: pa.Array) -> pa.Array:
    pieces, rows, waiting, size = _pieces(content), [], [], 0
    for value in texts:
        waiting.append(value.as_py() or "")
        size += len(waiting[-1])
        if size > BLOCK_CHARACTERS:
            rows += pieces.encode(waiting)
            waiting, size = [], 0
    rows += pieces.encode(waiting)
    ends = np.cumsum([0] + [len(r) for r in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate(rows) if rows else [], pa.int32()))


def _decode(content: bytes, rows: pa.Array) -> pa.Array:
    pieces = _pieces(content)
    return pa.array([pieces.decode(r.values.to_numpy()) if r.is_valid else None for r in rows], pa.string())


def add_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the pieces of each whole text; null and empty texts have none.

    The driver reads the model file, so executors need no copy of it.
    """
    content = _model(model)
    return add_columns(docs, "piece_ids array<int>", lambda texts: [_encode(content, texts)], text)


def add_decoded(encoded: DataFrame, model: str, pieces: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that piece ids stand for; a null list gives a null text.

    Decoding gives back the encoded text, except that the character for marked
    spaces (U+2581) comes back as a space.
    """
    content = _model(model)
    return add_columns(encoded, "decoded string", lambda rows: [_decode(content, rows)], pieces)


def add_pieces_and_decoded(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``add_decoded`` of ``add_pieces``, with one vocabulary in memory and one trip through Python."""
    content = _model(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(content, texts)
        return [ids, _decode(content, ids)]

    return add_columns(docs, "piece_ids array<int>, decoded string", compute, text)


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = load(spark, folder, "documents").select("doc_id", "text")
    spaced = F.translate(F.coalesce("text", F.lit("")), MARK, " ")
    return add_pieces_and_decoded(docs, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == spaced).alias("round_trip"))
