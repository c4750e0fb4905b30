"""Encoding and decoding with a byte-level vocabulary of merges (BPE).

Texts are cut into words, and a block of texts encodes all its distinct new words
at once. Their symbols lie end to end, and an index maps each pair of neighbours that
the vocabulary can merge to all the positions where it stands. The index is worked off in
ascending rank; a merge changes two neighbouring pairs, which enter the lists of
their own ranks. No word is scanned again, and a pair that stands in thousands of
words is looked up once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ratewise.llm.blocks import add_columns
from ratewise.llm.tables import load

VOCABULARY = "byte_bpe_50k.json"
# How such vocabularies cut texts into words; part of their definition.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Scripts whose characters every Unicode version classes alike. The vocabulary's own
# library cuts texts with others, as only it knows which characters are letters to it.
SETTLED = regex.compile(r"[\x00-՗‐-⁤　-ヿ一-鿯가-힣]*")
GONE, END = -2, -1               # symbols: merged into the one before it; between words
CACHED_CHARACTERS = 3_000_000    # of the words whose ids a task remembers


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes for
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in runs of one symbol, every other one from the left."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != after[at[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - first) % 2 == 0]


class BytePairs:
    """A vocabulary with its merges, for one Python process."""

    def __init__(self, content: str):
        file = json.loads(content)
        model, cutter = file["model"], file["pre_tokenizer"] or {}
        if (model["type"], cutter.get("type"), cutter.get("add_prefix_space"), cutter.get("use_regex", True),
                file["normalizer"], model.get("ignore_merges", False)) != ("BPE", "ByteLevel", False, True, None, False):
            raise ValueError("only byte-level BPE vocabularies without normalizer and prefix space are supported")
        self.library = Tokenizer.from_str(content).pre_tokenizer
        characters, ids = byte_characters(), model["vocab"]
        self.bytes = np.array([ids[c] for c, _ in sorted(characters.items(), key=lambda pair: pair[1])])
        self.merges: list[tuple[int, int, int]] = []  # left, right and merged symbol of each rank
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.append((ids[left], ids[right], ids[left + right]))
        self.rights, self.lefts = self._neighbours(0, 1), self._neighbours(1, 0)
        first = {pair[:2]: rank for rank, pair in enumerate(self.merges)}
        self.first_ranks = np.array([[first.get((a, b), GONE) for b in self.bytes.tolist()]
                                     for a in self.bytes.tolist()])
        added = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.table = np.full(max([*ids.values(), *added.values()]) + 1, b"", dtype=object)
        for word, i in ids.items():
            self.table[i] = bytes(characters[c] for c in word)
        for word, i in added.items():
            self.table[i] = word.encode()
        self.added = {word: np.int32(i).tobytes() for word, i in added.items()}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.known, self.characters = dict(self.added), 0

    def _neighbours(self, of: int, beside: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each symbol, those it merges with on one side, ascending, and the ranks of these pairs."""
        pairs = np.array(self.merges).reshape(-1, 3)
        order = np.lexsort((pairs[:, beside], pairs[:, of]))
        symbols, starts = np.unique(pairs[order, of], return_index=True)
        return dict(zip(symbols.tolist(), zip(np.split(pairs[order, beside], starts[1:]), np.split(order, starts[1:]))))

    def _cut(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        """The words of a text; an added token in it is a word of its own."""
        found, done = [], 0
        if self.marks:
            for mark in self.marks.finditer(text):
                found += [*self._cut(text[done:mark.start()]), mark.group()]
                done = mark.end()
        return found + self._cut(text[done:])

    def learn(self, words: list[str]) -> None:
        """Merge the pairs of distinct words, all words at once."""
        encoded = [word.encode() for word in words]
        ends = np.cumsum([len(e) + 1 for e in encoded])
        symbols = np.full(ends[-1] + 1, END)  # position 0 lies before the first word
        inside = np.ones(len(symbols), dtype=bool)
        inside[0] = inside[ends] = False
        data, at = np.frombuffer(b"".join(encoded), np.uint8), np.flatnonzero(inside)
        symbols[at] = self.bytes[data]
        after, before = np.minimum(np.arange(1, len(symbols) + 1), len(symbols) - 1), np.arange(-1, len(symbols) - 1)

        places: dict[int, list[np.ndarray]] = {}  # the index: positions of each rank's pair
        active: list[int] = []

        def enter(ranks: np.ndarray, starts: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            distinct, cuts = np.unique(ranks[order], return_index=True)
            for rank, found in zip(distinct.tolist(), np.split(starts[order], cuts[1:])):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(found)

        def changed(beside: tuple[np.ndarray, np.ndarray] | None, neighbours: np.ndarray, starts: np.ndarray) -> None:
            if beside is not None:
                place = np.minimum(np.searchsorted(beside[0], neighbours), len(beside[0]) - 1)
                fits = beside[0][place] == neighbours
                if fits.any():
                    enter(beside[1][place[fits]], starts[fits])

        ranks = np.where(np.diff(at) == 1, self.first_ranks[data[:-1], data[1:]], GONE)
        enter(ranks[ranks != GONE], at[:-1][ranks != GONE])
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = np.concatenate(places.pop(rank))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = leftmost(np.unique(at), after)
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            symbols[at], symbols[second] = merged, GONE
            after[at], before[third] = third, at
            changed(self.rights.get(merged), symbols[third], at)
            changed(self.lefts.get(merged), symbols[before[at]], before[at])
        left_over = symbols[symbols != GONE].astype(np.int32)
        stops, ids = np.flatnonzero(left_over == END) * 4, left_over.tobytes()
        for word, start, stop in zip(words, stops.tolist(), stops[1:].tolist()):
            self.known[word] = ids[start + 4:stop]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        rows = [self.words(text) for text in texts]
        new = set().union(*rows) - self.known.keys()
        size = sum(map(len, new))
        if self.characters + size > CACHED_CHARACTERS:
            self.known, self.characters = dict(self.added), 0
            new = set().union(*rows) - self.known.keys()
            size = sum(map(len, new))
        self.characters += size
        if new:
            self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), np.int32) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; broken byte sequences become replacement characters."""
        return b"".join(self.table[ids].tolist()).decode(errors="replace")


@lru_cache(maxsize=1)
def _vocabulary(content: str) -> BytePairs:
    return BytePairs(content)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode(content: str, texts: pa.Array) -> list[np.ndarray]:
    return _vocabulary(content).encode([t or "" for t in texts.to_pylist()])


def add_ids(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``byte_pair_ids``, the ids of each whole text; null and empty texts have none.

    A column of that name is replaced; all others pass through, as do repeated
    rows. An added token that stands in a text gets its own id. The driver reads the
    vocabulary file, so executors need no copy of it.
    """
    content = _read(vocabulary)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = _encode(content, texts)
        ends = np.cumsum([0] + [len(r) for r in rows])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate(rows) if rows else [], pa.int32()))]

    return add_columns(docs, "byte_pair_ids array<int>", compute, text)


def add_texts(encoded: DataFrame, vocabulary: str, ids: str = "byte_pair_ids") -> DataFrame:
    """Add ``decoded``, the text that ids stand for; a null list gives a null text."""
    content = _read(vocabulary)

    def compute(rows: pa.Array) -> list[pa.Array]:
        decode = _vocabulary(content).decode
        return [pa.array([decode(r.values.to_numpy()) if r.is_valid else None for r in rows], pa.string())]

    return add_columns(encoded, "decoded string", compute, ids)


def add_digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add what tells whether two encodings are alike: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Ids are digested as little-endian 32-bit numbers, decoded texts as UTF-8.
    Null texts count as empty; columns of these names are replaced.
    """
    content = _read(vocabulary)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows, decode = _encode(content, texts), _vocabulary(content).decode
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return [pa.array([len(ids) for ids in rows], pa.int64()),
                pa.array([digest(ids.astype("<u4").tobytes()) for ids in rows], pa.string()),
                pa.array([digest(decode(ids).encode()) for ids in rows], pa.string())]

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, text)


def run_byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text they decode to."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return add_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")
