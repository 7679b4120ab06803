"""SentencePiece encoding and decoding: Viterbi search over a double-array trie.

A text's spaces become the marker U+2581, with one more in front.  Of all ways to split
it into pieces of the vocabulary, the one with the largest sum of scores is taken;
of equal sums, the one whose last piece starts first.  A character without a piece is
spelled with byte pieces.  The search runs over many distinct words at a time in numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.encoding import ChunkMemory
from corpfacts.llm.jobs import documents, map_batches, small_batches

MARKER = "▁"
# What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
# Spaces with the word behind them; a line end stands alone.
# Words per search, which bounds its arrays; bytes of all remembered words, and those that
# Python needs for one and its ids beyond the characters.
WORDS_AT_ONCE = 8192
REMEMBERED_BYTES = 80 << 20
WORD_OVERHEAD = 240
PIECE_CHUNKS = re.compile(r"\n| *[^ \n]+| +")


class Vocabulary(NamedTuple):
    """Pieces as bytes by id, scores by id, ids of byte pieces, and the trie's arrays."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, value): from state s, byte c leads to t = base[s] + c if check[t] == s.

    Siblings go behind all states placed so far; single children fill the gaps.
    """
    base, check, value = [0] * 512, [-1] * 512, [-1] * 512
    check[0] = -2
    ordered = sorted(words.items())
    waiting, gap, end = [(0, 0, 0, len(ordered))], 256, 256
    while waiting:
        state, depth, low, high = waiting.pop()
        if low < high and len(ordered[low][0]) == depth:
            value[state] = ordered[low][1]
            low += 1
        if low == high:
            continue
        starts = [low, *(at for at in range(low + 1, high)
                         if ordered[at][0][depth] != ordered[at - 1][0][depth]), high]
        codes = [ordered[at][0][depth] for at in starts[:-1]]
        while check[gap] != -1:
            gap += 1
        base[state] = (gap if len(codes) == 1 else max(end, gap)) - codes[0]
        end = max(end, base[state] + codes[-1] + 1)
        if end + 512 > len(check):
            base, check, value = (array + [fill] * len(array)
                                  for array, fill in ((base, 0), (check, -1), (value, -1)))
        for code, first, last in zip(codes, starts, starts[1:]):
            check[base[state] + code] = state
            waiting.append((base[state] + code, depth + 1, first, last))
    return tuple(np.array(array[:end + 256], dtype=np.int32) for array in (base, check, value))


def vocabulary_of(pieces: list[tuple[str, float]], byte_ids: list[int], skipped: set[int]) -> Vocabulary:
    """A vocabulary from (piece, score) by id; ``skipped`` ids are never matched in texts."""
    matched = {piece.encode(): at for at, (piece, _) in enumerate(pieces)
               if at not in skipped and at not in set(byte_ids)}
    if any(MARKER in piece.lstrip(MARKER) or "\n" in piece
           for at, (piece, _) in enumerate(pieces) if at not in skipped):
        raise ValueError("a piece reaches from one word into the next")
    texts = [b"" if at in skipped else piece.replace(MARKER, " ").encode()
             for at, (piece, _) in enumerate(pieces)]
    for value, at in enumerate(byte_ids):
        texts[at] = bytes([value])
    return Vocabulary(texts, np.array([score for _, score in pieces]), np.array(byte_ids),
                      *double_array(matched))


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    skipped = {at for at in ids if model.is_control(at) or model.is_unknown(at) or model.is_unused(at)}
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return vocabulary_of([(model.id_to_piece(at), model.get_score(at)) for at in ids], byte_ids, skipped)


class PieceEncoder:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        trie = np.unique(vocabulary.piece_at[vocabulary.piece_at >= 0])
        self.unknown_score = (vocabulary.scores[trie].min() if len(trie) else 0.0) - UNKNOWN_PENALTY
        self.memory = ChunkMemory(self.encode_words, WORDS_AT_ONCE, WORD_OVERHEAD, REMEMBERED_BYTES)

    def _matches(self, data: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, id) of every piece that occurs; id -1 for an unknown character."""
        v = self.vocabulary
        first = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(first, len(data)))
        unknown = np.ones(len(data), dtype=bool)
        char_width = np.zeros(len(data), dtype=np.int64)
        char_width[first] = np.minimum(width, limit[first] - first)
        start, state, depth, found = first, np.zeros(len(first), dtype=np.int64), 0, []
        while len(start):
            inside = start + depth < limit[start]
            start, state = start[inside], state[inside]
            to = v.base[state] + data[start + depth].astype(np.int64)
            going = v.check[to] == state
            start, state = start[going], to[going]
            depth += 1
            ends = v.piece_at[state]
            hit = ends >= 0
            found.append((start[hit], np.full(hit.sum(), depth), ends[hit]))
            unknown[start[hit][char_width[start[hit]] == depth]] = False
        bare = first[unknown[first]]
        found.append((bare, char_width[bare], np.full(len(bare), -1)))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (spaces as they are), as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        coded = [word.replace(" ", MARKER).encode() for word in words]
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        sizes = np.array([len(word) for word in coded])
        ends = np.cumsum(sizes)
        word_of = np.repeat(np.arange(len(words)), sizes)
        start, length, piece = self._matches(data, ends[word_of])
        score = np.where(piece >= 0, self.vocabulary.scores[piece], self.unknown_score)

        # Each word has one more place than bytes, so that ends and next starts differ.
        place = start + word_of[start]
        first_places = ends - sizes + np.arange(len(words))
        best = np.full(len(data) + len(words), -np.inf)
        best[first_places] = 0
        came_by = np.full(len(best), -1)
        within = place - first_places[word_of[start]]
        order = np.argsort(within, kind="stable")
        cuts = np.flatnonzero(np.diff(within[order])) + 1
        for group in np.split(order, cuts):
            total = best[place[group]] + score[group]
            to = place[group] + length[group]
            better = total > best[to]
            best[to[better]] = total[better]
            came_by[to[better]] = group[better]

        at, owner, steps = first_places + sizes, np.arange(len(words)), []
        while True:
            going = at > first_places[owner]
            at, owner = at[going], owner[going]
            if not len(at):
                break
            match = came_by[at]
            steps.append((owner, match))
            at = place[match]
        if not steps:
            return [b""] * len(words)
        owner, match = (np.concatenate(parts) for parts in zip(*steps))
        order = np.lexsort((start[match], owner))
        owner, match = owner[order], match[order]
        spelled = piece[match] < 0
        copies = np.where(spelled, length[match], 1)
        before = np.cumsum(copies) - copies
        offset = np.arange(copies.sum()) - np.repeat(before, copies)
        ids = np.repeat(piece[match], copies)
        from_bytes = np.repeat(spelled, copies)
        ids[from_bytes] = self.vocabulary.byte_ids[
            data[(np.repeat(start[match], copies) + offset)[from_bytes]]]
        counts = np.bincount(owner, weights=copies, minlength=len(words)).astype(np.int64) * 4
        stops, flat = np.cumsum(counts), ids.astype("<u4").tobytes()
        return [flat[stop - count:stop] for stop, count in zip(stops.tolist(), counts.tolist())]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; null and empty texts have none."""
        if not text:
            return b""
        return b"".join(map(self.memory.__getitem__, PIECE_CHUNKS.findall(f" {text}")))

    def decode(self, ids: bytes) -> str:
        """The text of ids: markers as spaces, without the one put in front."""
        pieces = map(self.vocabulary.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(pieces).decode(errors="replace").removeprefix(" ")


def _encode(vocabulary: Vocabulary) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            encoder.memory.prepare(chain.from_iterable(
                PIECE_CHUNKS.findall(f" {text}") for text in texts if text))
            coded = [encoder.encode(text) for text in texts]
            restored = [encoder.decode(ids) == (text or "") for ids, text in zip(coded, texts)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in coded)])
            flat = pa.array(np.frombuffer(b"".join(coded), dtype="<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(restored, pa.bool_())],
                ["id", "n_pieces", "piece_ids", "restored"])
    return encode


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, n_pieces, piece_ids, restored) for every row of ``docs``.

    ``restored`` says that decoding gives the text back, which holds unless the text has
    the marker character itself.  Null and empty texts have no pieces.  Repeated rows and
    null ids stay; other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, _encode(load_vocabulary(model_file)),
                       "id long, n_pieces long, piece_ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(documents(spark, folder), model).withColumnRenamed("id", "doc_id")
