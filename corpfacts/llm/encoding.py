"""Encoding whole texts, one distinct chunk of text at a time.

Tokenizers split a text into words before they look up pieces, and join no pieces
across that boundary.  A text is therefore cut into chunks there, and each distinct
chunk is encoded once and remembered; the ids of a text are those of its chunks.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterable

# Characters of all chunks remembered, counting some more for each chunk.
REMEMBERED_SIZE = 24_000_000
CHUNK_OVERHEAD = 16
CHUNKS_AT_ONCE = 1 << 18
LONG_TEXT = 1 << 22

# A Latin word with the space before it, if ASCII follows; else all up to white space.
# İ is no such letter: in lower case it ends in a combining dot, which joins punctuation.
WORD_CHUNKS = re.compile(
    r"\s?[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[\x00-\x7f]|\Z)|\s+(?!\S)|\s?\S+|\s+")


class ChunkMemory(dict):
    """What ``work_out`` gives for each chunk, asked once while it is remembered.

    ``work_out`` sees ``at_once`` chunks at most.  All remembered chunks count ``limit`` at
    most: their characters and ``overhead`` for each.
    """

    def __init__(self, work_out: Callable[[list[str]], list], at_once: int = CHUNKS_AT_ONCE,
                 overhead: int = CHUNK_OVERHEAD, limit: int = REMEMBERED_SIZE):
        super().__init__()
        self.work_out, self.at_once, self.overhead, self.limit = work_out, at_once, overhead, limit
        self.size = 0

    def __missing__(self, chunk: str):
        self.prepare([chunk])
        return self[chunk]

    def prepare(self, chunks: Iterable[str]) -> None:
        """Work out many chunks together, where that is cheaper than one by one.

        All of them are remembered afterwards, even if those before have to go.
        """
        wanted = set(chunks)
        unknown = [chunk for chunk in wanted if chunk not in self]
        size = sum(map(len, unknown)) + self.overhead * len(unknown)
        if self.size + size > self.limit:
            self.clear()
            unknown = list(wanted)
            self.size, size = 0, sum(map(len, unknown)) + self.overhead * len(unknown)
        self.size += size
        for start in range(0, len(unknown), self.at_once):
            some = unknown[start:start + self.at_once]
            self.update(zip(some, self.work_out(some)))


class TextEncoder:
    """Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

    No begin, end or padding ids are added and nothing is cut off.  Texts that hold an
    added token's own string, or separators that libraries class differently, go to the
    library whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.kept_whole = [*"\x1c\x1d\x1e\x1f\x85", *(
            token.content for token in self.library.get_added_tokens_decoder().values())]
        self.ids = ChunkMemory(self._encode_all)
        self.sizes = ChunkMemory(self._count_all)

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(found)}I", *found.ids)
                for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _count_all(self, texts: list[str]) -> list[int]:
        return list(map(len, self.library.encode_batch_fast(texts, add_special_tokens=False)))

    def _chunks(self, text: str) -> Iterable[str] | None:
        """The chunks of a text, or none if the library has to see it whole."""
        if any(part in text for part in self.kept_whole):
            return None
        return (WORD_CHUNKS.findall(text) if len(text) < LONG_TEXT
                else (found[0] for found in WORD_CHUNKS.finditer(text)))

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text, as little-endian unsigned 32-bit integers; null counts as empty."""
        chunks = self._chunks(text or "")
        return self._encode_all([text])[0] if chunks is None else b"".join(map(self.ids.__getitem__, chunks))

    def count(self, text: str | None) -> int:
        """The number of ids of one whole text."""
        chunks = self._chunks(text or "")
        return self._count_all([text])[0] if chunks is None else sum(map(self.sizes.__getitem__, chunks))


_encoders: dict[str, TextEncoder] = {}


def worker_encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer definition, kept between tasks."""
    version = text_digest(definition)
    if version not in _encoders:
        _encoders.clear()
        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[version] = TextEncoder(definition)
    return _encoders[version]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
