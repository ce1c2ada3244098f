"""Byte-level BPE: texts to token ids and back to bytes, from a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tiktoken import registry

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts beyond this many characters are encoded part by part.
PART_CHARS = 100_000
#: A space or line feed after a word character always starts a new match of the pattern.
_BOUNDARY = re.compile(r"(?<=\w)(?=[ \n])")
#: Runs of white space this long would exhaust the pattern engine's stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    """The encoding for a rank file and split pattern, built once in each Python process."""
    name = f"{path} {pattern}"
    if name not in registry.ENCODINGS:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        registry.ENCODINGS[name] = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return registry.ENCODINGS[name]


class ByteBpe:
    """Encoder and decoder for one rank file; text is never read as special tokens."""

    def __init__(self, path: str | None = None) -> None:
        self._path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        self._split = _encoding(self._path, SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS and not _LONG_SPACE.search(text):
            return self._split.encode_ordinary(text)
        ids: list[int] = []
        start = 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run before a word is matched with that word.
            end = run.end() - (run.end() < len(text))
            self._encode_parts(text, start, run.start(), ids)
            ids += _encoding(self._path, r"(?s).+").encode_ordinary(text[run.start() : end])
            start = end
        self._encode_parts(text, start, len(text), ids)
        return ids

    def _encode_parts(self, text: str, start: int, end: int, ids: list[int]) -> None:
        while start < end:
            cut = _BOUNDARY.search(text, min(start + PART_CHARS, end), end)
            stop = cut.start() if cut else end
            ids += self._split.encode_ordinary(text[start:stop])
            start = stop

    def decode(self, ids: list[int]) -> bytes:
        return self._split.decode_bytes(ids)


def encode_bpe(text: Column, path: str | None = None) -> Column:
    """Token ids of each whole text as ``array<int>``; null and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(path)
        for texts in batches:
            ids = [np.array(bpe.encode(t.as_py() or ""), np.int32) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text)


def decode_bpe(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for, which need not be valid UTF-8; null ids give null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(path)
        for rows in batches:
            values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            spans = zip(rows.is_valid().to_pylist(), ends[:-1], ends[1:], strict=True)
            yield pa.array([bpe.decode(values[start:end].tolist()) if valid else None for valid, start, end in spans], pa.binary())

    return decode(ids)
