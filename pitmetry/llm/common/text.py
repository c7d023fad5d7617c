"""Utilities for splitting text batches into size-limited blocks and converting them to arrays of words or letters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitmetry.llm.common.ragged import (
    blocks,
    lengths_to_offsets,
    pack_bytes,
    positions_to_rows,
    find_true_runs,
    unpack_bytes,
)

BLOCK_BYTES = 2**19

SPACE = 0
ALPHABET_SIZE = 2**16

# Split before a space, falling back to a UTF-8 character boundary if there is no space within 256 bytes.
_WORD_BOUNDARY_PATTERN = re.compile(
    rb"[^ ]{0,256}(?= )|.{256,259}?(?![\x80-\xbf])", re.DOTALL
)


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``size`` bytes. An oversized text gets its own slice."""
    return blocks(unpack_bytes(texts)[1], size)


def chunk_texts(
    texts: pa.Array, size: int = BLOCK_BYTES, edge: re.Pattern = _WORD_BOUNDARY_PATTERN
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (source row indices, text chunks) in blocks of about ``size`` bytes.

    An oversized text is split into chunks, each ending with the first match of ``edge`` after ``size`` bytes.
    """
    data, offsets = unpack_bytes(texts)
    split_points = []
    for row in np.flatnonzero(np.diff(offsets) > size):
        position, end = offsets[row : row + 2]
        while (
            position + size < end
            and (match := edge.search(data, position + size, end))
            and match.end() < end
        ):
            position = match.end()
            split_points.append(position)
    split_points = np.array(split_points, np.int64)
    rows = np.sort(
        np.concatenate(
            (np.arange(len(texts)), positions_to_rows(offsets, split_points))
        )
    )
    offsets = np.sort(np.concatenate((offsets, split_points)))
    chunks = pack_bytes(data, offsets)
    for block in blocks(offsets, size):
        yield rows[block], chunks[block]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the byte values that match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. ``starts`` and ``stops`` are byte offsets within each word's source text."""

    values: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray) -> Words:
        """Split texts into words, defined as runs of bytes in the ``word_bytes`` class."""
        data, text_offsets = unpack_bytes(texts)
        raw = data.tobytes()
        starts, stops = find_true_runs(
            np.frombuffer(raw.translate(word_bytes.tobytes()), bool), text_offsets
        )
        separators = np.flatnonzero(~word_bytes).astype(np.uint8).tobytes()
        values = pack_bytes(
            np.frombuffer(raw.translate(None, separators), np.uint8),
            lengths_to_offsets(stops - starts),
        )
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(values, starts - text_starts, stops - text_starts, offsets)


def encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as lowercase words, each followed by one ``SPACE``. Return the 16-bit symbols and per-text offsets.

    A word is a run of letters and combining marks. Texts without letters produce no symbols.
    """
    strings = decode_texts(texts)
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    symbol_lookup = np.zeros(len(counts), np.uint16)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbol_lookup[code_point] = (
                ord(chr(code_point).lower()[0]) % (ALPHABET_SIZE - 1) + 1
            )
            is_letter[code_point] = category == "L"
    symbols = symbol_lookup[code_points]
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]), np.diff(offsets)
    )
    return symbols[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1])
    )
