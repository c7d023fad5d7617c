"""Token ids from a file of the ``tokenizers`` library, without tokenising the same word again and again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitmetry.llm.common.ragged import lengths_to_offsets, pack_bytes, unpack_bytes
from pitmetry.llm.common.text import (
    byte_class,
    decode_texts,
    chunk_texts,
    iter_text_blocks,
)

TOKEN_DTYPE = np.dtype("<u4")

_SPACES, _STOPS = byte_class(rb"[ \n]"), byte_class(rb'[!"#$%&()*+,\-./:;?]')
_VISIBLE = byte_class(rb"[!-~]")
_LETTERS = byte_class(rb"[A-Za-z]")
# First bytes of characters of two and of three bytes among which there is no white space.
_OPENS_TWO = byte_class(rb"[\xc3-\xdf]")
_OPENS_THREE = byte_class(rb"[\xe0\xe4-\xef]")
_WORD_END_PATTERN = re.compile(rb"[!-~](?=[ \n])")
_CHUNK_BYTES = 2**13

# Text on which a tokenizer shows whether it ever joins what lies on both sides of a cut.
_PROBE_TEXT = 'It\'s 12345.\nNext, été;\n\n  한국 (one-two)? Yes!\nend/a:b "c" x#$%&*+y'


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's definition. It travels with the job, so executors needn't have the file."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> TokenizerSpec:
        """Read a file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"give the folder of {name}, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_text("utf-8"))


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts without special tokens, and appends ``end_id``.

    Texts are cut into pieces at the ends of words, where the tokenizer would cut them anyway, and the ids of up to
    ``memory`` pieces are remembered. A tokenizer for which those cuts make a difference gets whole texts.
    """

    def __init__(self, vocabulary: TokenizerSpec, end_id: int, memory: int = 2**20):
        # A task has one core. The library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._memory = end_id, memory
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self._read_word_marks()
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *(f"a{token}b {token} c" for token in added)])
        self._piecewise = all(
            map(np.array_equal, self._by_pieces(probe), self._whole(probe))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their offsets. Null is empty."""
        ids, offsets = self._by_pieces(texts) if self._piecewise else self._whole(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids_of(text) for text in decode_texts(texts)]
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *ids]), lengths_to_offsets(
            [len(each) for each in ids]
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = [
            (rows, *_cut(block))
            for rows, block in chunk_texts(texts, edge=_WORD_END_PATTERN)
        ]
        coded = (
            pa.chunked_array([self._pieces, *(pieces for _, pieces, _ in cut)])
            .dictionary_encode()
            .combine_chunks()
        )
        known = coded.dictionary
        numbers = coded.indices[len(self._pieces) :]
        known_ids = pa.concat_arrays(
            [self._ids, self._learn(known[len(self._pieces) :])]
        )
        ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = np.zeros(len(texts), np.int64)
        for rows, pieces, piece_offsets in cut:
            data, offsets = unpack_bytes(known_ids.take(numbers[: len(pieces)]))
            numbers = numbers[len(pieces) :]
            ids.append(data.view(TOKEN_DTYPE))
            np.add.at(
                lengths, rows, np.diff(offsets[piece_offsets]) // TOKEN_DTYPE.itemsize
            )
        # The pieces that were seen first are the frequent ones. Long ones use up the memory sooner.
        remembered = min(
            self._memory, np.searchsorted(unpack_bytes(known)[1][1:], 16 * self._memory)
        )
        self._pieces, self._ids = known[:remembered], known_ids[:remembered]
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece, as bytes."""
        strings = pieces.view(pa.large_string())
        bare = (
            np.asarray(pc.match_substring_regex(strings, r"^ \pL+$"))
            & self._marks_word.any()
        )
        ids = [
            self._ids[:0],
            *self._bare_words(pieces.filter(bare)),
            *self._one_by_one(pieces.filter(~bare)),
        ]
        places = np.where(bare, np.cumsum(bare), bare.sum() + np.cumsum(~bare)) - 1
        return pa.concat_arrays(ids).take(places)

    def _bare_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenise many words as one text, which is twice as fast, and part them again at the marked tokens."""
        for block in iter_text_blocks(words, _CHUNK_BYTES):
            ids = self._ids_of(unpack_bytes(words[block])[0].tobytes().decode())
            edges = np.union1d(
                np.flatnonzero(self._marks_word[ids]) + self._marks_end, (0, len(ids))
            )
            if len(edges) == len(words[block]) + 1:
                yield pack_bytes(ids, edges)
            else:
                yield from self._one_by_one(words[block])

    def _one_by_one(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for block in iter_text_blocks(pieces, _CHUNK_BYTES):
            strings = decode_texts(pieces[block])
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(strings) + 1))
            yield pack_bytes(np.array(encoding.ids, TOKEN_DTYPE), offsets)

    def _read_word_marks(self) -> None:
        """A vocabulary marks the last token of a word by a suffix, or the first by the byte-level sign for a space."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = self._tokenizer.get_vocab()
        marked = [
            n
            for token, n in tokens.items()
            if (token.endswith(suffix) if suffix else token.startswith("Ġ"))
        ]
        self._marks_end, self._marks_word = int(bool(suffix)), np.zeros(
            max(tokens.values()) + 1, bool
        )
        self._marks_word[marked] = True


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, and their offsets. One ends before white space, or between a letter and a stop."""
    data, offsets = unpack_bytes(texts)
    places = np.flatnonzero(data[3:] < ord("@"))
    third, second, before, here = (data[shift:][places] for shift in range(4))
    after_visible = (
        _VISIBLE.take(before) | _OPENS_TWO.take(second) | _OPENS_THREE.take(third)
    )
    edges = np.zeros(len(data) + 1, bool)
    edges[places + 3] = _SPACES.take(here) & after_visible | _STOPS.take(
        here
    ) & _LETTERS.take(before)
    edges[offsets] = True
    edges = np.flatnonzero(edges)
    return pack_bytes(data, edges), np.searchsorted(edges, offsets)
