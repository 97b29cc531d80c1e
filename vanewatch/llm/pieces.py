"""SentencePiece encoding and decoding of text columns, for unigram and byte-pair models."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from vanewatch.llm.batches import (
    to_code_points,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
)
from vanewatch.llm.viterbi import Segmenter

_SPACE_MARK = "▁"
# A control piece has no text but keeps the bytes around it apart. Like 0xFE, this byte is never valid UTF-8.
_CONTROL_MARK = b"\xff"
_INVALID_BYTE_REPLACEMENTS = {
    **dict.fromkeys(range(0xDC80, 0xDCFF), 0xFFFD),
    0xDCFF: None,
}
_SYMBOL_SCORE = -0.1
_PAIR_BITS = 20
_SLICE_BYTES = 1 << 22
_IDS_PER_BATCH = 1 << 21


class PieceModel:
    """A SentencePiece model whose ids are those that the ``sentencepiece`` library gives.

    The library reads the model and normalises text; segmenting and decoding are done here, a batch at a time.
    Null stays null, the empty text has no ids, and texts are encoded whole. Every function is a column expression,
    so it needs no shuffle, repeated rows get the same result and other columns play no part.
    """

    def __init__(self, serialised: bytes) -> None:
        model = model_format.ModelProto.FromString(serialised)
        spec = model.trainer_spec
        kinds = model.SentencePiece
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and byte-pair models with spaces before their words are supported"
            )
        if any(piece.type == kinds.UNUSED for piece in model.pieces):
            raise ValueError("models with unused pieces are not supported")
        ids, symbols = (
            {
                piece.piece: number
                for number, piece in enumerate(model.pieces)
                if piece.type == kind
            }
            for kind in (kinds.NORMAL, kinds.USER_DEFINED)
        )
        self._library = SentencePieceProcessor(model_proto=serialised)
        scores = np.array([piece.score for piece in model.pieces])
        # A unigram model lets user-defined symbols compete at next to no cost. A byte-pair model cuts them out first.
        if spec.model_type == spec.UNIGRAM:
            scores[list(symbols.values())] = _SYMBOL_SCORE
            ids, symbols = ids | symbols, {}
        self._symbols = symbols
        self._segmenter = Segmenter.of(
            ids, scores, self._library.unk_id(), spec.model_type == spec.BPE
        )

        self._in_a_piece = np.zeros(1 << _PAIR_BITS, bool)
        neighbours = {
            piece[place : place + 2] for piece in ids for place in range(len(piece) - 1)
        }
        self._in_a_piece[
            _hash_adjacent_pairs(to_code_points("".join(neighbours)))[::2]
        ] = True
        self._byte_ids = [
            self._library.piece_to_id(f"<0x{byte:02X}>")
            for byte in range(256)
            if spec.byte_fallback
        ]

        def surface(
            piece: model_format.ModelProto.SentencePiece, opening: bool
        ) -> bytes:
            if piece.type == kinds.CONTROL:
                return _CONTROL_MARK
            if piece.type == kinds.BYTE:
                return bytes.fromhex(piece.piece[3:5]).replace(_CONTROL_MARK, b"\xfe")
            text = spec.unk_surface if piece.type == kinds.UNKNOWN else piece.piece
            return (
                text.removeprefix(_SPACE_MARK * opening)
                .replace(_SPACE_MARK, " ")
                .encode()
            )

        # The second half has each piece as it opens a text, without the space that encoding put there.
        strips = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        self._surfaces = pa.array(
            [
                surface(piece, opening)
                for opening in (False, strips)
                for piece in model.pieces
            ]
        )
        self._silent = np.array([piece.type == kinds.CONTROL for piece in model.pieces])

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> PieceModel:
        """Read a model file from ``folder``, by default ``TOKENIZER_DIR``. Executors get the model with their tasks."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def encode(self, text: str | Column) -> Column:
        """The ids of a text."""
        return make_text_udf(self.encode_batch, "array<int>", _SLICE_BYTES)(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: str | Column) -> Column:
        """The text of some ids. A null or unknown id reads as the unknown piece, and a stray byte as U+FFFD."""

        def decode_lists(lists: pa.Array) -> pa.Array:
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            cuts = [
                0,
                *(
                    np.flatnonzero(
                        np.diff(sizes_to_offsets(sizes)[:-1] // _IDS_PER_BATCH)
                    )
                    + 1
                ).tolist(),
                len(lists),
            ]
            return pa.concat_arrays(
                [self.decode_batch(lists[start:stop]) for start, stop in pairwise(cuts)]
            )

        return F.arrow_udf(decode_lists, "string")(ids)

    def encode_checked(self, text: str | Column) -> Column:
        """A struct of the ``ids`` and ``round_trip``: whether decoding them gives back exactly the text.

        It does not where the model normalises, or where the text has the model's own space mark U+2581.
        """
        checked = make_text_udf(
            self._encode_checked,
            "struct<ids: array<int>, round_trip: boolean>",
            _SLICE_BYTES,
        )
        return checked(F.make_valid_utf8(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts, segmenting each distinct word once."""
        normalised = [
            self._library.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        points = to_code_points("".join(normalised))
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        # A word ends wherever no piece has the two characters side by side, so no piece can span two words.
        cuts = np.ones(len(points) + 1, bool)
        cuts[1:-1] = ~self._in_a_piece[_hash_adjacent_pairs(points)]
        cuts[text_offsets] = True
        for start, stop in self._symbol_spans(normalised, text_offsets):
            cuts[start:stop] = False
            cuts[start] = cuts[stop] = True
        word_offsets = np.flatnonzero(cuts)
        buffers = [
            None,
            pa.py_buffer(word_offsets * points.itemsize),
            pa.py_buffer(points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if not self._byte_ids:
            ids, offsets = self._without_repeated_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode_batch(self, lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of lists of ids."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        size = len(self._silent)
        ids = np.where((ids >= 0) & (ids < size), ids, self._segmenter.unknown).astype(
            np.int32
        )
        offsets = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        spoken = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        openings = spoken[np.searchsorted(spoken, offsets[:-1])]
        ids[openings[openings < offsets[1:]]] += size
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), pa.scalar(b"")
        )
        return pc.if_else(
            lists.is_null(),
            None,
            pa.array(list(map(_decode_utf8, joined.to_pylist())), pa.string()),
        )

    def _encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        restored = pc.equal(self.decode_batch(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, restored], ["ids", "round_trip"])

    def _symbol_spans(
        self, texts: Sequence[str], offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Where user-defined symbols stand in the texts laid end to end: the leftmost first, and then the longest."""
        if self._symbols:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(self._symbols, key=len, reverse=True)))
            )
            for text, offset in zip(texts, offsets.tolist()):
                yield from (
                    (offset + found.start(), offset + found.end())
                    for found in pattern.finditer(text)
                )

    def _mark_symbols(
        self, marks: np.ndarray, words: pa.Array, sizes: np.ndarray
    ) -> None:
        """Make one piece of each word that is a user-defined symbol."""
        spellings = pa.array(
            [symbol.encode("utf-32-le") for symbol in self._symbols], words.type
        )
        which = pc.index_in(words, spellings).fill_null(-1).to_numpy()
        whole = np.flatnonzero(which >= 0)
        offsets = sizes_to_offsets(sizes)
        marks[concat_ranges(offsets[whole], sizes[whole])] = -1
        marks[offsets[whole + 1] - 1] = np.fromiter(self._symbols.values(), np.int32)[
            which[whole]
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of words given in UTF-32, with byte pieces for the characters that the vocabulary lacks."""
        sizes = pc.binary_length(words).to_numpy() // 4
        points = np.frombuffer(words.buffers()[2] or b"", np.uint32, int(sizes.sum()))
        marks = self._segmenter.segment(points, sizes)
        if self._symbols:
            self._mark_symbols(marks, words, sizes)
        counts = (marks >= 0).astype(np.int64)
        strange = np.flatnonzero(
            (marks == self._segmenter.unknown) & bool(self._byte_ids)
        )
        counts[strange] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], points[strange], side="right"
        )
        ids = np.repeat(marks, counts)
        offsets = sizes_to_offsets(counts)
        spelling = np.frombuffer(
            points[strange].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[strange], counts[strange])] = np.array(
            self._byte_ids, np.int32
        )[spelling]
        return to_list_array(offsets[sizes_to_offsets(sizes)], ids)

    def _without_repeated_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unknown = ids == self._segmenter.unknown
        kept = np.ones(len(ids) + 1, bool)
        kept[1:-1] = ~(unknown[1:] & unknown[:-1])
        kept[offsets] = True
        return ids[kept[:-1]], sizes_to_offsets(kept)[offsets]


def _hash_adjacent_pairs(points: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring code points. A collision only leaves a word longer than it could be."""
    return (points[:-1] * np.uint32(0x9E3779B1) + points[1:]) * np.uint32(
        0x85EBCA6B
    ) >> np.uint32(32 - _PAIR_BITS)


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8 with one U+FFFD for each byte that belongs to no character."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
