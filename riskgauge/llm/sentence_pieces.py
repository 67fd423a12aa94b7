"""SentencePiece encoding and decoding of full texts, for unigram and BPE model files.

Pieces never cross word boundaries, so each task segments only the distinct words that are not yet
in its cache (:mod:`riskgauge.llm.piece_search`) and assembles the texts from the cached results.
No shuffle is needed. Within this module, a plain space represents the word boundary marker.
"""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from riskgauge.llm.arrays import sizes_to_offsets, concat_ranges, reduce_lists
from riskgauge.llm.batches import SLICE_SIZE, to_list_array, with_computed_columns
from riskgauge.llm.piece_search import PieceSegmenter
from riskgauge.llm.word_table import WordTokenCache
from riskgauge.llm.words import NEWLINE, SPACE, Spans, to_code_points, to_utf8_bytes

WORD_BOUNDARY_MARKER = "▁"

_MAX_CACHED_STEPS = 500_000


class SentencePieceModel(NamedTuple):
    """The parts of a model file required for encoding and decoding.

    ``surfaces`` maps each token id to its bytes. ``byte_ids`` is empty if byte fallback is off.
    ``normalizer`` is the serialized model if it normalizes characters or whitespace, else None.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    by_merges: bool
    marks_first_word: bool
    normalizer: bytes | None


def load_model(path: str | Path) -> SentencePieceModel:
    """Load a ``.model`` file. Raise ValueError if the model's pieces can span words."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    norm_spec = proto.normalizer_spec
    ids = {}
    scores = {}
    surfaces = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
        surface = b""
        if piece.type == types.NORMAL and " " not in text.lstrip(" "):
            ids[text], scores[text], surface = piece_id, piece.score, text.encode()
        elif piece.type == types.BYTE:
            surface = bytes.fromhex(text[3:5])
            byte_ids[surface] = piece_id
        elif piece.type == types.UNKNOWN:
            unknown_id = piece_id
            surface = trainer.unk_surface.encode()
        elif piece.type != types.CONTROL:
            raise ValueError(
                f"the piece {piece.piece!r} spans words or is of an unsupported type"
            )
        surfaces.append(surface)
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    needs_normalizer = (
        norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
    )
    return SentencePieceModel(
        ids=ids,
        scores=scores,
        surfaces=surfaces,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        unknown_id=unknown_id,
        by_merges=trainer.model_type == TrainerSpec.BPE,
        marks_first_word=norm_spec.add_dummy_prefix,
        normalizer=serialized if needs_normalizer else None,
    )


def encode_texts(
    df: DataFrame, model: SentencePieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null texts are treated as empty and produce no tokens. The format treats a literal word boundary
    marker as a space, so texts containing one do not round-trip. Every row is encoded, including
    duplicates, and texts are never truncated. Empty input yields empty output. Existing columns
    with the same names as the output columns are overwritten.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[list]:
        codec = _Codec(model)
        for texts in batches:
            ids, offsets = codec.encode(texts)
            round_trip = pc.equal(codec.decode(ids, offsets), texts.fill_null(""))
            yield [to_list_array(ids, offsets), np.diff(offsets), round_trip]

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_computed_columns(df, text_col, encode, schema, 2 * SLICE_SIZE)


def decode_tokens(
    df: DataFrame, model: SentencePieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids, adding or overwriting the ``decoded`` column.

    A null array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    map to the unknown token, and invalid UTF-8 bytes become replacement characters.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[list]:
        codec = _Codec(model)
        for tokens in batches:
            ids = pc.list_flatten(tokens).fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
            )
            yield [
                codec.decode(
                    ids,
                    sizes_to_offsets(tokens.value_lengths().fill_null(0).to_numpy()),
                )
            ]

    return with_computed_columns(df, ids_col, decode, "decoded string")


class _Codec:
    """Per-task encoder and decoder that holds a model and the lookup tables built from it."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._search = PieceSegmenter(model.scores, model.by_merges)
        self._words = WordTokenCache(self._encode_words)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._normalizer = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        self._lines_are_apart = bool(model.byte_ids) and not any(
            "\n" in p for p in model.ids
        )
        self._is_marked = np.zeros(len(model.surfaces), bool)
        self._is_marked[
            [idx for piece, idx in model.ids.items() if piece[0] == " "]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, text_offsets = to_utf8_bytes(self._normalize(texts.fill_null("")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        if self._lines_are_apart:
            newlines = np.flatnonzero(data == NEWLINE)
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = Spans(
            data, bounds[:-1], bounds[1:], np.searchsorted(bounds, text_offsets)
        )
        return self._words.encode(words, words.hashes())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode concatenated token ids into one text per offset range."""
        data, byte_offsets = to_utf8_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self._model.marks_first_word:
            non_empty = np.flatnonzero(starts < ends)
            first_visible = (
                np.searchsorted(byte_offsets, starts[non_empty], side="right") - 1
            )
            starts[non_empty] += self._is_marked[ids[first_visible]]
        content = data.tobytes()
        texts = (
            content[start:end].decode(errors="replace")
            for start, end in zip(starts, ends)
        )
        return pa.array(texts, pa.string())

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(self._normalizer.normalize(texts.to_pylist()), texts.type)
        elif self._model.marks_first_word:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        ids = []
        sizes = []
        piece_to_id = self._model.ids.get
        for pieces in self._search.segment(
            words.to_pylist(), _common_prefix_lengths(words).tolist()
        ):
            piece_ids = list(map(piece_to_id, pieces))
            piece_ids = self._with_fallback(pieces) if None in piece_ids else piece_ids
            ids += piece_ids
            sizes.append(len(piece_ids))
        self._search.forget(_MAX_CACHED_STEPS)
        sizes = np.array(sizes, np.int64)
        inverse = np.argsort(order)
        return (
            np.array(ids, np.int32)[
                concat_ranges(sizes_to_offsets(sizes)[inverse], sizes[inverse])
            ],
            sizes[inverse],
        )

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown runs use byte fallback if enabled, else one unknown id."""
        model, piece_ids = self._model, []
        for in_vocab, run in groupby(pieces, model.ids.__contains__):
            if in_vocab:
                piece_ids += map(model.ids.get, run)
            elif model.byte_ids:
                piece_ids += (model.byte_ids[byte] for byte in "".join(run).encode())
            else:
                piece_ids.append(model.unknown_id)
        return piece_ids


def _common_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Return the length in characters of each word's common prefix with the previous word."""
    chars, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    prev_lengths = np.append(0, lengths)[:-1]
    overlap = np.minimum(lengths, prev_lengths)
    char_idx = concat_ranges(offsets[:-1], overlap)
    is_mismatch = chars[char_idx] != chars[char_idx - np.repeat(prev_lengths, overlap)]
    mismatch_pos = np.where(
        is_mismatch, concat_ranges(0, overlap), np.repeat(overlap, overlap)
    )
    return reduce_lists(np.minimum, mismatch_pos, sizes_to_offsets(overlap))
