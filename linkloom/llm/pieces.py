"""SentencePiece encoding and decoding of a column, with the same ids as the reference library.

Each text is first split into segments wherever no piece can span two adjacent characters, because
all paths converge there regardless of what follows. Each distinct segment is then tokenized with
the streaming Viterbi search, and each task caches the ids of short segments.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from linkloom.llm.arrays import run_start_mask, lengths_to_offsets, segment_sums
from linkloom.llm.tasks import Columns, with_computed_columns, clean_text_column
from linkloom.llm.viterbi import MemoCache, StreamingViterbi
from linkloom.llm.words import overlapping_int_view, string_array, text_bytes

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

_MAX_CACHED_LENGTH = 64

Splitter = Callable[[str], Iterator[str]]


class Encoder:
    """Encode texts as token ids. Pieces use plain spaces here instead of `SPACE_MARK`.

    Out-of-vocabulary characters fall back to their `byte_ids`. Without byte fallback, each run of
    them collapses to a single `unknown_id`.
    """

    def __init__(
        self,
        normalise: Callable[[pa.Array], pa.Array],
        split: Splitter,
        ids: dict[str, int],
        byte_ids: dict[int, int],
        unknown_id: int,
    ):
        self._normalise = normalise
        self._split = split
        self._ids = ids
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._remembered = MemoCache(self._encode_part)
        # Whether two bytes can be adjacent within a piece or character, indexed by [second, first].
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[0x80:0xC0] = True
        for first, second in {
            pair for piece in ids for pair in pairwise(piece.encode())
        }:
            self._joinable[second, first] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(self._normalise(texts))
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:] = ~self._joinable.take(overlapping_int_view(data, "<u2"))
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)

        segments = string_array(data, boundaries).dictionary_encode()
        encoded = [
            (
                self._remembered[segment]
                if len(segment) <= _MAX_CACHED_LENGTH
                else self._encode_part(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids_by_segment = _to_list_array(
            np.frombuffer(b"".join(encoded), np.int32), sizes
        )
        counts = segment_sums(
            sizes[segments.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )
        ids = ids_by_segment.take(segments.indices).flatten().to_numpy()
        if not self._byte_ids:
            rows = np.repeat(np.arange(len(counts)), counts)
            keep_mask = (ids != self._unknown_id) | run_start_mask(ids, rows)
            ids = ids[keep_mask]
            counts = segment_sums(keep_mask, lengths_to_offsets(counts))
        return _to_list_array(ids, counts)

    def _encode_part(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self._split(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in piece.encode()
                )
        return ids.tobytes()


class Decoder:
    """Decode token ids to texts, using `initial_surfaces` for each text's first visible token."""

    def __init__(
        self, surfaces: list[bytes], initial_surfaces: list[bytes], unknown_id: int
    ):
        self._written = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._unknown_id = unknown_id

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._visible)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size

        surfaces = pa.LargeListArray.from_arrays(offsets, self._written.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


def load_model(path: str) -> tuple[Encoder, Decoder]:
    """Load a BPE or unigram model. The file only needs to exist on the submitting machine.

    User-defined pieces are supported for BPE models. Raises `ValueError` for models that need
    unsupported features to encode correctly, such as unigram models with user-defined pieces.
    """
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    piece_type = model.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    is_bpe = trainer_spec.model_type == trainer_spec.BPE
    unsupported_types = (
        (piece_type.UNUSED,) if is_bpe else (piece_type.UNUSED, piece_type.USER_DEFINED)
    )
    if (
        trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM)
        or not normalizer_spec.escape_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
        or any(entry.type in unsupported_types for entry in model.pieces)
    ):
        raise ValueError(f"{path} is not a plain BPE or unigram model")

    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    initial_surfaces = []
    strip_leading_space = (
        normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
    )
    for piece_id, entry in enumerate(model.pieces):
        surface = initial_surface = (
            trainer_spec.unk_surface.encode()
            if entry.type == piece_type.UNKNOWN
            else b""
        )
        if entry.type in (piece_type.NORMAL, piece_type.USER_DEFINED):
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece] = piece_id
            if entry.type == piece_type.NORMAL:
                scores[piece] = entry.score
            surface = piece.encode()
            initial_surface = (
                surface.removeprefix(b" ") if strip_leading_space else surface
            )
        elif entry.type == piece_type.BYTE:
            surface = initial_surface = bytes([int(entry.piece.strip("<>"), 16)])
            byte_ids[surface[0]] = piece_id
        surfaces.append(surface)
        initial_surfaces.append(initial_surface)

    split = _make_fixed_piece_splitter(
        ids.keys() - scores.keys(), StreamingViterbi(scores, is_bpe).split
    )
    encoder = Encoder(
        _make_normaliser(model), split, ids, byte_ids, trainer_spec.unk_id
    )
    return encoder, Decoder(surfaces, initial_surfaces, trainer_spec.unk_id)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Add `ids`, `n_tokens` and `round_trip` (whether decoding the ids reproduces the text).

    Null and empty texts have no ids, and no BOS or EOS tokens are added. A literal U+2581 decodes
    to a space, and text that the model normalises or has no id for does not round-trip either.
    Ties between paths are broken by the longest final piece. The ids depend only on the full text.
    Other columns pass through unless they share a name with an output column.
    """
    encode, decode = load_model(model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode(texts)
        return ids, pc.list_value_length(ids), pc.equal(decode(ids), texts)

    schema = "ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    return with_computed_columns(documents, schema, encode_batch, clean_text_column())


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into a `text` column.

    A null list decodes to an empty string, and control ids produce no output. Null and out-of-range
    ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    _, decode = load_model(model_path)
    ids = coalesce(col("ids").cast("array<bigint>"), F.array())
    return with_computed_columns(
        df, "text STRING", lambda id_lists: [decode(id_lists)], ids
    )


def _make_fixed_piece_splitter(fixed_pieces: set[str], split: Splitter) -> Splitter:
    """Build a splitter that matches `fixed_pieces` leftmost-longest and runs `split` on the rest."""
    if not fixed_pieces:
        return split
    alternation = "|".join(map(re.escape, sorted(fixed_pieces, key=len, reverse=True)))
    pattern = re.compile(f"({alternation})")

    def split_with_fixed_pieces(text: str) -> Iterator[str]:
        for index, segment in enumerate(pattern.split(text)):
            yield from [segment] if index % 2 else split(segment)

    return split_with_fixed_pieces


def _make_normaliser(model: model_format.ModelProto) -> Callable[[pa.Array], pa.Array]:
    """Build the function that applies the model's text normalisation before tokenization.

    A precompiled character map, such as NFKC, is applied by `sentencepiece`. Executors only need
    that package for models that have such a map.
    """
    normalizer_spec = model.normalizer_spec
    collapse_spaces = normalizer_spec.remove_extra_whitespaces
    add_leading_space = normalizer_spec.add_dummy_prefix
    if normalizer_spec.precompiled_charsmap:
        processor = SentencePieceProcessor(model_proto=model.SerializeToString())

        def normalise_with_charsmap(texts: pa.Array) -> pa.Array:
            normalised = pa.array(
                map(processor.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalised, SPACE_MARK, " ")

        return normalise_with_charsmap

    def normalise_whitespace(texts: pa.Array) -> pa.Array:
        if collapse_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
            texts = pc.utf8_rtrim(texts, f" {SPACE_MARK}")
        texts = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string())
        if add_leading_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return texts

    return normalise_whitespace


def _to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), values)
