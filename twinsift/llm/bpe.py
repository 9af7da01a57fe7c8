"""Byte-level BPE tokenization from a rank file, backed by sentencepiece.

No model is trained. The vocabulary is serialised directly as a sentencepiece BPE model: each byte maps to one
character, each token is a piece scored by its negative rank, and normalisation is disabled. Merging the
highest-scoring pair first is then equivalent to merging by rank.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from twinsift.functions.columns import named
from twinsift.llm.batches import to_list_array
from twinsift.llm.documents import text_or_empty

# The published GPT-2 pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern's character classes follow Unicode 16.0, as in tiktoken. These letters and numbers were added later.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)
# A noncharacter, which no version of Unicode will ever assign.
_UNASSIGNED_CHAR = "\uffff"

# Map bytes to characters starting at U+0100, none of which has a special meaning in sentencepiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Enum values from sentencepiece's protobuf schema.
_UNKNOWN_PIECE_TYPE = 2
_BPE_MODEL_TYPE = 2

_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 32
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class BytePairModel:
    """A serialised sentencepiece model whose piece ids are the token ids, and its split pattern."""

    proto: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairModel:
        """Load a file with one base64-encoded token and its rank per line. Executors don't need access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairModel:
        """Build a model from a vocabulary that contains all 256 bytes and has contiguous ranks starting at 0."""
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "The vocabulary must hold every single byte and be ranked from 0 without gaps."
            )
        tokens = sorted(ranks, key=ranks.get)
        pieces = [
            _encode_protobuf_field(1, _token_to_piece(token).encode())
            + _encode_protobuf_field(2, -float(rank))
            for rank, token in enumerate(tokens)
        ]
        pieces.append(
            _encode_protobuf_field(1, b"<unk>")
            + _encode_protobuf_field(3, _UNKNOWN_PIECE_TYPE)
        )
        trainer_spec = _encode_protobuf_field(3, _BPE_MODEL_TYPE)
        # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
        normalizer_spec = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, 0)
            + _encode_protobuf_field(4, 0)
            + _encode_protobuf_field(5, 0)
        )
        return cls(
            b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
            + _encode_protobuf_field(2, trainer_spec)
            + _encode_protobuf_field(3, normalizer_spec),
            pattern,
        )


def encode(
    docs: DataFrame,
    model: BytePairModel,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text, without truncation or special tokens. Null and empty texts get an empty array.

    Rows are encoded independently, without a shuffle. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = regex.compile(model.pattern)
        get_packed_ids = _PreTokenCache(model.proto).__getitem__
        for texts in batches:
            buffer, counts = bytearray(), []
            for text in texts:
                packed_ids = b"".join(
                    map(get_packed_ids, pre_tokenize(text.as_py(), pattern))
                )
                buffer += packed_ids
                counts.append(len(packed_ids) // 4)
            yield to_list_array(np.frombuffer(buffer, np.int32), counts)

    return docs.withColumn(
        ids_column, encode_texts(make_valid_utf8(text_or_empty(text_column)))
    )


def decode(
    df: DataFrame,
    model: BytePairModel,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each token id array, or null if the array is null or contains a null or unknown id."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    vocabulary = pa.array(
        [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
        pa.binary(),
    )

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary)))
        token_lists = to_list_array(
            vocabulary.take(pc.if_else(in_vocabulary, ids, None)),
            id_lists.value_lengths().fill_null(0),
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_slice(id_lists.slice(offset, _ROW_BATCH_SIZE))
                for offset in range(0, len(id_lists), _ROW_BATCH_SIZE)
            ]
        )

    return df.withColumn(bytes_column, decode_ids(named(ids_column)))


def pre_tokenize(text: str, pattern: regex.Pattern) -> list[str]:
    """Split text into pre-tokens, treating characters newer than Unicode 16.0 as unassigned."""
    if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
        return pattern.findall(text, concurrent=False)
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(
            _POST_UNICODE_16_PATTERN.sub(_UNASSIGNED_CHAR, text)
        )
    ]


class _PreTokenCache(dict):
    """A bounded cache that maps pre-tokens to their packed token ids."""

    def __init__(self, proto: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token that is in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed_ids = struct.pack(f"={len(ids)}i", *ids)
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(piece) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
