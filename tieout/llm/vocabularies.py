"""Tokenizer adapters exposing two steps: splitting texts into pre-tokens, and counting each pre-token's pieces."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tieout.llm.arrays import lengths_to_offsets

# Protobuf fields that override the normaliser when appended to a serialised model: an empty character
# map, no dummy prefix, and no whitespace removal.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class Vocabulary(Protocol):
    def pre_tokenize(self, texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens and the number of pre-tokens per text."""

    def count_pieces(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Return the number of tokens that each pre-token encodes to."""


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``sentencepiece`` ``.model`` file or a ``tokenizers`` ``.json`` file from local disk.

    The returned object holds the file's contents, so executors do not need access to the file.
    """
    tokenizer_classes = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
    if Path(path).suffix not in tokenizer_classes:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    return tokenizer_classes[Path(path).suffix](Path(path).read_bytes())


class SentencePieceTokenizer:
    """Adapter for a SentencePiece model with byte fallback.

    SentencePiece has no pre-tokenizer. The normalised text is instead split between bytes that are never
    adjacent in any vocabulary piece, since no token can cross such a boundary.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                "the model needs byte fallback, or unknown characters would merge across pre-tokens"
            )
        self._model = model

    def pre_tokenize(self, texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        normalised = [
            self._whole_texts.normalize(text.decode(errors="replace")).encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), np.diff(np.searchsorted(boundaries, text_offsets))

    def count_pieces(self, pre_tokens: Sequence[bytes]) -> list[int]:
        return [
            len(ids) for ids in self._fragments.encode(list(pre_tokens), num_threads=1)
        ]

    @cached_property
    def _whole_texts(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _fragments(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._model + _IDENTITY_NORMALIZER_SPEC
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """A lookup table marking the byte pairs that span a character boundary and occur in no vocabulary piece."""
        model = self._whole_texts
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece_id in range(len(model)):
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            ):
                piece = model.id_to_piece(piece_id).encode()
                separable[list(piece[:-1]), list(piece[1:])] = False
        return separable


class JsonTokenizer:
    """Adapter for a ``tokenizers`` file, using its normaliser and pre-tokenizer. Each added token is one piece."""

    # Sentinel for added tokens. This byte never occurs in UTF-8, so it cannot collide with a real pre-token.
    _ADDED = b"\xff"

    def __init__(self, definition: bytes):
        added_tokens = (
            Tokenizer.from_buffer(definition).get_added_tokens_decoder().values()
        )
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )
        self._definition = definition

    def pre_tokenize(self, texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        split_texts = [self._cut(text.decode(errors="replace")) for text in texts]
        return pa.array(chain.from_iterable(split_texts), pa.binary()), np.array(
            [len(pre_tokens) for pre_tokens in split_texts], np.int64
        )

    def count_pieces(self, pre_tokens: Sequence[bytes]) -> list[int]:
        model = self._tokenizer.model
        return [
            1 if text == self._ADDED else len(model.tokenize(text.decode()))
            for text in pre_tokens
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)

    @cached_property
    def _added(self) -> tuple[re.Pattern, re.Pattern]:
        """Regexes for the added tokens matched before and after normalisation, respectively."""
        tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            _compile_alternation(
                [token.content for token in tokens if not token.normalized]
            ),
            _compile_alternation(
                [self._normalise(token.content) for token in tokens if token.normalized]
            ),
        )

    def _normalise(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)

    def _cut(self, text: str) -> list[bytes]:
        raw_pattern, normalised_pattern = self._added
        segments = [
            segment
            for raw in raw_pattern.split(text)
            for segment in normalised_pattern.split(self._normalise(raw))
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokens = (
            segments
            if pre_tokenizer is None
            else [
                pre_token
                for segment in segments
                for pre_token, _ in pre_tokenizer.pre_tokenize_str(segment)
            ]
        )
        return [pre_token.encode() for pre_token in pre_tokens if pre_token] + [
            self._ADDED
        ] * (len(segments) - 1)


def _compile_alternation(strings: Sequence[str]) -> re.Pattern:
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )
