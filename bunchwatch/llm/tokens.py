"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bunchwatch.llm.ragged import Ragged, sizes_to_offsets

ID_TYPE = np.dtype("<u4")

_REMEMBERED_SEGMENTS = 400_000
_REMEMBERED_BYTES = 32
_ENCODED_AT_ONCE = 512

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_IS_WHITESPACE_END_BYTE = np.zeros(256, bool)
_IS_WHITESPACE_END_BYTE[
    [*range(0x21), *range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
] = True


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts segment by segment, with a bounded cache of token ids for short segments."""

    def __init__(self, encode_segments: Callable[[pa.Array], Ragged]):
        self._encode_segments = encode_segments
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Ragged, is_boundary: np.ndarray) -> Ragged:
        """Return each text's token ids. ``is_boundary`` marks bytes guaranteed to start a token."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        counts = np.bincount(
            dict_encoded.indices.to_numpy(), minlength=len(dict_encoded.dictionary)
        )
        ids = Ragged.of_bytes(
            self._look_up(dict_encoded.dictionary, counts).take(dict_encoded.indices)
        )
        offsets = ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        return Ragged(ids.values.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def _look_up(self, segments: pa.Array, counts: np.ndarray) -> pa.Array:
        cache_keys = segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, cache_keys)), pa.large_binary())
        misses = np.flatnonzero(cached_ids.is_null().to_numpy(zero_copy_only=False))
        new_ids = self._encode_segments(segments.take(misses)).to_binary()

        # Cache words seen once only while under half capacity, so they cannot evict frequent ones.
        if len(self._known) > _REMEMBERED_SEGMENTS:
            self._known.clear()
        should_cache = (counts[misses] > 1) | (
            2 * len(self._known) < _REMEMBERED_SEGMENTS
        )
        should_cache &= Ragged.of_bytes(segments).sizes[misses] <= _REMEMBERED_BYTES
        ids = new_ids.filter(should_cache).to_numpy(zero_copy_only=False)
        self._known.update(zip(cache_keys[misses[should_cache]], ids, strict=True))

        indices = np.arange(len(segments))
        indices[misses] = len(segments) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    If ``literal`` is true, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, literal: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = literal
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._segments = None
        if _splits_on_spaces(json.loads(definition)):
            self._segments = SegmentEncoder(self._encode_words)
            tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
            self._token_bytes = np.fromiter(map(len, tokens), np.int64)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids. Null text is treated as empty."""
        if self._segments is None:
            return self._encode_each(texts.fill_null(""))
        data = Ragged.of_bytes(texts)
        is_boundary = data.values == ord(" ")
        prev_byte_idx = np.flatnonzero(is_boundary[1:])
        is_boundary[
            prev_byte_idx[_IS_WHITESPACE_END_BYTE.take(data.values.take(prev_byte_idx))]
            + 1
        ] = False
        return self._segments.encode(data, is_boundary)

    def _encode_each(self, texts: pa.Array) -> Ragged:
        """Encode texts one at a time to limit peak memory.

        An ``Encoding`` is much larger than its ids, and its memory is not returned to the OS.
        """
        ids, offsets = array("I"), [0]
        for text in texts.cast(pa.large_string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets, np.int64))

    def _encode_words(self, segments: pa.Array) -> Ragged:
        """Encode segments, concatenating them where safe to amortize tokenizer call overhead."""
        data, offsets = Ragged.of_bytes(segments)
        inner_offsets = offsets[1:-1]
        is_chunk_boundary = np.ones(len(offsets), bool)
        is_chunk_boundary[1:-1] = (
            data[inner_offsets] != ord(" ")
        ) | _IS_WHITESPACE_END_BYTE[data[inner_offsets - 1]]
        is_chunk_boundary[::_ENCODED_AT_ONCE] = True
        ids = self._encode_each(
            Ragged(data, offsets[is_chunk_boundary]).to_binary()
        ).values
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str, literal: bool = False) -> TextEncoder:
    """Return an encoder for the contents of a ``tokenizer.json``, cached per process."""
    # Spark runs one task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, literal)


def _splits_on_spaces(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, where a space after a word starts a new token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
