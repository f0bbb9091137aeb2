"""SentencePiece text normalisation, implemented as a deterministic transducer over batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bunchwatch.llm.piece_model import SPACE_MARK, PieceModel
from bunchwatch.llm.ragged import Ragged


class Normaliser:
    """Applies the model's character rules, removes extra spaces, and adds the dummy prefix.

    The lexicon stores the model's whitespace marker as a plain space, so any marker in the input
    is also replaced with a space.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = (
            _CharacterRules(model.character_rules) if model.character_rules else None
        )

    def apply(self, texts: pa.Array) -> Ragged:
        """Return the normalised bytes of each text, treating nulls as empty."""
        non_empty = pc.greater(pc.binary_length(texts), 0)
        texts = (self._rules.apply(texts) if self._rules else texts).cast(pa.string())
        if self._model.squeeze_spaces:
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}")
            texts = pc.replace_substring_regex(texts, "  +", " ")
            non_empty = pc.greater(pc.binary_length(texts), 0)
        if self._model.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(non_empty, " ", ""), texts, ""
            )
        return Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))


class _CharacterRules:
    """Normalisation rules, such as NFKC, applied by leftmost-longest matching.

    The model stores its rules as a double-array trie, followed by the replacement strings. Each
    32-bit unit holds a state's label in bits 0 to 7 and 31, an end-of-rule flag in bit 8, and from
    bit 9 on the offset used to locate its successors and the position of its replacement.
    """

    def __init__(self, content: bytes):
        trie_size = int.from_bytes(content[:4], "little")
        self._units = np.frombuffer(content, "<u4", trie_size // 4, 4).astype(np.int64)
        offsets = self._units >> 10 << ((self._units & 512) >> 6)
        self._successors = np.arange(len(self._units)) ^ offsets
        self._outputs = content[4 + trie_size :]

    def apply(self, texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_bytes(texts)
        columns = (text_bytes.values, *self._longest_matches(text_bytes))
        rows = (Ragged(column, text_bytes.offsets).rows() for column in columns)
        return pa.array(map(self._rewritten, *rows), pa.binary())

    def _longest_matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's length and output offset, vectorised over all start bytes."""
        match_lengths, output_offsets = np.zeros((2, len(texts.values)), np.int32)
        start = np.arange(len(texts.values))
        end = np.repeat(texts.offsets[1:], texts.sizes)
        state, step = np.zeros(len(start), np.int64), 0
        while len(start):
            byte, step = texts.values[start + step], step + 1
            state = self._successors[state] ^ byte
            matches = self._units[state] & 0x800000FF == byte
            is_final = matches & (self._units[state] & 256 > 0)
            match_lengths[start[is_final]] = step
            output_offsets[start[is_final]] = (
                self._units[self._successors[state[is_final]]] & 0x7FFFFFFF
            )
            is_active = matches & (start + step < end)
            start = start[is_active]
            end = end[is_active]
            state = state[is_active]
        return match_lengths, output_offsets

    def _rewritten(
        self, text: np.ndarray, match_lengths: np.ndarray, output_offsets: np.ndarray
    ) -> bytes:
        parts, cursor = [], 0
        for pos in np.flatnonzero(match_lengths).tolist():
            if pos >= cursor:
                start = output_offsets[pos]
                parts += [
                    text[cursor:pos],
                    self._outputs[start : self._outputs.index(0, start)],
                ]
                cursor = pos + match_lengths[pos]
        return b"".join([*parts, text[cursor:]])
