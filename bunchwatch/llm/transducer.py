"""SentencePiece tokenisation implemented as a cascade of weighted finite-state transducers.

* The *normaliser* normalises characters and whitespace. It is deterministic, so composing it with
  an input text yields a single byte string.
* The *lexicon* maps bytes to pieces. The state reached after a byte lists the arcs ending at that
  position: every matching piece, plus the byte's fallback piece with a high weight.
* The *grammar* assigns each piece a weight given the previous piece. For a unigram model this is
  the negated score. For BPE it is 0 if running the merges on the two pieces' bytes reproduces the
  same two pieces, and infinite otherwise, so only the BPE tokenisation remains (Cognetta and
  Okazaki, "Tokenization as Finite-State Transduction", 2024).

The token ids are the output of the shortest path in the tropical (min-plus) semiring. The
composition is built on the fly, vectorised across all distinct words in a batch.
"""

from collections import deque
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from bunchwatch.llm.normaliser import Normaliser
from bunchwatch.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from bunchwatch.llm.ragged import Ragged, mix64
from bunchwatch.llm.tokens import ID_TYPE, SegmentEncoder

_BIGRAM_CACHE_BITS = 22

# With this few segments remaining, a vectorised step is slower than processing each one separately.
_LAST_SEGMENTS = 32

# Invalid UTF-8 sequences decode to one replacement character per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceEncoder:
    """Encode batches of text to token ids using the compiled transducer cascade."""

    def __init__(self, model: PieceModel):
        surfaces = list(map(_piece_to_bytes, model.pieces, model.kinds))
        kinds = np.array(model.kinds)
        is_normal = kinds == NORMAL
        self._piece_bytes = np.where(is_normal, list(map(len, surfaces)), 1)
        piece_ids = {
            surfaces[piece]: piece for piece in np.flatnonzero(is_normal).tolist()
        }
        self._unknown = model.kinds.index(UNKNOWN)
        byte_pieces = sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__)
        self._fallback = np.array(byte_pieces or [self._unknown] * 256)

        self._normaliser = Normaliser(model)
        self._lexicon = _Lexicon(piece_ids)
        self._grammar = _MergeGrammar(model) if model.is_bpe else None
        self._weights = np.where(
            is_normal & (not model.is_bpe), -np.array(model.scores), 0
        )
        self._fallback_weight = self._weights.max() + 10
        if self._grammar:
            self._weights[self._grammar.never_formed] = np.inf
        self._segments = SegmentEncoder(self._shortest_paths)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text, treating nulls as empty strings."""
        data = self._normaliser.apply(texts)
        ids = self._segments.encode(data, self._lexicon.sure_cuts(data.values))
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        is_repeat = np.zeros(len(ids.values) + 1, bool)
        is_repeat[1:-1] = (ids.values[1:] == self._unknown) & (
            ids.values[:-1] == self._unknown
        )
        is_repeat[ids.offsets] = False
        return ids.where(~is_repeat[:-1])

    def _shortest_paths(self, segments: pa.Array) -> Ragged:
        """Run Viterbi search over each segment composed with the lexicon and grammar.

        One survivor path per byte is sufficient: unigram weights do not depend on the previous
        piece, and under BPE every prefix has a unique minimum-weight tokenisation.
        """
        data, offsets = Ragged.of_bytes(segments)
        sizes = np.diff(offsets)
        piece_bytes = self._piece_bytes
        longest_first = np.argsort(-sizes)
        starts = offsets[longest_first]
        negated_sizes = -sizes[longest_first]
        # Total weight and last piece of the best path ending at each byte.
        distance = np.zeros(len(data))
        last_piece = np.zeros(len(data), np.int64)
        state = np.zeros(len(sizes), np.int64)
        batch_steps = sizes[longest_first[_LAST_SEGMENTS:]].max(initial=0)
        for step in range(batch_steps):
            pos = starts[: np.searchsorted(negated_sizes, -step)] + step
            state = self._lexicon.next_state[state[: len(pos)], data[pos]]
            distance[pos] = self._fallback_weight + (distance[pos - 1] if step else 0)
            last_piece[pos] = self._fallback[data[pos]]

            arcs = self._lexicon.arcs.take(state)
            piece = arcs.values
            end = np.repeat(pos, arcs.sizes)
            weight = self._weights[piece]
            inner = np.flatnonzero(piece_bytes[piece] <= step)
            prev_end = end[inner] - piece_bytes[piece[inner]]
            weight[inner] += distance[prev_end]
            if self._grammar:
                weight[
                    inner[~self._grammar.allows(last_piece[prev_end], piece[inner])]
                ] = np.inf
            np.minimum.at(distance, end, weight)
            best_arcs = np.flatnonzero(weight == distance[end])
            # Arcs are ordered shortest first, so on a tie the longest piece is written last.
            last_piece[end[best_arcs]] = piece[best_arcs]
        for segment, resume_state in zip(
            longest_first[:_LAST_SEGMENTS], state, strict=False
        ):
            span = slice(offsets[segment], offsets[segment + 1])
            self._walk_on(
                data[span], distance[span], last_piece[span], batch_steps, resume_state
            )

        on_path = np.zeros(len(data), bool)
        pos, start = offsets[1:] - 1, offsets[:-1]
        while (active := pos >= start).any():
            pos, start = pos[active], start[active]
            on_path[pos] = True
            pos = pos - piece_bytes[last_piece[pos]]
        return Ragged(last_piece.astype(ID_TYPE), offsets).where(on_path)

    def _walk_on(
        self,
        data: np.ndarray,
        distance: np.ndarray,
        last_piece: np.ndarray,
        start: int,
        state: int,
    ) -> None:
        """Resume the Viterbi search for a single segment at byte offset ``start``."""

        @cache
        def get_transition(
            state: int, byte: int
        ) -> tuple[int, list[tuple[int, int, float]]]:
            state = int(self._lexicon.next_state[state, byte])
            pieces = self._lexicon.arcs.take(np.array([state])).values
            columns = (pieces, self._piece_bytes[pieces], self._weights[pieces])
            return state, list(
                zip(*(column.tolist() for column in columns), strict=True)
            )

        @cache
        def is_valid_bigram(*pair: int) -> bool:
            return (
                not self._grammar or self._grammar.allows(*np.array(pair)[:, None])[0]
            )

        for pos, byte in enumerate(data[start:].tolist(), start):
            state, arcs = get_transition(state, byte)
            best_weight = self._fallback_weight + (distance[pos - 1] if pos else 0)
            last_piece[pos] = self._fallback[byte]
            for piece, size, weight in arcs:
                if size <= pos:
                    is_valid = is_valid_bigram(last_piece[pos - size], piece)
                    weight += distance[pos - size] if is_valid else np.inf
                if weight <= best_weight:
                    best_weight, last_piece[pos] = weight, piece
            distance[pos] = best_weight


class PieceDecoder:
    """Decode token ids to text. Each piece has one surface form, so no search is needed."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(
            map(_piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Return the text for each row, mapping out-of-vocabulary ids to the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        unknown_id = self._model.kinds.index(UNKNOWN)
        ids = Ragged(
            np.where(in_vocab, ids.values, unknown_id).astype(np.int64), ids.offsets
        )
        surfaces = Ragged.of_bytes(self._surfaces.take(ids.values))
        row_offsets = surfaces.offsets[ids.offsets]
        starts = row_offsets[:-1] + np.fromiter(
            map(self._prefix_bytes, ids.rows()), np.int64
        )
        # Control pieces emit no bytes, but a multi-byte character cannot span one.
        control_offsets = surfaces.offsets[:-1][surfaces.sizes == 0]
        bounds = np.unique(np.concatenate([row_offsets, starts, control_offsets]))
        chunks = list(
            map(_decode_utf8, Ragged(surfaces.values, bounds).to_binary().to_pylist())
        )
        first, end = np.searchsorted(bounds, [starts, row_offsets[1:]])
        return ["".join(chunks[slice(*span)]) for span in zip(first, end, strict=True)]

    def _prefix_bytes(self, ids: np.ndarray) -> int:
        """Count the leading spaces in a row that were added by the normaliser."""
        num_spaces = 0
        for piece in (
            ids if self._model.dummy_prefix or self._model.squeeze_spaces else ()
        ):
            piece_text = self._model.pieces[piece]
            kind = self._model.kinds[piece]
            num_spaces += kind == NORMAL and piece_text.startswith(SPACE_MARK)
            is_extra_space = self._model.squeeze_spaces and piece_text == SPACE_MARK
            if kind != CONTROL and not is_extra_space:
                break
        return num_spaces


@lru_cache(maxsize=1)
def encoder_of(content: bytes) -> PieceEncoder:
    """Return the encoder for a serialised model, cached per process."""
    return PieceEncoder(parse_model(content))


@lru_cache(maxsize=1)
def decoder_of(content: bytes) -> PieceDecoder:
    """Return the decoder for a serialised model, cached per process."""
    return PieceDecoder(parse_model(content))


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {NORMAL: piece.replace(SPACE_MARK, " "), UNKNOWN: " ⁇ "}.get(kind, "").encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class _Lexicon:
    """Deterministic Aho-Corasick automaton that matches vocabulary pieces."""

    def __init__(self, piece_ids: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        piece_by_state: dict[int, int] = {}
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for surface, piece in piece_ids.items():
            state = 0
            for byte in surface:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            piece_by_state[state] = piece
            for pair in pairwise(surface):
                self._joined[pair] = True

        self.next_state = np.zeros(
            (len(children), 256), np.min_scalar_type(len(children))
        )
        outputs: list[list[int]] = [[] for _ in children]
        queue = deque([(0, 0)])
        while queue:
            state, suffix = queue.popleft()
            self.next_state[state] = self.next_state[suffix]
            outputs[state] = outputs[suffix] + (
                [piece_by_state[state]] if state in piece_by_state else []
            )
            for byte, child in children[state].items():
                queue.append((child, self.next_state[state, byte]))
                self.next_state[state, byte] = child
        self.arcs = Ragged.of_lists(pa.array(outputs, pa.list_(pa.int64())))

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token starts: byte boundaries that no piece can span."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary


class _MergeGrammar:
    """Check which piece bigrams are valid under BPE. Results are computed lazily and cached."""

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        vocab = zip(model.pieces, model.kinds, strict=True)
        ids = {
            piece: piece_id
            for piece_id, (piece, kind) in enumerate(vocab)
            if kind == NORMAL
        }
        costs = {piece: -model.scores[piece_id] for piece, piece_id in ids.items()}
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: cost
            for piece, cost in costs.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = np.array([*sorted(merges), self._size**2])
        self._pair_costs = np.array(
            [merges.get(pair, np.inf) for pair in self._pairs.tolist()]
        )

        # Run BPE on each piece, recording the first part, last part and next merge cost per step.
        max_steps = max(map(len, ids), default=1)
        self._leftmost = np.repeat(np.arange(self._size)[:, None], max_steps, axis=1)
        self._rightmost = self._leftmost.copy()
        self._next_cost = np.full((self._size, max_steps), np.inf)
        self.never_formed = []
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._leftmost[piece_id, step] = ids[parts[0]]
                self._rightmost[piece_id, step] = ids[parts[-1]]
                merge_costs = [
                    costs.get(left + right, np.inf) for left, right in pairwise(parts)
                ]
                cost = self._next_cost[piece_id, step] = min(
                    merge_costs, default=np.inf
                )
                if cost == np.inf:
                    break
                pos = merge_costs.index(cost)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) > 1:
                self.never_formed.append(piece_id)
        self._verdicts = np.full(1 << _BIGRAM_CACHE_BITS, -2)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``(left, right)`` pair of pieces is a valid BPE bigram."""
        pair_keys = left * self._size + right
        slots = mix64(pair_keys.view(np.uint64)) >> np.uint64(64 - _BIGRAM_CACHE_BITS)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        is_valid = np.zeros(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            pair_keys = (
                self._rightmost[left_idx] * self._size + self._leftmost[right_idx]
            )
            pos = np.searchsorted(self._pairs, pair_keys)
            cross_cost = np.where(
                self._pairs[pos] == pair_keys, self._pair_costs[pos], np.inf
            )
            left_cost = self._next_cost[left_idx]
            right_cost = self._next_cost[right_idx]
            # Break ties in merge cost in favour of the leftmost merge.
            merged = (cross_cost < left_cost) & (cross_cost <= right_cost)
            finished = np.minimum(left_cost, right_cost) == np.inf
            is_valid[active[finished & ~merged]] = True
            left_step[active] += left_cost <= right_cost
            right_step[active] += left_cost > right_cost
            active = active[~finished & ~merged]
        return is_valid
