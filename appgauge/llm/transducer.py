"""A finite-state transducer for byte-pair encoding (BPE) and an incremental UTF-8 decoder for token streams.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every pair of adjacent tokens
(Berglund et al., "Constructing a BPE Tokenization DFA", 2024). A non-deterministic transducer can therefore guess
token boundaries and validate each against the previous token. The deterministic version tracks all candidates at
once and emits a token as soon as they agree on it, with lookahead bounded by the vocabulary. It has far too many
states to precompute, so states and arcs are built lazily as the input reaches them.
"""

from array import array
from collections.abc import Mapping
from math import inf

import numpy as np
import pyarrow as pa

from appgauge.llm.arrays import counts_to_offsets, expand_runs

_START_STATE = 0
# Sentinel appended to each piece. It flushes pending bytes and returns to the start state.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257
# Number of slots (a prime) in the hash table used for vectorised arc lookups.
_HASH_TABLE_SIZE = 4_194_301
# With fewer active pieces than this, a scalar loop is faster than a vectorised step.
_MIN_VECTORISED_BATCH = 32


class Transducer:
    """Encodes pieces of text as token ids, following one arc per byte.

    A state represents the bytes read but not yet emitted. Its backpointers (in `_trails`) give the length of the last
    token in the encoding of each prefix of those bytes. Once the automaton exceeds `most_arcs` arcs, it is reset and
    rebuilt lazily.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = 600_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks, self._most_arcs = ranks, most_arcs
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._reset()

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids for each piece."""
        if len(self._arcs) > self._most_arcs:
            self._reset()
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            pieces.offset : pieces.offset + len(pieces) + 1
        ]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        bounds = counts_to_offsets(np.diff(offsets) + 1)
        path = self._walk(
            np.insert(data.astype(np.int16), offsets[1:] - offsets[0], _END_SYMBOL),
            bounds,
        )

        output_offsets = np.asarray(self._emitted_before)
        counts = output_offsets[path + 1] - output_offsets[path]
        step, position = expand_runs(counts)
        token_ids = np.asarray(self._emitted)[output_offsets[path[step]] + position]
        return pa.ListArray.from_arrays(counts_to_offsets(counts)[bounds], token_ids)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._numbers))

    def _reset(self) -> None:
        self._pending, self._numbers = [b""], {b"": _START_STATE}
        self._trails, self._trail_bounds = array("H"), array("i", [0, 0])
        # An arc label packs the source state and input symbol into one integer. Per-arc arrays are indexed by arc id.
        self._arcs, self._slots = {}, np.zeros(_HASH_TABLE_SIZE, np.int32)
        self._labels, self._targets = array("q"), array("q")
        self._emitted, self._emitted_before = array("i"), array("i", [0])
        self._arc(_START_STATE * _ALPHABET_SIZE + _END_SYMBOL)

    def _walk(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the arc taken for each symbol, advancing all pieces in lockstep, one symbol at a time."""
        path = np.empty(len(symbols), np.int32)
        positions = bounds[:-1]
        ends = bounds[1:]
        states = np.full(len(bounds) - 1, _START_STATE)
        while len(positions) >= _MIN_VECTORISED_BATCH:
            labels = states * _ALPHABET_SIZE + symbols[positions]
            arcs = self._slots[labels % _HASH_TABLE_SIZE]
            miss_idx = np.flatnonzero(np.asarray(self._labels)[arcs] != labels)
            uncached, inverse = np.unique(labels[miss_idx], return_inverse=True)
            self._slots[uncached % _HASH_TABLE_SIZE] = loaded = np.fromiter(
                map(self._arc, uncached.tolist()), np.int32
            )
            arcs[miss_idx] = loaded[inverse]
            path[positions] = arcs
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = np.asarray(self._targets)[arcs[has_next]]
        for start, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist()
        ):
            for position, symbol in enumerate(symbols[start:end].tolist(), start):
                path[position] = arc = self._arc(state * _ALPHABET_SIZE + symbol)
                state = self._targets[arc]
        return path

    def _arc(self, label: int) -> int:
        if label not in self._arcs:
            state, symbol = divmod(label, _ALPHABET_SIZE)
            pending = self._pending[state]
            backpointers = self._trails[slice(*self._trail_bounds[state : state + 2])]
            if symbol == _END_SYMBOL:
                target, emit_length = _START_STATE, len(pending)
            else:
                target, emit_length = self._follow(
                    pending + bytes([symbol]), backpointers
                )
            token_ids = []
            while emit_length:
                end = emit_length
                emit_length = emit_length - backpointers[emit_length - 1]
                token_ids.append(self._ranks[pending[emit_length:end]])
            self._emitted.extend(reversed(token_ids))
            self._emitted_before.append(len(self._emitted))
            self._targets.append(target)
            self._labels.append(label)
            self._arcs[label] = len(self._arcs)
        return self._arcs[label]

    def _follow(self, pending: bytes, backpointers: array) -> tuple[int, int]:
        """Return the state after the last byte of `pending` and the number of leading bytes ready to emit."""
        # Backtrack from each candidate start of the current token to find the last token boundary they all share.
        candidate_starts = [
            start for start in range(len(pending)) if pending[start:] in self._prefixes
        ]
        emit_length = candidate_starts[0]
        for position in candidate_starts:
            while position != emit_length:
                emit_length, position = min(emit_length, position), max(
                    emit_length, position
                )
                position -= backpointers[position - 1]

        remaining = pending[emit_length:]
        if remaining not in self._numbers:
            last_token_start = next(
                start
                for start in candidate_starts
                if self._may_end(pending, backpointers, start)
            )
            self._numbers[remaining] = len(self._pending)
            self._pending.append(remaining)
            self._trails.extend(
                [*backpointers[emit_length:], len(pending) - last_token_start]
            )
            self._trail_bounds.append(len(self._trails))
        return self._numbers[remaining], emit_length

    def _may_end(self, pending: bytes, backpointers: array, start: int) -> bool:
        """Return whether the last token in the encoding of `pending` begins at `start`."""
        if pending[start:] not in self._ranks:
            return False
        pair = (
            (pending[start - backpointers[start - 1] : start], pending[start:])
            if start
            else (pending,)
        )
        return self._merged(b"".join(pair)) == pair

    def _merged(self, data: bytes) -> tuple[bytes, ...]:
        """Apply BPE merges to the bytes of one or two tokens, lowest rank first and leftmost on ties."""
        parts = [data[start : start + 1] for start in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            ]
            if min(ranks) == inf:
                break
            merge_idx = ranks.index(min(ranks))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return tuple(parts)


class Utf8Decoder:
    """Incrementally decodes UTF-8 chunks, handling tokens that end in the middle of a character.

    The state machine tracks the incomplete character: the bytes read so far, the number still needed, and the valid
    range for the next byte. It resynchronises at any byte that starts a character, so only the last three bytes of
    a chunk need to be scanned. Malformed bytes are replaced with U+FFFD.
    """

    # Lead bytes that restrict the second byte, to exclude overlong encodings, surrogates and out-of-range code points.
    _SECOND_BYTES = {
        0xE0: range(0xA0, 0xC0),
        0xED: range(0x80, 0xA0),
        0xF0: range(0x90, 0xC0),
        0xF4: range(0x80, 0x90),
    }
    _LATER_BYTES = range(0x80, 0xC0)

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._unfinished + chunk
        bytes_seen = 0
        bytes_needed = 0
        valid_range = self._LATER_BYTES
        for byte in data[-3:]:
            if bytes_needed and byte in valid_range:
                bytes_seen = bytes_seen + 1
                bytes_needed = bytes_needed - 1
                valid_range = self._LATER_BYTES
            elif 0xC2 <= byte <= 0xF4:
                bytes_seen = 1
                bytes_needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                valid_range = self._SECOND_BYTES.get(byte, self._LATER_BYTES)
            else:
                bytes_needed = 0
        end = len(data) - bytes_seen if bytes_needed else len(data)
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ends with an incomplete character."""
        buffered, self._unfinished = self._unfinished, b""
        return "�" if buffered else ""
