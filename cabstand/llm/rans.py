"""Static interleaved range asymmetric numeral system (rANS) coding (Duda 2013, Giesen 2014).

Symbol i of a block belongs to lane i mod the number of lanes. All lanes share one stream of 32-bit
words and advance in lockstep, so each step can be vectorised with NumPy.
"""

import numpy as np

PRECISION_BITS = 20

_STATE_LOWER_BOUND = np.uint64(1 << 31)
_PRECISION = np.uint64(PRECISION_BITS)
_WORD_BITS = np.uint64(32)
# Each lane stores an 8-byte final state. This keeps that overhead below 0.13 bits per symbol.
_SYMBOLS_PER_LANE = 512


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that are each at least 1 and sum to 2 ** PRECISION_BITS."""
    remaining_slots = (1 << PRECISION_BITS) - len(counts)
    if remaining_slots < 0:
        raise ValueError(
            f"{len(counts)} symbols do not fit a {PRECISION_BITS}-bit table"
        )
    cumulative = np.cumsum(counts)
    return 1 + np.diff(
        np.rint(cumulative / cumulative[-1:] * remaining_slots).astype(np.int64),
        prepend=0,
    )


class RansCoder:
    """Block encoder and decoder for a fixed table of ascending `symbols` and their `frequencies`."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self._frequency = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self._frequency[symbols] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol_at = np.repeat(symbols.astype(np.uint32), frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block into its final lane states, where decoding starts, and its word stream."""
        num_lanes = max(1, -(-len(symbols) // _SYMBOLS_PER_LANE))
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self._frequency[batch]
            renorm_lanes = np.flatnonzero(
                state >> np.uint64(63 - PRECISION_BITS) >= frequency
            )
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << _PRECISION) + remainder + self._first_slot[batch]
        return states.astype("<u8").tobytes(), np.concatenate(words[::-1]).tobytes()

    def decode(self, final_states: bytes, stream: bytes, count: int) -> np.ndarray:
        """Decode a block of `count` symbols. Raise ValueError if its stream is inconsistent."""
        states = np.frombuffer(final_states, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        symbols, words_read = np.empty(count, "<u4"), 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & np.uint64((1 << PRECISION_BITS) - 1)
            batch = self._symbol_at[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(batch)] = batch
            state[:] = (
                self._frequency[batch] * (state >> _PRECISION)
                + slot
                - self._first_slot[batch]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise ValueError("the block is damaged: its stream ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "the block is damaged: its lanes do not return to their first state"
            )
        return symbols
