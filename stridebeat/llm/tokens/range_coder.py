"""Adaptive range coder for a block of symbols, using a mixture of order-0, -1 and -2 models.

The block is split into lanes of consecutive symbols. Each lane has its own 64-bit range coder.
All lanes advance in lockstep and update a shared model, so NumPy can process thousands of symbols
per step. Integer-only arithmetic keeps decoding deterministic across machines.
"""

import numpy as np

_LANE_LENGTH = 1024
_WEIGHT_BITS = 8
_MAX_COUNT_BITS = 22
_CONTEXT_BITS = 18
_REFRESH_STEPS = 128
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(2**32)


class _MixtureModel:
    """Adaptive model that mixes symbol frequencies with order-1 and order-2 predictions.

    P(x) = w0 * frequency(x) + w1 * [x == order-1 prediction] + w2 * [x == order-2 prediction]

    Each context table entry stores `4 * prediction + confidence`, with confidence from 0 to 3.
    The weights are the hit rates observed for the same pair of confidences. Weights and
    frequencies are refreshed at increasing intervals; predictions are updated after every symbol.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        if n_symbols >= 2**_MAX_COUNT_BITS:
            raise ValueError(f"a block cannot hold {n_symbols} different ids")
        self._count_bits = min(_MAX_COUNT_BITS, max(14, n_symbols.bit_length() + 4))
        self.total_bits = np.uint64(self._count_bits + _WEIGHT_BITS)
        self._counts = np.ones(n_symbols, np.int64)
        self._outcomes = np.tile([8, 1, 1], (32, 1))
        self._tables = np.zeros(n_symbols, np.int32), np.zeros(
            2**_CONTEXT_BITS, np.int32
        )
        self._contexts = [np.zeros(n_lanes, np.intp)] * 2
        self._previous = np.zeros(n_lanes, np.uint32)
        self._n_steps, self._unlearned = 0, []
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        if self._unlearned:
            symbols, states, hits1, hits2 = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            outcomes = 3 * states + np.maximum(
                hits1.view(np.int8), 2 * hits2.view(np.int8)
            )
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unlearned = []
        self._sizes = _quantise_counts(self._counts, self._count_bits)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._symbol_at = np.repeat(
            np.arange(len(self._sizes), dtype=np.int32), self._sizes
        )
        self._weights = _quantise_counts(self._outcomes, _WEIGHT_BITS).T.copy()
        self._weights[1:] <<= self._count_bits

    def _predict(self) -> None:
        order1, order2 = self._cells = [
            t.take(ctx) for t, ctx in zip(self._tables, self._contexts)
        ]
        self._guess1, self._guess2 = order1 >> 2, order2 >> 2
        self._state = (
            (order1 & 3) << 3 | (order2 & 3) << 1 | (self._guess1 == self._guess2)
        )
        self._scale, self._peak1, self._peak2 = self._weights.take(self._state, axis=1)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return, for each lane, the symbol whose interval contains the target."""
        guess2_first = self._guess2 < self._guess1
        peak1_start = (
            self._starts.take(self._guess1) * self._scale + self._peak2 * guess2_first
        )
        peak2_start = (
            self._starts.take(self._guess2) * self._scale + self._peak1 * ~guess2_first
        )
        peak1_offset = np.minimum(
            np.maximum(targets, peak1_start) - peak1_start, self._peak1
        )
        peak2_offset = np.minimum(
            np.maximum(targets, peak2_start) - peak2_start, self._peak2
        )
        return self._symbol_at.take(
            (targets - peak1_offset - peak2_offset) // self._scale, mode="clip"
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's interval start and size before the update."""
        hits = symbols == self._guess1, symbols == self._guess2
        indexes = symbols.astype(np.intp)
        starts = self._starts.take(indexes) * self._scale
        starts += self._peak1 * (self._guess1 < symbols) + self._peak2 * (
            self._guess2 < symbols
        )
        sizes = self._sizes.take(indexes) * self._scale
        sizes += self._peak1 * hits[0] + self._peak2 * hits[1]

        for table, contexts, cells, is_hit in zip(
            self._tables, self._contexts, self._cells, hits
        ):
            confidence = cells & 3
            after_miss = cells - 1 + (confidence == 0) * ((symbols << 2) - cells + 1)
            table[contexts] = after_miss + is_hit * (
                cells + (confidence < 3) - after_miss
            )
        pair_hashes = (
            self._previous * _GOLDEN_RATIO + symbols.view(np.uint32)
        ) * _GOLDEN_RATIO
        self._contexts = indexes, (pair_hashes >> (32 - _CONTEXT_BITS)).astype(np.intp)
        self._previous = symbols.view(np.uint32)
        self._unlearned.append((symbols, self._state, *hits))
        self._n_steps += 1
        if self._n_steps.bit_count() == 1 or self._n_steps % _REFRESH_STEPS == 0:
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)


def _quantise_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row's counts to integer frequencies of at least 1 that sum to at most 2**bits."""
    budget = 2**bits - counts.shape[-1]
    return (1 + counts * budget // counts.sum(axis=-1, keepdims=True)).astype(np.int32)


def _compute_lane_layout(length: int) -> tuple[int, int]:
    n_lanes = -(-length // _LANE_LENGTH)
    return n_lanes, -(-length // n_lanes)


def encode(symbols: np.ndarray, n_symbols: int) -> bytes:
    """Encode a non-empty array of symbols less than `n_symbols`.

    The output contains each lane's word count, followed by all 32-bit words.
    """
    n_lanes, n_steps = _compute_lane_layout(len(symbols))
    lanes = np.pad(symbols.astype(np.int32), (0, n_lanes * n_steps - len(symbols)))
    model = _MixtureModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    # Store the 32-bit words as uint64 so carry propagation can be deferred until the end.
    words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
    write_pos = np.arange(n_lanes)
    for step_symbols in lanes.reshape(n_lanes, n_steps).T.copy():
        starts, sizes = model.advance(step_symbols)
        unit = width >> model.total_bits
        increment = unit * starts
        low += increment
        width = unit * sizes
        words[write_pos[low < increment] - n_lanes] += np.uint64(1)
        renorm_lanes = np.flatnonzero(width < _WORD)
        words[write_pos[renorm_lanes]] = low[renorm_lanes] >> _WORD_BITS
        write_pos[renorm_lanes] += n_lanes
        low[renorm_lanes] <<= _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[write_pos], words[write_pos + n_lanes] = np.divmod(low, _WORD)

    n_words = write_pos // n_lanes + 2
    words_by_lane = words.reshape(-1, n_lanes)[: n_words.max()].T
    words = words_by_lane[np.arange(n_words.max()) < n_words[:, None]]
    while len(carry_pos := np.flatnonzero(words >= _WORD)):
        words[carry_pos] -= _WORD
        words[carry_pos - 1] += np.uint64(1)
    return n_words.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(encoded: bytes, length: int, n_symbols: int) -> np.ndarray:
    """Decode `length` symbols from the output of `encode`."""
    n_lanes, n_steps = _compute_lane_layout(length)
    n_words = np.frombuffer(encoded, "<u2", n_lanes).astype(np.intp)
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint64)
    read_pos = np.cumsum(n_words) - n_words + 2
    model = _MixtureModel(n_symbols, n_lanes)
    offset = words[read_pos - 2] << _WORD_BITS | words[read_pos - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in decoded:
        unit = width >> model.total_bits
        step_symbols[:] = model.find((offset // unit).astype(np.int32))
        starts, sizes = model.advance(step_symbols)
        offset -= unit * starts
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < _WORD)
        offset[renorm_lanes] = (
            offset[renorm_lanes] << _WORD_BITS | words[read_pos[renorm_lanes]]
        )
        read_pos[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
    return decoded.T.ravel()[:length]
