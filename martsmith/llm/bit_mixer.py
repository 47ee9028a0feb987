"""Predict the bits of byte events with logistic context mixing (Mahoney, 2005).

Each predictor looks up the 0 and 1 counts for its hashed context: the last few bytes plus the
preceding bits of the current byte. A gated mixer sums their log-odds, selecting a weight set based
on the counts of the higher-order contexts. An adaptive probability map (APM) refines the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martsmith.llm.recurrent import sigmoid

# (context length in bytes, log2 of the hash table size) for each predictor.
PREDICTORS = ((1, 16), (2, 18), (3, 19), (4, 20), (6, 22))

NUM_CONFIDENCE_LEVELS = 10
NUM_GATES = NUM_CONFIDENCE_LEVELS**2
# For each partial byte, the APM has a knot at every integer log-odds up to this magnitude.
MAX_LOG_ODDS = 12
NUM_KNOTS = 2 * MAX_LOG_ODDS + 2

MIXER_RATE, REFINER_RATE = 1.2, 4.0
# Pseudocount that damps early updates, as if each parameter had already seen this many bits.
PRIOR_EXPERIENCE = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIT_SHIFTS = np.arange(7, -1, -1)
_PRIOR = np.float32(0.3)

Predictors = tuple[tuple[int, int], ...]


def count_table_slots(predictors: Predictors) -> int:
    """Count the slots across all hash tables. Each slot stores counts of 0 and 1 bits."""
    return sum(1 << hash_bits for _, hash_bits in predictors)


def hash_keys(keys: np.ndarray, hash_bits: int) -> np.ndarray:
    """Hash each 64-bit key to ``hash_bits`` bits."""
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - hash_bits)).view(np.int64)


class BitContexts(NamedTuple):
    """The value, preceding partial byte and hash table slots of each bit in a batch of events."""

    values: np.ndarray
    partial: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray, predictors: Predictors) -> BitContexts:
        prefixes = (events[:, None] & 255 | 256) >> _BIT_SHIFTS
        partial = prefixes >> 1
        slots = []
        table_offset = 0
        for context_length, hash_bits in predictors:
            context = events & ((256 << 8 * context_length) - 256)
            slots.append(
                table_offset + hash_keys(context[:, None] | partial, hash_bits).ravel()
            )
            table_offset += 1 << hash_bits
        return cls((prefixes & 1).ravel(), partial.ravel(), np.stack(slots))


class Mixer:
    """Gated logistic mixer whose weights and APM corrections are views of ``parameters``."""

    def __init__(self, predictors: Predictors, parameters: np.ndarray | None = None):
        num_inputs = len(predictors)
        if parameters is None:
            parameters = np.concatenate(
                [
                    np.full(num_inputs * NUM_GATES, 1 / num_inputs),
                    np.zeros(256 * NUM_KNOTS),
                ]
            )
        self.parameters = parameters.astype(np.float32)
        self.experience = np.zeros(len(parameters))
        self._split = num_inputs * NUM_GATES

    def costs(self, counts: np.ndarray, bits: BitContexts) -> np.ndarray:
        """Return the negative log-likelihood of each event, in bits."""
        logits = self._predict(counts.take(bits.slots, axis=0), bits.partial).refined
        error_logits = np.where(bits.values, -logits, logits)
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.reshape(-1, 8).sum(axis=1) / np.float32(np.log(2))

    def learn(
        self, counts: np.ndarray, bits: BitContexts, frequencies: np.ndarray
    ) -> None:
        """Take one gradient step on a batch of events, weighted by their ``frequencies``.

        ``counts`` includes these events, so one occurrence of each is subtracted (leave-one-out).
        """
        one_hot = np.eye(2, dtype=np.float32)[bits.values]
        prediction = self._predict(
            counts.take(bits.slots, axis=0) - one_hot, bits.partial
        )
        frequencies = np.repeat(frequencies, 8).astype(np.float64)

        indices = (
            prediction.gates + NUM_GATES * np.arange(len(prediction.inputs))[:, None]
        )
        gradients = prediction.inputs * (bits.values - sigmoid(prediction.mixed))
        self._nudge(
            indices, np.broadcast_to(frequencies, indices.shape), MIXER_RATE * gradients
        )

        indices = self._split + np.stack([prediction.knots, prediction.knots + 1])
        knot_weights = frequencies * np.stack(
            [1 - prediction.beyond_knot, prediction.beyond_knot]
        )
        self._nudge(
            indices,
            knot_weights,
            REFINER_RATE * (bits.values - sigmoid(prediction.refined)),
        )

    def _predict(self, counts: np.ndarray, partial: np.ndarray) -> _Prediction:
        # A context can't occur more often than its suffix; any excess comes from hash collisions.
        for i in range(1, len(counts)):
            np.minimum(counts[i], counts[i - 1], out=counts[i])
        inputs = np.log((counts[..., 1] + _PRIOR) / (counts[..., 0] + _PRIOR))
        confidence = np.log(1 + 2 * (counts[-2:, :, 0] + counts[-2:, :, 1]))
        second_longest_level, longest_level = np.minimum(
            confidence, NUM_CONFIDENCE_LEVELS - 1
        ).astype(np.intp)
        gates = second_longest_level * NUM_CONFIDENCE_LEVELS + longest_level

        weights, corrections = np.split(self.parameters, [self._split])
        mixed = (inputs * weights.reshape(-1, NUM_GATES).take(gates, axis=1)).sum(
            axis=0
        )
        position = np.clip(mixed, -MAX_LOG_ODDS, MAX_LOG_ODDS) + MAX_LOG_ODDS
        lower_knot = np.floor(position)
        knots = partial * NUM_KNOTS + lower_knot.astype(np.intp)
        fraction = position - lower_knot
        refined = (
            mixed
            + corrections[knots] * (1 - fraction)
            + corrections[knots + 1] * fraction
        )
        return _Prediction(inputs, gates, mixed, knots, fraction, refined)

    def _nudge(
        self, indices: np.ndarray, sample_weights: np.ndarray, steps: np.ndarray
    ) -> None:
        """Update each parameter by its weighted mean step, damped as observations accumulate."""
        size = len(self.parameters)
        weight_sums = np.bincount(indices.ravel(), sample_weights.ravel(), size)
        self.experience += weight_sums
        damping = np.sqrt(
            (weight_sums + PRIOR_EXPERIENCE) * (self.experience + PRIOR_EXPERIENCE)
        )
        self.parameters += (
            np.bincount(indices.ravel(), (sample_weights * steps).ravel(), size)
            / damping
        )


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray
