"""A small bidirectional LSTM that gives every element of a sequence a probability.

Sequences come end to end in one matrix, with offsets. They are run time step by time step, longest
first, so a step is one matrix product and no sequence is padded.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from maltlake.llm.additive_model import sigmoid
from maltlake.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """How a labeller is trained: Adam with a falling learning rate, on random batches."""

    hidden_units: int = 24
    steps: int = 600
    batch_sequences: int = 24
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SequenceLabeller:
    """Weights whose first axis is the direction. Gates are in, forget, out and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, features: int, units: int, random: np.random.Generator
    ) -> SequenceLabeller:
        def noise(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, rows**-0.5, (2, rows, columns)).astype(np.float32)

        bias = np.zeros((2, 1, 4 * units), np.float32)
        return cls(
            noise(features, 4 * units), noise(units, 4 * units), bias, noise(units, 1)
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.bias, self.output

    def probabilities(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, given the whole of its sequence."""
        return sigmoid(_BidirectionalPass(self, rows, offsets).log_odds)

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the gradient of the mean cross entropy for each of the ``weights``."""
        forward = _BidirectionalPass(self, rows, offsets)
        return forward.backward((sigmoid(forward.log_odds) - labels) / len(labels))


def train_labeller(
    rows: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> SequenceLabeller:
    """Fit a labeller to sequences with a label of 0 or 1 for each row."""
    random = np.random.default_rng(training.seed)
    model = SequenceLabeller.untrained(rows.shape[1], training.hidden_units, random)
    means, squares = (
        [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        chosen = random.integers(len(offsets) - 1, size=training.batch_sequences)
        sizes = np.diff(offsets)[chosen]
        batch = concat_ranges(offsets[chosen], sizes)
        gradients = model.gradients(rows[batch], sizes_to_offsets(sizes), labels[batch])
        rate = training.learning_rate * (1 - (step - 1) / training.steps)
        rate *= (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for weight, gradient, mean, square in zip(
            model.weights, gradients, means, squares
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            square += (1 - _SCALE_MOMENTUM) * (gradient**2 - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return model


class _BidirectionalPass:
    """One run over some sequences in both directions, with the states that learning needs."""

    def __init__(
        self, model: SequenceLabeller, rows: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes, kind="stable")
        running = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        step_offsets = sizes_to_offsets(running)
        times = offsets_to_parent_indices(step_offsets)
        sequences = longest_first[np.arange(len(times)) - step_offsets[times]]
        self._order = np.stack(
            [offsets[sequences] + times, offsets[sequences + 1] - 1 - times]
        )
        self._steps = [slice(*step) for step in pairwise(step_offsets.tolist())]
        self._model, self._rows = model, rows[self._order]

        self._gates = self._rows @ model.inputs + model.bias
        units = model.recurrent.shape[1]
        states = np.zeros((4, 2, len(rows), units), self._gates.dtype)
        self._hidden, self._cells, self._hidden_before, self._cells_before = states
        hidden = cells = np.zeros((2, len(sizes), units), self._gates.dtype)
        for step in self._steps:
            hidden = hidden[:, : step.stop - step.start]
            cells = cells[:, : step.stop - step.start]
            self._hidden_before[:, step], self._cells_before[:, step] = hidden, cells
            gates = self._gates[:, step]
            gates += hidden @ model.recurrent
            gates[..., :-units] = sigmoid(gates[..., :-units])
            gates[..., -units:] = np.tanh(gates[..., -units:])
            write, keep, read, candidate = _split_gates(gates)
            self._cells[:, step] = cells = keep * cells + write * candidate
            self._hidden[:, step] = hidden = read * np.tanh(cells)

        votes = (self._hidden @ model.output).ravel()
        self.log_odds = np.bincount(self._order.ravel(), votes, len(rows))

    def backward(self, errors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Carry the gradient of each row's log odds back through time to the weights."""
        model = self._model
        errors = errors[self._order, None].astype(self._gates.dtype)
        to_hidden = errors * model.output.mT
        to_cells = np.zeros_like(self._cells)
        write, keep, read, candidate = _split_gates(self._gates)
        squashed = np.tanh(self._cells)
        through_read = read * (1 - squashed**2)
        slopes = (
            candidate * write * (1 - write),
            self._cells_before * keep * (1 - keep),
            squashed * read * (1 - read),
            write * (1 - candidate**2),
        )
        to_gates = np.concatenate(slopes, axis=-1)
        for step, earlier in zip(self._steps[::-1], [*self._steps[-2::-1], None]):
            hidden = to_hidden[:, step]
            cells = to_cells[:, step] + hidden * through_read[:, step]
            to_gates[:, step] *= np.concatenate([cells, cells, hidden, cells], axis=-1)
            if earlier:
                same_sequences = slice(
                    earlier.start, earlier.start + step.stop - step.start
                )
                to_hidden[:, same_sequences] += to_gates[:, step] @ model.recurrent.mT
                to_cells[:, same_sequences] = cells * keep[:, step]
        return (
            self._rows.mT @ to_gates,
            self._hidden_before.mT @ to_gates,
            to_gates.sum(axis=1, keepdims=True),
            self._hidden.mT @ errors,
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    units = gates.shape[-1] // 4
    return [gates[..., first : first + units] for first in range(0, 4 * units, units)]
