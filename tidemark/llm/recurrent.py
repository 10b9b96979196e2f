"""A bidirectional gated recurrent network in numpy, trained by backpropagation through time.

Arrays hold one column per sequence, so that a step of all sequences is a few matrix operations.
Inputs arrive as pre-activations of the three gates (reset, update, candidate) for each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import numpy as np


class Steps(Protocol):
    """Pre-activations by step: ``steps[t]`` has shape (3 * units, sequences)."""

    def __len__(self) -> int: ...

    def __getitem__(self, t: int) -> np.ndarray: ...


class Lookup:
    """Steps that look symbols up in a table of shape (3 * units, symbols)."""

    def __init__(self, table: np.ndarray, symbols: np.ndarray) -> None:
        self.table, self.symbols = table, symbols

    def __len__(self) -> int:
        return len(self.symbols)

    def __getitem__(self, t: int) -> np.ndarray:
        return self.table.take(self.symbols[t], axis=1, mode="clip")


def run(steps: Steps, weights: np.ndarray, live: np.ndarray, backwards: bool, trace: list | None = None) -> np.ndarray:
    """States of shape (steps, units, sequences); ``trace`` collects what ``run_back`` needs.

    ``live`` (steps, sequences) is 0 where a sequence has no symbol; the state is zero there.
    """
    units = weights.shape[1]
    full = live.all(axis=1)
    state = np.zeros((units, live.shape[1]), dtype=np.float32)
    states = np.empty((len(steps), *state.shape), dtype=np.float32)
    for t in range(len(steps))[:: -1 if backwards else 1]:
        inputs, own = steps[t], weights @ state
        gates = inputs[: 2 * units] + own[: 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5  # the logistic function of the sum
        reset, update = gates[:units], gates[units:]
        candidate = reset * own[2 * units :]
        candidate += inputs[2 * units :]
        np.tanh(candidate, out=candidate)
        new = states[t]
        np.subtract(state, candidate, out=new)
        new *= update
        new += candidate
        if not full[t]:
            new *= live[t]
        if trace is not None:
            trace.append((t, state, reset, update, candidate, own[2 * units :]))
        state = new
    return states


def run_back(trace: list, weights: np.ndarray, live: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs (steps, 3 * units, sequences) and of the weights."""
    units = weights.shape[1]
    inputs = np.empty((len(errors), 3 * units, errors.shape[2]), dtype=np.float32)
    gradient = np.zeros_like(weights)
    later = np.zeros(errors.shape[1:], dtype=np.float32)
    for t, state, reset, update, candidate, own in reversed(trace):
        error = (errors[t] + later) * live[t]
        at_candidate = error * (1 - update) * (1 - candidate * candidate)
        at_update = error * (state - candidate) * update * (1 - update)
        at_reset = at_candidate * own * reset * (1 - reset)
        recurrent = np.concatenate([at_reset, at_update, at_candidate * reset])
        gradient += recurrent @ state.T
        later = error * update + weights.T @ recurrent
        inputs[t] = np.concatenate([at_reset, at_update, at_candidate])
    return inputs, gradient


def starting_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class Adam:
    """Adaptive moment estimation for a list of arrays, updated in place."""

    def __init__(self, arrays: Sequence[np.ndarray], rate: float) -> None:
        self.arrays, self.rate, self.count = arrays, rate, 0
        self.means = [np.zeros_like(a) for a in arrays]
        self.squares = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: Sequence[np.ndarray], most: float = 5.0) -> None:
        """Gradients longer than ``most`` together are scaled down to it."""
        self.count += 1
        length = float(np.sqrt(sum(float((g * g).sum()) for g in gradients)))
        scale = min(1.0, most / (length + 1e-12))
        rate = self.rate * np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for array, mean, square, g in zip(self.arrays, self.means, self.squares, gradients, strict=True):
            g = g * scale
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            array -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
