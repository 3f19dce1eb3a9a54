"""A gated recurrent layer in numpy, forward and backward, and its optimizer."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step for many lanes: (next state, gates, candidate, recurrent part of the candidate).

    ``inputs`` holds what each lane's symbol adds to the reset gate, the update gate and the
    candidate, side by side. A large update input keeps the state as it was.
    """
    size = state.shape[1]
    recurrent = state @ weights
    gates = sigmoid(inputs[:, : 2 * size] + recurrent[:, : 2 * size])
    inner = recurrent[:, 2 * size :]
    candidate = np.tanh(inputs[:, 2 * size :] + gates[:, :size] * inner)
    return candidate + gates[:, size:] * (state - candidate), gates, candidate, inner


def run(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray) -> np.ndarray:
    """States after each step of ``inputs`` (steps, lanes, 3 x size)."""
    states = np.empty((*inputs.shape[:2], state.shape[1]), inputs.dtype)
    for place, row in enumerate(inputs):
        states[place] = state = step(row, state, weights)[0]
    return states


def run_back(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray, wanted) -> tuple:
    """Forward pass, then gradients by back-propagation through all steps.

    ``wanted`` takes the states and returns the loss's gradient for each of them. Returns
    the states and the gradients of ``inputs`` and ``weights``.
    """
    steps, lanes, size = *inputs.shape[:2], state.shape[1]
    states, gates = np.empty((steps + 1, lanes, size), inputs.dtype), np.empty((steps, lanes, 2 * size), inputs.dtype)
    candidates, inner = np.empty((2, steps, lanes, size), inputs.dtype)
    states[0] = state
    for place, row in enumerate(inputs):
        states[place + 1], gates[place], candidates[place], inner[place] = step(row, states[place], weights)
    outer = wanted(states[1:])
    before, reset, update = states[:-1], gates[..., :size], gates[..., size:]
    # How the gradient of each state passes to the three inputs, and to what the recurrence adds to them.
    passed = np.empty((steps, lanes, 3, size), inputs.dtype)
    passed[:, :, 2] = (1 - update) * (1 - candidates**2)
    passed[:, :, 0] = passed[:, :, 2] * inner * reset * (1 - reset)
    passed[:, :, 1] = (before - candidates) * update * (1 - update)
    recurrent = passed.copy()
    recurrent[:, :, 2] *= reset
    back, after, d_state = np.ascontiguousarray(weights.T), np.empty((steps, lanes, 1, size), inputs.dtype), np.zeros_like(state)
    for place in range(steps - 1, -1, -1):
        after[place, :, 0] = d_after = d_state + outer[place]
        recurrent[place] *= after[place]
        d_state = d_after * update[place] + recurrent[place].reshape(lanes, 3 * size) @ back
    d_weights = before.reshape(-1, size).T @ recurrent.reshape(-1, 3 * size)
    return states[1:], (passed * after).reshape(inputs.shape), d_weights


class Adagrad:
    """Updates named arrays in place; rows of a table may be updated alone."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate = values, rate
        self.sums = {name: np.full_like(value, 1e-6) for name, value in values.items()}

    def update(self, name: str, gradient: np.ndarray) -> None:
        gradient = np.clip(gradient, -5, 5)
        self.sums[name] += gradient**2
        self.values[name] -= self.rate * gradient / np.sqrt(self.sums[name])

    def update_rows(self, name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the gradients of equal rows and update those rows only."""
        order = np.argsort(rows, kind="stable")
        own, starts = np.unique(rows[order], return_index=True)
        total = np.clip(np.add.reduceat(gradients[order], starts), -5, 5)
        self.sums[name][own] += total**2
        self.values[name][own] -= self.rate * total / np.sqrt(self.sums[name][own])
