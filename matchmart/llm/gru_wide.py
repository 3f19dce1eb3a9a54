"""The gated recurrent layer for long passes over many texts, and the optimizer for its large tables.

It computes what ``gru`` does, but keeps the values of each gate together in memory and works
in place, which takes about half the time.
"""

from __future__ import annotations

import numpy as np

from matchmart.llm import gru


def split(values: np.ndarray) -> np.ndarray:
    """The parts for reset gate, update gate and candidate, side by side in the last axis, one after the other."""
    parts = values.reshape(*values.shape[:-1], 3, values.shape[-1] // 3)
    return np.ascontiguousarray(np.moveaxis(parts, -2, 0))


def step(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step for many lanes: (next state, gates, candidate, recurrent part of the candidate).

    ``inputs`` (3, lanes, size) holds what each lane's symbol adds to the reset gate, the update
    gate and the candidate, ``weights`` (3, size, size) what the state adds. A large update
    input keeps the state as it was.
    """
    recurrent = np.matmul(state, weights)
    gates, inner = recurrent[:2], recurrent[2]
    gates += inputs[:2]
    # The sigmoid, in place.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[0] * inner
    candidate += inputs[2]
    np.tanh(candidate, out=candidate)
    following = state - candidate
    following *= gates[1]
    following += candidate
    return following, gates, candidate, inner


def run(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray) -> np.ndarray:
    """States (steps, lanes, size) after each step of ``inputs`` (3, steps, lanes, size)."""
    states = np.empty(inputs.shape[1:], inputs.dtype)
    for place in range(len(states)):
        states[place] = state = step(inputs[:, place], state, weights)[0]
    return states


def run_back(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray, wanted) -> tuple:
    """Forward pass, then gradients by back-propagation through all steps.

    ``wanted`` takes the states and returns the loss's gradient for each of them. Returns
    the states and the gradients of ``inputs``, in their place, and of ``weights``.
    """
    steps, lanes, size = inputs.shape[1:]
    states, gates = np.empty((steps + 1, lanes, size), inputs.dtype), np.empty((2, steps, lanes, size), inputs.dtype)
    candidates, inner = np.empty((2, steps, lanes, size), inputs.dtype)
    states[0] = state
    for place in range(steps):
        states[place + 1], gates[:, place], candidates[place], inner[place] = step(inputs[:, place], states[place], weights)
    outer = wanted(states[1:])
    before, (reset, update) = states[:-1], gates
    # How the gradient of each state passes to the recurrence, and to the candidate's input.
    passed, kept, direct = inputs, 1 - update, candidates**2
    np.subtract(1, direct, out=direct)
    direct *= kept
    np.multiply(direct, reset, out=passed[2])
    np.multiply(passed[2], inner, out=passed[0])
    passed[0] *= np.subtract(1, reset, out=reset)
    np.subtract(before, candidates, out=passed[1])
    passed[1] *= update
    passed[1] *= kept
    back, d_state = np.ascontiguousarray(weights.transpose(0, 2, 1)), np.zeros_like(state)
    for place in range(steps - 1, -1, -1):
        d_state += outer[place]
        own = passed[:, place]
        own *= d_state
        direct[place] *= d_state
        d_state *= update[place]
        for part in np.matmul(own, back):
            d_state += part
    d_weights = np.matmul(before.transpose(0, 2, 1), passed).sum(axis=1)
    passed[2] = direct
    return states[1:], passed, d_weights


class Adagrad(gru.Adagrad):
    """Works in place, on tables of (3, rows, size)."""

    def update(self, name: str, gradient: np.ndarray) -> None:
        """Update an array; ``gradient`` is used up."""
        self.values[name] -= self._step(self.sums[name], gradient)

    def update_rows(self, name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the gradients of equal rows and update those rows only."""
        order = np.argsort(rows.astype(np.int32), kind="stable")
        own, starts = np.unique(rows[order], return_index=True)
        total = sum_stretches(np.moveaxis(gradients, 0, 1)[order].reshape(len(rows), -1), starts)
        sums = self.sums[name].take(own, axis=1)
        self.values[name][:, own] -= self._step(sums, split(total))
        self.sums[name][:, own] = sums

    def _step(self, sums: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Add the squares to ``sums``; the step takes the place of ``gradient``."""
        np.minimum(gradient, 5, out=gradient)
        np.maximum(gradient, -5, out=gradient)
        squares = gradient * gradient
        sums += squares
        gradient *= self.rate
        gradient /= np.sqrt(sums, out=squares)
        return gradient


def sum_stretches(rows: np.ndarray, starts: np.ndarray, short: int = 4) -> np.ndarray:
    """Sum of the rows from each start to the next; short stretches are summed side by side."""
    ends = np.append(starts[1:], len(rows))
    sizes, total, ones = ends - starts, rows.take(starts, axis=0), np.ones(len(rows), rows.dtype)
    for place in range(1, short):
        own = np.flatnonzero((sizes > place) & (sizes <= short))
        total[own] += rows.take(starts[own] + place, axis=0)
    long = np.flatnonzero(sizes > short)
    for own, first, last in zip(long.tolist(), starts[long].tolist(), ends[long].tolist()):
        np.dot(ones[first:last], rows[first:last], out=total[own])
    return total
