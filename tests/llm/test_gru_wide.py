"""The layer for long passes agrees with the plain one."""

from __future__ import annotations

import numpy as np

from matchmart.llm import gru, gru_wide
from matchmart.llm.language_model import CorpusCounts, LanguageModel, RARE


def test_states_and_gradients_are_those_of_the_plain_layer():
    rng = np.random.default_rng(0)
    inputs, weights, state, pull = (rng.normal(0, 0.5, shape) for shape in ((7, 5, 12), (4, 12), (5, 4), (7, 5, 4)))
    wide = gru_wide.split(inputs), gru_wide.split(weights), state
    assert np.allclose(gru_wide.run(*wide), gru.run(inputs, weights, state))
    states, d_inputs, d_weights = gru.run_back(inputs, weights, state, lambda _: pull)
    found = gru_wide.run_back(*wide, lambda _: pull)
    assert all(map(np.allclose, found, (states, gru_wide.split(d_inputs), gru_wide.split(d_weights))))


def test_rows_that_occur_often_and_seldom_are_summed():
    rng = np.random.default_rng(1)
    rows, gradients = np.minimum(rng.zipf(1.5, 500), 99), rng.normal(size=(500, 6))
    plain, wide = gru.Adagrad({"table": np.ones((100, 6))}, 0.1), gru_wide.Adagrad({"table": np.ones((3, 100, 2))}, 0.1)
    for _ in range(2):
        plain.update_rows("table", rows, gradients)
        wide.update_rows("table", rows, gru_wide.split(gradients))
    assert np.allclose(gru_wide.split(plain.values["table"]), wide.values["table"])


def test_texts_that_have_ended_take_no_further_work(monkeypatch):
    lanes, run_back = [], gru_wide.run_back
    monkeypatch.setattr(gru_wide, "run_back", lambda inputs, *rest: lanes.append(inputs.shape[2]) or run_back(inputs, *rest))
    model = LanguageModel(CorpusCounts(3, 2, {b"": 0, b"red": 1}, np.array([2, 1]), np.full(RARE, 0.5)))
    model.learn([np.ones(size, int) for size in (5, 100, 40, 5)])
    assert lanes == [4, 2, 1, 1]
