"""A bidirectional gated recurrent network with attention pooling: one logit for each window of word vectors.

Arrays are laid out as (step, direction, feature, window), so that a step works on long contiguous rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.training import Weights, sigmoid, softmax

_ATTENTION_MASK_VALUE = -1e9


def init_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    """Per direction, the rows of the update gate, the reset gate and the candidate state, in that order."""

    def scaled(*shape: int) -> np.ndarray:
        return random.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": scaled(2, 3 * hidden, inputs),
        "recurrent": scaled(2, 3 * hidden, hidden) / 2,
        "bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": scaled(2 * hidden),
        "output": scaled(2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class ForwardPass:
    """The ``logits`` of some windows, and what ``backward`` needs to know about how they came about."""

    logits: np.ndarray
    attention: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, training: bool = False
) -> ForwardPass:
    """Run over ``inputs`` of shape (step, window, feature). Steps that are not ``present`` get no attention."""
    length, windows, _ = inputs.shape
    hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden, windows), inputs.dtype)
    states = np.empty((length, 2 * hidden, windows), inputs.dtype)
    steps = []
    for step in range(length):
        read = inputs[[step, -1 - step]]
        fed = weights["input"] @ read.swapaxes(1, 2) + weights["bias"]
        recalled = weights["recurrent"] @ state
        gates = sigmoid(fed[:, :-hidden] + recalled[:, :-hidden])
        update = gates[:, :hidden]
        reset = gates[:, hidden:]
        candidate = np.tanh(fed[:, -hidden:] + reset * recalled[:, -hidden:])
        if training:
            steps.append((read, state, update, reset, candidate, recalled[:, -hidden:]))
        state = state + update * (candidate - state)
        states[step, :hidden], states[-1 - step, hidden:] = state
    attention = softmax(
        np.where(present, weights["attention"] @ states, _ATTENTION_MASK_VALUE), axis=0
    )
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, attention, states, steps)


def backward(
    weights: Weights, done: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """The gradients of the weights and of the inputs, by backpropagation through time."""
    length, width, windows = done.states.shape
    d_values = done.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ done.states - done.logits + weights["output_bias"]
    )
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "attention": np.einsum("sfw,sw->f", done.states, d_scores),
        "output": np.einsum("sfw,sw->f", done.states, d_values),
        "output_bias": d_logits.sum(keepdims=True),
    }

    d_inputs = np.zeros((length, windows, weights["input"].shape[2]), done.states.dtype)
    d_state = 0
    for step in reversed(range(length)):
        read, before, update, reset, candidate, recalled = done.steps[step]
        d_state = d_state + np.stack(
            [d_states[step, : width // 2], d_states[-1 - step, width // 2 :]]
        )
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_gates = [
            d_state * (candidate - before) * update * (1 - update),
            d_candidate * recalled * reset * (1 - reset),
        ]
        d_fed = np.concatenate([*d_gates, d_candidate], axis=1)
        d_recalled = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_fed @ read
        gradients["recurrent"] += d_recalled @ before.swapaxes(1, 2)
        gradients["bias"] += d_fed.sum(axis=2, keepdims=True)
        d_read = d_fed.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_read[0]
        d_inputs[-1 - step] += d_read[1]
        d_state = (
            d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_recalled
        )
    return gradients, d_inputs
