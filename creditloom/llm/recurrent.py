"""A bidirectional gated recurrent network with attention pooling, and its gradients, in NumPy.

Inputs have the shape (step, feature, window). Both directions advance together, as one array axis.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(features: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random weights for ``hidden`` units in each direction. Gates are stacked as reset, update, candidate."""
    weights = {
        "input": rng.normal(0, features**-0.5, (2, 3 * hidden, features)),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
        "gate_bias": np.zeros((2, 3 * hidden, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden),
        "output": rng.normal(0, 0.1, 2 * hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass(NamedTuple):
    """The ``logits`` of a batch of windows, and what the backward pass needs."""

    logits: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run windows through the network. ``present`` (step, window) is false where a window is padded."""
    (length, _, windows), hidden = inputs.shape, weights["recurrent"].shape[2]
    state = np.zeros((2, hidden, windows), inputs.dtype)
    steps = []
    states = np.empty((length, 2 * hidden, windows), inputs.dtype)
    for step in range(length):
        positions = [step, length - 1 - step]
        current = inputs[positions]
        is_open = present[positions, None].astype(inputs.dtype)
        from_input = weights["input"] @ current + weights["gate_bias"]
        from_state = weights["recurrent"] @ state
        gates = sigmoid(from_input[:, : 2 * hidden] + from_state[:, : 2 * hidden])
        reset = gates[:, :hidden]
        update = gates[:, hidden:] * is_open
        recalled = from_state[:, 2 * hidden :]
        candidate = np.tanh(from_input[:, 2 * hidden :] + reset * recalled)
        if remember:
            steps.append((current, state, reset, update, recalled, candidate))
        state = state + update * (candidate - state)
        states[positions[0], :hidden], states[positions[1], hidden:] = state

    energies = np.where(present, weights["attention"] @ states, -1e30)
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, states, attention, steps)


def backward(
    weights: Weights, remembered: ForwardPass, by_logit: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """The gradients of a loss by weight and by input, from its gradient ``by_logit``."""
    _, states, attention, steps = remembered
    length = len(steps)
    hidden = weights["recurrent"].shape[2]
    votes = weights["output"] @ states
    by_vote = attention * by_logit
    by_energy = by_vote * (votes - (attention * votes).sum(axis=0))
    by_states = (
        weights["output"][:, None] * by_vote[:, None]
        + weights["attention"][:, None] * by_energy[:, None]
    )

    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["output"] += np.einsum("shw,sw->h", states, by_vote)
    gradients["attention"] += np.einsum("shw,sw->h", states, by_energy)
    gradients["output_bias"] += by_logit.sum()
    by_inputs = np.zeros((length, *steps[0][0].shape[1:]), states.dtype)
    by_state = 0
    for step in reversed(range(length)):
        current, earlier, reset, update, recalled, candidate = steps[step]
        by_state = by_state + np.stack(
            [by_states[step, :hidden], by_states[length - 1 - step, hidden:]]
        )
        by_candidate = by_state * update * (1 - candidate**2)
        by_reset = by_candidate * recalled * reset * (1 - reset)
        by_update = by_state * (candidate - earlier) * update * (1 - update)
        via_input = np.concatenate([by_reset, by_update, by_candidate], axis=1)
        via_state = np.concatenate([by_reset, by_update, by_candidate * reset], axis=1)

        gradients["input"] += via_input @ current.swapaxes(1, 2)
        gradients["recurrent"] += via_state @ earlier.swapaxes(1, 2)
        gradients["gate_bias"] += via_input.sum(axis=2, keepdims=True)
        by_current = weights["input"].swapaxes(1, 2) @ via_input
        by_inputs[step] += by_current[0]
        by_inputs[length - 1 - step] += by_current[1]
        by_state = (
            by_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ via_state
        )
    return gradients, by_inputs


class Adam:
    """Updates ``weights`` in place, with steps scaled by running moments of the gradients."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            spread = np.sqrt(square / (1 - 0.999**self._steps)) + 1e-6
            self._weights[name] -= self._rate * mean / (1 - 0.9**self._steps) / spread
