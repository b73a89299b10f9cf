"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are sequences of equal length, step by step: arrays of shape
(steps, sequences, inputs).  The network gives one score from 0 to 1 for each
sequence.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial(inputs: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights: per direction those of the reset, update and candidate gates side by side."""
    weights = {}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = rng.normal(0, inputs ** -0.5, (inputs, 3 * HIDDEN))
        weights[f"{way}_state"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN))
        weights[f"{way}_bias"] = np.zeros(3 * HIDDEN)
    weights["attention"] = rng.normal(0, 0.1, 2 * HIDDEN)
    weights["output"] = rng.normal(0, 0.1, 2 * HIDDEN)
    weights["output_bias"] = np.zeros(1)
    return {k: w.astype(np.float32) for k, w in weights.items()}


def _run(gates_in: Iterable[np.ndarray], state_weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step; ``gates_in`` has the gates' inputs step by step, (sequences, 3 * HIDDEN)."""
    h, states = np.float32(0), []
    for x in gates_in:
        if not states:
            h = np.zeros((len(x), HIDDEN), x.dtype)
        u = h @ state_weights
        gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((h, u, reset, update, new))
        h = new + update * (h - new)
        states.append(h)
    return np.stack(states)


def _pool(states: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = states @ w["attention"]
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return weight, pooled, sigmoid(pooled @ w["output"] + w["output_bias"])


def score(inputs: np.ndarray, index: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Scores of sequences that share inputs: step t of sequence s has row ``index[t, s]`` of ``inputs``."""
    ahead, back = (inputs @ w[f"{way}_in"] + w[f"{way}_bias"] for way in ("ahead", "back"))
    states = np.concatenate([_run((ahead[k] for k in index), w["ahead_state"]),
                             _run((back[k] for k in index[::-1]), w["back_state"])[::-1]], axis=2)
    return _pool(states, w)[2]


def gradients(x: np.ndarray, wanted: np.ndarray, w: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross entropy and its gradient by backpropagation through time."""
    traces, states = {"ahead": [], "back": []}, []
    for way, order in (("ahead", 1), ("back", -1)):
        gates = x[::order] @ w[f"{way}_in"] + w[f"{way}_bias"]
        states.append(_run(gates, w[f"{way}_state"], traces[way])[::order])
    states = np.concatenate(states, axis=2)
    weight, pooled, out = _pool(states, w)
    clipped = np.clip(out, 1e-7, 1 - 1e-7)
    loss = float(-np.mean(wanted * np.log(clipped) + (1 - wanted) * np.log(1 - clipped)))

    d_out = ((out - wanted) / len(wanted)).astype(x.dtype)
    grads = {"output": pooled.T @ d_out, "output_bias": d_out.sum(keepdims=True)}
    d_pooled = d_out[:, None] * w["output"]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_logit = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attention"] = np.einsum("tn,tnh->h", d_logit, states)
    d_states = weight[:, :, None] * d_pooled + d_logit[:, :, None] * w["attention"]

    for way, order, part in (("ahead", 1, slice(0, HIDDEN)), ("back", -1, slice(HIDDEN, None))):
        d_steps, inputs, state_w = d_states[::order, :, part], x[::order], w[f"{way}_state"]
        d_h = np.zeros_like(d_steps[0])
        d_in, d_state, d_bias = (np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "state", "bias"))
        for t in range(len(x) - 1, -1, -1):
            h, u, reset, update, new = traces[way][t]
            d_h = d_h + d_steps[t]
            d_new = d_h * (1 - update) * (1 - new ** 2)
            d_reset = d_new * u[:, 2 * HIDDEN:] * reset * (1 - reset)
            d_update = d_h * (h - new) * update * (1 - update)
            d_gates = np.concatenate([d_reset, d_update, d_new], axis=1)
            d_u = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
            d_in += inputs[t].T @ d_gates
            d_bias += d_gates.sum(axis=0)
            d_state += h.T @ d_u
            d_h = d_h * update + d_u @ state_w.T
        grads |= {f"{way}_in": d_in, f"{way}_state": d_state, f"{way}_bias": d_bias}
    return loss, grads


def train(x: np.ndarray, wanted: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network with Adam on random batches."""
    rng = np.random.default_rng(seed)
    w = initial(x.shape[2], rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(x.shape[1], size=batch)
        _, grads = gradients(x[:, chosen], wanted[chosen], w)
        for k, grad in grads.items():
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.01 * (grad ** 2 - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return w
