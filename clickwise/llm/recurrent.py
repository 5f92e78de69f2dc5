"""A small two-way gated recurrent network with attention pooling, in numpy.

It scores windows of words. A window is a row of word numbers; word number ``V`` (one past
the table of word vectors) stands for a missing word. All windows of a batch move through
the words together, so the work is a few matrix products per word position.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(inputs: int, hidden: int, seed: int = 7) -> Params:
    draw = np.random.default_rng(seed)
    size = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    zero = lambda *shape: np.zeros(shape, np.float32)
    one_way = lambda d: {f"w{d}": size(inputs, 3 * hidden), f"b{d}": zero(3 * hidden), f"u{d}": size(hidden, 3 * hidden)}
    return one_way("f") | one_way("b") | {"wa": size(2 * hidden, hidden), "va": size(hidden), "wo": size(2 * hidden), "bo": zero(1)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def _gates(vectors: np.ndarray, p: Params, d: str) -> np.ndarray:
    """What each word adds to the gates; a missing word keeps the state as it is."""
    hidden = p["u" + d].shape[0]
    missing = np.zeros((1, 3 * hidden), np.float32)
    missing[0, :hidden] = 30
    return np.concatenate([vectors @ p["w" + d] + p["b" + d], missing])


def _one_way(gates: np.ndarray, windows: np.ndarray, u: np.ndarray, steps, trace: list | None) -> np.ndarray:
    hidden = u.shape[0]
    h = np.zeros((len(windows), hidden), np.float32)
    states = np.empty((windows.shape[1], len(windows), hidden), np.float32)
    for t in steps:
        own, past = gates[windows[:, t]], h @ u
        zr = _sigmoid(own[:, : 2 * hidden] + past[:, : 2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        new = np.tanh(own[:, 2 * hidden :] + r * past[:, 2 * hidden :])
        if trace is not None:
            trace.append((t, h, z, r, new, past[:, 2 * hidden :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def forward(p: Params, vectors: np.ndarray, windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """The log-odds of each window."""
    steps = range(windows.shape[1])
    keep = {"f": [], "b": []} if trace is not None else {"f": None, "b": None}
    states = np.concatenate(
        [_one_way(_gates(vectors, p, d), windows, p["u" + d], order, keep[d]) for d, order in (("f", steps), ("b", reversed(steps)))], 2
    )
    seen = np.tanh(states @ p["wa"])
    focus = seen @ p["va"] - 30 * (windows.T == len(vectors))
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = np.einsum("tn,tnh->nh", focus, states)
    if trace is not None:
        trace.update(keep, states=states, seen=seen, focus=focus, pooled=pooled)
    return pooled @ p["wo"] + p["bo"]


def backward(p: Params, vectors: np.ndarray, windows: np.ndarray, trace: dict, d_out: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the parameters and of the word vectors, from those of the log-odds."""
    hidden, states, seen, focus = p["uf"].shape[0], trace["states"], trace["seen"], trace["focus"]
    g = {"wo": trace["pooled"].T @ d_out, "bo": d_out.sum(keepdims=True)}
    d_pooled = d_out[:, None] * p["wo"]
    d_states = focus[:, :, None] * d_pooled
    d_focus = np.einsum("tnh,nh->tn", states, d_pooled)
    d_focus = focus * (d_focus - (focus * d_focus).sum(0))
    g["va"] = np.einsum("tn,tnk->k", d_focus, seen)
    d_seen = d_focus[:, :, None] * p["va"] * (1 - seen**2)
    g["wa"] = np.einsum("tnh,tnk->hk", states, d_seen)
    d_states += d_seen @ p["wa"].T
    d_vectors = np.zeros_like(vectors)
    for d, part in (("f", slice(None, hidden)), ("b", slice(hidden, None))):
        u, d_h = p["u" + d], np.zeros((len(windows), hidden), np.float32)
        g["u" + d], d_gates = np.zeros_like(u), np.zeros((len(vectors) + 1, 3 * hidden), np.float32)
        for t, h, z, r, new, past in reversed(trace[d]):
            d_h = d_h + d_states[t][:, part]
            d_new = d_h * (1 - z) * (1 - new**2)
            own = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * past * r * (1 - r), d_new], 1)
            np.add.at(d_gates, windows[:, t], own)
            own[:, 2 * hidden :] *= r
            g["u" + d] += h.T @ own
            d_h = d_h * z + own @ u.T
        g["b" + d], g["w" + d] = d_gates[:-1].sum(0), vectors.T @ d_gates[:-1]
        d_vectors += d_gates[:-1] @ p["w" + d].T
    return g, d_vectors
