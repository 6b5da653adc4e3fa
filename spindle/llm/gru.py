"""A bidirectional gated recurrent network with attention pooling, trained and run in numpy.

The network reads windows of word features and gives one logit per window. Training needs labels
of whole texts only: a text is positive when at least one of its windows is.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def start(inputs: int, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"w": (inputs, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "c": (3 * HIDDEN,)}
    net = {name + way: rng.standard_normal(shape) * 0.3 for way in "><" for name, shape in shapes.items()}
    net |= {"attend": rng.standard_normal(2 * HIDDEN) * 0.3, "out": rng.standard_normal(2 * HIDDEN) * 0.3, "bias": np.full(1, -2.0)}
    return {k: v.astype(np.float32) for k, v in net.items()}


def run(net: dict, x: np.ndarray, real: np.ndarray, keep: bool = False):
    """Logits of the windows ``x`` (window, word, feature); ``real`` marks words, not padding.

    With ``keep``, also what ``gradients`` needs.
    """
    n, length, _ = x.shape
    states = np.zeros((length, n, 2 * HIDDEN), np.float32)
    trace: dict[str, list] = {">": [], "<": []}
    for side, way in enumerate("><"):
        w, u, c, h = net["w" + way], net["u" + way], net["c" + way], np.zeros((n, HIDDEN), np.float32)
        for t in range(length) if way == ">" else reversed(range(length)):
            given, past = x[:, t] @ w + c, h @ u
            gates = sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if keep:
                trace[way].append((t, h, reset, update, new, past[:, 2 * HIDDEN :].copy()))
            states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = new + update * (h - new)
            h = states[t, :, side * HIDDEN : (side + 1) * HIDDEN]
    weight = np.where(real.T, states @ net["attend"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    logits = pooled @ net["out"] + net["bias"][0]
    return (logits, states, weight, pooled, trace) if keep else logits


def gradients(net: dict, x: np.ndarray, kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of a loss whose derivative by each logit is ``slope``."""
    _, states, weight, pooled, trace = kept
    grad = {"out": slope @ pooled, "bias": slope.sum(keepdims=True)}
    by_pool = slope[:, None] * net["out"]
    by_weight = weight * (np.einsum("tnh,nh->tn", states, by_pool) - (pooled * by_pool).sum(1))
    grad["attend"] = np.einsum("tn,tnh->h", by_weight, states)
    by_state = weight[:, :, None] * by_pool + by_weight[:, :, None] * net["attend"]
    for side, way in enumerate("><"):
        u, back = net["u" + way], np.zeros_like(states[0, :, :HIDDEN])
        gw, gu, gc = np.zeros_like(net["w" + way]), np.zeros_like(u), np.zeros_like(net["c" + way])
        for t, h, reset, update, new, past in reversed(trace[way]):
            back = back + by_state[t, :, side * HIDDEN : (side + 1) * HIDDEN]
            by_new = back * (1 - update) * (1 - new * new)
            by_reset = by_new * past * reset * (1 - reset)
            by_update = back * (h - new) * update * (1 - update)
            by_given = np.hstack([by_reset, by_update, by_new])
            by_past = np.hstack([by_reset, by_update, by_new * reset])
            gw += x[:, t].T @ by_given
            gc += by_given.sum(0)
            gu += h.T @ by_past
            back = back * update + by_past @ u.T
        grad |= {"w" + way: gw, "u" + way: gu, "c" + way: gc}
    return grad


def fit(texts: list[np.ndarray], labels: np.ndarray, width: int, passes: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 3) -> dict:
    """Train on the word features of ``texts`` with one 0/1 label each, using Adam."""
    rng = np.random.default_rng(seed)
    net = start(texts[0].shape[1])
    first, second, step = {k: np.zeros_like(v) for k, v in net.items()}, {k: np.zeros_like(v) for k, v in net.items()}, 0
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            some = order[begin : begin + batch]
            made = [windows(len(texts[i]), width) for i in some]
            x = np.concatenate([texts[i][at] * ok[:, :, None] for i, (at, ok) in zip(some, made, strict=True)])
            real = np.concatenate([ok for _, ok in made])
            owner = np.repeat(np.arange(len(some)), [len(ok) for _, ok in made])
            kept = run(net, x, real, keep=True)
            chance = np.clip(sigmoid(kept[0]), 1e-6, 1 - 1e-6)
            none = np.exp(np.bincount(owner, np.log1p(-chance), len(some)))
            y = labels[some]
            slope = np.where(y[owner] == 1, -chance * (none / np.maximum(1 - none, 1e-6))[owner], chance) / len(some)
            step += 1
            for name, g in gradients(net, x, kept, slope.astype(np.float32)).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                net[name] -= (rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
            # What the gradients needed is most of the memory, and must not stay while the next batch is read.
            del kept
    return net


def windows(n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the half-overlapping windows of a text, and which of them exist.

    The last window ends with the text; a text shorter than a window gets one, filled up.
    """
    last = max(n - width, 0)
    starts = np.append(np.arange(0, last, width // 2), last)
    at = starts[:, None] + np.arange(width)
    return np.minimum(at, max(n - 1, 0)), at < n
