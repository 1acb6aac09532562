"""A character tagger: a bidirectional LSTM under a conditional random field, in numpy."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(classes: int, hidden: int, tags: int, seed: int = 0, dtype=np.float32) -> Params:
    """Random starting values for characters of ``classes`` kinds."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(dtype)
    bias = np.zeros((2, 4 * hidden), dtype)
    bias[:, hidden : 2 * hidden] = 1  # remember at first
    prior = np.zeros(tags, dtype)
    prior[0] = 3  # most characters have no tag
    return {
        "in": normal(2, classes, 4 * hidden), "back": normal(2, hidden, 4 * hidden), "bias": bias,
        "out": normal(2 * hidden, tags), "prior": prior,
        "start": np.zeros(tags, dtype), "next": np.zeros((tags, tags), dtype),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _both_ways(x: np.ndarray) -> np.ndarray:
    """Texts as they are and reversed: place by direction by text."""
    return np.stack([x, x[::-1]], axis=1)


def _states(x: np.ndarray, p: Params, trace: list | None = None) -> np.ndarray:
    """Hidden states of both directions for each place of each text; ``trace`` collects what learning needs."""
    hidden = p["back"].shape[1]
    h = c = np.zeros((2, x.shape[1], hidden), p["back"].dtype)
    way, bias = np.arange(2)[:, None], p["bias"][:, None]
    out = np.empty((len(x), *h.shape), h.dtype)
    for t, now in enumerate(_both_ways(x)):
        gates = p["in"][way, now] + h @ p["back"] + bias
        rest = _sigmoid(gates[..., : 3 * hidden])
        i, f, o = rest[..., :hidden], rest[..., hidden : 2 * hidden], rest[..., 2 * hidden :]
        new = np.tanh(gates[..., 3 * hidden :])
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        if trace is not None:
            trace.append((now, h, before, i, f, o, new, squashed))
        h = out[t] = o * squashed
    return np.concatenate([out[:, 0], out[::-1, 1]], axis=2)


def _state_slopes(p: Params, trace: list, d_states: np.ndarray, slopes: Params) -> None:
    hidden = p["back"].shape[1]
    d_out = np.stack([d_states[..., :hidden], d_states[::-1, :, hidden:]], axis=1)
    back = p["back"].transpose(0, 2, 1)
    classes = np.arange(p["in"].shape[1])[None, :, None]
    d_h = d_c = np.zeros_like(d_out[0])
    for d_now, (now, h, before, i, f, o, new, squashed) in zip(d_out[::-1], reversed(trace)):
        d_h = d_h + d_now
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates = np.concatenate(
            [d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)],
            axis=2,
        )
        slopes["in"] += (now[:, None] == classes).astype(d_gates.dtype) @ d_gates
        slopes["back"] += h.transpose(0, 2, 1) @ d_gates
        slopes["bias"] += d_gates.sum(axis=1)
        d_h, d_c = d_gates @ back, d_c * f


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def loss_and_slopes(x: np.ndarray, tags: np.ndarray, p: Params) -> tuple[float, Params]:
    """The mean negative log-likelihood of ``tags`` for texts ``x`` (both place by text), and its slopes."""
    length, n = x.shape
    trace: list = []
    h = _states(x, p, trace)
    score = h @ p["out"] + p["prior"]
    ahead, behind = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0] + p["start"]
    for t in range(1, length):
        ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + p["next"], 1)
    for t in reversed(range(length - 1)):
        behind[t] = _log_sum(p["next"] + (score[t + 1] + behind[t + 1])[:, None], 2)
    total = _log_sum(ahead[-1], 1)
    every = np.arange(n)
    d_score = np.exp(ahead + behind - total[None, :, None])
    slopes = {k: np.zeros_like(v) for k, v in p.items()}
    slopes["start"] += d_score[0].sum(axis=0) - np.bincount(tags[0], minlength=len(p["start"]))
    own = p["start"][tags[0]] + score[0, every, tags[0]]
    for t in range(1, length):
        pair = ahead[t - 1][:, :, None] + p["next"] + (score[t] + behind[t] - total[:, None])[:, None]
        slopes["next"] += np.exp(pair).sum(axis=0)
        np.add.at(slopes["next"], (tags[t - 1], tags[t]), -1)
        own = own + p["next"][tags[t - 1], tags[t]] + score[t, every, tags[t]]
    np.put_along_axis(d_score, tags[:, :, None], np.take_along_axis(d_score, tags[:, :, None], 2) - 1, 2)
    slopes["out"] += np.einsum("tnh,tnk->hk", h, d_score)
    slopes["prior"] += d_score.sum(axis=(0, 1))
    _state_slopes(p, trace, d_score @ p["out"].T, slopes)
    return float((total - own).mean()), {k: v / n for k, v in slopes.items()}


def train(x: np.ndarray, tags: np.ndarray, p: Params, steps: int, batch: int = 64, rate: float = 0.03) -> Params:
    """Fit ``p`` to texts and tags (both text by place) with Adam; returns it."""
    rng = np.random.default_rng(0)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if not len(order):
            order = rng.permutation(len(x))
        some, order = order[:batch], order[batch:]
        _, slopes = loss_and_slopes(x[some].T, tags[some].T, p)
        size = np.sqrt(sum(float((s**2).sum()) for s in slopes.values()))
        pace = rate * (1 - step / steps) + rate / 20
        for k, s in slopes.items():
            s = s * min(1, 5 / (size + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * s
            square[k] = 0.99 * square[k] + 0.01 * s**2
            p[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return p


def decode(x: np.ndarray, p: Params) -> np.ndarray:
    """The most likely tags of texts ``x`` (both text by place)."""
    x = x.T
    score = _states(x, p) @ p["out"] + p["prior"]
    best, came = score[0] + p["start"], []
    for t in range(1, len(x)):
        ways = best[:, :, None] + p["next"]
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + score[t]
    tags = np.empty(x.shape, np.int8)
    tags[-1] = at = best.argmax(axis=1)
    for t in reversed(range(len(came))):
        tags[t] = at = came[t][np.arange(len(at)), at]
    return tags.T
