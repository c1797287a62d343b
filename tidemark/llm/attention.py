"""A small causal self-attention model in numpy.

It predicts the next token from the tokens before it. Each token has an input
vector of its own. One head of attention adds to each position what it finds in
the earlier ones. From the result follow the probabilities of classes of tokens,
and within the class those of its tokens, which costs far less than comparing
all tokens each time.

Tokens are numbered by falling frequency, so that a class is a run of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

WIDTH = 24
TABLES = ("token", "id_out", "id_bias")  # a step of training touches only some rows of these


def class_bounds(n_tokens: int, own: int = 64, shared: int = 96) -> np.ndarray:
    """First token of each class: ``own`` classes of one token, then ``shared`` that grow as tokens get rare."""
    own = min(own, n_tokens)
    growing = np.linspace(own ** 0.5, n_tokens ** 0.5, shared + 1) ** 2
    return np.unique(np.concatenate([np.arange(own), np.rint(growing).astype(np.int64)]))


def new_model(counts: np.ndarray, window: int, seed: int = 5) -> dict[str, np.ndarray]:
    """A model that, until trained, gives each token its share of ``counts``, which fall. Token ``len(counts)`` starts a text."""
    draw = np.random.default_rng(seed)
    n = len(counts)
    bounds = class_bounds(n)
    share = counts + 0.5
    squares = {k: draw.normal(0, 0.2, (WIDTH, WIDTH)) for k in ("query", "key", "value", "mix")}
    model = {"token": draw.normal(0, 0.2, (n + 1, WIDTH)), "place": draw.normal(0, 0.2, (window, WIDTH)), **squares,
             "out": np.zeros((WIDTH, len(bounds) - 1)), "bias": np.log(np.add.reduceat(share, bounds[:-1]) / share.sum()),
             "id_out": np.zeros((n, WIDTH)), "id_bias": np.log(share / share.mean())}
    return {k: v.astype(np.float32) for k, v in model.items()} | {"bounds": bounds}


@cache
def _no_look_ahead(n: int) -> np.ndarray:
    return np.triu(np.full((n, n), -1e9, np.float32), 1)


def _forward(model: dict[str, np.ndarray], before: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Hidden states [row, position, WIDTH] for rows of tokens ``before`` each position, and the steps to them."""
    n = before.shape[1]
    x = model["token"][before] + model["place"][:n]
    flat = x.reshape(-1, WIDTH)  # one large product instead of one for each row
    q, k, v = ((flat @ model[name]).reshape(x.shape) for name in ("query", "key", "value"))
    weight = q @ k.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5)
    weight += _no_look_ahead(n)
    weight -= weight.max(2, keepdims=True)
    np.exp(weight, out=weight)
    weight /= weight.sum(2, keepdims=True)
    seen = weight @ v
    return x + (seen.reshape(-1, WIDTH) @ model["mix"]).reshape(x.shape), {"x": x, "q": q, "k": k, "v": v, "weight": weight, "seen": seen}


def _softmax(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of each row's ``own`` column; ``scores`` become the probabilities of all columns."""
    scores -= scores.max(1, keepdims=True)
    log_p = scores[np.arange(len(own)), own]
    np.exp(scores, out=scores)
    total = scores.sum(1)
    scores /= total[:, None]
    return log_p - np.log(total)


def _log_share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """As ``_softmax``, but ``scores`` hold no probabilities afterwards."""
    scores -= scores.max(1, keepdims=True)
    log_p = scores[np.arange(len(own)), own]
    return log_p - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


def _by_class(bounds: np.ndarray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """For each class of several tokens that occurs: where it does, and its tokens."""
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(len(bounds)))
    for k in np.flatnonzero((np.diff(ends) > 0) & (np.diff(bounds) > 1)):
        yield order[ends[k]:ends[k + 1]], slice(bounds[k], bounds[k + 1])


def hidden_states(model: dict[str, np.ndarray], before: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Hidden states at the ``wanted`` positions, in row order."""
    return _forward(model, before)[0][wanted]


def log_probabilities(model: dict[str, np.ndarray], hidden: np.ndarray, tokens: np.ndarray, at_once: int = 1024) -> np.ndarray:
    """Natural log-probability of each of ``tokens`` after its hidden state."""
    classes = (np.searchsorted(model["bounds"], tokens, "right") - 1).astype(np.int16)
    log_p = np.empty(len(tokens), np.float32)
    for i in range(0, len(tokens), at_once):  # small enough for the cache
        log_p[i:i + at_once] = _log_share(hidden[i:i + at_once] @ model["out"] + model["bias"], classes[i:i + at_once])
    for at, members in _by_class(model["bounds"], classes):
        out, bias = model["id_out"][members].T, model["id_bias"][members]
        for some in np.array_split(at, len(at) // at_once + 1):
            log_p[some] += _log_share(hidden[some] @ out + bias, tokens[some] - members.start)
    return log_p


def gradients(model: dict[str, np.ndarray], before: np.ndarray, tokens: np.ndarray) -> tuple[float, dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Mean loss over the positions with a token (others are -1), its gradient for each weight, and the rows that it touches."""
    hidden, step = _forward(model, before)
    wanted = np.flatnonzero(tokens.ravel() >= 0)
    flat, x, target = hidden.reshape(-1, WIDTH)[wanted], step["x"], tokens.ravel()[wanted]
    n = len(wanted)
    classes = np.searchsorted(model["bounds"], target, "right") - 1
    scores = flat @ model["out"] + model["bias"]
    loss = -_softmax(scores, classes).sum()
    scores[np.arange(n), classes] -= 1
    d_flat = scores @ model["out"].T
    out = {"out": flat.T @ scores / n, "bias": scores.sum(0) / n} | {k: np.zeros_like(model[k]) for k in (*TABLES, "place")}
    members_seen = np.zeros(len(model["id_bias"]), bool)
    for at, members in _by_class(model["bounds"], classes):
        scores = flat[at] @ model["id_out"][members].T + model["id_bias"][members]
        loss -= _softmax(scores, target[at] - members.start).sum()
        scores[np.arange(len(at)), target[at] - members.start] -= 1
        d_flat[at] += scores @ model["id_out"][members]
        out["id_out"][members], out["id_bias"][members] = scores.T @ flat[at] / n, scores.sum(0) / n
        members_seen[members] = True
    d_hidden = np.zeros_like(hidden)
    d_hidden.reshape(-1, WIDTH)[wanted] = d_flat / n
    d_seen = d_hidden @ model["mix"].T
    d_weight = d_seen @ step["v"].transpose(0, 2, 1)
    d_weight = step["weight"] * (d_weight - (d_weight * step["weight"]).sum(2, keepdims=True)) * np.float32(WIDTH ** -0.5)
    parts = {"query": d_weight @ step["k"], "key": d_weight.transpose(0, 2, 1) @ step["q"],
             "value": step["weight"].transpose(0, 2, 1) @ d_seen}
    d_x = d_hidden + sum(d @ model[k].T for k, d in parts.items())
    out |= {k: np.einsum("ijk,ijl->kl", x, d, optimize=True) for k, d in parts.items()}
    out["mix"] = np.einsum("ijk,ijl->kl", step["seen"], d_hidden, optimize=True)
    out["place"][:x.shape[1]] = d_x.sum(0)
    np.add.at(out["token"], before.ravel(), d_x.reshape(-1, WIDTH))
    members_seen = np.flatnonzero(members_seen)
    return float(loss / n), out, {"token": np.unique(before), "id_out": members_seen, "id_bias": members_seen}


def train(rows: np.ndarray, counts: np.ndarray, window: int, steps: int = 1200, batch: int = 64, rate: float = 0.02,
          seed: int = 5) -> dict[str, np.ndarray]:
    """Fit a model to ``rows`` of tokens: in each, the token before the first position, then those to predict (-1: none)."""
    model = new_model(counts, window, seed)
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.items() if k not in TABLES}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1 if len(rows) else 1):
        some = rows[draw.integers(0, len(rows), batch)]
        _, slope, touched = gradients(model, np.where(some < 0, len(counts), some)[:, :-1], some[:, 1:])
        pace = np.float32(rate * min(1.0, 2 * (1 - step / (steps + 1))))
        for k, g in slope.items():
            if k in TABLES:
                at = touched[k]
                square[k][at] += g[at] ** 2
                model[k][at] -= 5 * pace * g[at] / (np.sqrt(square[k][at]) + np.float32(1e-8))
                continue
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model[k] -= (pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model
