"""A small character tagger in numpy: a bidirectional LSTM with CRF transitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _run(symbols: np.ndarray, w: Weights, side: str) -> tuple[np.ndarray, list]:
    """Hidden states (batch, length, size) of one direction, and what the gradient needs."""
    size = w[f"h{side}"].shape[0]
    h = c = np.zeros((len(symbols), size), np.float32)
    states, kept = [], []
    for t in range(symbols.shape[1]):
        gates = w[f"x{side}"][symbols[:, t]] + h @ w[f"h{side}"]
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
    return np.stack(states, 1), kept


def _run_back(symbols: np.ndarray, w: Weights, side: str, kept: list, up: np.ndarray, grad: Weights) -> None:
    dh = dc = np.zeros_like(up[:, 0])
    for t in range(symbols.shape[1] - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        new = np.tanh(f * c + i * g)
        dh = dh + up[:, t]
        dc = dc + dh * o * (1 - new**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * new * o * (1 - o), dc * i * (1 - g**2)], 1)
        np.add.at(grad[f"x{side}"], symbols[:, t], gates)
        grad[f"h{side}"] += h.T @ gates
        dh, dc = gates @ w[f"h{side}"].T, dc * f


def _scores(symbols: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, list, list]:
    forward, kept_f = _run(symbols, w, "f")
    backward, kept_b = _run(symbols[:, ::-1], w, "b")
    states = np.concatenate([forward, backward[:, ::-1]], 2)
    return states @ w["out"] + w["bias"], states, kept_f, kept_b


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log partition, tag probabilities, expected transitions) of a batch."""
    ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
    for t in range(1, scores.shape[1]):
        ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
    for t in range(scores.shape[1] - 1, 0, -1):
        behind.append(_log_sum(moves + (scores[:, t] + behind[-1])[:, None, :], 2))
    a, b = np.stack(ahead, 1), np.stack(behind[::-1], 1)
    total = _log_sum(a[:, -1], 1)
    joint = a[:, :-1, :, None] + moves + (scores[:, 1:] + b[:, 1:])[:, :, None, :] - total[:, None, None, None]
    return total, np.exp(a + b - total[:, None, None]), np.exp(joint).sum((0, 1))


@dataclass(frozen=True)
class Tagger:
    weights: Weights

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tag sequence of every row, and the probability of each of its tags."""
        moves = self.weights["moves"]
        scores = _scores(symbols, self.weights)[0]
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            step = best[:, :, None] + moves
            came.append(step.argmax(1))
            best = step.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(symbols)), tags[-1]])
        path = np.stack(tags[::-1], 1)
        return path, np.take_along_axis(_marginals(scores, moves)[1], path[:, :, None], 2)[:, :, 0]


def fit(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, *, size: int = 16, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Tagger:
    """Fit on equally long rows of symbols and tags with Adam; without rows, the tagger is untrained."""
    draw = np.random.default_rng(seed)
    shapes = {"xf": (n_symbols, 4 * size), "xb": (n_symbols, 4 * size), "hf": (size, 4 * size), "hb": (size, 4 * size), "out": (2 * size, n_tags), "bias": (n_tags,), "moves": (n_tags, n_tags)}
    w = {k: draw.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(symbols) else 1):
        at = draw.integers(0, len(symbols), batch)
        x, y = symbols[at], tags[at]
        scores, states, kept_f, kept_b = _scores(x, w)
        _, likely, moved = _marginals(scores, w["moves"])
        wrong = (likely - np.eye(n_tags, dtype=np.float32)[y]).astype(np.float32) / batch
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["moves"] = moved / batch
        np.add.at(grad["moves"], (y[:, :-1], y[:, 1:]), -1.0 / batch)
        grad["out"], grad["bias"] = np.einsum("bts,btk->sk", states, wrong), wrong.sum((0, 1))
        up = wrong @ w["out"].T
        _run_back(x, w, "f", kept_f, up[:, :, :size], grad)
        _run_back(x[:, ::-1], w, "b", kept_b, up[:, ::-1, size:], grad)
        norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        for k, g in grad.items():
            g = g * min(1.0, 5.0 / (norm + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            now = rate * min(1.0, 2.0 * (1 - step / (steps + 1)))
            w[k] = (w[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Tagger(w)
