"""A character tagger in numpy: bidirectional LSTM emissions and CRF transitions."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


class Tagger:
    """Tags windows of characters, given as (windows, characters) class numbers."""

    def __init__(self, characters: int, tags: int, hidden: int = 16, seed: int = 5):
        random = np.random.default_rng(seed)

        def drawn(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape)

        self.hidden = hidden
        self.weights = {"out": drawn(2 * hidden, tags), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in "fb":  # reading forwards and backwards; gates in, forget, out and new value
            self.weights |= {way + "in": drawn(characters, 4 * hidden), way + "again": drawn(hidden, 4 * hidden)}
            self.weights[way + "in"][:, hidden:2 * hidden] += 1

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(codes), self.hidden))
        n, states, steps = self.hidden, [], []
        for column in codes.T if way == "f" else codes.T[::-1]:
            z = self.weights[way + "in"][column] + h @ self.weights[way + "again"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, c_before = h, c
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n:] * squashed
            states.append(h)
            steps.append((column, before, c_before, gates, new, squashed))
        out = np.stack(states if way == "f" else states[::-1], 1)
        return out, steps

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(codes, way)[0] for way in "fb"], 2)
        return states @ self.weights["out"] + self.weights["bias"]

    def _learn_read(self, steps: list, way: str, slope: np.ndarray, slopes: dict) -> None:
        n = self.hidden
        dh, dc = np.zeros_like(slope[:, 0]), np.zeros_like(slope[:, 0])
        for (column, before, c_before, gates, new, squashed), own in zip(
                reversed(steps), slope.swapaxes(0, 1)[::-1 if way == "f" else 1], strict=True):
            dh = dh + own
            dc = dc + dh * gates[:, 2 * n:] * (1 - squashed ** 2)
            dz = np.concatenate([dc * new, dc * c_before, dh * squashed], 1) * gates * (1 - gates)
            dz = np.concatenate([dz, dc * gates[:, :n] * (1 - new ** 2)], 1)
            np.add.at(slopes[way + "in"], column, dz)
            slopes[way + "again"] += before.T @ dz
            dh, dc = dz @ self.weights[way + "again"].T, dc * gates[:, n:2 * n]

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log-likelihood of ``tags``, by weight."""
        read = {way: self._read(codes, way) for way in "fb"}
        states = np.concatenate([read["f"][0], read["b"][0]], 2)
        emit, move = states @ self.weights["out"] + self.weights["bias"], self.weights["move"]
        width, rows = codes.shape[1], np.arange(len(codes))
        ahead, after = [emit[:, 0]], [np.zeros_like(emit[:, 0])]
        for at in range(1, width):
            ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + emit[:, at])
            after.append(_log_sum(move + (emit[:, -at] + after[-1])[:, None, :], 2))
        after.reverse()
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(np.stack(ahead, 1) + np.stack(after, 1) - total[:, None, None])
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for at in range(width):
            slope[rows, at, tags[:, at]] -= 1
            if at:
                pair = (ahead[at - 1][:, :, None] + move + (emit[:, at] + after[at])[:, None, :] - total[:, None, None])
                found["move"] += np.exp(pair).sum(0)
                np.subtract.at(found["move"], (tags[:, at - 1], tags[:, at]), 1)
        found["out"], found["bias"] = np.einsum("nth,ntk->hk", states, slope), slope.sum((0, 1))
        back = slope @ self.weights["out"].T
        self._learn_read(read["f"][1], "f", back[:, :, :self.hidden], found)
        self._learn_read(read["b"][1], "b", back[:, :, self.hidden:], found)
        return found

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02) -> None:
        """Adam on random batches, with a falling rate."""
        random = np.random.default_rng(11)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(codes), batch)
            for name, slope in self.slopes(codes[rows], tags[rows]).items():
                slope = np.clip(slope / batch, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * mean[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8))

    def decode(self, emissions: np.ndarray) -> list[int]:
        """The best tags of one stretch of text (characters, tags)."""
        best, came = emissions[0], []
        for own in emissions[1:]:
            reached = best[:, None] + self.weights["move"]
            came.append(reached.argmax(0))
            best = reached.max(0) + own
        tags = [int(best.argmax())]
        for source in reversed(came):
            tags.append(int(source[tags[-1]]))
        return tags[::-1]
