"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of feature rows as one array (time, sequence, feature), and where it has elements."""
    longest = max(map(len, sequences))
    values = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    there = np.zeros((longest, len(sequences)), bool)
    for i, rows in enumerate(sequences):
        values[: len(rows), i], there[: len(rows), i] = rows, True
    return values, there


class SequenceLabeller:
    """Probability of label 1 for each element, from the elements before and after it."""

    def __init__(self, features: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": draw(features, 4 * HIDDEN), f"{side}_state": draw(HIDDEN, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32)}

    def _run(self, side: str, values: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction; padding keeps the state it finds."""
        w = self.weights
        gates_in = values @ w[f"{side}_in"] + w[f"{side}_bias"]
        state, cell = (np.zeros((values.shape[1], HIDDEN), np.float32) for _ in range(2))
        states, steps = np.zeros((*values.shape[:2], HIDDEN), np.float32), []
        for t in range(len(values)) if side == "ahead" else range(len(values) - 1, -1, -1):
            gates = gates_in[t] + state @ w[f"{side}_state"]
            enter, forget, leave = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            on = there[t][:, None]
            next_cell = np.where(on, forget * cell + enter * new, cell)
            next_state = np.where(on, leave * np.tanh(next_cell), state)
            steps.append((t, state, cell, enter, forget, leave, new, next_cell, on))
            state, cell = next_state, next_cell
            states[t] = state
        return states, steps

    def predict(self, values: np.ndarray, there: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(side, values, there)[0] for side in ("ahead", "back")], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])[:, :, 0]

    def _gradients(self, values: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, runs = self.weights, {side: self._run(side, values, there) for side in ("ahead", "back")}
        both = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)
        wrong = (_sigmoid(both @ w["out"] + w["out_bias"])[:, :, 0] - labels) * there / there.sum()
        found = {"out": np.einsum("tbh,tb->h", both, wrong)[:, None], "out_bias": wrong.sum(keepdims=True)[0]}
        for i, side in enumerate(("ahead", "back")):
            from_out = wrong[:, :, None] * w["out"][i * HIDDEN : (i + 1) * HIDDEN, 0]
            all_gates = np.zeros((*values.shape[:2], 4 * HIDDEN), np.float32)
            to_state, d_state, d_cell = np.zeros_like(w[f"{side}_state"]), np.float32(0), np.float32(0)
            for t, state, cell, enter, forget, leave, new, next_cell, on in reversed(runs[side][1]):
                d_state = d_state + from_out[t]
                squashed = np.tanh(next_cell)
                inner = np.where(on, d_state * leave * (1 - squashed**2) + d_cell, 0)
                gates = np.concatenate(
                    [inner * new * enter * (1 - enter), inner * cell * forget * (1 - forget), np.where(on, d_state * squashed, 0) * leave * (1 - leave), inner * enter * (1 - new**2)], axis=1
                )
                all_gates[t] = gates
                to_state += state.T @ gates
                d_state = np.where(on, gates @ w[f"{side}_state"].T, d_state)
                d_cell = np.where(on, inner * forget, d_cell)
            found |= {f"{side}_state": to_state, f"{side}_in": np.tensordot(values, all_gates, ((0, 1), (0, 1))), f"{side}_bias": all_gates.sum(axis=(0, 1))}
        return found

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Train on sequences of feature rows and their elements' labels, by Adam."""
        rng = np.random.default_rng(1)
        mean, square, step = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}, 0
        for _ in range(rounds):
            order = rng.permutation(len(sequences))
            for start in range(0, len(order), batch):
                own = order[start : start + batch]
                values, there = padded([sequences[i] for i in own])
                target = padded([labels[i][:, None] for i in own])[0][:, :, 0]
                step += 1
                for k, g in self._gradients(values, there, target).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    change = rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - change).astype(np.float32)
