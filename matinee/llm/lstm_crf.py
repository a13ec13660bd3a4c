"""A character-level bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015), in numpy.

Arrays are time-major with the batch on the last axis and both directions stacked, so each time step
over a batch of windows is one small matrix multiplication. Tag 0 means "outside any span".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matinee.llm.arrays import run_start_mask

_MAX_GRADIENT_NORM = 5.0
_CACHE_LINE = 64


class _ForwardCache(NamedTuple):
    """Forward-pass activations. `inputs[t]` holds symbol t's embedding, the previous hidden state and a bias 1."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


class LstmCrf(NamedTuple):
    """The parameters of a BiLSTM-CRF model."""

    embedding: np.ndarray  # [feature, symbol]
    recurrent: (
        np.ndarray
    )  # [direction, 4 * hidden, feature + hidden + 1]: input, forget, output, candidate
    output: np.ndarray  # [direction, tag, hidden + 1]
    transitions: np.ndarray  # [previous tag, tag]

    @classmethod
    def train(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        n_symbols: int,
        n_tags: int,
        n_features: int = 8,
        n_hidden: int = 12,
        n_steps: int = 300,
        batch_size: int = 32,
        seed: int = 0,
    ) -> LstmCrf:
        """Train a model on windows [window, position] with Adam, maximizing the likelihood of their tags."""
        rng = np.random.default_rng(seed)
        model = cls.random(rng, n_symbols, n_tags, n_features, n_hidden)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(symbols), size=batch_size)
            _, gradients = model.loss_and_gradients(symbols[batch].T, tags[batch].T)
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            step_size = (
                0.04
                * min(1.0, 2 * (1 - step / n_steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                model, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(1.0, norm / _MAX_GRADIENT_NORM)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (np.square(gradient) - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        n_symbols: int,
        n_tags: int,
        n_features: int,
        n_hidden: int,
    ) -> LstmCrf:
        """Initialize a model with random weights, a positive forget-gate bias and a bias toward tag 0."""
        model = cls(
            rng.normal(0, 0.5, (n_features, n_symbols)),
            rng.normal(0, 0.15, (2, 4 * n_hidden, n_features + n_hidden + 1)),
            rng.normal(0, 0.1, (2, n_tags, n_hidden + 1)),
            np.zeros((n_tags, n_tags)),
        )
        model.recurrent[:, n_hidden : 2 * n_hidden, -1] = 0.5
        model.output[:, 0, -1] = 1.0
        return cls(*[param.astype(np.float32) for param in model])

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores [position, tag, window] for symbols [position, window].

        Unlike training, this stores only the current time step, so the working set fits in the CPU cache.
        """
        (n_steps, n_windows), n_features = symbols.shape, len(self.embedding)
        scores = np.zeros(
            (n_steps, len(self.transitions), n_windows), self.recurrent.dtype
        )
        symbols = np.ascontiguousarray(symbols, np.intp)
        for recurrent, output, direction in zip(self.recurrent, self.output, (1, -1)):
            gates, inputs = (
                _aligned_zeros((n_rows, n_windows), recurrent.dtype)
                for n_rows in recurrent.shape
            )
            inputs[-1] = 1
            embedded = inputs[:n_features]
            hidden = inputs[n_features:-1]
            hidden_with_bias = inputs[n_features:]
            cell = _aligned_zeros(hidden.shape, recurrent.dtype)
            for step_symbols, step_scores in zip(
                symbols[::direction], scores[::direction]
            ):
                self.embedding.take(step_symbols, axis=1, out=embedded, mode="wrap")
                _lstm_step(
                    np.matmul(recurrent, inputs, out=gates).reshape(4, *cell.shape),
                    cell,
                    cell,
                    hidden,
                )
                step_scores += output @ hidden_with_bias
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, LstmCrf]:
        """Return the mean negative log-likelihood of tags [position, window] and its gradients."""
        cache = self._run(symbols)
        loss, d_scores, d_transitions = _crf_loss(
            self._emit(cache.inputs), self.transitions, tags
        )
        n_features = len(self.embedding)
        d_scores = np.stack((d_scores, d_scores[::-1]), axis=1)
        d_output = (d_scores @ cache.inputs[1:, :, n_features:].swapaxes(2, 3)).sum(
            axis=0
        )
        d_gates = self._back_propagate(
            cache, self.output[:, :, :-1].swapaxes(1, 2) @ d_scores
        )
        d_recurrent = (d_gates @ cache.inputs[:-1].swapaxes(2, 3)).sum(axis=0)
        d_inputs = self.recurrent[:, :, :n_features].swapaxes(1, 2) @ d_gates
        d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_embedding = np.array(
            [
                np.bincount(symbols.ravel(), d.ravel(), self.embedding.shape[1])
                for d in d_features
            ]
        )
        return loss, LstmCrf(d_embedding, d_recurrent, d_output, d_transitions)

    def is_contested(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of where the best path may have a nonzero tag, given scores [position, tag, window].

        Elsewhere tag 0 wins by more than any two transitions can offset, regardless of the adjacent tags.
        """
        gain_in = (self.transitions - self.transitions[:, :1]).max(axis=0)
        gain_out = (self.transitions - self.transitions[:1]).max(axis=1)
        return (scores[:, 1:] + (gain_in + gain_out)[1:, None]).max(
            axis=1, initial=-np.inf
        ) > scores[:, 0]

    def best_tags(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode a sequence of any length, given the scores at positions flagged by `is_contested`.

        All other positions have tag 0, so the segments between them are independent and decoded as a batch.
        """
        starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
        lengths = np.diff(starts, append=len(positions))
        longest_first = np.argsort(-lengths)
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        n_active = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        best_scores = np.full((len(starts), len(self.transitions)), -np.inf)
        best_scores[:, 0] = 0
        backpointers = np.empty(scores.shape, np.uint8)
        for step, n in enumerate(n_active):
            path_scores = best_scores[:n, :, None] + self.transitions
            backpointers[starts[:n] + step] = path_scores.argmax(axis=1)
            best_scores[:n] = path_scores.max(axis=1) + scores[starts[:n] + step]
        current_tags = (best_scores + self.transitions[:, 0]).argmax(axis=1)
        tags = np.empty(len(positions), np.uint8)
        for step, n in reversed(list(enumerate(n_active))):
            tags[starts[:n] + step] = current_tags[:n]
            current_tags[:n] = backpointers[starts[:n] + step, current_tags[:n]]
        return tags

    def _run(self, symbols: np.ndarray) -> _ForwardCache:
        (n_steps, n_windows), dtype = symbols.shape, self.recurrent.dtype
        n_features = len(self.embedding)
        n_hidden = self.output.shape[2] - 1
        inputs = np.empty((n_steps + 1, 2, n_features + n_hidden + 1, n_windows), dtype)
        embedded = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, :n_features], inputs[:-1, 1, :n_features] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, n_features:], inputs[:, :, -1] = 0, 1
        gates = np.empty((n_steps, 2, 4, n_hidden, n_windows), dtype)
        cells = np.zeros((n_steps + 1, 2, n_hidden, n_windows), dtype)
        for step, step_gates in enumerate(gates):
            np.matmul(
                self.recurrent, inputs[step], out=step_gates.reshape(2, -1, n_windows)
            )
            _lstm_step(
                step_gates.swapaxes(0, 1),
                cells[step],
                cells[step + 1],
                inputs[step + 1, :, n_features:-1],
            )
        return _ForwardCache(inputs, gates, cells)

    def _emit(self, inputs: np.ndarray) -> np.ndarray:
        direction_scores = self.output @ inputs[1:, :, len(self.embedding) :]
        return direction_scores[:, 0] + direction_scores[::-1, 1]

    def _back_propagate(
        self, cache: _ForwardCache, d_outputs: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time and return the gradients of the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(cache.gates, 2, 0)
        tanh_cells = np.tanh(cache.cells[1:])
        cell_derivatives = output_gate * (1 - np.square(tanh_cells))
        d_gates = 2 * cache.gates * (1 - cache.gates)
        d_gates[:, :, 3] = 1 - np.square(candidate)
        d_gates *= np.stack(
            (candidate, cache.cells[:-1], tanh_cells, input_gate), axis=2
        )
        d_gates_flat = d_gates.reshape(*d_gates.shape[:2], -1, d_gates.shape[-1])
        hidden_weights = (
            self.recurrent[:, :, len(self.embedding) : -1].swapaxes(1, 2).copy()
        )
        d_hidden, d_cell = 0, 0
        for step in reversed(range(len(d_gates))):
            d_hidden = d_hidden + d_outputs[step]
            d_cell = d_cell + d_hidden * cell_derivatives[step]
            d_gates[step, :, :2] *= d_cell[:, None]
            d_gates[step, :, 2] *= d_hidden
            d_gates[step, :, 3] *= d_cell
            d_hidden = hidden_weights @ d_gates_flat[step]
            d_cell = d_cell * forget_gate[step]
        return d_gates_flat


def _aligned_zeros(shape: tuple[int, int], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, which makes SIMD instructions about 25% faster."""
    buffer = np.zeros(shape[0] * shape[1] * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, offset=-buffer.ctypes.data % _CACHE_LINE)


def _lstm_step(
    gates: np.ndarray, prev_cell: np.ndarray, cell: np.ndarray, hidden: np.ndarray
) -> None:
    """Run one LSTM step: activate the four gates in place and write the next state to `cell` and `hidden`."""
    np.tanh(gates, out=gates)
    # sigmoid(2x) = (tanh(x) + 1) / 2
    sigmoid_gates = gates[:3]
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    np.multiply(prev_cell, gates[1], out=cell)
    cell += np.multiply(gates[0], gates[3], out=hidden)
    np.tanh(cell, out=hidden)
    hidden *= gates[2]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss and its gradients w.r.t. scores and transitions with the forward-backward algorithm."""
    n_steps, n_tags, n_windows = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores)
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(scores)
    beta = np.ones_like(scores)
    normalizers = np.empty_like(scores[:, :1])
    for step in range(n_steps):
        unnormalized = emissions[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        normalizers[step] = unnormalized.sum(axis=0)
        alpha[step] = unnormalized / normalizers[step]
    emissions /= normalizers
    for step in reversed(range(1, n_steps)):
        beta[step - 1] = exp_transitions @ (emissions[step] * beta[step])
    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(scores.dtype)
    true_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        alpha[:-1] @ (emissions * beta)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot).sum()
        - (transitions * true_counts).sum()
    )
    return (
        float(loss) / n_windows,
        (alpha * beta - one_hot) / n_windows,
        (expected_counts - true_counts) / n_windows,
    )
