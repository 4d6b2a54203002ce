"""A character-level BiLSTM-CRF tagger in NumPy (Lample et al., NAACL 2016).

Arrays have shape (time, ..., window), so every operation is vectorized across a batch of windows.
An axis of length 2 holds the forward and backward directions.
"""

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np

from cardloom.llm.text import code_point_class

# Each ASCII character has its own symbol. Other characters map to the first class they match.
_CHAR_CLASSES = (r"\p{Lu}", r"[\p{L}\p{M}]", r"\p{Nd}", r"\s", r"(?s:.)")
_ASCII_SIZE = 128


class Tagger(NamedTuple):
    """BiLSTM-CRF model parameters. Tag 0 marks characters outside any span."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Compute emission scores with shape (time, tag, window).

        If given, `activations` collects the per-step values needed for backpropagation.
        """
        seq_len, num_windows = symbols.shape
        hidden = self.output.shape[-1]
        embedded = (self.embedding @ _symbol_feature_matrix()).take(
            symbols.astype(np.intp), axis=1
        )
        scores = np.empty((seq_len, 2, len(self.bias), num_windows), np.float32)
        inputs = np.zeros((2, self.gates.shape[-1], num_windows), np.float32)
        inputs[:, -1] = 1
        cell, tanh_cell = np.zeros((2, 2, hidden, num_windows), np.float32)
        gates = np.empty((4, 2, hidden, num_windows), np.float32)
        input_gate, forget_gate, output_gate, candidate = gates
        hidden_state = inputs[:, :hidden]
        sigmoid_gates = gates[:3]
        for step in range(seq_len):
            inputs[0, hidden:-1], inputs[1, hidden:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            np.matmul(self.gates, inputs, out=gates)
            # One tanh call activates all four gates, since a sigmoid is a scaled and shifted tanh.
            np.tanh(gates, out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            if activations is not None:
                activations.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            np.multiply(np.tanh(cell, out=tanh_cell), output_gate, out=hidden_state)
            np.matmul(self.output, hidden_state, out=scores[step])
        return scores[:, 0] + scores[::-1, 1] + self.bias[:, None]

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each window, with shape (time, window)."""
        relative_scores = emissions - emissions[:, :1]
        for previous, current in zip(relative_scores, relative_scores[1:]):
            current += (previous[:, None] + self.transitions[:, :, None]).max(axis=0)
            current -= current[0].copy()

        # Skip backtracking when the path is all zeros: no tag outscores tag 0 at the last step,
        # or at any step by more than the cost of transitioning back to tag 0.
        return_cost = (self.transitions[0, 0] - self.transitions[:, 0])[:, None]
        needs_backtrack = (
            (relative_scores.max(axis=0) > return_cost) | (relative_scores[-1] > 0)
        ).any(axis=0)
        tags = np.zeros((len(relative_scores), len(needs_backtrack)), np.uint8)
        transition_scores = 0
        for step, scores in reversed(
            list(enumerate(relative_scores[:, :, needs_backtrack]))
        ):
            tags[step, needs_backtrack] = step_tags = (
                scores + transition_scores
            ).argmax(axis=0)
            transition_scores = self.transitions[:, step_tags]
        return tags


def encode_code_points(code_points: np.ndarray) -> np.ndarray:
    return _symbol_table()[code_points]


def train_tagger(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    tags: int,
    num_steps: int,
    hidden: int = 12,
    width: int = 7,
    learning_rate: float = 0.02,
) -> Tagger:
    """Train with Adam on `num_steps` batches of symbols and labels, both shaped (time, window)."""
    tagger = init_tagger(tags, hidden, width)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, num_steps + 1), batches):
        grads = compute_gradients(tagger, symbols, labels)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - step / (num_steps + 1)))
        )
        for param, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            clipped_grad = grad / max(1, grad_norm / 5)
            first_moment += 0.1 * (clipped_grad - first_moment)
            second_moment += 0.01 * (clipped_grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def init_tagger(tags: int, hidden: int, width: int) -> Tagger:
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.5, (width, len(_symbol_feature_matrix())))
    embedding[
        :,
        [code_point for code_point in range(_ASCII_SIZE) if chr(code_point).isalnum()],
    ] = 0
    gates = rng.normal(0, (hidden + width) ** -0.5, (4, 2, hidden, hidden + width + 1))
    gates[1, :, :, -1] = 1
    output = rng.normal(0, hidden**-0.5, (2, tags, hidden))
    params = (embedding, gates, output, np.zeros(tags), 5 * (np.eye(tags) - 1))
    return Tagger(*(param.astype(np.float32) for param in params))


def compute_gradients(
    tagger: Tagger, symbols: np.ndarray, labels: np.ndarray
) -> Tagger:
    """Compute parameter gradients of the labels' negative log-likelihood, averaged over windows."""
    activations = []
    emissions = tagger.emissions(symbols, activations)
    grad_emissions, grad_transitions = _crf_gradients(
        emissions, tagger.transitions, labels
    )
    hidden = tagger.output.shape[-1]
    grad_gates = np.zeros_like(tagger.gates)
    grad_output = np.zeros_like(tagger.output)
    grad_embedded = np.zeros((len(tagger.embedding), *symbols.shape), np.float32)
    grad_hidden = grad_cell = 0
    for step, (inputs, gates, prev_cell) in reversed(list(enumerate(activations))):
        input_gate, forget_gate, output_gate, candidate = gates
        tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        grad_scores = grad_emissions[[step, -1 - step]]
        grad_output += grad_scores @ (output_gate * tanh_cell).mT
        grad_hidden = grad_hidden + tagger.output.mT @ grad_scores
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - tanh_cell**2)
        grad_preactivations = np.stack(
            [
                grad_cell * candidate,
                grad_cell * prev_cell,
                grad_hidden * tanh_cell,
                grad_cell * input_gate,
            ]
        )
        grad_preactivations[:3] *= 2 * gates[:3] * (1 - gates[:3])
        grad_preactivations[3] *= 1 - candidate**2
        grad_gates += grad_preactivations @ inputs.mT
        grad_inputs = (tagger.gates.mT @ grad_preactivations).sum(axis=0)
        grad_embedded[:, step] += grad_inputs[0, hidden:-1]
        grad_embedded[:, -1 - step] += grad_inputs[1, hidden:-1]
        grad_hidden = grad_inputs[:, :hidden]
        grad_cell = grad_cell * forget_gate
    grad_symbols = [
        np.bincount(symbols.ravel(), row.ravel(), len(_symbol_feature_matrix()))
        for row in grad_embedded
    ]
    grad_embedding = np.array(grad_symbols) @ _symbol_feature_matrix().T
    return Tagger(
        grad_embedding,
        grad_gates,
        grad_output,
        grad_emissions.sum(axis=(0, 2)),
        grad_transitions,
    )


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients with the forward-backward algorithm.

    Each gradient is the expected count minus the observed count, divided by the number of windows.
    """
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for messages, transition_matrix in (
        (forward, exp_transitions.T),
        (backward[::-1], exp_transitions),
    ):
        for previous, current in zip(messages, messages[1:]):
            current *= transition_matrix @ previous
            current /= current.sum(axis=0)
    marginals = forward * backward / exp_emissions
    marginals /= marginals.sum(axis=1, keepdims=True)
    scaled_forward = forward[:-1] / (
        forward[:-1] * (exp_transitions @ backward[1:])
    ).sum(axis=1, keepdims=True)
    one_hot = np.eye(len(exp_transitions))[labels].mT
    grad_transitions = (
        exp_transitions * (scaled_forward @ backward[1:].mT)
        - one_hot[:-1] @ one_hot[1:].mT
    )
    num_windows = labels.shape[1]
    return ((marginals - one_hot) / num_windows).astype(
        np.float32
    ), grad_transitions.sum(axis=0) / num_windows


@cache
def _symbol_table() -> np.ndarray:
    table = np.empty(len(code_point_class(_CHAR_CLASSES[0])), np.uint8)
    for symbol_id, pattern in reversed(list(enumerate(_CHAR_CLASSES, _ASCII_SIZE))):
        table[code_point_class(pattern)] = symbol_id
    table[:_ASCII_SIZE] = np.arange(_ASCII_SIZE)
    return table


@cache
def _symbol_feature_matrix() -> np.ndarray:
    """Build the (feature, symbol) matrix that sums each character's own and class embeddings."""
    features = np.eye(_ASCII_SIZE + len(_CHAR_CLASSES), dtype=np.float32)
    classes = np.argmax(
        [code_point_class(pattern)[:_ASCII_SIZE] for pattern in _CHAR_CLASSES], axis=0
    )
    features[_ASCII_SIZE + classes, np.arange(_ASCII_SIZE)] = 1
    return features
