"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Tags use the BIO scheme: 0 is outside any span, ``2k + 1`` begins a span of entity type ``k``, and
``2k + 2`` continues it. Text windows are processed in batches: arrays are time-major, with the
batch axis last. An axis of length two holds the forward and backward directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# One ID per ASCII character, plus a final ID shared by all non-ASCII characters.
VOCAB_SIZE = 129
FORBIDDEN_TRANSITION_SCORE = -1e4


class Tagger(NamedTuple):
    """Model weights. LSTM gates are ordered input, forget, output, candidate."""

    embedding: np.ndarray  # (embedding_dim, VOCAB_SIZE)
    recurrent: (
        np.ndarray
    )  # (directions, 4 * hidden_size, hidden_size + embedding_dim + 1)
    output: np.ndarray  # (directions, num_tags, hidden_size)
    transitions: np.ndarray  # indexed by [from_tag, to_tag]


def encode_characters(text: str) -> np.ndarray:
    """Map each code point to its vocabulary ID."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, VOCAB_SIZE - 1).astype(np.uint8)


def init_tagger(
    num_entity_types: int,
    embedding_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Tagger:
    """Initialise a tagger with random weights and a positive forget gate bias."""
    fan_in = hidden_size + embedding_dim
    recurrent = rng.normal(0, fan_in**-0.5, (2, 4 * hidden_size, fan_in + 1))
    recurrent[:, hidden_size : 2 * hidden_size, -1] = 2
    num_tags = 2 * num_entity_types + 1
    embedding = rng.normal(size=(embedding_dim, VOCAB_SIZE))
    output = np.zeros((2, num_tags, hidden_size))
    # Start with similar embeddings within each class: digits, lowercase and uppercase letters.
    for first, last in ("09", "az", "AZ"):
        class_embeddings = embedding[:, ord(first) : ord(last) + 1]
        class_embeddings[:] = class_embeddings[:, :1] + 0.2 * class_embeddings
    params = embedding, recurrent, output, np.zeros((num_tags, num_tags))
    return Tagger(*[param.astype(np.float32) for param in params])


def train(
    tagger: Tagger,
    char_ids: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 40,
    learning_rate: float = 0.06,
) -> Tagger:
    """Maximise the likelihood of ``tags`` with Adam, decaying the learning rate linearly to 0."""
    tagger = Tagger(*[param.copy() for param in tagger])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(char_ids.shape[1], size=batch_size)
        _, grads = loss_and_gradient(
            tagger, char_ids[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = min(
            1, 5 * batch_size / (1e-9 + np.sqrt(sum((grad**2).sum() for grad in grads)))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return tagger


def decode(tagger: Tagger, char_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi-decode windows, which must be sorted by descending length. Padding gets tag 0."""
    # Scores are relative to the all-outside path, so a positive final score indicates a span.
    output = tagger.output - tagger.output[:, :1]
    transitions = mask_transitions(tagger) - tagger.transitions[0, 0]
    scores = np.zeros(
        (len(char_ids) + 1, len(transitions), len(lengths)), transitions.dtype
    )
    for step, (_, _, hidden) in enumerate(_run_bilstm(tagger, char_ids, lengths)):
        forward, backward = output @ hidden
        scores[step] += forward
        scores[-2 - step] += backward

    best_incoming = transitions[0][:, None]
    for step_scores, num_active in zip(
        scores, _count_active_windows(lengths, len(scores))
    ):
        step_scores[1:, num_active:] = FORBIDDEN_TRANSITION_SCORE
        step_scores += best_incoming
        best_incoming = (step_scores[:, None] + transitions[:, :, None]).max(axis=0)

    tags = np.zeros((len(scores), len(lengths)), np.uint8)
    span_windows = np.flatnonzero(scores[-1, 0] > 0)
    for step in reversed(range(len(char_ids) if len(span_windows) else 0)):
        tags[step, span_windows] = (
            scores[step][:, span_windows] + transitions[:, tags[step + 1, span_windows]]
        ).argmax(0)
    return tags[:-1]


def mask_transitions(tagger: Tagger) -> np.ndarray:
    """Mask invalid BIO transitions: an inside tag must follow a tag of the same entity type."""
    from_tag, to_tag = np.indices(tagger.transitions.shape)
    allowed = (to_tag == 0) | (to_tag % 2 == 1) | ((from_tag + 1) // 2 == to_tag // 2)
    return np.where(allowed, tagger.transitions, FORBIDDEN_TRANSITION_SCORE)


def loss_and_gradient(
    tagger: Tagger, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the negative log-likelihood and its gradient for a batch of equal-length windows."""
    states = _run_bilstm(tagger, char_ids, np.full(char_ids.shape[1], len(char_ids)))
    gates, cells, hidden = map(
        np.array, zip(*[[buffer.copy() for buffer in state] for state in states])
    )
    emissions = _sum_directions(tagger.output @ hidden)
    loss, d_emissions, d_transitions = _crf_loss_and_gradients(
        emissions, mask_transitions(tagger), tags
    )

    d_emissions = _to_step_order(d_emissions.astype(hidden.dtype))
    d_gates = _backprop_through_time(
        tagger, gates, cells, tagger.output.mT @ d_emissions
    )
    features = _to_step_order(tagger.embedding[:, char_ids].swapaxes(0, 1))
    inputs = np.concatenate(
        [_shift_one_step(hidden), features, np.ones_like(hidden[:, :, :1])], axis=2
    )
    d_features = _sum_directions(
        tagger.recurrent[:, :, hidden.shape[2] : -1].mT @ d_gates
    )
    by_feature = d_features.swapaxes(0, 1)
    d_embedding = np.array(
        [np.bincount(char_ids.ravel(), d.ravel(), VOCAB_SIZE) for d in by_feature]
    )
    d_recurrent = (d_gates @ inputs.mT).sum(0)
    d_output = (d_emissions @ hidden.mT).sum(0)
    return loss, Tagger(d_embedding, d_recurrent, d_output, d_transitions)


def _run_bilstm(
    tagger: Tagger, char_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield (gates, cell, hidden) for both directions at each step. The buffers are reused."""
    hidden_size = tagger.output.shape[2]
    # Sigmoid is a rescaled tanh, so a single tanh call activates all four gates.
    weights = tagger.recurrent.copy()
    weights[:, : 3 * hidden_size] /= 2
    inputs = np.zeros((2, weights.shape[2], len(lengths)), weights.dtype)
    inputs[:, -1] = 1
    gates = weights @ inputs
    hidden = inputs[:, :hidden_size]
    cell = inputs[:, :hidden_size].copy()
    sigmoid_gates = gates[:, : 3 * hidden_size]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    features = tagger.embedding.take(char_ids, axis=1)
    for step, num_active in enumerate(
        _count_active_windows(lengths, len(char_ids))[::-1]
    ):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            features[:, step],
            features[:, -1 - step],
        )
        np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        cell *= forget_gate
        cell += input_gate * candidate
        cell[1, :, num_active:] = 0
        np.multiply(output_gate, np.tanh(cell), out=hidden)
        yield gates, cell, hidden


def _backprop_through_time(
    tagger: Tagger, gates: np.ndarray, cells: np.ndarray, d_hidden: np.ndarray
) -> np.ndarray:
    """Backpropagate the hidden state gradients to the gate pre-activations."""
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells)
    d_hidden_d_cell = output_gate * (1 - tanh_cells**2)
    local_grads = [
        candidate * input_gate * (1 - input_gate),
        _shift_one_step(cells) * forget_gate * (1 - forget_gate),
        tanh_cells * output_gate * (1 - output_gate),
        input_gate * (1 - candidate**2),
    ]
    d_gates = np.concatenate(local_grads, axis=2)
    hidden_weights_t = tagger.recurrent[:, :, : cells.shape[2]].mT.copy()
    d_hidden_next = d_cell_next = 0
    for step in reversed(range(len(gates))):
        d_state = d_hidden[step] + d_hidden_next
        d_cell = d_state * d_hidden_d_cell[step] + d_cell_next
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_hidden_next = hidden_weights_t @ d_gates[step]
        d_cell_next = d_cell * forget_gate[step]
    return d_gates


def _crf_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients using forward-backward."""
    exp_emissions = np.exp(emissions, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    filtered, one_hot = np.zeros((2, len(tags) + 1, *emissions.shape[1:]))
    filtered[0, 0] = one_hot[0, 0] = 1
    np.put_along_axis(one_hot[1:], tags[:, None], 1, axis=1)
    predicted = np.empty_like(exp_emissions)
    normalizers = np.empty(tags.shape)
    for step, exp_emission in enumerate(exp_emissions):
        joint = (
            np.matmul(exp_transitions.T, filtered[step], out=predicted[step])
            * exp_emission
        )
        filtered[step + 1] = joint / joint.sum(axis=0, out=normalizers[step])

    smoothed = filtered.copy()
    ratios = 1 / (predicted + 1e-300)
    for step in reversed(range(len(tags))):
        ratios[step] *= smoothed[step + 1]
        smoothed[step] *= exp_transitions @ ratios[step]

    expected = exp_transitions * (filtered[:-1] @ ratios.mT).sum(0)
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot[1:] * emissions).sum()
        - (observed * transitions).sum()
    )
    return loss, (smoothed - one_hot)[1:], expected - observed


def _count_active_windows(lengths: np.ndarray, num_positions: int) -> list[int]:
    """Count the windows that are not padded at each position. ``lengths`` must be descending."""
    return np.searchsorted(-lengths, -np.arange(num_positions)).tolist()


def _to_step_order(by_position: np.ndarray) -> np.ndarray:
    return np.stack([by_position, by_position[::-1]], axis=1)


def _sum_directions(by_step: np.ndarray) -> np.ndarray:
    return by_step[:, 0] + by_step[::-1, 1]


def _shift_one_step(by_step: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(by_step[:1]), by_step[:-1]])
