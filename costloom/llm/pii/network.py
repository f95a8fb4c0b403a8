"""A bidirectional LSTM with a linear-chain CRF output layer (BiLSTM-CRF), including backpropagation.

Arrays have shape (position, feature, window), so each step processes a batch of windows. The gates use piecewise
linear activations (hard sigmoid and hard tanh), which makes inference several times cheaper than smooth ones.
The cell state is also clipped so that it can't drift in windows longer than those seen in training.
Tags use the BIO scheme: 0 is outside any span, 2n + 1 begins a span of kind n, and 2n + 2 continues it.
"""

from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0
_FORBIDDEN_SCORE = -1e4


class Network(NamedTuple):
    embedding: np.ndarray  # feature, symbol
    gates: (
        np.ndarray
    )  # direction, (input, forget and output gates, candidate), (state, embedding, 1)
    emission: np.ndarray  # direction, tag, state
    bias: np.ndarray  # tag, 1
    transitions: np.ndarray  # previous tag, next tag

    @classmethod
    def initial(
        cls,
        families: np.ndarray,
        num_kinds: int,
        hidden_dim: int,
        embed_dim: int,
        seed: int,
    ) -> "Network":
        """Initialize random weights. Symbols in the same family, such as digits, start with similar embeddings."""
        rng = np.random.default_rng(seed)
        num_tags = 2 * num_kinds + 1
        embedding = rng.normal(0, 0.7, (embed_dim, families.max() + 1))[:, families]
        embedding += rng.normal(0, 0.05, embedding.shape)
        gates = rng.normal(0, 0.1, (2, 4 * hidden_dim, hidden_dim + embed_dim + 1))
        gates[:, 3 * hidden_dim :] *= 2.5
        gates[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0.0], hidden_dim)
        emission = rng.normal(0, 0.3, (2, num_tags, hidden_dim))
        weights = (
            embedding,
            gates,
            emission,
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(np.ascontiguousarray(weight, np.float32) for weight in weights))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using the Viterbi algorithm."""
        trellis = self.scores(self.states(symbols))
        transitions = self.allowed_transitions()
        # Make scores relative to the all-outside path, so only windows scoring above 0 contain a span.
        trellis -= trellis[:, [OUTSIDE_TAG]]
        transitions -= transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        batched_transitions = np.repeat(
            transitions[:, :, None], symbols.shape[1], axis=2
        )
        path_scores = np.empty_like(batched_transitions)
        for previous, current in zip(trellis, trellis[1:]):
            path_scores[:] = previous[:, None]
            path_scores += batched_transitions
            current += path_scores.max(axis=0)
        tags = np.full(symbols.shape, OUTSIDE_TAG, np.uint8)
        windows_with_spans = np.flatnonzero(trellis[-1].max(axis=0) > 0)
        if windows_with_spans.size:
            trellis = trellis[:, :, windows_with_spans]
            next_transition = 0
            for position in reversed(range(len(symbols))):
                tags[position, windows_with_spans] = tag = (
                    trellis[position] + next_transition
                ).argmax(axis=0)
                next_transition = transitions[:, tag]
        return tags

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log-likelihood of the tags, summed over the windows, and its gradient."""
        cache: list = []
        states = self.states(symbols, cache)
        loss, d_scores, d_transitions = _crf_loss(
            self.scores(states), self.allowed_transitions(), tags
        )
        hidden_dim = self.emission.shape[2]
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(states.dtype)
        d_states = np.zeros_like(states)
        d_states[1:, :, :hidden_dim] = self.emission.mT @ d_scores

        activations = np.stack([cache[: len(symbols)], cache[len(symbols) :]], axis=1)
        gates, cells = np.split(activations, [4 * hidden_dim], axis=2)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        previous_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        local_grads = np.concatenate(
            [candidate, previous_cells, cells, input_gate], axis=2
        )
        d_gates = local_grads * ((gates > self._floors()) & (gates < 1))
        unclipped, d_cell = np.abs(cells) < 1, 0
        for step in reversed(range(len(symbols))):
            d_output = d_states[step + 1, :, :hidden_dim]
            d_cell = (d_cell + d_output * output_gate[step]) * unclipped[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            d_states[step] += self.gates.mT @ d_gates[step]
            d_cell *= forget_gate[step]

        d_embedded = (
            d_states[:-1, 0, hidden_dim:-1] + d_states[-2::-1, 1, hidden_dim:-1]
        ).swapaxes(0, 1)
        vocab_size = self.embedding.shape[1]
        return loss, Network(
            np.stack(
                [
                    np.bincount(symbols.ravel(), feature.ravel(), vocab_size)
                    for feature in d_embedded
                ]
            ),
            (d_gates @ states[:-1].mT).sum(axis=0),
            (d_scores @ states[1:, :, :hidden_dim].mT).sum(axis=0),
            d_scores[:, 0].sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the LSTM in both directions.

        Row t holds each direction's input at its step t: the previous hidden state, the symbol embedding and a
        constant 1 for the bias.
        """
        (steps, num_windows), hidden_dim = symbols.shape, self.emission.shape[2]
        states = np.empty(
            (steps + 1, 2, self.gates.shape[2], num_windows), self.gates.dtype
        )
        embedded = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        states[:-1, 0, hidden_dim:-1], states[:-1, 1, hidden_dim:-1] = (
            embedded,
            embedded[::-1],
        )
        states[0, :, :hidden_dim], states[:, :, -1] = 0, 1
        gates = np.empty((4 * hidden_dim, num_windows), states.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        # Full-shape bounds keep the comparisons on NumPy's vectorized path.
        gate_min = np.zeros_like(gates) + self._floors()
        gate_max = np.ones_like(gates)
        cell_min = gate_min[-hidden_dim:]
        cell_max = gate_max[-hidden_dim:]
        for weights, direction_states in zip(self.gates, states.swapaxes(0, 1)):
            cell = np.zeros_like(forget_gate)
            for step_input, output in zip(
                direction_states, direction_states[1:, :hidden_dim]
            ):
                np.matmul(weights, step_input, out=gates)
                np.minimum(np.maximum(gates, gate_min, out=gates), gate_max, out=gates)
                cell *= forget_gate
                cell += np.multiply(input_gate, candidate, out=output)
                np.minimum(np.maximum(cell, cell_min, out=cell), cell_max, out=cell)
                np.multiply(output_gate, cell, out=output)
                if cache is not None:
                    cache.append(np.concatenate([gates, cell]))
        return states

    def scores(self, states: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position."""
        hidden_dim = self.emission.shape[2]
        scores = self.emission[0] @ states[1:, 0, :hidden_dim]
        scores += self.emission[1] @ states[:0:-1, 1, :hidden_dim]
        scores += self.bias
        return scores

    def allowed_transitions(self) -> np.ndarray:
        """Return the transition scores, masked so that an inside tag can only follow a tag of the same kind."""
        tag = np.arange(len(self.transitions))
        kind = (tag + 1) // 2
        is_inside = (tag != OUTSIDE_TAG) & (tag % 2 == 0)
        return np.where(
            is_inside & (kind[:, None] != kind), _FORBIDDEN_SCORE, self.transitions
        )

    def _floors(self) -> np.ndarray:
        return np.repeat(
            np.array([0, 0, 0, -1], self.gates.dtype), self.emission.shape[2]
        )[:, None]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to scores and transitions, using scaled forward-backward."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_scores /= scale
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts
