"""A NumPy implementation of a character-level BiLSTM-CRF (Lample et al., 2016).

The model runs on every character of a corpus, so it is small and uses cheap activation functions:
hard sigmoid for the gates and softsign for the cell. Tag 0 means outside any span.

Equal-length windows are processed in batches. Arrays have time as their first axis and batch as
their last; both directions are computed together along an axis of length two.
"""

import numpy as np

from roadwatch.llm.fitting import Weights

FLOAT32_ONE = np.float32(1)


class LstmCrfTagger:
    def __init__(self, weights: Weights):
        self.weights = weights
        self.units = weights["gates"].shape[1] // 4

    @classmethod
    def untrained(
        cls, vocab_size: int, n_tags: int, units: int, rng: np.random.Generator
    ):
        embed_dim = units - 1
        gates = rng.normal(0, 0.1, (2, 4 * units, embed_dim + units + 1))
        gates[:, 3 * units :] *= 4
        # Biases for the input, forget and output gates and the candidate cell state.
        gates[:, :, -1] = np.repeat([0.5, 0.7, 0.6, 0.0], units)
        weights = {
            "embedding": rng.normal(0, 0.5, (embed_dim, vocab_size)),
            "gates": gates,
            "emission": rng.normal(0, 0.5, (2, n_tags, units)),
            "tag_bias": np.zeros((n_tags, 1)),
            "transition": 2.0 * np.eye(n_tags) - 2,
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def emissions(self, char_ids: np.ndarray) -> np.ndarray:
        """Return the emission score for each time step, tag and sequence."""
        return self._emit(self._run(char_ids))

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence using Viterbi decoding."""
        transition = self.weights["transition"]
        tags = np.zeros((len(emissions), emissions.shape[2]), np.int8)
        if len(batch_indices := np.flatnonzero(self._best_span_bound(emissions) > 0)):
            scores = emissions.take(batch_indices, axis=2)
            for step in range(1, len(scores)):
                scores[step] += (
                    scores[step - 1][:, None] + transition[:, :, None]
                ).max(axis=0)
            next_transition = 0
            for step in reversed(range(len(scores))):
                tags[step, batch_indices] = best_tags = (
                    scores[step] + next_transition
                ).argmax(axis=0)
                next_transition = transition[:, best_tags]
        return tags

    def gradients(self, char_ids: np.ndarray, tags: np.ndarray) -> Weights:
        """Compute the gradients of the negative log-likelihood of the ground-truth tags."""
        weights = self.weights
        units = self.units
        cache = []
        inputs = self._run(char_ids, cache)
        d_emission, d_transition = self._crf_gradients(self._emit(inputs), tags)
        d_bidirectional = np.stack([d_emission, d_emission[::-1]], axis=1)
        d_output = weights["emission"].transpose(0, 2, 1) @ d_bidirectional

        # Derivatives of the cell state (hidden state for the output gate) w.r.t. pre-activations.
        gates, prev_cell, cell_act = map(np.stack, zip(*cache))
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        d_gates = np.concatenate(
            [candidate, prev_cell, cell_act, in_gate * (1 - abs(candidate)) ** 2],
            axis=2,
        )
        d_gates[:, :, : 3 * units] *= abs(gates[:, :, : 3 * units] - 0.5) < 0.5
        d_state_d_cell = out_gate * (1 - abs(cell_act)) ** 2

        gate_weights_t = weights["gates"].transpose(0, 2, 1).copy()
        d_inputs = np.zeros_like(inputs)
        d_cell = np.zeros_like(prev_cell[0])
        for step in reversed(range(len(char_ids))):
            d_state = d_output[step] + d_inputs[step + 1, :, -1 - units : -1]
            d_cell += d_state * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            np.matmul(gate_weights_t, d_gates[step], out=d_inputs[step])
            d_cell *= forget_gate[step]

        embed_dim, vocab_size = weights["embedding"].shape
        d_embedded = d_inputs[:-1, 0, :embed_dim] + d_inputs[-2::-1, 1, :embed_dim]
        states = inputs[1:, :, -1 - units : -1]
        return {
            "embedding": np.array(
                [
                    np.bincount(char_ids.ravel(), d_embedded[:, i].ravel(), vocab_size)
                    for i in range(embed_dim)
                ]
            ),
            "gates": (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            "emission": (d_bidirectional @ states.swapaxes(2, 3)).sum(axis=0),
            "tag_bias": d_emission.sum(axis=(0, 2))[:, None],
            "transition": d_transition,
        }

    def _run(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return the gate inputs: embedding, previous state and bias term.

        The result has one extra time step, which holds the final hidden state.
        """
        units, (n_steps, batch_size), gate_weights = (
            self.units,
            char_ids.shape,
            self.weights["gates"],
        )
        inputs = np.empty(
            (n_steps + 1, 2, gate_weights.shape[2], batch_size), np.float32
        )
        char_ids = char_ids.astype(np.intp)
        for dim, values in enumerate(self.weights["embedding"]):
            inputs[:-1, 0, dim] = inputs[-2::-1, 1, dim] = values.take(
                char_ids, mode="wrap"
            )
        states = inputs[:, :, -1 - units : -1]
        states[0], inputs[:, :, -1] = 0, 1

        # Store each gate contiguously so NumPy can process it as one flat array.
        gates = np.empty((4, units, 2, batch_size), np.float32)
        in_gate, forget_gate, out_gate, candidate = gates
        gates_view = gates.reshape(4 * units, 2, batch_size).swapaxes(0, 1)
        cell, cell_act = np.zeros((2, units, 2, batch_size), np.float32)
        for step in range(n_steps):
            np.matmul(gate_weights, inputs[step], out=gates_view)
            gates[:3].clip(0 * FLOAT32_ONE, FLOAT32_ONE, out=gates[:3])
            candidate /= np.add(
                np.abs(candidate, out=cell_act), FLOAT32_ONE, out=cell_act
            )
            prev_cell = cell
            cell = forget_gate * cell
            cell += np.multiply(in_gate, candidate, out=cell_act)
            np.divide(
                cell,
                np.add(np.abs(cell, out=cell_act), FLOAT32_ONE, out=cell_act),
                out=cell_act,
            )
            if cache is not None:
                cache.append(
                    (
                        gates_view.copy(),
                        prev_cell.swapaxes(0, 1),
                        cell_act.swapaxes(0, 1).copy(),
                    )
                )
            cell_act *= out_gate
            states[step + 1] = cell_act.swapaxes(0, 1)
        return inputs

    def _emit(self, inputs: np.ndarray) -> np.ndarray:
        forward_weights, backward_weights = self.weights["emission"]
        states = inputs[1:, :, -1 - self.units :]
        emissions = (
            np.hstack([forward_weights, self.weights["tag_bias"]]) @ states[:, 0]
        )
        emissions += backward_weights @ states[::-1, 1, :-1]
        return emissions

    def _best_span_bound(self, emissions: np.ndarray) -> np.ndarray:
        """Return a per-sequence upper bound on the score gain of any span over tag 0.

        The bound uses the best tag and transition at each step. If it is not positive, the
        all-zero path is optimal, which lets most sequences skip Viterbi decoding.
        """
        gain = self.weights["transition"] - self.weights["transition"][0, 0]
        max_incoming = gain[1:, 1:].max(axis=0)
        entry_gain = (gain[0, 1:] - max_incoming).max()
        exit_gain = gain[1:, 0].max()
        bound = emissions[0, 1:].max(axis=0) - emissions[0, 0]
        max_bound = np.full_like(bound, -np.inf)
        for scores in emissions[1:]:
            max_bound = np.maximum(max_bound, bound + exit_gain)
            bound = (
                bound.clip(entry_gain)
                + (scores[1:] + max_incoming[:, None]).max(axis=0)
                - scores[0]
            )
        return np.maximum(max_bound, bound)

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute expected minus observed tag and transition counts using forward-backward."""
        exp_trans = np.exp(self.weights["transition"].astype(float))
        exp_emissions = np.exp(
            emissions - emissions.max(axis=1, keepdims=True), dtype=float
        )
        alpha = exp_emissions.copy()
        beta = exp_emissions.copy()
        for step in range(1, len(exp_emissions)):
            alpha[step] *= exp_trans.T @ (alpha[step - 1] / alpha[step - 1].sum(axis=0))
            beta[-1 - step] *= exp_trans @ (beta[-step] / beta[-step].sum(axis=0))
        normalisers = (alpha[:-1] * (exp_trans @ beta[1:])).sum(axis=1, keepdims=True)
        expected = exp_trans * (
            (alpha[:-1] / normalisers) @ beta[1:].swapaxes(1, 2)
        ).sum(axis=0)
        observed = np.bincount(
            (tags[:-1] * len(exp_trans) + tags[1:]).ravel(), minlength=exp_trans.size
        )

        alpha[:-1] *= exp_trans @ beta[1:]
        d_emission = alpha / alpha.sum(axis=1, keepdims=True)
        d_emission -= tags[:, None] == np.arange(len(exp_trans))[:, None]
        return d_emission.astype(np.float32), expected - observed.reshape(
            exp_trans.shape
        )
