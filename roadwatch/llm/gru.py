"""A NumPy implementation of a GRU network with a class-factored softmax.

The network predicts symbols, numbered so that each class is a contiguous id range. Symbol 0 is the
end-of-sequence (EOS) marker and resets the hidden state. A symbol's probability is P(class) times
P(symbol | class), so a prediction costs about twice the square root of the vocabulary size.

Texts are processed in batches. Arrays have the batch dimension as their last axis.
"""

from collections.abc import Iterator
from heapq import heapreplace
from itertools import pairwise

import numpy as np

from roadwatch.llm.arrays import offsets_to_parent_indices, concat_ranges
from roadwatch.llm.fitting import Adam, Weights

EOS_ID = 0

BATCH_SIZE = 256
BPTT_STEPS = 16
SCORING_BATCH_SIZE = 16_384

# Adam epsilon per input symbol. Damps updates for smaller gradients, such as those of rare symbols.
GRADIENT_FLOOR = 1e-5


class GruNetwork:
    """A GRU defined by `weights` and `class_starts`, whose last entry is the number of symbols."""

    def __init__(self, weights: Weights, class_starts: np.ndarray):
        self.weights = weights
        self.class_starts = class_starts
        self.class_of = offsets_to_parent_indices(class_starts).astype(np.int16)
        self.units = weights["recurrent"].shape[1]

    @classmethod
    def from_frequencies(cls, masses: np.ndarray, class_starts: np.ndarray, units: int):
        """Create an untrained network whose symbol probabilities are proportional to `masses`."""
        rng = np.random.default_rng(0)
        class_masses = np.add.reduceat(masses, class_starts[:-1])

        def with_bias(matrix: np.ndarray, bias: np.ndarray) -> np.ndarray:
            return np.column_stack([matrix, bias])

        # Bias the update gates towards the previous state so it retains several tokens of context.
        gate_bias = np.repeat([1.0, 0.0, 0.0], units)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(masses), units)),
            "input": with_bias(
                rng.normal(0, units**-0.5, (3 * units, units)), gate_bias
            ),
            "recurrent": rng.normal(0, 0.5 * units**-0.5, (3 * units, units)),
            "classes": with_bias(
                np.zeros((len(class_masses), units)),
                np.log(class_masses / masses.sum()),
            ),
            "symbols": with_bias(
                np.zeros((len(masses), units)),
                np.log(masses / class_masses[offsets_to_parent_indices(class_starts)]),
            ),
        }
        return cls(
            {name: param.astype(np.float32) for name, param in weights.items()},
            class_starts,
        )

    def learn(self, symbols: np.ndarray, optimiser: Adam, learning_rate: float) -> None:
        """Train for one epoch on concatenated texts with truncated backpropagation through time.

        The hidden state carries over between windows, but gradients stop at window boundaries.
        """
        batch_size = int(np.clip(len(symbols) ** 0.5 / 4, 1, BATCH_SIZE))
        padding = -len(symbols) % batch_size
        stream = np.concatenate([[EOS_ID], symbols, np.full(padding, EOS_ID)])
        inputs, targets = (
            ids.reshape(batch_size, -1).T for ids in (stream[:-1], stream[1:])
        )
        mask = (np.arange(len(stream) - 1) < len(symbols)).reshape(batch_size, -1).T
        state = np.zeros((self.units, batch_size), np.float32)
        for start in range(0, len(inputs), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            gradients, state = self.gradients(
                inputs[window], targets[window], mask[window], state
            )
            optimiser.step(
                gradients, learning_rate, GRADIENT_FLOOR * inputs[window].size
            )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text.

        Each text stays in one batch slot through its EOS, even if it spans multiple windows.
        """
        lengths = np.diff(offsets)
        slots, start_steps, shape = _pack_into_batch(lengths)
        indices = (concat_ranges(start_steps, lengths), np.repeat(slots, lengths))
        stream = np.full((shape[0] + 1, shape[1]), EOS_ID, symbols.dtype)
        stream[1:][indices] = symbols
        scores = np.empty(shape, np.float32)
        state = np.zeros((self.units, shape[1]), np.float32)
        window_size = SCORING_BATCH_SIZE // shape[1]
        for start in range(0, shape[0], window_size):
            window = stream[start : start + window_size + 1]
            states = self._run(window[:-1], state)[0]
            state = states[-1]
            log_probs = self._score(_add_bias_column(states), window[1:].ravel())
            scores[start : start + window_size] = log_probs.reshape(-1, shape[1])
        return scores[indices]

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Weights, np.ndarray]:
        """Return the log loss gradients for the targets selected by `mask`, and the final state."""
        weights, units = self.weights, self.units
        states, embedded, cache = self._run(inputs, state)
        gradients, d_output = self._output_gradients(
            _add_bias_column(states), targets.ravel(), np.flatnonzero(mask)
        )
        d_output = (
            d_output[:, :-1].reshape(*inputs.shape, units).transpose(0, 2, 1).copy()
        )

        d_x_proj, d_h_proj = np.empty(
            (2, len(inputs), 3 * units, inputs.shape[1]), np.float32
        )
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            state_mask, prev_state, gates, candidate_h_proj, candidate = cache[step]
            update_gate = gates[:units]
            reset_gate = gates[units:]
            d_gates = d_x_proj[step]
            d_state += d_output[step]
            d_skip = d_state * update_gate
            np.multiply(
                d_state - d_skip, 1 - candidate * candidate, out=d_gates[2 * units :]
            )
            np.multiply(d_state, prev_state - candidate, out=d_gates[:units])
            np.multiply(
                d_gates[2 * units :], candidate_h_proj, out=d_gates[units : 2 * units]
            )
            d_gates[: 2 * units] *= 2 * gates * (1 - gates)
            d_h_proj[step] = d_gates
            d_h_proj[step, 2 * units :] *= reset_gate
            d_state = (d_skip + weights["recurrent"].T @ d_h_proj[step]) * state_mask

        prev_states = np.stack([prev_state for _, prev_state, *_ in cache])
        gradients["recurrent"] = (d_h_proj @ prev_states.transpose(0, 2, 1)).sum(axis=0)
        gradients["input"] = (d_x_proj @ embedded).sum(axis=0)
        d_embedded = (weights["input"][:, :-1].T @ d_x_proj).transpose(1, 0, 2)
        input_ids = inputs.ravel().astype(np.intp)
        n_symbols = len(self.class_of)
        gradients["embedding"] = np.array(
            [np.bincount(input_ids, grad.ravel(), n_symbols) for grad in d_embedded],
            np.float32,
        ).T.copy()
        return gradients, states[-1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the forward pass. Return hidden states, embeddings and the backpropagation cache."""
        units = self.units
        embedding = self.weights["embedding"]
        embedding_table = np.column_stack(
            [embedding, np.ones(len(embedding), np.float32)]
        )
        embedded = embedding_table.take(inputs, axis=0)
        state_mask = (inputs != EOS_ID).astype(np.float32)
        states = np.empty((len(inputs), *state.shape), np.float32)
        cache = []
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            x_proj = self.weights["input"] @ embedded[step].T
            h_proj = self.weights["recurrent"] @ prev_state
            # Compute sigmoid(2x) via tanh, which is much faster.
            gates = 0.5 + 0.5 * np.tanh(x_proj[: 2 * units] + h_proj[: 2 * units])
            candidate = np.tanh(
                x_proj[2 * units :] + gates[units:] * h_proj[2 * units :]
            )
            state = np.add(
                candidate, gates[:units] * (prev_state - candidate), out=states[step]
            )
            cache.append(
                (state_mask[step], prev_state, gates, h_proj[2 * units :], candidate)
            )
        return states, embedded, cache

    def _choices(self, targets: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        """Yield the weight name, weight slice, row indices and labels for each required softmax."""
        classes = self.class_of[targets[rows]]
        yield "classes", slice(None), rows, classes
        sorted_rows = rows[np.argsort(classes, kind="stable")]
        splits = np.cumsum(np.bincount(classes, minlength=len(self.class_starts) - 1))
        for (start, end), indices in zip(
            pairwise(self.class_starts), np.split(sorted_rows, splits)
        ):
            if end - start > 1 and len(indices):
                yield "symbols", slice(start, end), indices, targets[indices] - start

    def _score(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(targets), np.float32)
        for name, weight_slice, rows, labels in self._choices(
            targets, np.arange(len(targets))
        ):
            logits = self.weights[name][weight_slice] @ states.take(rows, axis=0).T
            logits -= logits.max(axis=0)
            target_logits = logits[labels, np.arange(len(rows))]
            scores[rows] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return scores

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray, valid_rows: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "symbols")
        }
        d_states = {name: np.zeros_like(states) for name in gradients}
        for name, weight_slice, rows, labels in self._choices(targets, valid_rows):
            matrix = self.weights[name][weight_slice]
            selected_states = states.take(rows, axis=0)
            d_logits = matrix @ selected_states.T
            d_logits -= d_logits.max(axis=0)
            d_logits *= 1 / np.exp(d_logits, out=d_logits).sum(axis=0)
            d_logits[labels, np.arange(len(rows))] -= 1
            gradients[name][weight_slice] = d_logits @ selected_states
            d_states[name][rows] = d_logits.T @ matrix
        return gradients, d_states["classes"] + d_states["symbols"]


def _add_bias_column(states: np.ndarray) -> np.ndarray:
    """Flatten the states to one row per step and batch slot, appending a bias column of ones."""
    n_steps, units, batch_size = states.shape
    rows = np.ones((n_steps, batch_size, units + 1), np.float32)
    rows[:, :, :units] = states.transpose(0, 2, 1)
    return rows.reshape(-1, units + 1)


def _pack_into_batch(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Assign texts, longest first, to the least-loaded batch slot.

    Return each text's slot and start step, and the shape of the packed batch.
    """
    batch_size = int(np.clip(lengths.sum() // lengths.max(), 1, BATCH_SIZE))
    heap = [(0, slot) for slot in range(batch_size)]
    start_steps, slots = np.empty((2, len(lengths)), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable").tolist():
        start_steps[text_idx], slots[text_idx] = slot_length, shortest_slot = heap[0]
        heapreplace(heap, (slot_length + int(lengths[text_idx]), shortest_slot))
    return slots, start_steps, (max(heap)[0], batch_size)
