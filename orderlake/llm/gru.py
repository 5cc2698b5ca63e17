"""A GRU language model (Cho et al., 2014) that runs on the token ids of a single task.

The output is a class-factored softmax (Goodman, 2001): P(word) = P(class) * P(word | class), so
each token is scored against the classes and the words of one class, not the whole vocabulary.
Arrays are feature-major, which keeps each gate contiguous and vectorises sums across tokens.
"""

import math
from dataclasses import dataclass

import numpy as np

from orderlake.llm.texts import offsets

# Ends every document. As an input, it marks the start of the next one and resets the hidden state.
EOS_ID = 0

_WINDOW = 24
_MAX_LANES = 512


@dataclass(frozen=True)
class Architecture:
    """Model layout: the `hidden` size, and each class's first token id followed by the vocab size."""

    hidden: int
    class_starts: np.ndarray

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, hidden: int, classes: int
    ) -> "Architecture":
        """Bin tokens by equal square-root frequency mass, so frequent tokens get small classes."""
        mass = offsets(np.sqrt(counts + 1).astype(np.int64))
        return cls(
            hidden,
            np.unique(np.searchsorted(mass, np.linspace(0, mass[-1], classes + 1))),
        )

    @property
    def shapes(self) -> list[tuple[int, int]]:
        hidden = self.hidden
        vocab_size = self.class_starts[-1]
        classes = len(self.class_starts) - 1
        gate_size = 3 * hidden
        return [
            (vocab_size, hidden),
            (gate_size, hidden),
            (gate_size, hidden),
            (gate_size, 1),
            (classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]


class Network:
    """A GRU for a given `Architecture`, with its weights stored as views of one `flat` vector.

    The last column of `to_class` and `to_word` is a bias.
    """

    def __init__(self, architecture: Architecture, flat: np.ndarray | None = None):
        shapes = architecture.shapes
        bounds = offsets([rows * columns for rows, columns in shapes])
        self.architecture = architecture
        self.flat = (
            np.zeros(bounds[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        views = map(np.reshape, np.split(self.flat, bounds[1:-1]), shapes)
        (
            self.embed,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_word,
        ) = views
        sizes = np.diff(architecture.class_starts)
        self._class_of = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)

    @classmethod
    def initial(cls, architecture: Architecture, counts: np.ndarray) -> "Network":
        """Initialise the GRU randomly and the output biases from the smoothed unigram `counts`."""
        network = cls(architecture)
        rng = np.random.default_rng(0)
        hidden = architecture.hidden
        network.embed[:] = rng.normal(0, 0.1, network.embed.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(0, hidden**-0.5, weights.shape)
        # Spread the initial update gates from near 0 to 0.5 to cover a range of memory timescales.
        network.bias[:hidden, 0] = np.linspace(-3, 0, hidden)
        class_counts = np.add.reduceat(counts + 1.0, architecture.class_starts[:-1])
        network.to_class[:, -1] = np.log(class_counts / class_counts.sum())
        network.to_word[:, -1] = np.log(
            (counts + 1.0) / class_counts[network._class_of]
        )
        return network

    def train(
        self, ids: np.ndarray, rate: float, updates: int, epochs: int = 1
    ) -> None:
        """Train on every token in `ids` using Adam, decaying the learning rate from `rate`.

        The stream is split into a batch of parallel sequences, sized for about `updates` steps per
        epoch. Backpropagation is truncated at window boundaries, but the hidden state carries over.
        """
        batch_size = min(max(len(ids) // (updates * _WINDOW), 1), _MAX_LANES)
        seq_len = -(-len(ids) // batch_size)
        inputs, targets = (
            np.ascontiguousarray(np.resize(stream, (batch_size, seq_len)).T)
            for stream in (np.roll(ids, 1), ids)
        )
        starts = range(0, seq_len, _WINDOW)
        gradient = Network(self.architecture)
        optimiser = _Adam(len(self.flat), rate, epochs * len(starts))
        # Hidden states lie in [-1, 1], so clipping the output weights prevents overflow in exp.
        max_weight = 48 / self.architecture.hidden
        for _ in range(epochs):
            state = np.zeros((self.architecture.hidden, batch_size), np.float32)
            for start in starts:
                window = slice(start, start + _WINDOW)
                state = self.backpropagate(
                    inputs[window], targets[window], state, gradient
                )
                self.flat -= optimiser.step(gradient.flat)
                for weights in (self.to_class[:, :-1], self.to_word[:, :-1]):
                    np.clip(weights, -max_weight, max_weight, out=weights)

    def log_likelihoods(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, from its first token through `EOS_ID`.

        Documents are batched by length, and the hidden state carries through each whole document.
        """
        starts = offsets(lengths)[:-1]
        inputs = np.roll(ids, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MAX_LANES):
            active_docs = longest_first[batch_start : batch_start + _MAX_LANES]
            position = 0
            state = np.zeros((self.architecture.hidden, len(active_docs)), np.float32)
            while len(active_docs := active_docs[lengths[active_docs] > position]):
                # Grow the window as documents finish, capped at the median length to limit padding.
                median_length = lengths[active_docs[len(active_docs) // 2]]
                stop = min(
                    position + _WINDOW * _MAX_LANES // len(active_docs), median_length
                )
                steps = np.arange(position, stop)[:, None]
                position = stop
                mask = steps < lengths[active_docs]
                idx = starts[active_docs] + steps * mask
                _, states, _ = self._recur(inputs[idx], state[:, : len(active_docs)])
                log_probs, _ = self._predict(states, ids[idx].ravel())
                totals[active_docs] += (log_probs.reshape(idx.shape) * mask).sum(
                    axis=0, dtype=np.float64
                )
                state = states[-1]
        return totals

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: "Network",
    ) -> np.ndarray:
        """Write the gradient of a window's summed loss to `gradient` and return the final state.

        `inputs` and `targets` are token ids of shape (steps, batch size).
        """
        hidden = self.architecture.hidden
        gradient.flat[:] = 0
        embedded, states, trace = self._recur(inputs, state, keep_trace=True)
        _, grad_outputs = self._predict(states, targets.ravel(), gradient)

        grad_state = np.zeros_like(state)
        grad_gates = np.empty((3 * hidden, state.shape[1]), np.float32)
        grad_embedded = np.empty((hidden, *inputs.shape), np.float32)
        grad_update, grad_reset, grad_candidate = grad_gates.reshape(3, hidden, -1)
        ones = np.ones((state.shape[1], 1), np.float32)
        for step in reversed(range(len(inputs))):
            state_mask, prev_state, gates, recurrent_candidate, candidate = trace[step]
            grad_state += grad_outputs[step]
            gated_grad = grad_state * gates[:hidden]
            np.multiply(gated_grad, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(grad_state, candidate - prev_state, out=grad_update)
            np.multiply(grad_candidate, recurrent_candidate, out=grad_reset)
            grad_gates[: 2 * hidden] *= gates - gates * gates
            gradient.from_input += grad_gates @ embedded[step]
            gradient.bias += grad_gates @ ones
            grad_embedded[:, step] = self.from_input.T @ grad_gates
            grad_candidate *= gates[hidden:]
            gradient.from_state += grad_gates @ prev_state.T
            grad_state -= gated_grad
            grad_state += self.from_state.T @ grad_gates
            grad_state *= state_mask
        tokens = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(grad_embedded):
            gradient.embed[:, unit] = np.bincount(
                tokens, values.ravel(), len(self.embed)
            )
        return states[-1]

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray, keep_trace: bool = False
    ) -> tuple:
        """Run the forward pass; return embeddings, per-step states and activations for backprop."""
        hidden = self.architecture.hidden
        embedded = self.embed.take(inputs, axis=0)
        state_masks = (inputs != EOS_ID).astype(np.float32)
        states = np.empty((len(inputs), *state.shape), np.float32)
        trace = []
        for vectors, state_mask, next_state in zip(embedded, state_masks, states):
            prev_state = state * state_mask
            input_proj = self.from_input @ vectors.T
            input_proj += self.bias
            recurrent_proj = self.from_state @ prev_state
            gates = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            recurrent_candidate = recurrent_proj[2 * hidden :]
            gates += recurrent_proj[: 2 * hidden]
            _sigmoid_inplace(gates)
            candidate += gates[hidden:] * recurrent_candidate
            np.tanh(candidate, out=candidate)
            state = np.add(
                prev_state, gates[:hidden] * (candidate - prev_state), out=next_state
            )
            if keep_trace:
                trace.append(
                    (state_mask, prev_state, gates, recurrent_candidate, candidate)
                )
        return embedded, states, trace

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability, and the state gradients if `gradient` is given."""
        steps, hidden, batch_size = states.shape
        features = np.ones((steps, batch_size, hidden + 1), np.float32)
        features[..., :hidden] = states.swapaxes(1, 2)
        classes = self._class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        features = features.reshape(-1, hidden + 1).take(order, axis=0)
        targets = targets.take(order).astype(np.intp)
        classes = classes.take(order).astype(np.intp)

        grad_features = np.zeros_like(features) if gradient else None
        log_probs = np.empty(len(targets), np.float32)
        for start in range(0, len(targets), 2048):
            rows = slice(start, start + 2048)
            grads = (gradient.to_class, grad_features[rows]) if gradient else ()
            log_probs[rows] = _softmax_layer(
                self.to_class, features[rows], classes[rows], *grads
            )
        class_starts = self.architecture.class_starts.tolist()
        bounds = np.searchsorted(classes, np.arange(len(class_starts))).tolist()
        for start_id, stop_id, start, stop in zip(
            class_starts, class_starts[1:], bounds, bounds[1:]
        ):
            if start < stop and stop_id - start_id > 1:
                words = slice(start_id, stop_id)
                rows = slice(start, stop)
                grads = (
                    (gradient.to_word[words], grad_features[rows]) if gradient else ()
                )
                labels = targets[rows] - start_id
                log_probs[rows] += _softmax_layer(
                    self.to_word[words], features[rows], labels, *grads
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if not gradient:
            return log_probs.take(inverse_order), None
        grad_states = grad_features.take(inverse_order, axis=0).reshape(
            steps, batch_size, -1
        )[..., :hidden]
        return log_probs.take(inverse_order), grad_states.swapaxes(1, 2)


def _softmax_layer(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    grad_weights: np.ndarray | None = None,
    grad_features: np.ndarray | None = None,
) -> np.ndarray:
    """Return the log probability of each row's label, accumulating into any gradient buffers."""
    scores = weights @ features.T
    flat_indices = labels * len(labels) + np.arange(len(labels))
    logits = scores.take(flat_indices)
    sums = np.exp(scores, out=scores).sum(axis=0)
    if grad_weights is not None:
        scores *= 1 / sums
        scores.ravel()[flat_indices] -= 1
        grad_weights += scores @ features
        grad_features += scores.T @ weights
    return logits - np.log(sums)


def _sigmoid_inplace(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


class _Adam:
    """Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over `steps`."""

    def __init__(self, size: int, rate: float, steps: int):
        self._mean, self._square = np.zeros((2, size), np.float32)
        self._rate = rate
        self._steps = steps
        self._done = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        # Adding 1e-20 keeps the moment estimates of unused weights out of the slow denormal range.
        self._mean += 0.1 * (gradient - self._mean) + 1e-20
        self._square += 0.01 * (gradient * gradient - self._square) + 1e-20
        bias_correction = math.sqrt(1 - 0.99**self._done) / (1 - 0.9**self._done)
        # Epsilon is about one token's gradient contribution, so a word seen once gets a small update.
        return (rate * bias_correction) * self._mean / (np.sqrt(self._square) + 0.3)
