"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Windows are batched as the columns of a `[steps, windows]` array of symbols, so each time step is
vectorized across windows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_UPDATE, _RESET, _PROPOSAL = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_CLOSED_GATE_LOGIT = -1e4
_ADAM_BETAS = (0.9, 0.99)


class ByteNetwork(NamedTuple):
    """GRU weights, by direction. A symbol's embedding in `inputs` is added directly to each gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize the weights randomly.

        Padding closes the update gate, so it leaves the state unchanged and gets no gradient.
        """
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _UPDATE] += np.linspace(-2, 1, hidden_size)
        inputs[:, _UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, hidden_size, num_labels))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, readout, np.zeros(num_labels))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape `[labels, steps, windows]`, with 0 at padding."""
        states = [
            np.stack([state for state, *_ in self._steps(direction, symbols[order])])[
                order
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._read_out(states, symbols)

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean per-position cross-entropy against the window labels."""
        activations = [
            [
                np.stack(values)
                for values in zip(*self._steps(direction, symbols[order]))
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [cache[0][order] for cache, order in zip(activations, _DIRECTIONS)]
        valid_mask = symbols != PADDING
        logit_grad = np.moveaxis(self._read_out(states, symbols), 0, -1)
        logit_grad[:, np.arange(len(labels)), labels] -= valid_mask
        logit_grad /= valid_mask.sum()
        input_grads, recurrent_grads = zip(
            *(
                self._through_time(
                    direction,
                    symbols[order],
                    logit_grad[order] @ self.readout[direction].T,
                    *activations[direction]
                )
                for direction, order in enumerate(_DIRECTIONS)
            )
        )
        readout_grads = [
            np.tensordot(state, logit_grad, ((0, 1), (0, 1))) for state in states
        ]
        return ByteNetwork(
            *map(np.stack, (input_grads, recurrent_grads, readout_grads)),
            logit_grad.sum(axis=(0, 1))
        )

    def _steps(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
        for row in symbols:
            gates = inputs.take(row, axis=1)
            hidden_proj = state @ recurrent
            sigmoids = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoids += hidden_proj[:_PROPOSAL]
            sigmoids *= 0.5
            np.tanh(sigmoids, out=sigmoids)
            sigmoids += 1
            sigmoids *= 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            state = state + gates[_UPDATE] * (candidate - state)
            yield state, gates, hidden_proj[_PROPOSAL]

    def _read_out(self, states: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        logits = self.bias[:, None] + sum(
            weights.T @ state.reshape(symbols.size, -1).T
            for weights, state in zip(self.readout, states)
        )
        probs = np.exp(logits - logits.max(axis=0))
        probs *= (symbols != PADDING).ravel() / probs.sum(axis=0)
        return probs.reshape(-1, *symbols.shape)

    def _through_time(self, direction, symbols, state_grad, states, gates, hidden_proj):
        """Backpropagate through time and return the input and recurrent weight gradients."""
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset, candidate = np.moveaxis(gates, 1, 0)
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - prev_states) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].transpose(0, 2, 1)
        )
        for step in range(len(symbols) - 1, 0, -1):
            grad_from_gates = (
                (d_hidden_proj[step] * state_grad[step]) @ recurrent_transposed
            ).sum(axis=0)
            state_grad[step - 1] += (
                state_grad[step] * (1 - update[step]) + grad_from_gates
            )
        hidden_size = states.shape[-1]
        flat_indices = (
            symbols[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
        ).ravel()
        input_grads = [
            np.bincount(
                flat_indices, (d_gate * state_grad).ravel(), (PADDING + 1) * hidden_size
            ).reshape(-1, hidden_size)
            for d_gate in (d_update, d_reset, d_candidate)
        ]
        recurrent_grad = (
            prev_states.transpose(0, 2, 1)[:, None]
            @ (d_hidden_proj * state_grad[:, None])
        ).sum(axis=0)
        return np.stack(input_grads), recurrent_grad


def train(
    network: ByteNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> ByteNetwork:
    """Run one Adam step (Kingma and Ba, 2015) per learning rate and (symbols, labels) batch."""
    beta1, beta2 = _ADAM_BETAS
    network = ByteNetwork(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for param, grad, m, v in zip(
            network, network.gradient(*batch), first_moments, second_moments
        ):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= (
                lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-6)
            )
    return network
