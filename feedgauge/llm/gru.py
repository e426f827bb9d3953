"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Inputs have shape (steps, batch, features). Internally, both directions are stacked and computed together, with the
batch on the last axis so that each gate is a contiguous array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Far enough below any attention score that masked positions get zero weight after the softmax.
MASK_VALUE = -1e4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GRUNetwork(NamedTuple):
    """Model weights. The first three fields stack rows for the update gate, reset gate and candidate state."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, features: int, hidden: int, rng: np.random.Generator) -> GRUNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        gates = (
            init_weights(2, 3 * hidden, features),
            init_weights(2, 3 * hidden, hidden),
            np.zeros((2, 3 * hidden, 1), "f"),
        )
        return cls(
            *gates, init_weights(2 * hidden), init_weights(2 * hidden), np.zeros(1, "f")
        )


class ForwardPass:
    """A forward pass over a batch of padded sequences. ``logits`` holds one value per sequence.

    ``mask`` has shape (steps, batch) and is false for padding. Calling ``gradients`` requires ``learning=True``.
    """

    def __init__(
        self,
        network: GRUNetwork,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        self._network = network
        hidden = network.from_state.shape[-1]
        self._inputs = np.stack((inputs, inputs[::-1]), axis=1)
        self._states = np.zeros(
            (len(inputs) + 1, 2, hidden, inputs.shape[1]), inputs.dtype
        )
        self._steps = []
        for step, step_inputs in enumerate(self._inputs):
            state = self._states[step]
            input_proj = network.from_input @ step_inputs.mT + network.gate_bias
            state_proj = network.from_state @ state
            gates = sigmoid(input_proj[:, :-hidden] + state_proj[:, :-hidden])
            candidate = np.tanh(
                input_proj[:, -hidden:] + gates[:, hidden:] * state_proj[:, -hidden:]
            )
            self._states[step + 1] = candidate + gates[:, :hidden] * (state - candidate)
            if learning:
                self._steps.append((gates, candidate, state_proj[:, -hidden:]))

        self._outputs = np.concatenate(
            (self._states[1:, 0], self._states[:0:-1, 1]), axis=1
        )
        scores = np.where(mask, network.attention @ self._outputs, MASK_VALUE)
        weights = np.exp(scores - scores.max(axis=0))
        self._weights = weights / weights.sum(axis=0)
        # Projecting each step before the weighted sum is equivalent to projecting the pooled state.
        self._values = network.output @ self._outputs
        self.logits = (self._weights * self._values).sum(axis=0) + network.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[GRUNetwork, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        network = self._network
        hidden = self._states.shape[2]
        d_values = self._weights * d_logits
        d_scores = d_values * (self._values - (self.logits - network.output_bias))
        d_outputs = (
            network.output[:, None] * d_values[:, None]
            + network.attention[:, None] * d_scores[:, None]
        )
        d_states = np.stack((d_outputs[:, :hidden], d_outputs[::-1, hidden:]), axis=1)

        d_input_proj = np.empty(
            (len(self._steps), 2, 3 * hidden, len(d_logits)), d_states.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_recurrent = 0
        for step, (gates, candidate, state_proj) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_states[step] + d_recurrent
            update = gates[:, :hidden]
            reset = gates[:, hidden:]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates = np.concatenate(
                (d_state * (self._states[step] - candidate), d_candidate * state_proj),
                axis=1,
            )
            d_input_proj[step, :, :-hidden] = d_state_proj[step, :, :-hidden] = (
                d_gates * gates * (1 - gates)
            )
            d_input_proj[step, :, -hidden:], d_state_proj[step, :, -hidden:] = (
                d_candidate,
                d_candidate * reset,
            )
            d_recurrent = d_state * update + network.from_state.mT @ d_state_proj[step]

        d_inputs = d_input_proj.mT @ network.from_input
        d_weights = GRUNetwork(
            (d_input_proj @ self._inputs).sum(axis=0),
            (d_state_proj @ self._states[:-1].mT).sum(axis=0),
            d_input_proj.sum(axis=(0, 3))[..., None],
            np.einsum("thb,tb->h", self._outputs, d_scores),
            np.einsum("thb,tb->h", self._outputs, d_values),
            d_logits.sum(keepdims=True),
        )
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, params: list[np.ndarray], learning_rates: list[float]) -> None:
        self._moments = [
            (p, lr, np.zeros_like(p), np.zeros_like(p))
            for p, lr in zip(params, learning_rates)
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], scale: float = 1.0) -> None:
        self._steps += 1
        for (param, lr, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-5
            param -= scale * lr * first_moment / (1 - 0.9**self._steps) / denominator
