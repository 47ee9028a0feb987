"""A NumPy implementation of a bidirectional GRU with attention pooling and backpropagation.

The cell follows Cho et al. (2014). Inputs have shape (time, batch, feature) and states have shape
(time, direction, unit, batch), so each step is vectorized over both directions and all windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights randomly. GRU rows are ordered as update gate, reset gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: np.float32(values) for name, values in (weights | {"bias": [0]}).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass computing ``logits`` for a batch of padded windows with the given ``lengths``."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray, learn=False
    ):
        seq_len, batch_size, _ = inputs.shape
        hidden_size = weights["state"].shape[-1]
        self._weights = weights
        self._inputs = inputs
        self._trace = []
        valid_mask = np.arange(seq_len)[:, None] < lengths
        self._live = np.stack([valid_mask, valid_mask[::-1]], axis=1)[
            :, :, None
        ].astype(np.float32)

        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), np.float32)
        state = np.zeros((2, hidden_size, batch_size), np.float32)
        for step in range(seq_len):
            input_proj = weights["input"] @ inputs[[step, -1 - step]].mT
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_state_proj = state_proj[:, -hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * candidate_state_proj
            )
            if learn:
                self._trace.append(
                    (state, update, reset, candidate_state_proj, candidate)
                )
            state = (candidate + update * (state - candidate)) * self._live[step]
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        scores = np.where(valid_mask, weights["attention"] @ self._states, -np.inf)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[-1]
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self.logits + weights["bias"])
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = np.stack(
            [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
        )

        # Derivatives of each new state w.r.t. the cell's three pre-activations, vectorized over time.
        prev_states, update, reset, candidate_state_proj, candidate = map(
            np.stack, zip(*self._trace)
        )
        candidate_deriv = (1 - update) * (1 - candidate**2)
        update_deriv = (prev_states - candidate) * update * (1 - update)
        reset_deriv = candidate_deriv * candidate_state_proj * reset * (1 - reset)
        input_proj_deriv = np.stack(
            [update_deriv, reset_deriv, candidate_deriv], axis=2
        )
        state_proj_deriv = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
        )

        grad_recurrent = np.zeros_like(prev_states[0])
        for step in reversed(range(len(prev_states))):
            grad_states[step] = grad_state = (
                grad_states[step] + grad_recurrent
            ) * self._live[step]
            grad_step_proj = (state_proj_deriv[step] * grad_state[:, None]).reshape(
                2, 3 * hidden_size, -1
            )
            grad_recurrent = (
                grad_state * update[step] + weights["state"].mT @ grad_step_proj
            )

        shape = (len(prev_states), 2, 3 * hidden_size, -1)
        grad_input_proj = (input_proj_deriv * grad_states[:, :, None]).reshape(shape)
        grad_state_proj = (state_proj_deriv * grad_states[:, :, None]).reshape(shape)
        bidirectional_inputs = np.stack([self._inputs, self._inputs[::-1]], axis=1)
        grad_weights = {
            "input": (grad_input_proj @ bidirectional_inputs).sum(axis=0),
            "state": (grad_state_proj @ prev_states.mT).sum(axis=0),
            "attention": np.einsum("tuw,tw->u", self._states, grad_scores),
            "output": np.einsum("tuw,tw->u", self._states, grad_step_logits),
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, grad in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
