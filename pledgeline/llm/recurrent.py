"""Forward and backward passes of a bidirectional GRU with attention pooling.

The network takes windows of word embeddings and outputs one logit per window. ``Weights`` maps
parameter names to plain arrays. Hidden states have shape (step, unit, window), so every operation
runs over long, contiguous rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with update, reset and candidate rows per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _gru_forward(
    weights: Weights, direction: int, inputs: np.ndarray, states: np.ndarray
) -> list[tuple]:
    """Fill one direction's ``states`` in place and return the per-step cache for backprop."""
    units = states.shape[1]
    state, cache = np.zeros_like(states[0]), []
    for step, vectors in enumerate(inputs):
        input_proj = weights["input"][direction] @ vectors.T
        input_proj += weights["gate_bias"][direction]
        hidden_proj = weights["recurrent"][direction] @ state
        gates = sigmoid(input_proj[: 2 * units] + hidden_proj[: 2 * units])
        update = gates[:units]
        reset = gates[units:]
        candidate_proj = hidden_proj[2 * units :]
        candidate = np.tanh(input_proj[2 * units :] + reset * candidate_proj)
        cache.append((state, update, reset, candidate_proj, candidate))
        state = np.add(state, update * (candidate - state), out=states[step])
    return cache


def _gru_backward(
    weights: Weights,
    direction: int,
    inputs: np.ndarray,
    cache: list[tuple],
    d_states: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return one direction's weight and input gradients, given its hidden state gradients."""
    d_input_proj = np.empty(
        (len(cache), 3 * d_states.shape[1], d_states.shape[2]), d_states.dtype
    )
    d_recurrent, d_next = 0, 0
    for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_states[step] + d_next
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate])
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.T
        d_next = (
            d_state * (1 - update) + weights["recurrent"][direction].T @ d_hidden_proj
        )
    gradients = {
        "input": (d_input_proj @ inputs).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 2))[:, None],
    }
    return gradients, d_input_proj.transpose(0, 2, 1) @ weights["input"][direction]


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, window, feature).

    ``mask`` has shape (step, window) and is true for words. Padding is excluded from attention.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        self._weights, self._inputs = weights, inputs
        shape = (len(inputs), len(weights["output"]), inputs.shape[1])
        self._states = np.empty(shape, inputs.dtype)
        self._steps = [
            _gru_forward(weights, direction, inputs[order], states[order])
            for direction, (order, states) in enumerate(
                zip(_DIRECTIONS, np.split(self._states, 2, 1))
            )
        ]
        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._opinions = weights["output"] @ self._states
        self._pooled = (self._attention * self._opinions).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self._weights
        d_step_logits = d_logits * self._attention
        d_attention_scores = d_step_logits * (self._opinions - self._pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attention_scores[:, None]
        )
        dir_grads, d_inputs = [], 0
        for direction, (order, d_dir_states) in enumerate(
            zip(_DIRECTIONS, np.split(d_states, 2, 1))
        ):
            inputs = self._inputs[order]
            cache = self._steps[direction]
            grads, d_dir_inputs = _gru_backward(
                weights, direction, inputs, cache, d_dir_states[order]
            )
            dir_grads.append(grads)
            d_inputs = d_inputs + d_dir_inputs[order]
        gradients = {
            name: np.stack([g[name] for g in dir_grads]) for name in dir_grads[0]
        }
        gradients["attention"] = np.einsum(
            "sw,suw->u", d_attention_scores, self._states
        )
        gradients["output"] = np.einsum("sw,suw->u", d_step_logits, self._states)
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs


class Adam:
    """Adam optimiser with decoupled weight decay. Updates the given weights in place."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: dict[str, float]
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            values = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            values *= 1 - self._decay.get(name, 0)
            values -= step_size * mean / (np.sqrt(mean_square) + 1e-5)
