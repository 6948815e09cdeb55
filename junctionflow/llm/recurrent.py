"""A NumPy bidirectional GRU with attention pooling, backpropagation and an Adam optimizer.

Arrays are laid out as (time, direction, feature, window), so that each gate is a contiguous block
and one matrix multiplication advances both directions for a whole batch.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


class ForwardTrace(NamedTuple):
    """Outputs and activations of a forward pass. `steps` is empty unless `learning` was set."""

    logits: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def init_parameters(
    input_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the parameters. Gate matrix rows are ordered update, reset, candidate state."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.7 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_dim, input_dim),
        "recurrent": init_weights(2, 3 * hidden_dim, hidden_dim),
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1), np.float32),
        "attention": init_weights(2 * hidden_dim),
        "output": init_weights(2 * hidden_dim),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    params: Parameters, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> ForwardTrace:
    """Run a forward pass on (time, feature, window) inputs, attending only where `mask` is set."""
    seq_len, _, batch_size = inputs.shape
    hidden_dim = params["recurrent"].shape[-1]
    state = np.zeros((2, hidden_dim, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_dim, batch_size), inputs.dtype)
    steps = []
    for t in range(seq_len):
        tokens = inputs[[t, -1 - t]]
        x_proj = params["input"] @ tokens + params["gate_bias"]
        h_proj = params["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_dim] + h_proj[:, : 2 * hidden_dim])
        update = gates[:, :hidden_dim]
        reset = gates[:, hidden_dim:]
        candidate_proj = h_proj[:, 2 * hidden_dim :]
        candidate = np.tanh(x_proj[:, 2 * hidden_dim :] + reset * candidate_proj)
        if learning:
            steps.append((tokens, state, update, reset, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[t, :hidden_dim], states[-1 - t, hidden_dim:] = state

    scores = np.where(mask, params["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    token_logits = params["output"] @ states
    return ForwardTrace(
        (attention * token_logits).sum(axis=0) + params["bias"],
        attention,
        token_logits,
        states,
        steps,
    )


def backward(
    params: Parameters, trace: ForwardTrace, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate the logit gradients and return the parameter and input gradients."""
    d_token_logits = trace.attention * d_logits
    d_scores = d_token_logits * (trace.votes - (trace.logits - params["bias"]))
    d_states = (
        d_token_logits[:, None] * params["output"][:, None]
        + d_scores[:, None] * params["attention"][:, None]
    )
    gradients = {name: np.zeros_like(value) for name, value in params.items()}
    gradients["bias"] += d_logits.sum()
    gradients["output"] += np.einsum("tfw,tw->f", trace.states, d_token_logits)
    gradients["attention"] += np.einsum("tfw,tw->f", trace.states, d_scores)

    hidden_dim = params["recurrent"].shape[-1]
    d_inputs = np.zeros(
        (len(d_states), params["input"].shape[-1], len(d_logits)), d_states.dtype
    )
    d_state = 0
    for t, step in reversed(list(enumerate(trace.steps))):
        tokens, prev_state, update, reset, candidate_proj, candidate = step
        d_state = d_state + np.stack(
            [d_states[t, :hidden_dim], d_states[-1 - t, hidden_dim:]]
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)

        gradients["input"] += d_x_proj @ tokens.mT
        gradients["recurrent"] += d_h_proj @ prev_state.mT
        gradients["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_forward, d_reverse = params["input"].mT @ d_x_proj
        d_inputs[t] += d_forward
        d_inputs[-1 - t] += d_reverse
        d_state = d_state * update + params["recurrent"].mT @ d_h_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015), with gradients clipped to a global norm of 1."""

    def __init__(self, params: Parameters):
        self._net, self._steps = params, 0
        self._mean = {name: np.zeros_like(value) for name, value in params.items()}
        self._square = {name: np.zeros_like(value) for name, value in params.items()}

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        global_norm = float(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        )
        for name, gradient in gradients.items():
            clipped = gradient / max(1.0, global_norm)
            self._mean[name] += 0.1 * (clipped - self._mean[name])
            self._square[name] += 0.01 * (clipped**2 - self._square[name])
            first_moment = self._mean[name] / (1 - 0.9**self._steps)
            second_moment = self._square[name] / (1 - 0.99**self._steps)
            self._net[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
