"""Forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Sequence arrays have shape (step, feature, batch), so each time step operates on contiguous rows. The
direction axis, where present, follows the step axis: 0 is forward and 1 is backward.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, n_hidden**-0.5, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return one logit per sequence and a function mapping logit gradients to weight and input gradients.

    ``mask`` has shape (step, batch) and is false at padded steps, which are ignored.
    Every sequence must have at least one non-padded step.
    """
    n_steps, _, batch_size = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    gate_slice = slice(0, 2 * n_hidden)
    candidate_slice = slice(2 * n_hidden, None)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(np.float32)
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)

    states = np.zeros((n_steps + 1, 2, n_hidden, batch_size), np.float32)
    activations = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, gate_slice] + hidden_proj[:, gate_slice])
        reset, update = gates[:, :n_hidden], gates[:, n_hidden:]
        gated_hidden = reset * hidden_proj[:, candidate_slice]
        candidate = np.tanh(input_proj[:, candidate_slice] + gated_hidden)
        states[step + 1] = states[step] + bidir_mask[step] * update * (
            candidate - states[step]
        )
        activations.append((reset, update, gated_hidden, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,tfs->fs", attention, outputs)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits).astype(np.float32)
        d_attention = np.einsum("fs,tfs->ts", d_pooled, outputs)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_outputs = (
            attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, batch_size), np.float32
        )
        d_state = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            reset, update, gated_hidden, candidate = activations[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * bidir_mask[step] * update
            d_pre_tanh = d_candidate * (1 - candidate**2)
            d_gates = [
                d_pre_tanh * gated_hidden * (1 - reset),
                d_candidate * (candidate - states[step]) * (1 - update),
            ]
            np.concatenate([*d_gates, d_pre_tanh], axis=1, out=d_input_proj[step])
            np.concatenate(
                [*d_gates, d_pre_tanh * reset], axis=1, out=d_hidden_proj[step]
            )
            d_state = (
                d_state - d_candidate + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("ts,tfs->f", d_scores, outputs),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
