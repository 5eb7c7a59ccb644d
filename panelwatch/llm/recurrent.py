"""A bidirectional GRU with attention pooling, including its backward pass."""

from __future__ import annotations

import numpy as np

from panelwatch.llm.arrays import sigmoid


class AttentiveGru:
    """Maps sequences of vectors to one logit each.

    ``inputs`` has shape (step, sequence, feature). ``mask`` has shape (step, sequence) and is false for padding.
    The two directions are stacked on a leading axis and computed in the same array operations.
    """

    def __init__(self, input_size: int, hidden_size: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden_size
        self.weights = {
            "input": init_weights(2, 3 * hidden_size, input_size),
            "state": init_weights(2, 3 * hidden_size, hidden_size) / 2,
            "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            # For each direction, one row produces a step's attention score and the other its value.
            "heads": init_weights(2, 2, hidden_size) / 2,
            "offset": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence."""
        attention, values = self._forward(inputs, mask)
        return (attention * values).sum(axis=0) + self.weights["offset"]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Compute weight and input gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        hidden_size = self.hidden
        tape = []
        attention, values = self._forward(inputs, mask, tape)
        pooled = (attention * values).sum(axis=0)
        d_logit = (
            (sigmoid(pooled + weights["offset"]) - targets) / len(targets)
        ).astype(inputs.dtype)
        d_heads = _stack_bidirectional(
            np.stack([attention * (values - pooled), attention], axis=1) * d_logit
        )

        gradients = {name: np.zeros_like(value) for name, value in weights.items()}
        gradients["offset"] += d_logit.sum()
        d_inputs = np.empty((len(inputs), 2, *inputs.shape[1:]), inputs.dtype)
        d_state = 0
        for step in reversed(range(len(inputs))):
            step_input, step_mask, prev_state, state_proj, gates, candidate, state = (
                tape[step]
            )
            update = step_mask * gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            d_state = d_state + weights["heads"].mT @ d_heads[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = (
                np.hstack(
                    [
                        d_state * step_mask * (candidate - prev_state),
                        d_candidate * state_proj,
                    ]
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_state_proj = np.hstack([d_gates, d_candidate * reset])
            gradients["heads"] += d_heads[step] @ state.mT
            gradients["input"] += d_input_proj @ step_input
            gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            gradients["state"] += d_state_proj @ prev_state.mT
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each step's attention weight and value."""
        weights, hidden_size = self.weights, self.hidden
        num_steps, batch_size = mask.shape
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        heads = np.empty((num_steps, 2, 2, batch_size), inputs.dtype)
        for step, (step_input, step_mask) in enumerate(
            zip(
                _stack_bidirectional(inputs),
                _stack_bidirectional(mask[:, None].astype(inputs.dtype)),
            )
        ):
            input_proj = weights["input"] @ step_input.mT + weights["bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + gates[:, hidden_size:] * state_proj[:, 2 * hidden_size :]
            )
            prev_state = state
            state = state + step_mask * gates[:, :hidden_size] * (candidate - state)
            heads[step] = weights["heads"] @ state
            if tape is not None:
                tape.append(
                    (
                        step_input,
                        step_mask,
                        prev_state,
                        state_proj[:, 2 * hidden_size :],
                        gates,
                        candidate,
                        state,
                    )
                )
        scores, values = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), values


class Adam:
    """Adam optimizer. Updates weights in place, scaling each step by running moments of the gradients."""

    def __init__(
        self, weights: dict[str, np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        beta1, beta2 = self._decays
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - beta2**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self._steps) / denominator
            )


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)
