"""A bidirectional LSTM layer and its training loop, in NumPy.

Arrays are laid out as (time, features, batch), so that each step works on contiguous rows for all
sequences at once. Both directions are computed in the same loop.
"""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def init_lstm_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> np.ndarray:
    """Initialize the input, forget, output and cell gate rows for each direction.

    The last column holds the biases.
    """
    weights = random_matrix(rng, 2, 4 * hidden_size, input_size + hidden_size + 1)
    weights[:, :, -1] = 0
    weights[:, hidden_size : 2 * hidden_size, -1] = 1
    return weights


def lstm_forward(
    weights: np.ndarray,
    inputs: np.ndarray,
    mask: np.ndarray | None = None,
    trace: list | None = None,
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (time, 2 * hidden_size, batch).

    `mask` has shape (time, batch) and is 0 at padded positions, where the state is reset.
    `trace` collects the activations that `lstm_backward` needs.
    """
    steps, input_size, batch_size = inputs.shape
    hidden_size = weights.shape[1] // 4
    gate_inputs = np.zeros((2, input_size + hidden_size + 1, batch_size), weights.dtype)
    gate_inputs[:, -1] = 1
    cell = np.zeros((2, hidden_size, batch_size), weights.dtype)
    states = np.empty((steps, 2 * hidden_size, batch_size), weights.dtype)
    for step in range(steps):
        reverse_step = steps - 1 - step
        gate_inputs[0, :input_size], gate_inputs[1, :input_size] = (
            inputs[step],
            inputs[reverse_step],
        )
        gates = weights @ gate_inputs
        np.tanh(gates, out=gates)
        # A sigmoid is a shifted and scaled tanh, so one tanh call covers all four gates.
        gates[:, : 3 * hidden_size] += 1
        gates[:, : 3 * hidden_size] *= 0.5
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * cell_gate
        step_mask = 1 if mask is None else mask[[step, reverse_step], None]
        if mask is not None:
            cell *= step_mask
        tanh_cell = np.tanh(cell)
        if trace is not None:
            trace.append((gate_inputs.copy(), gates, prev_cell, tanh_cell, step_mask))
        state = np.multiply(output_gate, tanh_cell, out=gate_inputs[:, input_size:-1])
        states[step, :hidden_size], states[reverse_step, hidden_size:] = state
    return states


def lstm_backward(
    weights: np.ndarray, trace: list, grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the hidden state gradients and return the weight and input gradients."""
    steps = len(trace)
    hidden_size = weights.shape[1] // 4
    input_size = weights.shape[2] - hidden_size - 1
    grad_outputs = np.stack(
        [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
    )
    grad_weights = np.zeros_like(weights)
    grad_inputs = np.empty(
        (steps, 2, input_size, grad_outputs.shape[-1]), weights.dtype
    )
    grad_state = grad_cell = 0
    for step in reversed(range(steps)):
        gate_inputs, gates, prev_cell, tanh_cell, step_mask = trace[step]
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
        grad_state = grad_state + grad_outputs[step]
        grad_cell = (
            grad_cell + grad_state * output_gate * (1 - tanh_cell * tanh_cell)
        ) * step_mask
        grad_gates = np.concatenate(
            [
                grad_cell * cell_gate,
                grad_cell * prev_cell,
                grad_state * tanh_cell,
                grad_cell * input_gate,
            ],
            axis=1,
        )
        sigmoids = gates[:, : 3 * hidden_size]
        grad_gates[:, : 3 * hidden_size] *= 2 * sigmoids * (1 - sigmoids)
        grad_gates[:, 3 * hidden_size :] *= 1 - cell_gate * cell_gate
        grad_weights += grad_gates @ gate_inputs.swapaxes(1, 2)
        grad_gate_inputs = weights.swapaxes(1, 2) @ grad_gates
        grad_inputs[step], grad_state = (
            grad_gate_inputs[:, :input_size],
            grad_gate_inputs[:, input_size:-1],
        )
        grad_cell = grad_cell * forget_gate
    return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def train(
    parameters: Parameters,
    grad_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run Adam on a new batch per step, with gradient clipping and learning rate decay to zero."""
    first_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        grads = grad_fn(parameters)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        decay = min(1, 2 * (1 - step / (steps + 1)))
        step_size = rate * decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in grads.items():
            grad = grad / max(grad_norm, 1)
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad * grad - second_moment[name])
            parameters[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return parameters


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[-1]).swapaxes(0, 1)
