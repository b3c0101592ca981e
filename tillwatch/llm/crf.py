"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a labelling is the sum of the feature weights of its positive items, plus a transition weight for
each pair of adjacent labels. With two labels, each forward-backward message is a single log-odds value.
See Lafferty et al., "Conditional Random Fields" (2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ChainModel:
    # One weight per feature, and one transition weight per (previous label, next label) pair.
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is positive.

        ``features`` has one row of feature indices per item, for concatenated sequences of the given lengths.
        """
        forward, backward = _forward_backward(
            self.weights[features].sum(axis=1), self.transitions, _steps(lengths)
        )
        return _sigmoid(forward + backward)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    penalty: float,
) -> ChainModel:
    """Fit a model by maximum conditional likelihood with an L2 ``penalty``. Empty input gives all-zero weights."""
    steps = _steps(lengths)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            _unpack_model(params), features, labels, lengths, steps
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return _unpack_model(_minimise(objective, np.zeros(feature_count + 4)))


def negative_log_likelihood(
    model: ChainModel,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    steps: list[np.ndarray],
) -> tuple[float, np.ndarray]:
    """Return the loss of a labelling and its gradient with respect to the weights, followed by the transitions."""
    scores = model.weights[features].sum(axis=1)
    transitions = model.transitions
    forward, backward = _forward_backward(scores, transitions, steps)
    next_indices = np.concatenate([np.empty(0, np.int64), *steps])
    before = forward[next_indices - 1]
    after = (scores + backward)[next_indices]
    # The normaliser is the product of the scaling factors removed from the forward message at each step.
    log_normaliser = np.logaddexp(transitions[0, 0], before + transitions[1, 0]).sum()
    log_normaliser += np.logaddexp(
        0, forward[np.cumsum(lengths)[lengths > 0] - 1]
    ).sum()
    observed_pairs = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices], minlength=4
    )
    pair_scores = np.stack(
        [np.zeros_like(after), after, before, before + after]
    ) + transitions.reshape(4, 1)
    pair_odds = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_pairs = (pair_odds / pair_odds.sum(axis=0)).sum(axis=1)
    residuals = np.repeat(_sigmoid(forward + backward) - labels, features.shape[1])
    weight_gradient = np.bincount(
        features.ravel(), residuals, minlength=len(model.weights)
    )
    loss = log_normaliser - scores @ labels - transitions.ravel() @ observed_pairs
    return loss, np.concatenate([weight_gradient, expected_pairs - observed_pairs])


def _unpack_model(params: np.ndarray) -> ChainModel:
    return ChainModel(params[:-4], params[-4:].reshape(2, 2))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Group item indices by their position within a sequence, starting from the second position."""
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward log odds (from itself and earlier items) and backward log odds (from later items)."""
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for indices in steps:
        forward[indices] += _propagate_message(forward[indices - 1], transitions)
    for indices in reversed(steps):
        backward[indices - 1] = _propagate_message(
            scores[indices] + backward[indices], transitions.T
        )
    return forward, backward


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    positive = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return positive - np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns (loss, gradient)."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_times_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
