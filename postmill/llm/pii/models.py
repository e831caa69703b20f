"""A label model that turns labeler votes into soft labels, and a span classifier trained on them."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from postmill.llm.pii.labelers import LABELERS, Mention
from postmill.llm.pii.patterns import KINDS

# Priors, and their weight as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.85
_PRIOR_PREVALENCE = 0.3
_PRIOR_WEIGHT = 20
# Assume labelers are better than chance to prevent label switching.
_RELIABILITY_RANGE = (0.55, 0.99)
# Bound prevalence so it cannot override the votes, e.g. for a date among many real phone numbers.
_PREVALENCE_RANGE = (0.1, 0.5)
_MAX_EM_STEPS = 500

_N_FEATURES = 2**16
_DESCENT_STEPS = 300
_STEP_SIZE = 0.5
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the prevalence of PII for each kind."""

    reliability: np.ndarray
    prevalence: np.ndarray

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior PII probability for each kind index and its row of votes."""
        return _sigmoid(
            _logit(self.prevalence)[kinds] + votes @ _logit(self.reliability)
        )

    def reliabilities(self) -> dict[str, float]:
        """Return reliability by labeler name, to identify rules that need improvement."""
        return {
            rule.__name__: float(value)
            for rule, value in zip(LABELERS, self.reliability)
        }


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to vote pattern counts by expectation-maximisation (Dawid and Skene, 1979)."""

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    def sum_by_kind(weights: np.ndarray) -> np.ndarray:
        return np.bincount(kinds, weights, len(KINDS))

    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RELIABILITY),
        np.full(len(KINDS), _PRIOR_PREVALENCE),
    )
    for _ in range(_MAX_EM_STEPS):
        expected_pii = counts * model.probabilities(kinds, votes)
        expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
            votes < 0
        )
        reliability = smooth_rate(
            expected_correct, counts @ (votes != 0), _PRIOR_RELIABILITY
        )
        prevalence = smooth_rate(
            sum_by_kind(expected_pii), sum_by_kind(counts), _PRIOR_PREVALENCE
        )
        prevalence = prevalence.clip(*_PREVALENCE_RANGE)
        previous = model
        model = LabelModel(reliability.clip(*_RELIABILITY_RANGE), prevalence)
        if np.allclose(previous.reliability, model.reliability) and np.allclose(
            previous.prevalence, model.prevalence
        ):
            break
    return model


def extract_features(mention: Mention, votes: Sequence[int]) -> list[int]:
    """Return hashed feature indices for the votes, plus shape and context the labelers ignore."""
    shape = mention.value
    for pattern, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        shape = re.sub(pattern, symbol, shape)
    feature_names = [
        mention.kind,
        f"{mention.kind} shape {shape[:12]}",
        *(f"{mention.kind} before {word}" for word in mention.before[-2:]),
        *(f"{mention.kind} after {word}" for word in mention.after[:1]),
        *(f"vote {index} {vote}" for index, vote in enumerate(votes) if vote),
    ]
    return [zlib.crc32(name.encode()) % _N_FEATURES for name in feature_names]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on the hashed features from ``extract_features``."""

    weights: np.ndarray

    def probability(self, features: Sequence[int]) -> float:
        return float(_sigmoid(self.weights[features].sum()))


def fit_classifier(
    features: Sequence[Sequence[int]], targets: np.ndarray
) -> SpanClassifier:
    """Minimise L2-regularised cross-entropy against soft ``targets`` using AdaGrad."""
    row_ids = np.repeat(np.arange(len(features)), [len(row) for row in features])
    feature_ids = np.array([index for row in features for index in row], np.int64)
    weights = np.zeros(_N_FEATURES)
    squared_grad_sum = np.full(_N_FEATURES, 1e-9)
    for _ in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(np.bincount(row_ids, weights[feature_ids], len(features)))
            - targets
        )
        gradient = (
            np.bincount(feature_ids, errors[row_ids], _N_FEATURES)
            + _L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return SpanClassifier(weights)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
