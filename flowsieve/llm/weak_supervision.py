"""Train a span classifier from the votes of noisy labelers, without ground-truth labels.

Candidates are first aggregated into counts by kind, votes and features. The number of possible
combinations is fixed, so the models fit on a small table that covers every candidate in the corpus.
"""

from dataclasses import dataclass

import numpy as np

# The prior fraction of true spans, and the strength of each prior as a pseudo-count of candidates.
_PRIOR_SHARE, _PRIOR_WEIGHT = 0.2, 20.0
# Labelers are assumed better than chance but imperfect, and a class prior alone is never decisive.
_ACCURACY_RANGE = (0.6, 0.99)
_SHARE_RANGE = (0.05, 0.5)
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeler, and the fraction of true spans within each kind."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability of being a true span. Votes are 1, -1, or 0 to abstain."""
        return _sigmoid(_logit(self.shares)[kinds] + votes @ _logit(self.accuracies))


def estimate_reliabilities(
    kinds: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    n_kinds: int,
    priors: np.ndarray,
) -> LabelModel:
    """Run expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979).

    `priors` are the prior accuracies. They resolve what the votes alone cannot identify, such as
    which of two labelers that always disagree is correct.
    """
    model = LabelModel(priors, np.full(n_kinds, _PRIOR_SHARE))
    vote_counts = counts @ (votes != 0)
    kind_counts = np.bincount(kinds, counts, n_kinds)
    while True:
        positives = counts * model.posterior(kinds, votes)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        positives_per_kind = np.bincount(kinds, positives, n_kinds)
        previous = model
        model = LabelModel(
            np.clip(
                _smoothed_rate(correct_votes, vote_counts, priors), *_ACCURACY_RANGE
            ),
            np.clip(
                _smoothed_rate(positives_per_kind, kind_counts, _PRIOR_SHARE),
                *_SHARE_RANGE
            ),
        )
        deltas = np.append(
            model.accuracies - previous.accuracies, model.shares - previous.shares
        )
        if np.abs(deltas).max() < _TOLERANCE:
            return model


def train_classifier(
    model: LabelModel,
    kinds: np.ndarray,
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression per kind on the posterior labels.

    Coefficients are ordered as bias, votes, features. The data is augmented by masking one vote at
    a time, so that the features can compensate when a labeler abstains. Coefficients are
    regularised towards the label model's, which therefore dominates where data is sparse.
    """
    n_labelers = votes.shape[1]
    labels = model.posterior(kinds, votes)
    masks = np.vstack([np.ones(n_labelers), 1 - np.eye(n_labelers)])
    mask_weights = np.append(0.8, np.full(n_labelers, 0.2 / n_labelers))
    coefs = []
    for kind, class_prior in enumerate(model.shares):
        is_kind = kinds == kind
        augmented = [
            np.column_stack(
                [np.ones(is_kind.sum()), votes[is_kind] * m, features[is_kind]]
            )
            for m in masks
        ]
        start = np.concatenate(
            [[_logit(class_prior)], _logit(model.accuracies), 0 * features.sum(axis=0)]
        )
        weights = np.outer(mask_weights, counts[is_kind]).ravel()
        coefs.append(
            _fit(
                np.vstack(augmented),
                np.tile(labels[is_kind], len(masks)),
                weights,
                start,
            )
        )
    return np.array(coefs)


def _fit(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit a ridge-penalised logistic regression using a fixed upper bound on the Hessian."""
    ridge = 1 + 1e-3 * weights.sum()
    inv_hessian_bound = np.linalg.inv(
        (x.T * weights) @ x / 4 + ridge * np.eye(len(start))
    )
    coefs = start
    while True:
        residuals = weights * (_sigmoid(x @ coefs) - labels)
        step = inv_hessian_bound @ (residuals @ x + ridge * (coefs - start))
        coefs = coefs - step
        if np.abs(step).max() < _TOLERANCE:
            return coefs


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2
