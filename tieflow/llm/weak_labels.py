"""A label model that estimates the accuracy of labelling functions from their agreement (Dawid and Skene, 1979)."""

from typing import NamedTuple, Self

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# The prior accuracy of a labelling function for each class, and the prior's strength as a pseudo-count of votes.
_PRIOR_ACCURACY = {GOOD: 0.99, BAD: 0.6}
_PRIOR_VOTES = 2.0

_MOST_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The prior of the good class, and each labelling function's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model by expectation-maximisation on the distinct vote patterns and their counts.

        Accuracies are unconstrained, because a labelling function that targets one kind of bad item may accept most
        others. To resolve label switching, the latent class with the higher mean rate of good votes is labelled good.
        """
        model = cls(
            0.5,
            *(np.full(votes.shape[1], _PRIOR_ACCURACY[label]) for label in (GOOD, BAD))
        )
        posterior = model.posterior(votes)
        for _ in range(_MOST_STEPS):
            good_weights = counts * posterior
            bad_weights = counts * (1 - posterior)
            model = cls(
                good_share=float((good_weights.sum() + 1) / (counts.sum() + 2)),
                accuracy_on_good=_estimate_accuracy(votes, GOOD, good_weights),
                accuracy_on_bad=_estimate_accuracy(votes, BAD, bad_weights),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        if np.mean(model.accuracy_on_good + model.accuracy_on_bad) < 1:
            return cls(
                1 - model.good_share,
                1 - model.accuracy_on_bad,
                1 - model.accuracy_on_good,
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes. Abstentions are ignored."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _estimate_accuracy(
    votes: np.ndarray, label: int, weights: np.ndarray
) -> np.ndarray:
    correct_votes = weights @ (votes == label)
    total_votes = weights @ (votes != ABSTAIN)
    return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY[label]) / (
        total_votes + _PRIOR_VOTES
    )
