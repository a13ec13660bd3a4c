"""Weak supervision: estimate the reliability of labeling rules without ground-truth labels.

Implements the Dawid and Skene (1979) model. Each row has a latent class, good or bad. Given that class,
each rule votes good, votes bad or abstains with its own probabilities, fitted by expectation-maximization.
Rows with identical votes are interchangeable, so the model needs only the count of each vote pattern:
at most 3 ** n_rules values, regardless of the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1

MAX_RULES = 12

# Pseudocounts of (bad, abstain, good) votes for bad and good rows. The prior assumes rules tend to be
# correct, which prevents label switching and gives a modest weight to rules that rarely vote.
_PRIOR_VOTES = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])[:, None, :]


@dataclass(frozen=True)
class LabelModel:
    """Conditional vote probabilities, `chances[is_good, rule, vote + 1]`, and the class prior `share_good`."""

    chances: np.ndarray
    share_good: float

    @classmethod
    def fit(
        cls,
        votes: DataFrame,
        n_rules: int,
        max_iter: int = 500,
        tolerance: float = 1e-9,
    ) -> LabelModel:
        """Fit the model to the `votes` array column."""
        if n_rules > MAX_RULES:
            raise ValueError(
                f"{n_rules} rules could give too many patterns of votes; {MAX_RULES} are allowed"
            )
        pattern_counts = sorted(votes.groupBy("votes").count().collect())
        patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
            -1, n_rules
        )
        counts = np.array([count for _, count in pattern_counts], float)
        one_hot_votes = np.eye(3)[patterns + 1]
        # Rules detect different defects, so initially two BAD votes outweigh any number of GOOD votes.
        prob_good = 1 / (1 + np.exp(3.0 * (patterns == BAD).sum(axis=1) - 4.5))
        for _ in range(max_iter):
            class_counts = np.stack([1 - prob_good, prob_good]) * counts
            vote_counts = (
                np.einsum("cp,prv->crv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
                (class_counts[1].sum() + 1) / (counts.sum() + 2),
            )
            log_odds = model._prior_log_odds() + np.einsum(
                "prv,rv->p", one_hot_votes, model._vote_weights()
            )
            prev_prob_good = prob_good
            prob_good = 1 / (1 + np.exp(-log_odds))
            if np.allclose(prev_prob_good, prob_good, rtol=0, atol=tolerance):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule when it does not abstain."""
        joint_bad, joint_good = (
            self.chances
            * np.array([1 - self.share_good, self.share_good])[:, None, None]
        )
        prob_correct = joint_bad[:, BAD + 1] + joint_good[:, GOOD + 1]
        return prob_correct / (
            prob_correct + joint_bad[:, GOOD + 1] + joint_good[:, BAD + 1]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(self._prior_log_odds())
        for rule, weights in enumerate(self._vote_weights().tolist()):
            log_odds += lit(weights)[votes[rule] + 1]
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return float(np.log(self.share_good / (1 - self.share_good)))

    def _vote_weights(self) -> np.ndarray:
        return np.log(self.chances[1] / self.chances[0])
