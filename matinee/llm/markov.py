"""Two character-level Markov chains in Spark SQL that distinguish random strings from ordinary identifiers."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    instr,
    lit,
    split,
    transform,
)

from matinee.llm.spans import let

ALPHABET = string.digits + string.ascii_letters + "+/_-"

# State 0 represents both the start of a string and any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Holds log(P(transition | random) / P(transition | ordinary)) for each character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(
        cls,
        samples: DataFrame,
        random_smoothing: float = 0.6,
        ordinary_smoothing: float = 0.1,
    ) -> RandomnessModel:
        """Fit both chains from transition counts in labelled rows (value, is_random), skipping rows with nulls.

        Each chain is interpolated with a uniform distribution using its smoothing weight, which bounds
        the effect of a single unseen transition. A chain without samples is uniform.
        """
        transitions = samples.dropna(subset=["value", "is_random"]).select(
            "is_random", explode(_extract_transitions(col("value"))).alias("step")
        )
        counts = {
            (row[0], row[1]): row[2]
            for row in transitions.groupBy("is_random", "step").count().collect()
        }

        def estimate_probs(is_random: bool, smoothing: float) -> list[float]:
            probs = []
            for state in range(_N_STATES):
                row = [
                    counts.get((is_random, state * _N_STATES + to_state), 0) + 0.1
                    for to_state in range(_N_STATES)
                ]
                probs += [
                    (1 - smoothing) * count / sum(row) + smoothing / _N_STATES
                    for count in row
                ]
            return probs

        prob_pairs = zip(
            estimate_probs(True, random_smoothing),
            estimate_probs(False, ordinary_smoothing),
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in prob_pairs
            )
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of the string being random versus ordinary, in nats."""
        # Spark constant-folds this into one array; a literal per entry would slow down query planning.
        ratios = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _extract_transitions(value),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def _extract_transitions(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _N_STATES + state,
        )

    characters = array_remove(split(value, ""), "")
    return let(
        transform(characters, lambda character: instr(lit(ALPHABET), character)),
        encode_transitions,
    )
