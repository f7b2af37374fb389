"""Batched estimation of language proportions by expectation-maximisation (Lui, Lau and Baldwin, 2014).

Each text is modelled as a mixture: every word is drawn from one language, with the text's proportions as weights.
Arrays have one row per language and one column per word or per text.
"""

from typing import NamedTuple

import numpy as np

from vacancyflow.llm.arrays import lengths_to_offsets

_MAX_ITERATIONS = 500
# A text has converged once an iteration improves its log-likelihood by less than this.
_MIN_GAIN = 0.01


class Evidence(NamedTuple):
    """Per-language word likelihoods for a batch of texts. Text `t` spans `counts[t]` consecutive words, at least one."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def of_texts(self, mask: np.ndarray) -> "Evidence":
        """Return the evidence for the texts selected by the boolean `mask`."""
        if mask.all():
            return self
        return Evidence(
            self.likelihoods.compress(mask.repeat(self.counts), axis=1),
            self.counts[mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def credits(self, proportions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step, returning each word's language responsibilities and each text's log-likelihood."""
        joint = proportions.repeat(self.counts, axis=1)
        joint *= self.likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        return joint, self.per_text(np.log(marginals))


def fit_proportions(
    evidence: Evidence, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum-likelihood proportions over its `allowed` languages, and its log-likelihood.

    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    log_likelihood = np.full(len(evidence.counts), -np.inf)
    active = np.arange(len(evidence.counts))
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        responsibilities, new_log_likelihood = evidence.credits(proportions[:, active])
        proportions[:, active] = evidence.per_text(responsibilities) / evidence.counts
        improved = new_log_likelihood - log_likelihood[active] >= _MIN_GAIN
        log_likelihood[active] = new_log_likelihood
        evidence = evidence.of_texts(improved)
        active = active[improved]
    return proportions, log_likelihood


def select_languages(evidence: Evidence, penalty: float) -> np.ndarray:
    """Choose each text's languages by forward selection on penalised likelihood, and return their proportions.

    Languages are ranked by an unrestricted fit. The top language is always selected, and each subsequent one is added
    if refitting with it improves the log-likelihood by more than `penalty * log(1 + number of words)`.
    """
    num_languages = len(evidence.likelihoods)
    active = np.arange(len(evidence.counts))
    unrestricted, upper_bound = fit_proportions(
        evidence, np.ones((num_languages, len(active)), bool)
    )
    ranking = np.argsort(-unrestricted, axis=0, kind="stable")
    required_gain = penalty * np.log1p(evidence.counts)

    proportions = np.zeros_like(unrestricted)
    proportions[ranking[0], active] = 1
    log_likelihood = evidence.credits(proportions)[1]
    for candidates in ranking[1:]:
        # The unrestricted fit bounds the likelihood of any subset of languages, so most texts can stop early.
        can_improve = (
            upper_bound[active] - log_likelihood[active] > required_gain[active]
        )
        evidence = evidence.of_texts(can_improve)
        active = active[can_improve]
        allowed = proportions[:, active] > 0
        allowed[candidates[active], np.arange(len(active))] = True
        new_proportions, new_log_likelihood = fit_proportions(evidence, allowed)
        accepted = new_log_likelihood - log_likelihood[active] > required_gain[active]
        proportions[:, active[accepted]], log_likelihood[active[accepted]] = (
            new_proportions[:, accepted],
            new_log_likelihood[accepted],
        )
    return proportions
