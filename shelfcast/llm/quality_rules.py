"""Quality filtering by weak supervision.

Each labeling rule votes good or bad on a document, or abstains. Rule accuracies are estimated without
labels, from the agreement between rules across the corpus (Dawid and Skene, 1979). A document is kept
if its posterior probability of being good meets a threshold.

Null or empty text has no words, fails the base check and is dropped. Long texts are evaluated without truncation.
A rule votes bad if both of its conditions hold, and the probability threshold is inclusive. Duplicate rows get the
same result and each counts toward the estimate. Empty input gives empty output and leaves the model at its prior.
`filter_quality_documents` passes other columns through in a struct, so their names cannot collide.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.signals import compute_text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1
# Rejects documents that are too short or too repetitive for training, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Fitting collects one row per vote pattern to the driver, so at most 3**MAX_RULES rows.
MAX_RULES = 13

_PRIOR_GOOD_SHARE = 0.8
# Each rule targets one type of low-quality text, so it passes nearly all good documents but also many bad ones.
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by two SQL conditions on the text signals. It abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .cast("byte")
        )


LABELING_RULES = (
    LabelingRule("symbols", good="symbol_rate < 0.02", bad="symbol_rate > 0.1"),
    LabelingRule("letters", good="letter_share > 0.9", bad="letter_share < 0.75"),
    LabelingRule(
        "letterless_words", good="letterless_share < 0.05", bad="letterless_share > 0.2"
    ),
    LabelingRule("capitals", good="capital_share < 0.1", bad="capital_share > 0.4"),
    LabelingRule(
        "exclamations", good="exclamation_rate < 0.03", bad="exclamation_rate > 0.2"
    ),
    LabelingRule(
        "word_length",
        good="word_length BETWEEN 3.5 AND 7.5",
        bad="word_length NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "function_words",
        good="short_word_share > 0.15",
        bad="n_words >= 30 AND short_word_share < 0.08",
    ),
    LabelingRule(
        "sentences",
        good="full_stop_rate BETWEEN 0.02 AND 0.2",
        bad="n_words >= 100 AND full_stop_rate < 0.01",
    ),
    LabelingRule(
        "dup_lines", good="n_lines >= 3 AND n_dup_lines = 0", bad="dup_line_share > 0.3"
    ),
    LabelingRule(
        "repeats",
        good="n_words >= 30 AND repeat_share < 0.15",
        bad="repeat_share > 0.4",
    ),
    LabelingRule(
        "top_word",
        good="top_word_share < 0.12",
        bad="n_words >= 30 AND top_word_share > 0.25",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and bad documents, excluding abstentions."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and each rule's log-likelihood ratios for good and bad votes."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            F.when(votes[i] == GOOD, float(good_weights[i]))
            .when(votes[i] == BAD, float(bad_weights[i]))
            .otherwise(0.0)
            for i in range(len(self.rules))
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(prior)))))


def _vote_array(rules: Sequence[LabelingRule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def fit_label_model(
    signals_df: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    max_steps: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximization (EM) over the output of `compute_text_signals`.

    Documents with the same votes are interchangeable, so a single aggregation is reused for every iteration.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}")
    pattern_counts = sorted(signals_df.groupBy(_vote_array(rules)).count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    doc_counts = np.array([count for _, count in pattern_counts], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN

    def smoothed_rate(count, total, prior: float):
        return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)

    def m_step(n_good: np.ndarray, n_bad: np.ndarray) -> LabelModel:
        good_accuracy = np.maximum(
            smoothed_rate(n_good @ voted_good, n_good @ voted, _PRIOR_ACCURACY_ON_GOOD),
            0.5,
        )
        # Clamp so that a rule can be uninformative but never worse than random, which prevents label switching.
        bad_accuracy = np.maximum(
            smoothed_rate(n_bad @ voted_bad, n_bad @ voted, _PRIOR_ACCURACY_ON_BAD),
            1 - good_accuracy,
        )
        return LabelModel(
            tuple(rules),
            smoothed_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE),
            good_accuracy,
            bad_accuracy,
        )

    posterior = np.zeros(len(doc_counts))
    model = m_step(n_good=posterior, n_bad=posterior)
    for _ in range(max_steps):
        prior, good_weights, bad_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        model = m_step(doc_counts * posterior, doc_counts * (1 - posterior))
        if np.abs(posterior - previous).max(initial=0) < tolerance:
            break
    return model


def apply_label_model(
    signals_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add the `votes`, `quality_probability`, `base_failed` and `kept` columns. `min_probability` is inclusive."""
    votes_df = signals_df.withColumns(
        {
            "votes": _vote_array(model.rules),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    scored_df = votes_df.withColumn(
        "quality_probability", model.posterior(F.col("votes"))
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass the quality filter, with all columns. Texts are scanned twice and never shuffled."""
    model = fit_label_model(compute_text_signals(docs, keep=()), rules)
    signals_df = compute_text_signals(
        docs.select("text", F.struct("*").alias("document")), keep=["document"]
    )
    return (
        apply_label_model(signals_df, model, min_probability)
        .filter("kept")
        .select("document.*")
    )
