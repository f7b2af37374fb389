"""Stratified sampling of a corpus to match target token shares by source, language and topic simultaneously.

Tokens are counted per cell (a combination of levels, one per axis). `raking` fits the cells to the target marginals,
and each document is sampled at its cell's rate.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.columns import WORD_PATTERN, null_to_empty
from vacancyflow.llm.raking import rake
from vacancyflow.llm.topics import NUM_TOPICS, fit_topic_model, word_profile
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize_iteration

log = logging.getLogger(__name__)

# Target key for the combined weight of all unlisted levels, including null.
OTHER = "*"
# A target is reported as missed if more than this fraction of tokens is allocated to the wrong levels.
TARGET_TOLERANCE = 1e-4


class TemperatureTarget(NamedTuple):
    """A temperature sampling target that weights each level, including null, by its token count raised to `exponent`."""

    exponent: float = 0.5


Target = Mapping[str, float] | TemperatureTarget


def word_count(text: Column) -> Column:
    """Count words as a proxy for tokens that does not require a tokenizer."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def _pool_unlisted_levels(level: Column, target: Target) -> Column:
    return (
        level
        if isinstance(target, TemperatureTarget)
        else F.when(level.isin(list(target)), level).otherwise(OTHER)
    )


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates per cell. `misses` holds each axis's residual error, near 0 unless targets conflict."""

    axes: Mapping[str, Column]
    targets: Mapping[str, Target]
    rates: Lookup
    misses: Mapping[str, float]

    def _with_rates(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        # Make the temporary column names longer than any input column name to avoid collisions.
        cell_col, rate_col = (
            name + "_" * max(map(len, docs.columns)) for name in ("cell", "rate")
        )
        levels = (
            _pool_unlisted_levels(level.cast("string"), self.targets[axis])
            for axis, level in self.axes.items()
        )
        joined = self.rates.renamed(cell_col, rate_col).attach_to(
            docs.withColumn(cell_col, F.array(*levels)), [cell_col], "left"
        )
        return joined.drop(cell_col), F.coalesce(rate_col, F.lit(0.0))

    @staticmethod
    def _draw(identity: Sequence[str], seed: int) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / 2.0**53

    def decide(
        self,
        docs: DataFrame,
        identity: Sequence[str] = ("doc_id", "text"),
        seed: int = 0,
    ) -> DataFrame:
        """Add each row's sampling `probability` and `selected` flag, replacing existing columns with those names.

        Selection uses a hash of the `identity` columns, which may be null, so it is deterministic across retries and
        repartitioning, and duplicate rows get the same result. Rows in cells unseen during calibration are never
        selected.
        """
        joined, rate = self._with_rates(docs)
        flagged = joined.withColumns(
            {"probability": rate, "selected": self._draw(identity, seed) < rate}
        )
        return flagged.drop(joined.columns[-1])

    def sample(
        self,
        docs: DataFrame,
        identity: Sequence[str] = ("doc_id", "text"),
        seed: int = 0,
    ) -> DataFrame:
        """Return the rows that `decide` selects, with the input columns unchanged."""
        joined, rate = self._with_rates(docs)
        return joined.where(self._draw(identity, seed) < rate).drop(joined.columns[-1])


class TokenDistribution:
    """Token counts per cell, aggregated over the whole corpus in a single pass.

    `axes` maps each axis name to the expression for its level. Null or negative token counts are treated as 0, so
    empty texts carry no weight and are sampled at their cell's rate. An empty corpus produces an empty mixture.
    """

    def __init__(self, docs: DataFrame, axes: Mapping[str, Column], tokens: Column):
        self._axes = dict(axes)
        self._columns = {axis: f"level{i}" for i, axis in enumerate(axes)}
        levels = [
            level.cast("string").alias(self._columns[axis])
            for axis, level in axes.items()
        ]
        token_counts = docs.select(
            *levels, F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens")
        )
        cells = token_counts.groupBy(*self._columns.values()).agg(
            F.sum("tokens").alias("tokens")
        )
        self._cells = materialize_iteration(cells, "census")

    def _weights(self, column: str, target: Target) -> DataFrame:
        if isinstance(target, TemperatureTarget):
            return self._cells.groupBy(column).agg(
                F.pow(F.greatest(F.sum("tokens"), F.lit(1)), target.exponent)
            )
        level_weights = [(level, float(weight)) for level, weight in target.items()]
        return self._cells.sparkSession.createDataFrame(
            level_weights, "level string, weight double"
        )

    def calibrate(
        self, targets: Mapping[str, Target] | None = None, share: float = 0.5
    ) -> Mixture:
        """Fit sampling rates that retain `share` of the tokens and match the relative weights in `targets` per axis.

        Axes without a target default to `TemperatureTarget`. Documents are never oversampled: a level with too few
        tokens is retained in full, and the other levels make up the shortfall. Levels that a target neither lists nor
        covers with `OTHER` are excluded. Conflicting targets are logged and reported in the mixture's `misses`.
        """
        if not 0 < share <= 1:
            raise ValueError("share must be above 0 and at most 1")
        targets = {**dict.fromkeys(self._axes, TemperatureTarget()), **(targets or {})}
        if unknown_axes := targets.keys() - self._axes.keys():
            raise ValueError(
                f"there is no axis named {', '.join(sorted(unknown_axes))}"
            )
        pooled_levels = (
            _pool_unlisted_levels(F.col(column), targets[axis]).alias(column)
            for axis, column in self._columns.items()
        )
        cells = self._cells.groupBy(*pooled_levels).agg(F.sum("tokens").alias("tokens"))
        for axis, column in self._columns.items():
            level_weights = self._weights(column, targets[axis]).toDF(
                column, f"{column}_weight"
            )
            cells = join_lookup(cells, level_weights, [column], "left").fillna(0)
        cell, weights = (
            F.array(*(column + suffix for column in self._columns.values()))
            for suffix in ("", "_weight")
        )
        raking_result = rake(
            cells.select(cell.alias("cell"), weights.alias("weights"), "tokens"),
            len(self._axes),
            share,
        )
        residuals = dict(zip(self._axes, raking_result.misses))
        for axis, residual in residuals.items():
            if residual > TARGET_TOLERANCE:
                log.warning(
                    "the %s target is missed: %.2f%% of the tokens lie on other levels",
                    axis,
                    100 * residual,
                )
        return Mixture(self._axes, targets, Lookup.of(raking_result.rates), residuals)


class CorpusProfile:
    """Per-document `doc_id`, `source`, `lang`, learned `topic` and word count (`n_tokens`), from one scan of the texts.

    A null source or language is treated as its own level. Null or empty texts have zero tokens, long texts are not
    truncated, and duplicate rows are counted each time. Other columns are ignored, and empty input produces empty
    output.
    """

    def __init__(self, docs: DataFrame, num_topics: int = NUM_TOPICS):
        with_word_profile = docs.select(
            "doc_id", "source", "lang", word_profile(F.col("text")).alias("words")
        )
        profiles = materialize_iteration(
            with_word_profile.select("doc_id", "source", "lang", "words.*"),
            "word-profiles",
        )
        self.model = fit_topic_model(profiles, num_topics)
        topic = self.model.topic(F.col("sketch"), F.col("lang")).alias("topic")
        self.rows = profiles.select(
            "doc_id", "source", "lang", topic, F.col("n_words").alias("n_tokens")
        )

    def census(self) -> TokenDistribution:
        """Return the token distribution of `rows` by source, language and topic."""
        return TokenDistribution(
            self.rows,
            {axis: F.col(axis) for axis in ("source", "lang", "topic")},
            F.col("n_tokens"),
        )


def build_balanced_mixture(
    docs: DataFrame,
    share: float = 0.5,
    targets: Mapping[str, Target] | None = None,
    num_topics: int = NUM_TOPICS,
) -> Mixture:
    """Build a mixture that retains `share` of the words in `docs` and rebalances `source`, `lang` and learned `topic`.

    Each axis uses temperature sampling unless `targets` overrides it. See `CorpusProfile` for edge case handling.
    """
    profile = CorpusProfile(docs, num_topics)
    mixture = profile.census().calibrate(targets, share)
    topic = profile.model.topic(F.col("text"), F.col("lang"))
    return replace(mixture, axes={**mixture.axes, "topic": topic})
