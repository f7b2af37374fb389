"""Language identification for monolingual and mixed-language texts.

Byte n-grams are counted per language over all labelled texts. The counts give each word a likelihood under each
language, from which `language_mixture` infers a text's languages and their proportions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    sliding_view,
    find_true_spans,
    unpack_binary,
)
from vacancyflow.llm.language_mixture import Evidence, select_languages
from vacancyflow.storage import materialize_iteration

UNDETERMINED = "und"
SLOT_BITS = 18
PENALTY = 2.0
MAX_MODEL_BYTES = 256 * 1024 * 1024

_MAX_NGRAM_LENGTH = 4
# Longer runs of letters, as in scripts written without spaces, are split into multiple words.
_WORD_BYTES = 24
# Interpolation weight that allows for n-grams and words from other languages, such as proper names.
_SMOOTHING_WEIGHT = 0.01
_CELLS_PER_BATCH = 1024 * 1024
_MAX_BUFFERED_LANGUAGES = 32

_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_VERDICT = "struct<lang: string, score: double, proportions: array<struct<lang: string, proportion: double>>>"


def _null_if_no_letters(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _iter_normalized_batches(
    texts: pa.Array, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lowercased texts as (bytes, offsets) in batches of roughly `limit` bytes.

    Non-letter ASCII characters become spaces. Each text is padded with spaces so n-grams do not cross text boundaries.
    """
    for start, end in iter_batch_ranges(unpack_binary(texts)[1], limit):
        lowercased = pc.utf8_lower(
            texts.slice(start, end - start).cast(pa.string()).fill_null("")
        )
        data, offsets = unpack_binary(
            pc.binary_join_element_wise(
                " " * (_MAX_NGRAM_LENGTH - 1), lowercased, " ", ""
            )
        )
        yield _LETTERS_ONLY.take(data), offsets


def _hash_ngrams(data: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash slot of the n-gram ending at every byte.

    Slot 0 marks n-grams that start mid-character or cross a word boundary. A word includes one space on each side.
    """
    padded = np.concatenate([np.full(_MAX_NGRAM_LENGTH - 1, _SPACE, np.uint8), data])
    windows = sliding_view(padded, "<u4").copy()
    is_letter = padded != _SPACE
    is_char_start = padded >> 6 != 2
    within_word = (
        is_letter[_MAX_NGRAM_LENGTH - 1 :] | is_letter[_MAX_NGRAM_LENGTH - 2 : -1]
    )
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 2:
            within_word = (
                within_word & is_letter[_MAX_NGRAM_LENGTH + 1 - length : 2 - length]
            )
        hashes = (windows >> np.uint32(8 * (_MAX_NGRAM_LENGTH - length))) * np.uint32(
            0x9E3779B1
        )
        counts = within_word & is_char_start[_MAX_NGRAM_LENGTH - length :][: len(data)]
        yield ((hashes >> np.uint32(32 - slot_bits)) + np.uint32(1)) * counts


def _aggregate_ngram_counts(labelled: DataFrame, slot_bits: int) -> DataFrame:
    """Return (`lang`, `slot`, `count`) over all rows, pre-aggregating within each task to avoid skew on `lang`."""

    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts:
            lang, totals = counts.popitem()
            slots = np.flatnonzero(totals[1:]).astype(np.int32) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(slots)),
                    "slot": slots,
                    "count": totals[slots],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                if lang not in counts and len(counts) == _MAX_BUFFERED_LANGUAGES:
                    yield from flush_counts(counts)
                totals = counts.setdefault(lang, np.zeros(2**slot_bits + 1, np.int64))
                for data, _ in _iter_normalized_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    _CELLS_PER_BATCH,
                ):
                    for slots in _hash_ngrams(data, slot_bits):
                        totals += np.bincount(slots, minlength=len(totals))
        yield from flush_counts(counts)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, slot int, count long"
    )
    return partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))


def count_ngrams(
    docs: DataFrame, text: str = "text", lang: str = "lang", slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Return (`lang`, `slot`, `count`, `slot_bits`), the sufficient statistics of `LanguageModel.fit`, for reuse."""
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"),
        _null_if_no_letters(F.col(text)).alias("text"),
    )
    return _aggregate_ngram_counts(
        labelled.where(F.isnotnull("lang")), slot_bits
    ).withColumn("slot_bits", F.lit(slot_bits))


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, ends = find_true_spans(data != _SPACE, offsets)
    chunk_counts = -((starts - ends) // _WORD_BYTES)
    return (
        starts.repeat(chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _WORD_BYTES
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores texts using per-language n-gram log-likelihoods. `languages` is sorted by descending frequency."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    slot_bits: int

    def _word_scores(self, data: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, averaged over n-gram lengths and shifted to a max of 0."""
        scores = np.empty((len(self.languages), len(word_starts)))
        offsets = np.append(word_starts, len(data))
        for start, end in iter_batch_ranges(
            offsets, _CELLS_PER_BATCH // len(self.languages)
        ):
            base_offset = offsets[start] - _MAX_NGRAM_LENGTH + 1
            ngram_slots = _hash_ngrams(data[base_offset : offsets[end]], self.slot_bits)
            byte_scores = sum(
                self.log_likelihoods.take(slots, axis=0) for slots in ngram_slots
            )
            scores[:, start:end] = np.add.reduceat(
                byte_scores, word_starts[start:end] - base_offset
            ).T
        return (scores - scores.max(axis=0)) / _MAX_NGRAM_LENGTH

    def _infer(
        self, data: np.ndarray, offsets: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language proportions and top-language confidence, or zeros if it has no words."""
        word_starts = _find_word_starts(data, offsets)
        counts = np.diff(np.searchsorted(word_starts, offsets))
        proportions = np.zeros((len(counts), len(self.languages)))
        confidence = np.zeros(len(counts))
        if not len(word_starts) or not self.languages:
            return proportions, confidence
        scores = self._word_scores(data, word_starts)
        likelihoods = np.exp(scores)
        evidence = Evidence(
            (1 - _SMOOTHING_WEIGHT) * likelihoods
            + _SMOOTHING_WEIGHT * likelihoods.mean(axis=0),
            counts[counts > 0],
        )
        mixture_weights = select_languages(evidence, penalty)

        top_lang = mixture_weights.argmax(axis=0)
        responsibilities = evidence.credits(mixture_weights)[0][
            top_lang.repeat(evidence.counts), np.arange(len(word_starts))
        ]
        text_scores = evidence.per_text(scores * responsibilities)
        odds = np.exp(text_scores - text_scores.max(axis=0))
        proportions[counts > 0] = mixture_weights.T
        confidence[counts > 0] = (
            mixture_weights.max(axis=0)
            * odds[top_lang, np.arange(len(top_lang))]
            / odds.sum(axis=0)
        )
        return proportions, confidence

    def verdicts(self, texts: pa.Array, penalty: float = PENALTY) -> pa.Array:
        """Compute the prediction column that `LanguageModel.identify` adds, for a non-empty batch of texts."""
        limit = _CELLS_PER_BATCH // max(1, len(self.languages))
        batch_results = [
            self._infer(data, offsets, penalty)
            for data, offsets in _iter_normalized_batches(texts, limit)
        ]
        proportions, scores = map(np.concatenate, zip(*batch_results))
        text_indices, lang_indices = proportions.nonzero()
        lang_indices = lang_indices[
            np.lexsort((-proportions[text_indices, lang_indices], text_indices))
        ]
        lang_counts = np.bincount(text_indices, minlength=len(texts))
        top_lang = np.full(len(texts), len(self.languages))
        top_lang[lang_counts > 0] = lang_indices[
            lengths_to_offsets(lang_counts)[:-1][lang_counts > 0]
        ]
        labels = pa.array([*self.languages, UNDETERMINED])
        entries = pa.StructArray.from_arrays(
            [labels.take(lang_indices), proportions[text_indices, lang_indices]],
            ["lang", "proportion"],
        )
        proportion_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lang_counts).astype(np.int32), entries
        )
        return pa.StructArray.from_arrays(
            [labels.take(top_lang), scores, proportion_lists],
            ["lang", "score", "proportions"],
        )


class LanguageModel(_Scorer):
    """A language identification model trained on labelled texts. Only the scorer is sent to executors."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        slot_bits: int = SLOT_BITS,
    ) -> "LanguageModel":
        """Fit a model on all 1- to 4-byte n-grams of every labelled text that contains a letter.

        Duplicate rows are counted each time, other columns are ignored, and empty input produces a model with no
        languages. The model uses 4 bytes per language and slot, regardless of corpus size. A model larger than
        `MAX_MODEL_BYTES` is rejected before it is collected to the driver.
        """
        return cls.from_counts(count_ngrams(docs, text, lang, slot_bits), slot_bits)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, slot_bits: int = SLOT_BITS
    ) -> "LanguageModel":
        """Build a model from one or more unioned `count_ngrams` tables, equivalent to fitting all their texts at once.

        This allows adding a batch or language without rereading earlier texts, or filtering on `lang` to model a
        subset of languages. The job fails if any counts were hashed with a different `slot_bits`.
        """
        mismatch_error = F.raise_error(
            f"some n-grams were not counted with slot_bits={slot_bits}"
        )
        validated_count = F.when(
            F.col("slot_bits") == slot_bits, F.col("count")
        ).otherwise(mismatch_error)
        counts = materialize_iteration(
            counts.groupBy("lang", "slot").agg(F.sum(validated_count).alias("count")),
            "gram-counts",
        )
        max_languages = MAX_MODEL_BYTES // (4 << slot_bits)
        totals_df = (
            counts.groupBy("lang")
            .agg(F.sum("count").alias("grams"))
            .orderBy(F.desc("grams"), "lang")
        )
        totals = dict(totals_df.limit(max_languages + 1).collect())
        if len(totals) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages do not fit into a model; lower slot_bits"
            )

        frequencies = np.zeros((2**slot_bits + 1, len(totals)), np.float32)
        if not totals:
            return cls((), frequencies, slot_bits)
        lang_index = (
            F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
        )
        frequency = (
            F.col("count")
            / F.lit([float(total) for total in totals.values()])[lang_index]
        ).cast("float")
        slots, lang_indices, values = (
            column.to_numpy()
            for column in counts.select("slot", lang_index, frequency).toArrow()
        )
        frequencies[slots, lang_indices] = values
        # An n-gram unseen in training gets the same probability in every language, so it does not bias predictions.
        smoothing = _SMOOTHING_WEIGHT * (
            frequencies.mean(axis=1, keepdims=True) + 2.0**-slot_bits
        )
        return cls(
            tuple(totals),
            np.log((1 - _SMOOTHING_WEIGHT) * frequencies + smoothing),
            slot_bits,
        )

    def identify(
        self, docs: DataFrame, text: str = "text", penalty: float = PENALTY
    ) -> DataFrame:
        """Add a `language` struct column to `docs`, predicted solely from each row's full, untruncated text.

        `proportions` lists the selected languages by descending share of words, and `lang` is the top one, with ties
        going to the language more frequent in training. `score` is its share multiplied by the probability that those
        words belong to this language rather than another. A higher `penalty` selects fewer languages.

        Texts that are null or have no letters are `UNDETERMINED` with a score of 0, as are all texts if the model has
        no languages. Rows are scored independently without a shuffle, so duplicates get identical results and empty
        input produces empty output. Other columns pass through, but an existing `language` column is replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.log_likelihoods, self.slot_bits)
        )

        @F.arrow_udf(_VERDICT)
        def predict_language(texts: pa.Array) -> pa.Array:
            return _Scorer(*broadcast_model.value).verdicts(texts, penalty)

        return docs.withColumn(
            "language", predict_language(_null_if_no_letters(F.col(text)))
        )

    def accuracy(
        self,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        penalty: float = PENALTY,
    ) -> DataFrame:
        """Return the `labelled`, `predicted` and `correct` counts, `precision` and `recall` for each `lang`.

        Use held-out data. Unlabelled rows are ignored, duplicates are counted each time, and texts with no letters are
        predicted as `UNDETERMINED`. Metrics with a zero denominator are null, and empty input produces empty output.
        """
        labelled = docs.select(
            F.col(lang).cast("string").alias("label"), F.col(text).alias("text")
        )
        predictions = self.identify(
            labelled.where(F.isnotnull("label")), penalty=penalty
        )
        confusion = predictions.groupBy(
            "label", F.col("language.lang").alias("guess")
        ).agg(F.count("*").alias("n"))
        unpivot_expr = (
            "stack(2, label, n, 0L, IF(label = guess, n, 0L), guess, 0L, n, 0L)"
        )
        unpivoted = confusion.selectExpr(
            f"{unpivot_expr} AS (lang, labelled, predicted, correct)"
        )
        totals = unpivoted.groupBy("lang").agg(
            *(F.sum(name).alias(name) for name in unpivoted.columns[1:])
        )
        metrics = {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "labelled"),
        }
        return totals.withColumns(metrics)
