"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and derives the smoothed weights. The model stores
them in arrays sorted by n-gram hash, which are broadcast. A text is assigned the language with the lowest
cross-entropy, in bits per character. It is rejected if that exceeds the language's threshold, which is
calibrated on held-out texts.

Texts are normalized to lowercase words: any run of characters other than letters and their marks becomes one space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    left,
    lit,
    log2,
    percentile,
    pmod,
    right,
    sequence,
    when,
    xxhash64,
)

from tickertone.llm.arrays import (
    code_points,
    combine,
    expand_ranges,
    to_normalized_code_points,
    group_start_offsets,
    window_hashes,
)
from tickertone.llm.runtime import (
    Batches,
    Columns,
    add_columns,
    as_strings,
    keep,
    map_batches,
)
from tickertone.operators.scaling import broadcast_if_small

UNDETERMINED = "und"

_DISCOUNT = 0.75
# Number of characters over which the lowest order spreads the probability mass reserved for unseen characters.
_ALPHABET_SIZE = 1 << 16
_CALIBRATION_FOLDS = 10
_MAX_BUFFERED_COUNTS = 1 << 20


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, the index of the one ending at each character, and text lengths."""
    codes, starts, lengths = to_normalized_code_points(texts, order - 1)
    positions = expand_ranges(starts - (order - 1), lengths)
    ngram_ids, unique_hashes = pd.factorize(window_hashes(codes, order)[positions])
    ngram_starts = np.empty(len(unique_hashes), np.int64)
    ngram_starts[ngram_ids] = positions
    return codes[ngram_starts[:, None] + np.arange(order)], ngram_ids, lengths


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return reduce(combine, ngrams.T, np.zeros(len(ngrams), np.uint64))


@dataclass(frozen=True)
class _NgramTable:
    """Sparse lookup table keyed by n-gram and language, sorted by n-gram hash. An n-gram's entries are contiguous."""

    hashes: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, languages: np.ndarray, values: np.ndarray
    ) -> _NgramTable:
        """Build a table by summing ``values`` per n-gram and language."""
        sums = pd.Series(values).groupby([_hash_rows(ngrams), languages]).sum()
        hashes, starts = np.unique(sums.index.get_level_values(0), return_index=True)
        return cls(
            hashes,
            np.append(starts, len(sums)),
            sums.index.get_level_values(1).to_numpy(),
            sums.to_numpy(),
        )

    def look_up(self, ngrams: np.ndarray, language_count: int) -> np.ndarray:
        """Return a dense matrix with one row per n-gram and one column per language. Missing entries are 0."""
        query_hashes = _hash_rows(ngrams)
        result = np.zeros((len(ngrams), language_count))
        if len(self.hashes):
            indices = np.searchsorted(self.hashes, query_hashes).clip(
                max=len(self.hashes) - 1
            )
            counts = (self.starts[indices + 1] - self.starts[indices]) * (
                self.hashes[indices] == query_hashes
            )
            entries = expand_ranges(self.starts[indices], counts)
            result[
                np.repeat(np.arange(len(ngrams)), counts), self.languages[entries]
            ] = self.values[entries]
        return result


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model storing, for each order, the discounted n-gram weights and their sums per context.

    ``usual`` holds each language's median cross-entropy in bits per character, and ``limits`` its rejection threshold.
    """

    languages: list[str]
    orders: list[tuple[_NgramTable, _NgramTable]]
    usual: np.ndarray
    limits: np.ndarray

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text (row) and language (column), and the text lengths."""
        ngrams, ngram_ids, lengths = _extract_ngrams(texts, len(self.orders))
        language_count = len(self.languages)
        probabilities = np.full((len(ngrams), language_count), 1 / _ALPHABET_SIZE)
        for size, (weights, contexts) in enumerate(self.orders, 1):
            backoff_weights = np.maximum(
                1 - contexts.look_up(ngrams[:, -size:-1], language_count), 1e-15
            )
            probabilities = (
                weights.look_up(ngrams[:, -size:], language_count)
                + backoff_weights * probabilities
            )
        entropies = np.zeros((len(texts), language_count))
        non_empty = lengths > 0
        for language, surprisals in enumerate(
            np.ascontiguousarray(-np.log2(probabilities).T)
        ):
            entropies[non_empty, language] = (
                np.add.reduceat(
                    surprisals[ngram_ids], group_start_offsets(lengths)[non_empty]
                )
                / lengths[non_empty]
            )
        return entropies, lengths

    def identify(self, texts: Sequence[str]) -> Columns:
        entropies, lengths = self.cross_entropies(texts)
        is_empty = lengths == 0
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                is_empty,
            )
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * lengths[:, None]
        ).sum(axis=1)
        margin = (self.limits[best] - min_entropy) / np.maximum(
            self.limits - self.usual, 0.1
        )[best]
        score = posterior * (1 + np.tanh(2.5 * margin)) / 2
        predictions = np.where(
            is_empty, UNDETERMINED, np.array(self.languages, object)[best]
        )
        return (
            predictions,
            np.where(is_empty, 0, score),
            pa.array(min_entropy, mask=is_empty),
            is_empty | (margin < 0),
        )


def _merge_counts(
    group_key: tuple[str, bool], partial_counts: list[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    _, first_indices, ngram_ids = np.unique(
        _hash_rows(ngrams), return_index=True, return_inverse=True
    )
    ngram_strings = (
        np.ascontiguousarray(ngrams[first_indices]).view(f"<U{ngrams.shape[1]}").ravel()
    )
    totals = np.bincount(ngram_ids, counts).astype(np.int64)
    return (
        [group_key[0]] * len(first_indices),
        [group_key[1]] * len(first_indices),
        ngram_strings,
        totals,
    )


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    """Count the n-grams in a partition by language and calibration fold."""
    buffer, buffer_size = {}, 0
    for batch in batches:
        rows = (
            batch.drop_columns("text")
            .to_pandas()
            .assign(text=as_strings(batch.column("text")))
        )
        for group_key, texts in rows.groupby(["lang", "calibrates"])["text"]:
            ngrams, ngram_ids, _ = _extract_ngrams(texts.tolist(), order)
            buffer.setdefault(group_key, []).append((ngrams, np.bincount(ngram_ids)))
            buffer_size += len(ngrams)
        if buffer_size >= _MAX_BUFFERED_COUNTS:
            yield from (_merge_counts(*entry) for entry in buffer.items())
            buffer, buffer_size = {}, 0
    yield from (_merge_counts(*entry) for entry in buffer.items())


def _kneser_ney_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted weight and rarity of the n-grams of every order, per ``model`` and language.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    """
    size = col("size")
    group_cols = ["model", "lang", "size"]
    counts_by_order = counts.withColumn("size", explode(sequence(lit(1), lit(order))))
    extended = counts_by_order.groupBy(
        *group_cols, right("gram", size + 1).alias("gram")
    ).agg(F.sum("count").alias("count"))
    ngrams = extended.groupBy(*group_cols, right("gram", size).alias("gram")).agg(
        F.sum("count").alias("count"), count("*").alias("predecessors")
    )
    adjusted_count = when(size == order, col("count")).otherwise(col("predecessors"))
    # Window partitions are bounded: a context has at most one n-gram per character in the alphabet.
    weight = (adjusted_count - _DISCOUNT) / F.sum(adjusted_count).over(
        Window.partitionBy(*group_cols, left("gram", size - 1))
    )
    totals = counts.groupBy("model", "lang").agg(F.sum("count").alias("total"))
    weighted = ngrams.withColumn("weight", weight).join(
        broadcast_if_small(totals), ["model", "lang"]
    )
    rarity = floor(log2(col("total") / col("count")))
    return weighted.select(*group_cols, "gram", "weight", rarity.alias("rarity"))


def _build_model(weights: DataFrame, order: int, max_entries: int) -> LanguageModel:
    """Build an uncalibrated model from the most frequent n-grams. Pruned probability mass goes to the lower orders."""
    histogram = np.array(sorted(weights.groupBy("rarity").count().collect())).reshape(
        -1, 2
    )
    max_rarity = int(
        histogram[histogram[:, 1].cumsum() <= max_entries, 0].max(initial=-1)
    )
    entries = (
        weights.where(col("rarity") <= max_rarity)
        .select("lang", "size", "gram", "weight")
        .toArrow()
    )
    entries = entries.sort_by([("lang", "ascending"), ("gram", "ascending")])
    encoded_languages = entries["lang"].combine_chunks().dictionary_encode()
    language_ids = encoded_languages.indices.to_numpy()
    sizes = entries["size"].to_numpy()
    orders = []
    for size in range(1, order + 1):
        order_entries = entries.filter(sizes == size)
        ngrams = code_points("".join(order_entries["gram"].to_pylist())).reshape(
            -1, size
        )
        values = language_ids[sizes == size], order_entries["weight"].to_numpy()
        orders.append(
            (_NgramTable.of(ngrams, *values), _NgramTable.of(ngrams[:, :-1], *values))
        )
    languages = encoded_languages.dictionary.to_pylist()
    return LanguageModel(
        languages,
        orders,
        np.zeros(len(languages)),
        np.full(len(languages), np.log2(_ALPHABET_SIZE) / 2),
    )


def _calibrate(
    model: LanguageModel,
    trial_model: LanguageModel,
    holdout: DataFrame,
    acceptance_rate: float,
) -> LanguageModel:
    """Set each language's rejection threshold by scoring ``holdout`` with ``trial_model``, which has not seen it.

    The threshold accepts a fraction ``acceptance_rate`` of the language's own texts. It is at least the midpoint of
    their median cross-entropy and that of the other languages' texts, which are a proxy for unknown languages.
    """
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(trial_model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            entropies, lengths = broadcast_model.value.cross_entropies(
                as_strings(batch.column("text"))
            )
            labels = np.asarray(batch.column("lang"))[lengths > 0]
            languages = np.array(broadcast_model.value.languages, object)
            yield np.tile(languages, len(labels)), (
                labels[:, None] == languages
            ).ravel(), entropies[lengths > 0].ravel()

    # Rounding bounds the number of distinct values, so exact quantiles need little memory.
    scored = map_batches(
        holdout, score_batches, "lang string, own boolean, bits double"
    ).withColumn("bits", F.round("bits", 2))
    own_entropy = when(col("own"), col("bits"))
    other_entropy = when(~col("own"), col("bits"))
    stats = (
        scored.groupBy("lang")
        .agg(
            F.median(own_entropy),
            percentile(own_entropy, acceptance_rate),
            F.median(other_entropy),
        )
        .collect()
    )
    medians = model.usual.copy()
    thresholds = model.limits.copy()
    for language, median, quantile, other_median in stats:
        if median is not None and language in model.languages:
            index = model.languages.index(language)
            medians[index], thresholds[index] = median, max(
                quantile, (median + (other_median or thresholds[index])) / 2
            )
    return replace(model, usual=medians, limits=thresholds)


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_entries: int = 2_000_000,
    acceptance_rate: float = 0.999,
) -> LanguageModel:
    """Train a model on each row's full ``text`` and ``lang`` label. Rows with a null in either are skipped.

    Rows are not deduplicated. ``max_entries`` bounds the size of the collected and broadcast model, at up to
    56 bytes per entry. One text in ten, selected by hash, calibrates the rejection thresholds against a trial
    model trained on the rest. A language with no calibration text defaults to a threshold of 8 bits per character.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), col("text").alias("text")
    ).dropna()
    labelled = labelled.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    schema = "lang string, calibrates boolean, gram string, count long"
    grouped_counts = map_batches(
        labelled, partial(_count_ngrams, order), schema
    ).groupBy("lang", "calibrates", "gram")
    counts = keep(grouped_counts.agg(F.sum("count").alias("count")))
    model_names = when(col("calibrates"), lit(["full"])).otherwise(
        lit(["full", "trial"])
    )
    weights = keep(
        _kneser_ney_weights(counts.withColumn("model", explode(model_names)), order)
    )
    full_model, trial_model = (
        _build_model(weights.where(col("model") == name), order, max_entries)
        for name in ("full", "trial")
    )
    return _calibrate(
        full_model, trial_model, labelled.where("calibrates"), acceptance_rate
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, using only each row's full ``text``.

    ``lang_pred`` is the most likely language even if the text is rejected; ties are broken by name. ``score``, from
    0 to 1, is its posterior probability times a goodness-of-fit factor that is 0.5 at the rejection threshold. A
    text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model without languages
    labels all texts ``und`` and rejects only those that are null or have no letters. Duplicate rows get identical
    results. Result columns replace input columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return add_columns(
        docs,
        ["text"],
        lambda texts: broadcast_model.value.identify(as_strings(texts)),
        schema,
    )
