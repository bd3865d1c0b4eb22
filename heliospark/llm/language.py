"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task computes partial counts, which Spark
then aggregates. The model is a matrix of log-probabilities whose size depends only on the number of
languages. It is broadcast and multiplied by each task's sparse feature counts, so texts are never
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliospark.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from heliospark.llm.columns import null_to_empty
from heliospark.schemas import DOUBLE, TEXT, make_schema

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

# Characters processed per window. Each padded text has at least three, so its index within the
# window and a feature index can be packed into 32 bits.
_WINDOW = 3 * (2 ** (32 - _FEATURE_BITS) - 2)
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with a prior and a row of 2**18 feature weights (1 MiB) per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    *,
    smoothing: float = 0.01,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`.

    Duplicate rows are counted each time, null texts are treated as empty, and other columns are
    ignored. If there are no labelled rows, the model has no languages.

    Args:
        smoothing: Fraction of each language's probability mass spread uniformly over all
            features. Unlike a fixed pseudo-count, it doesn't favour languages with more text.
        max_languages: Limit on the number of languages, which bounds the model size. Exceeding
            it raises a `ValueError`.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    examples = examples.dropna(subset="lang")
    lang_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    feature_counts = (
        examples.mapInArrow(_count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(lang_counts), _NUM_FEATURES), dtype=np.float32)
    lang_indices = pc.index_in(
        feature_counts["lang"], pa.array(list(lang_counts), pa.string())
    ).to_numpy()
    counts[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    doc_counts = np.array(list(lang_counts.values()), dtype=float)
    return LanguageModel(
        languages=list(lang_counts),
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_probabilities=np.log(
            (1 - smoothing) * frequencies + smoothing / _NUM_FEATURES
        ),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    *,
    unknown_odds: float = 0.0,
) -> DataFrame:
    """Predict each row's most likely language (`lang_pred`) and its probability (`score`).

    Predictions depend only on the full `text`, with ties broken by language sort order. A text that
    is null or has no letters gets `und` and a score of 0, as do all texts if the model is empty.
    Returns one row per input row with the `keep` columns plus `lang_pred` and `score`, which
    replace any existing columns with those names.

    Args:
        unknown_odds: Prior odds that a text's language was not seen in training. If positive, adds
            a background class with a uniform n-gram distribution. A text that fits no trained
            language, such as one in another script, then gets the closest one with a score near 0.
    """
    log_priors = np.append(
        model.log_priors, np.log(unknown_odds) if unknown_odds > 0 else -np.inf
    )
    keep_cols = [name for name in keep if name not in ("lang_pred", "score")]
    labels = pa.array([*model.languages, UNDETERMINED])
    weights = docs.sparkSession.sparkContext.broadcast(
        (log_priors, model.log_probabilities)
    )

    def classify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            predictions, scores = _predict_languages(batch["text"], *weights.value)
            columns = [
                *batch.select(keep_cols).columns,
                labels.take(predictions),
                pa.array(scores),
            ]
            yield pa.record_batch(columns, [*keep_cols, "lang_pred", "score"])

    schema = StructType(
        [*docs.select(keep_cols).schema, *make_schema(lang_pred=TEXT, score=DOUBLE)]
    )
    return docs.select(*dict.fromkeys([*keep_cols, "text"])).mapInArrow(
        classify, schema
    )


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES, dtype=np.int64))
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, features, counts in _count_ngrams(*_normalize_code_points(texts)):
                np.add.at(totals[lang.as_py()], features, counts)
    for lang, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "feature": nonzero,
                "count": counts[nonzero],
            }
        )


def _predict_languages(
    texts: pa.Array, log_priors: np.ndarray, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index and posterior probability.

    Index `len(log_probabilities)` means `und`. The last prior belongs to the unknown-language
    class, which is uniform and needs no row in `log_probabilities`.
    """
    und_idx = len(log_probabilities)
    if not und_idx:
        return np.zeros(len(texts), dtype=int), np.zeros(len(texts))
    code_points, lengths = _normalize_code_points(texts)
    log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
    for rows, features, counts in _count_ngrams(code_points, lengths):
        starts, _ = find_runs(rows)
        log_likelihoods = log_probabilities.take(features, axis=1) * counts
        log_joint[:-1, rows[starts]] += np.add.reduceat(log_likelihoods, starts, axis=1)
        log_joint[-1, rows[starts]] -= np.log(_NUM_FEATURES) * np.add.reduceat(
            counts, starts
        )
    odds = np.exp(log_joint - log_joint.max(axis=0))
    posterior = odds[:-1].max(axis=0) / odds.sum(axis=0)
    has_letter = (
        np.maximum.reduceat(code_points, lengths_to_offsets(lengths)[:-1]) > _SPACE
    )
    return (
        np.where(has_letter, log_joint[:-1].argmax(axis=0), und_idx),
        posterior * has_letter,
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with non-letters replaced by spaces, and per-text lengths.

    Each text is padded with a space on both sides and terminated by a zero, which n-grams must
    not cross.
    """
    padded = [f" {text or ''}  " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.zeros(code_points.max() + 1, dtype=np.uint32)
    char_map[code_points] = _SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if chr(code_point).isalpha():
            char_map[code_point] = ord(chr(code_point).lower()[0])
    normalized = char_map[code_points]
    lengths = np.array([len(text) for text in padded])
    normalized[np.cumsum(lengths) - 1] = 0
    return normalized, lengths


def _count_ngrams(
    code_points: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted (text index, feature, count) arrays per window for n-grams with a letter."""
    text_indices = lengths_to_segment_ids(lengths)
    for start in range(0, len(code_points), _WINDOW):
        window = code_points[start : start + _WINDOW + _MAX_NGRAM_LENGTH - 1]
        rows = (text_indices[start : start + _WINDOW] - text_indices[start]).astype(
            np.uint32
        ) << _FEATURE_BITS
        window = np.pad(window, (0, len(rows) + _MAX_NGRAM_LENGTH - 1 - len(window)))
        hashes = np.zeros(len(rows), dtype=np.uint32)
        in_text = np.ones(len(rows), dtype=bool)
        has_letter = np.zeros(len(rows), dtype=bool)
        packed_keys = []
        for offset in range(_MAX_NGRAM_LENGTH):
            last_chars = window[offset : offset + len(rows)]
            hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_MULTIPLIER
            in_text &= last_chars != 0
            has_letter |= last_chars > _SPACE
            packed_keys.append(
                (rows | (hashes >> (32 - _FEATURE_BITS)))[in_text & has_letter]
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        run_starts, counts = find_runs(sorted_keys)
        if len(run_starts):
            unique_keys = sorted_keys[run_starts].astype(np.int64)
            yield (unique_keys >> _FEATURE_BITS) + text_indices[
                start
            ], unique_keys % _NUM_FEATURES, counts
