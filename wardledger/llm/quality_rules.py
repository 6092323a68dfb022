"""Quality filtering with two fixed heuristics followed by boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.boosting import Forest, fit_forest
from wardledger.llm.executors import map_texts, with_text_fields
from wardledger.llm.samples import collect_labelled_features
from wardledger.llm.text_statistics import compute_text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 20_000

# Each feature is (numerator, denominator, monotonic constraint). The constraint is increasing (1),
# decreasing (-1) or none (0), and holds regardless of the labels in a small or noisy sample.
FEATURES = [
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_noisy_words", "n_words", -1),
    ("n_digit_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("word_chars", "n_words", 0),
]

_REPORTED_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_QUALITY_RESULT_SCHEMA = ", ".join(f"{name} long" for name in _REPORTED_COLUMNS) + (
    ", base_failed boolean, kept boolean, score double"
)


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train boosted trees on at most `max_training_rows` documents labelled 1 (good) or 0.

    With no labels, the model rejects nothing, so only the fixed heuristics apply.
    """
    features, targets = collect_labelled_features(
        docs,
        labels,
        label_col,
        lambda texts: _build_features(compute_text_statistics(texts)),
        max_training_rows,
    )
    return fit_forest(features, targets, [constraint for _, _, constraint in FEATURES])


def judge_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add statistics for each row's full `text` and a `kept` flag with the filter result.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    `base_failed` is true if a text is null or empty, has fewer than 20 words, or has over 30% of its
    words in repeats. Any other text is kept if its model `score` is at least 0.5. Duplicate rows are
    preserved, and the new columns overwrite any with the same names. Requires no shuffle.
    """
    return with_text_fields(
        docs, "text", lambda texts: _score_texts(texts, model), _QUALITY_RESULT_SCHEMA
    )


def drop_low_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return the rows that `judge_quality` marks as `kept`, with only their original columns."""
    passes_filter = map_texts(
        docs, "text", lambda texts: _score_texts(texts, model).field("kept"), "boolean"
    )
    return docs.filter(passes_filter)


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[numerator] / np.maximum(statistics[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(ratios, axis=1).astype(np.float32)


def _score_texts(texts: pa.Array, model: Forest) -> pa.StructArray:
    statistics = compute_text_statistics(texts)
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    score = model.probabilities(_build_features(statistics))
    return pa.StructArray.from_arrays(
        [
            *(statistics[name] for name in _REPORTED_COLUMNS),
            base_failed,
            ~base_failed & (score >= MIN_SCORE),
            score,
        ],
        [*_REPORTED_COLUMNS, "base_failed", "kept", "score"],
    )
