"""Sentiment label encoding, aggregation and price-based adjustment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    conv,
    count_if,
    get,
    greatest,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from tickmood.functions.columns import ColumnOrName, as_column

# Output labels, ordered by class index. The training corpus uses their lowercase forms.
LABELS = NEGATIVE, NEUTRAL, POSITIVE = "Negative", "Neutral", "Positive"


def encode_label(sentiment: ColumnOrName) -> Column:
    """Map a lowercase training label to its class index, or null if there is no exact match."""
    sentiment = as_column(sentiment)
    return coalesce(
        *(when(sentiment == name.lower(), index) for index, name in enumerate(LABELS))
    )


def one_hot(label: ColumnOrName) -> Column:
    """One-hot encode a class index as an integer array."""
    return array(
        *((as_column(label) == index).cast("int") for index in range(len(LABELS)))
    )


def argmax_class(scores: Sequence[Column], one_hot_only: bool = False) -> Column:
    """Return the index of the highest-scoring class, breaking ties by lowest index.

    With ``one_hot_only``, return the first class scoring exactly 1, falling back to the last class.
    """
    target_score = lit(1) if one_hot_only else greatest(*scores)
    matching_indices = (
        when(score == target_score, index) for index, score in enumerate(scores[:-1])
    )
    return coalesce(*matching_indices, lit(len(scores) - 1))


def decode_label(label: ColumnOrName) -> Column:
    """Map a class index to its output label."""
    return get(lit(list(LABELS)), as_column(label))


def seeded_uniform(id_col: ColumnOrName, seed: int) -> Column:
    """Hash the seed and ID to a uniform value in [0, 1) that is deterministic across retries and partitioning."""
    digest = md5(concat(lit(f"{seed}:"), as_column(id_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


@dataclass(frozen=True)
class SentimentAdjustment:
    """Probabilistic adjustment of sentiment labels based on the day-over-day change in the price forecast.

    ``highest`` and ``lowest`` are the largest observed daily increase and decrease, and ``gain`` is the
    override probability assigned to a change of that size.
    """

    highest: float = 5983.2
    lowest: float = -5643.4
    gain: float = 1.25
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.lowest < 0 < self.highest:
            raise ValueError(
                f"need lowest < 0 < highest, got {self.lowest} and {self.highest}"
            )

    def probability(self, change: ColumnOrName) -> Column:
        """Return the signed, unclamped override probability: negative for a decrease, 0 for no change."""
        change = as_column(change)
        return (
            when(change > 0, self.gain * change / self.highest)
            .when(change < 0, self.gain * change / -self.lowest)
            .otherwise(0.0)
        )

    def adjust(
        self, label: ColumnOrName, probability: ColumnOrName, id_col: ColumnOrName
    ) -> Column:
        """Override the label to match the forecast direction if the seeded sample is below ``abs(probability)``."""
        probability = as_column(probability)
        override_label = when(probability > 0, POSITIVE).otherwise(NEGATIVE)
        should_override = seeded_uniform(id_col, self.seed) < F.abs(probability)
        return when(should_override, override_label).otherwise(as_column(label))


def sentiment_flags(sentiment: ColumnOrName) -> dict[str, Column]:
    """Return a boolean column for each sentiment class.

    Any value other than an exact ``Positive`` or ``Negative``, including null, counts as neutral.
    """
    sentiment = as_column(sentiment)
    is_positive = sentiment.eqNullSafe(POSITIVE)
    is_negative = sentiment.eqNullSafe(NEGATIVE)
    return {
        "positive": is_positive,
        "negative": is_negative,
        "neutral": ~(is_positive | is_negative),
    }


def sentiment_count_columns(sentiment: ColumnOrName) -> list[Column]:
    """Return aggregate expressions counting the ``positive``, ``negative`` and ``neutral`` articles in a group."""
    return [
        count_if(flag).alias(name) for name, flag in sentiment_flags(sentiment).items()
    ]


def sentiment_ratio(
    positive: ColumnOrName = "positive",
    negative: ColumnOrName = "negative",
    neutral: ColumnOrName = "neutral",
) -> Column:
    """Return the larger of the positive and negative counts as a signed share of all articles.

    The ratio is negative when negative articles outnumber positive ones, and 0 when there are no articles.
    """
    positive = as_column(positive)
    negative = as_column(negative)
    neutral = as_column(neutral)
    signed_count = when(negative > positive, -negative).otherwise(positive)
    return coalesce(try_divide(signed_count, positive + negative + neutral), lit(0.0))
