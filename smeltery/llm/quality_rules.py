"""Heuristic quality filtering: threshold rules compiled into one projection with no shuffle or Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, array_size, col, struct, when

from smeltery.functions.barriers import let
from smeltery.functions.columns import with_struct_fields
from smeltery.llm.statistics import MEASURES, text_statistics


@dataclass(frozen=True)
class Threshold:
    """The inclusive range of acceptable values for a text statistic."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )

    def is_met(self, statistics: Column) -> Column:
        """Return a boolean column that is true when the measure is within range."""
        return statistics[self.measure].between(self.least, self.most)


# Adapted from Rae et al. (2021), relaxed to allow languages with longer words than English and three-line texts
# whose heading is repeated as the footer.
PROSE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("letterless_word_ratio", most=0.2),
    Threshold("capital_ratio", most=0.3),
    Threshold("stop_word_ratio", least=0.04),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.4),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    documents: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Add the ``statistics``, ``failed_rules`` (measure names, in ``thresholds`` order) and ``kept`` columns.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Thresholds are
    inclusive. All measures are 0 for null or blank text. If ``thresholds`` is empty, every row is kept.
    """
    return with_struct_fields(documents, evaluate_quality(col("text"), thresholds))


def evaluate_quality(
    text: Column, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> Column:
    """Return the columns added by ``apply_quality_rules`` as a single struct. Supports streaming DataFrames."""

    def check_thresholds(statistics: Column) -> Column:
        violations = [
            when(~rule.is_met(statistics), rule.measure) for rule in thresholds
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        passed = array_size(failed_rules) == 0
        return struct(
            statistics.alias("statistics"),
            failed_rules.alias("failed_rules"),
            passed.alias("kept"),
        )

    return let(text_statistics(text), check_thresholds)
