"""Compute a score out of 100 from monthly metrics."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame

from storyhour.functions.rounding import scaled_quotient
from storyhour.operators.metrics import PROFILE_FIELDS

COUNT_COLUMNS = ("visit_days", "total_sessions", "total_books", "genre_count")
SCORE_COMPONENTS = (
    "consistency_score",
    "volume_score",
    "diversity_score",
    "completeness_score",
)


@dataclass(frozen=True)
class ScoringRules:
    """The maximum points for each score component, and the target counts needed to reach them."""

    consistency: int = 40
    volume: int = 30
    diversity: int = 20
    completeness: int = 10
    target_visit_days: int = 16
    target_books: int = 20
    target_genres: int = 5

    def __post_init__(self) -> None:
        if not all(isinstance(value, int) and value >= 0 for value in astuple(self)):
            raise ValueError(
                "points and targets must be whole numbers that are not negative"
            )
        if 0 in (self.target_visit_days, self.target_books, self.target_genres):
            raise ValueError("targets must be positive")

    def component_hundredths(self) -> list[Column]:
        """Return the four component scores of a metrics row, in exact hundredths of a point."""
        completeness = scaled_quotient(
            f"sessions_with_books * {self.completeness}",
            "greatest(total_sessions, 1)",
            2,
        )
        return [
            _component_score("visit_days", self.target_visit_days, self.consistency),
            _component_score("total_books", self.target_books, self.volume),
            _component_score("genre_count", self.target_genres, self.diversity),
            completeness,
        ]

    def total(self) -> Column:
        """Return the total score of a metrics row as the sum of its rounded components."""
        first, *rest = self.component_hundredths()
        return sum(rest, first) / 100


def _component_score(metric: str, target: int, max_points: int) -> Column:
    return scaled_quotient(
        f"if({metric} > {target}, {target}, {metric}) * {max_points}", str(target), 2
    )


DEFAULT_RULES = ScoringRules()


def monthly_scores(
    metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score each metrics row for consistency, volume, diversity and completeness."""
    scaled_scores = metrics.withColumns(
        dict(zip(SCORE_COMPONENTS, rules.component_hundredths()))
    )
    return scaled_scores.selectExpr(
        "child_id",
        *PROFILE_FIELDS,
        *COUNT_COLUMNS,
        "completeness_ratio",
        *[f"{component} / 100 AS {component}" for component in SCORE_COMPONENTS],
        f"({' + '.join(SCORE_COMPONENTS)}) / 100 AS total_score",
        "score_month",
    )
