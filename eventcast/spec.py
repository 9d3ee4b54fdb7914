"""Column specification of an entity event log.

Every operator in the package is written against an :class:`EventSpec`, so the
same jobs run over any log where an entity is visited repeatedly and each visit
gets an outcome grade. The defaults describe food-safety inspection rows: one
row per cited violation, keyed by permit number and visit day.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EventSpec:
    """Names and value sets that the event and example operators rely on."""

    # Raw log columns.
    row_order: str = "row_seq"
    entity: str = "camis"
    date: str = "inspection_date"
    event_type: str = "inspection_type"
    grade: str = "grade"
    score: str = "score"
    violation_code: str = "violation_code"
    violation_description: str = "violation_description"
    critical_flag: str = "critical_flag"

    # Outcome grades that count, and the ones that count as a failure.
    valid_grades: tuple[str, ...] = ("A", "B", "C")
    fail_grades: tuple[str, ...] = ("B", "C")
    # Flag text that marks a critical violation (compared upper-cased, untrimmed).
    critical_value: str = "CRITICAL"
    # Number of earlier events the trailing means look back over.
    history_length: int = 3

    # Raw columns that must never travel past ingestion (names, districts, load times).
    excluded: tuple[str, ...] = field(default=("dba", "boro", "record_date"))

    @property
    def wanted_columns(self) -> list[str]:
        """Source columns an ingest keeps, in their fixed order."""
        return [
            self.entity,
            self.date,
            self.event_type,
            self.grade,
            self.score,
            self.violation_code,
            self.violation_description,
            self.critical_flag,
        ]

    @property
    def required_columns(self) -> list[str]:
        """Source columns without which no event can be formed."""
        return [self.entity, self.date]


DEFAULT_SPEC = EventSpec()

# Event-level column names produced by the roll-up and history operators.
EVENT_DATE = "inspection_date_t"
EVENT_TYPE = "inspection_type"
GRADE_T = "grade_t"
SCORE_T = "score_t"
N_VIOLATIONS_T = "n_violations_t"
N_CRITICAL_T = "n_critical_violations_t"
NEXT_DATE = "inspection_date_t1"
NEXT_GRADE = "grade_t1"
LABEL = "y_t1"

EVENT_COLUMNS = [
    "camis",
    EVENT_DATE,
    EVENT_TYPE,
    GRADE_T,
    SCORE_T,
    N_VIOLATIONS_T,
    N_CRITICAL_T,
]

HISTORY_COLUMNS = [
    "prev_grade",
    "prev_score",
    "prev_n_violations",
    "prev_n_critical_violations",
    "score_t_mean_prev3",
    "n_violations_t_mean_prev3",
    "n_critical_violations_t_mean_prev3",
]

EXAMPLE_COLUMNS = EVENT_COLUMNS + HISTORY_COLUMNS + [NEXT_DATE, NEXT_GRADE, LABEL]

# Model inputs: nine numbers, then three categories, in this order.
NUMERIC_FEATURES = [
    "score_t",
    "n_violations_t",
    "n_critical_violations_t",
    "prev_score",
    "prev_n_violations",
    "prev_n_critical_violations",
    "score_t_mean_prev3",
    "n_violations_t_mean_prev3",
    "n_critical_violations_t_mean_prev3",
]
CATEGORICAL_FEATURES = ["inspection_type", "grade_t", "prev_grade"]
FEATURE_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
