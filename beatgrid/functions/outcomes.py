"""Readable labels for stop-and-search outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome text as published by the stop-and-search API, and the label the
# search-outcome mart shows for it. Matching is exact: case and spaces count.
FRIENDLY_OUTCOMES = {
    "A no further action disposal": "No Action Taken",
    "Community resolution": "Resolved Informally",
    "Arrest": "Arrested",
    "Summons / charged by post": "Charged by Post",
    "Caution (simple or conditional)": "Given Caution",
    "Khat or Cannabis warning": "Drug Warning",
    "Not specified": "Unknown Outcome",
    "Evidence of offences under the Act": "Evidence Found",
}
OTHER_OUTCOME = "Other"


def friendly_outcome(outcome: Column | str) -> Column:
    """Label of an outcome; anything not listed (including null) is ``Other``."""
    c = F.col(outcome) if isinstance(outcome, str) else outcome
    expr = None
    for raw, label in FRIENDLY_OUTCOMES.items():
        expr = (F.when(c == raw, F.lit(label)) if expr is None
                else expr.when(c == raw, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_OUTCOME))


def friendly_outcome_sql(column: str) -> str:
    """The same relabelling as a SQL CASE expression."""
    arms = " ".join(
        f"WHEN {column} = '{raw}' THEN '{label}'" for raw, label in FRIENDLY_OUTCOMES.items()
    )
    return f"CASE {arms} ELSE '{OTHER_OUTCOME}' END"
