"""User table-to-table steps, and the label normaliser applied to fact rows before enrichment.

A step is either a Python callable ``DataFrame -> DataFrame`` or SQL text in which ``{t}`` names
the input; both stay inside one lazy plan, so Catalyst optimises the step with what surrounds it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame] | str


def apply_step(df: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` to ``df``: call it, or run its SQL with ``{t}`` bound to ``df``."""
    if isinstance(step, str):
        return df.sparkSession.sql(step, t=df)
    return df.transform(step)


def apply_steps(df: DataFrame, steps: list[Step]) -> DataFrame:
    """Apply each step in turn."""
    for step in steps:
        df = apply_step(df, step)
    return df


def normalise_fact_labels(facts: DataFrame) -> DataFrame:
    """Normalise label variants of fact rows, keeping every row and column.

    Match type (``c5``) lower case, location code (``c9``) and currency (``c16``) upper case, all
    three trimmed; other fields are left as they are.
    """
    def clean(c: str, f) -> F.Column:
        return f(F.trim(F.col(c))).alias(c)

    fixes = {"c5": F.lower, "c9": F.upper, "c16": F.upper}
    return facts.select(*[clean(c, fixes[c]) if c in fixes else F.col(c) for c in facts.columns])
