"""Rule-based validation: the first failing rule names the reason."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, else null.

    ``rules`` are ``(reason, failed)`` pairs checked in order; a null
    condition counts as passing.
    """
    out = F.lit(None).cast("string")
    for reason, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out
