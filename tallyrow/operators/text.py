"""Text validation operators: per-row policy flags and one-pass audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrow.functions.policy import DEFAULT_POLICY, FLAGS, TextPolicy, policy_flags


def validate_text(df: DataFrame, col: str, policy: TextPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``is_valid`` and one boolean flag per rule for column ``col``.

    Rows are neither dropped nor reordered, so the result splits into clean
    (``is_valid``) and quarantined rows with a filter.
    """
    flags = policy_flags(F.col(col), policy)
    broken = F.lit(False)
    for name in FLAGS:
        broken = broken | flags[name]
    return df.select("*", (~broken).alias("is_valid"), *[flags[n].alias(n) for n in FLAGS])


def violation_summary(
    df: DataFrame, col: str, by: Sequence[str] = (), policy: TextPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rows, valid rows and failures per rule, grouped by ``by``, in one scan.

    The audited values never reach the output, since they may be secrets.
    A partial aggregate runs before the shuffle, so each task ships one row
    per group however skewed the groups are.
    """
    flagged = validate_text(df.select(*by, col), col, policy)
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        *[F.count_if(F.col(n)).alias(n) for n in FLAGS],
    )


def audit_columns(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), policy: TextPolicy = DEFAULT_POLICY
) -> DataFrame:
    """``violation_summary`` for several string columns at once, one row per column (and ``by`` group).

    The columns are unpivoted into ``(column, value)`` pairs, so the table is
    scanned once and aggregated once, whatever the number of columns.
    """
    long = df.select(*by, *cols).unpivot(list(by), list(cols), "column", "value")
    return violation_summary(long, "value", by=[*by, "column"], policy=policy)
