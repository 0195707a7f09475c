"""Streaming password setup: one row per account with an accepted attempt.

The policy verdict is computed as rows arrive, so candidate texts are never
stored. Attempts behind an account's first accepted one never matter again, so
each account's log ends there (``streaming.prefixes``), and the result equals
the batch job whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.policy import is_valid
from tallyrow.operators.events import first_accepted
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, cluster_blocks
from tallyrow.plans.attempts import _OUTCOMES_SQL, ACCOUNT, ORDER
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_stream
from tallyrow.streaming.prefixes import run_prefixes


def accepted_accounts(history: DataFrame) -> DataFrame:
    """Accounts with their first accepted attempt, from judged attempts up to it."""
    log = cluster_blocks(history, [ACCOUNT], ORDER, DEFAULT_BLOCK_WIDTH, drop_copies=True)
    found = first_accepted(log, [ACCOUNT], ORDER, F.col("ok"), carry=("attempt_id", "submitted_at"))
    return found.where(F.col("accepted_order").isNotNull()).select(
        ACCOUNT, "attempts", "accepted_attempt_id", F.col("accepted_order").alias("accepted_attempt_no"),
        F.col("accepted_submitted_at").alias("accepted_at"),
    )


def password_setup_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Run password setup over the attempt files present; return the accounts set up."""
    base = base or run_folder(spark, "password_setup_stream")
    judged = read_stream(spark, root, "pass_attempts").where(F.col(ACCOUNT).isNotNull()).select(
        ACCOUNT, ORDER, "attempt_id", "submitted_at", is_valid(F.col("candidate")).alias("ok")
    )
    return accepted_accounts(run_prefixes(spark, judged, ACCOUNT, ORDER, F.col("ok"), base))


def first_accepted_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Accounts with their attempts to the first accepted one and its attempt_no."""
    base = base or run_folder(spark, "first_accepted_stream")
    acc = password_setup_stream(spark, root, base)
    return acc.select("account_id", "attempts", F.col("accepted_attempt_no").alias("accepted_order"))


# DuckDB statements of the final tables, for the tests.
FIRST_ACCEPTED_STREAM_SQL = f"""
SELECT account_id, attempts, accepted_order FROM ({_OUTCOMES_SQL}) WHERE accepted_order IS NOT NULL
"""
PASSWORD_SETUP_STREAM_SQL = f"""
SELECT account_id, attempts, accepted_attempt_id, accepted_order AS accepted_attempt_no, accepted_at
FROM ({_OUTCOMES_SQL}) WHERE accepted_order IS NOT NULL
"""
