"""Jobs over the password attempt log (``pass_attempts``).

Each attempt's candidate text is checked against the character policy in
``tallyrow.functions.policy``. Repeated deliveries share an ``attempt_id``
and are exact copies. Per-account questions (how many attempts until the
first accepted one) are ordered by ``attempt_no`` and use the blocked scan,
so one scripted account with a large share of the rows does not end up in
one task.

Every public function takes ``(spark, root)``, where ``root`` is the folder
holding ``pass_attempts.parquet``, and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw table and are
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.functions.policy import FLAGS, TextPolicy, broken_rules, is_valid, policy_flags
from tallyrow.functions.time import seconds_between, utc_date
from tallyrow.operators.events import first_accepted as first_accepted_op
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, cluster_blocks
from tallyrow.operators.text import validate_text as validate_text_op
from tallyrow.operators.text import violation_summary as violation_summary_op
from tallyrow.plans.common import written
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_table

ACCOUNT = "account_id"
ORDER = "attempt_no"

# The policy as DuckDB SQL over a column named candidate, for the oracles.
_OK_SQL = r"""(candidate IS NOT NULL AND length(candidate) >= 8
  AND regexp_matches(candidate, '[a-z]') AND regexp_matches(candidate, '[A-Z]')
  AND regexp_matches(candidate, '\p{Nd}') AND regexp_matches(candidate, '[!#$%&*?@]')
  AND NOT regexp_matches(candidate, '[^a-zA-Z\p{Nd}!#$%&*?@]'))"""


def attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pass_attempts")


def judged_attempts(spark: SparkSession, root: str, **verdicts: Column) -> DataFrame:
    """One row per attempt with the given verdicts instead of its candidate text.

    A hash of the text tells copies apart, so the text itself is not shuffled.
    """
    a = attempts(spark, root)
    named = [v.alias(name) for name, v in verdicts.items()]
    return a.select(*(c for c in a.columns if c != "candidate"), F.xxhash64("candidate").alias("_text"), *named).distinct()


def _account_log(spark: SparkSession, root: str, block_width: int) -> DataFrame:
    """Distinct attempts of non-null accounts with their verdict, clustered for ordered scans.

    The verdict is computed before the shuffle, so the candidate text (up to
    thousands of characters, and a secret) never crosses the network.
    """
    a = attempts(spark, root).select(
        "attempt_id", ACCOUNT, ORDER, "submitted_at", "channel", is_valid(F.col("candidate")).alias("_ok")
    )
    return cluster_blocks(a, [ACCOUNT], ORDER, block_width, drop_copies=True)


def account_outcomes(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per account: attempts to the first accepted one and that attempt's fields."""
    log = _account_log(spark, root, block_width)
    return first_accepted_op(
        log, [ACCOUNT], ORDER, F.col("_ok"),
        carry=("attempt_id", "submitted_at", "channel"), block_width=block_width,
    )


# -- per-row validation -----------------------------------------------------

def validate_text(spark: SparkSession, root: str) -> DataFrame:
    """Policy verdict and per-rule flags for every attempt row, copies kept."""
    v = validate_text_op(attempts(spark, root).select("attempt_id", "candidate"), "candidate")
    return v.select("attempt_id", "is_valid", *FLAGS)


VALIDATE_TEXT_SQL = rf"""
SELECT attempt_id, {_OK_SQL} AS is_valid,
  candidate IS NULL AS null_value,
  coalesce(length(candidate) < 8, false) AS too_short,
  coalesce(NOT regexp_matches(candidate, '[a-z]'), false) AS no_lower,
  coalesce(NOT regexp_matches(candidate, '[A-Z]'), false) AS no_upper,
  coalesce(NOT regexp_matches(candidate, '\p{{Nd}}'), false) AS no_digit,
  coalesce(NOT regexp_matches(candidate, '[!#$%&*?@]'), false) AS no_special,
  coalesce(regexp_matches(candidate, '[^a-zA-Z\p{{Nd}}!#$%&*?@]'), false) AS bad_char
FROM pass_attempts
"""


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: rows, valid rows and failures per rule; every row counts."""
    return violation_summary_op(attempts(spark, root), "candidate", by=["channel"])


VIOLATION_SUMMARY_SQL = f"""
SELECT channel, count(*) AS rows, count_if(is_valid) AS valid_rows,
  count_if(null_value) AS null_value, count_if(too_short) AS too_short,
  count_if(no_lower) AS no_lower, count_if(no_upper) AS no_upper,
  count_if(no_digit) AS no_digit, count_if(no_special) AS no_special,
  count_if(bad_char) AS bad_char
FROM ({VALIDATE_TEXT_SQL.replace("SELECT attempt_id,", "SELECT channel,")}) v
GROUP BY channel
"""


def rule_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attempts and accounts per exact combination of broken rules."""
    a = judged_attempts(spark, root, broken=broken_rules(F.col("candidate")))
    return a.groupBy("broken").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct(ACCOUNT).alias("accounts"),
    )


RULE_COMBINATION_COUNTS_SQL = f"""
SELECT concat_ws('+',
    CASE WHEN null_value THEN 'null_value' END, CASE WHEN too_short THEN 'too_short' END,
    CASE WHEN no_lower THEN 'no_lower' END, CASE WHEN no_upper THEN 'no_upper' END,
    CASE WHEN no_digit THEN 'no_digit' END, CASE WHEN no_special THEN 'no_special' END,
    CASE WHEN bad_char THEN 'bad_char' END) AS broken,
  count(DISTINCT attempt_id) AS attempts, count(DISTINCT account_id) AS accounts
FROM ({VALIDATE_TEXT_SQL.replace("SELECT attempt_id,", "SELECT attempt_id, account_id,")}) v
GROUP BY 1
"""


def daily_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and channel: attempts, passed, and their ratio."""
    a = judged_attempts(spark, root, ok=is_valid(F.col("candidate")))
    agg = a.groupBy(utc_date(F.col("submitted_at")).alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").alias("passed"),
    )
    return agg.withColumn("pass_rate", F.col("passed") / F.col("attempts"))


DAILY_PASS_RATE_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, channel,
  count(*) AS attempts, count_if({_OK_SQL}) AS passed,
  count_if({_OK_SQL}) / count(*) AS pass_rate
FROM (SELECT DISTINCT * FROM pass_attempts) GROUP BY 1, 2
"""


def unicode_digit_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Attempts that pass only because a non-ASCII decimal digit counts."""
    needs_digit = is_valid(F.col("candidate")) & ~F.col("candidate").rlike("[0-9]")
    sel = judged_attempts(spark, root, needs_digit=needs_digit).where("needs_digit")
    return sel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct(ACCOUNT).alias("accounts")
    )


UNICODE_DIGIT_ACCEPTANCE_SQL = f"""
SELECT channel, count(*) AS attempts, count(DISTINCT account_id) AS accounts
FROM (SELECT DISTINCT * FROM pass_attempts)
WHERE {_OK_SQL} AND NOT regexp_matches(candidate, '[0-9]')
GROUP BY channel
"""


def trailing_break_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Attempts rejected only for trailing line feeds or carriage returns."""
    stripped = F.regexp_replace(F.col("candidate"), "[\\r\\n]+$", "")
    only_breaks = ~is_valid(F.col("candidate")) & is_valid(stripped)
    sel = judged_attempts(spark, root, only_breaks=only_breaks).where("only_breaks")
    return sel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct(ACCOUNT).alias("accounts")
    )


TRAILING_BREAK_REJECTIONS_SQL = f"""
SELECT channel, count(*) AS attempts, count(DISTINCT account_id) AS accounts
FROM (SELECT DISTINCT * EXCLUDE (candidate), candidate AS raw,
        regexp_replace(candidate, '[\\r\\n]+$', '') AS candidate FROM pass_attempts) s
WHERE {_OK_SQL} AND NOT {_OK_SQL.replace("candidate", "raw")}
GROUP BY channel
"""


def strict_policy_validation(spark: SparkSession, root: str, min_length: int = 12) -> DataFrame:
    """Per channel: attempts passing the default and a longer-minimum policy."""
    text = F.col("candidate")
    a = judged_attempts(spark, root, default=is_valid(text), strict=is_valid(text, TextPolicy(min_length=min_length)))
    d, s = F.col("default"), F.col("strict")
    return a.groupBy("channel").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(d).alias("passes_default"),
        F.count_if(s).alias("passes_strict"),
        F.count_if(d & ~s).alias("newly_rejected"),
    )


STRICT_POLICY_VALIDATION_SQL = f"""
SELECT channel, count(*) AS attempts, count_if({_OK_SQL}) AS passes_default,
  count_if({_OK_SQL} AND length(candidate) >= 12) AS passes_strict,
  count_if({_OK_SQL} AND length(candidate) < 12) AS newly_rejected
FROM (SELECT DISTINCT * FROM pass_attempts) GROUP BY channel
"""


def approx_failing_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per UTC day with a failing attempt (HyperLogLog++)."""
    a = attempts(spark, root).where(F.col(ACCOUNT).isNotNull() & ~is_valid(F.col("candidate")))
    return a.groupBy(utc_date(F.col("submitted_at")).alias("day")).agg(
        F.approx_count_distinct(ACCOUNT, rsd=0.01).alias("failing_accounts")
    )


def dedup_attempts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the attempt log with one row per attempt_id and return it."""
    path = out or f"{run_folder(spark, 'dedup_attempts')}/attempts"
    clean = attempts(spark, root).distinct()
    return written(spark, clean, path)


DEDUP_ATTEMPTS_SQL = "SELECT DISTINCT * FROM pass_attempts"


# -- first accepted attempt per account --------------------------------------

def first_accepted(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per account: attempts up to the first accepted one, and its attempt_no."""
    o = account_outcomes(spark, root, block_width)
    return o.select(ACCOUNT, "attempts", "accepted_order")


_OUTCOMES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM pass_attempts WHERE account_id IS NOT NULL),
f AS (SELECT account_id, min(CASE WHEN {_OK_SQL} THEN attempt_no END) AS acc FROM a GROUP BY 1)
SELECT f.account_id,
  count_if(f.acc IS NULL OR a.attempt_no <= f.acc) AS attempts,
  f.acc AS accepted_order,
  max(CASE WHEN a.attempt_no = f.acc THEN a.attempt_id END) AS accepted_attempt_id,
  max(CASE WHEN a.attempt_no = f.acc THEN a.submitted_at END) AS accepted_at,
  max(CASE WHEN a.attempt_no = f.acc THEN a.channel END) AS accepted_channel,
  min(a.submitted_at) AS first_seen, max(a.submitted_at) AS last_seen,
  count(*) AS all_attempts,
  arg_min(a.submitted_at, a.attempt_no) AS first_at
FROM a JOIN f USING (account_id) GROUP BY f.account_id, f.acc
"""

FIRST_ACCEPTED_SQL = f"SELECT account_id, attempts, accepted_order FROM ({_OUTCOMES_SQL})"


def password_setup_batch(spark: SparkSession, root: str, out: str | None = None,
                         block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per account outcome of password setup; also stores every verdict.

    Writes two tables under ``out``: ``verdicts`` (every distinct attempt
    with its accept or reject verdict and rule flags) and ``outcomes``
    (one row per account), and returns the stored outcomes.
    """
    base = out or run_folder(spark, "password_setup_batch")
    flags = policy_flags(F.col("candidate"))
    verdicts = judged_attempts(spark, root, accepted=is_valid(F.col("candidate")), **{n: flags[n] for n in FLAGS})
    written(spark, verdicts.drop("_text"), f"{base}/verdicts")
    o = account_outcomes(spark, root, block_width).select(
        ACCOUNT, "attempts",
        F.col("accepted_attempt_id"),
        F.col("accepted_order").alias("accepted_attempt_no"),
        F.col("accepted_submitted_at").alias("accepted_at"),
    )
    return written(spark, o, f"{base}/outcomes")


PASSWORD_SETUP_BATCH_SQL = f"""
SELECT account_id, attempts, accepted_attempt_id, accepted_order AS accepted_attempt_no, accepted_at
FROM ({_OUTCOMES_SQL})
"""


def attempts_to_success_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by (attempts needed, ever accepted)."""
    o = first_accepted(spark, root)
    return o.groupBy("attempts", F.col("accepted_order").isNotNull().alias("accepted")).agg(
        F.count(F.lit(1)).alias("accounts")
    )


ATTEMPTS_TO_SUCCESS_HISTOGRAM_SQL = f"""
SELECT attempts, accepted_order IS NOT NULL AS accepted, count(*) AS accounts
FROM ({_OUTCOMES_SQL}) GROUP BY 1, 2
"""

QUANTILES = (0.5, 0.9, 0.99)


def approx_attempts_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of attempts needed, per channel of the accepted attempt."""
    o = account_outcomes(spark, root).where(F.col("accepted_order").isNotNull())
    agg = o.groupBy(F.col("accepted_channel").alias("channel")).agg(
        F.percentile_approx("attempts", list(QUANTILES), 10000).alias("_v")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    z = agg.select("channel", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_i", "_z"))
    return z.select("channel", F.col("_z.q").alias("q"), F.col("_z.v").cast("long").alias("value"))


def time_to_first_success(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted account: first attempt time, first accepted time, and the wait.

    Both ends are order-keyed minima, so this is a single aggregate.
    """
    a = attempts(spark, root).where(F.col(ACCOUNT).isNotNull())
    ok = is_valid(F.col("candidate"))
    agg = a.groupBy(ACCOUNT).agg(
        F.min_by("submitted_at", ORDER).alias("first_at"),
        F.min(F.when(ok, F.struct(F.col(ORDER).alias("o"), F.col("submitted_at").alias("t")))).alias("_acc"),
    ).where(F.col("_acc").isNotNull())
    return agg.select(
        ACCOUNT, "first_at", F.col("_acc.t").alias("accepted_at"),
        seconds_between(F.col("_acc.t"), F.col("first_at")).alias("wait_seconds"),
    )


TIME_TO_FIRST_SUCCESS_SQL = f"""
SELECT account_id, first_at, accepted_at,
  (epoch_us(accepted_at) - epoch_us(first_at)) / 1e6 AS wait_seconds
FROM ({_OUTCOMES_SQL}) WHERE accepted_order IS NOT NULL
"""


def never_accepted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with no accepted attempt: distinct attempts, first and last time."""
    a = attempts(spark, root).where(F.col(ACCOUNT).isNotNull())
    agg = a.groupBy(ACCOUNT).agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        F.bool_or(is_valid(F.col("candidate"))).alias("_ever"),
    )
    return agg.where(~F.col("_ever")).drop("_ever")


NEVER_ACCEPTED_ACCOUNTS_SQL = f"""
SELECT account_id, all_attempts AS attempts, first_seen AS first_at, last_seen AS last_at
FROM ({_OUTCOMES_SQL}) WHERE accepted_order IS NULL
"""

TOP_N = 100


def retry_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Top accounts by attempts spent before the first success (or in total).

    The top-k runs per partition before the merge, so only ``TOP_N`` rows per
    task reach the final ranking.
    """
    o = first_accepted(spark, root)
    top = o.orderBy(F.col("attempts").desc(), F.col(ACCOUNT).asc()).limit(TOP_N)
    w = Window.orderBy(F.col("attempts").desc(), F.col(ACCOUNT).asc())
    return top.select(
        F.row_number().over(w).alias("rank"), ACCOUNT, "attempts",
        F.col("accepted_order").isNotNull().alias("accepted"),
    )


RETRY_HEAVY_ACCOUNTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY attempts DESC, account_id) AS INTEGER) AS rank,
    account_id, attempts, accepted_order IS NOT NULL AS accepted
  FROM ({_OUTCOMES_SQL})) WHERE rank <= 100
"""


def daily_first_successes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the first accepted attempt: accounts and attempts they took."""
    o = account_outcomes(spark, root).where(F.col("accepted_order").isNotNull())
    return o.groupBy(utc_date(F.col("accepted_submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("attempts").alias("attempts")
    )


DAILY_FIRST_SUCCESSES_SQL = f"""
SELECT CAST(timezone('UTC', accepted_at) AS DATE) AS day, count(*) AS accounts,
  sum(attempts) AS attempts
FROM ({_OUTCOMES_SQL}) WHERE accepted_order IS NOT NULL GROUP BY 1
"""
