"""Security audits over the password attempt log (``pass_attempts``).

An account's password is the candidate of its first accepted attempt, by
``attempt_no``. No candidate, part of one or digest of one leaves these jobs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.policy import DEFAULT_POLICY, RULES, is_valid, policy_flags
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, cluster_blocks, next_values, running_sums
from tallyrow.plans.attempts import _OK_SQL, ACCOUNT, ORDER, attempts


def passwords(spark: SparkSession, root: str, **traits: Column) -> DataFrame:
    """Accounts with an accepted attempt: ``set_at`` and the given traits of the first accepted candidate.

    An aggregate of minima: partial results merge before the shuffle, and repeated rows change nothing.
    """
    rows = attempts(spark, root).where(F.col(ACCOUNT).isNotNull() & is_valid(F.col("candidate")))
    first = F.struct(F.col(ORDER).alias("order"), F.col("submitted_at").alias("set_at"), *(t.alias(name) for name, t in traits.items()))
    return rows.groupBy(ACCOUNT).agg(F.min(first).alias("_first")).select(ACCOUNT, "_first.set_at", *(f"_first.{name}" for name in traits))


_PASSWORDS_SQL = f"""
SELECT account_id, arg_min(submitted_at, attempt_no) AS set_at, arg_min(candidate, attempt_no) AS password
FROM pass_attempts WHERE account_id IS NOT NULL AND {_OK_SQL} GROUP BY 1
"""


def shared_password_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose password other accounts have, too, and how many those are.

    Passwords are compared by a digest with a salt that only this run knows.
    """
    salted = F.unhex(F.sha2(F.concat(F.lit(secrets.token_hex(16)), "candidate"), 256))
    found = passwords(spark, root, digest=salted)
    shared = found.groupBy("digest").agg((F.count("*") - 1).alias("others")).where("others > 0")
    return found.join(shared, "digest").select(ACCOUNT, "set_at", "others")


SHARED_PASSWORD_ACCOUNTS_SQL = f"""
WITH p AS ({_PASSWORDS_SQL}), n AS (SELECT password, count(*) - 1 AS others FROM p GROUP BY 1)
SELECT account_id, set_at, others FROM p JOIN n USING (password) WHERE others > 0
"""


def password_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per password shape: ``l`` and ``u`` for letters, ``d`` for digits, ``s`` for special characters."""
    shape = F.col("candidate")
    # every step leaves letters that no later one looks for
    for characters, letter in ((DEFAULT_POLICY.lower, "l"), (DEFAULT_POLICY.upper, "u"), (DEFAULT_POLICY.digit, "d"), (DEFAULT_POLICY.special, "s")):
        shape = F.regexp_replace(shape, f"[{characters}]", letter)
    return passwords(spark, root, shape=shape).groupBy("shape").agg(F.count("*").alias("accounts"))


PASSWORD_SHAPES_SQL = f"""
SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(password, '[a-z]', 'l', 'g'), '[A-Z]', 'u', 'g'),
    '\\p{{Nd}}', 'd', 'g'), '[!#$%&*?@]', 's', 'g') AS shape, count(*) AS accounts
FROM ({_PASSWORDS_SQL}) GROUP BY 1
"""


def retry_rule_fixes(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per rule: attempts that broke it, and what the account's next attempt made of it.

    Broken rules travel as bits, so candidates are never shuffled.
    """
    flags = policy_flags(F.col("candidate"))
    bits = [F.when(flags[rule], F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    judged = attempts(spark, root).select(
        "attempt_id", ACCOUNT, ORDER, is_valid(F.col("candidate")).alias("ok"), flags["null_value"].alias("empty"), sum(bits[1:], bits[0]).alias("broken"))
    log = cluster_blocks(judged, [ACCOUNT], ORDER, block_width, drop_copies=True)
    log = next_values(log, [ACCOUNT], ORDER, F.struct("ok", "empty", "broken"), "then", block_width)
    log = running_sums(log, [ACCOUNT], ORDER, {"accepted": F.col("ok")}, block_width=block_width).where("accepted = 0")

    def counts(i: int, rule: str) -> Column:
        broken = F.col("broken").bitwiseAND(F.lit(1 << i)) != 0
        mended = ~F.col("then.empty") & (F.col("then.broken").bitwiseAND(F.lit(1 << i)) == 0)
        return F.struct(F.lit(rule).alias("rule"), F.count_if(broken).alias("broken"), F.count_if(broken & F.col("then").isNotNull()).alias("retried"),
                        F.count_if(broken & mended).alias("fixed"), F.count_if(broken & F.col("then.ok")).alias("accepted_next"))

    return log.agg(F.array(*(counts(i, rule) for i, rule in enumerate(RULES))).alias("rules")).select(F.inline("rules"))


_BROKEN_SQL = {
    "too_short": "length(candidate) < 8",
    "no_lower": "NOT regexp_matches(candidate, '[a-z]')",
    "no_upper": "NOT regexp_matches(candidate, '[A-Z]')",
    "no_digit": "NOT regexp_matches(candidate, '\\p{Nd}')",
    "no_special": "NOT regexp_matches(candidate, '[!#$%&*?@]')",
    "bad_char": "regexp_matches(candidate, '[^a-zA-Z\\p{Nd}!#$%&*?@]')",
}

RETRY_RULE_FIXES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM pass_attempts WHERE account_id IS NOT NULL),
n AS (SELECT *, {_OK_SQL} AS ok, lead(attempt_id) OVER w AS next_id, lead(candidate) OVER w AS next_text, lead({_OK_SQL}) OVER w AS next_ok,
        coalesce(bool_or({_OK_SQL}) OVER (w ROWS UNBOUNDED PRECEDING), false) AS done
      FROM a WINDOW w AS (PARTITION BY account_id ORDER BY attempt_no)),
r AS (SELECT * FROM n WHERE NOT done)
""" + " UNION ALL ".join(f"""
SELECT '{rule}' AS rule, count_if({broken}) AS broken, count_if({broken} AND next_id IS NOT NULL) AS retried,
  count_if({broken} AND next_text IS NOT NULL AND NOT ({broken.replace("candidate", "next_text")})) AS fixed,
  count_if({broken} AND next_ok) AS accepted_next FROM r""" for rule, broken in _BROKEN_SQL.items())
