"""Rule-based quality checks kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy is just a bit mask: applying another
version, or asking what each rule rejects by itself, never reads a text again.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.tables import read

WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-ZÀ-ÖØ-Þ]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

#: Name and failure condition of every rule; a rule's bit is its place in this list, so new rules go at the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("shouting", "2 * n_capitals > word_chars"),
    ("exclamations", "2 * n_marks > n_words"),
)

#: Rules that each version of the policy enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "full": tuple(name for name, _ in RULES),
}


def mask(policy: str) -> int:
    """The policy's rules as a bit mask."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed``, the bits of failed rules.

    A null text counts as empty and fails ``few_words``. Columns of ``docs``
    with the name of a measurement are replaced; repeated rows are each judged.
    A word repeated in a phrase is one inside any three consecutive words that
    occur at least twice in the text.
    """
    body = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    df = docs.withColumns({"_words": words, "_lines": lines})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_capitals": F.regexp_count(body, F.lit(CAPITALS)).cast("long"),
        "n_marks": F.regexp_count(body, F.lit("!")).cast("long"),
        "_triples": F.array_sort(F.expr(
            "transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
            " (w, i) -> struct(xxhash64(w, get(_words, i + 1), get(_words, i + 2)) AS h, i AS i))")),
    })
    # equal phrases are neighbours after sorting
    df = df.withColumn("_repeated", F.expr(
        "filter(_triples, (t, i) -> t.h <=> get(_triples, i - 1).h OR t.h <=> get(_triples, i + 1).h)"))
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda t: F.array(t.i, t.i + 1, t.i + 2))))
    df = df.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("_words", "_lines", "_triples", "_repeated")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    return df.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(judged: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and that only it rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    own = [(i, name) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    counts = judged.agg(*(c for i, _ in own for c in (
        F.count_if(failed.bitwiseAND(F.lit(1 << i)) != 0).alias(f"f{i}"), F.count_if(failed == (1 << i)).alias(f"o{i}"))))
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("rule"), F.col(f"f{i}").alias("n_failed"), F.col(f"o{i}").alias("n_only")) for i, name in own))))


def accepted(docs: DataFrame, policy: str = "full") -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their own columns."""
    judged = ledger(docs.select(F.struct("*").alias("_row"), "text")).withColumn("_place", F.monotonically_increasing_id())
    # the test on the row's place keeps the optimizer from moving this filter
    # below the measurements, where it would repeat them for every rule
    return judged.where(passes(policy) & (F.col("_place") >= 0)).select("_row.*")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    judged = ledger(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"), passes("full").alias("kept"), "failed", *MEASURES[5:])
