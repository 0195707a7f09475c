"""Character policy for submitted text (passwords) as Spark column expressions.

The default policy accepts a value when it has at least 8 code points, an
ASCII lowercase letter, an ASCII uppercase letter, a Unicode decimal digit
(category Nd), one of the special characters ``! # $ % & * ? @``, and no
character outside those four classes. Values are never trimmed or
case-folded, so a trailing line break is a bad character.

Each rule is a separate flag so that rejected rows can say why. All checks
are built-in expressions (``length`` and ``rlike``), evaluated inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names in report order; ``null_value`` is set alone for a null value.
RULES = ("too_short", "no_lower", "no_upper", "no_digit", "no_special", "bad_char")
FLAGS = ("null_value",) + RULES


@dataclass(frozen=True)
class TextPolicy:
    """A character policy; every field is a Java regex character-class body."""

    min_length: int = 8
    lower: str = "a-z"
    upper: str = "A-Z"
    # \p{Nd} is any Unicode decimal digit; Java's \d would be ASCII only.
    digit: str = r"\p{Nd}"
    # The accepted special characters: ! # $ % & * ? @
    special: str = "!#$%&*?@"

    @property
    def allowed(self) -> str:
        return self.lower + self.upper + self.digit + self.special


DEFAULT_POLICY = TextPolicy()


def policy_flags(value: Column, policy: TextPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Boolean flag columns, one per rule plus ``null_value``; never null.

    ``length`` counts code points, so an emoji counts once.
    """
    isnull = value.isNull()

    def rule(broken: Column) -> Column:
        return F.when(isnull, F.lit(False)).otherwise(broken)

    return {
        "null_value": isnull,
        "too_short": rule(F.length(value) < policy.min_length),
        "no_lower": rule(~value.rlike(f"[{policy.lower}]")),
        "no_upper": rule(~value.rlike(f"[{policy.upper}]")),
        "no_digit": rule(~value.rlike(f"[{policy.digit}]")),
        "no_special": rule(~value.rlike(f"[{policy.special}]")),
        "bad_char": rule(value.rlike(f"[^{policy.allowed}]")),
    }


def is_valid(value: Column, policy: TextPolicy = DEFAULT_POLICY) -> Column:
    """True when the value is non-null and breaks no rule; never null."""
    flags = policy_flags(value, policy)
    broken = flags["null_value"]
    for name in RULES:
        broken = broken | flags[name]
    return ~broken


def broken_rules(value: Column, policy: TextPolicy = DEFAULT_POLICY) -> Column:
    """Names of the broken rules joined by '+', in ``FLAGS`` order; '' if valid."""
    flags = policy_flags(value, policy)
    parts = [F.when(flags[name], F.lit(name)) for name in FLAGS]
    return F.concat_ws("+", *parts)
