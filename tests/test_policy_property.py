"""The policy flags agree with a plain-Python statement of the rules on random text."""

import random
import unicodedata

from tallyrow.functions.policy import FLAGS
from tallyrow.operators.text import validate_text

# Characters chosen to hit every rule and its edges; all are long-assigned code points.
ALPHABET = list("aZqM09!#$%&*?@^_- \t\n\r") + [
    "٣", "१", "１",            # Arabic-Indic, Devanagari and full-width digits (Nd)
    "²", "½", "④",            # superscript two, one half, circled four (not Nd)
    "가", "é", "É",            # Hangul syllable, accented letters
    "\U0001F600", "！", "　",        # emoji, full-width '!', ideographic space
]

SPECIAL = set("!#$%&*?@")


def python_flags(v):
    if v is None:
        return {"null_value"}
    lower = any("a" <= c <= "z" for c in v)
    upper = any("A" <= c <= "Z" for c in v)
    digit = any(unicodedata.category(c) == "Nd" for c in v)
    special = any(c in SPECIAL for c in v)
    other = any(not ("a" <= c <= "z" or "A" <= c <= "Z" or unicodedata.category(c) == "Nd" or c in SPECIAL) for c in v)
    broken = set()
    if len(v) < 8:
        broken.add("too_short")
    if not lower:
        broken.add("no_lower")
    if not upper:
        broken.add("no_upper")
    if not digit:
        broken.add("no_digit")
    if not special:
        broken.add("no_special")
    if other:
        broken.add("bad_char")
    return broken


def test_flags_match_python_on_random_text(spark):
    rnd = random.Random(11)
    # Made-up candidate strings for the test.
    values = [None, ""] + ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 14))) for _ in range(1500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    for r in validate_text(df, "value").collect():
        want = python_flags(values[r["id"]])
        got = {f for f in FLAGS if r[f]}
        assert got == want, (values[r["id"]], got, want)
        assert r["is_valid"] == (not want)
