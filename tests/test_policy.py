"""The character policy on hand-made values covering every rule and edge."""

from pyspark.sql import functions as F

from tallyrow.functions.policy import FLAGS, TextPolicy, broken_rules, is_valid
from tallyrow.operators.text import validate_text, violation_summary

# Made-up password candidates for the test, not real credentials.
CASES = [
    (1, "Abcdef1!", set()),
    (2, "Abcde1!", {"too_short"}),
    (3, "abcdef1!", {"no_upper"}),
    (4, "ABCDEF1!", {"no_lower"}),
    (5, "Abcdefg!", {"no_digit"}),
    (6, "Abcdefg1", {"no_special"}),
    (7, "Abcdef1!^", {"bad_char"}),
    (8, "Abc def1!", {"bad_char"}),
    (9, "Abcdef٣!", set()),             # Arabic-Indic digit three is a decimal digit
    (10, "Abcdef1!한", {"bad_char"}),     # a Hangul syllable
    (11, "", {"too_short", "no_lower", "no_upper", "no_digit", "no_special"}),
    (12, "Abcdef1!\n", {"bad_char"}),
    (13, "Abcdef1!\r", {"bad_char"}),
    (14, None, {"null_value"}),
    (15, "Abcdef²!", {"no_digit", "bad_char"}),  # superscript two is not a decimal digit
    (16, "Abcdef1!\U0001F600", {"bad_char"}),         # an emoji counts as one code point
    (17, "Ab1!\U0001F600\U0001F600\U0001F600\U0001F600", {"bad_char"}),
    (18, "Abc1!\U0001F600\U0001F600", {"too_short", "bad_char"}),
    (19, "Abcde１!x", set()),            # full-width digit one
]


def _df(spark):
    return spark.createDataFrame([(i, v) for i, v, _ in CASES], "id long, value string")


def test_flags_per_rule(spark):
    rows = {r["id"]: r for r in validate_text(_df(spark), "value").collect()}
    for i, _, broken in CASES:
        r = rows[i]
        got = {f for f in FLAGS if r[f]}
        assert got == broken, (i, got, broken)
        assert r["is_valid"] == (not broken)


def test_broken_rules_string_order(spark):
    rows = {r["id"]: r["b"] for r in _df(spark).select("id", broken_rules(F.col("value")).alias("b")).collect()}
    assert rows[1] == ""
    assert rows[11] == "too_short+no_lower+no_upper+no_digit+no_special"
    assert rows[15] == "no_digit+bad_char"
    assert rows[14] == "null_value"


def test_summary_counts(spark):
    s = violation_summary(_df(spark), "value").collect()[0]
    assert s["rows"] == len(CASES)
    assert s["valid_rows"] == sum(1 for _, _, b in CASES if not b)
    for f in FLAGS:
        assert s[f] == sum(1 for _, _, b in CASES if f in b), f


def test_stricter_length(spark):
    strict = TextPolicy(min_length=12)
    df = spark.createDataFrame([("Abcdef1!",), ("Abcdefghi1!x",)], "value string")
    got = [r[0] for r in df.select(is_valid(F.col("value"), strict)).collect()]
    assert got == [False, True]


def test_audit_several_columns(spark):
    from tallyrow.operators.text import audit_columns

    # Made-up values for the test.
    df = spark.createDataFrame([("Abcdef1!", "short", "g1"), ("abc", None, "g1"), ("Xyzxyz9#", "Qwerty12!", "g2")],
                               "a string, b string, g string")
    got = {r["column"]: (r["rows"], r["valid_rows"], r["null_value"], r["too_short"]) for r in audit_columns(df, ["a", "b"]).collect()}
    assert got == {"a": (3, 2, 0, 1), "b": (3, 1, 1, 1)}
    by = {(r["g"], r["column"]): r["rows"] for r in audit_columns(df, ["a", "b"], by=["g"]).collect()}
    assert by == {("g1", "a"): 2, ("g1", "b"): 2, ("g2", "a"): 1, ("g2", "b"): 1}
