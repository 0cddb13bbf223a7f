"""Cleaning rules on hand-picked values.

The names and e-mail addresses in these tests are made up for them.
"""

from pyspark.sql import functions as F

from lumbung.functions import (
    capitalize_first,
    clean_email,
    clean_label,
    compact_degrees,
    flag_equals,
    has_at_sign,
    normalized_action,
    punctuate_degrees,
    strip_text,
    title_case,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_only_at_the_edges(spark):
    values = ["  a b  ", "\t\na b\n", " x　", None, "", " \t "]
    assert _apply(spark, strip_text, values) == ["a b", "a b", "x", None, "", ""]


def test_strip_is_idempotent(spark):
    values = [" \t x \n", " y ", "z"]
    once = _apply(spark, strip_text, values)
    assert _apply(spark, strip_text, once) == once


def test_title_case_capitalises_after_any_non_letter(spark):
    values = ["o'NEIL s.t.", "budi, S.T.", "áNDRÉ öZ", "1st-rank", None, ""]
    assert _apply(spark, title_case, values) == [
        "O'Neil S.T.",
        "Budi, S.T.",
        "Ándré Öz",
        "1St-Rank",
        None,
        "",
    ]


def test_title_case_ignores_input_case(spark):
    a = _apply(spark, title_case, ["siti RAHMA", "o'neil"])
    b = _apply(spark, title_case, ["SITI rahma", "O'NEIL"])
    assert a == b


def test_clean_label_collapses_inner_whitespace(spark):
    assert _apply(spark, clean_label, [" basis   DATA ", "a\t\nb", "x  y"]) == [
        "Basis Data",
        "A B",
        "X Y",
    ]
    once = _apply(spark, clean_label, [" basis   DATA "])
    assert _apply(spark, clean_label, once) == once


def test_compact_degrees_leaves_rules_ending_in_a_dot(spark):
    assert _apply(spark, compact_degrees, [" budi, s.t. ", "ani, m.t., ph.d.", None]) == [
        "Budi, ST.",
        "Ani, MT., PhD.",
        None,
    ]
    # Cleaning a stored name again lower-cases the compacted degree.
    assert _apply(spark, compact_degrees, ["Budi, ST."]) == ["Budi, St."]


def test_punctuate_degrees_examples(spark):
    assert _apply(spark, punctuate_degrees, ["dr siti st mkom phd", "dr. budi, s.kom., ph.d.", None]) == [
        "Dr. Siti St. M.Kom Ph.D",
        "Dr. Budi, S. Kom. , Ph. D.",
        None,
    ]


def test_capitalize_first_and_actions(spark):
    assert _apply(spark, lambda c: capitalize_first(strip_text(c)), ["ADD", "add", " DROP", "Drop "]) == [
        "Add",
        "Add",
        "Drop",
        "Drop",
    ]
    assert _apply(spark, normalized_action, ["add ", " Drop", None]) == ["ADD", "DROP", None]


def test_email_rules(spark):
    assert _apply(spark, clean_email, ["  Ani@Kampus.Example ", "x at y", None]) == [
        "ani@kampus.example",
        "x at y",
        None,
    ]
    assert _apply(spark, has_at_sign, ["a@b", "ab", None]) == [True, False, False]


def test_flag_equals_is_case_insensitive_but_untrimmed(spark):
    assert _apply(spark, lambda c: flag_equals(c, "DISETUJUI"), ["disetujui", "DISETUJUI", "Disetujui ", None]) == [
        1,
        1,
        0,
        0,
    ]
