import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from warta.functions import text

WS = " \t\n\x0b\f\r"
ALPHABET = "aB9é-" + WS


def java_style_tokens(s):
    """Brute-force tokenizer: lower-case, split at each whitespace character,
    drop trailing empty tokens; '' stays [''] and all-whitespace gives []."""
    s = (s or "").lower()
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_strip(s):
    return None if s is None else "".join(
        c for c in s if ("a" <= c <= "z") or ("A" <= c <= "Z") or ("0" <= c <= "9") or c in WS)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1,
                max_size=30))
def test_tokenize_and_strip_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = (df.select("i", text.tokenize(F.col("v")).alias("t"),
                      text.strip_special_chars(F.col("v")).alias("s"),
                      text.strip_special_chars(text.strip_special_chars(F.col("v"))).alias("s2"))
            .orderBy("i").collect())
    for r, v in zip(rows, values):
        assert r.t == java_style_tokens(v)
        assert r.s == brute_strip(v)
        assert r.s2 == r.s
