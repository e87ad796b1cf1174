"""Column helpers on small hand-built rows."""

import csv

from pyspark.sql import functions as F

from billwatch.functions.numbers import is_java_number, parse_java_double
from billwatch.functions.text import csv_field, csv_fields, csv_quote, title_case, trim_control


def test_fields_match_a_csv_reader(spark):
    lines = ["", "a", "a,", ",a", "a,,b", '"x,y",z', '"say ""hi""",2', 'p,"",q', ",,,", 'a,"b\tc",d']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", csv_fields(F.col("line")).alias("f")).collect()
    for row in got:
        expected = next(csv.reader([row.line])) if row.line else [""]
        unquoted = [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in row.f]
        assert unquoted == expected, row.line


def test_field_is_unquoted_and_trimmed(spark):
    df = spark.createDataFrame([(' a , "b ""q"" " ,\t c\r',)], "line string")
    r = df.select(*[csv_field(csv_fields(F.col("line")), i).alias(f"f{i}") for i in range(4)]).first()
    assert (r.f0, r.f1, r.f2, r.f3) == ("a", '"b ""q"" "', "c", None)


def test_trim_leaves_no_break_space(spark):
    r = spark.createDataFrame([("\x00 \tx\xa0\r\n",)], "s string").select(trim_control(F.col("s")).alias("t")).first()
    assert r.t == "x\xa0"


def test_numbers_follow_java_parsing(spark):
    good = ["2", "4e0", "5.0", "-40", "1.", ".5", "+3", "12.50d", "7F", "1.042e+04", "NaN", "Infinity", "-Infinity"]
    bad = ["", "abc", "N/A", "1,000", "12.50 MAD", "nan", "inf", "0x10", "1e", "e3", "--1"]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    rows = {r.s: (r.ok, r.v) for r in df.select("s", is_java_number(F.col("s")).alias("ok"),
                                                 parse_java_double(F.col("s")).alias("v")).collect()}
    for s in good:
        assert rows[s][0], s
    for s in bad:
        assert not rows[s][0] and rows[s][1] is None, s
    assert rows["12.50d"][1] == 12.5 and rows["4e0"][1] == 4.0


def test_title_case_restarts_after_uncased_characters(spark):
    cases = ["smith-JONES llc", "o'neil's 3rd", "HÔPITAL central", "hôpital", "", "ß straße"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = dict(df.select("s", title_case(F.col("s")).alias("t")).collect())
    for c in cases:
        assert got[c] == c.title(), c


def test_csv_quote_round_trips(spark):
    df = spark.createDataFrame([("a,b",), ('q"x',), ("plain",)], "s string")
    quoted = [r.q for r in df.select(csv_quote(F.col("s")).alias("q")).collect()]
    assert quoted == ['"a,b"', '"q""x"', "plain"]
