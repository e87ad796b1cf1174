"""The fit, label and count jobs on hand-worked lines.

The billing lines below are made up for the test: 18 valid lines and 8 that
break one rule each, including a header, an empty line and a short line.
"""

import datetime as dt
import math

import pytest

from billwatch.__main__ import main
from billwatch.plans.billing import fit_and_label, fit_history_label_new_run
from billwatch.sources.lines import classify_billing_lines, load_stored_baseline
from billwatch.sources.tables import read_text_lines, scan_csv

BILLING = """c0,c1,c2,c3,c4,Date,c6,Hospital,c8,Amount,c10,c11,c12,c13,c14,Hospital_cleaned,Region
,,,,,2024-01-01,,,,2,,,,,,,North
,,,,,2024-01-02,,"Hill, Lee",,4,,,,,,"Hill, Lee",North
,,,,, 2024-01-03 ,,,, 4 ,,,,,,, North
,,,,,2024-01-04,,,,4e0,,,,,,,North
,,,,,2024-01,,,,5,,,,,,,North
,,,,,2024-01-06,,,,5.0,,,,,,,North,extra
,,,,,2024-01-07,,,,"7",,,,,,,"North"
,,,,,2024-01-08,,,,9,,,,,,,North
,,,,,2024-02-01,,,,100,,,,,,,North
,,,,,2024-01-01,,,,10,,,,,,,South
,,,,,2024-01-02,,,,10,,,,,,,South
,,,,,2024-01-03,,,,10,,,,,,,South
,,,,,2024-01-04,,,,10,,,,,,,South
,,,,,2024-01-05,,,,-40,,,,,,,South
,,,,,2024-01-01,,,,10,,,,,,,East
,,,,,2024-01-02,,,,20,,,,,,,East
,,,,,2024-03-01,,,,50,,,,,,,Côte
,,,,,2024-03-02,,,,50,,,,,,,Côte
,,,,,2024-01-01,,,,1,,,,,,North
,,,,,2024-1,,,,1,,,,,,,North
,,,,,2024-01-01,,,,abc,,,,,,,
,,,,,2024-01-01,,,,abc,,,,,,,North
,,,,,2024-01-01,,,,,,,,,,,North

,,,,,2024-01-01,,,,"1,000",,,,,,,North""".split("\n")


@pytest.fixture(scope="module")
def billing(spark):
    t = dt.datetime(2024, 4, 1)
    rows = [(i + 1, "upload_1.csv", i + 1, line, t) for i, line in enumerate(BILLING)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string, ingested_at timestamp_ntz")


def test_reject_reasons(billing):
    reasons = {r.line_no: r.reason for r in classify_billing_lines(billing).collect()}
    assert [n for n, r in reasons.items() if r == "MALFORMED_LINE"] == [20, 25]
    assert [n for n, r in reasons.items() if r == "INVALID_FIELDS"] == [1, 21, 22]
    assert [n for n, r in reasons.items() if r == "INVALID_BILLING_AMOUNT"] == [23, 24, 26]


def test_stored_baseline_last_wins_and_nan(spark):
    lines = ["North,2024-01,0.000000,1.000000", "North,2024-02,7.0", "North,2024-01,5.000000,2.000000",
             "South,2024-01,50.000000,0.000000", "West,2024-01,NaN,NaN", "", "East,2024-01, 1.5 ,nan,extra"]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no int, line string")
    got = {(r.region, r.year_month): (r.mean, r.std_dev) for r in load_stored_baseline(df).collect()}
    assert got[("North", "2024-01")] == (5.0, 2.0)
    assert ("North", "2024-02") not in got
    assert math.isnan(got[("West", "2024-01")][0]) and math.isnan(got[("East", "2024-01")][1])
    assert got[("East", "2024-01")][0] == 1.5


def test_stored_baseline_fails_on_text_statistic(spark):
    df = spark.createDataFrame([(1, "region,year_month,mean,std_dev")], "line_no int, line string")
    with pytest.raises(Exception, match="non-numeric"):
        load_stored_baseline(df).collect()
    with pytest.raises(Exception, match="non-numeric"):
        load_stored_baseline(df).select("region").collect()


def test_text_lines_keep_order_and_carriage_returns(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w", newline="") as f:
        f.write("h1,h2\r\nx,1\r\n\r\ny,2")
    rows = read_text_lines(spark, path).orderBy("line_id").collect()
    assert [r.line for r in rows] == ["h1,h2\r", "x,1\r", "\r", "y,2"]
    assert [r.line_no for r in rows] == [1, 2, 3, 4]


def test_enriched_csv_round_trip_and_scan_checks(spark, scratch):
    from billwatch.sinks.text import write_enriched_csv
    from billwatch.sources.tables import scan_csv
    rows = [(1, " Hôpital, Nord ", 'say "hi"', 12.5), (2, None, "", -3.0)]
    df = spark.createDataFrame(rows, "record_id long, hospital string, note string, billing_amount double")
    write_enriched_csv(df, f"{scratch}/csv")
    back = scan_csv(spark, f"{scratch}/csv", required=("hospital",))
    got = sorted((r.record_id, r.hospital, r.billing_amount) for r in back.collect())
    assert got == [(1, " Hôpital, Nord ", 12.5), (2, None, -3.0)]
    assert dict(back.dtypes)["record_id"] == "int" and back.where("record_id = 1").first().note == 'say "hi"'
    with pytest.raises(ValueError, match="missing"):
        scan_csv(spark, f"{scratch}/csv", required=("Region",))
    open(f"{scratch}/empty.csv", "w").close()
    with pytest.raises(ValueError, match="empty"):
        scan_csv(spark, f"{scratch}/empty.csv")


def test_baseline_text_round_trip_with_quotes_and_nonfinite(spark, scratch):
    from billwatch.sinks.text import write_baseline_text
    rows = [('Nord, "Est"', "2024-01", 1.5, 0.25), ("Sud", "2024-02", float("nan"), float("nan")),
            ("Ouest", "2024-03", float("inf"), float("nan")), ("Côte", "2024-04", -2.000001, 0.0)]
    baseline = spark.createDataFrame(rows, "region string, year_month string, mean double, std_dev double")
    write_baseline_text(baseline, f"{scratch}/text")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/text").collect())
    assert '"Nord, ""Est""",2024-01,1.500000,0.250000' in text and "Sud,2024-02,NaN,NaN" in text
    back = load_stored_baseline(read_text_lines(spark, f"{scratch}/text"))
    key = lambda df: sorted((r.region, r.year_month, repr(r.mean), repr(r.std_dev)) for r in df.collect())
    assert key(back) == key(baseline)


def test_enrich_command_reads_and_writes_csv(spark, scratch, capsys):
    """Admissions made up for the test."""
    spark.createDataFrame([("007", " general  HOSPITAL"), ("8", None)], "record string, hospital string").write.option("header", True).csv(f"{scratch}/raw")
    spark.createDataFrame([(1, "North", 10)], "position int, region string, population long").write.option("header", True).csv(f"{scratch}/weights")
    assert main([f"{scratch}/raw", f"{scratch}/out", "--enrich", f"{scratch}/weights"]) == 0
    rows = {r.record: r.region for r in scan_csv(spark, capsys.readouterr().out.strip().splitlines()[-1], infer=False).collect()}
    assert rows == {"007": "North", "8": "Unknown"}
