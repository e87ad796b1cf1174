"""Streaming jobs stopped and restarted over files that arrive in two waves.

The billing lines are made up for the test.
"""

import datetime as dt
import os
from billwatch.sources.lines import load_stored_baseline
from billwatch.streaming import admissions as sa

SCHEMA = "line_id long, source_file string, line_no int, line string, ingested_at timestamp_ntz"


def _lines(spark):
    rows = []
    amounts = [10, 12, 11, 13, 50, 9, 10, 11, 12, -30, 10, 11]
    for f in range(4):
        t = dt.datetime(2024, 1, 1 + f)
        rows.append((f * 100, f"file{f}", 1, "h,h,h,h,h,Date,h,h,h,Amount,h,h,h,h,h,h,Region", t))
        for i, a in enumerate(amounts):
            region = "North" if i % 2 else "South"
            rows.append((f * 100 + i + 1, f"file{f}", i + 2, f",,,,,2024-0{1 + f % 2}-0{1 + i % 9},,,,{a},,,,,,,{region}", t))
    return spark.createDataFrame(rows, SCHEMA)


def _land(lines, landing, files):
    for f in files:
        lines.where(lines.source_file == f"file{f}").coalesce(1).write.mode("overwrite").parquet(f"{landing}/{f:03d}")


def test_dedup_stream_passes_each_record_once(spark, scratch):
    t = dt.datetime(2024, 3, 1)
    # Made-up admissions: record 2 is sent twice in the first file and again, unchanged, in the second.
    first = [(1, "A", "2024-02-01", 1.0, t), (2, "B", "2024-02-02", 2.0, t), (2, "B", "2024-02-02", 2.0, t)]
    # The third file is late: its new record is older than everything before it.
    second = [(2, "B", "2024-02-02", 2.0, t), (3, "C", "2024-02-03", 3.0, t + dt.timedelta(minutes=5))]
    late = [(4, "D", "2023-12-01", 4.0, t - dt.timedelta(days=80)), (1, "A", "2024-02-01", 1.0, t)]
    cols = "record_id long, hospital string, admission_date string, billing_amount double, ingested_at timestamp_ntz"
    full = ("record_id BIGINT, patient_name STRING, age INT, gender STRING, blood_type STRING, medical_condition STRING, "
            "admission_date STRING, doctor STRING, hospital STRING, insurance_provider STRING, billing_amount DOUBLE, "
            "room_number INT, admission_type STRING, discharge_date STRING, medication STRING, test_results STRING, "
            "ingested_at TIMESTAMP_NTZ")
    landing = f"{scratch}/adm"
    for n, rows in enumerate([first, second, late]):
        df = spark.createDataFrame(rows, cols)
        df.selectExpr(*[f"CAST(NULL AS {t.split()[1]}) AS {t.split()[0]}" if t.split()[0] not in df.columns
                        else t.split()[0] for t in full.split(", ")]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{landing}/{n:03d}")
        out = sa.dedup_stream(spark, f"{landing}/*", f"{scratch}/dedup", files_per_trigger=1)
    ids = sorted(r.record_id for r in out.collect())
    assert ids == [1, 2, 3, 4]


def test_windowed_counts_drop_too_late_records_and_copies(spark, scratch):
    full = ("record_id BIGINT, patient_name STRING, age INT, gender STRING, blood_type STRING, medical_condition STRING, "
            "admission_date STRING, doctor STRING, hospital STRING, insurance_provider STRING, billing_amount DOUBLE, "
            "room_number INT, admission_type STRING, discharge_date STRING, medication STRING, test_results STRING, "
            "ingested_at TIMESTAMP_NTZ")
    names = [c.split()[0] for c in full.split(", ")]
    # Made-up admissions in four arriving files: the second file holds a copy of record 1 and the
    # third a record that arrives five months after its admission day, which is too late.
    waves = [[(1, "2024-01-01", "clinique a"), (2, "2024-01-01", "Clinic A"), (3, "2024-01-02", "Clinic A")],
             [(1, "2024-01-01", "clinique a"), (4, "2024-03-10", "Clinic A")],
             [(5, "2024-01-03", "Clinic A"), (6, "2024-03-20", "Clinic A")],
             [(7, "2204-01-01", "Clinic A"), (8, "2024-03-21", "Clinic A")]]
    landing = f"{scratch}/adm"
    for n, wave in enumerate(waves):
        rows = [tuple({"record_id": r, "admission_date": d, "hospital": h,
                       "ingested_at": dt.datetime(2024, 6, 1) if r == 5 else
                       dt.datetime.fromisoformat(d) + dt.timedelta(days=3)}.get(c) for c in names)
                for r, d, h in wave]
        spark.createDataFrame(rows, full).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{n:03d}")
    out = sa.windowed_hospital_stream(spark, f"{landing}/*", f"{scratch}/win", lateness="30 days",
                                      files_per_trigger=1)
    got = {(r.hospital, r.window_start.date().isoformat()): r.admissions for r in out.collect()}
    assert got[("Clinic A", "2024-01-01")] == 2
    assert got[("Clinic A", "2024-01-02")] == 1
    assert ("Clinic A", "2024-01-03") not in got
    # One mistyped future date closes nothing, and the last days are written.
    assert got[("Clinic A", "2024-03-20")] == got[("Clinic A", "2024-03-21")] == 1
