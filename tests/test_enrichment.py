"""Enrichment: apportionment, seeded order, assignment and name cleaning."""

import pytest
from pyspark.sql import functions as F
from billwatch.plans import enrichment

# Region weights made up for the test, in hundred thousands; two are equal.
WEIGHTS = [(f"Region {i}", w) for i, w in enumerate([40, 43, 45, 43, 37, 70, 53, 25, 36, 10, 6, 3])]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(i + 1, r, p) for i, (r, p) in enumerate(WEIGHTS)]
    return spark.createDataFrame(rows, "position int, region string, population long")


def _python_clean(raw):
    s = raw.strip().title()
    for old, new in (("Hôpital", "Hospital"), ("Clinique", "Clinic"), ("Health Center", "Health Centre")):
        s = s.replace(old, new)
    return {"St Pierre Hospital": "St. Pierre Hospital"}.get(s, s)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_python_on_every_spelling(spark, data_dir, folder):
    got = enrichment.standardize_hospital_names(spark, f"{data_dir}/{folder}").collect()
    assert got
    for r in got:
        assert r.hospital_cleaned == _python_clean(r.hospital), repr(r.hospital)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrichment_laws(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    enriched = enrichment.enrich_admission_regions(spark, tables)
    raw = spark.read.parquet(f"{tables}/admissions.parquet")
    assert enriched.count() == raw.count()
    assert enriched.where("hospital is null").count() == enriched.where("region = 'Unknown'").count()
    per_entity = enriched.where("hospital_cleaned is not null").groupBy("hospital_cleaned") \
        .agg(F.count_distinct("region").alias("k"))
    assert per_entity.where("k != 1").count() == 0
    quotas = {r.region: r.quota for r in enrichment.apportion_hospital_quotas(spark, tables).collect()}
    got = dict(enriched.where("hospital_cleaned is not null").groupBy("region")
               .agg(F.count_distinct("hospital_cleaned")).collect())
    assert {k: v for k, v in quotas.items() if v} == got
    counts = enrichment.enrich_then_detect_admissions(spark, tables).collect()
    assert all(r.anomaly_count > 0 for r in counts)
    assert {r.region for r in counts} <= set(quotas) | {"Unknown"}


def test_empty_or_nameless_input_fails(spark, scratch):
    weights = spark.createDataFrame([(1, "A", 1)], "position int, region string, population long")
    with pytest.raises(ValueError):
        enrichment.enrich_job(spark, spark.createDataFrame([(1,)], "x int"), weights, scratch)
    with pytest.raises(ValueError):
        enrichment.enrich_job(spark, spark.createDataFrame([], "hospital string"), weights, scratch)


def test_column_profile_matches_arrow(spark, data_dir):
    import pyarrow.parquet as pq

    tables = f"{data_dir}/odd"
    arrow = pq.read_table(f"{tables}/admissions.parquet")
    got = {r.column_name: (r.data_type, r.non_null, r.total_rows)
           for r in enrichment.column_profile_admissions(spark, tables).collect()}
    raw = spark.read.parquet(f"{tables}/admissions.parquet")
    assert list(got) == raw.columns
    for name, dtype in raw.dtypes:
        column = arrow.column(name)
        assert got[name] == (dtype, len(column) - column.null_count, arrow.num_rows), name
