"""Updating a run with new files, alias pairs, CSV enrichment and the expected-bill model."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from billwatch.operators.aliases import close_names, fold
from billwatch.plans.billing import label_billing_fitted_baseline, sorted_baseline_export
from billwatch.plans.enrichment import enrich_csv
from billwatch.plans.updates import LABELED, update_run
from billwatch.sinks.text import write_enriched_csv
from billwatch.sources.tables import scan_csv
from frames import mismatches


def _within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_alias_pairs_equal_brute_force(spark):
    # Invented names over few letters, so that many are close.
    r = random.Random(1)
    names = {"".join(r.choice(["a", "b", "É", "é", " ", " ", "𝒳"]) for _ in range(r.randint(0, 6))) for _ in range(150)}
    names |= {"", "x" * 3000, "x" * 3001}
    rows = [(n, i + 1) for i, n in enumerate(sorted(names))]
    expected = []
    for (a, n), (b, m) in combinations(rows, 2):
        if fold(a) == fold(b) or _within_one_edit(fold(a), fold(b)):
            expected.append((a, b, int(fold(a) != fold(b)), n, m))
    got = close_names(spark.createDataFrame([*rows, (None, 5)], "name string, rows long"))
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_updates_in_steps_equal_one_run(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{tables}/billing_lines.parquet").where(F.col("line").contains("2023-0"))
    lines.write.parquet(f"{scratch}/tables/billing_lines.parquet")
    late = F.col("line_id") % 3 == 0
    update_run(spark, lines.where(~late), f"{scratch}/out")
    changes = update_run(spark, lines.where(late), f"{scratch}/out").collect()
    assert sum(r.new_lines for r in changes) > 0 and sum(r.old_lines for r in changes) > 0
    assert update_run(spark, lines.where(late), f"{scratch}/out").count() == 0
    whole = label_billing_fitted_baseline(spark, f"{scratch}/tables")
    got = spark.read.schema(LABELED).parquet(f"{scratch}/out/labeled").select(*whole.columns)
    assert mismatches([tuple(r) for r in got.collect()], [tuple(r) for r in whole.collect()]) == []
    counts = {r.region: r.anomaly_count for r in spark.read.parquet(f"{scratch}/out/counts_table").collect()}
    assert counts == {r[0]: r[1] for r in whole.where("is_anomaly").groupBy("region").count().collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_enrichment_keeps_every_value(spark, data_dir, scratch, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/admissions.parquet")
    text = table.select(*[F.col(c).cast("string") for c in table.columns])
    made_up = spark.createDataFrame([(' "a",\r\nb\\', "x\ny", '"', "\\", " ")], "hospital string, doctor string, gender string, patient_name string, medication string")
    text = text.unionByName(made_up, allowMissingColumns=True)
    write_enriched_csv(text, f"{scratch}/in")
    result = enrich_csv(spark, f"{scratch}/in", spark.read.parquet(f"{data_dir}/{folder}/health_regions.parquet"), f"{scratch}/out")
    back = scan_csv(spark, result.path, infer=False)
    given = text.select(*[F.nullif(c, F.lit("")).alias(c) for c in text.columns])
    same = back.select(*text.columns)
    assert same.exceptAll(given).count() == 0 and given.exceptAll(same).count() == 0
    assert result.unmapped_rows == back.where("region = 'Unknown'").count() == given.where("hospital is null").count()


def test_position_does_not_depend_on_the_number_of_files(spark, data_dir):
    one, many = (sorted_baseline_export(spark, f"{data_dir}/sf0.001", files).collect() for files in (1, 7))
    assert mismatches([tuple(r) for r in one], [tuple(r) for r in many]) == []
