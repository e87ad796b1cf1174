"""The physical plans keep the properties the jobs rely on at scale."""

from billwatch.operators.baseline import fit_baseline
from billwatch.operators.scoring import score_rows
from billwatch.plans import billing, enrichment, reports
from billwatch.sources.lines import classify_billing_lines, valid_billing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labeling_broadcasts_the_baseline_and_never_shuffles_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    scored = billing.label_billing_stored_baseline(spark, tables)
    lines = classify_billing_lines(billing.billing_lines(spark, tables), keep_line=False)
    plan = _plan(score_rows(lines, billing.stored_baseline(spark, tables)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    fitted = _plan(reports.labeled_fitted(spark, tables))
    assert "BroadcastHashJoin" in fitted
    assert "hashpartitioning(region" not in fitted
    assert scored.count() > 0


def test_valid_line_filter_does_not_reparse(spark, data_dir):
    valid = valid_billing(billing.billing_lines(spark, f"{data_dir}/sf0.001"))
    plan = _plan(fit_baseline(valid))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "regexp_extract_all" not in scan and "split(" not in scan
    assert plan.count("regexp_extract_all") == 1


def test_names_are_cleaned_once_per_spelling(spark, data_dir):
    plan = _plan(enrichment.seeded_hospital_order(spark, f"{data_dir}/sf0.001"))
    for scan in [line for line in plan.split("\n") if "FileScan" in line]:
        assert "md5" not in scan and "regexp" not in scan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(valid_billing(billing.billing_lines(spark, f"{data_dir}/sf0.001")).select("region"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<line:string>" in scan


def test_aggregations_are_partial(spark, data_dir):
    plan = _plan(fit_baseline(valid_billing(billing.billing_lines(spark, f"{data_dir}/sf0.001"))))
    assert "partial_avg" in plan and "partial_stddev_pop" in plan
    dup = _plan(reports.duplicate_billing_lines(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in dup
