"""DuckDB SQL stating what the billing queries return, used to test them.

Each constant is a complete statement over the tables registered as views
under their names.  They restate the rules independently of the Spark code:
fields are split with a regular expression, trimmed of characters up to
U+0020, and classified in the same first-failing order.
"""

from __future__ import annotations

# One field of a comma-separated line (group 1), in RE2 syntax; applied to the
# line with a comma put in front, so every field, the first included, follows
# a comma and no match is empty.
_FIELD = r"""',((?:"[^"]*"|[^,"])*)'"""
_NUMBER = r"""'^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)$'"""


def _clean(x: str) -> str:
    unquoted = (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
                f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END")
    return rf"regexp_replace({unquoted}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


_PARSED = f"""
tok AS (SELECT *, regexp_extract_all(',' || line, {_FIELD}, 1) AS _f FROM billing_lines),
fld AS (SELECT *, CAST(len(_f) AS INTEGER) AS field_count, {_clean('_f[6]')} AS _date,
               {_clean('_f[10]')} AS _amt, {_clean('_f[17]')} AS _region, {_clean('_f[16]')} AS _hospital
        FROM tok),
cls AS (SELECT *, CASE WHEN field_count < 17 THEN 'MALFORMED_LINE'
                       WHEN _region = '' OR length(_date) < 7 THEN 'INVALID_FIELDS'
                       WHEN NOT regexp_full_match(_amt, {_NUMBER}) THEN 'INVALID_BILLING_AMOUNT' END AS reason
        FROM fld),
valid AS (SELECT line_id, source_file, ingested_at, _region AS region, _date AS admission_date,
                 substr(_date, 1, 7) AS year_month, _hospital AS hospital,
                 CAST(regexp_replace(_amt, '[fFdD]$', '') AS DOUBLE) AS amount
          FROM cls WHERE reason IS NULL)"""

_FITTED = """
fitted AS (SELECT region, year_month, count(*) AS n, round(avg(amount), 6) + 0.0 AS mean,
                  CASE WHEN bool_or(NOT isfinite(amount)) THEN CAST('NaN' AS DOUBLE)
                       ELSE round(stddev_pop(amount), 6) + 0.0 END AS std_dev
           FROM valid GROUP BY region, year_month)"""

_STORED = f"""
btok AS (SELECT line_no, regexp_extract_all(',' || line, {_FIELD}, 1) AS _f FROM baseline_lines),
bfld AS (SELECT line_no, {_clean('_f[1]')} AS region, {_clean('_f[2]')} AS year_month,
                CAST({_clean('_f[3]')} AS DOUBLE) AS mean, CAST({_clean('_f[4]')} AS DOUBLE) AS std_dev
         FROM btok WHERE len(_f) >= 4),
stored AS (SELECT region, year_month, arg_max(mean, line_no) AS mean, arg_max(std_dev, line_no) AS std_dev
           FROM bfld GROUP BY region, year_month)"""


def _scored(baseline: str) -> str:
    return f"""
scored AS (SELECT v.line_id, v.region, v.year_month, v.amount, v.hospital, b.std_dev,
                  CASE WHEN b.std_dev = 0 THEN 0.0 ELSE (v.amount - b.mean) / b.std_dev END AS z_score
           FROM valid v JOIN {baseline} b USING (region, year_month)),
labeled AS (SELECT *, (std_dev = 0 OR (NOT isnan(z_score) AND abs(z_score) >= 2.0)) AS is_anomaly FROM scored)"""


PARSE_BILLING_LINES = f"""WITH {_PARSED}
SELECT line_id, source_file, line_no, field_count,
       CASE WHEN reason IS NULL THEN _region END AS region,
       CASE WHEN reason IS NULL THEN _date END AS admission_date,
       CASE WHEN reason IS NULL THEN substr(_date, 1, 7) END AS year_month,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(_amt, '[fFdD]$', '') AS DOUBLE) END AS amount,
       reason
FROM cls"""

QUARANTINE_BILLING_LINES = f"""WITH {_PARSED}
SELECT line_id, line, reason FROM cls WHERE reason IS NOT NULL"""

FIT_JOB_COUNTERS = f"""WITH {_PARSED}
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count_if(reason = 'MALFORMED_LINE') AS BIGINT) AS malformed_line,
       CAST(count_if(reason = 'INVALID_FIELDS') AS BIGINT) AS invalid_fields,
       CAST(count_if(reason = 'INVALID_BILLING_AMOUNT') AS BIGINT) AS invalid_billing_amount
FROM cls"""

FIT_REGION_MONTH_BASELINE = f"""WITH {_PARSED}, {_FITTED}
SELECT region, year_month, mean, std_dev FROM fitted"""

LOAD_STORED_BASELINE = f"""WITH {_STORED}
SELECT region, year_month, mean, std_dev FROM stored"""

LABEL_BILLING_FITTED_BASELINE = f"""WITH {_PARSED}, {_FITTED}, {_scored('fitted')}
SELECT line_id, region, year_month, amount, z_score, is_anomaly FROM labeled"""

LABEL_BILLING_STORED_BASELINE = f"""WITH {_PARSED}, {_STORED}, {_scored('stored')}
SELECT line_id, region, year_month, amount, z_score, is_anomaly FROM labeled"""

LABEL_JOB_COUNTERS = f"""WITH {_PARSED}, {_STORED}, {_scored('stored')}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cls) AS total_lines,
       (SELECT CAST(count_if(reason = 'MALFORMED_LINE') AS BIGINT) FROM cls) AS malformed_line,
       (SELECT CAST(count_if(reason = 'INVALID_FIELDS') AS BIGINT) FROM cls) AS invalid_fields,
       (SELECT CAST(count_if(reason = 'INVALID_BILLING_AMOUNT') AS BIGINT) FROM cls) AS invalid_billing_amount,
       (SELECT CAST(count(*) AS BIGINT) FROM valid v
         WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.region = v.region AND s.year_month = v.year_month))
         AS no_baseline_found,
       (SELECT CAST(count_if(std_dev = 0) AS BIGINT) FROM labeled) AS zero_std_dev,
       (SELECT CAST(count_if(std_dev <> 0 AND is_anomaly) AS BIGINT) FROM labeled) AS anomalies"""

BILLING_ROWS_WITHOUT_BASELINE = f"""WITH {_PARSED}, {_STORED}
SELECT line_id, region, year_month, amount FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.region = v.region AND s.year_month = v.year_month)"""

FULL_ANOMALY_RUN = f"""WITH {_PARSED}, {_FITTED}, {_scored('fitted')}
SELECT region, CAST(count(*) AS BIGINT) AS anomaly_count FROM labeled WHERE is_anomaly GROUP BY region"""

FULL_ANOMALY_RUN_STORED_BASELINE = f"""WITH {_PARSED}, {_STORED}, {_scored('stored')}
SELECT region, CAST(count(*) AS BIGINT) AS anomaly_count FROM labeled WHERE is_anomaly GROUP BY region"""

_LABELED_LINES = f"""
ltok AS (SELECT line_id, line, regexp_extract_all(',' || line, {_FIELD}, 1) AS _f FROM labeled_lines),
lfld AS (SELECT line_id, line, len(_f) AS n, {_clean('_f[1]')} AS region, {_clean('_f[5]')} AS flag FROM ltok)"""

COUNT_ANOMALIES_FROM_LABELED_LINES = f"""WITH {_LABELED_LINES}
SELECT region, CAST(count(*) AS BIGINT) AS anomaly_count FROM lfld
WHERE n >= 5 AND lower(flag) = 'true' GROUP BY region"""

COUNT_JOB_COUNTERS = f"""WITH {_LABELED_LINES}
SELECT CAST(count(*) AS BIGINT) AS total_lines, CAST(count_if(n < 5) AS BIGINT) AS malformed_line,
       CAST(count_if(n >= 5 AND lower(flag) = 'true') AS BIGINT) AS counted FROM lfld"""

QUARANTINE_LABELED_LINES = f"""WITH {_LABELED_LINES}
SELECT line_id, line, 'MALFORMED_LINE' AS reason FROM lfld WHERE n < 5"""

ZERO_DEVIATION_GROUPS = f"""WITH {_PARSED}, {_FITTED}
SELECT region, year_month, CAST(n AS BIGINT) AS n, mean FROM fitted WHERE std_dev = 0"""

NONFINITE_AMOUNT_GROUPS = f"""WITH {_PARSED}
SELECT region, year_month, CAST(count_if(isnan(amount) OR isinf(amount)) AS BIGINT) AS nonfinite_lines,
       CAST(count(*) AS BIGINT) AS n
FROM valid GROUP BY region, year_month HAVING count_if(isnan(amount) OR isinf(amount)) > 0"""

COMPARE_FITTED_VS_STORED_BASELINE = f"""WITH {_PARSED}, {_FITTED}, {_STORED}
SELECT coalesce(f.region, s.region) AS region, coalesce(f.year_month, s.year_month) AS year_month,
       CASE WHEN f.region IS NOT NULL AND s.region IS NOT NULL THEN 'both'
            WHEN f.region IS NOT NULL THEN 'fitted_only' ELSE 'stored_only' END AS status,
       f.mean AS fitted_mean, f.std_dev AS fitted_std_dev, s.mean AS stored_mean, s.std_dev AS stored_std_dev,
       CASE WHEN f.region IS NOT NULL AND s.region IS NOT NULL THEN f.mean - s.mean END AS mean_diff
FROM fitted f FULL OUTER JOIN stored s ON f.region = s.region AND f.year_month = s.year_month"""

MERGE_FITTED_INTO_STORED_BASELINE = f"""WITH {_PARSED}, {_FITTED}, {_STORED}
SELECT region, year_month, mean, std_dev, 'fitted' AS source FROM fitted
UNION ALL
SELECT region, year_month, mean, std_dev, 'stored' AS source FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fitted f WHERE f.region = s.region AND f.year_month = s.year_month)"""

BASELINE_TEXT_ROUND_TRIP = FIT_REGION_MONTH_BASELINE

BASELINE_DRIFT_MONTH_OVER_MONTH = f"""WITH {_PARSED}, {_FITTED},
m AS (SELECT region, year_month, mean FROM fitted WHERE regexp_full_match(year_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
SELECT a.region, a.year_month, a.mean, p.mean AS prev_mean, a.mean - p.mean AS change,
       CASE WHEN p.mean IS NULL OR p.mean = 0 THEN NULL ELSE (a.mean - p.mean) / p.mean END AS rel_change
FROM m a LEFT JOIN m p ON p.region = a.region
 AND p.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

LABEL_AGAINST_PREVIOUS_MONTH_BASELINE = f"""WITH {_PARSED}, {_FITTED},
v AS (SELECT *, strftime(CAST(year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS baseline_month
      FROM valid WHERE regexp_full_match(year_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
s AS (SELECT v.line_id, v.region, v.year_month, v.baseline_month, v.amount, b.std_dev,
             CASE WHEN b.std_dev = 0 THEN 0.0 ELSE (v.amount - b.mean) / b.std_dev END AS z_score
      FROM v JOIN fitted b ON b.region = v.region AND b.year_month = v.baseline_month)
SELECT line_id, region, year_month, baseline_month, amount, z_score,
       (std_dev = 0 OR (NOT isnan(z_score) AND abs(z_score) >= 2.0)) AS is_anomaly FROM s"""

LABEL_NEW_FILES_SINCE = f"""WITH {_PARSED}, {_STORED}, {_scored('stored')}
SELECT l.line_id, l.region, l.year_month, l.amount, l.z_score, l.is_anomaly
FROM labeled l JOIN billing_lines b ON b.line_id = l.line_id
WHERE b.ingested_at >= TIMESTAMP '2024-01-01 00:00:00'"""

FIT_HOSPITAL_MONTH_BASELINE = f"""WITH {_PARSED}
SELECT hospital, year_month, CAST(count(*) AS BIGINT) AS n, round(avg(amount), 6) + 0.0 AS mean,
       CASE WHEN bool_or(NOT isfinite(amount)) THEN CAST('NaN' AS DOUBLE)
            ELSE round(stddev_pop(amount), 6) + 0.0 END AS std_dev
FROM valid GROUP BY hospital, year_month"""

LABEL_HOSPITAL_MONTH_BASELINE = f"""WITH {_PARSED},
hb AS (SELECT hospital, year_month, round(avg(amount), 6) + 0.0 AS mean,
              CASE WHEN bool_or(NOT isfinite(amount)) THEN CAST('NaN' AS DOUBLE)
                   ELSE round(stddev_pop(amount), 6) + 0.0 END AS std_dev
       FROM valid GROUP BY hospital, year_month),
s AS (SELECT v.line_id, v.hospital, v.year_month, v.amount, b.std_dev,
             CASE WHEN b.std_dev = 0 THEN 0.0 ELSE (v.amount - b.mean) / b.std_dev END AS z_score
      FROM valid v JOIN hb b USING (hospital, year_month))
SELECT line_id, hospital, year_month, amount, z_score,
       (std_dev = 0 OR (NOT isnan(z_score) AND abs(z_score) >= 2.0)) AS is_anomaly FROM s"""

_YM = "'[0-9]{4}-(0[1-9]|1[0-2])'"
_LABELED_FITTED = f"{_PARSED}, {_FITTED}, {_scored('fitted')}"
_COUNTS = f"""{_LABELED_FITTED},
counts AS (SELECT region, CAST(count(*) AS BIGINT) AS anomaly_count FROM labeled WHERE is_anomaly GROUP BY region)"""

MONTHLY_REGION_TREND = f"""WITH {_PARSED},
g AS (SELECT region, year_month, CAST(count(*) AS BIGINT) AS n, avg(amount) AS mean_amount,
             stddev_samp(amount) AS std_amount FROM valid GROUP BY region, year_month)
SELECT region, year_month,
       CASE WHEN regexp_full_match(year_month, {_YM}) THEN CAST(year_month || '-01' AS DATE) END AS month_start,
       n, mean_amount, std_amount,
       mean_amount - 1.96 * std_amount / sqrt(n) AS band_low, mean_amount + 1.96 * std_amount / sqrt(n) AS band_high
FROM g"""

ZSCORE_SERIES = f"""WITH {_LABELED_FITTED}
SELECT line_id, CASE WHEN regexp_full_match(year_month, {_YM}) THEN CAST(year_month || '-01' AS DATE) END AS month_start,
       region, z_score, is_anomaly, 2.0::DOUBLE AS upper_line, -2.0::DOUBLE AS lower_line
FROM labeled"""

REGION_ANOMALY_RANKING = f"""WITH {_COUNTS}
SELECT region, anomaly_count, CAST(rank() OVER (ORDER BY anomaly_count DESC) AS INTEGER) AS rank FROM counts"""

ANOMALIES_PER_MILLION = f"""WITH {_COUNTS}
SELECT c.region, c.anomaly_count, h.population,
       CASE WHEN h.population IS NULL OR h.population = 0 THEN NULL
            ELSE c.anomaly_count * 1000000.0 / h.population END AS per_million
FROM counts c LEFT JOIN health_regions h ON h.region = c.region"""

ATTACH_REGION_POPULATION = f"""WITH {_PARSED}
SELECT v.line_id, v.region, h.population FROM valid v LEFT JOIN health_regions h ON h.region = v.region"""

YEARLY_AMOUNT_DISTRIBUTION = f"""WITH {_PARSED}
SELECT region, substr(year_month, 1, 4) AS year, CAST(count(*) AS BIGINT) AS n, min(amount) AS min_amount,
       quantile_cont(amount, 0.5) AS median_amount, max(amount) AS max_amount
FROM valid WHERE isfinite(amount) GROUP BY region, substr(year_month, 1, 4)"""

ANOMALIES_PER_REGION_MONTH = f"""WITH {_LABELED_FITTED}
SELECT region, year_month, CAST(count(*) AS BIGINT) AS labeled_rows,
       CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_count FROM labeled GROUP BY region, year_month"""

ANOMALY_RATE_PER_REGION = f"""WITH {_LABELED_FITTED}
SELECT region, CAST(count(*) AS BIGINT) AS labeled_rows, CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_count,
       count_if(is_anomaly) / count(*) AS rate FROM labeled GROUP BY region"""

ANOMALY_TAILS_PER_REGION = f"""WITH {_LABELED_FITTED}
SELECT region, CAST(count_if(z_score >= 2.0) AS BIGINT) AS high, CAST(count_if(z_score <= -2.0) AS BIGINT) AS low,
       CAST(count_if(std_dev = 0) AS BIGINT) AS zero_deviation
FROM labeled WHERE is_anomaly GROUP BY region"""

ZSCORE_HISTOGRAM = f"""WITH {_LABELED_FITTED}
SELECT region, floor(z_score / 0.5) * 0.5 AS bucket_low, CAST(count(*) AS BIGINT) AS n
FROM labeled WHERE isfinite(z_score) GROUP BY region, floor(z_score / 0.5) * 0.5"""

TOP_HOSPITALS_BY_ANOMALIES = f"""WITH {_LABELED_FITTED},
h AS (SELECT hospital, CAST(count(*) AS BIGINT) AS anomaly_count FROM labeled WHERE is_anomaly GROUP BY hospital),
r AS (SELECT hospital, anomaly_count, CAST(rank() OVER (ORDER BY anomaly_count DESC) AS INTEGER) AS rank FROM h)
SELECT hospital, anomaly_count, rank FROM r WHERE rank <= 20"""

REGION_SPELLING_VARIANTS = f"""WITH {_PARSED},
s AS (SELECT region, count(*) AS lines FROM valid GROUP BY region)
SELECT lower(region) AS folded, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(lines) AS BIGINT) AS lines
FROM s GROUP BY lower(region) HAVING count(*) >= 2"""

DUPLICATE_BILLING_LINES = """SELECT line, CAST(count(*) AS BIGINT) AS occurrences, min(line_id) AS first_line_id
FROM billing_lines GROUP BY line HAVING count(*) > 1"""

BILLING_FILE_QUALITY = f"""WITH {_PARSED}
SELECT source_file, max(ingested_at) AS ingested_at, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count_if(reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(count_if(reason = 'MALFORMED_LINE') AS BIGINT) AS malformed_line,
       CAST(count_if(reason = 'INVALID_FIELDS') AS BIGINT) AS invalid_fields,
       CAST(count_if(reason = 'INVALID_BILLING_AMOUNT') AS BIGINT) AS invalid_billing_amount
FROM cls GROUP BY source_file"""

_NATION_ORDERS = """
no AS (SELECT o.o_orderkey, n.n_name AS nation, strftime(o.o_orderdate, '%Y-%m') AS year_month,
              o.o_totalprice AS amount
       FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
       WHERE n.n_name IS NOT NULL AND o.o_orderdate IS NOT NULL AND o.o_totalprice IS NOT NULL),
nb AS (SELECT nation, year_month, CAST(count(*) AS BIGINT) AS n, round(avg(amount), 6) + 0.0 AS mean,
              round(stddev_pop(amount), 6) + 0.0 AS std_dev FROM no GROUP BY nation, year_month)"""

NATION_MONTH_ORDER_BASELINE = f"""WITH {_NATION_ORDERS}
SELECT nation, year_month, n, mean, std_dev FROM nb"""

NATION_ORDER_ANOMALIES = f"""WITH {_NATION_ORDERS},
s AS (SELECT no.nation, nb.std_dev, CASE WHEN nb.std_dev = 0 THEN 0.0 ELSE (no.amount - nb.mean) / nb.std_dev END AS z
      FROM no JOIN nb USING (nation, year_month))
SELECT nation, CAST(count(*) AS BIGINT) AS anomaly_count FROM s
WHERE std_dev = 0 OR (NOT isnan(z) AND abs(z) >= 2.0) GROUP BY nation"""

EVENT_TYPE_ANOMALIES = """WITH
e AS (SELECT event_type, strftime(ts, '%Y-%m') AS year_month, value FROM events
      WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
b AS (SELECT event_type, year_month, round(avg(value), 6) + 0.0 AS mean,
             CASE WHEN bool_or(NOT isfinite(value)) THEN CAST('NaN' AS DOUBLE)
                  ELSE round(stddev_pop(value), 6) + 0.0 END AS std_dev FROM e GROUP BY event_type, year_month),
s AS (SELECT e.event_type, b.std_dev, CASE WHEN b.std_dev = 0 THEN 0.0 ELSE (e.value - b.mean) / b.std_dev END AS z
      FROM e JOIN b USING (event_type, year_month))
SELECT event_type, CAST(count(*) AS BIGINT) AS anomaly_count FROM s
WHERE std_dev = 0 OR (NOT isnan(z) AND abs(z) >= 2.0) GROUP BY event_type"""

BY_QUERY = {
    "parse_billing_lines": PARSE_BILLING_LINES,
    "quarantine_billing_lines": QUARANTINE_BILLING_LINES,
    "fit_job_counters": FIT_JOB_COUNTERS,
    "fit_region_month_baseline": FIT_REGION_MONTH_BASELINE,
    "load_stored_baseline": LOAD_STORED_BASELINE,
    "label_billing_fitted_baseline": LABEL_BILLING_FITTED_BASELINE,
    "label_billing_stored_baseline": LABEL_BILLING_STORED_BASELINE,
    "label_job_counters": LABEL_JOB_COUNTERS,
    "billing_rows_without_baseline": BILLING_ROWS_WITHOUT_BASELINE,
    "full_anomaly_run": FULL_ANOMALY_RUN,
    "full_anomaly_run_stored_baseline": FULL_ANOMALY_RUN_STORED_BASELINE,
    "count_anomalies_from_labeled_lines": COUNT_ANOMALIES_FROM_LABELED_LINES,
    "count_job_counters": COUNT_JOB_COUNTERS,
    "quarantine_labeled_lines": QUARANTINE_LABELED_LINES,
    "zero_deviation_groups": ZERO_DEVIATION_GROUPS,
    "nonfinite_amount_groups": NONFINITE_AMOUNT_GROUPS,
    "compare_fitted_vs_stored_baseline": COMPARE_FITTED_VS_STORED_BASELINE,
    "merge_fitted_into_stored_baseline": MERGE_FITTED_INTO_STORED_BASELINE,
    "baseline_text_round_trip": BASELINE_TEXT_ROUND_TRIP,
    "baseline_drift_month_over_month": BASELINE_DRIFT_MONTH_OVER_MONTH,
    "label_against_previous_month_baseline": LABEL_AGAINST_PREVIOUS_MONTH_BASELINE,
    "label_new_files_since": LABEL_NEW_FILES_SINCE,
    "fit_hospital_month_baseline": FIT_HOSPITAL_MONTH_BASELINE,
    "label_hospital_month_baseline": LABEL_HOSPITAL_MONTH_BASELINE,
    "monthly_region_trend": MONTHLY_REGION_TREND,
    "zscore_series": ZSCORE_SERIES,
    "region_anomaly_ranking": REGION_ANOMALY_RANKING,
    "anomalies_per_million": ANOMALIES_PER_MILLION,
    "attach_region_population": ATTACH_REGION_POPULATION,
    "yearly_amount_distribution": YEARLY_AMOUNT_DISTRIBUTION,
    "anomalies_per_region_month": ANOMALIES_PER_REGION_MONTH,
    "anomaly_rate_per_region": ANOMALY_RATE_PER_REGION,
    "anomaly_tails_per_region": ANOMALY_TAILS_PER_REGION,
    "zscore_histogram": ZSCORE_HISTOGRAM,
    "top_hospitals_by_anomalies": TOP_HOSPITALS_BY_ANOMALIES,
    "region_spelling_variants": REGION_SPELLING_VARIANTS,
    "duplicate_billing_lines": DUPLICATE_BILLING_LINES,
    "billing_file_quality": BILLING_FILE_QUALITY,
    "nation_month_order_baseline": NATION_MONTH_ORDER_BASELINE,
    "nation_order_anomalies": NATION_ORDER_ANOMALIES,
    "event_type_anomalies": EVENT_TYPE_ANOMALIES,
}

_TRIMMED_DAY = r"""
t AS (SELECT record_id, ingested_at, regexp_replace(admission_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
      FROM admissions),
v AS (SELECT record_id, ingested_at, substr(d, 1, 7) AS admission_month,
             CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS admission_day
      FROM t WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"""

DEDUP_ADMISSIONS = "SELECT DISTINCT ON (record_id) * FROM admissions"

LATE_ARRIVING_ADMISSIONS = f"""WITH {_TRIMMED_DAY},
r AS (SELECT DISTINCT record_id, admission_month, admission_day, ingested_at FROM v WHERE admission_day IS NOT NULL)
SELECT admission_month, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(ingested_at >= CAST(admission_day + INTERVAL 30 DAY AS TIMESTAMP)) AS BIGINT) AS late_records,
       count_if(ingested_at >= CAST(admission_day + INTERVAL 30 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM r GROUP BY admission_month"""

DAILY_ADMISSION_COUNTS = f"""WITH {_TRIMMED_DAY}
SELECT admission_day, CAST(count(DISTINCT record_id) AS BIGINT) AS admissions
FROM v WHERE admission_day IS NOT NULL GROUP BY admission_day"""

UNMAPPED_ADMISSIONS_COUNT = "SELECT CAST(count_if(hospital IS NULL) AS BIGINT) AS unmapped_rows FROM admissions"

BY_QUERY.update({
    "dedup_admissions": DEDUP_ADMISSIONS,
    "late_arriving_admissions": LATE_ARRIVING_ADMISSIONS,
    "unmapped_admissions_count": UNMAPPED_ADMISSIONS_COUNT,
})

ANOMALY_PERSISTENCE_PER_REGION = f"""WITH {_LABELED_FITTED},
f AS (SELECT DISTINCT region, year_month FROM labeled
      WHERE is_anomaly AND std_dev <> 0 AND regexp_full_match(year_month, {_YM})),
i AS (SELECT region, year_month,
             CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER)
             - row_number() OVER (PARTITION BY region ORDER BY year_month) AS island FROM f),
r AS (SELECT region, count(*) AS len FROM i GROUP BY region, island)
SELECT region, CAST((SELECT count(*) FROM f WHERE f.region = r.region) AS BIGINT) AS flagged_months,
       CAST(max(len) AS BIGINT) AS longest_run,
       (SELECT max(year_month) FROM f WHERE f.region = r.region) AS last_flagged_month
FROM r GROUP BY region"""

BASELINE_COVERAGE_GAPS = f"""WITH {_PARSED}, {_STORED}
SELECT region, year_month, CAST(count(*) AS BIGINT) AS lines FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.region = v.region AND s.year_month = v.year_month)
GROUP BY region, year_month"""

BY_QUERY.update({
    "anomaly_persistence_per_region": ANOMALY_PERSISTENCE_PER_REGION,
    "baseline_coverage_gaps": BASELINE_COVERAGE_GAPS,
})

SORTED_BASELINE_EXPORT = f"""WITH {_PARSED}, {_FITTED}
SELECT row_number() OVER (ORDER BY encode(region), encode(year_month)) AS position, region, year_month, mean, std_dev FROM fitted"""

LABEL_STORED_HOSPITAL_BASELINE = f"""WITH {_PARSED}, {_STORED},
htok AS (SELECT line_id, regexp_extract_all(',' || line, {_FIELD}, 1) AS _f FROM hospital_baseline_lines),
hfld AS (SELECT line_id, {_clean('_f[1]')} AS hospital, {_clean('_f[2]')} AS year_month,
                CAST({_clean('_f[3]')} AS DOUBLE) AS mean, CAST({_clean('_f[4]')} AS DOUBLE) AS std_dev
         FROM htok WHERE len(_f) >= 4),
own AS (SELECT hospital, year_month, arg_max(mean, line_id) AS mean, arg_max(std_dev, line_id) AS std_dev, true AS found
        FROM hfld GROUP BY hospital, year_month),
used AS (SELECT v.*, CASE WHEN o.found THEN 'hospital' ELSE 'region' END AS level,
                CASE WHEN o.found THEN o.mean ELSE s.mean END AS mean, CASE WHEN o.found THEN o.std_dev ELSE s.std_dev END AS std_dev
         FROM valid v LEFT JOIN own o USING (hospital, year_month) LEFT JOIN stored s USING (region, year_month)
         WHERE o.found OR s.region IS NOT NULL),
z AS (SELECT *, CASE WHEN std_dev = 0 THEN 0.0 ELSE (amount - mean) / std_dev END AS z_score FROM used)
SELECT line_id, hospital, region, year_month, level, amount, z_score,
       std_dev = 0 OR (NOT isnan(z_score) AND abs(z_score) >= 2.0) AS is_anomaly FROM z"""

_CONDITIONS = f"""conditions AS (SELECT line_id, line, {_clean('_f[5]')} AS condition, {_clean('_f[9]')} AS insurer FROM tok)"""

ANOMALY_DASHBOARD_TOTALS = f"""WITH {_LABELED_FITTED}, {_CONDITIONS},
rows_ AS (SELECT l.region, substr(l.year_month, 1, 4) AS year, c.condition, c.insurer, l.is_anomaly,
                 CASE WHEN isfinite(l.amount) THEN l.amount END AS amount
          FROM labeled l JOIN conditions c USING (line_id))
SELECT region, year, condition, insurer, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_count,
       coalesce(sum(amount), 0.0) AS billed_amount, coalesce(sum(amount) FILTER (is_anomaly), 0.0) AS flagged_amount
FROM rows_ GROUP BY CUBE (region, year, condition, insurer)"""

CONDITION_OUTBREAK_MONTHS = f"""WITH {_PARSED}, {_CONDITIONS},
months AS (SELECT region, condition, year_month, count(DISTINCT line) AS admissions FROM valid JOIN conditions USING (line_id)
           WHERE regexp_full_match(year_month, {_YM}) GROUP BY region, condition, year_month),
stats AS (SELECT region, condition, round(avg(admissions), 6) AS mean, round(stddev_pop(admissions), 6) AS std_dev
          FROM months GROUP BY region, condition),
z AS (SELECT *, CASE WHEN std_dev = 0 THEN 0.0 ELSE (admissions - mean) / std_dev END AS z_score FROM months JOIN stats USING (region, condition))
SELECT region, condition, year_month, admissions, mean, std_dev, z_score, z_score >= 2.0 AS is_outbreak FROM z"""

BY_QUERY.update({
    "sorted_baseline_export": SORTED_BASELINE_EXPORT,
    "label_stored_hospital_baseline": LABEL_STORED_HOSPITAL_BASELINE,
    "anomaly_dashboard_totals": ANOMALY_DASHBOARD_TOTALS,
    "condition_outbreak_months": CONDITION_OUTBREAK_MONTHS,
})
