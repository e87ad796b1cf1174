"""Run the anomaly pipeline over billing text files, or enrich raw admissions.

    spark-submit --py-files billwatch.zip billwatch/__main__.py INPUT OUTPUT [--new NEW] [--baseline BASELINE] [--resume]
    spark-submit --py-files billwatch.zip billwatch/__main__.py INPUT OUTPUT --enrich WEIGHTS

INPUT is a file or folder of enriched billing lines (comma-separated text,
17+ fields).  OUTPUT receives the baseline, quarantine, labeled lines, counts
and counters.  With --new, the baseline is fitted on INPUT, and the lines of NEW are
labeled and counted.  With --baseline, a stored baseline text file is used instead
of the fitted one.  With --resume, stages a stopped run completed are kept.

With --enrich, INPUT is CSV of raw admissions with a header, and OUTPUT receives it as CSV with
cleaned hospital names and a region for each hospital.  WEIGHTS is CSV with position, region and population.
"""

from __future__ import annotations

import argparse
import json
import sys

from billwatch.plans.billing import fit_and_label
from billwatch.plans.enrichment import enrich_csv
from billwatch.plans.jobs import anomaly_pipeline, counters_json, read_counters
from billwatch.session import build_session
from billwatch.sources.lines import load_stored_baseline
from billwatch.sources.tables import read_text_lines, scan_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="billwatch", description="Find unusual billing amounts.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--new", help="billing lines to label against the baseline fitted on INPUT")
    parser.add_argument("--enrich", metavar="WEIGHTS", help="enrich raw admissions with the regions of this CSV file")
    parser.add_argument("--baseline", help="stored baseline text to label against")
    parser.add_argument("--resume", action="store_true", help="keep completed stages of a stopped run")
    parser.add_argument("--threshold", type=float, default=2.0)
    args = parser.parse_args(argv)
    if (args.new or args.enrich) and (args.resume or args.threshold != 2.0) or args.enrich and (args.new or args.baseline):
        parser.error("--new goes with --baseline only, and --enrich with no other option")
    spark = build_session()
    if args.enrich:
        weights = scan_csv(spark, args.enrich, required=("position", "region", "population"))
        print(enrich_csv(spark, args.input, weights, args.output).path)
        return 0
    lines = read_text_lines(spark, args.input)
    baseline = None
    if args.baseline:
        baseline = load_stored_baseline(read_text_lines(spark, args.baseline))
    if args.new:
        counts = fit_and_label(spark, lines, read_text_lines(spark, args.new), args.output, baseline)
        for row in counts.where("anomaly_count > 0").orderBy("region").collect():
            print(f"{row.region}\t{row.anomaly_count}")
        print(json.dumps(read_counters(spark, args.output), sort_keys=True), file=sys.stderr)
        return 0
    result = anomaly_pipeline(spark, lines, args.output, baseline=baseline, resume=args.resume,
                              threshold=args.threshold)
    for row in result.counts.orderBy("region").collect():
        print(f"{row.region}\t{row.anomaly_count}")
    print(counters_json(result), file=sys.stderr)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
