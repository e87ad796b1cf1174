"""Every order of the quality filters applied one after the other; all texts are made up for the test."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from billwatch.llm import filter_audit

RANDOM = random.Random(3)
SCHEMA = "doc_id long, text string, lang string, hash1 string, part int"


def text():
    words = RANDOM.choices([f"word{i}" for i in range(RANDOM.choice([5, 90, 400]))], k=RANDOM.choice([3, 199, 200, 320]))
    return RANDOM.choice([" ", "\t\n"]).join(words) + RANDOM.choice(["", "", "", " 5 %", " SHOUTING" * 9])


@pytest.fixture(scope="module")
def rows():
    texts = [text() for _ in range(120)]
    rows = [(i, RANDOM.choice([*texts, None, "", texts[0], texts[0], texts[0]]), RANDOM.choice(["en", "fr", None])) for i in range(400)]
    rows += rows[:9] + [(None, texts[0], "en"), (None, None, None), (3, texts[1], "de")]
    return [(*r, "x", 1) for r in rows]


def failures(rows):
    """The filters that each row fails, written out in plain Python."""
    for doc_id, value, *_ in rows:
        value = value or ""
        words = value.split()
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": any(c in "#$%&*|" for c in value),
                  "C": 100 * sum("A" <= c <= "Z" for c in value) > 3 * len(value),
                  "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == value for i, t, *_ in rows)}
        yield {k for k, failed in checks.items() if failed}


@pytest.mark.parametrize("copies", [1000, 7])
def test_every_order_equals_filtering_step_by_step(spark, rows, copies, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES", copies)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 400, 2)] + [(None, 1, 1), (4, 1, 0), (4, 0, 0)]
    counts = filter_audit.failure_counts(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(counts, "ABCDE").collect()}
    good, toxic = ({i for i, *l in labels if l[c] == 1 and i is not None} for c in (0, 1))
    failed = list(failures(rows))
    expected, total = {}, {}
    for part in ("en", "fr", "de", ""):
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left, gone = mine, []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in f for _, f in gone), sum(f == {letter} for _, f in mine),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
                gone = gone + removed
                total[part, letter] = total.get((part, letter), 0) + len(removed)
    assert found == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_empty_tables(spark, rows):
    df, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failure_counts(df.limit(0), labels), "ABCDE").count() == 0
    counts = filter_audit.failure_counts(df, labels)
    assert counts.agg(F.sum("n"), F.sum("good"), F.sum("toxic")).first()[:] == (len(rows), 0, 0)
