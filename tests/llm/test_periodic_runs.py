"""Runs of repeated words against a brute-force search; all texts are made up for the test."""

import hashlib
import random

import numpy as np

from billwatch.llm import periodic_runs

RANDOM = random.Random(7)


def brute_force(words, repeats=4, shortest=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic(alphabet):
    words = []
    while len(words) < RANDOM.randint(0, 300):
        unit = RANDOM.choices(alphabet, k=RANDOM.randint(1, 24))
        words += (unit * 9)[:RANDOM.randint(1, 9 * len(unit))] + RANDOM.choices(alphabet, k=RANDOM.randint(0, 5))
    return words


def test_runs_equal_brute_force():
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 999, ["a", "b"] * 4, [], ["a", "b", "c"] * 4 + ["a"]]
    texts += [periodic(alphabet) for alphabet in ("a", "ab", "abc", "abcdefghij") for _ in range(150)]
    codes = {w: np.uint64(hash(w) & 0xFFFFFFFFFFFF) for w in "abcdefghij"}
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array([codes[w] for t in texts for w in t], np.uint64)
    for repeats, shortest in ((4, 6), (3, 10)):
        found = periodic_runs.find_runs(hashes, bounds, repeats, shortest)
        for i, words in enumerate(texts):
            assert [tuple(r[1:]) for r in found[found[:, 0] == i].tolist()] == brute_force(words, repeats, shortest), words


def test_words_in_thue_morse_order_have_no_run():
    order = np.array([bin(i).count("1") % 2 for i in range(1 << 14)])
    hashes = np.array([3, 11], np.uint64)[order]
    assert len(periodic_runs.find_runs(hashes, np.array([0, len(hashes)]))) == 0
    doubled = np.concatenate([hashes[:3000]] * 4)
    assert periodic_runs.find_runs(doubled, np.array([0, 12000])).tolist()[0][1:] == [0, 12000, 3000]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [None, "", " \n", "once", "a  b\ta b a b a b end", "é " * 50, "x " * 5, "to be " * 30 + "or not " + "to be " * 2,
             " ".join(periodic("abc")), "word " * 200_000]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(4, texts[4], "mine"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rest string")
    collapsed = periodic_runs.collapse_runs(df)
    assert collapsed.columns == ["doc_id", "rest", "text", "runs"] and collapsed.count() == len(rows)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(collapsed).collect()}
    for r in collapsed.collect():
        words = (texts[r.doc_id] if r.doc_id is not None else "") or ""
        words = words.split()
        runs = [(0, len(words), 1)] if r.doc_id == 9 else brute_force(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert ([tuple(x) for x in r.runs], r.text, r.rest) == (runs, kept, None if r.doc_id is None else "mine")
        mine = digests[r.doc_id]
        start, length, period = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=(None,) * 3)
        assert (mine.n_runs, mine.start, mine.length, mine.period) == (len(runs), start, length, period)
        assert mine.exponent_milli == (length and 1000 * length // period)
        assert mine.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert mine.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_extra_columns_keep_their_values(spark):
    names = ["rest", "row", "_", "start", "runs", "a.b", "text2"]
    df = spark.createDataFrame([(1, "a " * 9, *names)], ["doc_id", "text", *names])
    row = periodic_runs.collapse_runs(df).first()
    assert [row[n] for n in names if n != "runs"] == [n for n in names if n != "runs"] and len(row.runs) == 1
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0
