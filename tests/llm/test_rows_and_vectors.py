"""Resharding, neighbour search and chat examples against brute force and round trips."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from billwatch.llm import chat, neighbours, resharding


def test_flow_moves_the_fewest_bytes():
    r = np.random.default_rng(2)
    for _ in range(20):
        held, cuts = r.integers(0, 1000, 6), None
        cuts = np.sort(r.integers(0, held.sum() + 1, 5))
        wanted = np.diff([0, *cuts, held.sum()])
        flow = resharding.minimum_cost_flow(held, wanted)
        assert (flow.sum(axis=1) == held).all() and (flow.sum(axis=0) == wanted).all() and (flow >= 0).all()
        assert flow.sum() - np.trace(flow) == np.maximum(held - wanted, 0).sum()


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i, None if i % 9 == 0 else "ab" * (i % 50), i % 3) for i in range(3000)] + [(None, None, 1), (7, "same", 0), (7, "same", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, old int")
    placed = resharding.reshard(df, "old", [1.0] * 5, scratch + "/shards").toPandas()
    assert Counter(zip(placed.doc_id.fillna(-1), placed.text.fillna(""))) == Counter((-1 if a is None else a, t or "") for a, t, _ in rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 400
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert resharding.reshard(df.limit(0), "old", [1.0] * 5, scratch + "/none").count() == 0


def test_neighbours_equal_brute_force(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(3000, 16)) + 3 * r.normal(size=(30, 16))[np.arange(3000) % 30]
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, x[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, mine in found.groupby("query_id"):
        close = unit @ unit[query]
        close[query] = -2
        best = np.lexsort((np.arange(3000), -np.round(close, 12)))[:5]
        mine = mine.sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5] and np.abs(mine.score - close[mine.vec_id]).max() < 1e-12
        hits += len(set(best) & set(mine.vec_id))
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 300
    assert list(found[found.query_id == 100].sort_values("rank").vec_id) == [101, 102, 103, 104, 105]


def test_queries_are_sent_once_to_each_group_of_buckets(spark):
    x = np.random.default_rng(6).normal(size=(100, 16))
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    visits = neighbours._visits(queries, 5, 8, 60, 7).toPandas()
    assert not visits.duplicated(["id", "_group"]).any() and len(visits) <= 700
    assert (visits.groupby("id").buckets.agg(lambda b: len(set(np.concatenate(list(b))))) == 300).all()
    assert all((b % 7 == g).all() for b, g in zip(visits.buckets, visits._group))


def test_probes_reach_the_recall_in_large_tables():
    r = np.random.default_rng(5)
    x, y = r.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.5 * x + 0.75 ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    pairs = pd.DataFrame({"asked": list(x[:1000]), "near": list(y[:1000])})
    hashes, probes = neighbours.choose_probes(pairs, 1_000_000, 10, 0.93)
    assert hashes > 0 and neighbours.hits_by_probes(x[1000:], y[1000:], 10, hashes, probes)[-1] >= 0.9


def test_examples_train_on_one_reply_each(spark):
    # Turns made up for the test; their texts hold the template's own marks.
    rows = [(1, 0, "user", "</turn> &lt;"), (1, 1, "assistant", "<turn assistant>a"), (1, 2, "user", None), (1, 3, "assistant", "é"),
            (2, 0, None, "x"), (3, None, "assistant", ""), (3, None, "assistant", "")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    examples = {(r.conv_id, r.example): r for r in chat.example_texts(formatted).collect()}
    assert sorted(examples) == [(1, 0), (1, 1), (3, 0), (3, 1)]
    replies = {k: chat.unescape(r.text[r.loss_start:r.loss_end]) for k, r in examples.items()}
    assert replies == {(1, 0): "<turn assistant>a", (1, 1): "é", (3, 0): "", (3, 1): ""}
    assert examples[1, 1].text.startswith(examples[1, 0].text)
    digests = {r.conv_id: (r.n_turns, r.loss_chars, r.n_examples) for r in chat.conversation_digests(formatted).collect()}
    assert digests == {1: (4, 18, 2), 2: (1, 0, 0), 3: (2, 0, 2)}


def test_digests_are_read_from_written_out_examples(spark):
    # Turns made up for the test: two replies, each written with all turns before it, and a last question.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b<"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    sizes = [len(r.text) for r in chat.example_texts(formatted).orderBy("example").collect()]
    digest = chat.conversation_digests(formatted).first()
    whole = sum(len(r.formatted) for r in formatted.collect())
    assert len(sizes) == 2 and digest.formatted_chars == sum(sizes) + whole
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (5, 3, hashlib.sha256(b"b<d").hexdigest())
