"""Jobs on training text against brute-force versions, with odd rows among the input."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from billwatch.llm import contamination, licenses, packing, personal_data, resharding, simhash, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, _key1 string"
RANDOM = random.Random(5)


def sentence(n, seed=None):
    r = random.Random(seed) if seed is not None else RANDOM
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for the test: nulls, blanks, copies, repeated rows and one long text."""
    base, passage = sentence(120, 1), sentence(60, 2)
    texts = [None, "", " \t\n", "one", "one", base, base, base.replace(" ", "  ", 5), sentence(30) + " " + passage,
             passage + "\nÉtude " + sentence(9), sentence(4000), "a " * 90, passage.upper()]
    texts += [sentence(RANDOM.randint(1, 200)) for _ in range(40)]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, base, "en", None), (None, None, None, None)]


@pytest.fixture
def odd(spark, odd_texts):
    return spark.createDataFrame(odd_texts, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in (None, "", "Ab", "Ab cd", "ab Cd\tef", "a b c a b c a", "É b c d", sentence(300)):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == (bits if words else 0)


def test_links_equal_brute_force_even_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 20)
    r = np.random.default_rng(3)
    crowd = [int(sum(1 << int(b) for b in r.choice(20, r.integers(0, 5), replace=False))) for _ in range(300)]
    values = sorted({*crowd, *(int(v) for v in r.integers(-2 ** 62, 2 ** 62, 300))})
    edges = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    x = np.array(values, np.int64).view(np.uint64)
    group = np.arange(len(x))
    for _ in range(len(x)):
        after = np.array([group[np.bitwise_count(x ^ v) <= 2].min() for v in x])
        if (after == group).all():
            break
        group = after
    assert [found.get(v, v) for v in values] == [values[g] for g in group]


def test_one_row_of_each_group_stays(odd, odd_texts, empty):
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 5 in ids and not {1, 2, 4, 6, 7, None} & set(ids)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_repeated_windows_are_removed_everywhere(odd, odd_texts, empty):
    words = [(t or "").encode().split() for _, t, *_ in odd_texts]
    counts = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for (key, *_), w in zip(odd_texts, words):
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[key, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    found = substrings.remove_repeated_passages(odd.select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected
    assert substrings.remove_repeated_passages(empty.select("doc_id", "text")).count() == 0


def test_tiles_find_reordered_passages(spark, odd):
    item = sentence(40, 11)
    parts = item.split()
    moved = " ".join([*parts[20:], "between", *parts[:20]]).upper()
    documents = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(900, sentence(50) + " " + moved), (901, " ".join(parts[:12]) + " " + sentence(80)), (902, item.replace(" ", ", "))], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, sentence(30, 12))], "item_id long, text string")
    found = {(r.id, r.item_id): [t.length for t in r.tiles] for r in contamination.benchmark_matches(documents, items).collect()}
    assert found == {(900, 1): [20, 20], (902, 1): [40]}
    assert documents.count() - contamination.drop_contaminated(documents, items).count() == 2
    assert contamination.benchmark_matches(documents, items.limit(0)).count() == 0


def test_matches_equal_tiling_of_every_pair(spark):
    """Items with a common opening, short ones and one without a token, against all documents one by one."""
    opening = sentence(12, 21)
    items = [f"{opening} {sentence(30, 100 + i)}" for i in range(12)] + ["Short made up question", "word", "?!", opening]
    texts = [f"{sentence(20)} {opening} {sentence(20)}" for _ in range(10)] + [f"{sentence(9)} {' '.join(x.split()[i:i + 25])}" for i, x in enumerate(items)]
    texts += ["a short, made-up question: short", "a SHORT made; up question.", "words", "one word", "", None]

    def tokens(text):
        found = re.findall("[a-z0-9]+", (text or "").lower())
        return np.array([xxhash.xxh64_intdigest(t) for t in found], np.uint64)

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = tokens(text), tokens(item)
            found = contamination.tiles(a, b, min(8, len(b))) if len(a) and len(b) else []
            share = sum(t[2] for t in found) / max(len(b), 1)
            if share >= 0.5:
                expected[d, i] = round(share, 9)
    found = contamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.id, r.item_id): round(r.coverage, 9) for r in found.collect()} == expected
    assert {i for _, i in expected} >= {0, 11, 12, 13, 15}


def test_pieces_hold_every_token_and_sequences_are_full(odd, odd_texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = packing.WordEncoder(path)
    for text in ("a  b   c", "a\n b \n\n  c", " x", "x ", "don't <|endoftext|> é   z", sentence(50)):
        assert encode(text) == encode.encode(text)
    rows = packing.pack(packing.cut_documents(odd.select("doc_id", "text"), path, capacity=256), 256).toPandas()
    for key, text, *_ in odd_texts:
        if key not in (None, 5):
            mine, ids = rows[rows.doc_id == key].sort_values("piece"), encode.encode(text or "") + bytes(4)
            assert b"".join(np.array(i, "<u4").tobytes() for i in mine.ids) == ids
            assert [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
            assert (mine.length[1:] == 256).all()
    packed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (packed.cumsum() - rows.length == rows.offset).all() and packed.sum().max() <= 256
    assert packed.ngroups <= rows.length.sum() / 256 + 2
    assert packing.pack_documents(empty.select("doc_id", "text")).count() == 0


def test_new_words_are_encoded_together():
    encode = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = " ".join(f"{word}{'., '[i % 3].strip()}" for i, word in enumerate(sentence(3000, 8).split()))
    whole, tokenizer, calls = encode.encode(text), encode.tokenizer, []

    class Counting:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(tokenizer, name)

    encode.tokenizer = Counting()
    assert encode(text) == whole and len(calls) < 20
    runs = " ".join(c * 30_000 for c in "abcde")
    assert encode(runs) == encode.encode(runs)


def test_ids_of_words_are_those_of_the_whole_text():
    encode = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Texts made up for the test from white space of all kinds, marks, letters and a special token.
    parts = [*" \n\t\r\x1c\x85\xa0\u3000ab.,'!é²ß字1_-|&)", "  ", "\n\n", "the", " the ", "'ll", "😀", "\u0301", "<|endoftext|>"]
    r = random.Random(4)
    for text in ("".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(5000)):
        assert encode(text) == encode.encode(text), repr(text)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, offset = packing.best_fit(lengths, (100, 4, 6000), rule=rule) if lengths.max() <= 77 else packing.best_fit(
        np.minimum(lengths, 77), (100, 4, 6000), rule=rule)
    lengths = np.minimum(lengths, 77)
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 4
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= 6000


def test_strict_spans_and_redaction(spark, empty):
    # Addresses and numbers made up for the test.
    texts = ["é mail a.b@c.example.com, now", "at 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111.", "1" * 5000,
             "call +1 (609) 555-7932 or +12", None, "", "x@y a_b@c.d_e@f.g", "1.2.3.4.5.6.7.8", "4111111111111112"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {k: [(s.start, s.end) for s in r[k]] for k in personal_data.KINDS if r[k]}
             for r in personal_data.with_strict_spans(df).collect()}
    assert found == {0: {"email": [(7, 24)]}, 1: {"ip": [(3, 13)]}, 2: {"card": [(5, 24)]}, 3: {}, 4: {"phone": [(5, 22)]}, 5: {},
                     6: {}, 7: {"email": [(4, 11), (11, 17)]}, 8: {"ip": [(0, 7), (8, 15)]}, 9: {}}
    clean = {r.doc_id: r.text for r in personal_data.redact(df).collect()}
    assert clean[0] == "é mail [EMAIL], now" and clean[4] == "call [PHONE] or +12" and clean[5] is None and clean[6] == ""
    assert personal_data.redact(empty).count() == 0
    clash = personal_data.redact(df.selectExpr("doc_id", "text", "'mine' as email", "1 as added", "text as _text"))
    assert clash.columns == ["doc_id", "text", "email", "added", "_text"]
    assert {(r.email, r.added) for r in clash.collect()} == {("mine", 1)} and clash.where("doc_id = 0").first().text == clean[0]


def test_strict_spans_match_plain_patterns(spark):
    """Random texts made up for the test, against Python's matcher and checks written out in full."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def counts(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    texts = ["".join(RANDOM.choices("0123456789.@+- (aé\n", [9] * 10 + [14, 6, 4, 5, 5, 1, 6, 2, 1], k=RANDOM.randint(0, 400)))
             for _ in range(300)]
    texts += ["".join(RANDOM.choices("0123456789 ", [9] * 10 + [3], k=200)) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_strict_spans(df).collect():
        for kind, pattern in plain.items():
            assert [(s.start, s.end, s.value) for s in row[kind]] == [
                (*m.span(), m[0]) for m in re.finditer(pattern, row.text) if counts(kind, m[0])], (kind, row.text)


def test_trees_add_local_numbers_and_spelled_out_addresses(spark):
    """All numbers and addresses are made up for the test."""
    r = random.Random(8)

    def number(*sizes):
        return [str(r.randint(10 ** (n - 1), 10 ** n - 1)) for n in sizes]

    known = [lambda: "+1 ({}) {}-{}".format(*number(3, 3, 4)), lambda: "a{}.b@mail{}.example.com".format(*number(2, 1))]
    near = [lambda: "({}) {}-{}".format(*number(3, 3, 4)), lambda: "{}-{}-{}".format(*number(3, 3, 4)),
            lambda: "c{}.d [at] mail{}.example.com".format(*number(2, 1)), lambda: "e{} (at) mail{} (dot) org".format(*number(2, 1))]
    other = [lambda: number(9)[0], lambda: "{} {} {}".format(*number(2, 3, 3)), lambda: "20{}-0{}-1{}".format(*number(2, 1, 1)),
             lambda: "{}.{}".format(*number(1, 8)), lambda: "1990-1995", lambda: "x{}".format(*number(8)), lambda: "{} at {}.50".format(*number(2, 1))]
    rows = [(group, f"{sentence(3)} {make()}, {sentence(3)}") for group, makes in enumerate((known, near, other)) for make in makes for _ in range(60)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, kind int, text string")
    found = personal_data.redact(df).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (re.search(r" \[(EMAIL|PHONE)\], ", row.text) is not None) == (row.kind < 2), row
        assert row.kind < 2 or row.text == rows[row.doc_id][1]


def test_toxicity_on_held_out_documents(spark, odd, empty):
    # Insults and labels made up for the test.
    rows = [(i, sentence(40) + (" rotten fool " if i % 4 == 0 else " ") + sentence(9), int(i % 4 == 0), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other int")
    chain = toxicity.fit_chain(df.select("doc_id", "text"), df.where("doc_id < 400").select("doc_id", "toxic", "other"), ("other", "toxic"))
    held = toxicity.score(df.where("doc_id >= 400"), chain).collect()
    assert np.mean([(r.p_toxic >= 0.5) == (r.toxic == 1) for r in held]) > 0.97
    assert toxicity.score(odd, chain).count() == odd.count()
    assert toxicity.fit_chain(df, empty.selectExpr("doc_id", "1 as toxic"), ("toxic",)) == []


def test_toxicity_knows_many_insults_despite_copies(spark):
    # Insults with varying endings and their labels, made up for the test.
    insults = ["".join(RANDOM.choices("bcdfgklmnprstvz", k=7)) for _ in range(100)]
    rows = [(i, f"{sentence(30)} {insults[i // 2 % 100]}{RANDOM.choice(['a', 'en', 'os'])} {sentence(9)}" if i % 2 else sentence(40), i % 2)
            for i in range(3000)]
    copies = [(10_000 + i, "so " + " ".join(f"copied{j}" for j in range(80)), 1) for i in range(300)]
    df = spark.createDataFrame(rows + copies, "doc_id long, text string, toxic int")
    chain = toxicity.fit_chain(df.select("doc_id", "text"), df.where("doc_id < 2000 or doc_id >= 10000").select("doc_id", "toxic"), ("toxic",))
    held = toxicity.score(df.where("doc_id between 2000 and 2999"), chain).collect()
    assert np.mean([(r.p_toxic >= 0.5) == (r.toxic == 1) for r in held]) > 0.97


def test_nearest_license_file_counts(spark, empty):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "no notice"), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
            ("a/y.py", "Licensed under the Apache License, Version 2.0.\ncode"), ("z/x.py", None), (None, "text"), ("top", "")]
    found = {r.path: (r.license, r.origin, r.license_dir) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    none = (None, None, None)
    assert found == {"a/LICENSE": ("MIT", "own", None), "a/b/c/x.py": ("CC-BY-NC-4.0", "inherited", "a/b"),
                     "a/b/LICENSE.txt": ("CC-BY-NC-4.0", "own", None), "a/y.py": ("Apache-2.0", "own", None),
                     "z/x.py": none, None: none, "top": none}
    assert licenses.scan_licenses(empty.selectExpr("lang as path", "text")).count() == 0


def test_extra_columns_keep_their_names_and_values(spark, scratch):
    names = ["notice", "_dir", "_text", "found", "_key1", "_group", "component", "_file", "_old", "_block", "n", "a.b", "p_toxic"]
    df = spark.createDataFrame([(i, sentence(30), 0, f"a/{i}", *names) for i in range(4)], ["doc_id", "text", "old", "path", *names])
    item = spark.createDataFrame([(1, sentence(30))], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(4)], "doc_id long, quality int, toxic int")
    results = [licenses.scan_licenses(df), substrings.remove_repeated_passages(df), packing.pack_documents(df), simhash.keep_one_of_each(df),
               simhash.near_duplicate_groups(df), contamination.drop_contaminated(df, item), personal_data.redact(df),
               toxicity.drop_toxic(df, labels, threshold=1.1), resharding.reshard(df, "old", [1.0] * 2, scratch + "/shards")]
    for i, result in enumerate(results):
        rows = result.collect()
        assert len(rows) == 4
        kept = [n for n in names if not (i == 4 and n == "component")]
        assert all([r[n] for n in kept] == kept for r in rows), result.columns
