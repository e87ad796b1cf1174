"""Find and redact personal data, with DataFrame functions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Loose
patterns then propose further, overlapping spans.  Gradient-boosted trees learn
from format and context which of them are personal data.  They are taught by what
the strict patterns found, by the same phone numbers written without country code or
brackets, and by numbers that are surely something else: dates, amounts, plain
numbers, parts of longer words.  Local phone numbers and addresses with ``[at]`` are neither,
so only the trees decide on them.  A threshold for each kind is set on held-out documents.

Features are binned, so all proposals of a corpus fall into a few thousand
profiles at most.  The trees are fitted on profile counts over all documents, and
the accepted profiles are a short list that every task gets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds match the same spans as plain repeats, in linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:(?<![\w.%+-])|\G)[\w.%+-]++(?:@| ?[(\[](?i:at)[)\]] ?)[\w-]++(?:(?:\.| ?[(\[](?i:dot)[)\]] ?)[\w-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,:] ?[0-9]{1,3}+){3}(?![0-9])",
    "card": r"[0-9](?:[ ./-]?[0-9])++",
    "phone": r"[+(]?[0-9](?:[ ().-]{0,3}+[0-9])++",
}
#: What a text must hold for a pattern to find anything that counts.  Most texts hold none of it.
STRICT_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
LOOSE_SIGNS = {"email": r"@|(?i:at)[)\]]", "ip": "[0-9][.,:] ?[0-9]", "card": r"[0-9](?:[ ./-]?[0-9]){6}",
               "phone": r"[0-9](?:[ ().-]{0,3}[0-9]){6}"}
#: Numbers that are no phone numbers: plain ones, decimals, amounts, dates, spans of years and book numbers.
OTHER_NUMBERS = (r"^(?:[0-9]+(?:\.[0-9]+)?|[0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]{4}[.-][0-9]{1,2}[.-][0-9]{1,2}(?:[^0-9].*)?"
                 r"|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}(?:[^0-9].*)?|(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2}|97[89][ -].*)$")
FEATURES = ("digits", "separators", "brackets", "longest", "last", "before", "after")
#: Share of personal data among the accepted examples of held-out documents.
PRECISION = 0.9


def spans_of(text: Column, pattern: str, sign: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value, before, after), in code points.

    ``before`` and ``after`` are the characters next to a match, empty at the ends of the
    text and beside another match.  Matches for which ``keep`` fails are left out, but nothing else can match in their place.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def measure(gaps: Column) -> Column:
        return F.transform(gaps, lambda gap, i: F.struct(
            F.length(gap).alias("length"), F.substring(gap, -1, 1).alias("before"),
            F.substring(F.get(gaps, i + 1), 1, 1).alias("after")))

    # The one-element array lets the text be split once.  Its last piece has no match after it.
    gaps = F.transform(F.array(F.split(text, pattern, -1)), measure)[0]
    pairs = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        begin = (state["at"] + pair["gap"]["length"]).cast("int")
        end = (begin + F.coalesce(F.length(pair["value"]), F.lit(0))).cast("int")
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        pair["gap"]["before"].alias("before"), pair["gap"]["after"].alias("after"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNotNull() & keep(pair["value"]), F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(sign), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(none)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a short string of digits has a valid Luhn checksum."""
    def weigh(i: Column) -> Column:
        twice = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: (s + weigh(i)).cast("int")) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = digits_of(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))
    if kind == "card":
        return F.when((F.length(value) >= 16) & F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def with_strict_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``email``, ``ip``, ``card`` and ``phone``: arrays of the spans that :func:`spans_of` describes.

    A null text is taken as empty.  Matches that fail a kind's check are dropped.
    """
    out = df.withColumn("_text", F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    return out.withColumns({kind: spans_of(F.col("_text"), STRICT[kind], STRICT_SIGNS[kind], partial(_valid, kind)) for kind in KINDS})


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _around(char: Column) -> Column:
    """Class of a neighbouring character: none, space, letter, digit, quote or equals sign, other."""
    return (F.when(char == "", 0).when(char.rlike(r"\s"), 1).when(char.rlike(r"\p{L}"), 2)
            .when(char.rlike("[0-9]"), 3).when(char.rlike("[\"'=]"), 4).otherwise(5))


def _profile(kind: str, value: Column, before: Column, after: Column) -> Column:
    """The features of a span in one number, five bits each, below the number of its kind."""
    if kind == "email":
        value = F.regexp_replace(F.regexp_replace(value, r" ?[(\[](?i:at)[)\]] ?", "@"), r" ?[(\[](?i:dot)[)\]] ?", ".")
        last = F.length(F.regexp_extract(value, r"(\p{L}*)$", 1))
    else:
        last = F.length(F.regexp_extract(value, "([0-9]*)$", 1))
    features = [
        F.least(F.length(digits_of(value)), F.lit(20)),
        F.least(F.length(F.regexp_replace(value, "[^ .,:/-]", "")), F.lit(5)),
        F.when(value.rlike(r"[()\[\]]"), 1).otherwise(0),
        F.least(F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)), F.lit(17)),
        F.least(last, F.lit(17)), _around(before), _around(after)]
    profile = F.lit(KINDS.index(kind)).cast("long")
    for f in features:
        profile = profile * 32 + f
    return profile.cast("long")


def _surely_other(kind: str, span: Column) -> Column:
    """Whether a span that no strict pattern found cannot be personal data of its kind."""
    value = span["value"]
    digits = digits_of(value)
    if kind == "email":
        return ~value.rlike(r"\p{L}$")
    if kind == "phone":
        return (_around(span["before"]).isin(2, 3) | _around(span["after"]).isin(2, 3) | ~F.length(digits).between(7, 15)
                | value.rlike(OTHER_NUMBERS))
    if kind == "card":
        return F.when(value.rlike("[^0-9]") & F.length(digits).between(13, 19), ~passes_luhn(digits)).otherwise(True)
    return F.lit(True)


def _rewritten() -> Column:
    """Examples made from strict finds: (profile, label) of the same data written in another way."""
    def example(kind: str, span: Column, value: Column, label: int) -> Column:
        return F.struct(_profile(kind, value, span["before"], span["after"]).alias("profile"), F.lit(label).alias("label"))

    def phones(s: Column) -> Column:
        local = F.regexp_replace(s["value"], r"^\+[0-9]{1,3}[ .-]*", "")
        digits = digits_of(s["value"])
        known = F.array(example("phone", s, local, 1), example("phone", s, F.regexp_replace(F.regexp_replace(
            local, "^[(]", ""), "[ ().-]+", "-"), 1))
        other = F.array(example("phone", s, digits, 0), example("phone", s, F.regexp_replace(
            digits, "([0-9])(?=(?:[0-9]{3})+$)", "$1 "), 0))
        written = (F.length(digits_of(local)) >= 7) & ~local.rlike(OTHER_NUMBERS)
        return F.when(written, F.concat(known, other)).otherwise(other)

    def addresses(s: Column) -> Column:
        return F.array(example("email", s, F.regexp_replace(s["value"], r"[^.]*$", "50"), 0))

    return F.concat(F.flatten(F.transform("phone", phones)), F.flatten(F.transform("email", addresses)))


def with_proposals(df: DataFrame) -> DataFrame:
    """Add ``proposals``, (kind, start, end, profile, label) of each loose match, and rewritten ``examples``.

    The label is 1 for what a strict pattern found, 0 for what is surely something else
    and null for what the trees decide.  Card and phone numbers need 7 digits to be proposed.
    """
    text = F.col("_text")

    def proposed(kind: str) -> Column:
        def describe(s: Column) -> Column:
            label = F.when(_overlaps(s, F.col(kind)), 1).when(_surely_other(kind, s), 0)
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            _profile(kind, s["value"], s["before"], s["after"]).alias("profile"), label.alias("label"))

        def enough(value: Column) -> Column:
            return F.lit(True) if kind in ("email", "ip") else (F.length(value) >= 7) & (F.length(digits_of(value)) >= 7)

        return F.transform(spans_of(text, LOOSE[kind], LOOSE_SIGNS[kind], enough), describe)

    return df.withColumns({"proposals": F.concat(*[proposed(k) for k in KINDS]), "examples": _rewritten()})


def accepted_profiles(proposed: DataFrame) -> list[int]:
    """Fit the trees on profile counts and return the profiles above their kind's threshold.

    Half of the documents train, the other half sets the thresholds.  Without both
    positive and negative examples there is nothing to learn and nothing is accepted.
    """
    spark = proposed.sparkSession
    found = F.transform("proposals", lambda p: F.struct(p["profile"].alias("profile"), p["label"].alias("label")))
    counts = materialize(spark, proposed.where(F.size("proposals") > 0).select(
        F.col("_held").alias("held"), F.explode(F.concat(found, "examples")).alias("p")).groupBy("held", "p.profile", "p.label").agg(
        F.count("*").cast("double").alias("n")), "profiles")
    features = counts.select("held", "profile", F.col("label").cast("double").alias("label"), "n", *[
        F.expr(f"cast(shiftright(profile, {5 * (len(FEATURES) - 1 - i)}) & 31 as double)").alias(name)
        for i, name in enumerate(FEATURES)], F.expr(f"cast(shiftright(profile, {5 * len(FEATURES)}) as double)").alias("kind"))
    rows = VectorAssembler(inputCols=["kind", *FEATURES], outputCol="features").transform(features)
    training = rows.where("held = 0 and label is not null").coalesce(1).cache()
    if training.select("label").distinct().count() < 2:
        return []
    model = GBTClassifier(weightCol="n", maxIter=10, maxDepth=4, seed=7).fit(training)
    training.unpersist()
    scored = materialize(spark, model.transform(rows).select(
        "held", "profile", "kind", "label", "n", F.round(vector_to_array("probability")[1], 6).alias("score")), "scores")
    # Of each kind, the lowest score from which on the held-out examples are precise enough.
    down = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    limits = scored.where("held = 1 and label is not null").select("kind", "score", (
        F.sum(F.col("n") * F.col("label")).over(down) / F.sum("n").over(down)).alias("precision")).where(
        F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score").alias("limit"))
    return sorted(r[0] for r in scored.where("label is null").join(limits, "kind").where(
        "score >= limit and score >= 0.5").select("profile").distinct().collect())


def find_personal_data(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the strict spans of each kind and ``added``: accepted proposals that overlap none of them.

    Of overlapping proposals the first in the order of ``KINDS``, then of the text, is kept.
    Columns of these names are replaced.  The texts are searched once and the spans written
    beside them, or without them if ``keep_text`` is false.
    """
    proposed = with_proposals(with_strict_spans(df, text)).withColumn("_held", F.pmod(F.xxhash64("_text"), F.lit(2)))
    proposed = materialize(df.sparkSession, proposed.drop("_text", *([] if keep_text else [text])), "personal_data")
    accepted = accepted_profiles(proposed)
    kind = "array<struct<kind:string,start:int,end:int>>"
    if not accepted:
        return proposed.withColumn("added", F.array().cast(kind)).drop("proposals", "examples", "_held")
    new = F.filter("proposals", lambda p: p["label"].isNull() & p["profile"].isin(accepted) & ~_overlaps(
        p, F.concat(*[F.col(k) for k in KINDS])))
    apart = F.aggregate(new, F.array().cast(kind), lambda kept, p: F.when(_overlaps(p, kept), kept).otherwise(
        F.concat(kept, F.array(F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))))))
    return proposed.withColumn("added", apart).drop("proposals", "examples", "_held")


def _named(spans: Column, kind: str) -> Column:
    """Spans with their kind and its rank, so that they sort by kind and then by start."""
    return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def all_spans() -> Column:
    """Every span of a row, strict and added, by kind and then start."""
    def added(kind: str) -> Column:
        return _named(F.filter("added", lambda s: s["kind"] == kind), kind)

    return F.array_sort(F.concat(*[x for k in KINDS for x in (_named(F.col(k), k), added(k))]))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind in square brackets; null texts stay null."""
    # Numbered names cannot clash with those of the span columns.
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    found = find_personal_data(df.toDF(*names.values()), names[text])
    spans = F.array_sort(F.transform(all_spans(), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    body = F.col(names[text]).cast("string")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, state, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(s["end"].alias("at"), F.concat(
            a["out"], F.substring(body, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))),
        lambda a: F.concat(a["out"], F.substring(body, a["at"] + 1, F.length(body))))
    return found.withColumn(names[text], F.when(F.size(spans) > 0, done).otherwise(F.col(names[text]))).select(
        *[F.col(number).alias(c) for c, number in names.items()])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"), keep_text=False)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.concat(*[_named(F.col(k), k) for k in KINDS])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(strict), 256).alias("base_sha256"), joined(all_spans()).alias("spans"))
