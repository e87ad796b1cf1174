"""Pack tokenized documents into training sequences of limited size.

Documents longer than a sequence are cut into full-length pieces, with the rest in
the first piece.  Pieces are packed by vector best-fit decreasing: a sequence has
a capacity for tokens, for documents and for attention cost (the sum of squared
piece lengths), and a piece goes to the sequence it fits best under all three.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice
from struct import pack as pack_integers

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from billwatch.llm.rows import keeps_columns
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Pieces packed together in one task.  Each such group leaves about one sequence part empty.
GROUP_PIECES = 20_000
#: Different words whose ids a task remembers.
CACHE_WORDS = 500_000
#: Words of a text that are looked up, and new ones among them encoded, at a time.
STEP_WORDS = 1_000
#: Characters of new words that are encoded in one call, unless a single word has more.
STEP_CHARACTERS = 50_000
#: What the tokenizer takes for white space.
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Marks that the tokenizer never joins to a letter before them.
MARKS = ".,;:!?*&%$#|@)"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, remembered word by word.

    The tokenizer always cuts where white space follows another character, so a text
    is encoded as words with the white space before them.  New words are encoded
    together, which takes less than half the time of a call for each, and without
    the marks at their ends, so that a word is new only once.  A text is
    never encoded in one call, since that takes hundreds of bytes a token.
    """

    _other_white = re.compile(f"[{WHITE.translate({10: None, 32: None})}]")
    _words = re.compile(f"[{WHITE}]*+[^{WHITE}]++")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)  # bytes of text in each token
        self.sizes[list(sizes)] = list(sizes.values())
        self.words: dict[str, bytes] = {}  # after a space, unless they begin with white space
        self.marks: dict[str, bytes] = {}  # right after a letter

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack_integers(f"<{len(ids)}I", *ids)

    def learn(self, new: set[str]) -> None:
        if len(new) > 1 and sum(map(len, new)) > STEP_CHARACTERS:
            half = set(islice(new, len(new) // 2))
            self.learn(half)
            return self.learn(new - half)
        marked = {w: stem for w in new if (stem := w.rstrip(MARKS)) != w and stem[-1:].isalpha() and stem[-1] < "\u02b0"}
        stems = list(new.difference(marked).union(marked.values()).difference(self.words))
        texts = [w if w[0] in WHITE else " " + w for w in stems]
        whole = "".join(texts)
        [encoded] = self.tokenizer.encode_batch_fast([whole], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        sizes = list(map(len, texts if whole.isascii() else map(str.encode, texts)))
        ends = np.searchsorted(self.sizes[ids].cumsum(), np.cumsum(sizes)) + 1
        data, start = ids.tobytes(), 0
        for word, end in zip(stems, (4 * ends).tolist()):
            self.words[word] = data[start:end]
            start = end
        for word, stem in marked.items():
            marks = word[len(stem):]
            if marks not in self.marks:
                self.marks[marks] = self.encode(marks)
            self.words[word] = self.words[stem] + self.marks[marks]

    def __call__(self, text: str) -> bytes:
        if (text.endswith((" ", "\n")) or "  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or self._other_white.search(text)):
            body = text.rstrip(WHITE)
            first, *words = self._words.findall(body) or [""]
            last = self.encode(text[len(body):])
        else:  # single spaces and line breaks only
            first, *words = text.replace("\n", " \n").split(" ")
            last = b""
        ids = [self.encode(first)]
        for at in range(0, len(words), STEP_WORDS):
            some = words[at:at + STEP_WORDS]
            if len(self.words) + len(self.marks) >= CACHE_WORDS:
                self.words.clear()
                self.marks.clear()
            found = list(map(self.words.get, some))
            if None in found:
                self.learn({word for word, known in zip(some, found) if known is None})
                found = map(self.words.__getitem__, some)
            ids += found
        return b"".join(ids) + last


@cache
def encoder_of(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find its words."""
    return WordEncoder(path)


def cut_documents(df: DataFrame, tokenizer: str, text: str = "text", capacity: int = 2048, end_id: int = 0,
                  with_ids: bool = True) -> DataFrame:
    """Tokenize texts (null: empty), end each with ``end_id`` and cut those longer than ``capacity``.

    One row for each piece: the other input columns, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32`` and, if wanted, ``ids``.
    """
    added = ["piece", "start", "length", "ids_crc32", "ids"][:5 if with_ids else 4]
    rest = [c for c in df.columns if c != text and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, value in enumerate(batch.column(len(rest)).to_pylist()):
                whole = encoder(value or "") + end
                cuts = [0, *range((len(whole) // 4 - 1) % capacity + 1, len(whole) // 4 + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    ids.append(whole[4 * start:4 * stop])
            columns = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64())]
            if with_ids:
                columns.append(pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32())))
            taken = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*taken, *columns], names=[*rest, *added])

    given = df.select(*[f"`{c}`" for c in rest], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = given.drop("_text").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return given.mapInArrow(run, schema.add("ids", ArrayType(IntegerType())) if with_ids else schema)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float] = (1, 1, 1),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    ``capacities`` are tokens, documents and attention cost.  Among the sequences
    that can take a piece under all three, ``norm`` takes the one whose residual
    capacities, as weighted shares, have the least norm afterwards; ``dot`` the one
    whose residual has the least weighted dot product with the piece's demand.
    """
    room, scale = np.array(capacities, float), np.array(weights, float)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, used, names = np.empty((1024, 3)), 0, np.empty(1024, np.int64)
    opened = 0
    shortest = lengths.min() if len(lengths) else 0
    for at in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[at], 1, float(lengths[at]) ** 2])
        if (need > room).any():
            raise ValueError(f"a piece of {lengths[at]} tokens fits no sequence of {capacities}")
        after = (left[:used] - need)
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            share = after[fits] / room
            score = (share * share) @ scale if rule == "norm" else share @ (scale * need / room)
            best = fits[score.argmin()]
        else:
            if used == len(left):
                left, names = np.concatenate([left, np.empty_like(left)]), np.concatenate([names, np.empty_like(names)])
            best, left[used], names[used] = used, room, opened
            used, opened = used + 1, opened + 1
        sequence[at], offset[at] = names[best], room[0] - left[best, 0]
        left[best] -= need
        if left[best, 0] < shortest or left[best, 1] < 1:  # full: the last open sequence takes its place
            used -= 1
            left[best], names[best] = left[used], names[used]
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, max_documents: int | None = None, max_attention: float | None = None,
         weights: tuple[float, float, float] = (1, 1, 1), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Without limits of their own, documents and attention cost get the most a full
    sequence can have.  Rows are dealt into groups of about ``GROUP_PIECES`` by their
    place in the stored table, so that no group grows with the input, however
    many rows are alike.
    """
    limits = (capacity, max_documents or capacity, max_attention or float(capacity) ** 2)
    stored = materialize(pieces.sparkSession, pieces, "pieces")
    groups = stored.count() // GROUP_PIECES + 1
    names = stored.columns

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), limits, weights, rule)
        return group[names].assign(sequence_id=sequence + (int(group["_group"].iloc[0]) << 32), offset=offset)

    schema = stored.select("*").schema.add("sequence_id", "long").add("offset", "long")
    return stored.withColumn("_group", F.monotonically_increasing_id() % groups).groupBy("_group").applyInPandas(run, schema)


@keeps_columns(fixed=["text"])
def pack_documents(df: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Cut and pack the texts of ``df`` into sequences of 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_documents(df, path, with_ids=with_ids))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
