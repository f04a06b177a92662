"""Language-model scores of texts from a hidden Markov model.

The states emit classes of words, and a class emits its words by their counts.
Frequent words are classes of their own; all others are classed by their
endings.  Counts come from the whole training corpus.  Baum-Welch estimates the
states: each partition returns its expected counts, Spark adds them up.  A
text's score is the exact likelihood that the scaled forward recursion gives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.chains import Chains, spans
from tidepool.llm.common import batches, map_arrow, saved

TOKEN = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = 0  # the class of the token that ends every text
ENDINGS = 511  # classes 1 to ENDINGS: words by their last three bytes
OWN = 2048  # most frequent words with a class of their own
KNOWN = 65_536  # most frequent words whose counts every task holds
AT_ONCE = 2_000_000


@dataclass
class MarkovModel:
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (classes, states)


def words_of(text: bytes | None) -> list[bytes]:
    return TOKEN.findall(text.translate(LOWER)) if text else []


def word_key(word: bytes) -> int:
    """A signed 64-bit hash, by which words are counted and joined."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending(word: bytes) -> int:
    return 1 + xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its key), ``ending`` and ``n`` over one column of binary texts."""

    def tally(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[bytes, int] = defaultdict(count().__next__)
        total = np.zeros(0, np.int64)
        schema = pa.schema([("word", pa.int64()), ("ending", pa.int32()), ("n", pa.int64())])

        def told() -> Iterator[pa.RecordBatch]:
            yield from batches({"word": list(map(word_key, index)), "ending": list(map(ending, index)), "n": total}, schema)

        for batch in source:
            codes = [np.array(list(map(index.__getitem__, words_of(t))), np.int64) for t in batch.column(0).to_pylist()]
            more = np.bincount(np.concatenate(codes), minlength=len(index)) if codes else np.zeros(len(index), np.int64)
            more[: len(total)] += total
            total = more
            if len(index) > 1_000_000:  # bounded memory; Spark adds the parts up
                yield from told()
                index.clear()
                index.default_factory = count().__next__
                total = np.zeros(0, np.int64)
        if index:
            yield from told()

    return map_arrow(texts, tally, "word long, ending int, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def most_frequent(vocabulary: DataFrame, most: int) -> list[tuple[int, int]]:
    """(key, count) of at most ``most`` words: all from some count upwards,
    found from how many words there are of each size of count."""
    sizes = vocabulary.groupBy(F.floor(F.log2("n") * 16).alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    held, least = 0, None
    for size in sizes:
        held += size.words
        if held > most:
            break
        least = size.least
    if least is None:
        return []
    found = vocabulary.where(F.col("n") >= least).select("word", "n").collect()
    return sorted(map(tuple, found), key=lambda x: (-x[1], x[0]))


def estimate(encoded: DataFrame, model: MarkovModel) -> MarkovModel:
    """One round of Baum-Welch over all rows of ``encoded`` (binary class codes)."""
    classes, states = model.emit.shape

    def expect(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit = (x.astype(np.float32) for x in (model.start, model.move, model.emit))
        seen = np.zeros((1 + states + classes, states))
        for batch in source:
            texts = [np.frombuffer(b, "<u2") for b in batch.column(0).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            for a, b in spans(sizes, AT_ONCE):
                chains = Chains(np.concatenate(texts[a:b]), sizes[a:b])
                _, shares, moves, starts = chains.posteriors(start, move, emit)
                seen[0] += starts
                seen[1 : 1 + states] += moves
                for k in range(states):
                    seen[1 + states :, k] += np.bincount(chains.codes, shares[:, k], classes)
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(seen.ravel()[place])], ["place", "n"])

    sums = map_arrow(encoded, expect, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros((1 + states + classes) * states)
    seen[[r[0] for r in sums]] = [r[1] for r in sums]
    seen = seen.reshape(-1, states)
    start, move, emit = seen[0] + 0.01, seen[1 : 1 + states] + 0.01, seen[1 + states :] + 0.01
    return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score(documents: DataFrame, learns: Column, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",), states: int = 8, warm: int = 8, rounds: int = 2, seed: int = 0) -> DataFrame:
    """Learn from the rows where ``learns`` holds, and score all rows.

    A text is its words (runs without ASCII white space, A-Z in lower case) and
    one end; null counts as empty.  Returns ``keep``, ``learned`` (did the row
    take part), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts)
    and ``score`` (log10 probability by the Markov model).  ``warm`` rounds on
    a fiftieth of the corpus part the states before ``rounds`` rounds over all
    of it.  Without a training row every word is unknown.
    """
    rows = documents.select(*keep, F.coalesce(learns, F.lit(False)).alias("learned"), F.coalesce(text, F.lit("")).cast("binary").alias("__text"))
    vocabulary = saved(count_words(rows.where("learned").select("__text")), "vocabulary")
    texts = rows.where("learned").count()
    frequent = most_frequent(vocabulary, KNOWN)
    own = {word: 1 + ENDINGS + i for i, (word, _) in enumerate(frequent[:OWN])}
    known = dict(frequent)
    distinct, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (texts > 0), total + texts
    # Tokens and distinct words of each class of endings, its own words apart.
    sizes = np.zeros(1 + ENDINGS)
    own_rows = documents.sparkSession.createDataFrame([(w,) for w in own], "word long")
    for r in vocabulary.join(F.broadcast(own_rows), "word", "left_anti").groupBy("ending").agg(F.sum("n") + F.count("*")).collect():
        sizes[r[0]] = r[1]
    unit = np.log10(sizes + 1)
    unit[END] = 0

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Class codes; sums over words whose counts are at hand; the others."""
        for batch in source:
            index: dict[bytes, int] = defaultdict(count().__next__)
            codes = [np.array(list(map(index.__getitem__, words_of(t))), np.int64) for t in batch.column(batch.num_columns - 1).to_pylist()]
            keys = np.fromiter(map(word_key, index), np.int64, len(index))
            counts = np.array([known.get(k, 0) for k in keys.tolist()], np.int64)
            kind = np.array([own.get(k) or ending(w) for k, w in zip(keys.tolist(), index)], np.uint16)
            logs = np.log10(counts + 1.0)
            in_class = np.where(kind > ENDINGS, 0.0, logs - unit[np.minimum(kind, ENDINGS)])
            out = []
            for c in codes:
                rare = keys[c[counts[c] == 0]]
                out.append((np.append(kind[c], np.uint16(END)).astype("<u2").tobytes(), len(c) + 1, int((counts[c] > 0).sum()), float(logs[c].sum()), float(in_class[c].sum()), rare))
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())
            columns = [pa.array(x, k) for x, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "classes", "n_tokens", "held", "logs", "in_class", "rare"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    encoded = map_arrow(rows, encode, f"{types}, classes binary, n_tokens long, held long, logs double, in_class double, rare array<long>")
    encoded = saved(encoded.withColumn("__row", F.monotonically_increasing_id()), "encoded")

    # The remaining words find their counts by a join; none of them is frequent.
    rare = encoded.select("__row", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word")
    rare = rare.groupBy("__row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))

    rng = np.random.default_rng(seed)
    classes = 1 + ENDINGS + len(own)
    emit = rng.dirichlet(np.ones(classes), states).T if texts else np.full((classes, states), 1 / classes)
    model = MarkovModel(np.full(states, 1 / states), (np.eye(states) * 9 + 1 / states) / 10, emit)
    learned = encoded.where("learned")
    if texts:
        sample = saved(learned.where(F.pmod(F.xxhash64("__row"), F.lit(50)) == 0).select("classes").coalesce(8), "warm-up")
        for _ in range(warm):
            model = estimate(sample, model)
        for _ in range(rounds):
            model = estimate(learned.select("classes"), model)

    def forward(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [np.frombuffer(b, "<u2") for b in batch.column(batch.num_columns - 1).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            logs = [Chains(np.concatenate(texts[a:b]), sizes[a:b]).forward(model.start, model.move, model.emit)[0] for a, b in spans(sizes, AT_ONCE)] if texts else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(logs) / np.log(10) if logs else [], pa.float64())], [*batch.schema.names[:-1], "states"])

    scored = map_arrow(encoded.drop("rare").select(*[c for c in encoded.columns if c not in ("rare", "classes")], "classes"), forward, f"{types}, n_tokens long, held long, logs double, in_class double, __row long, states double")
    whole = scored.join(rare, "__row", "left").na.fill(0, ["rare_known", "rare_logs"])
    end_known = int(texts > 0)
    return whole.select(
        *keep,
        "learned",
        "n_tokens",
        (F.col("held") + F.col("rare_known") + end_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + float(np.log10(texts + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("states") + F.col("in_class") + F.col("rare_logs")).alias("score"),
    )
