"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting.  The texts lie in shards that
are scanned in turn, over and over.  Words are counted from the first scan on;
a longer phrase joins in as soon as both phrases that it consists of, all but its
last word and all but its first, have been seen often enough, and it stays for
one full cycle.  A single scan may have seen a phrase often enough; what all scans
have seen is added up once for each length, when its phrases have gone through
their cycle.  So phrases of all lengths are counted in the same scans, and
those that cannot be frequent are hardly ever counted at all.

What has been seen often enough is known to all tasks by two tables of fixed
size, with a slot for every hash of a phrase.  Phrases that share a slot may be
counted without need, but never missed or counted for less than a cycle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import map_arrow, saved
from tidepool.session import scratch_path

LONGEST = 3  # words in a phrase
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)  # phrases reach over none of these, nor over a full stop
SLOTS = 1 << 22  # the two tables take a byte for each, at any size of the corpus
NEVER = 255
SCAN_BYTES = 8_000_000  # of text, whose phrases a task counts at a time
MOST_WORDS = 1 << 21  # that a task tells apart before it starts afresh
COUNTS = "lang string, size int, phrase string, n long"


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\t" + word)


def slots(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Slots of words, or of pairs of words, from the words' hashes."""
    mixed = first if second is None else (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(40)) % np.uint64(SLOTS)


class Vocabulary:
    """Numbers of one language's words; 0 is the break between phrases."""

    def __init__(self, lang: str, levels: np.ndarray) -> None:
        self.lang, self.levels = lang, levels
        self.index: dict[bytes, int] = defaultdict(count().__next__)
        self.index[b"."]
        self.hashes, self.since, self.words = np.zeros(1, np.uint64), np.full(1, NEVER, np.uint8), [b"."]

    def read(self, text: bytes) -> np.ndarray:
        words = text.split()
        seen = len(self.index)
        codes = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        new = list(islice(self.index, seen, None))
        hashes = np.array([word_hash(self.lang, w) for w in new], np.uint64)
        self.words += new
        self.hashes, self.since = np.append(self.hashes, hashes), np.append(self.since, self.levels[0][slots(hashes)])
        return codes


def due(since: np.ndarray, scan: int, shards: int) -> np.ndarray:
    """Is a phrase counted in this scan, if its parts have been frequent since then?"""
    return (since != NEVER) & (since < scan) & (scan <= since.astype(np.int32) + shards)


def count_phrases(codes: np.ndarray, known: Vocabulary, scan: int, shards: int) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Length, phrases and numbers of those that are due in this scan."""
    if scan < shards:
        n = np.bincount(codes)
        held = np.flatnonzero(n[1:]) + 1
        yield 1, [known.words[i] for i in held], n[held]
    a, b = codes[:-1], codes[1:]
    inner = (a > 0) & (b > 0)
    both = np.maximum(known.since[a], known.since[b])
    pairs, n = np.unique((a << 21 | b)[inner & due(both, scan, shards)], return_counts=True)
    yield 2, [known.words[p >> 21] + b" " + known.words[p & 0x1FFFFF] for p in pairs.tolist()], n
    pair_since = np.full(len(a), NEVER, np.uint8)
    pair_since[inner] = known.levels[1][slots(known.hashes[a[inner]], known.hashes[b[inner]])]
    held = np.flatnonzero(due(np.maximum(pair_since[:-1], pair_since[1:]), scan, shards))
    triples, n = np.unique(codes[held] << 42 | codes[held + 1] << 21 | codes[held + 2], return_counts=True)
    yield 3, [b" ".join((known.words[t >> 42], known.words[t >> 21 & 0x1FFFFF], known.words[t & 0x1FFFFF])) for t in triples.tolist()], n


def scan_shard(texts: DataFrame, levels: np.ndarray, scan: int, shards: int) -> DataFrame:
    """Counts of the phrases due in this scan, in the texts of its shard."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Vocabulary] = {}
        waiting: dict[str, list[bytes]] = defaultdict(list)
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, held in waiting.items():
                if lang not in known or len(known[lang].words) > MOST_WORDS // 2:
                    known[lang] = Vocabulary(lang, shared.value)
                codes = known[lang].read(b" . ".join([b"", *held, b""]))
                for length, phrases, n in count_phrases(codes, known[lang], scan, shards):
                    if phrases:
                        columns = [pa.array([lang] * len(n)), pa.array(np.full(len(n), length, np.int32)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))]
                        yield from pa.table(columns, ["lang", "size", "phrase", "n"]).to_batches(max_chunksize=100_000)
            waiting.clear()

        for batch in source:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("words")):
                plain = text.as_buffer().to_pybytes().lower()  # of bytes: A to Z only
                waiting[lang].append(plain.translate(BREAKS).replace(b".", b" . "))
                size += len(waiting[lang][-1])
                if size > SCAN_BYTES:
                    yield from counted()
                    size = 0
        yield from counted()

    found = map_arrow(texts.where(F.col("shard") == scan % shards).select("lang", "words"), read, COUNTS)
    found = saved(found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")), "phrase-counts")
    shared.destroy()  # its copies would otherwise stay on every machine's disk
    return found


def mark_frequent(frequent: DataFrame, levels: np.ndarray, scan: int) -> None:
    """Enter the scan after which words and pairs have become frequent."""

    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes = batch.column("size").to_numpy()
            hashes = [[word_hash(lang, w.encode()) for w in p.split(" ")] for lang, p in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            found = np.zeros(len(sizes), np.int64)
            for size in (1, 2):
                held = sizes == size
                parts = np.array([h for h in hashes if len(h) == size], np.uint64).reshape(-1, size)
                found[held] = slots(*parts.T)
            yield pa.RecordBatch.from_arrays([batch.column("size"), pa.array(found)], ["size", "slot"])

    marked = map_arrow(frequent.select("lang", "size", "phrase"), find, "size int, slot long")
    # One bit for each slot: the driver gets at most SLOTS / 8 bytes for each size.
    bits = F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")
    for r in marked.groupBy("size", F.shiftright("slot", 15).alias("part")).agg(bits).collect():
        part = levels[r.size - 1][r.part << 15 : (r.part + 1) << 15]
        part[(np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")[: len(part)] == 1) & (part == NEVER)] = scan


def counts(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, shards: int = 4) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of all phrases of up to three
    words found at least ``least`` times, and of all single words."""
    texts = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("words"), (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    path = scratch_path(documents.sparkSession, "shards")
    texts.where("words is not null").write.mode("overwrite").partitionBy("shard").parquet(path)
    texts = documents.sparkSession.read.schema("lang string, words string, shard int").parquet(path)
    levels = np.full((2, SLOTS), NEVER, np.uint8)
    found, totals, scan = [], [], 0
    ends = shards - 1  # the scan that ends the last cycle of phrases of the length to be added up next
    while len(totals) < LONGEST:
        found.append(scan_shard(texts, levels, scan, shards))
        mark_frequent(found[-1].where((F.col("size") < LONGEST) & (F.col("n") >= least)), levels, scan)
        while len(totals) < LONGEST and scan >= ends:
            size = len(totals) + 1
            total = summed([f.where(F.col("size") == size) for f in found])
            totals.append(saved(total if size == 1 else total.where(F.col("n") >= least), "phrase-totals"))
            if size < LONGEST:
                mark_frequent(totals[-1].where(F.col("n") >= least), levels, scan)
                ends = last_level(levels[size - 1]) + shards
        scan += 1
    return reduce(DataFrame.union, totals)


def last_level(levels: np.ndarray) -> int:
    """The last scan that has let longer phrases in."""
    marked = levels[levels != NEVER]
    return int(marked.max()) if len(marked) else -NEVER


def summed(tables: list[DataFrame]) -> DataFrame:
    """The numbers of several scans added up."""
    return reduce(DataFrame.union, tables).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, cover: int = 50, shards: int = 4) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, with their ``rank``.

    ``a`` is how often a phrase occurs; cut in two, its parts occur ``l`` and
    ``r`` times.  The score is a million times ``a * a / (l * r)``, rounded down,
    at the cut where it is lowest, the first of equals.  A phrase is left out if a
    longer one that holds it occurs at least ``cover`` percent as often.  ``n`` is
    the language's number of words.  Equal scores rank by ``a``, then by the
    phrase's bytes.  Null texts have no words; texts without a language count as
    ``und``; repeated rows count each; other columns play no part.
    """
    return rank(counts(documents, text=text, lang=lang, least=least, shards=shards), least, top, cover)


def rank(found: DataFrame, least: int, top: int, cover: int) -> DataFrame:
    """Score and rank counted phrases as :func:`collocations` states."""
    words = F.split("phrase", " ")
    frequent = found.where(F.col("n") >= least)
    longer = frequent.where(F.col("size") == LONGEST).select("lang", "n", F.explode(F.array(F.slice(words, 1, 2), F.slice(words, 2, 2))).alias("part"))
    longer = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longest_n"))
    kept = frequent.where("size > 1").join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest_n") < cover * F.col("n"), F.lit(True)))
    cut = kept.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    for part, n in (("first", "l"), ("rest", "r")):
        cut = cut.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    exact = {name: f"cast({name} as decimal(15, 0))" for name in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})").cast("long")
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # A language may hold most phrases: the best are first sought in parts of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    for window in (part, order):
        ranked = ranked.withColumn("rank", F.row_number().over(window).cast("long")).where(F.col("rank") <= top)
    sizes = found.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
