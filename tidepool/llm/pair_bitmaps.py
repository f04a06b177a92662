"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers encode every text, and wherever a token of each ends at the same
byte, the two are linked.  For every linked pair of ids an inverted list keeps
the documents that hold it, as bitmaps over blocks of documents: plane ``k`` has
the documents whose number of such links has bit ``k`` set.  Cardinalities then
give each pair's links and documents, and the bitmaps lead its score back to the
documents, so that no list of single links is ever shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.common import map_arrow, saved, slices
from tidepool.llm.token_counts import FIELDS, SPACE
from tidepool.llm.tokens import byte_symbols

BLOCK = 4096  # documents whose places one bitmap covers
BLOCK_BYTES = 4_000_000  # of text, beyond which a block ends earlier
DENSE = BLOCK // 16  # from so many documents on, a bit for each place is shorter than a list
MOST_CHARACTERS = 4_000_000  # of fields that a worker remembers before it starts afresh
LONG_FIELD = 10_000  # characters
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARK = "▁"  # stands for a space in sentencepiece vocabularies
POSTINGS = "a int, b int, block long, plane int, n int, fresh int, bitmap binary"


class FieldPairs:
    """Both encodings of the distinct fields of texts, aligned.

    A field is white space and what follows it up to the next white space, so
    that no token of either vocabulary reaches over its edge.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in self.first.get_vocab(False).items()}
        self.first_sizes = np.array([len(t) for t, _ in sorted(ranks.items(), key=lambda item: item[1])])
        # The same ids several times faster, but not for very long white space.
        self.words = Encoding("words", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        inside = set("".join(p.lstrip(MARK) if p.startswith(MARK) else p[1:] for p in pieces))
        if MARK in inside or any("\n" in p for p in pieces if len(p) > 1):
            raise ValueError("a piece of the vocabulary reaches over a space or a line break")
        # White space that pieces do hold, such as carriage returns, begins no field.
        self.held = "".join(c for c in sorted(inside) if re.match(f"[{SPACE}]", c))
        self.cuts = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])" + (f"(?![{self.held}])" if self.held else ""))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.second_sizes = np.array([len(p) for p in self.second_bytes])
        self.guard = len(self.second.encode("\n"))
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)  # numbers fields as they come
        self.groups: list[str | None] = []  # of each field; None where the encodings miss its text
        self.numbers = np.empty((0, 3), np.int64)  # tokens of both kinds, and links
        self.pairs = np.empty(0, np.int64)
        self.characters = 0

    def fields(self, text: str) -> list[str]:
        if not text or any(c in text for c in self.held):
            return self.cuts.split(text) if text else []
        return FIELDS.findall(text)

    def encode(self, fields: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both kinds; those of the second are empty where they miss the text."""
        first = [self.words.encode_ordinary(f) if len(f) < LONG_FIELD else self.first.encode(f, add_special_tokens=False).ids for f in fields]
        # The guard keeps the encoder's own leading space apart from the field.
        second = [ids[self.guard :] for ids in self.second.encode(["\n" + f for f in fields], num_threads=1)]
        size = self.second_bytes.__getitem__
        if b"".join([size(i) for ids in second for i in ids]) != "".join(fields).encode():
            second = [ids if b"".join(map(size, ids)) == f.encode() else [] for f, ids in zip(fields, second)]
        return first, second

    def align(self, fields: list[str]) -> None:
        """Enter new fields, with the groups of tokens that cover the same bytes
        and the pairs that end them."""
        first, second = self.encode(fields)
        first = [a if b else [] for a, b in zip(first, second)]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (first, second))
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        tokens = np.array([list(map(len, first)), list(map(len, second))]).T.reshape(-1, 2)
        upto = np.searchsorted(last_a, np.cumsum(tokens[:, 0]))
        links = np.diff(upto, prepend=0)
        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        groups = [f"{x}|{y}" for x, y in zip(a[last_a].tolist(), b[last_b].tolist())]
        for g in np.flatnonzero(~single).tolist():
            i, j = (last_a[g - 1] + 1, last_b[g - 1] + 1) if g else (0, 0)
            groups[g] = f"{','.join(map(str, a[i : last_a[g] + 1].tolist()))}|{','.join(map(str, b[j : last_b[g] + 1].tolist()))}"
        starts = (upto - links).tolist()
        self.groups += [";".join(groups[s:e]) or None for s, e in zip(starts, upto.tolist())]
        self.numbers = np.concatenate([self.numbers, np.column_stack([tokens, links])])
        self.pairs = np.append(self.pairs, a[last_a] << 32 | b[last_b])

    def read(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of the fields of each text; fields not met before are encoded."""
        if self.characters > MOST_CHARACTERS:
            self.forget()
        seen = len(self.index)
        codes = [np.fromiter(map(self.index.__getitem__, self.fields(t)), np.int64) for t in texts]
        new = list(islice(self.index, seen, None))
        if new:
            self.align(new)
            self.characters += sum(map(len, new))
        return codes


@cache
def field_pairs(byte_path: str, piece_path: str) -> FieldPairs:
    return FieldPairs(byte_path, piece_path)


def postings(pairs: np.ndarray, places: np.ndarray, block: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of one block's links: parallel arrays of pairs and of the places
    of their documents.  ``n`` is a bitmap's cardinality, and ``fresh`` how many
    of its documents the pair's lower planes lack, so that ``fresh`` adds up to
    the cardinality of all planes OR-ed together."""
    distinct, code = np.unique(pairs, return_inverse=True)
    entries, times = np.unique(code * BLOCK + places, return_counts=True)
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = times >> plane & 1 == 1
        code, place = np.divmod(entries[held], BLOCK)
        fresh = times[held] & ((1 << plane) - 1) == 0
        starts = np.flatnonzero(np.diff(code, prepend=-1))
        sizes = np.diff(starts, append=len(code))
        fresh = np.add.reduceat(fresh.astype(np.int32), starts)
        dense = sizes >= DENSE
        bitmaps = [np.packbits(np.bincount(place[s : s + n], minlength=BLOCK).astype(bool)).tobytes() for s, n in zip(starts[dense], sizes[dense])]
        lists = place[np.repeat(~dense, sizes)].astype("<u2").tobytes()
        offsets = np.append(0, np.cumsum(sizes[~dense] * 2)).astype(np.int32)
        sparse = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(lists)])
        for chosen, column in ((~dense, sparse), (dense, pa.array(bitmaps, pa.binary()))):
            pair, size = distinct[code[starts[chosen]]], int(chosen.sum())
            fixed = {"block": pa.array(np.full(size, block)), "plane": pa.array(np.full(size, plane, np.int32))}
            yield {"a": pa.array((pair >> 32).astype(np.int32)), "b": pa.array((pair & 0xFFFFFFFF).astype(np.int32)), **fixed, "n": pa.array(sizes[chosen].astype(np.int32)), "fresh": pa.array(fresh[chosen]), "bitmap": column}


def places_of(bitmap: bytes) -> np.ndarray:
    """The places that a bitmap holds."""
    if len(bitmap) == BLOCK // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, "<u2")


def align(documents: DataFrame, byte_path: str, piece_path: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """Documents and postings.

    Documents: ``kept`` (a struct of ``keep``), a unique ``row``, the numbers of
    tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of ``n_links``, and
    ``groups_sha256``, the digest of all groups.  Texts that are null or empty,
    or that an encoding doesn't give back byte for byte, have no tokens and an
    empty digest.  Repeated rows count each; other columns play no part.
    """
    rows = documents.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("__text"))
    schema = StructType().add("kept", rows.schema["kept"].dataType).add("row", "long")
    for name in ("n_a", "n_b", "n_groups"):
        schema = schema.add(name, "long")
    schema = StructType([*schema.add("groups_sha256", "string").fields, *documents.sparkSession.createDataFrame([], POSTINGS).schema.fields])

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = field_pairs(byte_path, piece_path)
        target = None
        for batch in (b for whole in source for b in slices(whole, "__text", BLOCK, BLOCK_BYTES)):
            if target is None:
                kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
                target = pa.schema([batch.schema.field("kept"), *(pa.field(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields[1:])])
            texts = batch.column("__text").to_pylist()
            codes = both.read([" " + t if t else "" for t in texts])
            numbers, digests = np.zeros((len(texts), 3), np.int64), [""] * len(texts)
            for i, code in enumerate(codes):
                groups = [both.groups[c] for c in code.tolist()]
                if groups and None not in groups:
                    numbers[i], digests[i] = both.numbers[code].sum(axis=0), hashlib.sha256(";".join(groups).encode()).hexdigest()
                else:
                    codes[i] = code[:0]
            found = {"kept": batch.column("kept"), "row": batch.column("row"), "groups_sha256": pa.array(digests, pa.string())}
            yield filled(found | {name: pa.array(numbers[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups"))}, target)
            fields, links = np.concatenate(codes), both.numbers[:, 2]
            n, begins = links[fields], np.cumsum(links) - links
            place = np.repeat(begins[fields] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            owner = np.repeat(np.repeat(np.arange(len(codes)), list(map(len, codes))), n)
            for part in postings(both.pairs[place], owner, batch.column("row")[0].as_py()):
                yield filled(part, target)

    found = saved(map_arrow(rows, read, schema), "alignments")
    return found.where("row is not null").select("kept", "row", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256"), found.where("block is not null").select("a", "b", "block", "plane", "n", "fresh", "bitmap")


def filled(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """A batch with nulls in the columns not given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def pair_counts(found: DataFrame) -> DataFrame:
    """``links`` and ``documents`` of every pair ``a``, ``b``.  Blocks hold
    different documents, so the cardinalities of a pair's bitmaps add up."""
    return found.groupBy("a", "b").agg(F.sum(F.col("n") * F.expr("shiftleft(1L, plane)")).alias("links"), F.sum("fresh").alias("documents"))


def document_scores(found: DataFrame, counts: DataFrame) -> DataFrame:
    """For every ``row`` with links: ``n_best``, its links whose pair is the most
    linked one of its ``b``, and ``count_sum``, the links that the corpus has for
    the pairs of all its links."""
    best = counts.groupBy("b").agg(F.max("links").alias("most"))
    ranked = counts.join(best, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))
    scored = found.select("a", "b", "block", "plane", "bitmap").join(ranked, ["a", "b"]).select("block", "plane", "links", "best", "bitmap")

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros((3, BLOCK), np.int64)

        def done() -> pa.RecordBatch:
            held = np.flatnonzero(sums[2])
            return pa.RecordBatch.from_arrays([pa.array(held + block), pa.array(sums[0, held]), pa.array(sums[1, held])], ["row", "n_best", "count_sum"])

        for batch in source:
            for at, plane, links, best, bitmap in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    if block is not None:
                        yield done()
                    block, sums = at, np.zeros((3, BLOCK), np.int64)
                held = places_of(bitmap)
                sums[0, held] += best << plane
                sums[1, held] += links << plane
                sums[2, held] = 1
        if block is not None:
            yield done()

    dealt = scored.repartition("block").sortWithinPartitions("block")
    return map_arrow(dealt, add, "row long, n_best long, count_sum long")


def score(documents: DataFrame, byte_path: str, piece_path: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and what :func:`align` and :func:`document_scores` find for every row."""
    rows, found = align(documents, byte_path, piece_path, text=text, keep=keep)
    scores = document_scores(found, saved(pair_counts(found), "pair-counts"))
    sums = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return rows.join(scores, "row", "left").select("kept.*", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
