"""Numbers of tokens of texts, by a tokenizer compiled into a transducer.

A byte-pair tokenizer gives every prefix of a word exactly one last token, and
that token depends only on how the word's recent prefixes ended.  So words can be
counted by a deterministic finite-state machine that reads bytes and whose every
move carries the number of tokens by which the count changes.  Its states
are compiled as texts reach them.

Long texts are cut into chunks that are read apart from each other.  What a chunk
does to the state it is entered with is a map: it finishes the word that lies
across its start, adds a known count, and leaves the word that lies across its
end.  Such maps compose: a running sum over a text's chunks finds which open ends
belong together, and these are then counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.common import map_arrow, saved
from tidepool.llm.tokens import byte_symbols

MOST_WORDS = 500_000  # remembered by one worker before it starts afresh
MOST_MOVES = 400_000
CHUNK = 1 << 18  # characters

# White space as tokenizers see it.  No token reaches over the place where white
# space follows something else, so a text falls apart there into fields.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
FIELDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


class Transducer:
    """Token counts of words under the merges of a byte-level ``tokenizer.json``.

    A state holds one entry for each place in the word where a token may have
    begun that is still open: the bytes since then, the token before it, and how
    far the count there lies behind the count now.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]) -> None:
        self.ids = vocabulary
        self.open = {token[:i] for token in vocabulary for i in range(1, len(token))}
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in reversed(merges)}
        self.edges: dict[tuple[bytes, int], list[tuple[float, bytes]]] = {}
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.number(((b"", b"", 0),))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def edge(self, token: bytes, side: int) -> list[tuple[float, bytes]]:
        """The tokens that stand at one edge of ``token`` while it is merged
        together, each with the rank of the merge that made it."""
        if (token, side) not in self.edges:
            found, inner = [], token
            while inner in self.parts:
                found.append((self.ranks[self.parts[inner]], inner))
                inner = self.parts[inner][side]
            self.edges[token, side] = [(-1, inner), *reversed(found), (float("inf"), b"")]
        return self.edges[token, side]

    def side_by_side(self, left: bytes, right: bytes) -> bool:
        """Do two neighbouring tokens stay apart?  They do unless a merge over
        their border comes before the merges that take the tokens beside it."""
        if (left, right) not in self.neighbours:
            a, b, i, j, apart = self.edge(left, 1), self.edge(right, 0), 0, 0, True
            while apart and i < len(a) - 1 and j < len(b) - 1:
                across = self.ranks.get((a[i][1], b[j][1]))
                next_a, next_b = a[i + 1][0], b[j + 1][0]
                apart = across is None or across >= next_a or across > next_b
                if next_a <= next_b:
                    i += 1
                else:
                    j += 1
            self.neighbours[left, right] = apart
        return self.neighbours[left, right]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The move from a state on a byte: the next state and the change of the count."""
        grown, last, change = [], b"", 0
        read = bytes([byte])
        for begun, before, behind in self.states[state]:
            token = begun + read
            if token in self.open:
                grown.append((token, before, behind))
            if not last and token in self.ids and (not before or self.side_by_side(before, token)):
                last, change = token, behind + 1
        move = self.number((*((t, before, behind - change) for t, before, behind in grown), (b"", last, 0))), change
        self.moves[state << 8 | byte] = move
        return move

    def count(self, word: bytes) -> int:
        if len(self.moves) > MOST_MOVES:
            self.forget()
        state = total = 0
        for byte in word:
            state, change = self.moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


class FieldCounts(dict):
    """Numbers of tokens of the fields met so far; new ones are counted on access."""

    def __init__(self, path: str) -> None:
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        split = read["pre_tokenizer"] or {}
        added = [t["content"] for t in read["added_tokens"]]
        if read["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or any(re.search(f"[{SPACE}]", t) for t in added):
            raise ValueError("only byte-level vocabularies without a normaliser or a prefix space can be compiled")
        symbols = byte_symbols()
        plain = lambda token: bytes(symbols[c] for c in token)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in read["model"]["merges"]]
        vocabulary = {plain(t): i for t, i in read["model"]["vocab"].items() if t not in added}
        self.words = Transducer(vocabulary, [(plain(a), plain(b)) for a, b in merges])
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def pieces(self, text: str) -> Iterator[str]:
        """The words that merges stay within."""
        if text.isascii():
            return iter(ASCII_PIECES.findall(text))
        return (text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text))

    def __missing__(self, field: str) -> int:
        texts = self.added.split(field)
        n = len(texts) - 1 + sum(self.words.count(p.encode()) for t in texts if t for p in self.pieces(t))
        if len(field) <= 64:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[field] = n
        return n

    def total(self, fields: list[str]) -> int:
        return sum(map(self.__getitem__, fields))


@cache
def field_counts(path: str) -> FieldCounts:
    return FieldCounts(path)


def count(documents: DataFrame, path: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",), chunk: int = CHUNK) -> DataFrame:
    """``keep``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    Counts are those of the ``tokenizers`` library without added start or end
    tokens; an added token's string inside a text is that one token.  A null text
    counts as empty and has 0 tokens; repeated rows are counted each, and other
    columns play no part.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    last = F.greatest(F.ceil(F.length("__text") / chunk), F.lit(1)).cast("int") - 1
    rows = documents.select(F.struct(*keep).alias("kept"), whole.alias("__text"), F.monotonically_increasing_id().alias("row"))
    rows = rows.select("kept", "row", F.octet_length("__text").cast("long").alias("n_bytes"), last.alias("last"), "__text")
    cut = F.transform(F.sequence(F.lit(0), "last"), lambda i: F.substring(F.col("__text"), i * chunk + 1, F.lit(chunk)))
    chunks = rows.select("kept", "row", "n_bytes", "last", F.posexplode(cut).alias("no", "__text"))

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = field_counts(path)
        for batch in source:
            n, heads, tails = [], [], []
            for at_end, piece in zip(batch.column("last").to_pylist(), batch.column("__text")):
                fields = FIELDS.findall(piece.as_py())
                whole = at_end == 0
                heads.append(None if whole else "".join(fields[:1]))
                tails.append(None if whole or len(fields) < 2 else fields[-1])
                n.append(counts.total(fields if whole else fields[1:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n, pa.int64()), pa.array(heads, pa.string()), pa.array(tails, pa.string())], names)

    names = [*chunks.columns[:-1], "n", "head", "tail"]
    schema = StructType(chunks.schema.fields[:-1]).add("n", "long").add("head", "string").add("tail", "string")
    maps = saved(map_arrow(chunks, read, schema), "chunk-maps")
    long = maps.where(F.col("last") > 0)
    total = compose(long, path).join(long.where("no = 0").select("row", "kept", "n_bytes"), "row")
    result = maps.where(F.col("last") == 0).select("kept", "n_bytes", "n").union(total.select("kept", "n_bytes", "n"))
    return result.select("kept.*", "n_bytes", F.col("n").alias("n_tokens"))


def compose(maps: DataFrame, path: str) -> DataFrame:
    """``row`` and its count ``n``, from the maps of its chunks.  Each open end
    joins the one that goes on from it, over as many chunks as it takes."""
    before = F.coalesce(F.count("tail").over(Window.partitionBy("row").orderBy("no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = maps.select("row", "no", "head", "tail", before.alias("word"))
    ends = ends.select("row", F.inline(F.array(F.struct("word", "no", F.col("head").alias("part")), F.struct((F.col("word") + 1).alias("word"), "no", F.col("tail").alias("part")))))
    words = ends.where("part is not null").groupBy("row", "word").agg(F.array_sort(F.collect_list(F.struct("no", "part"))).alias("parts"))
    words = words.select("row", F.array_join(F.col("parts.part"), "").alias("text"))

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = field_counts(path)
        for batch in source:
            n = [counts.total(FIELDS.findall(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n, pa.int64())], ["row", "n"])

    return maps.select("row", "n").union(map_arrow(words, read, "row long, n long")).groupBy("row").agg(F.sum("n").alias("n"))
