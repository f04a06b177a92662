"""Language of each text, from labels that a linear-chain conditional random
field gives to its words.

A word's features are its affixes, its character n-grams and the lexicons of
frequent words that it is in; learned transitions tie neighbouring words, so
that a text that switches languages is labelled word by word.  Training needs
only one language per text: chains are spliced from pieces of several texts,
which shows the model where languages change.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from tidepool.llm.chains import Chains, spans
from tidepool.llm.common import map_arrow, slices

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
PIECE = 12  # words that a training chain takes from one text at a time
TOKENS_AT_ONCE = 400_000
BYTES_AT_ONCE = 3_000_000  # of text


@dataclass
class WordModel:
    """Weights by n-gram bucket and by lexicon, and the transitions."""

    languages: list[str]
    grams: np.ndarray  # (3, BUCKETS, languages): of 2, 3 and 4 bytes
    lexicon: dict[str, int]  # word -> row of ``known``
    known: np.ndarray
    start: np.ndarray
    move: np.ndarray  # log weights


def gram_codes(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams that start at each byte of the marked words, for
    n = 2, 3, 4, and where each word begins.  Grams with a word's edge are its
    affixes; those that would run into the next word fall into bucket 0."""
    marked = [b"\x02" + w.encode("utf-8", "replace") + b"\x03" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    flat = np.frombuffer(b"".join(marked) + b"\0\0\0", np.uint8).astype(np.uint32)
    n = len(flat) - 3
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    two = flat[:n] << 8 | flat[1 : n + 1]
    three = two << 8 | flat[2 : n + 2]
    four = three << 8 | flat[3 : n + 3]
    codes = [np.where(left >= k, (g * np.uint32(2654435761)) >> np.uint32(16), 0) for k, g in ((2, two), (3, three), (4, four))]
    return codes, np.cumsum(sizes) - sizes


def word_scores(words: list[str], model: WordModel) -> np.ndarray:
    """Log weight of each language for each word."""
    codes, begins = gram_codes(words)
    total = sum(table[code] for table, code in zip(model.grams, codes))
    rows = np.fromiter((model.lexicon.get(w, 0) for w in words), np.int64, len(words))
    return np.add.reduceat(total, begins, axis=0) + model.known[rows]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def fit(texts: list[str], labels: list[str], *, rounds: int = 25, lexicon_size: int = 300, rate: float = 0.3, decay: float = 1e-5, seed: int = 0) -> WordModel:
    """Maximise the conditional likelihood of the spliced chains (Adagrad)."""
    languages = sorted(set(labels))
    counts = {k: Counter() for k in languages}
    pieces, tags = [], []
    for text, label in zip(texts, labels):
        words = words_of(text)
        counts[label].update(words)
        for i in range(0, len(words), PIECE):
            pieces.append(words[i : i + PIECE])
            tags.append(languages.index(label))
    frequent = sorted({w for c in counts.values() for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:lexicon_size]})
    n = len(languages)
    model = WordModel(languages, np.zeros((3, BUCKETS, n), np.float32), {w: i + 1 for i, w in enumerate(frequent)}, np.zeros((len(frequent) + 1, n), np.float32), np.zeros(n), np.zeros((n, n)))
    if not pieces:
        return model
    # Neighbouring pieces come from the same text half of the time.
    rng = np.random.default_rng(seed)
    pairs = np.arange(len(pieces) + len(pieces) % 2)[: len(pieces) // 2 * 2].reshape(-1, 2)
    order = [*rng.permutation(pairs).ravel(), *range(len(pairs) * 2, len(pieces))]
    words = [w for i in order for w in pieces[i]]
    gold = np.repeat([tags[i] for i in order], [len(pieces[i]) for i in order])
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter((index[w] for w in words), np.int64, len(words))
    lengths = np.diff(np.append(np.arange(0, len(words), 4 * PIECE), len(words)))
    chains = Chains(codes, lengths)
    truth = np.eye(n)[gold]
    first = np.append(True, np.zeros(len(words) - 1, bool))
    first[chains.starts] = True
    true_moves = np.zeros((n, n))
    np.add.at(true_moves, (gold[:-1][~first[1:]], gold[1:][~first[1:]]), 1)
    distinct = list(index)
    grams, begins = gram_codes(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(begins, len(grams[0]))))
    in_lexicon = np.fromiter((model.lexicon.get(w, 0) for w in distinct), np.int64, len(distinct))
    true_words = np.stack([np.bincount(codes, truth[:, k], len(distinct)) for k in range(n)], axis=1)
    squares = [np.full(x.shape, 1e-6) for x in (*model.grams, model.known, model.start, model.move)]

    def climb(weights: np.ndarray, slope: np.ndarray, square: np.ndarray) -> None:
        slope = slope / len(lengths) - decay * weights
        square += slope**2
        weights += rate * slope / np.sqrt(square)

    for _ in range(rounds):
        emit = word_scores(distinct, model)
        emit = np.exp(emit - emit.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
        _, seen, moves, starts = chains.posteriors(np.exp(model.start), np.exp(model.move), emit)
        miss = true_words - np.stack([np.bincount(chains.codes, seen[:, k], len(distinct)) for k in range(n)], axis=1)
        for table, code, square in zip(model.grams, grams, squares):
            climb(table, np.stack([np.bincount(code, miss[owner, k], BUCKETS) for k in range(n)], axis=1), square)
        climb(model.known, np.stack([np.bincount(in_lexicon, miss[:, k], len(model.known)) for k in range(n)], axis=1), squares[3])
        climb(model.start, truth[chains.starts].sum(axis=0) - starts, squares[4])
        climb(model.move, true_moves - moves, squares[5])
    return model


def train(documents: DataFrame, *, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = 200, seed: int = 0) -> WordModel:
    """Fit on about ``per_language`` whole texts of each language, chosen by a
    hash of their keys; rows without a text or a language are not used."""
    rows = documents.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in documents.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000
    wanted = [(F.col(label) == k) & (draw < per_language / n) for k, n in counts.items()]
    chosen = rows.where(_any(wanted)).select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(F.lit(seed), F.col(key)).alias("o")).collect() if wanted else []
    chosen.sort(key=lambda r: (r.o, r.text))
    return fit([r.text for r in chosen], [r.label for r in chosen], seed=seed)


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def label_texts(texts: list[str | None], model: WordModel) -> Iterator[tuple[int, np.ndarray]]:
    """For each text with a word, its position and the expected number of its
    words in each language."""
    start, move = np.exp(model.start), np.exp(model.move)
    index: dict[str, int] = defaultdict(count().__next__)  # numbers words as they come
    codes, lengths, which = [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        if words:
            codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            lengths.append(len(words))
            which.append(i)
    if not which:
        return
    distinct = list(index)
    letters = np.fromiter((w.isalpha() or any(c.isalpha() for c in w) for w in distinct), bool, len(distinct))
    emit = np.concatenate([word_scores(distinct[i : i + 50_000], model) for i in range(0, len(distinct), 50_000)])
    emit = np.exp(emit - emit.max(axis=1, keepdims=True)) + np.float32(1e-20)
    if not letters.all():
        codes = [c[letters[c]] for c in codes]
        kept = [k for k, c in enumerate(codes) if len(c)]
        codes, which = [codes[k] for k in kept], [which[k] for k in kept]
        lengths = [len(c) for c in codes]
        if not which:
            return
    start, move = start.astype(np.float32), move.astype(np.float32)
    sizes = np.array(lengths)
    for a, b in spans(sizes, TOKENS_AT_ONCE):
        chains = Chains(np.concatenate(codes[a:b]), sizes[a:b])
        _, seen, _, _ = chains.posteriors(start, move, emit)
        yield from zip(which[a:b], chains.by_chain(seen.astype(np.float64)))


def predict(documents: DataFrame, model: WordModel, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and, for each row, ``lang_pred`` (the language of most of its
    words; ``und`` for a null text or one without a letter), ``score`` (that
    language's share of the words, 0 for ``und``) and ``shares`` (of each
    language).  Repeated rows are labelled alike.  Other columns of ``documents`` play no part."""
    languages = model.languages
    source = text if text in keep else "__text"
    columns = documents.select(*keep) if text in keep else documents.select(*keep, F.col(text).alias("__text"))
    kept = [columns.schema[name] for name in keep]
    kind = pa.map_(pa.string(), pa.float64())

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, source, 2_500, BYTES_AT_ONCE):
                best, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
                shares: list[list[tuple[str, float]]] = [[] for _ in best]
                if languages:
                    for i, counts in label_texts(batch.column(source).to_pylist(), model):
                        part = counts / counts.sum()
                        best[i], score[i] = languages[int(part.argmax())], min(1.0, float(part.max()))
                        shares[i] = list(zip(languages, part.tolist()))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(best), pa.array(score), pa.array(shares, kind)], [*keep, "lang_pred", "score", "shares"])

    schema = StructType(kept).add("lang_pred", StringType()).add("score", DoubleType())
    return map_arrow(columns, label, schema.add("shares", MapType(StringType(), DoubleType())))
