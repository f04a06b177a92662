"""Token counts and tokenizer alignment against the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm import pair_bitmaps, token_counts
from tidepool.llm.tokens import byte_symbols

# Made-up texts: word parts, white space of all kinds and the string of an added token.
PARTS = ["a", "the", "ing", "'s", "'S", " ", " ", "  ", "\n", "\r\n", ";\r", "\t", "\x1c", "\x85", "\xa0", "1", "23", "!--", "é", "日本", "՘", "\U0001f600", "<|endoftext|>", "<|", "　", "▁", "<s>", "ions"]


def texts(n=300, seed=0):
    rng = random.Random(seed)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)]
    return [None, "", " ", "a ", "\x00", "x" * 3000, " " * 3000 + "x", "\n" * 700, *made, *made[:5]]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(rows)], "doc_id long, text string, n long, row string").repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("chunk", [token_counts.CHUNK, 7])
def test_token_counts_equal_the_library(spark, chunk):
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = texts()
    found = token_counts.count(frame(spark, rows), path("byte_bpe_50k.json"), chunk=chunk).collect()
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(rows)]
    assert sorted(map(tuple, found)) == expected
    assert token_counts.count(frame(spark, []), path("byte_bpe_50k.json")).count() == 0


def test_transducer_forgets_without_losing_count(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_MOVES", 50)
    monkeypatch.setattr(token_counts, "MOST_WORDS", 10)
    counts, plain = token_counts.FieldCounts(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text in filter(None, texts(50, 1)):
        assert counts.total(token_counts.FIELDS.findall(text)) == len(plain.encode(text, add_special_tokens=False).ids)


def aligned(text, first, second, symbols):
    """Groups and links of one text by walking over its bytes."""
    if not text:
        return [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    left = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
    right = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(left) == b"".join(right) == (" " + text).encode():
        return [], []
    ends = [{sum(map(len, side[: i + 1])): i for i in range(len(side))} for side in (left, right)]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        x, y = ends[0][end], ends[1][end]
        groups.append((a[i : x + 1], b[j : y + 1]))
        links.append((a[x], b[y]))
        i, j = x + 1, y + 1
    return groups, links


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pair_bitmaps, "BLOCK_BYTES", 4000)
    first, second, symbols = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model")), byte_symbols()
    first.encode_special_tokens = True
    rows = [*texts(), *["the ions of the ing"] * 600]
    expected = [aligned(t, first, second, symbols) for t in rows]
    counts = Counter(pair for _, links in expected for pair in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    documents, found = pair_bitmaps.align(frame(spark, rows), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    held = Counter(pair for _, links in expected for pair in set(links))
    assert {(r.a, r.b): (r.links, r.documents) for r in pair_bitmaps.pair_counts(found).collect()} == {p: (n, held[p]) for p, n in counts.items()}
    scored = {r.doc_id: r for r in pair_bitmaps.score(frame(spark, rows), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()}
    assert len(scored) == len(rows) == documents.count()
    for i, (groups, links) in enumerate(expected):
        r = scored[i]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
    assert pair_bitmaps.score(frame(spark, []), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0
