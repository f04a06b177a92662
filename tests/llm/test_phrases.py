"""Collocations against plain counting."""

import random
import re
from collections import Counter

import pytest

from tidepool.llm import phrases

# Made-up words and rows: few words, so that phrases repeat.
WORDS = ["ba", "BA", "ke", "doé", "fi\x85x", "mu", "lo", "the", "of"]
GAPS = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "!? "]


def rows(seed=0):
    rng = random.Random(seed)
    made = []
    for i in range(400):
        text = "".join(rng.choice(WORDS) + rng.choice(GAPS) for _ in range(rng.randint(0, 30)))
        made.append((i, text + (" in as much" if i % 3 else ""), rng.choice(["en", "en", "de", None])))
    return [*made, (1, None, "en"), (2, "", None), (3, "rare", "fr"), (4, "word " * 3000, "en"), *made[:3]]


def expected(table, least, top):
    counts, out = {}, []
    for _, text, lang in table:
        held = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower):
            words = re.findall("[^\\x20\\x09]+", piece)
            held.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, held in counts.items():
        frequent = {p: n for p, n in held.items() if len(p) > 1 and n >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        words = sum(n for p, n in held.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_plain_counting(spark, monkeypatch, shards):
    monkeypatch.setattr(phrases, "SCAN_BYTES", 3000)
    table = rows()
    documents = spark.createDataFrame([(*r, "x", 1) for r in table], "doc_id long, text string, lang string, phrase string, n int").repartition(4)
    found = phrases.collocations(documents, shards=shards, top=20)
    assert sorted(map(tuple, found.collect())) == expected(table, 10, 20)
    assert phrases.collocations(documents.where("false")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 4_000_000_007
    frame = spark.createDataFrame([("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)], phrases.COUNTS)
    found = phrases.rank(frame, least=10, top=5, cover=50).first()
    assert found.score == 10**6 * a * a // (l * r)


def test_phrases_that_are_all_frequent_at_once_are_counted(spark):
    documents = spark.createDataFrame([(i, "one two three", "en") for i in range(80)], "doc_id long, text string, lang string").coalesce(1)
    assert [(r.phrase, r.a, r.score) for r in phrases.collocations(documents).collect()] == [("one two three", 80, 1_000_000)]
