"""Text operators against brute force, round trips and held-out labels."""

import os
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import language_id, markov_lm, mixing, ngram_join, packing, quality_rules, token_files
from tidepool.llm.chains import Chains

# Made-up words: the texts of these tests mean nothing.
WORDS = ["".join(p) for p in product("bdfk", "aeiou", "lmnr")]
ODD = [None, "", " \n ", "!!! 123", "a", "ab\x00c d\u00e9 \U0001f600", "word " * 3000, "x" * 50_000]
# Made up for these tests: texts that hold the strings of added tokens.
MARKED = ["page one <|endoftext|> page two", "a<|endoftext|>b<|startoftext|> <|ENDOFTEXT|>", "<|endoftext|>"]


def texts(seed=0, n=60):
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(3, 60))) for _ in range(n)]
    made += [made[0]] * 4 + [made[1] + " " + w for w in WORDS[:3]] + ODD
    return made


def frame(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", "src1", "x") for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, score string").repartition(3)


def test_recursions_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.random(3), rng.random((3, 3)), rng.random((5, 3))
    chains = [rng.integers(0, 5, n) for n in (4, 1, 5, 2)]
    packed = Chains(np.concatenate(chains), np.array([len(c) for c in chains]))
    logs, seen, moves, firsts = packed.posteriors(start, move, emit)
    shares, expected_moves = packed.by_chain(seen), np.zeros((3, 3))
    for i, chain in enumerate(chains):
        weights = {p: start[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])]) * np.prod([emit[c, s] for c, s in zip(chain, p)]) for p in product(range(3), repeat=len(chain))}
        total = sum(weights.values())
        assert logs[i] == pytest.approx(np.log(total))
        assert shares[i] == pytest.approx([sum(w * p.count(s) for p, w in weights.items()) / total for s in range(3)])
        for p, w in weights.items():
            for a, b in zip(p, p[1:]):
                expected_moves[a, b] += w / total
    assert moves == pytest.approx(expected_moves)
    assert firsts.sum() == pytest.approx(4)


@pytest.mark.parametrize("tile", [1024, 3])
def test_ngram_join_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    rows = texts()
    sets = []
    for t in rows:
        words = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    close = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i]] + [group[j] for j, c in enumerate(row) if c]) for i, row in enumerate(close)]
    found = {r.doc_id: r for r in ngram_join.near_duplicates(frame(spark, rows)).collect()}
    assert [(found[i].n_links, found[i].class_id, found[i].kept) for i in range(len(rows))] == [(sum(c), group[i], group[i] == i) for i, c in enumerate(close)]


def test_ngram_join_keeps_one_of_repeated_rows(spark):
    rows = frame(spark, ["one two three four five six"])
    found = ngram_join.near_duplicates(rows.union(rows).union(rows)).collect()
    assert [r.n_links for r in found] == [2, 2, 2] and sum(r.kept for r in found) == 1
    assert ngram_join.near_duplicates(rows.where("false")).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = ngram_join.banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = [*texts(), "DON'T l'\u00c9t\u00e9 <|endoftext|> \u0130 \u03a3\u03a3 a\u0301", *MARKED]
    files = token_files.write(frame(spark, rows), f"file://{tmp_path}/tokens", path)
    found = sorted(token_files.read(files).collect())
    start = 0
    for i, (row, text) in enumerate(zip(found, rows, strict=True)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    name = files.orderBy("start").first().file
    with open(name.removeprefix("file://"), "rb") as file:
        assert [k for k, _, _ in token_files.Reader(file).read([2, 1])] == [1, 2]
    damaged = tmp_path / "damaged"
    damaged.write_bytes(b"\x00" * 30 + open(name.removeprefix("file://"), "rb").read()[30:])
    with open(damaged, "rb") as file, pytest.raises(Exception):
        list(token_files.Reader(file).read())


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = [*texts(), *MARKED]
    placed = packing.pack(packing.cut(frame(spark, rows), path, length=64), 64).collect()
    ids, sequences = {}, {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(rows)}
    for held in sequences.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 64
    assert len(sequences) <= 1.03 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack(packing.cut(frame(spark, []), path)).count() == 0


def test_packing_takes_more_than_a_million_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ["bal " + " " * 1_010_000 + "bel", "\n" * 2_000_000, "bal bel"]
    found = packing.cut(frame(spark, rows), path).groupBy("doc_id").agg(F.sum("length")).collect()
    sizes = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) + 1 for t in rows]
    assert dict(map(tuple, found)) == dict(enumerate(sizes))


def test_budgets_go_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert rounded(mixing.budgets(tokens, 100, {}, 1)) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert rounded(mixing.budgets(tokens, 400, {}, 1)) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 290}
    assert rounded(mixing.budgets(tokens, 80, {("a",): 3, ("a", "y"): 0}, 2)) == {("a", "x"): 20, ("a", "y"): 0, ("b", "z"): 60}


def rounded(given):
    return {k: round(v, 6) for k, v in given.items()}


def test_mixture_fills_budgets_with_whole_rows(spark):
    rows = spark.createDataFrame([(i, "w " * (i % 7 + 1), "ab"[i % 2], i) for i in range(400)] + [(900, None, None, 1), (900, "", None, 1)], "doc_id long, text string, source string, epoch int")
    levels = {"source": F.col("source")}
    got = mixing.mix(rows, levels, {("a",): 3.0}, share=1.0, epochs=2).withColumn("n", mixing.words()).groupBy("source").agg(F.sum("n"), F.max("epoch")).collect()
    held = sum(i % 7 + 1 for i in range(400))
    sums = {r[0]: r[1] for r in got}
    assert 0 <= sums["a"] - 0.75 * held < 8 and 0 <= sums["b"] - 0.25 * held < 8
    assert {r[0]: r[2] for r in got} == {"a": 1, "b": 0, None: 0}
    assert mixing.mix(rows.where("false"), levels, {}).count() == 0


def test_long_rows_leave_no_source_short(spark):
    rows = spark.createDataFrame([(i, "w " * (500 if i % 10 == 0 else 10), i // 10) for i in range(300)], "doc_id long, text string, source long")
    got = mixing.mix(rows, {"source": F.col("source")}, {}, share=0.6).groupBy("source").agg(F.sum(mixing.words()), F.count("*")).collect()
    assert len(got) == 30 and all(0.6 * 590 <= r[1] <= 590 and r[2] <= 10 for r in got)


def test_quality_rules_on_held_out_rows(spark):
    rng = random.Random(3)
    good = texts(1, 150)[:150]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=30)) for _ in range(150)]
    rows = frame(spark, [x for pair in zip(good, bad) for x in pair] + ODD)
    found = quality_rules.statistics(rows).withColumn("label", (F.col("doc_id") % 2 == 0).cast("int"))
    rules = quality_rules.fit(found.where("doc_id < 200"))
    scored = {r.doc_id: r[1] for r in found.select("doc_id", rules.score().alias("s")).collect()}
    assert sum((scored[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)) >= 97
    assert all(0 <= scored[i] <= 1 for i in scored) and len(scored) == 300 + len(ODD)
    assert quality_rules.fit(found.where("false")).rules == ()


def test_languages_word_by_word():
    """Two invented languages, one of which ends its words in -ek."""
    rng = random.Random(5)
    one, two = [" ".join(w + e for w in rng.choices(WORDS, k=40)) for e in ("", "ek") for _ in range(1)]
    model = language_id.fit([one, two] * 20, ["aa", "bb"] * 20)
    mixed = " ".join(w + "ek" for w in WORDS[:30]) + " " + " ".join(WORDS[:10])
    found = dict(language_id.label_texts([one, None, "12 \u00b2", mixed], model))
    assert sorted(found) == [0, 3]
    assert found[3] == pytest.approx([10, 30], abs=2)


def test_language_of_odd_texts(spark):
    rows = frame(spark)
    model = language_id.train(rows)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(rows, model).collect()}
    assert [found[i][0] for i in range(67, 75)] == ["und"] * 4 + ["en"] * 4
    assert language_id.predict(rows, language_id.train(rows.where("false"))).where("lang_pred = 'und'").count() == rows.count()


def test_markov_scores(spark):
    rows = texts()
    found = {r.doc_id: r for r in markov_lm.score(frame(spark, rows), F.col("doc_id") % 3 != 0, warm=1, rounds=2).collect()}
    split = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for t in rows]
    counts = {}
    for i, words in enumerate(split):
        for w in words if i % 3 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(split):
        r = found[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 != 0, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words))
        assert np.isfinite(r.score) and r.score <= 0
    nothing = markov_lm.score(frame(spark, rows), F.lit(False)).collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in nothing)


def test_a_round_of_baum_welch_raises_the_likelihood(spark):
    rng = np.random.default_rng(1)
    chains = [rng.integers(0, 6, 30).astype("<u2") % (3 if i % 2 else 6) for i in range(40)]
    table = spark.createDataFrame([(c.tobytes(),) for c in chains], "classes binary")
    model = markov_lm.MarkovModel(np.full(2, 0.5), np.full((2, 2), 0.5), rng.dirichlet(np.ones(6), 2).T)
    likelihood = lambda m: Chains(np.concatenate(chains), np.full(40, 30)).forward(m.start, m.move, m.emit)[0].sum()
    before = likelihood(model)
    for _ in range(3):
        model = markov_lm.estimate(table, model)
        assert likelihood(model) > before - 0.1
        before = likelihood(model)
