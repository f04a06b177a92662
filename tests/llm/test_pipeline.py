"""What each stage of the corpus pipeline keeps, on small made-up corpora."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch string, score string"


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up words of two invented languages.
    rng = random.Random(3)
    words = {"en": ["thab", "thing", "oft", "wash", "shen"], "fr": ["leaux", "queil", "étien", "duour", "ments"]}
    texts = [(" ".join(rng.choices(words[lang], k=rng.randint(20, 60))), lang) for lang in rng.choices(list(words), k=120)]
    odd = [(None, "en"), ("", None), ("12 34 !!", "fr"), (texts[0][0], "en"), (texts[1][0] + " oft", "en"), ("thab " * 9000, None)]
    rows = [(i, t, lang, f"src{i % 20}", len(t or ""), "own", None) for i, (t, lang) in enumerate([*texts, *odd])]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def ids(frame):
    return sorted(r.doc_id for r in frame.collect())


def test_language_stage_drops_texts_without_letters(spark, documents):
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert kept.columns == documents.columns and {r.epoch for r in kept.collect()} == {"own"}
    assert ids(kept) == [i for i in ids(documents) if i not in (120, 121, 122)]
    assert ids(corpus_pipeline.known_language(spark, documents.withColumn("lang", F.lit(None).cast("string")), "")) == ids(kept)
    assert corpus_pipeline.known_language(spark, documents.where("false"), "").count() == 0


def test_duplicate_stage_keeps_one_of_each_group(spark, documents):
    kept = ids(corpus_pipeline.one_of_each(spark, documents, ""))
    assert kept == [i for i in range(126) if i not in (123, 124)]


def test_mixture_stage_keeps_whole_rows_and_columns(spark, documents):
    kept = corpus_pipeline.mixed(spark, documents, "")
    assert kept.columns == documents.columns and {r.epoch for r in kept.collect()} == {"own"}
    assert kept.exceptAll(documents).count() == 0
    size = lambda frame: frame.agg(F.sum("n_chars")).first()[0]
    assert size(kept) >= 0.6 * size(documents)


def test_packing_stage_places_every_document(spark, documents):
    placed = corpus_pipeline.packed(spark, documents, "").groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id for r in placed} == set(range(126))
