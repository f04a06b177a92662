"""Corpus jobs over a folder of tables, ready to run with their settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import block_search, language_id, markov_lm, metric_join, mixing, ngram_join, packing, pair_bitmaps, phrases, quality_rules, token_counts, token_files, url_rules
from tidepool.llm.common import id_remainder, saved
from tidepool.session import scratch_path
from tidepool.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]

# Target weights: web crawls, reference works and communities, English first.
DOMAINS = {"web": range(0, 10), "reference": range(10, 15), "community": range(15, 20)}
MIXTURE = {("web",): 0.5, ("reference",): 0.3, ("community",): 0.2} | {(d, "en"): 2.0 for d in DOMAINS}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: str = "ids") -> Column:
    return F.crc32(ids).alias("ids_crc32")


def quality_model(documents: DataFrame, labels: DataFrame, learns: Column) -> tuple[DataFrame, quality_rules.RuleEnsemble]:
    """Statistics of all documents, and the rules learned where ``learns`` holds."""
    found = saved(quality_rules.statistics(documents.select("doc_id", "text")), "statistics")
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return found, quality_rules.fit(found.where(learns).join(marks, "doc_id"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each document is, by rules learned from the labelled ones."""
    held_out = id_remainder("doc_id", 3) == 1
    found, rules = quality_model(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), ~held_out)
    scored = found.select("doc_id", held_out.alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors that links of a cosine of 0.9 or more hold together."""
    return metric_join.near_duplicates(read_table(spark, base_dir, "embeddings"), 0.9)


def source_tree() -> dict[str, Column]:
    number = F.expr("try_cast(regexp_extract(source, '^src([0-9]+)$', 1) AS int)")
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(number.between(sources[0], sources[-1]), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mixture of as many tokens as the corpus has, by target weights; scarce
    sources come up to four times.  One row for each use of a document."""
    documents = read_table(spark, base_dir, "documents")
    return mixing.mix(documents, source_tree(), MIXTURE, share=1.0, epochs=4).select("doc_id", "lang", "source", "n_chars", "epoch")


def text_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents whose sets of five-word runs overlap by 0.8 or more."""
    return ngram_join.near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "n_links", "class_id", "kept")


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from those that are not held out."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    model = language_id.train(documents.where(~held_out))
    return language_id.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return block_search.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, base_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of a document in sequences of 1,024 tokens."""
    pieces = packing.cut(read_table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", ids_crc32()))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files and return what they hold."""
    files = token_files.write(read_table(spark, base_dir, "documents"), scratch_path(spark, "tokens"), tokenizer("word_bpe_49k.json"))
    return token_files.read(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), ids_crc32())


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all documents, by word counts and by the Markov model."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = markov_lm.score(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("learned")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1,024 tokens."""
    found = token_counts.count(read_table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def tokenizer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual
    the pairs of ids are that its texts link."""
    return pair_bitmaps.score(read_table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))
