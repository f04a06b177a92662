"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it has kept.  It takes the session,
the documents and the folder of the input tables, and returns documents with
the columns that they came with; the last one returns where every piece of a
document lies in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language_id, mixing, ngram_join, packing, quality_rules
from tidepool.llm.common import saved
from tidepool.llm.queries import MIXTURE, ids_crc32, quality_model, source_tree, tokenizer
from tidepool.tables import read_table


def known_language(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts among them, and jumbles in which
    no language has even a third of the words.  If no document names its language,
    there is nothing to learn from and every text with a letter stays."""
    model = language_id.train(documents)
    others = F.struct(*[c for c in documents.columns if c != "text"])
    found = language_id.predict(documents.select(others.alias("others"), "text"), model, keep=("others", "text"))
    known = F.col("score") >= 1 / 3 if model.languages else F.col("text").rlike("\\p{L}")
    return found.where(known).select("others.*", "text").select(*documents.columns)


def good_quality(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the rules find more likely bad than good.  A document
    with several labels counts with the smallest one."""
    _, rules = quality_model(documents, read_table(spark, base_dir, "labels"), F.lit(True))
    whole = documents.select(F.struct("*").alias("whole"), "text")
    return quality_rules.statistics(whole).where(rules.score() >= 0.5).select("whole.*")


def one_of_each(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows."""
    found = ngram_join.near_duplicates(documents).where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash")
    found = saved(found, "kept")
    once = found.distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("text_hash"))
    kept = documents.join(once, same, "left_semi")
    # Only where ids repeat can one kept row have brought along its equals.
    repeats = documents.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeats else kept


def mixed(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Choose documents so that the sources' words meet their target weights.

    No document is repeated, so weights can only be met by leaving out some of the
    plentiful sources: the mixture has seven tenths of all words.
    """
    own = {"epoch": "__epoch"}  # the mixture adds a column of this name
    mixture = mixing.mix(documents.withColumnsRenamed(own), source_tree(), MIXTURE, share=0.7)
    return mixture.drop("epoch").withColumnsRenamed({new: old for old, new in own.items()}).select(*documents.columns)


def packed(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    pieces = packing.cut(documents, tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", ids_crc32()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and
    read again, so that a lost executor never repeats earlier stages."""
    documents = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, base_dir), name.replace(" ", "-"))
    return documents
