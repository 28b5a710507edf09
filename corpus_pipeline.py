"""From raw documents to packed training sequences.

Each stage takes what the one before has kept.  Between stages the documents
are written as a table in the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stationpulse.llm import language, mixing, packing, passages, simhash
from stationpulse.llm.storage import saved_table

#: Probability below which the language of a document counts as unknown.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without a letter
    included.  Rows without doc_id stay."""
    found = language.identify_languages(docs, learn=F.lit(True))
    unknown = found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_SCORE)).select("doc_id")
    return docs.join(saved_table(unknown, "unknown-language"), "doc_id", "left_anti").select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """Keep one row for each doc_id, that with the longest text if they
    differ.  Rows without doc_id all stay."""
    repeated = saved_table(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"),
                           "repeated-ids")
    # Maps have no order; rows that differ in nothing else count as equal.
    ordered = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), *ordered))
    one = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(one)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and of rows
    with the same doc_id only one."""
    docs = one_row_each(docs)
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    copies = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(saved_table(copies, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat; other documents keep
    their text as it is, and those that lose every word go.  Null and empty
    texts stay."""
    cut = passages.cut_repeats(docs, window=35).filter("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    return cut.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source by its weight; a document can be taken
    up to three times.  Documents without doc_id or words aren't in the mix."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2,048 tokens, and return
    the tokens of each place.  A null or empty text is one end token."""
    # Workers still hold what earlier stages left, so fewer pieces are remembered.
    return packing.training_sequences(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048, remembered=200_000)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
