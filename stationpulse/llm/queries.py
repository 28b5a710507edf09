"""Jobs of the text corpus as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stationpulse.llm import (
    language, mixing, packing, passages, personal_data, quality, runs, simhash, token_counts, token_files, toxicity, vectors)
from stationpulse.llm.storage import new_folder

MAX_TOKENS = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give the place
    and checksum of each document."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), folder)
    return token_files.token_index(spark, folder)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses as parts of repeated passages, and a
    digest of the rest."""
    return passages.without_repeats(_table(spark, tables_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.words_taken(*mixing.mix(_table(spark, tables_dir, "documents")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text, and whether it passes the quality
    rules of its language and source."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document.  A third of the documents, chosen
    by doc_id, is held out: the network never learns from them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    return toxicity.toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding to others of its label with a cosine of 0.98 or
    more, and the group that the links make."""
    groups = vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), least=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, the run that repeats most
    often, and digests of all runs and of the text without repetitions."""
    found = runs.periodic_runs(docs)
    # Exact: lengths and periods are compared by cross-multiplication.
    most = F.get(F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]), F.lit(0.0)),
        F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
        F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: numbers and a digest of the spans that
    exact rules find, and all spans, those that the network adds included."""
    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))

    def number(kind: str):
        return F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(listed("usual"), 256).alias("base_sha256"), listed("spans").alias("spans"))
