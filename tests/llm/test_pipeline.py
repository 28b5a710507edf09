"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import SCHEMA, words


def test_repeated_rows_stay_once(spark):
    rows = [(n, words(n, 20 if n % 4 == 0 else 80), "en", "ab"[n % 2], n, None) for n in range(1, 21)]
    without_id = [(None, words(n, 80), "en", "a", n, None) for n in (31, 32)]
    shorter = (3, words(40, 10), "en", "b", 3, None)
    docs = spark.createDataFrame([*rows, *rows[:12], rows[0], shorter, *without_id], SCHEMA).repartition(3)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_repeated_passages):
        docs = stage(spark, docs, "")
        assert sorted(map(tuple, docs.collect()), key=lambda r: r[4]) == [*rows, *without_id]


def test_sequences_hold_the_tokens_of_the_mix(spark, tokenizer):
    rows = [(n, words(n, 5 + 40 * n), "en", "abc"[n % 3], n, None) for n in range(1, 90)] + [(None, "no id", "en", "a", 0, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, mixed.unionByName(docs.filter("doc_id IS NULL")), "").collect()

    sequences = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        ids = sequences.setdefault(row.sequence_id, [])
        assert row.offset == len(ids) and row.length == len(row.ids) // 4
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 2048

    texts = {}
    for row in sorted(packed, key=lambda r: r.piece):
        if row.doc_id is not None:
            at = row.offset
            texts.setdefault((row.doc_id, row.copy), []).extend(sequences[row.sequence_id][at:at + row.length])
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = sorted(library.encode(r.text, add_special_tokens=False).ids + [0] for r in mixed.collect())
    assert sorted(texts.values()) == expected
    assert sum(r.doc_id is None for r in packed) == 2 and {copy for _, copy in texts} == {0, 1}


def test_all_stages_take_odd_rows(spark, docs, tmp_path):
    extra = docs.withColumns({"_words": F.lit(1), "_size": F.lit("x"), "row": F.create_map(F.lit("a"), F.lit(1)), "copy": F.lit(None).cast("int")})
    extra.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} >= {1, 2} and all(r.ids for r in packed)
    extra.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
