"""Token counts, packing and token files against the tokenizer library."""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from stationpulse.llm.packing import best_fit, pack_documents
from stationpulse.llm.token_counts import TokenTransducer, count_tokens
from stationpulse.llm.token_files import from_bytes, to_bytes, token_index, write_token_files
from stationpulse.llm.token_ids import Encoder


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs, no_docs, rows, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = sorted((r[0], len((r[1] or "").encode()), len(ids(library, r[1]))) for r in rows)
    assert sorted(tuple(r) for r in count_tokens(docs, path).collect()) == want
    assert count_tokens(no_docs, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_text_is_encoded_as_by_the_library(tokenizer, name):
    definition = open(tokenizer(name), encoding="utf-8").read()
    library, encoder = Tokenizer.from_str(definition), Encoder(definition)
    transducer = TokenTransducer(definition) if name.startswith("byte") else None

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\t'aAbsStTé.,#1 İΣ"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=40))
    def check(text):
        assert encoder.encode(text) == array("I", ids(library, text)).tobytes()
        assert transducer is None or transducer.count(text) == len(ids(library, text))

    check()


def test_packing_loses_nothing_and_never_overflows(docs, no_docs, rows, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = []
    for row in rows:
        found = array("I", [*ids(library, row[1]), 0])
        want += [(row[0], n, at, len(found[at:at + 512]), zlib.crc32(found[at:at + 512].tobytes()))
                 for n, at in enumerate(range(0, len(found), 512))]
    got = pack_documents(docs, path, 512).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert pack_documents(no_docs, path, 512).count() == 0


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20), min_size=1))
def test_bulk_best_fit_uses_as_many_sequences_as_one_by_one(counts):
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else 30
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
    used = {first + at // each for length, runs in best_fit(counts, 30).items()
            for (rank, each, first, _), end in zip(runs, [r[0] for r in runs[1:]] + [counts[length]]) for at in range(end - rank)}
    assert len(used) == len(gaps)


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_bytes_round_trip(numbers):
    ranks = np.array(numbers, np.uint32)
    assert from_bytes(*to_bytes(ranks), len(ranks)).tolist() == numbers


def test_files_give_back_every_id(spark, docs, no_docs, rows, tokenizer, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    write_token_files(docs, path, f"{tmp_path}/files")
    want, start = [], 0
    for row in sorted(rows, key=lambda r: r[0]):
        found = array("I", [*ids(library, row[1]), 0])
        want.append((row[0], start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    assert sorted(tuple(r) for r in token_index(spark, f"{tmp_path}/files").collect()) == want
    write_token_files(no_docs, path, f"{tmp_path}/none")
    assert token_index(spark, f"{tmp_path}/none").count() == 0
