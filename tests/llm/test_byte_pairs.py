"""Token ids against the tokenizer library, and decoding back. The texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from starloom.llm import byte_pairs, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.BytePairs(byte_pairs.default_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_odd_texts(library):
    rng = random.Random(6)
    parts = [*"' \n\tstrevlmdaB1!.é²½名́🎉\x00\x85\xa0 ", "'re", "'ll", "<|endoftext|>", "ſ", "'S"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(30_000)),
             "x" * 5000, "ab" * 3000, " " * 3000, "'" * 999, "\n" * 77 + "a", "".join(rng.choices("abcdefgh0", k=4000))]
    pairs = byte_pairs.BytePairs(byte_pairs.default_ranks())
    found = [np.frombuffer(i, "<u4") for group in byte_pairs.groups_of_texts(pa.array(texts)) for i in pairs.encode(group)]
    assert [i.tolist() for i in found] == [library.encode_ordinary(t) for t in texts]
    assert [pairs.decode(i, pairs.offsets(i)).decode() for i in found] == texts


def test_columns_keep_offsets_and_handle_odd_rows(spark):
    ranks = byte_pairs.default_ranks()
    rows = [(1, None, "x"), (1, "", "x"), (2, "Grüße, 'twas\n\n ok", "x"), (2, "Grüße, 'twas\n\n ok", "x"), (3, "a b " * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").coalesce(1)
    found = byte_pairs.tokenise(docs, ranks, decoded=True).withColumn("back", byte_pairs.decode(F.col("tokens"), ranks)).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    assert [bytes(r["back"]).decode() for r in found] == [t or "" for _, t, _ in rows]
    assert [r["back"] for r in found] == [r["decoded"] for r in found]
    tokens = found[2]["tokens"]
    offsets = np.frombuffer(tokens["offsets"], "<u4").astype(int)
    pairs = byte_pairs.BytePairs(ranks)
    part = pairs.decode(np.frombuffer(tokens["ids"], "<u4")[2:6], offsets[2:6])
    assert part == rows[2][1].encode()[offsets[2]:offsets[6]]
    assert byte_pairs.tokenise(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_the_library(spark, data_root, library, folder):
    expected = set()
    for row in pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        ids = np.array(library.encode_ordinary(row["text"] or ""), "<u4")
        expected.add((row["doc_id"], len(ids), sha256(ids.tobytes()).hexdigest(), sha256((row["text"] or "").encode()).hexdigest()))
    assert {tuple(r) for r in jobs.tokens_of_documents(spark, f"{data_root}/{folder}").collect()} == expected
