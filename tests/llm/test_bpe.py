import base64
import hashlib
import os
import random
import struct
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from bandledger.llm import bpe, jobs
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def get_rank_file_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: Path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(2)
    fragments = [
        *"aaeinst  \n\t0=-.'é日本😀\x00\x1c\x1f\x85\u00a0\u2028\u200b²",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows += [(n, char * n) for n in range(1, 70) for char in "a=0 "]
    rows += [
        (doc_id, text and text.replace("x" * 10, "x"))
        for doc_id, text in make_edge_case_rows()
    ]

    vocabulary = bpe.Vocabulary.read(get_rank_file_path(name))
    reference_encode = load_reference_encoder(get_rank_file_path(name))
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    assert_rows_equal(
        encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary)),
        [
            (n, len(ids := reference_encode(text or "")), ids, (text or "").encode())
            for n, text in rows
        ],
    )


def test_recent_unicode_characters_match_tiktoken(spark):
    blocks = (range(0x500, 0xD00), range(0x2070, 0x20A0), range(0x10900, 0x11000))
    code_points = [*chain(*blocks), *range(0x11DB0, 0x11DF0), *range(0x32300, 0x32400)]
    rows = [
        (code_point, "a{0}'s  {0}\n\n{0}1".format(chr(code_point)))
        for code_point in code_points
    ]
    path = get_rank_file_path(jobs.RANK_FILE)
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), bpe.Vocabulary.read(path)
    ).drop("n_tokens")
    reference_encode = load_reference_encoder(path)
    assert dict(encoded_df.collect()) == {
        code_point: reference_encode(text) for code_point, text in rows
    }


def test_merge_can_enable_lower_rank_merge(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    vocabulary = bpe.Vocabulary.of(ranks)
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, "abcab"), (2, "xyz"), (3, "xyzz")]), vocabulary
    )
    assert_rows_equal(
        encoded_df, [(1, 2, [256, 257]), (2, 1, [258]), (3, 4, list(b"xyzz"))]
    )
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []
    encoded_null_df = bpe.encode(
        make_documents_df(spark, [(1, None)]), vocabulary, packed=True, round_trip=True
    )
    assert_rows_equal(encoded_null_df, [(1, 0, b"", b"")])
    decoded_null_df = spark.range(1).select(
        bpe.decode(F.lit(None).cast("array<int>"), vocabulary)
    )
    assert decoded_null_df.first()[0] == b""


@pytest.mark.parametrize("seed", range(20))
def test_arbitrary_rank_order_matches_tiktoken(seed):
    rng = random.Random(seed)
    random_tokens = (
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *dict.fromkeys([b"aba", *random_tokens, b"ab"]),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["abab", *("".join(rng.choices("aab", k=n % 40 + 1)) for n in range(300))]
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    expected = list(map(tiktoken.Encoding("test", **options).encode_ordinary, texts))
    assert (
        bpe._encode_pieces(pa.array(texts), bpe.Vocabulary.of(ranks)).to_pylist()
        == expected
    )


def test_job_hashes_token_ids_and_decoded_text(spark, data_dir):
    reference_encode = load_reference_encoder(get_rank_file_path(jobs.RANK_FILE))
    expected = []
    for row in jobs.read_corpus(spark, data_dir).collect():
        ids = reference_encode(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in payloads))
        )
    assert_rows_equal(jobs.token_round_trip(spark, data_dir), expected)
