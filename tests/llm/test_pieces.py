"""Piece encoding: exact round trips, exact shares of every way to cut a word, and reproducible draws."""

import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.pieces import MODEL_FILE, Lattices, PieceModel, decode, encode_documents, load_pieces

ODD = [None, "", " ", "  ", "\n", "a", " lead", "trail  ", "tab\tand\r\nline", "▁ literal ▁▁", "雨の日は🦆", "é é \x00 �", "x" * 3000]
ODD += ["word " * 20_000, "<s> </s> <0x41>", "many      spaces\n\n\n   indented"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, MODEL_FILE)


def test_round_trip_of_odd_texts(spark, path):
    from sentencepiece import SentencePieceProcessor

    model = load_pieces(path)
    rows = [(i, text, "old") for i, text in enumerate(ODD)] + [(None, "no key", "old"), (3, ODD[3], "old")]
    table = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = encode_documents(table, model).withColumn("back", decode(F.col("pieces"), model)).collect()
    assert len(found) == len(rows)
    assert all(row.back == row.text for row in found)
    own = SentencePieceProcessor(model_file=path)
    assert all(own.decode(row.pieces) == row.text for row in found if row.text and "▁" not in row.text and "\x00" not in row.text)
    assert encode_documents(table.limit(0), model).count() == 0


def test_bytes_that_are_no_text_survive(spark, path):
    model = load_pieces(path)
    table = spark.sql("select 1 as doc_id, cast(x'41ff20e296' as string) as text")
    back = encode_documents(table, model).select(decode(F.col("pieces"), model).cast("binary")).first()[0]
    assert bytes(back) == b"A\xff \xe2\x96"


def test_draws_depend_on_key_and_text_alone(spark, path):
    model = load_pieces(path)
    table = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("reproducible segmentation of sampled words").alias("text"))
    one = {row.doc_id: tuple(row.pieces) for row in encode_documents(table.repartition(1), model).collect()}
    many = {row.doc_id: tuple(row.pieces) for row in encode_documents(table.repartition(7), model).collect()}
    assert one == many
    assert len(set(one.values())) > 20


def test_every_way_to_cut_has_its_share():
    chances = {"▁": 0.2, "a": 0.2, "b": 0.1, "▁a": 0.1, "ab": 0.15, "▁ab": 0.05, "ba": 0.2}
    model = PieceModel({piece: i for i, piece in enumerate(chances)}, [math.log(p) for p in chances.values()], [])
    word = "▁abab"

    def ways(rest):
        if not rest:
            yield (), 1.0
        for piece, chance in chances.items():
            if rest.startswith(piece):
                for tail, product in ways(rest[len(piece) :]):
                    yield (model.ids[piece], *tail), chance * product

    expected = dict(ways(word))
    total, n = sum(expected.values()), 60_000
    seeds = np.random.default_rng(1).integers(0, 2**63, n).astype(np.uint64)
    found = Counter(tuple(ids.tolist()) for ids in Lattices(model).sample([word] * n, seeds))
    assert set(found) <= set(expected)
    assert all(abs(found[way] / n - chance / total) < 0.01 for way, chance in expected.items())


def test_very_long_word_takes_seconds(spark, path):
    model = load_pieces(path)
    rng = np.random.default_rng(2)
    letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    word = letters[rng.integers(0, 64, 1_000_000)].tobytes().decode()  # looks like encoded binary data
    table = spark.createDataFrame([(1, word), (2, " " * 100_000), (3, "\n" * 1000)], "doc_id long, text string")
    begin = time.monotonic()
    found = encode_documents(table, model).withColumn("back", decode(F.col("pieces"), model)).orderBy("doc_id").collect()
    assert time.monotonic() - begin < 30
    assert [row.back for row in found] == [word, " " * 100_000, "\n" * 1000]
