"""Turn a table of raw documents into encoded training text.

Each stage takes the documents that the one before kept. The result of every stage is
written to the shared folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import decontaminate, line_dedup, pieces, simhash, toxicity
from daybook.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    machine = toxicity.train_toxicity(spark, docs, sf_dir)
    return toxicity.score_toxicity(docs, machine, score="_score").where("_score < 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat a line kept elsewhere; some end up with an empty text."""
    left = line_dedup.drop_repeated_lines(docs).drop("n_lines", "n_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no evaluation item of the folder contaminates."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text that they decode to."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    return pieces.encode_documents(docs, model).withColumn("text", pieces.decode(F.col("pieces"), model))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
