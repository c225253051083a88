"""From raw documents to model input: each stage reads what the one before it wrote.

Documents in no known language go, then repeated lines, then near duplicates;
what is left is mixed to the sources' target weights and encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewise.llm.jaccard import drop_near_duplicates
from citewise.llm.jobs import SOURCE_WEIGHTS, tokenizer_path
from citewise.llm.language import keep_known_languages, learn_languages
from citewise.llm.lines import dedupe_lines
from citewise.llm.mixing import mix_documents
from citewise.llm.pieces import PieceModel, encode_pieces
from citewise.tables import read_table, shared_folder


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones teach."""
    return keep_known_languages(docs, learn_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines, and the documents of which nothing else is left; n_chars follows the text."""
    rows = dedupe_lines(docs)
    lines, dropped = rows.columns[-2:]
    rows = rows.where((F.col(dropped) == 0) | F.col("text").rlike(r"\S")).drop(lines, dropped)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their targets."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, PieceModel.load(tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("keep_languages", keep_languages),
    ("drop_repeated_lines", drop_repeated_lines),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("mix_to_weights", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the cluster's shared folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
