"""Jobs over the text and embedding tables: each takes a session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citewise.llm.alignment import align_tokenizers
from citewise.llm.jaccard import near_duplicates
from citewise.llm.language import learn_languages, predict_language
from citewise.llm.lines import dedupe_lines
from citewise.llm.long_repeats import remove_long_repeats
from citewise.llm.mixing import mix_report
from citewise.llm.neighbours import nearest_vectors
from citewise.llm.passages import repeated_passages
from citewise.llm.pieces import PieceModel, encode_and_decode
from citewise.llm.quality import learn_quality, score_quality
from citewise.llm.token_files import read_token_index, write_token_files
from citewise.llm.vector_codes import compress_vectors
from citewise.llm.vectors import near_duplicate_vectors
from citewise.tables import read_table, shared_folder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def tokenizer_path(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, small changes allowed."""
    return repeated_passages(read_table(spark, tables, "documents"))


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every text with a SentencePiece model and decode the ids again.

    piece_ids are the ids; text_crc32 is the checksum of the text that decoding gives back.
    """
    model = PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    decoded = encode_and_decode(read_table(spark, tables, "documents"), model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), F.crc32("text").alias("text_crc32"), "piece_ids")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links between vectors with a cosine of 0.95 or more, as counts and connected components."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose sets of five-word runs are at least 0.8 alike, as clusters with link counts."""
    return near_duplicates(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document by a network that learns from three of four folds."""
    documents = read_table(spark, tables, "documents")
    net = learn_languages(documents.where(fold("doc_id", 4) != 2))
    found = predict_language(documents, net)
    return found.select("row.doc_id", F.coalesce(fold("row.doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document, with weights 5, 2, 1 over the sources in turn."""
    return mix_report(read_table(spark, tables, "documents"), SOURCE_WEIGHTS)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a ranker that learns from four of five folds of the labels."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    scored = score_quality(documents, learn_quality(documents, labels.where(fold("doc_id", 5) != 0)))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def unrepeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or within two byte edits."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return dedupe_lines(documents).select("doc_id", "n_lines", "n_dropped", "text")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as compressed token id files in the cluster's shared folder, and list them from there."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4()}"
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_index(spark, path)


def aligned_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every text, and how common their links are."""
    documents = read_table(spark, tables, "documents")
    return align_tokenizers(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def unrepeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every text without the strings of 200 bytes that start anywhere else too, as sizes and a digest."""
    left = remove_long_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as four one-byte codes, with codebooks of 256 entries that four rounds fit to all vectors."""
    return compress_vectors(read_table(spark, tables, "embeddings"))
