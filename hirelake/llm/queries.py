"""Queries that run each operator on a folder of corpus tables with production settings.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``). When an operator's
output is as large as the corpus, the query returns a digest of it instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, language, line_labelling, token_files
from hirelake.llm.batches import repartition_small_corpus
from hirelake.llm.embedding_dedup import find_embedding_groups
from hirelake.llm.licences import scan_licences
from hirelake.llm.packing import pack_documents
from hirelake.llm.quality_ranking import classify_quality
from hirelake.llm.simhash import SimHash, find_near_duplicate_groups
from hirelake.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from hirelake.sources import filesystem
from hirelake.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
PACKED_END_ID, STORED_END_ID = 1, 0
SIMHASH = SimHash(shingle_words=3, max_distance=3, seed=42)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal(f"{folder}/{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of each document, holding out a fifth of the labels to evaluate the classifier."""
    is_held_out = _assign_fold(5) == 0
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    scored = classify_quality(
        _read_documents(spark, folder), train_labels, cut_score=0.3
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "strength",
        "quantile",
    )


def content_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, its content ratio, and whether it passes the filter."""
    documents = _read_documents(spark, folder)
    lines = line_labelling.weakly_labelled_lines(
        documents, read_table(spark, folder, "labels")
    )
    return line_labelling.label_lines(
        documents, line_labelling.fit_line_model(lines)
    ).drop("text", "content")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licences(_read_documents(spark, folder)).drop("text")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    pieces = pack_documents(
        _read_documents(spark, folder), tokenizer_path, PACKED_END_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_embedding_groups(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    decoded = bpe.encode_texts(
        _read_documents(spark, folder), tokenizer_path, and_decode=True
    )
    digests = (
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, folder), SIMHASH)
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents to evaluate the models."""
    documents = _read_documents(spark, folder, "lang")
    is_held_out = _assign_fold(4) == 2
    models = language.train_language_models(documents.filter(~is_held_out))
    predictions = language.identify_languages(documents.drop("lang"), models)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files (to scratch space by default), read them back and summarise each document."""
    output_folder = output_folder or create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    token_files.write_token_files(
        _read_documents(spark, folder), output_folder, tokenizer_path, STORED_END_ID
    )
    stored = token_files.read_token_files(spark, output_folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block decision for each page's URL, with the matching rule or the probability."""
    return filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return repartition_small_corpus(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_columns)
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
