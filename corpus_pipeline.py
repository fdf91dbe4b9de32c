"""Pipeline from raw documents to packed training sequences, built on the operators in :mod:`hirelake.llm`.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. Filtering
stages return a subset of their input rows unchanged, including any extra columns. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import language, line_labelling, packing, queries, simhash
from hirelake.llm.batches import repartition_small_corpus
from hirelake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop texts with an unknown language or no letters.

    Unlabelled documents are filtered by the same rules.
    """
    return language.keep_known_languages(docs, language.train_language_models(docs))


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    labelled_lines = line_labelling.weakly_labelled_lines(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return line_labelling.keep_content_documents(
        docs, line_labelling.fit_line_model(labelled_lines)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the lowest id per group of near or exact duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the segments of the packed training sequences, with their ids."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, queries.PACKED_END_ID, queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_content),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in shared scratch space."""
    docs = repartition_small_corpus(queries.read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
