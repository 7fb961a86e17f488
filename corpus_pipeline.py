"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from floodmark.llm.jaccard import JaccardJoin
from floodmark.llm.lexicon import resolve_vocabulary_path
from floodmark.llm.packing import pack_documents
from floodmark.llm.pii import fit_pii_model
from floodmark.llm.queries import PACKING_TOKENIZER, train_quality_model, read_table
from floodmark.llm.repeats import remove_repeats
from floodmark.storage.scratch import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return train_quality_model(docs, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 200 bytes that still occur more than once in the corpus."""
    return remove_repeats(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return fit_pii_model(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their IDs, into 4,096-token sequences."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs
