"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.llm.byte_bpe import decode_documents, encode_documents
from floodmark.llm.frames import apply_corpus_settings
from floodmark.llm.hamming import find_nearest_codes
from floodmark.llm.jaccard import JaccardJoin
from floodmark.llm.lexicon import resolve_vocabulary_path
from floodmark.llm.main_text import extract_main_text
from floodmark.llm.neighbour_graph import NeighbourDescent
from floodmark.llm.packing import pack_documents
from floodmark.llm.pii import PII_TYPES, fit_pii_model
from floodmark.llm.pii_labelers import RULE_BASED_PII_TYPES
from floodmark.llm.quality import QualityModel, fit_quality_model
from floodmark.llm.repeats import find_repeats
from floodmark.llm.vectors import binary_quantize
from floodmark.llm.warc import read_archives, write_archives
from floodmark.storage.scratch import scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_corpus_settings(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for evaluating the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (same label, cosine similarity of at least 0.93) and connected component."""
    return (
        NeighbourDescent()
        .run(read_table(spark, data_dir, "embeddings"))
        .vectors.drop("node")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives (in scratch space by default) and read back the record metadata."""
    output_dir = archive_dir or scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = read_archives(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span.kind, span.start, span.end).alias("text")
            return F.struct(
                F.array_position(F.lit(list(PII_TYPES)), span.kind), span.start, text
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_pii_model(docs)
        .find(docs)
        .select(
            "doc_id",
            *(count_spans(pii_type.name) for pii_type in RULE_BASED_PII_TYPES),
            F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by sign-bit Hamming distance for each id divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.where(F.col("id") % query_step == 0), codes, k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted class and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, data_dir)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
