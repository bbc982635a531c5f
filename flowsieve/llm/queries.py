"""Predefined reports on the tables in a data directory, each a function of `(spark, data_dir)`.

Each report runs an operator over a full table and summarizes its texts, spans and IDs as counts and
digests, which are easy to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.expressions import WHITESPACE_CHARS, text_or_empty
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.minhash import SimilarityConfig
from flowsieve.llm.near_duplicates import group_near_duplicates
from flowsieve.llm.neighbour_vote import fit_knn_classifier
from flowsieve.llm.packing import pack_documents
from flowsieve.llm.pii import find_pii
from flowsieve.llm.pii_kinds import BASE_KINDS
from flowsieve.llm.quality import evaluate_quality
from flowsieve.llm.sharding import assign_shards
from flowsieve.llm.substrings import remove_repeated_spans
from flowsieve.llm.tokens import count_tokens, tokenizer_file
from flowsieve.llm.vector_codes import compress_vectors
from flowsieve.operators.joins import salted_join
from flowsieve.session import repartition_if_small
from flowsieve.sources.tables import read_table

NUM_SHARDS = 16
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
FOLDS, LEAST_QUALITY = 5, 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("rejected_by")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text.

    Shards are balanced by row count, so assignments are not stable when a shard is added and
    `grown_shard` is null.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, NUM_SHARDS, identity=doc_sizes.columns).select(
        *doc_sizes.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind_name: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind_name)).cast(
            "long"
        )

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["base"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed in repeated spans, and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace(
            text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matching benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(joined_item_ids, 256),
            contaminated=F.col("n_hit") > 0,
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        *counts.columns[:-1], over_limit.alias("over_limit"), "n_whole"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed sequences."""
    docs = _read_documents(spark, data_dir)
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, SEQUENCE_LENGTH, END_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base phrases."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size("base").cast("long"),
            first_word=F.array_min("base.start").cast("long"),
            last_word=F.array_max("base.start").cast("long"),
            base_labels=F.array_join(F.sort_array(F.array_distinct("base.label")), ","),
            labels=F.array_join("labels", ","),
        ),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier, holding out one fold's labels."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    docs = _read_documents(spark, data_dir)
    model = fit_knn_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
        "similarity",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code and error, its label's total error and the codebook hash."""
    encoded, codebooks = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    encoded = encoded.withColumn("label", F.struct("label"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return salted_join(encoded, label_errors, "label", ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
