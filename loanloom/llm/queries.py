"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from loanloom.llm import byte_bpe
from loanloom.llm.collocations import find_collocations
from loanloom.llm.divergence import compute_source_divergence
from loanloom.llm.domains import DomainClassifier, train_domain_classifier
from loanloom.llm.fuzzy_lines import dedup_lines
from loanloom.llm.graph_search import build_index, find_nearest_neighbours
from loanloom.llm.inner_products import find_top_inner_products
from loanloom.llm.mixing import (
    MixtureConfig,
    compute_mixing_rates,
    tempered_source_shares,
)
from loanloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicate_groups
from loanloom.llm.packing import pack
from loanloom.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    generate_synthetic_examples,
    train_tagger,
)
from loanloom.llm.staging import bounded_sample, join_lookup, map_batches, measured
from loanloom.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model

LOW_QUALITY = "low_quality"
# Target token shares of the mixture: high-quality text by language, plus a small share of low-quality text.
DOMAIN_SHARES = {"en": 0.50, "de": 0.18, "fr": 0.16, "es": 0.12, LOW_QUALITY: 0.04}
MAX_DOMAIN_EXAMPLES = 8_000
NUM_FOLDS = 5
QUERY_ID_STRIDE = 50


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the held-out fold, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    return train_toxicity_model(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def build_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train the domain classifier on the labelled documents. A high-quality document's domain is its language."""
    labels = read(spark, data_dir, "labels").filter(
        col("quality").isNotNull() & ~is_held_out()
    )
    sampled_labels = measured(
        bounded_sample(
            labels.select("doc_id", "quality"), MAX_DOMAIN_EXAMPLES, xxhash64("doc_id")
        )
    )
    labelled = join_lookup(
        read(spark, data_dir, "documents").select("doc_id", "text", "lang"),
        sampled_labels,
        "doc_id",
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    return train_domain_classifier(
        labelled.select("text", domain.alias("domain")), MAX_DOMAIN_EXAMPLES
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), NearDuplicateConfig(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and token ID checksum of each document chunk. Every chunk fills a whole sequence."""
    chunks = pack(read(spark, data_dir, "documents"))
    columns = [name for name in chunks.columns if name != "token_ids"]
    with_checksums = map_batches(
        chunks,
        _checksum_batches,
        ", ".join(f"{name} long" for name in [*columns, "ids_crc32"]),
    )
    offset = lit(0).cast("long").alias("offset")
    return with_checksums.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_id",
    )


def _checksum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, offsets = (
            batch["token_ids"].values.to_numpy().astype("<u4"),
            batch["token_ids"].offsets.to_pylist(),
        )
        checksums = pa.array(
            [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.int64(),
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate for a corpus-sized mixture with ``DOMAIN_SHARES`` and tempered sources."""
    documents = read(spark, data_dir, "documents")
    config = MixtureConfig(DOMAIN_SHARES, tempered_source_shares(documents))
    return compute_mixing_rates(
        documents, build_domain_classifier(spark, data_dir), config
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read(spark, data_dir, "documents")
    score = toxicity_score(documents, build_toxicity_model(spark, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and digest of each document's pattern spans, and all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(
        documents, train_tagger(generate_synthetic_examples(documents))
    ).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours by cosine similarity for every 50th vector ID."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products of the quantized embeddings for every 50th vector ID."""
    vectors = read(spark, data_dir, "embeddings")
    return find_top_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to the other sources in its language, and its 50 most overrepresented terms."""
    return compute_source_divergence(read(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    vocabulary = byte_bpe.load_vocabulary(spark)
    return byte_bpe.decode(
        byte_bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigrams and trigrams by association score."""
    return find_collocations(read(spark, data_dir, "documents"))
