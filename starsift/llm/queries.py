"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import packing, pieces, quality_model, quality_rules, warc
from starsift.llm.archive import Archive
from starsift.llm.byte_network import ByteNetwork
from starsift.llm.columns import to_utf8_bytes, to_valid_text
from starsift.llm.neighbours import NeighbourGraph
from starsift.llm.repeats import remove_duplicate_substrings
from starsift.llm.sharding import shuffle_into_shards
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.llm.token_counts import count_tokens
from starsift.llm.words import vocabulary_path
from starsift.llm.workspace import ScratchDirectory, Workspace
from starsift.sources.frames import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
QUALITY_THRESHOLD = 0.7
# The pages table has no capture timestamp, so use a fixed one.
CAPTURED_AT = datetime(2024, 10, 15, tzinfo=UTC)
NUM_SHARDS = 24


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's UTF-8 bytes and tokens, and flag documents that exceed the 2,048-token context length."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", F.length(to_utf8_bytes("text")).cast("long")
    )
    counts = count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER), keep=["doc_id", "n_bytes"]
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return quality_rules.add_quality_metrics(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning the columns of :func:`packed_pieces` plus the token ``ids``."""
    limits = packing.SequenceLimits(tokens=CONTEXT_LENGTH, loss_tokens=CONTEXT_LENGTH)
    packed = packing.pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER), EOS_TOKEN_ID, limits
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    doc_tokens = F.col("example_tokens").alias("doc_tokens")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        doc_tokens,
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = NeighbourGraph.build(embeddings, NUM_NEIGHBOURS)
    return graph.audited_search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", F.length(to_utf8_bytes("text")).cast("long")
    )
    return remove_duplicate_substrings(docs, keep=["doc_id", "n_bytes"]).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_model.score(
        docs, train_quality_model(spark, data_dir), keep=["doc_id"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the model used by :func:`quality_scores`, excluding the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_model.fit(docs, labels.filter(~_is_held_out()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages in a content-addressed archive, export it to WARC files, and read the records back.

    Among pages with identical payloads, the lowest id is the response record and the rest are revisits of it.
    """
    archive_dir = ScratchDirectory(spark, "archive")
    warc_dir = ScratchDirectory(spark, "warc")
    captures = warc.build_response_records(
        read_table(spark, data_dir, "pages"), CAPTURED_AT
    )
    archive = Archive.create(captures, archive_dir.path, "page_id")
    warc.write_warc(archive.deduplicated_records(), f"{warc_dir.path}/crawl")
    archive_dir.remove()

    header = F.col("header")
    records = Workspace(spark, "records").store(
        warc.read_warc(spark, f"{warc_dir.path}/crawl").select(
            warc.field(header, warc.PAGE_FIELD).cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            warc.sha1_base32(F.col("payload")).alias("payload_digest"),
            warc.field(header, "WARC-Type").alias("record_type"),
            F.coalesce(
                warc.field(header, "WARC-Refers-To"),
                warc.field(header, "WARC-Record-ID"),
            ).alias("response"),
        )
    )
    warc_dir.remove()
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    return responses.unionByName(
        revisits.join(originals, "response"), allowMissingColumns=True
    ).drop("response")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the lowest id in its connected component.

    Two documents share an edge if the Hamming distance between their fingerprints is at most 4.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode to the original text."""
    model_path = vocabulary_path(SENTENCEPIECE_MODEL)
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(to_valid_text("text"), 256)
    )
    encoded = pieces.round_trip(
        docs, model_path, keep=["doc_id", "text_sha256"]
    ).select("doc_id", "text_sha256", "coded.*")
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 shards, balanced to within one row."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 8).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
