"""Run the corpus operators with production settings on a directory of `<table>.parquet` tables."""

import os
from datetime import UTC, datetime
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.llm import (
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from junctionflow.llm.html_extraction import extract_main_text
from junctionflow.llm.neighbours import nearest_neighbours
from junctionflow.llm.text_classifier import Classifier
from junctionflow.sources.scratch import create_scratch_folder

END_ID = 2
MIX_BUDGET = 1.5
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per sorted source, cycling through 3, 1 and 2."""
    return list(islice(cycle([3, 1, 2]), len(sources)))


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `folder` (default: $TOKENIZER_DIR)."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a toxicity classifier, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), source_weights, MIX_BUDGET
    )
    source = F.col("sources")[0]
    return plan.select(
        "doc_id",
        "size",
        source["size"].alias("source_size"),
        source["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        source["name"].alias("source"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a recurring template from each document and report their line numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs).withColumn(
        "n_dropped", F.size("dropped_lines")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's placement and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file(tokenizer_dir), END_ID)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity under a corpus-trained model, and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality.train_language_model(docs))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to a new directory and read back each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = out_dir or f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(pages, archive_dir, datetime.now(UTC))
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )

    def extract_page_id(metadata_column: str) -> Column:
        return F.col(metadata_column)[warc.PAGE_ID].cast(
            pages.schema["page_id"].dataType
        )

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        F.col("response.type").alias("record_type"),
        extract_page_id("original.metadata").alias("refers_to"),
        F.col("request.target_uri").alias("target_uri"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)
