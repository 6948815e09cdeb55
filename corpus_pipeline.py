"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.llm import line_dedup, mixing, packing, queries, simhash, toxicity
from junctionflow.llm.runtime import stored


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines whose template appears in an earlier document. No documents are dropped."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows."""
    return mixing.mix(docs, queries.source_weights, queries.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token ids, into 1024-token sequences."""
    chunks = packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
