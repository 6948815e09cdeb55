"""Builders for small synthetic corpora."""

import random
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = ["ba", "de", "fi", "go", "ku", "lé", "ma", "nö", "pi", "ra", "so", "tu"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "_salt blocks capture content copies count document fingerprint id key layout length line "
    "message numbers part piece pool row score serial site size vector width"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def table(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = [name for name in _INTERNAL_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: F.lit(f"my {name}") for name in extra_columns})
