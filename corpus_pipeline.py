"""From raw documents to a training corpus: filter, de-duplicate, mask, mix and encode.

The quality rules drop null and empty texts.  Rows that repeat a document are near copies of each other, so one of them
stays.  Mixing uses a document as often as its domain needs, so a document may occur several times in the result.  A
missing language, source or id is kept as it is, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import TARGETS_OF_GOOD_TEXT, mix
from ledgerlens.llm.pieces import encode_pieces, read_model
from ledgerlens.llm.pii import mask_personal_data
from ledgerlens.llm.quality import keep_good
from ledgerlens.llm.simhash import keep_one_of_each
from ledgerlens.llm.storage import stored
from ledgerlens.sources.profile import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars``, where there is one, follows the new text."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the domains have their target weights."""
    return mix(docs, read_table(spark, sf_dir, "labels"), TARGETS_OF_GOOD_TEXT)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the texts' SentencePiece ids."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("mixing", mix_to_targets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
