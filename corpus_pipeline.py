"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one, and all but the last preserve the `documents` schema.
Null, empty and very long texts, duplicate rows and empty tables are handled as documented by each operator.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.llm.jaccard_join import drop_near_duplicates
from vacancyflow.llm.mixing import build_balanced_mixture
from vacancyflow.llm.packing import pack_pieces
from vacancyflow.llm.pii import mask_pii
from vacancyflow.llm.quality_rules import filter_by_quality
from vacancyflow.llm.queries import read_corpus_table
from vacancyflow.llm.tokens import tokenize
from vacancyflow.session import build_session
from vacancyflow.storage import materialize_iteration

# Spark config key for the mixture weights, as JSON, e.g. {"lang": {"en": 2, "*": 1}}.
TARGETS_SETTING = "spark.vacancyflow.mixtureTargets"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules; null and empty texts are dropped."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates; null ids sort last."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute `n_chars`.

    Null and empty texts are unchanged. Very long texts are masked in full, and duplicate rows are preserved.
    """
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, balancing source, language and topic or using the configured weights.

    A null source or language is its own category, texts with no words have zero weight, and duplicate rows are
    kept or dropped together.
    """
    return build_balanced_mixture(
        docs, targets=json.loads(spark.conf.get(TARGETS_SETTING, "{}"))
    ).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the EOS token, very long texts are split, and duplicate rows are each packed.
    """
    return pack_pieces(tokenize(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_iteration(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
