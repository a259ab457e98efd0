"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. All but the last preserve the input columns, and
each result is materialized in the cluster's checkpoint directory before the next stage reads it.

The first stage drops null and empty texts, and the third drops duplicate rows. Each stage also
accepts such rows when run standalone, as its operator documents. Empty input yields no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.boilerplate import drop_boilerplate
from defectlens.llm.decontamination import drop_contaminated
from defectlens.llm.near_duplicates import drop_near_duplicates
from defectlens.llm.quality import drop_low_quality
from defectlens.llm.queries import quality_rules, read_corpus_table, training_sequences
from defectlens.sinks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs, quality_rules(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents left empty and recompute ``n_chars``.

    Each line is kept in the first document that contains it. Otherwise a text duplicated across
    many sources would be removed entirely, leaving the next stage no copy to keep.
    """
    cleaned_docs = drop_boilerplate(docs, keep_first=True)
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
