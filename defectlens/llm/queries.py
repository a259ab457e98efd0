"""Queries that run the corpus operators on a directory of tables and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.abusive_words import learn_abusive_stems
from defectlens.llm.boilerplate import strip_boilerplate
from defectlens.llm.decontamination import find_contamination
from defectlens.llm.near_duplicates import find_near_duplicates
from defectlens.llm.packing import pack_sequences
from defectlens.llm.personal_data import find_personal_data
from defectlens.llm.quality import (
    REPEATED_PHRASES,
    TOO_FEW_WORDS,
    Rule,
    assess_quality,
    build_default_rules,
)
from defectlens.llm.repeated_passages import remove_repeated_passages
from defectlens.llm.rows import total_span_length
from defectlens.llm.shingles import SimilarityConfig
from defectlens.llm.token_files import read_token_files, write_token_files
from defectlens.llm.tokens import resolve_tokenizer_path
from defectlens.llm.url_filter import SiteRule, classify_urls, mine_block_rules
from defectlens.llm.warc import read_index, read_records, write_archive
from defectlens.operators.joins import lookup_join
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import materialize, scratch_path

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4, percent=80))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the labels.

    A page is a bad example if a label with the same id marks it as low quality or toxic.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    page_labels = labels.groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max(is_bad).alias("is_bad")
    )
    examples = pages.select("page_id", "url").join(page_labels, "page_id")
    return classify_urls(pages, SITE_RULES, mine_block_rules(examples))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document chunk in the packed training sequences."""
    return training_sequences(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens; return chunks with checksums and ids."""
    sequences = pack_sequences(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def quality_rules(docs: DataFrame, data_dir: str) -> tuple[Rule, ...]:
    """Build the default rules, extending the abusive word list from the labels table if present."""
    spark = docs.sparkSession
    if not Folder(spark, f"{data_dir}/labels.parquet").exists():
        return build_default_rules()
    return build_default_rules(
        learn_abusive_stems(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, and the overall result."""
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    assessed = assess_quality(docs, signal_names, quality_rules(docs, data_dir))
    signals = {name: F.col(name) for name in signal_names}
    base_failed = TOO_FEW_WORDS.rejects(signals) | REPEATED_PHRASES.rejects(signals)
    return assessed.select(
        "doc_id", *signal_names, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and summarize the records read back through its index."""
    path = scratch_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_records(read_index(spark, path), path).select(
        "page_id",
        "record_type",
        F.col("position").alias("index_position"),
        F.coalesce("refers_to_record", "record_id").alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize(records, "records")
    is_response = F.col("record_type") == "response"
    response = F.struct("page_id", "payload_bytes", "payload_digest").alias("response")
    return lookup_join(
        records, records.where(is_response).select("holder", response), ["holder"]
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
        "index_position",
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of 200+ bytes, with a digest of the rest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip lines shared by ten or more sources from each document."""
    return strip_boilerplate(read_corpus_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to compressed token files and summarize the tokens read back."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
