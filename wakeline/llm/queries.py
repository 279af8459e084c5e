"""Queries that apply the corpus operators to the tables in a data directory, returning one row per input row.

The directory holds `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. Long outputs are
reported as SHA-256 digests, so that two runs can be compared cheaply. `queries_sql` provides equivalent
DuckDB SQL where possible.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.columns import WHITESPACE_PATTERN
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.html_extraction import extract_main_text
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import plan_curriculum, rotating_schedules
from wakeline.llm.quality import classify_quality
from wakeline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from wakeline.llm.simhash import near_duplicate_groups
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from wakeline.sources.tables import table_location

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)

# Mean weights are 1, 2 and 3. Training starts on a nearly uniform mix and shifts toward higher-weight sources.
CURRICULUM = rotating_schedules([(1.5, 0.5), (2, 2), (2.5, 3.5)])


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus that span at least three lines or more than 50 words."""
    return remove_repeated_lines(_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    scored_df = classify_quality(
        _texts(spark, data_dir), training_labels(spark, data_dir), keep=["doc_id"]
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of 35 or more words, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    deduped_df = remove_repeated_passages(_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matched items."""
    matches_df = find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first training position."""
    plan_df = plan_curriculum(
        read_corpus_table(spark, data_dir, "documents"),
        CURRICULUM,
        keep=["doc_id", "source"],
    )
    first_position = F.get("draws.position", 0).alias("position")
    mix_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return mix_df.orderBy(F.coalesce("position", F.lit(1)), "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, returning the allow/block verdict and the matching rule."""
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches.

    Base rules report the whole match, so an assignment's span starts at the key name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: ColumnLike) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_texts(spark, data_dir), rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
