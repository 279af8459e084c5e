"""Build a training order from raw documents in five stages, each checkpointed to Parquet.

Each stage is a function of `(spark, docs, data_dir)`. All but the last preserve the input columns.
The data directory provides `labels` to train the quality classifier and `benchmark` for decontamination.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.columns import pack_row, unpack_rows
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import plan_curriculum, training_order
from wakeline.llm.quality import train_quality_model
from wakeline.llm.queries import CURRICULUM, read_corpus_table, training_labels
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.stage_results import StageCheckpoints
from wakeline.session import build_session
from wakeline.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass a quality classifier trained on the labeled documents in `data_dir`.

    Null text is scored as an empty string, and long text is not truncated. Duplicate rows get the same
    prediction, and empty input returns empty output. Extra columns are preserved regardless of name.
    """
    model = train_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    return docs.filter(model.passes("text"))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute `n_chars`.

    Documents with every line removed are dropped. Null and blank texts are kept, and long text is not
    truncated. Duplicate rows get the same result, and empty input returns empty output. Extra columns
    are preserved regardless of name.
    """
    row_without_text = pack_row().withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(
        docs.select(row_without_text, "doc_id", "text")
    ).filter("n_removed = 0 OR text <> ''")
    return unpack_rows(
        deduped_df, {"text": "text", "n_chars": F.length("text").cast("long")}
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near duplicates.

    Null and blank texts form one group, and long text is hashed in full. Duplicate rows are reduced to
    one, and empty input returns empty output. Extra columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and blank texts are kept, and long text is not truncated. Duplicate rows get the same result,
    and empty input returns empty output. Extra columns are preserved regardless of name.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the training order: one row per use of a document, with its `epoch`, `words` and `position`.

    Null and blank texts are never sampled, and long text is counted in full. A null source is treated
    as its own source. Duplicate rows count as separate documents, and empty input returns empty output.
    Extra columns are preserved unless they conflict with an output of `plan_curriculum` or `training_order`.
    """
    return training_order(plan_curriculum(docs, CURRICULUM))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the training order.

    If `output` is set, each stage's result is saved there, and an interrupted run resumes after its
    last completed stage. Otherwise, results are stored in the cluster's checkpoint directory until
    the application ends.
    """
    checkpoints = StageCheckpoints(
        spark, output or create_scratch_folder(spark, "corpus"), data_dir
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.stored(name, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, logging each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training order."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
