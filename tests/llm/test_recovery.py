"""Tests that operators return the same rows when Spark tasks fail and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, generate_text, normalize_rows
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.html_extraction import extract_main_text
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import plan_curriculum
from wakeline.llm.quality import classify_quality
from wakeline.llm.queries import CURRICULUM
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.sources.scratch import materialize

OPERATORS = {
    "lines": remove_repeated_lines,
    "passages": remove_repeated_passages,
    "near_duplicates": drop_near_duplicates,
    "quality": lambda docs: classify_quality(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    ),
    "html": lambda docs: extract_main_text(
        docs.selectExpr("'http://a/' || doc_id AS url", "'<p>' || text AS html")
    ),
    "benchmark": lambda docs: find_contamination(
        docs, docs.filter("doc_id < 3").toDF("item_id", "text")
    ),
    "mixing": lambda docs: plan_curriculum(
        docs.selectExpr("*", "string(doc_id % 4) AS source"), CURRICULUM
    ),
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    rng = random.Random(3)
    texts = ["\n".join(generate_text(rng, 12) for _ in range(4 + i)) for i in range(14)]
    docs = materialize(documents(spark, list(enumerate(texts + texts[:6]))))
    expected = normalize_rows(OPERATORS[name](docs).collect())
    assert expected
    assert (
        normalize_rows(OPERATORS[name](fail_first_attempt(docs)).collect()) == expected
    )
