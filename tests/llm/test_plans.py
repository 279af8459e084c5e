"""Test the corpus operators' physical plans when no input is small enough to broadcast."""

import re

import pytest

from tests.llm.corpora import documents
from tests.sessions import session_conf
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.html_extraction import extract_main_text
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import plan_curriculum
from wakeline.llm.queries import CURRICULUM
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.sources.scratch import materialize

OPERATORS = {
    "lines": remove_repeated_lines,
    "passages": remove_repeated_passages,
    "near_duplicates": drop_near_duplicates,
    "contamination": lambda docs: drop_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "source AS text")
    ),
    "curriculum": lambda docs: plan_curriculum(docs, CURRICULUM),
    "main_text": lambda docs: extract_main_text(docs, url="source", html="text"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_shuffles_full_rows_once_and_preserves_columns_of_any_type(
    spark, as_if_large, capsys, operator
):
    extra_columns = [
        "timestamp'2024-03-10 12:00:00' AS seen",
        "map('a', array(1.5)) AS tags",
    ]
    docs = materialize(
        documents(spark, [(1, "some words"), (2, "web")]).selectExpr(
            "*", "'web' AS source", *extra_columns
        )
    )
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = operator(docs)
        result_df.explain("formatted")
        row = result_df.collect()[0]
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )
    assert (row.seen, row.tags) == docs.first()[3:]
