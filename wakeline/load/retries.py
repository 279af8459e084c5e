"""Simulate what reruns of a load publish when `remember_rejects` is disabled.

A report rejected for deviating from its predecessor is compared with different rows in the next run
and may then pass validation. Several reruns can therefore append rows even though the source is unchanged.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.load import stages
from wakeline.load.feed import Feed
from wakeline.operators.joins import Lookup
from wakeline.operators.sequences import build_derived_sequences
from wakeline.sources.scratch import checkpoint


def simulate_reruns(reports: DataFrame, silver: DataFrame, feed: Feed) -> DataFrame:
    """Simulate reruns until one appends nothing, and return the appended rows with `run_no` starting at 2.

    `silver` is the target table after the initial load of `reports`. Each iteration keeps only the
    reports a rerun would extract, and only for entities that gained rows in the previous run, since
    validation results for the other entities can no longer change.
    """
    deduplicated = stages.keep_most_complete(
        stages.normalize_entity(reports.select(*feed.columns), feed), feed
    )
    pending, sequences = build_derived_sequences(
        stages.filter_unpublished(deduplicated, silver, feed), [feed.entity], feed.time
    )
    existing_keys = checkpoint(stages.find_overlapping_keys(pending, silver, feed))
    run_outputs = []
    for run_no in count(2):
        valid_rows = stages.validate(pending, feed, sequences).filter("NOT rejected")
        candidates = stages.to_published_rows(
            stages.enrich(valid_rows, feed, sequences), feed
        ).drop(*feed.features)
        appended = Lookup(
            stages.exclude_existing_keys(candidates, existing_keys, feed),
            feed.stored_key,
        )
        run_outputs.append(appended.table.withColumn("run_no", F.lit(run_no)))
        if not appended.n_rows:
            return reduce(DataFrame.union, run_outputs)
        existing_keys = existing_keys.union(appended.table.select(*feed.stored_key))
        changed_entity_rows = pending.join(appended.hinted, feed.entity, "left_semi")
        unpublished = stages.filter_unpublished(
            changed_entity_rows, appended.hinted, feed
        )
        pending, sequences = build_derived_sequences(
            unpublished, [feed.entity], feed.time
        )
