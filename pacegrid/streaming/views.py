"""Daily materialized views maintained incrementally from a stream.

A correction retracts an earlier value and may arrive arbitrarily late, so each view stores the
latest version of every key alongside its aggregates. Each micro-batch looks up the affected keys
and applies the resulting delta. The sums are exact, so retractions leave no rounding error.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacegrid.sources.journaled_table import JournaledTable
from pacegrid.sources.tables import Tables
from pacegrid.storage import join_path, materialize, releasing_steps
from pacegrid.streaming.messages import RECORD_KEY
from pacegrid.streaming.runner import StreamConfig, open_stream, run_batches

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ViewStateSpec:
    """Definition of the keyed state that a view builds from the ``log`` table.

    ``extract`` converts log records to state rows with a ``day`` column. ``merge`` reduces them to
    one row per day and ``key``. Rows with the same day and ``subject``, a subset of the key, are
    always aggregated together. The first ``subject`` column must not be null.
    """

    log: str
    extract: Transform
    merge: Transform
    key: Sequence[str]
    subject: Sequence[str]


def maintain_materialized_view(
    tables: Tables,
    folder: str,
    config: StreamConfig,
    state_spec: ViewStateSpec,
    group_cols: Sequence[str],
    aggregate: Transform,
) -> DataFrame:
    """Maintain and return ``<folder>/current``, the result of ``aggregate`` on the latest state.

    ``aggregate`` must return ``group_cols``, including ``day``, and sums that are additive across
    subjects. Groups whose sums are all zero are dropped.
    """
    spark = tables.spark
    progress_folder = join_path(folder, "progress")
    stream = state_spec.extract(
        open_stream(tables, state_spec.log, progress_folder, config)
    )
    key_cols = ["day", *state_spec.key]
    subject_cols = ["day", *state_spec.subject]
    state = JournaledTable(
        spark, join_path(folder, "latest"), stream.schema, key_cols, state_spec.merge
    )
    empty_view = aggregate(state.read([]))
    sum_cols = [name for name in empty_view.columns if name not in group_cols]

    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        totals = partial_sums.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals.filter(
            F.greatest(F.lit(False), *(F.col(name) != 0 for name in sum_cols))
        )

    view = JournaledTable(
        spark,
        join_path(folder, "current"),
        empty_view.schema,
        group_cols,
        merge_partial_sums,
    )

    @releasing_steps(spark)
    def refresh_view(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(state_spec.merge(batch))
        # Update the view first, because its delta depends on the state from before this batch.
        if batch_id >= view.next_batch():
            previous_state = materialize(
                state.matching(updates, subject_cols, state_spec.subject[0])
            )
            retractions = aggregate(previous_state).withColumns(
                {name: -F.col(name) for name in sum_cols}
            )
            additions = aggregate(state_spec.merge(previous_state.unionByName(updates)))
            delta = materialize(additions.unionByName(retractions))
            view.apply(delta, batch_id)
        state.apply(updates, batch_id)

    run_batches(stream, progress_folder, config, refresh_view)
    return view.read()


def append_deduplicated(
    tables: Tables,
    folder: str,
    config: StreamConfig,
    extract: Transform,
    enrich: Transform = lambda df: df,
) -> DataFrame:
    """Append rows extracted from the message log to ``<folder>/current``, deduplicated by record key.

    ``extract`` must keep the record key and add a ``day`` column. The duplicate lookup is limited
    to the batch's days and offset range. ``enrich`` is applied to the new rows.
    """
    progress_folder = join_path(folder, "progress")
    stream = extract(open_stream(tables, "topic_records", progress_folder, config))
    table = JournaledTable(
        tables.spark, join_path(folder, "current"), enrich(stream).schema
    )

    @releasing_steps(tables.spark)
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        existing = table.matching(incoming, ["day", *RECORD_KEY], "offset_no")
        table.apply(
            enrich(incoming.join(existing, list(RECORD_KEY), "left_anti")), batch_id
        )

    run_batches(stream, progress_folder, config, append_batch)
    return table.read()
