"""Streaming version of the orchestrated cycle: upsert Bronze, merge the batch's jobs into Gold, log the run.

The result is equivalent to one upsert and one load-time merge per cycle, in chronological order, regardless of
micro-batch boundaries. That merge never updates a Gold row's workspace name, so Gold keeps the name that
Bronze held at the end of the job's earliest cycle. Bronze tracks that name in the ``opening_name`` column.

Bronze rows that were pending before the stream started are handled by ``plans.promote.process_loaded``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators import bronze
from smeltery.operators.gold import LOAD_TIME
from smeltery.operators.merge import incoming, kept, compute_upsert_changes, stored
from smeltery.operators.records import validate_with_aliases
from smeltery.plans.run_log import build_log_entry
from smeltery.plans.steps import admit_records, get_fetch_error, upsert_changes
from smeltery.schemas import (
    CYCLE,
    GOLD,
    KEY,
    LAST_LOADED,
    NAME,
    RESPONSES,
    RUN_LOG,
    STAMP,
    WORKSPACE,
)
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.bronze import key_counts
from smeltery.streaming.runner import (
    EVERY_CYCLE,
    MicroBatch,
    Schedule,
    start_file_stream,
    utc_now,
)

_OPENING_NAME = "opening_name"
_FROM_STREAM = "inserted_by_stream"

_STREAM_BRONZE = bronze.TRACKED_BRONZE.plus(
    **{
        _OPENING_NAME: "struct<cycle_at: timestamp_ntz, response: bigint, pos: int, name: string>"
    }
)
_STREAM_GOLD = GOLD.plus(**{_FROM_STREAM: "boolean"})


def start_cycles(
    warehouse: Warehouse, responses_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Start a stream that runs a full cycle on each micro-batch of landed feed responses."""
    return start_file_stream(
        warehouse, "cycles", RESPONSES, responses_folder, run_batch, schedule
    )


def run_batch(batch: MicroBatch) -> dict[str, int]:
    """Run one cycle: upsert Bronze, merge into Gold, then append a run log entry."""
    transaction = batch.update
    with admit_records(transaction, validate_with_aliases(batch.rows)) as ingested:
        upserts = bronze.upsert_in_any_order(
            ingested.stored_rows(transaction, _STREAM_BRONZE),
            bronze.merge_arrivals_per_job(
                ingested.arrivals, **{_OPENING_NAME: _opening_name()}
            ),
            **{_OPENING_NAME: least(stored(_OPENING_NAME), incoming(_OPENING_NAME))},
        )
        bronze_result = upsert_changes(transaction, _STREAM_BRONZE, upserts)
    gold_df = transaction.read_matching(
        _STREAM_GOLD, bronze_result.rows.select(KEY), bronze_result.count
    )
    gold_count = upsert_changes(
        transaction, _STREAM_GOLD, _gold_changes(gold_df, bronze_result.rows)
    ).count
    counts = {
        "accepted": ingested.accepted,
        "rejected": ingested.rejected,
        "gold_rows": gold_count,
        **key_counts(bronze_result),
    }
    error = get_fetch_error(batch.rows, ingested.bound)
    transaction.append(
        RUN_LOG,
        build_log_entry(
            transaction.spark, batch.name, batch.started, utc_now(), error, **counts
        ),
    )
    return counts


def _opening_name() -> Column:
    """Select the workspace name from the last record of the earliest cycle. Bitwise NOT reverses the sort order."""
    tiebreakers = [
        bitwise_not("response_id").alias("response"),
        bitwise_not("pos").alias("pos"),
    ]
    return F.min(struct(CYCLE, *tiebreakers, col(NAME).alias("name")))


def _gold_changes(gold_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compute Gold upserts. A late-arriving earlier cycle can update the workspace only on rows this stream inserted."""
    workspace = {WORKSPACE: incoming(WORKSPACE), NAME: incoming(_OPENING_NAME)["name"]}
    workspace_updates = {
        c: when(stored(_FROM_STREAM), value).otherwise(stored(c))
        for c, value in workspace.items()
    }
    return compute_upsert_changes(
        gold_df,
        bronze_df,
        update_when=lit(True),
        computed={
            **LOAD_TIME.derive(incoming),
            **workspace,
            STAMP: incoming(LAST_LOADED),
            _FROM_STREAM: lit(True),
        },
        on_update={**workspace_updates, **kept(_FROM_STREAM)},
    )
