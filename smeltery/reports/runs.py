"""Run log reports: per-run results, daily health, outages and row-level lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from smeltery.functions.numbers import sum_or_zero
from smeltery.functions.times import (
    day_of,
    floor_time,
    interval,
    descending_time_key,
    seconds_between,
)
from smeltery.functions.variants import get_scalar, with_json_object
from smeltery.operators.intervals import find_covering_intervals
from smeltery.operators.ordered import max_before, with_running_measures
from smeltery.schemas import (
    CYCLE_SECONDS,
    KEY,
    ORCHESTRATOR,
    RUN_END,
    RUN_FAILED,
    RUN_START,
    RUN_SUCCEEDED,
    RUN_UNKNOWN,
    STAMP,
)
from smeltery.session import materialize


def run_summary(run_log: DataFrame) -> DataFrame:
    """Extract each run's ingestion and promotion results from its JSON details, with defaults for missing fields."""
    details = col("details")

    def extract_status(step: str) -> Column:
        status = nullif(get_scalar(details, f"$.{step}.status", "string"), lit(""))
        return coalesce(status, lit(RUN_UNKNOWN)).alias(f"{step}_status")

    def extract_row_count(step: str, field: str) -> Column:
        return zeroifnull(get_scalar(details, f"$.{step}.{field}", "bigint")).alias(
            f"{step}_registros"
        )

    return with_json_object(run_log, "detalhes", "details").select(
        "id",
        "workflow_name",
        extract_status("ingestao"),
        extract_row_count("ingestao", "registros_processados"),
        extract_status("processamento"),
        extract_row_count("processamento", "registros_gold"),
        seconds_between(col(RUN_START), col(RUN_END)).alias("duracao_segundos"),
        col(RUN_END).alias("timestamp_conclusao"),
    )


def run_health_daily(run_log: DataFrame) -> DataFrame:
    """Count failed, unfinished, overrunning and overlapping runs, and rows processed, per workflow and day."""
    start = col(RUN_START)
    end = col(RUN_END)
    status = col("status")
    max_previous_end = max_before(when(start.isNotNull(), end))
    runs = with_running_measures(
        run_log, ["workflow_name"], [RUN_START, "id"], busy_until=max_previous_end
    )
    return runs.groupBy("workflow_name", day_of(start).alias("run_day")).agg(
        count("*").alias("runs"),
        count_if(status == RUN_SUCCEEDED).alias("succeeded"),
        count_if(status == RUN_FAILED).alias("failed"),
        count_if(end.isNull()).alias("unfinished"),
        count_if(seconds_between(start, end) > CYCLE_SECONDS).alias("overruns"),
        count_if(start < col("busy_until")).alias("overlapping"),
        sum_or_zero("quantidade_processada").alias("rows_processed"),
        sum_or_zero("quantidade_erros").alias("row_errors"),
    )


def run_outages(run_log: DataFrame) -> DataFrame:
    """Find outages: consecutive cycles with no successful orchestrator run, between two successful cycles."""
    slot = col("slot")
    has_success = col("served")
    cycle_interval = interval(f"{CYCLE_SECONDS} seconds")
    runs = run_log.filter(
        (col("workflow_name") == ORCHESTRATOR) & col(RUN_START).isNotNull()
    )
    slots = runs.groupBy(
        floor_time(col(RUN_START), CYCLE_SECONDS // 60).alias("slot")
    ).agg(
        bool_or(col("status").eqNullSafe(RUN_SUCCEEDED)).alias("served"),
        count("*").alias("runs"),
    )
    gaps = (
        with_running_measures(
            materialize(slots, "slots"),
            [],
            [slot],
            last_served=max_before(when(has_success, slot)),
        )
        .groupBy((col("last_served") + cycle_interval).alias("outage_start"))
        .agg(
            F.max(when(has_success, slot)).alias("outage_end"),
            sum_or_zero(when(~has_success, col("runs"))).alias("attempts"),
        )
    )
    missed_slots = call_function(
        "div", col("outage_end") - col("outage_start"), cycle_interval
    )
    return gaps.filter(missed_slots > 0).select(
        "outage_start", "outage_end", missed_slots.alias("missed_slots"), "attempts"
    )


def gold_run_lineage(gold: DataFrame, run_log: DataFrame) -> DataFrame:
    """For each Gold row, count the runs active at its write timestamp and return the most recently started one."""
    start, end = col(RUN_START), col(RUN_END)
    candidate_run = struct(
        descending_time_key(start).alias("age"), "id", "workflow_name", "status"
    )
    run_intervals = (
        run_log.filter(start <= end)
        .select("id", start, end, candidate_run)
        .toDF("id", "start", "end", "choice")
    )
    return find_covering_intervals(
        gold.select(KEY, STAMP).toDF("id", "at"), run_intervals
    ).selectExpr(
        f"id AS {KEY}",
        f"at AS {STAMP}",
        "covering AS candidate_runs",
        "best.id AS run_id",
        "best.workflow_name AS workflow_name",
        "best.status AS run_status",
    )
