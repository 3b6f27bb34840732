"""Audits of Bronze and Gold, and dry runs of the jobs that write them.

Parquet does not enforce keys or constraints, and Gold has several writers with conflicting logic. These
reports show where the layers are inconsistent and what each job would change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from smeltery.functions import jobs
from smeltery.functions.barriers import evaluate_once
from smeltery.functions.numbers import is_true, percentage
from smeltery.functions.text import lower_ascii
from smeltery.functions.times import day_of, interval, seconds_between
from smeltery.functions.variants import with_json_object
from smeltery.operators.arrivals import is_valid_delivery
from smeltery.operators.gold import (
    FORCE_COMPLETE,
    LOAD_TIME,
    REPAIR,
    SOURCE_TIME,
    GoldWriter,
    mismatched_columns,
    missing_fields,
)
from smeltery.operators.merge import incoming, is_new_key, join_on_key, stored
from smeltery.operators.percentiles import exact_percentiles
from smeltery.operators.records import (
    validate_with_aliases,
    contacts_or_zero,
    is_valid,
    extract_text_fields,
)
from smeltery.schemas import (
    BAND,
    CONTACTS,
    CREATED,
    CYCLE,
    CYCLE_SECONDS,
    DURATION,
    KEY,
    LAST_LOADED,
    NAME,
    PAYLOAD,
    PER_CONTACT,
    PROMOTED,
    REPROCESS,
    STAMP,
    STATUS,
    SUCCESS,
    TYPE,
    UPDATED,
    WORKSPACE,
)
from smeltery.session import materialize


def completeness_audit(gold: DataFrame) -> DataFrame:
    """Return one row with non-null and null counts for size band and time per contact."""
    return gold.agg(
        count("*").alias("total_registros"),
        count(BAND).alias("com_categoria"),
        count(PER_CONTACT).alias("com_tempo"),
        count_if(col(BAND).isNull()).alias("categoria_null"),
        count_if(col(PER_CONTACT).isNull()).alias("tempo_null"),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its label and row count."""
    row_counts = [
        df.agg(lit(label).alias("tabela"), count("*").alias("quantidade"))
        for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


def layer_counts(bronze: DataFrame, gold: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return one row with each table's row count and the number of keys only in Bronze or only in Gold."""
    reconciled = join_on_key(bronze, gold, "full").agg(
        count(incoming(KEY)).alias("bronze_count"),
        count(stored(KEY)).alias("gold_count"),
        count_if(is_new_key()).alias("missing_in_gold"),
        count_if(incoming(KEY).isNull()).alias("orphans_in_gold"),
    )
    run_count = run_log.agg(count("*")).scalar().alias("logs_count")
    return reconciled.select(
        "bronze_count", "gold_count", run_count, "missing_in_gold", "orphans_in_gold"
    )


def layer_key_audit(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Return jobs that exist in only one layer, labeled as missing or orphaned in Gold."""
    output_columns = (KEY, WORKSPACE, STATUS)
    key, workspace, status = (
        coalesce(incoming(column), stored(column)).alias(column)
        for column in output_columns
    )
    return (
        join_on_key(bronze, gold, "full")
        .filter(is_new_key() | incoming(KEY).isNull())
        .select(
            key,
            when(is_new_key(), "missing_in_gold")
            .otherwise("orphan_in_gold")
            .alias("finding"),
            workspace,
            status,
            coalesce(incoming(LAST_LOADED), stored(STAMP)).alias("written_at"),
            is_true(incoming(PROMOTED)).alias("wrongly_marked"),
        )
    )


def erasure_audit(
    requests: DataFrame,
    deliveries: DataFrame,
    responses: DataFrame,
    bronze: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Return requested jobs that erasure would not permanently delete, by lowercase key.

    Either the source delivered the job after its first erasure request (as a typed delivery or a valid page
    record), so a load would reinsert it, or it has an orphaned Gold row that a cascading delete from Bronze misses.
    """
    normalized_key = lower_ascii(col(KEY)).alias(KEY)
    last_delivered_at = col("last_delivered_at")
    normalized_requests = requests.dropna(subset=KEY).select(
        normalized_key, "requested_at"
    )
    page_records = validate_with_aliases(responses).filter(is_valid())
    valid_records = (
        deliveries.filter(is_valid_delivery())
        .select(KEY, CYCLE)
        .union(page_records.select(KEY, CYCLE))
    )
    latest_deliveries = (
        valid_records.groupBy(KEY)
        .agg(F.max(CYCLE).alias(CYCLE))
        .select(normalized_key, CYCLE)
    )
    orphans = gold.join(bronze, KEY, "left_anti").select(normalized_key, STAMP)
    return (
        normalized_requests.unionByName(latest_deliveries, allowMissingColumns=True)
        .unionByName(orphans, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.min("requested_at").alias("requested_at"),
            F.max(CYCLE).alias("last_delivered_at"),
            (count(STAMP) > 0).alias("orphan_in_gold"),
        )
        .withColumn("delivered_since", is_true(last_delivered_at > col("requested_at")))
        .filter("requested_at IS NOT NULL AND (orphan_in_gold OR delivered_since)")
    )


def pending_changes(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Return Bronze rows that the next source-time or load-time merge would upsert, with reason flags."""
    return (
        join_on_key(bronze, gold, "left")
        .select(
            incoming(KEY),
            incoming(WORKSPACE),
            is_new_key().alias("is_new"),
            is_true(SOURCE_TIME.update_when()).alias("newer_at_source"),
            is_true(LOAD_TIME.update_when()).alias("newer_by_load"),
        )
        .filter("is_new OR newer_at_source OR newer_by_load")
    )


def repair_candidates(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Return incomplete Gold rows, their missing fields and whether they can be repaired from Bronze."""
    repaired_columns = REPAIR.derive(incoming)
    repair_outcome = (
        when(incoming(KEY).isNull(), "no_source")
        .when(missing_fields(repaired_columns.get) != "", "still_incomplete")
        .otherwise("curable")
    )
    return join_on_key(bronze, gold.filter(missing_fields(col) != ""), "right").select(
        stored(KEY),
        stored(WORKSPACE),
        missing_fields(stored).alias("gaps"),
        repair_outcome.alias("outlook"),
    )


def gold_writer_comparison(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Dry-run each of the four Gold writers independently, using a single shared join."""

    def build_writer_metrics(writer: GoldWriter) -> Column:
        is_eligible = incoming(KEY).isNotNull() & writer.takes(incoming)
        is_insert = is_true(is_eligible & is_new_key())
        is_update = is_true(is_eligible & ~is_new_key() & writer.update_when())
        sets_success = is_insert if SUCCESS in writer.keeps else is_insert | is_update
        success = when(sets_success, writer.derive(incoming)[SUCCESS]).otherwise(
            stored(SUCCESS)
        )
        return struct(
            lit(writer.name).alias("writer"),
            count_if(is_insert).alias("inserted"),
            count_if(is_update).alias("updated"),
            count_if(~is_new_key() & ~is_update).alias("unchanged"),
            count_if(~is_new_key() | is_insert).alias("total_jobs"),
            count_if(success).alias("jobs_sucesso"),
        )

    writer_metrics = array(
        *map(build_writer_metrics, (SOURCE_TIME, LOAD_TIME, FORCE_COMPLETE, REPAIR))
    )
    return (
        join_on_key(bronze, gold, "full")
        .agg(writer_metrics.alias("outcomes"))
        .select(inline("outcomes"))
    )


def size_band_disagreement(bronze: DataFrame) -> DataFrame:
    """Count jobs and workspaces per combination of bands assigned by the three size band rules."""
    contacts = col(CONTACTS)
    return (
        bronze.groupBy(
            jobs.size_band(contacts).alias("canonical_band"),
            jobs.size_band_nullable(contacts).alias("nullable_band"),
            jobs.size_band_half_open(contacts).alias("half_open_band"),
        )
        .agg(count("*").alias("jobs"), count_distinct(WORKSPACE).alias("workspaces"))
        .withColumn(
            "agree",
            expr(
                "canonical_band <=> nullable_band AND canonical_band <=> half_open_band"
            ),
        )
    )


def gold_drift_audit(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Return Gold rows that differ when recomputed from Bronze, the mismatched columns and which side is newer."""
    direction = (
        when(stored(UPDATED) < incoming(UPDATED), "behind")
        .when(stored(UPDATED) > incoming(UPDATED), "ahead")
        .when(stored(UPDATED) == incoming(UPDATED), "same_time")
        .otherwise("unknown")
    )
    return (
        join_on_key(bronze, gold, "inner")
        .select(
            stored(KEY),
            evaluate_once(mismatched_columns()).alias("drifted_columns"),
            direction.alias("direction"),
        )
        .filter("drifted_columns <> ''")
    )


def gold_rule_violations(gold: DataFrame) -> DataFrame:
    """Count violations of each Gold consistency rule per workspace, with an example key."""
    status = col(STATUS)
    created = col(CREATED)
    updated = col(UPDATED)
    status_labels = jobs.GOLD_STATUSES
    is_completed = status == status_labels[jobs.COMPLETED]
    rules = {
        "untranslated": col(TYPE).isin(*jobs.GOLD_TYPES) | status.isin(*status_labels),
        "success_flag": col(SUCCESS) != is_completed,
        "reprocess_flag": col(REPROCESS)
        != status.isin(status_labels[jobs.FAILED], status_labels[jobs.CANCELED]),
        "forced_complete": is_completed
        & (col(DURATION) == 0)
        & (updated >= created + interval("1 second")),
        "time_reversed": updated < created,
        "no_contacts": col(CONTACTS) <= 0,
    }
    violated_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    violations = (
        gold.select(WORKSPACE, KEY, explode(violated_rules).alias("rule_name"))
        .groupBy(WORKSPACE, "rule_name")
        .agg(count("*").alias("violations"), F.min(KEY).alias("example_id"))
    )
    violation_pct = percentage(col("violations"), col("count")).alias("percentual")
    with_totals = violations.join(gold.groupBy(WORKSPACE).count(), WORKSPACE)
    return with_totals.select(
        WORKSPACE, "rule_name", "violations", violation_pct, "example_id"
    )


def payload_drift_audit(bronze: DataFrame) -> DataFrame:
    """Return one row per job and field whose stored value differs from the original payload."""
    fields = (NAME, CONTACTS, TYPE, STATUS)
    payload = col(PAYLOAD)
    parsed = with_json_object(bronze.filter(payload.isNotNull()), PAYLOAD, "parsed")
    stored_values = struct(
        *(col(field).cast("string").alias(field) for field in fields)
    )
    extracted = (
        parsed.select(
            KEY,
            PAYLOAD,
            stored_values.alias("now"),
            col("parsed").isNotNull().alias("readable"),
        )
        .select("*", extract_text_fields(payload, fields))
        .withColumn(CONTACTS, contacts_or_zero(payload, col(CONTACTS)))
    )
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col(field).alias("payload_value"),
            col("now")[field].alias("stored_value"),
        )
        for field in fields
    ]
    field_values = extracted.select(
        KEY, inline(when(col("readable"), array(*comparisons)))
    )
    return field_values.filter("payload_value IS DISTINCT FROM stored_value")


def load_freshness(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Report source-to-Bronze and Bronze-to-Gold lag in seconds for each load day.

    A job is late if its lag exceeds one cycle. It is waiting until its Gold timestamp is at or after its load time.
    """
    loaded_at = incoming(LAST_LOADED)
    load_lag = seconds_between(incoming(UPDATED), loaded_at)
    promotion_lag = when(
        stored(STAMP) >= loaded_at, seconds_between(loaded_at, stored(STAMP))
    )
    lags = materialize(
        join_on_key(bronze, gold, "left")
        .groupBy(day_of(loaded_at).alias("load_day"), promotion_lag.alias("lag"))
        .agg(
            count("*").alias("jobs"),
            count_if(load_lag > CYCLE_SECONDS).alias("loaded_late"),
            F.max(load_lag).alias("max_load_lag"),
        ),
        "freshness",
    ).rows

    def count_jobs_where(condition: Column) -> Column:
        return F.sum(when(condition, col("jobs")).otherwise(0))

    daily_totals = lags.groupBy("load_day").agg(
        F.sum("jobs").alias("jobs"),
        F.sum("loaded_late").alias("loaded_late"),
        F.max("max_load_lag").alias("max_load_lag"),
        count_jobs_where(col("lag").isNull()).alias("waiting"),
        count_jobs_where(col("lag") > CYCLE_SECONDS).alias("promoted_late"),
    )
    p95_lags = exact_percentiles(
        lags, ["load_day"], "lag", {"p95_promotion_lag": 95}, weight="jobs"
    )
    return daily_totals.join(p95_lags.drop("n"), "load_day", "left")
