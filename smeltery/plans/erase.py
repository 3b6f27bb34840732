"""Jobs that process delete requests."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.errors import InvalidInputError
from smeltery.functions.text import lower_ascii
from smeltery.operators.records import normalize_aliases
from smeltery.operators.responses import (
    deduplicate_responses,
    flatten_pages,
    remove_records_at,
)
from smeltery.operators.skew import broadcast_if_small, can_broadcast, lookup_join
from smeltery.plans.by_day import GOLD_BY_DAY, rewrite_day_partitions
from smeltery.schemas import BRONZE, DELETE_REQUESTS, GOLD, KEY, RESPONSES, Table
from smeltery.session import Stage, run_concurrently, materialize, staging
from smeltery.sources.archive import archive_responses, read_archive
from smeltery.sources.files import WriteResult, exists, to_uri
from smeltery.sources.warehouse import Transaction, Warehouse

UNMATCHED_REQUESTS = Table("unmatched_delete_requests", DELETE_REQUESTS.columns)

PURGED_RESPONSES = RESPONSES.plus(records_erased="int", records_kept="int")


@dataclass(frozen=True)
class EraseReport:
    """Counts of rows deleted from each layer and of requests that matched no job in Bronze."""

    bronze_deleted: int
    gold_deleted: int
    unmatched_requests: int


def cascade_delete(warehouse: Warehouse, requests: DataFrame) -> EraseReport:
    """Delete the requested jobs from Bronze and cascade only those deletes to Gold, in one commit.

    Key matching ignores ASCII case. Unmatched requests are written to ``UNMATCHED_REQUESTS``. Bronze, Gold
    and the affected partitions of ``GOLD_BY_DAY`` are rewritten, so none of their current files contain a
    deleted row. Older files remain until they are expired; ``maintenance.superseded_folders`` lists them.
    """
    normalized_key = lower_ascii(col(KEY)).alias("folded")
    normalized_requests = requests.select("*", normalized_key)
    with warehouse.update() as txn:
        candidates = txn.read(BRONZE).select(KEY, normalized_key)
        matched = candidates.join(
            normalized_requests.select("folded").distinct(), "folded", "left_semi"
        )
        delete_keys = materialize(matched, "erased")
        unmatched = lookup_join(
            normalized_requests,
            delete_keys.rows.select("folded"),
            ["folded"],
            "delete_id",
            delete_keys.count,
            "left_anti",
        )
        by_day_was_current = txn.is_current(GOLD_BY_DAY, GOLD)
        counts = run_concurrently(
            txn.spark,
            lambda: _delete_rows(txn, BRONZE, delete_keys),
            lambda: _delete_rows(txn, GOLD, delete_keys),
            lambda: txn.replace(UNMATCHED_REQUESTS, unmatched).count,
        )
        if txn.folders(GOLD_BY_DAY):
            job_keys = broadcast_if_small(
                delete_keys.rows.select(KEY), delete_keys.count
            )
            affected_rows = txn.read(GOLD_BY_DAY).join(job_keys, KEY, "left_semi")
            rewrite_day_partitions(
                txn, affected_rows, lambda df: df.join(job_keys, KEY, "left_anti")
            )
        if by_day_was_current:
            txn.note_derived(GOLD_BY_DAY, GOLD)
        report = EraseReport(*counts)
        txn.note("cascade_delete", asdict(report))
    return report


def purge_archive(
    spark: SparkSession, archive: str, requests: DataFrame, purged: str
) -> DataFrame:
    """Copy a response archive without the records of the requested jobs, and return the copy.

    A record, valid or not, is removed if its key matches a request after alias resolution, ignoring ASCII case.
    Other bodies are unchanged, and each response includes its counts of erased and kept records.
    The source archive is never modified, so an interrupted run loses no data; retire it once the copy is complete.
    Rerunning the same purge appends only the responses missing from the copy. New requests require a new copy.
    """
    if to_uri(spark, archive) == to_uri(spark, purged):
        raise InvalidInputError("the purged archive needs a location of its own")
    responses = read_archive(spark, archive)
    if exists(spark, purged):
        responses = responses.join(
            read_archive(spark, purged).select("response_id"),
            "response_id",
            "left_anti",
        )
    with staging() as stage:
        pages = _find_positions_to_erase(responses, requests, stage)
        # Compare with XOR: an equality would make the digest a join key and shuffle the bodies a second time.
        same_content = col("digest").bitwiseXOR(_content_hash()) == 0
        join_condition = (col("page_of") == col("response_id")) & same_content
        joined = deduplicate_responses(responses, for_join=True).join(
            pages, join_condition, "left"
        )
        erased_count = zeroifnull(array_size("erased"))
        body = coalesce(
            remove_records_at(when(erased_count > 0, col("body")), col("erased")),
            "body",
        )
        columns = {
            "body": body,
            "records_erased": erased_count,
            "records_kept": zeroifnull("length") - erased_count,
        }
        archive_responses(joined.withColumns(columns), purged, PURGED_RESPONSES)
    return read_archive(spark, purged, PURGED_RESPONSES).drop("cycle_day")


def _find_positions_to_erase(
    responses: DataFrame, requests: DataFrame, stage: Stage
) -> DataFrame:
    """Return the record count (``length``) and positions to remove (``erased``) for each non-empty page.

    Duplicates count once. Rows with the same id but different content, such as a response and its purged version,
    are distinguished by ``digest``, so positions from one are never removed from the other.
    """
    normalized_key = lower_ascii(col(KEY)).alias("folded")
    should_erase = col("requested").isNotNull()
    delete_keys = stage(
        requests.dropna(subset=KEY)
        .select(normalized_key, lit(True).alias("requested"))
        .distinct(),
        "asked",
    )
    page_id = struct(
        col("response_id").alias("page_of"), _content_hash().alias("digest")
    )
    records = normalize_aliases(
        flatten_pages(responses.withColumn("response_id", page_id))
    )
    record_keys = records.select("response_id.*", "pos", normalized_key)
    if not can_broadcast(delete_keys.count):
        # A non-broadcast join scans for hot keys first, so materialize to avoid parsing the archive twice.
        record_keys = stage(record_keys, "keys").rows
    return (
        lookup_join(
            record_keys,
            delete_keys.rows,
            ["folded"],
            "page_of",
            delete_keys.count,
            "left",
        )
        .groupBy("page_of", "digest")
        .agg(
            collect_set(when(should_erase, col("pos"))).alias("erased"),
            (F.max("pos") + 1).alias("length"),
        )
    )


def _content_hash() -> Column:
    return xxhash64("http_status", "body")


def _delete_rows(txn: Transaction, table: Table, delete_keys: WriteResult) -> int:
    table = txn.as_stored(table)
    existing = txn.read(table)
    remaining = existing.join(
        broadcast_if_small(delete_keys.rows.select(KEY), delete_keys.count),
        KEY,
        "left_anti",
    )
    return existing.count() - txn.replace(table, remaining).count
