"""Paginated, filtered job listings from Gold (newest first) and the "latest jobs" panels.

Saved requests are processed as a batch, without joining each request to all of its matching jobs. A
request's *scope* is its workspace and status filter, where an empty string means no filter, so a job
belongs to at most four scopes. Jobs are counted per scope, and only the slices of the sort order that
contain a requested page are fully read and sorted. Deep pages therefore cost no more than the first page.
"""

from __future__ import annotations

import heapq
import operator
from datetime import datetime
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    nullifzero,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from smeltery.errors import InvalidInputError
from smeltery.functions.jobs import size_band_nullable
from smeltery.functions.text import leading_integer, lower_unicode
from smeltery.functions.times import (
    day_of,
    descending_time_key,
    as_timestamp_ntz,
    parse_time,
)
from smeltery.operators.gold import derived_columns
from smeltery.operators.ordered import SLICE, Ordering, count_before, top_n_rows
from smeltery.operators.skew import broadcast_if_small, can_broadcast, lookup_join
from smeltery.schemas import (
    BAND,
    CONTACTS,
    DURATION,
    GOLD,
    JOB_FIELDS,
    KEY,
    LAST_LOADED,
    LISTING_REQUESTS,
    NAME,
    PER_CONTACT,
    STAMP,
    STATUS,
    TYPE,
    WORKSPACE,
)
from smeltery.session import run_concurrently, materialize, shuffle_partitions

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Pagination metadata for saved requests reports the page as an int. Requests that overflow it are rejected.
MAX_SHOWN_PAGE = 2**31 - 1

# Page numbers are clamped to this value: it is past the end of any table, but its positions still fit a bigint.
_PAGE_PAST_ANY_END = 2**53

BRONZE_PREVIEW_ROWS = 1000
GOLD_PREVIEW_ROWS = 10

POSITION = "list_position"

_SCOPE = ["scope_workspace", "scope_status"]
_PAGING_SLICES = 1000

# Maximum number of timestamp ranges pushed down to the scan. Excess ranges are merged across the smallest gaps.
MAX_STAMP_RANGES = 32

# Up to this row position, a per-task top-N is the cheapest way to fetch a single page.
MAX_TOP_ROWS = 1000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse URL-style request parameters, flagging negative pagination or unparseable dates as ``refused``.

    A missing, zero or non-numeric page or limit falls back to its default. The time bounds are inclusive
    and apply to Gold's write timestamp; a date without a time means midnight for both bounds.
    """

    def parse_int_or_default(column: str, default: int) -> Column:
        return coalesce(nullifzero(leading_integer(col(column))), lit(default))

    def is_invalid_timestamp(column: str) -> Column:
        return (coalesce(column, lit("")) != "") & parse_time(col(column)).isNull()

    page = least(parse_int_or_default("page_text", 1), lit(_PAGE_PAST_ANY_END))
    page_size = least(
        parse_int_or_default("limit_text", DEFAULT_PAGE_SIZE), lit(MAX_PAGE_SIZE)
    )
    is_rejected = (
        (page < 0)
        | (page_size < 0)
        | is_invalid_timestamp("data_inicio")
        | is_invalid_timestamp("data_fim")
    )
    return requests.select(
        "request_id",
        is_rejected.alias("refused"),
        page.try_cast("bigint").alias("page_no"),
        page_size.try_cast("int").alias("page_size"),
        coalesce(WORKSPACE, lit("")).alias("scope_workspace"),
        coalesce(STATUS, lit("")).alias("scope_status"),
        parse_time(col("data_inicio")).alias("since"),
        parse_time(col("data_fim")).alias("until"),
    )


def compute_page_metadata(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute pagination metadata per request: total items, total pages and next/previous page flags."""
    is_rejected = col("refused") | (col("page_no") > MAX_SHOWN_PAGE)
    parsed = materialize(
        parse_requests(requests).withColumn("refused", is_rejected), "requests"
    )
    match_counts = _count_matches(gold, parsed.rows.filter("NOT refused"), parsed.count)
    page = col("page_no")
    page_size = col("page_size")
    meta = {
        "page_no": page.try_cast("int"),
        "page_size": page_size,
        **_pagination_columns(page, page_size, zeroifnull("matches")),
    }
    return parsed.rows.join(
        match_counts.select("request_id", "matches"), "request_id", "left"
    ).select(
        "request_id",
        "refused",
        *(when(~col("refused"), value).alias(name) for name, value in meta.items()),
    )


def list_jobs(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of jobs, numbered across all its matches. Rejected requests return no rows."""
    accepted, ordering = run_concurrently(
        gold.sparkSession,
        lambda: materialize(parse_requests(requests).filter("NOT refused"), "requests"),
        lambda: Ordering(gold, [], _listing_order(), aim_for=_PAGING_SLICES),
    )
    jobs = ordering.slice(gold)

    page_end = col("page_no") * col("page_size")
    page_start = page_end - col("page_size") + 1
    cumulative_matches = F.sum("matches").over(
        Window.partitionBy("request_id").orderBy(SLICE)
    )
    overlapping_slices = (
        _count_matches(jobs, accepted.rows, accepted.count, SLICE)
        .withColumn("ahead", cumulative_matches - col("matches"))
        .filter(
            (col("ahead") < page_end) & (col("ahead") + col("matches") >= page_start)
        )
    )
    page_slices = materialize(overlapping_slices, "slices")
    slice_row_number = row_number().over(
        Window.partitionBy("request_id", SLICE).orderBy(*_newest_first(STAMP))
    )
    candidate_jobs = ordering.slice(
        gold.filter(_timestamp_range_filter(page_slices.rows))
    )
    return (
        _filter_to_scopes(
            lookup_join(
                candidate_jobs,
                page_slices.rows.select(SLICE).distinct(),
                [SLICE],
                KEY,
                ordering.slices,
            )
        )
        .join(broadcast_if_small(page_slices.rows, page_slices.count), [*_SCOPE, SLICE])
        .filter(_in_period())
        .withColumn(POSITION, col("ahead") + slice_row_number)
        .filter(col(POSITION).between(page_start, page_end))
        .select("request_id", POSITION, *GOLD.columns)
    )


def listing_page(
    gold: DataFrame,
    page: int | str | None = None,
    limit: int | str | None = None,
    workspace: str | None = None,
    status: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Return one page as a nested ``(meta, data)`` row. Raises ``InvalidInputError`` for an invalid request."""
    params = [
        lit(value).cast("string")
        for value in (page, limit, workspace, status, since, until)
    ]
    request = (
        gold.sparkSession.range(1, numPartitions=1)
        .select("id", *params)
        .toDF(*LISTING_REQUESTS.columns)
    )
    parsed = parse_requests(request).first()
    if parsed.refused:
        raise InvalidInputError(
            f"invalid listing request: {page=}, {limit=}, {since=}, {until=}"
        )
    matching_jobs = filter_jobs(
        gold, parsed.scope_workspace, parsed.scope_status, parsed.since, parsed.until
    )
    page_end = parsed.page_no * parsed.page_size
    if page_end <= MAX_TOP_ROWS:
        is_on_page = col(POSITION) > page_end - parsed.page_size
        jobs = top_n_rows(
            matching_jobs, _newest_first(STAMP), page_end, POSITION
        ).filter(is_on_page)
    else:
        jobs = list_jobs(matching_jobs, request)
    data = jobs.agg(
        sort_array(collect_list(struct(POSITION, struct(*GOLD.columns).alias("job"))))[
            "job"
        ]
    )
    page_no = lit(parsed.page_no)
    page_size = lit(parsed.page_size)
    meta = {
        "page": page_no,
        "limit": page_size,
        **_pagination_columns(page_no, page_size, count("*")),
    }
    meta_df = matching_jobs.agg(
        struct(*(value.alias(name) for name, value in meta.items())).alias("meta")
    )
    return meta_df.withColumn("data", data.scalar())


def flatten_listing_page(response: DataFrame) -> DataFrame:
    """Flatten a ``listing_page`` to one row per job with pagination metadata; an empty page gives a metadata-only row."""
    meta = col("meta")
    position = (
        (col("meta.page").cast("bigint") - 1) * col("meta.limit") + col("pos") + 1
    )
    return response.select("meta", posexplode_outer("data").alias("pos", "job")).select(
        meta["page"].alias("page_no"),
        meta["limit"].alias("page_size"),
        *(
            f"meta.{name}"
            for name in ("total_items", "total_pages", "has_next", "has_previous")
        ),
        position.alias(POSITION),
        "job.*",
    )


def filter_jobs(
    gold: DataFrame,
    workspace: str | None = None,
    status: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter jobs with predicates that can be pushed down to the scan. Empty filters are ignored."""
    conditions = [
        (workspace, col(WORKSPACE) == workspace),
        (status, col(STATUS) == status),
        (since, col(STAMP) >= as_timestamp_ntz(since)),
        (until, col(STAMP) <= as_timestamp_ntz(until)),
    ]
    for filter_value, condition in conditions:
        gold = gold.filter(condition) if filter_value else gold
    return gold


def numbered_listing(gold: DataFrame) -> DataFrame:
    """Add positions and page numbers (at the maximum page size) to Gold. Partitions and rows are in listing order."""
    ordering = Ordering(gold, [], _listing_order())
    sliced = ordering.slice(gold).repartitionById(ordering.slices, SLICE)
    position = col("ahead") + 1
    page = _page_count(position, lit(MAX_PAGE_SIZE))
    return (
        ordering.running(sliced, ahead=count_before())
        .select(position.alias(POSITION), page.alias("page_no"), *GOLD.columns)
        .sortWithinPartitions(POSITION)
    )


def display_columns() -> list[Column]:
    """Return the dashboard's job columns, including a truncated id and a lowercase status for styling."""
    return [
        concat(substring(KEY, 1, 8), lit("...")).alias("short_id"),
        *map(col, (NAME, TYPE, STATUS)),
        lower_unicode(col(STATUS)).alias("status_lower"),
        *map(col, (CONTACTS, BAND, DURATION)),
    ]


def recent_jobs_panel(gold: DataFrame) -> DataFrame:
    """Return the dashboard's first page of jobs with the total page count."""
    total_pages = gold.agg(_page_count(count("*"), lit(DEFAULT_PAGE_SIZE))).scalar()
    latest_jobs = top_n_rows(gold, _newest_first(STAMP), DEFAULT_PAGE_SIZE, POSITION)
    return latest_jobs.select(
        POSITION, *display_columns(), total_pages.alias("total_pages")
    )


def recent_bronze(bronze: DataFrame, limit: int = BRONZE_PREVIEW_ROWS) -> DataFrame:
    """Return the most recently loaded jobs, untranslated, with the metrics and size band a merge would derive."""
    derived = derived_columns(col, band=size_band_nullable)
    return top_n_rows(bronze, _newest_first(LAST_LOADED), limit, POSITION).select(
        POSITION,
        *JOB_FIELDS,
        derived[DURATION].alias("duracao_min"),
        derived[PER_CONTACT].alias("tempo_por_contato_min"),
        derived[BAND].alias("categoria"),
    )


def recent_gold(gold: DataFrame, limit: int = GOLD_PREVIEW_ROWS) -> DataFrame:
    """Return the most recently written jobs, to verify a load or repair. ``tempo_min`` is the time per contact."""
    return top_n_rows(gold, _newest_first(STAMP), limit, POSITION).select(
        POSITION,
        KEY,
        NAME,
        CONTACTS,
        TYPE,
        STATUS,
        col(BAND).alias("categoria"),
        col(PER_CONTACT).alias("tempo_min"),
        STAMP,
    )


def _newest_first(timestamp_column: str) -> list[Column]:
    """Sort newest first. Rows written together share a timestamp, so the key breaks ties for stable pagination."""
    return [col(timestamp_column).desc(), col(KEY)]


def _listing_order() -> list[Column]:
    return [descending_time_key(col(STAMP)), col(KEY)]


def _pagination_columns(
    page: Column, page_size: Column, item_count: Column
) -> dict[str, Column]:
    total_pages = _page_count(item_count, page_size)
    return {
        "total_items": item_count,
        "total_pages": total_pages,
        "has_next": page < total_pages,
        "has_previous": page > 1,
    }


def _page_count(item_count: Column, page_size: Column) -> Column:
    return call_function("div", item_count + page_size - 1, page_size)


def _filter_to_scopes(jobs: DataFrame) -> DataFrame:
    for scope, column in zip(_SCOPE, (WORKSPACE, STATUS)):
        jobs = jobs.withColumn(
            scope, expr(f"explode(if({column} <> '', array('', {column}), array('')))")
        )
    return jobs


def _in_period() -> Column:
    return expr(
        f"(since IS NULL OR {STAMP} >= since) AND (until IS NULL OR {STAMP} <= until)"
    )


def _timestamp_range_filter(page_slices: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering the matches in the given slices, which are few enough to collect."""
    slice_bounds = (
        page_slices.groupBy(SLICE).agg(F.min("earliest"), F.max("latest")).collect()
    )
    ranges = sorted((earliest, latest) for _, earliest, latest in slice_bounds)
    if not ranges:
        return lit(False)
    gaps = [
        (start - end, end, start)
        for (_, end), (start, _) in pairwise(ranges)
        if end < start
    ]
    inner_bounds = sorted(
        bound for _, *gap in heapq.nlargest(MAX_STAMP_RANGES - 1, gaps) for bound in gap
    )
    merged_ranges = batched([ranges[0][0], *inner_bounds, ranges[-1][1]], 2)
    return reduce(
        operator.or_,
        (
            col(STAMP).between(as_timestamp_ntz(start), as_timestamp_ntz(end))
            for start, end in merged_ranges
        ),
    )


def _count_matches(
    jobs: DataFrame, accepted: DataFrame, request_count: int, *by: str
) -> DataFrame:
    """Count ``matches`` per request and ``by`` group, with their ``earliest`` and ``latest`` timestamps.

    Jobs are pre-aggregated at the coarsest grain the requests allow. Workspaces that no request filters on
    are grouped together, and timestamps are truncated to the day unless a time bound falls on that day.
    """

    def add_lookup_flag(
        df: DataFrame, column: str, values: Column, flag_column: str
    ) -> DataFrame:
        lookup = accepted.select(
            values.alias(column), lit(True).alias(flag_column)
        ).distinct()
        return lookup_join(df, lookup, [column], KEY, 2 * request_count, "left")

    jobs = add_lookup_flag(
        jobs.withColumn("day", day_of(STAMP)),
        WORKSPACE,
        col("scope_workspace"),
        "is_named",
    )
    jobs = add_lookup_flag(
        jobs, "day", explode(array(day_of("since"), day_of("until"))), "has_bound"
    )
    workspace = when(col("is_named"), col(WORKSPACE))
    time_bucket = when(col("has_bound"), col(STAMP)).otherwise(
        col("day").cast("timestamp_ntz")
    )
    job_counts = jobs.groupBy(
        workspace.alias(WORKSPACE), STATUS, time_bucket.alias(STAMP), *by
    ).agg(
        count("*").alias("count"),
        F.min(STAMP).alias("earliest"),
        F.max(STAMP).alias("latest"),
    )
    scoped_counts = _filter_to_scopes(job_counts)
    if can_broadcast(request_count):
        matched = scoped_counts.join(broadcast(accepted), _SCOPE)
    else:
        # The unfiltered scope contains every group and skews the join, so salt the counts and replicate requests per salt.
        num_salts = shuffle_partitions(jobs.sparkSession)
        salted_counts = scoped_counts.withColumn(
            "salt", pmod(F.hash(WORKSPACE, STATUS, STAMP, *by), lit(num_salts))
        )
        replicated_requests = accepted.join(
            salted_counts.select(*_SCOPE, "salt").distinct(), _SCOPE
        )
        matched = salted_counts.join(replicated_requests, [*_SCOPE, "salt"])
    time_bounds = [F.min("earliest").alias("earliest"), F.max("latest").alias("latest")]
    return (
        matched.filter(_in_period())
        .groupBy(*accepted.columns, *by)
        .agg(F.sum("count").alias("matches"), *time_bounds)
    )
