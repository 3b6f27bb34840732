"""Dashboard metrics: headline KPIs, distributions and the workspace ranking.

All metrics use Gold values as stored. Strings are compared exactly, nulls form their own group, and
durations and contacts include jobs of every status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    grouping,
    grouping_id,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from smeltery.functions.jobs import LARGE, MEDIUM, SMALL
from smeltery.functions.numbers import percentage
from smeltery.operators.ordered import count_before, top_n_rows, with_running_measures
from smeltery.operators.totals import (
    job_totals,
    mean_minutes,
    success_rate,
    sum_totals,
    total_contacts,
    totals_by,
)
from smeltery.schemas import BAND, DURATION, NAME, STATUS, TYPE, WORKSPACE
from smeltery.session import materialize

TOP_WORKSPACES = 10

OVERVIEW_GROUPS = (STATUS, BAND)
RANKING_GROUPS = (WORKSPACE, NAME)
RANKING_MEASURES = (
    "quantidade_jobs",
    "total_contatos",
    "taxa_sucesso",
    "tempo_medio_minutos",
)


def kpi_summary(gold: DataFrame) -> DataFrame:
    """Return one row of job, success, duration and contact KPIs. Empty Gold gives zero job counts and nulls elsewhere."""
    return gold.agg(*job_totals(), *_duration_extremes(DURATION, DURATION)).select(
        *_kpi_columns()
    )


def stats_by_status(gold: DataFrame) -> DataFrame:
    """Return the job count, percentage of all jobs, total contacts and mean duration per status."""
    return _distribution(gold, STATUS)


def stats_by_size(gold: DataFrame) -> DataFrame:
    """Return the ``stats_by_status`` measures per size band, sorted and numbered by ascending size."""
    position = row_number().over(Window.orderBy(_band_order()))
    return (
        _distribution(gold, BAND)
        .withColumn("list_position", position)
        .orderBy("list_position")
    )


def overview(gold: DataFrame) -> DataFrame:
    """Build one nested row with the KPIs and both distributions in a single scan. Null KPIs default to 0."""
    group_totals = gold.groupBy(*OVERVIEW_GROUPS).agg(
        *job_totals(), *_duration_extremes(DURATION, DURATION)
    )
    sections = _aggregate_sections(
        group_totals,
        *_duration_extremes("tempo_maximo_minutos", "tempo_minimo_minutos"),
    )
    section = col("section")

    def collect_distribution(name: str, column: str, sort_key: Column) -> Column:
        entry = struct(
            col(column).alias(name), *_distribution_measures(col("all_jobs"))
        )
        sorted_entries = sort_array(
            collect_list(when(section == name, struct(sort_key, entry.alias("entry"))))
        )
        return sorted_entries["entry"].alias(f"distribuicao_{name}")

    nested = sections.agg(
        F.max(when(section == "total", struct(*_kpi_columns()))).alias("kpis"),
        collect_distribution("status", STATUS, col(STATUS)),
        collect_distribution("categoria", BAND, _band_order()),
    )
    zero_filled_kpis = [
        coalesce(col("kpis")[kpi.name], lit(0).cast(kpi.dataType)).alias(kpi.name)
        for kpi in nested.schema["kpis"].dataType
    ]
    return nested.withColumn("kpis", struct(*zero_filled_kpis))


def overview_sections(totals: DataFrame) -> DataFrame:
    """Roll up totals grouped by ``OVERVIEW_GROUPS`` into flat rows: grand total, per status and per band."""
    return _aggregate_sections(totals).select(
        "section",
        coalesce(*OVERVIEW_GROUPS).alias("group_value"),
        col("jobs").alias("quantidade"),
        col("successes").alias("jobs_sucesso"),
        percentage(col("jobs"), col("all_jobs")).alias("percentual"),
        total_contacts(),
        mean_minutes(),
    )


def ranking_measures(totals: DataFrame) -> DataFrame:
    """Compute job count, contacts, success rate and mean duration from totals grouped by ``RANKING_GROUPS``."""
    job_count = col("jobs").alias("quantidade_jobs")
    return totals.select(
        *RANKING_GROUPS, job_count, total_contacts(), success_rate(), mean_minutes()
    )


def workspace_measures(gold: DataFrame) -> DataFrame:
    """Return the unsorted ranking measures, with one row per workspace and name variant."""
    return ranking_measures(totals_by(gold, RANKING_GROUPS))


def ranking_order() -> list[Column]:
    """Return the ranking sort keys: contacts and job count descending, then ID and name, with nulls last."""
    contacts = col("total_contatos")
    name = col(NAME)
    return [
        contacts.isNull(),
        -contacts,
        -col("quantidade_jobs"),
        col(WORKSPACE),
        name.isNull(),
        name,
    ]


def top_workspaces(
    measures: DataFrame, limit: int = TOP_WORKSPACES, by: str | None = None
) -> DataFrame:
    """Return the top ``workspace_measures`` rows in ranking order, sorting first by ``by`` descending if given."""
    primary_order = [col(by).desc_nulls_last()] if by else []
    return top_n_rows(measures, [*primary_order, *ranking_order()], limit, "rank_no")


def workspace_ranking(gold: DataFrame) -> DataFrame:
    """Rank all workspaces, computing the row numbers in parallel."""
    measures = materialize(workspace_measures(gold), "ranking")
    ranked = with_running_measures(
        measures, [], ranking_order(), rank_no=count_before()
    )
    return ranked.withColumn("rank_no", col("rank_no") + 1)


def kpi_cube(gold: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of type, status and band, including all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for type, 2 for status and 1 for band. Jobs
    are pre-aggregated per workspace so that the cube expands those totals instead of individual job rows.
    """
    dimensions = [TYPE, STATUS, BAND]
    rollup_level = grouping_id().cast("int").alias("rollup_level")
    successes = col("successes").alias("jobs_sucesso")
    return (
        totals_by(gold, [*dimensions, WORKSPACE])
        .cube(*dimensions)
        .agg(rollup_level, count_distinct(WORKSPACE).alias("workspaces"), *sum_totals())
        .select(
            "rollup_level",
            *dimensions,
            "jobs",
            "workspaces",
            successes,
            total_contacts(),
            mean_minutes(),
        )
    )


def _duration_extremes(max_column: str, min_column: str) -> list[Column]:
    return [
        F.max(max_column).alias("tempo_maximo_minutos"),
        F.min(min_column).alias("tempo_minimo_minutos"),
    ]


def _kpi_columns() -> list[Column]:
    return [
        col("jobs").alias("total_jobs"),
        col("successes").alias("jobs_sucesso"),
        success_rate().alias("percentual_sucesso"),
        mean_minutes(),
        col("tempo_maximo_minutos"),
        col("tempo_minimo_minutos"),
        total_contacts().alias("total_contatos_processados"),
    ]


def _distribution(gold: DataFrame, column: str) -> DataFrame:
    total_jobs = gold.agg(count("*")).scalar()
    return totals_by(gold, [column]).select(column, *_distribution_measures(total_jobs))


def _distribution_measures(total_jobs: Column) -> list[Column]:
    job_count = col("jobs")
    job_pct = percentage(job_count, total_jobs).alias("percentual")
    return [job_count.alias("quantidade"), job_pct, total_contacts(), mean_minutes()]


def _aggregate_sections(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    section = when(grouping(STATUS) == 0, "status").when(
        grouping(BAND) == 0, "categoria"
    )
    return (
        totals.groupingSets([[], [STATUS], [BAND]], *OVERVIEW_GROUPS)
        .agg(section.otherwise("total").alias("section"), *sum_totals(), *extra_aggs)
        .withColumn("all_jobs", F.sum("jobs").over(Window.partitionBy("section")))
    )


def _band_order() -> Column:
    """Return the band sort key: small, medium, large, then other values lexicographically, with nulls last."""
    band = col(BAND)
    size_rank = (
        when(band == SMALL, 1)
        .when(band == MEDIUM, 2)
        .when(band == LARGE, 3)
        .when(band.isNotNull(), 4)
    )
    return struct(size_rank.otherwise(5), band)
