"""Temporary views that expose the Bronze-to-Gold transform and the KPI aggregates to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.gold import bronze_to_gold
from smeltery.reports import kpis

STATUS_LAG_SQL = """
    SELECT status_processamento,
           sum(gold_jobs) AS gold_jobs,
           sum(bronze_jobs) AS bronze_jobs,
           sum(bronze_jobs - gold_jobs) AS difference,
           max(percentual) AS percentual
    FROM (
        SELECT status_processamento, quantidade AS gold_jobs, 0 AS bronze_jobs, percentual
        FROM vw_stats_por_status
        UNION ALL
        SELECT status_processamento, 0, count(*), NULL
        FROM vw_bronze_para_gold
        GROUP BY status_processamento
    )
    GROUP BY status_processamento
"""


def register_views(bronze: DataFrame, gold: DataFrame) -> None:
    """Register the five temporary views. They reflect the given DataFrames, so call this again after a load."""
    views = {
        "vw_bronze_para_gold": bronze_to_gold(bronze),
        "vw_kpis_resumo": kpis.kpi_summary(gold),
        "vw_stats_por_status": kpis.stats_by_status(gold),
        "vw_stats_por_categoria": kpis.stats_by_size(gold).drop("list_position"),
        "vw_ranking_workspaces": kpis.workspace_measures(gold).orderBy(
            *kpis.ranking_order()
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def status_lag(spark: SparkSession) -> DataFrame:
    """Compare Bronze and Gold job counts per status, using the registered views."""
    return spark.sql(STATUS_LAG_SQL)
