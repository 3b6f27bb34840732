"""Registry of reports that require only table inputs, mapping each name to its function and input tables."""

from __future__ import annotations

from smeltery.models import segments
from smeltery.reports import (
    audits,
    delivery_quality,
    durations,
    feed_quality,
    history,
    kpis,
    listing,
    resubmissions,
    runs,
    sketches,
    usage,
    workspaces,
)
from smeltery.schemas import (
    BRONZE,
    DELIVERIES,
    GOLD,
    REJECTED_RECORDS,
    RESPONSES,
    RUN_LOG,
)

REPORTS = {
    "completeness_audit": (audits.completeness_audit, GOLD),
    "gold_drift_audit": (audits.gold_drift_audit, BRONZE, GOLD),
    "gold_rule_violations": (audits.gold_rule_violations, GOLD),
    "gold_writer_comparison": (audits.gold_writer_comparison, BRONZE, GOLD),
    "layer_counts": (audits.layer_counts, BRONZE, GOLD, RUN_LOG),
    "layer_key_audit": (audits.layer_key_audit, BRONZE, GOLD),
    "load_freshness": (audits.load_freshness, BRONZE, GOLD),
    "payload_drift_audit": (audits.payload_drift_audit, BRONZE),
    "pending_changes": (audits.pending_changes, BRONZE, GOLD),
    "repair_candidates": (audits.repair_candidates, BRONZE, GOLD),
    "size_band_disagreement": (audits.size_band_disagreement, BRONZE),
    "duplicate_keys": (delivery_quality.duplicate_keys, DELIVERIES),
    "feed_column_profile": (delivery_quality.feed_column_profile, DELIVERIES),
    "late_arrival_report": (delivery_quality.late_arrival_report, DELIVERIES),
    "duration_outliers": (durations.duration_outliers, GOLD),
    "duration_percentiles": (durations.duration_percentiles, GOLD),
    "review_sample": (durations.review_sample, GOLD),
    "slowest_jobs_per_workspace": (durations.slowest_jobs_per_workspace, GOLD),
    "feed_health_hourly": (feed_quality.feed_health_hourly, RESPONSES),
    "feed_schema_drift": (feed_quality.feed_schema_drift, RESPONSES),
    "pull_completeness_audit": (feed_quality.pull_completeness_audit, RESPONSES),
    "quarantine_summary": (feed_quality.quarantine_summary, REJECTED_RECORDS),
    "job_status_history": (history.job_status_history, DELIVERIES),
    "status_as_of_daily": (history.status_as_of_daily, DELIVERIES),
    "status_transitions": (history.status_transitions, DELIVERIES),
    "kpi_cube": (kpis.kpi_cube, GOLD),
    "kpi_summary": (kpis.kpi_summary, GOLD),
    "stats_by_size": (kpis.stats_by_size, GOLD),
    "stats_by_status": (kpis.stats_by_status, GOLD),
    "workspace_ranking": (kpis.workspace_ranking, GOLD),
    "recent_bronze": (listing.recent_bronze, BRONZE),
    "recent_gold": (listing.recent_gold, GOLD),
    "reprocessing_queue": (resubmissions.reprocessing_queue, GOLD),
    "resubmission_chains": (resubmissions.resubmission_chains, BRONZE),
    "gold_run_lineage": (runs.gold_run_lineage, GOLD, RUN_LOG),
    "run_health_daily": (runs.run_health_daily, RUN_LOG),
    "run_outages": (runs.run_outages, RUN_LOG),
    "run_summary": (runs.run_summary, RUN_LOG),
    "workspace_segments": (segments.workspace_segments, BRONZE),
    "approx_duration_quantiles": (sketches.approx_duration_quantiles, GOLD),
    "approx_heavy_workspaces": (sketches.approx_heavy_workspaces, DELIVERIES),
    "daily_sketches": (sketches.daily_sketches, DELIVERIES),
    "daily_kpi_trend": (usage.daily_kpi_trend, GOLD),
    "peak_concurrency": (usage.peak_concurrency, GOLD),
    "submission_sessions": (usage.submission_sessions, GOLD),
    "workspace_monthly_usage": (usage.workspace_monthly_usage, GOLD),
    "workspace_retention": (usage.workspace_retention, GOLD),
    "workspace_identity_groups": (
        workspaces.workspace_identity_groups,
        DELIVERIES,
        BRONZE,
    ),
    "workspace_name_history": (workspaces.workspace_name_history, BRONZE),
}
