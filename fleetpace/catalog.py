"""Registry of the jobs exposed by the CLI."""

from fleetpace.plans.drivers import effects, identities, management, trends
from fleetpace.plans.estimates import sampling, sketches
from fleetpace.plans.limits import categories, scenarios, severity
from fleetpace.plans.models import (
    forecast,
    linkage,
    offenders,
    suggestions,
    trackers,
    vehicle_class,
)
from fleetpace.plans.sessions import conflicts, exposure, identification, silence
from fleetpace.plans.sites import accounting, contexts, daily, risk, roads, timing
from fleetpace.plans.upkeep import (
    corrections,
    history,
    loading,
    quality,
    resends,
    restatement,
    retention,
)
from fleetpace.plans.weekly import audit, reissue, reports, routing, run
from fleetpace.streaming import (
    alerts,
    attribution,
    bursts,
    escalation,
    ingest,
    rankings,
    trailing,
)

JOBS = (
    run.weekly_report_run,
    run.report_run_resume,
    reports.weekly_fleet_detail,
    reports.weekly_fleet_top_drivers,
    reports.weekly_site_detail,
    reports.weekly_site_top_drivers,
    reports.site_recipient_lists,
    reissue.single_site_reissue,
    routing.site_routing_gaps,
    routing.recipient_weekly_digest,
    audit.weekly_episode_outcomes,
    audit.undelivered_reports,
    quality.input_quality_checks,
    loading.event_feed_load,
    loading.event_table_upsert,
    resends.resent_event_removal,
    history.violation_history_build,
    history.weekly_ranking_backfill,
    restatement.late_event_restatement,
    corrections.ranking_correction_notices,
    retention.personal_data_retention,
    categories.category_limit_review,
    categories.category_at_event_time,
    categories.vehicle_assignment_periods,
    scenarios.limit_what_if,
    severity.category_speed_percentiles,
    identification.single_driver_attribution,
    identification.driver_identification_rates,
    identification.site_report_reconciliation,
    conflicts.overlapping_sessions,
    conflicts.key_in_two_vehicles,
    conflicts.vehicle_driver_timeline,
    exposure.fleet_hourly_activity,
    exposure.violations_per_driving_hour,
    silence.silent_vehicles,
    timing.event_time_bands,
    timing.weekday_band_matrix,
    daily.daily_site_dashboard,
    daily.site_day_spikes,
    accounting.monthly_cost_center_rollup,
    risk.site_risk_comparison,
    roads.road_hotspots,
    contexts.violation_context_rules,
    trends.driver_rank_movement,
    trends.repeat_offender_streaks,
    trends.offender_concentration,
    trends.ranking_follow_up,
    identities.employee_violations_by_key,
    identities.driver_name_variants,
    identities.driver_identity_groups,
    management.management_chain_rollup,
    effects.driver_vehicle_effects,
    sketches.approx_distinct_vehicles,
    sketches.approx_arrival_delay_quantiles,
    sketches.approx_frequent_addresses,
    sampling.violation_audit_sample,
    offenders.next_week_offender_model,
    offenders.driver_style_clusters,
    vehicle_class.vehicle_class_model,
    forecast.site_violation_forecast,
    suggestions.unnamed_driver_suggestions,
    trackers.faulty_tracker_scores,
    trackers.held_back_violations,
    linkage.driver_record_linkage,
    linkage.weekly_person_ranking,
    ingest.stream_feed_ingest,
    alerts.stream_violation_alerts,
    attribution.stream_driver_attribution,
    rankings.stream_site_top_drivers,
    trailing.stream_trailing_week_counts,
    bursts.stream_speeding_bursts,
    escalation.stream_driver_escalation,
)

STREAMING_JOBS = {
    "feed_ingest": ingest.FeedIngest,
    "violation_alerts": alerts.ViolationAlerts,
    "driver_attribution": attribution.DriverAttribution,
    "site_top_drivers": rankings.SiteTopDrivers,
    "trailing_week_counts": trailing.TrailingWeekCounts,
    "speeding_bursts": bursts.SpeedingBursts,
    "driver_escalation": escalation.DriverEscalation,
}
