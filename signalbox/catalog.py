"""Registry of all jobs, grouped by domain. The CLI exposes each job under its function name."""

from signalbox.plans.board import flow, live, pages, platforms, weather
from signalbox.plans.network import polling, routes, stations, stop_files
from signalbox.plans.ridership import corrections, counts, demand, models, reports
from signalbox.plans.risk import (
    assessments,
    cohorts,
    customers,
    enrichment,
    messages,
    trends,
)
from signalbox.plans.topics import archive, audits, consuming, publishing
from signalbox.plans.trains import movements, predictions, service

JOBS_BY_DOMAIN = {
    "risk": (
        assessments.risk_score_calculation,
        assessments.risk_score_quality,
        assessments.assessment_eligibility,
        cohorts.risk_by_birth_year,
        cohorts.risk_rank_in_cohort,
        cohorts.risk_age_regression,
        cohorts.approx_score_quantiles,
        cohorts.approx_active_customers,
        customers.customer_table_stream,
        customers.customer_history,
        customers.customer_identity_clusters,
        enrichment.risk_join_stream,
        enrichment.risk_with_current_customer_stream,
        enrichment.risk_with_customer_as_of,
        enrichment.new_customer_scores_stream,
        enrichment.risk_join_audit,
        messages.customer_birth_year_stream,
        messages.risk_score_stream,
        messages.decode_store_changes,
        messages.customer_members_all_entries,
        messages.quarantine_risk_messages,
        trends.risk_trend_per_customer,
        trends.risk_change_alerts_stream,
        trends.predict_next_risk_score,
    ),
    "network": (
        polling.poll_table,
        routes.line_topology,
        routes.line_stations_by_name,
        routes.off_route_hops,
        routes.network_components,
        stations.station_table_stream,
        stations.line_roster_stream,
        stations.publish_line_roster,
        stations.stops_by_line,
        stations.station_reference_audit,
        stop_files.stop_file_violations,
        stop_files.load_stop_files,
        stop_files.merge_stop_files,
    ),
    "topics": (
        consuming.decode_arrival_topics,
        consuming.decode_turnstile_topic,
        consuming.decode_weather_topic,
        consuming.quarantine_transit_messages,
        consuming.changelog_snapshots,
        consuming.sql_over_topics,
        consuming.sql_changelog,
        consuming.continuous_sql_changelog,
        consuming.follow_topic,
        consuming.read_topic_from_latest,
        consuming.topic_offset_gaps,
        archive.archive_topics,
        audits.turnstile_summary_audit,
        audits.json_schema_drift,
        publishing.publish_arrivals,
        publishing.publish_turnstile_entries,
        publishing.publish_weather,
        publishing.forward_to_kafka,
    ),
    "board": (
        flow.status_board_from_sensors,
        live.status_board_end_to_end,
        live.status_board_from_topics,
        live.route_board_messages,
        live.station_entries_from_summaries,
        pages.board_report,
        pages.status_page_from_topics,
        pages.board_hourly_snapshots,
        platforms.known_platform_changes,
        platforms.platform_occupancy_stream,
        platforms.platform_occupancy_history,
        platforms.ghost_trains,
        weather.current_weather_stream,
    ),
    "ridership": (
        corrections.count_latest_entries_stream,
        corrections.daily_entries_merge,
        counts.turnstile_summary_stream,
        counts.hourly_entries_stream,
        counts.line_load_sliding_stream,
        counts.turnstile_sessions_stream,
        counts.station_crowding_stream,
        demand.load_ridership_csv,
        demand.ridership_profile,
        demand.expected_entries,
        demand.expected_gate_counts,
        demand.actual_vs_expected_entries,
        demand.refit_demand_curve,
        models.forecast_station_entries,
        models.cluster_stations_by_demand,
        models.weather_demand_model,
        reports.ridership_rollup,
        reports.busiest_stations_per_day,
        reports.station_peak_hour,
        reports.entry_surges,
        reports.entries_by_weather,
        reports.approx_delivery_lag,
    ),
    "trains": (
        movements.arrival_chain_breaks,
        movements.train_trips,
        movements.breakdown_episodes,
        movements.train_last_seen_stream,
        movements.dedupe_arrivals_stream,
        predictions.predict_run_times,
        predictions.predict_breakdowns,
        service.platform_headways,
        service.segment_run_times,
        service.rider_wait_times,
        service.travel_times_from_hub,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs}

# Jobs that can run continuously on a trigger interval.
CONTINUOUS_JOBS = {job for name, job in JOBS.items() if name.endswith("_stream")} | {
    archive.archive_topics,
    consuming.continuous_sql_changelog,
    consuming.follow_topic,
    consuming.read_topic_from_latest,
    consuming.sql_changelog,
    corrections.daily_entries_merge,
    live.status_board_end_to_end,
    live.status_board_from_topics,
    pages.status_page_from_topics,
    polling.poll_table,
    publishing.forward_to_kafka,
    publishing.publish_arrivals,
    publishing.publish_turnstile_entries,
    publishing.publish_weather,
    stations.publish_line_roster,
}
