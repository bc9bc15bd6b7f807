"""Registry of named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that load or write data use a new scratch warehouse. To write persistent tables, call the query's
underlying function, which takes DataFrames and a warehouse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.audits import archives as archive_audits
from spokehouse.audits import columns, dialects, headers, loads, quality
from spokehouse.audits import feeds as feed_audits
from spokehouse.ingest import dialects as dialect_loads
from spokehouse.ingest import (
    feeds,
    quarantine,
    resumable,
    trip_archives,
    trip_files,
    trip_months,
    weekly,
)
from spokehouse.marts import (
    flows,
    maintenance,
    ridership,
    sketches,
    stations,
    weekly_analytics,
)
from spokehouse.models import aliases, clusters, forecast, trip_models
from spokehouse.plans import archives as archive_plans
from spokehouse.plans import months, routing
from spokehouse.plans import snapshots as snapshot_plans
from spokehouse.streaming import archives as archive_streams
from spokehouse.streaming import rows as row_streams
from spokehouse.transit import access, calendars, journeys, network, snapshots

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_TOPIC: dict[str, list[Query]] = {
    "Planning": [
        months.month_plan,
        archive_plans.month_backlog,
        snapshot_plans.feed_backlog,
        archive_plans.archive_resolution,
        routing.load_routing,
    ],
    "Loading trips": [
        weekly.weekly_run,
        weekly_analytics.weekly_warehouse_analytics,
        trip_archives.trips_archive_ingest,
        dialect_loads.trips_dialect_ingest,
        trip_archives.trips_strict_load,
        trip_archives.trips_raw_union,
        trip_months.trips_weekly_append,
        trip_months.trips_backfill,
        trip_months.trips_month_reload,
        resumable.trips_ingest_restart,
        trip_files.trips_csv_ingest,
        trip_files.trips_ride_upsert,
    ],
    "Loading feeds": [
        feeds.feed_member_check,
        feeds.feed_stops_ingest,
        feeds.feed_routes_ingest,
        feeds.feed_runs_ingest,
        feeds.feed_stop_times_ingest,
        feeds.feed_snapshot_reload,
        feeds.feed_extra_members_load,
    ],
    "Streams": [
        archive_streams.stream_archive_ingest,
        archive_streams.stream_feed_current_stops,
        row_streams.stream_record_validation,
        row_streams.stream_trip_dedup,
        row_streams.stream_station_hourly,
    ],
    "Quarantine": [
        quarantine.malformed_records,
        quarantine.cast_quarantine,
        quarantine.quarantine_replay,
        quarantine.record_accounting,
    ],
    "Headers and formats": [
        headers.header_normalize,
        headers.header_binding,
        headers.header_drift,
        headers.source_header_changes,
        headers.header_order_conflicts,
        columns.unmapped_columns,
        columns.column_type_detection,
        dialects.csv_dialect_detection,
        aliases.header_alias_suggestions,
    ],
    "Audits": [
        archive_audits.archive_member_listing,
        archive_audits.archive_check,
        archive_audits.archive_redundancy,
        archive_audits.archive_reissue_diff,
        archive_audits.archive_table_reconcile,
        loads.load_report,
        loads.load_revisions,
        loads.load_retry_audit,
        quality.trips_quality_report,
        quality.monthly_volume_check,
        quality.ride_id_conflicts,
        feed_audits.feed_validation,
        feed_audits.timetable_validation,
    ],
    "Trips and stations": [
        maintenance.trips_dedup,
        maintenance.trips_clustered_rewrite,
        ridership.ridership_view_refresh,
        ridership.hourly_demand_profile,
        ridership.trip_distance_summary,
        ridership.bikes_in_use_peak,
        stations.station_dimension,
        stations.station_name_history,
        stations.station_identity_groups,
        stations.dockless_station_fill,
        flows.station_daily_flows,
        flows.station_capacity_need,
        flows.station_top_destinations,
        flows.station_flow_rank,
    ],
    "Transit": [
        snapshots.stops_current,
        snapshots.stop_snapshot_diff,
        snapshots.route_versions,
        calendars.service_calendar_days,
        calendars.route_daily_service,
        network.stop_headways,
        network.stop_hierarchy_roots,
        network.stop_transfer_reach,
        access.station_nearest_stop,
        access.transit_linked_trips,
        access.route_bike_catchment,
        journeys.bike_transit_journeys,
    ],
    "Estimates and models": [
        sketches.approx_monthly_distincts,
        sketches.approx_duration_quantiles,
        sketches.approx_frequent_pairs,
        trip_models.member_type_model,
        trip_models.trip_duration_model,
        forecast.station_demand_forecast,
        clusters.station_usage_clusters,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}
