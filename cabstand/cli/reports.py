"""Registries of the jobs available to the ``report`` and ``snapshot`` commands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.export import outbox, reconcile
from cabstand.plans.ingest import catalog, loading, staging
from cabstand.plans.models import duration, forecast, tariff, zone_kinds
from cabstand.plans.quality import raw, stored
from cabstand.plans.reports import demand, flows
from cabstand.plans.rollups import audits, exact, sketches, summary
from cabstand.plans.store import (
    access,
    chunks,
    compression,
    publishing,
    trip_store,
    upkeep,
)
from cabstand.plans.zones import areas, directory, layer, matching

STORE_REPORTS: dict[str, Callable[[trip_store.TripStore], DataFrame]] = {
    # Store status.
    "tables": lambda store: store.describe(),
    "storage": lambda store: compression.summarize_storage_by_month(store.trip),
    "loaded-files": lambda store: store.ledger.read(),
    "loaded-sources": lambda store: store.sources.read(),
    "reclaimable": lambda store: store.reclaimable(),
    "rejected-lines": lambda store: store.rejected_lines.read(),
    "rejected-trips": lambda store: store.rejected_trips.read(),
    # Computed from the rollups, without scanning the trip table.
    "daily-summary": lambda store: summary.compute_daily_statistics(
        store.summary.read()
    ),
    "zone-summary": lambda store: summary.compute_all_time_statistics(
        store.summary.read()
    ),
    "daily-percentiles": lambda store: sketches.daily_percentiles(
        store.sketches.read()
    ),
    "horizon-percentiles": lambda store: sketches.estimate_percentiles_by_horizon(
        store.sketches.read()
    ),
    "rolling-percentile": lambda store: sketches.rolling_percentile(
        store.sketches.read()
    ),
    "distance-shares": lambda store: sketches.estimate_monthly_cdf(
        store.sketches.read()
    ),
    # Audits.
    "summary-drift": lambda store: audits.summary_drift(
        store.summary.read(), store.trips()
    ),
    "sketch-errors": lambda store: audits.sketch_errors(
        store.sketches.read(), store.trips()
    ),
    "implausible": lambda store: stored.count_implausible_by_month(store.trips()),
    "distinct-trips": lambda store: stored.estimate_distinct_by_month(store.trips()),
    "arrival-lags": lambda store: stored.arrival_lags(store.trips()),
    # Trip analytics.
    "boroughs": lambda store: demand.compute_borough_totals(
        store.trips(), store.location.read()
    ),
    "busiest-zones": lambda store: demand.busiest_zones(
        store.trips(), store.location.read()
    ),
    "long-trip-zones": lambda store: exact.compute_long_trip_shares(
        store.trips(), store.location.read()
    ),
    "daily-series": lambda store: demand.daily_series(store.trips()),
    "hourly-profile": lambda store: summary.compute_hourly_statistics(store.trips()),
    "fare-percentiles": lambda store: sketches.estimate_fare_percentiles_by_zone(
        store.trips()
    ),
    "newest-per-route": lambda store: access.newest_per_route(store.trips()),
    "flows": lambda store: flows.build_flow_matrix(store.trips()),
    "zone-rank": lambda store: flows.rank_zones(store.trips()),
    "travel-times": lambda store: flows.travel_times(store.trips()),
    "tariffs": lambda store: tariff.fit_tariffs(store.trips()),
    "zone-kinds": lambda store: zone_kinds.cluster_zones(
        zone_kinds.build_hourly_profiles(store.trips())
    ),
}

SNAPSHOT_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        catalog.plan_missing_downloads,
        catalog.route_raw_files,
        catalog.schema_contract_audit,
        staging.stage_2009_trips,
        staging.stage_2010_trips,
        staging.stage_zoned_trips,
        loading.staged_load_counts,
        loading.merge_staged_trips,
        layer.prepare_service_zones,
        layer.zone_shape_measures,
        matching.assign_trip_zones,
        matching.pickup_zone_counts,
        matching.overlapping_zone_matches,
        matching.snap_unmatched_pickups,
        directory.trips_with_zone_names,
        areas.contiguous_service_areas,
        areas.pickup_hotspots,
        raw.quarantine_zoned_trips,
        raw.coordinate_era_losses,
        raw.required_field_audit,
        raw.foreign_key_audit,
        raw.misfiled_trips_by_month,
        stored.implausible_trip_counts,
        stored.distinct_trips_estimate,
        stored.arrival_lag_profile,
        stored.zone_key_audit,
        trip_store.setup_trip_store,
        publishing.publish_store_catalog,
        access.preview_answers,
        access.read_pickup_period,
        access.latest_trips_per_route,
        access.trips_in_pickup_order,
        chunks.chunk_inventory,
        chunks.compress_trip_chunks,
        compression.compress_settled_partitions,
        upkeep.dedupe_trip_table,
        upkeep.refresh_after_delete,
        summary.pickup_location_daily_summary,
        summary.pickup_location_summary,
        summary.zone_hourly_profile,
        summary.late_data_refresh,
        sketches.trip_distance_daily,
        sketches.trips_over_p90_approx,
        sketches.distance_percentiles_by_horizon,
        sketches.rolling_distance_p90,
        sketches.distance_percentile_ranks,
        sketches.zone_fare_percentiles,
        exact.distance_percentiles_exact,
        exact.trips_over_p90_exact,
        exact.trips_over_p90_per_file,
        exact.trips_over_p90_by_month,
        exact.long_trip_share_by_zone,
        audits.stale_summary_days,
        audits.drifted_summary_groups,
        audits.sketch_accuracy_by_month,
        outbox.daily_export,
        outbox.export_backfill,
        reconcile.export_missed_dates,
        reconcile.export_reconciliation,
        reconcile.sync_export_target,
        demand.borough_monthly_summary,
        demand.busiest_zones_by_month,
        demand.zone_daily_series,
        demand.yearly_trend_across_eras,
        flows.zone_flow_matrix,
        flows.zone_flow_rank,
        flows.zone_travel_times,
        tariff.fare_model_by_year,
        duration.trip_duration_model,
        forecast.zone_demand_forecast,
        zone_kinds.zone_usage_clusters,
    )
}
