"""Job registry, keyed by name. Each job takes ``(spark, source, ...)`` and returns a DataFrame."""

from pacegrid.plans import (
    accesses,
    activity,
    audits,
    daily,
    dashboard,
    database,
    demand,
    density,
    devices,
    forecasts,
    geography,
    index,
    interest,
    municipal,
    patterns,
    places,
    profiles,
    reconciliation,
    register,
    reports,
    screening,
    survey,
)
from pacegrid.streaming import corrections, ingest, live, producer

_JOBS = (
    index.regional_index,
    index.result_document,
    index.per_capita_index,
    index.index_sensitivity,
    density.facility_density,
    density.facility_density_joined,
    density.places_with_region,
    interest.search_interest_scan,
    interest.interest_score,
    interest.search_interest_ranking,
    activity.activity_scores,
    activity.activity_means,
    activity.approx_reading_quantiles,
    activity.explode_readings,
    activity.reading_zscores,
    accesses.top_places,
    accesses.weekday_accesses,
    accesses.missing_reports,
    daily.daily_index,
    daily.index_lookup,
    daily.index_trend,
    dashboard.regional_dashboard,
    reports.regional_means_export,
    reports.indicator_report,
    reports.zscore_index,
    reports.map_layers,
    devices.union_device_feeds,
    devices.reading_stats,
    devices.device_coverage,
    devices.approx_active_devices,
    devices.approx_weekly_devices,
    devices.sampled_regional_means,
    devices.panel_raking,
    survey.survey_scores,
    survey.survey_score_ranking,
    survey.survey_baseline,
    survey.northern_survey_rows,
    profiles.activity_profiles_load,
    profiles.municipality_profiles,
    profiles.cohort_sizes,
    profiles.survey_versus_devices,
    register.register_scan,
    register.province_load,
    register.municipality_load,
    register.sporty_share_update,
    register.register_folder_load,
    register.municipality_addresses,
    geography.boundary_scan,
    geography.sport_features,
    geography.features_in_municipality,
    geography.nearest_facility,
    geography.duplicate_facilities,
    geography.facility_deserts,
    places.places_load,
    places.density_from_raw_files,
    reconciliation.place_reconciliation,
    database.database_round_trip,
    demand.typology_shares,
    demand.allocate_demand,
    demand.demand_calendar,
    demand.accesses_versus_demand,
    municipal.municipality_indicators,
    municipal.municipality_index,
    municipal.municipality_ranking_page,
    municipal.geographic_rollup,
    audits.region_name_audit,
    audits.reference_audit,
    audits.register_changes,
    audits.province_totals_audit,
    audits.centre_audit,
    audits.offset_audit,
    patterns.indicator_correlations,
    patterns.index_weights,
    patterns.activity_regression,
    patterns.activity_level_classes,
    patterns.municipality_clusters,
    forecasts.access_forecast,
    forecasts.access_demand_model,
    screening.implausible_devices,
    screening.implausible_wearables,
    screening.screened_regional_means,
    producer.publish_activity_messages,
    producer.publish_access_messages,
    ingest.ingest_activities,
    ingest.ingest_accesses,
    ingest.consumer_restart,
    ingest.live_consumer,
    ingest.topics_to_index,
    ingest.stream_daily_index,
    live.message_quarantine,
    live.stream_access_totals,
    live.stream_activity_means,
    live.stream_city_day_join,
    live.stream_enriched_accesses,
    live.stream_topic_traffic,
    live.stream_device_totals,
    corrections.city_time_upsert,
    corrections.correction_history,
    corrections.daily_totals_refresh,
    corrections.index_revisions,
)

JOBS = {job.__name__: job for job in _JOBS}
