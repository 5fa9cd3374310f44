"""Each job with a SQL restatement must return the same rows as DuckDB
running that SQL over the same tables."""

import pytest

from quarry.plans import (availability, downtime, equipment, grouping, history, incidents, kpi, lookups, ore, production,
                          reliability, table_changes, telemetry)
from quarry.streaming import outcomes, silence
from tests.compare import assert_matches_sql

CASES = [
    (history.machine_status_history, history.MACHINE_STATUS_HISTORY_SQL),
    (reliability.stop_free_survival, reliability.STOP_FREE_SURVIVAL_SQL),
    (silence.silent_sensors_stream, silence.SILENT_SENSORS_STREAM_SQL),
    (outcomes.alarm_outcomes_stream, outcomes.ALARM_OUTCOMES_STREAM_SQL),
    (incidents.downtime_by_shift, incidents.DOWNTIME_BY_SHIFT_SQL),
    (incidents.alarms_before_stops, incidents.ALARMS_BEFORE_STOPS_SQL),
    (ore.iron_content, ore.IRON_CONTENT_SQL),
    (equipment.location_tree_tons, equipment.LOCATION_TREE_TONS_SQL),
    (lookups.catalogue_search, lookups.CATALOGUE_SEARCH_SQL),
    (downtime.downtime_severity, downtime.DOWNTIME_SEVERITY_SQL),
    (ore.lab_day_sheets, ore.LAB_DAY_SHEETS_SQL),
    (table_changes.old_machines_to_maintenance, table_changes.OLD_MACHINES_TO_MAINTENANCE_SQL),
    (availability.equipment_availability, availability.EQUIPMENT_AVAILABILITY_SQL),
    (production.daily_summary_view, production.DAILY_SUMMARY_VIEW_SQL),
    (production.shift_stats, production.SHIFT_STATS_SQL),
    (production.equipment_daily_summary, production.EQUIPMENT_DAILY_SUMMARY_SQL),
    (production.production_report_by, production.PRODUCTION_REPORT_BY_SQL),
    (production.operators_above_average, production.OPERATORS_ABOVE_AVERAGE_SQL),
    (production.below_mine_mean, production.BELOW_MINE_MEAN_SQL),
    (production.latest_production_rows, production.LATEST_PRODUCTION_ROWS_SQL),
    (production.machines_never_produced, production.MACHINES_NEVER_PRODUCED_SQL),
    (production.idle_workdays, production.IDLE_WORKDAYS_SQL),
    (production.machines_without_samples, production.MACHINES_WITHOUT_SAMPLES_SQL),
    (production.top_days, production.TOP_DAYS_SQL),
    (production.running_tons, production.RUNNING_TONS_SQL),
    (production.moving_anomaly, production.MOVING_ANOMALY_SQL),
    (production.moving_fuel, production.MOVING_FUEL_SQL),
    (production.best_operator_per_shift, production.BEST_OPERATOR_PER_SHIFT_SQL),
    (production.shift_compare, production.SHIFT_COMPARE_SQL),
    (production.daily_dashboard, production.DAILY_DASHBOARD_SQL),
    (production.daily_records, production.DAILY_RECORDS_SQL),
    (production.productivity_mix, production.PRODUCTIVITY_MIX_SQL),
    (production.fuel_kpi, production.FUEL_KPI_SQL),
    (availability.mine_availability, availability.MINE_AVAILABILITY_SQL),
    (availability.oee_components, availability.OEE_COMPONENTS_SQL),
    (availability.equipment_efficiency, availability.EQUIPMENT_EFFICIENCY_SQL),
    (availability.leader_downtime, availability.LEADER_DOWNTIME_SQL),
    (grouping.tons_rollup, grouping.TONS_ROLLUP_SQL),
    (grouping.tons_cube, grouping.TONS_CUBE_SQL),
    (grouping.tons_slices, grouping.TONS_SLICES_SQL),
    (grouping.shift_grid, grouping.SHIFT_GRID_SQL),
    (grouping.operator_leaderboard, grouping.OPERATOR_LEADERBOARD_SQL),
    (grouping.operator_venn, grouping.OPERATOR_VENN_SQL),
    (ore.fe_band_counts, ore.FE_BAND_COUNTS_SQL),
    (ore.fe_rmse, ore.FE_RMSE_SQL),
    (ore.fe_percentiles, ore.FE_PERCENTILES_SQL),
    (ore.fe_pivot_months, ore.FE_PIVOT_MONTHS_SQL),
    (ore.quality_detail_grades, ore.QUALITY_DETAIL_GRADES_SQL),
    (ore.fe_iqr_outliers, ore.FE_IQR_OUTLIERS_SQL),
    (ore.fe_outlier_counts, ore.FE_OUTLIER_COUNTS_SQL),
    (ore.quality_trend, ore.QUALITY_TREND_SQL),
    (ore.materialized_quality_summary, ore.MATERIALIZED_QUALITY_SUMMARY_SQL),
    (downtime.downtime_time_profile, downtime.DOWNTIME_TIME_PROFILE_SQL),
    (downtime.downtime_classes, downtime.DOWNTIME_CLASSES_SQL),
    (downtime.downtime_pareto, downtime.DOWNTIME_PARETO_SQL),
    (downtime.reasons_per_machine, downtime.REASONS_PER_MACHINE_SQL),
    (downtime.top_stops_per_mine, downtime.TOP_STOPS_PER_MINE_SQL),
    (downtime.top_unplanned_machines, downtime.TOP_UNPLANNED_MACHINES_SQL),
    (downtime.failure_gaps, downtime.FAILURE_GAPS_SQL),
    (downtime.mean_failure_gap, downtime.MEAN_FAILURE_GAP_SQL),
    (downtime.threshold_crossing, downtime.THRESHOLD_CROSSING_SQL),
    (downtime.quarter_trend_report, downtime.QUARTER_TREND_REPORT_SQL),
    (telemetry.latest_alarms, telemetry.LATEST_ALARMS_SQL),
    (telemetry.latest_reading_per_sensor, telemetry.LATEST_READING_PER_SENSOR_SQL),
    (telemetry.sensor_activity, telemetry.SENSOR_ACTIVITY_SQL),
    (telemetry.sensor_range_check, telemetry.SENSOR_RANGE_CHECK_SQL),
    (telemetry.sensor_risk, telemetry.SENSOR_RISK_SQL),
    (telemetry.telemetry_dedup_latest, telemetry.TELEMETRY_DEDUP_LATEST_SQL),
    (telemetry.layout_partitioned_telemetry, telemetry.LAYOUT_PARTITIONED_TELEMETRY_SQL),
    (lambda s, r: telemetry.archive_bad_telemetry(s, r).drop("archived_at"), telemetry.ARCHIVE_BAD_TELEMETRY_SQL),
    (telemetry.archive_telemetry_retention, telemetry.ARCHIVE_TELEMETRY_RETENTION_SQL),
    (equipment.inventory_decode, equipment.INVENTORY_DECODE_SQL),
    (equipment.calibration_due, equipment.CALIBRATION_DUE_SQL),
    (equipment.equipment_age_bands, equipment.EQUIPMENT_AGE_BANDS_SQL),
    (equipment.location_hierarchy, equipment.LOCATION_HIERARCHY_SQL),
    (kpi.kpi_long, kpi.KPI_LONG_SQL),
    (kpi.kpi_wide, kpi.KPI_WIDE_SQL),
    (kpi.quality_check_suite, kpi.QUALITY_CHECK_SUITE_SQL),
    (kpi.completeness_report, kpi.COMPLETENESS_REPORT_SQL),
    (kpi.profile_dependencies, kpi.PROFILE_DEPENDENCIES_SQL),
]


IDS = [f"{i}-{c[1].split()[-1][:12]}" if c[0].__name__ == "<lambda>" else c[0].__name__
       for i, c in enumerate(CASES)]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    import os
    root = os.path.join(data_dir, scale)
    assert_matches_sql(job(spark, root), sql, root)
