"""Archive jobs against their reference SQL, on regular and odd data."""

import pytest

from helpers import diff, duck, duck_rows, spark_rows
from taskpulse.plans import archive, archive_sql, tables

CASES = {
    "signed_count_by_status": (archive.signed_count_by_status, archive_sql.SIGNED_COUNT_BY_STATUS_SQL),
    "operator_window_stats": (archive.operator_window_stats, archive_sql.OPERATOR_WINDOW_STATS_SQL),
    "department_window_stats": (archive.department_window_stats, archive_sql.DEPARTMENT_WINDOW_STATS_SQL),
    "operator_window_stats_compat": (archive.operator_window_stats_compat,
                                     archive_sql.OPERATOR_WINDOW_STATS_COMPAT_SQL),
    "department_window_stats_compat": (archive.department_window_stats_compat,
                                       archive_sql.DEPARTMENT_WINDOW_STATS_COMPAT_SQL),
    "operator_latest": (archive.operator_latest, archive_sql.OPERATOR_LATEST_SQL),
    "department_latest": (archive.department_latest, archive_sql.DEPARTMENT_LATEST_SQL),
    "operator_audit_timestamps": (archive.operator_audit_timestamps, archive_sql.OPERATOR_AUDIT_TIMESTAMPS_SQL),
    "department_audit_timestamps": (archive.department_audit_timestamps,
                                    archive_sql.DEPARTMENT_AUDIT_TIMESTAMPS_SQL),
    "status_window_totals": (archive.status_window_totals, archive_sql.STATUS_WINDOW_TOTALS_SQL),
    "window_assignment": (archive.window_assignment, archive_sql.WINDOW_ASSIGNMENT_SQL),
    "operator_hourly_rollup": (archive.operator_hourly_rollup, archive_sql.OPERATOR_HOURLY_ROLLUP_SQL),
    "department_daily_rollup": (archive.department_daily_rollup, archive_sql.DEPARTMENT_DAILY_ROLLUP_SQL),
    "operator_sliding_stats": (archive.operator_sliding_stats, archive_sql.OPERATOR_SLIDING_STATS_SQL),
    "operator_latest_as_of": (archive.operator_latest_as_of, archive_sql.OPERATOR_LATEST_AS_OF_SQL),
    "department_latest_as_of": (archive.department_latest_as_of, archive_sql.DEPARTMENT_LATEST_AS_OF_SQL),
    "operator_running_total": (archive.operator_running_total, archive_sql.OPERATOR_RUNNING_TOTAL_SQL),
    "department_running_total": (archive.department_running_total, archive_sql.DEPARTMENT_RUNNING_TOTAL_SQL),
    "status_running_total": (archive.status_running_total, archive_sql.STATUS_RUNNING_TOTAL_SQL),
    "status_transition_counts": (archive.status_transition_counts, archive_sql.STATUS_TRANSITION_COUNTS_SQL),
    "operator_key_guard": (archive.operator_key_guard, archive_sql.OPERATOR_KEY_GUARD_SQL),
    "department_key_guard": (archive.department_key_guard, archive_sql.DEPARTMENT_KEY_GUARD_SQL),
    "check_table_constraints": (archive.check_table_constraints, archive_sql.CHECK_TABLE_CONSTRAINTS_SQL),
    "dimension_consistency_check": (archive.dimension_consistency_check,
                                    archive_sql.DIMENSION_CONSISTENCY_CHECK_SQL),
    "open_windows_at_end": (archive.open_windows_at_end, archive_sql.OPEN_WINDOWS_AT_END_SQL),
    "hot_operator_report": (archive.hot_operator_report, archive_sql.HOT_OPERATOR_REPORT_SQL),
    "hot_department_report": (archive.hot_department_report, archive_sql.HOT_DEPARTMENT_REPORT_SQL),
    "collation_collision_report": (archive.collation_collision_report,
                                   archive_sql.COLLATION_COLLISION_REPORT_SQL),
    "stale_table_keys": (tables.stale_table_keys, archive_sql.STALE_TABLE_KEYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), sql, df.columns)
    assert got == want, diff(got, want)
