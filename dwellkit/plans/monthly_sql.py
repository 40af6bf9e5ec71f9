"""The stored monthly products as DuckDB SQL, to check the jobs against.

A stored product is the product for each month on its own, with that month
as ``period``.
"""

from __future__ import annotations

from dwellkit.plans.analysis_sql import period_sql, stages, with_stages

NOVEMBER = ("202311",)

MONTHLY_HOME_WORK_FLOWS_SQL = period_sql("home_work_flows", NOVEMBER)
MONTHLY_HOME_WORK_OTHER_FLOWS_SQL = period_sql("home_work_other_flows", NOVEMBER)
MONTHLY_STAY_SCHEDULE_SQL = period_sql("stay_hour_counts", NOVEMBER)
MONTHLY_TRIP_SCHEDULE_SQL = period_sql("trip_hour_counts", NOVEMBER)
SAVE_RESULT_SQL = MONTHLY_HOME_WORK_FLOWS_SQL
APPEND_RESULT_SQL = period_sql("home_work_flows", ("202311", "202312"))
MULTI_MONTH_BACKFILL_SQL = period_sql("home_work_flows", ("202310", "202311", "202312"))

MONTHLY_PRODUCTS_RUN_SQL = with_stages("""
SELECT 'home_work_flows' AS product, count(*) AS rows FROM home_work_flows
UNION ALL SELECT 'home_work_other_flows', count(*) FROM home_work_other_flows
UNION ALL SELECT 'stay_hour_counts', count(*) FROM stay_hour_counts
UNION ALL SELECT 'trip_hour_counts', count(*) FROM trip_hour_counts""", stages())

STEP_ROW_COUNTS_SQL = with_stages("\nUNION ALL ".join(
    f"SELECT '{s}' AS step, count(*) AS rows FROM {s}"
    for s in ("scope_observations", "locate_observations", "slot_positions", "merge_runs",
              "extract_stays", "cell_dwell", "eligible_users", "all_places")), stages())
