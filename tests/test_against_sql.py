"""Every analysis stage against its SQL form in DuckDB, on the small and the odd tables."""

import pytest

from dwellkit import jobs
from dwellkit.operators import areas_sql, reports, reports_sql
from dwellkit.plans import analysis_sql, monthly_sql
from dwellkit.sources import ingest_sql
from helpers import assert_same, duck

STAGES = [
    ("read_source", jobs.read_source_job, analysis_sql.READ_SOURCE_SQL),
    ("scope_observations", jobs.scope_observations, analysis_sql.SCOPE_OBSERVATIONS_SQL),
    ("locate_observations", jobs.locate_observations, analysis_sql.LOCATE_OBSERVATIONS_SQL),
    ("time_slot", jobs.time_slot, analysis_sql.TIME_SLOT_SQL),
    ("grid_cell", jobs.grid_cell, analysis_sql.GRID_CELL_SQL),
    ("slot_positions", jobs.slot_positions, analysis_sql.SLOT_POSITIONS_SQL),
    ("cell_changes", jobs.cell_changes, analysis_sql.CELL_CHANGES_SQL),
    ("run_ids", jobs.run_ids, analysis_sql.RUN_IDS_SQL),
    ("merge_runs", jobs.merge_runs, analysis_sql.MERGE_RUNS_SQL),
    ("extract_stays", jobs.extract_stays, analysis_sql.EXTRACT_STAYS_SQL),
    ("day_night_split", jobs.day_night_split, analysis_sql.DAY_NIGHT_SPLIT_SQL),
    ("cell_dwell", jobs.cell_dwell, analysis_sql.CELL_DWELL_SQL),
    ("dwell_ranks", jobs.dwell_ranks, analysis_sql.DWELL_RANKS_SQL),
    ("cells_per_user", jobs.cells_per_user, analysis_sql.CELLS_PER_USER_SQL),
    ("days_per_user", jobs.days_per_user, analysis_sql.DAYS_PER_USER_SQL),
    ("active_dates", jobs.active_dates, analysis_sql.ACTIVE_DATES_SQL),
    ("weekdays_per_user", jobs.weekdays_per_user, analysis_sql.WEEKDAYS_PER_USER_SQL),
    ("eligible_users", jobs.eligible_users, analysis_sql.ELIGIBLE_USERS_SQL),
    ("home_places", jobs.home_places, analysis_sql.HOME_PLACES_SQL),
    ("non_home_cells", jobs.non_home_cells, analysis_sql.NON_HOME_CELLS_SQL),
    ("work_ranks", jobs.work_ranks, analysis_sql.WORK_RANKS_SQL),
    ("work_places", jobs.work_places, analysis_sql.WORK_PLACES_SQL),
    ("unassigned_cells", jobs.unassigned_cells, analysis_sql.UNASSIGNED_CELLS_SQL),
    ("other_ranks", jobs.other_ranks, analysis_sql.OTHER_RANKS_SQL),
    ("other_places", jobs.other_places, analysis_sql.OTHER_PLACES_SQL),
    ("all_places", jobs.all_places, analysis_sql.ALL_PLACES_SQL),
    ("home_work_pairs", jobs.home_work_pairs, analysis_sql.HOME_WORK_PAIRS_SQL),
    ("home_work_flows", jobs.home_work_flows, analysis_sql.HOME_WORK_FLOWS_SQL),
    ("home_work_other_triples", jobs.home_work_other_triples, analysis_sql.HOME_WORK_OTHER_TRIPLES_SQL),
    ("home_work_other_flows", jobs.home_work_other_flows, analysis_sql.HOME_WORK_OTHER_FLOWS_SQL),
    ("user_index", jobs.user_index, analysis_sql.USER_INDEX_SQL),
    ("tag_stays", jobs.tag_stays, analysis_sql.TAG_STAYS_SQL),
    ("stay_hours", jobs.stay_hours, analysis_sql.STAY_HOURS_SQL),
    ("stay_hour_counts", jobs.stay_hour_counts, analysis_sql.STAY_HOUR_COUNTS_SQL),
    ("trips", jobs.trips, analysis_sql.TRIPS_SQL),
    ("trip_hours", jobs.trip_hours, analysis_sql.TRIP_HOURS_SQL),
    ("trip_hour_counts", jobs.trip_hour_counts, analysis_sql.TRIP_HOUR_COUNTS_SQL),
    ("home_population_by_cell", jobs.home_population_by_cell, reports_sql.HOME_POPULATION_BY_CELL_SQL),
    ("work_population_by_cell", jobs.work_population_by_cell, reports_sql.WORK_POPULATION_BY_CELL_SQL),
    ("place_counts_per_user", jobs.place_counts_per_user, reports_sql.PLACE_COUNTS_PER_USER_SQL),
    ("trip_matrix_by_hour", jobs.trip_matrix_by_hour, reports_sql.TRIP_MATRIX_BY_HOUR_SQL),
    ("stay_time_by_tag_type", jobs.stay_time_by_tag_type, reports_sql.STAY_TIME_BY_TAG_TYPE_SQL),
    ("daily_active_users", jobs.daily_active_users, reports_sql.DAILY_ACTIVE_USERS_SQL),
    ("sightings_by_region", jobs.sightings_by_region, reports_sql.SIGHTINGS_BY_REGION_SQL),
    ("arrival_delay_profile", jobs.arrival_delay_profile, reports_sql.ARRIVAL_DELAY_PROFILE_SQL),
    ("od_cells_by_hour", jobs.od_cells_by_hour, reports_sql.OD_CELLS_BY_HOUR_SQL),
    ("stay_duration_histogram", jobs.stay_duration_histogram, reports_sql.STAY_DURATION_HISTOGRAM_SQL),
    ("home_work_distance", jobs.home_work_distance,
     reports_sql.home_work_distance_sql(reports.cell_size_km(jobs.DEFAULT.dlat))),
    ("commute_length_by_home_cell", jobs.commute_length_by_home_cell,
     reports_sql.commute_length_by_home_cell_sql(reports.cell_size_km(jobs.DEFAULT.dlat))),
    ("stay_time_by_hour", jobs.stay_time_by_hour, reports_sql.STAY_TIME_BY_HOUR_SQL),
    ("quarantine_reasons", jobs.quarantine_reasons, reports_sql.QUARANTINE_REASONS_SQL),
    ("user_coverage_profile", jobs.user_coverage_profile, reports_sql.USER_COVERAGE_PROFILE_SQL),
    ("trips_by_kind_and_distance", jobs.trips_by_kind_and_distance, reports_sql.TRIPS_BY_KIND_AND_DISTANCE_SQL),
    ("night_population_by_cell", jobs.night_population_by_cell, reports_sql.NIGHT_POPULATION_BY_CELL_SQL),
    ("step_row_counts", jobs.step_row_counts, monthly_sql.STEP_ROW_COUNTS_SQL),
    ("ingest_sightings", jobs.ingest_sightings, ingest_sql.INGEST_SIGHTINGS_SQL),
    ("ingest_user_pois", jobs.ingest_user_pois, ingest_sql.INGEST_USER_POIS_SQL),
    ("monthly_products_run", jobs.monthly_products_run, monthly_sql.MONTHLY_PRODUCTS_RUN_SQL),
    ("multi_month_backfill", jobs.multi_month_backfill, monthly_sql.MULTI_MONTH_BACKFILL_SQL),
    ("typical_day", jobs.monthly_typical_day, areas_sql.TYPICAL_DAY_SQL),
    ("home_tours", jobs.home_tours, areas_sql.HOME_TOURS_SQL),
    ("home_moves", jobs.monthly_home_moves, areas_sql.HOME_MOVES_SQL),
    ("activity_areas", jobs.activity_areas, areas_sql.ACTIVITY_AREAS_SQL),
    ("anonymous_flows", jobs.anonymous_flows, areas_sql.ANONYMOUS_FLOWS_SQL),
]

# The odd tables (nulls, repeats, repeated keys) run the products and the stages feeding them.
ODD = {"read_source", "scope_observations", "locate_observations", "slot_positions", "merge_runs",
       "extract_stays", "cell_dwell", "all_places", "home_work_flows", "home_work_other_flows",
       "user_index", "stay_hour_counts", "trip_hour_counts", "ingest_sightings", "ingest_user_pois",
       "sightings_by_region", "arrival_delay_profile",
       "od_cells_by_hour", "stay_duration_histogram", "home_work_distance", "quarantine_reasons",
       "commute_length_by_home_cell", "stay_time_by_hour",
       "user_coverage_profile", "typical_day", "home_tours", "home_moves", "activity_areas", "anonymous_flows"}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("name, job, sql", STAGES, ids=[s[0] for s in STAGES])
def test_small_tables(spark, small, name, job, sql):
    df = job(spark, small)
    assert_same(df, duck(small), sql)


@pytest.mark.parametrize("name, job, sql", [s for s in STAGES if s[0] in ODD],
                         ids=[s[0] for s in STAGES if s[0] in ODD])
def test_odd_tables(spark, odd, name, job, sql):
    df = job(spark, odd)
    assert_same(df, duck(odd), sql)


def test_products_are_not_empty(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for job in (jobs.home_work_flows, jobs.stay_hour_counts, jobs.trip_hour_counts,
                jobs.home_work_other_flows):
        assert job(spark, folder).count() > 0
