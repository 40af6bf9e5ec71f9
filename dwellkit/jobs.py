"""Ready-made jobs over a folder of input tables.

Each function takes a Spark session and a folder holding
``sightings.parquet``, ``user_pois.parquet`` and ``cities.parquet`` and
returns the job's result as a DataFrame.  The analysis runs for the home
region and month of ``StayConfig()``; jobs that store results write to a
new folder under the session's warehouse (``spark.sql.warehouse.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.operators import areas, patterns, positions, regions, reports, rhythms, schedules
from dwellkit.plans import erasure, monthly
from dwellkit.plans.analysis import StayAnalysis
from dwellkit.sources import ingest, sinks
from dwellkit.sources.schemas import USER_POIS_SCHEMA
from dwellkit.sources.storage import fresh_path, results_root
from dwellkit.sources.tables import read_cities, read_sightings, read_source, read_user_pois
from dwellkit.streaming.ingest import sighting_stream, start_ingest
from dwellkit.streaming.population import PopulationStream
from dwellkit.streaming.stays import StayStream

DEFAULT = StayConfig()
BACKFILL_MONTHS = ("202310", "202311", "202312")


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sightings(spark, _path(data_dir, "sightings"))


def user_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_pois(spark, _path(data_dir, "user_pois"))


def analysis(spark: SparkSession, data_dir: str, cfg: StayConfig = DEFAULT) -> StayAnalysis:
    """The analysis over the folder's sightings and places."""
    return StayAnalysis(sightings(spark, data_dir), user_pois(spark, data_dir), cfg)


# -- input and discretisation ---------------------------------------------------------
def read_source_job(spark, data_dir):
    return read_source(spark, _path(data_dir, "sightings"))


def scope_observations(spark, data_dir):
    return analysis(spark, data_dir).scoped


def locate_observations(spark, data_dir):
    return analysis(spark, data_dir).located


def time_slot(spark, data_dir):
    return analysis(spark, data_dir).slotted.select("uid", "stime", "slot")


def grid_cell(spark, data_dir):
    return positions.with_grid_cell(user_pois(spark, data_dir), DEFAULT).select(
        "uid", "poi_id", "loncol", "latcol")


def slot_positions(spark, data_dir):
    return analysis(spark, data_dir).slots


# -- stays -------------------------------------------------------------------------------
def cell_changes(spark, data_dir):
    return analysis(spark, data_dir).changes


def run_ids(spark, data_dir):
    return analysis(spark, data_dir).runs


def merge_runs(spark, data_dir):
    return analysis(spark, data_dir).merged


def extract_stays(spark, data_dir):
    return analysis(spark, data_dir).stays


# -- dwell and coverage ------------------------------------------------------------------
def day_night_split(spark, data_dir):
    return analysis(spark, data_dir).split


def cell_dwell(spark, data_dir):
    return analysis(spark, data_dir).dwell


def dwell_ranks(spark, data_dir):
    return analysis(spark, data_dir).ranks


def cells_per_user(spark, data_dir):
    return analysis(spark, data_dir).cells


def days_per_user(spark, data_dir):
    return analysis(spark, data_dir).days


def active_dates(spark, data_dir):
    return analysis(spark, data_dir).dates


def weekdays_per_user(spark, data_dir):
    return analysis(spark, data_dir).weekdays


def eligible_users(spark, data_dir):
    return analysis(spark, data_dir).eligible


# -- places ------------------------------------------------------------------------------
def home_places(spark, data_dir):
    return analysis(spark, data_dir).homes


def non_home_cells(spark, data_dir):
    return analysis(spark, data_dir).non_home


def work_ranks(spark, data_dir):
    return analysis(spark, data_dir).work_ranks


def work_places(spark, data_dir):
    return analysis(spark, data_dir).works


def unassigned_cells(spark, data_dir):
    return analysis(spark, data_dir).unassigned


def other_ranks(spark, data_dir):
    return analysis(spark, data_dir).other_ranks


def other_places(spark, data_dir):
    return analysis(spark, data_dir).others


def all_places(spark, data_dir):
    return analysis(spark, data_dir).places


# -- flows -------------------------------------------------------------------------------
def home_work_pairs(spark, data_dir):
    return analysis(spark, data_dir).pairs


def home_work_flows(spark, data_dir):
    return analysis(spark, data_dir).home_work_flows


def home_work_other_triples(spark, data_dir):
    return analysis(spark, data_dir).triples


def home_work_other_flows(spark, data_dir):
    return analysis(spark, data_dir).home_work_other_flows


# -- schedules ---------------------------------------------------------------------------
def user_index(spark, data_dir):
    return analysis(spark, data_dir).index


def tag_stays(spark, data_dir):
    return analysis(spark, data_dir).tag_stays


def stay_hours(spark, data_dir):
    return analysis(spark, data_dir).stay_hours


def stay_hour_counts(spark, data_dir):
    return analysis(spark, data_dir).stay_hour_counts


def trips(spark, data_dir):
    return analysis(spark, data_dir).trips


def trip_hours(spark, data_dir):
    return analysis(spark, data_dir).trip_hours


def trip_hour_counts(spark, data_dir):
    return analysis(spark, data_dir).trip_hour_counts


# -- sinks -------------------------------------------------------------------------------
def save_result(spark, data_dir):
    """Store November's home-work flows in a new table and read it back."""
    target = fresh_path(results_root(spark), "save_result")
    flows = analysis(spark, data_dir).home_work_flows
    sinks.save_result(flows, target, "202311")
    return sinks.read_result(spark, target, sinks.result_schema(flows))


def append_result(spark, data_dir):
    """Store November's flows, append December's, and read the whole table back."""
    target = fresh_path(results_root(spark), "append_result")
    november = analysis(spark, data_dir).home_work_flows
    sinks.save_result(november, target, "202311")
    december = analysis(spark, data_dir, DEFAULT.for_months("202312")).home_work_flows
    sinks.append_result(december, target, "202312")
    return sinks.read_result(spark, target, sinks.result_schema(november))


# -- monthly products --------------------------------------------------------------------
def _monthly(spark, data_dir, product):
    target = fresh_path(results_root(spark), product)
    return monthly.write_product(sightings(spark, data_dir), user_pois(spark, data_dir),
                                 product, target, DEFAULT)


def monthly_home_work_flows(spark, data_dir):
    return _monthly(spark, data_dir, "home_work_flows")


def monthly_home_work_other_flows(spark, data_dir):
    return _monthly(spark, data_dir, "home_work_other_flows")


def monthly_stay_schedule(spark, data_dir):
    return _monthly(spark, data_dir, "stay_hour_counts")


def monthly_trip_schedule(spark, data_dir):
    return _monthly(spark, data_dir, "trip_hour_counts")


def monthly_products_run(spark, data_dir):
    root = fresh_path(results_root(spark), "monthly_products")
    return monthly.run_products(sightings(spark, data_dir), user_pois(spark, data_dir), root, DEFAULT)


def multi_month_backfill(spark, data_dir):
    target = fresh_path(results_root(spark), "multi_month_backfill")
    return monthly.backfill_home_work_flows(sightings(spark, data_dir), user_pois(spark, data_dir),
                                            target, DEFAULT.for_months(*BACKFILL_MONTHS))


def step_row_counts(spark, data_dir):
    return monthly.step_row_counts(analysis(spark, data_dir))


def monthly_typical_day(spark, data_dir):
    return _monthly(spark, data_dir, "typical_day")


def monthly_home_moves(spark, data_dir):
    """Moves of the primary home between November and December."""
    both = sightings(spark, data_dir).unionByName(read_sightings(spark, _path(data_dir, "sightings_december")))
    target = fresh_path(results_root(spark), "monthly_home_moves")
    return monthly.write_home_moves(both, user_pois(spark, data_dir), target, DEFAULT.for_months("202311", "202312"))


def home_tours(spark, data_dir):
    return schedules.home_tours(analysis(spark, data_dir).tagged_rows)


# -- ingest ------------------------------------------------------------------------------
def ingest_sightings(spark, data_dir):
    """Validate and store the sightings; return the clean table read back."""
    root = fresh_path(results_root(spark), "ingest_sightings")
    ingest.ingest_sightings(sightings(spark, data_dir), f"{root}/clean", f"{root}/quarantine", "november")
    return ingest.read_clean_sightings(spark, f"{root}/clean")


def ingest_user_pois(spark, data_dir):
    """Validate and store the place table; return the clean table read back."""
    root = fresh_path(results_root(spark), "ingest_user_pois")
    ingest.ingest_user_pois(user_pois(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    return spark.read.schema(USER_POIS_SCHEMA).parquet(f"{root}/clean")


def erase_users(spark, data_dir):
    """Store everything for the home region and month, then erase the user with the most sightings."""
    root = fresh_path(results_root(spark), "erase_users")
    seen, places = sightings(spark, data_dir), user_pois(spark, data_dir)
    store = erasure.MobilityStore(root)
    store.fill(seen, places, "november", DEFAULT)
    busiest = seen.groupBy("uid").count().orderBy(F.desc("count"), "uid").first()
    return erasure.erase_users(seen, places, store, [busiest["uid"]] if busiest else [], DEFAULT)


# -- groups and patterns -----------------------------------------------------------------
def daily_rhythm_groups(spark, data_dir):
    """Users by daily rhythm; the groups' sizes and mean profiles are stored beside."""
    users, groups = rhythms.daily_rhythm_groups(analysis(spark, data_dir).tagged_rows)
    groups.write.parquet(fresh_path(results_root(spark), "daily_rhythm_groups"))
    return users


def frequent_day_patterns(spark, data_dir):
    return patterns.frequent_day_patterns(analysis(spark, data_dir).tagged_rows)


def activity_areas(spark, data_dir):
    return areas.activity_areas(analysis(spark, data_dir).stays)


def anonymous_flows(spark, data_dir):
    return areas.anonymous_flows(analysis(spark, data_dir).pairs)


def commuting_regions(spark, data_dir):
    """Region of every cell with commuters; size, residents and closure of the regions are stored beside."""
    cells, described = regions.commuting_regions(analysis(spark, data_dir).pairs)
    described.write.parquet(fresh_path(results_root(spark), "commuting_regions"))
    return cells


# -- reports -----------------------------------------------------------------------------
def home_population_by_cell(spark, data_dir):
    return reports.home_population_by_cell(analysis(spark, data_dir).homes)


def work_population_by_cell(spark, data_dir):
    return reports.work_population_by_cell(analysis(spark, data_dir).works)


def place_counts_per_user(spark, data_dir):
    return reports.place_counts_per_user(analysis(spark, data_dir).places)


def trip_matrix_by_hour(spark, data_dir):
    return reports.trip_matrix_by_hour(analysis(spark, data_dir).moves)


def stay_time_by_tag_type(spark, data_dir):
    return reports.stay_time_by_kind(analysis(spark, data_dir).tagged_rows)


def daily_active_users(spark, data_dir):
    return reports.daily_active_users(analysis(spark, data_dir).scoped)


def sightings_by_region(spark, data_dir):
    return reports.sightings_by_region(sightings(spark, data_dir),
                                       read_cities(spark, _path(data_dir, "cities")))


def arrival_delay_profile(spark, data_dir):
    return reports.arrival_delay_profile(sightings(spark, data_dir))


def od_cells_by_hour(spark, data_dir):
    return reports.od_cells_by_hour(analysis(spark, data_dir).moves)


def stay_duration_histogram(spark, data_dir):
    return reports.stay_duration_histogram(analysis(spark, data_dir).tagged_rows)


def home_work_distance(spark, data_dir):
    return reports.home_work_distance(analysis(spark, data_dir).pairs, DEFAULT.dlat)


def commute_length_by_home_cell(spark, data_dir):
    return reports.commute_length_by_home_cell(home_work_distance(spark, data_dir))


def stay_time_by_hour(spark, data_dir):
    return reports.stay_time_by_hour(analysis(spark, data_dir).tagged_rows)


def trips_by_kind_and_distance(spark, data_dir):
    return reports.trips_by_kind_and_distance(analysis(spark, data_dir).moves)


def night_population_by_cell(spark, data_dir):
    return reports.night_population_by_cell(analysis(spark, data_dir).stays)


def mobility_range_per_user(spark, data_dir):
    return reports.mobility_range_per_user(analysis(spark, data_dir).stays)


def quarantine_reasons(spark, data_dir):
    _, quarantine = ingest.validate_sightings(sightings(spark, data_dir))
    return reports.quarantine_reasons(quarantine)


def user_coverage_profile(spark, data_dir):
    return reports.user_coverage_profile(analysis(spark, data_dir).labelled_stays)


def approx_users_per_cell(spark, data_dir):
    return reports.approx_users_per_cell(analysis(spark, data_dir).stays)


def approx_stay_duration_quantiles(spark, data_dir):
    return reports.approx_stay_duration_quantiles(analysis(spark, data_dir).tagged_rows)


# -- streaming ---------------------------------------------------------------------------
def _sighting_stream(spark, data_dir):
    # A brace glob lets the file source read the one sightings file of the folder.
    return sighting_stream(spark, f"{data_dir.rstrip('/')}/{{sightings.parquet}}")


def _run_stay_stream(spark, data_dir, level):
    root = fresh_path(results_root(spark), f"stream_{level}")
    job = StayStream(user_pois(spark, data_dir), root, DEFAULT, level=level, flows_every=0)
    query = job.start(_sighting_stream(spark, data_dir), f"{root}/_checkpoint")
    query.awaitTermination()
    if level == "flows":
        job.refresh_flows(spark)
    return job


def stream_ingest_sightings(spark, data_dir):
    """Ingest the sightings as a stream; return the clean table once the stream is read."""
    root = fresh_path(results_root(spark), "stream_ingest_sightings")
    start_ingest(_sighting_stream(spark, data_dir), f"{root}/clean", f"{root}/quarantine",
                 f"{root}/_checkpoint").awaitTermination()
    return ingest.read_clean_sightings(spark, f"{root}/clean")


def stream_slot_positions(spark, data_dir):
    return _run_stay_stream(spark, data_dir, "slots").slot_positions(spark)


def stream_stays(spark, data_dir):
    return _run_stay_stream(spark, data_dir, "stays").stays(spark)


def stream_home_work_flows(spark, data_dir):
    return _run_stay_stream(spark, data_dir, "flows").flows(spark)


def stream_current_population(spark, data_dir):
    """Users per cell once the stream of sightings is read."""
    root = fresh_path(results_root(spark), "stream_current_population")
    job = PopulationStream(user_pois(spark, data_dir), root, DEFAULT)
    job.start(_sighting_stream(spark, data_dir), f"{root}/_checkpoint").awaitTermination()
    return job.current(spark)
