"""The monthly stay analysis as one lazily built set of DataFrames.

``StayAnalysis`` wires the operators together for one region and set of
months.  Every stage is a cached property, so each intermediate DataFrame is
built once and shared by all products that read it: within one action
Spark then plans the shared stages once (identical exchanges are reused).
Nothing runs until an action or a write, with two exceptions: the first stage
after ``slotted`` counts the rows of the region and months, to size its tasks, and
the user index and what needs it (``index``, ``tagged``, ``trips`` and the
schedules) store the tagged stays when first read.

Data movement of the whole chain::

    sightings --scan (region and month filters pushed down)--> scoped
      -> count per (uid, poi_id, slot)        partial aggregate, shuffle
      -> counts and place rows                 one shuffle on uid
      -> places attached by (uid, poi_id)      window, local
      -> sums per (uid, slot)                  aggregate, local
      -> runs, stays, dwell, profile, labels   windows on uid, local
      -> flows (shuffle on cell keys), schedules (index: range partitioning)
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.operators import dwell, flows, places, positions, schedules, stays
from dwellkit.sources.storage import durable
from dwellkit.sources.tables import place_table, typed_observations


class StayAnalysis:
    """All stages of the analysis over ``observations`` and ``pois``.

    ``observations`` may be raw sightings (``stime`` as text) or already
    typed; ``pois`` is the place-coordinate table.  Both are checked for the
    required columns on construction.
    """

    def __init__(self, observations: DataFrame, pois: DataFrame, cfg: StayConfig | None = None):
        self.cfg = cfg or StayConfig()
        self.observations = typed_observations(observations)
        self.pois = place_table(pois)
        self._stored: set[str] = set()

    @classmethod
    def from_stage(cls, name: str, df: DataFrame, cfg: StayConfig) -> "StayAnalysis":
        """An analysis that starts from an already computed stage (such as ``stays``).

        Only the stages downstream of ``name`` can be used.
        """
        analysis = cls.__new__(cls)
        analysis.cfg = cfg
        analysis.observations = None
        analysis.pois = None
        analysis._stored = set()
        analysis.__dict__[name] = df
        return analysis

    # -- positions -----------------------------------------------------------------
    @cached_property
    def scoped(self) -> DataFrame:
        return positions.scope_observations(self.observations, self.cfg)

    @cached_property
    def located(self) -> DataFrame:
        return positions.locate_observations(self.scoped, self.pois, self.cfg)

    @cached_property
    def slotted(self) -> DataFrame:
        return positions.with_time_slot(self.located, self.cfg)

    @cached_property
    def sums(self) -> DataFrame:
        """Coordinate sums and located rows per user and slot, in as many tasks as the rows need."""
        seen = self.observations.filter(positions.in_region(self.cfg) & positions.in_months(self.cfg))
        rows = seen.count() + positions.region_places(self.pois, self.cfg).count()
        partitions = positions.user_partitions(rows, seen.sparkSession.sparkContext.defaultParallelism)
        return positions.slot_sums(self.scoped, self.pois, self.cfg, partitions)

    @cached_property
    def slots(self) -> DataFrame:
        return positions.positions_from_sums(self.sums, self.cfg)

    # -- stays ---------------------------------------------------------------------
    @cached_property
    def changes(self) -> DataFrame:
        return stays.cell_changes(self.slots)

    @cached_property
    def runs(self) -> DataFrame:
        return stays.run_ids(self.changes)

    @cached_property
    def merged(self) -> DataFrame:
        return stays.merge_runs(self.runs)

    @cached_property
    def stays(self) -> DataFrame:
        return stays.extract_stays(self.merged, self.cfg)

    # -- dwell and coverage --------------------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        return dwell.day_night_split(self.stays, self.cfg).drop("rank")

    @cached_property
    def labelled_stays(self) -> DataFrame:
        """Stays with their cell totals, user coverage, cell ranks and tags (one pass)."""
        return places.label_stays(self.stays, self.cfg)

    @cached_property
    def labelled(self) -> DataFrame:
        """One row per user and cell: dwell, ranks and tag (NULL when unlabelled)."""
        return places.labelled_cells(self.labelled_stays)

    @cached_property
    def dwell(self) -> DataFrame:
        return self.labelled.select(*places.DWELL_COLUMNS)

    @cached_property
    def ranks(self) -> DataFrame:
        return self.labelled.select(*places.DWELL_COLUMNS, "rank_day", "rank_night")

    @cached_property
    def profile(self) -> DataFrame:
        """``uid, days_count, grids_count, showdays_work, eligible``, one row per user."""
        return (self.labelled_stays.filter(F.col("rank") == 1)
                .select("uid", "days_count", "grids_count", "showdays_work", "eligible"))

    @cached_property
    def cells(self) -> DataFrame:
        return self.profile.select("uid", "grids_count")

    @cached_property
    def days(self) -> DataFrame:
        return self.profile.select("uid", "days_count")

    @cached_property
    def dates(self) -> DataFrame:
        return dwell.active_dates(self.stays)

    @cached_property
    def weekdays(self) -> DataFrame:
        return (self.profile.filter(F.col("showdays_work") > 0)
                .select("uid", "showdays_work"))

    @cached_property
    def eligible(self) -> DataFrame:
        return (self.profile.filter(F.col("eligible"))
                .select("uid", "days_count", "grids_count"))

    # -- places --------------------------------------------------------------------
    @cached_property
    def homes(self) -> DataFrame:
        return places.places_of(self.labelled, "H")

    @cached_property
    def works(self) -> DataFrame:
        return places.places_of(self.labelled, "W")

    @cached_property
    def others(self) -> DataFrame:
        return places.places_of(self.labelled, "O")

    @cached_property
    def places(self) -> DataFrame:
        return places.places_of(self.labelled).drop("tag_type")

    @cached_property
    def non_home(self) -> DataFrame:
        return (self.labelled.filter(~F.col("tag_type").eqNullSafe("H"))
                .select(*places.DWELL_COLUMNS))

    @cached_property
    def work_ranks(self) -> DataFrame:
        return (self.labelled.filter(~F.col("tag_type").eqNullSafe("H"))
                .select("uid", "loncol", "latcol", "duration_day",
                        F.col("work_rank").alias("rank_day")))

    @cached_property
    def unassigned(self) -> DataFrame:
        return (self.labelled.filter(F.col("tag_type").isNull() | (F.col("tag_type") == "O"))
                .select(*places.DWELL_COLUMNS))

    @cached_property
    def other_ranks(self) -> DataFrame:
        return (self.labelled.filter(F.col("tag_type").isNull() | (F.col("tag_type") == "O"))
                .select("uid", "loncol", "latcol", F.col("other_rank").alias("rank_daynight")))

    # -- flows ---------------------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return flows.pairs_from_places(self.tagged_rows.filter("cell_row"))

    @cached_property
    def home_work_flows(self) -> DataFrame:
        return flows.home_work_flows(self.pairs)

    @cached_property
    def triples(self) -> DataFrame:
        return flows.triples_from_places(self.tagged_rows.filter("cell_row"))

    @cached_property
    def home_work_other_flows(self) -> DataFrame:
        return flows.home_work_other_flows(self.triples)

    # -- schedules -----------------------------------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        """User numbers; the tagged stays are stored first so both the
        numbering and the schedules read one stored copy of them."""
        self.store("tagged_rows")
        return schedules.user_index(self.tagged_rows)

    @cached_property
    def tagged(self) -> DataFrame:
        """Tagged stays with user index and duration."""
        index = self.index
        return schedules.index_stays(self.tagged_rows, index)

    @cached_property
    def tagged_rows(self) -> DataFrame:
        """Stays in labelled cells with what flows, schedules and reports read."""
        return (self.labelled_stays.filter(F.col("activity_tag").isNotNull())
                .select("uid", "stime", "etime", "loncol", "latcol", "duration", "cell_row",
                        "tag_type", "activity_tag"))

    @cached_property
    def moves(self) -> DataFrame:
        """Trips without the user index: nothing is stored or numbered for them."""
        return schedules.trips(self.tagged_rows)

    def store(self, *names: str) -> "StayAnalysis":
        """Materialise stages in the shared checkpoint folder; later stages read them."""
        for name in names:
            if name not in self._stored:
                self.__dict__[name] = durable(getattr(self, name))
                self._stored.add(name)
        return self

    @cached_property
    def tag_stays(self) -> DataFrame:
        return self.tagged.select(*schedules.TAGGED_COLUMNS)

    @cached_property
    def stay_hours(self) -> DataFrame:
        return schedules.stay_hours(self.tagged)

    @cached_property
    def stay_hour_counts(self) -> DataFrame:
        return schedules.stay_hour_counts(self.stay_hours)

    @cached_property
    def trips(self) -> DataFrame:
        return schedules.trips(self.tagged)

    @cached_property
    def trip_hours(self) -> DataFrame:
        return schedules.trip_hours(self.trips)

    @cached_property
    def trip_hour_counts(self) -> DataFrame:
        return schedules.trip_hour_counts(self.trip_hours)
