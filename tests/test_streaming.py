"""Streams fed in receipt order, stopped and restarted, end equal to the batch jobs."""

import collections
import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dwellkit import StayAnalysis, StayConfig
from dwellkit.operators import positions
from dwellkit.sources.schemas import SIGHTINGS_SCHEMA, USER_POIS_SCHEMA
from dwellkit.streaming import stays as stay_stream
from dwellkit.streaming.ingest import sighting_stream
from dwellkit.streaming.population import PopulationStream, credible_observations
from dwellkit.streaming.stays import StayStream
from helpers import rows_of


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The small sightings split into four files by receipt time."""
    folder = f"{data_root}/sf0.001"
    raw = spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{folder}/sightings.parquet")
    pois = spark.read.schema(USER_POIS_SCHEMA).parquet(f"{folder}/user_pois.parquet")
    out = tmp_path_factory.mktemp("parts")
    bounds = raw.select(F.percentile_approx("recv_time", [0.25, 0.5, 0.75])).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(4):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("recv_time") > F.lit(edges[i]).cast("timestamp_ntz"))
        if edges[i + 1] is not None:
            cond = cond & (F.col("recv_time") <= F.lit(edges[i + 1]).cast("timestamp_ntz"))
        path = f"{out}/part{i}"
        raw.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, pois, paths


def feed(spark, paths, source):
    """Copy the next parts into the stream source folder (receipt order)."""
    for p in paths:
        df = spark.read.schema(SIGHTINGS_SCHEMA).parquet(p)
        df.coalesce(1).write.mode("append").parquet(source)


def test_stay_stream_matches_batch_after_restart(spark, parts, scratch):
    raw, pois, paths = parts
    source, root, ck = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck"
    job = StayStream(pois, root, StayConfig(), level="flows", buckets=8)
    feed(spark, paths[:2], source)
    job.start(sighting_stream(spark, source, files_per_batch=1), ck).awaitTermination()
    # Stop, more sightings arrive (some of them days late), restart from the checkpoint.
    feed(spark, paths[2:], source)
    job.start(sighting_stream(spark, source, files_per_batch=1), ck).awaitTermination()
    batch = StayAnalysis(raw, pois, StayConfig())
    assert rows_of(job.slot_positions(spark)) == rows_of(batch.slots)
    assert rows_of(job.stays(spark)) == rows_of(batch.stays)
    flows = job.flows(spark).drop("period")
    assert rows_of(flows) == rows_of(batch.home_work_flows)


def test_repeated_batch_changes_no_stays(spark, parts, scratch):
    raw, pois, paths = parts
    job = StayStream(pois, scratch, StayConfig(), level="flows", buckets=8, flows_every=0)
    batches = [spark.read.schema(SIGHTINGS_SCHEMA).parquet(p) for p in paths]
    for number, batch in [(0, batches[3]), (1, batches[0]), (2, batches[1].union(batches[2])), (2, batches[1].union(batches[2]))]:
        job.process(batch, number)
    job.refresh_flows(spark)
    batch = StayAnalysis(raw, pois, StayConfig())
    assert rows_of(job.stays(spark)) == rows_of(batch.stays)
    assert rows_of(job.flows(spark).drop("period")) == rows_of(batch.home_work_flows)


def test_merged_batches_equal_the_batch_jobs(spark, parts, scratch, monkeypatch):
    raw, pois, paths = parts
    job = StayStream(pois, scratch, StayConfig(), level="stays", buckets=2, merge_every=2)
    batches = [spark.read.schema(SIGHTINGS_SCHEMA).parquet(p) for p in (*paths[::-1], *paths[:2])]
    batches[4:] = [b.limit(0) for b in batches[4:]]  # batches without rows count, too
    for number, batch in enumerate(batches[:4]):
        job.process(batch, number)
    expected = StayAnalysis(raw, pois, StayConfig())

    def stop(*_):
        raise InterruptedError

    # Stopped between the merged sums and stays, right after the merge, and before the batch's stays.
    for owner, name in ((stay_stream, "_current"), (job, "batch_sums"), (job, "_refresh_stays")):
        with monkeypatch.context() as patch:
            patch.setattr(owner, name, stop)
            with pytest.raises(InterruptedError):
                job.process(batches[4], 4)
        assert rows_of(job.stays(spark)) == rows_of(expected.stays)
    for number in (4, 5, 5, 6, 7, 8):
        job.process(batches[min(number, 5)], number)
    assert rows_of(job.slot_positions(spark)) == rows_of(expected.slots)
    assert rows_of(job.stays(spark)) == rows_of(expected.stays)
    merged = spark.read.parquet(f"{scratch}/stays/part=merged-0")
    assert merged.count() == expected.stays.count()
    assert len(list(Path(scratch, "stays").glob("part=*"))) == 6


@pytest.mark.parametrize("silence", [24, 24 * 7])
def test_current_population_equals_a_replay(spark, parts, scratch, silence):
    raw, pois, paths = parts
    cfg = StayConfig()
    slots = positions.slot_positions(positions.locate_observations(credible_observations(raw, cfg), pois, cfg), cfg)
    last = {}
    for r in slots.collect():
        last[r.uid] = max(last.get(r.uid, (datetime.datetime.min,)), (r.stime, r.loncol, r.latcol))
    as_of = max(last.values())[0]
    present = [(x, y) for at, x, y in last.values() if at >= as_of - datetime.timedelta(hours=silence)]
    want = {(x, y, n, as_of) for (x, y), n in collections.Counter(present).items()}

    # Batches out of order; one is repeated, as after a stop.
    job = PopulationStream(pois, scratch, cfg, silence)
    batches = [spark.read.schema(SIGHTINGS_SCHEMA).parquet(p) for p in paths]
    for number, batch in [(0, batches[1]), (1, batches[0]), (2, batches[3]), (2, batches[3]), (3, batches[2])]:
        job.process(batch, number)
    assert {tuple(r) for r in job.current(spark).collect()} == want
