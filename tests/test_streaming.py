"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from __future__ import annotations

from itertools import permutations, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendflow.definitions import load_definition
from lendflow.errors import LendflowError
from lendflow.jobs import STREAM_JOBS
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Tables
from lendflow.streaming.arrivals import read_inbox
from lendflow.streaming.confirmations import HoldDigests, NewHolds
from lendflow.streaming.holds import HoldLimitAlerts, SatisfiedHolds, TrendingTitles
from lendflow.streaming.loans import CheckoutVisits, HourlyCheckouts
from lendflow.streaming.logs import BatchLog, UpsertLog
from lendflow.streaming.replay import ReplayLoads, replay, running
from tests.comparing import assert_matches_sql, rows
from tests.library import make_timestamp


def run_job_on_loads(job, loads, *load_ids):
    """Run a job on the given loads and return the progress reports of its last query."""
    with running(job, loads.tables) as queries:
        for load_id in load_ids:
            loads.deliver(load_id)
            for query in queries:
                query.processAllAvailable()
        return queries[-1].recentProgress


@pytest.mark.parametrize("job_type", STREAM_JOBS.values())
def test_batch_is_counted_exactly_once_after_crash_between_write_and_commit(
    spark, awkward, outputs, monkeypatch, job_type
):
    loads = ReplayLoads(Tables(spark, awkward), job_type.streamed, 3)
    job = job_type(outputs)
    run_job_on_loads(job, loads, 0)

    original_write_table = OutputFolder.write_table

    def write_then_crash(*args):
        original_write_table(*args)
        raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(OutputFolder, "write_table", write_then_crash)
        run_job_on_loads(job, loads, 1)

    job = job_type(outputs)
    run_job_on_loads(job, loads, 2)
    assert_matches_sql(job.result(), awkward, load_definition(f"stream_{job.name}"))


def test_future_dated_hold_does_not_mark_subsequent_holds_as_late(
    spark, library, outputs
):
    library.patron(1, "one@x.example")
    library.bib(2)
    timestamps = [
        (make_timestamp(500), make_timestamp(0)),
        (make_timestamp(1), make_timestamp(1)),
        (make_timestamp(0), make_timestamp(2)),
        (make_timestamp(500), make_timestamp(3)),
        (make_timestamp(1), make_timestamp(3)),
    ]
    for placed, recorded in timestamps:
        library.hold(1, 2, placed=placed, recorded=recorded)
    late_hold_id = library.hold(
        1, 2, placed=make_timestamp(1, microseconds=-1), recorded=make_timestamp(3)
    )

    job = NewHolds(outputs)
    run_job_on_loads(
        job, ReplayLoads(Tables(spark, library.save()), job.streamed, 6), *range(6)
    )
    assert rows(job.result(), "placed_gmt") == [
        (make_timestamp(0),),
        (make_timestamp(1),),
        (make_timestamp(500),),
    ]
    assert rows(job.too_late.read(), "id") == [(late_hold_id,)]


def test_each_batch_emits_one_digest_with_deduplicated_lines(spark, library, outputs):
    library.patron(1, "one@x.example")
    library.bib(2)
    for placed, recorded in [(0, 0), (0.1, 0.1), (0, 1), (1, 1)]:
        library.hold(
            1, 2, placed=make_timestamp(placed), recorded=make_timestamp(recorded)
        )
    job = HoldDigests(outputs)
    run_job_on_loads(
        job, ReplayLoads(Tables(spark, library.save()), job.streamed, 2), 0, 1
    )
    assert [
        n_holds for _, n_holds in rows(job.outbox.read(), "batch_id", "n_holds")
    ] == [2, 1]

    line = "Title: https://catalog.example/record/b2"
    last_batch_df = job.outbox.read_last()
    assert (
        last_batch_df.first().body
        == f"Example Library has received your hold request.\n\n\t{line}\n"
    )
    assert rows(job.result()) == [
        ("one@x.example", line, 3, make_timestamp(0), make_timestamp(1))
    ]
    job.outbox.write(last_batch_df.union(last_batch_df), 1)
    assert rows(job.result(), "n_times") == [(4,)]
    job.outbox.write(last_batch_df.withColumn("body", F.lit("")), 1)
    assert rows(job.result(), "n_times") == [(2,)]


@pytest.mark.parametrize(
    "order", list(permutations(SatisfiedHolds.streamed)), ids=" before ".join
)
def test_stream_join_finds_matches_when_one_stream_lags(spark, awkward, outputs, order):
    leading_loads = ReplayLoads(Tables(spark, awkward), order[:1], 2)
    lagging_loads = ReplayLoads(leading_loads.tables, order[1:], 2)
    job = SatisfiedHolds(outputs)
    with running(job, lagging_loads.tables) as (query,):
        for loads, load_id in product((leading_loads, lagging_loads), range(2)):
            loads.deliver(load_id)
            query.processAllAvailable()
    assert_matches_sql(job.result(), awkward, load_definition("stream_satisfied_holds"))


def test_late_arriving_loan_merges_two_visit_sessions(spark, library):
    library.loan(1, 9, out=make_timestamp(minutes=0))
    library.loan(2, 9, out=make_timestamp(minutes=60), recorded=make_timestamp(2))
    library.loan(
        3, 9, out=make_timestamp(minutes=30), recorded=make_timestamp(2, minutes=30)
    )
    library.loan(
        4,
        9,
        out=make_timestamp(minutes=90, microseconds=1),
        recorded=make_timestamp(2, minutes=40),
    )
    visits_df = replay(
        CheckoutVisits, spark, library.save(), Settings(replay_loads=(1, 1, 2)), None
    )
    assert rows(visits_df, "first_gmt", "n_loans") == [
        (make_timestamp(), 3),
        (make_timestamp(minutes=90, microseconds=1), 1),
    ]


def test_future_dated_loan_does_not_advance_watermark(spark, library):
    day_offsets = [(500, 0), (1, 1), (2, 2), (0.5, 2.5), (1, 3), (500, 4)]
    for item_id, (checkout_day, recorded_day) in enumerate(day_offsets):
        library.loan(
            item_id,
            9,
            out=make_timestamp(checkout_day),
            recorded=make_timestamp(recorded_day),
        )
    counts_df = replay(
        HourlyCheckouts, spark, library.save(), Settings(replay_loads=(3, 3)), None
    )
    expected = [
        (make_timestamp(0.5), 1, 1),
        (make_timestamp(1), 2, 1),
        (make_timestamp(2), 1, 1),
        (make_timestamp(500), 2, 1),
    ]
    assert rows(counts_df, "hour_start", "loans", "patrons") == expected


def test_late_and_undated_loans_are_quarantined(spark, library, outputs):
    library.loan(1, 9, out=make_timestamp(), recorded=make_timestamp(2))
    library.loan(2, 9, out=make_timestamp(), recorded=make_timestamp(2, microseconds=1))
    library.add("checkout", 3, 9, recorded_gmt=make_timestamp())
    job = HourlyCheckouts(outputs)
    run_job_on_loads(
        job, ReplayLoads(Tables(spark, library.save()), job.streamed, 1), 0
    )
    assert rows(job.result()) == [(make_timestamp(), None, 1, 1)]
    assert rows(job.set_aside(), "item_record_id") == [(2,), (3,)]


@pytest.fixture
def months_apart(spark, library):
    """Return tables with three hold and loan pairs spaced 100 days apart."""
    library.patron(1, "one@x.example")
    library.bib(2)
    for item_id, day in enumerate([-200, -100, 0], start=10):
        library.item(item_id, 2)
        library.hold(1, 2, placed=make_timestamp(day))
        library.loan(item_id, 1, out=make_timestamp(day))
    return Tables(spark, library.save())


def test_state_is_evicted_as_watermark_advances(months_apart, outputs):
    job = HourlyCheckouts(outputs)
    progress = run_job_on_loads(
        job, ReplayLoads(months_apart, job.streamed, 3), 0, 1, 2
    )
    state_metrics = [
        operator for batch in progress for operator in batch.stateOperators
    ]
    evicting_operators = {
        metrics.operatorName for metrics in state_metrics if metrics.numRowsRemoved
    }
    assert evicting_operators == {"dedupe", "stateStoreSave"}
    assert not any(metrics.numRowsDroppedByWatermark for metrics in state_metrics)


def test_state_partitions_setting_applies_without_changing_session_conf(
    spark, months_apart, outputs, conf
):
    conf({"spark.sql.shuffle.partitions": "4000"})
    job = HourlyCheckouts(outputs, Settings(state_partitions=3))
    progress = run_job_on_loads(job, ReplayLoads(months_apart, job.streamed, 1), 0)
    partition_counts = {
        metrics.numShufflePartitions
        for batch in progress
        for metrics in batch.stateOperators
    }
    assert partition_counts == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"


def test_only_open_visits_are_retained_in_state(months_apart, outputs):
    run_job_on_loads(
        CheckoutVisits(outputs),
        ReplayLoads(months_apart, CheckoutVisits.streamed, 3),
        0,
        1,
        2,
    )
    state_df = (
        BatchLog(outputs.folder("visits"), "is_open boolean")
        .read_last()
        .filter("is_open")
    )
    assert state_df.count() == 1


def test_confirmation_state_is_evicted_once_duplicates_cannot_arrive(
    months_apart, outputs
):
    job = NewHolds(outputs)
    progress = run_job_on_loads(
        job, ReplayLoads(months_apart, job.streamed, 3), 0, 1, 2
    )
    state_metrics = [
        batch.stateOperators[0] for batch in progress if batch.numInputRows
    ]
    assert [(m.numRowsUpdated, m.numRowsRemoved) for m in state_metrics] == [
        (1, 0),
        (1, 0),
        (1, 1),
    ]
    assert job.result().count() == 3


def test_weekly_trending_titles_are_reranked_across_batches(
    spark, library, monkeypatch
):
    monkeypatch.setattr("lendflow.streaming.holds.TRENDING_TITLES", 2)
    for bib_id in (1, 2, 3):
        library.bib(bib_id)
    for day, bib_ids in {0: [1, 1, 2, 2, 3], 6: [3, 3]}.items():
        for bib_id in bib_ids:
            library.hold(9, bib_id, placed=make_timestamp(day))
    trending_df = replay(
        TrendingTitles, spark, library.save(), Settings(replay_loads=(1, 1)), None
    )
    week_df = trending_df.filter(F.col("last_day") == make_timestamp(6).date())
    assert rows(week_df, "position", "bib_record_id", "n_holds") == [
        (1, 3, 3),
        (2, 1, 2),
    ]


@pytest.mark.parametrize(
    "job_type",
    [NewHolds, HoldLimitAlerts, TrendingTitles, SatisfiedHolds, CheckoutVisits],
)
def test_results_are_independent_of_batch_boundaries_and_compaction(
    spark, awkward, monkeypatch, job_type
):
    monkeypatch.setattr("lendflow.streaming.logs.BATCHES_PER_PERIOD", 3)
    result_df = replay(job_type, spark, awkward, Settings(replay_loads=(4, 5)), None)
    assert_matches_sql(result_df, awkward, load_definition(f"stream_{job_type.name}"))


def test_replay_commits_multiple_batches_to_one_checkpoint(spark, sample, outputs):
    replay(HoldLimitAlerts, spark, sample, DEFAULTS, outputs.root)
    commits_dir = Path(
        outputs.current("hold_limit_alerts_replay"), "checkpoints/batches/commits"
    )
    assert sorted(path.name for path in commits_dir.glob("[0-9]")) == ["0", "1", "2"]


def test_only_periods_with_open_events_are_read(months_apart, outputs, monkeypatch):
    monkeypatch.setattr("lendflow.streaming.logs.BATCHES_PER_PERIOD", 2)
    job = SatisfiedHolds(outputs)
    run_job_on_loads(job, ReplayLoads(months_apart, job.streamed, 3), 0, 1, 2)
    open_events_df = job.open_events(3)
    assert rows(open_events_df, "placed_gmt", "checkout_gmt") == [
        (None, make_timestamp()),
        (make_timestamp(), None),
    ]
    assert all("period000000001" in path for path in open_events_df.inputFiles())


@pytest.mark.parametrize(
    "job_type",
    [
        NewHolds,
        HoldDigests,
        TrendingTitles,
        HoldLimitAlerts,
        SatisfiedHolds,
        HourlyCheckouts,
    ],
)
def test_small_batch_after_large_batch_has_low_write_amplification(
    spark, library, outputs, tmp_path, job_type
):
    for i in range(1010):
        library.patron(i, f"{i}@x.example")
        library.bib(9000 + i)
        library.item(5000 + i, 9000 + i)
        library.hold(i, 9000 + i, placed=make_timestamp(minutes=30 * i))
        library.loan(5000 + i, i, out=make_timestamp(minutes=30 * i))
    tables = Tables(spark, library.save())
    in_large_batch = F.col("patron_record_id") < 1000

    def run_and_count_written_rows(load_name, condition):
        existing_files = set(Path(outputs.root).rglob("*.parquet"))
        for name in job_type.streamed:
            tables[name].filter(condition).write.parquet(
                f"{tmp_path}/inbox/{name}/{load_name}"
            )
        streams = {
            name: read_inbox(spark, f"{tmp_path}/inbox", name)
            for name in job_type.streamed
        }
        with running(job_type(outputs), tables.replace(**streams)) as queries:
            for query in queries:
                query.processAllAvailable()
        new_files = set(Path(outputs.root).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    assert run_and_count_written_rows("large", in_large_batch) >= 1000
    assert 10 <= run_and_count_written_rows("small", ~in_large_batch) <= 40


def test_completed_periods_are_compacted_without_data_loss(spark, outputs, monkeypatch):
    monkeypatch.setattr("lendflow.streaming.logs.BATCHES_PER_PERIOD", 2)
    batch_log = BatchLog(outputs.folder("log"), "key bigint")
    upsert_log = UpsertLog(outputs.folder("updates"), "key bigint, id bigint", ["key"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1).withColumn(
            "key", F.col("id") % 4
        )
        batch_log.write(batch_df, batch_id)
        upsert_log.write(batch_df, batch_id)
    assert rows(batch_log.read(), "batch_id") == [(n,) for n in range(6)]
    assert rows(upsert_log.read_current()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert rows(upsert_log.read_keys(spark.range(2).toDF("key"), 5)) == [(0, 4), (1, 1)]
    for df, n_folders in [(batch_log.read(), 4), (upsert_log.read_current(), 3)]:
        assert len({Path(path).parent for path in df.inputFiles()}) == n_folders


def test_expired_keys_are_dropped_in_next_compaction(spark, outputs, monkeypatch):
    monkeypatch.setattr("lendflow.streaming.logs.BATCHES_PER_PERIOD", 2)
    for batch_id in range(4):
        upsert_log = UpsertLog(
            outputs, "id bigint", ["id"], F.col("id") >= batch_id - 2
        )
        upsert_log.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert rows(UpsertLog(outputs, "id bigint", ["id"]).read_current()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_resume_raises_when_previous_state_is_missing(outputs):
    with pytest.raises(LendflowError, match="cannot resume"):
        BatchLog(outputs, "n int").read_previous(5)
