"""Run each stream one batch at a time, with stops, crashes and restarts in between."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count, groupby
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.crashes import crash_before_commit
from tests.support.feeds import days_ago, make_arrow_table, make_line
from tests.support.results import rows, values
from tillhouse import Warehouse
from tillhouse.errors import InputError
from tillhouse.functions.keys import OUTLET, RECEIPT
from tillhouse.sources.filesystem import Location
from tillhouse.streaming.arrivals import is_batch_committed
from tillhouse.streaming.core import stream_core_transactions, stream_customer_status
from tillhouse.streaming.store_sales import stream_store_daily_sales
from tillhouse.streaming.trips import stream_shopping_trips


@pytest.fixture
def deliver(spark, inputs, config, tmp_path):
    """Provide a function that writes any lines to a new source file and runs a job until caught up."""
    data_dir = inputs()
    source_dir = tmp_path / "inbox"
    file_ids = count()
    source_dir.mkdir()

    def run_job(job, *lines):
        if lines:
            pq.write_table(
                make_arrow_table("txn_lines", lines),
                source_dir / f"{next(file_ids)}.parquet",
            )
        return job(
            spark, data_dir, replace(config, input_paths={"txn_lines": str(source_dir)})
        )

    return run_job


def crash_after_commit(deliver, job, *lines):
    """Simulate a crash after the table commits the batch but before Spark checkpoints it."""
    create_text = Location.create_text

    def create_text_then_fail(location, text):
        create_text(location, text)
        raise OSError("made-up crash")

    with patch.object(Location, "create_text", create_text_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, *lines)


def test_core_stream_writes_each_batch_exactly_once(deliver):
    job = stream_core_transactions
    assert values(
        deliver(job, make_line(1), make_line(1), make_line(9, customer_sk=1)), RECEIPT
    ) == [1, 1]
    with crash_before_commit("live_core_transactions"):
        deliver(job, make_line(2, days_ago(800)))
    crash_after_commit(deliver, job)
    assert values(deliver(job, make_line(3), make_line(9, days_ago(813))), RECEIPT) == [
        1,
        1,
        2,
        3,
    ]


def test_late_arriving_old_line_clears_new_flag(deliver):
    job = stream_customer_status
    assert rows(deliver(job, make_line(), make_line(card="bob", amount=-1))) == [
        ("Ann", days_ago(0), days_ago(0), 1, 1, 1),
        ("Bob", days_ago(0), None, 0, 0, 0),
    ]
    assert rows(
        deliver(
            job,
            make_line(day=days_ago(300), amount=-1),
            make_line(card="bob", day=days_ago(300)),
        )
    ) == [
        ("Ann", days_ago(300), days_ago(0), 1, 0, 1),
        ("Bob", days_ago(300), days_ago(300), 1, 0, 0),
    ]


def test_small_batch_rewrites_only_affected_partitions(deliver):
    jobs = stream_customer_status, stream_store_daily_sales, stream_shopping_trips
    deliver(
        jobs[0],
        make_line(1, days_ago(3)),
        make_line(2, days_ago(6), card="bob", customer_sk=200),
    )
    files_before = [set(deliver(job).inputFiles()) for job in jobs]
    deliver(jobs[0], make_line(3, days_ago(3)), make_line(4, days_ago(1)))
    for job, files in zip(jobs, files_before, strict=True):
        assert len(files) == 2 and len(files & set(deliver(job).inputFiles())) == 1


def test_running_stream_processes_new_files(spark, inputs, config, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    job_args = (
        spark,
        inputs(),
        replace(config, input_paths={"txn_lines": str(source_dir)}),
    )
    table = Warehouse(*job_args).table("store_daily_sales")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_store_daily_sales, *job_args, every="1 second")
        for batch_id, day in enumerate([days_ago(0), days_ago(-9)]):
            pq.write_table(
                make_arrow_table("txn_lines", [make_line(day=day)]),
                tmp_path / "delivery",
            )
            (tmp_path / "delivery").rename(source_dir / f"{day}.parquet")
            while not (is_batch_committed(table, batch_id) or future.done()):
                wait([future], timeout=0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert values(future.result(), "calendar_dt") == [days_ago(0), days_ago(-9)]


def test_stream_rejects_single_file_source(spark, inputs):
    with pytest.raises(InputError, match="folder of deliveries"):
        stream_shopping_trips(spark, inputs())


def test_store_sales_deduplicates_resent_lines_and_quarantines_late_lines(
    spark, deliver, config
):
    job, day = stream_store_daily_sales, days_ago(30)
    invalid_date_lines = [
        make_line(7, "2030-01-01", load_dt=day),
        make_line(8, None, load_dt=day),
    ]
    deliver(job, make_line(1, day), make_line(1, day), *invalid_date_lines)
    crash_after_commit(
        deliver, job, make_line(2, days_ago(16), amount=-2, **{OUTLET: None})
    )
    totals = deliver(
        job,
        make_line(1, day, load_dt=days_ago(16)),
        make_line(1, day, amount=5, load_dt=days_ago(16)),
        make_line(2, days_ago(16), amount=-2, load_dt=days_ago(15), **{OUTLET: None}),
        make_line(9, day, load_dt=days_ago(15)),
    )
    assert rows(totals) == [(70, day, 2, 6, 0), (None, days_ago(16), 1, -2, 1)]
    quarantined_df = spark.read.parquet(
        f"{config.output_root}/dev/atlantic/lines_set_aside"
    )
    assert values(quarantined_df, RECEIPT) == [7, 8, 9]


def test_far_out_of_order_batch_is_counted_once(deliver):
    job = stream_store_daily_sales
    deliver(job, make_line(1), make_line(2, days_ago(100)))
    with crash_before_commit("store_daily_sales"):
        deliver(
            job,
            make_line(2, days_ago(100), load_dt=days_ago(99)),
            make_line(3, days_ago(100)),
        )
    assert rows(deliver(job)) == [
        (70, days_ago(100), 2, 2, 0),
        (70, days_ago(0), 1, 1, 0),
    ]


def test_late_line_merges_trips_across_month_boundary(deliver):
    job = stream_shopping_trips
    start = datetime(2021, 3, 31, 23, 40)

    def make_line_at(minutes, receipt):
        return make_line(receipt, transaction_tm=start + timedelta(minutes=minutes))

    assert (
        deliver(
            job, make_line_at(0, 1), make_line_at(60, 1), make_line_at(90.1, 2)
        ).count()
        == 3
    )
    with crash_before_commit("shopping_trips"):
        deliver(
            job,
            make_line_at(30, 3),
            make_line(transaction_tm=None),
            make_line(customer_sk=-1),
        )
    last_time = start + timedelta(minutes=90.1)
    assert rows(deliver(job)) == [
        (100, start, start + timedelta(hours=1), 2, 3, 3),
        (100, last_time, last_time, 1, 1, 1),
    ]


def test_trips_match_reference_sessionization_regardless_of_arrival_order(deliver):
    # Daylight saving time starts on this night in the Spark session time zone.
    rng, start = Random(3), datetime(2021, 3, 13, 20)
    times = [start + timedelta(minutes=5 * n) for n in range(250)]
    visits = [tuple(map(rng.choice, ([100, 200], times, range(4)))) for _ in range(120)]
    for batch in (visits[:40], visits[40:80], visits[80:]):
        lines = [
            make_line(receipt, customer_sk=customer, transaction_tm=time)
            for customer, time, receipt in batch
        ]
        trips = deliver(stream_shopping_trips, *lines)

    expected = []
    for customer, customer_visits in groupby(
        sorted(visits), key=lambda visit: visit[0]
    ):
        sessions = []
        for _, time, receipt in customer_visits:
            if not sessions or time - sessions[-1][-1][0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((time, receipt))
        for session in sessions:
            basket_count = len({receipt for _, receipt in session})
            expected.append(
                (
                    customer,
                    session[0][0],
                    session[-1][0],
                    basket_count,
                    len(session),
                    len(session),
                )
            )
    assert rows(trips) == expected
