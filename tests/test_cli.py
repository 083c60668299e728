import inspect
import os
import shlex
import signal
from pathlib import Path
from threading import Thread

import pytest

from millrace import cli, shop
from millrace.catalog import CATALOG
from millrace.options import default_options, parse_options
from millrace.storage.store import Store
from tests.support.session import wait_until
from tests.support.tables import assert_same_rows, at, collect_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(line: str) -> str:
        cli.main(shlex.split(line))
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_described_and_in_readme(run):
    job_names = [line.split()[0] for line in run("list").splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert job_names == list(CATALOG)
    assert [name for name in job_names if f"`{name}`" not in readme] == []
    assert all(CATALOG[name].purpose in run(f"describe {name}") for name in job_names)


def test_default_options_round_trip():
    for job in (
        job
        for entry in CATALOG.values()
        for job in (entry.entry_point, entry.live)
        if job
    ):
        parsed = parse_options(
            job, [f"{name}={text}" for name, text in default_options(job).items()]
        )
        parameters = inspect.signature(job).parameters
        assert parsed == {
            name: parameters[name].default
            for name in parameters.keys() - {"job", "spark", "data_dir"}
        }


def test_job_accepts_options_and_show_prints_its_tables(run, feed):
    feed.add(shop.PAGEVIEWS, ("/a", "u", "safari", at(0), at(61)))
    run(
        f"run pageviews_hop_count --input {feed.inputs} --target {feed.target} --set slide=1m --set size=2m"
    )
    assert_same_rows(feed.job().store.read("window_counts"), [(at(0), 1), (at(60), 1)])
    assert run(f"show {feed.target}").startswith("window_counts: window_start")
    assert str(at(60)) in run(f"show {feed.target} window_counts")


def test_report_is_written_to_target(run, feed):
    feed.add(shop.ITEM_REMOVED, (7, 1, at(0)))
    run(f"run cart_unbacked_removals --input {feed.inputs} --target {feed.target}")
    assert collect_rows(feed.job().store.read("cart_unbacked_removals")) == [
        (7, 1, 1, at(0), 0, -1)
    ]


def test_live_report_resumes_from_previous_run(run, feed):
    command = f"run arrival_lag_quantiles --live --input {feed.inputs} --target {feed.target} --set size=1m"
    for arrival in (1, 3):
        feed.add(shop.PAGEVIEWS, ("/a", "u", "safari", at(0), at(arrival)))
        run(command)
    assert collect_rows(
        feed.job().store.read("lag_quantiles").select("row_count", "max_ms")
    ) == [(2, 3000)]
    assert "With --live" in run("describe arrival_lag_quantiles")


def test_report_accepts_options(run, feed):
    feed.add(
        shop.PAGEVIEWS,
        ("/a", "u", "safari", at(10), at(10)),
        ("/a", "u", "safari", at(6), at(11)),
    )
    run(
        f"run watermark_delay_sweep --input {feed.inputs} --target {feed.target} --set delay_seconds=3,4"
    )
    assert_same_rows(
        feed.job().store.read("watermark_delay_sweep"), [(3, 2, 1, 0.5), (4, 2, 0, 0.0)]
    )


def test_inserted_values_are_read_by_jobs_and_queries(spark, run, tmp_path):
    topics = f"--topics {tmp_path}/topics --format json"
    run(
        f"sql 'VALUES (7, 4711), (7, 2) AS t(cart_id, item_id)' --into item_added {topics} --target {tmp_path}/insert"
    )
    run(f"run items_per_cart {topics} --target {tmp_path}/count")
    assert collect_rows(Store(spark, f"{tmp_path}/count").read("items_per_cart")) == [
        (7, 2)
    ]
    assert "4711" in run(f"sql 'SELECT max(item_id) FROM item_added' {topics}")


def test_sql_with_target_runs_as_streaming_query(run, feed):
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)), (7, 1, at(1)))
    statement = (
        "SELECT cart_id, item_id, count(*) AS units FROM item_added GROUP BY ALL"
    )
    run(
        f"sql --input {feed.inputs} --target {feed.target} --changelog --key cart_id,item_id '{statement}'"
    )
    assert collect_rows(feed.job().store.read("result")) == [(7, 1, 2)]
    assert collect_rows(feed.job().store.read("result_changes")) == [("+I", 7, 1, 2, 0)]


def test_sigterm_stops_continuous_job_gracefully(spark, run, feed):
    original_handler = signal.getsignal(signal.SIGTERM)

    def terminate_after_first_batch() -> None:
        wait_until(lambda: signal.getsignal(signal.SIGTERM) is not original_handler)
        try:
            wait_until(lambda: list(feed.target.glob("commits/*")))
        finally:
            os.kill(os.getpid(), signal.SIGTERM)

    feed.add(shop.ITEM_ADDED, (4711, 1, at(0)))
    Thread(target=terminate_after_first_batch).start()
    assert "4711" in run(
        f"run items_per_cart --input {feed.inputs} --target {feed.target} --mode continuous"
    )
    assert feed.target.name not in [query.name for query in spark.streams.active]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("run cart_state --input in", "needs a --target"),
        ("run cart_state --target out", "say where the tables are"),
        ("run cart_totals --topics topics", "needs an --input"),
        ("run cart_totals --live --input in --target out", "has no live form"),
        ("run browser_runs --live --input in", "needs a --target"),
        (
            "run cart_state --input in --target out --set colour=red",
            "this job takes cart_id, view",
        ),
        (
            "run pageview_sessions --input in --target out --set gap=long",
            "not a duration",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
