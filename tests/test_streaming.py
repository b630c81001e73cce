"""Streams end in the same tables however rows are batched, delayed, interrupted and replayed."""

import os
import random
import re
import shutil
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cursus.jobs.loads import admissions_by_natural_key, load_admissions
from cursus.jobs.maintenance import publish_warehouse, warehouse_init
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.operators.projection import cast_decimals_to_double
from cursus.plans.admissions import selectivity_ranking
from cursus.runtime.parallel import run_concurrently
from cursus.sources.landing import Landing
from cursus.sources.store import Store
from cursus.sources.tables import open_tables
from cursus.sources.warehouse import Warehouse
from cursus.streaming import intake, kpis, monitors, sink, upserts
from cursus.streaming.replay import MAX_FILES_PER_BATCH, batch_size, read_feed_stream
from tests.support import samples
from tests.support.compare import (
    assert_matches_specification,
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_specification,
)
from tests.support.plain_files import read_feed_files


def run_stream_with_failures(spark, folder, feed, store, start, inbox):
    """Deliver a feed in three shuffled batches, crashing before one commit and after another."""
    table = pq.read_table(f"{folder}/{feed.table}.parquet")
    order = random.Random(0).sample(range(len(table)), len(table))
    commit = store.commit

    def crash_before(*arguments, **note):
        raise ConnectionError("lost before the commit")

    def crash_after(*arguments, **note):
        commit(*arguments, **note)
        raise ConnectionError("lost after the commit")

    inbox.mkdir()
    for number, crash in enumerate([crash_after, crash_before, None]):
        pq.write_table(table.take(order[number::3]), inbox / f"{number}.parquet")
        store.commit = crash or commit
        query = start(read_feed_stream(spark, str(inbox), feed, files_per_batch=1))
        if crash:
            with pytest.raises(StreamingQueryException, match="lost"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    return store.snapshot()


def count_committed_batches(store):
    versions = range(1, store.latest_version() + 1)
    return sum(
        store.snapshot(version).note["action"] == "stream" for version in versions
    )


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def assert_final_table_matches_spec(table, name, folder):
    columns = run_specification(name, folder).column_names
    assert_matches_specification(
        cast_decimals_to_double(table).select(columns), name, folder
    )


def test_admission_upsert(spark, odd_tables, tmp_path):
    warehouse = Warehouse.open(spark, odd_tables)
    state = run_stream_with_failures(
        spark,
        odd_tables,
        ADMISSIONS,
        warehouse,
        lambda rows: upserts.start_admission_upsert(rows, warehouse),
        tmp_path / "inbox",
    )
    assert_final_table_matches_spec(
        admissions_by_natural_key(state), "load_admissions", odd_tables
    )
    assert len(state.tables["admission"].parts) < 7
    checked = run_specification("checked_admissions", odd_tables).to_pylist()
    in_campaign = [row for row in checked if row["year"] in (2021, 2022, 2023)]
    invalid = [(row["row_id"], row["reasons"]) for row in in_campaign if row["reasons"]]
    assert_same_rows(
        state["admission_quarantine"].select("row_id", "reasons").collect(), invalid
    )


def test_a_streamed_warehouse_is_scanned_like_a_loaded_one(
    spark, small_tables, tmp_path
):
    upserts.stream_admission_upsert(
        spark, small_tables, warehouse=tmp_path / "streamed", batches=1
    )
    load_admissions(spark, small_tables, warehouse=tmp_path / "loaded")

    def scans(root):
        plan = physical_plan(selectivity_ranking(spark, root))
        return re.findall(
            r"PushedFilters: .*access_rate.*\nReadSchema: .*|Aggregate|Anti", plan
        )

    assert scans(tmp_path / "streamed") == scans(tmp_path / "loaded") != []


def test_a_patch_is_folded_in_once_it_is_large(spark, configure):
    store = Store(spark)
    state = store.publish(
        {"facts": spark.range(20_000).selectExpr("id", "id % 2 half", "0 n")}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_rows, n_patches in ((10, 1), (10_000, 0)):
        rows = spark.range(n_rows, numPartitions=1).selectExpr(
            "id", "id % 2 half", "1 n"
        )
        state = store.commit(state, sink.upserted(store, state, "facts", rows, ["id"]))
        assert len(state.tables["facts"].patch().parts) == n_patches
        totals = store.snapshot()["facts"].selectExpr("count(*)", "sum(n)")
        assert collect_rows(totals) == [(20_000, n_rows)]


def test_names_are_matched_once_until_the_institutions_change(
    spark, tmp_path, monkeypatch
):
    matched, match_names = [], upserts.match_names

    def recording(names, institutions):
        matched.append(sorted(row.name for row in names.collect()))
        return match_names(names, institutions)

    monkeypatch.setattr(upserts, "match_names", recording)
    names = ["Aube", "Aube", "Brie", "Brie"]
    feed = [samples.survey_row(n, name=name) for n, name in enumerate(names)]
    stored = [samples.institution_row(1, "Aube"), samples.institution_row(2, "Brie")]
    for n_rows, n_stored in ((1, 1), (3, 1), (4, 2)):
        tables = {"survey_feed": feed[:n_rows], "institution": stored[:n_stored]}
        folder = samples.write_tables(tmp_path / str(n_rows), **tables)
        latest = upserts.stream_outcome_upsert(
            spark, folder, output=tmp_path / "out", batches=1
        )
    assert matched == [["Aube"], ["Brie"], ["Brie"]]
    assert sorted(collect_rows(latest.select("institution_id", "row_id"))) == [
        (1, 1),
        (2, 3),
    ]


def test_outcome_upsert(spark, odd_tables, tmp_path):
    store = Store(spark)
    tables = open_tables(spark, odd_tables)
    state = run_stream_with_failures(
        spark,
        odd_tables,
        SURVEYS,
        store,
        lambda rows: upserts.start_outcome_upsert(rows, tables, store),
        tmp_path / "inbox",
    )
    assert_final_table_matches_spec(
        state["latest_outcome"], "stream_outcome_upsert", odd_tables
    )
    names = run_specification("join_name_contains", odd_tables).to_pylist()
    unknown = {row["name"] for row in names if row["code"] is None}
    kept = run_specification("kept_surveys", odd_tables).to_pylist()
    parked = [
        (row["row_id"],)
        for row in kept
        if row["name"] in unknown and not row["reasons"]
    ]
    assert_same_rows(state["parked_survey_row"].select("row_id").collect(), parked)
    assert state["parked_survey_row"].columns == tables[SURVEYS.table].columns
    invalid = state["invalid_survey_row"].filter("reasons NOT LIKE '%survey_year'")
    assert invalid.count() == sum(1 for row in kept if row["reasons"])


def test_admission_kpis(spark, odd_tables, tmp_path):
    store = Store(spark)
    state = run_stream_with_failures(
        spark,
        odd_tables,
        ADMISSIONS,
        store,
        lambda rows: kpis.start_admission_kpis(rows, [2021, 2022, 2023], store),
        tmp_path / "inbox",
    )
    assert_final_table_matches_spec(
        state["admission_kpi"], "stream_admission_kpis", odd_tables
    )
    assert [
        store.snapshot(version)["admission_kpi"].count() for version in (1, 2, 3)
    ] == [3] * 3


def test_feed_monitor_counts_utc_days_in_any_time_zone(
    spark, odd_tables, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    store = Store(spark)
    state = run_stream_with_failures(
        spark,
        odd_tables,
        ADMISSIONS,
        store,
        lambda rows: monitors.start_feed_monitor(rows, store),
        tmp_path / "inbox",
    )
    assert_final_table_matches_spec(
        state["feed_day"], "stream_feed_monitor", odd_tables
    )


def test_new_institutions(spark, odd_tables, tmp_path):
    store = Store(spark)
    stored = open_tables(spark, odd_tables)["institution"]
    state = run_stream_with_failures(
        spark,
        odd_tables,
        ADMISSIONS,
        store,
        lambda rows: monitors.start_new_institutions(rows, stored, store),
        tmp_path / "inbox",
    )
    assert_final_table_matches_spec(
        state["new_institution"], "stream_new_institutions", odd_tables
    )


def test_a_polling_stream_picks_up_later_files(spark, odd_tables, tmp_path):
    table = pq.read_table(f"{odd_tables}/{ADMISSIONS.table}.parquet")
    store = Store(spark)
    feed = read_feed_stream(spark, str(tmp_path), ADMISSIONS, files_per_batch=1)
    query = monitors.start_feed_monitor(feed, store, every="100 milliseconds")
    try:
        for number, rows in enumerate((table[:200], table[200:])):
            pq.write_table(rows, tmp_path / ".arriving")
            (tmp_path / ".arriving").rename(tmp_path / f"{number}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_final_table_matches_spec(
        store.snapshot()["feed_day"], "stream_feed_monitor", odd_tables
    )


def test_a_replay_takes_several_batches_and_is_not_repeated(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        days = monitors.stream_feed_monitor(spark, odd_tables, output=tmp_path)
        assert count_committed_batches(Store(spark, tmp_path)) == 3
    assert_matches_specification(days, "stream_feed_monitor", odd_tables)


def test_a_feed_of_many_files_is_streamed_where_it_lies(spark, odd_tables, tmp_path):
    feed = open_tables(spark, odd_tables)[ADMISSIONS.table]
    feed.repartition(18).write.parquet(str(tmp_path / f"{ADMISSIONS.table}.parquet"))
    days = monitors.stream_feed_monitor(spark, tmp_path, output=tmp_path / "out")
    assert_matches_specification(days, "stream_feed_monitor", odd_tables)
    assert count_committed_batches(Store(spark, tmp_path / "out")) == 3
    assert not list(tmp_path.rglob("inbox"))


def test_many_files_make_more_batches_rather_than_larger_ones():
    assert [batch_size(n_files, 3) for n_files in (0, 7, 10**7)] == [
        1,
        3,
        MAX_FILES_PER_BATCH,
    ]


TABLE_STREAMS = [
    (upserts.stream_admission_upsert, ADMISSIONS, "warehouse"),
    (upserts.stream_outcome_upsert, SURVEYS, "output"),
    (kpis.stream_admission_kpis, ADMISSIONS, "output"),
    (monitors.stream_feed_monitor, ADMISSIONS, "output"),
    (monitors.stream_new_institutions, ADMISSIONS, "output"),
]


@pytest.mark.parametrize("n_files", [3, 16])
def test_a_rerun_takes_in_a_new_file_with_an_old_date(
    spark, odd_tables, tmp_path, n_files
):
    def grow_and_rerun(job, feed, target):
        folder = tmp_path / job.__name__
        output = tmp_path / f"{job.__name__}_result"
        shutil.copytree(
            odd_tables, folder, ignore=shutil.ignore_patterns(f"{feed.table}.*")
        )
        table = pq.read_table(f"{odd_tables}/{feed.table}.parquet")
        inbox = f"{feed.table}.parquet"
        (folder / inbox).mkdir()
        for numbers, age in ((range(1, n_files), 0), ([0], 120)):
            for number in numbers:
                path = folder / inbox / f"{number}.parquet"
                pq.write_table(
                    table.take(list(range(number, len(table), n_files))), path
                )
                backdate_file(path, age)
            result = job(spark, folder, batches=1, **{target: output})
        assert_matches_specification(result, job.__name__, odd_tables)

    run_concurrently(
        spark, *(partial(grow_and_rerun, *stream) for stream in TABLE_STREAMS)
    )


def test_rows_that_are_delivered_twice_change_nothing(spark, odd_tables, tmp_path):
    warehouse = Warehouse.open(spark, odd_tables)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    states = []
    for copy in ("first", "second"):
        shutil.copy(
            f"{odd_tables}/{ADMISSIONS.table}.parquet", inbox / f"{copy}.parquet"
        )
        feed = read_feed_stream(spark, str(inbox), ADMISSIONS, files_per_batch=1)
        upserts.start_admission_upsert(feed, warehouse).awaitTermination()
        states.append(warehouse.snapshot())
    publish_warehouse(spark, warehouse.root, warehouse.root)
    once, twice, compacted = *states, warehouse.snapshot()
    assert not compacted.tables["admission"].patch().parts
    for name, rows in once.items():
        assert_same_rows(twice[name].collect(), rows.collect())
        assert_same_rows(compacted[name].collect(), rows.collect())


def test_a_copied_or_reset_warehouse_streams_from_the_start(spark, tmp_path):
    first, second = (
        samples.write_tables(
            tmp_path / name, admission_feed=[samples.admission_row(1, label=name)]
        )
        for name in ("first", "second")
    )

    def labels_after_streaming(feed, root):
        facts = upserts.stream_admission_upsert(spark, feed, warehouse=root)
        return sorted(row.label for row in facts.collect())

    assert labels_after_streaming(first, tmp_path / "original") == ["first"]
    copy = Warehouse.open(spark, tmp_path / "original").root
    assert labels_after_streaming(second, copy) == ["first", "second"]
    warehouse_init(spark, warehouse=copy)
    assert labels_after_streaming(second, copy) == ["second"]


def test_file_intake_logs_every_file(spark, odd_tables, tmp_path):
    files = [file for file in read_feed_files(odd_tables) if file.about["content"]]
    feeds = {
        feed.table: [
            {**row, "row_id": file.row_id(n), "degree": "any"}
            for file in files
            if (file.status, file.feed) == ("ok", feed.name)
            for n, row in enumerate(file.feed_rows(feed))
        ]
        for feed in (ADMISSIONS, SURVEYS)
    }
    as_tables = samples.write_tables(tmp_path, **feeds)
    kept = [
        row_id // 10**6
        for name in ("clean_admissions", "clean_surveys")
        for row_id in run_specification(name, as_tables)["row_id"].to_pylist()
    ]
    expected = [
        (
            file.file_id,
            file.status,
            file.encoding,
            len(file.records),
            kept.count(file.file_id),
        )
        for file in files
    ]
    assert_same_rows(intake.stream_file_intake(spark, odd_tables).collect(), expected)


def test_file_intake_stages_each_file_once_across_restarts(spark, tmp_path):
    store = Store(spark)
    wanted = Landing.standard(spark, str(tmp_path), [2022]).wanted
    landing = Landing(wanted, str(tmp_path), whole_file_bytes=1000)
    arrivals = {
        "survey_master.csv": samples.to_csv_bytes(SURVEYS, [samples.survey_row(1)]),
        "admissions_2022.csv": samples.to_csv_bytes(
            ADMISSIONS, [samples.admission_row(1)] * 2, "latin-1"
        ),
    }
    for name, content in arrivals.items():
        (tmp_path / name).write_bytes(content)
        intake.start_file_intake(landing, store).awaitTermination()
    state = store.snapshot()
    logged = sorted(collect_rows(state["intake_log"]))
    assert logged == [(1, "ok", "latin-1", 2, 2), (2, "ok", "utf-8", 1, 1)]
    assert (
        collect_rows(state["staged_admission"].select("name"))
        == [("Université de Valmer",)] * 2
    )
    assert state["staged_survey"].count() == 1


def test_file_intake_loses_no_late_early_or_hidden_file(spark, tmp_path, caplog):
    store, folder = Store(spark), tmp_path / "in box"
    content = samples.to_csv_bytes(ADMISSIONS, [samples.admission_row(1)])
    folder.mkdir()

    def start_listing(*names):
        rows = [
            {**samples.file_row(n, None), "file_name": name}
            for n, name in enumerate(names)
        ]
        tables = open_tables(
            spark, samples.write_tables(tmp_path / names[-1], feed_files=rows)
        )
        landing = Landing(tables["feed_files"], str(folder))
        intake.start_file_intake(landing, store).awaitTermination()
        state = store.snapshot()
        staged = sorted(
            names[row.file_id] for row in state["staged_admission"].collect()
        )
        return staged, [row.stored_as for row in state["pending_file"].collect()]

    for name in ("first.csv", "early[1].csv", "_hidden.csv"):
        (folder / name).write_bytes(content)
    listed = ["_hidden.csv", "first.csv"]
    assert start_listing(*listed) == (listed, ["early[1].csv"])
    assert "unlisted files waiting: 1" in caplog.text
    (folder / "late.csv").write_bytes(content)
    backdate_file(folder / "late.csv", 120)
    listed += ["early[1].csv", "late.csv"]
    assert start_listing(*listed) == (sorted(listed), [])


def test_small_files_share_a_batch_until_it_is_full(spark, tmp_path, monkeypatch):
    content = samples.to_csv_bytes(ADMISSIONS, [samples.admission_row(1)])
    files = [
        samples.file_row(number, content)
        for number in range(2 * MAX_FILES_PER_BATCH + 100)
    ]
    folder = samples.write_tables(tmp_path / "in", feed_files=files)
    logged = intake.stream_file_intake(
        spark, folder, output=tmp_path / "out", batches=2
    )
    staged = sorted(collect_rows(logged.select("file_id", "n_staged")))
    assert staged == [(number, 1) for number in range(len(files))]
    assert count_committed_batches(Store(spark, tmp_path / "out")) == 2

    landing = Landing.unpack(open_tables(spark, folder)["feed_files"])
    monkeypatch.setattr(intake, "FULL_BATCH_BYTES", 1500 * len(content))
    assert intake.intake_batch_size(landing, batches=1) == 1500
    monkeypatch.setattr(intake, "MAX_SMALL_FILES_PER_BATCH", 1200)
    assert intake.intake_batch_size(landing, batches=1) == 1200
