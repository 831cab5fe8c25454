"""Streaming jobs give the batch result however their input is split, and survive a stop."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.queries import articles_sql, cohorts_sql, streams_sql
from millrace.sinks import keyed_table
from millrace.sinks.batch_log import BatchLog
from millrace.sources.articles import parse_articles
from millrace.sources.quarantine import get_invalid_rows
from millrace.sources.tables import SCHEMAS
from millrace.sources.wide_csv import read_header
from millrace.streaming import forms, rankings
from millrace.streaming.replay import split_into_ordered_batches, replay
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import assert_same_rows, table

JOBS = {
    forms.latest_messages: ("field_edits", streams_sql.LATEST_MESSAGES),
    forms.discriminants: ("field_edits", streams_sql.DISCRIMINANTS),
    forms.corrected_changes: ("field_edits", streams_sql.CHANGES_IN_SEQUENCE),
    forms.changes_as_they_arrive: ("field_edits", streams_sql.CHANGES_ON_ARRIVAL),
    rankings.term_ranking: ("article_lines", articles_sql.TERM_RANKING),
    rankings.best_answer_scores: ("postings", streams_sql.BEST_SCORES),
    rankings.trending_posts: ("feed_pages", streams_sql.TOP_TRENDING_POSTS),
    rankings.cohort_means: ("survey_lines", cohorts_sql.COHORT_MEANS),
}


class StreamJobHarness:
    """Delivers rows to a job's inbox and runs a fresh instance of the job."""

    def __init__(self, spark, output, name, make_job):
        self.spark = spark
        self.output = output
        self.name = name
        self.make_job = make_job

    def deliver(self, rows):
        rows = table(self.spark, self.name, rows) if isinstance(rows, list) else rows
        rows.write.parquet(f"{self.output}/inbox", mode="append")
        return self.catch_up()

    def catch_up(self):
        stream = self.spark.readStream.schema(SCHEMAS[self.name]).parquet(
            f"{self.output}/inbox"
        )
        return self.make_job(stream, self.output).catch_up()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_write_lose_and_repeat_nothing(
    awkward, output, monkeypatch, job
):
    name, sql = JOBS[job]
    rows = awkward.read(name)
    if job is forms.changes_as_they_arrive:
        parts = split_into_ordered_batches(rows, "received_at", 4)
    else:
        everything = rows.collect()
        parts = [
            awkward.spark.createDataFrame(everything[i::4], rows.schema)
            for i in range(4)
        ]
    make_job = (
        partial(job, header=read_header(rows)) if job is rankings.cohort_means else job
    )
    feed = StreamJobHarness(awkward.spark, output, name, make_job)
    commit = keyed_table.commit

    def stop_before_marking(changed, folder, version):
        changed.write.parquet(f"{folder}/{version}")
        raise OSError("stopped on purpose")

    def stop_after_marking(changed, folder, version):
        commit(changed, folder, version)
        raise OSError("stopped on purpose")

    feed.deliver(parts[0])
    for part, stop in zip(parts[1:3], (stop_before_marking, stop_after_marking)):
        with monkeypatch.context() as patch:
            patch.setattr(keyed_table, "commit", stop)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                feed.deliver(part)
        feed.catch_up()
    awkward.assert_matches(feed.deliver(parts[3]), sql)


def test_a_late_event_adds_and_cancels_changes(spark, output, any_plan):
    feed = StreamJobHarness(spark, output, "field_edits", forms.corrected_changes)

    def changes_after(*events):
        log = feed.deliver(
            [(1, seq, "a", value, BASE_TIMESTAMP) for seq, value in events]
        )
        return sorted(row.seq for row in log.collect())

    assert changes_after((10, "x"), (30, "x"), (50, "y")) == [10, 50]
    assert changes_after((20, "z")) == [10, 20, 30, 50]
    assert changes_after((40, "y"), (5, "x"), (20, "z")) == [5, 20, 30, 40]


def test_events_in_order_never_read_the_history(spark, output, monkeypatch):
    monkeypatch.delattr(BatchLog, "read")
    feed = StreamJobHarness(spark, output, "field_edits", forms.corrected_changes)
    for seq, value in enumerate("xxy"):
        log = feed.deliver([(1, seq, "a", value, BASE_TIMESTAMP)])
    assert sorted(row.seq for row in log.collect()) == [0, 2]


def test_an_event_behind_an_unemitted_one_is_still_stale(spark, output):
    feed = StreamJobHarness(spark, output, "field_edits", forms.changes_as_they_arrive)
    feed.deliver([(1, 1, "a", "x", BASE_TIMESTAMP), (1, 5, "a", "x", BASE_TIMESTAMP)])
    later = BASE_TIMESTAMP.replace(hour=1)
    events = {3: "late", 6: "x", 7: None}
    changes = feed.deliver(
        [(1, seq, "a", value, later) for seq, value in events.items()]
    )
    assert sorted((row.seq, row.field_value) for row in changes.collect()) == [
        (1, "x"),
        (7, None),
    ]


def test_a_late_page_can_push_a_post_out_of_the_top(spark, output):
    feed = StreamJobHarness(
        spark, output, "feed_pages", partial(rankings.trending_posts, top=1)
    )
    first = '[{"text": "iPad", "retweets": 9}, {"text": "Nexus", "retweets": 5}]'
    assert feed.deliver([(2, "a", BASE_TIMESTAMP, first)]).collect() == [
        ("iPad", "a", 9, 1)
    ]
    earlier = '[{"text": "iPad", "retweets": 1}]'
    assert feed.deliver([(1, "a", BASE_TIMESTAMP, earlier)]).collect() == [
        ("Nexus", "a", 5, 1)
    ]


def test_a_replay_publishes_several_times_and_quarantines_each_bad_line_once(
    awkward, output
):
    lines = awkward.read("article_lines")
    job = rankings.term_ranking(replay(lines, f"{output}/inbox", batches=4), output)
    job.catch_up()
    job.catch_up()
    assert len(list(Path(output, "result").iterdir())) == 4
    quarantined = awkward.spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(
        quarantined.collect(), get_invalid_rows(parse_articles(lines)).collect()
    )


def test_deliveries_are_consecutive_and_hold_every_row(awkward):
    edits = awkward.read("field_edits")
    parts = [
        part.collect() for part in split_into_ordered_batches(edits, "received_at", 3)
    ]
    assert_same_rows([row for part in parts for row in part], edits.collect())
    times = [[row.received_at for row in part] for part in parts]
    assert max(times[0]) < min(times[1]) and max(times[1]) < min(times[2])
