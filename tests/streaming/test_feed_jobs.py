"""Tests for the feed jobs. All payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import datetime
from pathlib import Path

from patronkit.models import sentiment
from patronkit.models.sentiment import BatchScorer, NetworkSettings, SentimentModel
from patronkit.plans.messages.feed_report import build_daily_report
from patronkit.runtime import create_small_df
from patronkit.streaming import jobs
from patronkit.streaming.feed import Tracking, read_feed, filter_tracked_messages
from tests.builders import day, table

TRACKING_FILTER = Tracking(keywords=("acme",))
RECEIVED_AT = datetime(2019, 3, 10, 23, 59)
MARCH_4_MS = 1_551_657_600_000
USER = {"screen_name": "ada", "location": None}


def payload(**overrides) -> str:
    """Build a JSON message that matches the keyword by default, omitting fields set to ``...``."""
    message = {"text": "Acme is good", "lang": "en", "user": USER} | overrides
    return json.dumps(
        {key: value for key, value in message.items() if value is not ...}
    )


def arrivals(spark, payloads, first_id=0):
    rows = [
        {"arrival_id": arrival_id, "received_at": RECEIVED_AT, "payload": text}
        for arrival_id, text in enumerate(payloads, start=first_id)
    ]
    return table(spark, "raw_messages", rows)


def test_filter_keeps_only_valid_tracked_messages(spark):
    valid = payload(text='café "acme"\n\U0001f600')
    rejected = [
        *(
            None,
            "",
            " ",
            "null",
            f"[{valid}]",
            valid + valid,
            f"{valid},{valid}",
            f"{valid} junk",
        ),
        *(valid[:length] for length in range(1, len(valid))),
        valid[:-1] + ', "created_ms":',
        *(
            valid + suffix
            for suffix in (
                '], "x": [1',
                '], "is_sealed": true}',
                ', {"lang": "seal"}]}',
            )
        ),
        '{}], "messages": [' + valid,
        payload().replace('"', "'"),
        *(payload(lang=value) for value in ("EN", None, ...)),
        *(
            payload(text=value)
            for value in ("acmeville", None, ..., ["acme"], {"acme": 1})
        ),
        *(
            payload(user=value)
            for value in ({"screen_name": "ada"}, None, ..., "ada", [USER])
        ),
        payload(text="other", quoted=json.loads(valid)),
    ]
    result = filter_tracked_messages(
        arrivals(spark, [f" {valid}\n", *rejected]), TRACKING_FILTER
    ).collect()
    assert result == [
        (0, RECEIVED_AT, None, "ada", 'café "acme"\n\U0001f600', RECEIVED_AT.date())
    ]


def test_invalid_creation_time_falls_back_to_arrival_date(spark):
    timestamps = [
        MARCH_4_MS,
        MARCH_4_MS - 1,
        ...,
        None,
        str(MARCH_4_MS),
        1.5,
        True,
        {},
        10**17,
    ]
    feed_df = arrivals(
        spark, [payload(created_ms=timestamp) for timestamp in timestamps]
    )
    result = (
        filter_tracked_messages(feed_df, TRACKING_FILTER)
        .orderBy("arrival_id")
        .collect()
    )
    expected = [day("2019-03-04"), day("2019-03-03")] + [RECEIVED_AT.date()] * 7
    assert [row.message_day for row in result] == expected


def test_daily_report_counts_all_messages_and_includes_empty_days(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{payload()}]",
        payload() + " x",
        "{",
    ]
    incomplete = [
        "{}",
        payload(text=5),
        payload(user="ada"),
        payload(user={"location": None}),
    ]
    null_screen_name = payload(user={"screen_name": None, "location": None})
    stored = [payload(), f" {payload()}\n", null_screen_name]
    untracked = [payload(lang=None), payload(text="other")]
    feed_df = arrivals(spark, malformed + incomplete + stored + untracked)
    report = sorted(build_daily_report(feed_df, TRACKING_FILTER).collect())
    assert [row.feed_day.day for row in report] == list(range(1, 32))
    assert report[9] == (RECEIVED_AT.date(), "Sunday", 17, 8, 4, 3, 2, 1)
    assert report[0] == (day("2019-03-01"), "Friday", 0, 0, 0, 0, 0, 0)
    assert build_daily_report(arrivals(spark, []), TRACKING_FILTER).isEmpty()


def test_store_messages_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    source = f"{tmp_path}/feed"
    target = jobs.StreamTarget(f"{tmp_path}/stored")

    def store_and_get_ids():
        job = jobs.store_messages(
            read_feed(spark, source, files_per_batch=1), TRACKING_FILTER, target
        )
        return sorted(row.arrival_id for row in job.result().collect())

    arrivals(spark, [payload(), "{", payload()]).coalesce(2).write.parquet(source)
    assert store_and_get_ids() == [0, 2]
    arrivals(spark, [payload()], first_id=3).write.mode("append").parquet(source)
    assert store_and_get_ids() == store_and_get_ids() == [0, 2, 3]


def delete_checkpoint_commit(target: jobs.StreamTarget, batch: int) -> None:
    """Delete a batch's commit files to simulate a crash just after its output was written."""
    for name in (f"{batch}", f".{batch}.crc"):
        Path(target.folder, "checkpoint", "commits", name).unlink()


def test_scoring_is_idempotent_on_batch_replay(spark, lexicon, tmp_path):
    source = f"{tmp_path}/feed"
    target = jobs.StreamTarget(f"{tmp_path}/scored")
    examples = [(n, "so good" if n % 2 else "so bad", n % 2) for n in range(1, 21)]
    examples = create_small_df(spark, examples, "id bigint, text string, label int")
    model = SentimentModel.train(examples, "id", "text")

    def run_scoring_job():
        job = jobs.score_messages(
            read_feed(spark, source), TRACKING_FILTER, model, lexicon, target
        )
        return sorted(job.result().collect())

    arrivals(spark, [payload(), payload(text="acme is bad")]).write.parquet(source)
    assert [row.prediction for row in run_scoring_job()] == [1, 0]
    arrivals(spark, [payload()], first_id=2).write.mode("append").parquet(source)
    rows = run_scoring_job()
    assert [row.arrival_id for row in rows] == [0, 1, 2] and rows[0].score == rows[
        2
    ].score
    delete_checkpoint_commit(target, batch=1)
    assert run_scoring_job() == rows


def test_scores_with_pruned_vocabulary_match_full_model(spark, monkeypatch):
    texts = ["not good", "very good", "quite bad", "not bad"]
    rows = [(i, texts[i % 4], i % 2) for i in range(40)]
    train_df = create_small_df(spark, rows, "id bigint, tweet string, label int")
    model = SentimentModel.train(
        train_df, "id", "tweet", NetworkSettings(max_iterations=3)
    )
    monkeypatch.setattr(sentiment, "SMALL_VOCABULARY", 0)
    scorer = BatchScorer(model)

    # The out-of-vocabulary token is dropped, so its neighbours form a bigram.
    for tweet, terms in (("not xyzzy good", {"not", "good", "not good"}), ("", set())):
        batch = create_small_df(
            spark, [(1, tweet), (2, None)], "id bigint, tweet string"
        )
        assert {row.term for row in scorer.terms_for(batch, "tweet").collect()} == terms
        assert {*scorer.score(batch, "tweet").collect()} == {
            *model.score(batch, "tweet").collect()
        }


def test_counts_include_late_data_and_are_idempotent_on_batch_replay(
    spark, lexicon, tmp_path
):
    source = f"{tmp_path}/feed"
    target = jobs.StreamTarget(f"{tmp_path}/counts")

    def run_count_job():
        job = jobs.count_daily_sentiment(
            read_feed(spark, source), TRACKING_FILTER, lexicon, target
        )
        return sorted(job.result().collect())

    assert run_count_job() == []
    arrivals(spark, ["{"]).write.parquet(source)
    assert run_count_job() == []
    initial_payloads = [
        payload(created_ms=MARCH_4_MS),
        payload(),
        payload(),
        payload(text="acme"),
    ]
    arrivals(spark, initial_payloads, first_id=1).write.mode("append").parquet(source)
    assert run_count_job() == [
        (day("2019-03-04"), 0, 0, 1),
        (RECEIVED_AT.date(), 0, 1, 2),
    ]

    late_payload = payload(created_ms=MARCH_4_MS, text="acme is not good")
    arrivals(spark, [late_payload], first_id=5).write.mode("append").parquet(source)
    expected = [(day("2019-03-04"), 1, 0, 1), (RECEIVED_AT.date(), 0, 1, 2)]
    assert run_count_job() == expected

    delete_checkpoint_commit(target, batch=2)
    assert run_count_job() == expected
