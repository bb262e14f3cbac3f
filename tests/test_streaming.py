"""Tests for the streaming pipeline: decoding, publishing, micro-batching and recovery after failures."""

import json
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, unix_seconds

from skyledger.functions.times import MAX_EPOCH_SECONDS
from skyledger.plans import live
from skyledger.plans.inputs import SCHEMAS, InputTables
from skyledger.plans.sql import load_statement
from skyledger.serving.dashboard import Selection, temperature_map
from skyledger.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    stream_parquet,
    to_kafka,
)
from skyledger.streaming import producer, running
from skyledger.streaming.accounting import reconcile_messages
from skyledger.streaming.alerts import ALERT_MEASURES
from skyledger.streaming.consumer import Consumer
from skyledger.streaming.followers import DatabaseReplica
from skyledger.streaming.ingest import MessageIngestor
from skyledger.streaming.layout import LiveTables
from skyledger.streaming.messages import (
    COLUMN_RENAMES,
    PAYLOAD_FIELDS,
    PAYLOAD_COLUMNS,
    decode,
    extract_readings,
)
from skyledger.streaming.rollups import DAILY, HOURLY
from skyledger.streaming.runner import StreamRun
from skyledger.streaming.store import BatchHours
from tests.support import (
    assert_matches_sql,
    data_dir,
    dying_at_commit_of,
    make_df,
    collect_dicts,
    collect_tuples,
    utc,
)

NOON = utc("2025-11-15 12:00")
NOON_EPOCH_SECONDS = int(NOON.timestamp())


@pytest.fixture
def tables(spark, tmp_path):
    return LiveTables(spark, f"{tmp_path}/live")


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/progress", interval=None)


def text(place="Aber", seconds=NOON_EPOCH_SECONDS, **data):
    return json.dumps(
        {"governorate": place, "timestamp": seconds, "partition": 1, "data": data}
    )


def make_messages_df(spark, *values, partition=0):
    rows = [
        (offset, partition, None, value, NOON) for offset, value in enumerate(values)
    ]
    return make_df(spark, "topic_messages", rows)


def make_reading(reading_id, event_time, main_temp=None):
    return {
        "reading_id": reading_id,
        "governorate": "Aber",
        "event_time": event_time,
        "main_temp": main_temp,
    }


def run_stream_with_restart(df, source_dir, drain, stop_at):
    """Stream the rows in three hash-based batches, simulating a crash on the second and then restarting."""
    for batch_index in range(3):
        df.filter(pmod(F.hash(*df.columns), 3) == batch_index).coalesce(1).write.mode(
            "append"
        ).parquet(source_dir)
        if batch_index == 1:
            with dying_at_commit_of(stop_at):
                drain()
        else:
            drain()


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    # These invalid messages are synthetic test data.
    valid = text(main_temp=-1.5, base=None)
    truncated = [valid[:length] for length in range(1, len(valid))]
    single_quoted = valid.replace('"', "'")
    without_data = '{"governorate":"A","timestamp":0}'
    by_reason = {
        "empty": [None, "", " \t\n"],
        "malformed": [
            *truncated,
            "ping",
            "null",
            "7",
            '"x"',
            f"[{valid}]",
            valid + "x",
            valid * 2,
            single_quoted,
        ],
        "no_governorate": [
            "{}",
            text(place=None),
            text(place=5),
            text(place=["Aber"]),
            text(place=True, seconds=None),
        ],
        "no_timestamp": [
            text(seconds=value)
            for value in (None, "1700000000", 1700000000.0, 10**15, 10**30, {})
        ],
        None: [
            valid,
            f" {valid}\n",
            text(place=""),
            text(place="5"),
            text(seconds=-1),
            without_data,
        ],
    }
    by_reason["malformed"] += [
        '{"x":1}],"elements":[' + without_data,
        without_data + ',{"end_of_text":true}',
    ]
    by_reason["no_timestamp"] += [
        text(seconds=MAX_EPOCH_SECONDS + 1),
        text(seconds=-MAX_EPOCH_SECONDS - 1),
    ]
    by_reason[None] += [
        text(seconds=value)
        for value in (1_763_208_000_000, MAX_EPOCH_SECONDS, -MAX_EPOCH_SECONDS)
    ]
    expected = {
        value: reason for reason, values in by_reason.items() for value in values
    }
    for fields in (PAYLOAD_FIELDS, ()):
        assert (
            dict(
                collect_tuples(
                    decode(make_messages_df(spark, *expected), fields),
                    "msg_value",
                    "reason",
                )
            )
            == expected
        )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # This message is synthetic test data.
    invalid = {
        "weather_main": 5,
        "base": {"a": 1},
        "sys_country": True,
        "main_pressure": 1011.0,
        "visibility": [1],
    }
    invalid |= {
        "main_humidity": "50",
        "main_temp_min": "NaN",
        "cod": 2**40,
        "recorded_at": "2025-02-30 10:00:00",
    }
    valid = {
        "main_temp": 21.345,
        "wind_speed": -1.005,
        "coord_lon": 1.23456,
        "main_temp_max": 30,
        "id": 7,
    }
    valid |= {"weather_icon": "10", "weather_description": "true", "name": ' {"É\\"} '}
    (row,) = collect_dicts(
        extract_readings(
            decode(
                make_messages_df(
                    spark, text(**invalid, unknown={"main_temp": 0}, **valid)
                )
            )
        )
    )
    assert {name: row[name] for name in PAYLOAD_COLUMNS if row[name] is not None} == {
        "main_temp": 21.35,
        "wind_speed": -1.01,
        "coord_lon": 1.23456,
        "main_temp_max": 30.0,
        "location_id": 7,
        "weather_icon": "10",
        "weather_description": "true",
        "location_name": ' {"É\\"} ',
    }
    assert (row["governorate"], row["kafka_partition"], row["event_time"]) == (
        "Aber",
        1,
        NOON,
    )


def test_rounding_matches_decimal_half_up(spark):
    midpoints = [
        Decimal(thousandths) / 1000 for thousandths in range(-60_005, 330_000, 10)
    ]
    messages_df = make_messages_df(
        spark,
        *(text(seconds=n, main_temp=float(value)) for n, value in enumerate(midpoints)),
    )
    rows = collect_tuples(
        extract_readings(decode(messages_df, ["main_temp"])), "event_time", "main_temp"
    )
    assert [row[1] for row in rows] == [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in midpoints
    ]


def build_expected_payload(body, fetched_at):
    """Flatten a response body into the expected payload using plain Python."""
    conditions = body.get("weather")
    sections = body | {
        "weather": (
            conditions[0] if isinstance(conditions, list) and conditions else None
        )
    }
    payload = {}
    for name, data_type in PAYLOAD_FIELDS.items():
        section, _, field = name.partition("_")
        source = sections.get(section) if field else body
        value = source.get(field or name) if isinstance(source, dict) else None
        type_matches = type(value) in {"string": (str,), "double": (int, float)}.get(
            data_type, (int,)
        )
        payload[name] = value if type_matches else None
    return payload | {"recorded_at": f"{fetched_at:%Y-%m-%d %H:%M:%S}"}


def parse_response_body(response):
    try:
        body = (
            json.loads(response["body"])
            if (response["http_status"] or 400) < 400
            else None
        )
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def test_published_messages_match_python_reference(spark, tmp_path):
    # These edge-case response bodies are synthetic test data.
    edge_cases = [
        '{"other":1}',
        "{ }",
        "[{}]",
        '{"weather":{"main":"Rain"},"main":5,"name":7}',
        '{"weather":[3,{"id":1}],"cod":"200"}',
        '{"weather":[{"id":1.0,"main":"Rain","icon":4},null],"wind":{"speed":"3","deg":9}}',
    ]
    inputs = InputTables(spark, data_dir("sf0.01"))
    partitions = dict(collect_tuples(inputs.table("place_partitions")))
    extra_rows = [
        (-index, 0, min(partitions), NOON, 399, body)
        for index, body in enumerate(edge_cases, 1)
    ]
    responses_df = inputs.table("provider_responses").union(
        make_df(spark, "provider_responses", extra_rows)
    )
    responses_df.write.parquet(f"{tmp_path}/provider_responses.parquet")
    inputs.table("place_partitions").write.parquet(
        f"{tmp_path}/place_partitions.parquet"
    )

    published = {
        row["response_id"]: row
        for row in collect_dicts(live.producer_publish(spark, str(tmp_path)))
    }
    valid_responses = [
        response
        for response in collect_dicts(responses_df)
        if parse_response_body(response) and response["place_name"] in partitions
    ]
    assert sorted(published) == sorted(
        response["response_id"] for response in valid_responses
    )
    for response in valid_responses:
        place, fetched_at, row = (
            response["place_name"],
            response["fetched_at"],
            published[response["response_id"]],
        )
        payload = build_expected_payload(parse_response_body(response), fetched_at)
        seconds = int(fetched_at.timestamp())
        assert json.loads(row["msg_value"]) == {
            "governorate": place,
            "timestamp": seconds,
            "datetime": f"{fetched_at:%Y-%m-%dT%H:%M:%S}",
            "partition": partitions[place],
            "data": payload,
        }
        assert (row["governorate"], row["kafka_partition"], row["epoch_seconds"]) == (
            place,
            partitions[place],
            seconds,
        )
        assert {
            name: row[COLUMN_RENAMES.get(name, name)] for name in PAYLOAD_FIELDS
        } == payload


def test_failed_responses_are_counted_and_quarantined_once(spark, tmp_path, tables):
    # These responses are synthetic test data.
    cases = [("Aber", None, None), ("Aber", 500, "{}"), ("Aber", 200, "{}")]
    cases += [("aber", 200, '{"a":1}'), ("Aber", 200, '{"a":1}')]
    responses_df = make_df(
        spark,
        "provider_responses",
        [(n, 1, place, NOON, *rest) for n, (place, *rest) in enumerate(cases)],
    )
    assignments_df = make_df(spark, "place_partitions", [("Aber", 2)])
    topic = FileTopic(spark, f"{tmp_path}/topic")
    for _ in range(2):
        counts = producer.publish(
            responses_df, assignments_df, topic, tables.failed_answers
        )
        assert counts == dict.fromkeys(producer.OUTCOMES, 1)
    outcomes = collect_tuples(tables.failed_answers.read(), "response_id", "outcome")
    assert outcomes == list(
        enumerate(["timeout", "http_error", "bad_body", "unknown_place"])
    )
    assert set(collect_tuples(topic.read(), "msg_key", "kafka_partition")) == {
        ("Aber", 2)
    }


@pytest.mark.parametrize("stop_at", ["weather_readings", "dead_letters", "live_hourly"])
def test_ingest_is_independent_of_batching_order_and_restarts(
    spark, tmp_path, tables, run, stop_at
):
    input_dir = data_dir("sf0.001")
    topic = FileTopic(spark, f"{tmp_path}/topic")
    ingestor = MessageIngestor(
        tables.store, tables.dead_letters, list(tables.followers.values())
    )
    messages_df = InputTables(spark, input_dir).topic().read()
    run_stream_with_restart(
        messages_df, topic.path, lambda: ingestor.drain(topic, run.checkpoint), stop_at
    )

    stored_df = tables.store.read().select(
        "governorate", "kafka_partition", "event_time", *PAYLOAD_COLUMNS
    )
    assert_matches_sql(stored_df, input_dir, load_statement("stream_ingest_readings"))
    assert_matches_sql(
        tables.dead_letters.read().drop("appended_at"),
        input_dir,
        load_statement("stream_dead_letters"),
    )
    assert_matches_sql(
        tables.followers["hourly"].table.read(),
        input_dir,
        load_statement("stream_hourly_rollup"),
    )
    assert_matches_sql(
        tables.followers["alerts"].table.read(),
        input_dir,
        load_statement("stream_extreme_alerts"),
    )


def test_duplicate_from_lower_partition_replaces_reading_and_alert(spark, tables):
    alerts = tables.followers["alerts"]
    ingestor = MessageIngestor(tables.store, tables.dead_letters, [alerts])
    duplicates = ((45, 1), (20, 0), (50, 2))
    batches = [
        make_messages_df(spark, text(main_temp=temperature), "", partition=partition)
        for temperature, partition in duplicates
    ]
    results = []
    for batch_id, batch_df in enumerate(batches):
        ingestor.handle(batch_df, batch_id)
        results.append(
            (
                collect_tuples(tables.store.read(), "main_temp"),
                alerts.table.read().count(),
            )
        )
    assert results == [([(45,)], 1), ([(20,)], 0), ([(20,)], 0)]
    reconciliation_df = reconcile_messages(
        batches[0].union(batches[1]).union(batches[2]),
        tables.store.read(),
        tables.dead_letters.read(),
    )
    assert collect_tuples(reconciliation_df) == [
        (0, 2, 1, 0, 1, 1),
        (1, 2, 0, 1, 1, 1),
        (2, 2, 0, 1, 1, 1),
    ]


def test_imported_readings_are_preserved_and_new_ids_are_higher(spark, tables):
    tables.store.import_readings(
        make_df(spark, "weather_readings", [make_reading(500, NOON, 1)])
    )
    MessageIngestor(tables.store).handle(
        make_messages_df(
            spark, text(main_temp=2), text(seconds=NOON_EPOCH_SECONDS + 1, main_temp=3)
        ),
        0,
    )
    imported, inserted = collect_tuples(tables.store.read(), "reading_id", "main_temp")
    assert (imported, inserted[1]) == ((500, 1), 3)
    with pytest.raises(FileExistsError):
        tables.store.import_readings(make_df(spark, "weather_readings"))


def test_empty_topic_creates_empty_tables_and_missing_topic_raises(
    spark, tmp_path, tables, run
):
    ingestor = MessageIngestor(tables.store, tables.dead_letters)
    topic = FileTopic(spark, f"{tmp_path}/topic")
    with pytest.raises(FileNotFoundError, match="topic does not exist"):
        ingestor.drain(topic, run.checkpoint)
    with pytest.raises(FileNotFoundError, match="store does not exist"):
        tables.store.read()
    (tmp_path / "topic").mkdir()
    ingestor.drain(topic, run.checkpoint)
    assert tables.store.read().isEmpty() and tables.dead_letters.read().isEmpty()


def test_processing_time_trigger_respects_batch_size(spark, tmp_path, tables):
    topic = FileTopic(spark, f"{tmp_path}/topic", batch_size=1)
    for partition, place in enumerate(("Aber", "Dune")):
        topic.publish(make_messages_df(spark, text(place), partition=partition))
    query = MessageIngestor(tables.store, fields=()).start(
        topic, StreamRun(f"{tmp_path}/progress", "100 milliseconds")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (len(tables.store.table.chunks()), tables.store.read().count()) == (2, 2)


def test_running_totals_do_not_double_count_replayed_batches(spark, tmp_path, run):
    input_dir = data_dir("sf0.001")
    source_dir = f"{tmp_path}/source"
    table = DAILY.table(spark, f"{tmp_path}/daily")

    def drain(config=run):
        readings_df = stream_parquet(spark, source_dir, SCHEMAS["weather_readings"])
        running.start_running_totals_stream(
            readings_df, DAILY, table, config
        ).awaitTermination()

    run_stream_with_restart(
        InputTables(spark, input_dir).table("weather_readings"),
        source_dir,
        drain,
        "daily",
    )
    # Delete the last batch's commit log entry so Spark treats it as incomplete and replays it.
    for entry in ("2", ".2.crc"):
        (tmp_path / "progress" / "commits" / entry).unlink()
    drain()
    assert_matches_sql(
        DAILY.finish(table.read()), input_dir, load_statement("stream_daily_rollup")
    )
    with pytest.raises(Exception, match="another checkpoint"):
        drain(StreamRun(f"{tmp_path}/other", interval=None))


def test_hourly_windows_accept_late_readings_until_watermark_passes(
    spark, tmp_path, run
):
    source_dir = f"{tmp_path}/source"
    table = HOURLY.table(spark, f"{tmp_path}/closed")
    results = []
    for minutes in ([10, 200], [20, 240], [30]):
        batch = [
            make_reading(minute, NOON + timedelta(minutes=minute)) for minute in minutes
        ]
        batch.append(
            make_reading(0, NOON + timedelta(days=365)) | {"processed_at": NOON}
        )
        make_df(spark, "weather_readings", batch).write.mode("append").parquet(
            source_dir
        )
        readings_df = stream_parquet(spark, source_dir, SCHEMAS["weather_readings"])
        query = running.start_closed_buckets_stream(readings_df, HOURLY, table, run)
        query.awaitTermination()
        results.append(
            (
                collect_tuples(table.read(), "bucket", "reading_count"),
                running.count_dropped_by_watermark(query),
            )
        )
    assert results == [([], 0), ([(NOON, 2)], 0), ([(NOON, 2)], 1)]


def test_maintenance_refreshes_recent_buckets_and_expires_whole_days(spark, tables):
    hour = timedelta(hours=1)
    expired = utc("2025-08-16 23:00")
    retained = utc("2025-08-17")
    tables.store.import_readings(
        make_df(
            spark,
            "weather_readings",
            [make_reading(1, expired), make_reading(2, retained)],
        )
    )
    tables.maintain(NOON - hour)
    too_late = NOON - 4 * hour
    late = NOON - 3 * hour
    in_open_bucket = NOON - hour
    messages = (
        text(seconds=int(event_time.timestamp()))
        for event_time in (too_late, late, in_open_bucket)
    )
    MessageIngestor(tables.store).handle(make_messages_df(spark, *messages), 0)
    for _ in range(2):
        tables.maintain(NOON)
        assert collect_tuples(tables.hourly.read(), "bucket") == [
            (expired,),
            (retained,),
            (late,),
        ]
    assert collect_tuples(tables.daily.read(), "bucket") == [
        (utc("2025-08-16"),),
        (retained,),
    ]
    assert collect_tuples(tables.store.read(), "event_time") == [
        (retained,),
        (too_late,),
        (late,),
        (in_open_bucket,),
    ]


def test_refresh_backfills_buckets_after_missed_runs(spark, tables):
    readings_df = make_df(spark, "weather_readings", [make_reading(1, NOON)])
    for now in (NOON, NOON + timedelta(days=2)):
        HOURLY.refresh(tables.hourly, readings_df, now)
    assert collect_tuples(tables.hourly.read(), "bucket", "reading_count") == [
        (NOON, 1)
    ]


def test_message_for_expired_day_preserves_existing_alerts(spark, tables):
    alerts = tables.followers["alerts"]
    ingestor = MessageIngestor(tables.store, followers=[alerts], fields=ALERT_MEASURES)
    ingestor.handle(make_messages_df(spark, text("Aber", main_temp=45)), 0)
    assert tables.store.expire(NOON + timedelta(days=91)) == ["2025-11-15"]
    ingestor.handle(make_messages_df(spark, text("Dune"), partition=1), 1)
    assert collect_tuples(alerts.table.read(), "governorate") == [("Aber",)]


def test_batch_hours_cover_non_contiguous_hours_exactly(spark):
    assert BatchHours([5, -1, 0, 4, 9]).spans() == [(-1, 1), (4, 6), (9, 10)]
    timestamps_df = spark.range(1000).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS at"
    )
    assert collect_tuples(
        timestamps_df.filter(BatchHours(range(0, 1000, 2)).cover("at")), "id"
    ) == [(n,) for n in range(0, 1000, 2)]


def test_extreme_timestamps_are_stored_propagated_and_expired(spark, tables):
    seconds = [
        -MAX_EPOCH_SECONDS,
        -70_000_000_000,
        NOON_EPOCH_SECONDS,
        1_763_208_000_000,
        MAX_EPOCH_SECONDS,
    ]
    ingestor = MessageIngestor(tables.store, followers=list(tables.followers.values()))
    for partition in (1, 0):
        ingestor.handle(
            make_messages_df(
                spark,
                *(text(seconds=ts, main_temp=45) for ts in seconds),
                partition=partition,
            ),
            0,
        )

    def collect_epoch_seconds(df):
        return [ts for (ts,) in collect_tuples(df.select(unix_seconds("event_time")))]

    assert (
        collect_epoch_seconds(tables.store.read())
        == collect_epoch_seconds(tables.followers["alerts"].table.view())
        == seconds
    )
    tables.store.expire(NOON)
    assert collect_epoch_seconds(tables.store.read()) == seconds[2:]
    assert (
        collect_epoch_seconds(
            tables.store.table.view().filter("event_date > '2026-01-01'")
        )
        == seconds[3:]
    )


def test_ids_increase_across_partitions_and_are_stable_on_replay(spark, tables):
    def make_batch(partition, offset, temperature):
        value = text(
            seconds=NOON_EPOCH_SECONDS + temperature,
            main_temp=temperature,
            recorded_at="2025-11-15 12:00:00",
        )
        return make_df(
            spark, "topic_messages", [(offset, partition, None, value, NOON)]
        )

    for batch_df in (
        make_batch(1, 900, 10),
        make_batch(0, 5, 30),
        make_batch(0, 5, 30),
        make_batch(0, 6, 10),
    ):
        MessageIngestor(tables.store).handle(batch_df, 0)
    assert collect_tuples(tables.store.read(), "reading_id", "main_temp") == [
        (1, 10),
        (2, 30),
    ]
    assert collect_tuples(
        temperature_map(tables.store.read(), Selection(NOON)), "temperature"
    ) == [(30,)]


def test_ids_follow_arrival_order_across_multiple_tasks(spark, tables, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = [
        (n, n % 3, None, text(f"P{n}"), NOON - timedelta(seconds=n)) for n in range(300)
    ]
    MessageIngestor(tables.store, fields=()).handle(
        make_df(spark, "topic_messages", messages), 0
    )
    assert collect_tuples(tables.store.read(), "reading_id", "governorate") == [
        (n, f"P{300 - n}") for n in range(1, 301)
    ]


def test_single_row_batch_does_not_rewrite_other_days_or_existing_alerts(spark, tables):
    def get_files_by_table():
        return {
            name: set(follower.table.read().inputFiles())
            for name, follower in tables.followers.items()
        }

    ingestor = MessageIngestor(tables.store, followers=list(tables.followers.values()))
    ingestor.handle(
        make_messages_df(
            spark,
            *(
                text(seconds=NOON_EPOCH_SECONDS + day * 86400, main_temp=45)
                for day in range(3)
            ),
        ),
        0,
    )
    before = get_files_by_table()
    for _ in range(2):
        ingestor.handle(
            make_messages_df(
                spark, text(seconds=NOON_EPOCH_SECONDS + 1, main_temp=46), partition=1
            ),
            1,
        )
    after = get_files_by_table()
    assert before["alerts"] < after["alerts"] and len(after["alerts"]) == 4
    (rewritten,) = before["hourly"] - after["hourly"]
    assert "2025-11-15" in rewritten and tables.followers["hourly"].table.version == 2


def test_running_totals_rewrite_only_the_affected_day_partition(spark, tmp_path, run):
    source_dir = f"{tmp_path}/source"
    table = DAILY.table_by_day(spark, f"{tmp_path}/daily")
    files = []
    for days in (range(5), [2]):
        batch = [
            make_reading(day, NOON - timedelta(day))
            | {"processed_at": NOON - timedelta(day)}
            for day in days
        ]
        make_df(spark, "weather_readings", batch).write.mode("append").parquet(
            source_dir
        )
        readings_df = stream_parquet(spark, source_dir, SCHEMAS["weather_readings"])
        running.start_running_totals_stream(
            readings_df, DAILY, table, run
        ).awaitTermination()
        files.append(set(table.read().inputFiles()))
    (rewritten,) = files[0] - files[1]
    assert "2025-11-13" in rewritten


def test_first_start_at_latest_offsets_skips_backlog(spark, tmp_path, tables, run):
    def publish(*partition_offsets):
        rows = [
            (offset, partition, None, text(seconds=offset), NOON)
            for partition, offset in partition_offsets
        ]
        topic.publish(make_df(spark, "topic_messages", rows))

    topic = FileTopic(spark, f"{tmp_path}/topic")
    ingestor = MessageIngestor(tables.store, fields=())
    for partition_offsets in ([(0, 3), (0, 5)], [(0, 4), (0, 9), (1, 20)]):
        publish(*partition_offsets)
        ingestor.drain(topic, run.checkpoint, "latest")
    publish((0, 14), (2, 7))
    assert tables.store.read().count() == 2
    assert collect_tuples(Consumer(topic, run.checkpoint).lag()) == [
        (0, 6, 10, 15, 3, 1, 1, 5, NOON),
        (1, 20, 21, 21, 0, 1, 0, 0, None),
        (2, 7, 7, 8, 0, 0, 1, 1, NOON),
    ]


def test_maintenance_between_batches_expires_old_days_and_keeps_new_readings(
    spark, tmp_path, tables, run
):
    tables.store.import_readings(
        make_df(
            spark, "weather_readings", [make_reading(1, NOON - timedelta(days=100))]
        )
    )
    topic = FileTopic(spark, f"{tmp_path}/topic", batch_size=1)
    for partition, place in enumerate(("Dune", "Fell")):
        topic.publish(make_messages_df(spark, text(place), partition=partition))
    MessageIngestor(tables.store, between_batches=lambda: tables.maintain(NOON)).drain(
        topic, run.checkpoint
    )
    assert collect_tuples(tables.store.read(), "governorate") == [("Dune",), ("Fell",)]


def test_database_replica_does_not_insert_duplicate_keys(spark, tmp_path, tables):
    class FakeDatabase:
        folder = f"{tmp_path}/database"

        def read(self, serial_column):
            return spark.read.parquet(self.folder)

        def append(self, df):
            df.write.mode("append").parquet(self.folder)

    database = FakeDatabase()
    ingestor = MessageIngestor(tables.store, followers=[DatabaseReplica(database)])
    for places in (["Aber"], ["Aber", "Dune"]):
        ingestor.handle(make_messages_df(spark, *map(text, places)), 0)
    assert collect_tuples(database.read("reading_id"), "governorate", "event_time") == [
        ("Aber", NOON),
        ("Dune", NOON),
    ]


def test_kafka_records_and_options(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "weather", batch_size=100)
    expected_options = {
        "subscribe": "weather",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100",
    }
    assert expected_options.items() <= topic.stream_options().items()
    assert {
        "topic": "weather",
        "kafka.acks": "all",
    }.items() <= topic.write_options().items()

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka(
        make_df(spark, schema, [("Écluse".encode(), b"{}", 2, 7, NOON)])
    )
    assert collect_tuples(messages_df) == [(7, 2, "Écluse", "{}", NOON)]
    assert collect_dicts(to_kafka(messages_df)) == [
        {"key": "Écluse", "value": "{}", "partition": 2}
    ]
