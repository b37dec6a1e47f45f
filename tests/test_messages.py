"""Tests for message decoding and late-tick window corrections. Malformed payloads are synthetic."""

from tests.building import (
    ABSENT,
    FileStreamSource,
    timestamp_at,
    make_df,
    make_heartbeat,
    make_message,
    payload,
)
from tests.comparing import assert_rows_equal, collect_rows
from tickfold.operators.corrections import (
    evaluate_allowed_delays,
    compute_late_tick_corrections,
)
from tickfold.operators.messages import (
    decode_messages,
    parse_ticks,
    build_quarantine_records,
    filter_valid_ticks,
)
from tickfold.schemas import MESSAGE_SCHEMA
from tickfold.session import overriding
from tickfold.sources.messages import (
    MessageColumns,
    from_columns,
    from_kafka,
    read_message_stream,
)
from tickfold.streaming.runner import QueryRunner, await_all

PAYLOADS_BY_REJECT_REASON = {
    "empty": [None, b"", b" \t\r\n"],
    "bad_json": [
        payload()[:-1],
        payload().replace(b'"', b"'"),
        payload().replace(b'"100"', b"NaN"),
        payload().replace(b"}", b",}"),
        b"[" + payload() + b"]",
        b"\xef\xbb\xbf" + payload(),
        b"null",
        b'"text"',
        b"\xff\xfe",
        b'{"deep":' + b"[" * 5000,
    ],
    "missing_symbol": [
        b"{}",
        *(
            payload(symbol=value)
            for value in (None, "  ", ABSENT, 123, True, [], {"a": 1})
        ),
    ],
    "missing_price": [
        payload(low=ABSENT),
        payload(low=None),
        payload(low="", high="x"),
    ],
    "bad_number": [
        payload(low="NaN"),
        payload(low=True),
        payload(low=[1]),
        payload(low=" "),
        payload(volume="many", timestamp=ABSENT),
        payload().replace(b'"100"', b"1e999"),
    ],
    "bad_timestamp": [payload(timestamp=ABSENT), payload(timestamp=1709717400)],
    None: [
        b" \n" + payload() + b" trailing text",
        payload(volume="", symbol="123"),
        payload(note="x" * 30_000, unparsed="a key like any other", Symbol=None),
        payload().replace(b'{"', b'{"open": "overridden", "'),
    ],
}


def make_messages_df(spark, payloads):
    rows = [
        (message_id, timestamp_at(1), None, body)
        for message_id, body in enumerate(payloads)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def test_decode_assigns_first_matching_reject_reason(spark):
    cases = [
        (body, reason)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for body in payloads
    ]
    decoded_df = decode_messages(make_messages_df(spark, [body for body, _ in cases]))
    assert (
        collect_rows(decoded_df.orderBy("message_id").select("payload", "reason"))
        == cases
    )


def test_parse_ticks_casts_quoted_and_unquoted_numbers(spark):
    unquoted_payload = payload(
        5, open=1, high=2.5, low=-1e-3, close=" 2 ", volume=ABSENT, id=17, symbol=" a"
    )
    invalid_utf8_payload = payload(symbol="A?", id="x").replace(b"?", b"\xff")
    expected = [
        (0, timestamp_at(1), " a", timestamp_at(5), "17", 1.0, 2.5, -0.001, 2.0, None),
        (
            1,
            timestamp_at(1),
            "A�",
            timestamp_at(0),
            "x",
            100.0,
            100.0,
            100.0,
            100.0,
            7.0,
        ),
    ]
    assert_rows_equal(
        parse_ticks(make_messages_df(spark, [unquoted_payload, invalid_utf8_payload])),
        expected,
    )


def test_deduplicates_ticks_and_quarantine_records(spark):
    rows = (
        [make_message(1, 0)] * 2
        + [make_message(2, 0)]
        + [(3, timestamp_at(0), "A", b"{")] * 3
        + [make_heartbeat(9)]
    )
    messages_df = make_df(spark, MESSAGE_SCHEMA, rows)
    assert_rows_equal(parse_ticks(messages_df).select("message_id"), [(1,), (2,)])
    assert_rows_equal(
        build_quarantine_records(decode_messages(messages_df)),
        [(3, timestamp_at(0), "bad_json", b"{", 1, 3)],
    )


def test_reverse_ordered_stream_emits_each_message_exactly_once(spark, tmp_path):
    newest, older, oldest = (
        make_message(message_id, -(10**5) * message_id) for message_id in (1, 2, 3)
    )
    stream_df = FileStreamSource(spark, tmp_path / "in").deliver(
        [newest], [older, newest], [oldest] * 2
    )
    runner = QueryRunner(str(tmp_path / "checkpoint"), None)
    await_all(
        [runner.to_table("ticks", parse_ticks(stream_df), str(tmp_path / "ticks"))]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ticks")).select("message_id"), zip([1, 2, 3])
    )


def test_kafka_message_id_is_derived_from_partition_and_offset(spark):
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    kafka_df = make_df(
        spark,
        schema,
        [(0, 5, timestamp_at(0), b"A", b"x"), (1, 5, timestamp_at(1), None, b"y")],
    )
    assert_rows_equal(
        from_kafka(kafka_df),
        [(5, timestamp_at(0), "A", b"x"), (2**47 + 5, timestamp_at(1), None, b"y")],
    )


def test_text_source_assigns_unique_ids_in_file_name_and_line_order(spark, tmp_path):
    lines = [str(i // 2).encode() for i in range(300)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed.1").write_bytes(b"\n".join(lines[200:]))
    (tmp_path / "in" / "feed").write_bytes(b"\n".join(lines[:200]))
    stream_df = read_message_stream(spark, "text", {"path": str(tmp_path / "in")})
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "128",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overriding(spark, small_batch_conf):
        await_all(
            [
                QueryRunner(str(tmp_path / "state"), None).to_table(
                    "all", stream_df, f"{tmp_path}/out"
                )
            ]
        )
    messages = (
        spark.read.parquet(f"{tmp_path}/out").orderBy("origin", "message_id").collect()
    )
    assert [row.payload for row in messages] == lines
    assert len({row.message_id for row in messages}) == len(lines)


def test_rows_without_ids_get_generated_ids_and_configured_timestamp(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed").write_text("same\nsame")
    sources = [
        ("text", {"path": str(tmp_path / "in")}, "_metadata.file_modification_time"),
        ("rate-micro-batch", {"rowsPerBatch": "2"}, "current_timestamp()"),
    ]
    for source, options, time_expr in sources:
        stream_df = read_message_stream(
            spark, source, options, MessageColumns("'same'", time=time_expr)
        )
        await_all(
            [
                QueryRunner(f"{tmp_path}/state", None).to_table(
                    source, stream_df, f"{tmp_path}/{source}"
                )
            ]
        )
        timestamped_df = spark.read.parquet(f"{tmp_path}/{source}").dropna(
            subset="published_at"
        )
        assert timestamped_df.select("message_id").distinct().count() == 2


def test_from_columns_maps_custom_columns_and_string_ids(spark):
    rows = [
        ("m-1", 1, "x"),
        ("m-1", 1, "x"),
        ("m-2", 1, "x"),
        (None, 2, "y"),
        (None, 3, None),
    ]
    columns = MessageColumns(payload="body", id="name", time="timestamp_seconds(sent)")
    messages = from_columns(
        make_df(spark, "name string, sent int, body string", rows), columns
    ).collect()
    assert [row.origin for row in messages] == [name for name, _, _ in rows]
    first_id, duplicate_id, second_id, fallback_id, heartbeat_id = (
        row.message_id for row in messages
    )
    assert (
        first_id == duplicate_id != second_id
        and fallback_id is not None
        and heartbeat_id is None
    )


LATE_TICK_MESSAGES = [
    make_message(1, 5, 100),
    make_message(2, 6, 110, delay=30),
    make_message(3, 7, 120, delay=31),
    make_message(4, 8, 999, delay=-1),
    make_message(5, 5, 10, symbol="B"),
    make_message(6, 9, 5, delay=600, symbol="B"),
    make_message(7, 5, 1, symbol="C"),
    make_message(8, 6, 2, symbol="C"),
]


def test_late_ticks_upsert_their_windows(spark):
    corrections_df = compute_late_tick_corrections(
        filter_valid_ticks(make_df(spark, MESSAGE_SCHEMA, LATE_TICK_MESSAGES * 2))
    )
    columns = (
        "symbol",
        "window_end",
        "action",
        "n_ticks",
        "close_return",
        "old_close_return",
    )
    expected = [
        ("A", timestamp_at(15), "update", 3, 0.2, 0.1),
        ("B", timestamp_at(15), "insert", 2, -0.5, None),
    ]
    assert_rows_equal(corrections_df.select(*columns), expected)


def test_longer_allowed_delay_completes_more_windows(spark):
    ticks_df = filter_valid_ticks(
        make_df(spark, MESSAGE_SCHEMA, [*LATE_TICK_MESSAGES, make_message(9, 99)] * 2)
    )
    tradeoff_df = evaluate_allowed_delays(ticks_df, (30, 31, 600))
    assert_rows_equal(
        tradeoff_df, [(30, 3, 2, 2 / 3), (31, 3, 1, 1 / 3), (600, 3, 0, 0.0)]
    )
