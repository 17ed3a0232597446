"""The strict readers of text and JSON. All garbled values here are made up for the tests."""

from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from stocktide.functions import text
from stocktide.operators.json_objects import with_json_strings
from stocktide.sources.feeds import from_kafka, read_kafka, to_kafka, write_kafka
from stocktide.sources.topics import CHANGES, decode, events
from tests.build import make_change_payload, make_df, records, utc
from tests.compare import to_sorted_tuples

PARSER_CASES = {
    text.parse_id: {" 7 ": 7, "+007": 7, "-0": 0, str(-(2**63)): -(2**63)}
    | dict.fromkeys(["", "7.0", "1e3", "7\n", "\t7", "- 7", str(2**63)]),
    text.parse_amount: {
        "1.235": Decimal("1.24"),
        "-1.235": Decimal("-1.24"),
        " .5": Decimal("0.5"),
    }
    | {"0." + "0" * 60 + "1": 0, "0" * 60 + "2.": 2}
    | dict.fromkeys([".", "1e2", "NaN", "1,5", "9" * 16 + ".995"]),
    text.parse_business_time: {"2024-02-29 23:59:59": utc("2024-02-29 23:59:59")}
    | dict.fromkeys(
        ["2025-02-29 00:00:00", "2025-01-01 23:59:60", "0000-01-01 00:00:00"]
    )
    | dict.fromkeys(["2025-01-01", " 2025-01-01 00:00:00", "2025-01-01T00:00:00"]),
    text.parse_event_time: {"2025-06-29T08:15:00.250Z": utc("2025-06-29 08:15:00.250")}
    | dict.fromkeys(["2025-06-29T08:15:00Z", "2025-06-29T08:15:00.250+00:00"]),
    text.standard_text: {"  GRÜN ": "grün", "\tA\u00a0 ": "\ta\u00a0", "  ": ""},
    text.split_lines: {"a\r\nb\rc\r\r\n\nü\n": ["a", "b\rc\r", "", "ü", ""]},
    text.csv_cells: {
        'a,"b,""c""", d ,,""': ["a", 'b,"c"', " d ", "", ""],
        '"a\\",': ["a\\", ""],
    },
}

VALID_PAYLOAD = make_change_payload("08:00", 5)
EXPECTED_REJECT_REASONS = {
    VALID_PAYLOAD: None,
    f" \n{VALID_PAYLOAD}\t": None,
    VALID_PAYLOAD.replace("{", '{"more": [{"op": 1}], "_seal": "x", '): None,
    make_change_payload("08:00", "many", "DELETE"): None,
    None: "bad_json",
    "": "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD + ',{"_seal": 0}]': "bad_json",
    f"[{VALID_PAYLOAD}]": "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    VALID_PAYLOAD.replace("}", ",}"): "bad_json",
    VALID_PAYLOAD.replace(": 5", ": NaN"): "bad_json",
    VALID_PAYLOAD.replace(": 5", ": 05"): "bad_json",
    "{}": "bad_op",
    make_change_payload("08:00", 5, "update", sku=""): "bad_op",
    make_change_payload("08:00", 5, sku="  "): "bad_sku",
    make_change_payload("08:00", 5, sku=12): "bad_sku",
    VALID_PAYLOAD.replace('"a"', '{"k": 1, "k": 2}'): "bad_sku",
    VALID_PAYLOAD.replace(": 1", ': "1"'): "bad_wh",
    VALID_PAYLOAD.replace(": 1", f": {2**63}"): "bad_wh",
    make_change_payload("24:00", None): "bad_ts",
    make_change_payload("08:00", 5.0): "bad_qty",
    VALID_PAYLOAD.replace(": 5", ": 5e0"): "bad_qty",
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_text_readers(reader):
    expected = PARSER_CASES[reader] | {None: None}
    rows = make_df("sent string", [(sent,) for sent in expected])
    read = rows.withColumn("read", reader(rows.sent)).toArrow().to_pydict()
    assert dict(zip(read["sent"], read["read"])) == expected


def test_each_payload_gets_its_first_fault():
    decoded = decode(records(CHANGES.name, EXPECTED_REJECT_REASONS), CHANGES)
    assert (
        dict(to_sorted_tuples(decoded, "payload", "reason")) == EXPECTED_REJECT_REASONS
    )


def test_json_values_keep_their_spelling():
    expected = {
        '{"note": "1.50 \\" 2", "a": 12345678.90}': "12345678.90",
        '{"a": -1E3, "b": [0.10]}': "-1E3",
        '{"a": {"b": [1, true]}, "c": 0.5}': '{"b":[1,true]}',
        '{"a": "[\\u00fc", "c": 0.5}': "[ü",
        '{"a": {"v": 1234567890123456.78}}': '{"v":1234567890123456.78}',
        '{"a": [0.10, "1e3", 1e3, -0]}': '[0.10,"1e3",1e3,-0]',
        '{"a": false}': "false",
        '{"a": null, "A": 1.5}': None,
    }
    parsed = with_json_strings(
        make_df("line string", [(k,) for k in expected]), "o", "line", ["a"]
    )
    assert dict(to_sorted_tuples(parsed, "line", "o.a")) == expected


def test_events_survive_the_kafka_message_format():
    sent = events(
        records(
            CHANGES.name, [VALID_PAYLOAD, make_change_payload("09:00", None, "DELETE")]
        ),
        CHANGES,
    )
    messages = to_kafka(sent, CHANGES.name, ["wh", "sku"]).select(
        "topic",
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(3).alias("partition"),
        F.lit(9).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    received = from_kafka(messages)
    assert received.dtypes == records(CHANGES.name, []).dtypes
    assert set(to_sorted_tuples(received, "record_key")) == {("1:a",)}
    assert to_sorted_tuples(events(received, CHANGES)) == to_sorted_tuples(sent)


def test_kafka_connector_gets_the_starting_point_and_safe_producer_settings():
    session, messages = MagicMock(), MagicMock()
    read_kafka(session, "broker:9092", ["a", "b"], starting_offsets="latest")
    options = dict(
        call.args for call in session.mock_calls if call[0].endswith(".option")
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "latest")

    write_kafka(messages, "broker:9092")
    (settings,) = (
        call.kwargs for call in messages.mock_calls if call[0].endswith(".options")
    )
    assert (settings["kafka.acks"], settings["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )
