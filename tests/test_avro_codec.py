import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import record_codec
from shoplake.functions import avro_codec
from shoplake.functions.messages import decode_messages, encode_rows, unframe_messages
from shoplake.schemas import ENTITY_FIELDS, ENVELOPE

ORDERS = ENTITY_FIELDS["orders"]
HEADER = bytes.fromhex("0000000001")

# Hand-assembled order payloads (made up for the test) and what they decode to.
FIXED = [
    ("02046f31020463310214323032342d30322d323985eb9f41", ["o1", "c1", ("2024-02-29", None), 19.99]),
    ("02046f3200048cb50200002041", ["o2", None, (None, 19782), 10.0]),
    ("00000000000000", [None, None, (None, None), 0.0]),
]


def columnwise(value, fields):
    """One message through the column-wise decoder, in the form that record_codec gives."""
    columns, reason = avro_codec.decode_values(pa.array([value], pa.binary()), fields)
    if reason[0].is_valid:
        assert all(not c[0].is_valid for c in columns)
        return None, reason[0].as_py()
    day = lambda d: None if d is None else d.toordinal() - 719163
    return [(c[0].as_py()["member0"], day(c[0].as_py()["member1"])) if pa.types.is_struct(c.type) else c[0].as_py() for c in columns], None


@pytest.mark.parametrize("payload, expected", FIXED)
def test_decode_fixed_bytes(payload, expected):
    for record in (record_codec.decode_record(bytes.fromhex(payload), ORDERS), columnwise(HEADER + bytes.fromhex(payload), ORDERS)[0]):
        assert record[:3] == expected[:3]
        assert record[3] == pytest.approx(expected[3], rel=1e-6)


# Deliberately corrupted messages, made up for the test.
@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "null_value"),
        (b"\x00\x00\x01", "short_value"),
        (HEADER + bytes.fromhex("02046f"), "bad_record"),  # truncated
        (HEADER + bytes.fromhex("06"), "bad_record"),  # union branch 3 of 2
        (HEADER + bytes.fromhex("00000000000000") + b"\x00", "bad_record"),  # a byte left over
    ],
)
def test_undecodable_messages(value, reason):
    assert record_codec.classify_message(value, ORDERS) == columnwise(value, ORDERS) == (None, reason)


def test_encode_matches_fixed_bytes():
    row = {"order_id": "o1", "customer_id": "c1", "order_date": "2024-02-29", "total_amount": 19.99}
    assert record_codec.encode_record(row, ORDERS).hex() == FIXED[0][0]
    row = {"order_id": "o2", "customer_id": None, "order_date": dt.date(2024, 2, 29), "total_amount": 10.0}
    assert record_codec.encode_record(row, ORDERS).hex() == FIXED[1][0]


def test_encode_rejects_rows_the_schema_cannot_hold():
    with pytest.raises(ValueError):
        record_codec.encode_record({"order_id": "o", "total_amount": None}, ORDERS)


def test_round_trip_through_spark(spark):
    rows = [
        ("p1", "o1", "2024-01-31", "PayPal", 12.5),
        ("p2", None, "", " credit card", None),  # empty date text stays a string
        ("p3", "o3", None, None, 1e10),
    ]
    df = spark.createDataFrame(rows, "payment_id string, order_id string, payment_date string, payment_method string, amount double")
    enc = encode_rows(df.withColumn("k", F.col("payment_id")), "payments", schema_id=7, keep=["k"])
    assert enc.where("encode_error is not null").count() == 0
    dec = decode_messages(enc.select("k", "value"), "payments", keep=["k"]).orderBy("k").collect()
    assert [r.payment_date for r in dec][0].member0 == "2024-01-31"
    assert dec[1].payment_date.member0 == "" and dec[1].order_id is None and dec[1].amount is None
    assert dec[2].payment_date.member0 is None and dec[2].payment_date.member1 is None
    assert dec[2].amount == pytest.approx(1e10, rel=1e-7)
    assert all(r.decode_error is None for r in dec)


def test_corrupt_rows_decode_to_nulls(spark):
    # Made-up messages: null, too short, truncated, and one valid record.
    values = [None, b"\x00", HEADER + bytes.fromhex("02046f"), HEADER + bytes.fromhex(FIXED[0][0])]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value binary, n int")
    out = decode_messages(df, "orders", keep=["n"]).orderBy("n").collect()
    assert [r.decode_error for r in out] == ["null_value", "short_value", "bad_record", None]
    assert out[2].order_date is None and out[2].total_amount is None
    assert out[3].order_id == "o1"


def test_unframe(spark):
    rows = [
        (None, "t", 0, 1),
        (b"", "t", 0, 2),
        (b"\x01\xff\xff\xff\xfe", "t", 0, 3),
        (HEADER + b"abc", "t", 0, 4),
    ]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    out = {r.offset: r for r in unframe_messages(df).collect()}
    assert out[1].schema_id is None and out[1].magic_ok is None
    assert out[2].schema_id is None and out[2].magic_ok is None and out[2].payload is None
    assert out[3].schema_id == -2 and out[3].magic_ok is False and bytes(out[3].payload) == b""
    assert out[4].schema_id == 1 and out[4].magic_ok is True and bytes(out[4].payload) == b"abc"
    assert ENVELOPE.fieldNames()[:2] == ["key", "value"]


def test_columns_equal_single_records():
    """Made-up records of every entity, and the same bytes damaged in many ways."""
    draw = random.Random(3)
    texts = [None, "", "x", "é" * 70, "plain text " * 20, "中文"]
    for entity, fields in ENTITY_FIELDS.items():
        rows = []
        for _ in range(300):
            row = {}
            for name, kind in fields:
                value = draw.choice([None, 0.0, -1.5, 1e10, 3.25]) if kind.endswith("float") else draw.choice(texts)
                row[name] = (1.0 if kind == "float" else "k") if value is None and kind in ("string", "float") else value
            rows.append(row)
        single = [record_codec.frame(1, record_codec.encode_record(r, fields)) for r in rows]
        batch = pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.float64() if k.endswith("float") else pa.string()) for n, k in fields]))
        (encoded,) = avro_codec.encode_batches([batch], fields, 1, [])
        assert encoded.column("value").to_pylist() == single, entity
        damaged = []
        for value in single:
            broken = bytearray(value)
            broken[draw.randrange(5, len(broken))] = draw.randrange(256)
            damaged += [value, bytes(broken), value[: draw.randrange(len(value))], value + b"\x00", None]
        columns, reasons = avro_codec.decode_values(pa.array(damaged, pa.binary()), fields)
        for k, value in enumerate(damaged):
            record, reason = record_codec.classify_message(value, fields)
            assert reasons[k].as_py() == reason
            for column, (_, kind), expected in zip(columns, fields, record or [None] * len(fields)):
                got = column[k]
                if record is not None and kind == "date_union":
                    assert got["member0"].as_py() == expected[0] and got["member1"].value == expected[1]
                else:
                    assert repr(got.as_py()) == repr(expected)


def test_numbers_beyond_32_bits_are_rejected():
    batch = pa.RecordBatch.from_pylist([{"total_amount": 1e300}, {"total_amount": None}, {"total_amount": float("inf")}], pa.schema([("total_amount", pa.float64())]))
    (encoded,) = avro_codec.encode_batches([batch], ORDERS, 1, [])
    assert [x is None for x in encoded.column("encode_error").to_pylist()] == [False, False, True]
    assert [x is None for x in encoded.column("value").to_pylist()] == [True, True, False]
