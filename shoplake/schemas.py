"""Entity record schemas, their staged Spark form, and the message envelope.

Each entity record is a flat list of ``(field, kind)`` in wire order. Kinds:

- ``string``: a required string
- ``opt_string``: the union [null, string]
- ``date_union``: the union [null, string, date (days since epoch)]
- ``float``: a required 32-bit float
- ``opt_float``: the union [null, float]

A date union stages as ``STRUCT<member0 STRING, member1 DATE>``: the string branch fills
``member0``, the date branch ``member1``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire order of each entity's Avro record, as published on its topic.
ENTITY_FIELDS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "string"),
        ("name", "opt_string"),
        ("email", "opt_string"),
        ("phone", "opt_string"),
        ("address", "opt_string"),
        ("signup_date", "date_union"),
    ],
    "products": [
        ("product_id", "string"),
        ("name", "string"),
        ("category", "opt_string"),
        ("price", "opt_float"),
    ],
    "orders": [
        ("order_id", "opt_string"),
        ("customer_id", "opt_string"),
        ("order_date", "date_union"),
        ("total_amount", "float"),
    ],
    "payments": [
        ("payment_id", "opt_string"),
        ("order_id", "opt_string"),
        ("payment_date", "date_union"),
        ("amount", "opt_float"),
        ("payment_method", "opt_string"),
    ],
}

ENTITIES = ["customers", "products", "orders", "payments"]

# Topic of each entity, and the entity of each topic.
TOPIC_OF = {e: f"{e}_topic" for e in ENTITIES}
ENTITY_OF_TOPIC = {t: e for e, t in TOPIC_OF.items()}

# Key column of each entity: its first field.
ID_COLUMN = {e: ENTITY_FIELDS[e][0][0] for e in ENTITIES}

DATE_UNION = T.StructType(
    [T.StructField("member0", T.StringType(), True), T.StructField("member1", T.DateType(), True)]
)

_SPARK_TYPE = {
    "string": T.StringType(),
    "opt_string": T.StringType(),
    "date_union": DATE_UNION,
    "float": T.FloatType(),
    "opt_float": T.FloatType(),
    "double": T.DoubleType(),
    "opt_double": T.DoubleType(),
}


def record_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """Spark schema of decoded records with these fields, in wire order."""
    return T.StructType([T.StructField(n, _SPARK_TYPE[k], True) for n, k in fields])


def staged_schema(entity: str) -> T.StructType:
    """Spark schema of an entity's staged (decoded) records, in wire order."""
    return record_schema(ENTITY_FIELDS[entity])


def staged_columns(entity: str) -> list[str]:
    return [n for n, _ in ENTITY_FIELDS[entity]]


# Columns of the message envelope (the Kafka source's columns).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Landed CSV columns of each entity, in file order (payments end in method, amount).
CSV_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType(
        [T.StructField(c, T.StringType(), True) for c in ["customer_id", "name", "email", "phone", "address", "signup_date"]]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.StringType(), True),
            T.StructField("name", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("price", T.DoubleType(), True),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("order_id", T.StringType(), True),
            T.StructField("customer_id", T.StringType(), True),
            T.StructField("order_date", T.StringType(), True),
            T.StructField("total_amount", T.DoubleType(), True),
        ]
    ),
    "payments": T.StructType(
        [
            T.StructField("payment_id", T.StringType(), True),
            T.StructField("order_id", T.StringType(), True),
            T.StructField("payment_date", T.StringType(), True),
            T.StructField("payment_method", T.StringType(), True),
            T.StructField("amount", T.DoubleType(), True),
        ]
    ),
}
