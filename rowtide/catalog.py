"""Declared source schemas and keys of the captured shop tables.

A change message carries its own embedded schema, but the declaration
below governs decoding: field names are case-sensitive, absent fields
read as null, extra fields are ignored, and a value that does not fit
its declared type makes the whole message invalid.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared columns of each captured table, in declaration order.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "products_on_hand": [("quantity", "INT"), ("product_id", "INT")],
    "customers": [
        ("id", "INT"),
        ("first_name", "STRING"),
        ("last_name", "STRING"),
        ("email", "STRING"),
    ],
    "orders": [
        ("order_number", "BIGINT"),
        ("purchaser", "INT"),
        ("quantity", "BIGINT"),
        ("product_id", "BIGINT"),
    ],
    "products": [
        ("id", "INT"),
        ("name", "STRING"),
        ("description", "STRING"),
        ("weight", "DOUBLE"),
    ],
}

# Primary key column of each table, as found in the record key's payload.
PRIMARY_KEYS: dict[str, str] = {
    "products_on_hand": "product_id",
    "customers": "id",
    "orders": "order_number",
    "products": "id",
}

TABLES: tuple[str, ...] = tuple(DECLARED_COLUMNS)

_SPARK_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}

# How a source is declared: the name of a captured table above, a StructType, or (name, type) pairs.
Source = str | T.StructType | list[tuple[str, str]]


def spark_type(declared: str) -> T.DataType:
    """Spark type for a declared column type name."""
    name = declared.upper().replace(" ", "")
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SPARK_TYPES[name]


def declared_fields(source: Source) -> list[tuple[str, str]]:
    """(name, type name) pairs of a declared source."""
    if isinstance(source, str):
        return DECLARED_COLUMNS[source]
    if isinstance(source, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in source.fields]
    return list(source)


def row_schema(source: Source, columns: list[str] | None = None) -> T.StructType:
    """Struct type of one row image of ``source``, optionally restricted to ``columns``."""
    fields = declared_fields(source)
    if columns is not None:
        by_name = dict(fields)
        fields = [(c, by_name[c]) for c in columns]
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


def column_names(source: Source) -> list[str]:
    return [n for n, _ in declared_fields(source)]


# Kafka record columns, as Spark's Kafka source and the stored topics give them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

POSITION = ["topic", "partition", "offset"]
