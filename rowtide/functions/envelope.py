"""Column expressions that parse, validate and decode change messages.

A change message value is UTF-8 JSON ``{"schema": ..., "payload": {"before",
"after", "source", "op", "ts_ms", ...}}``. The value is parsed once with
``from_json`` into a small envelope struct whose images are VARIANTs, so
the bulky embedded schema is skipped and every check below runs on a
small image value with built-in JVM expressions.

Validity, in the order reasons are reported:

* ``malformed``: the value is not JSON, or it has no ``payload`` object;
* ``unknown_op``: ``payload.op`` is not one of ``r``, ``c``, ``u``, ``d``;
* ``missing_image``: ``r``/``c`` without ``after``, ``u`` without both
  images, ``d`` without ``before``;
* ``wrong_type``: a declared field present in an image does not fit its
  declared type. INT and BIGINT need an integer literal in range (no
  fraction, no exponent, not a string), STRING a string, DOUBLE any
  number, BOOLEAN true or false, DATE a count of days and TIMESTAMP of
  milliseconds since 1970 that lie in years 1 to 9999, DECIMAL the base64
  text of an unscaled integer in range; JSON null always fits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import PRIMARY_KEYS, Source, declared_fields, row_schema, spark_type
from rowtide.functions.logical import base64_decimal, days_to_date

OPS = ("r", "c", "u", "d")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# 0001-01-01 and 9999-12-31 in days since 1970-01-01.
DAY_MIN, DAY_MAX = -719_162, 2_932_896
DAY_MS = 86_400_000

REASONS = ("malformed", "unknown_op", "missing_image", "wrong_type")

# JSON as the standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Envelope of a wrapped change message. Only JSON syntax errors can fail it:
# op is text and everything else a VARIANT, so no field can mismatch its type.
WRAPPED = "payload struct<op string, before variant, after variant, source variant>"
# How ``plain_change`` reads fields of a declared type.
PLAIN_FIELDS = {"INT": "int", "BIGINT": "bigint", "STRING": "variant", "DOUBLE": "variant"}
# Envelope of a bare result message {before, after, op}.
BARE = "op string, before variant, after variant"


def _seal(text: Column) -> Column:
    return F.xxhash64(text)


def envelope(value: Column, bare: bool = False) -> Column:
    """A message value parsed as the only member of a list, followed by a list with the value's seal.

    Text after the value's end would break the lists or add to them; see ``sealed_value``.
    """
    text = value.cast("string")
    return F.from_json(F.concat(F.lit("[["), text, F.lit('],[{"seal":'), _seal(text).cast("string"), F.lit("}]]")),
                       f"array<array<struct<{BARE if bare else WRAPPED}, seal bigint>>>", {"mode": "PERMISSIVE", **STRICT_JSON})


def sealed_value(parsed: Column, value: Column) -> Column:
    """The envelope struct in a parsed value; null unless the value is one JSON object and nothing else."""
    first = F.get(parsed, F.lit(0))
    seal = F.get(F.get(parsed, F.lit(1)), F.lit(0))["seal"]
    whole = (F.size(parsed) == 2) & (F.size(first) == 1) & (seal == _seal(value.cast("string")))
    return F.when(whole, F.get(first, F.lit(0)))


def parse_once(df, value: str = "value", bare: bool = False, name: str = "_v", needed: Column | None = None):
    """Add the envelope of ``value`` as column ``name`` (null if malformed), parsed exactly once per row.

    The envelope is produced by one-row generators. Filters on columns derived
    from it cannot be pushed below a generator's output, so the optimizer never
    copies the parse, or the check of its seal, into a pushed-down predicate.
    Values of rows that are not ``needed`` are not parsed (null).
    """
    whole = envelope(F.col(value), bare)
    if needed is not None:
        # few rows, so one step for all of them costs less than two
        return df.select("*", once(**{name: F.when(needed, _let(whole, lambda parsed: sealed_value(parsed, F.col(value))))}))
    parsed = df.select("*", once(_parsed=whole))
    return parsed.select(*[F.col(c) for c in df.columns], once(**{name: sealed_value(F.col("_parsed"), F.col(value))}))


def readable_at_once(source: Source) -> bool:
    """Whether ``plain_change`` can read the images of a declared source."""
    return all(t.upper().strip() in PLAIN_FIELDS for _, t in declared_fields(source))


def without_schema(value: Column, opening: Column) -> Column:
    """A message value without its embedded schema, where it begins with ``opening``; any other value as it is.

    ``opening`` is text that ``schema_opening`` gave, so the rest is valid exactly if the whole value is.
    """
    return F.when(F.startswith(value, opening), F.concat(F.lit(b"{"), F.substring(value, F.length(opening) + 1, F.length(value)))) \
            .otherwise(value)


def schema_opening(value: bytes) -> bytes | None:
    """What stands before the payload of a wrapped message, with the comma; None unless it is valid JSON up to there."""
    schema, payload, _ = value.partition(b',"payload":')
    try:
        if payload and schema.startswith(b'{"schema":'):
            json.loads((schema + payload + b"null}").decode(), parse_constant=_no_number)
            return schema + b","
    except (ValueError, RecursionError):
        pass
    return None


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def plain_message(value: Column, source: Source, timed: bool = True) -> Column:
    """A value read straight into typed columns, for ``valid_payload``; null unless it begins and ends like an object.

    A seal goes before the last brace. It is a field of the value only if nothing follows the value's end.
    Without ``timed`` the time of the change is not read.
    """
    image = f"struct<{', '.join(f'{_quoted(n)}: {PLAIN_FIELDS[t.upper().strip()]}' for n, t in declared_fields(source))}>"
    payload = f"struct<op string, before {image}, after {image}{', source struct<ts_ms bigint>' * timed}>"
    sealed = F.concat(F.substring(value, F.lit(1), F.length(value) - 1), F.lit(b',"seal":'), F.xxhash64(value).cast("string").cast("binary"), F.lit(b"}"))
    return F.when(F.startswith(value, F.lit(b"{")) & F.endswith(value, F.lit(b"}")),
                  F.from_json(sealed.cast("string"), f"payload {payload}, seal bigint, _misfit string",
                              {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit", **STRICT_JSON}))


def valid_payload(message: Column, value: Column, source: Source) -> Column:
    """Payload of a ``plain_message``; null unless the value is one JSON object whose fields fit and a valid change."""
    p = message["payload"]
    op, before, after = p["op"], p["before"], p["after"]
    ok = F.when(op == "u", before.isNotNull() & after.isNotNull()).when(op == "d", before.isNotNull()) \
          .when(op.isin("r", "c"), after.isNotNull())
    ok = message["_misfit"].isNull() & (message["seal"] == F.xxhash64(value)) & ok
    for name, declared in declared_fields(source):
        kind = declared.upper().strip()
        if PLAIN_FIELDS[kind] == "variant":
            for field in (before[name], after[name]):
                ok = ok & (field.isNull() | _kind(field).rlike(f"^(?:VOID|{KINDS[kind]})$"))
    return F.when(ok, p)


def plain_change(value: Column, source: Source) -> Column:
    """Payload of a valid change whose fields have their declared types as they stand; null for any other value.

    Such a value, nearly every message of a log, is read straight into typed columns. The others need the
    envelope, which tells what is wrong with them. Strings and DOUBLEs stay VARIANTs, as the parser would turn anything
    into text and some text into numbers.
    ``read_plain`` gives the same as a column of a table, in less time.
    """
    return _let(plain_message(value, source), lambda m: valid_payload(m, value, source))


def read_plain(df: DataFrame, value: str, source: Source, name: str, timed: bool = True) -> DataFrame:
    """Add the ``plain_change`` of column ``value`` as column ``name``, step by step so that each step is compiled."""
    for step in (plain_message(F.col(value), source, timed), valid_payload(F.col(name), F.col(value), source)):
        df = df.select(*[c for c in df.columns if c != name], once(**{name: step}))
    return df


def plain_image(p: Column, which: str, source: Source, columns: list[str] | None = None) -> Column:
    """Typed struct of an image of a ``plain_change``; null when the image is absent."""
    image, declared = p[which], dict(declared_fields(source))
    values = [(F.try_variant_get(image[f.name], "$", f.dataType.simpleString())
               if PLAIN_FIELDS[declared[f.name].upper().strip()] == "variant" else image[f.name]).alias(f.name)
              for f in row_schema(source, columns).fields]
    return F.when(image.isNotNull(), F.struct(*values))


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn`` of a value that is computed once, however often ``fn`` uses it."""
    return F.get(F.transform(F.array(value), fn), F.lit(0))


def once(**columns: Column) -> Column:
    """Columns from a one-row generator: computed once for each row, never again in a filter on them."""
    return F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))


def _part(e: Column, name: str, bare: bool) -> Column:
    return e[name] if bare else e["payload"][name]


def _kind(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<...>``, ``BIGINT``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def _present(v: Column) -> Column:
    """An image counts as present when it exists and is not JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def _time(millis: Column) -> Column:
    """Timestamp of milliseconds since 1970; null outside years 1 to 9999."""
    return F.when(millis.between(DAY_MIN * DAY_MS, (DAY_MAX + 1) * DAY_MS - 1), F.timestamp_millis(millis))


# Kinds of variant value, as ``schema_of_variant`` names them, that fit a declared type.
KINDS = {"INT": "BIGINT", "BIGINT": "BIGINT", "STRING": "STRING", "DOUBLE": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)",
         "BOOLEAN": "BOOLEAN", "DATE": "BIGINT", "TIMESTAMP": "BIGINT", "DECIMAL": "STRING"}
# Declared types whose value a cast of the variant gives.
PLAIN = (T.IntegerType, T.LongType, T.StringType, T.DoubleType, T.BooleanType)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fields(image: Column, types: dict[str, str]) -> Column:
    """Fields of an image as a struct, read in one pass; null unless the image is an object. A field that cannot be cast is null."""
    return F.try_variant_get(image, "$", f"struct<{', '.join(f'{_quoted(n)}: {t}' for n, t in types.items())}>")


def _kinds_fit(image: Column, fields: list[tuple[str, str]]) -> Column:
    """Whether every declared field is absent, null or of a kind that fits; null unless the image is an object.

    One pattern over the kinds of all fields keeps the compiled code small, whatever the number of fields.
    """
    kinds = F.schema_of_variant(F.to_variant_object(_fields(image, {n: "variant" for n, _ in fields})))
    members = [f"(?:{re.escape(n)}|{re.escape(_quoted(n))}): (?:VOID|{KINDS[t.upper().split('(')[0].strip()]})"
               for n, t in sorted(fields)]
    return kinds.rlike(f"^OBJECT<{', '.join(members)}>$")


def _range_fits(image: Column, name: str, declared: str) -> Column | None:
    """Whether a field of the right kind has a value in its type's range; None where every value has."""
    kind = spark_type(declared)
    number = F.try_variant_get(image, f"$.{name}", "bigint")
    if isinstance(kind, T.IntegerType):
        return F.coalesce(number.between(INT_MIN, INT_MAX), F.lit(True))
    if isinstance(kind, T.DateType):
        return F.coalesce(number.between(DAY_MIN, DAY_MAX), F.lit(True))
    if isinstance(kind, T.TimestampType):
        return number.isNull() | _time(number).isNotNull()
    if isinstance(kind, T.DecimalType):
        return F.try_variant_get(image, f"$.{name}", "string").isNull() | _value(image, name, kind).isNotNull()
    return None


def _value(image: Column, name: str, kind: T.DataType) -> Column:
    """Typed value of a declared field from its form on the wire; null where absent or unfit."""
    path = f"$.{name}"
    if isinstance(kind, T.DateType):
        return days_to_date(F.try_variant_get(image, path, "int"))
    if isinstance(kind, T.TimestampType):
        return _time(F.try_variant_get(image, path, "bigint"))
    if isinstance(kind, T.DecimalType):
        return base64_decimal(F.try_variant_get(image, path, "string"), kind.precision, kind.scale)
    return F.try_variant_get(image, path, kind.simpleString())


def _image_fits(image: Column, source: Source) -> Column:
    fields = declared_fields(source)
    ok = F.coalesce(_kinds_fit(image, fields), F.lit(False))
    for in_range in [_range_fits(image, n, t) for n, t in fields]:
        ok = ok if in_range is None else ok & in_range
    return ~_present(image) | ok


def malformed(e: Column, bare: bool = False) -> Column:
    bad = e.isNull()
    return bad if bare else bad | e["payload"].isNull()


def images_fit(e: Column, table: Source, bare: bool = False) -> Column:
    """Whether both images, where present, hold what ``table`` declares."""
    return _image_fits(_part(e, "before", bare), table) & _image_fits(_part(e, "after", bare), table)


def reject_reason(e: Column, table: Source, bare: bool = False, ops=OPS) -> Column:
    """First failing validity check of an envelope of ``table``; null when valid."""
    return reason_of(e, images_fit(e, table, bare), bare, ops)


def reason_of(e: Column, fits: Column, bare: bool = False, ops=OPS) -> Column:
    """First failing validity check of an envelope, given whether its images fit their table; null when valid."""
    op = _part(e, "op", bare)
    before, after = _part(e, "before", bare), _part(e, "after", bare)
    has_before, has_after = _present(before), _present(after)
    image_missing = (
        (op.isin("r", "c") & ~has_after)
        | ((op == "u") & ~(has_before & has_after))
        | ((op == "d") & ~has_before)
    )
    return (
        F.when(malformed(e, bare), F.lit("malformed"))
        .when(op.isNull() | ~op.isin(*ops), F.lit("unknown_op"))
        .when(image_missing, F.lit("missing_image"))
        .when(~fits, F.lit("wrong_type"))
    )


def typed_image(e: Column, which: str, table: Source, columns: list[str] | None = None,
                bare: bool = False) -> Column:
    """Typed struct of the ``before`` or ``after`` image; null when the image is absent."""
    image = _part(e, which, bare)
    fields = row_schema(table, columns).fields
    if all(isinstance(f.dataType, PLAIN) for f in fields):
        return _fields(image, {f.name: f.dataType.simpleString() for f in fields})
    return F.when(_present(image) & _is_object(image), F.struct(*[_value(image, f.name, f.dataType).alias(f.name) for f in fields]))


def image_json(e: Column, which: str, table: str) -> Column:
    """The image as a JSON object of exactly the declared columns, nulls written out."""
    return F.to_json(typed_image(e, which, table), {"ignoreNullFields": "false"})


def image_field_names(e: Column, which: str) -> Column:
    """Field names of an image (sorted, as a VARIANT keeps them); null when absent."""
    image = e["payload"][which]
    return F.when(_present(image) & _is_object(image), F.json_object_keys(F.to_json(image)))


def op_of(e: Column, bare: bool = False) -> Column:
    return _part(e, "op", bare)


def plain_change_time(p: Column) -> Column:
    """Source-database change time of a ``plain_change``."""
    return _time(p["source"]["ts_ms"])


def change_time(e: Column) -> Column:
    """Source-database change time ``payload.source.ts_ms`` as a timestamp."""
    return _time(F.try_variant_get(e["payload"]["source"], "$.ts_ms", "bigint"))


def key_pk(table: str, key: str | Column = "key") -> Column:
    """Primary-key value from the record key ``{"schema":..., "payload": {<pk>: n}}``; null where it is no whole number, and for a table without a known key."""
    if table not in PRIMARY_KEYS:
        return F.lit(None).cast("bigint")
    k = F.col(key) if isinstance(key, str) else key
    return F.get_json_object(k.cast("string"), f"$.payload.{PRIMARY_KEYS[table]}").try_cast("bigint")
