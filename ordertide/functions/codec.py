"""Wire formats of the two order feeds: JSON decoding, validation and encoding.

Decoding is strict about JSON types, the way a typed consumer is: integer
fields must be JSON integers (a quoted ``"1"`` or a ``1.0`` is refused), the
32-bit ``count`` of the sales feed must fit in 32 bits, and ``price`` must be
a finite JSON number. Field names are case-sensitive, unknown fields are
ignored and a JSON ``null`` counts as absent.

Everything is a native ``from_json``/``to_json`` expression, so it runs in the
JVM inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options: refuse what is not standard JSON (single quotes, bare NaN).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A marked string that holds a JSON number.
QUOTED_NUMBER = r"\A~-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

NOT_JSON = "not_json"
BAD_TYPE = "bad_type"
MISSING_FIELD = "missing_field"


@dataclass(frozen=True)
class MessageFormat:
    """A message schema: ``(json name, Spark type, column name)`` per field."""

    name: str
    fields: tuple[tuple[str, T.DataType, str], ...]
    required: tuple[str, ...]

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(j, t, True) for j, t, _ in self.fields] + [T.StructField("_corrupt_record", T.StringType(), True)]
        )


# Sales feed: count is a 32-bit int; userId, time and price are required.
SALES_FORMAT = MessageFormat(
    name="sales",
    fields=(
        ("userId", T.LongType(), "user_id"),
        ("itemId", T.LongType(), "item_id"),
        ("price", T.DoubleType(), "price"),
        ("count", T.IntegerType(), "qty"),
        ("time", T.LongType(), "event_ms"),
    ),
    required=("userId", "time", "price"),
)

# Item feed: count is 64-bit and the time field is timeStamp; itemId and count are required.
ITEM_FORMAT = MessageFormat(
    name="item",
    fields=(
        ("userId", T.LongType(), "user_id"),
        ("itemId", T.LongType(), "item_id"),
        ("price", T.DoubleType(), "price"),
        ("count", T.LongType(), "qty"),
        ("timeStamp", T.LongType(), "event_ms"),
    ),
    required=("itemId", "count"),
)

ORDER_COLUMNS = ["user_id", "item_id", "price", "qty", "event_ms"]


def parse(value: Column, fmt: MessageFormat) -> Column:
    """Typed struct of a message; ``_corrupt_record`` is set when any field has a wrong type."""
    return F.from_json(value, fmt.typed_schema, JSON_OPTIONS)


def _is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is one JSON object.

    A clean typed parse already proves it. Only when the typed parse flagged the
    record (wrong type or not JSON) is the message re-read against a schema of a
    single text field, which any JSON object satisfies; the CASE keeps that second
    parse off the common path.
    """
    single = single_json_value(value)
    text_ok = F.from_json(value, _TEXT_SCHEMA, JSON_OPTIONS)["_corrupt_record"].isNull()
    return F.when(parsed.isNull(), F.lit(False)).when(parsed["_corrupt_record"].isNull(), single).otherwise(text_ok & single)


def single_json_value(value: Column) -> Column:
    """True when ``value`` holds exactly one JSON value and nothing after it.

    The JSON parsers stop after the first complete value, so ``{..}{..}`` or
    ``{..} x`` would pass. Wrapped in brackets, the text must form an array of
    exactly one element; ``json_array_length`` only skips over the elements,
    which is cheaper than a second typed parse. Flat objects whose only
    closing brace is the last character (most messages) skip even that.
    """
    # Most messages end in a brace, and trimming them would cost about as much as parsing.
    trimmed_len = F.when(F.endswith(value, F.lit("}")), F.length(value)).otherwise(F.length(F.rtrim(value, F.lit(" \t\r\n"))))
    flat = F.instr(value, "}") == trimmed_len
    wrapped = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    return F.when(flat, F.lit(True)).otherwise(wrapped)


# One unused text field: any JSON object parses cleanly against it, anything else is flagged.
_TEXT_SCHEMA = T.StructType([T.StructField("_probe", T.StringType(), True), T.StructField("_corrupt_record", T.StringType(), True)])


def reject_reason(value: Column, parsed: Column, fmt: MessageFormat) -> Column:
    """First reason a message cannot be used, or null when it is accepted."""
    price = parsed["price"]
    non_finite_price = price.isNotNull() & (F.isnan(price) | (F.abs(price) == F.lit(float("inf"))))
    missing = None
    for name in fmt.required:
        cond = parsed[name].isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(value.isNull() | ~_is_json_object(value, parsed), F.lit(NOT_JSON))
        .when(parsed["_corrupt_record"].isNotNull() | non_finite_price, F.lit(BAD_TYPE))
        .when(missing, F.lit(MISSING_FIELD))
    )


def with_decoded(df, fmt: MessageFormat, value_col: str = "value"):
    """Add ``_msg`` (typed struct) and ``reason`` (null when accepted) to a message frame.

    The parse is produced by a one-element ``explode``. A filter on ``reason``
    cannot be pushed below a generator, so the optimizer does not inline the
    parse into the filter condition once per field reference; each message is
    parsed once.
    """
    parsed = df.select("*", F.explode(F.array(parse(F.col(value_col), fmt))).alias("_msg"))
    return parsed.withColumn("reason", reject_reason(F.col(value_col), F.col("_msg"), fmt))


def marked_fields(value: Column) -> Column:
    """All ``(key, value)`` texts of a JSON object in their order, repeated keys included.

    Every string, keys too, gets a ``~`` in front before parsing, which tells ``"16"`` from
    ``16``; numbers and nested values keep their spelling.
    """
    marked = F.regexp_replace(value, r'"((?:[^"\\]|\\.)*+)"', '"~$1"')
    return F.map_entries(F.from_json(marked, "map<string,string>", JSON_OPTIONS))


def mended(value: Column, fmt: MessageFormat) -> Column:
    """A JSON object with the fields of ``fmt`` alone; null if ``value`` is none.

    A field takes the key of its exact name or, without one, a key that differs only in letter
    case; of several the last counts. A string that is a JSON number and nothing else becomes
    the number. Everything else stays as it is.
    """
    fields = marked_fields(value)
    texts = []
    for name, _, _ in fmt.fields:
        exact = F.filter(fields, lambda entry: entry["key"] == f"~{name}")
        similar = F.filter(fields, lambda entry: F.lower(entry["key"]) == f"~{name.lower()}")
        found = F.get(F.reverse(F.when(F.size(exact) > 0, exact).otherwise(similar)), F.lit(0))["value"]
        plain = F.when(found.rlike(QUOTED_NUMBER), F.substr(found, F.lit(2))).when(found.startswith("~"), F.lit('"text"')).otherwise(found)
        texts.append(F.concat(F.lit(f'"{name}":'), plain))
    return F.when(single_json_value(value) & fields.isNotNull(), F.concat(F.lit("{"), F.concat_ws(",", *texts), F.lit("}")))


def order_fields(fmt: MessageFormat) -> list[Column]:
    """Typed order columns from the parsed struct, with 64-bit quantities."""
    cols = []
    for j, _, c in fmt.fields:
        expr = F.col("_msg")[j]
        if c == "qty":
            expr = expr.cast("long")
        cols.append(expr.alias(c))
    return cols


def encode(fields: list[tuple[str, Column]]) -> Column:
    """JSON object text with keys in the given order, nulls left out, no white space."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields]), {"ignoreNullFields": "true"})


def encode_sales(user_id: Column, item_id: Column, price: Column, qty: Column, event_ms: Column) -> Column:
    """Sales message: keys count, itemId, price, time, userId; count must fit in 32 bits."""
    return encode([("count", qty), ("itemId", item_id), ("price", price), ("time", event_ms), ("userId", user_id)])


def encode_item(user_id: Column, item_id: Column, price: Column, qty: Column, event_ms: Column) -> Column:
    """Item message: keys count, itemId, price, timeStamp, userId; count is 64-bit."""
    return encode([("count", qty), ("itemId", item_id), ("price", price), ("timeStamp", event_ms), ("userId", user_id)])
