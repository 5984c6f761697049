"""Decoding weather messages: one CSV line of 16 positional fields per message.

Works on batch and streaming DataFrames alike.  The line is split by Spark's
CSV parser (``from_csv``) into text fields; types are then applied by our own
rules, so a field that is not a decimal numeral or a timestamp becomes null
while the other fields of the message survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions import DECIMAL_NUMERAL

# The 16 fields of a message, in position order, with their types.
OBSERVATION_FIELDS = [
    ("weather_dt_iso", "timestamp"),
    ("weather_city_name", "string"),
    ("weather_temp", "double"),
    ("weather_temp_min", "double"),
    ("weather_temp_max", "double"),
    ("weather_pressure", "double"),
    ("weather_humidity", "double"),
    ("weather_wind_speed", "double"),
    ("weather_wind_deg", "double"),
    ("weather_rain_1h", "double"),
    ("weather_rain_3h", "double"),
    ("weather_clouds_all", "double"),
    ("weather_id", "double"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("weather_icon", "string"),
]

# A message timestamp: date, time, optional fraction, optional zone offset.
MESSAGE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?\z"

# The parser fills the last column for lines that don't hold exactly as many fields as the schema.
_TEXT_SCHEMA = ", ".join(f"f{i} STRING" for i in range(len(OBSERVATION_FIELDS))) + ", wrong_count STRING"
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "columnNameOfCorruptRecord": "wrong_count",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def message_text(value: Column) -> Column:
    """The message payload as UTF-8 text."""
    return value.cast("string")


def split_fields(text: Column) -> Column:
    """The first 16 CSV fields of ``text`` as a struct ``f0..f15`` of strings (empty -> null), and ``wrong_count``."""
    return F.from_csv(text, _TEXT_SCHEMA, _CSV_OPTIONS)


def typed_field(raw: Column, kind: str) -> Column:
    """Apply a field's type: numerals to doubles, times to timestamps, text unchanged."""
    if kind == "double":
        return F.when(raw.rlike(DECIMAL_NUMERAL), raw.cast("double"))
    if kind == "timestamp":
        # A time without an offset is UTC, whatever the session's time zone.
        zoned = F.when(raw.rlike(r"([+-][0-9]{2}:[0-9]{2}|Z)\z"), raw).otherwise(F.concat(raw, F.lit("+00:00")))
        return F.when(raw.rlike(MESSAGE_TIME), zoned.try_cast("timestamp"))
    return raw


def bad_field(raw: Column, kind: str) -> Column:
    """True where a non-empty field fails its type."""
    if kind == "string":
        return F.lit(False)
    return raw.isNotNull() & typed_field(raw, kind).isNull()


def decode_observations(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode message payloads into the 16 typed observation columns.

    Missing trailing fields are null and fields past the 16th are ignored; an
    empty line decodes to all nulls.  ``keep`` names message columns (such as
    ``timestamp``, ``partition`` or ``offset``) to carry along; all other topic
    metadata is dropped.
    """
    parsed = messages.select(*[F.col(k) for k in keep], split_fields(message_text(F.col(value))).alias("_f"))
    cols = [typed_field(F.col(f"_f.f{i}"), kind).alias(name) for i, (name, kind) in enumerate(OBSERVATION_FIELDS)]
    return parsed.select(*[F.col(k) for k in keep], *cols)


def error_reason(text: Column, fields: Column) -> Column:
    """Why a message of ``text`` with the ``fields`` of :func:`split_fields` doesn't decode cleanly; null if it does."""
    bad = F.lit(False)
    for i, (_, kind) in enumerate(OBSERVATION_FIELDS):
        bad = bad | F.coalesce(bad_field(fields[f"f{i}"], kind), F.lit(False))
    # The parser takes an empty line for a whole record of nulls.
    miscounted = fields["wrong_count"].isNotNull() | (text == "")
    return F.when(miscounted, F.lit("field_count")).when(bad, F.lit("bad_value"))


def message_decode_errors(messages: DataFrame) -> DataFrame:
    """Messages that do not decode cleanly, with the reason.

    ``field_count`` when the line does not hold exactly 16 fields (an empty line
    holds one), else ``bad_value`` when a non-empty numeric or time field does
    not read as its type.
    """
    text = message_text(F.col("value"))
    parsed = messages.select("partition", "offset", text.alias("value"), split_fields(text).alias("_f"))
    reason = error_reason(F.col("value"), F.col("_f"))
    return parsed.select("partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
