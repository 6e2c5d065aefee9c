"""Strict parsing of strings into numbers, dates, timestamps and JSON values.

Spark's casts are lenient: they trim whitespace, accept `1e3`, and parse `2007` as a date. These functions accept only
the documented format, return null for anything else, never raise, and don't depend on the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.arrays import let

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def to_whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse up to `max_digits` ASCII digits as a bigint."""
    return _cast_if_matches(text, f"[0-9]{{1,{max_digits}}}", "bigint")


def to_signed_int(text: Column) -> Column:
    """Parse an optional minus sign and up to nine digits as an int."""
    return _cast_if_matches(text, "-?[0-9]{1,9}", "int")


def to_measure(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return _cast_if_matches(text, r"[0-9]+(\.[0-9]+)?", "double")


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def to_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss[.SSSSSS]` or `yyyy-MM-dd` (midnight) string as a `timestamp_ntz`."""
    return _cast_if_matches(text, f"{DATE_PATTERN}( {TIME_PATTERN})?", "timestamp_ntz")


def epoch_to_time(seconds: Column) -> Column:
    """Convert epoch seconds to a `timestamp_ntz` in UTC; return null outside the years 1 to 9999."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    days = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    timestamp = epoch + F.make_dt_interval(
        days, secs=F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    )
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), timestamp)


def parse_json_record(text: Column, fields_ddl: str) -> Column:
    """Parse a single JSON object as a struct defined by `fields_ddl`; return null for any other input.

    A field that is missing or has the wrong type becomes null without affecting the other fields.
    """
    return _parse_json_object(
        text,
        f"struct<{fields_ddl}, _end string>",
        lambda record: record.dropFields("_end"),
    )


def to_json_map(text: Column) -> Column:
    """Parse a single JSON object as a `map<string, string>`; return null for any other input."""
    return _parse_json_object(text, "map<string, string>", lambda entries: entries)


def _parse_json_object(
    text: Column, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse `text` as exactly one JSON object and apply `postprocess` to the result.

    `from_json` ignores anything after the first value and returns a struct of nulls for both malformed input and `{}`.
    To detect these cases, the text is wrapped in a JSON array with a sentinel as its second element. The sentinel is
    parsed at that index only if the text is one complete value, and it contains the text's hash so the input cannot
    forge it. An invalid escape only nulls its own field and leaves the sentinel intact, so the keys must parse too.
    """
    sentinel = F.hash(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (F.get(parsed, 1)["_end"] == sentinel) & F.json_object_keys(
            text
        ).isNotNull()
        return F.when(is_valid, postprocess(F.get(parsed, 0)))

    return let(
        F.from_json(wrapped_json, f"array<{data_type}>", STRICT_JSON_OPTIONS),
        extract_if_valid,
    )
