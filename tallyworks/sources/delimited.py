"""Read and write CSV files, with or without a header, and parse delimited string columns."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.arrays import evaluate_once

# Maps header names to the column names a job uses.
ColumnMap = Mapping[str, str]

# RFC 4180: embedded quotes are doubled, and backslashes and surrounding whitespace are literal.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# ISO 8601 with microsecond precision; Spark's default for text formats truncates to milliseconds.
EXACT_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Candidate types for schema inference, narrowest first, with their regex patterns. Numbers with leading
# zeros are treated as codes and remain strings.
INFERRED_TYPES = {
    "bigint": r"[+-]?(0|[1-9][0-9]*)",
    "double": r"[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Inf(inity)?",
    "boolean": r"(?i)true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+",
}
WIDER_TYPES = {"bigint": "double", "date": "timestamp_ntz"}


def read_csv_text(
    spark: SparkSession, path: str, *, sep: str = ",", line_breaks: bool = False
) -> DataFrame:
    """Read CSV with a header into string columns; empty values become null.

    Set `line_breaks` if quoted fields may span multiple lines. Such files are not splittable, so Spark reads
    each in a single task, and large multiline inputs should be spread across many files.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path, sep=sep, header=True, multiLine=line_breaks
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    columns: ColumnMap | None = None,
    optional: Collection[str] = (),
    sep: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV with a header into typed columns, renaming those listed in `columns`.

    An explicit `schema` selects columns by name after renaming, and values that fail to cast become null. Only
    `optional` columns may be missing, in which case they are omitted. Without a schema, types are inferred at the
    cost of an extra pass. Repeated header rows, such as those in concatenated files, are dropped and do not
    affect inference.
    """
    df = drop_repeated_headers(
        read_csv_text(spark, path, sep=sep, line_breaks=line_breaks)
    )
    df = df.toDF(*[(columns or {}).get(name, name) for name in df.columns])
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else infer_types(df)
    )
    missing = [name for name in types if name.lower() not in map(str.lower, df.columns)]
    if missing_required := [name for name in missing if name not in optional]:
        raise ValueError(
            f"{path} has no column {', '.join(missing_required)}; map one of {', '.join(df.columns)} to it"
        )
    return df.select(
        [
            _quoted_col(name).try_cast(dtype).alias(name)
            for name, dtype in types.items()
            if name not in missing
        ]
    )


def read_headerless(
    spark: SparkSession, path: str, schema: str, *, sep: str = ","
) -> DataFrame:
    """Read a delimited file with no header or quoting, applying `schema` to the leading fields by position."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="")


def write_csv(df: DataFrame, path: str, *, sep: str = ",", header: bool = True) -> None:
    """Write a new directory of CSV files that round-trip through this module's readers."""
    df.write.options(**CSV_DIALECT, **EXACT_TIME_FORMATS).csv(
        path, sep=sep, header=header
    )


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Drop rows in which every value equals its column name."""
    return df.filter(
        ~reduce(and_, [_quoted_col(name).eqNullSafe(name) for name in df.columns])
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type compatible with all values of each string column, in a single aggregation."""
    type_bits = {dtype: 1 << position for position, dtype in enumerate(INFERRED_TYPES)}

    def build_type_mask(value: Column) -> Column:
        mask = F.when(value.isNull(), None)
        for dtype, pattern in INFERRED_TYPES.items():
            matches_type = (
                value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(dtype).isNotNull()
            )
            mask = mask.when(
                matches_type,
                type_bits[dtype] | type_bits[WIDER_TYPES.get(dtype, dtype)],
            )
        return mask.otherwise(0)

    column_masks = df.agg(
        *[F.bit_and(build_type_mask(_quoted_col(name))) for name in df.columns]
    ).first()
    return {
        name: next(
            (dtype for dtype, bit in type_bits.items() if bit & (mask or 0)), "string"
        )
        for name, mask in zip(df.columns, column_masks, strict=True)
    }


def split_fields(
    lines: DataFrame, names: Sequence[str], sep: str, *, column: str = "line_text"
) -> DataFrame:
    """Split unquoted lines on `sep` and add the fields as string columns; empty fields become null.

    `is_complete` flags lines with exactly the expected number of fields. No lines are dropped, so the
    caller can quarantine malformed ones.
    """
    fields = F.col("_fields")
    return (
        lines.withColumn("_fields", evaluate_once(F.split(column, _escape_regex(sep))))
        .withColumns(
            {
                name: F.nullif(F.get(fields, index), F.lit(""))
                for index, name in enumerate(names)
            }
        )
        .withColumn("is_complete", F.size(fields) == len(names))
        .drop("_fields")
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, since header names may contain dots or spaces."""
    return F.col("`{}`".format(name.replace("`", "``")))
