"""CSV readers and writers. Quotes are escaped by doubling, and quoted values may contain anything, even newlines."""

import csv
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chatshelf.sources.text_lines import join_wrapped_lines, read_lines
from chatshelf.sources.versions import VersionedFolder

# Null markers written by spreadsheets and pandas.
NULL_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MALFORMED_COLUMN = "malformed_record"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvFormat:
    """A source's CSV format options. ``headers`` maps column names to header names where the two differ."""

    delimiter: str = ","
    encoding: str = "UTF-8"
    headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "The delimiter must be one character, and neither a quote nor a line break"
            )


DEFAULT_CSV_FORMAT = CsvFormat()


def write_csv(df: DataFrame, path: str, layout: CsvFormat = DEFAULT_CSV_FORMAT) -> None:
    """Write a DataFrame to a new folder of CSV files with headers, preserving values exactly."""
    renamed_df = df.withColumnsRenamed(dict(layout.headers))
    renamed_df.write.options(**_WRITE_OPTIONS).csv(
        path, sep=layout.delimiter, encoding=layout.encoding
    )


def publish_csv(df: DataFrame, path: str) -> str:
    """Publish a DataFrame as a new CSV version of a versioned folder and return the version's path."""
    with VersionedFolder(df.sparkSession, path).publish() as version:
        write_csv(df, version.path)
    return version.path


def read_csv_records(
    spark: SparkSession,
    path: str,
    schema: str,
    missing_texts: Iterable[str] = (),
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read CSV files with a schema, appending a ``malformed_record`` column with the text of each malformed record.

    Columns are matched by header name in any order, and a missing column raises ``ValueError``. All files must
    have the same header. Empty values and ``missing_texts`` become null, and blank lines are skipped.

    A record is malformed if it has a stray or unclosed quote, the wrong number of values, a value of the wrong
    type, or invalid UTF-8. Surrounding records are unaffected. Even a single file is read in parallel.
    """
    struct_type = StructType.fromDDL(schema)
    header = _read_header(spark, path, layout)
    required_headers = [layout.headers.get(name, name) for name in struct_type.names]
    if missing_headers := [name for name in required_headers if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_headers)}")

    delimiter = rf"\x{{{ord(layout.delimiter):x}}}"
    value_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{delimiter}]*+)'
    records_df = _assemble_records(
        read_lines(spark, path, layout.encoding), value_pattern, delimiter
    )
    line = F.col("line")

    def unquote_if_valid(raw_values: Column) -> Column:
        is_valid = (F.size(raw_values) == len(header)) & (
            F.array_join(raw_values, layout.delimiter) == line
        )
        return F.when(is_valid, F.transform(raw_values, _unquote))

    values = F.regexp_extract_all(
        F.concat(line, F.lit(layout.delimiter)),
        F.lit(rf"\G({value_pattern}){delimiter}"),
        1,
    )
    # Use a generator (explode) so that each record is split once rather than once per output column.
    split_df = records_df.select(
        "line",
        "is_first",
        F.explode_outer(F.transform(F.array(values), unquote_if_valid)).alias("values"),
    )

    file_header = F.col("values")
    error_message = F.concat(F.lit("A file has another header than the first: "), line)
    is_data = F.when(
        F.col("is_first"),
        F.assert_true(file_header == F.lit(header), error_message).isNotNull(),
    ).otherwise(True)

    columns = []
    is_malformed = F.col("values").isNull()
    for schema_field, name in zip(struct_type, required_headers, strict=True):
        text = F.col("values")[header.index(name)]
        text = F.when(~text.isin("", *missing_texts), text)
        columns.append(text.try_cast(schema_field.dataType).alias(schema_field.name))
        if schema_field.dataType != StringType():
            is_malformed |= (
                text.isNotNull() & text.try_cast(schema_field.dataType).isNull()
            )
    return split_df.where(is_data).select(
        *columns, F.when(is_malformed, F.make_valid_utf8(line)).alias(MALFORMED_COLUMN)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    missing_texts: Iterable[str] = (),
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Like :func:`read_csv_records`, but fail the job on a malformed record."""
    records_df = read_csv_records(spark, path, schema, missing_texts, layout)
    error_message = F.concat(F.lit("Malformed CSV record: "), MALFORMED_COLUMN)
    return records_df.where(
        F.assert_true(F.col(MALFORMED_COLUMN).isNull(), error_message).isNull()
    ).drop(MALFORMED_COLUMN)


def _assemble_records(lines_df: DataFrame, value: str, delimiter: str) -> DataFrame:
    """Reassemble multiline records and remove byte order marks, line endings and blank lines."""
    line = F.col("line")
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    open_quote_pattern = rf'(?:{value}{delimiter})*+"{_QUOTED_CONTENT_PATTERN}'
    is_start = has_odd_quotes & line.rlike(rf"\A{open_quote_pattern}\z")
    is_continuation = ~has_odd_quotes & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:"{delimiter}{open_quote_pattern})?\z'
    )
    is_end = has_odd_quotes & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{delimiter}{value})*+\r?\z'
    )
    records_df = join_wrapped_lines(
        lines_df, is_start, is_continuation, is_end, "\n"
    ).where(~line.isin("", "\r"))

    has_bom = F.col("is_first") & line.startswith("\N{BOM}")
    has_trailing_cr = line.endswith("\r")
    offset = has_bom.cast("int")
    trimmed = F.substring(
        line, offset + 1, F.length(line) - offset - has_trailing_cr.cast("int")
    )
    return records_df.withColumn(
        "line", F.when(has_bom | has_trailing_cr, trimmed).otherwise(line)
    )


def _unquote(value: Column) -> Column:
    unquoted = F.replace(
        F.substring(value, 2, F.length(value) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(value.startswith('"'), unquoted).otherwise(value)


def _read_header(spark: SparkSession, path: str, layout: CsvFormat) -> list[str]:
    """Read the column names from the first file's header."""
    first_row = (
        spark.read.text(path, lineSep="\n")
        .select(F.col("value").cast("binary"))
        .first()
    )
    # Ignore decoding errors: in UTF-16, one byte of the line feed may remain after splitting.
    line = bytes(first_row.value).decode(layout.encoding, "ignore") if first_row else ""
    return next(csv.reader([line.removeprefix("\N{BOM}")], delimiter=layout.delimiter))
