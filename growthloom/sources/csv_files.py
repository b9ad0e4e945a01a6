"""Lossless readers and writers for UTF-8 CSV files (RFC 4180) with a header row.

Empty strings and nulls remain distinct. Files are split across tasks unless a value contains a line break,
in which case each file must be read from the start by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.sql import literal, quoted
from growthloom.settings import CSV_LINE_BREAKS_SETTING, INDEX_AS_KEY_SETTING
from growthloom.sources.folders import create_overwrite_writer, get_total_bytes
from growthloom.sources.schemas import SAVED_INDEX, Table, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is set to another string. This sentinel consists of
# Unicode noncharacters and is never written: an unquoted empty field is still read as null.
_NULL_SENTINEL = chr(0xFFFF) * 3

_MIN_SPLIT_BYTES = 2**20


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read CSV files containing exactly ``columns``, failing on a header or data type mismatch."""
    options = build_read_options(columns, _needs_multiline(spark, path, columns))
    return spark.read.schema(to_ddl(columns)).options(**options).csv(path)


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the declared columns of ``table`` from CSV files in any column order.

    Notebooks export integers as ``3.0`` when a column has missing values, and 0/1 labels as ``True``; columns
    declared as ``int`` accept both formats.
    """
    headers = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    column_mapping = table.match(
        headers, table.name in spark.conf.get(INDEX_AS_KEY_SETTING, "").split(",")
    )
    column_types = {
        header: table.type_of(column_mapping.get(header)) for header in headers
    }
    int_headers = [
        header for header, data_type in column_types.items() if data_type == "int"
    ]
    schema = to_ddl({**column_types, **dict.fromkeys(int_headers, "string")})
    options = build_read_options(
        column_types, _needs_multiline(spark, path, column_types)
    )
    reader = spark.read.schema(schema).options(**options)
    return reader.csv(path).selectExpr(
        *(
            f"{_parse_integer_sql(header) if header in int_headers else quoted(header)} AS {quoted(name)}"
            for header, name in column_mapping.items()
        )
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV, overwriting any previous output and optionally partitioning by ``partition_by``."""
    writer = create_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.partitionBy(*partition_by).csv(path)


def write_indexed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as pandas-style CSV, with unique row IDs in an unnamed leading index column."""
    indexed_df = df.select(F.monotonically_increasing_id().alias(""), "*")
    create_overwrite_writer(indexed_df, path).options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_indexed_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read pandas-style CSV, dropping the index column and converting NaN and empty strings to null."""
    na_values = {"string": "''", "double": "double('NaN')"}
    select_exprs = [
        (
            f"nullif({quoted(name)}, {na_values[data_type]}) AS {quoted(name)}"
            if data_type in na_values
            else quoted(name)
        )
        for name, data_type in columns.items()
    ]
    return read_csv(spark, path, {SAVED_INDEX: "bigint", **columns}).selectExpr(
        *select_exprs
    )


def build_read_options(
    columns: Mapping[str, str], multiline: bool = True
) -> dict[str, object]:
    """Build CSV reader options for ``columns``. Spark validates the header unless the first column is unnamed."""
    return {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "nullValue": _NULL_SENTINEL,
        "multiLine": multiline and "string" in columns.values(),
        "enforceSchema": SAVED_INDEX in columns,
    }


def _needs_multiline(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> bool:
    """Return whether to read in multiline mode, using the session setting if present.

    Otherwise, small inputs default to multiline and larger ones are scanned in parallel for lines with an odd
    number of quotes, which indicate an embedded line break.
    """
    if "string" not in columns.values():
        return False
    if configured_value := spark.conf.get(CSV_LINE_BREAKS_SETTING, None):
        return configured_value != "false"
    if get_total_bytes(spark, path) < _MIN_SPLIT_BYTES:
        return True
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def _parse_integer_sql(header: str) -> str:
    column = quoted(header)
    parse_exprs = (
        f"try_cast({column} AS int)",
        f"try_cast(regexp_replace({column}, '[.]0*$', '') AS int)",
        f"CASE lower({column}) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END",
        f"raise_error(concat({literal(f'{header} is not a whole number: ')}, {column}))",
    )
    return f"IF({column} IS NULL, NULL, coalesce({', '.join(parse_exprs)}))"
