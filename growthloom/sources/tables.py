"""Readers for the input tables, and a helper that builds small DataFrames from model parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthloom.functions.sql import quoted
from growthloom.settings import CSV_LINE_BREAKS_SETTING
from growthloom.sources.csv_files import read_csv_table, build_read_options
from growthloom.sources.folders import is_folder, get_total_bytes
from growthloom.sources.schemas import Table, to_ddl
from growthloom.sources.workspace import stage_as_parquet

CSV_BYTES_PER_PART = 256 * 2**20


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of the table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(table.columns)).parquet(table_path(data_dir, table))


def read_input(
    spark: SparkSession, path: str, table: Table, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a job's input as Parquet if the path ends in ``.parquet``, otherwise as CSV with a header.

    Columns are matched by name or alias, ignoring order and case, and cast to their declared types with no
    schema inference. Unknown columns are dropped. CSV is parsed only once: the selected ``columns`` are
    staged as Parquet in the checkpoint directory, and large inputs are repartitioned even if a single task
    had to read them.
    """
    if not path.rstrip("/").endswith(".parquet"):
        df = read_csv_table(spark, path, table).select(*columns)
        num_partitions = get_total_bytes(spark, path) // CSV_BYTES_PER_PART
        needs_repartition = (
            num_partitions > 1 and num_partitions > df.rdd.getNumPartitions()
        )
        return stage_as_parquet(
            df.repartition(num_partitions) if needs_repartition else df, table.name
        )
    raw_df = spark.read.parquet(path)
    return raw_df.selectExpr(
        *(
            f"CAST({quoted(header)} AS {table.type_of(name)}) AS {quoted(name)}"
            for header, name in table.match(raw_df.columns).items()
        )
    ).select(*columns)


def stream_input(
    spark: SparkSession,
    path: str,
    table: Table,
    csv: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a directory or a single file as a stream with the declared schema.

    Files are Parquet unless ``csv`` is set. CSV files must have a header and exactly the declared columns.
    """
    reader = spark.readStream.schema(to_ddl(table.columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    options = build_read_options(
        table.columns, spark.conf.get(CSV_LINE_BREAKS_SETTING, None) != "false"
    )
    reader = (
        reader.format("csv").options(**options) if csv else reader.format("parquet")
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only it.
    return reader.load(path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame as a local relation, which Spark reads without Python workers. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)
