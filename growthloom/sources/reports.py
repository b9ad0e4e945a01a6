"""Writers that save each report as CSV with a header, in its own subdirectory of a job's output directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from growthloom.sources.csv_files import read_csv, write_csv


def save_report(output_dir: str, name: str, report: DataFrame) -> DataFrame:
    """Write a report, overwriting any previous version, and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    write_csv(report, path)
    return read_csv(report.sparkSession, path, dict(report.dtypes))


def save_reports(output_dir: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Save independent reports concurrently so that their short final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(save_report),
                output_dir,
                name,
                df,
            )
            for name, df in reports.items()
        }
        return {name: future.result() for name, future in futures.items()}
