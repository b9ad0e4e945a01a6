"""End-to-end jobs that read input files and write results.

Inputs are CSV with a header, or Parquet if the path ends in ``.parquet``. Each job writes named subdirectories
of its output directory, overwrites them on rerun, and returns its main result read back from storage.
"""
