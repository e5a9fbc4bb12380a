"""Delivered CSV files read as numbered text lines.

``spark.read.text`` splits large files across tasks and does not number
lines.  Each line's position is recovered from the split it came from
(``_metadata.file_block_start``) and its order inside the split, and lines
are numbered 1..n per file with the skew-safe ``number_within``, so one huge
file is numbered by many tasks.  Only ``\\n`` ends a line: a carriage return
before it stays in the line, as delivered.

A very large file may also be delivered in parts: a folder named
``source_file=<name>`` with text files that follow each other by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.operators.numbering import number_within


def read_lines(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """(source_file, line_no, line) for every line of the files at ``path``, each in a folder of parts if ``in_parts``."""
    reader = spark.read.option("lineSep", "\n")
    if in_parts:
        reader = reader.schema("value string, source_file string")
    raw = reader.text(path).select(
        F.col("source_file" if in_parts else "_metadata.file_path").alias("_file"),
        F.col("source_file" if in_parts else "_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_name").alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = number_within(raw, ["_file"], ["_part", "_start", "_pos"], "line_no")
    return numbered.select("source_file", "line_no", "line")
