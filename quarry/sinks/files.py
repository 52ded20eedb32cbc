"""Writers for text, reports and CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, line: Column | str, mode: str = "overwrite") -> None:
    """Write one text line per row; ``overwrite`` replaces earlier output at ``path``."""
    df.select(F.col(line) if isinstance(line, str) else line).write.mode(mode).text(path)


def write_report(df: DataFrame, path: str, line: Column | str, order_by: list[str],
                 mode: str = "overwrite") -> None:
    """Write a small report as a single text file with its lines in ``order_by`` order.

    Meant for k-row results: everything goes through one task, which is the point of a
    single report file, so callers limit the rows first.
    """
    text = F.col(line) if isinstance(line, str) else line
    (
        df.select(*order_by, text.alias("_line"))
        .repartition(1)
        .sortWithinPartitions(*order_by)
        .select("_line")
        .write.mode(mode)
        .text(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False,
              order_by: list[str] | None = None) -> None:
    """Write CSV with a header; by default fail when ``path`` already exists.

    Arrays cannot go into CSV, so callers join them into text first. ``single_file``
    with ``order_by`` writes one ordered file, for small ranked reports only. Values keep
    their outer spaces.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
