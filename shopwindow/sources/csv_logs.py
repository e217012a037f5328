"""CSV exports of the clickstream, each file read by its own header.

Spark takes one header for all files of a read, which mixes up columns when
exports differ in the order or number of theirs. So the files are grouped by
their header line first, and each group is read with its own layout.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow import schemas
from shopwindow.sources.paths import is_missing_path

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"  # some exports start with it
HEADERS_AT_ONCE = 16


def _columns(header: str, wrapped: bool) -> tuple[str, ...]:
    """Column names of a header line; a wrapped one is a record within a field, with stray tabs."""
    cells = next(csv.reader([header.removeprefix(BOM)]), [])
    if wrapped and cells:
        cells = [name.replace("\t", "") for name in next(csv.reader([cells[0]]), [])]
    return tuple(cells)


def csv_layouts(spark: SparkSession, path: str | list[str], wrapped: bool = False) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their column names; empty files are left out.

    Only the first line of each file is read. A location that does not exist
    raises ``FileNotFoundError``.
    """
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException as err:
        if is_missing_path(err):
            raise FileNotFoundError(f"no CSV file at {path}") from err
        raise
    files = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in files]  # names, not patterns
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: spark.read.text(file).head(), files))
    layouts = defaultdict(list)
    for file, header in zip(files, headers):
        if header is not None:
            layouts[_columns(header[0], wrapped)].append(file)
    return dict(layouts)


def _read_layout(spark: SparkSession, names: tuple[str, ...], files: list[str], wrapped: bool,
                 multiline: bool) -> DataFrame:
    """The declared columns of files that share one header; absent ones are null."""
    missing = [c for c in schemas.WIRE_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
    cells = ", ".join(f"c{i} string" for i in range(len(names)))
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("multiLine", multiline).option("escape", '"'))
    if wrapped:
        record = F.from_csv("record", cells, {"mode": "PERMISSIVE", "escape": '"', "multiLine": "true"})
        rows = reader.schema("record string").csv(files).select(record.alias("r")).select("r.*")
    else:
        rows = reader.schema(cells).csv(files)
    return rows.select(*[
        (F.col(f"c{names.index(f.name)}").try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schemas.EVENT_LOG.fields])


def read_event_csv(spark: SparkSession, path: str | list[str], wrapped: bool = False,
                   multiline: bool = False) -> DataFrame:
    """Headed CSV exports of the clickstream, their columns found by name in each file.

    ``path`` is a file, a folder, a pattern or a list of these. Each file may hold
    the declared columns in any order, and others beside them; those that messages
    don't carry may be missing and are null then. A missing message column is an
    error that names the file. Empty cells are null, all other text stays exact.

    ``wrapped=True`` reads exports in which every record, the header included, is
    enclosed once more as a single quoted field; tabs in their column names are
    ignored. Their times may have the wrapped form: parse them with
    ``parse_any_event_time``.

    ``multiline=True`` accepts quoted cells that span lines, at a price: Spark
    can then no longer split a file, so each file is read by one task. Leave it
    off for exports of few, large files.
    """
    layouts = csv_layouts(spark, path, wrapped)
    if not layouts:
        return spark.createDataFrame([], schemas.EVENT_LOG)
    return reduce(DataFrame.unionByName, [
        _read_layout(spark, names, files, wrapped, multiline) for names, files in layouts.items()])
