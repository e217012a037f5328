"""Where tables lie, and whether a read failed because nothing lies there."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed only because its location does not exist."""
    try:
        condition = err.getCondition() or ""
    except Exception:
        condition = ""
    return "PATH_NOT_FOUND" in condition or "PATH_NOT_FOUND" in str(err)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"
