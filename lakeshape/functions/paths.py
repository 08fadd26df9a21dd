"""Predicates and values derived from the ``source_file`` path of a line.

Event files land as ``<root>/YYYY/MM/DD/HH/<name>.jsonl``.  Files one folder
too high, or ending in ``.json`` or ``.jsonl.tmp`` (still being written), are
not part of the event tree.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tree_file_pattern(root: str, depth: int = 4, suffix: str = ".jsonl") -> str:
    """Regex for files exactly ``depth`` folders below ``root`` ending in ``suffix``."""
    return "^" + re.escape(root.rstrip("/")) + "/" + "[^/]+/" * depth + "[^/]+" + re.escape(suffix) + "$"


def in_event_tree(source_file: Column, root: str = "email_events") -> Column:
    """True for lines of ``.jsonl`` files exactly four folders below ``root``."""
    return F.coalesce(source_file.rlike(tree_file_pattern(root)), F.lit(False))


def day_folder(root: str, day: dt.date) -> str:
    """The zero-padded folder of one arrival day, ``<root>/YYYY/MM/DD``."""
    return f"{root.rstrip('/')}/{day.year:04d}/{day.month:02d}/{day.day:02d}"


def in_day_folder(source_file: Column, root: str, day: dt.date) -> Column:
    """True for lines of ``.jsonl`` files one folder below ``day``'s folder."""
    folder = day_folder(root, day) + "/"
    pattern = "^" + re.escape(folder) + "[^/]+/[^/]+" + re.escape(".jsonl") + "$"
    # The prefix test reaches the Parquet scan (row groups outside the day are skipped).
    return source_file.startswith(folder) & F.coalesce(source_file.rlike(pattern), F.lit(False))


def folder_date(source_file: Column, root: str = "email_events") -> Column:
    """The arrival DATE named by a path's first three folders below ``root``, or null."""
    pattern = "^" + re.escape(root.rstrip("/")) + r"/(\d{4})/(\d{2})/(\d{2})/"
    text = F.concat_ws("-", *(F.regexp_extract(source_file, pattern, i) for i in (1, 2, 3)))
    return F.when(source_file.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def previous_day(run_date: dt.date | str) -> dt.date:
    """The calendar day before ``run_date`` (the day a daily run summarizes)."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date - dt.timedelta(days=1)
