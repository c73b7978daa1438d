"""Row-by-row reference implementations of the queries in plain Python, sharing no logic with the library."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def sort_by_time(rows, time="fetched_at", row_id="fetch_id"):
    return sorted(rows, key=lambda row: (row[time] or datetime.min, row[row_id]))


def latest_by_key(rows, *keys, time="fetched_at", row_id="fetch_id"):
    return {
        key: group[-1]
        for key, group in group_by(sort_by_time(rows, time, row_id), *keys).items()
    }


def select_columns(row, columns):
    return {column: row[column] for column in columns.split()}


def first(values, default=None):
    return next((value for value in values if value is not None), default)
