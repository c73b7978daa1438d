"""Build a web archive capture index with an external merge sort.

Each task sorts its captures into a *run*, and the runs are materialized. The runs are then range-partitioned into
shards of bounded size, and one task per shard merges its slice of every run using a loser tree. Shards are
partitioned on the full sort key to handle skew: a URL with a third of all captures spans many shards, and its
history is reconciled across them from one summary row per shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsift.llm.arrays import concat_ranges, run_offsets
from shopsift.llm.frames import stored
from shopsift.operators.groups import broadcast_if_small

CAPTURES_PER_SHARD = 250_000

# Captures with the same URL and timestamp are ordered by page ID, then by file and offset.
_SORT_COLUMNS = ["url_key", "_time", "_page", "file", "offset"]
_URL_PARTS_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together: ``com,example)/a?x=1&y=2``.

    Lowercases the URL, sorts the query parameters, and strips the scheme, user info, ``www``, default port,
    trailing slash and fragment.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def build_sorted_runs(records: DataFrame) -> DataFrame:
    """Filter to response and revisit records and materialize them as one sorted run per partition."""
    captures_df = records.drop("payload").where(
        col("record_type").isin("response", "revisit")
    )
    sort_keys = {
        "url_key": coalesce(url_key("url"), lit("")),
        "_time": coalesce(unix_micros("captured_at"), lit(-(2**63))),
        "_page": coalesce("page_id", lit(-(2**63))),
    }
    runs_df = captures_df.withColumns(sort_keys).sortWithinPartitions(*_SORT_COLUMNS)
    return stored(runs_df.withColumn("_place", monotonically_increasing_id()))


def build_capture_index(
    records: DataFrame, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index the captures in the output of ``warc.read_archives``, globally ordered by ``url_key`` and time.

    Adds ``position`` (0-based, in the global order), ``capture_no`` (1-based, within the URL's history) and ``changed``
    (whether the payload differs from the URL's previous capture; null for the first). Null timestamps sort first.
    """
    runs_df = build_sorted_runs(records)
    num_shards = max(
        -(-runs_df.count() // shard_captures),
        runs_df.sparkSession.sparkContext.defaultParallelism,
    )
    index_fields = StructType.fromDDL(
        "position bigint, capture_no bigint, _previous string"
    )
    merged_df = runs_df.repartitionByRange(num_shards, *_SORT_COLUMNS).mapInArrow(
        _merge_shard, StructType([*runs_df.schema, *index_fields])
    )
    merged_df = stored(merged_df.withColumn("_shard", spark_partition_id()))

    joined_df = merged_df.join(
        broadcast_if_small(_compute_shard_carryover(merged_df)), "_shard"
    )
    is_continuation = sha2("url_key", 256) == col("_open_key")
    previous_digest = when(col("capture_no") > 1, col("_previous")).when(
        is_continuation, col("_open_digest")
    )
    return joined_df.select(
        *(name for name in runs_df.columns if not name.startswith("_")),
        (col("position") + col("_before")).alias("position"),
        (
            col("capture_no") + when(is_continuation, col("_open_count")).otherwise(0)
        ).alias("capture_no"),
        (col("payload_digest") != previous_digest).alias("changed"),
    )


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """K-way merge sorted runs with a loser tree, using one comparison per level per entry. Earlier runs win ties."""
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run_index: int) -> tuple:
        entry = next(iterators[run_index], None)
        return (entry is None, entry or (), run_index)

    # Leaves are stored after the internal nodes. Each internal node holds the loser between its two subtrees.
    winners = [()] * num_runs + [read_next(run_index) for run_index in range(num_runs)]
    losers = [()] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, entry, run_index = winner
        yield entry
        winner = read_next(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one shard into sorted order and assign shard-local positions and capture numbers."""
    if not (buffered_batches := list(batches)):
        return
    # _place is consecutive within a run, so it reconstructs the run slices without comparing sort keys.
    table = pa.Table.from_batches(buffered_batches).sort_by("_place")
    slice_offsets = run_offsets(table["_place"].to_numpy() - np.arange(len(table)))
    entries = list(
        zip(
            *(table[name].to_numpy().tolist() for name in _SORT_COLUMNS),
            range(len(table)),
        )
    )
    table = table.take(
        [
            entry[-1]
            for entry in merge_runs(
                [entries[start:stop] for start, stop in pairwise(slice_offsets)]
            )
        ]
    )

    captures_per_url = np.diff(run_offsets(table["url_key"].to_numpy()))
    previous_digests = table["payload_digest"].take(
        np.maximum(np.arange(len(table)) - 1, 0)
    )
    table = table.append_column("position", [np.arange(len(table))]).append_column(
        "capture_no", [concat_ranges(1, captures_per_url)]
    )
    yield from table.append_column("_previous", previous_digests).to_batches(10_000)


def _compute_shard_carryover(merged_df: DataFrame) -> DataFrame:
    """Return each shard's global offset, plus the key, capture count and last digest of the URL preceding it.

    The URL key is hashed so that the summary row for each merge task stays small regardless of URL length.
    """
    last_capture = max_by(struct("url_key", "capture_no", "payload_digest"), "position")
    last_capture_hashed = last_capture.withField(
        "url_key", sha2(last_capture["url_key"], 256)
    )
    summaries = (
        merged_df.groupBy("_shard").agg(count("*"), last_capture_hashed).collect()
    )
    rows = []
    offset = 0
    carry_key = None
    carry_count = 0
    carry_digest = None
    for shard, shard_size, (last_key, last_count, last_digest) in sorted(summaries):
        rows.append(
            dict(
                _shard=shard,
                _before=offset,
                _open_key=carry_key,
                _open_count=carry_count,
                _open_digest=carry_digest,
            )
        )
        offset = offset + shard_size
        carry_count = last_count + (carry_count if last_key == carry_key else 0)
        carry_key, carry_digest = last_key, last_digest
    schema = StructType.fromDDL(
        "_shard int, _before bigint, _open_key string, _open_count bigint, _open_digest string"
    )
    return merged_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema))
    )
