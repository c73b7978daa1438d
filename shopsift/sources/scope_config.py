"""Per-shop crawl scope configuration, stored as regular expressions in ``<site_id>/scope.yaml``.

The file lists ``include_patterns`` and ``exclude_patterns``. A URL is in scope if it fully matches at least one
include pattern and no exclude pattern.
"""

from __future__ import annotations

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    format_string,
    isnull,
    lit,
    struct,
    try_reflect,
)

from shopsift.functions.urls import to_full_match_regex
from shopsift.sources.scratch import materialize
from shopsift.sources.text_files import read_files, site_id_from_path, write_files

SCOPE_FILE = "scope.yaml"
PATTERN_LISTS = ("include_patterns", "exclude_patterns")


def write_scopes(scopes: DataFrame, folder: str) -> None:
    """Write each row of ``site_id`` and ``PATTERN_LISTS`` columns as a scope file in a new folder."""

    def serialize_scopes(configs: pa.Array) -> pa.Array:
        return pa.array(
            [yaml.safe_dump(config, sort_keys=False) for config in configs.to_pylist()],
            pa.string(),
        )

    content = arrow_udf(serialize_scopes, "string")(struct(*PATTERN_LISTS)).alias(
        "content"
    )
    write_files(
        scopes.select(
            format_string(f"%d/{SCOPE_FILE}", "site_id").alias("path"), content
        ),
        folder,
    )


def read_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read scope files into ``site_id`` and the ``PATTERN_LISTS`` columns, in order.

    An invalid file or pattern raises a ``ValueError`` that identifies the shop.
    """

    def parse_scopes(contents: pa.Array) -> pa.Array:
        def parse_scope(content: str) -> dict | None:
            try:
                config = yaml.safe_load(content) or {}
                scope = {name: config.get(name) or [] for name in PATTERN_LISTS}
            except (yaml.YAMLError, AttributeError):
                return None
            is_valid = all(
                isinstance(value, list) and all(isinstance(item, str) for item in value)
                for value in scope.values()
            )
            return scope if is_valid else None

        arrow_type = pa.struct(dict.fromkeys(PATTERN_LISTS, pa.list_(pa.string())))
        return pa.array(map(parse_scope, contents.to_pylist()), arrow_type)

    scope_col = arrow_udf(
        parse_scopes, ", ".join(f"{name} array<string>" for name in PATTERN_LISTS)
    )("content")
    parsed_df = read_files(spark, folder, f"/{SCOPE_FILE}").select(
        site_id_from_path().alias("site_id"), scope_col.alias("lists")
    )
    scopes = materialize(parsed_df.select("site_id", "lists.*"))
    if invalid_scope := scopes.filter(isnull(PATTERN_LISTS[0])).first():
        raise ValueError(
            f"the scope of shop {invalid_scope.site_id} must hold lists named {' and '.join(PATTERN_LISTS)}"
        )

    patterns = scopes.select(
        "site_id", explode(concat(*PATTERN_LISTS)).alias("pattern")
    )
    compile_method = [lit("java.util.regex.Pattern"), lit("compile")]
    compiled = concat(
        *(
            try_reflect(*compile_method, regex)
            for regex in (col("pattern"), to_full_match_regex("pattern"))
        )
    )
    if malformed := patterns.filter(isnull(compiled)).first():
        raise ValueError(
            f"shop {malformed.site_id} has the malformed pattern {malformed.pattern!r}"
        )
    return scopes
