"""Jobs that generate selector configurations from a rule table, saved pages or known products."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopsift.operators import discovery, rules
from shopsift.sources import files
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import (
    Selectors,
    format_selectors,
    parse_selectors,
    load_standard_selectors,
)
from shopsift.sources.text_files import write_shop_selectors

log = logging.getLogger(__name__)


def publish_rules(selector_rules: DataFrame, output_dir: str) -> DataFrame:
    """Write each rule set's valid rules to ``<rule_set>.yaml`` and return all rules with their validation status."""
    spark = selector_rules.sparkSession
    validated = materialize(rules.validate_rules(selector_rules))
    for rule in validated.filter(col("verdict") == "unsupported").toLocalIterator():
        log.warning(
            "rule %d has an unsupported selector: %r", rule.rule_id, rule.selector
        )
    for rule_set, selectors in rules.rule_sets(validated):
        path = f"{output_dir}/{_safe_file_name(rule_set)}"
        files.publish_text(spark, path, format_selectors(selectors))
        if parse_selectors(files.read_text(spark, path)) != selectors:
            raise OSError(f"{path} does not read back as it was written")
    return validated


def _safe_file_name(rule_set: str) -> str:
    """Return the rule set's file name. Names come from input data, so unsafe ones are replaced by their hash."""
    is_safe = re.fullmatch(r"[A-Za-z0-9][-A-Za-z0-9_]{0,99}", rule_set)
    return (
        f"{rule_set if is_safe else hashlib.sha256(rule_set.encode()).hexdigest()}.yaml"
    )


def analyze_saved_pages(
    saved_pages: DataFrame, output_dir: str, selectors: Selectors | None = None
) -> DataFrame:
    """Write each shop's selectors for the fields detected in its pages and return the detection results."""
    supported_fields = materialize(discovery.detect_supported_fields(saved_pages))
    write_shop_selectors(
        discovery.with_selectors(
            supported_fields, selectors or load_standard_selectors()
        ),
        output_dir,
    )
    return supported_fields


def induce_selectors(
    pages: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write the selectors induced from each shop's known products and return them with their scores."""
    induced = materialize(discovery.induce_selectors(pages, products))
    write_shop_selectors(discovery.collect_induced_selectors(induced), output_dir)
    return induced
