"""Prices and availability over time and across shops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from shopsift.functions import urls
from shopsift.functions.products import PRICE_COLUMNS, selling_price
from shopsift.functions.text import match_key
from shopsift.functions.times import epoch_micros, from_epoch_micros, to_micros
from shopsift.operators.groups import lookup
from shopsift.operators.ids import reserve_ids
from shopsift.operators.sequences import (
    SkewAwareWindow,
    take_first_n_per_key,
    least_after,
    least_before,
    flag_median_rows,
    previous,
    compute_state_periods,
)
from shopsift.sources.scratch import materialize


def _drop_null_timestamps(history: DataFrame) -> DataFrame:
    return history.filter(isnotnull("recorded_at"))


def _median_price() -> Column:
    return avg(when(col("is_middle"), col("price")))


def get_new_observations(
    records: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Build history rows from priced records of stored products, excluding observations already in the history."""
    observation_columns = ["product_id", "recorded_at", *PRICE_COLUMNS]
    priced = records.filter(isnotnull(selling_price())).selectExpr(
        "url", "crawled_at AS recorded_at", *PRICE_COLUMNS
    )
    observations = lookup(
        priced.distinct(), products.selectExpr("url", "id AS product_id"), "url"
    ).select(*observation_columns)
    return reserve_ids(
        observations.subtract(history.select(*observation_columns)),
        observation_columns,
        id=("1", history),
    )[0]


def detect_price_changes(history: DataFrame) -> DataFrame:
    """Return one row per product price change, with its validity period and observation count."""
    return compute_state_periods(
        _drop_null_timestamps(history), "product_id", "recorded_at", "id", PRICE_COLUMNS
    ).select(
        col("first_id").alias("id"),
        "product_id",
        *PRICE_COLUMNS,
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        col("rows").alias("observations"),
    )


def compute_availability_periods(records: DataFrame) -> DataFrame:
    """Return one row per URL and period of unchanged availability. Records with no availability are skipped."""
    states = records.select(
        "record_id", "url", "crawled_at", match_key("availability").alias("stock_state")
    )
    known_states = materialize(states.dropna(subset="stock_state").distinct())
    return compute_state_periods(
        known_states, "url", "crawled_at", "record_id", ["stock_state"]
    ).select(
        "url",
        "spell_no",
        "stock_state",
        "started_at",
        "last_seen_at",
        "ended_at",
        col("rows").alias("records"),
    )


def compute_daily_category_prices(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily price statistics per category. Prices are forward-filled between observations."""
    closing_prices = (
        _drop_null_timestamps(history)
        .groupBy("product_id", col("recorded_at").cast("date").alias("day"))
        .agg(max_by(selling_price(), struct("recorded_at", "id")).alias("price"))
    )
    # Each product now has at most one row per day, regardless of how often it was observed.
    next_day = lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    price_periods = closing_prices.withColumn(
        "until", coalesce(date_sub(next_day, 1), "day")
    ).dropna(subset="price")
    with_category = price_periods.join(
        products.select(col("id").alias("product_id"), "category_id"), "product_id"
    )
    daily_prices = with_category.select(
        "category_id", explode(sequence("day", "until")).alias("price_date"), "price"
    )

    group_keys = ["category_id", "price_date"]
    count = col("count")
    price_counts = materialize(daily_prices.groupBy(*group_keys, "price").count())
    return (
        flag_median_rows(price_counts, group_keys, ["price"], weight=count)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("products"),
            F.min("price").alias("min_price"),
            (F.sum(col("price") * count) / F.sum(count)).alias("mean_price"),
            _median_price().alias("median_price"),
        )
    )


def detect_price_drops(
    history: DataFrame,
    lookback: timedelta = timedelta(days=30),
    min_drop_tenths: int = 1,
) -> DataFrame:
    """Return observations at least ``min_drop_tenths`` tenths below the product's lowest price in the lookback window.

    A sliding minimum rescans its window for every row. Instead, time is split into panes of the same length as the
    window. An observation's window is then its own pane up to its offset, plus the previous pane from that offset
    onward. This needs two running minima, which take linear time and can be split for hot keys.
    """
    query_role, own_pane_role, next_pane_role = range(3)
    pane_micros = to_micros(lookback)
    priced = (
        _drop_null_timestamps(history)
        .withColumn("price", selling_price())
        .filter(col("price") > 0)
    )
    timestamp = col("at")
    role = col("role")
    price = col("price")
    prior_low = col("prior_low")
    with_roles = priced.withColumn("at", epoch_micros("recorded_at")).withColumn(
        "role", explode(lit([query_role, own_pane_role, next_pane_role]))
    )
    offset = pmod(timestamp, lit(pane_micros))
    pane_start = (
        timestamp - offset + when(role == next_pane_role, pane_micros).otherwise(0)
    )
    with_panes = with_roles.select(
        "id",
        "product_id",
        "price",
        "role",
        pane_start.alias("pane"),
        offset.alias("offset"),
    )
    running_minima = SkewAwareWindow.of(
        with_panes, ["product_id", "pane"], ["offset", "role", "id"]
    ).scan(
        own_low=least_before(when(role == own_pane_role, price)),
        earlier_low=least_after(when(role == next_pane_role, price)),
    )
    with_prior_low = running_minima.rows.filter(role == query_role).withColumn(
        "prior_low", least("own_low", "earlier_low")
    )
    return with_prior_low.filter(
        price * 10 <= prior_low * (10 - min_drop_tenths)
    ).select(
        "id",
        "product_id",
        from_epoch_micros(col("pane") + col("offset")).alias("recorded_at"),
        "price",
        "prior_low",
        (100 * (prior_low - price) / prior_low).alias("drop_percent"),
    )


def compare_cross_shop_offers(products: DataFrame) -> DataFrame:
    """Return the price range and cheapest offer for each product (brand and code) sold by multiple shops."""
    product_keys = ["brand_key", "code_key"]
    offers = products.select(
        match_key("brand").alias("brand_key"),
        match_key("product_code").alias("code_key"),
        selling_price().alias("price"),
        "url",
    )
    valid_offers = offers.dropna(subset=product_keys).filter(col("price") > 0)
    offer_stats = (
        flag_median_rows(valid_offers, product_keys, ["price", "url"], weight=lit(1))
        .groupBy(*product_keys)
        .agg(
            F.count("*").alias("offers"),
            count_distinct(urls.host("url")).alias("shops"),
            F.min("price").alias("min_price"),
            _median_price().alias("median_price"),
            F.max("price").alias("max_price"),
            F.min(struct("price", "url"))["url"].alias("cheapest_url"),
        )
    )
    return offer_stats.filter(col("shops") >= 2)


def compute_recrawl_priority(
    products: DataFrame, history: DataFrame, budget: int = 1000
) -> DataFrame:
    """Return the top ``budget`` products per host, ranked by the estimated number of missed price changes.

    The score is a product's rate of change times the days since it was last observed. Products that were
    never observed rank first.
    """
    observations = _drop_null_timestamps(history).withColumn(
        "at", epoch_micros("recorded_at")
    )
    prices = struct(*PRICE_COLUMNS)
    with_previous = (
        SkewAwareWindow.of(observations, ["product_id"], ["at", "id"])
        .scan(before=previous(prices))
        .rows
    )
    change_stats = with_previous.groupBy(col("product_id").alias("id")).agg(
        count_if(prices != col("before")).alias("changes"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    latest_timestamp = observations.agg(F.max("at")).scalar()
    micros_per_day = to_micros(timedelta(days=1))
    stale_days = (latest_timestamp - col("last")) / micros_per_day
    history_days = (col("last") - col("first")) / micros_per_day
    scores = change_stats.select(
        "id",
        "changes",
        ((col("changes") + 1) * stale_days / (history_days + 1)).alias("score"),
    )
    scored = products.select("id", "url", urls.host("url").alias("host")).join(
        scores, "id", "left"
    )
    return take_first_n_per_key(
        scored, ["host"], [-col("score"), "id"], budget, "place"
    )
