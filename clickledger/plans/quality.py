"""Data quality checks for warehouse rows that the reports would drop, misattribute or double-count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    has_sale_id,
    is_affiliate_sale,
    is_attributed,
    sale_key,
)
from clickledger.functions.dates import to_iso
from clickledger.functions.measures import (
    sum_performance_igmb,
    growth_rate,
    sum_counts,
    sum_or_zero,
)
from clickledger.operators.joins import (
    SkewedKey,
    broadcast_if_small,
    deterministic_row_hash,
    union_by_name,
)
from clickledger.plans.daily import DEVICES, device_totals
from clickledger.plans.dimensions import with_calendar
from clickledger.plans.sellers import BusinessSellers
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import (
    FACT_DATE_COLUMNS,
    GRAIN,
    GRAND_TOTAL,
    SALE_KEY_COLUMNS,
    TOTAL,
)

OK = "ok"

ROW_COUNT_COLUMNS = {
    "affiliate_clicks": "click_rows",
    "sale_transactions": "sale_rows",
    "earnings": "earning_rows",
    "performance": "performance_rows",
}


def with_verdict(
    sales: DataFrame,
    calendar: DataFrame,
    publishers: DataFrame,
    sellers: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Add a ``verdict`` column with each sale's first failed validation check, or ``'ok'`` if all pass."""
    date_lookup = calendar.select(
        F.col("cal_dt").alias("trans_dt"), F.lit(True).alias("known_day")
    )
    publisher_lookup = publishers.select(
        "publisher_id", F.lit(True).alias("known_publisher")
    )
    seller_lookup = sellers.select(F.col("user_id").alias("seller_id"), "site_id")

    # Both salted joins reuse this hash. Compute it before any join, while exact duplicates are still distinguishable.
    enriched = sales.withColumn("_scatter", deterministic_row_hash(sales)).join(
        broadcast_if_small(date_lookup), "trans_dt", "left"
    )
    for lookup, join_key in (
        (publisher_lookup, "publisher_id"),
        (seller_lookup, "seller_id"),
    ):
        enriched = SkewedKey(sales, join_key).join(enriched, lookup, "left")

    is_unattributed = F.col("publisher_id").eqNullSafe(rules.unattributed_publisher)
    validation_status = (
        F.when(F.col("known_day").isNull(), "bad_date")
        .when(F.col("program_id").isNull(), "no_program")
        .when(F.col("known_publisher").isNull() & ~is_unattributed, "bad_publisher")
        .when(F.col("site_id").isNull(), "bad_seller")
        .when(~has_sale_id(), "no_sale_id")
        .when(F.col("igmb").isNull() | F.col("irev").isNull(), "no_amount")
        .otherwise(OK)
    )
    return enriched.select(*sales.columns, validation_status.alias("verdict"))


def source_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each fact table's date, program and publisher: row, null and distinct counts, and most frequent value."""
    value, row_count = F.col("value"), F.col("rows")
    counts = union_by_name(_count_key_values(name, df) for name, df in sources.items())
    profile = counts.groupBy("source", "column_name").agg(
        sum_counts(row_count).alias("total_rows"),
        sum_counts(F.when(value.isNull(), row_count)).alias("null_rows"),
        F.count(value).alias("distinct_values"),
        F.min_by(value, F.when(value.isNotNull(), F.struct(-row_count, value))).alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_rows"),
    )
    is_date = F.col("column_name").isin(*FACT_DATE_COLUMNS.values())
    iso_date = to_iso(F.date_from_unix_date(F.col("top_value").try_cast("int")))
    return profile.withColumn(
        "top_value",
        F.when(is_date, iso_date).otherwise(F.col("top_value").cast("string")),
    )


def _count_key_values(name: str, df: DataFrame) -> DataFrame:
    """Count rows per key column and value in one scan, adding a zero count per column so empty tables still appear."""
    column_names = F.array(
        *map(F.lit, (FACT_DATE_COLUMNS[name], "program_id", "publisher_id"))
    )
    values = F.array(
        F.unix_date(FACT_DATE_COLUMNS[name]).cast("long"),
        F.col("program_id").cast("long"),
        "publisher_id",
    )
    counts = (
        df.select(F.posexplode(values).alias("slot", "value"))
        .groupBy("slot", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(3, numPartitions=1).select(
        F.col("id").alias("slot"), F.lit(0).alias("count")
    )
    return union_by_name([counts, zero_counts]).select(
        F.lit(name).alias("source"),
        F.get(column_names, F.col("slot").cast("int")).alias("column_name"),
        "value",
        F.col("count").alias("rows"),
    )


def find_orphan_publishers(
    sources: Mapping[str, DataFrame],
    publishers: DataFrame,
    labels: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return publishers found in the fact tables but missing from ``publishers``, with a summary of their activity."""
    activity = union_by_name(
        _aggregate_publisher_activity(name, sources[name].filter(is_attributed(rules)))
        for name in ROW_COUNT_COLUMNS
    )
    labelled_publishers = (
        labels.select("publisher_id").distinct().withColumn("labelled", F.lit(True))
    )
    return (
        activity.groupBy("publisher_id")
        .agg(
            *[
                sum_counts(count_col).alias(count_col)
                for count_col in ROW_COUNT_COLUMNS.values()
            ],
            sum_or_zero("spend").alias("spend"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
        .join(publishers, "publisher_id", "left_anti")
        .join(labelled_publishers, "publisher_id", "left")
        .fillna({"labelled": False})
    )


def _aggregate_publisher_activity(name: str, df: DataFrame) -> DataFrame:
    date_col = FACT_DATE_COLUMNS[name]
    spend_aggs = [F.sum("earning_usd").alias("spend")] if name == "earnings" else []
    return df.groupBy("publisher_id").agg(
        F.count("*").alias(ROW_COUNT_COLUMNS[name]),
        F.min(date_col).alias("first_dt"),
        F.max(date_col).alias("last_dt"),
        *spend_aggs,
    )


def find_double_credited_sales(sales: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Return sales credited to multiple publishers, with the first one credited and the ``igmb`` credited to the rest."""
    attributions = (
        sales.filter(is_affiliate_sale(rules) & is_attributed(rules) & has_sale_id())
        .groupBy(*SALE_KEY_COLUMNS, "publisher_id")
        .agg(
            F.count("*").alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
            F.min("load_dt").alias("load_dt"),
        )
    )
    return (
        attributions.groupBy(SALE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("publishers"),
            F.sum("sale_rows").alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
            F.min(F.struct("load_dt", "publisher_id", "igmb")).alias("first"),
        )
        .filter(F.col("publishers") >= 2)
        .select(
            *SALE_KEY_COLUMNS,
            "publishers",
            "sale_rows",
            F.col("first.publisher_id").alias("first_publisher_id"),
            "igmb",
            (F.col("igmb") - F.col("first.igmb")).cast(TOTAL).alias("other_igmb"),
        )
    )


def find_pair_key_collisions(sales: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Find sale keys that collide within a program, publisher and day when concatenated without a separator."""
    # Colliding ID pairs differ only in their split position, so a bitmask of positions gives an exact distinct count.
    split_bit = F.call_function(
        "shiftleft", F.lit(1), F.length(F.col("trans_id").cast("string"))
    )
    return (
        sales.filter(is_affiliate_sale(rules) & has_sale_id())
        .groupBy(*GRAIN, sale_key(separator="").alias("joined_key"))
        .agg(
            F.bit_count(F.bit_or(split_bit)).cast("long").alias("pairs"),
            F.count("*").alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
        )
        .filter(F.col("pairs") >= 2)
    )


def compute_legacy_rule_impact(
    sales: DataFrame, sellers: DataFrame, segments: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Return the legacy total, corrected total and relative overstatement per program and metric."""
    affiliate_sales = sales.filter(is_affiliate_sale(rules))
    daily_totals = device_totals(affiliate_sales, GRAIN, rules)
    sale_amounts = affiliate_sales.select("trans_dt", "program_id", "seller_id", "igmb")
    business_sales = BusinessSellers.of(sellers, segments, rules).pick(sale_amounts)

    def sum_devices(name: str) -> Column:
        return sum(
            F.zeroifnull(F.col(f"{name}_{device}").cast(TOTAL)) for device in DEVICES
        )

    def build_metric_struct(name: str, legacy: Column, corrected: Column) -> Column:
        totals = sum_or_zero(legacy, GRAND_TOTAL).alias("legacy"), sum_or_zero(
            corrected, GRAND_TOTAL
        ).alias("corrected")
        return F.struct(F.lit(name).alias("figure"), *totals)

    sale_counts = build_metric_struct(
        "trans", sum_devices("trans") + sum_devices("any"), sum_devices("trans")
    )
    revenue = build_metric_struct("irev", sum_devices("igmb"), sum_devices("irev"))
    b2c_igmb = build_metric_struct(
        "b2c_igmb", F.col("igmb") * F.greatest("matches", F.lit(1)), F.col("igmb")
    )
    per_program = [
        daily_totals.groupBy("program_id").agg(
            F.array(sale_counts, revenue).alias("figures")
        ),
        business_sales.groupBy("program_id").agg(F.array(b2c_igmb).alias("figures")),
    ]
    comparison = union_by_name(per_program).select("program_id", F.inline("figures"))
    return comparison.withColumn(
        "overstatement", growth_rate(F.col("legacy"), F.col("corrected"))
    )


def reconcile_performance(
    performance: DataFrame, sales: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Reconcile the performance feed against raw affiliate sales per quarter, program and publisher."""
    keys = ["qtr_id", "program_id", "publisher_id"]
    affiliate_sales = sales.filter(is_affiliate_sale(rules))
    source_totals = [
        with_calendar(performance, calendar, "qtr_id")
        .groupBy(keys)
        .agg(sum_performance_igmb().alias("feed_igmb")),
        with_calendar(affiliate_sales, calendar, "qtr_id")
        .groupBy(keys)
        .agg(sum_or_zero("igmb", GRAND_TOTAL).alias("sales_igmb")),
    ]
    status = (
        F.when(F.col("sales_igmb").isNull(), "feed_only")
        .when(F.col("feed_igmb").isNull(), "sales_only")
        .when(F.col("gap") == 0, "equal")
        .otherwise("differs")
    )
    return (
        union_by_name(source_totals)
        .groupBy(keys)
        .agg(
            F.max("feed_igmb").alias("feed_igmb"),
            F.max("sales_igmb").alias("sales_igmb"),
        )
        .withColumn(
            "gap",
            (F.zeroifnull("feed_igmb") - F.zeroifnull("sales_igmb")).cast(GRAND_TOTAL),
        )
        .withColumn("status", status)
    )
