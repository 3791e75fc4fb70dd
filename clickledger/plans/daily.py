"""The daily publisher table: clicks, spend and sales by device per day, program and publisher.

These functions process all dates in their inputs; ``filter_restatement_windows`` limits an input to a weekly run.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickledger.functions.codes import (
    has_sale_id,
    is_accepted_click,
    is_affiliate_sale,
    device_filters,
)
from clickledger.functions.dates import in_any_period
from clickledger.functions.measures import sum_performance_igmb, sum_counts, sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import (
    GRAIN,
    GRAND_TOTAL,
    LONG,
    PUBLISHER_DAILY,
    SALE_KEY_COLUMNS,
    TOTAL,
    conform_to_schema,
)

DEVICES = ("desktop", "mobile")
DEVICE_AMOUNTS = {
    f"{amount}_{device}": (amount, device)
    for amount in ("igmb", "irev")
    for device in DEVICES
}
MEASURES = [name for name in PUBLISHER_DAILY.names if name not in GRAIN]


def filter_restatement_windows(
    df: DataFrame, as_of: date, rules: Rules = LEGACY, on: str = "trans_dt"
) -> DataFrame:
    """Keep rows dated within the restatement windows of the ``as_of`` run."""
    return df.filter(in_any_period(on, rules.restated_periods(as_of)))


def spend_daily(earnings: DataFrame) -> DataFrame:
    """Sum each publisher's earnings per day and program as ``spend``, which is never null."""
    return earnings.groupBy(GRAIN).agg(sum_or_zero("earning_usd").alias("spend"))


def clicks_daily(clicks: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Count accepted clicks with a non-null id. Days where all their ids are null are kept with a count of 0."""
    accepted = clicks.filter(is_accepted_click(rules))
    return accepted.groupBy("click_dt", "program_id", "publisher_id").agg(
        F.count("click_id").alias("click_all")
    )


def device_totals(
    sales: DataFrame, keys: Sequence[str], rules: Rules = LEGACY
) -> DataFrame:
    """Aggregate per key and device class: presence flag (``any_``), distinct sales (``trans_``), ``igmb_``, ``irev_``.

    ``trans_both`` counts sales seen on both classes. Pre-aggregating to one row per sale computes all distinct
    counts without replicating the input rows, and distributes hot keys across the cluster by sale id.
    """
    per_sale = sales.groupBy(*keys, *SALE_KEY_COLUMNS).agg(
        *[
            F.bool_or(matches).alias(device)
            for device, matches in device_filters(rules).items()
        ],
        *_device_sums(rules),
    )
    return per_sale.groupBy(*keys).agg(
        *[F.bool_or(device).alias(f"any_{device}") for device in DEVICES],
        *[
            F.count_if(has_sale_id() & F.col(device)).alias(f"trans_{device}")
            for device in DEVICES
        ],
        F.count_if(has_sale_id() & F.col("desktop") & F.col("mobile")).alias(
            "trans_both"
        ),
        *[F.sum(name).cast(TOTAL).alias(name) for name in DEVICE_AMOUNTS],
    )


def device_amounts_daily(
    sales: DataFrame, rules: Rules = LEGACY, *keys: str
) -> DataFrame:
    """Compute only the amounts of ``device_sales_daily``, avoiding the shuffle needed for its distinct counts."""
    return (
        sales.filter(is_affiliate_sale(rules))
        .groupBy(*GRAIN, *keys)
        .agg(*_device_sums(rules))
    )


def _device_sums(rules: Rules) -> list[Column]:
    """Build per-device sums. Non-matching rows add 0, so a sum is null only if all rows match and have null amounts."""
    predicates = device_filters(rules)
    return [
        F.sum(F.when(predicates[device], F.col(amount)).otherwise(0)).alias(name)
        for name, (amount, device) in DEVICE_AMOUNTS.items()
    ]


def device_sales_daily(sales: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Aggregate daily affiliate sales across all sellers, split into desktop and mobile.

    Under the legacy rules, a device class counts one extra sale if the other class has any rows.
    """
    totals = device_totals(sales.filter(is_affiliate_sale(rules)), GRAIN, rules)
    if not rules.corrected:
        totals = totals.withColumns(
            {
                "trans_desktop": F.col("trans_desktop")
                + F.col("any_mobile").cast("long"),
                "trans_mobile": F.col("trans_mobile")
                + F.col("any_desktop").cast("long"),
            }
        )
    return totals.drop("any_desktop", "any_mobile", "trans_both")


def daily_sources(
    sales: DataFrame, earnings: DataFrame, clicks: DataFrame, rules: Rules = LEGACY
) -> list[DataFrame]:
    """Return the sales, spend and click aggregates that ``publisher_daily`` merges, with only the measures it uses."""
    by_device = device_sales_daily(sales, rules)
    return [
        by_device if rules.corrected else by_device.drop(*legacy_revenue()),
        spend_daily(earnings),
        clicks_daily(clicks, rules).withColumnRenamed("click_dt", "trans_dt"),
    ]


def publisher_daily(
    sales: DataFrame, earnings: DataFrame, clicks: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Merge clicks, spend and device sales for every key present in any source, filling null measures with 0.

    Under the legacy rules, the revenue columns duplicate the merchandise value, and rows with a null key column are
    not merged across sources.
    """
    sources = union_by_name(daily_sources(sales, earnings, clicks, rules))
    measures = [name for name in MEASURES if name in sources.columns]
    keys = GRAIN if rules.corrected else [*GRAIN, _null_grain_source_tag()]
    merged = sources.groupBy(keys).agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in measures]
    )
    if not rules.corrected:
        merged = merged.withColumns(legacy_revenue())
    return conform_to_schema(merged, PUBLISHER_DAILY)


def publisher_daily_during(
    periods: Sequence[Period],
    sales: DataFrame,
    earnings: DataFrame,
    clicks: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Compute ``publisher_daily`` for the given periods, reading only the rows within them."""
    in_periods = in_any_period("trans_dt", periods)
    clicks = clicks.filter(in_any_period("click_dt", periods))
    return publisher_daily(
        sales.filter(in_periods), earnings.filter(in_periods), clicks, rules
    )


def publisher_history(
    sales: DataFrame, earnings: DataFrame, clicks: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Compute ``publisher_daily`` for all non-null dates, matching the contents of a fully backfilled table."""
    return publisher_daily(sales, earnings, clicks, rules).filter(
        F.col("trans_dt").isNotNull()
    )


def control_totals() -> list[Column]:
    """Return the three aggregates used to reconcile the daily publisher table with its sources."""
    totals = {
        "igmb": sum_performance_igmb(),
        "spend": sum_or_zero("spend", GRAND_TOTAL),
        "click_all": sum_counts("click_all"),
    }
    return [total.alias(name) for name, total in totals.items()]


def source_totals(
    daily_sales: DataFrame, daily_spend: DataFrame, daily_clicks: DataFrame
) -> DataFrame:
    """Compute the per-date ``control_totals`` of ``publisher_history`` directly from its ``daily_sources``."""
    sources = [
        daily_sales.groupBy("trans_dt").agg(sum_performance_igmb().alias("igmb")),
        daily_spend.groupBy("trans_dt").agg(F.sum("spend").alias("spend")),
        daily_clicks.groupBy("trans_dt").agg(F.sum("click_all").alias("click_all")),
    ]
    amounts = [sum_or_zero(name, GRAND_TOTAL).alias(name) for name in ("igmb", "spend")]
    combined = union_by_name(sources).filter(F.col("trans_dt").isNotNull())
    return combined.groupBy("trans_dt").agg(
        *amounts, sum_counts("click_all").alias("click_all")
    )


def daily_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily publisher table, returning control totals and changed key counts per date.

    Wide decimals cost far more to sum than counts, so amounts are compared separately, on rows with a nonzero amount.
    """
    amount_types = {"igmb": GRAND_TOTAL, "spend": GRAND_TOTAL}
    count_types = {"clicks": LONG}
    measures = {
        "igmb": F.col("igmb_desktop") + F.col("igmb_mobile"),
        "clicks": F.col("click_all"),
    }
    old = old.withColumns(measures)
    new = new.withColumns(measures)
    has_amount = (
        (F.col("igmb_desktop") != 0)
        | (F.col("igmb_mobile") != 0)
        | (F.col("spend") != 0)
    )
    changes = [
        _changed_keys(old.filter(has_amount), new.filter(has_amount), amount_types),
        _changed_keys(old, new, count_types),
    ]
    num_changed = F.count_distinct("changed_key").alias("wrong_keys")
    return (
        union_by_name(changes)
        .groupBy("trans_dt")
        .agg(num_changed, *_old_and_new_totals(amount_types | count_types))
    )


def _changed_keys(
    old: DataFrame, new: DataFrame, measure_types: Mapping[str, DataType]
) -> DataFrame:
    """Return old and new totals per changed key. Unchanged keys are rolled up into one null-key row per date."""
    snapshots = [
        df.select(
            *GRAIN,
            *[
                F.col(measure).alias(f"{version}_{measure}")
                for measure in measure_types
            ],
        )
        for version, df in (("old", old), ("new", new))
    ]
    sums = _old_and_new_totals(measure_types)
    is_changed = reduce(
        or_,
        (
            F.col(f"old_{measure}") != F.col(f"new_{measure}")
            for measure in measure_types
        ),
    )
    changed_key = F.when(is_changed, F.struct("program_id", "publisher_id")).alias(
        "changed_key"
    )
    # Each snapshot has about one row per key, so map-side aggregation would cost time without reducing the shuffle.
    per_key = union_by_name(snapshots).repartition(*GRAIN).groupBy(GRAIN).agg(*sums)
    return per_key.groupBy("trans_dt", changed_key).agg(*sums)


def _old_and_new_totals(measure_types: Mapping[str, DataType]) -> list[Column]:
    dtypes = {
        f"{version}_{measure}": dtype
        for measure, dtype in measure_types.items()
        for version in ("old", "new")
    }
    return [sum_or_zero(name, dtype).alias(name) for name, dtype in dtypes.items()]


def legacy_revenue() -> dict[str, Column]:
    """Return the revenue columns populated with merchandise value, matching the historically published output."""
    return {f"irev_{device}": F.col(f"igmb_{device}") for device in DEVICES}


def _null_grain_source_tag() -> Column:
    """Return an extra grouping key that prevents merging across sources when a grain column is null.

    A source that contributes only zeros gets no tag, so two such rows, which would be identical, are deduplicated.
    """
    has_null_key = (
        F.col("trans_dt").isNull()
        | F.col("program_id").isNull()
        | F.col("publisher_id").isNull()
    )
    source = (
        F.when(F.col("trans_desktop").isNotNull(), "sales")
        .when(F.col("spend") != 0, "earnings")
        .when(F.col("click_all") != 0, "clicks")
    )
    return F.when(has_null_key, source).alias("unmerged_source")
