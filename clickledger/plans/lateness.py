"""Late-arriving data analysis: arrival lag, restatement changes and the restatement backlog."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.codes import is_affiliate_sale, is_valid_click
from clickledger.functions.dates import in_period, in_any_period
from clickledger.functions.measures import safe_ratio, sum_counts, sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import FACT_DATE_COLUMNS, GRAIN, LONG, TOTAL


def late_arrival_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and cumulative arrival share per fact table and lag from business date to load date."""
    lag_counts = union_by_name(
        df.dropna(subset=FACT_DATE_COLUMNS[name])
        .groupBy(
            F.lit(name).alias("source"),
            F.datediff("load_dt", FACT_DATE_COLUMNS[name]).alias("lag_days"),
        )
        .agg(F.count("*").alias("lag_rows"))
        for name, df in sources.items()
    )
    source_window = Window.partitionBy("source")
    running_count = F.sum("lag_rows").over(source_window.orderBy("lag_days"))
    return lag_counts.withColumns(
        {
            "arrived_rows": running_count,
            "arrived_share": running_count / F.sum("lag_rows").over(source_window),
        }
    )


def restatement_changes(
    sales: DataFrame,
    earnings: DataFrame,
    clicks: DataFrame,
    old_run: date,
    new_run: date,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return the keys whose ``igmb``, spend or clicks differ between two runs, for dates that both runs restate."""
    valid_clicks = clicks.filter(is_valid_click(rules)).withColumnRenamed(
        "click_dt", "trans_dt"
    )
    metrics = {
        "igmb": (sales.filter(is_affiliate_sale(rules)), F.col("igmb"), TOTAL),
        "spend": (earnings, F.col("earning_usd"), TOTAL),
        "clicks": (valid_clicks, F.lit(1), LONG),
    }
    runs = {"old": old_run, "new": new_run}
    in_scope = F.col("load_dt") <= max(old_run, new_run)
    for run_date in runs.values():
        in_scope &= in_any_period("trans_dt", rules.restated_periods(run_date))

    per_source = []
    final_aggs = []
    has_changed = F.lit(False)
    for name, (df, amount, data_type) in metrics.items():
        run_aggs = [
            F.sum(F.when(F.col("load_dt") <= run_date, amount)).alias(f"{run}_{name}")
            for run, run_date in runs.items()
        ]
        per_source.append(df.filter(in_scope).groupBy(GRAIN).agg(*run_aggs))
        final_aggs += [
            sum_or_zero(f"{run}_{name}", data_type).alias(f"{run}_{name}")
            for run in runs
        ]
        has_changed |= F.col(f"old_{name}") != F.col(f"new_{name}")
    return union_by_name(per_source).groupBy(GRAIN).agg(*final_aggs).filter(has_changed)


def restatement_backlog(
    sales: DataFrame, as_of: date, rules: Rules = LEGACY
) -> DataFrame:
    """Aggregate affiliate sales loaded after their date was last restated, with the next run that will restate it.

    Assumes a weekly run schedule anchored on ``as_of``.
    """
    last_run, next_run = _adjacent_restatement_runs(as_of, rules)
    loaded_sales = sales.filter(
        is_affiliate_sale(rules)
        & (F.col("trans_dt") <= as_of)
        & (F.col("load_dt") <= as_of)
    )
    load_totals = loaded_sales.groupBy("trans_dt", "program_id", "load_dt").agg(
        F.count("*").alias("sale_rows"), F.sum("igmb").alias("igmb")
    )
    is_pending = F.coalesce(F.col("load_dt") > last_run, F.lit(True))
    return (
        load_totals.groupBy("trans_dt", "program_id")
        .agg(
            sum_counts(F.when(is_pending, F.col("sale_rows"))).alias("waiting_rows"),
            sum_or_zero(F.when(is_pending, F.col("igmb"))).alias("waiting_igmb"),
        )
        .filter(F.col("waiting_rows") > 0)
        .withColumns({"last_run_dt": last_run, "next_run_dt": next_run})
    )


def _adjacent_restatement_runs(as_of: date, rules: Rules) -> tuple[Column, Column]:
    """Return the last run date up to ``as_of`` and the first after it that restate ``trans_dt``, each null if none."""
    age_days = F.datediff(F.lit(as_of), "trans_dt")
    past_offsets, future_offsets = [], []
    for min_age, max_age in rules.restated_ages:
        # First and last week offsets from ``as_of`` at which this restatement window covers the date.
        min_offset = F.ceil((min_age - age_days) / 7)
        max_offset = F.floor((max_age - age_days) / 7)
        latest_past = F.least(max_offset, F.lit(0))
        earliest_future = F.greatest(min_offset, F.lit(1))
        past_offsets.append(F.when(latest_past >= min_offset, latest_past))
        future_offsets.append(F.when(earliest_future <= max_offset, earliest_future))
    last_offset = F.array_max(F.array(*past_offsets))
    next_offset = F.array_min(F.array(*future_offsets))
    return tuple(
        F.date_add(F.lit(as_of), (offset * 7).cast("int"))
        for offset in (last_offset, next_offset)
    )


def late_sales_nowcast(
    sales: DataFrame, as_of: date, horizon_days: int = 40, rules: Rules = LEGACY
) -> DataFrame:
    """Estimate the affiliate sale count that each recent date will reach after ``horizon_days``.

    The current row count is divided by the completeness that dates older than the horizon had at the same age.
    """
    lag = F.datediff("load_dt", "trans_dt")
    recent_period = Period(as_of - timedelta(horizon_days), as_of)
    loaded_sales = sales.filter(
        is_affiliate_sale(rules) & (F.col("load_dt") <= as_of) & (lag <= horizon_days)
    )

    arrived_count = F.when(F.col("lag_days") <= F.col("age_days"), F.col("count"))
    completeness_by_age = (
        loaded_sales.filter(F.col("trans_dt") < recent_period.first)
        .groupBy(F.greatest(lag, F.lit(0)).alias("lag_days"))
        .count()
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.lit(horizon_days))))
        .groupBy("age_days")
        .agg(
            safe_ratio(sum_counts(arrived_count), sum_counts("count")).alias(
                "completeness"
            )
        )
    )
    return (
        loaded_sales.filter(in_period("trans_dt", recent_period))
        .groupBy("trans_dt", "program_id")
        .agg(F.count("*").alias("seen_rows"))
        .withColumn("age_days", F.datediff(F.lit(as_of), "trans_dt"))
        .join(
            F.broadcast(completeness_by_age), "age_days", "left"
        )  # Safe to broadcast: one row per horizon day
        .select("trans_dt", "program_id", "age_days", "seen_rows", "completeness")
        .withColumn(
            "expected_rows", safe_ratio(F.col("seen_rows"), F.col("completeness"))
        )
    )
