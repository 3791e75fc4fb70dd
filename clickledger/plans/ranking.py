"""Quarterly publisher ranking by merchandise value (``igmb``), and the reports derived from it.

``performance`` is any DataFrame with ``trans_dt``, ``program_id``, ``publisher_id``, ``igmb_desktop`` and
``igmb_mobile``, so the daily publisher table can be used in place of the performance feed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.codes import is_attributed, display_label_columns
from clickledger.functions.dates import in_period
from clickledger.functions.measures import sum_performance_igmb, safe_ratio, sum_or_zero
from clickledger.operators.ranking import rank_within, running_totals, top_within
from clickledger.plans.dimensions import (
    current_labels,
    join_markets,
    with_calendar,
    with_company_name,
)
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import GRAND_TOTAL, PUBLISHER_RANKING, conform_to_schema


def filter_ranking_input(
    performance: DataFrame, quarter: Period | None, rules: Rules = LEGACY
) -> DataFrame:
    """Return the attributed rows in ``quarter``, or no rows if ``quarter`` is ``None``."""
    return performance.filter(
        in_period("trans_dt", quarter) & is_attributed(rules)
        if quarter
        else F.lit(False)
    )


def aggregate_publisher_totals(performance: DataFrame, *keys: str) -> DataFrame:
    """Return total ``igmb`` and the last active date per ``keys``, program and publisher."""
    return performance.groupBy(*keys, "program_id", "publisher_id").agg(
        F.max("trans_dt").alias("end_dt"), sum_performance_igmb().alias("igmb")
    )


def aggregate_quarterly_totals(
    performance: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Apply ``aggregate_publisher_totals`` to the attributed rows of each quarter in the calendar."""
    return aggregate_publisher_totals(
        with_calendar(performance.filter(is_attributed(rules)), calendar, "qtr_id"),
        "qtr_id",
    )


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings. Ties are broken by lowest publisher ID to keep reruns deterministic."""
    return [F.desc("igmb"), F.asc("publisher_id")]


def rank_publishers(
    performance: DataFrame,
    publishers: DataFrame,
    labels: DataFrame,
    quarter: Period | None,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Rank publishers within each program for ``quarter``, adding company name and business model.

    A publisher is credited once per row in ``labels``: duplicate rows multiply its ``igmb`` and distinct labels
    produce separate ranking rows. Pass ``current_labels(labels)`` to count each publisher once.
    """
    labelled_totals = _join_totals_with_labels(performance, labels, quarter, rules)
    ranked = rank_within(
        labelled_totals, ["program_id"], [*ranking_order(), "bm", "sub_bm"]
    )
    return conform_to_schema(with_company_name(ranked, publishers), PUBLISHER_RANKING)


def get_top_publishers(
    performance: DataFrame,
    publishers: DataFrame,
    labels: DataFrame,
    quarter: Period | None,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return the top ``rules.top_n`` rows per program of ``rank_publishers`` without computing the full ranking."""
    labelled_totals = _join_totals_with_labels(performance, labels, quarter, rules)
    top_publishers = top_within(
        labelled_totals, ["program_id"], [*ranking_order(), "bm", "sub_bm"], rules.top_n
    )
    return conform_to_schema(
        with_company_name(top_publishers, publishers), PUBLISHER_RANKING
    )


def count_label_rows(labels: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Count rows per publisher and display label as ``label_rows``."""
    display_labels = labels.withColumns(display_label_columns(rules))
    return display_labels.groupBy("publisher_id", "bm", "sub_bm").agg(
        F.count("*").alias("label_rows")
    )


def _join_totals_with_labels(
    performance: DataFrame, labels: DataFrame, quarter: Period | None, rules: Rules
) -> DataFrame:
    """Join publisher totals to labels, pre-aggregating both so duplicate labels scale ``igmb`` without a fan-out."""
    return (
        aggregate_publisher_totals(filter_ranking_input(performance, quarter, rules))
        .join(count_label_rows(labels, rules), "publisher_id", "left")
        .withColumns(
            {
                **display_label_columns(rules),
                "igmb": F.col("igmb") * F.coalesce("label_rows", F.lit(1)),
            }
        )
        .drop("label_rows")
    )


def rank_publishers_by_market(
    performance: DataFrame,
    markets: DataFrame,
    publishers: DataFrame,
    quarter: Period,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return each market's top publishers by total ``igmb`` across all of its programs."""
    per_program = aggregate_publisher_totals(
        filter_ranking_input(performance, quarter, rules)
    )
    totals = (
        join_markets(per_program, markets)
        .groupBy("market", "publisher_id")
        .agg(
            F.count("*").alias("programs"),
            sum_or_zero("igmb", GRAND_TOTAL).alias("igmb"),
        )
    )
    top_publishers = with_company_name(
        top_within(totals, ["market"], ranking_order(), rules.top_n), publishers
    )
    return top_publishers.select(
        "market", "rk", "publisher_id", "company_name", "programs", "igmb"
    )


def compute_rank_movement(
    performance: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Return the publishers that entered, stayed in or left each program's top N, for every quarter with data."""
    totals = aggregate_quarterly_totals(
        performance.dropna(subset="program_id"), calendar, rules
    ).drop("end_dt")
    ranked = rank_within(totals, ["qtr_id", "program_id"], ranking_order())

    # Emit each row twice: as the current rank in its own quarter and as the previous rank in the next.
    is_current = F.col("quarters_ago") == 0
    is_top_n = F.col("rk") <= rules.top_n
    was_top_n = F.col("prev_rk") <= rules.top_n
    rank_pairs = (
        ranked.withColumn("quarters_ago", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            (F.col("qtr_id") + F.col("quarters_ago")).alias("qtr_id"),
            "program_id",
            "publisher_id",
        )
        .agg(
            *_rank_and_value_aggs(is_current, ""),
            *_rank_and_value_aggs(~is_current, "prev_")
        )
        .filter(is_top_n | was_top_n)
    )
    return (
        rank_pairs.withColumn(
            "quarter_has_rows", F.count("rk").over(Window.partitionBy("qtr_id")) > 0
        )
        .filter("quarter_has_rows")
        .drop("quarter_has_rows")
        .withColumn(
            "movement",
            F.when(is_top_n & was_top_n, "stayed")
            .when(is_top_n, "entered")
            .otherwise("left"),
        )
    )


def compute_ranking_late_drift(
    performance: DataFrame, quarter: Period, cutoff_date: date, rules: Rules = LEGACY
) -> DataFrame:
    """Compare the top publishers ranked from rows loaded by ``cutoff_date`` with those ranked from all rows."""
    is_on_time = F.col("load_dt") <= cutoff_date
    totals = (
        filter_ranking_input(performance, quarter, rules)
        .groupBy("program_id", "publisher_id")
        .agg(
            F.when(F.bool_or(is_on_time), sum_performance_igmb(is_on_time)).alias(
                "frozen"
            ),
            sum_performance_igmb().alias("final"),
        )
        .unpivot(["program_id", "publisher_id"], ["frozen", "final"], "edition", "igmb")
        .dropna(subset="igmb")
    )
    is_frozen = F.col("edition") == "frozen"
    return (
        rank_within(totals, ["edition", "program_id"], ranking_order())
        .groupBy("program_id", "publisher_id")
        .agg(
            *_rank_and_value_aggs(is_frozen, "frozen_"),
            *_rank_and_value_aggs(~is_frozen, "final_")
        )
        .filter(F.least("frozen_rk", "final_rk") <= rules.top_n)
        .select(
            "program_id",
            "publisher_id",
            "frozen_rk",
            "final_rk",
            "frozen_igmb",
            "final_igmb",
        )
        .withColumn("places_gained", F.col("frozen_rk") - F.col("final_rk"))
    )


def _rank_and_value_aggs(condition: Column, prefix: str) -> list[Column]:
    """Build aggregates for the ``rk`` and ``igmb`` of a group's single row matching ``condition``, null if none."""
    return [
        F.max(F.when(condition, F.col(name))).alias(prefix + name)
        for name in ("rk", "igmb")
    ]


def audit_label_fanout(
    performance: DataFrame, labels: DataFrame, quarter: Period, rules: Rules = LEGACY
) -> DataFrame:
    """Return publishers with multiple label rows, with their true ``igmb`` and rank and their ``igmb`` after fan-out."""
    totals = aggregate_publisher_totals(
        filter_ranking_input(performance, quarter, rules)
    ).drop("end_dt")
    fanout_publishers = (
        count_label_rows(labels, rules)
        .groupBy("publisher_id")
        .agg(F.sum("label_rows").alias("label_rows"), F.count("*").alias("labels"))
        .filter(F.col("label_rows") >= 2)
    )
    return (
        rank_within(totals, ["program_id"], ranking_order(), "true_rk")
        .join(fanout_publishers, "publisher_id")
        .select(
            "program_id",
            "publisher_id",
            "label_rows",
            "labels",
            F.col("igmb").alias("true_igmb"),
            "true_rk",
        )
        .withColumn(
            "ranked_igmb", (F.col("true_igmb") * F.col("label_rows")).cast(GRAND_TOTAL)
        )
    )


def rollup_by_business_model(
    performance: DataFrame, labels: DataFrame, quarter: Period, rules: Rules = LEGACY
) -> DataFrame:
    """Roll up ``igmb`` and publisher counts by program and current business model.

    ``level`` is 0 for the grand total, 1 for program, 2 for business model and 3 for sub-model.
    """
    return (
        aggregate_publisher_totals(filter_ranking_input(performance, quarter, rules))
        .join(current_labels(labels), "publisher_id", "left")
        .withColumns(display_label_columns(rules))
        .rollup("program_id", "bm", "sub_bm")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("level"),
            sum_or_zero("igmb", GRAND_TOTAL).alias("igmb"),
            F.count_distinct("publisher_id").alias("publishers"),
        )
        .select("level", "program_id", "bm", "sub_bm", "igmb", "publishers")
    )


def compute_program_concentration(
    performance: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Compute publisher concentration per quarter and program, over publishers with positive ``igmb``.

    Returns the top-N share, the fewest publishers needed to reach 80%, the Herfindahl index and the lower median.
    """
    group_keys = ["qtr_id", "program_id"]
    igmb, rank = F.col("igmb"), F.col("rows_so_far")
    totals = (
        aggregate_quarterly_totals(performance, calendar, rules)
        .filter(igmb > 0)
        .drop("end_dt")
    )
    cumulative_totals = running_totals(
        totals, group_keys, ranking_order(), {"rows": F.lit(1), "igmb": igmb}
    )
    reaches_80_pct = F.col("igmb_so_far") * 5 >= F.col("igmb_in_group") * 4
    return cumulative_totals.groupBy(group_keys).agg(
        F.count("*").alias("publishers"),
        sum_or_zero(igmb, GRAND_TOTAL).alias("igmb"),
        safe_ratio(F.sum(F.when(rank <= rules.top_n, igmb)), F.sum(igmb)).alias(
            "leaders_share"
        ),
        F.min(F.when(reaches_80_pct, rank)).alias("publishers_for_80"),
        F.sum(safe_ratio(igmb, F.col("igmb_in_group")) ** 2).alias("hhi"),
        F.max(F.when(rank * 2 > F.col("rows_in_group"), igmb)).alias("median_igmb"),
    )
