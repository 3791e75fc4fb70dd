"""Live table definitions. Results are independent of arrival order, micro-batch boundaries and restarts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    has_sale_id,
    is_accepted_click,
    is_affiliate_sale,
    is_attributed,
    is_mobile,
    is_rejected_click,
    is_valid_click,
)
from clickledger.functions.dates import month_number, week_start
from clickledger.functions.measures import sum_or_zero
from clickledger.operators.joins import deterministic_row_hash, union_by_name
from clickledger.operators.ranking import top_within
from clickledger.plans.ranking import ranking_order, aggregate_quarterly_totals
from clickledger.plans.sellers import BusinessSellers
from clickledger.plans.trends import day_range_window
from clickledger.schemas import (
    AMOUNT,
    DATE,
    GRAIN,
    GRAND_TOTAL,
    INT,
    LONG,
    PUBLISHER_DAILY,
    SALE_KEY_COLUMNS,
    TEXT,
    TOTAL,
    schema,
)
from clickledger.session import materialize
from clickledger.streaming.live_table import WriteMode, LiveLeaderboard, LiveTable

SECONDS_PER_DAY = 86_400


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. ``current_timestamp`` is fixed per batch, even on replay, so a new row has one batch time.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class ClickCounts(LiveTable):
    """Counts of valid, rejected, missing-ID and valid but unattributed clicks per day and program."""

    sources = ("affiliate_clicks",)
    effect = WriteMode.OVERWRITE_KEYS
    keys = ("click_dt", "program_id")
    columns = schema(
        click_dt=DATE,
        program_id=INT,
        click_all=LONG,
        rejected_rows=LONG,
        no_id_rows=LONG,
        unattributed=LONG,
    )

    def plan(self, clicks: DataFrame) -> DataFrame:
        is_valid = is_valid_click(self.rules)
        return (
            clicks.dropna(subset="click_dt")
            .groupBy(*self.keys)
            .agg(
                F.count_if(is_valid).alias("click_all"),
                F.count_if(is_rejected_click(self.rules)).alias("rejected_rows"),
                F.count_if(
                    is_accepted_click(self.rules) & F.col("click_id").isNull()
                ).alias("no_id_rows"),
                F.count_if(
                    is_valid & ~is_attributed(self.rules).eqNullSafe(True)
                ).alias("unattributed"),
            )
        )


class UniqueClicks(LiveTable):
    """Valid clicks, deduplicated no matter how late a duplicate arrives. The state store holds one key per click."""

    sources = ("affiliate_clicks",)
    effect = WriteMode.APPEND
    columns = schema(click_dt=DATE, program_id=INT, publisher_id=LONG, click_id=LONG)

    def plan(self, clicks: DataFrame) -> DataFrame:
        valid_clicks = clicks.filter(
            is_valid_click(self.rules) & F.col("click_dt").isNotNull()
        )
        return deduplicate_stream(valid_clicks.select(self.columns.names))


class BusinessSales(LiveTable):
    """Affiliate sales by business sellers. The seller tables are read once per process, on the first micro-batch."""

    sources = ("sale_transactions",)
    effect = WriteMode.APPEND
    columns = schema(
        trans_dt=DATE,
        program_id=INT,
        publisher_id=LONG,
        trans_id=LONG,
        item_id=LONG,
        seller_id=LONG,
        igmb=AMOUNT,
        irev=AMOUNT,
        site_id=INT,
        basis=TEXT,
    )

    def plan(self, sales: DataFrame) -> DataFrame:
        affiliate_sales = sales.filter(
            is_affiliate_sale(self.rules) & F.col("trans_dt").isNotNull()
        )
        projected = affiliate_sales.select(
            *GRAIN, *SALE_KEY_COLUMNS, "seller_id", "igmb", "irev"
        )
        # File metadata is unavailable in foreachBatch, so hash here to distinguish exact duplicates in the salted join.
        return projected.withColumn("_scatter", deterministic_row_hash(projected))

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        # Join here rather than in the stream so that each micro-batch can salt its own skewed seller keys.
        return self._sellers.pick(batch_df)

    @cached_property
    def _sellers(self) -> BusinessSellers:
        sellers = BusinessSellers.of(
            self.warehouse.sellers, self.warehouse.segments, self.rules
        )
        return BusinessSellers(*map(materialize, sellers))


class SlidingSpend(LiveTable):
    """Spend per publisher over four-week sliding windows, with a new window starting every Sunday."""

    sources = ("earnings",)
    effect = WriteMode.ADD_TO_KEYS
    keys = ("publisher_id", "window_beg_dt", "window_end_dt")
    columns = schema(
        publisher_id=LONG,
        window_beg_dt=DATE,
        window_end_dt=DATE,
        spend=TOTAL,
        reversals=TOTAL,
        earning_rows=LONG,
    )
    weeks = 4

    def part(self) -> Column:
        return month_number("window_beg_dt")

    def plan(self, earnings: DataFrame) -> DataFrame:
        attributed_earnings = earnings.filter(
            is_attributed(self.rules) & F.col("trans_dt").isNotNull()
        )
        return attributed_earnings.select(
            "publisher_id", week_start("trans_dt").alias("week"), "earning_usd"
        )

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        amount = F.col("earning_usd")
        weekly_totals = batch_df.groupBy("publisher_id", "week").agg(
            F.sum(amount).alias("spend"),
            F.sum(F.when(amount < 0, amount)).alias("reversals"),
            F.count("*").alias("earning_rows"),
        )
        # Use date arithmetic because, unlike Spark's time windows, it is independent of the time zone.
        window_starts = F.array(
            *[F.date_sub("week", 7 * week_offset) for week_offset in range(self.weeks)]
        )
        return (
            weekly_totals.withColumn("window_beg_dt", F.explode(window_starts))
            .groupBy("publisher_id", "window_beg_dt")
            .agg(
                sum_or_zero("spend").alias("spend"),
                sum_or_zero("reversals").alias("reversals"),
                F.sum("earning_rows").alias("earning_rows"),
            )
            .withColumn(
                "window_end_dt", F.date_add("window_beg_dt", 7 * self.weeks - 1)
            )
        )


class QuarterlyTopPublishers(LiveLeaderboard):
    """Top publishers per program and quarter. All totals are kept, as refunds can move any publisher into the top N."""

    sources = ("performance",)
    effect = WriteMode.OVERWRITE_KEYS
    keys = ("qtr_id", "program_id", "publisher_id")
    columns = schema(
        qtr_id=INT, program_id=INT, publisher_id=LONG, igmb=GRAND_TOTAL, end_dt=DATE
    )
    group = ("qtr_id", "program_id")
    entries = schema(rk=INT, publisher_id=LONG, igmb=GRAND_TOTAL, end_dt=DATE)

    def plan(self, performance: DataFrame) -> DataFrame:
        return aggregate_quarterly_totals(
            performance, self.warehouse.calendar, self.rules
        )

    def part(self) -> Column:
        return F.col("qtr_id")

    def derive(self, totals: DataFrame) -> DataFrame:
        return top_within(totals, self.group, ranking_order(), self.rules.top_n)


class ActivitySessions(LiveLeaderboard):
    """Sessions of valid clicks per publisher, split by gaps of over a week. A late click can merge two sessions."""

    sources = ("affiliate_clicks",)
    effect = WriteMode.ADD_TO_KEYS
    keys = ("publisher_id", "click_dt")
    columns = schema(publisher_id=LONG, click_dt=DATE, click_all=LONG)
    group = ("publisher_id",)
    entries = schema(first_dt=DATE, last_dt=DATE, click_all=LONG)
    max_pause_days = 7
    parts = 16

    def plan(self, clicks: DataFrame) -> DataFrame:
        is_eligible = (
            is_valid_click(self.rules)
            & is_attributed(self.rules)
            & F.col("click_dt").isNotNull()
        )
        return clicks.filter(is_eligible).select(*self.keys)

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys).agg(F.count("*").alias("click_all"))

    def part(self) -> Column:
        return F.pmod(F.hash("publisher_id"), F.lit(self.parts))

    def derive(self, totals: DataFrame) -> DataFrame:
        window = day_range_window("click_dt", "publisher_id")
        is_new_session = (
            F.datediff("click_dt", F.lag("click_dt").over(window)) > self.max_pause_days
        )
        sessionized = totals.withColumn("after_pause", is_new_session).withColumn(
            "spell", F.count_if("after_pause").over(window)
        )
        return sessionized.groupBy("publisher_id", "spell").agg(
            F.min("click_dt").alias("first_dt"),
            F.max("click_dt").alias("last_dt"),
            F.sum("click_all").alias("click_all"),
        )


class SalesClickMatch(LiveTable):
    """Daily sales per publisher, with valid click counts over a trailing seven-day window.

    A stream-stream join would need a watermark and would pair every sale with every click. Both are aggregated by
    day instead, so a late click updates one stored row and every window containing it reflects that at read time.
    """

    sources = ("sale_transactions", "affiliate_clicks")
    effect = WriteMode.ADD_TO_KEYS
    keys = tuple(GRAIN)
    columns = schema(
        trans_dt=DATE,
        program_id=INT,
        publisher_id=LONG,
        sale_rows=LONG,
        igmb=TOTAL,
        clicks=LONG,
    )
    backing_days = 7

    def part(self) -> Column:
        return month_number("trans_dt")

    def plan(self, sales: DataFrame, clicks: DataFrame) -> DataFrame:
        events = [
            sales.filter(is_affiliate_sale(self.rules)),
            clicks.filter(is_valid_click(self.rules)).withColumnRenamed(
                "click_dt", "trans_dt"
            ),
        ]
        attributed_events = (
            union_by_name(events).dropna(subset=GRAIN).filter(is_attributed(self.rules))
        )
        return attributed_events.select(
            *GRAIN, "igmb", F.col("click_id").isNull().alias("is_sale")
        )

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        is_sale = F.col("is_sale")
        return batch_df.groupBy(GRAIN).agg(
            F.count_if(is_sale).alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
            F.count_if(~is_sale).alias("clicks"),
        )

    def read(self) -> DataFrame:
        lookback_window = day_range_window(
            "trans_dt", "program_id", "publisher_id"
        ).rangeBetween(1 - self.backing_days, 0)
        matched = self.table.read().withColumns(
            {
                "recent_clicks": F.sum("clicks").over(lookback_window),
                "last_click_dt": F.max(
                    F.when(F.col("clicks") > 0, F.col("trans_dt"))
                ).over(lookback_window),
            }
        )
        return matched.filter(F.col("sale_rows") > 0).drop("clicks")


class PublisherDaily(LiveTable):
    """Daily publisher metrics for all dates, with actual revenue and per-device counts, built from three streams.

    Sales are deduplicated in the state store, so a sale whose rows span micro-batches is counted once.
    """

    sources = ("sale_transactions", "earnings", "affiliate_clicks")
    effect = WriteMode.ADD_TO_KEYS
    keys = tuple(GRAIN)
    columns = PUBLISHER_DAILY

    def part(self) -> Column:
        return month_number("trans_dt")

    def plan(
        self, sales: DataFrame, earnings: DataFrame, clicks: DataFrame
    ) -> DataFrame:
        affiliate_sales = sales.filter(is_affiliate_sale(self.rules)).withColumn(
            "mobile", is_mobile(self.rules)
        )
        new_sales = deduplicate_stream(
            affiliate_sales.filter(has_sale_id()).select(
                *GRAIN, *SALE_KEY_COLUMNS, "mobile"
            )
        )
        accepted_clicks = clicks.filter(
            is_accepted_click(self.rules)
        ).withColumnRenamed("click_dt", "trans_dt")
        events = [
            new_sales.select(*GRAIN, "mobile", F.lit(True).alias("is_new_sale")),
            affiliate_sales.select(*GRAIN, "mobile", "igmb", "irev"),
            earnings.select(*GRAIN, "earning_usd"),
            accepted_clicks.select(*GRAIN, "click_id"),
        ]
        return union_by_name(events).dropna(subset="trans_dt")

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        measures = [
            sum_or_zero("earning_usd").alias("spend"),
            F.count("click_id").alias("click_all"),
        ]
        for device, device_filter in {
            "desktop": ~F.col("mobile"),
            "mobile": F.col("mobile"),
        }.items():
            measures.append(
                F.count_if(device_filter & F.col("is_new_sale")).alias(
                    f"trans_{device}"
                )
            )
            measures += [
                sum_or_zero(F.when(device_filter, F.col(name))).alias(
                    f"{name}_{device}"
                )
                for name in ("igmb", "irev")
            ]
        return batch_df.groupBy(GRAIN).agg(*measures)


LIVE_TABLES: dict[str, type[LiveTable]] = {
    "click_counts": ClickCounts,
    "unique_clicks": UniqueClicks,
    "business_sales": BusinessSales,
    "sliding_spend": SlidingSpend,
    "quarter_leaders": QuarterlyTopPublishers,
    "activity_spells": ActivitySessions,
    "sales_click_match": SalesClickMatch,
    "publisher_daily": PublisherDaily,
}
