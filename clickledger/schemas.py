"""Schema definitions for the jobs' input and output tables.

A *publisher* refers buyers to the marketplace and a *program* is one country's affiliate scheme. ``igmb`` is
incremental merchandise value, ``irev`` is incremental revenue, and *spend* is what publishers earn.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
GRAND_TOTAL = DecimalType(38, 2)

GRAIN = ["trans_dt", "program_id", "publisher_id"]
SALE_KEY_COLUMNS = ["trans_id", "item_id"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select columns by name, ordered and cast to match ``target_schema``."""
    return df.selectExpr(
        [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in target_schema
        ]
    )


SALE_TRANSACTIONS = schema(
    trans_dt=DATE,
    program_id=INT,
    publisher_id=LONG,
    trans_id=LONG,
    item_id=LONG,
    seller_id=LONG,
    channel_id=INT,
    device_type_id=INT,
    igmb=AMOUNT,
    irev=AMOUNT,
    load_dt=DATE,
)
EARNINGS = schema(
    trans_dt=DATE, program_id=INT, publisher_id=LONG, earning_usd=AMOUNT, load_dt=DATE
)
AFFILIATE_CLICKS = schema(
    click_dt=DATE,
    program_id=INT,
    publisher_id=LONG,
    click_id=LONG,
    reason_cd=INT,
    load_dt=DATE,
)
PERFORMANCE = schema(
    trans_dt=DATE,
    program_id=INT,
    publisher_id=LONG,
    igmb_desktop=TOTAL,
    igmb_mobile=TOTAL,
    load_dt=DATE,
)

INPUT_SCHEMAS = {
    "sale_transactions": SALE_TRANSACTIONS,
    "earnings": EARNINGS,
    "affiliate_clicks": AFFILIATE_CLICKS,
    "performance": PERFORMANCE,
    "sellers": schema(user_id=LONG, site_id=INT, designation_id=INT),
    "seller_segments": schema(
        seller_id=LONG, beg_dt=DATE, end_dt=DATE, group_cd=INT, segment_cd=INT
    ),
    "publishers": schema(publisher_id=LONG, company_name=TEXT),
    "business_models": schema(publisher_id=LONG, bm=TEXT, sub_bm=TEXT, load_dt=DATE),
    "retail_calendar": schema(
        cal_dt=DATE,
        qtr_id=INT,
        qtr_beg_dt=DATE,
        qtr_end_dt=DATE,
        retail_week_beg_dt=DATE,
    ),
    "markets": schema(market=TEXT, program_id=INT),
}

# Business date column for each fact table.
FACT_DATE_COLUMNS = {
    "sale_transactions": "trans_dt",
    "earnings": "trans_dt",
    "affiliate_clicks": "click_dt",
    "performance": "trans_dt",
}

B2C_DAILY = schema(
    program_id=INT, publisher_id=LONG, trans_dt=DATE, igmb=TOTAL, irev=TOTAL, trans=LONG
)
PUBLISHER_DAILY = schema(
    trans_dt=DATE,
    program_id=INT,
    publisher_id=LONG,
    trans_desktop=LONG,
    trans_mobile=LONG,
    igmb_desktop=TOTAL,
    igmb_mobile=TOTAL,
    spend=TOTAL,
    click_all=LONG,
    irev_desktop=TOTAL,
    irev_mobile=TOTAL,
)
PUBLISHER_RANKING = schema(
    program_id=INT,
    publisher_id=LONG,
    company_name=TEXT,
    bm=TEXT,
    sub_bm=TEXT,
    end_dt=DATE,
    igmb=GRAND_TOTAL,
    rk=INT,
)
CHECKPOINT = schema(due_dt=DATE)
