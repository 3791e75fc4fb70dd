"""Predicates and labels for the warehouse's code columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.rules import Rules

BY_SEGMENT = "segment"
BY_DESIGNATION = "designation"


def is_affiliate_sale(rules: Rules) -> Column:
    return F.col("channel_id") == rules.affiliate_channel


def has_sale_id() -> Column:
    return F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()


def sale_key(separator: str = ":") -> Column:
    """Concatenate the transaction and item IDs; null if either is null. Keys can collide without a separator."""
    return F.concat(
        F.col("trans_id").cast("string"),
        F.lit(separator),
        F.col("item_id").cast("string"),
    )


def is_attributed(rules: Rules) -> Column:
    """Match rows whose publisher ID is neither null nor the unattributed placeholder."""
    return F.col("publisher_id") != rules.unattributed_publisher


def is_accepted_click(rules: Rules) -> Column:
    return F.col("reason_cd") == rules.valid_reason


def is_valid_click(rules: Rules) -> Column:
    """Match accepted clicks with a non-null ID. These are the clicks counted in reports."""
    return is_accepted_click(rules) & F.col("click_id").isNotNull()


def is_rejected_click(rules: Rules) -> Column:
    """Match clicks that were not accepted, including those with a null reason code."""
    return ~F.col("reason_cd").eqNullSafe(rules.valid_reason)


def is_mobile(rules: Rules) -> Column:
    """Match mobile devices. Never null, so its negation treats unknown devices as desktop."""
    return F.coalesce(F.col("device_type_id").isin(*rules.mobile_devices), F.lit(False))


def device_filters(rules: Rules) -> dict[str, Column]:
    mobile = is_mobile(rules)
    return {"desktop": ~mobile, "mobile": mobile}


def device_class(rules: Rules) -> Column:
    return F.when(is_mobile(rules), "mobile").otherwise("desktop")


def is_main_scheme(rules: Rules) -> Column:
    return F.col("group_cd").between(*rules.main_segment_groups)


def is_business_grade(rules: Rules) -> Column:
    return is_main_scheme(rules) & F.col("segment_cd").isin(*rules.business_segments)


def business_basis(rules: Rules) -> Column:
    """Return the basis for classifying a seller as a business: segment on segmented sites, designation elsewhere.

    Null for ineligible sellers, including those with a null ``site_id``.
    """
    is_segmented = F.col("site_id").isin(*rules.segmented_sites)
    is_designated = F.col("designation_id") == rules.business_designation
    return F.when(is_segmented, BY_SEGMENT).when(
        ~is_segmented & is_designated, BY_DESIGNATION
    )


def display_label_columns(rules: Rules) -> dict[str, Column]:
    """Return ``withColumns`` expressions that fill null business models with the unknown label for reporting."""
    return {
        name: F.coalesce(name, F.lit(rules.unknown_label)) for name in ("bm", "sub_bm")
    }
