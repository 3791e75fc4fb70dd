"""Deterministic, bounded-size sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import broadcast_if_small
from clickledger.session import materialize

_HASH_RANGE = 1 << 40


def sample_by_id(
    df: DataFrame, eligible_ids: DataFrame, max_ids: int, seed: int = 0
) -> DataFrame:
    """Filter ``df`` to at most ``max_ids`` ids, sampled uniformly from the single column of ``eligible_ids``."""
    [id_col] = eligible_ids.columns
    id_hash = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_HASH_RANGE))
    # Pre-filter by hash so the final sort does not receive ``max_ids`` ids from every partition.
    fraction = (2 * max_ids + 100) / max(eligible_ids.count(), 1)
    sampled_ids = (
        eligible_ids.dropna()
        .filter(id_hash < fraction * _HASH_RANGE)
        .orderBy(id_hash, id_col)
        .limit(max_ids)
    )
    return df.join(broadcast_if_small(materialize(sampled_ids)), id_col, "left_semi")
