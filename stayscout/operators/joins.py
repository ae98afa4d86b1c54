"""Join a large, skewed fact table to a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stayscout.scratch import checkpoint
from stayscout.session import SHUFFLE_PARTITIONS

BROADCAST_SETTING = "stayscout.join.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48
_MAX_SALTS = 4096


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join without sending all rows of a hot key to one task.

    The lookup is checkpointed and its size estimated. Up to ``stayscout.join.maxBroadcastBytes``
    it is broadcast, which avoids shuffling ``facts``. Above that, both sides are shuffled and hot
    keys are salted. If the keys of ``facts`` are expensive to recompute, pass ``probe`` to detect
    hot keys from it instead; it only needs roughly the same keys.
    """
    spark = facts.sparkSession
    lookup = checkpoint(lookup)
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    lookup_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    ):
        return facts.join(broadcast(lookup), join_key, how)
    return _salted_join(facts, lookup, join_key, how, facts if probe is None else probe)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str, probe: DataFrame
) -> DataFrame:
    """Salt hot keys to spread their fact rows across tasks, replicating their lookup rows per salt.

    One pass over the join key finds every key that would fill a quarter of an average partition; it
    returns at most as many keys as there are salts. The salt comes from the input partition id:
    unlike a row hash it splits identical rows, and unlike a random number it is stable on retry.
    """
    partition_count = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salt_count = min(4 * partition_count, _MAX_SALTS)
    key_hash = xxhash64(join_key)
    hot_key_hashes = (
        probe.select(key_hash.alias("hash"))
        .freqItems(["hash"], 1 / salt_count)
        .first()[0]
    )
    is_hot_key = key_hash.isin(hot_key_hashes)
    fact_salt = when(is_hot_key, spark_partition_id() % salt_count).otherwise(0)
    max_salt = when(is_hot_key, salt_count - 1).otherwise(0)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return (
        facts.withColumn("_salt", fact_salt)
        .join(salted_lookup, [join_key, "_salt"], how)
        .drop("_salt")
    )
