"""Per-city folders of JSON lines, in either of two layouts.

A split writes ``home_city=<name>/entity=<entity>/part-*.txt`` and records its output folders in
the ``_splits`` table. Other tools write plain ``<name>/<entity>.json``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from stayscout.operators.release import ENTITIES
from stayscout.sources.filesystem import FileStore
from stayscout.sources.partitioned import MAX_PARTITIONS, list_partition_dirs
from stayscout.sources.tables import collect_small_table, create_small_df

# Not "city": business records have a field of that name, which can differ from the partition value.
CITY_FOLDER = "home_city"

_LINES_SCHEMA = f"line string, {CITY_FOLDER} string, entity string"
_LOG_SCHEMA = f"run bigint, split string, {CITY_FOLDER} string, city string"

# File names are limited to 255 bytes, and Spark escapes each of these characters as three bytes.
# Spark also reserves the suffixes below, except for the last, which marks a truncated name.
_MAX_NAME_BYTES = 255 - len(f"{CITY_FOLDER}=")
_ESCAPED = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_RESERVED = r"\x00|(?:\._COPYING_|__HIVE_DEFAULT_PARTITION__|~[0-9a-f]{64})\z"
_TRUNCATED_PREFIX_LENGTH = 40

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


def to_safe_folder_name(city: Column) -> Column:
    """Return ``city`` if it is a valid folder name, else a prefix plus a hash of the full name."""
    within_limit = (
        octet_length(regexp_replace(city, _ESCAPED, "%XX")) <= _MAX_NAME_BYTES
    )
    prefix = regexp_replace(city.substr(1, _TRUNCATED_PREFIX_LENGTH), _ESCAPED, "_")
    truncated = concat(prefix, lit("~"), sha2(city, 256))
    return when(within_limit & ~city.rlike(_RESERVED), city).otherwise(truncated)


@dataclass(frozen=True)
class CityFolders:
    """The per-city folders under ``folder``."""

    spark: SparkSession
    folder: str

    def lines(self) -> DataFrame:
        """Read each ``line`` with its ``home_city`` and ``entity``; filtering those skips files."""
        if list_partition_dirs(self.spark, self.folder, CITY_FOLDER):
            return self.spark.read.schema(_LINES_SCHEMA).text(self.folder)
        store = FileStore(self.spark, self.folder)
        if not store.exists(self.folder):
            return create_small_df(self.spark, [], _LINES_SCHEMA)
        # Spark ignores hidden folders unless their paths are passed explicitly.
        hidden = [
            name for name in store.names(self.folder) if name.startswith(("_", "."))
        ]
        roots = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{self.folder}/{name}")
            for name in ["", *hidden]
        ]
        file_glob = f"{{{','.join(ENTITIES)}}}.json"
        df = self.spark.read.text(
            roots, recursiveFileLookup=True, pathGlobFilter=file_glob
        )
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        segments = F.split(
            substr(path, lit(len(store.qualified(self.folder)) + 2)), "/"
        )
        return df.filter(size(segments) == 2).select(
            col("value").alias("line"),
            segments[0].alias(CITY_FOLDER),
            substring_index("_metadata.file_name", ".", 1).alias("entity"),
        )

    def claim(self, split: str, cities: DataFrame) -> set[str]:
        """Record ``split`` as the owner of the folders for these ``city`` values before it writes.

        Returns the folders that it claimed earlier and that no other split has claimed since.
        """
        owners = self._last_entries()
        run_id = lit(max((entry.run for entry in owners), default=0) + 1).cast("long")
        entries = cities.select(
            run_id, lit(split), to_safe_folder_name(col("city")), "city"
        )
        entries.toDF("run", "split", CITY_FOLDER, "city").write.parquet(
            self._log, mode="append"
        )
        return {entry[CITY_FOLDER] for entry in owners if entry.split == split}

    def full_names(self) -> dict[str, str]:
        """Map each claimed folder name, which may be truncated, to its full city name."""
        return {entry[CITY_FOLDER]: entry.city for entry in self._last_entries()}

    @property
    def _log(self) -> str:
        return f"{self.folder}/_splits"

    def _last_entries(self) -> list[Row]:
        file_names = FileStore(self.spark, self.folder).names(self._log)
        if not any(name.startswith("part-") for name in file_names):
            return []
        entries = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self._log}/part-*")
        latest = entries.groupBy(CITY_FOLDER).agg(
            F.max(struct(entries.columns)).alias("last")
        )
        return collect_small_table(
            latest.select("last.*"), MAX_PARTITIONS, "The list of city folders"
        )
