"""Named connection profiles that keep URLs and credentials out of job code.

A profile is a group of session settings, usually kept in `spark-defaults.conf`:

    spark.tallyhouse.profile.crm.url          jdbc:postgresql://db.example.com/crm
    spark.tallyhouse.profile.crm.user         loader
    spark.tallyhouse.profile.crm.password     ...
    spark.tallyhouse.profile.crm.table.deals  sales.opportunities

`table.<name>` maps a logical table name to its name in the database, where they differ. All other
settings are Spark JDBC options. A `url` that is not a JDBC URL is treated as a directory of Parquet
exports.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

_PREFIX = "spark.tallyhouse.profile"
_TABLE_PREFIX = "table."


@dataclass(frozen=True)
class Profile:
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_database(self) -> bool:
        return self.url.startswith("jdbc:")


def load_profile(spark: SparkSession, name: str) -> Profile:
    prefix = f"{_PREFIX}.{name}."
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    url = settings.pop("url", None)
    if not url:
        raise LookupError(f"there is no connection profile {name}: set {prefix}url")
    table_keys = [key for key in settings if key.startswith(_TABLE_PREFIX)]
    tables = {key.removeprefix(_TABLE_PREFIX): settings.pop(key) for key in table_keys}
    return Profile(url, settings, tables)


def save_profile(spark: SparkSession, name: str, profile: Profile) -> None:
    """Register a profile under `name` for the rest of the session."""
    table_settings = {
        _TABLE_PREFIX + table: db_table for table, db_table in profile.tables.items()
    }
    for option, value in {
        "url": profile.url,
        **profile.options,
        **table_settings,
    }.items():
        spark.conf.set(f"{_PREFIX}.{name}.{option}", value)
