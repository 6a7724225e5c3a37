"""Model registry job: register model manifest entries and retain their full history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct, to_json

from cliplake.functions.times import timestamp_lit
from cliplake.operators import registry
from cliplake.sources import landed
from cliplake.sources.store import Transaction, TableStore

REGISTRY_TABLE = "model_registry"


def register_manifests(store: TableStore, manifests: DataFrame) -> DataFrame:
    """Register the entries of manifest files (``path``, ``landed_at``, ``body``), and return the registry.

    Files that are already registered are skipped. Files that do not contain a JSON array are logged and listed in the
    ``unreadable_manifests`` table, which is overwritten on each call.
    """
    parsed = landed.parse_json_arrays(manifests)
    with store.change() as change:
        _register(change, parsed, ("path",))
        change.replace("unreadable_manifests", landed.get_skipped_files(parsed))
    landed.log_skipped_files(store["unreadable_manifests"])
    return store[REGISTRY_TABLE]


def register_if_absent(
    change: Transaction, name: str, model_type: str, version: str, deployed_at: datetime
) -> None:
    """Register a model that has no manifest, unless the same name and version are already registered."""
    entry = struct(
        lit(name).alias("model_name"),
        lit(model_type).alias("model_type"),
        lit(version).alias("version"),
    )
    manifest = change.spark.range(1, numPartitions=1).select(
        lit(f"built-in/{name}/{version}").alias("path"),
        timestamp_lit(deployed_at).alias("landed_at"),
        to_json(array(entry)).alias("body"),
    )
    _register(change, landed.parse_json_arrays(manifest), ("model_name", "version"))


def _register(
    change: Transaction, parsed: DataFrame, dedup_keys: tuple[str, ...]
) -> None:
    existing = change[REGISTRY_TABLE] if REGISTRY_TABLE in change else None
    entries = registry.parse_manifest_entries(landed.explode_elements(parsed))
    change.replace(
        REGISTRY_TABLE, registry.register_entries(existing, entries, dedup_keys)
    )
