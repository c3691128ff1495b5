"""Publishing models under the schema their layer and target call for."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagmart.sources.store import SnapshotTable


def schema_name(layer: str | None, target: str = "dev", default_schema: str = "analytics") -> str:
    """The schema of a model: the trimmed layer name in production, the
    default schema and the layer joined by ``_`` elsewhere, and the default
    schema for a model without a layer."""
    if layer is None:
        return default_schema
    layer = layer.strip()
    return layer if target == "prod" else f"{default_schema}_{layer}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_schema(spark: SparkSession, schema: str, root: str) -> None:
    """Create a schema (catalog database) whose default location lies under
    ``root``, unless it exists."""
    location = f"{root.rstrip('/')}/{schema}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)} LOCATION '{location}'")


def write_version(df: DataFrame, name: str, schema: str, root: str, bucket_by: Sequence[str] = (),
                  buckets: int | None = None) -> str:
    """Store ``df`` as a new version of a model, which no reader sees yet, and
    return the version's table name. ``bucket_by`` stores it bucketed on those
    columns, so joins between tables bucketed alike need no shuffle."""
    spark: SparkSession = df.sparkSession
    ensure_schema(spark, schema, root)
    path = SnapshotTable(spark, f"{root.rstrip('/')}/{schema}/{name}").new_snapshot_path()
    writer = df.write.format("parquet").option("path", path)
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Dealt like the buckets first, each task writes one file per bucket it holds.
        writer = df.repartition(n, *bucket_by).write.format("parquet").option("path", path) \
            .bucketBy(n, *bucket_by).sortBy(*bucket_by)
    version = f"{name}_{uuid.uuid4().hex}"
    writer.saveAsTable(f"{schema}.{version}")
    return version


def show_version(spark: SparkSession, version: str, name: str, schema: str,
                 properties: dict[str, str] | None = None) -> str:
    """Let the model's name stand for one of its versions from now on.

    The name is a view, replaced in one step together with its ``properties``,
    so readers always find a whole table. Earlier versions stay readable under
    their own names until someone retires them.
    """
    qualified = f"{_quote(schema)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{schema}.{name}") and spark.catalog.getTable(f"{schema}.{name}").tableType != "VIEW":
        spark.sql(f"DROP TABLE {qualified}")  # a plain external table of that name; its files stay
    noted = ", ".join(f"'{key}' = '{value}'" for key, value in {"version": version, **(properties or {})}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} TBLPROPERTIES ({noted}) AS "
              f"SELECT * FROM {_quote(schema)}.{_quote(version)}")
    return f"{schema}.{name}"


def version_property(spark: SparkSession, qualified: str, key: str) -> str | None:
    """What was noted under ``key`` when the model was last published."""
    if not spark.catalog.tableExists(qualified):
        return None
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    return found.get(key)


def publish_model(df: DataFrame, name: str, layer: str | None, root: str,
                  target: str = "dev", default_schema: str = "analytics",
                  mode: str = "table", bucket_by: Sequence[str] = (),
                  buckets: int | None = None, properties: dict[str, str] | None = None) -> str:
    """Expose a model by name in its schema and return the qualified name.

    ``mode="table"`` stores the rows under ``<root>/<schema>/<name>`` as a new
    version and then switches the name over to it; a failed write leaves the
    model as it was. ``mode="view"`` registers a temporary view named
    ``<schema>__<name>`` instead (temporary views cannot carry a schema).
    """
    schema = schema_name(layer, target, default_schema)
    if mode == "view":
        view = f"{schema}__{name}"
        df.createOrReplaceTempView(view)
        return view
    if mode != "table":
        raise ValueError(f"unknown publish mode {mode!r}")
    version = write_version(df, name, schema, root, bucket_by, buckets)
    return show_version(df.sparkSession, version, name, schema, properties)
