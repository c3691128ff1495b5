"""Reading declared sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.sources.schemas import SOURCE_SCHEMAS, declared_schema


def source_path(source_dir: str, name: str) -> str:
    """Location of one source table under a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one declared source, keeping only its declared columns and types.

    Only the declared columns are requested from Parquet, so pruning and
    filter pushdown reach the files; the casts are no-ops when the files
    already carry the declared types.
    """
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source {name!r}; declared: {sorted(SOURCE_SCHEMAS)}")
    schema = declared_schema(name)
    raw = spark.read.parquet(source_path(source_dir, name))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_source_stream(spark: SparkSession, source_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one declared source as a stream of arriving Parquet files.

    A source stored as a folder is watched as that folder, nested folders
    included (arrivals often land in dated sub-folders); a source stored as a
    single file is picked out of its parent folder by name.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path(source_dir, name)
    if _is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))
