"""Size checks for choosing between a small-table fast path and a strategy that scales to any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A few thousand rows, such as the list of stores or channels.
TINY_BYTES = 128 * 1024
# Row counts are read directly from Parquet footers for up to this many files; beyond that, a Spark job is used.
_MAX_DIRECT_FOOTER_READS = 32
_FIELD_OVERHEAD_BYTES = 8
# Spark's threshold assumes compressed files. Bitmaps do not expand in memory, so they may be larger by this factor.
_PACKED_BROADCAST_FACTOR = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``, both as files and as rows in memory.

    Compressed files can be a twentieth of their rows. So all rows of the underlying files are counted, at the
    width of a row of this frame; the files' size stands in for long texts, whose width is unknown.
    """
    threshold = _broadcast_threshold(df)
    if _estimated_bytes(df) > threshold:
        return False
    schema = df._jdf.schema()
    return (
        _stored_row_count(df)
        * (schema.defaultSize() + _FIELD_OVERHEAD_BYTES * (schema.size() + 1))
        <= threshold
    )


def max_packed_broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum size in bytes of a broadcast bitmap, or 0 if the session disables broadcasts."""
    return _PACKED_BROADCAST_FACTOR * max(_broadcast_threshold(df), 0)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are small enough that key skew cannot overload a task."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def is_tiny(df: DataFrame) -> bool:
    """Return whether shuffle overhead would exceed the cost of processing ``df`` in one task."""
    return _estimated_bytes(df) <= min(TINY_BYTES, _broadcast_threshold(df))


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny table to a single partition, so that Spark can group and sort it without shuffles."""
    return df.coalesce(1) if is_tiny(df) else df


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def _stored_row_count(df: DataFrame) -> int:
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(jvm, "java.net.URI")
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    paths = [
        path_cls(uri_cls(uri))
        for scan in scans
        for uri in scan.relation().inputFiles()
        if uri.endswith(".parquet")
    ]
    if len(paths) > _MAX_DIRECT_FOOTER_READS:
        return spark.read.schema("unread int").parquet(*map(str, paths)).count()
    return sum(_footer_row_count(spark, path) for path in paths)


def _footer_row_count(spark: SparkSession, path) -> int:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
