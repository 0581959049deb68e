"""Sources, sinks and the runner shared by the streaming jobs.

Sinks are *batch logs*: every micro-batch writes its rows to its own folder
``<table>/batch_id=<n>``, overwriting that folder. A micro-batch that is
re-run after a failure has the same id and replaces its own output, so, with
the query's checkpoint, each row is written exactly once. An update log holds
the changed rows of keyed results; the current table is the row of each key
from the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from souk.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream table ``name`` stored as ``<root>/<name>.parquet``, a file or a folder of files.

    With ``glob``, the files of ``root`` that match it are read instead.
    ``max_files`` (by default ``FILES_PER_BATCH``) bounds the files read per
    micro-batch. A table that does not exist is an error.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files or FILES_PER_BATCH))
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not glob:
        files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
        if not files:
            raise FileNotFoundError(f"no files in {path}")
        # A stream reads folders only: of a single file, the folder that holds it.
        glob = f"{name}.parquet" if files[0].endswith(f"/{name}.parquet") else None
    return reader.option("pathGlobFilter", glob).parquet(root) if glob else reader.parquet(path)


class BatchLog:
    """A table written one folder per micro-batch, idempotently."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row written, with its ``batch_id``."""
        try:
            return spark.read.parquet(self.path)
        except Exception as err:  # an empty log has no folder yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return spark.createDataFrame([], f"{schema}, batch_id int")
            raise

    def latest(self, spark: SparkSession, keys: list[str], schema: str) -> DataFrame:
        """The row of each key from the latest batch that wrote it."""
        rows = self.read(spark, schema)
        cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
        return (rows.groupBy(*keys)
                .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
                .select(*keys, "_r.*"))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop; progress and state are kept in ``checkpoint``."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")

