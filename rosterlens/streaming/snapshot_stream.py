"""Taking in roster exports as they arrive as files.

The months that the roster held when the stream first started are skipped. A
batch's rows of all other months are kept by batch number, and each month that
a batch touches is written anew from all its batches. So a month's export may
span any number of files and batches, and a batch replayed after a stop
neither loses nor repeats rows. The derived tables are then brought up to date
for those months (see :func:`refresh_pending_months`), or rebuilt whole on
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlens import schemas
from rosterlens.operators.ingest import new_month_rows, stamp_exports, stored_months
from rosterlens.plans.refresh import rebuild_derived, refresh_pending_months, stored_roster
from rosterlens.sources.tables import check_columns
from rosterlens.warehouse import Warehouse


def export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files (parquet) arriving in ``landing``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.ROSTER_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("_file"))


def start_snapshot_stream(
    spark: SparkSession,
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    lexicon: DataFrame,
    overrides: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    full_rebuild: bool = False,
) -> StreamingQuery:
    """Start the export stream; each batch adds to its months and refreshes the tables.

    A file that lacks an export column stops the stream before anything of its batch is written.
    """
    held, batches = f"{checkpoint}/held-months", f"{checkpoint}/exports"
    roster = stored_roster(warehouse)
    months = spark.createDataFrame([], "month date") if roster is None else stored_months(roster)
    months.coalesce(1).write.mode("ignore").parquet(held)

    def process(batch: DataFrame, batch_id: int) -> None:
        for row in batch.select("_file").distinct().collect():
            check_columns(spark, row["_file"], schemas.ROSTER_EXPORT)
        fresh = new_month_rows(stamp_exports(batch), spark.read.schema("month date").parquet(held))
        fresh.select(schemas.ROSTER.fieldNames()).write.mode("overwrite").parquet(f"{batches}/batch={batch_id}")
        kept = spark.read.schema(schemas.ROSTER).parquet(batches).select(schemas.ROSTER.fieldNames())
        changed = [r["month"] for r in spark.read.schema(schemas.ROSTER).parquet(f"{batches}/batch={batch_id}").select("month").distinct().collect()]
        if changed:
            warehouse.replace_months(kept.where(F.col("month").isin(changed)), "roster")
        if not warehouse.exists("roster"):
            return
        if full_rebuild:
            rebuild_derived(warehouse, lexicon, overrides)
        else:
            refresh_pending_months(warehouse, lexicon, overrides, changed)

    writer = export_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def roster_month_counts(warehouse: Warehouse) -> DataFrame:
    """``month, n_rows`` of the stored roster."""
    return warehouse.read("roster").groupBy("month").count().withColumnRenamed("count", "n_rows")
