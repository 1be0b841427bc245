"""Named end-to-end pipelines. Each takes a Spark session and an input directory, and populates a new lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlake.feeds import AS_OF
from viewlake.plans import gap_repair, lake_run, web_path
from viewlake.plans.lake import Lake
from viewlake.schemas import WEB_DERIVED_SCHEMA, WEB_METRIC_COLUMNS
from viewlake.scratch import new_scratch_path
from viewlake.sources.database import ExportedDatabase
from viewlake.sources.log import FileLog, stored_log
from viewlake.sources.tables import read_table


def web_log_to_device_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the web log through bronze and silver, and return the audience by device category."""
    lake = Lake(new_scratch_path(spark, "lake"))
    return web_path.run_audience_pipeline(
        stored_log(spark, data_dir, "web_log"), lake, AS_OF
    )


def web_poll_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process polls through the message log and bronze into silver, preserving their date and traffic source."""
    lake = Lake(new_scratch_path(spark, "lake"))
    log = FileLog(spark, f"{lake.root}/log")
    silver_df = web_path.polls_to_silver(
        read_table(spark, data_dir, "report_rows"), log, lake, AS_OF
    )
    return silver_df.select(
        *web_path.POLL_LINE_KEY,
        *WEB_METRIC_COLUMNS,
        *WEB_DERIVED_SCHEMA.names,
        "poll_id",
    )


def lake_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six ingestion and backfill jobs, and return the row and partition counts for each."""
    return lake_run.run_lake(
        spark, data_dir, Lake(new_scratch_path(spark, "lake")), AS_OF
    ).drop("error")


def lake_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each missing history window and statistics month independently, and return the ledger of all periods."""
    read_history = partial(read_table, spark, data_dir, "history_rows")
    database = ExportedDatabase(spark, data_dir)
    listing = read_table(spark, data_dir, "landed_files")
    lake = Lake(new_scratch_path(spark, "lake"))
    return gap_repair.repair_gaps(
        read_history, database, listing, lake, AS_OF.date()
    ).drop("error")
