"""Validate and repair an untrusted SCD2 actor history imported from another system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from factfold.operators.scd import repair_history
from factfold.plans.actors.model import (
    ACTORS_HISTORY,
    CURRENT_YEAR,
    QUALITY_LABELS,
    VERSIONS,
)
from factfold.runtime.workspace import materialize, new_scratch_path
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table, TableSpec

HISTORY_QUARANTINE = TableSpec(
    "actors_history_quarantine",
    f"{INPUT_SCHEMAS['actors_history_import']}, reason string",
    key=("version_id",),
)


def actors_history_repair(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Repair overlaps and gaps in an imported history and write it to the ``year`` partition.

    Invalid versions are quarantined with a reason. Each returned version includes counts of its
    overlapping years, gap-filled years and source versions.
    """
    location = location or new_scratch_path(spark)
    start = col("start_date")
    end = col("end_date")
    reason = (
        when(isnull("actorid"), "missing actorid")
        .when(start.isNull() | end.isNull(), "missing start or end")
        .when(start > end, "ends before it starts")
        .when(start > year, f"starts after {year}")
        .when(~col("quality_class").isin(*QUALITY_LABELS), "unknown quality_class")
    )
    imported_df = read_input(spark, data_dir, "actors_history_import").withColumn(
        "reason", reason
    )
    Table(spark, location, HISTORY_QUARANTINE).create().replace(
        imported_df.filter(reason.isNotNull())
    )

    versions = repair_history(
        imported_df.filter(reason.isNull()), VERSIONS, "version_id", year
    )
    repaired_df = materialize(
        versions.select(
            "actorid",
            *VERSIONS.tracked,
            lit(year).alias("current_year"),
            start,
            end,
            col("overlap_periods").alias("overlap_years"),
            col("filled_periods").alias("filled_years"),
            "source_versions",
        )
    )
    Table(spark, location, ACTORS_HISTORY).create().replace(repaired_df, [year])
    return repaired_df
