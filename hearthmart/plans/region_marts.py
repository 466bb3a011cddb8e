"""Publish a star schema per region, each in a separate folder with only the data its director may access."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, union_all
from hearthmart.layers.star import Star
from hearthmart.layers.star_schema import TABLES
from hearthmart.operators.sizing import broadcast_if_small, is_large
from hearthmart.session import map_concurrently
from hearthmart.sources import storage

# Foreign keys that can reference a row in another region. Mart assignment keeps all others within their region.
_CROSS_REGION_KEYS = {
    "dim_employee": ("latest_community_key",),
    "fact_lease": ("resident_key", "unit_key"),
    "fact_incident": ("resident_key",),
}


def get_mart_path(output_dir: str, region: str) -> str:
    """Return the path where ``publish_marts`` writes a region's tables, for use with ``Star.open``."""
    return f"{output_dir}/region-{quote(region, safe='')}"


def publish_marts(star: Star, output_dir: str) -> DataFrame:
    """Write all marts to a new ``output_dir`` and return ``row_count`` and ``masked_keys`` per region and table.

    Surrogate keys are preserved. Foreign keys that reference another region are set to null, and their rows are kept.
    """
    spark = star.spark
    regions = sorted(
        row.region
        for row in star["dim_community"].select("region").dropna().distinct().collect()
    )
    region_names = F.lit(regions).cast("array<string>")
    community_marts = star["dim_community"].select(
        "community_key", F.array_position(region_names, F.col("region")).alias("mart")
    )

    def publish_table(table_name: str) -> DataFrame:
        table = TABLES[table_name]
        staging_path = f"{output_dir}/pending/{table_name}"
        masked_df = _mask_cross_region_keys(
            star, community_marts, table_name, len(regions)
        )
        written = _write_by_mart(
            masked_df.drop("masked"),
            staging_path,
            table.partition_columns,
            len(regions),
        )
        row_counts = dict(written.groupBy("mart").count().collect())
        for mart, region in enumerate(regions, start=1):
            target_path = f"{storage.make_folder(spark, get_mart_path(output_dir, region))}/{table_name}"
            if mart in row_counts:
                storage.move(spark, f"{staging_path}/mart={mart}", target_path)
            else:
                storage.create_empty_df(spark, table.ddl).write.parquet(target_path)
        count_records = [
            {"mart": mart, "row_count": row_counts.get(mart, 0)}
            for mart in range(1, len(regions) + 1)
        ]
        stats_dfs = [
            storage.create_small_df(
                spark, count_records, "mart bigint, row_count bigint"
            ),
            masked_df.filter("masked > 0").select("mart", "masked"),
        ]
        return union_all(stats_dfs).withColumn("table_name", F.lit(table_name))

    total_exprs = exprs(
        "sum(row_count) AS row_count", "coalesce(sum(masked), 0) AS masked_keys"
    )
    stats = union_all(map_concurrently(spark, publish_table, TABLES).values())
    return stats.groupBy(
        F.element_at(region_names, F.expr("int(mart)")).alias("region"), "table_name"
    ).agg(*total_exprs)


def _write_by_mart(
    df: DataFrame, path: str, partition_by: list[str], num_marts: int
) -> DataFrame:
    """Write ``df`` partitioned by ``mart`` and return the written data.

    Large tables are written without a sort. If such a table has its own partition columns, one task couldn't
    keep files open for the partitions of all marts, so each mart is written in a separate job.
    """
    if not is_large(df):
        return storage.write_table(df, path, ["mart", *partition_by])
    spark = df.sparkSession
    unsorted = storage.without_write_sort(df)

    def write_mart(mart: int) -> None:
        unsorted.filter(f"mart = {mart}").drop("mart").write.partitionBy(
            *partition_by
        ).parquet(f"{path}/mart={mart}")

    if partition_by and num_marts:
        map_concurrently(spark, write_mart, range(1, num_marts + 1))
    else:
        unsorted.write.partitionBy("mart").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _assign_to_marts(
    star: Star, community_marts: DataFrame, table_name: str, num_marts: int
) -> DataFrame:
    """Return the table's stored rows, with one copy for each ``mart`` that a row belongs to."""
    df = star.stored(table_name)
    if table_name == "dim_date":
        return df.selectExpr(
            "*", f"explode(slice(sequence(1L, {num_marts}), 1, {num_marts})) AS mart"
        )
    if "community_key" in df.columns:
        return df.join(broadcast_if_small(community_marts), "community_key").select(
            *df.columns, "mart"
        )
    lookup_table = "fact_labor" if table_name == "dim_employee" else "dim_resident"
    join_key = next(
        column
        for column in ("employee_key", "resident_key", "resident_id")
        if column in df.columns
    )
    mart_lookup = (
        _assign_to_marts(star, community_marts, lookup_table, num_marts)
        .select(join_key, "mart")
        .distinct()
    )
    return df.join(mart_lookup, join_key).select(*df.columns, "mart")


def _mask_cross_region_keys(
    star: Star, community_marts: DataFrame, table_name: str, num_marts: int
) -> DataFrame:
    """Assign rows to marts and null out foreign keys that point outside the mart, counting them in ``masked``."""
    df = _assign_to_marts(star, community_marts, table_name, num_marts).withColumn(
        "masked", F.lit(0)
    )
    columns = df.columns
    for foreign_key in _CROSS_REGION_KEYS.get(table_name, ()):
        dimension = TABLES[table_name].references[foreign_key]
        dimension_marts = _assign_to_marts(
            star, community_marts, dimension, num_marts
        ).select(*TABLES[dimension].primary_key, "mart")
        is_cross_region = f"{foreign_key} IS NOT NULL AND NOT home <=> mart"
        updates = {
            foreign_key: F.expr(f"if({is_cross_region}, NULL, {foreign_key})"),
            "masked": F.expr(f"masked + int({is_cross_region})"),
        }
        df = (
            df.join(dimension_marts.toDF(foreign_key, "home"), foreign_key, "left")
            .withColumns(updates)
            .select(*columns)
        )
    return df
