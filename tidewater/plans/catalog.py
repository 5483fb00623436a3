"""Relational jobs over the title catalogue, the customer table and the object inventory: projections,
filters, sorts, previews, SQL views and the surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.keys import register_surrogate_key_function, surrogate_key
from tidewater.operators.ordering import with_positions
from tidewater.sources.landed import read_table

RELEASED_AFTER_SQL = "SELECT item_id, title, released FROM {view} WHERE released > {year}"
TITLES_BELOW_TEN_SQL = "SELECT item_id, title FROM {view} WHERE item_id < 10"
TITLES_PER_YEAR_SQL = "SELECT released, COUNT(*) AS titles FROM global_temp.{view} GROUP BY released"
CUSTOMER_KEYS_SQL = "SELECT c_custkey, {fn}(c_custkey) AS sk FROM {view}"


def titles_with_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with ``sk``, the order-keeping surrogate of ``item_id``."""
    titles = read_table(spark, root, "titles")
    return titles.select("item_id", "title", surrogate_key(F.col("item_id")).alias("sk"))


def customer_surrogate_keys_sql(spark: SparkSession, root: str, view: str = "customer") -> DataFrame:
    """Register the surrogate-key SQL function and call it on customer keys in a SQL statement."""
    fn = register_surrogate_key_function(spark)
    read_table(spark, root, "customer").createOrReplaceTempView(view)
    return spark.sql(CUSTOMER_KEYS_SQL.format(fn=fn, view=view))


def titles_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Each title with its release year plus one."""
    titles = read_table(spark, root, "titles")
    return titles.select("item_id", "title", (F.col("released") + 1).cast("int").alias("next_year"))


def titles_released_after(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Titles released strictly after ``year`` (DataFrame form; the filter reaches the Parquet scan)."""
    titles = read_table(spark, root, "titles")
    return titles.where(F.col("released") > F.lit(year)).select("item_id", "title", "released")


def titles_released_after_sql(spark: SparkSession, root: str, year: int = 2000, view: str = "titles") -> DataFrame:
    """The same filter in SQL text over a session view."""
    read_table(spark, root, "titles").createOrReplaceTempView(view)
    return spark.sql(RELEASED_AFTER_SQL.format(view=view, year=int(year)))


def titles_sorted_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Titles in release order (ties by item id), keeping only ``pos`` and ``title``."""
    titles = read_table(spark, root, "titles").select("item_id", "released", "title")
    return with_positions(titles, ["released", "item_id"]).select("pos", "title")


def titles_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` titles with the smallest item id: a bounded top-n, not a full sort."""
    return read_table(spark, root, "titles").orderBy("item_id").limit(n)


def titles_below_ten_sql(spark: SparkSession, root: str, view: str = "titles") -> DataFrame:
    """Register the catalogue as a session view (replacing any of that name) and query it in SQL."""
    read_table(spark, root, "titles").createOrReplaceTempView(view)
    return spark.sql(TITLES_BELOW_TEN_SQL.format(view=view))


def titles_per_year_other_session(spark: SparkSession, root: str, view: str = "titles") -> DataFrame:
    """Share the catalogue as an application-wide view and count titles per year from a new session."""
    read_table(spark, root, "titles").createOrReplaceGlobalTempView(view)
    return spark.newSession().sql(TITLES_PER_YEAR_SQL.format(view=view))


def inventory_names_and_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Object inventory projected and renamed: only these three columns are read from Parquet."""
    objects = read_table(spark, root, "bucket_objects")
    return objects.select("bucket", F.col("name").alias("object_name"), "size_bytes")


LANDED_TABLES = (
    "customer_exports",
    "access_lines",
    "rating_lines",
    "titles",
    "hvac_lines",
    "stream_drops",
    "bucket_objects",
    "lifecycle_rules",
    "dataset_registry",
    "manifest_lines",
    "done_markers",
)


def landed_table_row_counts(spark: SparkSession, root: str, tables=LANDED_TABLES) -> DataFrame:
    """Row count of each landed table, every row counted. Parquet answers a bare count from its footers."""
    counts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
SURROGATE_KEY_SQL = (
    "SELECT item_id, title, CAST(CAST(item_id AS DECIMAL(38,0)) + CAST('27670116110564327421' AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS sk FROM titles"
)
CUSTOMER_SURROGATE_KEY_SQL = (
    "SELECT c_custkey, CAST(CAST(c_custkey AS DECIMAL(38,0)) + CAST('27670116110564327421' AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS sk FROM customer"
)
NEXT_YEAR_SQL = "SELECT item_id, title, CAST(released + 1 AS INTEGER) AS next_year FROM titles"
RELEASED_AFTER_2000_SQL = "SELECT item_id, title, released FROM titles WHERE released > 2000"
SORTED_BY_RELEASE_SQL = "SELECT row_number() OVER (ORDER BY released, item_id) AS pos, title FROM titles"
PREVIEW_SQL = "SELECT * FROM titles ORDER BY item_id LIMIT 20"
BELOW_TEN_SQL = "SELECT item_id, title FROM titles WHERE item_id < 10"
PER_YEAR_SQL = "SELECT released, count(*) AS titles FROM titles GROUP BY released"
NAMES_AND_SIZES_SQL = "SELECT bucket, name AS object_name, size_bytes FROM bucket_objects"
INVENTORY_SQL = "SELECT * FROM bucket_objects"
ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LANDED_TABLES)
