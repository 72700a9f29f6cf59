"""Municipality-level indicators, rankings and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import utc_day
from pacegrid.functions.numeric import denoise, rate_per, row_mean
from pacegrid.operators.ordering import number_rows, paginate
from pacegrid.operators.relational import union_tagged
from pacegrid.operators.scaling import min_max_scaler, scale_columns
from pacegrid.plans.activity import access_totals, explode_quantities, quantity_of
from pacegrid.plans.density import with_facility_count
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import checkpoint

MEAN_READING_COLUMNS = tuple(f"mean_{name}" for name in ACTIVITY_TYPES)
INDICATORS = ("ratio", "total_accesses", *MEAN_READING_COLUMNS)


def with_mean_readings(municipalities: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each municipality's mean steps, squats and push-ups from its activity documents."""
    mean_exprs = (
        F.avg(quantity_of(name)).alias(f"mean_{name}") for name in ACTIVITY_TYPES
    )
    readings = explode_quantities(
        documents, F.col("city_code").alias("istat"), "activity_type"
    )
    return municipalities.join(
        readings.groupBy("istat").agg(*mean_exprs), "istat", "left"
    )


def with_facility_ratio(municipalities: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``facilities`` count and its unrounded ``ratio`` per 100,000 residents."""
    population = F.col("population")
    ratio = F.when(population > 0, rate_per(F.col("facilities"), population))
    return with_facility_count(municipalities, places).withColumn("ratio", ratio)


def compute_municipal_indicators(tables: Tables) -> DataFrame:
    """Return municipalities with all five ``INDICATORS``, which are null where data is missing."""
    access_docs = tables["access_docs"].withColumnRenamed("city_code", "istat")
    return (
        tables["municipalities"]
        .transform(with_facility_ratio, tables["places"])
        .transform(with_mean_readings, tables["activity_docs"])
        .join(access_totals(access_docs, ["istat"]), "istat", "left")
    )


def step_means(tables: Tables) -> DataFrame:
    """Return ``mean_steps`` for each municipality that has step readings."""
    step_docs = tables["activity_docs"].filter(F.col("activity_type") == "steps")
    means = with_mean_readings(tables["municipalities"], step_docs)
    return means.dropna(subset=["mean_steps"]).select(
        "istat", "municipality", "mean_steps"
    )


def municipality_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return facility density, total accesses and mean readings for every municipality.

    Documents are joined to municipalities on city code; their own region field is ignored.
    """
    tables = open_tables(spark, source)
    return with_canonical_region(compute_municipal_indicators(tables), tables).select(
        "istat", "region", "population", "facilities", *INDICATORS
    )


def municipality_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the index for every municipality that has all five indicators.

    Municipalities are ranked nationally and within their region. Search interest is excluded
    because it is only available for regions.
    """
    tables = open_tables(spark, source)
    indicators = filter_and_normalize_regions(
        compute_municipal_indicators(tables), tables
    ).select("istat", "region", *INDICATORS)
    scaling_spec = {f"norm_{name}": (name, min_max_scaler()) for name in INDICATORS}
    index = scale_columns(checkpoint(indicators.dropna()), scaling_spec).select(
        "istat", "region", row_mean(scaling_spec).alias("index_value")
    )
    order_by = [denoise(F.col("index_value")).desc(), "istat"]
    return number_rows(index, order_by, national_rank=[], region_rank=["region"])


def municipality_ranking_page(
    spark: SparkSession,
    source: Source,
    head: int = 5,
    tail: int = 5,
    offset: int = 29,
    size: int = 12,
) -> DataFrame:
    """Return the head, tail and one slice of the municipality ranking by mean steps.

    The slice skips ``offset`` rows and takes the next ``size``. The tail is read from the top of
    the reversed sort order to avoid computing the full ranking.
    """
    means = checkpoint(step_means(open_tables(spark, source)))
    desc_order = [F.desc("mean_steps"), "istat"]
    asc_order = ["mean_steps", F.desc("istat")]
    rank_from_top = means.agg(F.count("*")).scalar() + 1 - F.col("from_end")
    tail_rows = paginate(means, asc_order, tail, 0, "from_end")
    pages = {
        "head": paginate(means, desc_order, head, 0, "steps_rank"),
        "tail": tail_rows.withColumn("steps_rank", rank_from_top),
        "slice": paginate(means, desc_order, size, offset, "steps_rank"),
    }
    return union_tagged(pages, "page_name").select(
        "page_name", "steps_rank", *means.columns
    )


def geographic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up daily feed totals by municipality, province, region and country for drill-down.

    Areas are looked up in the register, so unknown cities contribute only to the country level.
    Values are pre-aggregated by city, so only those totals are unpivoted to the four levels.
    """
    tables = open_tables(spark, source)
    day = utc_day().alias("day")
    activity_docs = tables["activity_docs"].filter(
        F.col("activity_type").isin(*ACTIVITY_TYPES)
    )
    readings = explode_quantities(
        activity_docs, "city_code", day, F.col("activity_type").alias("feed")
    )
    access_docs = tables["access_docs"].filter(F.col("accesses").isNotNull())
    accesses = access_docs.select(
        "city_code", day, F.lit("accesses").alias("feed"), "accesses"
    )

    def aggregate_by_city(df: DataFrame, value_column: str) -> DataFrame:
        return df.groupBy("city_code", "day", "feed").agg(
            F.count("*").alias("observations"),
            F.sum(F.col(value_column).cast("double")).alias("total"),
        )

    area_columns = [
        F.lit("all").alias("country"),
        F.col("istat").cast("string").alias("municipality"),
        F.col("province"),
        F.col("region"),
    ]
    register = with_canonical_region(tables["municipalities"], tables)
    return (
        aggregate_by_city(readings, "quantity")
        .unionByName(aggregate_by_city(accesses, "accesses"))
        .join(register, F.col("city_code") == F.col("istat"), "left")
        .unpivot(
            ["day", "feed", "observations", "total"], area_columns, "area_level", "area"
        )
        .filter(F.col("area").isNotNull())
        .groupBy("area_level", "area", "day", "feed")
        .agg(F.sum("observations").alias("observations"), F.sum("total").alias("total"))
        .withColumn("mean_value", F.col("total") / F.col("observations"))
    )
