"""One stored summary per issue day, from which any range of days is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import session
from gridcast.plans import jobs
from gridcast.sources.sinks import write_table
from gridcast.sources.tables import read_declared

# Distinct counts are off by about 1 % (2 ** 13 registers), ranks of quantiles by about 0.3 %.
DISTINCT_LOG_SIZE = 13
QUANTILE_SIZE = 1000
SUMMARY_SCHEMA = "issue_day date, n_rows bigint, spots binary, dni binary"


def day_summaries(solar: DataFrame) -> DataFrame:
    """Per issue day: the number of rows, a sketch of the distinct spots, and
    one of the forecast direct irradiance. Sketches of several days can be
    merged; a day's is of bounded size however many rows it has."""
    forecast = F.when(~F.col("is_live"), F.col("dni"))
    return solar.groupBy(F.to_date("prediction_date").alias("issue_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("route_id", "latitude", "longitude"), DISTINCT_LOG_SIZE).alias("spots"),
        F.kll_sketch_agg_double(forecast, F.lit(QUANTILE_SIZE)).alias("dni"))


def range_answers(summaries: DataFrame) -> DataFrame:
    """Rows, distinct spots and irradiance quantiles for every range of days."""
    days = summaries.select("issue_day")
    ranges = days.select(F.col("issue_day").alias("from_day")).join(
        days.select(F.col("issue_day").alias("to_day")), F.col("from_day") <= F.col("to_day"))
    merged = ranges.join(summaries, F.col("issue_day").between(F.col("from_day"), F.col("to_day"))).groupBy("from_day", "to_day").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("spots")).alias("approx_spots"),
        F.kll_merge_agg_double("dni").alias("dni"))
    known = F.kll_sketch_get_n_double("dni") > 0
    return merged.select(
        "from_day", "to_day", "n_rows", "approx_spots",
        *[F.when(known, F.kll_sketch_get_quantile_double("dni", F.lit(q))).alias(name) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])


def archive_range_summaries_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the summaries of all issue days at ``path`` and answer every range from them."""
    session.prepare(spark)
    path = path or session.scratch_path(spark, "day-summaries")
    write_table(day_summaries(jobs.solar(spark, data_dir)), path)
    return range_answers(read_declared(spark, path, SUMMARY_SCHEMA))
