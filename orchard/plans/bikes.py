"""Hourly bike demand: calendar profiles, bins, running totals, scaling and lines.

Table: bike_hours (station_id, datetime text 'yyyy-MM-dd HH:mm:ss', season,
holiday, workingday, weather, temp, atemp, humidity, windspeed, casual,
registered, count).  Hours are Monday = 0 weekdays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.expressions import between_time, calendar_parts, parse_timestamp
from orchard.operators import profile as pr
from orchard.operators.features import standard_scale as _standard_scale
from orchard.sources.tables import read_table

WEATHER = ["temp", "atemp", "humidity", "windspeed"]
DEMAND_NUMERIC = ["temp", "atemp", "humidity", "windspeed", "casual", "registered", "count"]


def bike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand table with the parsed timestamp and its calendar parts."""
    df = read_table(spark, data_dir, "bike_hours").withColumn("ts", parse_timestamp("datetime"))
    parts = calendar_parts("ts")
    return df.withColumns({k: parts[k] for k in ("hour", "weekday", "month")})


_TS = "strptime(datetime, '%Y-%m-%d %H:%M:%S')"


def calendar_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly demand by weekday and hour for total, casual and registered riders."""
    return bike_hours(spark, data_dir).groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("count").alias("mean_count"),
        F.avg("casual").alias("mean_casual"),
        F.avg("registered").alias("mean_registered"),
    )


CALENDAR_DEMAND_PROFILE_SQL = f"""
SELECT CAST(isodow({_TS}) - 1 AS INTEGER) AS weekday, CAST(hour({_TS}) AS INTEGER) AS hour, count(*) AS hours,
  avg(count) AS mean_count, avg(casual) AS mean_casual, avg(registered) AS mean_registered
FROM bike_hours GROUP BY 1, 2
"""


def holiday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly demand on holidays versus other days, by hour."""
    return bike_hours(spark, data_dir).groupBy("holiday", "hour").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("count").alias("mean_count")
    )


HOLIDAY_HOUR_PROFILE_SQL = f"""
SELECT holiday, CAST(hour({_TS}) AS INTEGER) AS hour, count(*) AS hours, avg(count) AS mean_count
FROM bike_hours GROUP BY 1, 2
"""


def midday_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand between 10:00:00 and 16:00:00 (both included) by weather class."""
    return (
        bike_hours(spark, data_dir)
        .where(between_time("ts", "10:00:00", "16:00:00"))
        .groupBy("weather")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("count").alias("mean_count"), F.sum("count").alias("total_count"))
    )


MIDDAY_WEATHER_DEMAND_SQL = f"""
SELECT weather, count(*) AS hours, avg(count) AS mean_count, CAST(sum(count) AS BIGINT) AS total_count
FROM bike_hours WHERE CAST({_TS} AS TIME) BETWEEN TIME '10:00:00' AND TIME '16:00:00' GROUP BY weather
"""


def hourly_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per hour with a 95% normal interval."""
    return pr.mean_band(bike_hours(spark, data_dir), "count", ["hour"])


HOURLY_MEAN_BAND_SQL = f"""
SELECT hour, n, mean, sd,
  CASE WHEN n >= 2 THEN mean - 1.96 * sd / sqrt(n) END AS lower, CASE WHEN n >= 2 THEN mean + 1.96 * sd / sqrt(n) END AS upper
FROM (SELECT CAST(hour({_TS}) AS INTEGER) AS hour, count(count) AS n, avg(count) AS mean, stddev_samp(count) AS sd
      FROM bike_hours GROUP BY 1)
"""


def demand_scatter_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Demand-weighted 10 × 10 bin counts of temperature against humidity.

    The temperature range is that of all rows; those with a humidity outside 0 to 100 are not counted.
    """
    hours = read_table(spark, data_dir, "bike_hours")
    rng = hours.agg(F.min("temp").alias("_lo"), F.max("temp").alias("_hi"))
    df = hours.where(F.col("humidity").between(0, 100) & F.col("temp").isNotNull())
    t_bin = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("temp") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1).cast("int"))
    )
    h_bin = F.least(F.lit(bins), (F.floor(F.col("humidity") * bins / 100.0) + 1).cast("int"))
    return (
        df.crossJoin(F.broadcast(rng))
        .groupBy(t_bin.alias("temp_bin"), h_bin.alias("humidity_bin"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("count").cast("long").alias("demand"))
    )


DEMAND_SCATTER_GRID_SQL = """
WITH v AS (SELECT * FROM bike_hours WHERE humidity BETWEEN 0 AND 100 AND temp IS NOT NULL),
r AS (SELECT min(temp) AS lo, max(temp) AS hi FROM bike_hours)
SELECT CASE WHEN hi = lo THEN 1 ELSE least(10, CAST(floor((temp - lo) * 10 / (hi - lo)) AS INTEGER) + 1) END AS temp_bin,
  least(10, CAST(floor(humidity * 10 / 100.0) AS INTEGER) + 1) AS humidity_bin,
  count(*) AS rows, CAST(sum(count) AS BIGINT) AS demand
FROM v CROSS JOIN r GROUP BY 1, 2
"""


def daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rentals per station and their running total through time.

    The window is partitioned by station, so each task holds one station's
    days, not the table.
    """
    daily = (
        bike_hours(spark, data_dir)
        .groupBy("station_id", F.to_date("ts").alias("day"))
        .agg(F.sum("count").cast("long").alias("daily_count"))
    )
    w = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_count", F.sum("daily_count").over(w))


DAILY_RUNNING_TOTAL_SQL = f"""
SELECT station_id, day, daily_count,
  CAST(sum(daily_count) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT) AS running_count
FROM (SELECT station_id, CAST({_TS} AS DATE) AS day, CAST(sum(count) AS BIGINT) AS daily_count
      FROM bike_hours GROUP BY 1, 2)
"""


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest hour and its demand per station (a partial aggregation, no window)."""
    return bike_hours(spark, data_dir).groupBy("station_id").agg(
        F.max("ts").alias("last_datetime"), F.max_by("count", "ts").alias("last_count")
    )


LAST_OBSERVATION_SQL = f"""
SELECT station_id, max({_TS}) AS last_datetime, arg_max(count, {_TS}) AS last_count FROM bike_hours GROUP BY station_id
"""


def calendar_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six active calendar one-hot features and pairwise products of each row.

    Of the 946 one-hot and product features (hours, weekdays, months and
    their pairs) exactly six are 1 for any row; they are listed by name.
    """
    df = bike_hours(spark, data_dir)
    h = F.concat(F.lit("h"), F.col("hour").cast("string"))
    wd = F.concat(F.lit("wd"), F.col("weekday").cast("string"))
    m = F.concat(F.lit("m"), F.col("month").cast("string"))
    active = F.array(h, wd, m, F.concat_ws("*", h, wd), F.concat_ws("*", h, m), F.concat_ws("*", wd, m))
    return df.select("station_id", "datetime", active.alias("active"))


CALENDAR_INTERACTIONS_SQL = f"""
WITH p AS (SELECT station_id, datetime, 'h' || hour({_TS}) AS h, 'wd' || (isodow({_TS}) - 1) AS wd,
             'm' || month({_TS}) AS m FROM bike_hours)
SELECT station_id, datetime, [h, wd, m, h || '*' || wd, h || '*' || m, wd || '*' || m] AS active FROM p
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather measures centred and divided by their population sd."""
    df = read_table(spark, data_dir, "bike_hours").select("station_id", "datetime", *WEATHER)
    return _standard_scale(df, WEATHER).select("station_id", "datetime", *[f"{c}_z" for c in WEATHER])


STANDARD_SCALE_SQL = "SELECT station_id, datetime, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}_z"
    for c in WEATHER
) + " FROM bike_hours"


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric demand columns."""
    return pr.correlation_matrix(read_table(spark, data_dir, "bike_hours"), DEMAND_NUMERIC)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_samp({x}) * stddev_samp({y}) > 0 "
    f"THEN greatest(-1.0, least(1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END AS r "
    f"FROM bike_hours WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for x in DEMAND_NUMERIC
    for y in DEMAND_NUMERIC
)


def temperature_demand_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of demand on temperature per station, with its fit quality.

    Coefficients come from one partial aggregation per station; the errors
    need a second pass over the rows joined to their station's line.
    """
    df = read_table(spark, data_dir, "bike_hours").where(F.col("count").isNotNull() & F.col("temp").isNotNull())
    coef = df.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop("temp", "count"), F.var_pop("temp")).alias("_b"),
        F.avg("temp").alias("_mx"),
        F.avg("count").alias("_my"),
        F.var_pop("count").alias("_vy"),
    )
    coef = coef.select(
        "station_id", "n", "_vy",
        F.when(F.col("_b").isNotNull() & (F.col("n") >= 2), F.col("_b")).alias("slope"),
    ).join(coef.select("station_id", "_mx", "_my"), "station_id")
    coef = coef.withColumn(
        "intercept", F.when(F.col("slope").isNull(), F.col("_my")).otherwise(F.col("_my") - F.col("slope") * F.col("_mx"))
    )
    fitted = df.join(coef, "station_id").withColumn(
        "_e", F.col("count") - (F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("temp"))
    )
    return fitted.groupBy("station_id", "n", "slope", "intercept", "_vy").agg(
        F.avg(F.col("_e") * F.col("_e")).alias("mse"), F.avg(F.abs("_e")).alias("mae")
    ).select(
        "station_id", "n", "slope", "intercept", "mse", "mae",
        F.when(F.col("_vy") > 0, 1 - F.col("mse") / F.col("_vy")).alias("r2"),
    )


TEMPERATURE_DEMAND_LINE_SQL = """
WITH c AS (SELECT station_id, count(*) AS n,
             CASE WHEN var_pop(temp) > 0 AND count(*) >= 2 THEN covar_pop(temp, count) / var_pop(temp) END AS slope,
             avg(temp) AS mx, avg(count) AS my, var_pop(count) AS vy
           FROM bike_hours WHERE count IS NOT NULL AND temp IS NOT NULL GROUP BY station_id),
l AS (SELECT *, CASE WHEN slope IS NULL THEN my ELSE my - slope * mx END AS intercept FROM c),
e AS (SELECT l.station_id, l.n, l.slope, l.intercept, l.vy,
             b.count - (l.intercept + coalesce(l.slope, 0.0) * b.temp) AS e
      FROM bike_hours b JOIN l ON b.station_id = l.station_id WHERE b.count IS NOT NULL AND b.temp IS NOT NULL)
SELECT station_id, n, slope, intercept, avg(e * e) AS mse, avg(abs(e)) AS mae,
  CASE WHEN vy > 0 THEN 1 - avg(e * e) / vy END AS r2
FROM e GROUP BY station_id, n, slope, intercept, vy
"""
