"""Jobs of the cleaning recipe: each imputation step on its own input, the
fitted trunk-road model, duplicate handling, outlier statistics and the
clean table with its quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from spruce.jobs.common import CURRENT_SQL, raw_accidents
from spruce.operators.dedup import find_duplicates
from spruce.operators.impute import grid_cells
from spruce.operators.lof import local_outlier_factor as _lof
from spruce.operators.outliers import adaptive_z_filter, zscores
from spruce.operators.small import local_table
from spruce.operators.stats import box_stats as _box_stats
from spruce.operators.stats import histogram, kernel_density as _kde, skewness
from spruce.plans import clean as recipe
from spruce.session import materialize

COUNT_COLUMNS = ["number_of_casualties", "number_of_vehicles"]


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(recipe.current_records(raw_accidents(spark, tables_dir)), "current_records")


def _step(spark: SparkSession, tables_dir: str, step: str, column: str | None = None) -> DataFrame:
    before = recipe.impute(_current(spark, tables_dir), until=step)
    return recipe.apply_step(before, step).select("accident_index", column or step)


def _before_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipe.impute(_current(spark, tables_dir))


def _before_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(recipe.prune(recipe.deduplicate(_before_dedup(spark, tables_dir))), "deduplicated")


def impute_road_type_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing road types filled with the mode of the same first road class."""
    return _step(spark, tables_dir, "road_type")


def _mode_sql(source: str, value: str, group: str) -> str:
    return f"""SELECT g, v FROM (
    SELECT {group} AS g, {value} AS v, count(*) AS n FROM {source}
    WHERE {group} IS NOT NULL AND {value} IS NOT NULL GROUP BY {group}, {value})
  QUALIFY row_number() OVER (PARTITION BY g ORDER BY n DESC, v) = 1"""


IMPUTE_ROAD_TYPE_MODE_SQL = f"""WITH {CURRENT_SQL},
best AS ({_mode_sql("cur", "road_type", "first_road_class")})
SELECT accident_index, coalesce(road_type, best.v) AS road_type FROM cur LEFT JOIN best ON cur.first_road_class = best.g"""


def impute_weather_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing weather filled with the mode of the same road surface."""
    return _step(spark, tables_dir, "weather_conditions")


_WEATHER_FILLED_SQL = f"""{CURRENT_SQL},
wbest AS ({_mode_sql("cur", "weather_conditions", "road_surface_conditions")}),
w AS (
  SELECT cur.* REPLACE (coalesce(weather_conditions, wbest.v) AS weather_conditions)
  FROM cur LEFT JOIN wbest ON cur.road_surface_conditions = wbest.g)"""

IMPUTE_WEATHER_MODE_SQL = f"WITH {_WEATHER_FILLED_SQL}\nSELECT accident_index, weather_conditions FROM w"


def impute_light_hot_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown lighting drawn from complete night-time donor rows."""
    return _step(spark, tables_dir, "light_conditions")


def impute_surface_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown road surfaces filled with the mode of the same, filled, weather."""
    return _step(spark, tables_dir, "road_surface_conditions")


IMPUTE_SURFACE_MODE_SQL = f"""WITH {_WEATHER_FILLED_SQL},
s AS (SELECT w.* REPLACE (nullif(road_surface_conditions, 'Data missing or out of range') AS road_surface_conditions) FROM w),
sbest AS ({_mode_sql("s", "road_surface_conditions", "weather_conditions")})
SELECT accident_index, coalesce(road_surface_conditions, sbest.v) AS road_surface_conditions
FROM s LEFT JOIN sbest ON s.weather_conditions = sbest.g"""


def impute_trunk_flag_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown trunk-road flags predicted by the penalised logistic model."""
    return _step(spark, tables_dir, "trunk_road_flag")


def trunk_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted trunk-road model as (term, coefficient) rows."""
    before = recipe.impute(_current(spark, tables_dir), until="trunk_road_flag")
    model = recipe.fit_trunk_model(before)
    return local_table(spark, model.terms(), "term string, coefficient double")


def location_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile bins of latitude and longitude: the grid of the area-code fill."""
    before = recipe.impute(_current(spark, tables_dir), until="lsoa_of_accident_location")
    lat_bin, lon_bin = grid_cells(before, "latitude", "longitude", 10)
    return before.select("accident_index", lat_bin.alias("lat_bin"), lon_bin.alias("lon_bin"))


def _decile_edges_sql(col: str) -> str:
    qs = ", ".join(str(i / 10) for i in range(1, 10))
    return f"SELECT DISTINCT unnest(quantile_cont({col}, [{qs}])) AS e FROM cur"


LOCATION_QUANTILE_BINS_SQL = f"""WITH {CURRENT_SQL},
lat_e AS ({_decile_edges_sql("latitude")}),
lon_e AS ({_decile_edges_sql("longitude")})
SELECT accident_index,
  CASE WHEN latitude IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM lat_e WHERE e < latitude) AS INTEGER) END AS lat_bin,
  CASE WHEN longitude IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM lon_e WHERE e < longitude) AS INTEGER) END AS lon_bin
FROM cur"""


def impute_lsoa_grid_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown area codes filled with the mode of the row's decile cell."""
    return _step(spark, tables_dir, "lsoa_of_accident_location")


IMPUTE_LSOA_GRID_MODE_SQL = f"""WITH {CURRENT_SQL},
lat_e AS ({_decile_edges_sql("latitude")}),
lon_e AS ({_decile_edges_sql("longitude")}),
cells AS (
  SELECT accident_index, nullif(lsoa_of_accident_location, '-1') AS code,
    CASE WHEN latitude IS NULL THEN NULL ELSE (SELECT count(*) FROM lat_e WHERE e < latitude) END AS a,
    CASE WHEN longitude IS NULL THEN NULL ELSE (SELECT count(*) FROM lon_e WHERE e < longitude) END AS b
  FROM cur),
best AS (
  SELECT a, b, code FROM (
    SELECT a, b, code, count(*) AS n FROM cells WHERE a IS NOT NULL AND b IS NOT NULL AND code IS NOT NULL GROUP BY a, b, code)
  QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY n DESC, code) = 1)
SELECT accident_index, coalesce(cells.code, best.code) AS lsoa_of_accident_location
FROM cells LEFT JOIN best ON cells.a = best.a AND cells.b = best.b"""


def impute_highway_by_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown highway authorities filled with the mode of the same force."""
    return _step(spark, tables_dir, "local_authority_highway")


IMPUTE_HIGHWAY_BY_FORCE_SQL = f"""WITH {CURRENT_SQL},
h AS (SELECT cur.* REPLACE (nullif(local_authority_highway, '-1') AS local_authority_highway) FROM cur),
best AS ({_mode_sql("h", "local_authority_highway", "police_force")})
SELECT accident_index, coalesce(local_authority_highway, best.v) AS local_authority_highway
FROM h LEFT JOIN best ON h.police_force = best.g"""


def find_duplicate_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of copy groups (equal outside the identity columns)."""
    imputed = _before_dedup(spark, tables_dir)
    return find_duplicates(imputed, "accident_index", exclude=["accident_reference", "received_at"])


def drop_duplicate_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per copy group, the smallest key, with the group's size."""
    imputed = _before_dedup(spark, tables_dir)
    return recipe.deduplicate(imputed, copies_col="copies").select("accident_index", "copies")


def zscore_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute z-scores of the casualty and vehicle counts."""
    before = _before_outliers(spark, tables_dir)
    z = zscores(before, {"number_of_casualties": "z_casualties", "number_of_vehicles": "z_vehicles"})
    return z.select("accident_index", "z_casualties", "z_vehicles")


def adaptive_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors of the two adaptive z passes, with the cutoffs used."""
    before = _before_outliers(spark, tables_dir)
    after_cas, k_cas = adaptive_z_filter(before, "number_of_casualties", 1.0)
    after_veh, k_veh = adaptive_z_filter(after_cas, "number_of_vehicles", 1.0)
    return after_veh.select(
        "accident_index", F.lit(k_cas).cast("int").alias("casualty_cutoff"), F.lit(k_veh).cast("int").alias("vehicle_cutoff")
    )


def outlier_rows_fixed_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme values at fixed cutoffs: z >= 5 for casualties, z >= 3 for
    vehicles, stacked and counted by value."""
    before = _before_outliers(spark, tables_dir)
    z = zscores(before, {"number_of_casualties": "z_c", "number_of_vehicles": "z_v"})
    cas = z.where(F.col("z_c") >= 5).select(F.lit("number_of_casualties").alias("column"), F.col("number_of_casualties").alias("value"))
    veh = z.where(F.col("z_v") >= 3).select(F.lit("number_of_vehicles").alias("column"), F.col("number_of_vehicles").alias("value"))
    return cas.unionByName(veh).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def local_outlier_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local outlier factor (k = 20) on the two counts, flagged above 1.5."""
    before = _before_outliers(spark, tables_dir)
    return _lof(before, "accident_index", "number_of_casualties", "number_of_vehicles", k=20, threshold=1.5)


def skewness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected sample skewness of the two counts."""
    return skewness(_before_outliers(spark, tables_dir), COUNT_COLUMNS)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the two counts."""
    return _box_stats(_before_outliers(spark, tables_dir), COUNT_COLUMNS)


def histogram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freedman-Diaconis histogram of casualties per accident."""
    return histogram(_before_outliers(spark, tables_dir), "number_of_casualties")


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of casualties per accident on 200 points."""
    return _kde(_before_outliers(spark, tables_dir), "number_of_casualties")


def clean_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean accident table."""
    return recipe.clean_accidents(raw_accidents(spark, tables_dir)).clean


# Missing tests per imputed column, as the quality report counts them.
MISSING_TESTS = {
    "second_road_number": [],
    "road_type": [],
    "weather_conditions": [],
    "light_conditions": [recipe.LIGHT_UNKNOWN],
    "road_surface_conditions": [recipe.MISSING],
    "trunk_road_flag": [recipe.MISSING],
    "lsoa_of_accident_location": [recipe.UNKNOWN_CODE],
    "local_authority_highway": [recipe.UNKNOWN_CODE],
}


def _missing_counts(df: DataFrame) -> dict[str, int]:
    aggs = [
        F.count_if(F.col(c).isNull() | F.col(c).isin(s) if s else F.col(c).isNull()).alias(c) for c, s in MISSING_TESTS.items()
    ]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs).first()
    return row.asDict()


def clean_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values before and after cleaning, and rows in and out of
    each removing stage."""
    res = recipe.clean_accidents(raw_accidents(spark, tables_dir))
    before = _missing_counts(res.current)
    after = _missing_counts(res.clean)
    n_before_out = res.before_outliers.count()
    n_after_cas = res.after_casualty_filter.count()
    rows = [(f"missing_{c}", before[c], after[c]) for c in MISSING_TESTS]
    rows += [
        ("rows_dedup", before["__rows"], n_before_out),
        ("rows_casualty_filter", n_before_out, n_after_cas),
        ("rows_vehicle_filter", n_after_cas, after["__rows"]),
    ]
    return local_table(spark, rows, "check string, before bigint, after bigint")
