"""The accident cleaning recipe: from delivered records to the clean table.

Order matters, since each step sees the fills of the earlier ones:

1. ``second_road_number``: null becomes the text ``-1``.
2. ``road_type``: mode of the same ``first_road_class``.
3. ``weather_conditions``: mode of the same ``road_surface_conditions`` as
   delivered (its sentinel still an ordinary group).
4. ``light_conditions``: unknown lighting is drawn from complete night-time
   donor rows (hot deck).
5. ``road_surface_conditions``: the sentinel becomes the mode of the same,
   already filled, weather.
6. ``trunk_road_flag``: the sentinel is predicted by a penalised logistic
   model on speed limit and road type.
7. ``lsoa_of_accident_location``: ``-1`` becomes the mode of the row's
   latitude/longitude decile cell.
8. ``local_authority_highway``: ``-1`` becomes the mode of the same police
   force.

Then copies under new keys are dropped (the smallest key survives), unused
columns are dropped, and count outliers are removed with the adaptive z
cutoff, first on casualties, then on vehicles over the survivors.

Each fit reads bounded statistics (modes per group, donor shares, model
coefficients, quantile edges, cutoffs) and applies them as literals or small
broadcast tables. Whole accident rows are shuffled to find copy groups and,
where an accident was delivered more than once, to reduce its deliveries to the
current record. Both results are written to the shared checkpoint folder, so
the later fits start from files instead of re-running those shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.operators.dedup import drop_duplicates, latest_per_key, reduce_repeated
from spruce.operators.impute import (
    fit_text_modes,
    grid_cells,
    impute_constant,
    impute_group_mode,
    impute_hot_deck,
    no_nulls,
)
from spruce.operators.model import fit_logistic, fit_weighted_rows, linear_score
from spruce.operators.outliers import adaptive_z_filter
from spruce.operators.small import bounded_collect
from spruce.session import materialize
from spruce.sources.accidents import ARRIVAL, KEY

# Sentinel texts and labels of the accident feed.
MISSING = "Data missing or out of range"
LIGHT_UNKNOWN = "Darkness - lighting unknown"
UNKNOWN_CODE = "-1"
DAYLIGHT = "Daylight"
TRUNK = "Trunk (Roads managed by Highways England)"
NON_TRUNK = "Non-trunk"
# Speed limits as an ordinal feature of the trunk-road model.
SPEED_ORDINAL = {20: 0, 30: 1, 40: 2, 50: 3, 60: 4, 70: 5}

# Columns that identify a delivery rather than describe an accident.
IDENTITY_COLUMNS = ("accident_index", "accident_reference", "received_at")
DROPPED_COLUMNS = ("accident_year", "accident_reference", "location_easting_osgr", "location_northing_osgr")

IMPUTE_STEPS = (
    "second_road_number",
    "road_type",
    "weather_conditions",
    "light_conditions",
    "road_surface_conditions",
    "trunk_road_flag",
    "lsoa_of_accident_location",
    "local_authority_highway",
)

HOT_DECK_SEED = 2011


def current_records(raw: DataFrame) -> DataFrame:
    """Per accident key, the latest delivered row."""
    return latest_per_key(raw, KEY, ARRIVAL)


@dataclass
class TrunkModel:
    intercept: float
    speed: float
    road_levels: list[str]
    road_coefficients: list[float]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), ("speed_limit", self.speed)] + [
            (f"road_type_{lvl}", c) for lvl, c in zip(self.road_levels, self.road_coefficients)
        ]

    def score(self) -> Column:
        return linear_score(_trunk_features(self.road_levels), self.intercept, [self.speed, *self.road_coefficients])


def _speed_ordinal() -> Column:
    m = F.create_map(*[x for k, v in SPEED_ORDINAL.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col("speed_limit"))


def _trunk_features(levels: list[str]) -> list[Column]:
    return [_speed_ordinal()] + [F.coalesce(F.col("road_type") == F.lit(v), F.lit(False)).cast("int") for v in levels]


def fit_trunk_model(df: DataFrame) -> TrunkModel:
    """Fit the trunk-road model on rows whose flag is known and whose
    features are complete. Road-type indicators cover every level seen in
    training except the smallest; the same vocabulary scores the rest.

    One aggregate reduces the training rows to (speed ordinal, road type,
    label) counts; the vocabulary and the design matrix come from that small
    table, which is solved exactly."""
    complete = _speed_ordinal().isNotNull() & F.col("road_type").isNotNull()
    train = df.where(F.col("trunk_road_flag").isin(NON_TRUNK, TRUNK) & complete)
    label = (F.col("trunk_road_flag") == F.lit(TRUNK)).cast("int")
    reduced = train.groupBy(_speed_ordinal().alias("s"), F.col("road_type"), label.alias("y")).agg(
        F.count(F.lit(1)).alias("w")
    )
    rows = bounded_collect(reduced)
    if rows is None:
        levels = sorted((r[0] for r in train.select("road_type").distinct().collect()), key=lambda s: s.encode("utf-8"))[1:]
        intercept, coefs = fit_logistic(train, _trunk_features(levels), label, C=1.0)
        return TrunkModel(intercept, coefs[0], levels, coefs[1:])
    return trunk_model_from_counts([(r["s"], r["road_type"], r["y"], r["w"]) for r in rows])


def trunk_model_from_counts(rows: list[tuple[int, str, int, int]]) -> TrunkModel:
    """The trunk model from ``(speed ordinal, road type, label, rows)`` counts."""
    levels = sorted({r[1] for r in rows}, key=lambda s: s.encode("utf-8"))[1:]
    X = np.array([[r[0]] + [1.0 if r[1] == lv else 0.0 for lv in levels] for r in rows], dtype=float).reshape(
        len(rows), 1 + len(levels)
    )
    y = np.array([r[2] for r in rows], dtype=float)
    w = np.array([r[3] for r in rows], dtype=float)
    intercept, coefs = fit_weighted_rows(X, y, w, C=1.0)
    return TrunkModel(intercept, coefs[0], levels, coefs[1:])


def fit_middle_steps(df: DataFrame) -> dict | None:
    """The fits of steps 4-6 in one pass over the rows after steps 1-3.

    Each reads columns the other two do not change (step 4 changes only
    the lighting, step 5 only the surface), so fitting them together gives
    what fitting them in turn gives: the donor count per lighting value, the
    (weather, surface) counts behind the surface modes, and the trunk
    model's reduced training rows. None when the counts are too many to
    collect, in which case the steps fit one by one.
    """
    light = F.when(F.col("light_conditions") != F.lit(LIGHT_UNKNOWN), F.col("light_conditions"))
    d = df.withColumn("light_conditions", light)
    donors = (F.col("light_conditions") != F.lit(DAYLIGHT)) & no_nulls(d.columns)
    surface = F.when(F.col("road_surface_conditions") != F.lit(MISSING), F.col("road_surface_conditions"))
    speed = _speed_ordinal()
    train = F.col("trunk_road_flag").isin(NON_TRUNK, TRUNK) & speed.isNotNull() & F.col("road_type").isNotNull()
    label = (F.col("trunk_road_flag") == F.lit(TRUNK)).cast("int")

    def entry(kind: str, a, b, c) -> Column:
        return F.struct(
            F.lit(kind).alias("k"), a.cast("string").alias("a"), b.cast("string").alias("b"), c.cast("string").alias("c")
        )

    none = F.lit(None)
    cells = F.array(
        F.when(donors, entry("light", F.col("light_conditions"), none, none)),
        F.when(surface.isNotNull() & F.col("weather_conditions").isNotNull(), entry("surface", F.col("weather_conditions"), surface, none)),
        F.when(train, entry("trunk", speed, F.col("road_type"), label)),
    )
    counted = (
        d.select(F.explode(cells).alias("x"))
        .where(F.col("x").isNotNull())
        .select("x.*")
        .groupBy("k", "a", "b", "c")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = bounded_collect(counted)
    if rows is None:
        return None
    donor_counts = sorted((r["a"], r["n"]) for r in rows if r["k"] == "light")
    best: dict[str, tuple[int, str]] = {}
    for r in rows:
        if r["k"] == "surface":
            cand = (-r["n"], r["b"].encode("utf-8"))
            if r["a"] not in best or cand < best[r["a"]]:
                best[r["a"]] = cand
    surface_modes = [(w, m.decode("utf-8")) for w, (_, m) in best.items()]
    trunk_rows = [(int(r["a"]), r["b"], int(r["c"]), r["n"]) for r in rows if r["k"] == "trunk"]
    return {
        "light_conditions": donor_counts,
        "road_surface_conditions": surface_modes,
        "trunk_road_flag": trunk_model_from_counts(trunk_rows),
    }


def fill_trunk_flag(df: DataFrame, model: TrunkModel) -> DataFrame:
    complete = _speed_ordinal().isNotNull() & F.col("road_type").isNotNull()
    predicted = F.when(model.score() > 0, F.lit(TRUNK)).otherwise(F.lit(NON_TRUNK))
    fill = F.when((F.col("trunk_road_flag") == F.lit(MISSING)) & complete, predicted).otherwise(F.col("trunk_road_flag"))
    return df.withColumn("trunk_road_flag", fill)


def hash_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in IDENTITY_COLUMNS]


def fill_light(df: DataFrame, seed: int = HOT_DECK_SEED, donor_counts: list | None = None) -> DataFrame:
    df = df.withColumn("light_conditions", F.when(F.col("light_conditions") != F.lit(LIGHT_UNKNOWN), F.col("light_conditions")))
    donors = F.col("light_conditions") != F.lit(DAYLIGHT)
    return impute_hot_deck(df, "light_conditions", donors, hash_columns(df), seed=seed, donor_counts=donor_counts)


def fill_lsoa(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "lsoa_of_accident_location",
        F.when(F.col("lsoa_of_accident_location") != F.lit(UNKNOWN_CODE), F.col("lsoa_of_accident_location")),
    )
    lat_bin, lon_bin = grid_cells(df, "latitude", "longitude", 10)
    cells = df.withColumns({"__lat_bin": lat_bin, "__lon_bin": lon_bin})
    return impute_group_mode(cells, "lsoa_of_accident_location", ["__lat_bin", "__lon_bin"]).drop("__lat_bin", "__lon_bin")


@dataclass
class ImputeState:
    """What the imputation steps fitted, kept for reports and inspection."""

    trunk_model: TrunkModel | None = None
    extras: dict = field(default_factory=dict)


# Mode steps whose inputs no earlier step changes, so they can be fitted
# together on the current records: (step, value, group, sentinels).
SHARED_MODE_FITS = (
    ("road_type", "road_type", "first_road_class", ()),
    ("weather_conditions", "weather_conditions", "road_surface_conditions", ()),
    ("local_authority_highway", "local_authority_highway", "police_force", (UNKNOWN_CODE,)),
)


def apply_step(df: DataFrame, step: str, state: ImputeState | None = None, seed: int = HOT_DECK_SEED) -> DataFrame:
    """Apply one named imputation step to ``df``."""
    fitted = state.extras.get(step) if state is not None else None
    if step == "second_road_number":
        return impute_constant(df, "second_road_number", UNKNOWN_CODE)
    if step == "road_type":
        return impute_group_mode(df, "road_type", ["first_road_class"], fitted=fitted)
    if step == "weather_conditions":
        return impute_group_mode(df, "weather_conditions", ["road_surface_conditions"], fitted=fitted)
    if step == "light_conditions":
        return fill_light(df, seed, donor_counts=fitted)
    if step == "road_surface_conditions":
        return impute_group_mode(df, "road_surface_conditions", ["weather_conditions"], sentinels=[MISSING], fitted=fitted)
    if step == "trunk_road_flag":
        model = fitted if fitted is not None else fit_trunk_model(df)
        if state is not None:
            state.trunk_model = model
        return fill_trunk_flag(df, model)
    if step == "lsoa_of_accident_location":
        return fill_lsoa(df)
    if step == "local_authority_highway":
        return impute_group_mode(df, "local_authority_highway", ["police_force"], sentinels=[UNKNOWN_CODE], fitted=fitted)
    raise ValueError(f"unknown imputation step {step!r}")


def impute(current: DataFrame, until: str | None = None, state: ImputeState | None = None, seed: int = HOT_DECK_SEED) -> DataFrame:
    """Apply the imputation steps in order, stopping before ``until`` (all of
    them when None). ``current`` should already be materialized.

    The mode steps listed in ``SHARED_MODE_FITS`` read only columns that no
    earlier step changes, so their modes are fitted in one pass over
    ``current`` up front; steps 4-6 are fitted together on the rows after
    steps 1-3 (``fit_middle_steps``); every fit sees the fills it depends on."""
    state = state if state is not None else ImputeState()
    steps = list(IMPUTE_STEPS) if until is None else list(IMPUTE_STEPS[: IMPUTE_STEPS.index(until)])
    shared = [(step, value, group, sent) for step, value, group, sent in SHARED_MODE_FITS if step in steps]
    if len(shared) > 1:
        fits = fit_text_modes(current, [(v, g, s) for _, v, g, s in shared])
        for step, value, group, _ in shared:
            if fits[(value, group)] is not None:
                state.extras[step] = fits[(value, group)]
    df = current
    middle = ("light_conditions", "road_surface_conditions", "trunk_road_flag")
    for step in steps:
        if step == middle[0] and all(m in steps for m in middle):
            fits = fit_middle_steps(df)
            if fits is not None:
                state.extras.update(fits)
        df = apply_step(df, step, state, seed)
    return df


def deduplicate(imputed: DataFrame, copies_col: str | None = None) -> DataFrame:
    """Drop copies under new keys: rows equal outside the identity columns."""
    return drop_duplicates(imputed, KEY, exclude=[c for c in IDENTITY_COLUMNS if c != KEY], copies_col=copies_col)


def prune(df: DataFrame) -> DataFrame:
    return df.drop(*DROPPED_COLUMNS)


@dataclass
class CleanResult:
    current: DataFrame
    before_dedup: DataFrame
    before_outliers: DataFrame
    after_casualty_filter: DataFrame
    clean: DataFrame
    casualty_cutoff: int | None
    vehicle_cutoff: int | None
    state: ImputeState


def outlier_passes(before: DataFrame) -> tuple[DataFrame, DataFrame, int | None, int | None]:
    """The two adaptive z passes: casualties, then vehicles over survivors."""
    after_cas, k_cas = adaptive_z_filter(before, "number_of_casualties", 1.0)
    # ``before`` is a written stage and the pass a literal-cutoff filter over
    # it, so re-reading it is cheaper than writing the survivors again.
    after_veh, k_veh = adaptive_z_filter(after_cas, "number_of_vehicles", 1.0)
    return after_cas, after_veh, k_cas, k_veh


def clean_accidents(raw: DataFrame, seed: int = HOT_DECK_SEED, stop_before_outliers: bool = False) -> CleanResult:
    """Run the whole recipe on delivered rows (``read_raw_accidents``)."""
    current = materialize(reduce_repeated(raw, [KEY], current_records), "current_records")
    state = ImputeState()
    imputed = impute(current, None, state, seed)
    before_outliers = materialize(prune(deduplicate(imputed)), "deduplicated")
    if stop_before_outliers:
        return CleanResult(current, imputed, before_outliers, before_outliers, before_outliers, None, None, state)
    after_cas, clean, k_cas, k_veh = outlier_passes(before_outliers)
    return CleanResult(current, imputed, before_outliers, after_cas, clean, k_cas, k_veh, state)
