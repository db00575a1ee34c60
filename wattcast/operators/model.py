"""The forecast model over many series: specification, design rows, fit and prediction.

* ``design_rows`` turns a frame (keys, ds, y, regressors, regime flags) into a long,
  sparse table ``(group.., ds, feature, kind, component, prior_key, value)``: Fourier
  terms from ``ds``, holiday indicators from a broadcast event-day table (bounded by the
  calendar, not by the data) and raw regressor values.
* ``fit_models`` shuffles the frame's rows by group (series, or series x fold x trial), one
  narrow row per day, and runs the numpy MAP solver once per group with ``applyInPandas``,
  which builds the same design as a matrix. The result is the model table: one row per
  group, with changepoints and terms as arrays of structs.
* ``predict`` stays in the JVM: the trend is an ``aggregate`` over the changepoint array
  and the components are a join of design rows with the terms, summed per component.

A monthly observation may cover only some days of its month (``n_days``). Monthly models therefore
describe demand per ``STANDARD_MONTH`` of days, and an observation weighs as much as the share of the
month that it covers; predictions are for whole months of their own length.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.operators.calendars import REGIME_COLUMNS
from wattcast.operators.gradual_solver import fit_gradually
from wattcast.operators.solver import PRIOR_FLOOR, changepoint_rows, fit_map

SERIES_KEYS = ["area_code", "sector"]
STANDARD_MONTH = 365.25 / 12
# What short histories can't tell: growth per year, as a share of the highest demand, and the size of a
# seasonality of which less than one period was seen.
YEARLY_GROWTH = 0.1
UNSEEN_SEASONALITY = 0.1
# What a degree, or a degree day, may change. It matters where hardly any hot or cold days were seen.
PER_DEGREE = {"temperature": 0.02, "hdd": 0.02, "cdd": 0.02}
WEATHER_REGRESSORS = ["temperature", "hdd", "cdd", "sat_reg", "sun_reg"]
MONTH_COLUMNS = ["is_jan", "is_feb", "is_mar", "is_apr", "is_may", "is_jun",
                 "is_jul", "is_aug", "is_sep", "is_oct", "is_nov", "is_dec"]
CALENDAR_REGRESSORS = MONTH_COLUMNS + ["is_leap", "weekdays"]
# Regressors of each sector's monthly model.
MONTHLY_REGRESSORS = {
    "Non-domestic": ["gdp", "abnormal", "covid_1", "covid_2", "covid_3"] + CALENDAR_REGRESSORS,
    "Domestic": ["energy_cap", "population", "covid_1", "covid_2", "covid_3", "covid_4", "covid_5"]
    + CALENDAR_REGRESSORS,
}


@dataclass(frozen=True)
class Seasonality:
    name: str
    period: float
    order: int
    condition: str | None = None


# Daily seasonalities: (name, period in days, Fourier order, regime flag that switches it on).
DAILY_SEASONALITIES = (
    Seasonality("yearly", 365.25, 10),
    Seasonality("weekly", 7.0, 3),
    Seasonality("weekly_covid_addition", 7.0, 3, "weekly_covid_addition"),
    Seasonality("yearly_covid_addition", 730.5, 15, "yearly_covid_addition"),
    Seasonality("weekly_post_covid_addition", 7.0, 3, "weekly_post_covid_addition"),
    Seasonality("weekly_new_normal", 7.0, 3, "weekly_new_normal"),
    Seasonality("yearly_post_covid_addition", 365.25, 10, "yearly_post_covid_addition"),
)


@dataclass(frozen=True)
class ModelSpec:
    """What a model contains and its default priors; trial parameters override priors."""

    grain: str
    seasonalities: tuple[Seasonality, ...] = ()
    regressors: dict[str, tuple[str, ...]] | tuple[str, ...] = ()
    holidays: bool = False
    changepoint_prior_scale: float = 0.05
    changepoint_range: float = 0.8
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    n_changepoints: int = 25
    interval_width: float = 0.8
    uncertainty_samples: int = 1000
    flags: tuple[str, ...] = field(default=())
    regressor_priors: tuple[tuple[str, float], ...] = ()

    def default_params(self) -> dict[str, float]:
        return dict(self.regressor_priors) | {
            "changepoint_prior_scale": self.changepoint_prior_scale,
            "changepoint_range": self.changepoint_range,
            "seasonality_prior_scale": self.seasonality_prior_scale,
            "holidays_prior_scale": self.holidays_prior_scale,
        }

    def regressors_for(self, sector: str | None = None) -> tuple[str, ...]:
        if isinstance(self.regressors, dict):
            return tuple(self.regressors.get(sector, ())) if sector else tuple(
                sorted({r for v in self.regressors.values() for r in v})
            )
        return tuple(self.regressors)

    def all_regressors(self) -> list[str]:
        return list(dict.fromkeys(self.regressors_for(None)))

    def seasonality_names(self) -> list[str]:
        return [s.name for s in self.seasonalities]


DAILY_SPEC = ModelSpec(
    grain="D", seasonalities=DAILY_SEASONALITIES, regressors=tuple(WEATHER_REGRESSORS),
    holidays=True, changepoint_range=0.8, flags=tuple(REGIME_COLUMNS),
)
MONTHLY_SPEC = ModelSpec(
    grain="M", regressors={k: tuple(v) for k, v in MONTHLY_REGRESSORS.items()},
    holidays=False, changepoint_range=0.9,
    # These run almost parallel to the trend. A tight prior keeps the two from growing against each other.
    regressor_priors=(("gdp", 0.5), ("energy_cap", 0.5), ("population", 0.5)),
)

# --- design rows ------------------------------------------------------------------

DESIGN_COLUMNS = ["ds", "feature", "kind", "component", "prior_key", "value"]


def days_since_epoch(ds: Column) -> Column:
    return F.datediff(ds, F.lit(dt.date(1970, 1, 1))).cast("double")


ITEM_TYPE = "struct<feature:string,kind:tinyint,component:string,omega:double,is_sin:boolean,active:boolean,value:double>"
# Kinds of design rows as small codes, so the wide rows carry one short string (the feature).
KIND_CODES = {"seasonality": 1, "holiday": 2, "regressor": 3}
PRIOR_KEYS = {"seasonality": "seasonality_prior_scale", "holiday": "holidays_prior_scale"}
HOLIDAY_LIST_TYPE = "array<struct<feature:string,holiday:string>>"


def holiday_days(event_days: DataFrame) -> DataFrame:
    """Per calendar day the (feature, holiday) pairs that cover it; bounded by the calendar."""
    return event_days.groupBy(F.col("day").alias("ds")).agg(
        F.array_distinct(F.collect_list(F.struct("feature", "holiday"))).alias("_hol")
    )


def _item(feature, kind: str, component=None, value=None, omega=None, is_sin=None, active=None) -> Column:
    def lit_or(c):
        return F.lit(c) if isinstance(c, str) or c is None or isinstance(c, (int, float, bool)) else c

    return F.struct(
        lit_or(feature).cast("string").alias("feature"), F.lit(KIND_CODES[kind]).cast("tinyint").alias("kind"),
        lit_or(component).cast("string").alias("component"),
        lit_or(omega).cast("double").alias("omega"), lit_or(is_sin).cast("boolean").alias("is_sin"),
        lit_or(active).cast("boolean").alias("active"), lit_or(value).cast("double").alias("value"),
    )


def design_items(spec: ModelSpec) -> Column:
    """All design terms of one frame row as one array, so a single explode builds the rows.

    Fourier terms carry their frequency and are evaluated after the explode; holiday terms
    come from the row's ``_hol`` list (joined by day); regressor terms carry the raw value
    and are kept only for the sectors whose model uses them.
    """
    parts = []
    items = []
    for s in spec.seasonalities:
        on = F.lit(True) if s.condition is None else F.coalesce(F.col(s.condition), F.lit(False))
        for n in range(1, s.order + 1):
            for is_sin, label in ((True, "sin"), (False, "cos")):
                items.append(_item(f"{s.name}_{label}{n}", "seasonality",
                                   omega=2.0 * math.pi * n / s.period, is_sin=is_sin, active=on))
    for r in spec.all_regressors():
        item = _item(r, "regressor", value=F.col(r))
        if isinstance(spec.regressors, dict):
            sectors = [sec for sec, names in spec.regressors.items() if r in names]
            item = F.when(F.col("sector").isin(sectors), item)
        items.append(item)
    if items:
        parts.append(F.array(*items).cast(f"array<{ITEM_TYPE}>"))
    if spec.holidays:
        hol = F.coalesce(F.col("_hol"), F.array().cast(HOLIDAY_LIST_TYPE))
        parts.append(F.transform(hol, lambda h: _item(h["feature"], "holiday", h["holiday"], value=1.0))
                     .cast(f"array<{ITEM_TYPE}>"))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _with_holidays(frame: DataFrame, spec: ModelSpec, event_days: DataFrame | None) -> DataFrame:
    if spec.holidays and event_days is not None:
        return frame.join(F.broadcast(holiday_days(event_days)), "ds", "left")
    return frame.withColumn("_hol", F.lit(None).cast(HOLIDAY_LIST_TYPE))


def design_rows(frame: DataFrame, spec: ModelSpec, group: list[str], event_days: DataFrame | None = None) -> DataFrame:
    """Long design rows ``(group.., ds, feature, kind, component, prior_key, value)`` of a frame.

    Fourier terms of switched-off conditional seasonalities and days without events are
    left out (sparse). Regressor rows keep every value (zeros and nulls too): the fit needs
    zeros to tell binary columns apart, and a null regressor makes that day unusable.
    """
    items = _with_holidays(frame, spec, event_days).select(*group, "ds", F.explode(design_items(spec)).alias("d"))
    items = items.where(F.col("d").isNotNull() & F.coalesce(F.col("d.active"), F.lit(True)))
    arg = F.col("d.omega") * days_since_epoch(F.col("ds"))
    value = F.when(F.col("d.kind") == KIND_CODES["seasonality"],
                   F.when(F.col("d.is_sin"), F.sin(arg)).otherwise(F.cos(arg))).otherwise(F.col("d.value"))
    x = items.select(*group, "ds", "d.feature", "d.kind", "d.component", value.alias("value"))
    kind = F.col("kind")
    seasonality = F.regexp_replace(F.col("feature"), "_(sin|cos)[0-9]+$", "")
    return x.select(
        *group, "ds", "feature",
        F.when(kind == 1, "seasonality").when(kind == 2, "holiday").otherwise("regressor").alias("kind"),
        F.when(kind == 1, seasonality).when(kind == 2, F.col("component")).otherwise(F.col("feature")).alias("component"),
        F.when(kind == 1, PRIOR_KEYS["seasonality"]).when(kind == 2, PRIOR_KEYS["holiday"])
        .otherwise(F.col("feature")).alias("prior_key"),
        "value",
    )


# --- fit --------------------------------------------------------------------------

TERM_TYPE = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("prior", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
])
CHANGEPOINT_TYPE = T.StructType([
    T.StructField("ds", T.DateType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("delta", T.DoubleType()),
])
SEASONALITY_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("period", T.DoubleType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("condition", T.StringType()),
])
MODEL_FIELDS = [
    T.StructField("grain", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("t_scale_days", T.IntegerType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k_init", T.DoubleType()),
    T.StructField("m_init", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(CHANGEPOINT_TYPE)),
    T.StructField("terms", T.ArrayType(TERM_TYPE)),
    T.StructField("seasonalities", T.ArrayType(SEASONALITY_TYPE)),
    T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("objective", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("status", T.StringType()),
]


def model_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(group_fields + MODEL_FIELDS)


def _is_binary(v: np.ndarray) -> bool:
    return bool(np.all((v == 0) | (v == 1)))


def _design_matrix(obs: pd.DataFrame, spec: ModelSpec, regressors: list[str]) -> tuple[np.ndarray, pd.DataFrame]:
    """The design of one group's days and the kind, component and prior key of its columns.

    Seasonalities that are never on and holidays outside these days have no column.
    """
    days = (pd.to_datetime(obs["ds"]) - pd.Timestamp(0)).dt.days.to_numpy(float)
    columns: dict[str, np.ndarray] = {}
    meta: dict[str, tuple[str, str, str]] = {}
    for s in spec.seasonalities:
        on = np.ones(len(obs)) if s.condition is None else obs[s.condition].eq(True).to_numpy(float)
        if not on.any():
            continue
        for n in range(1, s.order + 1):
            for label, wave in (("sin", np.sin), ("cos", np.cos)):
                feature = f"{s.name}_{label}{n}"
                columns[feature] = on * wave(2.0 * math.pi * n / s.period * days)
                meta[feature] = ("seasonality", s.name, PRIOR_KEYS["seasonality"])
    for r in regressors:
        columns[r] = obs[r].to_numpy(float)
        meta[r] = ("regressor", r, r)
    for i, (features, holidays) in enumerate(zip(obs["_features"], obs["_holidays"], strict=True)):
        for feature, holiday in zip(features, holidays, strict=True) if features is not None else ():
            columns.setdefault(feature, np.zeros(len(obs)))[i] = 1.0
            meta.setdefault(feature, ("holiday", holiday, PRIOR_KEYS["holiday"]))
    X = np.column_stack(list(columns.values())) if columns else np.zeros((len(obs), 0))
    return X, pd.DataFrame.from_dict(meta, orient="index", columns=["kind", "component", "prior_key"])


def _fit_group(pdf: pd.DataFrame, group: list[str], spec: ModelSpec, shapes: dict | None = None,
               trials: list[tuple[dict, dict]] | None = None) -> pd.DataFrame:
    """One model row from one group's days, or one per trial: its keys and its parameters."""
    first = pdf.iloc[0]
    trials = trials or [({}, dict(first["params"]))]
    seasonalities = [{"name": s.name, "period": float(s.period), "order": int(s.order), "condition": s.condition}
                     for s in spec.seasonalities]
    regressors = spec.all_regressors()
    if isinstance(spec.regressors, dict):
        regressors = [r for r in regressors if r in spec.regressors.get(first["sector"], ())]
    # Days whose regressors are missing cannot be fitted; they are left out.
    obs = pdf.dropna(subset=["y", *regressors]).drop_duplicates("ds").sort_values("ds")
    out = dict({g: first[g] for g in group if g in pdf}, grain=spec.grain, start=None, t_scale_days=None, y_scale=None, k_init=None,
               m_init=None, k=None, m=None, sigma_obs=None, changepoints=[], terms=[], seasonalities=seasonalities,
               n_obs=len(obs), objective=None, iterations=0, status="ok")

    def unfitted(status: str) -> pd.DataFrame:
        return pd.DataFrame([out | keys | {"params": params, "status": status} for keys, params in trials])

    if len(obs) < 2:
        return unfitted("too_few_rows")
    ds = pd.to_datetime(obs["ds"]).to_numpy()
    y = obs["y"].to_numpy(float)
    weights = None
    if spec.grain == "M":
        length = pd.to_datetime(obs["ds"]).dt.days_in_month.to_numpy(float)
        covered = obs["n_days"].fillna(pd.Series(length, obs.index)).clip(lower=1).to_numpy(float)
        y, weights = y / covered * STANDARD_MONTH, covered / length
    start = ds[0]
    scale_days = int((ds[-1] - start) / np.timedelta64(1, "D"))
    t = ((ds - start) / np.timedelta64(1, "D")).astype(float) / scale_days
    y_scale = float(np.abs(y).max())
    if y_scale == 0:
        return unfitted("zero_series")
    ys = y / y_scale
    X, meta = _design_matrix(obs, spec, regressors)
    names, kinds, components = list(meta.index), list(meta["kind"]), list(meta["component"])
    mus = np.zeros(len(names))
    stds = np.ones(len(names))
    for j in range(len(names)):
        if kinds[j] == "regressor":
            v = X[:, j]
            sd = float(np.std(v, ddof=1)) if len(v) > 1 else float("nan")
            if not _is_binary(v) and np.isfinite(sd) and sd > 0:
                mus[j], stds[j] = float(v.mean()), sd
                X[:, j] = (v - mus[j]) / stds[j]
    shape = (shapes or {}).get(first["sector"], {}) if shapes else {}
    widest = np.array([PER_DEGREE.get(n, np.inf) for n in names]) * stds
    for j, n in enumerate(names):
        if n in shape and kinds[j] == "regressor":
            centre, unit = shape[n][2:]
            X[:, j] = (X[:, j] * stds[j] + mus[j] - centre) / unit
            mus[j], stds[j] = centre, unit
    unseen = np.zeros(len(names), bool)
    for season in spec.seasonalities:
        seen = len(obs) if season.condition is None else int(obs[season.condition].eq(True).sum())
        if seen < season.period:
            unseen |= meta["component"].eq(season.name).to_numpy()
    years = scale_days / 365.25
    fit = fit_gradually if spec.grain == "M" else fit_map
    models = []
    for keys, params in trials:
        priors = np.array([params.get(key, params.get("holidays_prior_scale", 10.0)) for key in meta["prior_key"]], float)
        priors[unseen] = UNSEEN_SEASONALITY
        priors = np.minimum(np.maximum(priors, PRIOR_FLOOR), widest)
        means = np.zeros(len(names))
        for j, n in enumerate(names):
            if n in shape:
                means[j], priors[j] = shape[n][:2]
        tau = float(params.get("changepoint_prior_scale", 0.05)) * min(1.0, years)
        rows = changepoint_rows(len(obs), float(params.get("changepoint_range", 0.8)), spec.n_changepoints)
        cp_t = t[rows]
        k, m, delta, beta, sigma, f, it, converged = fit(ys, t, X, cp_t, tau, priors, weights=weights, means=means,
                                                         slope_sd=max(min(5.0, YEARLY_GROWTH * years), 1e-3))
        cp_ds = pd.to_datetime(obs["ds"].to_numpy()[rows]) if len(rows) else []
        status = "single_day" if scale_days == 0 else "ok" if converged else "not_converged"
        models.append(out | keys | dict(
            params=params,
            k_init=float((ys[-1] - ys[0]) / (t[-1] - t[0])) if t[-1] > t[0] else 0.0, m_init=float(ys[0]),
            start=pd.Timestamp(start).date(), t_scale_days=scale_days, y_scale=y_scale, k=k, m=m, sigma_obs=sigma,
            changepoints=[{"ds": pd.Timestamp(d).date(), "t": float(tt), "delta": float(dd)}
                          for d, tt, dd in zip(cp_ds, cp_t, delta)],
            terms=[{"feature": n, "component": components[j], "kind": kinds[j],
                    "mu": float(mus[j]), "std": float(stds[j]), "prior": float(priors[j]), "beta": float(beta[j])}
                   for j, n in enumerate(names)],
            objective=f, iterations=int(it), status=status,
        ))
    return pd.DataFrame(models)


def fit_models(
    frame: DataFrame,
    spec: ModelSpec,
    group: list[str] | None = None,
    event_days: DataFrame | None = None,
    params: DataFrame | None = None,
    partitions: int | None = None,
    shapes: dict[str, dict[str, tuple[float, float, float, float]]] | None = None,
) -> DataFrame:
    """Fit one model per group of ``frame`` (rows with non-null y) and return the model table.

    ``shapes`` holds what other series suggest for the coefficients (see :mod:`wattcast.operators.pooling`).

    ``params`` optionally holds per-group trial parameters ``(group.., params map)``;
    otherwise the spec's defaults apply to every group. Group keys that only ``params`` has number the
    trials of a group; it then needs all group keys, and a group's rows travel once for all of its trials. The frame is shuffled by group once
    and reaches the solver as one row per day: target, regressors, flags and the day's holidays.
    Monthly frames may say in ``n_days`` how many days of its month ``y`` covers.
    """
    group = list(group or SERIES_KEYS)
    trial = [g for g in group if g not in frame.columns]
    keys = [g for g in group if g not in trial]
    train = frame.where(F.col("y").isNotNull())
    defaults = F.create_map(*[x for kv in spec.default_params().items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))])
    if trial:
        train = train.withColumn("params", F.lit(None).cast("map<string,double>"))
    elif params is not None:
        on = [g for g in group if g in params.columns]
        train = train.join(params.select(*on, "params"), on, "left").withColumn(
            "params", F.map_zip_with(
                defaults, F.coalesce(F.col("params"), F.create_map().cast("map<string,double>")),
                lambda _k, default, trial: F.coalesce(trial, default),
            )
        )
    else:
        train = train.withColumn("params", defaults)
    spark = frame.sparkSession
    # An explicit partition count keeps AQE from packing the CPU-heavy fits into few tasks;
    # several partitions per core even out the hashing of few, equally heavy groups.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    train = train.repartition(n, *keys)
    inputs = [F.col(r).cast("double").alias(r) for r in spec.all_regressors()]
    flags = dict.fromkeys(s.condition for s in spec.seasonalities if s.condition)
    sector = ["sector"] if isinstance(spec.regressors, dict) and "sector" not in group else []
    n_days = F.col("n_days") if "n_days" in frame.columns else F.lit(None)
    rows = _with_holidays(train, spec, event_days).select(
        *keys, *sector, "ds", "params", F.col("y").cast("double").alias("y"), n_days.cast("double").alias("n_days"), *inputs, *flags,
        F.col("_hol.feature").alias("_features"), F.col("_hol.holiday").alias("_holidays"),
    )
    fields = frame.schema.fields + (params.schema.fields if trial else [])
    schema = model_schema([next(f for f in fields if f.name == g) for g in group])
    if not trial:
        return rows.groupBy(*keys).applyInPandas(lambda pdf: _fit_group(pdf, group, spec, shapes), schema)
    columns, usual = [f.name for f in schema.fields], spec.default_params()

    def kernel(pdf: pd.DataFrame, settings: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or settings.empty:
            return pd.DataFrame(columns=columns)
        settings = settings.drop_duplicates(trial)
        trials = [(dict(zip(trial, at, strict=True)), usual | {p: v for p, v in dict(own or {}).items() if v is not None})
                  for *at, own in settings[[*trial, "params"]].itertuples(index=False)]
        return _fit_group(pdf, group, spec, shapes, trials)[columns]

    # Named anew: the parameters may come from the same tables as the frame.
    settings = params.select(*[F.col(g).alias(g) for g in group], "params").repartition(n, *keys)
    return rows.groupBy(*keys).cogroup(settings.groupBy(*keys)).applyInPandas(kernel, schema)


# --- prediction ---------------------------------------------------------------------
#
# Prediction evaluates every term inline on the frame row: one join of the frame with the
# model table on the group keys (each model row carries its coefficients as maps) and a
# broadcast join with the per-day holiday features, whose size is bounded by the calendar.
# There is no per-feature explode and no shuffle beyond that join.


def trend_expr(t: Column) -> Column:
    """Scaled piecewise-linear trend g(t) of the joined model row."""
    return F.col("m") + F.col("k") * t + F.aggregate(
        F.col("changepoints"), F.lit(0.0), lambda acc, c: acc + c["delta"] * F.greatest(F.lit(0.0), t - c["t"])
    )


def trend_level(t: Column, ds: Column) -> Column:
    """The trend in units of y; a month's depends on its length."""
    return F.col("y_scale") * trend_expr(t) * (1.0 + F.col("_monthly") * (F.day(F.last_day(ds)) / F.lit(STANDARD_MONTH) - 1.0))


def time_index(ds: Column) -> Column:
    return F.try_divide(F.datediff(ds, F.col("start")).cast("double"), F.col("t_scale_days").cast("double"))


def model_inputs(models: DataFrame, group: list[str], spec: ModelSpec | None = None) -> DataFrame:
    """Fitted groups with their coefficients laid out for row-wise evaluation.

    ``_beta`` maps every feature to its coefficient (used for the few holiday features of
    a day). For the spec's seasonalities and regressors the coefficients are looked up once
    per model row here: arrays per seasonality (``_bs_<name>``, ``_bc_<name>``, indexed by
    the Fourier order) and scalars per regressor, so a forecast row does no map lookups.
    """
    fitted = models.where(F.col("k").isNotNull())

    def as_map(field: str) -> Column:
        return F.map_from_entries(F.transform("terms", lambda x: F.struct(x["feature"], x[field])))

    base = fitted.select(
        *group, "start", "t_scale_days", "y_scale", "k", "m", "sigma_obs", "changepoints", (F.col("grain") == "M").cast("double").alias("_monthly"),
        as_map("beta").alias("_beta"), as_map("mu").alias("_mu"), as_map("std").alias("_std"),
    )
    if spec is None:
        return base
    cols = []
    for se in spec.seasonalities:
        for label, prefix in (("sin", "_bs_"), ("cos", "_bc_")):
            cols.append(F.array(*[_beta(f"{se.name}_{label}{n}") for n in range(1, se.order + 1)]).alias(prefix + se.name))
    for r in spec.all_regressors():
        cols += [
            F.try_element_at(F.col("_beta"), F.lit(r)).alias(f"_b_{r}"),
            F.try_element_at(F.col("_mu"), F.lit(r)).alias(f"_mu_{r}"),
            F.try_element_at(F.col("_std"), F.lit(r)).alias(f"_sd_{r}"),
        ]
    return base.select("*", *cols).drop("_mu", "_std")


def _beta(feature: str | Column) -> Column:
    key = F.lit(feature) if isinstance(feature, str) else feature
    return F.coalesce(F.try_element_at(F.col("_beta"), key), F.lit(0.0))


def seasonality_effect(s: Seasonality, ds: Column) -> Column:
    """Sum of a seasonality's Fourier terms times their coefficients; 0 where switched off."""
    d = days_since_epoch(ds)
    total = F.lit(0.0)
    for n in range(1, s.order + 1):
        arg = F.lit(2.0 * math.pi * n / s.period) * d
        total = (total + F.element_at(F.col(f"_bs_{s.name}"), n) * F.sin(arg)
                 + F.element_at(F.col(f"_bc_{s.name}"), n) * F.cos(arg))
    if s.condition is None:
        return total
    return F.when(F.coalesce(F.col(s.condition), F.lit(False)), total).otherwise(F.lit(0.0))


def regressor_effect(r: str) -> Column:
    """Standardised input times its coefficient; 0 for a regressor the model does not use."""
    x = (F.col(r).cast("double") - F.col(f"_mu_{r}")) / F.col(f"_sd_{r}")
    return F.when(F.col(f"_b_{r}").isNotNull(), x * F.col(f"_b_{r}")).otherwise(F.lit(0.0))


def regressor_missing(r: str) -> Column:
    return F.col(f"_b_{r}").isNotNull() & F.col(r).isNull()


def _holiday_sum(pred=None) -> Column:
    hol = F.coalesce(F.col("_hol"), F.array().cast(HOLIDAY_LIST_TYPE))
    if pred is not None:
        hol = F.filter(hol, pred)
    return F.aggregate(hol, F.lit(0.0), lambda acc, h: acc + _beta(h["feature"]))


def _joined(models: DataFrame, frame: DataFrame, spec: ModelSpec, group: list[str],
            event_days: DataFrame | None) -> DataFrame:
    return _with_holidays(frame.join(model_inputs(models, group, spec), group), spec, event_days)


def predict_trend(models: DataFrame, frame: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``(group.., ds, t, trend)`` for every frame row whose group has a fitted model."""
    group = list(group or SERIES_KEYS)
    j = frame.select(*group, "ds").join(model_inputs(models, group), group)
    t = F.coalesce(time_index(F.col("ds")), F.lit(0.0))
    return j.select(*group, "ds", t.alias("t"), trend_level(t, F.col("ds")).alias("trend"))


def predict_components(models: DataFrame, frame: DataFrame, spec: ModelSpec, group: list[str] | None = None,
                       event_days: DataFrame | None = None, lockdown_pattern: str | None = None,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Wide point forecast: trend, each seasonality and regressor effect, holidays, totals, yhat.

    Effects are relative (multiplicative): ``yhat = trend * (1 + multiplicative_terms)``.
    A day missing a regressor its model uses gets null effects and a null ``yhat``.
    ``lockdown_pattern`` adds ``lockdown``: the summed effect of holidays whose name
    contains it. ``carry`` names frame columns to return first, such as the member of an ensemble
    whose rows share their series' model.
    """
    group = list(group or SERIES_KEYS)
    j = _joined(models, frame, spec, group, event_days)
    regs = spec.all_regressors()
    missing = F.lit(False)
    for r in regs:
        missing = missing | regressor_missing(r)
    t = F.coalesce(time_index(F.col("ds")), F.lit(0.0))
    seas = {s.name: seasonality_effect(s, F.col("ds")) for s in spec.seasonalities}
    reg = {r: regressor_effect(r) for r in regs}
    cols = [*carry, *group, "ds", t.alias("t"), trend_level(t, F.col("ds")).alias("trend")]
    cols += [e.alias(name) for name, e in seas.items()]
    cols += [e.alias(name) for name, e in reg.items()]
    cols += [_holiday_sum().alias("holidays"), missing.alias("_missing")]
    if lockdown_pattern:
        cols.append(_holiday_sum(lambda h: h["holiday"].rlike(lockdown_pattern)).alias("lockdown"))
    wide = j.select(*cols)
    ok = ~F.col("_missing")
    reg_total = F.lit(0.0)
    for r in regs:
        reg_total = reg_total + F.col(r)
    mult = F.lit(0.0)
    for name in [*seas, *reg]:
        mult = mult + F.col(name)
    mult = mult + F.col("holidays")
    out = [*carry, *group, "ds", "t", "trend", *[F.when(ok, F.col(c)).alias(c) for c in [*seas, *reg]], "holidays",
           F.when(ok, reg_total).alias("extra_regressors_multiplicative"),
           F.when(ok, mult).alias("multiplicative_terms"), F.lit(0.0).alias("additive_terms"),
           (F.col("trend") * (F.lit(1.0) + F.when(ok, mult))).alias("yhat")]
    if lockdown_pattern:
        out.append("lockdown")
    return wide.select(*out)


def holiday_effects(models: DataFrame, frame: DataFrame, spec: ModelSpec, group: list[str],
                    event_days: DataFrame) -> DataFrame:
    """Long per-holiday effects ``(group.., ds, holiday, effect)``; only days an event covers."""
    j = frame.select(*group, "ds").join(F.broadcast(holiday_days(event_days)), "ds").join(
        model_inputs(models, group).select(*group, "_beta"), group
    )
    x = j.select(*group, "ds", "_beta", F.explode("_hol").alias("h"))
    return x.groupBy(*group, "ds", F.col("h.holiday").alias("holiday")).agg(F.sum(_beta(F.col("h.feature"))).alias("effect"))
