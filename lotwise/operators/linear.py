"""Scoring and measuring exported linear price models (one row per term in ``model_weights``).

A version's prediction is its intercept, plus weight x value for each numeric
term (its fill value when the value is null), plus the weight of the matching
level of each categorical term. Inputs are bound by column name.

* ``score_version`` scores rows with one version. The version's levels are
  counted per term first: a term with a handful of levels becomes a map lookup
  inside the projection (a literal map is searched key by key, so only small
  ones are inlined); the other terms' levels are broadcast when their total is
  bounded, and only beyond that limit joined by shuffle. Scoring adds no
  shuffle in the first two cases.
* ``version_error_sums`` measures many versions over the same rows in one scan:
  each Arrow batch is scored against every version as a matrix and reduced to
  per-version sums before anything leaves the task.
* ``finite_versions`` tells which versions give every row a finite price. A price is never
  larger than the sum of a version's weights times the largest values in the rows, so only
  versions for which that sum is not a finite number are scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L

VERSION_KEYS = ["model_name", "version"]
INTERCEPT = "intercept"
# A categorical term with at most this many levels is inlined as a map lookup in the
# projection. The other terms' levels, up to BROADCAST_LEVEL_ROWS in total, are
# broadcast; beyond, joined by shuffle.
INLINE_LEVELS = 64
BROADCAST_LEVEL_ROWS = 2_000_000
# Dense version x level cells shipped to tasks in one pass of the multi-version scorer.
MAX_CELLS_PER_PASS = 20_000_000
# Sums of numbers whose sizes add up to less than this can't overflow, in whatever order they are added.
SAFE_SUM = 1e300


def clean_weights(weights: DataFrame) -> DataFrame:
    """Drop copies of a (model, version, term, level) row."""
    return weights.dropDuplicates(["model_name", "version", "term", "level"])


def versions_with_weights(weights: DataFrame) -> DataFrame:
    return weights.select(*VERSION_KEYS).distinct()


def _version_filter(model_name: str, version: int) -> Column:
    return (F.col("model_name") == model_name) & (F.col("version") == version)


def numeric_terms(weights: DataFrame, numeric: Sequence[str] = L.NUMERIC_FEATURES) -> dict:
    """Intercept, weights and fill values of one version as Python numbers (a handful of scalars)."""
    rows = weights.where(F.col("term").isin([INTERCEPT, *numeric])).select(
        "term", "weight", "fill_value"
    ).collect()
    terms = {r["term"]: (r["weight"], r["fill_value"]) for r in rows}
    return terms


def contribution_columns(rows: DataFrame, weights: DataFrame, prefix: str = "c_",
                         numeric: Sequence[str] = L.NUMERIC_FEATURES,
                         categorical: Sequence[str] = L.CATEGORICAL_FEATURES) -> tuple[DataFrame, float]:
    """Add one ``c_<feature>`` column per feature holding its contribution under one version.

    ``weights`` holds the rows of a single version. Returns the frame and the intercept.
    """
    terms = numeric_terms(weights, numeric)
    intercept = float(terms.get(INTERCEPT, (0.0, None))[0] or 0.0) if INTERCEPT in terms else 0.0
    out = rows
    for col in numeric:
        weight, fill = terms.get(col, (None, None))
        if weight is None:
            out = out.withColumn(f"{prefix}{col}", F.lit(0.0))
            continue
        value = F.col(col).cast("double")
        if fill is not None:
            value = F.coalesce(value, F.lit(float(fill)))
        out = out.withColumn(f"{prefix}{col}", F.coalesce(value * F.lit(float(weight)), F.lit(0.0)))
    levels = weights.where(F.col("term").isin(list(categorical)) & F.col("level").isNotNull()).select(
        "term", "level", "weight")
    sizes = {r["term"]: r["n"] for r in levels.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    inline = [c for c in categorical if sizes.get(c, 0) <= INLINE_LEVELS]
    joined = [c for c in categorical if c not in inline]
    by_term: dict[str, list] = {c: [] for c in inline}
    if any(sizes.get(c, 0) for c in inline):
        for r in levels.where(F.col("term").isin(inline)).collect():
            by_term[r["term"]] += [F.lit(r["level"]), F.lit(float(r["weight"]))]
    for col in inline:
        pairs = by_term[col]
        looked_up = F.create_map(*pairs)[F.col(col)] if pairs else F.lit(None).cast("double")
        out = out.withColumn(f"{prefix}{col}", F.coalesce(looked_up, F.lit(0.0)))
    if not joined:
        return out, intercept
    large = levels.where(F.col("term").isin(joined))
    total = sum(sizes[c] for c in joined)
    table_source = F.broadcast(large) if total <= BROADCAST_LEVEL_ROWS else large
    for col in joined:
        table = table_source.where(F.col("term") == col).select(
            F.col("level").alias(f"_lvl_{col}"), F.col("weight").alias(f"{prefix}{col}")
        )
        out = out.join(table, out[col] == table[f"_lvl_{col}"], "left").drop(f"_lvl_{col}")
        out = out.withColumn(f"{prefix}{col}", F.coalesce(F.col(f"{prefix}{col}"), F.lit(0.0)))
    return out, intercept


def score_version(rows: DataFrame, weights: DataFrame, model_name: str, version: int,
                  out: str = "predictions") -> DataFrame:
    """Rows with ``model_name``, ``version`` and the predicted price of that version."""
    one = clean_weights(weights).where(_version_filter(model_name, version))
    features = L.MODEL_FEATURES
    scored, intercept = contribution_columns(rows, one)
    total = F.lit(intercept)
    for col in features:
        total = total + F.col(f"c_{col}")
    return scored.select(
        F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"),
        *rows.columns, total.alias(out),
    )


def with_prediction(rows: DataFrame, weights: DataFrame, model_name: str, version: int,
                    out: str) -> DataFrame:
    """``rows`` plus one column ``out`` holding the price predicted by one version.

    Several calls on the same frame score several versions within one scan.
    """
    one = clean_weights(weights).where(_version_filter(model_name, version))
    prefix = f"_{out}_"
    scored, intercept = contribution_columns(rows, one, prefix=prefix)
    total = F.lit(intercept)
    for col in L.MODEL_FEATURES:
        total = total + F.col(f"{prefix}{col}")
    return scored.select(*rows.columns, total.alias(out))


def default_version(weights: DataFrame, model_name: str) -> int | None:
    """Highest version of ``model_name`` that has exported weights."""
    row = weights.where(F.col("model_name") == model_name).agg(F.max("version")).first()
    return None if row is None else row[0]


# ----------------------------------------------------------------------------
# Many versions at once


class _Pack:
    """Dense weight arrays of a set of versions, shipped to tasks as a broadcast."""

    def __init__(self, pdf: pd.DataFrame, numeric: Sequence[str], categorical: Sequence[str]):
        keys = pdf[VERSION_KEYS].drop_duplicates().sort_values(VERSION_KEYS).reset_index(drop=True)
        self.keys = keys
        index = {(m, int(v)): i for i, (m, v) in enumerate(zip(keys["model_name"], keys["version"]))}
        n = len(keys)
        col = np.array([index[(m, int(v))] for m, v in zip(pdf["model_name"], pdf["version"])], dtype=np.int64)
        term = pdf["term"].to_numpy()
        weight = pdf["weight"].to_numpy(dtype=float)
        fill = pdf["fill_value"].to_numpy(dtype=float)
        self.intercept = np.zeros(n)
        sel = term == INTERCEPT
        np.add.at(self.intercept, col[sel], weight[sel])
        self.numeric = {}
        for name in numeric:
            w = np.zeros(n)
            f = np.full(n, np.nan)
            sel = term == name
            w[col[sel]] = weight[sel]
            f[col[sel]] = fill[sel]
            self.numeric[name] = (w, f)
        self.categorical = {}
        for name in categorical:
            sel = term == name
            lv = pdf["level"].to_numpy()[sel]
            vocab = pd.Index(pd.unique(lv[pd.notna(lv)]))
            mat = np.zeros((len(vocab) + 1, n))
            ok = pd.notna(lv)
            mat[vocab.get_indexer(lv[ok]), col[sel][ok]] = weight[sel][ok]
            self.categorical[name] = (vocab, mat)

    def predict(self, batch: pd.DataFrame) -> np.ndarray:
        pred = np.broadcast_to(self.intercept, (len(batch), len(self.intercept))).copy()
        for name, (w, f) in self.numeric.items():
            x = batch[name].to_numpy(dtype=float)
            missing = np.isnan(x)
            part = np.outer(np.where(missing, 0.0, x), w)
            if missing.any():
                filled = np.where(np.isnan(f), 0.0, f * w)
                part[missing, :] = filled
            pred += part
        for name, (vocab, mat) in self.categorical.items():
            codes = vocab.get_indexer(batch[name].astype(object).where(batch[name].notna(), None))
            codes = np.where(codes < 0, len(vocab), codes)
            pred += mat[codes]
        return pred


ERROR_SUMS_SCHEMA = "slot INT, n BIGINT, abs_err DOUBLE, sq_err DOUBLE, err DOUBLE, non_finite BIGINT"


def _error_sums_task(pack_bc, label: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = pack_bc.value
        k = len(pack.intercept)
        n = np.zeros(k, dtype=np.int64)
        sae = np.zeros(k)
        sse = np.zeros(k)
        se = np.zeros(k)
        bad = np.zeros(k, dtype=np.int64)
        for batch in batches:
            if batch.empty:
                continue
            pred = pack.predict(batch)
            finite = np.isfinite(pred)
            bad += (~finite).sum(axis=0)
            y = batch[label].to_numpy(dtype=float)[:, None]
            err = np.where(finite, pred - y, 0.0)
            n += len(batch)
            sae += np.abs(err).sum(axis=0)
            sse += (err * err).sum(axis=0)
            se += err.sum(axis=0)
        yield pd.DataFrame({"slot": np.arange(k, dtype=np.int32), "n": n, "abs_err": sae,
                            "sq_err": sse, "err": se, "non_finite": bad})
    return run


def version_error_sums(rows: DataFrame, weights: DataFrame, label: str = L.LABEL,
                       numeric: Sequence[str] = L.NUMERIC_FEATURES,
                       categorical: Sequence[str] = L.CATEGORICAL_FEATURES) -> DataFrame:
    """Per version: rows scored, sum of |error|, of error squared, of error, and non-finite predictions.

    error = prediction - label. Rows are scanned once per pass; versions are
    split into passes so the dense weights shipped to tasks stay bounded.
    """
    spark = rows.sparkSession
    w = clean_weights(weights).select("model_name", "version", "term", "level", "weight", "fill_value")
    inputs = rows.select(*numeric, *categorical, label)
    sizes = w.groupBy(*VERSION_KEYS).agg(F.count(F.lit(1)).alias("cells")).orderBy(*VERSION_KEYS).collect()
    passes: list[list[tuple[str, int]]] = []
    current: list[tuple[str, int]] = []
    cells = 0
    for r in sizes:
        size = int(r["cells"])
        # Dense level x version cells of a pass are at most (its weight rows) x (its versions).
        if current and (cells + size) * (len(current) + 1) > MAX_CELLS_PER_PASS:
            passes.append(current)
            current, cells = [], 0
        current.append((r["model_name"], int(r["version"])))
        cells += size
    if current:
        passes.append(current)
    results = []
    for chosen in passes:
        chosen_df = spark.createDataFrame(chosen, "model_name STRING, version INT")
        pdf = w.join(F.broadcast(chosen_df), VERSION_KEYS).toPandas()
        pack = _Pack(pdf, numeric, categorical)
        bc = spark.sparkContext.broadcast(pack)
        sums = inputs.mapInPandas(_error_sums_task(bc, label), ERROR_SUMS_SCHEMA)
        totals = sums.groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["n", "abs_err", "sq_err", "err", "non_finite"]])
        key_rows = [(i, m, int(v)) for i, (m, v) in enumerate(zip(pack.keys["model_name"], pack.keys["version"]))]
        key_df = spark.createDataFrame(key_rows, "slot INT, model_name STRING, version INT")
        results.append(F.broadcast(key_df).join(totals, "slot", "left").drop("slot"))
    if not results:
        return spark.createDataFrame([], "model_name STRING, version INT, n BIGINT, abs_err DOUBLE, "
                                         "sq_err DOUBLE, err DOUBLE, non_finite BIGINT")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "model_name", "version",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("abs_err", F.lit(0.0)).alias("abs_err"),
        F.coalesce("sq_err", F.lit(0.0)).alias("sq_err"),
        F.coalesce("err", F.lit(0.0)).alias("err"),
        F.coalesce("non_finite", F.lit(0)).cast("bigint").alias("non_finite"),
    )


def finite_versions(rows: DataFrame, weights: DataFrame, numeric: Sequence[str] = L.NUMERIC_FEATURES) -> DataFrame:
    """``model_name``, ``version`` and ``finite``: whether the version's price of every row is a finite number."""
    largest = rows.agg(*[F.max(F.abs(F.col(c).cast("double"))).alias(c) for c in numeric]).first()
    size = F.lit(1.0)
    for c in numeric:
        value = F.greatest(F.lit(largest[c]).cast("double"), F.abs("fill_value"), F.lit(1.0))
        size = F.when(F.col("term") == c, value).otherwise(size)
    # A missing weight counts as not a number, so its version is scored.
    bound = F.sum(F.coalesce(F.abs("weight"), F.lit(float("nan"))) * size)
    versions = weights.groupBy(*VERSION_KEYS).agg((bound < SAFE_SUM).alias("finite"))
    doubtful = weights.join(versions.where(~F.col("finite")), VERSION_KEYS, "left_semi")
    scored = version_error_sums(rows, doubtful, numeric=numeric)
    return versions.where("finite").unionByName(scored.select(*VERSION_KEYS, (F.col("non_finite") == 0).alias("finite")))


def error_metrics(sums: DataFrame, rows: DataFrame, label: str = L.LABEL) -> DataFrame:
    """MAE, MSE, RMSE and R squared per version from ``version_error_sums``.

    The label's spread is the same for every version, so it is measured once,
    with Spark's numerically stable variance aggregate, and passed as a constant.
    """
    sst = rows.agg((F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst")).first()["sst"]
    sst_col = F.lit(sst).cast("double")
    n = F.col("n")
    return sums.select(
        "model_name", "version", n.alias("rows"),
        (F.col("abs_err") / n).alias("mae"),
        (F.col("sq_err") / n).alias("mse"),
        F.sqrt(F.col("sq_err") / n).alias("rmse"),
        F.when(sst_col != 0, 1 - F.col("sq_err") / sst_col).alias("r2"),
    )


def score_own_version(rows: DataFrame, weights: DataFrame, out: str = "predictions") -> DataFrame:
    """Score each row with the linear version that it names in ``version``; null where that has no weights.

    ``weights`` holds versions of one model. Levels are joined by version, so they never pass
    through the driver; they are broadcast if their number allows it.
    """
    weights = weights.dropDuplicates(["version", "term", "level"])
    levels = weights.where(F.col("term").isin(L.CATEGORICAL_FEATURES) & F.col("level").isNotNull()).select("version", "term", "level", "weight")
    small = levels.count() <= BROADCAST_LEVEL_ROWS
    numbers = [F.max(F.when(F.col("term") == t, F.col(c))).alias(f"_{t}_{c}") for t in L.NUMERIC_FEATURES for c in ("weight", "fill_value")]
    heads = weights.groupBy("version").agg(F.sum(F.when(F.col("term") == INTERCEPT, F.col("weight")).otherwise(0.0)).alias("_base"), *numbers)
    scored, total = rows.join(F.broadcast(heads), "version", "left"), F.col("_base")
    for c in L.NUMERIC_FEATURES:
        total = total + F.coalesce(F.coalesce(F.col(c).cast("double"), F.col(f"_{c}_fill_value")) * F.col(f"_{c}_weight"), F.lit(0.0))
    for c in L.CATEGORICAL_FEATURES:
        table = levels.where(F.col("term") == c).select("version", F.col("level").alias(c), F.col("weight").alias(f"_{c}"))
        scored = scored.join(F.broadcast(table) if small else table, ["version", c], "left")
        total = total + F.coalesce(F.col(f"_{c}"), F.lit(0.0))
    return scored.select(*rows.columns, total.alias(out))
