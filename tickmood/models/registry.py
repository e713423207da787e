"""Model registry: stores trained models and tracks which one serves each symbol.

A registry is a directory with one bundle per run under ``models/``, the training ``log`` and the JSON
``pointers``. A run stores the models of all its symbols in one bundle, because a directory per symbol would
create millions of small files. A symbol's model has the path ``models/<run>/model#<symbol>``.
"""

from __future__ import annotations

import contextlib
import functools
import re
from dataclasses import dataclass, replace
from datetime import timedelta
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    url_encode,
    when,
)

from tickmood import schemas
from tickmood.functions.times import to_micros
from tickmood.models.bundle import Bundle
from tickmood.models.linear import LinearModel
from tickmood.models.per_symbol import SymbolModels
from tickmood.operators.lookup import lookup
from tickmood.operators.runs import log_line
from tickmood.sources import files
from tickmood.sources.journal import Journal, validate_name, create_empty_df
from tickmood.workspace import checkpoint_dataframe

_MODEL_PATH_PATTERN = "models/([^/]+)/model(?:#(.*))?"
_SYMBOL_MODELS_SCHEMA = f"{schemas.COEFFICIENTS_SCHEMA}, low double, high double"


def artifact_path(run: Column, artifact: str) -> Column:
    """Build the registry-relative path of a run's ``model`` or ``scaler`` for the row's symbol."""
    return concat_ws(
        "#", concat(lit("models/"), run, lit(f"/{artifact}")), url_encode("symbol")
    )


def _run_from_model_path() -> Column:
    """Extract the run name from ``model_path``, or an empty string for an external path."""
    return regexp_extract("model_path", f"^{_MODEL_PATH_PATTERN}$", 1)


class Registry:
    """A model registry backed by a directory, which is created on the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = Journal(spark, f"{self.path}/log", schemas.RUN_LOG_SCHEMA)
        self.pointers = Journal(
            spark, f"{self.path}/pointers", schemas.POINTERS_SCHEMA, layout="json"
        )
        self.decisions = Journal(
            spark, f"{self.path}/decisions", schemas.DECISIONS_SCHEMA
        )
        self.skipped = Journal(
            spark, f"{self.path}/skipped", "run string, symbol string, n_days bigint"
        )

    def has_bundle(self, run: str) -> bool:
        """Return whether a run has a saved model bundle."""
        return files.exists(self.spark, f"{self.path}/models/{run}")

    def save(self, run: str, bundle: Bundle) -> None:
        """Save a run's model bundle. Existing bundles are never overwritten."""
        bundle.save(self.spark, f"{self.path}/models/{validate_name(run)}")

    def load(self, run: str) -> Bundle:
        """Load a run's model bundle."""
        return Bundle.load(self.spark, f"{self.path}/models/{run}")

    def load_path(self, model_path: str) -> Bundle:
        """Load the bundle for a logged model path, filtering its scalers to the path's symbol if it has one."""
        match = re.fullmatch(_MODEL_PATH_PATTERN, model_path)
        if not match:
            raise FileNotFoundError(
                f"{model_path} is not a model of the registry at {self.path}"
            )
        bundle = self.load(match[1])
        if match[2] is None or bundle.scalers is None:
            return bundle
        return replace(
            bundle,
            scalers=bundle.scalers.where(col("symbol") == unquote_plus(match[2])),
        )

    def log_lines(self, lines: DataFrame, name: str) -> bool:
        """Append log lines, offsetting their 1-based ids by the current maximum. Idempotent per ``name``."""
        max_line_id = (
            self.log.read().select(coalesce(F.max("line_id"), lit(0))).scalar()
        )
        return self.log.append(
            lines.withColumn("line_id", max_line_id + col("line_id")), name
        )

    def log_runs(self, runs: DataFrame, name: str, run_index: Column | int = 0) -> bool:
        """Append one log line per run. The zero-based ``run_index`` orders multiple runs of the same symbol."""
        lines = runs.select(
            lit(run_index + 1).alias("line_id"), "symbol", log_line().alias("line")
        )
        return self.log_lines(lines, name)

    def point(self, pointers: DataFrame, name: str | None = None) -> bool:
        """Atomically upsert ``pointers`` by symbol, leaving other symbols unchanged."""
        existing = self.pointers.read().withColumn("is_new", lit(False))
        combined = existing.union(pointers.select("symbol", "model_path", lit(True)))
        latest = combined.groupBy("symbol").agg(
            max_by("model_path", "is_new").alias("model_path")
        )
        return self.pointers.replace(latest, name)

    def point_all(self, run: str) -> None:
        """Set a run's bundle as the default for symbols without their own pointer."""
        if not self.has_bundle(run):
            raise FileNotFoundError(f"the registry at {self.path} has no run {run!r}")
        wildcard_df = self.spark.range(0, 1, 1, 1).select(
            lit(None).cast("string").alias("symbol")
        )
        self.point(
            wildcard_df.withColumn("model_path", artifact_path(lit(run), "model"))
        )

    def deploy(self, run: str, bundle: Bundle) -> None:
        """Save an externally built model and set it as the default for symbols without their own pointer."""
        self.save(run, bundle)
        self.point_all(run)

    def current_model(self, symbol: str) -> str:
        """Return the path of the model that serves a symbol. Raise ``LookupError`` if no pointer applies."""
        applies_to_symbol = isnull("symbol") | (col("symbol") == symbol)
        paths = dict(self.pointers.read().where(applies_to_symbol).collect())
        if not paths:
            raise LookupError(
                f"no model has been promoted for {symbol!r} in {self.path}"
            )
        return paths.get(symbol) or paths[None]

    def version(self) -> str:
        """Return the name of the current pointer version. Raise ``LookupError`` if no model has been promoted."""
        if last_write := self.pointers.last():
            return last_write.name
        raise LookupError(f"no model has been promoted in {self.path}")

    def serving(self, version: str | None = None) -> ServingModels:
        """Load the models referenced by the current pointers, or by an earlier ``version``.

        Symbols whose model is missing are left unserved. Raise ``FileNotFoundError`` if all models are missing.
        """
        pointers = self.pointers.read_write(version or self.version()).withColumn(
            "model", _run_from_model_path()
        )
        # Collect one row per active run, plus one for all external paths.
        active_runs = (
            pointers.groupBy("model", isnull("symbol"))
            .agg(F.min("model_path"))
            .collect()
        )
        bundles = {}
        for run in sorted({run for run, _, _ in active_runs if run}):
            with contextlib.suppress(FileNotFoundError):
                bundles[run] = self.load(run)
        missing = [path for run, _, path in active_runs if run not in bundles]
        if missing and not bundles:
            raise FileNotFoundError(
                f"no promoted model in {self.path} can be loaded, such as {missing[0]}"
            )
        fallback = next(
            (
                run
                for run, is_default, _ in active_runs
                if is_default and run in bundles
            ),
            None,
        )
        has_routes = any(not is_default for _, is_default, _ in active_runs)
        routes = (
            pointers.where(isnotnull("symbol")).drop("model_path")
            if has_routes
            else None
        )
        unserved = (
            pointers.where(~col("model").isin(list(bundles))).drop("model")
            if missing
            else None
        )
        return replace(
            ServingModels.of(self.spark, bundles, routes, fallback), unserved=unserved
        )


@dataclass(frozen=True)
class ServingModels:
    """Promoted models, as groups of runs paired with their scoring bundle, plus any ``unserved`` pointers."""

    groups: list[tuple[list[str], Bundle]]
    routes: DataFrame | None
    fallback: str | None
    horizons: dict[str, timedelta]
    unserved: DataFrame | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        bundles: dict[str, Bundle],
        routes: DataFrame | None,
        fallback: str | None,
    ) -> ServingModels:
        """Merge all coefficient-only runs except the fallback into one bundle, so they share a scan of the bars."""
        mergeable_runs = [
            run
            for run, bundle in bundles.items()
            if run != fallback and isinstance(bundle.model, LinearModel | SymbolModels)
        ]
        groups = [
            ([run], bundle)
            for run, bundle in bundles.items()
            if run not in mergeable_runs
        ]
        if mergeable_runs or not groups:
            run_dfs = (
                _per_symbol_models(bundles[run], routes.where(col("model") == run))
                for run in mergeable_runs
            )
            models_df = checkpoint_dataframe(
                functools.reduce(
                    DataFrame.unionByName,
                    run_dfs,
                    create_empty_df(spark, _SYMBOL_MODELS_SCHEMA),
                )
            )
            merged = Bundle(
                SymbolModels(models_df.drop("low", "high")),
                models_df.select("symbol", "low", "high"),
            )
            groups.append((mergeable_runs, merged))
        return cls(
            groups,
            routes,
            fallback,
            {run: bundle.horizon for run, bundle in bundles.items()},
        )

    def with_model(self, df: DataFrame) -> DataFrame:
        """Add ``model``, the run that serves the row's symbol; null if there is none."""
        fallback = lit(self.fallback).cast("string")
        if self.routes is None:
            return df.withColumn("model", fallback)
        serving_run = when(isnull("model"), fallback).when(
            col("model").isin(list(self.horizons)), col("model")
        )
        return lookup(df, self.routes, ["symbol"]).withColumn("model", serving_run)

    def target(self, time_col: str) -> Column:
        """Return the forecast target timestamp: ``time_col`` plus the horizon of the row's ``model``."""
        map_entries = [
            lit(value)
            for run, horizon in self.horizons.items()
            for value in (run, to_micros(horizon))
        ]
        horizon_micros = create_map(*map_entries).cast("map<string, bigint>")[
            col("model")
        ]
        return timestamp_micros(unix_micros(time_col) + horizon_micros)

    def forecast(self, windows: DataFrame) -> DataFrame:
        """Add ``model`` and ``predicted_price``, which is null where a symbol cannot be served."""
        routed = self.with_model(windows)
        (_, first_bundle), *other_groups = self.groups
        # Route all remaining rows to the first group, including unserved ones, to avoid a separate scan for them.
        in_other_group = col("model").isin(
            [run for runs, _ in other_groups for run in runs]
        )
        scored = [
            first_bundle.forecast(routed.where(isnull("model") | ~in_other_group))
        ]
        scored += [
            bundle.forecast(routed.where(col("model").isin(runs)))
            for runs, bundle in other_groups
        ]
        served_price = when(isnotnull("model"), col("predicted_price"))
        return functools.reduce(DataFrame.unionByName, scored).withColumn(
            "predicted_price", served_price
        )


def _per_symbol_models(bundle: Bundle, routes: DataFrame) -> DataFrame:
    coefficients = bundle.model.coefficients_for(routes.select("symbol"))
    if bundle.scalers is None:
        return coefficients.withColumns({"low": lit(0.0), "high": lit(1.0)})
    return coefficients.join(bundle.scalers, "symbol")
