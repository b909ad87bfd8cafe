"""Load the service configuration from a TOML file. See ``examples/service.toml`` for all settings."""

import os
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from rowtide.operators import rewriting
from rowtide.service import Route, ServiceConfig
from rowtide.sinks import Sink
from rowtide.sinks.folder import FolderSink
from rowtide.sinks.kafka import KafkaSink
from rowtide.sources.database import Database, DatabaseReader
from rowtide.sources.table import Origin, Reader, SourceTable

_STEP_TYPES = {
    "drop": rewriting.Drop,
    "keep": rewriting.Keep,
    "assign": rewriting.Assign,
    "rename": rewriting.Rename,
}
_CONVERSIONS = {
    "sha256": rewriting.hashed_text,
    "cents": rewriting.decimal_text_as_cents,
}


def load_config(spark: SparkSession, path: str) -> ServiceConfig:
    """Load a configuration file. Unknown settings raise an error so that typos are caught."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    origin = Origin(**settings.pop("origin", {}))
    database = (
        _build_database(**settings.pop("database")) if "database" in settings else None
    )
    tables = dict(
        _table(spark, origin, database, name, **entry)
        for name, entry in settings.pop("tables").items()
    )
    sinks = {
        name: _build_route(spark, **entry)
        for name, entry in settings.pop("sinks").items()
    }
    return ServiceConfig(tables=tables, sinks=sinks, **settings)


def _expand_env_vars(options: dict[str, str] | None) -> dict[str, str]:
    """Expand ``${NAME}`` environment variables so that passwords stay out of the config file."""
    return {key: os.path.expandvars(value) for key, value in (options or {}).items()}


def _build_database(
    url: str, options: dict[str, str] | None = None, **kwargs: Any
) -> Database:
    return Database(url, _expand_env_vars(options), **kwargs)


def _table(
    spark: SparkSession,
    origin: Origin,
    database: Database | None,
    name: str,
    **table_config: Any,
) -> tuple[SourceTable, Reader]:
    path = table_config.pop("path", None)
    parallelism = {
        key: table_config.pop(key)
        for key in ("split_by", "connections")
        if key in table_config
    }
    table = SourceTable(
        name, tuple(table_config.pop("keys", ())), origin=origin, **table_config
    )
    if path:
        return table, lambda: spark.read.parquet(path)
    if database is None:
        raise ValueError(
            f"table {name!r} needs a path, or the file needs a [database] section"
        )
    return table, DatabaseReader(spark, database, table, **parallelism)


def _build_route(
    spark: SparkSession, steps: Sequence[dict[str, Any]] = (), **route_config: Any
) -> Route:
    sink_config = {
        key: route_config.pop(key)
        for key in ("path", "brokers", "options")
        if key in route_config
    }
    return Route(
        _sink(spark, **sink_config),
        steps=[_build_step(**step) for step in steps],
        **route_config,
    )


def _build_step(step: str, **kwargs: Any) -> rewriting.Step:
    if "convert" in kwargs:
        kwargs["convert"] = _CONVERSIONS[kwargs["convert"]]
    return _STEP_TYPES[step](**kwargs)


def _sink(
    spark: SparkSession,
    path: str = "",
    brokers: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> Sink:
    if bool(path) == bool(brokers):
        raise ValueError("a sink needs either a path or brokers")
    return (
        FolderSink(spark, path)
        if path
        else KafkaSink(brokers, _expand_env_vars(options))
    )
