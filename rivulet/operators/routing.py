"""Route tagging: each row carries the names of the routes it belongs to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parity_routes(id_col: str = "id") -> dict[str, Column]:
    """'even' when the id is divisible by 2 (zero included), else 'odd'; null ids route nowhere."""
    col = F.col(id_col)
    return {"even": col % 2 == 0, "odd": col % 2 != 0}


def tag_routes(df: DataFrame, routes: Mapping[str, Column], name: str = "routes") -> DataFrame:
    tags = [F.when(pred, F.lit(route)) for route, pred in routes.items()]
    return df.withColumn(name, F.array_compact(F.array(*tags)))


def select_route(df: DataFrame, route: str, routes: Mapping[str, Column] | None = None, name: str = "routes") -> DataFrame:
    """Rows tagged with ``route``.  With the route predicates known, filter on the
    predicate itself so Catalyst can push it down; else test the tag array."""
    if routes is not None and route in routes:
        return df.where(F.coalesce(routes[route], F.lit(False)))
    return df.where(F.array_contains(F.col(name), route))
