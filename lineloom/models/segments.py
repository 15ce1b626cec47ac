"""Workspace segmentation using k-means on log-transformed people and asset counts.

Many workspaces have identical counts, so the model is fitted to the distinct points, weighted by workspace count.
A single k-means run often converges to a poor local optimum, so multiple runs share each pass over the points.
Only their centroids are collected to the driver.
"""

import json
import math
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.operators.workspaces import listed_workspaces, with_content_counts
from lineloom.plans.staging import stage
from lineloom.schemas import ASSET_TYPES
from lineloom.sources.catalog import Catalog

FEATURES = ("people", *ASSET_TYPES)

_NUM_RUNS = 32

_LOG_FEATURE_COLUMNS = [f"log_{feature}" for feature in FEATURES]

Centroids = list[list[float]]


def _squared_distance(coordinates: Iterable[str]) -> str:
    return " + ".join(
        f"pow({column} - {coordinate}, 2)"
        for column, coordinate in zip(_LOG_FEATURE_COLUMNS, coordinates)
    )


def _assign_segments(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and ``run``, with the nearest ``segment`` and its squared distance (``error``)."""
    if not runs[0]:
        return points.selectExpr(
            "*",
            f"explode(sequence(0, {len(runs) - 1})) AS run",
            "0 AS segment",
            "1D AS error",
        )
    centroid_columns = [
        [f"{column}_{segment}" for column in _LOG_FEATURE_COLUMNS]
        for segment in range(len(runs[0]))
    ]
    # Pass the centroids as a single literal so that every iteration reuses the same generated code.
    centroid_rows = [
        {"run": run_id, **dict(zip(chain(*centroid_columns), chain(*run)))}
        for run_id, run in enumerate(runs)
    ]
    fields = ", ".join(f"{column} double" for column in chain(*centroid_columns))
    return (
        points.select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(json.dumps(centroid_rows)),
                    f"array<struct<run int, {fields}>>",
                )
            ),
        )
        .selectExpr(
            "*",
            f"array({', '.join(map(_squared_distance, centroid_columns))}) AS errors",
        )
        .selectExpr(
            "*",
            "INT(array_position(errors, array_min(errors)) - 1) AS segment",
            "array_min(errors) AS error",
        )
    )


def _init_centroids(points: DataFrame, num_segments: int) -> list[Centroids]:
    """Initialize centroids with k-means++, sampling points in proportion to their weight times squared error."""
    runs: list[Centroids] = [[] for _ in range(_NUM_RUNS)]
    point = f"array({', '.join(_LOG_FEATURE_COLUMNS)})"
    for segment in range(num_segments):
        uniform = f"(shiftrightunsigned(xxhash64({segment}, run, {point}), 11) + 0.5) / pow(2, 53)"
        sampled_point = F.expr(
            f"min_by({point}, try_divide(-ln({uniform}), weight * error))"
        )
        for run_id, centroid in (
            _assign_segments(points, runs).groupBy("run").agg(sampled_point).collect()
        ):
            if centroid:
                runs[run_id].append(centroid)
    return runs


def _fit_kmeans(
    points: DataFrame, runs: list[Centroids]
) -> tuple[Centroids, Centroids]:
    """Return the centroids and segment means of the run with the fewest empty segments, then the lowest error.

    Each run iterates until its error stops decreasing and is then excluded from later passes.
    """
    agg_exprs = [
        F.expr("sum(weight * error)"),
        *(
            F.expr(f"sum(weight * {column}) / sum(weight)")
            for column in _LOG_FEATURE_COLUMNS
        ),
    ]
    active = [(centroids, math.inf) for centroids in runs]
    converged = []
    while active:
        runs, prev_errors = zip(*active)
        means = [list(centroids) for centroids in runs]
        errors = [[] for _ in runs]
        for run_id, segment, error, *mean in (
            _assign_segments(points, runs)
            .groupBy("run", "segment")
            .agg(*agg_exprs)
            .collect()
        ):
            means[run_id][segment] = mean
            errors[run_id].append(error)
        active = []
        for centroids, prev_error, run_means, run_errors in zip(
            runs, prev_errors, means, errors
        ):
            # Round to 12 significant digits so that floating-point summation order does not affect comparisons.
            error = float(f"{sum(run_errors):.12g}")
            if error < prev_error:
                active.append((run_means, error))
            else:
                converged.append(
                    (-len(run_errors), error, len(converged), (centroids, run_means))
                )
    return min(converged)[-1]


def workspace_segments(catalog: Catalog, num_segments: int = 5) -> DataFrame:
    """Return each workspace's :data:`FEATURES`, its ``segment`` and its ``distance`` from the segment mean.

    The result has fewer than ``num_segments`` segments only if there are fewer distinct points.
    """
    counts = stage(
        with_content_counts(listed_workspaces(catalog).drop("name"), catalog, FEATURES)
    )
    workspaces = counts.withColumns(
        {
            column: F.log1p(feature)
            for column, feature in zip(_LOG_FEATURE_COLUMNS, FEATURES)
        }
    )
    points = stage(
        workspaces.groupBy(*_LOG_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    centroids, means = _fit_kmeans(points, _init_centroids(points, num_segments))

    mean = F.get(
        F.from_json(F.lit(json.dumps(means)), "array<array<double>>"), "segment"
    )
    distance = f"sqrt({_squared_distance(f'mean[{i}]' for i in range(len(_LOG_FEATURE_COLUMNS)))}) AS distance"
    assigned = _assign_segments(workspaces, [centroids]).withColumn("mean", mean)
    return assigned.selectExpr("workspace_id", *FEATURES, "segment", distance)
