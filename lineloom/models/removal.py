"""Asset removal risk, estimated with a multiplicative rate model.

The baseline is the removal rate across the whole archive. It is adjusted in turn for the words in an asset's name,
its age and its kind, using the ratio of observed to predicted removals for each feature value.
All sums use integer arithmetic, so the same snapshots produce identical risks on any cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.links import split_links
from lineloom.operators.history import Timeline
from lineloom.operators.snapshots import filter_snapshots
from lineloom.plans.joins import join_on
from lineloom.plans.run_times import collect_distinct_times
from lineloom.plans.staging import stage, stage_and_measure
from lineloom.schemas import ASSET_TYPES, LINK_COLUMNS, NODE_KEY_COLUMNS

# One array-valued expression per feature. Age and link counts are bucketed on a log scale. Age is unknown for
# assets that appear in the first snapshot.
_FEATURE_EXPRESSIONS = {
    "words": r"array_distinct(regexp_extract_all(lower(nvl(name, '')), '\\p{L}+', 0))",
    "age": "array(IF(born = 1, -1, floor(log2(step - born + 1))))",
    "kind": "array(concat_ws(' ', type, floor(log2(parent + 1)), floor(log2(relatives + 1))))",
}
_FIXED_POINT = 1_000_000
# Pseudo-count added to both observed and predicted removals to shrink each factor towards 1.
_PRIOR_REMOVALS = 5


def _sightings(snapshots: DataFrame, timeline: Timeline) -> DataFrame:
    """Return point-in-time features per asset and snapshot, with ``last`` marking the asset's final appearance."""
    asset_window = Window.partitionBy(*NODE_KEY_COLUMNS).orderBy("step")
    return (
        timeline.to_steps(snapshots.where(F.col("type").isin(*ASSET_TYPES)))
        .groupBy(*NODE_KEY_COLUMNS, "step")
        .agg(
            F.min("name").alias("name"),
            *(
                F.max(F.size(split_links(F.col(column)))).alias(column)
                for column in LINK_COLUMNS
            ),
        )
        .withColumns(
            {
                "born": F.min("step").over(asset_window),
                "last": F.lead("step").over(asset_window).isNull(),
            }
        )
        .selectExpr(
            *NODE_KEY_COLUMNS,
            "step",
            "last",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURE_EXPRESSIONS.items()),
        )
    )


def _adjust_rates(profiles: DataFrame, feature: str) -> DataFrame:
    """Multiply each profile's ``rate`` by the adjustment factor for each of its values of ``feature``.

    Factors are shrunk towards 1 when the gap between observed and predicted removals could be due to chance.
    """
    feature_values = profiles.withColumn("trait", F.explode_outer(feature))
    ratio = f"(seen + {_PRIOR_REMOVALS}) / (predicted + {_PRIOR_REMOVALS})"
    shrinkage_factor = (
        "greatest(0, 1 - try_divide(2 * predicted, pow(seen - predicted, 2)))"
    )
    factors = (
        feature_values.groupBy("trait")
        .agg(
            F.sum("removals").alias("seen"),
            F.expr(
                f"sum(BIGINT(chances * rate * {_FIXED_POINT})) / {_FIXED_POINT} AS predicted"
            ),
        )
        .selectExpr(
            "trait",
            f"BIGINT(ln({ratio}) * {shrinkage_factor} * {_FIXED_POINT}) AS log_factor",
        )
    )
    return (
        join_on(feature_values, factors, ["trait"])
        .groupBy(*profiles.columns)
        .agg(F.sum("log_factor").alias("log_factor"))
        .withColumn(
            "rate", F.expr(f"least(rate * exp(log_factor / {_FIXED_POINT}), 1)")
        )
        .drop("log_factor")
    )


def predict_removal_risk(snapshots: DataFrame) -> DataFrame:
    """Return ``type, id, risk`` for each asset in the latest snapshot.

    ``risk`` is the probability that the asset is absent from the next snapshot. The model is trained on all earlier
    snapshots. An asset that disappears and reappears does not count as removed, so an incomplete run distorts the
    result only while it is the latest. All risks are 0 until at least one removal has been observed.
    """
    timeline = Timeline(snapshots)
    observations = stage(_sightings(snapshots, timeline))
    is_historical = F.col("step") < timeline.length
    profiles = observations.groupBy(*_FEATURE_EXPRESSIONS).agg(
        F.count_if(is_historical).alias("chances"),
        F.count_if(is_historical & F.col("last")).alias("removals"),
    )
    profiles, overall_rate = stage_and_measure(
        profiles, F.try_divide(F.sum("removals"), F.sum("chances"))
    )
    profiles = profiles.withColumn("rate", F.lit(overall_rate or 0.0))
    for feature in _FEATURE_EXPRESSIONS:
        profiles = stage(_adjust_rates(profiles, feature))
    return join_on(
        observations.where(~is_historical), profiles, list(_FEATURE_EXPRESSIONS)
    ).selectExpr(*NODE_KEY_COLUMNS, "rate AS risk")


def backtest_removal_risk(snapshots: DataFrame) -> DataFrame:
    """Run :func:`predict_removal_risk` with the latest snapshot held out, flagging assets it lacks as ``removed``.

    Requires two snapshots for training and a third for evaluation; with fewer, the result is empty.
    """
    snapshot_times = collect_distinct_times(snapshots, "snapshot_ts")
    training_data = filter_snapshots(
        snapshots, snapshot_times[:-1] if len(snapshot_times) >= 3 else []
    )
    latest_assets = (
        filter_snapshots(snapshots, snapshot_times[-1:])
        .select(*NODE_KEY_COLUMNS, F.lit(False).alias("removed"))
        .distinct()
    )
    return (
        predict_removal_risk(training_data)
        .join(latest_assets, list(NODE_KEY_COLUMNS), "left")
        .fillna(True, ["removed"])
    )
