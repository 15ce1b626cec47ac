"""Edge table transformations. Edge tables have ``src`` and ``dst``; label tables have ``vertex`` and ``label``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving any other columns."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with their labels, leaving unlabeled vertices unchanged."""
    for column in ("src", "dst"):
        edges = relabel_column(edges, column, labels)
    return edges


def relabel_column(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its label, if it has one."""
    lookup = labels.selectExpr(f"vertex AS {column}", "label AS _label")
    return (
        join_on(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
