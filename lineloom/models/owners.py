"""Owner suggestions for datasets that have no owner.

The model has two levels. Across the catalog, it estimates how likely a person in each role is to own a dataset.
Within a workspace, it counts the datasets each member already owns and adds a role-based prior with a total weight
of one dataset. Existing ownership therefore takes precedence, with the role as a fallback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.operators.access import person_roles
from lineloom.plans.joins import join_on
from lineloom.plans.staging import stage
from lineloom.sources.catalog import Catalog


def predict_owners(owned_datasets: DataFrame, workspace_users: DataFrame) -> DataFrame:
    """Return the ``suggested`` owner and a ``confidence`` score for each workspace with at least one person.

    ``owned_datasets`` is the training data, with the ``workspace_id`` and ``owner`` of each dataset.
    """
    owner_counts = owned_datasets.groupBy(
        "workspace_id", F.col("owner").alias("person")
    ).agg(F.count("*").alias("owns"))
    roles = (
        person_roles(workspace_users)
        .select("workspace_id", "person", "role")
        .distinct()
    )
    candidates = stage(
        roles.join(owner_counts, ["workspace_id", "person"], "left").fillna(0, ["owns"])
    )
    role_priors = stage(
        candidates.groupBy("role").agg(
            F.expr("(count_if(owns > 0) + 1) / (count(*) + 2) AS habit")
        )
    )
    top_candidates = (
        join_on(candidates, role_priors, ["role"])
        .groupBy("workspace_id")
        .agg(
            F.expr(
                "min_by(struct(person, owns, habit), struct(-owns, -habit, person)) AS best"
            ),
            F.sum("habit").alias("habits"),
        )
    )
    totals = owned_datasets.groupBy("workspace_id").agg(F.count("*").alias("owned"))
    return top_candidates.join(totals, "workspace_id", "left").selectExpr(
        "workspace_id",
        "best.person AS suggested",
        "round((best.owns + best.habit / habits) / (nvl(owned, 0) + 1), 6) AS confidence",
    )


def suggest_dataset_owners(
    catalog: Catalog, held_out: Column | None = None
) -> DataFrame:
    """Suggest a workspace member as the owner of each dataset that has none.

    Datasets matching ``held_out`` are excluded from training and also get a suggestion alongside their actual
    ``owner``, so accuracy can be measured from the result.
    """
    datasets = catalog.datasets.groupBy(
        "workspace_id", F.col("id").alias("dataset_id")
    ).agg(F.min(F.lower("configured_by")).alias("owner"))
    needs_suggestion = (
        F.col("owner").isNull()
        if held_out is None
        else F.col("owner").isNull() | held_out
    )
    suggestions = predict_owners(
        datasets.where(~needs_suggestion), catalog.workspace_users
    )
    return join_on(datasets.where(needs_suggestion), suggestions, ["workspace_id"])
