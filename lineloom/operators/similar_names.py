"""Exact similarity join for names within edit distance 2, without comparing unrelated names.

After stripping the common prefix and suffix of two such names, the edits are at the two ends of what remains. The
first edit is therefore at a *branch point*: a position where the name diverges from another with the same prefix.
The second is at a branch point counted from the end.

A name can have a branch point at every character, but it leaves the heavy path (the most common next character)
at only logarithmically many (Cole, Gottlieb and Lewenstein, 2004). When two names diverge, at least one leaves it.
That name reverts the edit towards the most common character while the other stays unchanged; if both leave it, both
may replace a character with a wildcard. A signature is a name edited this way at one prefix and one suffix branch
point. Names that match on a signature are within two edits.

This generates about a hundred rows per name. A workspace with few names has fewer pairs than that, so it uses an
all-pairs comparison instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, anti_join, semi_join
from lineloom.plans.staging import stage, stage_and_count

MAX_EDITS = 2
FEW_NAMES = 200

# Long names are processed in blocks of this many characters, so the prefix before each block is hashed only once.
_BLOCK = 64

# Codes for the edit applied at a branch point. Unchanged text matches a reverted edit; all other codes match
# themselves. A wildcard uses its 0-based position as its code.
_KEPT, _UNDONE, _NO_SECOND_EDIT = -1, -2, -3


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse each run of spaces, tabs and line breaks to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition to more partitions than the input size needs, since each name explodes to about a hundred rows."""
    return names.repartition(
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key"
    )


def _find_branch_points(names: DataFrame) -> DataFrame:
    """Find the branch points of each name ``key``.

    ``forks`` lists all prefix branch points. ``heads`` and ``tails`` list the prefix and suffix branch points where
    the name leaves the heavy path.

    Prefixes are hashed. A collision can only add a branch point, which costs a little time and changes no result.
    """
    prefixes = (
        names.selectExpr(
            "workspace_id",
            "key",
            "stack(2, true, name, false, reverse(name)) AS (forward, text)",
        )
        .selectExpr("*", f"explode(sequence(0, length(text), {_BLOCK})) AS start")
        # A one-row generator, unlike a projection, is guaranteed to be evaluated outside the following explode loop.
        .selectExpr(
            "key",
            "forward",
            "start",
            f"stack(1, xxhash64(workspace_id, forward, left(text, start)), substr(text, start + 1, {_BLOCK})) "
            "AS (before, block)",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(length(block), {_BLOCK - 1}))) AS inside"
        )
        .selectExpr(
            "key",
            "forward",
            "start + inside AS length",
            "xxhash64(before, left(block, inside)) AS stem",
            "substr(block, inside + 1, 1) AS next",
        )
    )
    next_char_code = "IF(next = '', -1, ascii(next))"
    branching_prefixes = (
        prefixes.groupBy("stem")
        .agg(F.expr(f"min({next_char_code}) != max({next_char_code}) AS forks"))
        .where("forks")
        .select("stem")
    )
    branch_points = stage(semi_join(prefixes, stage(branching_prefixes)))
    branch_counts = branch_points.groupBy("stem", "next").count()
    most_common_chars = branch_counts.groupBy("stem").agg(
        F.expr("max(struct(count, next)).next AS usual")
    )
    return (
        join_on(branch_points, most_common_chars, ["stem"])
        .groupBy("key")
        .agg(
            F.expr("collect_list(IF(forward, length, NULL)) AS forks"),
            F.expr(
                "collect_list(IF(forward AND next != usual, struct(length, usual), NULL)) AS heads"
            ),
            F.expr(
                "collect_list(IF(NOT forward AND next != usual, struct(length, usual), NULL)) AS tails"
            ),
        )
    )


def _edit_struct_sql(
    position: object,
    delete_count: int,
    insert_sql: str,
    edit_code: object,
    match_code: object,
) -> str:
    return f"struct({position} AS place, {delete_count} AS cut, {insert_sql} AS put, {edit_code} AS role, {match_code} AS partner)"


def _changes(branch_points_column: str) -> str:
    """Build the SQL for an array of candidate edits.

    It holds a no-op and, for each branch point, a wildcard and a reverted insertion, substitution and deletion.
    """
    reverted_edits = (
        _edit_struct_sql("f.length", delete_count, insert_sql, _UNDONE, _KEPT)
        for delete_count, insert_sql in ((1, "''"), (1, "f.usual"), (0, "f.usual"))
    )
    branch_edits = ", ".join(
        [*reverted_edits, _edit_struct_sql("f.length", 1, "''", "f.length", "f.length")]
    )
    noop_edit = _edit_struct_sql(0, 0, "''", _KEPT, _UNDONE)
    return f"array({noop_edit}) || flatten(transform({branch_points_column}, f -> array({branch_edits})))"


def name_signatures(names: DataFrame) -> DataFrame:
    """Generate ``signature, side, key`` rows for each name. Side -1 matches side 1, and side 0 matches side 0."""
    # An edit of two adjacent characters can shift along a repeated substring and overlap the other branch point,
    # so a two-character deletion is generated at every branch point.
    double_deletion = _edit_struct_sql("place", 2, "''", _UNDONE, _KEPT)
    no_second_edit = _edit_struct_sql(0, 0, "''", _NO_SECOND_EDIT, _NO_SECOND_EDIT)
    edited_parts = "left(name, head.place), head.put, substr(name, start + 1, middle), tail.put, right(name, tail.place)"
    return (
        _repartition_names(
            stage(names.join(_find_branch_points(_repartition_names(names)), "key"))
        )
        .selectExpr(
            "key",
            "workspace_id",
            "name",
            f"{_changes('heads')} || transform(forks, place -> {double_deletion}) AS heads",
            f"array({no_second_edit}) || {_changes('tails')} AS tails",
        )
        .selectExpr(
            "key", "workspace_id", "name", "tails", "explode_outer(heads) AS head"
        )
        .selectExpr("*", "head.place + head.cut AS start")
        .selectExpr("*", "explode(IF(head.cut = 2, slice(tails, 1, 1), tails)) AS tail")
        .selectExpr(
            "*",
            "length(name) - start - tail.place - tail.cut AS middle",
            "array(head.role, tail.role) AS roles",
            "array(head.partner, tail.partner) AS partners",
        )
        .where("middle >= 0")
        .selectExpr(
            f"xxhash64(workspace_id, concat({edited_parts}), least(roles, partners)) AS signature",
            "INT(roles > partners) - INT(roles < partners) AS side",
            "key",
        )
    )


def find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Self-join on signature and return the name key pairs ``a < b``, with one row per matching signature."""
    left_df = signatures.where("side <= 0")
    right_df = signatures.where("side >= 0")
    matches = join_on(
        left_df, right_df.selectExpr("signature", "key AS other"), ["signature"]
    )
    pairs = matches.where("key < other OR (key > other AND side < 0)")
    return pairs.selectExpr("least(key, other) AS a", "greatest(key, other) AS b")


def near_duplicate_report_names(
    reports: DataFrame, few_names: int = FEW_NAMES
) -> DataFrame:
    """Find pairs of normalized report names in a workspace with edit distance 1 or 2, with each name's report count.

    Only workspaces with more than ``few_names`` names use signatures. The threshold does not affect the result.
    """
    names = stage(
        reports.withColumn("name", normalize_name(F.col("name")))
        .where(F.col("name") != "")
        .groupBy("workspace_id", "name")
        .agg(F.count_distinct("id").alias("reports"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    name_counts = names.groupBy("workspace_id").count()
    large_workspaces, large_workspace_count = stage_and_count(
        name_counts.where(F.col("count") > few_names).drop("count")
    )
    small_workspace_names = (
        anti_join(names, large_workspaces)
        .groupBy("workspace_id")
        .agg(F.expr("collect_list(struct(name, reports)) AS names"))
    )
    pairs = (
        small_workspace_names.selectExpr("*", "posexplode(names) AS (place, one)")
        .selectExpr("workspace_id", "one", "explode(slice(names, 1, place)) AS other")
        .where(f"abs(length(one.name) - length(other.name)) <= {MAX_EDITS}")
    )
    if large_workspace_count:
        large_workspace_names = stage(semi_join(names, large_workspaces))
        name_lookup = large_workspace_names.selectExpr(
            "workspace_id", "key", "struct(name, reports)"
        )
        candidates = join_on(
            find_candidate_pairs(name_signatures(large_workspace_names)).distinct(),
            name_lookup.toDF("workspace_id", "a", "one"),
            ["a"],
        )
        candidates = join_on(
            candidates,
            name_lookup.toDF("workspace_id", "b", "other"),
            ["b", "workspace_id"],
        )
        pairs = pairs.unionByName(candidates.drop("a", "b"))
    return pairs.selectExpr(
        "workspace_id",
        "least(one, other).name AS name_a",
        "greatest(one, other).name AS name_b",
        f"levenshtein(one.name, other.name, {MAX_EDITS}) AS distance",
        "least(one, other).reports AS reports_a",
        "greatest(one, other).reports AS reports_b",
    ).where("distance > 0")
