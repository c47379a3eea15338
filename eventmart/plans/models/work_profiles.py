"""Infer employee roles by clustering employees on their mix of operations."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from eventmart.functions.ids import null_to_zero
from eventmart.operators.joins import lookup
from eventmart.operators.sized import sized_join
from eventmart.scratch import materialize, measure

_GROUP_COLUMN = "prodtypepart_id"
_EMPLOYEE_COLUMNS = ("employee_id", "qty_opers", "main_group")
_PROJECTION_DIMS = 64
_SUBCLUSTERS_PER_ROLE = 4


@dataclass(frozen=True, eq=False)
class _Role:
    cells: tuple[int, ...]
    size: int
    mean: np.ndarray

    def cost_of_joining(self, other: "_Role") -> float:
        """Return the increase in within-cluster sum of squares from a merge (Ward's criterion)."""
        weight = self.size * other.size / (self.size + other.size)
        return weight * float(np.sum((self.mean - other.mean) ** 2))

    def joined(self, other: "_Role") -> "_Role":
        size = self.size + other.size
        centroid = (self.mean * self.size + other.mean * other.size) / size
        return _Role(self.cells + other.cells, size, centroid)


def cluster(
    operations: DataFrame,
    prod_types: DataFrame,
    num_roles: int = 6,
    min_operations: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return the role and centroid distance of each employee with at least `min_operations`.

    Roles are numbered by descending size. A single k-means run can easily merge two roles and split
    a third, so k-means produces several subclusters per role, which are then merged by
    agglomerative clustering.
    """
    counts = materialize(
        lookup(operations.dropna(subset=["employee_id"]), prod_types)
        .groupBy("employee_id", _GROUP_COLUMN)
        .count()
    )
    projections = measure(
        _project_profiles(counts).filter(col("qty_opers") >= min_operations)
    )
    if projections.count > 1:
        vectors = projections.rows.withColumn(
            "features", array_to_vector(col("sketch"))
        )
        # The default block solver fails when there are fewer distinct profiles than subclusters.
        kmeans = KMeans(
            k=num_roles * _SUBCLUSTERS_PER_ROLE, maxIter=8, seed=seed, solver="row"
        )
        assignments = (
            kmeans.fit(vectors)
            .transform(vectors)
            .withColumnRenamed("prediction", "cell")
        )
    else:
        assignments = projections.rows.withColumn("cell", lit(0))

    cluster_no = cluster_size = lit(None).cast("int")
    for role_no, role in enumerate(_merge_subclusters(assignments, num_roles)):
        is_member = col("cell").isin(*role.cells)
        cluster_no = when(is_member, role_no).otherwise(cluster_no)
        cluster_size = when(is_member, role.size).otherwise(cluster_size)
    members = assignments.select(
        *_EMPLOYEE_COLUMNS,
        cluster_no.alias("cluster_no"),
        cluster_size.alias("n_members"),
    )
    return _compute_centroid_distances(materialize(counts.join(members, "employee_id")))


def _project_profiles(counts: DataFrame) -> DataFrame:
    """Map each employee's profile to a fixed-length vector using random projection.

    This approximately preserves distances regardless of the number of groups. The sums use integer
    arithmetic, so identical profiles produce exactly the same vector.
    """
    signs = (
        f"1 - 2 * bit_get(xxhash64({_GROUP_COLUMN}), {bit})"
        for bit in range(_PROJECTION_DIMS)
    )
    projection_sql = ", ".join(
        f"sum(`count` * ({sign})) / sum(`count`)" for sign in signs
    )
    return counts.groupBy("employee_id").agg(
        F.sum("count").alias("qty_opers"),
        F.min(struct(-col("count"), _GROUP_COLUMN))[_GROUP_COLUMN].alias("main_group"),
        expr(f"array({projection_sql})").alias("sketch"),
    )


def _compute_centroid_distances(profiles: DataFrame) -> DataFrame:
    """Compute each employee's exact Euclidean distance to their cluster centroid.

    `profiles` is sparse, with one row per employee and group that has a nonzero count.
    """
    share = col("count") / col("qty_opers")
    mean_share = col("usual")
    profiles = profiles.withColumn("entry", struct("cluster_no", _GROUP_COLUMN))
    centroids = measure(
        profiles.groupBy("entry").agg(F.sum(share / col("n_members")).alias("usual"))
    )
    centroid_stats = centroids.rows.groupBy("entry.cluster_no").agg(
        F.sum(mean_share**2).alias("all_squares"), count("*").alias("n_groups")
    )
    missing_groups_term = greatest(
        F.max("all_squares") - F.sum(mean_share**2), lit(0.0)
    )
    has_missing_groups = count("*") < F.max("n_groups")
    squared_distance = F.sum((share - mean_share) ** 2) + null_to_zero(
        when(has_missing_groups, missing_groups_term)
    )
    return (
        sized_join(profiles, centroids, "entry")
        .join(broadcast(centroid_stats), "cluster_no")
        .groupBy(*_EMPLOYEE_COLUMNS, "cluster_no")
        .agg(sqrt(squared_distance).alias("distance"))
    )


def _merge_subclusters(assignments: DataFrame, num_roles: int) -> list[_Role]:
    """Merge the pair of clusters with the lowest Ward cost until at most `num_roles` remain.

    Only one row per subcluster is collected to the driver.
    """
    centroid_expr = array(
        *(avg(col("sketch")[index]) for index in range(_PROJECTION_DIMS))
    )
    subclusters = assignments.groupBy("cell").agg(count("*"), centroid_expr).collect()
    roles = [
        _Role((label,), size, np.array(centroid))
        for label, size, centroid in sorted(subclusters)
    ]
    while len(roles) > num_roles:
        left, right = min(
            combinations(roles, 2), key=lambda pair: pair[0].cost_of_joining(pair[1])
        )
        roles = [role for role in roles if role not in (left, right)] + [
            left.joined(right)
        ]
    return sorted(roles, key=lambda role: -role.size)
