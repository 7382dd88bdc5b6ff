"""Find cliques of near-duplicates in time linear in the clique size.

Shingle sets that are close enough to a common centroid are all near-duplicates of each other, so
their link counts follow from the clique size without pairwise comparisons. Any centroid gives
correct links; using the shingles present in most of a candidate group's sets gives the largest
clique.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from rillwork.frames import aggregate
from rillwork.llm.batches import values
from rillwork.llm.scratch import materialize
from rillwork.llm.shingles import JaccardThreshold, unpack_shingle_sets
from rillwork.plans.salting import lookup_join


def find_cliques(candidates: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return (set_id, clique, links) for each shingle set close to its group's centroid.

    ``candidates`` has one row per set: set_id, copies, packed_text, crowd (the candidate group ID)
    and parts (the number of partitions the group needs for each to fit in a task). The centroid is
    computed from one partition and compared with the sets in all of them. A clique is identified by
    its minimum set_id, and ``links`` is the sum of ``copies`` over the clique's other sets.
    """

    def compute_centroid(partition: pa.Table) -> pa.Table:
        shingle_sets = unpack_shingle_sets(partition["packed_text"], threshold.width)
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        centroid = pa.array([shingles[2 * counts > len(shingle_sets)].tobytes()])
        return (
            partition.select(["crowd", "parts"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def filter_near_centroid(partition: pa.Table, centroids: pa.Table) -> pa.Table:
        is_near = np.zeros(len(partition), bool)
        if len(partition) and len(centroids):
            centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
            for i, shingles in enumerate(
                unpack_shingle_sets(partition["packed_text"], threshold.width)
            ):
                overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
                is_near[i] = threshold.is_central(overlap, len(shingles), len(centroid))
        return partition.select(["crowd", "set_id", "copies"]).filter(is_near)

    salted = candidates.withColumn("part", pmod(xxhash64("set_id"), "parts"))
    centroids = (
        salted.where("part = 0")
        .groupBy("crowd")
        .applyInArrow(compute_centroid, "crowd long, parts long, centre binary")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    cogrouped = salted.groupBy("crowd", "part").cogroup(
        centroids.groupBy("crowd", "part")
    )
    members = materialize(
        cogrouped.applyInArrow(
            filter_near_centroid, "crowd long, set_id long, copies long"
        )
    )
    cliques = aggregate(
        members, ["crowd"], {"clique": F.min("set_id"), "rows": F.sum("copies")}
    )
    joined = lookup_join(members, cliques, ["crowd"], "inner")
    return materialize(joined.selectExpr("set_id", "clique", "rows - copies AS links"))
