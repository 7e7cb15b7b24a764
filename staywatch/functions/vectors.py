"""Column expressions for feature vectors and nearest-neighbour arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywatch.functions.numbers import is_finite


def total(values: Column) -> Column:
    """Sum a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def all_finite(vector: Column) -> Column:
    """Return whether ``vector`` is non-empty and contains no null, NaN or infinite elements."""
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        has_no_nulls & is_finite(F.array_max(vector)) & is_finite(F.array_min(vector)),
        F.lit(False),
    )


def majority_vote(neighbours: Column, by_distance: bool = False) -> Column:
    """Return the majority ``label`` in an array of neighbours, with its ``votes``. Ties go to the lower label.

    Votes are uniform by default. With ``by_distance`` they are weighted by inverse distance, and
    if any neighbours are at distance zero, only their votes count.
    """

    def vote_weight(neighbour: Column) -> Column:
        if not by_distance:
            return F.lit(1.0)
        squared_distance = neighbour["squared_distance"]
        has_exact_match = F.array_min(neighbours["squared_distance"]) == 0
        return F.when(
            has_exact_match, (squared_distance == 0).cast("double")
        ).otherwise(F.pow(squared_distance, -0.5))

    def count_votes(label: Column) -> Column:
        voters = F.filter(neighbours, lambda neighbour: neighbour["label"] == label)
        return F.struct(
            total(F.transform(voters, vote_weight)).alias("votes"),
            (-label).alias("tie"),
            label.alias("label"),
        )

    return F.array_max(F.transform(F.array_distinct(neighbours["label"]), count_votes))
