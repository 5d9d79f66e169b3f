"""Graph analyses of the export in a data directory. Every credited artist is a node, even without an artist record."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.network import cohesion, collaborations, groups, influence, spreading
from linernotes.network.graph import Network
from linernotes.plans.export import read_catalogue, read_credits


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of collaborating artists with their shared track count, year range and overlap."""
    return collaborations.collaborations(
        read_catalogue(spark, data_dir, "ReleaseYear", all_artists=True)
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return groups.connected_components(Network.of(read_credits(spark, data_dir)))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return groups.detect_communities(Network.of(read_credits(spark, data_dir)))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's influence using weighted PageRank."""
    return influence.compute_pagerank(Network.of(read_credits(spark, data_dir)))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's hop distance from the highest-degree artist."""
    return spreading.compute_hop_distances(Network.of(read_credits(spark, data_dir)))


def collaboration_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's k-core number, which separates the graph's dense core from its periphery."""
    return cohesion.core_numbers(Network.of(read_credits(spark, data_dir)))


def collaboration_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's triangle count and local clustering coefficient."""
    return cohesion.triangles(Network.of(read_credits(spark, data_dir)))


def propagate_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer genres for untagged artists by label propagation, seeded with each tagged artist's first genre."""
    catalogue = read_catalogue(spark, data_dir, all_artists=True)
    return spreading.propagate_genre_labels(
        Network.of(catalogue.credits), spreading.get_first_genres(catalogue)
    )
