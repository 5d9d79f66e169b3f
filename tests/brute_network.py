"""Python reference implementations of the graph algorithms. A graph is {artist: {neighbour: shared track count}}."""

from collections import Counter
from itertools import combinations, count, permutations

import numpy as np


def build_graph(artists_per_track):
    graph = {artist: Counter() for artists in artists_per_track for artist in artists}
    for artists in artists_per_track:
        for artist, neighbour in permutations(artists, 2):
            graph[artist][neighbour] += 1
    return graph


def bfs_distances(graph, source, within=None):
    hops, queue = {source: 0}, [source]
    for artist in queue:
        for neighbour in graph[artist]:
            if neighbour not in hops and (within is None or neighbour in within):
                hops[neighbour] = hops[artist] + 1
                queue.append(neighbour)
    return hops


def components(graph):
    result = {}
    for artist in sorted(graph):
        if artist not in result:
            reachable = bfs_distances(graph, artist)
            result |= dict.fromkeys(reachable, (artist, len(reachable)))
    return result


def distances(graph):
    hops = bfs_distances(
        graph, min(graph, key=lambda artist: (-len(graph[artist]), artist))
    )
    parents = {
        artist: [
            neighbour for neighbour in graph[artist] if hops[neighbour] < hops[artist]
        ]
        for artist in hops
    }
    return {
        artist: (hops.get(artist), min(parents.get(artist, []), default=None))
        for artist in graph
    }


def cores(graph):
    remaining = {artist: set(neighbours) for artist, neighbours in graph.items()}
    core_number = 0
    result = {}
    while remaining:
        min_degree_artist = min(remaining, key=lambda artist: len(remaining[artist]))
        core_number = max(core_number, len(remaining[min_degree_artist]))
        result[min_degree_artist] = (len(graph[min_degree_artist]), core_number)
        for neighbour in remaining.pop(min_degree_artist):
            remaining[neighbour].remove(min_degree_artist)
    return result


def triangles(graph):
    result = {}
    for artist, neighbours in graph.items():
        is_closed = [v in graph[u] for u, v in combinations(neighbours, 2)]
        result[artist] = (
            len(neighbours),
            sum(is_closed),
            sum(is_closed) / len(is_closed) if is_closed else None,
        )
    return result


def page_rank(graph):
    weights = np.array(
        [[graph[artist][neighbour] for neighbour in graph] for artist in graph],
        dtype=float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            graph,
            np.linalg.solve(
                np.eye(len(graph)) - 0.85 * transitions.T, np.full(len(graph), 0.15)
            ),
        )
    )


def propagate_labels(graph, seed_labels):
    labels = {
        artist: (genre, 0) for artist, genre in seed_labels.items() if artist in graph
    }
    for step in count(1):
        votes = {artist: Counter() for artist in graph if artist not in labels}
        for artist, counts in votes.items():
            for neighbour in graph[artist].keys() & labels.keys():
                counts[labels[neighbour][0]] += graph[artist][neighbour]
        new_labels = {
            artist: (max(sorted(counts), key=counts.get), step)
            for artist, counts in votes.items()
            if counts
        }
        if not new_labels:
            return dict.fromkeys(graph, (None, None)) | labels
        labels |= new_labels


def modularity(graph, communities):
    total_weight = sum(neighbours.total() for neighbours in graph.values())
    return sum(
        sum(
            graph[artist][neighbour]
            for artist in members
            for neighbour in graph[artist]
            if neighbour in members
        )
        / total_weight
        - (sum(graph[artist].total() for artist in members) / total_weight) ** 2
        for members in communities
    )
