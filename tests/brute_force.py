"""Pure Python reference implementations of the algorithms, slow but easy to verify."""

from collections import Counter, defaultdict


def build_adjacency(edges, both_ways=False) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        if both_ways:
            adjacency[dst].add(src)
    return adjacency


def compute_distances(adjacency, start) -> dict:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            dst for src in frontier for dst in adjacency.get(src, ())
        } - distances.keys(), hops + 1
    return distances


def find_connected_components(vertices, edges) -> set[frozenset]:
    adjacency = build_adjacency(edges, both_ways=True)
    components = set()
    unvisited = set(vertices)
    while unvisited:
        component = frozenset(compute_distances(adjacency, unvisited.pop()))
        components.add(component)
        unvisited -= component
    return components


def groups(vertex_labels) -> set[frozenset]:
    members = defaultdict(set)
    for vertex, label in vertex_labels:
        members[label].add(vertex)
    return set(map(frozenset, members.values()))


def pagerank(vertices, edges, iterations=20, damping=0.85) -> dict:
    adjacency, scores = build_adjacency(edges), dict.fromkeys(
        vertices, 1 / len(vertices)
    )
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if vertex not in adjacency
        )
        next_scores = dict.fromkeys(
            vertices, (1 - damping + damping * dangling_mass) / len(vertices)
        )
        for src, dst in edges:
            next_scores[dst] += damping * scores[src] / len(adjacency[src])
        scores = next_scores
    return scores


def modularity(edges, labels) -> float:
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    volumes = Counter(labels[vertex] for edge in edges for vertex in edge)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def louvain(edges) -> dict:
    """Run sequential Louvain: move single vertices until modularity stops improving, aggregate, and repeat."""
    labels, total_degree = {
        vertex: vertex for edge in edges for vertex in edge
    }, 2 * len(edges)
    while True:
        edge_weights, degree = defaultdict(Counter), Counter()
        for a, b in ((labels[a], labels[b]) for a, b in edges):
            degree.update((a, b))
            if a != b:
                edge_weights[a][b] += 1
                edge_weights[b][a] += 1
        community, volume, moved = (
            {vertex: vertex for vertex in degree},
            Counter(degree),
            True,
        )
        while moved:
            moved = False
            for vertex in sorted(degree):
                current = community[vertex]
                volume[current] -= degree[vertex]
                community_weights = Counter({current: 0})
                for neighbour, weight in edge_weights[vertex].items():
                    community_weights[community[neighbour]] += weight
                best = max(
                    (w * total_degree - degree[vertex] * volume[c], c == current, c)
                    for c, w in community_weights.items()
                )[-1]
                community[vertex], moved = best, moved or best != current
                volume[best] += degree[vertex]
        if len(set(community.values())) == len(community):
            return labels
        labels = {vertex: community[label] for vertex, label in labels.items()}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(previous[j] + (char_a != char_b), previous[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
