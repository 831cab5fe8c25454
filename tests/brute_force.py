"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np

from millrace.defaults import TERMS
from millrace.queries.images_sql import CHANNELS_CTE
from millrace.queries.threads_sql import EXPORT_CTE
from tests import plain_png


def nearest(points, centroids):
    """Return each point's nearest centroid index (lowest on ties) and squared distance."""
    assignments = []
    centroids = np.array(centroids, float)
    for point in points:
        distances = sum(
            (centroids[:, axis] - value) ** 2 for axis, value in enumerate(point)
        )
        assignments.append((int(distances.argmin()), float(distances.min())))
    return assignments


def moved(points, centroids, truncate=False):
    members = defaultdict(list)
    for point, (cluster, _) in zip(points, nearest(points, centroids)):
        members[cluster].append(point)
    mean = (lambda v: int(sum(v) / len(v))) if truncate else (lambda v: sum(v) / len(v))
    return [
        list(map(mean, zip(*members[i]))) or list(centroid)
        for i, centroid in enumerate(centroids)
    ]


def shift(old_centroids, new_centroids):
    return sum(
        (a - b) ** 2
        for old, new in zip(old_centroids, new_centroids)
        for a, b in zip(old, new)
    )


def snr(points, centroids):
    noise = sum(
        math.sqrt(squared_distance)
        for _, squared_distance in nearest(points, centroids)
    )
    return sum(math.hypot(*point) for point in points) / noise if noise else math.inf


def kmeans(points, centroids, should_stop):
    """Run k-means until ``should_stop(centroids, shift, iterations)`` returns true."""
    iterations = 0
    while True:
        previous = centroids
        centroids = moved(points, centroids)
        iterations = iterations + 1
        if should_stop(centroids, shift(previous, centroids), iterations):
            return centroids, iterations


def profile_clusters(vectors, centroids, spread):
    """Return each non-empty cluster's size, dominant term and its percentage, and median score."""
    members = defaultdict(list)
    for vector, (cluster, _) in zip(vectors, nearest(vectors, centroids)):
        members[cluster].append(vector)
    profiles = {}
    for cluster, points in members.items():
        ((x, n),) = Counter(sorted(x for x, _ in points)).most_common(1)
        median_score = int(median(y for _, y in points))
        profiles[cluster] = (
            len(points),
            TERMS[x // spread],
            100 * n / len(points),
            median_score,
        )
    return profiles


def export_vectors(tables, spread):
    tags, best_scores = {}, {}
    for _, post_type, post_id, _, parent_id, score, tag in tables.sql(
        f"WITH {EXPORT_CTE} FROM export ORDER BY 1"
    ):
        if post_type == 1:
            tags.setdefault(post_id, tag)
        elif post_type == 2:
            best_scores[parent_id] = max(best_scores.get(parent_id, 0), score)
    term_indices = {
        post_id: TERMS.index(tag) for post_id, tag in tags.items() if tag in TERMS
    }
    return {
        post_id: (spread * index, best_scores[post_id])
        for post_id, index in term_indices.items()
        if post_id in best_scores
    }


def load_rasters(tables):
    """Load each stored image as a dictionary from (x, y) to RGBA."""
    images = defaultdict(dict)
    for image_id, x, y, *rgba in tables.sql(f"WITH {CHANNELS_CTE} FROM channels"):
        images[image_id][x, y] = tuple(rgba)
    return images


def decode_image_files(tables):
    """Decode each readable file into a dictionary from (x, y) to RGBA."""
    decoded = (
        (key, plain_png.decode(data)) for key, data in tables.sql("FROM image_files")
    )
    return {file_id: index_by_coordinates(rows) for file_id, rows in decoded if rows}


def index_by_coordinates(rows):
    return {(x, y): pixel for y, row in enumerate(rows) for x, pixel in enumerate(row)}


def normalize_rgb(image):
    return [
        [channel / 256 for channel in image[coords][:3]] for coords in sorted(image)
    ]


def blur(image, radius):
    offsets, blurred = range(-radius, radius + 1), {}
    for x, y in image:
        neighbours = [
            image[x + dx, y + dy]
            for dx in offsets
            for dy in offsets
            if (x + dx, y + dy) in image
        ]
        blurred[x, y] = tuple(
            sum(channel) // len(neighbours) for channel in zip(*neighbours)
        )
    return blurred


def map_to_palette(image, centroids):
    """Return each pixel's nearest centroid index and palette colour."""
    assignments = nearest(normalize_rgb(image), centroids)
    return {
        coords: (cluster, *(int(256 * v) for v in centroids[cluster]), 255)
        for coords, (cluster, _) in zip(sorted(image), assignments)
    }


def quantize(image):
    points, cells, candidates = normalize_rgb(image), defaultdict(list), []
    for point in points:
        cells[tuple(int(256 * v) * 255 // 8192 for v in point)].append(point)
    for _, cell in sorted(cells.items()):
        quota = 96 * len(cell) // len(points)
        candidates += [cell[j * (len(cell) // quota)] for j in range(quota)]
    candidates = candidates or points
    initial_centroids = [candidates[i * len(candidates) // 32] for i in range(32)]
    centroids, iterations = kmeans(
        points, initial_centroids, lambda _, centroid_shift, __: centroid_shift < 0.001
    )
    return {
        coords: assignment[1:]
        for coords, assignment in map_to_palette(image, centroids).items()
    }, iterations


def build_prefix_code(counts):
    trees = sorted((weight, symbol) for symbol, weight in counts.items())
    code = dict.fromkeys(counts, "0" if len(counts) == 1 else "")
    while len(trees) > 1:
        (left_weight, left), (right_weight, right), *trees = trees
        code.update(
            {s: "0" + code[s] for s in left} | {s: "1" + code[s] for s in right}
        )
        weight = left_weight + right_weight
        trees.insert(
            sum(other_weight < weight for other_weight, _ in trees),
            (weight, left + right),
        )
    return code


def find_anagrams(phrase, words, max_words):
    """Return all sequences of at most ``max_words`` words that form an anagram of the phrase."""

    def search(remaining_letters, candidates, words_left):
        if not remaining_letters:
            yield []
        elif words_left:
            matches = [
                (word, counts)
                for word, counts in candidates
                if counts <= remaining_letters
            ]
            for word, counts in matches:
                yield from (
                    [word, *rest]
                    for rest in search(
                        remaining_letters - counts, matches, words_left - 1
                    )
                )

    letter_counts = Counter(phrase.lower().replace(" ", ""))
    alphabet = "".join(letter_counts)
    candidate_words = (
        word for word in words if word and not word.lower().strip(alphabet)
    )
    words_with_counts = [(word, Counter(word.lower())) for word in candidate_words]
    return list(search(letter_counts, words_with_counts, max_words))


def find_shortest_route(layout):
    """Return a terrain's status and shortest route, preferring Left, Right, Up, Down on ties."""
    lines = (layout or "").split("\n")
    passable_cells = {
        (r, c): s
        for r, line in enumerate(lines)
        for c, s in enumerate(line)
        if s != "-"
    }
    starts, goals = (
        [cell for cell, symbol in passable_cells.items() if symbol == marker]
        for marker in "ST"
    )
    if not starts or not goals:
        return "invalid", []
    paths = {starts[0]: []}
    frontier = dict(paths)
    while frontier:
        candidates_by_cell = defaultdict(list)
        for (r, c), path in frontier.items():
            for move, cell in enumerate(
                [(r, c - 1), (r, c + 1), (r - 1, c), (r + 1, c)]
            ):
                if cell in passable_cells and cell not in paths:
                    candidates_by_cell[cell].append([*path, move])
        frontier = {
            cell: min(candidates) for cell, candidates in candidates_by_cell.items()
        }
        paths.update(frontier)
    if goals[0] not in paths:
        return "unreachable", []
    return "solved", [("Left", "Right", "Up", "Down")[move] for move in paths[goals[0]]]
