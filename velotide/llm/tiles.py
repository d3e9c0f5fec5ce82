"""Build, store and compare tiles of vectors rotated onto their principal axes.

By Cauchy-Schwarz, the remaining dimensions contribute at most the product of their norms to a cosine similarity, so
most pairs are pruned after the first few dimensions. Bounds use single precision, with a tolerance for rounding error.
Pairs within that tolerance of the threshold are recomputed in double precision from the original vectors.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from velotide.llm.components import union_roots
from velotide.llm.storage import resolve_filesystem, open_memory_mapped

BLOCK_VECTORS = 512
# Well above the maximum cosine error caused by storing unit vectors in single precision.
BOUND_TOLERANCE = 1e-6

# Cost of gathering one pair, measured in matrix product entries.
_PRODUCTS_PER_GATHER = 32


class Rotation(NamedTuple):
    """The principal `axes` as columns, and the number of dimensions processed between bound checks."""

    axes: np.ndarray
    stage_width: int


class Tile(dict):
    """Named arrays with one row per vector, loaded lazily from `source`.

    `node` and `copies` hold each vector's node id and the number of rows it represents. `given` is the original
    vector, `rotated` its unit vector in the principal-axis basis, and `residuals` the norm of the dimensions remaining
    after each stage. `heads` is the first stage followed by its residual, so a single matrix product bounds all
    cosines. Comparing distant tiles only requires `heads`.
    """

    def __init__(self, source: Mapping[str, np.ndarray]):
        super().__init__()
        self._source = source

    def __missing__(self, name: str) -> np.ndarray:
        return self.setdefault(name, self._source[name])

    @classmethod
    def of(cls, table: pa.Table, rotation: Rotation) -> Tile:
        """Build a tile from `table` (`node`, `copies`, `embedding`). Vectors must be nonzero and of equal dimension."""
        embeddings, (axes, width) = table["embedding"].combine_chunks(), rotation
        vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
        normalized = normalize_rows(vectors)
        rotated = np.hstack(
            [
                normalized[:, : len(axes)] @ axes[: normalized.shape[1]],
                normalized[:, len(axes) :],
            ]
        )
        energies = np.add.reduceat(
            np.square(rotated), np.arange(0, rotated.shape[1], width), axis=1
        )
        suffix_energies = np.cumsum(energies[:, ::-1], axis=1)[:, ::-1]
        residuals = np.sqrt(np.pad(suffix_energies[:, 1:], [(0, 0), (0, 1)]))
        heads = np.hstack([rotated[:, :width], residuals[:, :1]], dtype=np.float32)
        arrays = {
            "given": vectors,
            "rotated": rotated.astype(np.float32),
            "residuals": residuals,
            "heads": heads,
        }
        return cls(
            arrays | {name: table[name].to_numpy() for name in ("node", "copies")}
        )

    @classmethod
    @contextmanager
    def open(cls, uri: str) -> Iterator[Tile]:
        """Open the tile saved at `uri`."""
        with open_memory_mapped(uri) as file, np.load(file) as arrays:
            yield cls(arrays)

    def save(self, uri: str) -> None:
        """Write the tile to a new file whose arrays can be read individually."""
        buffer, (filesystem, path) = io.BytesIO(), resolve_filesystem(uri)
        np.savez(buffer, **self._source)
        with filesystem.open_output_stream(path) as file:
            file.write(buffer.getbuffer())


class SimilarityLinks:
    """Tracks similarity links across tiles as a count and a union-find component per vector, without storing pairs."""

    def __init__(self, tile_sizes: Mapping[int, int], threshold: float):
        self._threshold = threshold
        self._starts = dict(zip(tile_sizes, np.cumsum([0, *tile_sizes.values()])))
        self._roots = np.arange(sum(tile_sizes.values()))
        self._nodes, self._counts = np.zeros_like(self._roots), np.zeros_like(
            self._roots
        )

    def compare(self, left_id: int, left: Tile, right_id: int, right: Tile) -> None:
        """Record the links between tiles `left_id` and `right_id`, which may be the same tile."""
        left_blocks = _block_slices(left)
        right_blocks = _block_slices(right)
        for rows, columns in (
            combinations_with_replacement(left_blocks, 2)
            if left_id == right_id
            else product(left_blocks, right_blocks)
        ):
            i, j = _find_similar_pairs(left, rows, right, columns, self._threshold)
            if len(i):
                a = i + self._starts[left_id]
                b = j + self._starts[right_id]
                self._nodes[a], self._nodes[b] = left["node"][i], right["node"][j]
                np.add.at(self._counts, a, right["copies"][j])
                np.add.at(self._counts, b, left["copies"][i])
                self._join(a, b)

    def report(self) -> pa.Table:
        """Return each linked `node` with its number of linked rows (`links`) and its component's `root`."""
        linked = np.flatnonzero(self._counts)
        roots = self._nodes[self._find(linked)]
        return pa.table(
            {"node": self._nodes[linked], "links": self._counts[linked], "root": roots}
        )

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self._find(a), self._find(b)
        roots, endpoints = np.unique(np.stack([a, b])[:, a != b], return_inverse=True)
        parents = np.arange(len(roots))
        union_roots(parents, *endpoints.reshape(2, -1))
        self._roots[roots] = roots[parents]

    def _find(self, indices: np.ndarray) -> np.ndarray:
        roots = self._roots[indices]
        while not np.array_equal(roots, parents := self._roots[roots]):
            self._roots[indices] = roots = parents
        return roots


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row of `matrix` to unit L2 norm. Rows must be nonzero."""
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _block_slices(tile: Tile) -> list[slice]:
    return [
        slice(start, start + BLOCK_VECTORS)
        for start in range(0, len(tile["heads"]), BLOCK_VECTORS)
    ]


def _find_similar_pairs(
    left: Tile, rows: slice, right: Tile, columns: slice, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the tile-local indices of pairs with cosine >= `threshold`. Pairs within one block appear once."""
    width = left["heads"].shape[1] - 1
    # Twice the product's worst-case rounding error. Candidates that pass are recomputed in double precision.
    rounding_margin = (width + 3) * float(np.finfo(np.float32).eps)
    candidate_mask = (
        left["heads"][rows] @ right["heads"][columns].T >= threshold - rounding_margin
    )
    if left is right and rows == columns:
        candidate_mask = np.triu(candidate_mask, 1)
    i, j = np.divmod(np.flatnonzero(candidate_mask), candidate_mask.shape[1])

    cosines, stage = np.zeros(len(i)), 0
    while len(i) and stage < left["residuals"].shape[1]:
        dimensions = slice(stage * width, (stage + 1) * width)
        a = left["rotated"][rows, dimensions].astype(float)
        b = right["rotated"][columns, dimensions].astype(float)
        use_matmul = len(i) * _PRODUCTS_PER_GATHER > candidate_mask.size
        cosines += (a @ b.T)[i, j] if use_matmul else np.einsum("ij,ij->i", a[i], b[j])
        residual_bound = (
            left["residuals"][rows, stage][i] * right["residuals"][columns, stage][j]
        )
        can_match = cosines + residual_bound >= threshold - BOUND_TOLERANCE
        i = i[can_match]
        j = j[can_match]
        cosines = cosines[can_match]
        stage = stage + 1

    if (near_threshold := cosines < threshold + BOUND_TOLERANCE).any():
        a = _rescale_rows(left["given"][rows])
        b = _rescale_rows(right["given"][columns])
        norms = np.sqrt(np.outer(np.square(a).sum(axis=1), np.square(b).sum(axis=1)))
        cosines[near_threshold] = (a @ b.T / norms)[
            i[near_threshold], j[near_threshold]
        ]
    return rows.start + i[cosines >= threshold], columns.start + j[cosines >= threshold]
