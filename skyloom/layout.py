"""Chunk layout: latitude stripes cut into chunks, chunks cut into sub-chunks.

A layout is `num_stripes` latitude stripes of equal height, each split into
`num_sub_stripes` sub-stripes.  Stripe `s` holds `n_s` equal longitude boxes (chunks)
and sub-stripe `j` holds `m_j` sub-chunks per chunk, sized so that every box is at least
as wide, on the sky, as it is tall.  The per-stripe counts are layout metadata (at most
a few thousand integers) and are shipped to executors as array literals, so chunk
assignment stays a pure JVM column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property


def segments(phi_deg: float, width_deg: float, touches_pole: bool) -> int:
    """Number of boxes at least `width_deg` wide in a band whose edge farthest from
    the equator is at latitude `phi_deg`; a band touching a pole holds one box."""
    if touches_pole:
        return 1
    ratio = math.sin(math.radians(width_deg) / 2.0) / math.cos(math.radians(phi_deg))
    return int(math.floor(math.pi / math.asin(min(1.0, ratio))))


@dataclass(frozen=True)
class Layout:
    """Partitioning parameters shared by every table of one catalog."""

    num_stripes: int = 85
    num_sub_stripes: int = 12
    overlap: float = 0.01667
    htm_level: int = 8
    director_table: str = "Object"
    director_key: str = "deepSourceId"

    @property
    def stripe_height(self) -> float:
        return 180.0 / self.num_stripes

    @property
    def sub_stripe_height(self) -> float:
        return self.stripe_height / self.num_sub_stripes

    @property
    def total_sub_stripes(self) -> int:
        return self.num_stripes * self.num_sub_stripes

    @property
    def max_chunk_id(self) -> int:
        """Chunk ids lie in [0, max_chunk_id)."""
        return 2 * self.num_stripes * self.num_stripes

    def _far_edge(self, lo: float, hi: float) -> float:
        return max(abs(lo), abs(hi))

    @cached_property
    def chunks_per_stripe(self) -> tuple[int, ...]:
        height = self.stripe_height
        out = []
        for s in range(self.num_stripes):
            lo, hi = -90.0 + s * height, -90.0 + (s + 1) * height
            out.append(segments(self._far_edge(lo, hi), height, s in (0, self.num_stripes - 1)))
        return tuple(out)

    @cached_property
    def sub_chunks_per_chunk(self) -> tuple[int, ...]:
        """m_j for every sub-stripe j."""
        h = self.sub_stripe_height
        last = self.total_sub_stripes - 1
        out = []
        for j in range(self.total_sub_stripes):
            lo, hi = -90.0 + j * h, -90.0 + (j + 1) * h
            n = self.chunks_per_stripe[j // self.num_sub_stripes]
            out.append(max(1, segments(self._far_edge(lo, hi), h, j in (0, last)) // n))
        return tuple(out)

    @cached_property
    def max_sub_chunks(self) -> int:
        return max(self.sub_chunks_per_chunk)

    @cached_property
    def sub_stripe_far_edge(self) -> tuple[float, ...]:
        """Latitude of each sub-stripe's edge farthest from the equator."""
        h = self.sub_stripe_height
        return tuple(
            self._far_edge(-90.0 + j * h, -90.0 + (j + 1) * h) for j in range(self.total_sub_stripes)
        )

    def chunk_ids(self) -> list[int]:
        """Every real chunk id of the layout."""
        return [
            2 * self.num_stripes * s + k
            for s in range(self.num_stripes)
            for k in range(self.chunks_per_stripe[s])
        ]

    def properties(self, child: bool = False) -> dict[str, str]:
        """Table properties that describe this layout to readers of a stored table."""
        return {
            "dirTable": self.director_table,
            "dirColName": self.director_key,
            "num-stripes": str(self.num_stripes),
            "num-sub-stripes": str(self.num_sub_stripes),
            "overlap": "0" if child else repr(self.overlap),
            "htm-level": str(self.htm_level),
            "chunk": "chunkId",
            "sub-chunk": "subChunkId",
        }


DEFAULT_LAYOUT = Layout()

# Longitude/latitude box replicated by default: all longitudes, latitude -90 to 45.
DEFAULT_BOX = (0.0, 360.0, -90.0, 45.0)
