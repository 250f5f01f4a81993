"""Area arguments in WKT turned into boolean Columns over latitude and longitude.

Supported areas: ``ENVELOPE(west, east, north, south)`` (west greater than east
wraps across the antimeridian), ``POLYGON`` with holes, ``MULTIPOLYGON`` and a
``GEOMETRYCOLLECTION`` of those. Polygons are planar with x = longitude and
y = latitude; boundaries count as inside, holes as outside (a point on a
hole's edge is inside). A ring edge spanning more than 180 degrees crosses the
antimeridian, so such rings are unwrapped and points are also tried shifted by
360 degrees.

The test is an expression of built-in arithmetic: plain comparisons with the
bounding box, then a fold over the polygon's edges for points in the box. An
area can be an argument, read on the driver, or a column of many stored areas.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Ring = list[tuple[float, float]]

# Areas are looked up by grid cells of this size. An area over more than
# MOST_CELLS of them is kept once, under WORLD, where every point looks too.
CELL_DEGREES, MOST_CELLS, WORLD = 10, 16, -1_000_000

RING_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
PARTS_TYPE = ("array<struct<shift:double,west:double,east:double,south:double,north:double,"
              f"shell:{RING_TYPE},holes:array<{RING_TYPE}>>>")
AREA_TYPE = f"struct<parts:{PARTS_TYPE},cells:array<int>>"


@dataclass(frozen=True)
class Envelope:
    west: float
    east: float
    north: float
    south: float


@dataclass(frozen=True)
class Polygon:
    shell: Ring
    holes: tuple


@dataclass(frozen=True)
class Area:
    envelopes: tuple
    polygons: tuple


_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(r"\s*(" + _NUMBER + r"|[A-Za-z]+|\(|\)|,)")


class _Tokens:
    def __init__(self, text: str):
        self.items = []
        pos = 0
        text = text.strip()
        while pos < len(text):
            m = _TOKEN.match(text, pos)
            if not m:
                raise ValueError("bad WKT")
            self.items.append(m.group(1))
            pos = m.end()
        self.i = 0

    def peek(self):
        return self.items[self.i] if self.i < len(self.items) else None

    def take(self, expected=None):
        tok = self.peek()
        if tok is None or (expected is not None and tok.upper() != expected):
            raise ValueError("bad WKT")
        self.i += 1
        return tok

    def number(self) -> float:
        tok = self.take()
        if not re.fullmatch(_NUMBER, tok):
            raise ValueError("bad WKT")
        if not math.isfinite(float(tok)):
            raise ValueError("number out of range")
        return float(tok)


def _ring(t: _Tokens) -> Ring:
    t.take("(")
    points = []
    while True:
        x = t.number()
        y = t.number()
        points.append((x, y))
        if t.peek() == ",":
            t.take(",")
            continue
        t.take(")")
        break
    if len(points) < 4 or points[0] != points[-1]:
        raise ValueError("ring not closed")
    return points


def _polygon_body(t: _Tokens) -> Polygon | None:
    if t.peek() and t.peek().upper() == "EMPTY":
        t.take()
        return None
    t.take("(")
    rings = [_ring(t)]
    while t.peek() == ",":
        t.take(",")
        rings.append(_ring(t))
    t.take(")")
    return Polygon(rings[0], tuple(rings[1:]))


def _geometry(t: _Tokens, envelopes: list, polygons: list) -> None:
    kind = t.take().upper()
    if kind == "ENVELOPE":
        t.take("(")
        values = [t.number()]
        for _ in range(3):
            t.take(",")
            values.append(t.number())
        t.take(")")
        envelopes.append(Envelope(*values))
    elif kind == "POLYGON":
        p = _polygon_body(t)
        if p:
            polygons.append(p)
    elif kind == "MULTIPOLYGON":
        if t.peek() and t.peek().upper() == "EMPTY":
            t.take()
            return
        t.take("(")
        while True:
            p = _polygon_body(t)
            if p:
                polygons.append(p)
            if t.peek() == ",":
                t.take(",")
                continue
            t.take(")")
            break
    elif kind == "GEOMETRYCOLLECTION":
        if t.peek() and t.peek().upper() == "EMPTY":
            t.take()
            return
        t.take("(")
        while True:
            _geometry(t, envelopes, polygons)
            if t.peek() == ",":
                t.take(",")
                continue
            t.take(")")
            break
    else:
        raise ValueError(f"unsupported geometry {kind}")


def parse_area(wkt: str | None) -> Area | None:
    """The area described by ``wkt`` (surrounding white space ignored), or None."""
    if wkt is None:
        return None
    try:
        t = _Tokens(wkt)
        envelopes, polygons = [], []
        _geometry(t, envelopes, polygons)
        if t.peek() is not None:
            return None
        return Area(tuple(envelopes), tuple(polygons))
    except (ValueError, IndexError, RecursionError):
        return None


def _unwrap(ring: Ring) -> Ring:
    """Shift longitudes so no edge spans more than 180 degrees."""
    out = [ring[0]]
    offset = 0.0
    for (x0, _), (x1, y1) in zip(ring, ring[1:]):
        d = x1 - x0
        if d > 180:
            offset -= 360
        elif d < -180:
            offset += 360
        out.append((x1 + offset, y1))
    return out


def _edges(ring: Ring) -> list[tuple]:
    return [(*a, *b) for a, b in zip(ring, ring[1:])]


def _ring_tests(edges: Column, px: Column, py: Column):
    """(on_boundary, odd_crossings) of a point against a ring given as an array of edges."""
    def on(e):
        cross = (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1)
        return ((cross == 0) & (px >= F.least(e.x1, e.x2)) & (px <= F.greatest(e.x1, e.x2))
                & (py >= F.least(e.y1, e.y2)) & (py <= F.greatest(e.y1, e.y2)))

    def crosses(acc, e):
        straddles = (py < e.y1) != (py < e.y2)
        x_at = e.x1 + (py - e.y1) * F.try_divide(e.x2 - e.x1, e.y2 - e.y1)
        return acc + F.when(straddles & (px < x_at), 1).otherwise(0)

    return F.exists(edges, on), (F.aggregate(edges, F.lit(0), crosses) % 2) == 1


def _beside(hole: Ring, west: float, east: float) -> Ring:
    """The hole at the longitudes of its shell, which may run beyond 180 degrees."""
    def outside(shift: float) -> float:
        xs = [x + shift for x, _ in hole]
        return max(0.0, west - min(xs)) + max(0.0, max(xs) - east)

    shift = min((0.0, 360.0, -360.0), key=outside)
    return [(x + shift, y) for x, y in hole]


def area_parts(area: Area | None) -> list[tuple]:
    """The area as boxes, each with the polygon inside it if it is more than a box.

    A part is (shift, west, east, south, north, shell, holes) with rings as edge
    lists. ``shift`` is added to a point's longitude before it is compared, so an
    area across the antimeridian has a part for either side.
    """
    parts = []
    for env in area.envelopes if area else ():
        spans = [(env.west, env.east)] if env.west <= env.east else [(env.west, 180.0), (-180.0, env.east)]
        parts += [(0.0, west, east, env.south, env.north, [], []) for west, east in spans]
    for poly in area.polygons if area else ():
        shell = _unwrap(poly.shell)
        xs, ys = zip(*shell)
        west, east = min(xs), max(xs)
        holes = [_edges(_beside(_unwrap(h), west, east)) for h in poly.holes]
        shifts = [0.0] + [360.0] * (east > 180) + [-360.0] * (west < -180)
        parts += [(shift, west, east, min(ys), max(ys), _edges(shell), holes) for shift in shifts]
    return parts


def _cell(lat, lng, floor):
    return floor(lat / CELL_DEGREES) * 1000 + floor(lng / CELL_DEGREES)


def area_cells(parts: list[tuple]) -> list[int]:
    """The grid cells that a point inside the parts can lie in; ``[WORLD]`` when there are many."""
    cells = set()
    for shift, west, east, south, north, _, _ in parts:
        south, north = max(south, -90.0), min(north, 90.0)
        west, east = max(west - shift, -180.0), min(east - shift, 180.0)
        if south <= north and west <= east:
            rows, columns = ([math.floor(x / CELL_DEGREES) for x in ends] for ends in ((south, north), (west, east)))
            cells.update(_cell(r * CELL_DEGREES, c * CELL_DEGREES, math.floor)
                         for r in range(rows[0], rows[1] + 1) for c in range(columns[0], columns[1] + 1))
    return sorted(cells) if len(cells) <= MOST_CELLS else [WORLD]


def stored_area(wkt: str | None) -> tuple | None:
    """(parts, cells) of an area's text, as a row of type ``AREA_TYPE``; None if it cannot be read."""
    area = parse_area(wkt)
    if area is None:
        return None
    parts = area_parts(area)
    return parts, area_cells(parts)


def point_cells(lat: Column, lng: Column) -> Column:
    """The keys under which areas that may hold the point are found: its own cell and ``WORLD``."""
    return F.array(_cell(lat, lng, F.floor).cast("int"), F.lit(WORLD))


def _in_box(part: Column, lat: Column, lng: Column) -> Column:
    return (lng + part.shift).between(part.west, part.east) & lat.between(part.south, part.north)


def _in_polygon(part: Column, lat: Column, lng: Column) -> Column:
    px = lng + part.shift
    on_edge, odd = _ring_tests(part.shell, px, lat)

    def excludes(hole):
        hole_edge, hole_odd = _ring_tests(hole, px, lat)
        return hole_odd & ~hole_edge

    return (on_edge | odd) & ~F.exists(part.holes, excludes)


def parts_contain(parts: Column, lat: Column, lng: Column) -> Column:
    """True when the point lies in one of ``parts``, a column of type ``PARTS_TYPE``."""
    return F.exists(parts, lambda p: _in_box(p, lat, lng) & ((F.size(p.shell) == 0) | _in_polygon(p, lat, lng)))


def _literal_part(part: tuple) -> Column:
    def ring(edges):
        return F.array(*[F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(("x1", "y1", "x2", "y2"), edge)])
                         for edge in edges])

    *box, shell, holes = part
    return F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(("shift", "west", "east", "south", "north"), box)],
                    ring(shell).alias("shell"),
                    F.array(*map(ring, holes)).cast(f"array<{RING_TYPE}>").alias("holes"))


def area_contains(area: Area | None, lat: Column, lng: Column) -> Column:
    """True when the point (lat, lng) lies in ``area``; always false for None.

    ``lat`` and ``lng`` must already be validated doubles (null gives false).
    """
    cond = F.lit(False)
    for part in area_parts(area):
        shift, west, east, south, north, shell, _ = part
        inside = (lng + F.lit(shift) if shift else lng).between(west, east) & lat.between(south, north)
        cond = cond | (inside & _in_polygon(_literal_part(part), lat, lng) if shell else inside)
    return F.coalesce(cond, F.lit(False))
