"""Area filters on stored coordinates agree with a plain-Python point-in-area test."""

import os
import re

import pytest

from occurro.functions import spatial
from occurro.operators import occurrences as occ
from occurro.sources import tables

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _point(lat_text, lng_text):
    if lat_text is None or lng_text is None or not DECIMAL.fullmatch(lat_text) or not DECIMAL.fullmatch(lng_text):
        return None
    lat, lng = float(lat_text), float(lng_text)
    return (lat, lng) if -90 <= lat <= 90 and -180 <= lng <= 180 else None


def _unwrap(ring):
    out, offset = [ring[0]], 0.0
    for (x0, _), (x1, y1) in zip(ring, ring[1:]):
        offset += -360 if x1 - x0 > 180 else (360 if x1 - x0 < -180 else 0)
        out.append((x1 + offset, y1))
    return out


def _ring_test(ring, x, y):
    on_edge, inside = False, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            on_edge = True
        if (y < y1) != (y < y2) and x < x1 + (y - y1) * ((x2 - x1) / (y2 - y1)):
            inside = not inside
    return on_edge, inside


def _in_polygon(poly, lat, lng):
    shell = _unwrap(poly.shell)
    holes = [_unwrap(h) for h in poly.holes]
    xs = [x for x, _ in shell]
    for shift in [0.0] + ([360.0] if max(xs) > 180 else []) + ([-360.0] if min(xs) < -180 else []):
        x = lng + shift
        on, odd = _ring_test(shell, x, lat)
        if not (on or odd):
            continue
        if all(not (h_odd and not h_on) for h_on, h_odd in (_ring_test(h, x, lat) for h in holes)):
            return True
    return False


def _in_area(area, lat, lng):
    for e in area.envelopes:
        in_lng = (e.west <= lng <= e.east) if e.west <= e.east else (lng >= e.west or lng <= e.east)
        if e.south <= lat <= e.north and in_lng:
            return True
    return any(_in_polygon(p, lat, lng) for p in area.polygons)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_areas_match_plain_test(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = tables.occurrences(spark, data_dir).select("gbifID", "date", "source", "decimalLatitude",
                                                    "decimalLongitude").distinct()
    points = [(r.gbifID, r.date, r.source, _point(r.decimalLatitude, r.decimalLongitude)) for r in df.collect()]
    areas = {r.area for r in tables.read_table(spark, data_dir, tables.REQUESTS).select("area").collect()}
    checked = 0
    for wkt in sorted(areas):
        area = spatial.parse_area(wkt)
        if area is None:
            continue
        got = {(r.gbifID, r.date, r.source, r.decimalLatitude, r.decimalLongitude)
               for r in occ.filter_in_area(df, area).collect()}
        want = {(g, d, s) for g, d, s, p in points if p is not None and _in_area(area, *p)}
        assert {(g, d, s) for g, d, s, _, _ in got} == want, wkt
        checked += 1
    assert checked >= 5
