"""Property checks: the cell-based snap equals a brute-force search, and
results do not depend on partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.operators.snap import nearest_vertex

coord = st.floats(min_value=-3.0, max_value=3.0, allow_nan=False).map(lambda x: round(x, 3))


@settings(max_examples=12, deadline=None)
@given(
    vertices=st.lists(st.tuples(st.sampled_from(["a", "b"]), coord, coord), min_size=1, max_size=25),
    spots=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), coord, coord), min_size=1, max_size=15),
)
def test_snap_equals_brute_force(spark, vertices, spots):
    verts = [(r, i, float(i), lat, lon) for i, (r, lat, lon) in enumerate(vertices)]
    spot_rows = sorted(set(spots))
    vdf = spark.createDataFrame(verts, "route_id string, seq long, distance_km double, "
                                       "latitude double, longitude double").repartition(3)
    sdf = spark.createDataFrame(spot_rows, "route_id string, latitude double, longitude double")
    got = {(r.route_id, r.latitude, r.longitude): (r.seq, r.offset_deg)
           for r in nearest_vertex(sdf, vdf).collect()}
    for route, lat, lon in spot_rows:
        cands = [(math.sqrt((lat - vl) * (lat - vl) + (lon - vo) * (lon - vo)), seq)
                 for r, seq, _, vl, vo in verts if r == route]
        want = min(cands) if cands else (None, None)
        seq, off = got[(route, lat, lon)]
        if want[1] is None:
            assert seq is None and off is None
        else:
            assert seq == want[1]
            assert math.isclose(off, want[0], rel_tol=1e-12, abs_tol=1e-12)
