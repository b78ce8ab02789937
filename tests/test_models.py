"""Model outputs satisfy their defining properties."""

from __future__ import annotations

from collections import defaultdict
from shopstar import jobs
from shopstar.plans.warehouse import Warehouse


def test_geo_clusters_are_a_kmeans_fixed_point(spark, small_root):
    rows = jobs.user_geo_clusters(spark, small_root).collect()
    w = Warehouse.from_root(spark, small_root)
    pts = {r.user_id: (float(r.lat), float(r.lng)) for r in w.dim_user.collect() if r.lat is not None and r.lng is not None}
    members = defaultdict(list)
    centers = {}
    for r in rows:
        members[r.cluster].append(pts[r.user_id])
        centers[r.cluster] = (r.center_lat, r.center_lng)
    distinct = {pts[r.user_id] for r in rows}
    assert sorted(members) == list(range(min(8, len(distinct))))
    for c, ms in members.items():
        mean = (sum(p[0] for p in ms) / len(ms), sum(p[1] for p in ms) / len(ms))
        assert abs(mean[0] - centers[c][0]) < 1e-6 and abs(mean[1] - centers[c][1]) < 1e-6
    for r in rows:
        p = pts[r.user_id]
        own = (p[0] - r.center_lat) ** 2 + (p[1] - r.center_lng) ** 2
        assert all(own <= (p[0] - a) ** 2 + (p[1] - b) ** 2 + 1e-9 for a, b in centers.values())


def test_rfm_scores_read_stored_measures_instead_of_the_lines(spark, small_root):
    read = jobs.customer_rfm_scores(spark, small_root).inputFiles()
    assert read and all("/measures/" in file for file in read)
