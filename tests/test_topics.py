"""Groups of videos by their tags: every rule they must keep."""

from collections import defaultdict

import numpy as np
import pytest

from reelscope.operators.topics import content_clusters
from reelscope.plans import report_jobs, store_jobs


def check_rules(tags, got, k):
    """``tags``: (video, tag) rows; ``got``: (video, cluster) rows."""
    sets = defaultdict(set)
    for video, tag in tags:
        if video is not None and tag:
            sets[video].add(tag)
    clusters = dict(got)
    assert len(got) == len(clusters) and clusters.keys() == sets.keys()
    of_set = defaultdict(set)
    for video, held in sets.items():
        of_set[frozenset(held)].add(clusters[video])
    assert all(len(c) == 1 for c in of_set.values())
    if len(of_set) <= k:
        assert len(set(clusters.values())) == len(of_set)
        return
    assert set(clusters.values()) == set(range(k))
    names = {tag: n for n, tag in enumerate(sorted(set().union(*sets.values())))}
    points = np.zeros((len(sets), len(names)))
    for row, held in enumerate(sets.values()):
        points[row, [names[t] for t in held]] = 1 / np.sqrt(len(held))
    own = np.array([clusters[v] for v in sets])
    centres = np.array([points[own == c].mean(0) for c in range(k)])
    far = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (far[np.arange(len(own)), own] <= far.min(1) + 1e-9).mean() >= 0.98


def test_stored_videos_keep_the_rules(spark, small_dir):
    tags = store_jobs.video_tags_current(spark, small_dir)
    got = report_jobs.content_clusters(spark, small_dir)
    assert got.columns == ["video_id", "cluster"]
    check_rules([(r.video_id, r.tag) for r in tags.collect()], [tuple(r) for r in got.collect()], 10)


@pytest.mark.parametrize("sets", [0, 3, 10, 11])
def test_few_tag_sets_are_clusters_of_their_own(spark, sets):
    """One set is carried by most videos; the odd rows have no id, no tag or an empty one."""
    rows = [(f"v{n}", f"tag{n % sets if n < 2 * sets else 0}") for n in range(8 * sets)]
    rows += [(f"v{n}", "shared") for n in range(0, 8 * sets, 2)] * (sets == 11)
    rows += [(None, "lost"), ("x", None), ("y", ""), *rows[:3]]
    got = content_clusters(spark.createDataFrame(rows, "video_id string, tag string"))
    check_rules(rows, [tuple(r) for r in got.collect()], 10)


def test_an_empty_group_is_filled(spark):
    """All sets hold the commonest tags' groups' first tag, so the others start empty."""
    rows = [(f"v{n}", tag) for n in range(60) for tag in ("common", f"a{n % 7}", f"b{n % 11}")]
    got = content_clusters(spark.createDataFrame(rows, "video_id string, tag string"), k=25, settled=0.0)
    check_rules(rows, [tuple(r) for r in got.collect()], 25)


def test_points_do_not_pass_through_the_driver(spark):
    rows = [(f"v{n}", f"tag{n % 12}") for n in range(40)]
    got = content_clusters(spark.createDataFrame(rows, "video_id string, tag string"))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
