"""Which video of the same channel to link as the next one to watch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _suggest(videos: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other videos for each one of a channel, by postings of its tags."""
    videos = videos.sort_values(["vvi", "video_id"], ascending=[False, True])  # breaks ties in shared tags
    ids, tags = videos["video_id"].to_numpy(), videos["tags"].tolist()
    carriers: dict[str, list[int]] = {}
    for at, own in enumerate(tags):
        for tag in own:
            carriers.setdefault(tag, []).append(at)
    postings = {tag: np.array(found) for tag, found in carriers.items()}
    out = []
    for at, own in enumerate(tags):
        others, shared = np.unique(np.concatenate([postings[tag] for tag in own]), return_counts=True)
        others, shared = others[others != at], shared[others != at]
        best = np.argsort(-shared, kind="stable")[:k]
        out += [(ids[at], place, ids[others[i]], shared[i]) for place, i in enumerate(best, 1)]
    return pd.DataFrame(out, columns=["video_id", "rank_no", "suggested_video_id", "shared_tags"])


def next_video_suggestions(videos: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` other videos of the channel that share most tags with each video.

    Ties go to the higher view velocity, then to the smaller id; the empty tag
    doesn't count. A channel's videos meet in one task: a run extracts at most
    100 uploads of a channel, so this group grows with the runs and not with
    the number of channels, and pairs of videos are never written out.
    """
    tagged = tags.filter(F.col("tag") != "").groupBy("video_id").agg(F.collect_set("tag").alias("tags"))
    return (videos.select("channel_id", "video_id", F.coalesce(F.col("vvi").cast("double"), F.lit(-1.0)).alias("vvi"))
            .join(tagged, "video_id").groupBy("channel_id")
            .applyInPandas(lambda rows: _suggest(rows, k),
                           "video_id string, rank_no int, suggested_video_id string, shared_tags int"))
