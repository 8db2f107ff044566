"""DuckDB statements stating what each job returns, used to test the Spark jobs.

Each constant is one SQL statement over the landed tables registered as
views under their own names. The statements are written independently of
the Spark code, from the definitions of the tables and reports: exact
rounding is done in scaled integers (DuckDB divides decimals in floating
point), and calendar fields are taken in UTC.
"""

from __future__ import annotations

# ---------------------------------------------------------------- expression helpers

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _instant(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_INSTANT}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def _utc(expr: str) -> str:
    return f"({expr} AT TIME ZONE 'UTC')"


def _unit(scale: int) -> str:
    return "1" if scale == 0 else f"CAST('{10.0 ** -scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))"


def _ratio_even(num: str, den: str, scale: int, out: str) -> str:
    """num / den rounded half to even at ``scale`` places; 0 unless den > 0."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    adj = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"CAST(CASE WHEN {den} > 0 THEN CAST({adj} AS DECIMAL(30,0)) * {_unit(scale)} "
            f"ELSE 0 END AS {out})")


def _div_half_up(n: str, d: str, scale: int, out: str) -> str:
    """n / d (integers, d > 0) rounded half away from zero at ``scale`` places."""
    num = f"(CAST({n} AS HUGEINT) * {10 ** scale})"
    den = f"CAST({d} AS HUGEINT)"
    q = f"(sign({num}) * ((abs({num}) * 2 + {den}) // (2 * {den})))"
    return f"CAST(CAST({q} AS DECIMAL(30,0)) * {_unit(scale)} AS {out})"


def _mean_half_up(expr: str, in_scale: int, scale: int, out: str) -> str:
    """Exact mean of non-null ``expr`` (a decimal of ``in_scale``) rounded half up."""
    total = f"CAST(sum(({expr}) * {10 ** in_scale}) AS HUGEINT)"
    den = f"(count({expr}) * {10 ** in_scale})"
    return f"CASE WHEN count({expr}) > 0 THEN {_div_half_up(total, den, scale, out)} END"


def _label(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL THEN NULL WHEN {score} >= 0.05 THEN 'Positive' "
            f"WHEN {score} <= -0.05 THEN 'Negative' ELSE 'Neutral' END")


_DURATION = (
    "CASE WHEN d IS NOT NULL AND regexp_matches(d, '^P(\\d+W)?(\\d+D)?(T(\\d+H)?(\\d+M)?(\\d+S)?)?$') "
    "AND d <> 'P' AND NOT suffix(d, 'T') THEN CAST("
    + " + ".join(f"coalesce(TRY_CAST(regexp_extract(d, '(\\d+){u}', 1) AS BIGINT), 0) * {s}"
                 for u, s in (("W", 604800), ("D", 86400), ("H", 3600), ("M", 60), ("S", 1)))
    + " AS INTEGER) ELSE 0 END")

_BUCKET = ("CASE WHEN duration_seconds < 180 THEN 'Short' WHEN duration_seconds < 600 THEN 'Medium' "
           "WHEN duration_seconds < 1200 THEN 'Long' ELSE 'Extended' END")

# ---------------------------------------------------------------- landed records -> stored tables

LANDED_CTES = f"""
requested AS (
  SELECT DISTINCT {_strip('channel_id')} AS channel_id FROM channel_roster WHERE active
),
ch_runs AS (
  SELECT DISTINCT ON (id, run_id)
    id AS channel_id, run_id, snippet.title AS channel_name,
    coalesce(TRY_CAST(statistics.subscriberCount AS BIGINT), 0) AS subscribers,
    coalesce(TRY_CAST(statistics.viewCount AS BIGINT), 0) AS total_views,
    coalesce(TRY_CAST(statistics.videoCount AS INTEGER), 0) AS video_count,
    contentDetails.relatedPlaylists.uploads AS uploads_playlist_id,
    fetched_at,
    statistics.subscriberCount IS NOT NULL AS subscribers_shown
  FROM channel_items
),
pl_entries AS (
  SELECT DISTINCT ON (playlist_id, run_id, page_no, item_no)
    playlist_id, run_id, page_no, item_no, contentDetails.videoId AS video_id
  FROM playlist_items
),
uploads_all AS (
  SELECT c.channel_id, c.run_id, p.video_id,
         CAST(row_number() OVER (PARTITION BY c.channel_id, c.run_id ORDER BY p.page_no, p.item_no) AS INTEGER) AS position
  FROM ch_runs c JOIN pl_entries p ON p.playlist_id = c.uploads_playlist_id AND p.run_id = c.run_id
  QUALIFY position <= 100
),
vid_ok AS (
  SELECT * FROM video_items
  WHERE snippet IS NOT NULL AND snippet.title IS NOT NULL AND snippet.publishedAt IS NOT NULL
    AND {_instant('snippet.publishedAt')} IS NOT NULL
    AND coalesce(regexp_matches(statistics.viewCount, '^[0-9]+$'), true)
    AND coalesce(regexp_matches(statistics.likeCount, '^[0-9]+$'), true)
    AND coalesce(regexp_matches(statistics.commentCount, '^[0-9]+$'), true)
),
vid_base AS (
  SELECT DISTINCT ON (id, run_id)
    id AS video_id, channel_id, run_id, snippet.title AS title,
    {_instant('snippet.publishedAt')} AS published_at, fetched_at,
    contentDetails.duration AS d,
    coalesce(TRY_CAST(statistics.viewCount AS BIGINT), 0) AS views,
    coalesce(TRY_CAST(statistics.likeCount AS BIGINT), 0) AS likes,
    coalesce(TRY_CAST(statistics.commentCount AS INTEGER), 0) AS comments_count,
    snippet.tags AS tags
  FROM vid_ok
),
vid_runs AS (
  SELECT video_id, channel_id, run_id, title, published_at, fetched_at, duration_seconds,
    {_BUCKET} AS duration_bucket, views, likes, comments_count,
    {_ratio_even('100 * (likes + comments_count)', 'views', 4, 'DECIMAL(10,4)')} AS engagement_rate,
    {_ratio_even('100 * comments_count', 'likes', 4, 'DECIMAL(10,4)')} AS idr,
    {_ratio_even('100 * (likes + 3 * comments_count)', 'views', 4, 'DECIMAL(10,4)')} AS vii,
    {_ratio_even('views', 'greatest((epoch_us(fetched_at) - epoch_us(published_at)) // 86400000000, 1)', 2, 'DECIMAL(10,2)')} AS vvi,
    tags
  FROM (SELECT *, {_DURATION} AS duration_seconds FROM vid_base)
),
cm_rows AS (
  SELECT DISTINCT ON (video_id, run_id, page_no, item_no)
    video_id, run_id, page_no, item_no, id AS comment_id,
    coalesce(snippet.topLevelComment.snippet.textOriginal, '') AS comment_text,
    coalesce(TRY_CAST(snippet.topLevelComment.snippet.likeCount AS INTEGER), 0) AS comment_likes,
    {_instant('snippet.topLevelComment.snippet.publishedAt')} AS published_at,
    {_instant('snippet.topLevelComment.snippet.updatedAt')} AS updated_at,
    snippet.topLevelComment.snippet.authorDisplayName AS author
  FROM comment_items WHERE error IS NULL
),
cm_runs AS (
  SELECT * FROM cm_rows
  QUALIFY row_number() OVER (PARTITION BY video_id, run_id ORDER BY page_no, item_no) <= 200
),
x_channels AS (SELECT * FROM ch_runs WHERE channel_id IN (SELECT channel_id FROM requested)),
x_videos AS (
  SELECT v.* FROM vid_runs v
  WHERE EXISTS (SELECT 1 FROM uploads_all u JOIN x_channels c ON c.channel_id = u.channel_id AND c.run_id = u.run_id
                WHERE u.video_id = v.video_id AND u.run_id = v.run_id AND u.channel_id = v.channel_id)
),
x_comments AS (
  SELECT c.* FROM cm_runs c
  WHERE EXISTS (SELECT 1 FROM x_videos v WHERE v.video_id = c.video_id AND v.run_id = c.run_id)
),
x_tags AS (
  SELECT DISTINCT run_id, video_id, lower({_strip('tag')}) AS tag
  FROM (SELECT run_id, video_id, unnest(tags) AS tag FROM x_videos) WHERE tag IS NOT NULL
),
channels_current AS (
  SELECT channel_id, channel_name, subscribers, total_views, video_count, fetched_at AS updated_at
  FROM x_channels QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY run_id DESC) = 1
),
v_first AS (
  SELECT video_id, channel_id FROM x_videos
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id) = 1
),
v_last AS (
  SELECT * EXCLUDE (channel_id) FROM x_videos
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC) = 1
),
c_first AS (
  SELECT comment_id, video_id FROM x_comments WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id) = 1
),
c_last AS (
  SELECT * EXCLUDE (video_id) FROM x_comments WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id DESC) = 1
),
comments_state AS (
  SELECT l.comment_id, f.video_id, l.comment_text, l.comment_likes,
         CAST(s.sentiment_compound AS DECIMAL(6,4)) AS sentiment_compound,
         {_label('s.sentiment_compound')} AS sentiment_label,
         l.published_at, l.updated_at, s.scored_at
  FROM c_last l JOIN c_first f USING (comment_id) LEFT JOIN comment_scores s USING (comment_id)
),
comments_current AS (
  SELECT comment_id, video_id, comment_text, comment_likes, sentiment_compound, sentiment_label, published_at
  FROM comments_state
),
video_sent AS (
  SELECT video_id, count(*) AS scored_comments,
         {_mean_half_up('sentiment_compound', 4, 4, 'DECIMAL(6,4)')} AS avg_sentiment
  FROM comments_current WHERE sentiment_compound IS NOT NULL GROUP BY video_id
),
videos_current AS (
  SELECT l.video_id, f.channel_id, l.title, l.published_at, l.duration_seconds, l.duration_bucket,
         l.views, l.likes, l.comments_count, l.engagement_rate, l.idr, l.vii, l.vvi, s.avg_sentiment
  FROM v_last l JOIN v_first f USING (video_id) LEFT JOIN video_sent s USING (video_id)
),
video_tags_current AS (SELECT DISTINCT video_id, tag FROM x_tags)
"""


def _with(body: str) -> str:
    return f"WITH {LANDED_CTES.strip()}\n{body.strip()}\n"


CHANNELS_CURRENT_SQL = _with("SELECT * FROM channels_current")
VIDEOS_CURRENT_SQL = _with("SELECT * FROM videos_current")
COMMENTS_CURRENT_SQL = _with("SELECT * FROM comments_current")
VIDEO_TAGS_CURRENT_SQL = _with("SELECT * FROM video_tags_current")

NORMALIZE_CHANNELS_SQL = _with("""
SELECT channel_id, run_id, channel_name, subscribers, total_views, video_count, uploads_playlist_id, fetched_at
FROM ch_runs""")

SELECT_UPLOADS_SQL = _with("SELECT channel_id, run_id, position, video_id FROM uploads_all")

NORMALIZE_VIDEOS_SQL = _with("SELECT * FROM vid_runs")

NORMALIZE_COMMENTS_SQL = _with("""
SELECT comment_id, video_id, run_id, comment_text, comment_likes, published_at, updated_at FROM cm_runs""")

EXPLODE_TAGS_SQL = _with(f"""
SELECT DISTINCT video_id, lower({_strip('tag')}) AS tag
FROM (SELECT video_id, unnest(tags) AS tag FROM vid_runs) WHERE tag IS NOT NULL""")

EXTRACT_RUNS_SQL = _with("""
, counts AS (
  SELECT run_id, 'channels' AS table_name, count(*) AS n FROM x_channels GROUP BY run_id
  UNION ALL SELECT run_id, 'videos', count(*) FROM x_videos GROUP BY run_id
  UNION ALL SELECT run_id, 'comments', count(*) FROM x_comments GROUP BY run_id
  UNION ALL SELECT run_id, 'video_tags', count(*) FROM x_tags GROUP BY run_id
)
SELECT r.run_id, t.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT DISTINCT run_id FROM channel_items) r
CROSS JOIN (VALUES ('channels'), ('videos'), ('comments'), ('video_tags')) t(table_name)
LEFT JOIN counts c ON c.run_id = r.run_id AND c.table_name = t.table_name""")

VIDEOS_EXPORT_SQL = _with("""
SELECT v.*, c.channel_name FROM videos_current v JOIN channels_current c USING (channel_id)""")

CSV_EXPORT_ROUND_TRIP_SQL = COMMENTS_CURRENT_SQL

LABEL_SENTIMENT_SQL = f"""
SELECT comment_id, sentiment_compound, {_label('sentiment_compound')} AS sentiment_label FROM comment_scores
"""

PENDING_COMMENTS_SQL = _with("""
SELECT comment_id, video_id, comment_text FROM comments_current c
WHERE comment_text IS NOT NULL AND comment_text <> ''
  AND NOT EXISTS (SELECT 1 FROM comment_scores s WHERE s.comment_id = c.comment_id)""")

VIDEO_SENTIMENT_SQL = _with("SELECT video_id, scored_comments, avg_sentiment FROM video_sent")

SENTIMENT_DISTRIBUTION_SQL = _with(f"""
, per_label AS (
  SELECT sentiment_label, count(*) AS comment_count FROM comments_current
  WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
)
SELECT sentiment_label, comment_count,
       {_div_half_up('100 * comment_count', '(SELECT sum(comment_count) FROM per_label)', 2, 'DECIMAL(5,2)')} AS pct
FROM per_label ORDER BY comment_count DESC""")

TOP_POSITIVE_VIDEOS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY v.avg_sentiment DESC, v.video_id) AS INTEGER) AS rank_no,
       v.video_id, v.title, c.channel_name, v.avg_sentiment
FROM videos_current v JOIN channels_current c USING (channel_id)
WHERE v.avg_sentiment IS NOT NULL
ORDER BY rank_no LIMIT 5""")

DATASET_SUMMARY_SQL = _with("""
SELECT 'channels' AS metric, CAST(count(*) AS BIGINT) AS value FROM channels_current
UNION ALL SELECT 'videos', count(*) FROM videos_current
UNION ALL SELECT 'comments', count(*) FROM comments_current
UNION ALL SELECT 'video_tags', count(*) FROM video_tags_current
UNION ALL SELECT 'videos_with_sentiment', count(*) FROM videos_current WHERE avg_sentiment IS NOT NULL""")

STALE_SCORES_SQL = _with("""
SELECT comment_id, video_id, scored_at, updated_at, sentiment_compound FROM comments_state
WHERE scored_at IS NOT NULL AND scored_at < updated_at""")

SCORING_BACKLOG_SQL = _with("""
, pending AS (
  SELECT comment_id FROM comments_current c
  WHERE comment_text IS NOT NULL AND comment_text <> ''
    AND NOT EXISTS (SELECT 1 FROM comment_scores s WHERE s.comment_id = c.comment_id)
)
SELECT video_id,
       count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM pending)) AS pending,
       min(published_at) FILTER (WHERE comment_id IN (SELECT comment_id FROM pending)) AS oldest_pending_at,
       count(*) FILTER (WHERE sentiment_compound IS NOT NULL) AS scored
FROM comments_current GROUP BY video_id
HAVING count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM pending)) > 0""")

DAILY_SENTIMENT_TREND_SQL = _with(f"""
SELECT v.channel_id, CAST({_utc('c.published_at')} AS DATE) AS comment_date,
       count(*) AS scored,
       count(*) FILTER (WHERE c.sentiment_label = 'Positive') AS positive,
       count(*) FILTER (WHERE c.sentiment_label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE c.sentiment_label = 'Negative') AS negative,
       {_mean_half_up('c.sentiment_compound', 4, 4, 'DECIMAL(10,4)')} AS mean_score
FROM comments_current c JOIN videos_current v USING (video_id)
WHERE c.sentiment_compound IS NOT NULL
GROUP BY 1, 2""")

LEXICON_COVERAGE_SQL = _with(f"""
, words AS (
  SELECT comment_id, regexp_replace(lower(w), '[!?.,]+$', '') AS token
  FROM (SELECT comment_id, unnest(regexp_split_to_array(comment_text, '{_WS}+')) AS w FROM comments_current)
),
hits AS (
  SELECT token, count(DISTINCT comment_id) AS comments, count(*) AS occurrences
  FROM words WHERE token <> '' GROUP BY token
)
SELECT l.token, CAST(coalesce(h.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(h.occurrences, 0) AS BIGINT) AS occurrences
FROM sentiment_lexicon l LEFT JOIN hits h USING (token)""")

# ---------------------------------------------------------------- reports

CHANNEL_BENCHMARK_SQL = _with(f"""
SELECT v.video_id, c.channel_name, v.title, CAST({_utc('v.published_at')} AS DATE) AS published_date,
       v.duration_bucket, v.views, v.engagement_rate, v.vvi, v.avg_sentiment AS sentiment,
       CAST(rank() OVER (PARTITION BY v.channel_id ORDER BY v.engagement_rate DESC) AS INTEGER) AS er_rank,
       CAST(rank() OVER (PARTITION BY v.channel_id ORDER BY v.vvi DESC) AS INTEGER) AS vvi_rank,
       ['Top Performer', 'Above Average', 'Below Average', 'Underperformer'][
         ntile(4) OVER (PARTITION BY v.channel_id ORDER BY v.engagement_rate DESC, v.video_id)] AS performance_tier
FROM videos_current v JOIN channels_current c USING (channel_id)""")

DURATION_MATRIX_SQL = _with(f"""
, b AS (
  SELECT duration_bucket, count(*) AS video_count,
         {_mean_half_up('views', 0, 0, 'DECIMAL(20,0)')} AS avg_views,
         {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
         {_mean_half_up('idr', 4, 4, 'DECIMAL(14,4)')} AS avg_idr,
         {_mean_half_up('vii', 4, 4, 'DECIMAL(14,4)')} AS avg_vii,
         {_mean_half_up('vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi,
         {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS avg_sentiment,
         CAST(round(CAST(stddev_samp(CAST(engagement_rate AS DOUBLE)) AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS er_stddev
  FROM videos_current WHERE duration_bucket IS NOT NULL GROUP BY duration_bucket
)
SELECT CASE duration_bucket WHEN 'Short' THEN '1. Short    (<3 min)' WHEN 'Medium' THEN '2. Medium   (3-10 min)'
            WHEN 'Long' THEN '3. Long     (10-20 min)' ELSE '4. Extended (>20 min)' END AS duration_bucket,
       video_count, avg_views, avg_engagement_rate, avg_idr, avg_vii, avg_vvi, avg_sentiment, er_stddev,
       CAST(rank() OVER (ORDER BY avg_engagement_rate DESC) AS INTEGER) AS engagement_rank,
       CAST(rank() OVER (ORDER BY avg_views DESC) AS INTEGER) AS views_rank
FROM b""")

SENTIMENT_QUARTILES_SQL = _with(f"""
, t AS (
  SELECT v.*, ntile(4) OVER (ORDER BY v.avg_sentiment DESC, v.video_id) AS q
  FROM videos_current v JOIN channels_current c USING (channel_id) WHERE v.avg_sentiment IS NOT NULL
)
SELECT ['Q1 — Most Positive', 'Q2 — Positive', 'Q3 — Neutral/Mixed', 'Q4 — Most Negative'][q] AS sentiment_tier,
       count(*) AS video_count, min(avg_sentiment) AS min_sentiment, max(avg_sentiment) AS max_sentiment,
       {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS avg_sentiment,
       {_mean_half_up('vii', 4, 4, 'DECIMAL(14,4)')} AS avg_vii,
       {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
       {_mean_half_up('views', 0, 0, 'DECIMAL(20,0)')} AS avg_views,
       {_mean_half_up('idr', 4, 4, 'DECIMAL(14,4)')} AS avg_idr
FROM t GROUP BY q""")

PUBLISHING_WINDOWS_SQL = _with(f"""
, s AS (
  SELECT dayofweek({_utc('v.published_at')}) AS dow, CAST(hour({_utc('v.published_at')}) AS INTEGER) AS hour_of_day,
         count(*) AS videos_uploaded,
         CAST(round(CAST(quantile_cont(CAST(v.engagement_rate AS DOUBLE), 0.5) AS DECIMAL(18,8)), 4) AS DECIMAL(14,4)) AS median_engagement_rate,
         {_mean_half_up('v.engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
         {_mean_half_up('v.views', 0, 0, 'DECIMAL(20,0)')} AS avg_views,
         {_mean_half_up('v.vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi
  FROM videos_current v JOIN channels_current c USING (channel_id)
  GROUP BY 1, 2 HAVING count(*) >= 2
),
r AS (
  SELECT *, rank() OVER (ORDER BY median_engagement_rate DESC) AS rk, count(*) OVER () AS n FROM s
)
SELECT ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dow + 1] AS day_of_week,
       hour_of_day, lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00' AS time_slot,
       videos_uploaded, median_engagement_rate, avg_engagement_rate, avg_views, avg_vvi,
       CASE WHEN (CASE WHEN n = 1 THEN 0 ELSE (rk - 1) / (n - 1) END) <= 0.20 THEN 'Peak Window' ELSE 'Standard' END AS window_type
FROM r ORDER BY median_engagement_rate DESC, dow, hour_of_day LIMIT 20""")

CONTENT_LIFECYCLE_SQL = _with(f"""
, base AS (
  SELECT channel_id,
         {_mean_half_up('vvi', 2, 2, 'DECIMAL(12,2)')} AS channel_avg_vvi,
         CAST(round(CAST(stddev_samp(CAST(vvi AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS channel_std
  FROM videos_current GROUP BY channel_id
),
j AS (
  SELECT v.video_id, c.channel_name, v.title, CAST({_utc('v.published_at')} AS DATE) AS published_date,
         CAST(DATE '2027-01-01' - CAST({_utc('v.published_at')} AS DATE) AS INTEGER) AS days_old,
         v.duration_bucket, v.views, v.vvi, b.channel_avg_vvi, b.channel_std, v.avg_sentiment
  FROM videos_current v JOIN channels_current c USING (channel_id) JOIN base b USING (channel_id)
)
SELECT video_id, channel_name, title, published_date, days_old, duration_bucket, views, vvi, channel_avg_vvi,
       CAST(vvi - channel_avg_vvi AS DECIMAL(12,2)) AS vvi_vs_baseline,
       CAST(CASE WHEN channel_std IS NULL OR channel_std = 0 THEN 0
            ELSE {_div_half_up('(vvi - channel_avg_vvi) * 100', 'channel_std * 100', 2, 'DECIMAL(12,2)')} END
            AS DECIMAL(12,2)) AS vvi_zscore,
       avg_sentiment,
       CASE WHEN days_old >= 30 AND vvi >= channel_avg_vvi THEN 'Evergreen'
            WHEN days_old < 30 AND vvi > 1.5 * channel_avg_vvi THEN 'Viral Spike'
            WHEN days_old >= 30 AND vvi < 0.5 * channel_avg_vvi THEN 'Decaying'
            WHEN days_old < 30 THEN 'Recent Upload' ELSE 'Stable' END AS content_lifecycle
FROM j""")

CHANNEL_SCORECARD_SQL = _with(f"""
, vc AS (
  SELECT channel_id, count(*) AS videos, sum(views) AS total_views,
         {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
         {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS avg_sentiment
  FROM videos_current GROUP BY channel_id
),
cc AS (
  SELECT v.channel_id, count(*) AS labelled, count(*) FILTER (WHERE m.sentiment_label = 'Positive') AS positive
  FROM comments_current m JOIN videos_current v USING (video_id)
  WHERE m.sentiment_label IS NOT NULL GROUP BY v.channel_id
)
SELECT c.channel_id, c.channel_name, c.subscribers, CAST(coalesce(vc.videos, 0) AS BIGINT) AS videos,
       CAST(coalesce(vc.total_views, 0) AS BIGINT) AS total_views, vc.avg_engagement_rate, vc.avg_sentiment,
       CAST(coalesce(cc.labelled, 0) AS BIGINT) AS labelled_comments,
       CASE WHEN coalesce(cc.labelled, 0) > 0 THEN {_div_half_up('cc.positive', 'cc.labelled', 4, 'DECIMAL(6,4)')} END AS positive_share
FROM channels_current c LEFT JOIN vc USING (channel_id) LEFT JOIN cc USING (channel_id)""")

TAG_PERFORMANCE_SQL = _with(f"""
SELECT t.tag, count(DISTINCT t.video_id) AS videos, CAST(sum(v.views) AS BIGINT) AS total_views,
       {_mean_half_up('v.engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
       {_mean_half_up('v.vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi
FROM video_tags_current t JOIN videos_current v USING (video_id)
GROUP BY t.tag HAVING count(DISTINCT t.video_id) >= 2""")

CHANNEL_UPLOAD_CADENCE_SQL = _with(f"""
SELECT channel_id, CAST(date_trunc('month', {_utc('published_at')}) AS DATE) AS month_start,
       count(*) AS uploads, CAST(sum(views) AS BIGINT) AS total_views,
       {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate
FROM videos_current GROUP BY 1, 2""")

COMMENT_COVERAGE_SQL = _with(f"""
, sc AS (SELECT video_id, count(*) AS n FROM comments_current GROUP BY video_id)
SELECT v.video_id, v.comments_count, CAST(coalesce(sc.n, 0) AS BIGINT) AS stored_comments,
       CASE WHEN v.comments_count <> 0 THEN {_div_half_up('coalesce(sc.n, 0)', 'v.comments_count', 4, 'DECIMAL(12,4)')} END AS coverage
FROM videos_current v LEFT JOIN sc USING (video_id)""")

VIDEO_VIEW_GROWTH_SQL = _with("""
, g AS (
  SELECT video_id, run_id, views, fetched_at,
         lag(run_id) OVER w AS prev_run_id, lag(views) OVER w AS prev_views, lag(fetched_at) OVER w AS prev_fetched
  FROM vid_runs WINDOW w AS (PARTITION BY video_id ORDER BY run_id)
)
SELECT video_id, run_id, prev_run_id, CAST(views - prev_views AS BIGINT) AS views_delta,
       (epoch_us(fetched_at) - epoch_us(prev_fetched)) / 86400000000.0 AS days,
       CAST(views - prev_views AS DOUBLE) / ((epoch_us(fetched_at) - epoch_us(prev_fetched)) / 86400000000.0) AS views_per_day
FROM g WHERE prev_run_id IS NOT NULL""")

CHANNEL_SUBSCRIBER_GROWTH_SQL = _with("""
, g AS (
  SELECT channel_id, run_id, subscribers, total_views, subscribers_shown,
         lag(run_id) OVER w AS prev_run_id, lag(subscribers) OVER w AS prev_subs,
         lag(total_views) OVER w AS prev_views, lag(subscribers_shown) OVER w AS prev_shown
  FROM ch_runs WINDOW w AS (PARTITION BY channel_id ORDER BY run_id)
)
SELECT channel_id, run_id, prev_run_id,
       CAST(CASE WHEN subscribers_shown AND prev_shown THEN subscribers - prev_subs END AS BIGINT) AS subscribers_delta,
       CAST(total_views - prev_views AS BIGINT) AS total_views_delta
FROM g WHERE prev_run_id IS NOT NULL""")

CHANNEL_RENAMES_SQL = _with("""
, g AS (
  SELECT channel_id, run_id, channel_name, lag(channel_name) OVER w AS old_name, lag(run_id) OVER w AS prev_run
  FROM ch_runs WINDOW w AS (PARTITION BY channel_id ORDER BY run_id)
)
SELECT channel_id, run_id, old_name, channel_name AS new_name
FROM g WHERE prev_run IS NOT NULL AND old_name IS DISTINCT FROM channel_name""")

CHANNEL_RUN_TREND_SQL = _with(f"""
, per_run AS (
  SELECT channel_id, run_id, count(*) AS videos, sum(views) AS total_views,
         {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
         {_mean_half_up('vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi
  FROM x_videos GROUP BY channel_id, run_id
)
SELECT c.channel_id, c.run_id, c.subscribers, CAST(coalesce(p.videos, 0) AS BIGINT) AS videos,
       CAST(coalesce(p.total_views, 0) AS BIGINT) AS total_views, p.avg_engagement_rate, p.avg_vvi
FROM x_channels c LEFT JOIN per_run p USING (channel_id, run_id)""")

# ---------------------------------------------------------------- landing checks

QUARANTINE_VIDEO_ITEMS_SQL = f"""
WITH r AS (
  SELECT id, run_id, fetched_at,
    CASE WHEN snippet IS NULL THEN 'no_snippet'
         WHEN snippet.title IS NULL THEN 'no_title'
         WHEN snippet.publishedAt IS NULL THEN 'no_published_at'
         WHEN {_instant('snippet.publishedAt')} IS NULL THEN 'bad_published_at'
         WHEN NOT coalesce(regexp_matches(statistics.viewCount, '^[0-9]+$'), true)
           OR NOT coalesce(regexp_matches(statistics.likeCount, '^[0-9]+$'), true)
           OR NOT coalesce(regexp_matches(statistics.commentCount, '^[0-9]+$'), true) THEN 'bad_counter'
    END AS reason
  FROM video_items
)
SELECT id AS video_id, run_id, min(fetched_at) AS fetched_at, min(reason) AS reason, count(*) AS copies
FROM r WHERE reason IS NOT NULL GROUP BY id, run_id
"""

COMMENT_FETCH_ERRORS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (video_id, run_id, page_no) video_id, run_id, page_no, error
  FROM comment_items WHERE error IS NOT NULL
)
SELECT e.video_id, e.run_id, e.page_no, e.error,
       (SELECT count(DISTINCT c.id) FROM comment_items c
        WHERE c.error IS NULL AND c.video_id = e.video_id AND c.run_id = e.run_id AND c.page_no < e.page_no) AS comments_before
FROM e
"""

LANDING_DUPLICATES_SQL = """
SELECT 'channel_items' AS table_name, run_id, count(*) AS total_rows, count(DISTINCT (id, run_id)) AS distinct_rows,
       count(*) - count(DISTINCT (id, run_id)) AS copies FROM channel_items GROUP BY run_id
UNION ALL
SELECT 'playlist_items', run_id, count(*), count(DISTINCT (playlist_id, page_no, item_no)),
       count(*) - count(DISTINCT (playlist_id, page_no, item_no)) FROM playlist_items GROUP BY run_id
UNION ALL
SELECT 'video_items', run_id, count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM video_items GROUP BY run_id
UNION ALL
SELECT 'comment_items', run_id, count(*), count(DISTINCT (video_id, page_no, item_no)),
       count(*) - count(DISTINCT (video_id, page_no, item_no)) FROM comment_items GROUP BY run_id
"""


def _late(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, run_id,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000) AS late_rows,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT ON ({keys}) run_id, fetched_at, landed_at FROM {table}) GROUP BY run_id"""


LATE_LANDINGS_SQL = "\nUNION ALL".join([
    _late("channel_items", "id, run_id"),
    _late("playlist_items", "playlist_id, run_id, page_no, item_no"),
    _late("video_items", "id, run_id"),
    _late("comment_items", "video_id, run_id, page_no, item_no"),
]) + "\n"

ROSTER_COVERAGE_SQL = f"""
WITH req AS (SELECT DISTINCT {_strip('channel_id')} AS channel_id FROM channel_roster WHERE active),
ret AS (SELECT DISTINCT id AS channel_id FROM channel_items)
SELECT channel_id, 'missing' AS status FROM req WHERE channel_id NOT IN (SELECT channel_id FROM ret)
UNION ALL
SELECT channel_id, 'unrequested' FROM ret WHERE channel_id NOT IN (SELECT channel_id FROM req)
"""

# ---------------------------------------------------------------- maintenance

AUDIT_CONSTRAINTS_SQL = _with("""
SELECT 'channels' AS table_name, 'key_unique' AS rule, CAST(count(*) - count(DISTINCT channel_id) AS BIGINT) AS violations FROM channels_current
UNION ALL SELECT 'channels', 'not_null', count(*) FILTER (WHERE channel_id IS NULL OR channel_name IS NULL) FROM channels_current
UNION ALL SELECT 'channels', 'length', count(*) FILTER (WHERE length(channel_id) > 64 OR length(channel_name) > 255) FROM channels_current
UNION ALL SELECT 'videos', 'key_unique', count(*) - count(DISTINCT video_id) FROM videos_current
UNION ALL SELECT 'videos', 'not_null', count(*) FILTER (WHERE video_id IS NULL OR channel_id IS NULL OR title IS NULL OR published_at IS NULL) FROM videos_current
UNION ALL SELECT 'videos', 'length', count(*) FILTER (WHERE length(video_id) > 64 OR length(channel_id) > 64) FROM videos_current
UNION ALL SELECT 'videos', 'bucket_domain', count(*) FILTER (WHERE duration_bucket IS NOT NULL AND duration_bucket NOT IN ('Short', 'Medium', 'Long', 'Extended')) FROM videos_current
UNION ALL SELECT 'videos', 'numeric_range', count(*) FILTER (WHERE engagement_rate >= 1000000 OR idr >= 1000000 OR vii >= 1000000 OR vvi >= 100000000 OR abs(avg_sentiment) >= 10) FROM videos_current
UNION ALL SELECT 'videos', 'channel_ref', count(*) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM channels_current)) FROM videos_current
UNION ALL SELECT 'comments', 'key_unique', count(*) - count(DISTINCT comment_id) FROM comments_current
UNION ALL SELECT 'comments', 'length', count(*) FILTER (WHERE length(comment_id) > 128) FROM comments_current
UNION ALL SELECT 'comments', 'label_domain', count(*) FILTER (WHERE sentiment_label IS NOT NULL AND sentiment_label NOT IN ('Positive', 'Neutral', 'Negative')) FROM comments_current
UNION ALL SELECT 'comments', 'video_ref', count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM videos_current)) FROM comments_current
UNION ALL SELECT 'video_tags', 'key_unique', count(*) - count(DISTINCT (video_id, tag)) FROM video_tags_current
UNION ALL SELECT 'video_tags', 'length', count(*) FILTER (WHERE length(tag) > 255) FROM video_tags_current
UNION ALL SELECT 'video_tags', 'video_ref', count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM videos_current)) FROM video_tags_current""")

CASCADE_DELETE_SQL = _with("""
, keep AS (SELECT DISTINCT id AS channel_id FROM channel_items WHERE run_id = (SELECT max(run_id) FROM channel_items)),
gone_videos AS (SELECT video_id FROM videos_current WHERE channel_id NOT IN (SELECT channel_id FROM keep))
SELECT 'channels' AS table_name,
       CAST(count(*) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM keep)) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE channel_id IN (SELECT channel_id FROM keep)) AS BIGINT) AS rows_left
FROM channels_current
UNION ALL SELECT 'videos', count(*) FILTER (WHERE video_id IN (SELECT video_id FROM gone_videos)),
       count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM gone_videos)) FROM videos_current
UNION ALL SELECT 'comments', count(*) FILTER (WHERE video_id IN (SELECT video_id FROM gone_videos)),
       count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM gone_videos)) FROM comments_current
UNION ALL SELECT 'video_tags', count(*) FILTER (WHERE video_id IN (SELECT video_id FROM gone_videos)),
       count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM gone_videos)) FROM video_tags_current""")

INGEST_RUNS_SQL = _with("""
SELECT 'channels' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 0 AS rejected_runs FROM channels_current
UNION ALL SELECT 'videos', count(*), 0 FROM videos_current
UNION ALL SELECT 'comments', count(*), 0 FROM comments_current
UNION ALL SELECT 'video_tags', count(*), 0 FROM video_tags_current""")

# ---------------------------------------------------------------- dashboard (opening selection)

SLICE_CTES = f"""
, s_videos_any_bucket AS (
  SELECT * FROM videos_current
  WHERE CAST({_utc('published_at')} AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
),
s_videos AS (SELECT * FROM s_videos_any_bucket WHERE duration_bucket IN ('Short', 'Medium', 'Long')),
s_comments_any_label AS (SELECT * FROM comments_current WHERE video_id IN (SELECT video_id FROM s_videos)),
s_comments AS (SELECT * FROM s_comments_any_label WHERE sentiment_label IN ('Positive', 'Neutral')),
s_tags AS (SELECT * FROM video_tags_current WHERE video_id IN (SELECT video_id FROM s_videos))
"""


def _sliced(body: str) -> str:
    return _with(SLICE_CTES + body)


APPLY_SLICE_SQL = _sliced("""
SELECT 'channels' AS table_name, CAST(count(*) AS BIGINT) AS rows_kept FROM channels_current
UNION ALL SELECT 'videos', count(*) FROM s_videos
UNION ALL SELECT 'comments', count(*) FROM s_comments
UNION ALL SELECT 'video_tags', count(*) FROM s_tags""")

KPI_CARDS_SQL = _sliced(f"""
, vii AS (
  SELECT sum(CAST(100 * (likes + 3 * comments_count) AS HUGEINT) * 1000000000000 // views
             + CASE WHEN (CAST(100 * (likes + 3 * comments_count) AS HUGEINT) * 1000000000000) % views * 2 >= views THEN 1 ELSE 0 END) AS scaled
  FROM s_videos WHERE views > 0
)
SELECT CAST(sum(views) AS BIGINT) AS total_views, count(*) AS total_videos,
       {_mean_half_up('engagement_rate', 4, 2, 'DECIMAL(14,2)')} AS avg_engagement_rate,
       {_mean_half_up('vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi,
       {_mean_half_up('idr', 4, 2, 'DECIMAL(14,2)')} AS avg_idr,
       {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS avg_sentiment_score,
       CASE WHEN count(*) > 0 THEN CAST(sum(views) AS DOUBLE) / count(*) ELSE 0.0 END AS views_per_video,
       {_div_half_up('coalesce((SELECT scaled FROM vii), 0)', '1000000000000', 2, 'DECIMAL(20,2)')} AS total_virality_index
FROM s_videos""")


def _pct_text(n: str) -> str:
    return (f"CASE WHEN labelled > 0 THEN CAST({_div_half_up(f'100 * {n}', 'labelled', 1, 'DECIMAL(5,1)')} "
            f"AS VARCHAR) || '%' END")


SENTIMENT_RATIO_SQL = _sliced(f"""
, c AS (
  SELECT count(sentiment_label) AS labelled,
         count(*) FILTER (WHERE sentiment_label = 'Positive') AS pos,
         count(*) FILTER (WHERE sentiment_label = 'Neutral') AS neu,
         count(*) FILTER (WHERE sentiment_label = 'Negative') AS neg
  FROM s_comments_any_label
)
SELECT labelled, CASE WHEN labelled > 0 THEN CAST(pos AS DOUBLE) / labelled ELSE 0.0 END AS sentiment_ratio,
       {_pct_text('pos')} AS positive_pct, {_pct_text('neu')} AS neutral_pct, {_pct_text('neg')} AS negative_pct
FROM c""")

ROLLING_VIEW_VELOCITY_SQL = _sliced("""
, m AS (SELECT max(published_at) AS latest FROM s_videos)
SELECT m.latest AS latest_published_at, count(v.video_id) AS videos_in_window,
       avg(CAST(v.vvi AS DOUBLE)) AS rolling_vvi
FROM m LEFT JOIN s_videos v ON v.published_at BETWEEN m.latest - INTERVAL 168 HOUR AND m.latest
GROUP BY m.latest""")

TOP_CHANNEL_SQL = _with(f"""
, tv AS (
  SELECT * FROM videos_current
  WHERE CAST({_utc('published_at')} AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND duration_bucket IN ('Short', 'Medium', 'Long')
),
pc AS (
  SELECT tv.channel_id, c.channel_name, {_mean_half_up('tv.engagement_rate', 4, 2, 'DECIMAL(14,2)')} AS m
  FROM tv JOIN channels_current c USING (channel_id) GROUP BY tv.channel_id, c.channel_name
),
best AS (SELECT * FROM pc WHERE m = (SELECT max(m) FROM pc))
SELECT CASE WHEN count(*) = 1 THEN min(channel_name) END AS top_channel,
       CAST(max(m) AS DECIMAL(14,2)) AS top_avg_engagement_rate
FROM best""")

DURATION_CHART_SQL = _sliced(f"""
SELECT duration_bucket,
       CAST(CASE duration_bucket WHEN 'Short' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Long' THEN 3 WHEN 'Extended' THEN 4 END AS INTEGER) AS bucket_order,
       count(*) AS videos, avg(CAST(views AS DOUBLE)) AS avg_views,
       {_mean_half_up('engagement_rate', 4, 2, 'DECIMAL(14,2)')} AS avg_engagement_rate
FROM s_videos GROUP BY duration_bucket ORDER BY bucket_order""")

UPLOAD_HEATMAP_SQL = _sliced(f"""
SELECT dayname({_utc('published_at')}) AS day_of_week,
       CAST(isodow({_utc('published_at')}) AS INTEGER) AS day_order,
       CAST(hour({_utc('published_at')}) AS INTEGER) AS hour_of_day,
       count(*) AS videos,
       {_mean_half_up('engagement_rate', 4, 2, 'DECIMAL(14,2)')} AS avg_engagement_rate
FROM s_videos GROUP BY 1, 2, 3 ORDER BY 2, 3""")

VIDEO_DETAIL_SQL = _sliced("""
, cm AS (SELECT channel_id, sum(CAST(vvi AS DECIMAL(38,2))) AS total, count(*) AS n FROM s_videos GROUP BY channel_id)
SELECT v.video_id, c.channel_name, v.title, substring(v.title, 1, 40) AS short_title, v.views,
       v.engagement_rate, v.vvi, v.idr, v.vii, v.avg_sentiment, v.duration_bucket, v.published_at,
       CAST(v.vvi AS DECIMAL(38,2)) * cm.n > cm.total AS vvi_above_channel,
       v.idr > 10 AS idr_above_10,
       CASE WHEN v.views > 0 THEN log10(CAST(v.views AS DOUBLE)) END AS log_views
FROM s_videos v JOIN channels_current c USING (channel_id) JOIN cm USING (channel_id)
ORDER BY v.engagement_rate DESC, v.video_id""")

TOP_TAGS_SQL = _sliced("""
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT video_id) DESC, tag) AS INTEGER) AS rank_no,
       tag, count(DISTINCT video_id) AS videos
FROM s_tags GROUP BY tag ORDER BY rank_no LIMIT 15""")

STRATEGY_RECOMMENDATION_SQL = _sliced(f"""
, pb AS (
  SELECT duration_bucket AS k, sum(engagement_rate) AS total, count(*) AS n
  FROM s_videos_any_bucket WHERE duration_bucket IS NOT NULL GROUP BY duration_bucket
),
pd AS (
  SELECT dayname({_utc('published_at')}) AS k, sum(engagement_rate) AS total, count(*) AS n
  FROM videos_current GROUP BY 1
),
bb AS (SELECT k FROM pb a WHERE NOT EXISTS (SELECT 1 FROM pb b WHERE b.total * a.n > a.total * b.n)),
bd AS (SELECT k FROM pd a WHERE NOT EXISTS (SELECT 1 FROM pd b WHERE b.total * a.n > a.total * b.n)),
sc AS (SELECT {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS score FROM s_videos),
parts AS (
  SELECT (SELECT CASE WHEN count(*) = 1 THEN min(k) ELSE '' END FROM bb) AS best_bucket,
         (SELECT CASE WHEN count(*) = 1 THEN min(k) ELSE '' END FROM bd) AS best_day,
         CASE WHEN score >= 0.3 THEN 'highly positive' WHEN score >= 0.05 THEN 'moderately positive'
              ELSE 'mixed or negative' END AS mood,
         coalesce(CAST({_div_half_up('score * 10000', '10000', 2, 'DECIMAL(10,2)')} AS VARCHAR), '') AS score_text
  FROM sc
)
SELECT best_bucket, best_day, mood,
       'Optimal format: ' || best_bucket || ' videos. Best upload day: ' || best_day
       || '. Audience sentiment is ' || mood || ' (score: ' || score_text || ').' AS recommendation
FROM parts""")

# ---------------------------------------------------------------- streams (final state)

STREAM_COMMENT_LANDING_SQL = _with("""
SELECT DISTINCT ON (comment_id, run_id) comment_id, video_id, run_id, comment_text, comment_likes, published_at, updated_at
FROM cm_rows WHERE comment_id IS NOT NULL""")

STREAM_VIDEO_STATE_SQL = _with("""
SELECT video_id, run_id, views, likes, comments_count, engagement_rate, vvi FROM vid_runs
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC) = 1""")

STREAM_LABEL_COUNTS_SQL = _with(f"""
, first_run AS (
  SELECT comment_id, video_id FROM cm_rows WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id, video_id) = 1
)
SELECT f.video_id, {_label('s.sentiment_compound')} AS sentiment_label, count(*) AS comments
FROM first_run f JOIN comment_scores s USING (comment_id) GROUP BY 1, 2""")

STREAM_HOURLY_COMMENT_VOLUME_SQL = _with("""
, first_run AS (
  SELECT comment_id, video_id, published_at FROM cm_rows WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id, video_id, published_at) = 1
)
SELECT video_id, timezone('UTC', date_trunc('hour', published_at AT TIME ZONE 'UTC')) AS hour_start, count(*) AS comments
FROM first_run WHERE published_at IS NOT NULL GROUP BY 1, 2""")

# ---------------------------------------------------------------- comparisons and digests

COMPETITOR_BENCHMARK_SQL = _with(f"""
, own AS (
  SELECT channel_id, duration_bucket, CAST(count(*) AS BIGINT) AS videos,
         {_mean_half_up('engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS avg_engagement_rate,
         {_mean_half_up('vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi
  FROM videos_current GROUP BY channel_id, duration_bucket
), others AS (
  SELECT own.channel_id, own.duration_bucket, CAST(count(DISTINCT v.channel_id) AS BIGINT) AS rivals,
         {_mean_half_up('v.engagement_rate', 4, 4, 'DECIMAL(14,4)')} AS rivals_engagement_rate,
         {_mean_half_up('v.vvi', 2, 2, 'DECIMAL(14,2)')} AS rivals_vvi
  FROM own LEFT JOIN videos_current v ON v.duration_bucket = own.duration_bucket AND v.channel_id <> own.channel_id
  GROUP BY own.channel_id, own.duration_bucket
)
SELECT channel_id, duration_bucket, videos, avg_engagement_rate, avg_vvi, rivals, rivals_engagement_rate, rivals_vvi,
       avg_engagement_rate - rivals_engagement_rate AS engagement_gap,
       CAST(rank() OVER (PARTITION BY duration_bucket ORDER BY avg_engagement_rate DESC) AS INTEGER) AS engagement_rank
FROM own JOIN others USING (channel_id, duration_bucket)""")

NEXT_VIDEO_SUGGESTIONS_SQL = _with("""
, tagged AS (
  SELECT v.channel_id, v.video_id, v.vvi, t.tag
  FROM videos_current v JOIN video_tags_current t USING (video_id) WHERE t.tag <> ''
), pairs AS (
  SELECT a.video_id, b.video_id AS suggested_video_id, b.vvi, CAST(count(*) AS INTEGER) AS shared_tags
  FROM tagged a JOIN tagged b ON a.channel_id = b.channel_id AND a.tag = b.tag AND a.video_id <> b.video_id
  GROUP BY ALL
)
SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY shared_tags DESC, vvi DESC, suggested_video_id)
                      AS INTEGER) AS rank_no, suggested_video_id, shared_tags
FROM pairs QUALIFY rank_no <= 5""")

COMMENT_RESPONSE_CURVE_SQL = _with(f"""
, published AS (SELECT video_id, arg_max(published_at, run_id) AS published_at FROM vid_runs GROUP BY video_id)
, posted AS (
  SELECT video_id, id, min({_instant('snippet.topLevelComment.snippet.publishedAt')}) AS posted_at
  FROM comment_items WHERE error IS NULL AND id IS NOT NULL GROUP BY video_id, id
), days AS (
  SELECT video_id, CAST(floor((epoch_us(posted_at) - epoch_us(published_at)) / 86400000000.0) AS INTEGER) AS day_no,
         CAST(count(*) AS BIGINT) AS comments
  FROM posted JOIN published USING (video_id) WHERE posted_at IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, CAST(sum(comments) OVER (PARTITION BY video_id ORDER BY day_no) AS BIGINT) AS cumulative_comments,
         CAST(sum(comments) OVER (PARTITION BY video_id) AS BIGINT) AS n
  FROM days
)
SELECT video_id, day_no, comments, cumulative_comments,
       {_div_half_up('cumulative_comments', 'n', 4, 'DECIMAL(5,4)')} AS cumulative_share
FROM running""")

MONTHLY_DIGEST_SQL = _with("""
, fetches AS (
  SELECT channel_id, run_id, video_id, lag(run_id) OVER w AS prev_run_id, views - lag(views) OVER w AS views_delta,
         (views - lag(views) OVER w) / ((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 86400000000.0) AS per_day
  FROM vid_runs WINDOW w AS (PARTITION BY video_id ORDER BY run_id)
), usual AS (
  SELECT *, avg(per_day) OVER c AS mean, stddev_samp(per_day) OVER c AS spread
  FROM fetches WINDOW c AS (PARTITION BY channel_id, run_id)
)
SELECT u.channel_id, u.run_id, any_value(c.channel_name) AS channel_name,
       CAST(count(*) FILTER (prev_run_id IS NULL) AS BIGINT) AS new_videos,
       CAST(coalesce(sum(views_delta), 0) AS BIGINT) AS views_gained,
       first(video_id ORDER BY views_delta DESC, video_id) FILTER (views_delta IS NOT NULL) AS top_video_id,
       CAST(count(*) FILTER (spread > 0 AND per_day > mean + 3 * spread) AS BIGINT) AS spikes,
       CAST(count(*) FILTER (spread > 0 AND per_day < mean - 3 * spread) AS BIGINT) AS drops
FROM usual u LEFT JOIN ch_runs c ON c.channel_id = u.channel_id AND c.run_id = u.run_id
GROUP BY u.channel_id, u.run_id""")

SLICER_MEASURES_SQL = _with(f"""
, labelled AS (
  SELECT video_id, count(*) AS labelled, count(*) FILTER (sentiment_label = 'Positive') AS positive
  FROM comments_current WHERE sentiment_label IS NOT NULL GROUP BY video_id
), v AS (
  SELECT c.channel_name, v.*, CAST(date_trunc('month', {_utc('v.published_at')}) AS DATE) AS month_start,
         coalesce(labelled, 0) AS labelled, coalesce(positive, 0) AS positive
  FROM videos_current v JOIN channels_current c USING (channel_id) LEFT JOIN labelled USING (video_id)
)
SELECT concat_ws(',', CASE WHEN grouping(channel_name) = 0 THEN 'channel' END,
                 CASE WHEN grouping(duration_bucket) = 0 THEN 'bucket' END,
                 CASE WHEN grouping(month_start) = 0 THEN 'month' END) AS slicers,
       channel_name, duration_bucket, month_start,
       CAST(count(*) AS BIGINT) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views,
       {_mean_half_up('engagement_rate', 4, 2, 'DECIMAL(14,2)')} AS avg_engagement_rate,
       {_mean_half_up('vvi', 2, 2, 'DECIMAL(14,2)')} AS avg_vvi,
       {_mean_half_up('idr', 4, 2, 'DECIMAL(14,2)')} AS avg_idr,
       {_mean_half_up('avg_sentiment', 4, 4, 'DECIMAL(10,4)')} AS avg_sentiment_score,
       CAST(sum(labelled) AS BIGINT) AS labelled_comments,
       CASE WHEN sum(labelled) > 0 THEN CAST(sum(positive) AS DOUBLE) / CAST(sum(labelled) AS DOUBLE) ELSE 0.0 END AS sentiment_ratio
FROM v GROUP BY CUBE (channel_name, duration_bucket, month_start)
HAVING count(*) > 0""")

# ---------------------------------------------------------------- response pages

_PAGES = """
WITH pages AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS page
  FROM (SELECT DISTINCT ON (page_id) * FROM response_pages)
)"""

READ_RESPONSE_PAGES_SQL = f"""{_PAGES}, places AS (
  SELECT *, unnest(range(CAST(json_array_length(page, '$.items') AS BIGINT))) AS item_no FROM pages
), items AS (SELECT *, json_extract(page, '$.items[' || item_no || ']') AS item FROM places)
SELECT page_id, CAST(item_no AS INTEGER) AS item_no, run_id, endpoint, request_id,
       CASE endpoint WHEN 'playlistItems' THEN item->>'$.contentDetails.videoId' ELSE item->>'$.id' END AS item_id,
       CASE endpoint WHEN 'commentThreads' THEN item->>'$.snippet.topLevelComment.snippet.textOriginal'
                     WHEN 'playlistItems' THEN NULL ELSE item->>'$.snippet.title' END AS item_text,
       {_instant("""CASE endpoint WHEN 'commentThreads' THEN item->>'$.snippet.topLevelComment.snippet.publishedAt'
                     WHEN 'playlistItems' THEN item->>'$.contentDetails.videoPublishedAt'
                     ELSE item->>'$.snippet.publishedAt' END""")} AS published_at,
       TRY_CAST(item->>'$.statistics.viewCount' AS BIGINT) AS views
FROM items"""

INCOMPLETE_FETCHES_SQL = f"""{_PAGES}, ended AS (
  SELECT run_id, endpoint, request_id, count(*) AS pages, coalesce(sum(json_array_length(page, '$.items')), 0) AS items,
         bool_or(page IS NULL) AS broken,
         coalesce(bool_or(coalesce(json_type(page, '$.error'), 'NULL') <> 'NULL'), false) AS refused,
         len(list_filter(range(1, CAST(max(page_no) + 1 AS BIGINT)), lambda n: NOT list_contains(list(page_no), n))) > 0 AS missing,
         bool_or(coalesce(page->>'$.nextPageToken', '') <> '') FILTER (is_last) AS more
  FROM (SELECT *, page_no = max(page_no) OVER (PARTITION BY run_id, endpoint, request_id) AS is_last FROM pages)
  GROUP BY run_id, endpoint, request_id
)
SELECT run_id, endpoint, request_id, CAST(pages AS BIGINT) AS pages, CAST(items AS BIGINT) AS items,
       CASE WHEN broken THEN 'broken' WHEN refused THEN 'refused' WHEN missing THEN 'missing_page'
            WHEN more AND items < CASE endpoint WHEN 'playlistItems' THEN 100 WHEN 'commentThreads' THEN 200
                                  ELSE 9223372036854775807 END THEN 'cut_short'
            ELSE 'complete' END AS status
FROM ended"""

REPLY_COVERAGE_SQL = """WITH threads AS (
  SELECT id, video_id, run_id, coalesce(max(snippet.totalReplyCount), 0) AS reported FROM comment_items
  WHERE error IS NULL AND id IS NOT NULL AND run_id IN (SELECT run_id FROM comment_replies)
  GROUP BY id, video_id, run_id
), matched AS (
  SELECT t.*, (SELECT count(DISTINCT r.id) FROM comment_replies r WHERE r.parent_id = t.id AND r.run_id = t.run_id) AS landed
  FROM threads t
)
SELECT video_id, run_id, count(*) AS threads, CAST(sum(reported) AS BIGINT) AS reported_replies,
       CAST(sum(landed) AS BIGINT) AS landed_replies, count(*) FILTER (landed < reported) AS short_threads
FROM matched GROUP BY video_id, run_id"""

CREATOR_RESPONSES_SQL = f"""WITH threads AS (
  SELECT id, arg_min(video_id, (run_id, video_id)) AS video_id,
         min({_instant("snippet.topLevelComment.snippet.publishedAt")}) AS posted
  FROM comment_items WHERE error IS NULL AND id IS NOT NULL AND run_id IN (SELECT run_id FROM comment_replies)
  GROUP BY id
), owned AS (
  SELECT t.id, t.posted, v.channel_id FROM threads t
  JOIN (SELECT DISTINCT id, channel_id FROM video_items v
        WHERE run_id = (SELECT max(run_id) FROM video_items w WHERE w.id = v.id)) v ON v.id = t.video_id
), answered AS (
  SELECT o.id, o.channel_id, count(r.id) > 0 AS answered,
         (epoch_us(min({_instant("r.snippet.publishedAt")})) - epoch_us(any_value(o.posted))) / 3600000000.0 AS hours
  FROM owned o LEFT JOIN comment_replies r ON r.parent_id = o.id AND r.snippet.authorChannelId.value = o.channel_id
  GROUP BY o.id, o.channel_id
)
SELECT channel_id, count(*) AS threads, count(*) FILTER (answered) AS answered,
       {_div_half_up("count(*) FILTER (answered)", "count(*)", 4, "DECIMAL(5,4)")} AS answer_share,
       CAST(median(hours) AS DOUBLE) AS median_hours
FROM answered GROUP BY channel_id"""
