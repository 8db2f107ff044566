"""Every runnable job by name: ``job(spark, landing_folder) -> DataFrame``."""

from __future__ import annotations

from reelscope.plans import dashboard_jobs, landing_jobs, reply_jobs, report_jobs, sentiment_jobs, store_jobs, stream_jobs

JOBS = {
    "apply_slice": dashboard_jobs.apply_slice_counts,
    "kpi_cards": dashboard_jobs.kpi_cards,
    "sentiment_ratio": dashboard_jobs.sentiment_ratio,
    "rolling_view_velocity": dashboard_jobs.rolling_view_velocity,
    "top_channel": dashboard_jobs.top_channel,
    "duration_chart": dashboard_jobs.duration_chart,
    "upload_heatmap": dashboard_jobs.upload_heatmap,
    "video_detail": dashboard_jobs.video_detail,
    "top_tags": dashboard_jobs.top_tags,
    "strategy_recommendation": dashboard_jobs.strategy_recommendation,
    "channels_current": store_jobs.channels_current,
    "videos_current": store_jobs.videos_current,
    "comments_current": store_jobs.comments_current,
    "video_tags_current": store_jobs.video_tags_current,
    "ingest_runs": store_jobs.ingest_runs,
    "load_topups": store_jobs.load_topups,
    "audit_constraints": store_jobs.audit_constraints,
    "cascade_delete": store_jobs.cascade_delete,
    "videos_export": store_jobs.videos_export,
    "csv_export_round_trip": store_jobs.csv_export_round_trip,
    "normalize_channels": landing_jobs.normalize_channels,
    "select_uploads": landing_jobs.select_uploads,
    "normalize_videos": landing_jobs.normalize_videos,
    "normalize_comments": landing_jobs.normalize_comments,
    "explode_tags": landing_jobs.explode_tags,
    "extract_runs": landing_jobs.extract_runs,
    "quarantine_video_items": landing_jobs.quarantine_video_items,
    "comment_fetch_errors": landing_jobs.comment_fetch_errors,
    "landing_duplicates": landing_jobs.landing_duplicates,
    "roster_coverage": landing_jobs.roster_coverage,
    "late_landings": landing_jobs.late_landings,
    "read_response_pages": landing_jobs.read_response_pages,
    "incomplete_fetches": landing_jobs.incomplete_fetches,
    "channel_benchmark": report_jobs.channel_benchmark,
    "duration_matrix": report_jobs.duration_matrix,
    "sentiment_quartiles": report_jobs.sentiment_quartiles,
    "publishing_windows": report_jobs.publishing_windows,
    "content_lifecycle": report_jobs.content_lifecycle,
    "channel_scorecard": report_jobs.channel_scorecard,
    "tag_performance": report_jobs.tag_performance,
    "video_view_growth": report_jobs.video_view_growth,
    "channel_subscriber_growth": report_jobs.channel_subscriber_growth,
    "comment_coverage": report_jobs.comment_coverage,
    "channel_renames": report_jobs.channel_renames,
    "channel_upload_cadence": report_jobs.channel_upload_cadence,
    "channel_run_trend": report_jobs.channel_run_trend,
    "pending_comments": sentiment_jobs.pending_comments,
    "label_sentiment": sentiment_jobs.label_sentiment,
    "video_sentiment": sentiment_jobs.video_sentiment,
    "sentiment_distribution": sentiment_jobs.sentiment_distribution,
    "top_positive_videos": sentiment_jobs.top_positive_videos,
    "dataset_summary": sentiment_jobs.dataset_summary,
    "stale_scores": sentiment_jobs.stale_scores,
    "scoring_backlog": sentiment_jobs.scoring_backlog,
    "daily_sentiment_trend": sentiment_jobs.daily_sentiment_trend,
    "lexicon_coverage": sentiment_jobs.lexicon_coverage,
    "stream_comment_landing": stream_jobs.stream_comment_landing,
    "stream_video_state": stream_jobs.stream_video_state,
    "stream_label_counts": stream_jobs.stream_label_counts,
    "stream_hourly_comment_volume": stream_jobs.stream_hourly_comment_volume,
    "score_comments": sentiment_jobs.score_comments,
    "score_comments_incremental": sentiment_jobs.score_comments_incremental,
    "publishing_windows_approx": report_jobs.publishing_windows_approx,
    "channel_view_percentiles_approx": report_jobs.channel_view_percentiles_approx,
    "distinct_commenters_approx": report_jobs.distinct_commenters_approx,
    "slicer_measures": dashboard_jobs.slicer_measures,
    "monthly_digest": report_jobs.monthly_digest,
    "competitor_benchmark": report_jobs.competitor_benchmark,
    "next_video_suggestions": report_jobs.next_video_suggestions,
    "content_clusters": report_jobs.content_clusters,
    "comment_response_curve": report_jobs.comment_response_curve,
    "score_drift": sentiment_jobs.score_drift,
    "full_refresh": sentiment_jobs.full_refresh,
    "reply_coverage": reply_jobs.reply_coverage,
    "creator_responses": reply_jobs.creator_responses,
}
