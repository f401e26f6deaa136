"""Registry of the jobs available from the CLI, grouped by domain."""

from appgauge.plans.alerts import (
    backtest,
    causes,
    custom,
    history,
    impact,
    poll,
    replay,
)
from appgauge.plans.alerts import metrics as bucket_metrics
from appgauge.plans.audience import engagement, lifecycle
from appgauge.plans.behaviour import journeys, posts
from appgauge.plans.ingest import (
    bucketing,
    compaction,
    erasure,
    exports,
    extract,
    profiles,
    quality,
    user_days,
)
from appgauge.plans.learning import likes, monitoring, recommendations, users
from appgauge.plans.messenger import contacts, network
from appgauge.plans.reports import (
    activity,
    comparison,
    distortions,
    feed,
    kpis,
    markets,
    uncertainty,
)
from appgauge.plans.segments import cube, flows, load, sync, upkeep
from appgauge.plans.segments import metrics as segment_metrics
from appgauge.plans.sketches import distributions, reach
from appgauge.streaming import alerts, audience, behaviour, closing, ingest, totals

JOBS_BY_DOMAIN = {
    "Segments": (
        load.segment_etl_daily,
        load.segment_backfill,
        load.segment_late_restatement,
        sync.database_sync,
        upkeep.segment_table_repair,
        upkeep.segment_table_reconciliation,
        segment_metrics.segment_metrics_all_users,
        cube.segment_cube,
        flows.segment_message_flows,
    ),
    "Reports": (
        feed.feed_daily_report,
        feed.feed_weekly_trend,
        distortions.feed_report_revisions,
        distortions.automated_account_impact,
        activity.user_day_activity,
        kpis.app_daily_report,
        kpis.localized_app_report,
        kpis.app_kpis_by_day,
        kpis.app_kpis_by_week,
        comparison.week_over_week_export,
        comparison.week_over_week_pct,
        markets.week_over_week_by_segment,
        markets.monthly_activity,
        markets.audience_shares,
        markets.per_user_ratios_by_market,
        markets.source_ctr_comparison,
        uncertainty.ctr_confidence_intervals,
    ),
    "Alerts": (
        poll.metric_alerts,
        poll.alert_chart_data,
        custom.custom_metric_alerts,
        bucket_metrics.feed_buckets,
        bucket_metrics.message_buckets,
        history.metric_fence_history,
        history.gap_filled_alerts,
        history.seasonal_alerts,
        history.segment_metric_alerts,
        history.alert_episodes,
        history.user_activity_outliers,
        causes.alert_root_cause,
        replay.alert_poll_replay,
        backtest.alert_threshold_backtest,
        impact.incident_impact,
    ),
    "Ingest": (
        exports.feed_tsv_ingest,
        exports.feed_tsv_quarantine,
        exports.feed_export_merge,
        extract.feed_user_day_extract,
        quality.event_log_validation,
        quality.arrival_lag_report,
        compaction.feed_log_compaction,
        compaction.message_log_compaction,
        bucketing.log_bucketing,
        erasure.dormant_user_erasure,
        user_days.user_day_incremental_merge,
        profiles.user_profile_upsert,
        profiles.user_profile_history,
    ),
    "Audience": (
        lifecycle.rolling_active_users,
        lifecycle.retention_cohorts,
        lifecycle.weekly_audience_flow,
        engagement.engagement_split,
        engagement.user_activity_quartiles,
    ),
    "Behaviour": (
        journeys.user_sessions,
        journeys.feed_to_messenger_funnel,
        posts.like_attribution,
        posts.top_posts_daily,
        posts.post_lifecycle,
    ),
    "Messenger": (
        contacts.messenger_user_day,
        contacts.received_by_sender_profile,
        contacts.contact_pairs,
        contacts.message_reply_times,
        network.contact_components,
        network.contact_communities,
        network.hops_from_ads_users,
        network.messenger_influence_rank,
    ),
    "Sketches": (
        reach.approx_contacts,
        reach.approx_segment_reach,
        distributions.approx_dwell_quantiles,
        distributions.approx_heavy_hitters,
    ),
    "Learning": (
        monitoring.traffic_forecast,
        monitoring.incident_classifier,
        users.churn_prediction,
        users.user_behaviour_clusters,
        likes.like_prediction,
        recommendations.post_recommendations,
    ),
    "Streaming": (
        totals.stream_feed_buckets,
        totals.stream_daily_kpis,
        totals.stream_segment_metrics,
        closing.stream_closed_message_buckets,
        alerts.stream_metric_alerts,
        alerts.stream_alert_attachments,
        alerts.stream_outage_alerts,
        ingest.stream_message_tsv_ingest,
        ingest.stream_message_dedup,
        behaviour.stream_feed_sessions,
        behaviour.stream_view_conversion,
        audience.stream_approx_active_users,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs}
