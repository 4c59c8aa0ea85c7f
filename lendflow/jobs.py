"""Registry of the batch and streaming jobs available to the CLI, keyed by name."""

from __future__ import annotations

from lendflow.plans import nightly
from lendflow.plans.circulation import (
    accounts,
    estimates,
    forecast,
    history,
    hold_limits,
    queues,
    returns,
    utilization,
)
from lendflow.plans.discovery import duplicates, groups, interests
from lendflow.plans.exports import checkouts, collection
from lendflow.plans.feeds import (
    categories,
    galleries,
    new_titles,
    rss,
    search_lists,
    static_site,
)
from lendflow.plans.loads import attributes, item_master, snapshot
from lendflow.plans.models import (
    call_class,
    hold_demand,
    overdue_risk,
    recommendations,
    segments,
    topics,
)
from lendflow.plans.notices import confirmations, daily_run, loans, pickup, polling
from lendflow.plans.provider import enrichment, fetching, responses
from lendflow.plans.quality import catalog_records, integrity
from lendflow.streaming import confirmations as live_confirmations
from lendflow.streaming import holds as live_holds
from lendflow.streaming import loans as live_loans
from lendflow.streaming import titles as live_titles

JOBS = {
    job.__name__: job
    for job in (
        utilization.location_utilization_report,
        utilization.collection_use_cube,
        hold_limits.hold_limit_patrons,
        hold_limits.hold_limit_summary,
        hold_limits.hold_limit_history,
        hold_limits.hold_limit_scenarios,
        accounts.patron_account_summary,
        accounts.overdue_aging,
        queues.resolve_hold_titles,
        queues.loan_hold_demand,
        queues.hold_queue_positions,
        queues.purchase_alerts,
        queues.hold_pull_list,
        forecast.hold_wait_forecast,
        returns.overdue_notice_yield,
        returns.weeding_list,
        history.monthly_circulation_report,
        history.hold_outcome_report,
        history.passed_over_holds,
        estimates.approx_borrowers_by_location,
        estimates.approx_hold_wait_quantiles,
        estimates.approx_rolling_hold_patrons,
        estimates.approx_frequent_subjects,
        checkouts.daily_checkout_export,
        checkouts.checkout_export_backfill,
        checkouts.repair_checkout_exports,
        collection.collection_export,
        collection.collection_export_exclusions,
        collection.collection_export_repeats,
        pickup.pickup_notices,
        pickup.contested_pickup_items,
        loans.overdue_notices,
        loans.renewal_notices,
        loans.overdue_notice_gaps,
        loans.unreachable_patrons,
        daily_run.notice_run,
        confirmations.new_holds,
        confirmations.hold_confirmation_digests,
        polling.incremental_hold_confirmations,
        polling.missed_hold_confirmations,
        categories.classify_titles,
        categories.category_scorecard,
        categories.uncategorized_locations,
        search_lists.new_isbn_lists,
        search_lists.new_upc_lists,
        search_lists.search_list_files,
        new_titles.new_title_feed,
        new_titles.new_titles_missing_from_feeds,
        rss.rss_entries,
        rss.rss_feed_files,
        galleries.cover_gallery,
        galleries.gallery_json_files,
        galleries.available_now_gallery,
        static_site.static_feed_site,
        responses.xml_document_validation,
        responses.extract_provider_summaries,
        responses.refresh_provider_cache,
        enrichment.resolve_covers,
        enrichment.resolve_summaries,
        fetching.provider_fetch_worklist,
        fetching.provider_request_queue,
        snapshot.snapshot_load,
        attributes.catalog_attribute_pivot,
        item_master.refresh_item_master,
        catalog_records.identifier_cleanup,
        catalog_records.field_reconciliation,
        catalog_records.marc_field_profile,
        catalog_records.barcode_conflicts,
        integrity.reference_integrity_audit,
        duplicates.duplicate_bib_clusters,
        duplicates.similar_title_pairs,
        duplicates.merge_duplicate_bibs,
        groups.patron_households,
        groups.bound_with_groups,
        interests.co_requested_titles,
        interests.title_influence_rank,
        overdue_risk.overdue_risk_model,
        call_class.call_class_model,
        hold_demand.hold_demand_model,
        recommendations.title_recommendations,
        segments.patron_segments,
        topics.summary_topic_discovery,
        live_confirmations.stream_new_holds,
        live_confirmations.stream_hold_digests,
        live_holds.stream_hold_limit_alerts,
        live_holds.stream_trending_titles,
        live_holds.stream_satisfied_holds,
        live_loans.stream_location_utilization,
        live_loans.stream_hourly_checkouts,
        live_loans.stream_checkout_visits,
        live_titles.stream_newest_titles,
        nightly.nightly_run,
    )
}

STREAM_JOBS = {
    job.name: job
    for job in (
        live_confirmations.NewHolds,
        live_confirmations.HoldDigests,
        live_holds.HoldLimitAlerts,
        live_holds.TrendingTitles,
        live_holds.SatisfiedHolds,
        live_loans.LocationUtilization,
        live_loans.HourlyCheckouts,
        live_loans.CheckoutVisits,
        live_titles.NewestTitles,
    )
}
