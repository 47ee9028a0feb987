"""Job registry, indexed by topic and by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martsmith.plans.identity import catalogue, people, resent_orders, shops, user_ids
from martsmith.plans.intake import audit, records
from martsmith.plans.maintenance import (
    fact_loads,
    order_corrections,
    restatement,
    versions,
)
from martsmith.plans.mart import dimensions, orders, publication, refresh
from martsmith.plans.models import (
    forecast,
    outcomes,
    product_types,
    recommendations,
    segments,
)
from martsmith.plans.quality import (
    dimension_checks,
    fact_checks,
    feed_checks,
    line_checks,
)
from martsmith.plans.reports import (
    assortment,
    backlog,
    customers,
    revenue,
    sales,
    sellers,
)
from martsmith.plans.sketches import feed_profiles, sales_estimates
from martsmith.streaming import matching, order_streams, totals

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Refreshing the mart": (
        refresh.mart_full_refresh,
        refresh.mart_refresh_restart,
        refresh.merchant_staff_refresh,
        publication.warehouse_publish,
        publication.weekly_view_publish,
    ),
    "The star schema, table by table": (
        dimensions.campaign_dimension,
        dimensions.product_dimension,
        dimensions.user_dimension,
        dimensions.merchant_dimension,
        dimensions.staff_dimension,
        orders.order_dimension,
        orders.transaction_fact,
    ),
    "Cleaning": (
        dimensions.user_profiles_clean,
        dimensions.user_cards_clean,
        dimensions.user_jobs_clean,
        dimensions.merchants_clean,
        orders.line_items_paired,
        orders.line_items_clean,
        orders.order_merchant_bridge,
        orders.order_merchant_shard_merge,
        orders.orders_with_delays,
        dimension_checks.country_ascii_transliteration,
    ),
    "File intake": (
        records.order_shard_intake,
        records.order_csv_intake,
        records.order_json_intake,
        records.order_workbook_intake,
        records.staff_html_intake,
        audit.feed_file_audit,
        audit.feed_schema_drift,
    ),
    "Ids and duplicates": (
        user_ids.user_ids_rekey,
        dimensions.user_dimension_by_feed,
        user_ids.user_id_crosswalk,
        user_ids.unused_user_id_ranges,
        people.order_user_resolution,
        people.fact_with_resolved_users,
        people.user_feed_mismatches,
        people.user_identity_clusters,
        resent_orders.duplicate_order_flags,
        catalogue.product_ids_made_unique,
        catalogue.unmatched_product_names,
        shops.merchant_near_duplicates,
    ),
    "Quality checks": (
        feed_checks.key_uniqueness_report,
        feed_checks.distinct_value_census,
        feed_checks.time_text_rejects,
        feed_checks.delivered_date_gate,
        feed_checks.order_feed_coverage,
        line_checks.line_pairing_audit,
        line_checks.line_price_deviation,
        fact_checks.fact_row_funnel,
        fact_checks.fact_fanout_audit,
        fact_checks.fact_reference_check,
        dimension_checks.dimension_row_changes,
        dimension_checks.declared_schema_enforcement,
        dimension_checks.country_conformance,
    ),
    "Incremental loads": (
        order_corrections.order_upsert,
        order_corrections.order_month_rewrite,
        restatement.mart_order_restatement,
        fact_loads.fact_incremental_load,
        fact_loads.inferred_dimension_members,
        versions.merchant_history,
        versions.order_dimension_changes,
    ),
    "Streams": (
        order_streams.stream_order_file_intake,
        order_streams.stream_order_dedup,
        order_streams.stream_transaction_fact,
        matching.stream_line_pairing,
        matching.stream_order_campaign_match,
        totals.stream_weekly_billed_revenue,
        totals.stream_daily_order_arrivals,
        totals.stream_merchant_upsert,
    ),
    "Reports": (
        sales.order_lines_wide,
        sales.order_totals,
        revenue.weekly_revenue,
        revenue.revenue_cube,
        revenue.campaign_performance,
        sellers.merchant_delay_scorecard,
        sellers.merchant_rolling_revenue,
        sellers.staff_revenue_ranking,
        assortment.top_products_by_month,
        assortment.product_basket_pairs,
        customers.customer_value_scores,
        customers.customer_group_revenue,
        customers.cohort_retention,
        backlog.daily_delivery_backlog,
    ),
    "Estimates": (
        sales_estimates.approx_distinct_buyers,
        sales_estimates.approx_order_value_quantiles,
        feed_profiles.approx_dominant_keys,
        feed_profiles.approx_feed_profile,
    ),
    "Models": (
        outcomes.order_delay_model,
        outcomes.campaign_uptake_model,
        product_types.product_type_model,
        segments.customer_segments,
        recommendations.product_recommendations,
        forecast.weekly_revenue_forecast,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
