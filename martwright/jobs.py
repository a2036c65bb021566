"""Registry of jobs that can be run by name. Each takes a SparkSession and a landing folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.learning import demand, return_risk, segments
from martwright.plans import (
    calendar,
    conformed,
    database_load,
    end_to_end,
    feed_corrections,
    feed_load,
    late_extracts,
    rejects,
    replay,
    staging_refresh,
    stored_history,
    warehouse_jobs,
)
from martwright.quality import (
    keys,
    matching,
    profiling,
    relationships,
    timeliness,
    values,
)
from martwright.reports import (
    customers,
    offices,
    organisation,
    product_months,
    products,
    sales,
    staff,
    stock,
)
from martwright.reports.star import StarSource

Job = Callable[[SparkSession, str], DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Staging": (
        staging_refresh.full_refresh,
        staging_refresh.restart_full_refresh,
        database_load.load_sales_source,
        database_load.load_staff_source,
        database_load.load_crm_source,
        database_load.fill_missing_keys,
        feed_load.load_inventory_feed,
        feed_load.load_forecast_feed,
        feed_load.load_target_feed,
        feed_load.feed_load_audit,
        feed_load.feed_type_rejects,
        feed_corrections.upsert_forecast_corrections,
        replay.replay_source_loads,
    ),
    "Warehouse": (
        end_to_end.load_end_to_end,
        end_to_end.run_load_cycles,
        warehouse_jobs.build_warehouse,
        warehouse_jobs.refresh_warehouse,
        warehouse_jobs.dim_customer_site,
        warehouse_jobs.dim_customer_contact,
        warehouse_jobs.dim_sales_branch,
        warehouse_jobs.dim_sales_representative,
        warehouse_jobs.dim_product,
        warehouse_jobs.dim_code_labels,
        warehouse_jobs.dim_calendar,
        warehouse_jobs.fact_order_details,
        warehouse_jobs.fact_returned_item,
        warehouse_jobs.fact_product_forecast,
        warehouse_jobs.fact_inventory_levels,
        warehouse_jobs.fact_sales_target,
        warehouse_jobs.fact_satisfaction,
        warehouse_jobs.fact_training,
        rejects.retry_fact_rejects,
        conformed.merge_customer_sites,
        conformed.pivot_age_bands,
        calendar.distinct_periods,
    ),
    "History": (
        stored_history.scd1_upsert,
        stored_history.scd2_merge,
        stored_history.scd2_backfill,
        stored_history.assign_surrogate_keys,
        stored_history.extract_changes,
        late_extracts.merge_late_extracts,
    ),
    "Data quality": (
        keys.check_primary_keys,
        keys.check_composite_keys,
        keys.check_target_grain,
        keys.check_duplicate_order_lines,
        relationships.check_foreign_keys,
        relationships.check_manager_references,
        relationships.check_calendar_references,
        relationships.check_return_consistency,
        relationships.fact_reject_reasons,
        relationships.late_arriving_members,
        timeliness.late_entered_orders,
        values.check_required_columns,
        values.check_active_flags,
        values.check_column_bounds,
        values.check_age_shares,
        values.parse_text_dates,
        matching.source_conflicts,
        matching.match_sites_across_systems,
        matching.link_duplicate_sites,
        profiling.profile_source_columns,
        profiling.approx_hot_keys,
    ),
    "Reports": (
        sales.sales_by_line_quarter,
        sales.sales_rollup_by_territory,
        sales.branch_year_to_date,
        sales.discount_by_order_method,
        sales.approx_order_value_percentiles,
        customers.net_sales_by_customer,
        customers.sales_as_was_and_as_is,
        customers.top_products_by_segment,
        customers.sales_by_age_band,
        customers.approx_buying_sites,
        products.product_abc_classes,
        products.products_bought_together,
        products.return_rate_by_reason,
        product_months.publish_product_month_summary,
        stock.stock_month_change,
        stock.stock_by_line_quarter,
        stock.stock_cover,
        stock.forecast_vs_units_sold,
        staff.dimension_as_of,
        staff.target_attainment,
        staff.satisfaction_by_year,
        staff.courses_per_representative,
        staff.representative_scorecard,
        offices.employee_office_timeline,
        organisation.manager_hierarchy,
        organisation.team_sales_rollup,
    ),
    "Models": (
        return_risk.learn_return_risk,
        demand.learn_demand_forecast,
        segments.cluster_headquarters_by_age,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}

# Reports that also accept a warehouse namespace instead of a landing folder.
WAREHOUSE_REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__annotations__.get("source") == StarSource
]
