"""Every job by name, for the command line and for checks that run all of them.

A job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw tables from
``data_dir`` and returns its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bizlytics.delivery import jobs as delivery
from bizlytics.loyalty import jobs as loyalty
from bizlytics.streaming import jobs as streaming
from bizlytics.subscriptions import jobs as subscriptions
from bizlytics.weekly import jobs as weekly

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "loyalty_customer_spend": loyalty.customer_spend,
    "loyalty_visit_days": loyalty.visit_days,
    "loyalty_first_items": loyalty.first_items,
    "loyalty_top_item": loyalty.top_item,
    "loyalty_favourite_items": loyalty.favourite_items,
    "loyalty_first_after_join": loyalty.first_after_join,
    "loyalty_last_purchase": loyalty.last_purchase,
    "loyalty_last_purchase_before_join": loyalty.last_purchase_before_join,
    "loyalty_pre_join_spend": loyalty.pre_join_spend,
    "loyalty_points": loyalty.points,
    "loyalty_promo_points": loyalty.promo_points,
    "loyalty_member_ledger": loyalty.member_ledger,
    "loyalty_member_ranking": loyalty.member_ranking,
    "loyalty_customer_summary": loyalty.customer_summary,
    "loyalty_heavy_customers_approx": loyalty.heavy_customers,
    "loyalty_customer_segments": loyalty.customer_segments,
    "loyalty_tables_load": loyalty.load_tables,
    "loyalty_dish_pairs": loyalty.dish_pairs,
    "loyalty_join_uplift": loyalty.join_uplift,
    "loyalty_dish_suggestions": loyalty.dish_suggestions,
    "delivery_item_count": delivery.item_count,
    "delivery_order_count": delivery.order_count,
    "delivery_orders_by_runner": delivery.orders_by_runner,
    "delivery_items_by_product": delivery.items_by_product,
    "delivery_product_mix": delivery.product_mix,
    "delivery_largest_order": delivery.largest_order,
    "delivery_change_counts": delivery.change_counts,
    "delivery_both_changes": delivery.both_changes,
    "delivery_hourly_volume": delivery.hourly_volume,
    "delivery_weekday_volume": delivery.weekday_volume,
    "delivery_weekly_signups": delivery.weekly_signups,
    "delivery_pickup_minutes": delivery.pickup_minutes,
    "delivery_pickup_minutes_by_order": delivery.pickup_minutes_by_order,
    "delivery_prep_by_size": delivery.prep_by_size,
    "delivery_customer_distance": delivery.customer_distance,
    "delivery_duration_range": delivery.duration_range,
    "delivery_speed": delivery.speed,
    "delivery_success_rate": delivery.success_rate,
    "delivery_runner_scorecard": delivery.runner_scorecard,
    "delivery_daily_kpis": delivery.daily_kpis,
    "delivery_customer_value": delivery.customer_value,
    "delivery_runner_daily": delivery.runner_daily,
    "delivery_daily_customers_approx": delivery.daily_customers,
    "delivery_duration_quantiles_approx": delivery.duration_quantiles,
    "delivery_duration_fit": delivery.duration_fit,
    "delivery_customer_sessions": delivery.customer_sessions,
    "delivery_standard_ingredients": delivery.standard_ingredients,
    "delivery_top_extra": delivery.top_extra,
    "delivery_top_exclusion": delivery.top_exclusion,
    "delivery_order_labels": delivery.order_labels,
    "delivery_ingredient_lists": delivery.ingredient_lists,
    "delivery_ingredient_usage": delivery.ingredient_usage,
    "delivery_revenue": delivery.revenue,
    "delivery_revenue_extras": delivery.revenue_extras,
    "delivery_revenue_premium": delivery.revenue_premium,
    "delivery_net_revenue": delivery.net_revenue,
    "delivery_ratings": delivery.ratings,
    "delivery_report": delivery.report,
    "delivery_trips_clean": delivery.trips_clean,
    "delivery_lines_clean": delivery.lines_clean,
    "delivery_trips_upsert": delivery.trips_upsert,
    "delivery_tables_load": delivery.load_tables,
    "delivery_ingredient_cost": delivery.ingredient_cost,
    "delivery_profit_by_month": delivery.profit_by_month,
    "delivery_peak_load": delivery.peak_load,
    "delivery_busy_courier_orders": delivery.busy_courier_orders,
    "subs_journeys": subscriptions.journeys,
    "subs_customer_count": subscriptions.customer_count,
    "subs_monthly_trials": subscriptions.monthly_trials,
    "subs_events_after_year": subscriptions.events_after_year,
    "subs_churn_rate": subscriptions.churn_rate,
    "subs_trial_churn": subscriptions.trial_churn,
    "subs_post_trial_mix": subscriptions.post_trial_mix,
    "subs_plan_mix_at": subscriptions.plan_mix_at,
    "subs_annual_upgrades": subscriptions.annual_upgrades,
    "subs_days_to_annual": subscriptions.days_to_annual,
    "subs_days_to_annual_converted": subscriptions.days_to_annual_converted,
    "subs_conversion_buckets": subscriptions.conversion_buckets,
    "subs_downgrades": subscriptions.downgrades,
    "subs_current_plan_mix": subscriptions.current_plan_mix,
    "subs_plan_transitions": subscriptions.plan_transitions,
    "subs_monthly_status": subscriptions.monthly_status,
    "subs_revenue_by_month": subscriptions.revenue_by_month,
    "subs_mrr_movements": subscriptions.mrr_movements,
    "subs_trial_cohort_retention": subscriptions.trial_cohort_retention,
    "subs_plan_steady_state": subscriptions.plan_steady_state,
    "subs_churn_propensity": subscriptions.churn_propensity,
    "subs_tables_load": subscriptions.load_tables,
    "subs_payments": subscriptions.payments,
    "subs_survival_curve": subscriptions.survival_curve,
    "subs_events_append": subscriptions.events_append,
    "weekly_clean": weekly.clean,
    "weekly_weekdays": weekly.weekdays,
    "weekly_missing_weeks": weekly.missing_weeks,
    "weekly_yearly_transactions": weekly.yearly_transactions,
    "weekly_region_month_sales": weekly.region_month_sales,
    "weekly_platform_transactions": weekly.platform_transactions,
    "weekly_platform_share": weekly.platform_share,
    "weekly_demographic_share": weekly.demographic_share,
    "weekly_segment_contribution": weekly.segment_contribution,
    "weekly_transaction_size": weekly.transaction_size,
    "weekly_period_split": weekly.period_split,
    "weekly_impact_4w": weekly.impact_4w,
    "weekly_impact_12w": weekly.impact_12w,
    "weekly_yearly_impact_4w": weekly.yearly_impact_4w,
    "weekly_yearly_impact_12w": weekly.yearly_impact_12w,
    "weekly_impact_balanced": weekly.impact_balanced,
    "weekly_yearly_impact_balanced": weekly.yearly_impact_balanced,
    "weekly_impact_by_dimension": weekly.impact_by_dimension,
    "weekly_sales_forecast": weekly.sales_forecast,
    "weekly_region_weekly_growth": weekly.region_weekly_growth,
    "weekly_sales_cube": weekly.sales_cube,
    "loyalty_daily_spend_stream": streaming.daily_spend,
    "delivery_hourly_stream": streaming.hourly_orders,
    "delivery_trips_stream_clean": streaming.trips_clean,
    "subs_current_plan_stream": streaming.current_plans,
    "delivery_customer_sessions_stream": streaming.customer_sessions,
    "delivery_order_status_stream": streaming.order_status,
    "subs_plan_history": streaming.plan_history,
    "delivery_active_customers_approx": streaming.active_customers,
    "delivery_closed_sessions_stream": streaming.closed_sessions,
}
