"""Registry of read-only analyses and models, keyed by name. Each takes ``(spark, source)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.models import anomalies, forecast, propensity, segments, shrinkage
from tillwatch.plans.customers import activity, reach
from tillwatch.plans.merchants import peers, trade
from tillwatch.plans.metrics import families, health
from tillwatch.plans.orders import amounts, baskets, decisions
from tillwatch.plans.quality import audits
from tillwatch.plans.report import grid, portfolios, targets
from tillwatch.plans.returns import handling
from tillwatch.plans.trends import disruptions, periods, reviews

Query = Callable[..., DataFrame]

# Deterministic queries, each specified by an SQL statement of the same name.
EXACT_QUERIES: tuple[Query, ...] = (
    health.merchant_health,
    health.merchant_health_single,
    health.platform_health,
    families.purchase_windows,
    families.review_windows,
    families.review_rate,
    families.order_line_windows,
    families.return_windows,
    families.return_decision_windows,
    families.return_rate,
    families.local_calendar_windows,
    grid.report_cells,
    grid.metrics_long,
    grid.wow_delta,
    grid.top_wow_movers,
    targets.merchant_names,
    targets.missing_merchants,
    targets.report_value_coverage,
    portfolios.merchant_list_parse,
    portfolios.list_portfolio_health,
    periods.calendar_rollup,
    periods.hourly_wow_series,
    periods.rolling_rates,
    disruptions.merchant_traffic_gaps,
    disruptions.daily_volume_anomalies,
    reviews.review_rate_shift_alerts,
    reviews.review_rate_change_drivers,
    reach.unique_customer_windows,
    reach.rolling_unique_customers,
    reach.customer_cohort_retention,
    activity.customer_order_velocity,
    activity.top_customers_per_merchant,
    activity.merchant_customer_overlap,
    amounts.order_amount_outliers,
    baskets.basket_size_distribution,
    decisions.decision_mix_by_amount,
    handling.return_decisions_by_request,
    handling.return_decision_latency,
    handling.pending_return_aging,
    handling.open_returns_daily,
    peers.merchant_peer_ranks,
    trade.cross_merchant_lines,
    trade.merchant_trade_groups,
    audits.broken_reference_audit,
    audits.repeated_order_impact,
)
# Approximate queries: sketches, samples and fitted models.
ESTIMATING_QUERIES: tuple[Query, ...] = (
    reach.approx_unique_customers,
    amounts.approx_order_value_quantiles,
    decisions.review_audit_sample,
    shrinkage.review_rate_shrinkage,
    propensity.review_decision_model,
    propensity.return_decline_model,
    forecast.order_volume_forecast,
    segments.merchant_segments,
    anomalies.merchant_anomaly_scores,
)
QUERIES = {query.__name__: query for query in EXACT_QUERIES + ESTIMATING_QUERIES}
