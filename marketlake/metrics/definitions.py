"""Governed KPI definitions for the marketplace."""

from __future__ import annotations

from marketlake.metrics.view import Join, MetricView

# Monetary averages divide the exact sum by the count, because avg() on a decimal keeps only six decimal places.
SALES = MetricView(
    name="sales",
    source="fct_transactions",
    joins=(
        Join(
            "seller", model="dim_users", foreign_key="seller_id", primary_key="user_id"
        ),
    ),
    dimensions={
        "sold_date": "sold_date",
        "seller_kyc": "seller.kyc_verified",
        "category": "category",
        "brand": "brand",
        "city": "city",
        "payment_method": "payment_method",
    },
    measures={
        "gmv_eur": "sum(amount_eur)",
        "fee_revenue_eur": "sum(fee_eur)",
        "sales_count": "count(*)",
        "avg_sale_price": "try_divide(double(sum(amount_eur)), count(amount_eur))",
        "avg_hours_to_sell": "avg(hours_to_sell)",
        # Exact median. Its buffer holds a count per distinct hour, so it scales with time span, not sales volume.
        "median_hours_to_sell": "median(hours_to_sell)",
    },
)

LISTING_INVENTORY = MetricView(
    name="listings",
    source="dim_listings",
    dimensions={
        "category": "category",
        "brand": "brand",
        "city": "city",
        "status": "status",
        "listed_date": "to_date(created_at)",
    },
    measures={
        "listing_count": "count(*)",
        "active_listings": "count_if(status = 'active')",
        "sold_listings": "count_if(is_sold)",
        "conversion_pct": "try_divide(100 * count_if(is_sold), count(*))",
        "avg_asking_price": "try_divide(double(sum(current_price_eur)), count(current_price_eur))",
        "avg_hours_on_market": "avg(hours_on_market)",
    },
)

ENGAGEMENT = MetricView(
    name="engagement",
    source="fct_events",
    dimensions={
        "event_date": "event_date",
        "event_type": "event_type",
        "category": "category",
        "city": "city",
    },
    measures={
        "event_count": "count(*)",
        "unique_users": "count(DISTINCT user_id)",
        "unique_listings": "count(DISTINCT listing_id)",
        "bids": "count_if(event_type = 'bid')",
        "messages": "count_if(event_type = 'message')",
    },
)

METRIC_VIEWS = (SALES, LISTING_INVENTORY, ENGAGEMENT)
