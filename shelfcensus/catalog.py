"""Registry of all queries that run over a data folder, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcensus.jobs import (
    editions,
    exports,
    loads,
    merges,
    refreshes,
    reports,
    workflow,
)
from shelfcensus.models import ages, forecast, missing_prices, segments
from shelfcensus.plans.feeds import movers, repricing, weeks
from shelfcensus.plans.markets import associations, audiences, migration
from shelfcensus.plans.population import cities, users
from shelfcensus.plans.pricing import (
    bargains,
    comparisons,
    coverage,
    distribution,
    labels,
    levels,
    packs,
    spreads,
)
from shelfcensus.plans.quality import audits, reconciliation, repeats, timeliness
from shelfcensus.plans.reports import recipes, stages
from shelfcensus.plans.sketches import distinct, products

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES = (
    movers.city_moves,
    movers.city_migration_balance,
    repricing.price_change_frequency,
    repricing.special_offers,
    weeks.weekly_price_index,
    weeks.national_price_index,
    associations.price_age_correlation,
    associations.price_demography_regression,
    audiences.population_weighted_prices,
    audiences.below_average_reach,
    audiences.price_tier_demography,
    migration.move_price_gaps,
    cities.city_profile,
    cities.city_user_ranking,
    cities.extreme_cities,
    cities.country_region_rollup,
    cities.city_age_pyramid,
    cities.signup_cohorts,
    users.user_ages,
    users.users_with_city,
    users.city_user_sample,
    bargains.below_average_offers,
    bargains.below_average_cities,
    bargains.city_best_bargains,
    comparisons.city_pair_price_ratio,
    comparisons.city_price_zones,
    coverage.city_coverage_gaps,
    distribution.product_price_distribution,
    distribution.price_outliers,
    distribution.clipped_price_stat,
    labels.prices_with_names,
    levels.city_price_level,
    levels.city_basket_cost,
    levels.adjusted_city_price_levels,
    packs.product_unit_prices,
    spreads.city_cheapest_dearest,
    spreads.product_cheapest_dearest_cities,
    audits.input_column_profile,
    audits.input_key_audit,
    reconciliation.price_delivery_reconcile,
    repeats.repeated_price_keys,
    timeliness.feed_timeliness,
    recipes.recipe_price_report,
    recipes.recipe_city_demography,
    recipes.recipe_city_price_spread,
    recipes.recipe_all,
    stages.watched_price_stats,
    stages.named_price_stats,
    stages.cheap_city_ids,
    stages.cheap_city_codes,
    stages.users_by_age,
    stages.place_demography,
    stages.mapped_gender_counts,
    stages.mapped_men,
    stages.mapped_gender_shares,
    stages.ranked_city_report,
    stages.city_report_extremes,
    stages.extreme_report_rows,
    stages.named_city_prices,
    stages.city_price_ranges,
    stages.extreme_price_rows,
    stages.registered_city_spreads,
    distinct.approx_distinct_users,
    distinct.approx_weekly_assortment,
    products.approx_product_price_quantiles,
    products.approx_frequent_products,
    exports.product_text_roundtrip,
    exports.city_price_lists_export,
    exports.weekly_price_snapshots,
    loads.price_load_validated,
    loads.demography_load_validated,
    loads.demography_dedup,
    loads.product_catalogue_cleanup,
    merges.price_upsert,
    merges.demography_upsert,
    refreshes.price_stat_incremental,
    refreshes.user_city_history,
    editions.reports_refresh_changes,
    reports.city_report_roundtrip,
    workflow.materialized_price_report,
    ages.user_age_model,
    forecast.weekly_price_forecast,
    missing_prices.missing_price_model,
    segments.city_segments,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _QUERIES}
