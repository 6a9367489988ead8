"""Top-k recommendations of active listings for each user.

A user's next interaction is modelled as two choices: a category, based on the user's category affinity, and then
a listing in it, based on current popularity. A listing's score is the product of the two probabilities.

The ranking within a category is the same for all users. The exact top k can therefore be found among each
category's first k listings, plus one more for each listing excluded for that user, so no user is scored against
the full catalogue.

Popularity is stored in log2 space, so time decay does not underflow however old a signal is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from marketlake.operators.joins import lookup_join
from marketlake.operators.ordering import expand_ranges, with_global_row_number
from marketlake.operators.sizing import repartition_by_input_size
from marketlake.session import union_all
from marketlake.storage.scratch import materialize

# Implicit feedback weight per event type. Only the highest weight counts for each user-listing pair.
EVENT_WEIGHTS = {"view": 1, "favorite": 3, "message": 4, "bid": 6}

# Sum as decimals: a sum of doubles depends on row order, and a retried task must produce the same ranking.
_DETERMINISTIC_SUM_SQL = "double(sum(CAST({} AS decimal(38,26))))"


def recommend(
    events_df: DataFrame,
    listings_df: DataFrame,
    places: int = 10,
    half_life: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the top `places` active listings, ranked from 1, for each user with interaction history.

    Excludes listings the user has interacted with or is selling. Popularity decays with the given `half_life`.
    """
    catalogue_df = listings_df.selectExpr(
        "listing_id",
        "seller_id",
        "status",
        "created_at",
        "coalesce(lower(trim(category)), '') AS shelf",
    )
    catalogue_df = materialize(catalogue_df, "catalogue")
    active_df = catalogue_df.filter("status = 'active'")
    interests_df = materialize(
        _compute_interest_scores(events_df, catalogue_df), "interests"
    )
    ranked_df = _rank_by_popularity(interests_df, active_df, half_life)
    categories_df = _log_sum_exp_by_key(
        ranked_df,
        "shelf",
        F.min("position").alias("front"),
        F.max("position").alias("back"),
    )
    categories_df = categories_df.withColumnRenamed(
        "log_attention", "log_shelf_attention"
    )

    seen_df = union_all(
        [
            interests_df,
            active_df.selectExpr(
                "seller_id AS user_id", "listing_id", "shelf", "status"
            ),
        ]
    )
    affinity_df = (
        seen_df.groupBy("user_id", "shelf")
        .agg(
            F.sum("interest").alias("interest"),
            expr("count_if(status = 'active') AS to_skip"),
        )
        .filter("interest > 0")
        .withColumn(
            "taste",
            col("interest") / F.sum("interest").over(Window.partitionBy("user_id")),
        )
    )
    candidate_positions_df = expand_ranges(
        lookup_join(affinity_df, categories_df, ["shelf"], "inner"),
        "front",
        f"least(front + to_skip + {places - 1}, back)",
    )
    candidates_df = lookup_join(
        candidate_positions_df, ranked_df.drop("shelf"), ["position"], "inner"
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("log_score"), "position")
    join_keys = ["user_id", "listing_id"]
    excluded_df = seen_df.filter("status = 'active'").selectExpr(
        *join_keys, "true AS is_known"
    )
    # Each task sorts its candidates twice: to exclude seen listings and to select each user's top k. Use a left
    # join and a filter, because Spark would push an anti join below the repartition.
    return (
        repartition_by_input_size(candidates_df, *join_keys)
        .join(excluded_df, join_keys, "left")
        .filter("is_known IS NULL")
        .withColumn(
            "log_score", expr("log2(taste) + (log_attention - log_shelf_attention)")
        )
        .withColumn("score", expr("pow(2, log_score)"))
        .select(
            "user_id",
            row_number().over(rank_window).alias("rank"),
            "listing_id",
            "score",
        )
        .filter(col("rank") <= places)
    )


def _compute_interest_scores(
    events_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Return the max event weight (`interest`) and latest event time (`shown_at`) per user and catalogue listing."""
    when_clauses = " ".join(
        f"WHEN '{event_type}' THEN {weight}"
        for event_type, weight in EVENT_WEIGHTS.items()
    )
    interactions_df = (
        events_df.selectExpr(
            "user_id",
            "listing_id",
            "occurred_at",
            f"CASE event_type {when_clauses} END AS interest",
        )
        .dropna()
        .groupBy("user_id", "listing_id")
        .agg(
            F.max("interest").alias("interest"), F.max("occurred_at").alias("shown_at")
        )
    )
    return lookup_join(
        interactions_df,
        catalogue_df.select("listing_id", "shelf", "status"),
        ["listing_id"],
        "inner",
    )


def _rank_by_popularity(
    interests_df: DataFrame, active_df: DataFrame, half_life: timedelta
) -> DataFrame:
    """Number active listings by category, then descending popularity (`log_attention`). Creation counts as one view."""
    creation_events_df = active_df.selectExpr(
        "listing_id", "shelf", "1 AS interest", "created_at AS shown_at"
    )
    log_weight_sql = f"log2(interest) + unix_seconds(shown_at) / {half_life.total_seconds()}D AS log_attention"
    signals_df = union_all(
        [interests_df.filter("status = 'active'"), creation_events_df]
    ).selectExpr("listing_id", "shelf", log_weight_sql)
    popularity_df = materialize(
        _log_sum_exp_by_key(signals_df, "listing_id", F.max("shelf").alias("shelf")),
        "attention",
    )
    return with_global_row_number(
        popularity_df, ["shelf", desc("log_attention"), "listing_id"]
    )


def _log_sum_exp_by_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute the base-2 log-sum-exp of `log_attention` per key, subtracting the key's maximum to avoid underflow."""
    max_df = df.groupBy(key).agg(F.max("log_attention").alias("peak"))
    log_sum_sql = f"max(peak) + log2({_DETERMINISTIC_SUM_SQL.format('pow(2, log_attention - peak)')}) AS log_attention"
    return (
        lookup_join(df, max_df, [key]).groupBy(key).agg(expr(log_sum_sql), *extra_aggs)
    )
