"""Pagination completeness checks for landed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from marketlake.operators.chains import reachable_nodes
from marketlake.operators.joins import filter_by_keys
from marketlake.operators.latest import latest_by
from marketlake.session import union_all
from marketlake.sources.pages import parse_page_envelopes
from marketlake.storage.scratch import cached, materialize


def audit_polls(pages: DataFrame) -> DataFrame:
    """Traverse each poll's cursor chain from its first page and report its completeness.

    A poll is `complete` when traversal reaches a page with no next cursor. The chain breaks at a missing page
    or a cycle; `resume_cursor` is the cursor to retry. `pages_stranded` counts parseable pages that are
    unreachable. If a request has multiple parseable responses, the one with the lowest page id is used.
    """
    responses = materialize(_get_latest_responses(pages), "poll-pages")
    successors = responses.selectExpr(
        "poll_id", "request_cursor AS next_cursor", "page_id AS successor"
    )
    edges = responses.join(
        successors, ["poll_id", "next_cursor"], "left"
    ).withColumnRenamed("page_id", "node")
    max_chain_length = (
        responses.groupBy("poll_id").count().agg(F.max("count")).first()[0] or 0
    )
    first_pages = responses.filter("request_cursor IS NULL").selectExpr(
        "page_id AS node"
    )
    visited = reachable_nodes(
        edges.select("node", "successor"), first_pages, max_chain_length
    )

    # Two visited pages share a next cursor if and only if the chain enters a cycle at that cursor.
    traversal_stats = (
        edges.join(visited, "node", "left_semi")
        .groupBy("poll_id", "next_cursor")
        .agg(
            expr("count(*) AS walked"),
            expr("sum(items) AS items"),
            expr("next_cursor IS NULL AS at_end"),
            expr("if(count(successor) <> 1, next_cursor, NULL) AS broke_at"),
        )
    )
    landed_pages = pages.select("poll_id", "feed", "load_id", "page_id")
    return (
        union_all(
            [
                landed_pages,
                responses.selectExpr("poll_id", "1 AS counted"),
                traversal_stats,
            ]
        )
        .groupBy("poll_id")
        .agg(
            expr("max(feed) AS feed"),
            expr("max(load_id) AS load_id"),
            expr("count(page_id) AS pages_landed"),
            expr("coalesce(sum(walked), 0) AS pages_walked"),
            expr("coalesce(sum(items), 0) AS items_walked"),
            expr("count(counted) - coalesce(sum(walked), 0) AS pages_stranded"),
            expr("coalesce(bool_or(at_end), false) AS complete"),
            expr("max(broke_at) AS resume_cursor"),
        )
    )


def all_polls_complete(pages: DataFrame) -> bool:
    """Return whether `audit_polls` would report every poll as complete.

    A chain can only break or cycle at a cursor with more references than responses. A single aggregation finds
    those cursors, and only their polls are traversed.
    """
    links_sql = "stack(2, request_cursor, -1, next_cursor, int(next_cursor IS NOT NULL)) AS (cursor, asked)"
    initial_requests = pages.select("poll_id").distinct().withColumn("asked", lit(1))
    by_cursor = union_all(
        [
            _get_latest_responses(pages).selectExpr("poll_id", links_sql),
            initial_requests,
        ]
    ).groupBy("poll_id", "cursor")
    with cached(
        by_cursor.agg(F.sum("asked").alias("open")).filter("open > 0").select("poll_id")
    ) as suspect_polls:
        return (
            suspect_polls.isEmpty()
            or audit_polls(filter_by_keys(pages, suspect_polls))
            .filter("NOT complete")
            .isEmpty()
        )


def _get_latest_responses(pages: DataFrame) -> DataFrame:
    responses = parse_page_envelopes(pages).filter("items IS NOT NULL")
    responses = responses.select(
        "poll_id",
        "page_id",
        "request_cursor",
        "next_cursor",
        size("items").alias("items"),
    )
    return latest_by(responses, ["poll_id", "request_cursor"], ["-page_id"])
