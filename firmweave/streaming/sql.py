"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from __future__ import annotations

from firmweave.changes.sql import (
    CURRENT_MASTER,
    STATUS_EVENTS,
    feed_after_changes,
    cleaned_changes,
)
from firmweave.feeds import DELIVERY, FEEDS, PLACES
from firmweave.functions.sql import query, union_all
from firmweave.plans.sql import CLEAN, COVERAGE_COUNTS, address_join_condition

_UPSERTS = {
    "storefronts": f"FROM ({cleaned_changes(DELIVERY)}) WHERE op != 'delete'",
    "listings": f"FROM ({cleaned_changes(PLACES)}) WHERE op != 'delete'",
}

CLEANED_LISTING_CHANGES = query(
    "SELECT * EXCLUDE (op, received_at, sistema_origem) FROM listings", **_UPSERTS
)
CURRENT_STOREFRONTS = feed_after_changes(DELIVERY)
STOREFRONT_LINKS = query(
    f"""SELECT change_id, slug, d.cnpj, count(r.cnpj) > 0 AS has_rfb, ifnull(min(near.cid), min(fallback.cid)) AS cid,
               CASE WHEN count(near.cid) > 0 THEN 'coordinates' WHEN count(fallback.cid) > 0 THEN 'address'
                    ELSE 'none' END AS match_rule
        FROM storefronts d LEFT JOIN registry r ON r.cnpj = d.cnpj LEFT JOIN places near ON near.lat_lon = d.lat_lon
        LEFT JOIN places fallback ON {address_join_condition("fallback", "r")} GROUP BY ALL""",
    **CLEAN,
    **_UPSERTS,
)
COORDINATE_MATCHES = query(
    """SELECT d.change_id AS delivery_change_id, p.change_id AS places_change_id, slug, cid, lat_lon,
              greatest(d.changed_at, p.changed_at) AS matched_at
       FROM storefronts d JOIN listings p USING (lat_lon)
       WHERE abs(epoch_us(d.changed_at) - epoch_us(p.changed_at)) <= 168 * 3600e6""",
    **_UPSERTS,
)
HOURLY_VOLUME = union_all(
    f"""SELECT '{feed.name}' AS feed, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
               count(*) FILTER (NOT late AND op != 'delete') AS upserts,
               count(*) FILTER (NOT late AND op = 'delete') AS deletes, count(*) FILTER (late) AS late_changes
        FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) > 48 * 3600e6 AS late
              FROM {feed.changes_table})
        GROUP BY hour_start"""
    for feed in FEEDS
)
CLOSURE_ALERTS = query(
    """SELECT change_id, cnpj, changed_at, NOT listed AS deleted, status,
              (SELECT count(DISTINCT slug) FROM delivery d WHERE d.cnpj = s.cnpj) AS storefronts
       FROM states s
       QUALIFY NOT active AND lag(active) OVER (PARTITION BY cnpj ORDER BY changed_at NULLS FIRST, change_id)""",
    **STATUS_EVENTS,
    states="""SELECT *, if(change_id IS NULL, EXISTS (FROM registry r WHERE r.cnpj = e.cnpj AND r.status = 'ATIVA'),
                           status IS NOT DISTINCT FROM 'ATIVA') AS active
              FROM events e""",
)
CURRENT_COVERAGE = f"SELECT {COVERAGE_COUNTS} FROM ({CURRENT_MASTER})"
