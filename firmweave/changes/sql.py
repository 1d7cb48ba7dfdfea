"""DuckDB reference queries for the CDC jobs."""

from __future__ import annotations

from datetime import date

from firmweave.feeds import DELIVERY, FEEDS, REGISTRY, Feed
from firmweave.functions.sql import query, union_all, utc
from firmweave.plans.sql import (
    CLEAN,
    COVERAGE_COUNTS,
    MASTER,
    cleaned_sql,
    entities,
    master,
    natural_key,
)


def feed_after_changes(feed: Feed, predicate: str = "true") -> str:
    columns = ", ".join(feed.columns)
    return query(
        f"""SELECT {columns}, change_id FROM latest WHERE op != 'delete'
            UNION ALL SELECT {columns}, NULL FROM (SELECT *, {natural_key(feed)} AS k FROM {feed.raw_table})
            ANTI JOIN latest USING (k)""",
        latest=f"""SELECT DISTINCT ON (k) *, {natural_key(feed)} AS k FROM {feed.changes_table}
                   WHERE k IS NOT NULL AND {predicate} ORDER BY changed_at DESC, change_id DESC""",
    )


def master_after_changes(predicate: str = "true") -> str:
    return master(
        entities(
            **{
                feed.name: cleaned_sql(feed, f"({feed_after_changes(feed, predicate)})")
                for feed in FEEDS
            }
        )
    )


def coverage_at_month_end(month: date) -> str:
    predicate = f"{utc('changed_at')} < DATE '{month}' + INTERVAL 1 MONTH"
    return f"SELECT DATE '{month}' AS month_start, {COVERAGE_COUNTS} FROM ({master_after_changes(predicate)})"


def cleaned_changes(feed: Feed) -> str:
    return cleaned_sql(feed, f"(SELECT DISTINCT * FROM {feed.changes_table})")


MONTHS_WITH_CHANGES = " UNION ".join(
    f"SELECT date_trunc('month', {utc('changed_at')})::DATE FROM {feed.changes_table}"
    for feed in FEEDS
)
CURRENT_REGISTRY = feed_after_changes(REGISTRY)
CURRENT_MASTER = master_after_changes()
MASTER_DIFFERENCES = query(
    """SELECT id, (SELECT count(*) FROM earlier WHERE id = d.id) AS old_rows,
              (SELECT count(*) FROM later WHERE id = d.id) AS new_rows,
              CASE WHEN id NOT IN (SELECT id FROM earlier) THEN 'added'
                   WHEN id NOT IN (SELECT id FROM later) THEN 'removed' ELSE 'changed' END AS change_kind
       FROM (SELECT id FROM (FROM earlier EXCEPT FROM later)
             UNION SELECT id FROM (FROM later EXCEPT FROM earlier)) d""",
    earlier=MASTER,
    later=CURRENT_MASTER,
)
ID_REDIRECTS = query(
    """SELECT DISTINCT ON (old_id) id AS old_id, new_id, matched_on, ifnull(heirs, 0) AS heirs
       FROM retired LEFT JOIN successors USING (id) ORDER BY preference""",
    later=CURRENT_MASTER,
    retired=f"FROM ({MASTER}) ANTI JOIN later USING (id)",
    successors=union_all(
        f"""SELECT r.id, {priority} AS preference, '{key}' AS matched_on,
                   min(l.id) AS new_id, count(DISTINCT l.id) AS heirs
            FROM retired r JOIN later l USING ({key}) GROUP BY r.id"""
        for priority, key in enumerate(
            ("ifood_slug", "google_cid", "rfb_document_number")
        )
    ),
)
STATUS_EVENTS = {
    **CLEAN,
    "events": f"""
        SELECT cnpj, changed_at, change_id, op != 'delete' AS listed, if(listed, status, NULL) AS status
        FROM ({cleaned_changes(REGISTRY)}) WHERE cnpj IS NOT NULL
        UNION ALL SELECT cnpj, NULL, NULL, true, min(status) FROM registry WHERE cnpj IS NOT NULL GROUP BY cnpj""",
}
_CHANGE_TIME_WINDOW = (
    "WINDOW in_time AS (PARTITION BY cnpj ORDER BY changed_at NULLS FIRST)"
)
STATUS_HISTORY = query(
    f"""SELECT cnpj, row_number() OVER in_time AS version, listed, status, changed_at AS valid_from,
               lead(changed_at) OVER in_time AS valid_to
        FROM starts {_CHANGE_TIME_WINDOW}""",
    **STATUS_EVENTS,
    instants="SELECT DISTINCT ON (cnpj, changed_at) * FROM events ORDER BY change_id DESC",
    starts=f"""FROM instants {_CHANGE_TIME_WINDOW}
               QUALIFY lag((listed, status)) OVER in_time IS DISTINCT FROM (listed, status)""",
)
STATUS_AS_OF = query(
    f"""SELECT DISTINCT ON (d.change_id) d.change_id, slug, d.changed_at, d.cnpj, e.status,
               CASE WHEN e.cnpj IS NULL THEN 'none' WHEN e.change_id IS NULL THEN 'snapshot'
                    WHEN listed THEN 'change' ELSE 'deleted' END AS basis
        FROM ({cleaned_changes(DELIVERY)}) d
        LEFT JOIN events e ON e.cnpj = d.cnpj AND ifnull(e.changed_at, '-infinity') <= d.changed_at
        WHERE op != 'delete' ORDER BY e.changed_at DESC NULLS LAST, e.change_id DESC""",
    **STATUS_EVENTS,
)
LATENESS = union_all(
    query(
        f"""SELECT '{feed.name}' AS feed, {utc("received_at")}::DATE AS received_on,
                   count(DISTINCT change_id) AS changes, count(*) - changes AS repeats,
                   count(DISTINCT change_id) FILTER (delay > 3600) AS over_one_hour,
                   floor(max(delay))::BIGINT AS max_delay_s,
                   count(DISTINCT change_id) FILTER (overtaken) AS out_of_order
            FROM (SELECT *, EXISTS (FROM keyed o WHERE o.k = c.k AND o.received_at < c.received_at
                                                   AND o.changed_at > c.changed_at) AS overtaken FROM keyed c)
            GROUP BY received_on""",
        keyed=f"""SELECT *, {natural_key(feed)} AS k, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay
                  FROM {feed.changes_table}""",
    )
    for feed in FEEDS
)
