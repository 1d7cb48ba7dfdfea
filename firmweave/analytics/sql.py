"""DuckDB reference queries for the reports, and exact baselines for the approximate aggregations."""

from __future__ import annotations

from firmweave.functions import sql
from firmweave.functions.sql import normalize_text, query, union_all
from firmweave.matching.sql import EXACT_RULES, GEOCODED_CTES
from firmweave.plans.sql import CLEAN, COVERAGE_COUNTS, MASTER

COVERAGE_BY_AREA = f"""
    SELECT CASE grouping(state, city, district) WHEN 0 THEN 'district' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
                ELSE 'all' END AS area_level,
           state, city, district, {COVERAGE_COUNTS}
    FROM (SELECT *, {normalize_text("address_state")} AS state, {normalize_text("address_city")} AS city,
                 {normalize_text("address_district")} AS district FROM ({MASTER}))
    GROUP BY ROLLUP (state, city, district)"""
STOREFRONT_COMPLIANCE = query(
    """SELECT slug, cnpj,
              ARRAY(SELECT DISTINCT status FROM registry r WHERE r.cnpj = s.cnpj AND status IS NOT NULL ORDER BY 1)
                  AS statuses,
              CASE WHEN cnpj IS NULL THEN 'no_tax_id'
                   WHEN cnpj IN (SELECT cnpj FROM registry WHERE status = 'ATIVA') THEN 'active'
                   WHEN cnpj IN (SELECT cnpj FROM registry) THEN 'inactive' ELSE 'unregistered' END AS verdict,
              nullif(count(cnpj) OVER (PARTITION BY cnpj), 0) AS storefronts_on_id
       FROM (SELECT DISTINCT slug, cnpj FROM delivery WHERE slug IS NOT NULL) s""",
    **CLEAN,
)
ENRICHED_BUSINESSES = query(
    f"""SELECT id AS company_id, list_sort(list_distinct(list(p.phone) || list(d.phone))) AS phones,
               CASE WHEN bool_or({sql.upper_trim("p.is_operational")} = 'TRUE') THEN true
                    WHEN bool_or({sql.upper_trim("p.is_operational")} = 'FALSE') THEN false END AS is_operational,
               min(data_abertura)::DATE AS opened_on
        FROM master LEFT JOIN places p ON cid = google_cid LEFT JOIN delivery d ON slug = ifood_slug
        LEFT JOIN registry r ON r.cnpj = rfb_document_number GROUP BY id""",
    **CLEAN,
    master=MASTER,
)
COMPANY_GROUPS = query(
    """SELECT company_root, legal_name, count(DISTINCT rfb_document_number) AS registrations,
              count(DISTINCT rfb_document_number) FILTER (rfb_situation = 'ATIVA') AS active_registrations,
              count(DISTINCT ifood_slug) AS storefronts, count(DISTINCT google_cid) AS listings
       FROM branches LEFT JOIN elected USING (company_root) GROUP BY ALL""",
    branches=f"SELECT *, rfb_document_number[:10] AS company_root FROM ({MASTER}) WHERE has_rfb",
    elected="""SELECT DISTINCT ON (company_root) company_root, rfb_social_name AS legal_name
               FROM branches WHERE rfb_social_name IS NOT NULL GROUP BY ALL
               ORDER BY count(DISTINCT rfb_document_number) DESC, legal_name""",
)
DELIVERY_PROSPECTS = f"""
    SELECT google_cid, {normalize_text("address_state")} AS state, {normalize_text("address_city")} AS city,
           google_place_type AS place_type,
           row_number() OVER (PARTITION BY state, city, place_type
                              ORDER BY google_rating DESC, google_rating_count DESC, google_cid) AS prospect_rank,
           name, rfb_document_number, google_rating, google_rating_count
    FROM ({MASTER})
    WHERE source = 'google' AND rfb_situation = 'ATIVA' AND google_rating IS NOT NULL AND google_rating_count >= 10
    QUALIFY prospect_rank <= 10"""
CATEGORY_ACTIVITY_MAP = query(
    """SELECT *, registrations / sum(registrations) OVER codes AS share,
              row_number() OVER (codes ORDER BY registrations DESC, rfb_cnae) = 1 AS is_top
       FROM counts WHERE category IS NOT NULL AND rfb_cnae IS NOT NULL AND registrations > 0
       WINDOW codes AS (PARTITION BY feed, category)""",
    master=MASTER,
    counts=union_all(
        f"""SELECT '{feed}' AS feed, {category} AS category, rfb_cnae,
                   count(DISTINCT rfb_document_number) AS registrations
            FROM master GROUP BY ALL"""
        for feed, category in (
            ("delivery", "ifood_category"),
            ("places", "google_place_type"),
        )
    ),
)
OPENING_COHORTS = query(
    """SELECT state, year(data_abertura) AS opening_year, count(DISTINCT cnpj) AS registrations,
              count(DISTINCT cnpj) FILTER (status = 'ATIVA') AS active,
              count(DISTINCT cnpj) FILTER (ifood_slug IS NOT NULL) AS on_delivery,
              count(DISTINCT cnpj) FILTER (google_cid IS NOT NULL) AS on_map
       FROM registry LEFT JOIN master ON rfb_document_number = cnpj WHERE cnpj IS NOT NULL GROUP BY ALL""",
    **CLEAN,
    master=MASTER,
)
_MEDIANS = "count(*) AS n, " + ", ".join(
    f"(quantile_disc({axis}, 0.5) - quantile_disc(-{axis}, 0.5)) / 2 AS {axis}"
    for axis in ("latitude", "longitude")
)
GEOCODED_REGISTRY = query(
    f"""SELECT DISTINCT cnpj, cep, street_name, street_number,
               CASE WHEN a.n > 0 THEN 'address' WHEN z.n > 0 THEN 'postal_code' ELSE 'none' END AS match_level,
               coalesce(a.n, z.n, 0) AS points,
               ifnull(a.latitude, z.latitude) AS latitude, ifnull(a.longitude, z.longitude) AS longitude
        FROM registry
        LEFT JOIN (SELECT cep, street_name, street_number, {_MEDIANS} FROM known GROUP BY ALL) a
             USING (cep, street_name, street_number)
        LEFT JOIN (SELECT cep, {_MEDIANS} FROM known GROUP BY ALL) z USING (cep)
        WHERE cnpj IS NOT NULL""",
    **CLEAN,
    known=f"""SELECT DISTINCT zipcode AS cep, street_name, street_number, latitude, longitude
              FROM (FROM places UNION ALL BY NAME FROM delivery)
              WHERE {sql.IS_VALID_COORDINATE} AND NOT (latitude = 0 AND longitude = 0)""",
)
COMPETITOR_DENSITY = query(
    """SELECT cid, count(DISTINCT rival) AS competitors, min(metres) AS nearest_m
       FROM (SELECT DISTINCT cid FROM places WHERE cid IS NOT NULL) LEFT JOIN pairs USING (cid) GROUP BY cid""",
    **GEOCODED_CTES,
    pairs=f"""SELECT a.cid, b.cid AS rival, {sql.distance("a", "b")} AS metres FROM listings a
              JOIN listings b ON a.place_type = b.place_type AND a.cid != b.cid AND {sql.within_distance("a", "b", 500)}""",
)

EXACT_DISTINCT_COVERAGE = f"""
    SELECT if(grouping(address_state) = 1, 'all', 'state') AS area_level, address_state, count(*) AS row_count,
           count(DISTINCT id) AS companies, count(DISTINCT ifood_slug) AS storefronts,
           count(DISTINCT google_cid) AS listings, count(DISTINCT rfb_document_number) AS tax_ids
    FROM ({MASTER}) GROUP BY ROLLUP (address_state)"""
EXACT_KEY_OVERLAP = query(
    union_all(
        f"""SELECT '{rule}' AS match_rule,
                   count(l) AS left_keys, count(r) AS right_keys, count(l + r) AS shared_keys
            FROM (SELECT DISTINCT {", ".join(columns)}, 1 AS l FROM {left})
            NATURAL FULL JOIN (SELECT DISTINCT {", ".join(columns)}, 1 AS r FROM {right})
            WHERE {" || ".join(columns)} IS NOT NULL"""
        for rule, left, right, columns in EXACT_RULES
    ),
    **CLEAN,
)
_ADDRESS = "street_name || '|' || street_number"
EXACT_KEY_COUNTS = query(
    union_all(
        f"""SELECT '{feed}' AS feed, '{kind}' AS key_kind, {key_expr} AS key_value, count(*) AS true_rows,
                   (SELECT count(*) FROM {feed}) AS feed_rows
            FROM {feed} WHERE key_value IS NOT NULL GROUP BY key_value"""
        for feed, postal_code in (
            ("places", "zipcode"),
            ("delivery", "zipcode"),
            ("registry", "cep"),
        )
        for kind, key_expr in dict(
            tax_id="cnpj", postal_code=postal_code, address=_ADDRESS
        ).items()
        if (feed, kind) != ("places", "tax_id")
    ),
    **CLEAN,
)
