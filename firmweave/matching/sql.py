"""Expected results of the record linkage jobs, expressed in DuckDB SQL."""

from __future__ import annotations

from firmweave.feeds import REGISTRY
from firmweave.functions import sql
from firmweave.functions.sql import normalize_text, query, union_all
from firmweave.plans.sql import (
    CANDIDATES,
    CLEAN,
    claims,
    entities,
    master,
    natural_key,
    address_join_condition,
    storefront_links,
)

# Rule name, feeds and join keys. Deliberately duplicated here to catch errors in the production rule list.
EXACT_RULES = (
    ("tax_id", "delivery", "registry", ("cnpj",)),
    ("coordinates", "delivery", "places", ("lat_lon",)),
    ("address", "delivery", "places", ("street_name", "street_number")),
    (
        "address_district",
        "places",
        "registry",
        ("street_name", "street_number", "district"),
    ),
)

STANDARDIZED_MATCH_KEYS = query(
    rf"""SELECT feed, source_key, name_key, nullif(ltrim(regexp_extract(street_number, '\d+'), '0'), '') AS number_key,
                regexp_replace(regexp_replace({normalize_text("street_name")}, '^R( |$)', 'RUA\1'), '^AV( |$)', 'AVENIDA\1')
                    AS street_key,
                {normalize_text("district")} AS district_key, {normalize_text("city")} AS city_key, {normalize_text("state")} AS state_key
         FROM records""",
    records=f"""
        SELECT 'places' AS feed, cid AS source_key, {normalize_text("name")} AS name_key,
               street_name, street_number, district, city, state FROM raw_places
        UNION ALL SELECT 'delivery', slug, {normalize_text("name")},
                         street_name, street_number, district, city, state FROM raw_delivery
        UNION ALL SELECT 'registry', {natural_key(REGISTRY)}, ifnull({normalize_text("nome_fantasia")}, {normalize_text("razao_social")}),
                         logradouro, numero, bairro, municipio, uf FROM raw_registry""",
)
STOREFRONT_REGISTRATIONS = query(
    """SELECT slug, d.name AS ifood_name, d.cnpj, r.cnpj IS NOT NULL AS has_rfb, real_name AS rfb_social_name,
              r.name AS rfb_trading_name, r.street_name AS rfb_street_name, r.street_number AS rfb_street_number,
              cnae_principal AS rfb_cnae, status AS rfb_situation
       FROM delivery d LEFT JOIN registry r ON r.cnpj = d.cnpj""",
    **CLEAN,
)
FALLBACK_MATCHES = query(
    f"""SELECT slug, near.cid AS coordinate_cid, fallback.cid AS address_cid,
               ifnull(near.cid, fallback.cid) AS google_cid,
               CASE WHEN near.cid IS NULL THEN if(fallback.cid IS NULL, 'none', 'address')
                    WHEN fallback.cid IS NULL THEN 'coordinates'
                    ELSE if(near.cid = fallback.cid, 'both', 'conflict') END AS match_rule,
               count(*) AS row_count
        FROM {storefront_links()} GROUP BY ALL""",
    **CLEAN,
)
LISTING_CLAIMS = query(claims(), **CLEAN)
RANKED_CANDIDATES = f"""
    SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY cnpj NULLS LAST) AS candidate_rank, cnpj,
           count(cnpj) OVER (PARTITION BY cid) AS candidates
    FROM (SELECT DISTINCT places_cid AS cid, registry_cnpj AS cnpj FROM ({CANDIDATES}))
    QUALIFY candidate_rank <= greatest(candidates, 1)"""
FANOUT_FORECAST = query(
    union_all(
        f"""SELECT '{rule}' AS match_rule, count(*) AS shared_keys,
                   count(*) FILTER (least(l, r) > 1) AS many_to_many_keys,
                   ifnull(sum(l), 0)::BIGINT AS left_matched, ifnull(sum(r), 0)::BIGINT AS right_matched,
                   ifnull(sum(l * r), 0)::BIGINT AS pairs, ifnull(max(l * r), 0) AS max_key_pairs
            FROM (SELECT {", ".join(join_keys)}, count(*) AS l FROM {left} GROUP BY ALL)
            NATURAL JOIN (SELECT {", ".join(join_keys)}, count(*) AS r FROM {right} GROUP BY ALL)"""
        for rule, left, right, join_keys in EXACT_RULES
    ),
    **CLEAN,
)
SINGLE_LINKS = query(
    """SELECT slug, cnpj, min(cid) AS cid, ifnull(rule, 'none') AS match_rule, count(DISTINCT cid) AS candidates
       FROM storefronts LEFT JOIN (FROM near UNION ALL FROM fallback ANTI JOIN near USING (slug)) USING (slug)
       GROUP BY ALL""",
    **CLEAN,
    storefronts="""SELECT slug, min(r.cnpj) AS cnpj FROM delivery d LEFT JOIN registry r ON r.cnpj = d.cnpj
                   WHERE slug IS NOT NULL GROUP BY slug""",
    near="SELECT slug, cid, 'coordinates' AS rule FROM delivery JOIN places USING (lat_lon) WHERE cid IS NOT NULL",
    fallback=f"""SELECT slug, cid, 'address' AS rule
                 FROM storefronts JOIN registry r USING (cnpj) JOIN places p ON {address_join_condition("p", "r")}
                 WHERE cid IS NOT NULL""",
)
NATIONWIDE_MASTER = f"""
    SELECT id, source, ifood_slug, google_cid, rfb_document_number, has_rfb
    FROM ({master(entities(nationwide=True, **CLEAN))})"""


def _geocoded_rows_sql(table: str, key: str) -> str:
    return f"""SELECT *, {sql.trigrams("folded")} AS grams
               FROM (SELECT *, {normalize_text("name")} AS folded FROM {table} WHERE {key} IS NOT NULL AND {sql.IS_VALID_COORDINATE})"""


GEOCODED_CTES = {
    **CLEAN,
    "listings": _geocoded_rows_sql("places", "cid"),
    "storefronts": _geocoded_rows_sql("delivery", "slug"),
}
_SIMILARITY = sql.jaccard("a.grams", "b.grams")

NEAREST_LISTINGS = query(
    """SELECT slug, first(cid ORDER BY metres, cid) AS cid, min(metres) AS distance_m, count(DISTINCT cid) AS candidates
       FROM (SELECT DISTINCT slug FROM delivery WHERE slug IS NOT NULL) LEFT JOIN pairs USING (slug) GROUP BY slug""",
    **GEOCODED_CTES,
    pairs=f"""SELECT slug, cid, {sql.distance("a", "b")} AS metres
              FROM storefronts a JOIN listings b ON {sql.within_distance("a", "b", 50)}""",
)
MOST_SIMILAR_REGISTRATIONS = query(
    """SELECT cid, first(cnpj ORDER BY score DESC, cnpj) AS cnpj, max(score) AS similarity
       FROM (SELECT DISTINCT cid FROM places WHERE cid IS NOT NULL) LEFT JOIN pairs USING (cid) GROUP BY cid""",
    **CLEAN,
    a=f"SELECT cid, zipcode, {sql.trigrams('folded')} AS grams FROM (SELECT *, {normalize_text('name')} AS folded FROM places)",
    b=f"""SELECT cnpj, cep, {sql.trigrams("folded")} AS grams
          FROM (SELECT *, unnest([{normalize_text("name")}, {normalize_text("real_name")}]) AS folded FROM registry)
          WHERE cnpj IS NOT NULL""",
    pairs=f"SELECT cid, cnpj, {_SIMILARITY} AS score FROM a JOIN b ON cep = zipcode WHERE score >= 0.5",
)


def _phone_key_counts_sql(table: str, key: str) -> str:
    return rf"""
        SELECT *, count(*) OVER (PARTITION BY phone_key) AS {key}s
        FROM (SELECT DISTINCT {key}, if(length(d) IN (12, 13) AND d LIKE '55%', d[3:], d) AS phone_key
              FROM (SELECT {key}, regexp_replace(phone, '\D', '', 'g') AS d FROM {table} WHERE {key} IS NOT NULL))
        WHERE length(phone_key) IN (10, 11) AND replace(phone_key, phone_key[1], '') != ''"""


PHONE_LINKS = f"""
    SELECT slug, cid, phone_key, slugs * cids = 1 AS one_to_one
    FROM ({_phone_key_counts_sql("raw_delivery", "slug")}) JOIN ({_phone_key_counts_sql("raw_places", "cid")}) USING (phone_key)
    WHERE greatest(slugs, cids) <= 5"""
DUPLICATE_LISTINGS = query(
    """SELECT cid_a, cid_b, max(score) AS similarity, min(metres) AS distance_m
       FROM pairs WHERE cid_a < cid_b AND score >= 0.5 GROUP BY ALL""",
    **GEOCODED_CTES,
    pairs=f"""SELECT a.cid AS cid_a, b.cid AS cid_b, {_SIMILARITY} AS score, {sql.distance("a", "b")} AS metres
              FROM listings a JOIN listings b ON {sql.within_distance("a", "b", 50)}""",
)
ONE_TO_ONE_CANDIDATES = query(
    f"""SELECT slug, cid, max({_SIMILARITY}) AS similarity
        FROM storefronts a JOIN listings b ON {sql.within_distance("a", "b", 50)} GROUP BY ALL HAVING similarity >= 0.25""",
    **GEOCODED_CTES,
)


def _city_name_trigrams_sql(table: str) -> str:
    normalized_columns = ", ".join(
        f"{normalize_text(column)} AS {column}" for column in ("state", "city", "name")
    )
    return f"SELECT *, {sql.trigrams('name')} AS grams FROM (SELECT DISTINCT {normalized_columns} FROM {table})"


ALL_SIMILAR_NAMES = query(
    f"""SELECT state, city, a.name AS place_name, b.name AS registry_name, {_SIMILARITY} AS similarity
        FROM a JOIN b USING (state, city) WHERE a.name != b.name AND similarity >= 0.7""",
    **CLEAN,
    a=_city_name_trigrams_sql("places"),
    b=_city_name_trigrams_sql("registry"),
)
