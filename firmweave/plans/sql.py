"""DuckDB SQL equivalents of the models and their steps, defined over the raw tables.

Run timestamp columns are omitted.
"""

from __future__ import annotations

from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed
from firmweave.functions import sql
from firmweave.functions.sql import query, upper_trim, trim, union_all


def natural_key(feed: Feed) -> str:
    return sql.format_tax_id(trim("cnpj")) if feed is REGISTRY else feed.key


def _raw_sql(feed: Feed) -> str:
    return f"(SELECT {', '.join(feed.columns)} FROM {feed.raw_table})"


def _normalize_text_sql(*columns: str) -> str:
    return ", ".join(f"{upper_trim(name)} AS {name}" for name in columns)


def typed_sql(feed: Feed, relation: str) -> str:
    casts = [f"{sql.number(name)} AS {name}" for name in feed.numbers]
    casts += [f"{sql.local_timestamp(name)} AS {name}" for name in feed.timestamps]
    key = (
        ""
        if feed is REGISTRY
        else f"{sql.coordinate_key('latitude', 'longitude')} AS lat_lon,"
    )
    return f"""
        SELECT *, {key} '{feed.origin}' AS sistema_origem
        FROM (SELECT * REPLACE ({", ".join(casts)}) FROM {relation})"""


_CLEANING_PROJECTIONS = {
    PLACES: rf"""
        * REPLACE (
            {_normalize_text_sql("name", "place_type", "district", "city", "state")},
            {sql.normalize_street("street_name")} AS street_name,
            regexp_replace(street_number, '\D', '', 'g') AS street_number,
            {sql.format_postal_code("zipcode")} AS zipcode),
        translate(street_number, '0123456789', '') AS complement""",
    DELIVERY: f"""
        * REPLACE (
            {_normalize_text_sql("name", "category", "street_number", "complement", "district", "city", "state")},
            {sql.normalize_street("street_name")} AS street_name,
            {sql.format_tax_id("cnpj")} AS cnpj,
            {sql.format_postal_code("zipcode")} AS zipcode)""",
    REGISTRY: f"""
        * EXCLUDE (razao_social, nome_fantasia, logradouro, numero, complemento, bairro, municipio, uf,
                   descricao_cnae, situacao_cadastral)
          REPLACE ({natural_key(REGISTRY)} AS cnpj, {sql.format_postal_code(trim("cep"))} AS cep),
        {upper_trim("razao_social")} AS real_name, {upper_trim("nome_fantasia")} AS name, {upper_trim("logradouro")} AS street_name,
        numero AS street_number, {upper_trim("complemento")} AS complement, {upper_trim("bairro")} AS district,
        {upper_trim("municipio")} AS city, {upper_trim("uf")} AS state, {upper_trim("descricao_cnae")} AS cnae_description,
        {upper_trim("situacao_cadastral")} AS status""",
}


def cleaned_sql(feed: Feed, relation: str) -> str:
    key = f"{sql.surrogate_key(natural_key(feed))} AS sk_{feed.origin}"
    return f"SELECT {key}, {_CLEANING_PROJECTIONS[feed]} FROM ({typed_sql(feed, relation)})"


TYPED_PLACES, TYPED_DELIVERY, TYPED_REGISTRY = (
    typed_sql(feed, _raw_sql(feed)) for feed in FEEDS
)
CLEAN_PLACES, CLEAN_DELIVERY, CLEAN_REGISTRY = (
    cleaned_sql(feed, _raw_sql(feed)) for feed in FEEDS
)
CLEAN = {"places": CLEAN_PLACES, "delivery": CLEAN_DELIVERY, "registry": CLEAN_REGISTRY}


def address_join_condition(
    left: str, right: str, district: bool = False, nationwide: bool = False
) -> str:
    normalize = sql.normalize_text if nationwide else str
    columns = [
        "street_name",
        *(["district"] if district else []),
        *(["city", "state"] if nationwide else []),
    ]
    conditions = [
        f"{normalize(f'{left}.{name}')} = {normalize(f'{right}.{name}')}"
        for name in columns
    ]
    return " AND ".join([f"{left}.street_number = {right}.street_number", *conditions])


def storefront_links(nationwide: bool = False) -> str:
    return f"""delivery d
        LEFT JOIN registry r ON r.cnpj = d.cnpj
        LEFT JOIN places near ON near.lat_lon = d.lat_lon
        LEFT JOIN places fallback ON {address_join_condition("fallback", "r", nationwide=nationwide)}"""


def claims(nationwide: bool = False) -> str:
    return f"""
        SELECT cid, bool_or(at_coordinates) AS by_coordinates, bool_or(at_address) AS by_address,
               bool_or(at_coordinates OR at_address) AS claimed
        FROM (SELECT cid,
                     EXISTS (FROM delivery d WHERE d.lat_lon = p.lat_lon) AS at_coordinates,
                     EXISTS (FROM delivery d WHERE {address_join_condition("d", "p", nationwide=nationwide)}) AS at_address
              FROM places p WHERE cid IS NOT NULL)
        GROUP BY cid"""


def listing_links(nationwide: bool = False) -> str:
    return f"""(FROM places WHERE cid IN (SELECT cid FROM ({claims(nationwide)}) WHERE NOT claimed)) p
        LEFT JOIN registry r ON {address_join_condition("p", "r", district=True, nationwide=nationwide)}"""


_REGISTRATION_COLUMNS = """r.sk_rfb, r.cnpj IS NOT NULL AS has_rfb, r.status AS rfb_situation,
    r.cnae_principal AS rfb_cnae, r.real_name AS rfb_social_name, r.name AS rfb_trading_name"""
_LOCALITY = ("street_name", "district", "city", "state")


def entities(
    nationwide: bool = False, links: tuple[str, str] | None = None, **ctes: str
) -> str:
    """Build the consolidation query from CTEs for the cleaned `places`, `delivery` and `registry` feeds."""
    storefront_joins, listing_joins = links or (
        storefront_links(nationwide),
        listing_links(nationwide),
    )
    return query(
        """SELECT *, 'ifood' AS sistema_origem FROM from_delivery
           UNION ALL BY NAME SELECT *, 'google' AS sistema_origem FROM from_places
           UNION ALL BY NAME SELECT *, 'rfb' AS sistema_origem FROM from_registry""",
        **ctes,
        from_delivery=f"""
            SELECT {_REGISTRATION_COLUMNS}, d.cnpj AS rfb_document_number,
                   d.sk_ifood, d.slug AS ifood_slug, d.category AS ifood_category, d.latitude, d.longitude,
                   coalesce(near.name, fallback.name, d.name, r.name) AS name,
                   {", ".join(f"coalesce(d.{c}, r.{c}, near.{c}, fallback.{c}) AS address_{c}" for c in _LOCALITY)},
                   ifnull(d.street_number, r.street_number) AS address_street_number,
                   coalesce(d.zipcode, r.cep, near.zipcode, fallback.state) AS address_zipcode,
                   ifnull(near.sk_google, fallback.sk_google) AS sk_google,
                   ifnull(near.cid, fallback.cid) AS google_cid, ifnull(near.rating, fallback.rating) AS google_rating,
                   ifnull(near.place_type, fallback.place_type) AS google_place_type,
                   ifnull(near.rating_count, fallback.rating) AS google_rating_count
            FROM {storefront_joins}""",
        from_places=f"""
            SELECT DISTINCT ON (google_cid) * FROM (
                SELECT {_REGISTRATION_COLUMNS}, r.cnpj AS rfb_document_number, r.street_number AS address_street_number,
                       p.sk_google, p.name, p.latitude, p.longitude,
                       {", ".join(f"p.{c} AS address_{c}" for c in (*_LOCALITY, "zipcode"))},
                       {", ".join(f"p.{c} AS google_{c}" for c in ("cid", "place_type", "rating", "rating_count"))}
                FROM {listing_joins})
            ORDER BY rfb_document_number, address_city, address_district, address_state, address_street_name,
                     address_street_number, address_zipcode, google_place_type, google_rating, google_rating_count,
                     latitude, longitude, name, rfb_cnae, rfb_situation, rfb_social_name, rfb_trading_name, sk_rfb""",
        from_registry=f"""
            SELECT {_REGISTRATION_COLUMNS}, r.cnpj AS rfb_document_number, ifnull(r.name, r.real_name) AS name,
                   {", ".join(f"r.{c} AS address_{c}" for c in (*_LOCALITY, "street_number"))}, r.cep AS address_zipcode
            FROM registry r
            ANTI JOIN delivery d ON d.cnpj = r.cnpj
            ANTI JOIN from_places p ON p.rfb_document_number = r.cnpj
            WHERE r.cnpj IS NOT NULL""",
    )


_SOURCE_KEYS = "ifood_slug, google_cid, rfb_document_number"


def master(entities_sql: str) -> str:
    return f"""
        SELECT {sql.surrogate_key(*_SOURCE_KEYS.split(", "))} AS id, * RENAME (sistema_origem AS source)
        FROM ({entities_sql})"""


def crosswalk(key: str, master_sql: str) -> str:
    return f"""
        SELECT id AS company_id, {key}, 'ifood_slug google_cid rfb_document_number' AS match_policy
        FROM ({master_sql}) WHERE {key} IS NOT NULL"""


def _coverage_count_sql(pattern: str) -> str:
    """Build a count of the rows whose source flags (listing, storefront, registration) match a LIKE pattern."""
    flags = " || ".join(f"if(sk_{feed.origin} IS NULL, '0', '1')" for feed in FEEDS)
    return f"count(*) FILTER ({flags} LIKE '{pattern}')"


_COVERAGE_PATTERNS = {
    "total_geral_empresas": "___",
    "total_ifood": "_1_",
    "total_rfb": "__1",
    "total_google": "1__",
    "intersecao_google_x_ifood": "11_",
    "intersecao_google_x_rfb": "1_1",
    "intersecao_ifood_x_rfb": "_11",
    "apenas_google": "100",
    "apenas_ifood": "010",
    "apenas_rfb": "001",
    "contem_nas_tres_fontes": "111",
}
COVERAGE_COUNTS = ", ".join(
    f"{_coverage_count_sql(pattern)} AS {name}"
    for name, pattern in _COVERAGE_PATTERNS.items()
)

ENTITIES = entities(**CLEAN)
PLACE_ENTITIES, DELIVERY_ENTITIES, REGISTRY_ENTITIES = (
    f"SELECT * EXCLUDE sistema_origem FROM ({ENTITIES}) WHERE sistema_origem = '{feed.origin}'"
    for feed in FEEDS
)
MASTER = master(ENTITIES)
PLACES_CROSSWALK = crosswalk("google_cid", MASTER)
DELIVERY_CROSSWALK = crosswalk("ifood_slug", MASTER)
REGISTRY_CROSSWALK = crosswalk("rfb_document_number", MASTER)
COVERAGE = f"SELECT {COVERAGE_COUNTS} FROM ({ENTITIES})"

MASTER_WITH_OVERRIDES = master(
    entities(
        links=(
            """numbered n JOIN delivery d USING (d_row) LEFT JOIN registry r USING (r_row)
               LEFT JOIN near_options near USING (d_row) LEFT JOIN fallback_options fallback USING (link_row)""",
            "unclaimed p LEFT JOIN registry_options r USING (p_row)",
        ),
        **{
            name: f"SELECT *, row_number() OVER () AS {name[0]}_row FROM ({feed_sql})"
            for name, feed_sql in CLEAN.items()
        },
        verdicts=f"""
            SELECT cid, other_feed AS feed, last(is_match ORDER BY reviewed_at, review_id) AS label,
                   if(other_feed = 'registry', {sql.format_tax_id(trim("other_key"))}, other_key) AS k
            FROM match_reviews WHERE is_match IS NOT NULL GROUP BY cid, other_feed, other_key""",
        on_slug="FROM verdicts WHERE feed = 'delivery' AND k IN (SELECT slug FROM delivery)",
        on_cnpj="FROM verdicts WHERE feed = 'registry' AND k IN (SELECT cnpj FROM registry)",
        numbered="""SELECT d_row, r_row, row_number() OVER () AS link_row, slug, r.cnpj, r.street_name, r.street_number
                    FROM delivery d LEFT JOIN registry r ON r.cnpj = d.cnpj""",
        near_options="""
            FROM (SELECT d_row, p_row, slug FROM delivery JOIN places USING (lat_lon) UNION
                  SELECT d_row, p_row, slug FROM delivery JOIN on_slug ON k = slug AND label JOIN places USING (cid)) o
            JOIN places p USING (p_row) ANTI JOIN on_slug v ON k = o.slug AND v.cid = p.cid AND NOT label""",
        fallback_options="""
            SELECT link_row, p.*
            FROM (SELECT link_row, p_row FROM numbered JOIN places USING (street_name, street_number) UNION
                  SELECT link_row, p_row FROM numbered JOIN on_cnpj ON k = cnpj AND label JOIN places USING (cid))
            JOIN numbered n USING (link_row) JOIN places p USING (p_row)
            ANTI JOIN on_slug s ON s.k = n.slug AND s.cid = p.cid AND NOT s.label
            ANTI JOIN on_cnpj c ON c.k = n.cnpj AND c.cid = p.cid AND NOT c.label""",
        unclaimed="""
            FROM places WHERE cid IS NOT NULL AND cid NOT IN (
                SELECT cid FROM on_slug WHERE label UNION
                SELECT cid FROM (SELECT cid, slug FROM places JOIN delivery USING (lat_lon) UNION
                                 SELECT cid, slug FROM places JOIN delivery USING (street_name, street_number) EXCEPT
                                 SELECT cid, k FROM on_slug WHERE NOT label) WHERE cid IS NOT NULL)""",
        registry_options="""
            SELECT p_row, r.* FROM unclaimed JOIN on_cnpj USING (cid) JOIN registry r ON r.cnpj = k WHERE label
            UNION ALL
            SELECT p_row, r.* FROM unclaimed p JOIN registry r USING (street_name, street_number, district)
            ANTI JOIN on_cnpj v ON v.cid = p.cid AND (label OR k = r.cnpj)""",
    )
)
MODEL_ROW_COUNTS = query(
    f"""FROM ({union_all([
        *(f"SELECT 'bronze', 'stg_{feed.origin}', 'view', count(*) FROM {feed.raw_table}" for feed in FEEDS),
        *(f"SELECT 'silver', 'int_{feed.origin}', 'table', count(*) FROM {feed.raw_table}" for feed in FEEDS),
        "SELECT 'silver', 'int_companies', 'table', count(*) FROM businesses",
        "SELECT 'gold', 'companies', 'table', count(*) FROM businesses",
        "SELECT 'gold', 'google_matches', 'table', count(google_cid) FROM businesses",
        "SELECT 'gold', 'ifood_matches', 'table', count(ifood_slug) FROM businesses",
        "SELECT 'gold', 'rfb_matches', 'table', count(rfb_document_number) FROM businesses",
        "SELECT 'gold', 'cobertura', 'table', 1",
    ])}) AS models (layer, model, kind, row_count)""",
    businesses=ENTITIES,
)

LISTING_MEASURES = f"SELECT cid, rating, rating_count, lat_lon FROM ({TYPED_PLACES})"
RAW_STOREFRONTS = f"FROM {_raw_sql(DELIVERY)}"
REGISTRY_STATUSES = f"SELECT cnpj, status FROM ({CLEAN_REGISTRY})"
LISTING_LINEAGE = "SELECT cid, 'google' AS sistema_origem FROM raw_places"
COORDINATE_KEYS = f"SELECT cid, latitude, longitude, lat_lon FROM ({TYPED_PLACES})"
NORMALIZED_STOREFRONTS = (
    f"SELECT slug, name, category, district, city, state FROM ({CLEAN_DELIVERY})"
)
EXPANDED_STREETS = f"""
    SELECT cid, street_name AS raw_street_name, {sql.normalize_street("street_name")} AS street_name FROM raw_places"""
SPLIT_HOUSE_NUMBERS = f"""
    SELECT cid, raw_number, street_number, complement
    FROM ({cleaned_sql(PLACES, "(SELECT *, street_number AS raw_number FROM raw_places)")})"""
FORMATTED_POSTAL_CODES = f"SELECT cid, zipcode AS raw_zipcode, {sql.format_postal_code('zipcode')} AS zipcode FROM raw_places"
FORMATTED_TAX_IDS = f"SELECT slug, cnpj AS raw_cnpj, {sql.format_tax_id('cnpj')} AS cnpj FROM raw_delivery"
CONFORMED_REGISTRY = f"""
    FROM {_raw_sql(REGISTRY)} AS conformed (cnpj, real_name, name, street_name, street_number, complement, district, city,
                                        state, cep, cnae_principal, cnae_description, status, data_abertura)"""
LISTING_SURROGATE_KEYS = f"SELECT cid, sk_google FROM ({CLEAN_PLACES})"
REGISTRATION_FLAGS = query(
    """SELECT slug AS delivery_slug, d.cnpj AS delivery_cnpj, r.cnpj IS NOT NULL AS has_rfb
       FROM delivery d LEFT JOIN registry r ON r.cnpj = d.cnpj""",
    **CLEAN,
)
COORDINATE_LINKS = query(
    """SELECT slug AS delivery_slug, d.lat_lon AS delivery_lat_lon, cid AS near_cid, p.name AS near_name
       FROM delivery d LEFT JOIN places p USING (lat_lon)""",
    **CLEAN,
)
REGISTERED_ADDRESS_LINKS = query(
    f"""SELECT slug AS delivery_slug, r.street_name AS registry_street_name,
               r.street_number AS registry_street_number, cid AS fallback_cid
        FROM delivery LEFT JOIN registry r USING (cnpj) LEFT JOIN places p ON {address_join_condition("p", "r")}""",
    **CLEAN,
)
SURVIVING_NAMES = query(
    f"""SELECT slug AS delivery_slug, ifnull(near.name, fallback.name) AS places_name, d.name AS delivery_name,
               r.name AS registry_name, coalesce(places_name, delivery_name, registry_name) AS name
        FROM {storefront_links()}""",
    **CLEAN,
)
_CLAIMS = query(claims(), **CLEAN)
CLAIMED_BY_COORDINATES = f"SELECT cid FROM ({_CLAIMS}) WHERE by_coordinates"
CLAIMED_BY_ADDRESS = f"SELECT cid FROM ({_CLAIMS}) WHERE by_address"
CLAIMED_LISTINGS = f"SELECT cid FROM ({_CLAIMS}) WHERE claimed"
UNCLAIMED_LISTINGS = query(
    f"""SELECT cid, name, street_name, street_number, district
        FROM places JOIN ({claims()}) USING (cid) WHERE NOT claimed""",
    **CLEAN,
)
CANDIDATES = query(
    f"SELECT cid AS places_cid, cnpj AS registry_cnpj FROM {listing_links()}", **CLEAN
)
NUMBERED_CANDIDATES = f"""
    SELECT *, row_number() OVER (PARTITION BY places_cid ORDER BY registry_cnpj NULLS LAST) AS position
    FROM ({CANDIDATES})"""
BEST_CANDIDATES = f"SELECT places_cid, min(registry_cnpj) AS registry_cnpj FROM ({CANDIDATES}) GROUP BY ALL"
TAX_IDS_CLAIMED_BY_LISTINGS = f"SELECT DISTINCT registry_cnpj FROM ({BEST_CANDIDATES}) WHERE registry_cnpj IS NOT NULL"
TAX_IDS_CLAIMED_BY_STOREFRONTS = query(
    "SELECT DISTINCT cnpj FROM registry SEMI JOIN delivery USING (cnpj)", **CLEAN
)
UNCLAIMED_REGISTRATIONS = f"""
    SELECT rfb_document_number AS cnpj, rfb_social_name AS real_name, rfb_situation AS status
    FROM ({REGISTRY_ENTITIES})"""
TAGGED_KEYS = query(
    " UNION ALL BY NAME ".join(
        f"SELECT '{feed.origin}' AS sistema_origem, name, {feed.key} FROM {feed.name}"
        for feed in FEEDS
    ),
    **CLEAN,
)
ENTITY_IDS = f"SELECT {_SOURCE_KEYS}, id FROM ({MASTER})"
LISTED_BUSINESSES = (
    f"SELECT {_SOURCE_KEYS} FROM ({ENTITIES}) WHERE google_cid IS NOT NULL"
)
COVERAGE_TOTALS = f"SELECT COLUMNS('^total_') FROM ({COVERAGE})"
COVERAGE_PAIRWISE = f"SELECT COLUMNS('^intersecao_') FROM ({COVERAGE})"
COVERAGE_EXCLUSIVE = f"SELECT COLUMNS('^apenas_') FROM ({COVERAGE})"
COVERAGE_ALL_SOURCES = f"SELECT contem_nas_tres_fontes FROM ({COVERAGE})"
