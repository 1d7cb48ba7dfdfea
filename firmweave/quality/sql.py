"""DuckDB reference queries that give the expected results of the quality checks."""

from __future__ import annotations

from firmweave.feeds import FEEDS, PLACES
from firmweave.functions import sql
from firmweave.functions.sql import query, trim, union_all
from firmweave.plans.sql import CLEAN, MASTER, natural_key, storefront_links

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
EXTRACT_LINE_CTES = {
    "declared": union_all(
        f"SELECT '{feed.name}' AS feed, {list(feed.columns)} AS declared"
        for feed in FEEDS
    ),
    "lines": f"""
        SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS bare,
               regexp_full_match(bare, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') AS well_quoted,
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(bare || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
        FROM feed_lines JOIN declared ON starts_with(file_name, feed || '/')""",
    "headers": """
        SELECT *, len([d FOR d IN declared IF len([n FOR n IN names IF n = d]) = 1]) = len(declared) AS loadable
        FROM (SELECT file_name, feed, declared, any_value(bare) FILTER (line_no = 1) AS header,
                     ifnull(any_value(fields) FILTER (line_no = 1 AND well_quoted), []) AS names,
                     count(*) FILTER (line_no > 1) AS data_lines
              FROM lines GROUP BY ALL)""",
    "judged": """
        SELECT l.*, h.names,
               CASE WHEN NOT loadable THEN 'bad_header'
                    WHEN line_text = '' THEN 'empty'
                    WHEN line_text = header THEN 'repeated_header'
                    WHEN NOT well_quoted THEN 'bad_quotes'
                    WHEN len(fields) < len(names) THEN 'too_few_fields'
                    WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
        FROM lines l JOIN headers h USING (file_name) WHERE line_no > 1""",
}
PARSED_LISTINGS = query(
    f"""SELECT file_name, line_no, {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in PLACES.columns)}
        FROM judged WHERE feed = 'places' AND reason IS NULL""",
    **EXTRACT_LINE_CTES,
)
HEADER_DRIFT = query(
    """SELECT file_name, feed, loadable, data_lines,
              list_sort([d FOR d IN declared IF NOT list_contains(names, d)]) AS missing_columns,
              list_sort(list_distinct([n FOR n IN names IF NOT list_contains(declared, n)])) AS extra_columns,
              loadable AND [n FOR n IN names IF list_contains(declared, n)] != declared AS reordered
       FROM headers""",
    **EXTRACT_LINE_CTES,
)
REJECTED_LINES = query(
    "SELECT file_name, line_no, feed, reason, line_text FROM judged WHERE reason IS NOT NULL",
    **EXTRACT_LINE_CTES,
)


def aggregate_per_column(aggregates: str, value: str = "{}") -> str:
    """Build a query that returns one row of aggregates over `v` for each raw column."""
    return union_all(
        query(
            f"SELECT '{feed.raw_table}' AS table_name, '{name}' AS column_name, {aggregates} FROM cells",
            cells=f"SELECT {value.format(name)} AS v FROM {feed.raw_table}",
        )
        for feed in FEEDS
        for name in feed.columns
    )


INFERRED_TYPES = aggregate_per_column(
    rf"""count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[-+]?\d+')) AS integer_values,
         count({sql.number("v")}) - integer_values AS decimal_values,
         count(*) FILTER (lower(v) IN ('true', 'false')) AS boolean_values,
         count(v) - integer_values - decimal_values - boolean_values AS text_values,
         count(*) FILTER (regexp_full_match(v, '0\d+')) AS leading_zero_values,
         count(*) FILTER (v IN ('NA', 'N/A', 'NaN', 'NULL', 'null')) AS null_like_values,
         CASE count(v) WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint'
                       WHEN integer_values + decimal_values THEN 'double'
                       WHEN boolean_values THEN 'boolean' ELSE 'string' END AS inferred_type""",
    value=f"nullif({trim('{}')}, '')",
)
COLUMN_PROFILES = aggregate_per_column(
    """count(*) AS row_count, count(*) - count(v) AS null_values,
       count(*) FILTER (regexp_full_match(v, ' *')) AS blank_values,
       count(*) FILTER (regexp_matches(v, '^ +[^ ]|[^ ] +$')) AS padded_values,
       count(DISTINCT v) AS distinct_values, max(length(v)) AS max_length,
       (SELECT v FROM cells GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS top_value,
       ifnull((SELECT count(v) FROM cells GROUP BY v ORDER BY 1 DESC LIMIT 1), 0) AS top_count"""
)
CAST_VIOLATIONS = union_all(
    f"""SELECT '{feed.raw_table}' AS table_name, '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count
        FROM {feed.raw_table} WHERE {name} IS NOT NULL AND {convert(name)} IS NULL GROUP BY {name}"""
    for feed in FEEDS
    for names, convert in (
        (feed.numbers, sql.number),
        (feed.timestamps, sql.local_timestamp),
    )
    for name in names
)
DUPLICATE_KEYS = union_all(
    f"""SELECT '{feed.name}' AS feed, {natural_key(feed)} AS source_key, count(*) AS row_count,
               count(DISTINCT [{", ".join(name for name in feed.columns if name != feed.key)}]) AS versions
        FROM {feed.raw_table} GROUP BY source_key HAVING count(*) > 1 OR count({feed.key}) = 0"""
    for feed in FEEDS
)


def _check_digit(weights: str) -> str:
    weighted_sum = " + ".join(
        f"{weight} * digits[{position}]::INT"
        for position, weight in enumerate(weights, 1)
    )
    return f"(({weighted_sum}) * 10 % 11 % 10)::VARCHAR"


TAX_ID_VALIDATION = query(
    f"""SELECT feed, raw_cnpj, row_count, {sql.format_tax_id("digits")} AS repaired,
               ifnull(repaired != cleaned, false) AS garbled,
               CASE WHEN digits IS NULL THEN 'malformed'
                    WHEN digits = repeat(digits[1], 14) THEN 'placeholder'
                    WHEN digits[13:] != {_check_digit("543298765432")} || {_check_digit("6543298765432")}
                        THEN 'bad_check_digits'
                    ELSE 'valid' END AS verdict
        FROM repairs""",
    given=f"""SELECT 'delivery' AS feed, cnpj AS raw_cnpj, {sql.format_tax_id("cnpj")} AS cleaned FROM raw_delivery
              UNION ALL SELECT 'registry', cnpj, {sql.format_tax_id(trim("cnpj"))} FROM raw_registry""",
    repairs=rf"""
        SELECT *, translate(regexp_replace({trim("raw_cnpj")}, '\.0$', ''), './-', '') AS bare,
               if(regexp_full_match(bare, '\d+') AND length(bare) <= 14, lpad(bare, 14, '0'), NULL) AS digits
        FROM (SELECT *, count(*) AS row_count FROM given WHERE raw_cnpj IS NOT NULL GROUP BY ALL)""",
)

RECORD_RECONCILIATION = query(
    union_all(
        f"""SELECT '{feed.name}' AS feed, source_key, input_rows,
                   count(id) AS master_rows, count(DISTINCT id) AS master_ids,
                   CASE WHEN master_rows = 0 THEN 'lost' WHEN count(DISTINCT source) > 1 THEN 'split'
                        WHEN master_rows > 1 THEN 'repeated' ELSE 'once' END AS fate
            FROM (SELECT {feed.key} AS source_key, count(*) AS input_rows FROM {feed.name} GROUP BY ALL)
            LEFT JOIN master ON {master_key} = source_key
            WHERE source_key IS NOT NULL GROUP BY source_key, input_rows"""
        for feed, master_key in zip(
            FEEDS, ("google_cid", "ifood_slug", "rfb_document_number")
        )
    ),
    **CLEAN,
    master=MASTER,
)
DUPLICATE_IDS = query(
    """SELECT id, row_count, versions, ifnull(list(field ORDER BY field) FILTER (differs), []) AS differing_columns
       FROM repeated JOIN fields USING (id) GROUP BY id, row_count, versions""",
    master=MASTER,
    repeated="""SELECT id, count(*) AS row_count, count(DISTINCT master) AS versions
                FROM master GROUP BY id HAVING count(*) > 1""",
    fields="""
        SELECT id, field, count(DISTINCT [v]) > 1 AS differs
        FROM (SELECT COLUMNS(*)::VARCHAR FROM master SEMI JOIN repeated USING (id))
             UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE id)))
        GROUP BY ALL""",
)


def _provenance_sql(
    source: str, from_clause: str, field: str, **values_by_feed: str
) -> str:
    cases = " ".join(
        f"WHEN {value} IS NOT NULL THEN '{feed}'"
        for feed, value in values_by_feed.items()
    )
    return f"SELECT '{source}' AS source, '{field}' AS field_name, CASE {cases} ELSE 'none' END AS supplier FROM {from_clause}"


_AREA_FIELDS = ("street_name", "district", "city", "state")
_FIELDS = ("name", *(f"address_{name}" for name in (*_AREA_FIELDS, "zipcode")))
_STREET_NUMBER_FIELD = "address_street_number"
_LINKS = storefront_links()
_LISTED = "master WHERE source = 'google'"
_REGISTERED = "master WHERE source = 'rfb'"
FIELD_PROVENANCE = query(
    """SELECT *, count(*) AS row_count, count(*) / (SELECT count(*) FROM master m WHERE m.source = s.source) AS share
       FROM supplied s GROUP BY source, field_name, supplier""",
    **CLEAN,
    master=MASTER,
    supplied=union_all(
        [
            _provenance_sql(
                "ifood",
                _LINKS,
                "name",
                places="ifnull(near.name, fallback.name)",
                delivery="d.name",
                registry="r.name",
            ),
            _provenance_sql(
                "ifood",
                _LINKS,
                _STREET_NUMBER_FIELD,
                delivery="d.street_number",
                registry="r.street_number",
            ),
            *(
                _provenance_sql(
                    "ifood",
                    _LINKS,
                    f"address_{column}",
                    delivery=f"d.{column}",
                    registry=f"r.{registry_column}",
                    places=f"ifnull(near.{column}, fallback.{fallback_column})",
                )
                for column, registry_column, fallback_column in [
                    *zip(_AREA_FIELDS, _AREA_FIELDS, _AREA_FIELDS),
                    ("zipcode", "cep", "state"),
                ]
            ),
            *(
                _provenance_sql("google", _LISTED, field, places=field)
                for field in _FIELDS
            ),
            _provenance_sql(
                "google", _LISTED, _STREET_NUMBER_FIELD, registry=_STREET_NUMBER_FIELD
            ),
            *(
                _provenance_sql("rfb", _REGISTERED, field, registry=field)
                for field in (*_FIELDS, _STREET_NUMBER_FIELD)
            ),
        ]
    ),
)
CONFLICTS = query(
    union_all(
        f"""SELECT DISTINCT slug, cnpj, '{column}' AS field_name,
                   d.{column} AS delivery_value, r.{registry_column} AS registry_value,
                   if({sql.normalize_text("delivery_value")} IS DISTINCT FROM {sql.normalize_text("registry_value")},
                      'different', 'spelling') AS kind
            FROM delivery d JOIN registry r USING (cnpj) WHERE slug IS NOT NULL AND d.{column} != r.{registry_column}"""
        for column, registry_column in [
            *zip(_AREA_FIELDS, _AREA_FIELDS),
            ("street_number", "street_number"),
            ("zipcode", "cep"),
        ]
    ),
    **CLEAN,
)
LABELLED_PAIRS = query(
    f"""SELECT *, if(other_feed = 'registry', {sql.format_tax_id(trim("other_key"))}, other_key) AS cleaned_key
        FROM verdicts
        WHERE cid IN (SELECT cid FROM places)
          AND (other_feed = 'delivery' AND cleaned_key IN (SELECT slug FROM delivery)
               OR other_feed = 'registry' AND cleaned_key IN (SELECT cnpj FROM registry))""",
    **CLEAN,
    verdicts="""SELECT cid, other_feed, other_key, last(is_match ORDER BY reviewed_at, review_id) AS label
                FROM match_reviews WHERE is_match IS NOT NULL GROUP BY ALL""",
)
LINK_ACCURACY = query(
    """SELECT other_feed,
              count(*) FILTER (linked AND label) AS true_positives,
              count(*) FILTER (linked AND NOT label) AS false_positives,
              count(*) FILTER (NOT linked AND label) AS false_negatives,
              count(*) FILTER (NOT linked AND NOT label) AS true_negatives,
              avg(label::INT) FILTER (linked) AS link_precision, avg(linked::INT) FILTER (label) AS link_recall
       FROM (VALUES ('delivery'), ('registry')) AS feeds (other_feed)
       LEFT JOIN judged USING (other_feed) GROUP BY ALL""",
    master=MASTER,
    judged=f"""
        SELECT *, EXISTS (FROM master WHERE google_cid = cid
                          AND cleaned_key = if(other_feed = 'delivery', ifood_slug, rfb_document_number)) AS linked
        FROM ({LABELLED_PAIRS})""",
)
STRATIFIED_SAMPLE = f"""
    SELECT *, row_number() OVER (stratum ORDER BY id) AS draw, count(*) OVER stratum AS stratum_size,
           greatest(1, stratum_size / 25) AS weight
    FROM (SELECT DISTINCT source, address_state, id FROM ({MASTER}))
    WINDOW stratum AS (PARTITION BY source, address_state) QUALIFY draw <= 25"""
