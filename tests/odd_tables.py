"""Edge-case input tables. All values, including the malformed ones, are synthetic.

Values are sampled from small pools to produce duplicate keys, ties and frequent hits on every match rule.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CHANGE_FIELDS = [
    ("change_id", pa.int64()),
    ("op", pa.string()),
    ("changed_at", _TIMESTAMP_TYPE),
    ("received_at", _TIMESTAMP_TYPE),
]


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{feed.raw_table: pa.schema(_string_fields(*feed.columns)) for feed in FEEDS},
    **{
        feed.changes_table: pa.schema(_CHANGE_FIELDS + _string_fields(*feed.columns))
        for feed in FEEDS
    },
    "feed_lines": pa.schema(
        [
            *_string_fields("file_name"),
            ("line_no", pa.int64()),
            *_string_fields("line_text"),
        ]
    ),
    "match_reviews": pa.schema(
        [
            ("review_id", pa.int64()),
            *_string_fields("cid", "other_feed", "other_key"),
            ("is_match", pa.bool_()),
            ("reviewed_at", _TIMESTAMP_TYPE),
        ]
    ),
    "erasure_requests": pa.schema(
        [("request_id", pa.int64()), *_string_fields("feed", "source_key")]
    ),
}

NAMES = [
    "Café do Zé",
    "CAFE DO ZE",
    "Cafe\N{COMBINING ACUTE ACCENT} do Ze - Centro",
    " padaria  sol ",
    "Padaria Sol Nascente",
    "Sol Padaria",
    'Bar "Lua", Ltda',
    "Bar\tLua\N{NO-BREAK SPACE}\N{POT OF FOOD}",
    "Oficina\\Norte",
    "Oficina\nNorte 2",
    "AB",
    "********",
    "",
    "   ",
    "NA",
    "Mercado " + "muito longo " * 200 + "fim",
    "Mercado muito longo",
]
STREETS = [
    "R. Alfa",
    "Rua Alfa",
    "RUA ALFA",
    " R. Alfa",
    "R.Alfa",
    "r. Alfa ",
    "Av. Béta",
    "AVENIDA BETA",
    "Tv. Gama",
    "TRAVESSA GAMA",
    "R",
    "",
]
HOUSE_NUMBERS = ["12b", "00012", "12-14", "S/N", "", "0", " 7", *map(str, range(1, 13))]
DISTRICTS = ["Centro", "CENTRO", " centro", "Sé", "SE", "-"]
CITIES = ["São Bento", "SAO BENTO", "Itapé", ""]
STATES = ["SP", "sp ", "NA"]
POSTAL_CODES = [
    "01000-001",
    "1000001",
    " 01000001",
    "02000002",
    "123456789",
    "01.000-001",
    "0",
    "",
]
PHONES = [
    "(00) 0000-0000",
    "123",
    "",
    "551198765432",
    *(
        template.format(n)
        for n in range(25)
        for template in ("(11) 3000-00{:02}", "+55 11 300000{:02}")
    ),
]
NUMERIC_STRINGS = [
    "4.5",
    "4.50",
    " 5 ",
    "+1e1",
    "12",
    "300",
    ".5",
    "7.",
    "4,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1F",
    "",
    "5\n",
    "9" * 20,
]
COORDINATES = [
    ("0.0", "0.0"),
    ("-0.0", "0"),
    ("1.2", "34.5"),
    ("1.23", "4.5"),
    ("-10,5", "-40.5"),
    ("-105", "-405"),
    ("1e15", "1"),
    ("90", "0"),
    ("89.9998", "120"),
    ("89.9997", "-100"),
    ("-89.9999", "7"),
    ("5", "179.9999"),
    ("5.0001", "-179.9998"),
    ("5", "180"),
    *[("-10.1230", "-40.5000"), ("-10.123", "-40.5")] * 3,
    *(
        (f"{-20 - 0.0003 * row:.4f}", f"{-50 - 0.00035 * column:.5f}")
        for row in range(5)
        for column in range(14)
    ),
    *((f"{-21 - 0.0004 * step:.4f}", "-51") for step in range(60)),
]
TAX_IDS = [
    "11222333000181",
    "11.222.333/0001-81",
    "11222333000181.0",
    "11222333000262",
    "191",
    "00000000000191",
    " 191 ",
    "00000000000000",
    "isento",
    "",
    "123456789012345",
    *(f"{7_000_000 + n // 3}{n % 3:04}55" for n in range(120)),
]
STATUSES = ["ATIVA", "ATIVA", "ativa ", "BAIXADA", "INAPTA", ""]
DATES = [
    "2020-02-29",
    " 2021-07-01 ",
    "2020-12-31 23:59:59",
    "2021-02-29",
    "2020-01-01 24:00:00",
    "31/12/2020",
    "00000000",
    "2020-1-1",
    "1500-03-01",
    "",
]
ERASED_KEYS = [
    *(("places", cid) for cid in ("1", " 7", "", "40", "41", "unknown", None)),
    *(("delivery", slug) for slug in ("loja-1", "loja-2", "loja-30", "5")),
    *(
        ("registry", tax_id)
        for tax_id in ("11.222.333/0001-81", " 191", "7000003000155.0", "isento", None)
    ),
    ("unknown", "2"),
]

_VALUE_POOLS = {
    "cid": ["", " 7", "18446744073709551615", *map(str, range(170))],
    "slug": ["", "Loja-1", *(f"loja-{n}" for n in range(70))],
    "cnpj": TAX_IDS,
    "phone": PHONES,
    "place_type": ["cafe", " Cafe", "bar", ""],
    "category": ["Lanches", "lanches ", "Açaí"],
    "is_operational": ["true", "True ", "false", "FALSE", "maybe"],
    "cnae_principal": ["0111301", "5611201", "4721102"],
    "descricao_cnae": ["Lanchonete", " padaria"],
    "situacao_cadastral": STATUSES,
    "data_abertura": DATES,
    **dict.fromkeys(("name", "razao_social", "nome_fantasia"), NAMES),
    **dict.fromkeys(("street_name", "logradouro"), STREETS),
    **dict.fromkeys(("street_number", "numero"), HOUSE_NUMBERS),
    **dict.fromkeys(("complement", "complemento"), ["Sala 2", ""]),
    **dict.fromkeys(("district", "bairro"), DISTRICTS),
    **dict.fromkeys(("city", "municipio"), CITIES),
    **dict.fromkeys(("state", "uf"), STATES),
    **dict.fromkeys(("zipcode", "cep"), POSTAL_CODES),
    **dict.fromkeys(("rating", "rating_count"), NUMERIC_STRINGS),
}
_SNAPSHOT_ROWS = {PLACES: 220, DELIVERY: 70, REGISTRY: 220}
_START = datetime(2026, 1, 24, 23, tzinfo=UTC)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> Path:
    """Write every input table as Parquet. Omitted tables are empty, and missing fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def make_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **{
            feed.raw_table: _with_duplicates(
                rng, [_random_record(rng, feed) for _ in range(num_rows)]
            )
            for feed, num_rows in _SNAPSHOT_ROWS.items()
        },
        **{
            feed.changes_table: _with_duplicates(
                rng, [_random_change(rng, feed, n) for n in range(90)]
            )
            for feed in FEEDS
        },
        "feed_lines": [
            line for feed in FEEDS for line in _random_extract_lines(rng, feed)
        ],
        "match_reviews": [_random_review(rng, n) for n in range(400)],
        "erasure_requests": [
            {"request_id": n, "feed": feed, "source_key": key}
            for n, (feed, key) in enumerate(ERASED_KEYS * 2)
        ],
    }


def make_colocated_businesses(num_businesses: int) -> dict[str, list[dict]]:
    """Generate businesses that share one address and coordinate pair, each present in all three feeds."""
    location = {
        "street_name": "Rua Alfa",
        "street_number": "1",
        "latitude": "-20",
        "longitude": "-50",
    }
    return {
        "raw_places": [{"cid": str(n), **location} for n in range(num_businesses)],
        "raw_delivery": [
            {"slug": f"loja-{n}", "cnpj": str(n), **location}
            for n in range(num_businesses)
        ],
        "raw_registry": [
            {"cnpj": str(n), "logradouro": "RUA ALFA", "numero": "1"}
            for n in range(num_businesses)
        ],
    }


def _random_record(rng: random.Random, feed: Feed) -> dict:
    coordinates = dict(zip(("latitude", "longitude"), rng.choice(COORDINATES)))
    return {
        name: (
            None
            if rng.random() < 0.07
            else coordinates.get(name) or rng.choice(_VALUE_POOLS[name])
        )
        for name in feed.columns
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_change(rng: random.Random, feed: Feed, change_id: int) -> dict:
    record = _random_record(rng, feed)
    if rng.random() < 1 / 3:
        record[feed.key] = _VALUE_POOLS[feed.key][4]
    op = rng.choice(["upsert", "upsert", "correction", "delete"])
    hours = rng.choice([0, 1, 167, 168, 169, 336, 840, 841])
    changed_at = _START + timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))
    delay = timedelta(
        hours=rng.choice([0, 1, 48, 168, 700]),
        microseconds=rng.choice([-1_500_000, 0, 0, 1]),
    )
    fields = {feed.key: record[feed.key]} if op == "delete" else record
    return {
        **fields,
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }


def _random_review(rng: random.Random, review_id: int) -> dict:
    feed = rng.choice([DELIVERY, REGISTRY])
    other_key = rng.choice(_VALUE_POOLS[feed.key][-15:])
    return {
        "review_id": review_id,
        "cid": rng.choice(_VALUE_POOLS["cid"][:30]),
        "other_feed": feed.name if review_id else "unknown",
        "other_key": other_key.zfill(14) if feed is REGISTRY else other_key,
        "is_match": rng.choice([True, False, False, None]),
        "reviewed_at": _START + timedelta(days=rng.randrange(2)),
    }


def _random_extract_lines(rng: random.Random, feed: Feed) -> list[dict]:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        return (
            '"{}"'.format(text.replace('"', '""'))
            if "," in text or rng.random() < 0.2
            else text
        )

    def make_data_lines(columns: Sequence[str]) -> list[str]:
        valid_lines = [
            ",".join(
                format_field(_random_record(rng, feed).get(name)) for name in columns
            )
            for _ in range(4)
        ]
        delimiters = "," * (len(columns) - 1)
        malformed_lines = [
            "",
            " ",
            ",".join(columns),
            '"open' + delimiters,
            '"a"b' + delimiters,
            '"a""' + delimiters,
            delimiters + ",",
            delimiters[1:],
        ]
        return [
            *valid_lines,
            *malformed_lines,
            valid_lines[0],
            delimiters,
            'a"b\\' + delimiters,
            ' "a"' + delimiters,
            '""""' + delimiters,
        ]

    feed_columns = list(feed.columns)
    headers = {
        "plain": feed_columns,
        "nested/re ordered+é%": feed_columns[::-1],
        "wider": ["note", *feed_columns, "", "note"],
        "narrower": feed_columns[1:],
        "doubled": [*feed_columns, feed_columns[0]],
        "shouting": [name.upper() for name in feed_columns],
    }
    files = {
        name: [",".join(columns), *make_data_lines(columns)]
        for name, columns in headers.items()
    }
    files["marked"] = [
        "\N{BYTE ORDER MARK}" + ",".join(feed_columns),
        *make_data_lines(feed_columns),
    ]
    files["quoted"] = [
        ",".join(f'"{name}"' for name in feed_columns),
        *make_data_lines(feed_columns),
    ]
    files["unclosed"] = ['"' + ",".join(feed_columns), *make_data_lines(feed_columns)]
    files["header_only"] = [",".join(feed_columns)]
    files["headless"] = [None, *make_data_lines(feed_columns)]
    lines_by_path = {
        f"{feed.name}/{name}.csv": lines for name, lines in files.items()
    } | {f"{feed.name}.csv": files["plain"]}
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]
