"""Edge cases in the match cascade, with hand-computed expected results. All businesses are synthetic."""

from __future__ import annotations

import hashlib

import pytest

from firmweave.feeds import DELIVERY
from firmweave.plans import consolidation, gold
from firmweave.plans.silver import read_clean_feeds
from firmweave.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import assert_same_rows


def make_location(house_number, point_id):
    """Build an address on a fixed street, with coordinates derived from `point_id` (null if it is None)."""
    area = {"district": "Centro", "city": "Sé", "state": "SP"}
    address = {"street_name": "R. Alfa", "street_number": str(house_number), **area}
    return {
        **address,
        "latitude": point_id and f"-{point_id}.5",
        "longitude": point_id and "-40",
    }


def make_listing(cid, house_number, point_id, **overrides):
    return {
        "cid": cid,
        "name": "Listed",
        "rating": "4.5",
        "rating_count": "90",
        **make_location(house_number, point_id),
        **overrides,
    }


def make_storefront(slug, house_number, point_id, cnpj=None):
    return {
        "slug": slug,
        "name": "Delivered",
        "cnpj": cnpj,
        **make_location(house_number, point_id),
    }


def make_registration(cnpj, house_number, **overrides):
    address = {
        "logradouro": "RUA ALFA",
        "numero": str(house_number),
        "bairro": "CENTRO",
        "municipio": "SE",
        "uf": "SP",
    }
    return {"cnpj": cnpj, "razao_social": "Legal", **address, **overrides}


ROWS = {
    "raw_delivery": [
        make_storefront("everywhere", 1, 1, "1"),
        make_storefront("unregistered", 2, 2, "2"),
        make_storefront("hides", 3, 3),
        make_storefront("moved", 40, 4, "4"),
        make_storefront("fans-out", 5, 5, "5"),
        make_storefront("unlocated", 9, None),
    ],
    "raw_places": [
        make_listing("everywhere", 1, 1),
        make_listing("hidden", 3, 30),
        make_listing("twice", 4, 41, zipcode="1000001"),
        make_listing("fan-a", 5, 5),
        make_listing("fan-b", 5, 5),
        make_listing("contested", 6, 6),
        make_listing("other-city", 8, 8),
        make_listing("unlocated", 10, None),
        make_listing(None, 11, 2),
    ],
    "raw_registry": [
        *(make_registration(str(number), number) for number in (1, 4, 5, 6)),
        make_registration("7", 6),
        make_registration("8", 8, municipio="LONGE"),
        make_registration(None, 12),
    ],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return read_clean_feeds(
        spark, str(write_tables(tmp_path_factory.mktemp("cases"), ROWS))
    )


@pytest.fixture(scope="module")
def master(feeds):
    return materialize(gold.build_master(feeds))


def links(master_df):
    return master_df.selectExpr(
        "source", "ifood_slug", "google_cid", "right(rfb_document_number, 1)", "has_rfb"
    ).collect()


def test_cascade_produces_expected_links(master):
    assert_same_rows(
        links(master),
        [
            ("ifood", "everywhere", "everywhere", "1", True),
            ("ifood", "unregistered", None, "2", False),
            # The storefront's address suppresses the listing's own row, but linking requires a registered address.
            ("ifood", "hides", None, None, False),
            # The registered address links the listing, but only the storefront's address would suppress its own row.
            ("ifood", "moved", "twice", "4", True),
            ("google", None, "twice", "4", True),
            # Join fan-out: two listings matched on coordinates times two matched on the registered address.
            *[("ifood", "fans-out", cid, "5", True) for cid in ("fan-a", "fan-b")] * 2,
            ("ifood", "unlocated", None, None, False),
            ("google", None, "unlocated", None, False),
            ("google", None, "contested", "6", True),
            ("rfb", None, None, "7", True),
            ("google", None, "other-city", "8", True),
        ],
    )


def test_nationwide_keys_ignore_accents_and_do_not_match_across_cities(feeds, master):
    expected = [row for row in links(master) if row.google_cid != "other-city"]
    expected += [
        ("google", None, "other-city", None, False),
        ("rfb", None, None, "8", True),
    ]
    assert_same_rows(
        links(gold.build_master(feeds, consolidation.NATIONWIDE_KEYS)), expected
    )


def test_applies_survivorship_rules(master):
    fully_matched_row = master.filter("ifood_slug = 'everywhere'").first()
    assert (fully_matched_row.name, fully_matched_row.address_city) == ("LISTED", "SÉ")
    assert (
        fully_matched_row.id
        == hashlib.md5(b"everywhere-everywhere-00.000.000/0000-01").hexdigest()
    )
    assert master.filter("source = 'rfb'").first().name == "LEGAL"
    assert (
        master.filter("google_cid = 'unlocated'").first().address_street_number is None
    )


def test_fallback_fills_two_fields_from_other_columns_unless_overridden(feeds, master):
    def get_moved_storefront_fields(df):
        return (
            df.filter("ifood_slug = 'moved'")
            .select("google_rating_count", "address_zipcode")
            .first()
        )

    assert get_moved_storefront_fields(master) == (4.5, "SP")
    identity_mapping = {name: name for name in consolidation.FALLBACK_FIELDS}
    linked_df = consolidation.link_storefronts(feeds, fallback_fields=identity_mapping)
    assert get_moved_storefront_fields(
        consolidation.to_entities(linked_df, DELIVERY)
    ) == (90.0, "01000-001")


def test_coverage_counts_rows(master):
    assert gold.build_coverage_report(master).first()[:-1] == (
        14,
        9,
        10,
        11,
        7,
        9,
        6,
        1,
        2,
        1,
        6,
    )
