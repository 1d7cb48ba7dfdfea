"""The layer and name under which each model is published."""

from __future__ import annotations

from typing import NamedTuple

from firmweave.feeds import FEEDS


class Model(NamedTuple):
    layer: str
    name: str

    @property
    def kind(self) -> str:
        return "view" if self.layer == "bronze" else "table"


LAYERS = ("bronze", "silver", "gold")

RAW = {feed: Model("raw", feed.raw_table) for feed in FEEDS}
TYPED = {feed: Model("bronze", f"stg_{feed.origin}") for feed in FEEDS}
CLEANED = {feed: Model("silver", f"int_{feed.origin}") for feed in FEEDS}
ENTITIES = Model("silver", "int_companies")
MASTER = Model("gold", "companies")
CROSSWALKS = {feed: Model("gold", f"{feed.origin}_matches") for feed in FEEDS}
COVERAGE = Model("gold", "cobertura")

GOLD = (MASTER, *CROSSWALKS.values(), COVERAGE)
BUILT = (*TYPED.values(), *CLEANED.values(), ENTITIES, *GOLD)
