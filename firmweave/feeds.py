"""Schemas and natural keys of the three source feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.identifiers import format_tax_id


@dataclass(frozen=True)
class Feed:
    """A source of business records. All columns arrive as nullable strings, with no key constraints enforced."""

    name: str
    origin: str
    key: str
    columns: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def changes_table(self) -> str:
        return f"{self.name}_changes"

    def natural_key(self) -> Column:
        """Return a raw row's key in its cleaned form, so tax ids match with or without leading zeros."""
        return (
            format_tax_id(self.key, trim=True)
            if self.key == "cnpj"
            else F.col(self.key)
        )


# Columns are in file order; `origin` is the tag that published tables use for the feed.
PLACES = Feed(
    name="places",
    origin="google",
    key="cid",
    columns=(
        "cid",
        "name",
        "place_type",
        "street_name",
        "street_number",
        "district",
        "city",
        "state",
        "zipcode",
        "phone",
        "rating",
        "rating_count",
        "is_operational",
        "latitude",
        "longitude",
    ),
    numbers=("rating", "rating_count", "latitude", "longitude"),
)
DELIVERY = Feed(
    name="delivery",
    origin="ifood",
    key="slug",
    columns=(
        "slug",
        "name",
        "category",
        "cnpj",
        "street_name",
        "street_number",
        "complement",
        "district",
        "city",
        "state",
        "zipcode",
        "phone",
        "latitude",
        "longitude",
    ),
    numbers=("latitude", "longitude"),
)
REGISTRY = Feed(
    name="registry",
    origin="rfb",
    key="cnpj",
    columns=(
        "cnpj",
        "razao_social",
        "nome_fantasia",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "municipio",
        "uf",
        "cep",
        "cnae_principal",
        "descricao_cnae",
        "situacao_cadastral",
        "data_abertura",
    ),
    timestamps=("data_abertura",),
)
FEEDS = (PLACES, DELIVERY, REGISTRY)


class FeedFrames(NamedTuple):
    """One DataFrame for each feed."""

    places: DataFrame
    delivery: DataFrame
    registry: DataFrame

    @classmethod
    def of(cls, build_df: Callable[[Feed], DataFrame]) -> FeedFrames:
        return cls(*(build_df(feed) for feed in FEEDS))

    def get(self, feed: Feed) -> DataFrame:
        return getattr(self, feed.name)

    def items(self) -> Iterator[tuple[Feed, DataFrame]]:
        return zip(FEEDS, self)

    def map(self, transform: Callable[[Feed, DataFrame], DataFrame]) -> FeedFrames:
        return FeedFrames(*(transform(feed, df) for feed, df in self.items()))
