"""A small shop dataset for hand-checkable tests. Prompts are essentially just the article list."""

from datetime import date
from pathlib import Path

from tests.helpers import utc, write_tables

MONDAY = date(2024, 5, 13)
TUESDAY = date(2024, 5, 14)
WEDNESDAY = date(2024, 5, 15)
MILK, BREAD, SOAP = "1", "2", "3"


def make_offer(customer, material, day=TUESDAY, opco="RS", at="02:00") -> tuple:
    return ("7", customer, customer, material, opco, day, utc(f"{day} {at}"))


def write_shop(folder: Path, offers: list[tuple], **extra_tables: list[tuple]) -> str:
    names = [("001", "MILK"), ("002", "BREAD"), ("003", "SOAP")]
    departments = [("01", "S01"), ("02", "S02"), ("03", "S20")]
    return write_tables(
        folder / "data",
        personal_offers=offers,
        articles=[
            (number, name, opco) for number, name in names for opco in ("RS", "GR")
        ],
        article_hierarchy=[(number, code, "RS") for number, code in departments]
        + [(number, f"G{code}", "GR") for number, code in departments],
        opco_settings=[
            ("RS", "rs", "{articles}", []),
            ("GR", "gr", "GR {articles}", []),
        ],
        **extra_tables,
    )
