"""Business-specific analysis settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

# Postcode districts that the business serves. "CRO" is spelt with the letter O.
SERVICE_AREA = tuple(
    "BR1 BR2 BR3 CRO CR7 SE4 SE6 SE13 SE15 SE19 SE20 SE21 SE22 SE23 SE24 SE25 SE26 SW2 SW18".split()
)

# Payments export headers excluded from the analysis: card checks, shipping,
# disputes, checkout details, campaign tracking, terminals and transfers.
DENIED_HEADERS = (
    "Card CVC Status",
    "Shipping Name",
    "Shipping Address Line1",
    "Shipping Address Line2",
    "Shipping Address City",
    "Shipping Address State",
    "Shipping Address Country",
    "Shipping Address Postal Code",
    "Disputed Amount",
    "Dispute Reason",
    "Dispute Status",
    "Dispute Date (UTC)",
    "Dispute Evidence Due (UTC)",
    "Checkout Session ID",
    "Checkout Custom Field 1 Key",
    "Checkout Custom Field 1 Value",
    "Checkout Custom Field 2 Key",
    "Checkout Custom Field 2 Value",
    "Checkout Custom Field 3 Key",
    "Checkout Custom Field 3 Value",
    "Checkout Promotional Consent",
    "Checkout Terms of Service Consent",
    "Client Reference ID",
    "Payment Link ID",
    "UTM Campaign",
    "UTM Content",
    "UTM Medium",
    "UTM Source",
    "UTM Term",
    "Terminal Location ID",
    "Terminal Reader ID",
    "Application Fee",
    "Application ID",
    "Destination",
    "Transfer",
    "Transfer Group",
)


@dataclass(frozen=True)
class DenyList:
    """Export headers to exclude, matched by exact name or suffix."""

    headers: tuple[str, ...] = DENIED_HEADERS
    endings: tuple[str, ...] = ("(metadata)",)

    def __contains__(self, header: str) -> bool:
        return header in self.headers or header.endswith(self.endings)


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input data, fully determines the results of a run.

    By default, only ``YYYY-MM-DD HH:MM:SS`` timestamps are accepted. If ``time_format`` is set to a
    Spark datetime pattern, timestamps in that format or any ISO 8601 format are also accepted.

    Random forest sampling also depends on ``forest_task_rows``, the number of rows sampled together.
    """

    seed: int = 42
    test_share: float = 0.25
    postcodes: tuple[str, ...] = SERVICE_AREA
    deny_list: DenyList = DenyList()
    time_format: str | None = None
    forest_trees: int = 300
    forest_depth: int = 30
    forest_task_rows: int = 20_000

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        fields = dict(values)
        if "postcodes" in fields:
            fields["postcodes"] = tuple(fields["postcodes"])
        if "deny_list" in fields:
            fields["deny_list"] = DenyList(
                **{
                    name: tuple(entries)
                    for name, entries in fields["deny_list"].items()
                }
            )
        return cls(**fields)


DEFAULT_SETTINGS = Settings()
