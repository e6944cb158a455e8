"""Schemas of the three export kinds, mapping CSV headers to column names and types."""

from __future__ import annotations

from typing import NamedTuple

PAYMENTS = "payments"
SESSIONS = "checkout_sessions"
LINKS = "payment_links"


class FieldSpec(NamedTuple):
    """An export column definition. Timestamps are loaded as strings and parsed during cleaning."""

    header: str
    name: str
    data_type: str = "string"
    required: bool = False


# Columns are listed in the order the payment provider exports them.
LAYOUTS: dict[str, tuple[FieldSpec, ...]] = {
    PAYMENTS: (
        FieldSpec("id", "payment_id", required=True),
        FieldSpec("Created date (UTC)", "created", required=True),
        FieldSpec("Amount", "amount", "double", required=True),
        FieldSpec("Amount Refunded", "amount_refunded", "double"),
        FieldSpec("Refunded date (UTC)", "refunded_at"),
        FieldSpec("Customer ID", "customer_id"),
        FieldSpec("Customer Email", "email", required=True),
        FieldSpec("Customer Name", "customer_name", required=True),
        FieldSpec("Payment Link ID", "link_id", required=True),
        FieldSpec("Card Address Zip", "zip", required=True),
        FieldSpec("Line Item Summary", "line_item"),
        FieldSpec("Checkout Line Item Summary", "checkout_line_item"),
        FieldSpec("Currency", "currency"),
        FieldSpec("Status", "payment_status"),
        FieldSpec("Captured", "captured", "boolean"),
        FieldSpec("Fee", "fee", "double"),
        FieldSpec("Taxes On Fee", "taxes_on_fee", "double"),
        FieldSpec("Description", "description"),
        FieldSpec("Card CVC Status", "card_cvc_status"),
        FieldSpec("Shipping Name", "shipping_name"),
        FieldSpec("Disputed Amount", "disputed_amount", "double"),
        FieldSpec("Dispute Reason", "dispute_reason"),
        FieldSpec("Checkout Session ID", "checkout_session_id"),
        FieldSpec("UTM Source", "utm_source"),
        FieldSpec("Application Fee", "application_fee", "double"),
    ),
    SESSIONS: (
        FieldSpec("id", "session_id"),
        FieldSpec("Created (UTC)", "created"),
        FieldSpec("Payment Link ID", "link_id", required=True),
        FieldSpec("Customer Email", "email"),
        FieldSpec("Customer Name", "customer_name"),
        FieldSpec("Status", "session_status"),
        FieldSpec("Amount Total", "amount_total", "double"),
        FieldSpec("Amount Shipping", "amount_shipping", "double"),
        FieldSpec("Client Reference ID", "client_reference_id"),
    ),
    LINKS: (
        FieldSpec("id", "link_id", required=True),
        FieldSpec("Name", "link_name"),
        FieldSpec("Created (UTC)", "created"),
        FieldSpec("Active", "is_active", "boolean"),
        FieldSpec("Url", "link_url"),
        FieldSpec("Automatic Tax", "automatic_tax", "boolean"),
        FieldSpec("Application Fee", "application_fee", "double"),
    ),
}


def get_required_headers(kind: str) -> list[str]:
    """Return the sorted headers that a file of this export kind must have to be accepted."""
    return sorted(field.header for field in LAYOUTS[kind] if field.required)


def get_column_header(kind: str, column: str) -> str:
    """Return a column's CSV header. Columns not in the layout use their header as their name."""
    return next(
        (field.header for field in LAYOUTS[kind] if field.name == column), column
    )
