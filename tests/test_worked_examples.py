"""Tests that queries on small synthetic exports match hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhall.queries import get_query_catalog
from tests.awkward import write_tables
from tests.support import assert_same_rows

CLASS_LINE_ITEM = "ASC Mon 4pm"
PAYMENT_COLUMNS = "payment_id customer_name customer_id link_id zip line_item created amount amount_refunded"
PAYMENTS = [
    # Ann pays again after exactly 60 days, and that payment is exported twice.
    (
        "p1",
        "Ann",
        "c1",
        "L1",
        "SE23",
        CLASS_LINE_ITEM,
        "2024-01-01 12:00:00",
        10.0,
        0.0,
    ),
    (
        "p2",
        "Ann",
        "c1",
        "L1",
        "SE23",
        CLASS_LINE_ITEM,
        "2024-03-01 12:00:00",
        20.0,
        0.0,
    ),
    (
        "p2",
        "Ann",
        "c1",
        "L1",
        "SE23",
        CLASS_LINE_ITEM,
        "2024-03-01 12:00:00",
        20.0,
        20.0,
    ),
    # Bo has the same customer_id and spend as Ann, and pays again one second short of 60 days.
    ("p3", "Bo", "c1", "L2", "SE23", None, "2024-01-31 12:00:00", 30.0, None),
    ("p4", "Bo", None, None, "SE23", None, "2024-03-31 11:59:59", None, 0.0),
    # Cy has one partially refunded payment. The last row has no name and an invalid timestamp.
    ("p5", "Cy", "c2", "L2", None, None, "2024-02-29 23:59:59", 8.0, 2.0),
    ("p6", None, None, "L2", None, None, "soon", 5.0, 0.0),
]
SESSIONS = [
    ("L1", "Ann", "2024-01-01 11:00:00"),
    ("L2", "Ann", "2024-01-02 11:00:00"),
    ("L2", "Ann", "2024-01-02 11:00:00"),
    ("L2", "Ann", None),
    ("L1", "Di", None),
    (None, "Di", "2024-01-03 11:00:00"),
    ("L2", None, "2024-01-04 11:00:00"),
    ("L2", None, "2024-01-05 11:00:00"),
]
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
ANN_FIRST = datetime(2024, 1, 1, 12)
ANN_LAST = datetime(2024, 3, 1, 12)
BO_FIRST = datetime(2024, 1, 31, 12)
BO_LAST = datetime(2024, 3, 31, 11, 59, 59)
CY_PAYMENT_TIME = datetime(2024, 2, 29, 23, 59, 59)

EXPECTED = {
    "revenue_by_link": [
        ("L1", "Art", 2, 1, 30.0, 20.0, 10.0, ANN_FIRST, ANN_LAST),
        ("L2", None, 3, 2, 43.0, 2.0, 41.0, BO_FIRST, CY_PAYMENT_TIME),
        (None, None, 1, 1, 0.0, 0.0, 0.0, BO_LAST, BO_LAST),
    ],
    "class_slot_demand": [
        ("ASC", "Monday", "4 pm", 1, 2, 1, 30.0, 15.0),
        (None, None, None, None, 4, 2, 43.0, 8.0),
    ],
    "monthly_revenue_by_postcode": [
        ("SE23", JAN, 2, 40.0, 0.0, None, 40.0),
        ("SE23", FEB, 0, 0.0, 0.0, -40.0, 40.0),
        ("SE23", MAR, 2, 20.0, 20.0, 20.0, 60.0),
        (None, FEB, 1, 8.0, 2.0, None, 8.0),
    ],
    "refunds_by_class": [
        ("ASC", "Monday", 2, 1, 1, 20.0, 0.5, 0.0),
        (None, None, 4, 1, 0, 2.0, 0.25, 43201.0),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 2, 1.0, 40.0),
        (JAN, 2, 2, 2, 1.0, 20.0),
        (FEB, 0, 1, 1, 1.0, 8.0),
    ],
    "monthly_client_churn": [
        (JAN, 2, 2, 0, 0, 0, None),
        (FEB, 1, 1, 0, 0, 2, 1.0),
        (MAR, 2, 0, 0, 2, 1, 1.0),
    ],
    "payment_gaps": [("Ann", ANN_FIRST, ANN_LAST, 60, 1)],
    # The cutoff is one second before Bo's first payment, and so one second short of Ann's day 30.
    "client_survival": [("ALL", 29, 1, 0, 1, 1.0), ("SE23", 29, 1, 0, 1, 1.0)],
    "abandoned_checkouts": [
        ("Ann", "L2", 2, datetime(2024, 1, 2, 11), True),
        ("Di", "L1", 1, None, False),
    ],
    "identity_crosswalk": [
        ("Ann", "c1", 3, 1, 2, False),
        ("Bo", "c1", 1, 1, 2, False),
        ("Cy", "c2", 1, 1, 1, True),
    ],
    "payer_summary": [
        ("Ann", 2, 4, ANN_FIRST, BO_LAST, 20.0, 60.0, 2.97, "Active", 1),
        ("Cy", 1, 1, CY_PAYMENT_TIME, CY_PAYMENT_TIME, 2.0, 8.0, 0.0, "Refunded", 1),
    ],
    "outcome_changes": [
        ("Bo", "SE23", "changed", "Cancelled", "Active", 0, 1),
        ("Bo", "SE24", "added", None, "Active", None, 1),
    ],
    "outcome_by_class": [
        ("type_day", "ASC", "Monday", 1, 1, 0, 0, 1.0),
        ("type_day", None, None, 1, 0, 1, 0, 0.0),
        ("type", "ASC", None, 1, 1, 0, 0, 1.0),
        ("type", None, None, 1, 0, 1, 0, 0.0),
        ("all", None, None, 2, 1, 1, 0, 0.5),
    ],
    "top_clients_by_postcode": [
        ("SE23", 1, "Ann", 2, 30.0, "Active", 0.5),
        ("SE23", 2, "Bo", 2, 30.0, "Cancelled", 0.5),
    ],
    "join_fanout_audit": [
        ("L1", 3, 6, 3, 2, 0, 50.0, 100.0),
        ("L2", 3, 4, 1, 2, 2, 43.0, 48.0),
        (None, 1, 1, 0, 1, 0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    payments = [
        {
            "row_ord": i,
            "refunded_at": "2024-03-01 12:00:00",
            **dict(zip(PAYMENT_COLUMNS.split(), row)),
        }
        for i, row in enumerate(PAYMENTS)
    ]
    zip_update = {
        **payments[4],
        "zip": "SE24",
        "update_ord": 1,
        "exported_at": datetime(2025, 1, 1),
    }
    sessions = [
        dict(zip(("link_id", "customer_name", "created"), row)) for row in SESSIONS
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        payments=payments,
        payment_updates=[zip_update],
        checkout_sessions=sessions,
        payment_links=[{"link_id": "L1", "link_name": name} for name in ("art", "Art")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, data_dir, name):
    assert_same_rows(get_query_catalog()[name](spark, data_dir), EXPECTED[name])
