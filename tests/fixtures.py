"""Small order tables for the tests: six sample orders and made-up edge cases."""

from strata.plans.orders import RAW_ORDER_SCHEMA

SAMPLE_SCHEMA = (
    "order_id bigint, customer_id bigint, product string, category string, quantity bigint, "
    "unit_price bigint, order_date string, country string, status string"
)

# Six sample orders: one exact duplicate and one NULL status.
SAMPLE_ROWS = [
    (1001, 1, "Laptop", "Electronics", 2, 999, "2024-01-15", "India", "Completed"),
    (1002, 2, "Phone", "Electronics", 1, 499, "2024-01-16", "USA", "Cancelled"),
    (1003, 3, "Keyboard", "Accessories", 3, 49, "2024-01-17", "UK", "Pending"),
    (1004, 4, "Tablet", "Electronics", 1, 299, "2024-01-18", "Germany", None),
    (1005, 5, "Monitor", "Accessories", 2, 199, "2024-01-19", "Canada", "Completed"),
    (1001, 1, "Laptop", "Electronics", 2, 999, "2024-01-15", "India", "Completed"),
]

_BASE = dict(
    customer_id=1, product="Pen", category="Accessories", quantity=1, unit_price=1.00,
    order_date="2024-03-01", country="Peru", status="Completed",
)
_EDGE_CHANGES = [
    (None, {}),
    (2, {"customer_id": None}),
    (3, {"product": None}),
    (4, {"status": "completed"}),
    (5, {"status": " Completed"}),
    (6, {"product": " pen ", "country": "peru "}),
    (7, {"unit_price": 1.01, "order_date": "03/01/2024"}),
    (8, {"quantity": None, "country": None}),
    (9, {"product": "Cable", "category": "Electronics", "unit_price": 10.05}),
    (10, {"product": "Cable", "category": "electronics", "unit_price": 10.05}),
    (11, {"status": "Returned"}),
    (11, {"customer_id": 2, "status": "Pending"}),
    (12, {"customer_id": 9}),
    (12, {"customer_id": 3, "status": "Cancelled"}),
    (13, {"quantity": -2, "status": "Pending"}),
    (14, {"category": None, "quantity": 0, "status": "Pending"}),
]
COLUMNS = [f.name for f in RAW_ORDER_SCHEMA.fields]


def edge_rows():
    rows = []
    for oid, changes in _EDGE_CHANGES:
        r = dict(_BASE, order_id=oid, **changes)
        rows.append(tuple(r[c] for c in COLUMNS))
    return rows


EDGE_GOLD = {
    ("PERU", "CABLE", "electronics"): (10.05, 1, 1, 10.05),
    ("PERU", "CABLE", "Electronics"): (9.05, 1, 1, 9.05),
    ("PERU", "PEN", "Accessories"): (2.01, 2, 2, 1.01),
    (None, "PEN", "Accessories"): (None, None, 1, None),
}

