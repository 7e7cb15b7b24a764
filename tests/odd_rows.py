"""Synthetic edge-case rows, many deliberately invalid, that are appended to the sample tables for testing."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**62 + 1

INVALID_DATES = [
    "",
    "n/a",
    "2019-02-30",
    "2019-3-7",
    "2019-03-7 ",
    "2019-03-7T",
    " 2019-03-07",
    "2019-03-07\n",
    "2019-03-07 00:00:00",
    "17/03/2019",
    "0000-01-01",
    "+019-03-07",
    "２０１９-03-07",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    "Web",
    "web ",
    "é",
    "\U0001f600",
    "～",
    'a, "b"\nc',
    "a\r\nb\r",
    "back\\",
    "#1",
]


def make_line(
    order_date,
    client_id,
    product=1,
    amount=10.0,
    quantity=1,
    channel="web",
    branch=1,
    invoiced="same day",
):
    """Return a raw sales line as a tuple in the table's column order."""
    return (
        order_date,
        order_date if invoiced == "same day" else invoiced,
        product,
        client_id,
        amount,
        quantity,
        channel,
        branch,
    )


LINES = [
    *[make_line(day, 1, invoiced="2019-04-01") for day in INVALID_DATES],
    *[
        make_line("2019-01-01", 1, invoiced=day)
        for day in [*INVALID_DATES, None, "2018-12-31"]
    ],
    *[
        make_line("2019-01-02", 1, amount=amount)
        for amount in (NAN, INF, -INF, None, 0.0, -0.0, -5.0)
    ],
    *[
        make_line("2019-01-03", 1, **{column: -1})
        for column in ("product", "quantity", "branch")
    ],
    *[
        make_line("2019-01-04", 1, **{column: None})
        for column in ("product", "quantity", "branch", "channel")
    ],
    *[make_line("2019-01-05", 1, channel=text) for text in EDGE_CASE_TEXTS],
    *[
        make_line(day, client_id)
        for day in ("2019-01-06", "2019-02-06")
        for client_id in (None, -1, 99, LARGE_ID)
    ],
    make_line(None, 1, invoiced="2019-01-01"),
    # Duplicate lines for a client that appears three times in the client table.
    *[make_line("2019-08-01", 2)] * 5,
    make_line("2019-09-25", 2, channel="a later channel"),
    # Two order dates, the second containing only a refund.
    make_line("2019-05-01", 3),
    make_line("2019-05-01", 3, product=2),
    make_line("2019-05-09", 3, amount=-10.0),
    # No line has a unit price (zero or null quantity) or a branch.
    make_line("2019-01-01", 4, product=3, quantity=0, branch=None),
    make_line("2019-01-03", 4, product=3, quantity=None, branch=None),
    # Inactive for exactly 1.5 times the longest gap between orders.
    make_line("2019-08-03", 5),
    make_line("2019-08-23", 5),
    # Churned at the end of January, reactivated on February 1 and churned again by the end of February.
    *[make_line(day, 6) for day in ("2019-01-27", "2019-01-28", "2019-02-01")],
    # Late-arriving invoices: one adds a second order date, the other splits a stored gap between orders.
    make_line("2019-06-01", 7),
    make_line("2019-05-01", 7, invoiced="2019-09-02"),
    *[make_line(day, 8) for day in ("2019-01-01", "2019-07-01")],
    make_line("2019-04-01", 8, invoiced="2019-09-10"),
    # These dates span months with no orders.
    *[make_line(day, 9) for day in ("2016-01-30", "2016-01-31", "2016-06-15")],
    make_line(None, 10, invoiced=None),
    # Two clients with identical order histories.
    *[
        make_line(day, client_id, product=4)
        for day in ("2019-02-01", "2019-03-01", "2019-09-20")
        for client_id in (11, 12)
    ],
]
CLIENTS = [
    *[
        (client_id, "high")
        for client_id in (1, 2, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, LARGE_ID, -1, None)
    ],
    (2, None),
    (4, ""),
    (None, None),
    *[(50 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
]
REQUESTS = [
    (client_id,)
    for client_id in (1, 1, 2, 3, 4, 7, 10, 50, 99, -1, None, None, LARGE_ID)
]
MATRIX = [
    *[
        (-1 - i, *[0.5] * 12, target)
        for i, target in enumerate([0.0, 1.0] * 6 + [None, None, NAN, INF])
    ],
    *[
        (-50 - i, value, *[0.1] * 11, 1.0)
        for i, value in enumerate([None, NAN, INF, -INF, -0.0, 0.0, 1e-300])
    ],
    (-70, None, *[0.1] * 11, None),
    (LARGE_ID, *[1e6] * 12, 1.0),
    (LARGE_ID + 1, *[-1e6] * 12, None),
]
EMBEDDINGS = [
    (-1, None, 1),
    (-2, [0.5] * 63, 1),
    (-3, [0.5] * 64, None),
    *[
        (-4 - i, [value] + [0.5] * 63, 1)
        for i, value in enumerate([None, NAN, INF, -INF])
    ],
    *[(-10 - i, [0.25] * 64, i % 3) for i in range(8)],
]
EDGE_CASE_ROWS_BY_TABLE = {
    "transaction_lines": LINES,
    "client_relations": CLIENTS,
    "score_requests": REQUESTS,
    "labelled_matrix": MATRIX,
    "embeddings": EMBEDDINGS,
    "network_inputs": [],
    "network_weights": [],
}


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for name, rows in EDGE_CASE_ROWS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, to_arrow_table(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
