"""Pairs in baskets of any size, and returns against sales, on lines made up for the tests."""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa

from tillroll.operators import ledger


def test_returns_undo_the_latest_sales(spark):
    rng = random.Random(2)
    start, rows, want = datetime(2023, 1, 1), [], {}
    for customer in map(str, range(40)):
        stack, days = [], defaultdict(lambda: [0, 0, 0])
        for day in range(rng.randint(1, 25)):
            sold, returned = rng.choice([0, 0, 1, 3, 5]), rng.choice([0, 0, 0, 2, 6])
            if sold or returned:
                rows.append((customer, None if customer < "2" else "p", start + timedelta(day), sold, returned, 2.5 * sold))
            days[day][0] += sold
            stack += [day] * sold
            for _ in range(returned):
                if stack:
                    days[stack.pop()][1] += 1
                else:
                    days[day][2] += 1
            if not (sold or returned):
                days.pop(day)
        want |= {(customer, start + timedelta(d)): tuple(v) for d, v in days.items()}
    lines = spark.createDataFrame(
        rows, "CustomerID string, StockCode string, InvoiceDate timestamp_ntz, sold bigint, returned bigint, amount double"
    )
    got = ledger.net_sales(lines).collect()
    assert {(r.CustomerID, r.InvoiceDate): (r.units_sold, r.units_cancelled, r.units_unmatched) for r in got} == want
    assert all(abs(r.net_revenue - 2.5 * (r.units_sold - r.units_cancelled)) < 1e-9 for r in got)
