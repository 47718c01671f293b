"""Property tests: the typing rules agree with a plain restatement on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from freightline.operators import shipments as sh

DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2035, 12, 31)).map(lambda d: d.isoformat()),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.from_regex(r"\A\d{2}/\d{2}/\d{4}\Z"),
    st.from_regex(r"\A\d{4}-\d{2}-\d{2}\Z"),
    st.text(max_size=12),
    st.none(),
)
COST_TEXT = st.one_of(
    st.decimals(min_value=-10000, max_value=100000, places=2, allow_nan=False).map(str),
    st.sampled_from(["N/A", "", "0.00", "-0.00", "12", "1,000.00", "1e3", " 5.00"]),
    st.none(),
)


def _delivery(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def _cost(text):
    if text is None or not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    return float(text)


def _category(cost):
    if cost is not None and cost < 500:
        return "Low"
    if cost is not None and cost < 2000:
        return "Medium"
    return "High"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(DATE_TEXT, DATE_TEXT, COST_TEXT), min_size=1, max_size=40))
def test_typing_and_enrichment_match_restatement(spark, rows):
    lines = spark.createDataFrame(
        [(f"S{i}", "C", p, a, c) for i, (p, a, c) in enumerate(rows)],
        "shipment_id string, carrier string, planned_delivery string, actual_delivery string, cost_usd string",
    )
    typed = {r.shipment_id: r for r in sh.type_shipments(lines).collect()}
    silver = {r.shipment_id: r for r in sh.silver_shipments(lines).collect()}
    for i, (p, a, c) in enumerate(rows):
        key = f"S{i}"
        planned, actual, cost = _delivery(p), _delivery(a), _cost(c)
        assert typed[key].planned_delivery == planned and typed[key].actual_delivery == actual
        assert typed[key].cost_usd == cost
        if planned is None or actual is None:
            assert key not in silver
            continue
        row = silver[key]
        transit = (actual.date() - planned.date()).days
        assert (row.transit_days, row.is_delayed) == (transit, actual > planned)
        assert row.delay_days == (transit if actual > planned else 0)
        assert row.cost_category == _category(cost)
