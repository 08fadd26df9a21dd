"""Reports against plain-Python versions, on the lake tables and on their odd copies (nulls, repeats, ties)."""

import os

import pytest

from lakeshape.plans import (
    account_history, accounts, clean_events, contacts, ingest_coverage, mailing_reports, orders, product_sales, shoppers, status_history,
)
from tests import plain
from tests.oracle import _key, norm

CASES = {
    "time_to_open": mailing_reports.time_to_open_query,
    "link_clicks": mailing_reports.link_clicks_query,
    "delivery_problems": mailing_reports.delivery_problems_query,
    "clean_events": clean_events.clean_events_query,
    "shopper_groups": shoppers.shopper_groups_query,
    "status_history": status_history.status_history_query,
    "product_orders_daily": product_sales.product_orders_daily_query,
    "product_pairs": product_sales.product_pairs_query,
    "order_attribution": contacts.order_attribution_query,
    "ingest_coverage": ingest_coverage.ingest_coverage_query,
    "field_profile": orders.documents_profile_query,
}


def comparable(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_the_plain_version(spark, data_root, name, lake):
    folder = os.path.join(data_root, lake)
    got, want = comparable(CASES[name](spark, folder).collect()), comparable(getattr(plain, name)(folder))
    assert len(got) == len(want)
    assert [pair for pair in zip(got, want, strict=True) if pair[0] != pair[1]][:3] == []


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_account_history_ranks_every_version(spark, data_root, lake):
    folder = os.path.join(data_root, lake)
    history = account_history.account_history_query(spark, folder).collect()
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    valid = accounts.valid_accounts(accounts.records(lines)).selectExpr("*", "try_cast(updated_at AS timestamp) AS at").collect()
    found = {}
    for r in valid:
        rank = plain.low(plain.seconds(r.updated_at), r.file_modified_at, r.source_file, r.line_no)
        found.setdefault(tuple(r)[:8], []).append(rank)
    want, by_account = [], {}
    for version, ranks in found.items():
        by_account.setdefault(version[0], []).append((max(ranks), len(ranks), version))
    for own in by_account.values():
        for no, (rank, n, version) in enumerate(sorted(own, key=lambda v: v[0]), 1):
            want.append((version[0], no, *version[1:], n, rank[2][1], rank[3][1], no == len(own)))
    assert comparable(history) == comparable(want)
    loaded = [(r.account_id, *tuple(r)[2:9]) for r in history if r.is_loaded]
    assert comparable(loaded) == comparable(accounts.csv_to_key_value_query(spark, folder).collect())


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_nested_table_set(spark, data_root, lake):
    folder = os.path.join(data_root, lake)
    docs = orders.documents(spark.read.parquet(f"{folder}/order_docs.parquet"))
    want = []
    for table, build in orders.NESTED_BUILDERS.items():
        built = build(docs)
        order = "id" if "header" in table else "order_id"
        want.append((table, built.count(), built.select(order).where(f"{order} IS NOT NULL").distinct().count()))
    assert sorted(tuple(r) for r in orders.normalize_nested_query(spark, folder).collect()) == sorted(want)


def test_contacts_of_every_source(spark, lake_mid):
    got = {r.address: r for r in contacts.contact_directory_query(spark, lake_mid).collect()}
    found = {}

    def contact(text):
        return found.setdefault(plain.address(text), {"accounts": 0, "campaigns": set(), "orders": 0, "engaged": [], "ordered": []})

    for r in accounts.csv_to_key_value_query(spark, lake_mid).collect():
        contact(r.email)["accounts"] += 1
    for r in plain.events(lake_mid):
        if r["type"] in plain.TRACKED:
            own, at = contact(r["recipient"]), plain.seconds(r["created"])
            own["campaigns"].add(r["emailCampaignId"])
            own["engaged"] += [at] if r["type"] in ("OPEN", "CLICK") and at is not None else []
    for r in plain.current_orders(lake_mid):
        own, at = contact((r["billing_address"] or {}).get("email")), plain.mail_time(r["date_created"])
        own["orders"] += 1
        own["ordered"] += [at] if at else []
    found.pop(None, None)
    assert got.keys() == found.keys()
    for address, own in found.items():
        r = got[address]
        assert (r.accounts, r.campaigns, r.orders) == (own["accounts"], len(own["campaigns"] - {None}), own["orders"])
        assert norm(r.last_ordered_at) == norm(max(own["ordered"], default=None))
        assert (r.last_engaged_at is None) == (not own["engaged"])
        if own["engaged"]:
            assert r.last_engaged_at.replace(tzinfo=plain.UTC).timestamp() == max(own["engaged"])
