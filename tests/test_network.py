"""Test the network jobs against brute-force reference implementations."""

import datetime as dt
from collections import defaultdict

from ledgerloom.plans import network
from tests.support import graphs
from tests.support.compare import assert_same_rows, query

PAYMENTS_SQL = """(SELECT lower(hex(contract_address)) AS token, lower(hex(from_address)) AS src,
    lower(hex(to_address)) AS dst, epoch_us(evt_block_time) AS time
    FROM token_transfers WHERE raw_amount > 0 AND from_address != to_address)"""
NON_WALLET_ADDRESSES_SQL = """(SELECT lower(hex(contract_address)) FROM protocol_contracts WHERE contract_address IS NOT NULL
    UNION SELECT repeat('0', 40))"""
WALLET_PAYMENTS_SQL = f"FROM {PAYMENTS_SQL} WHERE src NOT IN {NON_WALLET_ADDRESSES_SQL} AND dst NOT IN {NON_WALLET_ADDRESSES_SQL}"


def test_wallet_clusters(spark, data_dir):
    edges = query(data_dir, f"SELECT src, dst {WALLET_PAYMENTS_SQL}")
    assert_same_rows(
        network.wallet_clusters(spark, data_dir),
        graphs.find_connected_components(edges),
    )


def test_address_influence(spark, data_dir):
    edges = set(query(data_dir, f"SELECT src, dst FROM {PAYMENTS_SQL}"))
    assert_same_rows(
        network.address_influence(spark, data_dir), graphs.page_rank(edges, 20)
    )


def test_circular_flow_groups(spark, data_dir):
    edges_by_token, expected = defaultdict(list), []
    for token, *edge in query(
        data_dir, f"SELECT token, src, dst {WALLET_PAYMENTS_SQL} AND token IS NOT NULL"
    ):
        edges_by_token[token].append(edge)
    for token, edges in edges_by_token.items():
        for node, component in graphs.find_strongly_connected_components(edges).items():
            is_closed = all(
                (src in component) == (dst in component) for src, dst in edges
            )
            expected.append((token, node, min(component), len(component), is_closed))
    assert_same_rows(network.circular_flow_groups(spark, data_dir), expected)


def test_watched_funds_trace(spark, data_dir):
    watchlist_sql = """SELECT lower(line_text[3:]) FROM upload_lines
        WHERE file_name = 'watch_list.csv' AND regexp_full_match(line_text, '0x[0-9a-fA-F]{40}')"""
    watchlist = {address for (address,) in query(data_dir, watchlist_sql)}
    edges = query(
        data_dir,
        f"SELECT src, dst, time FROM {PAYMENTS_SQL} WHERE time NOTNULL AND src NOT IN {NON_WALLET_ADDRESSES_SQL}",
    )
    arrivals = graphs.compute_earliest_arrivals(edges, watchlist)
    tainted_edges = [
        (dst, time, src)
        for src, dst, time in edges
        if src in arrivals and arrivals[src] <= time
    ]
    first_inflows = {
        dst: (time, src)
        for dst, time, src in sorted(tainted_edges, reverse=True)
        if dst not in watchlist
    }
    epoch = dt.datetime(1970, 1, 1)
    expected = [
        (dst, epoch + dt.timedelta(microseconds=time), src)
        for dst, (time, src) in first_inflows.items()
    ]
    assert_same_rows(network.watched_funds_trace(spark, data_dir), expected)
