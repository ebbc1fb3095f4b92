"""Test mapping codes to the latest edition across long chains of editions."""

import datetime

from sectorlink.plans import editions
from tests.support import assert_same_rows, create_df

N_EDITIONS = 12


def test_traverses_only_reported_and_changed_codes(spark, monkeypatch):
    edition_ids = range(1, N_EDITIONS + 1)
    edition_chain = [
        (n, "Instituto", n - 1, datetime.date(2000 + n, 1, 1)) for n in edition_ids
    ]
    unchanged = [
        (n, code, str(code), f"Atividade {code}")
        for n in edition_ids
        for code in range(10, 90)
    ]
    # Meat is renumbered twice, and its original code is later reused for fish. Milk is dropped.
    meat = [
        (n, 1, "101" if n < 4 else "102" if n < 9 else "103", "Carne")
        for n in edition_ids
    ]
    fish = [(n, 2, "101", "Pescado") for n in edition_ids if n >= 6]
    milk = [(n, 3, "115", "Leite") for n in edition_ids if n < 7]
    expected = [
        (1, "101", 12, "103", 11),
        (4, "101", 12, "10", 8),
        (5, "101", 12, "101", 7),
        (2, "115", 12, "11", 10),
        (3, "50", 12, "50", 9),
        (3, "99", 12, None, 9),
        (3, None, 12, None, 9),
        (12, "99", 12, "99", 0),
        (77, "101", 77, "101", 0),
        (None, "101", None, "101", 0),
    ]
    node_counts = []
    original_find_roots = editions.find_roots

    def spy_find_roots(nodes, *columns):
        node_counts.append(nodes.count())
        return original_find_roots(nodes, *columns)

    monkeypatch.setattr(editions, "find_roots", spy_find_roots)
    reported_codes = [row[:2] for row in expected]
    schema = "edition_id bigint, row_no bigint, cnae string, cnae_descr string"
    latest_df = editions.map_to_latest_edition(
        create_df(spark, "edition_id bigint, cnae string", reported_codes),
        create_df(spark, schema, unchanged + meat + fish + milk),
        create_df(spark, "editions", edition_chain),
    )
    assert_same_rows(
        [row for row in latest_df.collect() if row[:2] in reported_codes], expected
    )
    assert sum(node_counts) < 3 * N_EDITIONS
