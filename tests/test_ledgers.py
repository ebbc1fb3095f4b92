"""Test the storage layout of the ledger that tracks ingested files."""

from sectorlink.plans.uploads import SheetStore
from tests.support import assert_same_rows, create_df


def test_ledger_writes_many_editions_to_a_single_file(spark, tmp_path):
    ledger = SheetStore(spark, str(tmp_path)).ledger
    entries = [(edition_id, "long") for edition_id in range(100)]
    ledger.upsert(create_df(spark, "edition_id bigint, file_kind string", entries))
    assert len(ledger.read().inputFiles()) == 1
    assert_same_rows(ledger.read(), entries)
