"""End-to-end tests of the tables, column names and types that jobs produce from the sample data."""

import pytest
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID, PARENT_ID, ROOT_ID, ROW_ID
from quayside.plans import ledger, listings
from quayside.queries.workspace import InputTables, split_into_two_loads
from tests.support.comparing import rows


@pytest.fixture
def samples(spark, sample_root):
    return InputTables(spark, str(sample_root / "sf0.01"))


def assert_referential_integrity(dataset, root_table):
    """Assert that row ids are unique, child rows have a parent and a root, and root rows belong to a completed load."""
    root_df = dataset.scan(root_table)
    assert root_df.join(
        ledger.completed_loads(dataset, root_table), LOAD_ID, "left_anti"
    ).isEmpty()
    for table, parent in ledger.stored_schema(dataset, root_table).parents.items():
        table_df = dataset.scan(table)
        assert table_df.select(F.count_distinct(ROW_ID) == F.count("*")).first()[0]
        for foreign_key, ancestor_df in (
            ((PARENT_ID, dataset.scan(parent)), (ROOT_ID, root_df)) if parent else ()
        ):
            assert table_df.join(
                ancestor_df.select(F.col(ROW_ID).alias(foreign_key)),
                foreign_key,
                "left_anti",
            ).isEmpty()


def test_listings_schema_evolves_with_variant_columns_and_nested_tables(samples, files):
    loads = split_into_two_loads(samples.payloads(), "fetched_at")
    first, second = (
        listings.merge_listings(payloads_df, files, name).schema
        for name, payloads_df in loads.items()
    )
    assert (
        first.tables["listings"]["sold_at"],
        second.tables["listings"]["sold_at"],
    ) == (None, "timestamp")
    assert second.tables["listings"].items() >= {
        ("seller__rating_average", "bigint"),
        ("seller__rating_average__v_double", "double"),
        ("created_at__date", "timestamp"),
        ("registration_date", "text"),
    }
    assert (
        second.parents["listings__price_score__uniform_price_percentiles"] == "listings"
    )
    assert (
        second.parents["listings__images__renditions__formats"]
        == "listings__images__renditions"
    )
    assert rows(files.scan("listings_quarantine").select("reason").distinct()) == [
        ("no_key",),
        ("unreadable",),
    ]
    assert_referential_integrity(files, "listings")
