"""Table creation in a catalog namespace."""

from tradewind.sources.catalog import create_tables


def test_create_tables_is_repeatable(spark, tmp_path):
    names = create_tables(spark, "market_test", str(tmp_path))
    again = create_tables(spark, "market_test", str(tmp_path))
    assert names == again == ["market_test.raw_financial_data", "market_test.aggregated_financial_data"]
    cols = [c.name for c in spark.catalog.listColumns("raw_financial_data", "market_test")]
    assert cols == ["symbol", "timestamp", "price", "volume", "written_at", "day"]
