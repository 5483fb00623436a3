"""A finished load is served again when its run is resumed."""

from tidewater.plans.customers import ingest_customers
from tidewater.plans.ingestion import IngestionRun


def test_a_resumed_run_skips_the_load_and_returns_the_table(spark, sf001, scratch):
    def run():
        return IngestionRun(spark, "run-1", f"{scratch}/warehouse", f"{scratch}/markers")

    first = ingest_customers(spark, sf001, run())
    resumed = run()
    again = ingest_customers(spark, sf001, resumed)
    assert again.count() == first.count() > 0
    assert resumed.ingest("customers", "raw.customers", lambda: 1 / 0) == "skipped"
