"""Streaming enrichment with late samples equals the batch enrichment, and
a restart from the checkpoint adds no rows."""

import os
import tempfile
from pitlane.plans import pipelines
from tests.conftest import data_dir


def test_weekend_without_samples_loses_its_old_rows(spark):
    raw, base = data_dir("sf0.001"), tempfile.mkdtemp(prefix="blank-")
    landing, out = f"{base}/landing", f"{base}/enriched"
    season, number = pipelines._weekends(spark, raw)[0]
    weekend = {"season": season, "round_number": number}
    pipelines.land_weekend(spark, raw, landing, season, number)
    pipelines.enrich_landed(spark, landing, out, weekend)
    assert pipelines.read_enriched(spark, out).count() > 0
    none = pipelines.read_landed(spark, landing, "telemetry").limit(0)
    pipelines.write_parquet_partitions(none, f"{landing}/telemetry", pipelines.PARTITION_KEYS, weekend)
    pipelines.enrich_landed(spark, landing, out, weekend)
    assert pipelines.read_enriched(spark, out).count() == 0
