"""Job configuration: the run timestamp and thresholds."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """Per-deployment settings. Prices are in DH, areas in m², times in UTC."""

    # Jobs never read the wall clock, so reruns produce the same rows.
    clock: datetime = datetime(2030, 1, 1)
    site: str = "https://listings.example"

    # Scraping
    stop_after_known: int = 5
    expected_harvest: int = 10

    # Cleaning
    min_price: float = 200
    max_monthly_price: float = 150_000
    max_surface: float = 800
    suspect_below_big_city: float = 1_000
    suspect_below_elsewhere: float = 400
    trim_low: float = 0.01
    trim_high: float = 0.99
    trim_min_values: int = 30

    # Blocking data quality checks
    min_bronze_records: int = 5
    min_raw_fill_pct: int = 50
    min_staged_rows: int = 3
    min_clean_rows: int = 2
    min_clean_fill_pct: int = 90
    min_survivor_pct: int = 20

    # Models
    seed: int = 42
    test_pct: int = 20
    folds: int = 5
    # Random forests draw bootstrap samples per partition, so this affects results like the seed.
    # Above 25,000 rows per partition, the task count scales with the data instead.
    forest_partitions: int = 8

    # Streaming
    files_per_batch: int = 1_000

    @property
    def now(self) -> Column:
        """Return ``clock`` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
        return F.expr(f"TIMESTAMP_NTZ '{self.clock.isoformat()}'")


DEFAULTS = Settings()
