"""Labelled bands for bucketing daily averages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Ascending bands of ``column``: (label, exclusive upper bound) pairs and a catch-all label."""

    column: str
    below: tuple[tuple[str, float], ...]
    rest: str

    @property
    def labels(self) -> list[str]:
        """All labels, from the lowest band to the highest."""
        return [*(label for label, _ in self.below), self.rest]

    def label(self) -> Column:
        """Return each row's band label. Null and NaN match no bound, so they get the last band."""
        value = F.col(self.column)
        return F.coalesce(
            *(F.when(value < upper_bound, label) for label, upper_bound in self.below),
            F.lit(self.rest)
        )


# Dashboard bands: temperature in degrees Celsius, humidity in percent.
TEMPERATURE_BANDS = Bands(
    "avg_temperature", (("cold", 10), ("mild", 20), ("warm", 28)), "hot"
)
HUMIDITY_BANDS = Bands(
    "avg_humidity", (("dry", 30), ("comfortable", 60), ("humid", 80)), "very_humid"
)
