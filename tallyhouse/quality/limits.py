"""Data quality limits for validating submitted files."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.tallyhouse.quality."


class QualityError(Exception):
    """Raised when data breaches a quality limit and the run is configured to fail on a breach."""


@dataclass(frozen=True)
class QualityLimits:
    max_missing_pct: float = 20
    max_duplicate_pct: float = 5
    max_outliers: int = 50
    min_score: float = 80
    fail_on_breach: bool = False

    @classmethod
    def from_session(cls, spark: SparkSession) -> "QualityLimits":
        """The limits configured as ``spark.tallyhouse.quality.*``, with defaults for the rest."""

        def get_conf(name: str, default: object) -> str:
            return spark.conf.get(SETTING_PREFIX + name, str(default))

        return cls(
            max_missing_pct=float(get_conf("maxMissingPct", cls.max_missing_pct)),
            max_duplicate_pct=float(get_conf("maxDuplicatePct", cls.max_duplicate_pct)),
            max_outliers=int(get_conf("maxOutliers", cls.max_outliers)),
            min_score=float(get_conf("minScore", cls.min_score)),
            fail_on_breach=get_conf("failOnBreach", cls.fail_on_breach).lower()
            == "true",
        )
