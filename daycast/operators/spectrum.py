"""Spectral analysis of daily time series. Spark builds and distributes the series; NumPy runs the FFT on each."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.columns import DATE, SALES
from daycast.operators.series import collect_series_arrays
from daycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

DAYS_PER_YEAR = 365.2425
DETREND_METHODS = ("linear", "constant", "none")

# A series with detrended variance below this threshold has no cycles, only floating-point noise.
_FLAT_VARIANCE_TOLERANCE = 1e-9


def _one_sided_power(values: np.ndarray, detrend: str) -> np.ndarray:
    n = len(values)
    if detrend != "none":
        values = values - values.mean()
    if detrend == "linear":
        time = np.arange(n) - (n - 1) / 2
        values = values - time * (time @ values) / (time @ time)
    power = np.abs(np.fft.rfft(values) / n) ** 2
    power[1 : (n + 1) // 2] *= 2
    if detrend != "none":
        power[0] = 0.0
    return power


def _spectra(
    series: DataFrame, keys: Sequence[str], detrend: str, min_days: int
) -> DataFrame:
    """Return one row per series and harmonic ``k``, with the series' length and total power."""
    if detrend not in DETREND_METHODS:
        raise ValueError(f"detrend must be one of {DETREND_METHODS}, not {detrend!r}")

    @F.pandas_udf("powers array<double>, total_power double")
    def compute_spectrum(arrays: pd.Series) -> pd.DataFrame:
        powers = [_one_sided_power(values, detrend) for values in arrays]
        return pd.DataFrame(
            {"powers": powers, "total_power": [power.sum() for power in powers]}
        )

    arrays = (
        collect_series_arrays(series, keys, DATE)
        .withColumn("days", F.size(SALES))
        .where(F.col("days") >= min_days)
    )
    return arrays.select(
        *keys, "days", compute_spectrum(SALES).alias("spectrum")
    ).select(
        *keys,
        "days",
        "spectrum.total_power",
        F.posexplode("spectrum.powers").alias("k", "power"),
    )


def periodogram(
    series: DataFrame, keys: Sequence[str], detrend: str = "linear"
) -> DataFrame:
    """Compute the one-sided power spectrum of each series of at least three days, in cycles per year.

    Values are assumed to be evenly spaced. The powers sum to the variance of the detrended series.
    """
    frequency = F.col("k") * DAYS_PER_YEAR / F.col("days")
    spectra = _spectra(series, keys, detrend, min_days=3)
    return spectra.select(*keys, "k", frequency.alias("frequency"), "power")


def dominant_cycles(
    series: DataFrame, keys: Sequence[str], top: int = 3, min_days: int = 28
) -> DataFrame:
    """Return the ``top`` cycles by power for each non-flat series of at least ``min_days`` days."""
    spectra = _spectra(series, keys, "linear", min_days)
    cycles = spectra.where(
        (F.col("k") > 0) & (F.col("total_power") >= _FLAT_VARIANCE_TOLERANCE)
    )
    variance_share = F.col("power") / F.col("total_power")
    # Compare variance shares to nine decimal places and break ties in favour of the longer period.
    rank_window = Window.partitionBy(*keys).orderBy(
        F.rint(variance_share * 1e9).desc(), "k"
    )
    ranked = cycles.select(
        *keys,
        F.row_number().over(rank_window).alias("cycle_rank"),
        "k",
        (F.col("days") / F.col("k")).alias("period_days"),
        "power",
        variance_share.alias("variance_share"),
    )
    return ranked.where(F.col("cycle_rank") <= top)
