"""Blending a current figure with a prior while the sample is small."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blend_with_prior(cur: Column, prev: Column, n: Column, threshold: float) -> Column:
    """a * cur + (1 - a) * prev with a = min(n / threshold, 1).

    A NULL prior gives ``cur``; a NULL current figure gives ``prev``.
    """
    a = F.least(n.cast("double") / F.lit(float(threshold)), F.lit(1.0))
    return (F.when(prev.isNull(), cur)
            .when(cur.isNull(), prev)
            .otherwise(a * cur + (F.lit(1.0) - a) * prev))


def shrink_to_mean(mean: Column, n: Column, mu: float, k: float) -> Column:
    """(mean * n + mu * k) / (n + k); a NULL mean stays NULL."""
    return (mean * n.cast("double") + F.lit(mu * k)) / (n.cast("double") + F.lit(float(k)))


def shrink_to_baseline(raw: Column, base: Column, n: Column, k: float) -> Column:
    """``base`` when n = 0 or ``raw`` is NULL, else (raw * n + base * k) / (n + k); NULL base gives NULL."""
    nd = n.cast("double")
    return (F.when(base.isNull(), F.lit(None).cast("double"))
            .when((n == 0) | raw.isNull(), base)
            .otherwise((raw * nd + base * F.lit(float(k))) / (nd + F.lit(float(k)))))


def fit_score(split: Column, overall: Column, n: Column, min_n: float, full_n: float) -> Column:
    """(split - overall) * min(n / full_n, 1); 0 when n < min_n or either mean is NULL."""
    scale = F.least(n.cast("double") / F.lit(float(full_n)), F.lit(1.0))
    return (F.when(n.isNull() | (n < F.lit(min_n)) | split.isNull() | overall.isNull(), F.lit(0.0))
            .otherwise((split - overall) * scale))
