"""Breach rules, bounds and the texts of alert rows.

``mu`` is the baseline mean, ``sigma`` its deviation, ``k`` the sigma multiplier and ``p`` the
fractional threshold. A value breaches high when it is above both ``mu + k*sigma`` and
``mu + mu*p``. The stored detectors' low rule needs ``mu - mu*p < v < mu - k*sigma`` ('band'):
it fires on moderate drops only. ``'symmetric'`` uses ``v < mu - mu*p`` instead, so severe drops
alert too. All comparisons are strict; NULL or NaN operands never alert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import number_text


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sigma_bounds(mu: Column | str, sigma: Column | str, k: float) -> tuple[Column, Column]:
    mu, sigma = _c(mu), _c(sigma)
    return mu + sigma * F.lit(k), mu - sigma * F.lit(k)


def percentage_bounds(mu: Column | str, p: float) -> tuple[Column, Column]:
    mu = _c(mu)
    return mu + mu * F.lit(p), mu - mu * F.lit(p)


def bound_columns(mu: str, sigma: str, k: float, p: float) -> dict[str, Column]:
    upper, lower = sigma_bounds(mu, sigma, k)
    upper_p, lower_p = percentage_bounds(mu, p)
    return {"upper_bound": upper, "lower_bound": lower,
            "upper_bound_percentage": upper_p, "lower_bound_percentage": lower_p}


def _finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def high_breach(v: Column | str, mu: Column | str, sigma: Column | str, k: float, p: float) -> Column:
    v, mu, sigma = _c(v), _c(mu), _c(sigma)
    upper, _ = sigma_bounds(mu, sigma, k)
    upper_p, _ = percentage_bounds(mu, p)
    return _finite(v, mu, sigma) & (v > upper) & (v > upper_p)


def low_breach(v: Column | str, mu: Column | str, sigma: Column | str, k: float, p: float,
               rule: str = "band") -> Column:
    v, mu, sigma = _c(v), _c(mu), _c(sigma)
    _, lower = sigma_bounds(mu, sigma, k)
    _, lower_p = percentage_bounds(mu, p)
    if rule == "band":
        pct = v > lower_p
    elif rule == "symmetric":
        pct = v < lower_p
    else:
        raise ValueError(f"unknown low rule {rule!r}")
    return _finite(v, mu, sigma) & (v < lower) & pct


def breach(v: Column | str, mu: Column | str, sigma: Column | str, k: float, p: float,
           sides: str = "both", low_rule: str = "band") -> Column:
    """The row filter of a detector: high, or (with ``sides='both'``) high or low."""
    high = high_breach(v, mu, sigma, k, p)
    if sides == "high":
        return high
    if sides != "both":
        raise ValueError(f"unknown sides {sides!r}")
    return high | low_breach(v, mu, sigma, k, p, low_rule)


def breached_threshold(v: Column | str, mu: Column | str, sigma: Column | str, k: float, digits: int) -> Column:
    """The rounded upper sigma bound if the value is above it, otherwise the lower one."""
    v = _c(v)
    upper, lower = sigma_bounds(mu, sigma, k)
    return F.round(F.when(v > upper, upper).otherwise(lower), digits)


def alert_flag(v: Column | str, mu: Column | str, sigma: Column | str, k: float) -> Column:
    v = _c(v)
    upper, lower = sigma_bounds(mu, sigma, k)
    return (v > upper) | (v < lower)


def alert_message(v: Column | str, mu: Column | str, sigma: Column | str, k: float, digits: int,
                  *, k_text: str, below_mean: Column | None = None) -> Column:
    """``value (V) K std devs above|below mean (M)``, V and M rounded and as shortest text.

    ``below_mean`` replaces M in the 'below' text when given.
    """
    v, mu = _c(v), _c(mu)
    upper, _ = sigma_bounds(mu, sigma, k)
    vt = number_text(F.round(v, digits), digits)
    mt = number_text(F.round(mu, digits), digits)
    head = F.concat(F.lit("value ("), vt, F.lit(") "), F.lit(k_text), F.lit(" std devs "))
    above = F.concat(head, F.lit("above mean ("), mt, F.lit(")"))
    below = F.concat(head, F.lit("below mean ("), mt if below_mean is None else below_mean, F.lit(")"))
    return F.when(v > upper, above).otherwise(below)
