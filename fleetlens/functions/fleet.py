"""Per-vehicle and per-customer derivations used by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_key, ntz
from fleetlens.rules import API_SERVICE_TYPE, NOT_INSTALLED_AFTER, PLAUSIBLE_INSTALL_AFTER


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_device(device_id: Column | str) -> Column:
    """True when a device serial is recorded: neither null nor ``0``."""
    return F.coalesce(_c(device_id), F.lit("0")) != F.lit("0")


def split_delta(curr: Column | str, prev: Column | str) -> tuple[Column, Column]:
    """(installs, removals): the rise and the fall from ``prev`` to ``curr``.

    Both are at least 0, and both are 0 when either count is null.
    """
    diff = _c(curr) - _c(prev)
    return F.greatest(diff, F.lit(0)), F.greatest(-diff, F.lit(0))


def net_change(installs: Column | str, removals: Column | str) -> Column:
    """Installs minus removals; may be negative."""
    return _c(installs) - _c(removals)


def not_installed(
    device_id: Column | str,
    service_type: Column | str,
    created_at: Column | str,
    after: str = NOT_INSTALLED_AFTER,
    api_service_type: int = API_SERVICE_TYPE,
) -> Column:
    """A vehicle created after ``after`` with neither a device nor an API link.

    Never null: a vehicle without a creation time is not marked.
    """
    cond = (
        ~has_device(device_id)
        & (F.coalesce(_c(service_type), F.lit(0)) != F.lit(api_service_type))
        & (_c(created_at) > ntz(after))
    )
    return F.coalesce(cond, F.lit(False))


def start_time(
    created_at: Column | str, installed_at: Column | str, plausible_after: str = PLAUSIBLE_INSTALL_AFTER
) -> Column:
    """Time a vehicle entered service.

    The install time when the device was fitted before the vehicle record was
    created (and after ``plausible_after``); otherwise the creation time.
    """
    created, installed = _c(created_at), _c(installed_at)
    return F.when((created > installed) & (installed > ntz(plausible_after)), installed).otherwise(created)


def start_month(created_at: Column | str, installed_at: Column | str, not_installed_flag: Column | str) -> Column:
    """``yyyyMM`` of :func:`start_time`; null for a vehicle not installed yet."""
    return F.when(~_c(not_installed_flag), month_key(start_time(created_at, installed_at)))


def end_date(
    in_use: Column | str,
    updated_at: Column | str,
    last_ignition_at: Column | str,
    contract_end: Column | str,
    removed_at: Column | str,
) -> Column:
    """Retirement time of a retired vehicle (``in_use = 0``), null otherwise.

    The first true test wins; a comparison with null is false:
    removal after the last ignition gives the removal date; a contract end
    before the last update gives the contract end; a last ignition before the
    contract end gives the last ignition; otherwise the last update.
    """
    upd, ign, cend, rem = map(_c, (updated_at, last_ignition_at, contract_end, removed_at))
    chosen = (
        F.when(rem > ign, rem)
        .when(cend < upd, cend)
        .when(ign < cend, ign)
        .otherwise(upd)
    )
    return F.when(_c(in_use) == F.lit(0), chosen).otherwise(F.lit(None).cast("timestamp_ntz"))
