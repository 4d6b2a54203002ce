"""Calendar helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_LABEL = r"([0-9]{4})-Q([1-4])"
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


@dataclass(frozen=True, order=True)
class Quarter:
    """A calendar quarter, indexed so that consecutive quarters differ by one."""

    index: int

    @classmethod
    def parse(cls, label: str) -> Quarter:
        match = re.fullmatch(QUARTER_LABEL, label)
        if not match:
            raise ValueError(f"a quarter is written like 2024-Q1, not {label!r}")
        return cls(int(match[1]) * 4 + int(match[2]) - 1)

    @classmethod
    def containing(cls, dt: datetime) -> Quarter:
        dt = as_utc(dt)
        return cls((dt.year * 12 + dt.month - 1) // 3)

    @property
    def label(self) -> str:
        return f"{self.index // 4:04d}-Q{self.index % 4 + 1}"

    @property
    def start(self) -> datetime:
        return datetime(self.index // 4, self.index % 4 * 3 + 1, 1)

    @property
    def end(self) -> datetime:
        """The quarter's last whole second."""
        return self.following.start - timedelta(seconds=1)

    @property
    def following(self) -> Quarter:
        return Quarter(self.index + 1)

    def through(self, last: Quarter) -> list[Quarter]:
        return [Quarter(index) for index in range(self.index, last.index + 1)]


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(sep=' ')}'")


def epoch_micros(time_col: str) -> Column:
    return F.expr(f"(`{time_col}` - {_EPOCH}) div {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def period_index(time_col: str, period: timedelta) -> Column:
    """Return the number of periods since the Unix epoch, rounded toward negative infinity."""
    micros = epoch_micros(time_col)
    period_micros = F.lit(to_micros(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def epoch_seconds(time_col: str) -> Column:
    return period_index(time_col, timedelta(seconds=1))


def period_start(time_col: str, period: timedelta) -> Column:
    return from_epoch_micros(period_index(time_col, period) * to_micros(period))


def is_night(time_col: str) -> Column:
    return F.hour(time_col).isin(*NIGHT_HOURS)


def format_iso_timestamp(time_col: str) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits or none for whole seconds."""
    text = F.replace(F.col(time_col).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def month_label(time_col: str) -> Column:
    return F.concat(
        _zero_pad(F.year(time_col), 4), F.lit("-"), _zero_pad(F.month(time_col), 2)
    )


def quarter_label(time_col: Column | str) -> Column:
    """Return the calendar quarter label of a date or timestamp, such as '2024-Q1'."""
    return F.concat(_zero_pad(F.year(time_col), 4), F.lit("-Q"), F.quarter(time_col))


def quarter_index(time_col: Column | str) -> Column:
    """Return the `Quarter.index` of a date or timestamp."""
    return F.year(time_col) * 4 + F.quarter(time_col) - 1


def parse_quarter(label: Column | str) -> Column:
    """Parse a quarter label into a `Quarter.index`, returning null if it is malformed."""
    year, quarter = (
        F.regexp_extract(label, rf"\A{QUARTER_LABEL}\z", group).try_cast("int")
        for group in (1, 2)
    )
    return year * 4 + quarter - 1


def quarter_start(index: Column) -> Column:
    first_day = F.make_date(F.floor(index / 4).cast("int"), index % 4 * 3 + 1, F.lit(1))
    return first_day.cast("timestamp_ntz")


def quarter_end(index: Column) -> Column:
    """Return the last whole second of the quarter."""
    return quarter_start(index + 1) - F.expr("INTERVAL 1 SECOND")


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
