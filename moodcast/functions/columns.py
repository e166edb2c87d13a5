"""Column expressions shared by the operators.

All are built-in Spark expressions evaluated in the JVM; none needs a
Python UDF. Most compile into whole-stage generated code; the p-value call
runs only on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp01(c: ColumnOrName, default: float = 0.0) -> Column:
    """Null to ``default``, then clamp to [0, 1].

    ``coalesce`` must come first: ``least``/``greatest`` skip nulls, so a
    null would otherwise come out as 0 or 1 depending on the order.
    """
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(col(c), F.lit(default))))


# Exact decimal type for sums of measured values (inputs carry at most 12 decimals).
EXACT = "decimal(38,12)"


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves to even, as a DOUBLE.

    ``bround`` works on the shortest decimal form of the double, so a value
    such as 0.34565 that came from an exact mean is a true tie.
    """
    return F.bround(col(c), digits).cast("double")


def exact_sum(c: ColumnOrName) -> Column:
    """Sum as DECIMAL(38,12): exact, so the result does not depend on row order."""
    return F.sum(col(c).cast(EXACT))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of the non-null values from an exact sum, as a DOUBLE; null when none.

    Summing doubles in task order can push a mean that is exactly a rounding
    tie to either side; the decimal sum keeps ties exact.
    """
    return F.try_divide(exact_sum(c), F.count(col(c))).cast("double")


def path_stem(path: ColumnOrName) -> Column:
    """Last path segment without its ``.json`` suffix; null when absent."""
    return F.nullif(F.regexp_extract(col(path), r"([^/]+)\.json$", 1), F.lit(""))


def path_date(path: ColumnOrName) -> Column:
    """Date of the folder holding the file, as a DATE; null when not a date."""
    text = F.regexp_extract(col(path), r"(\d{4}-\d{2}-\d{2})/[^/]+$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def text_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to DATE; null for anything else."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def instant(c: ColumnOrName) -> Column:
    """ISO-8601 instant text (``Z`` or ``+00:00``) to TIMESTAMP; null if unparseable."""
    return F.try_to_timestamp(col(c))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def epoch_utc_date(seconds: ColumnOrName) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(col(seconds) / F.lit(86_400)).cast("int"))


def day_start(d: ColumnOrName) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("long") * F.lit(86_400))


def padded_id(prefix: ColumnOrName, position: ColumnOrName) -> Column:
    """``<prefix><position as at least four digits>``; ``format_string`` never truncates."""
    return F.concat(col(prefix), F.format_string("%04d", col(position)))


def iso_day(d: ColumnOrName) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def doc_id(city: ColumnOrName, date: ColumnOrName) -> Column:
    """Search document id ``<city>_<yyyy-MM-dd>``."""
    return F.concat_ws("_", col(city), iso_day(date))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) evaluated in the JVM by commons-math; null on any failure."""
    return F.call_function(
        "try_reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).try_cast("double")


def t_two_sided_p(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    ``P(|T| > |t|) = I_{df / (df + t^2)}(df / 2, 1 / 2)``; null when t or df is null.
    """
    t, df = col(t).cast("double"), col(df).cast("double")
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), regularized_beta(x, df / 2.0, F.lit(0.5)))


def chi_square_p(x: ColumnOrName) -> Column:
    """p-value of a chi-square statistic with one degree of freedom; null when it is null."""
    root = F.sqrt(col(x).cast("double") / 2.0)
    return F.when(root.isNotNull(), F.call_function(
        "try_reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), root).try_cast("double"))


def significance_stars(p: ColumnOrName) -> Column:
    """``***`` p < 0.001, ``**`` < 0.01, ``*`` < 0.05, else empty (also for null)."""
    p = col(p)
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise(""))
