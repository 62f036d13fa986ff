"""Column expressions shared by the marts and reports.

Money is summed as ``decimal(19,4)`` so that totals do not depend on how rows
are partitioned, and only cast to double in the final output.  Every
expression here is a built-in Spark function, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"

# Betslip status and outcome labels that the marts match exactly (case and spaces matter).
SETTLED_STATUS = "Paid - Closed"
OPEN_STATUS = "In Progress"
WINNING_OUTCOME = "Winning"
CANCELLED_OUTCOME = "Cancelled"

# Bonus status ids that count as spend: 2 to be credited, 5 credited.
SPEND_BONUS_STATUS_IDS = (2, 5)
# Bonus status texts used when the id column is absent.
SPEND_BONUS_STATUS_TEXTS = ("credited", "to be credited")

# Transfer type ids: 1 deposit, 2 withdrawal.
DEPOSIT_TYPE_ID = 1
WITHDRAWAL_TYPE_ID = 2
# Patterns on the trimmed lower-case transfer type text, used when no type id matches.
DEPOSIT_PATTERN = r"deposit|depo|ricaric|top\s*up"
WITHDRAWAL_PATTERN = r"withdraw|preliev|cash\s*out|payout"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money column with null (or unparseable) as 0, kept in decimal."""
    return F.coalesce(col(c).try_cast(MONEY), F.lit(0).cast(MONEY))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in double; a zero or null denominator gives 0."""
    return F.coalesce(F.try_divide(as_double(num), as_double(den)), F.lit(0.0))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in double; a zero denominator gives 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * as_double(num), as_double(den)), F.lit(0.0))


def round_half_up(c: str | Column) -> Column:
    """floor(x + 0.5): rounding that sends halves up, as the reports do."""
    return F.floor(col(c) + F.lit(0.5))


def flag(c: str | Column) -> Column:
    """A 0/1 flag where null means 0."""
    return F.coalesce(col(c).cast("int"), F.lit(0))


def not_test_user(c: str | Column = "testuser") -> Column:
    return flag(c) != F.lit(1)


def day(c: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(col(c))


def clean_label(c: str | Column, unknown: str = "Unknown") -> Column:
    """Trimmed text; null, empty or whitespace-only becomes ``unknown``. Case is kept."""
    trimmed = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(unknown))


def norm_text(c: str | Column) -> Column:
    """Trimmed lower-case text for case- and space-insensitive comparisons."""
    return F.lower(F.trim(col(c)))


def status_bucket(status: str | Column) -> Column:
    """Transfer status bucket: 'system' > 'pending' > 'accept' by substring, else other_status."""
    s = F.lower(col(status))
    return (
        F.when(s.contains("system"), F.lit("system"))
        .when(s.contains("pending"), F.lit("pending"))
        .when(s.contains("accept"), F.lit("accepted"))
        .otherwise(F.lit("other_status"))
    )


def quintile_score(position: str | Column, n: str | Column) -> Column:
    """Quintile score 1..5 of a 1-based position among n ordered rows.

    Equal to cutting the positions into five equal-frequency bins, with the
    best positions (largest) scoring 5: greatest(1, (5(r-1) + n - 2) div (n-1)).
    """
    r = col(position).cast("long")
    nn = col(n).cast("long")
    return F.greatest(F.lit(1), ((F.lit(5) * (r - 1) + nn - 2) / (nn - 1)).cast("long")).cast("int")
