"""Player marts: registrations, profiles, statuses, first deposits and cohorts.

Registrations count each non-test player once, on the day of the earliest
creation time found in the player log.  Test-user rows are removed *before*
versions are collapsed, so a player flagged as a test user only in a later
version still counts through an earlier row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import clean_label, day, norm_text, not_test_user, pct
from stakeline.operators.scalars import with_values
from stakeline.operators.versions import current_state, earliest_by_key, earliest_time

# Version order of a player row: the change time, then the detail change
# time, creation and last login; a null value loses at each step.
VERSION_ORDER = ["dateversion", "detaildateversion", "creationdate", "lastlogin"]

# Territories and the countries they expand to, as the user filters define them.
TERRITORIES = {
    "west": ["Nigeria", "Ghana"],
    "east": ["Kenya", "Uganda"],
    "southern": ["Zambia", "South Africa"],
}
# Two-letter country codes accepted by the user filters, mapped to country names.
COUNTRY_CODES = {
    "NG": "Nigeria",
    "GH": "Ghana",
    "KE": "Kenya",
    "UG": "Uganda",
    "ZM": "Zambia",
    "ZA": "South Africa",
}
# Status words accepted by the user filters, mapped to stored account statuses.
STATUS_ALIASES = {"active": "enabled", "inactive": "disabled", "blocked": "frozen"}


def without_test_users(players: DataFrame) -> DataFrame:
    """Rows whose test flag is 0 or null; a no-op without the column."""
    if "testuser" not in players.columns:
        return players
    return players.where(not_test_user("testuser"))


def current_players(players: DataFrame, drop_test_users: bool = True) -> DataFrame:
    """Newest version per player, by change time then detail time, creation and last login."""
    base = without_test_users(players) if drop_test_users else players
    return current_state(base, "userid", VERSION_ORDER)


def first_registrations(players: DataFrame) -> DataFrame:
    """Per non-test player the earliest non-null creation time: ``userid, creationdate``."""
    return earliest_time(without_test_users(players), "userid", "creationdate")


def registrations_daily(players: DataFrame) -> DataFrame:
    """Players per calendar day of their first creation time."""
    first = first_registrations(players.select("userid", "creationdate", *_test_col(players)))
    return first.groupBy(day("creationdate").alias("date")).agg(F.count(F.lit(1)).alias("registrations"))


def _test_col(df: DataFrame) -> list[str]:
    return ["testuser"] if "testuser" in df.columns else []


def registrations_by_profile(players: DataFrame) -> DataFrame:
    """Registrations per day and profile, the profile read from the earliest user row."""
    cols = ["userid", "creationdate", "dateversion", "userprofileid", "userprofile", *_test_col(players)]
    base = without_test_users(players.select(*[c for c in cols if c in players.columns]))
    first = earliest_by_key(base.drop(*_test_col(base)), "userid", ["creationdate", "dateversion"])
    return (
        first.select(
            day("creationdate").alias("date"),
            F.coalesce(F.col("userprofileid").cast("int"), F.lit(0)).alias("userprofileid"),
            clean_label("userprofile").alias("userprofile"),
        )
        .groupBy("date", "userprofileid", "userprofile")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )


def users_by_profile(players: DataFrame) -> DataFrame:
    """Current non-test players per profile, largest first."""
    cur = current_players(players)
    return (
        cur.select(
            F.coalesce(F.col("userprofileid").cast("int"), F.lit(0)).alias("userprofileid"),
            clean_label("userprofile").alias("userprofile"),
        )
        .groupBy("userprofileid", "userprofile")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.desc("users"), "userprofileid", "userprofile")
    )


def user_status_breakdown(players: DataFrame) -> DataFrame:
    """Current players (test users kept) per trimmed account status, largest first."""
    cur = current_players(players, drop_test_users=False)
    return (
        cur.groupBy(clean_label("userstatus").alias("status"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "status")
    )


def account_health(players: DataFrame) -> DataFrame:
    """One row: current accounts in total and by compliance-relevant status."""
    cur = current_players(players, drop_test_users=False)
    s = norm_text("userstatus")
    return cur.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "enabled").alias("active"),
        F.count_if(s == "frozen").alias("frozen"),
        F.count_if(s == "disabled").alias("disabled"),
        F.count_if(s == "be validated").alias("pending_kyc"),
    )


def users_with_balances(players: DataFrame, balances: DataFrame) -> DataFrame:
    """Current non-test players with balance, credit and last transaction time from the wallet snapshot."""
    cur = current_players(players).drop("balance", "credit", "lasttransactiondate", "__cursor__")
    wallet = balances.select("userid", "balance", "credit", "lasttransactiondate")
    return cur.join(wallet, "userid", "left")


def filter_users(
    users: DataFrame,
    territory: str | None = None,
    country: str | None = None,
    status: str | None = None,
    territories: Mapping[str, Sequence[str]] = TERRITORIES,
    country_codes: Mapping[str, str] = COUNTRY_CODES,
    status_aliases: Mapping[str, str] = STATUS_ALIASES,
) -> DataFrame:
    """Players passing territory, country and status filters.

    Blank or ``all`` means no filter.  A territory expands to its countries
    (an unknown territory is ignored); a country code maps to its name (an
    unknown value is used as given); given both, they intersect.  Status words
    map through their aliases.  Row values are compared trimmed and lower-case
    and are not mapped, so a row holding a code does not match a name.  A
    filter on a column the table lacks keeps no rows.
    """

    def given(v: str | None) -> bool:
        return v is not None and v.strip() != "" and v.strip().lower() != "all"

    countries: set[str] | None = None
    if given(territory):
        expanded = territories.get(territory.strip().lower())
        if expanded is not None:
            countries = {c.lower() for c in expanded}
    if given(country):
        c = country.strip()
        named = country_codes.get(c.upper(), c).lower()
        countries = {named} if countries is None else countries & {named}
    out = users
    if countries is not None:
        if "country" not in users.columns:
            return users.limit(0)
        out = out.where(norm_text("country").isin(sorted(countries)))
    if given(status):
        if "userstatus" not in users.columns:
            return users.limit(0)
        wanted = status.strip().lower()
        out = out.where(norm_text("userstatus") == status_aliases.get(wanted, wanted))
    return out


def filtered_registrations(players: DataFrame, territory: str | None = None, status: str | None = None,
                           country: str | None = None, include_test_users: bool = False) -> DataFrame:
    """Current non-test players passing the filters, per calendar day of creation.

    ``include_test_users=True`` keeps test users, for reconciliation with
    totals built that way.
    """
    current = current_players(players, drop_test_users=not include_test_users)
    passing = filter_users(current, territory=territory, country=country, status=status)
    return (
        passing.where(F.col("creationdate").isNotNull())
        .groupBy(day("creationdate").alias("date"))
        .agg(F.count(F.lit(1)).alias("registrations"))
    )


def first_deposit_times(first_deposits: DataFrame) -> DataFrame:
    """Per player the earliest non-null first-deposit time: ``userid, first_deposit``."""
    return earliest_time(
        first_deposits.select(F.col("idutente").alias("userid"), F.col("dataprimodeposito").alias("first_deposit")),
        "userid",
        "first_deposit",
    )


def ftd_daily(first_deposits: DataFrame) -> DataFrame:
    """First-time depositors per calendar day of their earliest first deposit."""
    return (
        first_deposit_times(first_deposits)
        .groupBy(day("first_deposit").alias("date"))
        .agg(F.count(F.lit(1)).alias("ftds"))
    )


def registration_deposit_lag(players: DataFrame, first_deposits: DataFrame) -> DataFrame:
    """Calendar days from first registration to first deposit; negative or missing is null."""
    reg = first_registrations(players.select("userid", "creationdate", *_test_col(players)))
    dep = first_deposit_times(first_deposits)
    lag = F.datediff(day("first_deposit"), day("creationdate"))
    return reg.join(dep, "userid", "left").select(
        "userid",
        day("creationdate").alias("date"),
        F.when(lag >= 0, lag).cast("int").alias("lag_days"),
    )


def conversion_cohorts(players: DataFrame, first_deposits: DataFrame, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Registration-day cohorts: players depositing within 7 and 30 days, as counts and percents.

    A rate is null while its window reaches past the newest first deposit seen
    anywhere in the input, because the cohort cannot be complete yet; the
    count is still reported.  The newest deposit date is a one-row aggregate
    attached to every row of the (one row per day) cohort table.
    """
    lag = registration_deposit_lag(players, first_deposits)
    cohorts = lag.groupBy("date").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(F.col("lag_days").between(0, 7)).alias("ftds_d7"),
        F.count_if(F.col("lag_days").between(0, 30)).alias("ftds_d30"),
    )
    newest = first_deposit_times(first_deposits).agg(day(F.max("first_deposit")).alias("max_observed_date"))
    out = with_values(cohorts, newest)
    observed = F.col("max_observed_date")

    def rate(n: int, col: str) -> F.Column:
        complete = F.date_add("date", n) <= observed
        return F.when(complete, pct(col, "registrations"))

    out = out.select(
        "date",
        "registrations",
        "ftds_d7",
        "ftds_d30",
        rate(7, "ftds_d7").alias("rate_d7"),
        rate(30, "ftds_d30").alias("rate_d30"),
        "max_observed_date",
    )
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def first_deposit_curve(players: DataFrame, first_deposits: DataFrame) -> DataFrame:
    """Per monthly registration cohort and day after registration: the share that has deposited by then, in percent.

    A product-limit (Kaplan-Meier) estimate: a player counts as at risk only as long as the data reaches, so recent
    registrations are not taken for players who never deposit.  Days without a first deposit have no row.  Players
    registered after the newest first deposit are left out.
    """
    lag = registration_deposit_lag(players, first_deposits)
    newest = first_deposit_times(first_deposits).agg(day(F.max("first_deposit")).alias("newest"))
    observed = F.datediff("newest", "date")
    users = with_values(lag, newest).where(observed >= 0)
    leaves = users.groupBy(F.trunc("date", "month").alias("cohort_month"), F.coalesce("lag_days", observed).alias("day")).agg(
        F.count("*").alias("players"), F.count("lag_days").alias("deposits")
    )
    # One row per cohort and day from here on.
    later = Window.partitionBy("cohort_month").orderBy(F.desc("day"))
    until = Window.partitionBy("cohort_month").orderBy("day")
    steps = leaves.withColumn("at_risk", F.sum("players").over(later)).where("deposits > 0")
    stay = F.product(1 - F.col("deposits") / F.col("at_risk")).over(until)
    return steps.select("cohort_month", F.col("day").cast("int").alias("day"), "at_risk", "deposits", (100 * (1 - stay)).alias("converted_pct"))
