"""Governed metrics: the closed catalogue of KPIs a metric request may ask for.

A request table ``(request_id, category, metric, client_site_id, game_id,
start_date, end_date, principal)`` is answered for all requests at once. The
KPI side of every lookup is a daily series (days x sites rows, or days x sites
x games for per-game figures), so each request is matched to its days with one
join on the site and a date-range condition, then aggregated per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.numeric import money, money_value
from wagerlake.operators.domain import KNOWN_GAMES, KNOWN_SITES
from wagerlake.operators.tenancy import with_visibility

# Catalogue of governed metrics: unit, source table (site level and per game).
METRIC_CATALOGUE = {
    "ggr": ("USD", "gold_daily_kpi", "silver_events"),
    "dau": ("average players/day", "gold_daily_kpi", "silver_events"),
    "arpu": ("USD/user", "gold_daily_kpi", "silver_events"),
    "retention_d1": ("fraction (0-1)", "gold_cohort_retention", None),
    "retention_d7": ("fraction (0-1)", "gold_cohort_retention", None),
}
DEFINITION_VERSION = "v1"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL for any other text or an impossible day."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _requests(requests: DataFrame, metrics: tuple[str, ...], with_game: bool) -> DataFrame:
    game_rule = F.col("game_id").isNotNull() if with_game else F.col("game_id").isNull()
    return (requests
            .where((F.col("category") == "metric") & F.col("metric").isin(*metrics) & game_rule)
            .select("request_id", "metric", "client_site_id", "game_id",
                    strict_date(F.col("start_date")).alias("start_date"),
                    strict_date(F.col("end_date")).alias("end_date"))
            .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()))


def _range_join(reqs: DataFrame, series: DataFrame, day_col: str, keys: list[str]) -> DataFrame:
    """Requests left-joined to the rows of their site (and game) whose day lies
    in the inclusive range. The series side is small (bounded by days x sites
    x games), so it is broadcast and the range stays a cheap filter."""
    s = series.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                      F.col(day_col).alias("_day"),
                      *[c for c in series.columns if c not in keys and c != day_col])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (reqs[k] == F.col(f"_s_{k}"))
    cond = cond & F.col("_day").between(reqs["start_date"], reqs["end_date"])
    return reqs.join(F.broadcast(s), cond, "left")


def site_metrics(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """GGR summed, DAU averaged and ARPU averaged (not a ratio of sums) over
    each request's inclusive range of daily KPI rows; 4 places, NULL when no
    day matches."""
    reqs = _requests(requests, ("ggr", "dau", "arpu"), with_game=False).drop("game_id")
    j = _range_join(reqs, daily.select("client_site_id", "dt", "ggr_usd", "dau", "arpu_usd"),
                    "dt", ["client_site_id"])
    agg = j.groupBy("request_id", "metric", "client_site_id", "start_date", "end_date").agg(
        F.sum("ggr_usd").alias("_ggr"), F.avg("dau").alias("_dau"), F.avg("arpu_usd").alias("_arpu"),
        F.count("_day").alias("days_matched"))
    value = (F.when(F.col("metric") == "ggr", F.col("_ggr"))
             .when(F.col("metric") == "dau", F.col("_dau"))
             .otherwise(F.col("_arpu")))
    return agg.select("request_id", "metric", "client_site_id", "start_date", "end_date",
                      F.round(value, 4).alias("value"),
                      F.col("days_matched").cast("long").alias("days_matched"))


def retention_metrics(cohorts: DataFrame, requests: DataFrame) -> DataFrame:
    """Unweighted mean of the daily cohort D1 or D7 rate over each request's
    registration-date range (young cohorts with 0 included); 4 places."""
    reqs = _requests(requests, ("retention_d1", "retention_d7"), with_game=False).drop("game_id")
    j = _range_join(reqs, cohorts.select("client_site_id", "registration_date",
                                         "d1_retention_rate", "d7_retention_rate"),
                    "registration_date", ["client_site_id"])
    agg = j.groupBy("request_id", "metric", "client_site_id", "start_date", "end_date").agg(
        F.avg("d1_retention_rate").alias("_d1"), F.avg("d7_retention_rate").alias("_d7"),
        F.count("_day").alias("cohorts_matched"))
    value = F.when(F.col("metric") == "retention_d1", F.col("_d1")).otherwise(F.col("_d7"))
    return agg.select("request_id", "metric", "client_site_id", "start_date", "end_date",
                      F.round(value, 4).alias("value"),
                      F.col("cohorts_matched").cast("long").alias("cohorts_matched"))


def game_days(events: DataFrame) -> DataFrame:
    """Per site, game and landing day with any event of that game: GGR of its
    settled bets, distinct session players (NULL on a day without sessions)
    and that day's GGR per session player (0 when none)."""
    t = F.col("event_type")
    zero = money(F.lit(0))
    bet = F.coalesce(money(F.col("bet_amount_usd")), zero) - F.coalesce(money(F.col("win_amount_usd")), zero)
    day = (events.where(F.col("game_id").isNotNull())
           .groupBy("client_site_id", "game_id", "dt")
           .agg(money_value(F.coalesce(F.sum(F.when(t == "bet_settled", bet)), zero)).cast("double")
                .alias("ggr"),
                F.count_distinct(F.when(t == "session_start", F.col("player_id"))).alias("_players"),
                F.count_if(t == "session_start").alias("_sessions")))
    return day.select(
        "client_site_id", "game_id", "dt", "ggr",
        F.when(F.col("_sessions") > 0, F.col("_players").cast("double")).alias("dau"),
        F.when(F.col("_players") > 0, F.col("ggr") / F.col("_players")).otherwise(F.lit(0.0))
        .alias("arpu"))


def game_metrics(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-game GGR summed, DAU averaged over days with sessions and ARPU
    averaged over days with any event of the game; 4 places."""
    reqs = _requests(requests, ("ggr", "dau", "arpu"), with_game=True)
    j = _range_join(reqs, game_days(events), "dt", ["client_site_id", "game_id"])
    agg = j.groupBy("request_id", "metric", "client_site_id", "game_id").agg(
        F.sum("ggr").alias("_ggr"), F.avg("dau").alias("_dau"), F.avg("arpu").alias("_arpu"))
    value = (F.when(F.col("metric") == "ggr", F.col("_ggr"))
             .when(F.col("metric") == "dau", F.col("_dau"))
             .otherwise(F.col("_arpu")))
    return agg.select("request_id", "metric", "client_site_id", "game_id",
                      F.round(value, 4).alias("value"))


def _catalogue_column(index: int) -> Column:
    expr = None
    for name, entry in METRIC_CATALOGUE.items():
        if entry[index] is None:
            continue
        cond = F.col("metric") == name
        expr = F.when(cond, F.lit(entry[index])) if expr is None else expr.when(cond, F.lit(entry[index]))
    return expr


def answer_metric_requests(requests: DataFrame, daily: DataFrame, cohorts: DataFrame,
                           events: DataFrame, publication: DataFrame,
                           grants: DataFrame) -> DataFrame:
    """Resolve every request to a status, and answerable ones to a value.

    ``publication`` holds the latest complete publication of each lake table
    (table_name, published_from, published_through); a request is checked
    against the window of the table its metric reads; ``grants`` decide which
    sites a principal may see (as in ``tenant_rows``). Checks in order: an unknown
    metric, site or game, bad dates, a range outside the publication, or
    retention with a game give ``needs_clarification``; a site the principal
    may not see gives ``scope_blocked``; a NULL value ``no_template_match``;
    else ``answerable``. A ``diagnose`` row needs one published date (its end
    date) and is routed to the site comparison or, without a site, to the
    usage-scope summary."""
    table = F.coalesce(F.when(F.col("game_id").isNotNull(), _catalogue_column(2)),
                       _catalogue_column(1), F.lit("gold_daily_kpi"))
    windows = publication.select(F.col("table_name").alias("_table"),
                                 F.col("published_from").alias("_pf"),
                                 F.col("published_through").alias("_pt"))
    r = requests.withColumn("_table", table).join(F.broadcast(windows), "_table", "left")
    r = with_visibility(r, grants)
    start, end = strict_date(F.col("start_date")), strict_date(F.col("end_date"))
    site_ok = F.coalesce(F.col("client_site_id").isin(*KNOWN_SITES), F.lit(False))
    game_ok = F.col("game_id").isNull() | F.coalesce(F.col("game_id").isin(*KNOWN_GAMES), F.lit(False))
    is_diag = F.col("category") == "diagnose"
    diag_status = (
        F.when(~(F.col("client_site_id").isNull() | site_ok) | end.isNull() | ~game_ok,
               F.lit("needs_clarification"))
        .when(F.coalesce(~end.between(F.col("_pf"), F.col("_pt")), F.lit(True)),
              F.lit("needs_clarification"))
        .when(F.col("client_site_id").isNotNull() & ~F.col("_visible"), F.lit("scope_blocked"))
        .otherwise(F.lit("routed")))
    metric_status = (
        F.when(~F.col("metric").isin(*METRIC_CATALOGUE) | ~site_ok | ~game_ok
               | start.isNull() | end.isNull(), F.lit("needs_clarification"))
        .when(F.coalesce(~((F.col("_pf") <= start) & (start <= end) & (end <= F.col("_pt"))),
                         F.lit(True)), F.lit("needs_clarification"))
        .when(F.col("metric").startswith("retention") & F.col("game_id").isNotNull(),
              F.lit("needs_clarification"))
        .when(~F.col("_visible"), F.lit("scope_blocked")))
    r = r.withColumn("_pre", F.when(is_diag, diag_status)
                     .when(F.col("category") == "metric", metric_status)
                     .otherwise(F.lit("needs_clarification")))
    todo = r.where(F.col("_pre").isNull())
    values = (site_metrics(daily, todo).select("request_id", "value")
              .unionByName(retention_metrics(cohorts, todo).select("request_id", "value"))
              .unionByName(game_metrics(events, todo).select("request_id", "value")))
    out = r.join(values, "request_id", "left")
    status = F.coalesce(F.col("_pre"), F.when(F.col("value").isNull(), F.lit("no_template_match"))
                        .otherwise(F.lit("answerable")))
    answerable = status == "answerable"
    route = F.when(is_diag & (status == "routed"),
                   F.when(F.col("client_site_id").isNull(), F.lit("scope_usage"))
                   .otherwise(F.lit("site_vs_baseline+game_breakdown")))
    source = F.when(F.col("game_id").isNotNull(), _catalogue_column(2)).otherwise(_catalogue_column(1))
    return out.select(
        "request_id", "principal", "category", "metric", "client_site_id", "game_id",
        status.alias("status"),
        F.when(answerable, F.col("value")).alias("value"),
        F.when(answerable, _catalogue_column(0)).alias("unit"),
        F.when(answerable, source).alias("source_table"),
        F.when(answerable, F.lit(DEFINITION_VERSION)).alias("definition_version"),
        route.alias("route"))
