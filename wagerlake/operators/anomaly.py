"""Anomaly detection over the KPI and monitoring series, and the incident ledger.

Every detector runs for all sites (and metrics, days or hours) in one plan.
History is always a row frame over a window partitioned by site and metric:
these series hold one row per site-day or site-hour, so a partition is a few
thousand rows at most whatever the size of the event table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.numeric import pct_change
from wagerlake.functions.series import ewma_fold
from wagerlake.operators.kpi import MONITORED_METRICS
from wagerlake.operators.tenancy import tenant_rows


def unpivot_metrics(df: DataFrame, keys: list[str], metrics: tuple[str, ...]) -> DataFrame:
    """Long form ``(keys..., metric, actual)`` with every metric as a double."""
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, list(metrics), "metric", "actual")


def ewma_anomalies(daily: DataFrame, metrics: tuple[str, ...] = ("dau", "ggr_usd"),
                   alpha: float = 0.3, k: float = 3.0, max_history: int = 20,
                   min_history: int = 10) -> DataFrame:
    """Daily anomalies against an exponentially weighted baseline.

    History is up to ``max_history`` earlier rows of the site; days with fewer
    than ``min_history`` are not checked. The baseline folds
    ``e = alpha * x + (1 - alpha) * e`` from the oldest history value, anew for
    each checked day; sigma is the population deviation of the history. An
    anomaly needs ``sigma > 0`` and ``|actual - baseline| > k * sigma``."""
    long = unpivot_metrics(daily, ["client_site_id", "dt"], metrics)
    w = (Window.partitionBy("client_site_id", "metric").orderBy("dt")
         .rowsBetween(-max_history, -1))
    hist = long.select(
        "client_site_id", "dt", "metric", "actual",
        F.collect_list("actual").over(w).alias("_hist"),
        F.stddev_pop("actual").over(w).alias("_sigma"))
    checked = hist.where(F.size("_hist") >= min_history)
    base = ewma_fold(F.col("_hist"), alpha)
    checked = checked.withColumn("_base", base)
    dev = F.col("actual") - F.col("_base")
    return checked.select(
        "client_site_id", "dt", "metric",
        F.round("actual", 4).alias("actual"),
        F.round("_base", 4).alias("baseline"),
        F.round("_sigma", 4).alias("sigma"),
        F.round(dev, 4).alias("deviation"),
        F.size("_hist").alias("history_points"),
        ((F.col("_sigma") > 0) & (F.abs(dev) > F.col("_sigma") * k)).alias("is_anomaly"))


def incident_key(site: Column, hour: Column) -> Column:
    """Incident id of a site-hour: ``site#yyyy-MM-ddTHH``."""
    return F.concat(site, F.lit("#"), F.date_format(hour, "yyyy-MM-dd'T'HH"))


def band_breaches(rows: DataFrame, min_points: int = 30) -> DataFrame:
    """Alerts for monitoring rows with at least ``min_points`` history points:
    one row per metric whose actual lies strictly outside its stored band."""
    ok = rows.where(F.col("baseline_points") >= min_points)
    per_metric = ok.select(
        "client_site_id", "event_hour", "baseline_points",
        F.inline(F.array(*[F.struct(
            F.lit(m).alias("metric"), F.col(m).cast("double").alias("actual"),
            F.col(f"{m}_baseline").alias("baseline"),
            F.col(f"{m}_lower_bound").alias("lower_bound"),
            F.col(f"{m}_upper_bound").alias("upper_bound")) for m in MONITORED_METRICS])))
    fired = per_metric.where((F.col("actual") < F.col("lower_bound"))
                             | (F.col("actual") > F.col("upper_bound")))
    return fired.select(
        "client_site_id", "event_hour", "metric", "actual", "baseline", "lower_bound",
        "upper_bound", pct_change(F.col("actual"), F.col("baseline")).alias("deviation_pct"),
        "baseline_points", incident_key(F.col("client_site_id"), F.col("event_hour"))
        .alias("incident_id"))


def rows_at_hour(monitoring: DataFrame, at: _dt.datetime | str | Column | None = None) -> DataFrame:
    """Each site's monitoring row at ``at``, or at its own latest hour."""
    if at is not None:
        hour = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
        return monitoring.where(F.col("event_hour") == hour)
    row = F.struct(*monitoring.columns)
    return monitoring.groupBy("client_site_id").agg(F.max_by(row, "event_hour").alias("_latest")).select("_latest.*")


def hourly_anomalies(monitoring: DataFrame, at=None, min_points: int = 30) -> DataFrame:
    """Alerts on each site's latest (or the given) hour where a cumulative
    metric is strictly outside its stored, rounded band."""
    return band_breaches(rows_at_hour(monitoring, at), min_points)


def last_mature_monday(through: Column) -> Column:
    """The Monday of the last week that is old enough to judge on day ``through``."""
    return F.date_sub(F.date_trunc("week", F.date_sub(through, 6)).cast("date"), 7)


def mature_cohort_weeks(cohorts: DataFrame, published_through) -> DataFrame:
    """Pool daily cohorts into Monday-Sunday weeks, up to and including the
    last week whose Sunday lies at least 7 days before ``published_through``
    (a date, text or a scalar ``Column``)."""
    through = (published_through if isinstance(published_through, Column)
               else F.lit(published_through).cast("date"))
    weeks = cohorts.select(
        "client_site_id",
        F.date_trunc("week", F.col("registration_date")).cast("date").alias("cohort_week_start"),
        "cohort_size", "d1_retained", "d7_retained")
    return (weeks.where(F.col("cohort_week_start") <= last_mature_monday(through))
            .groupBy("client_site_id", "cohort_week_start")
            .agg(F.sum("cohort_size").cast("long").alias("cohort_size"),
                 F.sum("d1_retained").cast("long").alias("d1_retained"),
                 F.sum("d7_retained").cast("long").alias("d7_retained")))


RETENTION_METRICS = {"d1_retention_rate": "d1_retained", "d7_retention_rate": "d7_retained"}


def retention_anomalies(weeks: DataFrame, max_weeks: int = 6, min_weeks: int = 4,
                        min_size: int = 50, z_limit: float = -2.0,
                        min_drop: float = 0.08) -> DataFrame:
    """Two-proportion z-test of each site's latest mature week against up to
    ``max_weeks`` earlier weeks pooled, for D1 and D7 retention.

    Skipped, with a reason, below ``min_weeks`` earlier weeks or ``min_size``
    players on either side. A metric fires when ``z <= z_limit`` and the rate
    dropped by at least ``min_drop``; the site needs review if either fires."""
    w = Window.partitionBy("client_site_id").orderBy("cohort_week_start")
    hist = w.rowsBetween(-max_weeks, -1)
    cols = [F.count(F.lit(1)).over(hist).alias("_weeks"),
            F.sum("cohort_size").over(hist).alias("_n0")]
    for m, c in RETENTION_METRICS.items():
        cols.append(F.sum(c).over(hist).alias(f"_{c}0"))
    ranked = weeks.select("*", *cols, F.row_number().over(
        Window.partitionBy("client_site_id").orderBy(F.col("cohort_week_start").desc())).alias("_rn"))
    latest = ranked.where(F.col("_rn") == 1)
    long = latest.select(
        "client_site_id", "cohort_week_start", "_weeks",
        F.inline(F.array(*[F.struct(
            F.lit(m).alias("metric"), F.col("cohort_size").alias("n"), F.col(c).alias("x"),
            F.coalesce(F.col("_n0"), F.lit(0)).alias("n0"),
            F.coalesce(F.col(f"_{c}0"), F.lit(0)).alias("x0")) for m, c in RETENTION_METRICS.items()])))
    p = F.try_divide(F.col("x"), F.col("n"))
    p0 = F.try_divide(F.col("x0"), F.col("n0"))
    q = F.try_divide(F.col("x") + F.col("x0"), F.col("n") + F.col("n0"))
    root = F.sqrt(q * (F.lit(1.0) - q) * (F.try_divide(F.lit(1.0), F.col("n"))
                                            + F.try_divide(F.lit(1.0), F.col("n0"))))
    skip = (F.when(F.col("_weeks") < min_weeks, F.lit("insufficient_history"))
            .when((F.col("n") < min_size) | (F.col("n0") < min_size), F.lit("insufficient_cohort_size")))
    tested = long.withColumn("skip_reason", skip).withColumn(
        "_z", F.when(F.col("skip_reason").isNull(),
                     F.when(root > 0, F.try_divide(p - p0, root)).otherwise(F.lit(0.0))))
    fired = F.coalesce((F.col("_z") <= z_limit) & ((p0 - p) >= min_drop), F.lit(False))
    tested = tested.withColumn("fired", fired)
    verdict = F.when(F.max(F.col("fired").cast("int")).over(Window.partitionBy("client_site_id")) == 1,
                     F.lit("REVIEW_REQUIRED")).otherwise(F.lit("NO_ALERT"))
    return tested.select(
        "client_site_id", "cohort_week_start", "metric",
        F.round(F.when(F.col("n") > 0, p), 4).alias("rate"),
        F.round(F.when(F.col("n0") > 0, p0), 4).alias("baseline_rate"),
        F.col("n").cast("long").alias("n"), F.col("n0").cast("long").alias("baseline_n"),
        F.round("_z", 4).alias("z"), "fired", "skip_reason", verdict.alias("site_verdict"))


INCIDENT_STATES = ("DETECTED", "INVESTIGATING", "RESOLVED")


def incident_ledger(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """One incident per alerted site-hour with the status reached by applying,
    in request order, only requests for exactly the next status.

    ``alerts`` are band breaches at any hours (with ``incident_id``);
    ``requests`` are ``(request_id, requested_at, principal, incident_id,
    requested_status)``. The status path is forward-only, so the applied
    requests are the first ``INVESTIGATING`` request and the first
    ``RESOLVED`` one after it; every other request for the incident is
    rejected. Two ordered conditional minima per incident express that."""
    incidents = alerts.groupBy("incident_id", "client_site_id", "event_hour").agg(
        F.count(F.lit(1)).alias("alert_count"))
    reqs = requests.join(incidents.select("incident_id"), "incident_id", "left_semi")
    order = F.struct("requested_at", "request_id", "principal")
    first_inv = F.min(F.when(F.col("requested_status") == "INVESTIGATING", order)).over(
        Window.partitionBy("incident_id"))
    staged = reqs.withColumn("_inv", first_inv)
    after = (F.col("requested_status") == "RESOLVED") & F.col("_inv").isNotNull() & (
        F.struct("requested_at", "request_id") > F.struct(F.col("_inv.requested_at"),
                                                          F.col("_inv.request_id")))
    per = staged.groupBy("incident_id").agg(
        F.first("_inv").alias("_inv"),
        F.min(F.when(after, order)).alias("_res"),
        F.count(F.lit(1)).alias("_total"))
    out = incidents.join(per, "incident_id", "left")
    applied = (F.col("_inv").isNotNull().cast("long") + F.col("_res").isNotNull().cast("long"))
    last = F.coalesce(F.col("_res"), F.col("_inv"))
    return out.select(
        "incident_id", "client_site_id", "event_hour",
        F.when(F.col("_res").isNotNull(), F.lit("RESOLVED"))
        .when(F.col("_inv").isNotNull(), F.lit("INVESTIGATING"))
        .otherwise(F.lit("DETECTED")).alias("status"),
        F.col("alert_count").cast("long").alias("alert_count"),
        F.coalesce(last["requested_at"].cast("timestamp"), F.col("event_hour")).alias("updated_at"),
        last["principal"].alias("updated_by"),
        applied.alias("applied_requests"),
        (F.coalesce(F.col("_total"), F.lit(0)) - applied).cast("long").alias("rejected_requests"))


def incident_request_log(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Every status request with its outcome: ``applied`` (the first request
    for the next status), ``unknown_incident`` (no alerted site-hour has that
    exact id) or ``not_next_status``; with the status it led to."""
    order = F.struct("requested_at", "request_id")
    known = incidents.select("incident_id", F.lit(True).alias("_known")).distinct()
    r = requests.join(known, "incident_id", "left")
    inc = Window.partitionBy("incident_id")
    first_inv = F.min(F.when((F.col("requested_status") == "INVESTIGATING") & F.col("_known"), order)).over(inc)
    r = r.withColumn("_inv", first_inv)
    after = ((F.col("requested_status") == "RESOLVED") & F.col("_known") & F.col("_inv").isNotNull()
             & (order > F.col("_inv")))
    r = r.withColumn("_res", F.min(F.when(after, order)).over(inc))
    applied_inv = order == F.col("_inv")
    applied_res = order == F.col("_res")
    return r.select(
        "request_id", "requested_at", "principal", "incident_id", "requested_status",
        F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_incident"))
        .when(F.coalesce(applied_inv | applied_res, F.lit(False)), F.lit("applied"))
        .otherwise(F.lit("not_next_status")).alias("outcome"),
        F.when(F.coalesce(applied_inv, F.lit(False)), F.lit("INVESTIGATING"))
        .when(F.coalesce(applied_res, F.lit(False)), F.lit("RESOLVED")).alias("status_after"))


def latest_incidents(incidents: DataFrame, grants: DataFrame, n: int = 100) -> DataFrame:
    """Per principal, its visible incidents (as in ``tenant_rows``) newest
    first, then by id, the first ``n``. Spark plans the rank filter as a group
    limit applied before the window shuffle, so an operator who sees every
    site never sorts every incident in one task."""
    seen = tenant_rows(incidents, grants)
    w = Window.partitionBy("principal").orderBy(F.col("event_hour").desc(), F.col("incident_id"))
    ranked = seen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("principal", "incident_id", F.col("rank").cast("int").alias("rank"),
                         "event_hour", "status")
