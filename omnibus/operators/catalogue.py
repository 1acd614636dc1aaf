"""Catalogue: GTFS dimensions, geofence, served stops, calendars and line colours."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.geo import CENTRE_LAT, CENTRE_LON, SCOPE_RADIUS_M, haversine_m, within
from omnibus.functions.ids import blank_to_null, decimal_text, stop_int, strip
from omnibus.functions.time import local_date
from omnibus.schemas import CALENDAR_ENVELOPE, LINE_STOPS_ENVELOPE
from omnibus.functions.json import parse_json_struct

LOAD_DATE = _dt.date(2026, 3, 30)
UNKNOWN_COLOUR = "#808080"


def parse_coordinates(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Latitude and longitude from text: a blank is NULL by itself, an unreadable value
    (``n/a``, a decimal comma) makes both NULL."""
    def bad(c: Column) -> Column:
        s = strip(c)
        return (F.coalesce(s, F.lit("")) != "") & decimal_text(c).isNull()

    broken = bad(lat) | bad(lon)
    return (F.when(~broken, decimal_text(lat)), F.when(~broken, decimal_text(lon)))


def geofence(points: DataFrame, lat: str = "lat", lon: str = "lon", centre=(CENTRE_LAT, CENTRE_LON),
             radius_m: float = SCOPE_RADIUS_M) -> DataFrame:
    """Adds ``distance_m`` to the centre and ``in_scope`` (distance at most the radius;
    false when a coordinate is missing)."""
    d = haversine_m(F.col(lat), F.col(lon), F.lit(centre[0]), F.lit(centre[1]))
    return points.withColumn("distance_m", d).withColumn("in_scope", within(F.col("distance_m"), radius_m))


def gtfs_points(gtfs_stops: DataFrame) -> DataFrame:
    """Every GTFS stop row with parsed coordinates, raw id kept."""
    lat, lon = parse_coordinates(F.col("stop_lat"), F.col("stop_lon"))
    return gtfs_stops.select("stop_id", lat.alias("lat"), lon.alias("lon"))


def stops_dim(gtfs_stops: DataFrame, load_date=LOAD_DATE, centre=(CENTRE_LAT, CENTRE_LON),
              radius_m: float = SCOPE_RADIUS_M) -> DataFrame:
    """v1 stop dimension: integer id, name, coordinates, scope flag; one row per id.

    A repeated id keeps the row with the smallest raw id text, then smallest name
    (NULL last), then smallest latitude text.  Rows without an integer id are skipped.
    """
    lat, lon = parse_coordinates(F.col("stop_lat"), F.col("stop_lon"))
    name = F.when(strip(F.col("stop_name")) != "", F.col("stop_name"))
    rows = (gtfs_stops.select(stop_int(F.col("stop_id")).alias("sid"), F.col("stop_id").alias("raw_id"),
                              name.alias("name"), F.col("stop_lat").alias("raw_lat"),
                              lat.alias("lat"), lon.alias("lon"))
                      .filter(F.col("sid").isNotNull()))
    best = F.min(F.struct("raw_id", F.col("name").isNull().alias("no_name"), "name", "raw_lat", "lat", "lon"))
    one = rows.groupBy("sid").agg(best.alias("b"))
    out = one.select(F.col("sid").alias("stop_id"), F.col("b.name").alias("stop_name"),
                     F.col("b.lat").alias("stop_lat"), F.col("b.lon").alias("stop_lon"))
    out = geofence(out, "stop_lat", "stop_lon", centre, radius_m)
    return out.select("stop_id", "stop_name", "stop_lat", "stop_lon",
                      F.lit(None).cast("string").alias("direction_text"), "in_scope",
                      F.lit(load_date).cast("date").alias("catalog_loaded_at"))


def skipped_stop_rows(gtfs_stops: DataFrame) -> DataFrame:
    """GTFS stop rows without an integer id, which :func:`stops_dim` skips."""
    return gtfs_stops.filter(stop_int(F.col("stop_id")).isNull())


def _direction(col: Column) -> Column:
    d = strip(col).try_cast("int")
    return F.when(d.isin(0, 1), d)


def line_headsigns(trips: DataFrame) -> DataFrame:
    """One headsign per line and direction: the smallest non-blank stripped headsign;
    direction 0 gives ``name_a`` and 1 gives ``name_b``."""
    hs = blank_to_null(F.col("trip_headsign"))
    d = _direction(F.col("direction_id"))
    return (trips.groupBy(F.col("route_id").alias("line_id"))
                 .agg(F.min(F.when(d == 0, hs)).alias("name_a"), F.min(F.when(d == 1, hs)).alias("name_b")))


def line_label(short_name: Column, route_id: Column) -> Column:
    """Rider-facing label: the stripped short name, else the route id."""
    return F.coalesce(blank_to_null(short_name), route_id)


def stop_lines(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame,
               load_date=LOAD_DATE) -> DataFrame:
    """Distinct (stop, line, direction) served in GTFS with the terminus flag.

    Stop times are reduced to (stop, route, direction) right after the trip join, so the
    wide route columns join the small result, not every stop time.
    """
    t = trips.select("trip_id", "route_id", _direction(F.col("direction_id")).alias("direction_id")) \
             .filter(F.col("direction_id").isNotNull()).dropDuplicates(["trip_id"])
    st = stop_times.select("trip_id", stop_int(F.col("stop_id")).alias("stop_id"),
                           (strip(F.col("stop_sequence")).try_cast("int") == 1).alias("first"))
    served = (st.join(t, "trip_id")
                .groupBy("stop_id", F.col("route_id").alias("line_id"), "direction_id")
                .agg(F.coalesce(F.bool_or("first"), F.lit(False)).alias("is_terminus")))
    known = stops.select("stop_id")
    labels = routes.select(F.col("route_id").alias("line_id"),
                           line_label(F.col("route_short_name"), F.col("route_id")).alias("line_label"))
    return (served.join(known, "stop_id", "left_semi").join(labels, "line_id")
                  .select("stop_id", "line_id", "line_label", "is_terminus", "direction_id",
                          F.lit(load_date).cast("date").alias("catalog_loaded_at")))


def lines_dim(routes: DataFrame, headsigns: DataFrame, stop_lines_df: DataFrame, stops: DataFrame,
              load_date=LOAD_DATE) -> DataFrame:
    """v1 line dimension: one row per route; in scope when it serves an in-scope stop."""
    in_scope_stops = stops.filter("in_scope").select("stop_id")
    scoped = (stop_lines_df.join(in_scope_stops, "stop_id", "left_semi")
                           .select("line_id").distinct().withColumn("in_scope", F.lit(True)))
    return (routes.select(F.col("route_id").alias("line_id"),
                          line_label(F.col("route_short_name"), F.col("route_id")).alias("line_label"))
                  .join(headsigns, "line_id", "left")
                  .join(scoped, "line_id", "left")
                  .select("line_id", "line_label", "name_a", "name_b",
                          F.coalesce(F.col("in_scope"), F.lit(False)).alias("in_scope"),
                          F.lit(load_date).cast("date").alias("catalog_loaded_at")))


def poll_targets(spark: SparkSession, stops: DataFrame, override: list | None = None) -> DataFrame:
    """Ordered stops to poll: in-scope stops by id, or the integer ids of ``override`` in
    their given order without repeats.  The list is bounded by the stops in scope."""
    if override is None:
        ids = stops.filter("in_scope").select("stop_id")
    else:
        raw = spark.createDataFrame([(i, None if v is None else str(v)) for i, v in enumerate(override)],
                                    "pos int, raw string")
        whole = strip(F.col("raw"))
        ids = (raw.select("pos", F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole.try_cast("int")).alias("stop_id"))
                  .filter(F.col("stop_id").isNotNull())
                  .groupBy("stop_id").agg(F.min("pos").alias("pos")))
    order = F.col("stop_id") if override is None else F.col("pos")
    from pyspark.sql import Window
    return ids.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("position"), "stop_id")


def _latest_per_key(responses: DataFrame, kind: str) -> DataFrame:
    """Newest successful response (status 200, code '00') of ``kind`` per resource key."""
    ok = (responses.filter((F.col("resource_kind") == kind) & (F.col("http_status") == 200))
                   .filter(F.try_variant_get(F.try_parse_json("body"), "$.code", "string") == "00"))
    best = F.max(F.struct("ingested_at", "ingest_id", "body"))
    return ok.groupBy("resource_key").agg(best.alias("b")).select(
        "resource_key", F.col("b.ingested_at").alias("ingested_at"), F.col("b.ingest_id").alias("ingest_id"),
        F.col("b.body").alias("body"))


def line_stop_lists(responses: DataFrame) -> DataFrame:
    """Stops of the newest successful line-stop list per line and path, with list position."""
    latest = _latest_per_key(responses, "line_stops")
    env = parse_json_struct(F.col("body"), LINE_STOPS_ENVELOPE)
    d = latest.select("resource_key", "ingested_at", F.explode(env["data"]).alias("d"))
    return d.select(
        "resource_key", "ingested_at",
        strip(F.col("d.line")).alias("line_id"), strip(F.col("d.label")).alias("line_label"),
        F.col("d.nameA").alias("name_a"), F.col("d.nameB").alias("name_b"),
        strip(F.col("d.path")).try_cast("int").alias("path"),
        F.posexplode(F.col("d.stops")).alias("list_pos", "s"),
    ).select("*", F.col("s.stop").alias("stop_id"), F.col("s.name").alias("list_name"),
             F.col("s.postalAddress").alias("postal_address")).drop("s")


def seed_served_stops(responses: DataFrame, gtfs_stops: DataFrame, all_stops: bool = False,
                      centre=(CENTRE_LAT, CENTRE_LON), radius_m: float = SCOPE_RADIUS_M,
                      lists: DataFrame | None = None) -> DataFrame:
    """v4 served (stop, line, direction) from the operator's stop lists.

    Path 1 is direction 0 and path 2 is direction 1 (path 1 buses head for ``name_b``).
    Stop names come from GTFS (smallest non-empty name of the raw id), else the list.
    Only stops within the geofence on GTFS coordinates unless ``all_stops``.  ``lists``
    may pass :func:`line_stop_lists` already computed.
    """
    lists = (lists if lists is not None else line_stop_lists(responses)).filter(F.col("path").isin(1, 2))
    pts = geofence(gtfs_points(gtfs_stops), "lat", "lon", centre, radius_m)
    gtfs = (gtfs_stops.select(F.col("stop_id").alias("sid"), F.when(strip(F.col("stop_name")) != "",
                                                                   F.col("stop_name")).alias("nm"))
                      .groupBy("sid").agg(F.min("nm").alias("gtfs_name"))
                      .join(pts.groupBy(F.col("stop_id").alias("sid")).agg(F.bool_or("in_scope").alias("in_scope")),
                            "sid", "left"))
    rows = lists.join(gtfs, strip(F.col("stop_id")) == F.col("sid"), "left")
    if not all_stops:
        rows = rows.filter(F.coalesce(F.col("in_scope"), F.lit(False)))
    best = F.min(F.struct("list_pos", "line_label", "name_a", "name_b", "gtfs_name", "list_name"))
    g = rows.groupBy("stop_id", "line_id", (F.col("path") - 1).alias("direction_id")).agg(best.alias("b"))
    return g.select("stop_id", "line_id", F.col("direction_id").cast("int").alias("direction_id"),
                    F.col("b.line_label").alias("line_label"), F.col("b.name_a").alias("name_a"),
                    F.col("b.name_b").alias("name_b"),
                    F.coalesce(F.col("b.gtfs_name"), F.col("b.list_name")).alias("stop_name"),
                    (F.col("b.list_pos") == 0).alias("is_terminus"))


def lines_missing_a_path(responses: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Lines whose newest stop lists cover only one of the two paths."""
    lists = lists if lists is not None else line_stop_lists(responses)
    return (lists.select("line_id", "path").distinct()
            .groupBy("line_id").agg(F.count_distinct("path").alias("n_paths"))
            .filter(F.col("n_paths") < 2))


def enrich_stops(stops: DataFrame, responses: DataFrame) -> DataFrame:
    """Stop catalogue for search: GTFS name first, the operator's name and address fill gaps."""
    op = (line_stop_lists(responses).withColumn("sid", stop_int(F.col("stop_id")))
          .filter(F.col("sid").isNotNull())
          .groupBy("sid")
          .agg(F.min(F.struct((-F.unix_micros("ingested_at")).alias("k"), F.col("list_name").isNull().alias("unnamed"),
                              F.col("list_name").alias("n"), F.col("postal_address").alias("a"))).alias("b"))
          .select(F.col("sid").alias("stop_id"), F.col("b.n").alias("op_name"), F.col("b.a").alias("address")))
    j = stops.join(op, "stop_id", "left")
    return j.select(
        "stop_id", F.coalesce("stop_name", "op_name").alias("stop_name"), "address",
        F.when(F.col("stop_name").isNotNull(), "gtfs").when(F.col("op_name").isNotNull(), "operator")
         .alias("name_source"),
        "stop_lat", "stop_lon")


def calendar_days(responses: DataFrame) -> DataFrame:
    """Operator calendar: per date, the day type of the newest successful response."""
    ok = responses.filter((F.col("resource_kind") == "calendar") & (F.col("http_status") == 200))
    env = parse_json_struct(F.col("body"), CALENDAR_ENVELOPE)
    days = (ok.select("ingested_at", "ingest_id", env.alias("e")).filter(F.col("e.code") == "00")
              .select("ingested_at", "ingest_id", F.explode("e.data").alias("d"))
              .select("ingested_at", "ingest_id", F.try_to_date(strip(F.col("d.date")), "dd/MM/yyyy").alias("cal_date"),
                      strip(F.col("d.dayType")).alias("day_type"))
              .filter(F.col("cal_date").isNotNull() & F.col("day_type").isNotNull()))
    return (days.groupBy("cal_date").agg(F.max(F.struct("ingested_at", "ingest_id", "day_type")).alias("b"))
                .select("cal_date", F.col("b.day_type").alias("cal_day_type")))


def weekday_rule(d: Column) -> Column:
    """SA on Saturday, FE on Sunday, LA otherwise."""
    dow = F.dayofweek(d)
    return F.when(dow == 7, "SA").when(dow == 1, "FE").otherwise("LA")


def with_day_type(df: DataFrame, ts_col: str, calendar: DataFrame) -> DataFrame:
    """Adds ``madrid_date``, ``day_type`` and ``day_source`` (calendar first, rule second)."""
    j = (df.withColumn("madrid_date", local_date(F.col(ts_col)))
           .join(calendar, F.col("madrid_date") == F.col("cal_date"), "left"))
    return (j.withColumn("day_type", F.coalesce(F.col("cal_day_type"), weekday_rule(F.col("madrid_date"))))
             .withColumn("day_source", F.when(F.col("cal_day_type").isNotNull(), "calendar").otherwise("fallback"))
             .drop("cal_date", "cal_day_type"))


def day_types(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Day type per poll with a valid time, by its Madrid date."""
    p = polls.filter(F.col("poll_time").isNotNull()).select("ingest_id", "poll_time")
    return with_day_type(p, "poll_time", calendar_days(responses)).select(
        "ingest_id", "poll_time", "madrid_date", "day_type", "day_source")


def line_colors(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Display colour per label of the lines dimension, newest observed first, grey when unseen."""
    from omnibus.operators.arrivals import all_lines
    obs = (parsed.select("ingested_at", F.explode(all_lines(F.col("env"))).alias("l"))
                 .select("ingested_at", strip(F.col("l.label")).alias("line_label"),
                         F.upper(strip(F.col("l.color"))).alias("c"))
                 .filter(F.col("c") != "")
                 .withColumn("c", F.when(F.col("c").startswith("#"), F.col("c")).otherwise(F.concat(F.lit("#"), "c"))))
    best = (obs.groupBy("line_label")
               .agg(F.min(F.struct((-F.unix_micros("ingested_at")).alias("k"), F.col("c"))).alias("b"))
               .select("line_label", F.col("b.c").alias("seen")))
    return (lines.select("line_label").distinct().join(best, "line_label", "left")
                 .select("line_label", F.coalesce("seen", F.lit(UNKNOWN_COLOUR)).alias("color"),
                         F.col("seen").isNotNull().alias("observed")))


def reconcile_served_stops(stop_lines: DataFrame, lists: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Which of the timetable (``stop_lines``) and the operator's newest stop lists (``lists``)
    says that a line serves a stop in a direction, and whether line and stop are in the GTFS tables."""
    operator = lists.filter(F.col("path").isin(1, 2)).select(
        stop_int(F.col("stop_id")).alias("stop_id"), "line_id", (F.col("path") - 1).alias("direction_id"), F.lit(False).alias("_gtfs"))
    key = ["stop_id", "line_id", "direction_id"]
    both = (stop_lines.select(*key, F.lit(True).alias("_gtfs")).unionByName(operator.filter(F.col("stop_id").isNotNull()))
                      .groupBy(*key).agg(F.bool_or("_gtfs").alias("_g"), F.bool_and("_gtfs").alias("_only")))
    lines = routes.select(F.col("route_id").alias("line_id"), F.lit(True).alias("_line")).distinct()
    known = stops.select("stop_id", F.lit(True).alias("_stop")).distinct()
    served = F.when(~F.col("_g"), "operator").when(F.col("_only"), "gtfs").otherwise("both")
    return both.join(lines, "line_id", "left").join(known, "stop_id", "left").select(
        "stop_id", "line_id", F.col("direction_id").cast("int").alias("direction_id"), served.alias("served_in"),
        F.col("_line").isNotNull().alias("line_known"), F.col("_stop").isNotNull().alias("stop_known"))


WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _gtfs_date(name: str) -> Column:
    text = strip(F.col(name))
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def calendar_load(calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame, operator_days: DataFrame) -> DataFrame:
    """Day type and planned trips of every date with service or an entry in the operator's calendar.

    The operator's day type comes first, then what most running services count as by the days
    of their week (ties: LA, SA, FE), then the date's own weekday.
    """
    runs = [strip(F.col(d)) == "1" for d in WEEKDAYS]
    kind = F.when(F.array_contains(F.array(*runs[:5]), True), "LA").when(runs[5], "SA").when(runs[6], "FE")
    weeks = (calendar.select("service_id", _gtfs_date("start_date").alias("a"), _gtfs_date("end_date").alias("b"),
                             kind.alias("kind"), F.array(*runs).alias("runs"))
                     .filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    planned = (weeks.filter("a <= b").select("service_id", "runs", F.explode(F.sequence("a", "b")).alias("service_date"))
                    .filter(F.get("runs", F.weekday("service_date"))).select("service_id", "service_date"))
    changes = calendar_dates.select("service_id", _gtfs_date("date").alias("service_date"), strip(F.col("exception_type")).alias("x"))
    running = (planned.union(changes.filter("x = '1' and service_date is not null").drop("x")).distinct()
                      .join(changes.filter("x = '2'"), ["service_id", "service_date"], "left_anti"))

    per_service = trips.groupBy("service_id").agg(F.count_distinct("trip_id").alias("n"))
    votes = [F.count_if(F.col("kind") == k) for k in ("LA", "SA", "FE")]
    dates = (running.join(per_service, "service_id", "left").join(weeks.select("service_id", "kind"), "service_id", "left")
                    .groupBy("service_date").agg(F.count("*").alias("n_services"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_trips"),
                                                 *[v.alias(k) for v, k in zip(votes, ("LA", "SA", "FE"))]))
    most = F.greatest("LA", "SA", "FE")
    voted = F.when(most > 0, F.when(F.col("LA") == most, "LA").when(F.col("SA") == most, "SA").otherwise("FE"))
    own = operator_days.select(F.col("cal_date").alias("service_date"), F.col("cal_day_type").alias("_own"))
    j = dates.withColumn("_voted", voted).join(own, "service_date", "full_outer")
    return j.select("service_date", F.coalesce("_own", "_voted", weekday_rule(F.col("service_date"))).alias("day_type"),
                    F.when(F.col("_own").isNotNull(), "calendar").when(F.col("_voted").isNotNull(), "gtfs")
                     .otherwise("fallback").alias("day_source"),
                    F.coalesce("n_services", F.lit(0)).alias("n_services"), F.coalesce("n_trips", F.lit(0)).alias("n_trips"))
