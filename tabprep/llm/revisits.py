"""Full records for web archive revisits that only say "not modified".

A revisit holds no content.  It stands for the latest earlier full response of
the same canonical URL, provided that their validators agree; headers that a
not-modified answer may renew replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# Header fields that a 304 answer updates in a stored response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
TRACKING = r"^(utm_[a-z][^=]*|ref|fbclid|gclid|sessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    The scheme, a leading ``www.`` or ``m.``, default ports, the fragment,
    tracking parameters and a final slash are dropped, the host is in lower case
    and parameters are sorted.  Null stays null.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    whole = F.split(plain, r"\?", 2)
    place = F.split(whole[0], "/", 2)
    host = F.regexp_replace(F.regexp_replace(F.lower(place[0]), r"^(www|m)\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.coalesce(F.get(place, F.lit(1)), F.lit("")), "/+$", "")
    asked = F.array_sort(F.filter(F.split(F.coalesce(F.get(whole, F.lit(1)), F.lit("")), "&"),
                                  lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, F.lit("/"), path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame, period: str = "minute") -> DataFrame:
    """Find the response that each revisit stands for.

    ``records`` has ``record_id``, ``record_type`` (response or revisit), ``url``,
    ``fetched_at`` and ``headers`` (names in lower case to values).  Returns one
    row per revisit: ``(record_id, fetched_at, response_id, outcome, headers)``.
    ``outcome`` is ``resolved``; ``changed`` if an ETag, or without one on both
    sides a Last-Modified date, differs; or ``missing`` without an earlier
    response, URL or date.  Only resolved revisits have a ``response_id`` and the
    merged headers.  Of responses fetched at the same time the largest id counts,
    and one fetched at the time of the revisit is earlier.  Null headers are none.

    The as-of join runs per URL and ``period``; the last response of each period
    is carried on to later ones of its day, and that of each day to later days, so
    a URL with very many records is spread.
    """
    # records are told apart by a number of their own, since equal ones may occur
    rows = stored(records.select(
        F.monotonically_increasing_id().alias("row"), F.col("record_id").cast("long").alias("record_id"), (F.col("record_type") == "response").alias("full"),
        canonical_url(F.col("url")).alias("page"), "fetched_at", F.date_trunc(period, "fetched_at").alias("period"), "headers"
    ).where(F.col("record_type").isin("response", "revisit")), "archive-records")
    validators = F.struct(
        F.col("row").alias("row"), F.col("record_id").alias("id"), F.try_element_at("headers", F.lit("etag")).alias("etag"),
        F.try_element_at("headers", F.lit("last-modified")).alias("modified"))
    known = rows.select("row", "record_id", "full", "page", "fetched_at", "period", validators.alias("own")).where(
        "page is not null and fetched_at is not null")
    order = F.struct("fetched_at", "record_id", "row")
    ends = (known.where("full").groupBy("page", "period").agg(F.max_by("own", order).alias("last"))
            .unionByName(known.where("not full").select("page", "period").distinct(), allowMissingColumns=True)
            .groupBy("page", "period").agg(F.max("last").alias("last")).withColumn("day", F.date_trunc("day", "period")))

    def earlier(within: list[str], time: str) -> Column:
        return F.last("last", ignorenulls=True).over(
            Window.partitionBy(*within).orderBy(time).rowsBetween(Window.unboundedPreceding, -1))

    days = (ends.groupBy("page", "day").agg(F.max_by("last", F.when(F.col("last").isNotNull(), F.col("period"))).alias("last"))
            .select("page", "day", earlier(["page"], "day").alias("older")))
    carried = (ends.withColumn("newer", earlier(["page", "day"], "period")).join(days, ["page", "day"])
               .select("page", "period", F.coalesce("newer", "older").alias("carried")))
    inside = Window.partitionBy("page", "period").orderBy("fetched_at", F.col("full").desc(), "record_id", "row")
    near = known.withColumn("near", F.last(F.when(F.col("full"), F.col("own")), ignorenulls=True).over(inside)).where("not full")
    stands = near.join(carried, ["page", "period"], "left").select(
        F.col("row").alias("revisit"), "own", F.coalesce("near", "carried").alias("from"))
    compared = F.coalesce(F.col("own.etag") == F.col("from.etag"), F.col("own.modified") == F.col("from.modified"), F.lit(True))
    outcome = F.when(F.col("from").isNull(), "missing").when(compared, "resolved").otherwise("changed")
    found = stands.withColumn("outcome", outcome).select(
        "revisit", "outcome", *[F.when(F.col("outcome") == "resolved", F.col(f"from.{c}")).alias(to)
                                for c, to in (("id", "response_id"), ("row", "response_row"))])

    stored_headers = rows.where("full").select(F.col("row").alias("response_row"), F.col("headers").alias("kept"))
    empty = F.create_map().cast("map<string,string>")
    renewed = F.map_filter(F.coalesce("headers", empty), lambda name, _: name.isin(*RENEWED))
    unchanged = F.map_filter(F.coalesce("kept", empty), lambda name, _: ~F.map_contains_key(F.col("renewed"), name))
    return (rows.where("not full").join(found, F.col("row") == F.col("revisit"), "left")
            .join(stored_headers, "response_row", "left").withColumn("renewed", renewed)
            .select("record_id", "fetched_at", "response_id", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.when(F.col("response_row").isNotNull(), F.map_concat(unchanged, "renewed")).alias("headers")))
