"""Resolving "not modified" records of a web archive.

A crawler that finds a page unchanged stores a revisit record without the page. Its content
is that of the latest earlier full response of the same address, if the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binforge.llm.storage import save

#: Headers that describe the stored content, which a "not modified" answer cannot change.
CONTENT_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
#: Query parameters that track visitors and do not change the page.
TRACKING = "utm_[a-z]+|gclid|fbclid"


def canonical_url(url: str = "url") -> Column:
    """One form for all addresses of a page; null stays null.

    Drops the scheme, a leading ``www.``, default ports, the fragment, tracking parameters
    and a final slash, puts the host in lower case and sorts the other parameters.
    """
    bare = F.regexp_replace(F.trim(F.col(url)), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    parameters = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^({TRACKING})(=|$)"))
    rest = F.array_join(F.array_sort(parameters), "&")
    return F.concat(host, path, F.when(rest != "", F.concat(F.lit("?"), rest)).otherwise(""))


def _lower_keys(headers: str) -> Column:
    """The header map with lower-case names; of names that differ in case the first counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    firsts = F.transform(names, lambda n: F.filter(pairs, lambda e: e["key"] == n)[0])
    return F.coalesce(F.map_from_entries(firsts), F.create_map().cast("map<string,string>"))


def _same_validators() -> Column:
    """Entity tags decide, weak or strong; without both, dates do; without these, digests."""
    tag = {side: F.regexp_replace(F.trim(F.col(f"{side}.etag")), "^W/", "") for side in ("revisit", "response")}
    by_date = F.col("revisit.last_modified") == F.col("response.last_modified")
    by_digest = F.col("revisit.digest") == F.col("response.digest")
    return F.coalesce(tag["revisit"] == tag["response"], by_date, by_digest, F.lit(False))


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Find the response that each revisit record stands for.

    ``records`` has ``record_id, url, captured_at`` (timestamp), ``kind`` (``response`` or
    ``revisit``), ``digest, etag, last_modified`` (strings) and ``headers``
    (map<string,string>); other columns are ignored. Returns one row per revisit record:
    ``record_id, url, captured_at, response_id, resolution`` and ``headers``.

    The response is the latest of the same canonical address before the revisit; of equal
    times the largest ``record_id``. ``resolution`` is ``resolved``, ``changed`` (the
    validators disagree, so ``response_id`` is null) or ``missing`` (no earlier response,
    no address or no time). ``headers`` are those of the response, updated by those of the
    revisit that may change; with no response they are the revisit's own. Record ids should
    be unique: of responses that share one, any may count. Repeated revisits are repeated.

    Each address's time is cut into slices. The last response before a slice comes from one
    summary row per slice, so the records of a much-visited address are spread over tasks.
    """
    url = canonical_url()
    micros = F.unix_micros("captured_at")
    own = F.struct("record_id", "etag", "last_modified", "digest", _lower_keys("headers").alias("headers"))
    known = save(
        records.where("kind in ('response', 'revisit')").select(
            "record_id", "url", "captured_at", "kind", own.alias("own"), url.alias("canonical"), micros.alias("at"),
            F.floor(micros / (slice_seconds * 1_000_000)).alias("slice"),
        ),
        "captures",
    )
    dated = known.where("canonical is not null and at is not null")
    capture = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    slices = dated.groupBy("canonical", "slice").agg(F.max(capture).alias("last"))
    earlier_slices = Window.partitionBy("canonical").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("canonical", "slice", F.max("last").over(earlier_slices).alias("carried"))
    before = Window.partitionBy("canonical", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = dated.withColumn("latest", F.max(capture).over(before)).where("kind = 'revisit'")
    found = latest.join(carried, ["canonical", "slice"]).withColumn("found_id", F.coalesce("latest", "carried")["record_id"])
    undated = known.where("kind = 'revisit' and (canonical is null or at is null)")
    revisits = found.unionByName(undated, True).select("record_id", "url", "captured_at", F.col("own").alias("revisit"), "found_id")
    responses = known.where("kind = 'response'").groupBy(F.col("record_id").alias("found_id")).agg(F.first("own").alias("response"))
    # Where nothing was found, the revisit's own id spreads the rows over all tasks.
    key = F.coalesce(F.col("v.found_id"), F.col("v.record_id"))
    same = (key == F.col("r.found_id")) & F.col("v.found_id").isNotNull()
    matched = revisits.alias("v").join(responses.alias("r"), same, "left").select("v.*", "r.response")
    resolution = F.when(F.col("response").isNull(), "missing").when(_same_validators(), "resolved").otherwise("changed")
    may_change = F.map_filter("revisit.headers", lambda name, _: ~name.isin(*CONTENT_HEADERS))
    kept = F.map_filter("response.headers", lambda name, _: ~F.array_contains(F.map_keys(may_change), name))
    return matched.withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at",
        F.when(F.col("resolution") == "resolved", F.col("found_id")).alias("response_id"), "resolution",
        F.when(F.col("resolution") == "resolved", F.map_concat(kept, may_change)).otherwise(F.col("revisit.headers")).alias("headers"),
    )
