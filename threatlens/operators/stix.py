"""STIX 2.1 export: indicators, threat actors, campaigns, relationships, report and bundles.

Every object gets a deterministic id (``functions.stix_ids``), and ``created``/``modified`` are
the caller's ``as_of`` time, so an export is reproducible and task retries cannot break refs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions import dates, sentiment
from threatlens.functions.stix_ids import stix_id
from threatlens.operators import aggregates as A
from threatlens.operators import indicators as I
from threatlens.operators import messages as M
from threatlens.operators.sequence import with_sequence
from threatlens.session import keep

IDENTITY_ID = "identity--f431f809-377b-45e0-aa1c-6a4751cae5ff"
DEFAULT_SOURCE_NAME = "Chat Threat Intelligence"
# Placeholder pattern the feed connector puts on every message indicator (MD5 of empty input).
DEFAULT_MESSAGE_PATTERN = "[file:hashes.md5 = 'd41d8cd98f00b204e9800998ecf8427e']"
OBJECT_COLUMNS = ["type", "id", "name", "json"]


def _escape(v: F.Column) -> F.Column:
    return F.regexp_replace(v, r"([\\'])", r"\\$1")


def valid_rows(batches: DataFrame) -> DataFrame:
    """Collector rows whose date is a valid instant; the others take part in no object."""
    return M.parse_message_dates(batches)


def rejected_rows(batches: DataFrame) -> DataFrame:
    return batches.where(dates.parse_collector_date("date").isNull())


def stix_indicators(batches: DataFrame) -> DataFrame:
    """One indicator per stored indicator occurrence of each valid-dated row."""
    dated = valid_rows(batches).withColumn(
        "confidence", sentiment.confidence(dates.parse_double("compound_sentiment")))
    ex = I.explode_iocs(dated, keep=("ts", "confidence"))
    v, t = F.col("value"), F.col("ioc_type")
    ev = _escape(v)
    name = (F.when(t == "url", F.concat(F.lit("URL - "), F.regexp_extract(v, r"//([^/?#]*)", 1)))
            .when(t == "ipv4", F.concat(F.lit("IPv4 - "), v))
            .when(t == "ipv6", F.concat(F.lit("IPv6 - "), v))
            .when(t == "md5", F.concat(F.lit("MD5 Hash - "), F.substring(v, 1, 8), F.lit("...")))
            .when(t == "sha1", F.concat(F.lit("SHA1 Hash - "), F.substring(v, 1, 8), F.lit("...")))
            .otherwise(F.concat(F.lit("SHA256 Hash - "), F.substring(v, 1, 8), F.lit("..."))))
    pattern = (F.when(t == "url", F.format_string("[url:value = '%s']", ev))
               .when(t == "ipv4", F.format_string("[ipv4-addr:value = '%s']", ev))
               .when(t == "ipv6", F.format_string("[ipv6-addr:value = '%s']", ev))
               .when(t == "md5", F.format_string("[file:hashes.'MD5' = '%s']", ev))
               .when(t == "sha1", F.format_string("[file:hashes.'SHA-1' = '%s']", ev))
               .otherwise(F.format_string("[file:hashes.'SHA-256' = '%s']", ev)))
    key = F.concat_ws("\u0001", "batch_file", F.col("row_no").cast("string"),
                      F.col("pos").cast("string"))
    return ex.select(
        "batch_file", "row_no", "pos", stix_id("indicator", key).alias("id"),
        name.alias("name"), pattern.alias("pattern"), F.lit("stix").alias("pattern_type"),
        dates.stix_time("ts").alias("valid_from"),
        F.array(F.lit("malicious-activity")).alias("labels"), "confidence")


def _channels(batches: DataFrame) -> DataFrame:
    return valid_rows(batches).where(F.col("channel_name").isNotNull())


def stix_threat_actors(batches: DataFrame) -> DataFrame:
    names = _channels(batches).select(F.col("channel_name").alias("name")).distinct()
    return names.select(stix_id("threat-actor", F.col("name")).alias("id"), "name",
                        F.lit("intermediate").alias("sophistication"),
                        F.lit("organization").alias("resource_level"),
                        F.lit("unknown").alias("primary_motivation"))


def stix_campaigns(batches: DataFrame) -> DataFrame:
    span = A.channel_activity_span(batches)
    return span.select(
        "channel_name", stix_id("campaign", F.col("channel_name")).alias("id"),
        F.concat(F.lit("Campaign - "), F.col("channel_name")).alias("name"),
        dates.stix_time("first_seen").alias("first_seen"),
        dates.stix_time("last_seen").alias("last_seen"), F.lit("unknown").alias("objective"))


def stix_relationships(batches: DataFrame, reverse: bool = False) -> DataFrame:
    """One 'attributed-to' edge per channel, from its actor to its campaign (or reversed)."""
    names = _channels(batches).select("channel_name").distinct()
    actor = stix_id("threat-actor", F.col("channel_name"))
    campaign = stix_id("campaign", F.col("channel_name"))
    src, dst = (campaign, actor) if reverse else (actor, campaign)
    return names.select("channel_name", stix_id("relationship", F.col("channel_name")).alias("id"),
                        F.lit("attributed-to").alias("relationship_type"),
                        src.alias("source_ref"), dst.alias("target_ref"))


def _common(obj_type: str, as_of: str) -> list:
    return [F.lit(obj_type).alias("type"), F.lit("2.1").alias("spec_version"),
            F.lit(as_of).alias("created"), F.lit(as_of).alias("modified")]


def _obj(df: DataFrame, obj_type: str, as_of: str, fields: list, name_col="name") -> DataFrame:
    body = F.to_json(F.struct(*_common(obj_type, as_of), F.col("id"), *fields))
    name = F.col(name_col) if name_col else F.lit(None).cast("string")
    return df.select(F.lit(obj_type).alias("type"), "id", name.alias("name"), body.alias("json"))


def objects_without_report(batches: DataFrame, as_of: str, source_name: str = DEFAULT_SOURCE_NAME,
                           reverse: bool = False) -> DataFrame:
    """Identity, indicators, threat actors, campaigns and relationships as serialised objects."""
    spark = batches.sparkSession
    identity = spark.range(1).select(F.lit(IDENTITY_ID).alias("id"), F.lit(source_name).alias("name"))
    ident = _obj(identity, "identity", as_of, [F.col("name"), F.lit("organization").alias("identity_class")])
    ind = _obj(stix_indicators(batches), "indicator", as_of,
               [F.col(c) for c in ("name", "pattern", "pattern_type", "valid_from", "labels",
                                   "confidence")])
    act = _obj(stix_threat_actors(batches), "threat-actor", as_of,
               [F.col(c) for c in ("name", "sophistication", "resource_level", "primary_motivation")])
    camp = _obj(stix_campaigns(batches), "campaign", as_of,
                [F.col(c) for c in ("name", "first_seen", "last_seen", "objective")])
    rel = _obj(stix_relationships(batches, reverse), "relationship", as_of,
               [F.col(c) for c in ("relationship_type", "source_ref", "target_ref")], name_col=None)
    return ident.unionByName(ind).unionByName(act).unionByName(camp).unionByName(rel)


def report_description(report: DataFrame) -> F.Column:
    """The report's text summary of a threat report row."""
    s = F.col("summary")
    lines = F.concat_ws(
        "\n",
        F.concat(F.lit("Total Messages: "), s["total_messages"].cast("string")),
        F.concat(F.lit("Unique Channels: "), s["unique_channels"].cast("string")),
        F.lit("Threat Levels:"),
        F.concat(F.lit("- High: "), s["threat_levels"]["high"].cast("string")),
        F.concat(F.lit("- Medium: "), s["threat_levels"]["medium"].cast("string")),
        F.concat(F.lit("- Low: "), s["threat_levels"]["low"].cast("string")),
        F.lit("Date Range:"),
        F.concat(F.lit("- Start: "), s["date_range"]["start"]),
        F.concat(F.lit("- End: "), s["date_range"]["end"]),
    )
    threat_lines = F.transform(F.slice(F.col("top_threats"), 1, 5), lambda t: F.concat_ws(
        "\n",
        F.concat(F.lit("Channel: "), t["channel"]),
        F.concat(F.lit("Date: "), t["date"]),
        F.concat(F.lit("Sentiment Score: "), t["sentiment_score"].cast("string")),
        F.concat(F.lit("URLs: "), F.size(t["urls"]).cast("string")),
        F.concat(F.lit("IPs: "), F.size(t["ips"]).cast("string")),
        F.concat(F.lit("Hashes: "), F.size(t["hashes"]).cast("string"))))
    threats = F.when(F.col("top_threats").isNull(), F.lit("No top threats found.")).otherwise(
        F.concat(F.lit("Top Threats:\n"), F.array_join(threat_lines, "\n\n")))
    return F.concat_ws("\n\n", lines, threats)


def stix_report(others: DataFrame, report: DataFrame, as_of: str,
                source_name: str = DEFAULT_SOURCE_NAME, with_refs: bool = False) -> DataFrame:
    """The report on every object in ``others``, described from ``report``.

    Objects are only counted, unless ``with_refs`` asks for the list of their ids in ``object_refs``.
    """
    parts = others.select("id").unionByName(
        report.select(report_description(report).alias("description")), allowMissingColumns=True)
    refs = [F.array_sort(F.collect_list("id")).alias("object_refs")] if with_refs else []
    joined = parts.agg(*refs, F.count("id").alias("object_refs_count"),
                       F.first("description", ignorenulls=True).alias("description"))
    return joined.select(
        stix_id("report", F.lit(source_name + "|" + as_of)).alias("id"),
        F.lit(source_name + " Summary").alias("name"), F.lit(as_of).alias("published"),
        F.array(F.lit("threat-report")).alias("labels"), "object_refs_count", "description",
        *(["object_refs"] if with_refs else []))


def bundle_lines(others: DataFrame, summary: DataFrame, bundle_id: str, as_of: str) -> DataFrame:
    """One bundle of all objects and the report as lines: ``value``, in the order of ``part`` and ``id``.

    An object takes a line and so does each reference of the report, so no row grows with the export.
    Takes the results of :func:`objects_without_report` and :func:`stix_report`.
    """
    spark = others.sparkSession
    first = F.col("id") == IDENTITY_ID  # there is one identity, and it comes first in both lists
    head = f'{{"type":"bundle","id":"{bundle_id}","objects":['
    objects = others.select(F.when(first, 0).otherwise(1).alias("part"), "id", F.concat(F.when(first, head).otherwise(","), "json").alias("value"))
    fields = F.to_json(F.struct(*_common("report", as_of), "id", "name", "published", "labels", "description"))
    opened = summary.select(F.lit(2).alias("part"), "id", F.concat(F.lit(","), F.rtrim(fields, F.lit("}")), F.lit(',"object_refs":[')).alias("value"))
    refs = others.select(F.when(first, 3).otherwise(4).alias("part"), "id", F.concat(F.when(first, "").otherwise(","), F.lit('"'), "id", F.lit('"')).alias("value"))
    end = spark.range(1).select(F.lit(5).alias("part"), F.lit("").alias("id"), F.lit("]}]}").alias("value"))
    return objects.unionByName(opened).unionByName(refs).unionByName(end)


def stix_objects(batches: DataFrame, report: DataFrame, as_of: str,
                 source_name: str = DEFAULT_SOURCE_NAME, reverse: bool = False) -> DataFrame:
    """All exported objects as (type, id, name, json): identity, indicators, actors,
    campaigns, relationships and the report."""
    others = objects_without_report(batches, as_of, source_name, reverse).transform(keep)
    # As one object in one row, the report has to hold all ids; bundle_lines does without that.
    rep = stix_report(others, report, as_of, source_name, with_refs=True)
    rep_obj = _obj(rep, "report", as_of, [F.col(c) for c in ("name", "published", "object_refs",
                                                             "labels", "description")])
    return others.unionByName(rep_obj)


def stix_bundles(objects: DataFrame, max_objects: int = 10_000) -> DataFrame:
    """Pack objects into bundles of ``max_objects`` (one holds the rest), each object once."""
    seq = with_sequence(objects.select("id", "json"), ["id"])
    grouped = (seq.withColumn("shard", (F.col("seq") / F.lit(max_objects)).cast("long"))
               .groupBy("shard")
               .agg(F.count("*").alias("object_count"),
                    F.array_sort(F.collect_list(F.struct("seq", "json"))).alias("_o"),
                    F.min("id").alias("_first")))
    bid = stix_id("bundle", F.concat_ws("|", F.col("shard").cast("string"), F.col("_first")))
    body = F.concat(F.lit('{"type":"bundle","id":"'), bid, F.lit('","objects":['),
                    F.array_join(F.transform("_o", lambda o: o["json"]), ","), F.lit("]}"))
    return grouped.select(bid.alias("bundle_id"), "object_count", body.alias("json"))


def stix_message_indicators(current: DataFrame, name_prefix: str = "Chat Threat Intel",
                            confidence: int = 75, pattern: str = DEFAULT_MESSAGE_PATTERN,
                            creator_id: str | None = None, keep: tuple = ()) -> DataFrame:
    """One indicator per chat message, as the feed connector emits (``keep`` passes columns
    through)."""
    creator = creator_id or IDENTITY_ID
    return current.select(
        "channel", "message_id",
        F.concat(F.lit(name_prefix + " - "), F.col("channel")).alias("name"),
        F.col("text").alias("description"), F.lit(pattern).alias("pattern"),
        F.lit("stix").alias("pattern_type"), dates.stix_time("ts").alias("valid_from"),
        F.array(F.lit("telegram"), F.col("channel")).alias("labels"),
        F.lit(confidence).cast("int").alias("confidence"), F.lit("TLP:WHITE").alias("marking"),
        F.lit(creator).alias("created_by_ref"), F.lit("Message").alias("main_observable_type"),
        F.lit(True).alias("detection"), F.lit(75).cast("int").alias("score"),
        F.col("channel").alias("telegram_channel"),
        F.col("message_id").alias("telegram_message_id"), *keep)


def message_indicator_json(ind: DataFrame, as_of: str) -> DataFrame:
    """Connector indicators with their serialised STIX object in ``json``."""
    body = F.to_json(F.struct(
        F.lit("indicator").alias("type"), F.lit("2.1").alias("spec_version"),
        stix_id("indicator", F.concat_ws("\u0001", "channel", F.col("message_id").cast("string"))).alias("id"),
        F.lit(as_of).alias("created"), F.lit(as_of).alias("modified"),
        "name", "description", "pattern", "pattern_type", "valid_from", "labels", "confidence",
        "created_by_ref",
        F.array(F.lit("marking-definition--613f2e26-407d-48c7-9eca-b8e91df99dc9")).alias(
            "object_marking_refs"),
        F.col("main_observable_type").alias("x_opencti_main_observable_type"),
        F.col("detection").alias("x_opencti_detection"), F.col("score").alias("x_opencti_score"),
        F.col("telegram_channel").alias("x_telegram_channel"),
        F.col("telegram_message_id").alias("x_telegram_message_id")))
    return ind.withColumn("json", body)
