"""Physical plans: JVM-only evaluation, no Cartesian products, pruned scans."""

import os

import pytest

from threatlens.plans import archive as PA
from threatlens.plans import batches as PB
from threatlens.plans import clusters as PC
from threatlens.plans import stix as PS


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


PLANS = {
    "channel_threat_overview": PA.channel_threat_overview,
    "enrich_messages": PA.enrich_messages,
    "ioc_sightings": PA.ioc_sightings,
    "shared_iocs_between_channels": PA.shared_iocs_between_channels,
    "channel_mention_degrees": PA.channel_mention_degrees,
    "keyword_hit_counts": PA.keyword_hit_counts,
    "prepare_messages": PB.prepare_messages,
    "threat_report": PB.threat_report,
    "similar_message_pairs": PC.similar_message_pairs,
    "approx_similar_pairs": PC.approx_similar_pairs,
    "stix_objects": PS.stix_objects,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian(spark, small, name):
    text = plan_text(PLANS[name](spark, small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, small):
    spark.catalog.clearCache()
    text = plan_text(PA.extract_url_origins(spark, small))
    assert "ReadSchema: struct<channel:string,message_id:bigint,text:string,fetched_at:timestamp>" in text
    text = plan_text(PB.channel_activity_span(spark, small))
    assert "ReadSchema: struct<date:string,channel_name:string>" in text
    assert "PushedFilters: [IsNotNull(channel_name)]" in text


def test_newest_per_channel_limits_before_shuffle(spark, small):
    spark.catalog.clearCache()
    text = plan_text(PA.latest_per_channel(spark, small))
    assert text.count("WindowGroupLimit") >= 2


def test_custom_scorer_is_the_arrow_path(spark, small):
    text = plan_text(PA.score_with_custom_scorer(spark, small))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
