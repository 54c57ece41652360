"""Deduplicate alerts so that each candidate is notified of an offer only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import null_if
from offerlake.operators.keyed import keep_first
from offerlake.operators.sieve import apply_bloom_filter
from offerlake.runtime import measure

ALERT_KEY = "alert_key"


def filter_unsent_matches(
    matches: DataFrame, sent: DataFrame | None = None
) -> DataFrame:
    """Return the best-ranked match per profile and offer, excluding pairs in the earlier results ``sent``.

    Offers are identified by ``id``, or by ``url`` if the id is null or empty. The ``matcher`` column is replaced by
    ``matchers``, which lists every matcher that returned the pair. A Bloom filter prunes a large alert history,
    so that little more than the recurring pairs is shuffled.
    """
    offer_key = F.coalesce(
        F.concat(F.lit("id "), null_if("id", "")), F.concat(F.lit("url "), "url")
    )
    keyed = matches.withColumn(
        ALERT_KEY, F.unhex(F.sha2(F.concat_ws(" ", "profile_id", offer_key), 256))
    )
    matchers = F.array_join(F.sort_array(F.collect_set("matcher")), ",")
    deduplicated = keep_first(
        keyed, [ALERT_KEY], ["rank", "matcher"], matchers=matchers
    ).drop("matcher")
    if sent is None:
        return deduplicated
    alerts = measure(deduplicated)
    return alerts.frame.join(
        apply_bloom_filter(sent.select(ALERT_KEY), alerts, ALERT_KEY),
        ALERT_KEY,
        "left_anti",
    ).select(*deduplicated.columns)
