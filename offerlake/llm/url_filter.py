"""Rule-based URL filtering with a naive Bayes fallback for URLs that match no rule.

Hosts and paths often concatenate words, as in 'bestcasinobonus'. They are segmented with a unigram model and the
Viterbi algorithm, then scored with multinomial naive Bayes. Word counts and classifier weights are joined as
tables, so neither has to fit on one machine. Without labels, the blocked class is bootstrapped from seed words
and expanded by self-training, and the allowed class is bootstrapped from the words in the page text.
"""

import math
import string
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal, texts
from offerlake.llm.batches import binary_array, offsets_and_bytes
from offerlake.llm.words import count_words
from offerlake.operators.dictionary import with_matched_entries
from offerlake.operators.keyed import Lookup, union_by_name
from offerlake.runtime import as_table
from offerlake.sources.tables import VersionedFolder

# Words that mark a host as unwanted: gambling, pharmacy, adult, piracy, advertising and abuse.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("keygen", "torrent", "warez"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "scam", "spam"),
)
# Minimum relative corpus frequency assigned to a seed word, so that segmentation can find it.
SEED_SHARE = 1e-5
# Total word pseudo-count of each class before any training examples.
PRIOR_WORDS = 20
# Odds above which self-training labels a host as blocked.
CONFIDENT_ODDS = 9
_LETTERS, _DIGITS = r"[\p{L}\p{M}]+", r"\p{N}+"
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class NaiveBayes(NamedTuple):
    """Classifier parameters. The log odds of 'block' are ``prior`` plus each ``token``'s ``weight`` in ``weights``."""

    prior: float
    weights: DataFrame


class UrlModel(NamedTuple):
    """Word segmentation ``costs`` and the classifier. Persisting both makes a URL's verdict reproducible."""

    costs: DataFrame
    bayes: NaiveBayes

    def save(self, folder: str) -> None:
        store = VersionedFolder(self.costs.sparkSession, folder)
        version_path = store.next_version()
        self.costs.write.parquet(f"{version_path}/costs")
        self.bayes.weights.write.parquet(f"{version_path}/weights")
        store.commit(version_path, prior=self.bayes.prior)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel | None":
        """Load the latest model saved in ``folder``, or return None if there is none."""
        store = VersionedFolder(spark, folder)
        if not store.exists():
            return None
        costs, weights = (
            spark.read.parquet(f"{store.versions()[-1]}/{name}")
            for name in ("costs", "weights")
        )
        return cls(costs, NaiveBayes(store.notes()["prior"], weights))


def unigram_costs(
    corpus: DataFrame, extra_words: Iterable[str] = SEED_WORDS
) -> DataFrame:
    """Return ``(word, cost)``, the negative log probability of each run of letters in ``text`` and each extra word."""

    def pretokenize(batch: pa.Array) -> pa.Array:
        offsets, data = offsets_and_bytes(batch)
        letters = binary_array(offsets, data.tobytes().translate(_LETTERS_ONLY)).view(
            pa.large_string()
        )
        return pc.ascii_split_whitespace(letters).flatten()

    words = F.explode(F.regexp_extract_all(F.lower("word"), F.lit(_LETTERS), 0)).alias(
        "word"
    )
    counts = as_table(count_words(corpus, pretokenize).select(words, "count"))
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 10 / SEED_SHARE)
    pseudo_counts = corpus.sparkSession.range(1).select(
        F.explode(texts(extra_words)), F.lit(total * SEED_SHARE)
    )
    return as_table(
        counts.union(pseudo_counts)
        .groupBy("word")
        .agg((-F.log(F.sum("count") / total)).alias("cost"))
    )


def segment(name: str, costs: Mapping[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost word segmentation of ``name``, breaking ties in favour of the longer last word.

    An out-of-vocabulary word costs ``unknown_cost`` plus log(10) per letter. Beyond the length of the longest
    known word, only the best start position for an unknown word is tracked, which keeps the running time linear.
    """
    max_word_length, best, best_oov_start = (
        max(map(len, costs), default=0),
        [(0.0, 0)],
        0,
    )

    def get_oov_cost(start: int, end: int) -> float:
        return unknown_cost + (end - start) * math.log(10)

    for end in range(1, len(name) + 1):
        lookback = range(max(end - max_word_length, 0), end)
        candidates = [
            (
                best[start][0] + costs.get(name[start:end], get_oov_cost(start, end)),
                start,
            )
            for start in lookback
        ]
        if lookback.start:
            candidates.append(
                min(
                    (best[start][0] + get_oov_cost(start, end), start)
                    for start in (best_oov_start, lookback.start - 1)
                )
            )
            best_oov_start = candidates[-1][1]
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize_urls(pages: DataFrame, costs: DataFrame) -> DataFrame:
    """Return ``(page_id, host, path, host_words, path_words)`` for each ``(page_id, url)`` row, regardless of its ID.

    The host runs from the first '://' to '/', '?' or '#' and is ASCII-lowercased. The path follows it, up to '?'
    or '#'. Both are empty if the URL is null or has no '://'. ``costs`` comes from :func:`unigram_costs`.
    Each run of letters, of any script and length, is lowercased and segmented in full. A run of digits is one word.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    urls = as_table(
        pages.select(
            row_id, "page_id", _ascii_lower(host).alias("host"), path.alias("path")
        )
    )

    def collect_ordered_words(part: int) -> Column:
        part_words = F.when(F.col("part") == part, F.struct("place", "words"))
        return F.flatten(F.sort_array(F.collect_list(part_words))["words"])

    url_parts = urls.select(
        "row", F.posexplode(F.array("host", "path")).alias("part", "text")
    )
    runs = F.regexp_extract_all(F.lower("text"), F.lit(f"{_LETTERS}|{_DIGITS}"), 0)
    names = url_parts.select("row", "part", F.posexplode(runs).alias("place", "name"))
    segmented = Lookup(
        _segment_names(names.select("name").distinct(), costs), ["name"]
    ).attach(names, ["row"], "inner")
    column_names = ("host_words", "path_words")
    words_by_row = segmented.groupBy("row").agg(
        *[
            collect_ordered_words(part).alias(name)
            for part, name in enumerate(column_names)
        ]
    )
    word_cols = [F.coalesce(name, texts([])).alias(name) for name in column_names]
    return urls.join(words_by_row, "row", "left").select(
        "page_id", "host", "path", *word_cols
    )


def label_seed_examples(
    urls: DataFrame, seed_words: Iterable[str] = SEED_WORDS
) -> DataFrame:
    """Add weak labels to the output of :func:`tokenize_urls`: ``blocked`` is true if the host contains a seed word."""
    return urls.withColumn("blocked", F.arrays_overlap("host_words", texts(seed_words)))


def expand_labels_by_self_training(
    seeded_urls: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Expand the blocked class by self-training until convergence.

    ``seeded_urls`` is the materialised output of :func:`label_seed_examples`. Each host is one example regardless
    of its page count, and is scored using only the other hosts. It is relabelled as blocked if its odds exceed
    ``CONFIDENT_ODDS``. The ``(host, blocked)`` rows in ``labels`` override the inferred labels.
    """
    hosts = seeded_urls.select(
        "host", "host_words", "blocked", F.lit(None).cast("boolean").alias("label")
    ).distinct()
    if labels is not None:
        hosts = hosts.drop("label").join(
            labels.groupBy("host").agg(F.max("blocked").alias("label")), "host", "left"
        )
    is_blocked = F.col("blocked")
    prev_n_blocked = None
    while True:
        hosts = as_table(hosts.withColumn("blocked", F.coalesce("label", is_blocked)))
        n_blocked, n_allowed = hosts.agg(
            F.count_if(is_blocked), F.count_if(~is_blocked)
        ).first()
        if n_blocked == prev_n_blocked or not (n_blocked and n_allowed):
            return Lookup(hosts.select("host", "blocked"), ["host"]).attach(
                seeded_urls.drop("blocked"), ["page_id", "path"]
            )
        host_words = hosts.select(
            "host", "blocked", F.explode(F.array_distinct("host_words")).alias("word")
        )
        # The host's own occurrence of a word acts as add-one smoothing for the allowed class.
        weight = F.log(
            (F.count_if(is_blocked) * n_allowed / n_blocked + 1)
            / F.greatest(F.count_if(~is_blocked), F.lit(1))
        )
        weights = Lookup(
            host_words.groupBy("word").agg(weight.alias("weight")), ["word"]
        )
        is_suspect = (
            F.sum("weight") + math.log(n_blocked / (n_blocked + n_allowed))
            > math.log(CONFIDENT_ODDS)
        ).alias("suspect")
        predictions = (
            weights.attach(host_words.filter(~is_blocked), ["host"], "inner")
            .groupBy("host")
            .agg(is_suspect)
        )
        hosts = hosts.join(predictions, "host", "left").withColumn(
            "blocked", F.coalesce("suspect", is_blocked)
        )
        hosts = hosts.drop("suspect")
        prev_n_blocked = n_blocked


def prior_counts(costs: DataFrame, seed_words: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Return ``(token, bad, good)`` pseudo-counts: ``PRIOR_WORDS`` each over seed words (bad) and corpus words (good)."""
    is_seed = F.array_contains(texts(seed_words), F.col("word"))
    blocked_count = F.when(is_seed, PRIOR_WORDS / len(seed_words))
    allowed_count = F.when(~is_seed, PRIOR_WORDS * F.exp(-F.col("cost")))
    return costs.select(
        "word", F.zeroifnull(blocked_count), F.zeroifnull(allowed_count)
    ).toDF("token", "bad", "good")


def train_naive_bayes(
    examples: DataFrame, smoothing: float = 0.1, priors: DataFrame | None = None
) -> NaiveBayes:
    """Train a classifier on all rows from :func:`tokenize_urls` that have a boolean ``blocked`` label.

    ``priors`` from :func:`prior_counts` count as one extra example per class. Without them, the model is empty
    unless both classes are present. ``smoothing`` is split in proportion to class size, so that a word seen
    only in the majority class is never evidence for the minority class.
    """
    class_filters = (F.col("blocked"), ~F.col("blocked"))
    n_features = F.size(_url_features())
    n_prior_examples = int(priors is not None)
    url_counts = [F.count_if(in_class) + n_prior_examples for in_class in class_filters]
    token_counts = [
        F.zeroifnull(F.sum(F.when(in_class, n_features)))
        + n_prior_examples * PRIOR_WORDS
        for in_class in class_filters
    ]
    n_blocked_urls, n_allowed_urls, n_blocked_tokens, n_allowed_tokens = examples.agg(
        *url_counts, *token_counts
    ).first()
    if not (n_blocked_tokens and n_allowed_tokens):
        return NaiveBayes(
            0.0,
            examples.sparkSession.createDataFrame([], "token string, weight double"),
        )
    prob_floor = smoothing / (n_blocked_tokens + n_allowed_tokens)
    weight = F.log(
        (F.sum("bad") / n_blocked_tokens + prob_floor)
        / (F.sum("good") / n_allowed_tokens + prob_floor)
    ).alias("weight")
    observed_counts = examples.dropna(subset="blocked").select(
        F.explode(_url_features()),
        *[in_class.cast("double") for in_class in class_filters],
    )
    counts = union_by_name(
        [observed_counts.toDF("token", "bad", "good"), *[priors] * n_prior_examples]
    )
    return NaiveBayes(
        math.log(n_blocked_urls / n_allowed_urls), counts.groupBy("token").agg(weight)
    )


def classify_urls(
    urls: DataFrame, model: NaiveBayes, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, log_odds, host_words)`` for each row from :func:`tokenize_urls`.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, the verdict is
    'block' when ``log_odds`` is positive and 'allow' otherwise. URLs with no known words are scored by the prior.
    """
    columns = ["page_id", "host", "path", "host_words", "path_words"]
    indexed_urls = as_table(
        urls.select(F.monotonically_increasing_id().alias("row"), *columns)
    )
    tokens = indexed_urls.select("row", F.explode(_url_features()).alias("token"))
    weighted_tokens = Lookup(model.weights, ["token"], as_table).attach(
        tokens, ["row"], "inner"
    )
    scored = indexed_urls.join(
        weighted_tokens.groupBy("row").agg(F.sum("weight").alias("evidence")),
        "row",
        "left",
    )
    scored = scored.withColumns(
        {
            "log_odds": F.zeroifnull("evidence") + model.prior,
            "fit": _longest_matching_rule(rules),
        }
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    ).alias("verdict")
    rule = F.concat("fit.host", "fit.path").alias("rule")
    return scored.select(
        "page_id", "host", "path", rule, verdict, "log_odds", "host_words"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_features() -> Column:
    """Return a URL's tokens. Path words are prefixed with '/' because they carry a different signal from host words."""
    return F.concat(
        "host_words", F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.get(
        F.filter(
            typed_literal(
                sorted_rules, "array<struct<verdict:string,host:string,path:string>>"
            ),
            matches_url,
        ),
        0,
    )


def _segment_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """Segment each name and return ``(name, words)``, looking up only the costs of that name's substrings."""
    unknown_cost = costs.agg(F.max("cost")).first()[0] or 0.0

    def segment_batch(name: pa.Array, word_costs: pa.Array) -> pa.Array:
        pairs = zip(name.to_pylist(), word_costs.to_pylist())
        return pa.array(
            [segment(text, dict(entries), unknown_cost) for text, entries in pairs],
            pa.list_(pa.string()),
        )

    matched = with_matched_entries(
        names,
        "known",
        "name",
        costs.selectExpr("cost AS order", "word AS term"),
        whole_words=False,
    )
    word_costs = F.map_from_arrays("known.term", "known.order")
    return matched.select(
        "name",
        F.arrow_udf(segment_batch, "array<string>")("name", word_costs).alias("words"),
    )
