"""Allowing or blocking URLs: listed rules first, for the rest a classifier of their character n-grams.

The classifier is a logistic regression on hashed character n-grams of the host
and of the path, fitted on a small table of labelled URLs.  All of it runs as
DataFrame functions and the JVM's own learners; no URL is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host and path, verdict): a rule holds for its host and all subdomains, and for paths that start with its own.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
FEATURES = 1 << 16
GRAM_LENGTHS = (3, 4)
REGULARIZATION = 1e-4

# What sites that a text corpus is better without are named after: gambling, pills, loans, adult content, advertising, link farms.
BLOCKED_TOPICS = """
    casino poker slots roulette blackjack jackpot betting bets bookmaker bingo lottery gambling pills viagra cialis steroids meds painkillers
    payday loans fastcash debtfix porn xxx sex adult escorts nudes hookup camgirls ads adserver adclick popups tracker clickbait banners
    spam backlinks linkfarm seolinks freebies giveaway replica crackz warez keygen torrents
"""
# What ordinary sites are named after; some share their letters with the topics above.
ALLOWED_TOPICS = """
    news garden recipes maths travel library museum weather history physics theatre school cinema birds cities rivers thermal stations nations
    others things thunder letters health clinic bank games market atlas maps essex sussex address alphabet tibet tablets spanish adults-education
    between beta better roads loadstone broadside badger explorer sextant lottie slovenia track railway tracks links golf farm farmers clicker
    banner-museum medical medieval pillows pillars posters poetry portland portraits reports sports airport support export cashmere castle casing
    camera campus camping lantern flowers forest harbour island journal kitchen language lecture mountain music novel observatory ocean opera
    orchard painting planet pottery radio research science sculpture seeds soccer software stories student teacher tennis theory thesis tourism
    university valley village violin volcano walking water wildlife window winter wood workshop writing yoga zoo architecture astronomy bakery
    bicycle biology books botany bridge butterfly chemistry chess choir church climate coffee college council cooking cricket culture dance
    dictionary diving drama economy education energy engineer environment family fashion festival fishing
"""
# Words that stand before or after a topic in names of both kinds, and so say nothing; {} is the topic.
NAMES = "{} {}s my{} the-{} best-{} {}-online {}24 {}hub {}-club top{} {}-world e{} {}-shop {}zone royal-{} {}-now"
# Where a name can stand.  Both kinds get the same addresses, so these say nothing either.
ADDRESSES = """
    https://{}.example.com/en/1204 http://www.{}.example.org/de/88.html https://blog.{}.example.net/es/5023/ http://m.{}.example.org/fr/36?page=2
    https://www.{}.com/ http://{}.net/index.html https://pages.example.org/{}/17.html
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))).otherwise("")
    part = lambda group: F.regexp_extract(after, r"^([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, or null."""
    fits = lambda at, start: ((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{start}")
    ordered = sorted(rules, key=lambda rule: -len(rule[0]))
    return F.coalesce(*[F.when(fits(*rule.split("/", 1)), F.lit(rule)) for rule, _ in ordered], F.lit(None).cast("string"))


def _grams(text: Column, kind: str) -> list[Column]:
    """All n-grams of a text between a start and an end mark, marked as of one kind."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.when(F.length(marked) >= n, F.sequence(F.lit(1), F.length(marked) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.concat(F.lit(kind), F.substring(marked, start, F.lit(n))))

    return [of_length(n) for n in GRAM_LENGTHS]


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (_host, _path, ...) with the vector ``_features``."""
    grams = urls.withColumn("_grams", F.concat(*_grams(F.col("_host"), "h"), *_grams(F.col("_path"), "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(grams).drop("_grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library, (url, blocked): every topic at every address, under a fourth of the forms of names each; some 6,000 URLs."""
    words = lambda text: F.array(*[F.lit(word) for word in text.split()])
    topics = F.array(F.struct(F.lit(1.0).alias("blocked"), words(BLOCKED_TOPICS).alias("topics")), F.struct(F.lit(0.0).alias("blocked"), words(ALLOWED_TOPICS).alias("topics")))
    listed = spark.range(1).select(F.inline(topics)).select("blocked", F.posexplode("topics").alias("nth", "topic"))
    placed = listed.select("*", F.posexplode(words(ADDRESSES)).alias("place", "address"))
    named = placed.select("*", F.posexplode(words(NAMES)).alias("form", "name")).where((F.col("nth") + F.col("place") + F.col("form")) % 4 == 0)
    return named.select(F.replace("address", F.lit("{}"), F.replace("name", F.lit("{}"), F.col("topic"))).alias("url"), "blocked")


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, url_col: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block).

    The longest fitting rule decides; where none fits, the classifier does, and
    ``block_score`` is its probability that the URL is to be blocked.  It learns
    from ``labelled`` (url, blocked 0 or 1), a small table; by default from the one
    above.  An empty one gives a score of 0.  Columns that ``pages`` has under these names are
    replaced; repeated and null URLs are judged like any other.
    """
    labelled = labelled if labelled is not None else labelled_urls(pages.sparkSession)
    learn = labelled.filter("url is not null and blocked is not null")
    host, path = url_parts(F.col("url"))
    learn = with_features(learn.select(host.alias("_host"), path.alias("_path"), "blocked")).coalesce(1)
    host, path = url_parts(F.col(url_col))
    parts = pages.withColumns({"_host": host, "_path": path})
    counts = learn.agg(F.count_if(F.col("blocked") == 1).alias("bad"), F.count_if(F.col("blocked") == 0).alias("good")).first()
    # Both kinds weigh the same, however many URLs of each are labelled.
    learn = learn.withColumn("_weight", F.when(F.col("blocked") == 1, 1 / max(counts.bad, 1)).otherwise(1 / max(counts.good, 1)) * (counts.bad + counts.good) / 2)
    if not counts.bad + counts.good:
        scored = parts.withColumn("_score", F.lit(0.0))
    else:
        model = LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class", regParam=REGULARIZATION, maxIter=100, standardization=False, weightCol="_weight").fit(learn)
        scored = model.transform(with_features(parts)).withColumn("_score", vector_to_array("_chance")[1])
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    found = {
        "host": F.col("_host"),
        "path": F.col("_path"),
        "rule": rule,
        "block_score": F.col("_score"),
        "verdict": F.coalesce(verdicts[rule], F.when(F.col("_score") >= 0.5, "block").otherwise("allow")),
    }
    return scored.select(*[F.col(f"`{c}`") for c in pages.columns if c not in found], *[c.alias(name) for name, c in found.items()])
