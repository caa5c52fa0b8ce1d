"""URL filtering by host and path rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutrispark.llm.tables import map_batches, read

# A term is one word with its other forms after it; several forms in a url count as one hit.
# One of these terms rejects a url.
STRICT_TERMS = (
    "adult", "porn porns pornography pornographic", "porno pornos", "pornstar pornstars", "xxx", "xvideos", "xnxx", "xhamster",
    "pornhub", "redtube", "youporn", "hentai hentais", "escorts", "camgirls camgirl", "camsex", "cybersex", "sexcam sexcams",
    "sexshop sexshops", "sextoy sextoys", "blowjob blowjobs", "handjob handjobs", "gangbang gangbangs", "bukkake", "deepthroat",
    "milf milfs", "upskirt upskirts", "nsfw", "onlinecasino onlinecasinos", "casinobonus", "freespins", "sportsbetting",
    "onlinepharmacy", "buyviagra", "buycialis", "linkfarm linkfarms link-farm link-farms")
# So many different ones of these reject a url.
SOFT_TERMS = (
    # gambling
    "casino casinos", "poker", "betting bet bets bettor bettors", "gambling gamble gambles gambler gamblers", "bonus bonuses",
    "jackpot jackpots", "slots slot", "roulette", "blackjack", "baccarat", "bingo", "lottery lotteries lotto", "odds",
    "wager wagers wagering", "bookmaker bookmakers bookie bookies", "sportsbook sportsbooks", "win wins winning winner winners", "spins",
    # adult
    "adults", "dating", "sex", "sexy", "sexual", "nude nudes nudity", "naked", "webcam webcams", "erotic erotica", "escort", "topless",
    "hookup hookups", "fetish fetishes", "bdsm", "swinger swingers", "stripper strippers striptease", "lingerie", "singles", "girls",
    # pharmacy
    "viagra", "cialis", "levitra", "kamagra", "sildenafil", "tadalafil", "xanax", "valium", "tramadol", "ambien", "phentermine",
    "oxycodone", "steroid steroids", "pills pill", "meds", "pharmacy pharmacies", "drugstore drugstores", "prescription prescriptions",
    # spam, advertising and pirated goods
    "ads", "adserver adservers", "track", "tracker trackers", "popup popups", "spam spams spammer spammers spamming",
    "backlinks backlink", "clickbait", "free", "cheap cheaper cheapest", "discount discounts discounted", "buy", "prize prizes",
    "giveaway giveaways", "loan loans", "payday", "replica replicas", "download downloads", "torrent torrents",
    "crack cracks cracked", "keygen keygens", "warez")
SOFT_LIMIT = 2
# (verdict, host, path): the host and its subdomains, for paths that begin so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for urls without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered]
    return F.coalesce(*fits)


def count_terms(urls: DataFrame, strict: Iterable[str], soft: Iterable[str]) -> DataFrame:
    """Add ``n_strict`` and ``n_soft``, the different strict and soft terms in ``url``.

    A term is a string of one or more forms with spaces between them, any of which stands for it.
    One pass of an Aho-Corasick automaton finds all terms; a hit counts only if neither neighbour is
    a letter or a digit, so ``sex`` is not found in ``essex``. Letter case does not matter.
    """
    terms = {form: (term, is_soft) for is_soft, group in ((True, soft), (False, strict))
             for term in group for form in term.lower().split()}

    names = urls.columns

    def run(batch: pa.RecordBatch):
        automaton = ahocorasick.Automaton()
        for form, term in terms.items():
            automaton.add_word(form, (len(form), term))
        automaton.make_automaton()
        hits = []
        for url in batch.column("url").to_pylist():
            text = (url or "").lower()
            hits.append({term for end, (length, term) in automaton.iter(text)
                         if not text[end + 1:end + 2].isalnum() and (end < length or not text[end - length].isalnum())})
        yield {name: batch.column(name) for name in names} | {
            "n_strict": [sum(not s for _, s in h) for h in hits], "n_soft": [sum(s for _, s in h) for h in hits]}

    return map_batches(urls, run, StructType([*urls.schema, *StructType.fromDDL("n_strict int, n_soft int")]))


def judge_urls(pages: DataFrame, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, n_strict, n_soft`` for every page.

    The longest fitting rule decides; without one, a url with a strict term or ``soft_limit``
    different soft terms is blocked. Null and malformed urls have no host, path or rule.
    """
    counted = count_terms(pages.select("page_id", F.col("url").cast("string").alias("url")), strict, soft)
    host, path = url_parts(F.col("url"))
    counted = counted.select("page_id", host.alias("host"), path.alias("path"), "n_strict", "n_soft")
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return counted.withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_terms).alias("verdict"), "n_strict", "n_soft")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read(spark, root, "pages"))
