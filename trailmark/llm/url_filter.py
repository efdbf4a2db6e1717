"""URL filter: host and path rules first, then a vocabulary of unwanted terms.

A rule names a host with all its subdomains and the start of a path; of the rules that fit a URL
the longest decides. URLs without a rule are searched with an Aho-Corasick automaton, which finds
every vocabulary term in one pass. A hit counts only as a whole word, that is between characters
that are neither letters nor digits. One strict term rejects the URL; soft terms reject it only
together, when several different ones are found. Forms of one word count once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import with_fields

#: Terms that have hardly another meaning in a URL, by category.
STRICT = {
    "adult": """porn porno porns pornos pornhub pornstar pornstars xxx xrated hentai camgirl camgirls camsex sexcam sexcams
        sexchat sextoy sextoys sexshop milf milfs blowjob blowjobs gangbang gangbangs creampie cumshot cumshots bukkake
        upskirt upskirts deepthroat handjob handjobs fetishes striptease nudes""",
    "gambling": """casino casinos onlinecasino onlinecasinos livecasino sportsbook sportsbooks bookmaker bookmakers bookie bookies
        blackjack baccarat roulette slotmachine slotmachines freespins videopoker onlinepoker sportsbetting""",
    "pharmacy": """viagra cialis levitra kamagra sildenafil tadalafil xanax vicodin oxycontin phentermine tramadol ambien
        onlinepharmacy cheapmeds""",
    "spam": """warez keygen keygens serialz nulled linkfarm linkfarms spamdexing getrichquick paydayloan paydayloans
        replicawatches""",
    "advertising": "adserver adservers adclick adclicks popunder popunders clickbank doubleclick adsense",
}
#: Terms that only count together, by category: the forms of one word are joined by a slash.
SOFT = {
    "adult": """adult/adults sex/sexy/sexual nude/nudity naked escort/escorts erotic/erotica webcam/webcams fetish lingerie
        hot/hottest hookup/hookups amateur/amateurs strip/stripper/strippers swinger/swingers dating hardcore kinky/kink""",
    "gambling": """bet/bets/betting poker jackpot/jackpots gamble/gambling/gambler/gamblers slot/slots wager/wagers/wagering
        lottery/lotteries/lotto bingo odds win/wins/winner/winners/winning bonus/bonuses""",
    "pharmacy": """pill/pills pharmacy/pharmacies drug/drugs med/meds prescription/prescriptions steroid/steroids
        diet/diets slimming enlargement painkiller/painkillers""",
    "spam": """spam/spams/spammer/spammy free/freebie/freebies cheap/cheaper/cheapest discount/discounts payday loan/loans
        credit/credits torrent/torrents crack/cracks/cracked serial/serials replica/replicas backlink/backlinks seo farm/farms
        clickbait earn/earning/earnings""",
    "advertising": """ad/ads/advert/adverts/advertising banner/banners popup/popups sponsor/sponsored/sponsors
        affiliate/affiliates promo/promos track/tracker/trackers/tracking click/clicks""",
}
STRICT_TERMS = frozenset(term for terms in STRICT.values() for term in terms.split())
SOFT_TERMS = {form: word.split("/")[0] for words in SOFT.values() for word in words.split() for form in word.split("/")}


@dataclass(frozen=True)
class Vocabulary:
    """Terms in lower case. ``soft`` has the word that each form belongs to; ``limit`` different words
    reject a URL, at least two."""

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, str] = field(default_factory=lambda: dict(SOFT_TERMS))
    limit: int = 2

    def __post_init__(self):
        if self.limit < 2:
            raise ValueError("a soft term must not reject a URL alone")

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.strict, *self.soft}:
            found.add_word(term, term)
        found.make_automaton()
        return found


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def lower(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z) and path without query and fragment; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return lower(host), slash + path


def rejects(text: str, automaton: ahocorasick.Automaton, vocabulary: Vocabulary) -> bool:
    """Whether the vocabulary rejects a lower-case text."""
    soft = set()
    for end, term in automaton.iter(text):
        start = end - len(term)
        if (start >= 0 and text[start].isalnum()) or text[end + 1:end + 2].isalnum():
            continue
        if term in vocabulary.strict:
            return True
        soft.add(vocabulary.soft[term])
    return len(soft) >= vocabulary.limit


def filter_urls(df: DataFrame, rules: list[Rule], vocabulary: Vocabulary | None = None,
                url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Every row is kept, copies too. A null URL, or one without ``://``, has an empty host and path
    and fits no rule; its text still goes through the vocabulary, and a null text is allowed.
    Columns that already have one of these four names are replaced."""
    vocabulary = vocabulary or Vocabulary()
    by_host: dict[str, list[Rule]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(r)
    kind = pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")])

    def longest_rule(host: str, path: str) -> Rule | None:
        labels = host.split(".")
        fit = [r for k in range(len(labels)) for r in by_host.get(".".join(labels[k:]), ())
               if path.startswith(r.path)]
        return max(fit, key=lambda r: len(r.host) + len(r.path), default=None)

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        automaton = vocabulary.automaton()
        out = []
        for u in urls.to_pylist():
            host, path = split_url(u)
            rule = longest_rule(host, path) if host else None
            if rule:
                verdict = rule.verdict
            else:
                verdict = "block" if u and rejects(lower(u), automaton, vocabulary) else "allow"
            out.append((host, path, rule.host + rule.path if rule else None, verdict))
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.string()) for c in (zip(*out) if out else [[]] * 4)], fields=list(kind))

    return with_fields(df, judge(F.col(url)), ["host", "path", "rule", "verdict"])
