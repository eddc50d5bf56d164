"""URL filter: rules for hosts and paths, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of the host
and the path, kept apart. It is trained from a small table of labelled URLs.
The score from which it blocks is chosen on sites held out from training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.hashed_features import Sparse, fit_logistic, sigmoid
from threadpulse.llm.text_blocks import Words, blocks, mix, text_buffer

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
FOLDS = 5
FALSE_BLOCKS = 0.01  # largest share of held-out ordinary URLs to block; most of the web is ordinary
USUAL_PATHS = ("", "en/{}.html", "de/{}/", "fr/{}", "es/{}")

# Invented URLs of unwanted kinds (gambling, pharmacies, adult content, spam, advertising) and of ordinary sites.
UNWANTED_URLS = """
casino-bonus.example/slots/free-spins grand-casino.example/play www.casinowinner.example/register
win-big-casino.example/jackpot online-poker.example/tables/vip sports-bets.example/odds/today
www.free-betting.example/promo bets4you.example/live lottery-win.example/claim-prize winmoney.example/prize/now
cheap-meds.example/order buy-pills.example/no-prescription www.pills-online.example/shop
cheappharmacy.example/viagra discount-pills.example/cialis diet-pills.example/lose-weight-fast
adult-videos.example/watch www.adultchat.example/live adult-x-cams.example/models xxx-movies.example/free
hotsex.example/gallery porn-tube.example/new sexcams.example/girls escort-dates.example/city
spam-mailer.example/bulk link-farm.example/exchange seo-spam.example/backlinks www.spamlinks.example/add
article-farm.example/buy-links cheap-replica.example/watches cheap-loans.example/apply-now
ads-server.example/click ad-tracking.example/pixel.gif track-clicks.example/redirect www.adsnetwork.example/banner
click-tracker.example/r popup-ads.example/show free-gift-cards.example/claim free-iphone.example/winner
warez-download.example/crack free-keygen.example/serial
jackpot-city.example/bonus roulette-online.example/play betting-tips.example/odds slots-paradise.example/spin
viagra-online.example/buy cialis-price.example/cheap prescription-free-drugs.example/order
pharmacy-discount.example/pills
weight-loss-pills.example/offer generic-meds.example/cheap without-prescription.example/meds
no-prescription-drugs.example/pills pills-store.example/order
adult-dating.example/join adult-movies.example/free only-adult.example/gallery adult-live.example/cams
nude-pics.example/xxx erotic-stories.example/adult sexy-girls.example/webcam
spam-links.example/farm mass-mail.example/spam buy-followers.example/cheap bulk-backlinks.example/order
banner-ads.example/track ads-delivery.example/click ad-pixel.example/tracking affiliate-clicks.example/redirect
""".split()
ORDINARY_URLS = """
www.city-library.example/catalogue/search news.daily-herald.example/politics/2024/elections.html
blog.mountain-hiking.example/en/trails/212 university.example/research/physics m.weather-report.example/forecast/3
recipes.home-kitchen.example/de/soup/17 www.museum-of-art.example/exhibitions docs.software-project.example/api/en/30.html
history-society.example/articles/middle-ages school-district.example/calendar garden-forum.example/threads/8841
www.national-park.example/visit/maps travel-notes.example/fr/lisbon/5 health-institute.example/nutrition/vitamins
bookshop.example/authors/index.html theatre-online.example/programme transport.example/timetables/line-4
encyclopedia.example/wiki/astronomy music-school.example/lessons/piano open-data.example/datasets/2023
www.football-club.example/results/season chess-circle.example/openings/77 photo-album.example/landscapes
astronomy-today.example/planets/saturn the-other-side.example/essays/12 thoughts.example/there/and/then
nation-tribune.example/opinion/columns translation-studies.example/es/journal/9 thin-ice.example/stories/1
anthology.example/poems/there hearth-and-stone.example/en/houses/940 northern-lights.example/tours
workshop-tools.example/manuals ocean-science.example/reports/tides local-council.example/minutes/2022
bakery.example/opening-hours bird-watching.example/species/heron railway-history.example/locomotives
law-review.example/cases/contracts/44 mathematics.example/lectures/algebra the-ring.example/ths/ert
another.example/en/1 rather.example/fr/22 either.example/es/333 these.example/de/44.html tension.example/en/5/
mention.example/fr/61 attention.example/de/702 station.example/es/83 question.example/en/914 notion.example/en/205
inner.example/de/316 order.example/en/427 ready.example/fr/538 thanks.example/es/649 within.example/en/750
startup-engineering.example/blog/streaming parenting.example/toddlers/sleep wine-region.example/vineyards
river-valley.example/history/mills botany.example/mosses/forest cooking-notes.example/sauces/tomato
old-town.example/streets/market geology.example/minerals/quartz sailing-school.example/courses/beginners
family-doctor.example/appointments carpentry.example/joints/dovetail maps-of-europe.example/rivers
village-choir.example/rehearsals engineering-faculty.example/staff coin-collection.example/romans
philosophy.example/ethics/essays mountain-rescue.example/reports wooden-boats.example/plans
childrens-books.example/reviews/autumn city-archive.example/letters/1890 pottery.example/glazes
national-theatre.example/plays/season insects.example/beetles/identification walking-routes.example/coast
""".split()


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    intercept: float
    block_from: float = 0.5  # least score of a URL to block

    def score(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Probability that a URL is unwanted."""
        rows, buckets = _ngrams(hosts, paths)
        total = np.bincount(rows, self.weights[buckets], len(hosts)) if len(rows) else np.zeros(len(hosts))
        return sigmoid(total + self.intercept)


def _ngrams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of the distinct n-grams of each host and path."""
    found = []
    for part, column in enumerate((hosts, paths)):
        words = Words(*text_buffer(column), lower=True)
        n, ends = len(words.data), words.offsets[1:]
        row = np.repeat(np.arange(words.n_texts), np.diff(words.offsets))
        for size in SIZES:
            starts = np.arange(max(n - size + 1, 0))
            starts = starts[starts + size <= ends[row[starts]]]
            hashes = mix(words.span_hash(starts, starts + size) + np.uint64(10 * part + size))
            found.append(row[starts] * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    keys = np.unique(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


def _split(urls: Iterable[str]) -> tuple[pa.Array, pa.Array]:
    parts = [url.partition("/") for url in urls]
    return pa.array([p[0] for p in parts], pa.string()), pa.array(["/" + p[2] for p in parts], pa.string())


def _with_usual_parts(urls: Iterable[str]) -> list[str]:
    """Each URL, and its site with a usual path, under usual subdomains and endings.

    So these parts say nothing about the label.
    """
    out = []
    for i, url in enumerate(urls):
        site, _, path = url.removeprefix("www.").removeprefix("m.").removeprefix("blog.").partition("/")
        for j, (sub, end) in enumerate((("", ".com"), ("www.", ".net"), ("m.", ".org"), ("blog.", ".example"))):
            host = sub + site.removesuffix(".example") + end
            usual = USUAL_PATHS[(i + j) % len(USUAL_PATHS)].format(37 * (i + 1) * (j + 3) % 9973)
            out += [f"{host}/{path}", f"{host}/{usual}"]
    return out


def _fit(unwanted: list[str], ordinary: list[str]) -> UrlModel:
    unwanted, ordinary = _with_usual_parts(unwanted), _with_usual_parts(ordinary)
    rows, buckets = _ngrams(*_split(unwanted + ordinary))
    data = Sparse(rows, buckets, np.ones(len(rows)), (len(unwanted) + len(ordinary), BUCKETS))
    label = np.repeat([1.0, 0.0], [len(unwanted), len(ordinary)])
    return UrlModel(*fit_logistic(data, label, decay=1e-3))


def train_url_model(unwanted: Iterable[str] = UNWANTED_URLS, ordinary: Iterable[str] = ORDINARY_URLS) -> UrlModel:
    """Train from labelled URLs, given without their scheme.

    Each fold of the URLs is also scored by a model of the others. The model
    blocks from the score that ``FALSE_BLOCKS`` of these ordinary URLs reach,
    and never what is more likely ordinary.
    """
    unwanted, ordinary = list(unwanted), list(ordinary)
    held_out = [np.full(1, 0.5)]
    for k in range(min(FOLDS, len(ordinary))):
        rest = [[url for i, url in enumerate(urls) if i % FOLDS != k] for urls in (unwanted, ordinary)]
        held_out.append(_fit(*rest).score(*_split(_with_usual_parts(ordinary[k::FOLDS]))))
    block_from = max(0.5, float(np.quantile(np.concatenate(held_out), 1 - FALSE_BLOCKS)))
    return replace(_fit(unwanted, ordinary), block_from=block_from)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules: dict[str, str], result: dict[str, str]) -> Column:
    """The result of the longest rule that fits, or null."""
    chosen = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        chosen.append(F.when(fits, F.lit(result[rule])))
    return F.coalesce(*chosen, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps a host with the beginning of a path, like ``example.org/en/``,
    to ``allow`` or ``block``. A rule also fits all subdomains, and the longest
    one that fits decides. Without a rule, the model blocks URLs that score at
    least its ``block_from``. Null URLs and those without ``://`` have an empty host and path.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "host"):
            yield block.append_column("score", pa.array(model.score(block.column("host"), block.column("path"))))

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = parts.mapInArrow(score, "page_id long, host string, path string, score double")
    host, path = F.col("host"), F.col("path")
    by_model = F.when(F.col("score") >= model.block_from, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", _rule(host, path, rules, {r: r for r in rules}).alias("rule"),
        F.coalesce(_rule(host, path, rules, rules), by_model).alias("verdict"), "score")
