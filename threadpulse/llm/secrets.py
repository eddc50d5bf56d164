"""Secrets in text: fixed patterns, and tokens that look random to character Markov models.

Two models of character transitions, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token is taken for a
secret if random strings explain it better by a clear log-likelihood ratio.
Within other long tokens, such as paths, every stretch of 20 characters is judged alike.
Everything runs as DataFrame operations. Positions are code points.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans of the same start are listed. Each has a
# pattern, the group whose length counts, and the least length.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = (r"AKIA[A-Z0-9]+", 0, 16)
HEX_RUN = (r"[0-9a-f]{32,}", 0, 32)
KINDS = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX_RUN}
RANDOM_TOKEN = (r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

SYMBOLS = 95  # printable ASCII from the space on
MASK = "[secret]"
REACH = 200  # how far a random part may extend to a separator
THRESHOLD = 0.5  # least mean log-likelihood ratio of a transition, in nats

# Ordinary names from program text, the counterpart of random strings.
ORDINARY_IDENTIFIERS = """
getUserName setDefaultValue isValidRequest parseDateTimeString createTemporaryFile readConfigurationFile
handleIncomingConnection updateAccountSettings calculateMonthlyInterest convertCelsiusToFahrenheit
connectionTimeoutSeconds maximumRetryCount currentWorkingDirectory lastModifiedTimestamp applicationContextProvider
customerOrderRepository shippingAddressValidator productInventoryService notificationPreferenceManager
max_connection_count http_response_handler default_output_directory number_of_processed_rows
average_customer_rating total_price_including_tax next_available_identifier email_address_verification
background_worker_thread database_migration_script generated_documentation_index error_message_template
user-interface-components continuous-integration-pipeline responsive-navigation-menu open-source-license
getting-started-with-the-library frequently-asked-questions terms-and-conditions privacy-policy-statement
MAXIMUM_BUFFER_LENGTH DEFAULT_CHARACTER_ENCODING ENVIRONMENT_VARIABLE_NAME INTERNAL_SERVER_ERROR
internationalization responsibilities characteristics straightforward representative misunderstanding
telecommunications environmental transportation administration recommendation infrastructure
Geschwindigkeitsbegrenzung Rechtsschutzversicherung Verantwortungsbewusstsein Krankenversicherung
Arbeitsgemeinschaft Entwicklungsumgebung Wissenschaftlerinnen Zusammenarbeit Bundesregierung
desarrolladores responsabilidad aproximadamente internacionales establecimiento conocimientos
particulierement developpement gouvernement administrativement professionnellement etablissements
src/main/resources/templates usr/local/share/documentation home/projects/website/images
article/category/technology/latest news/international/politics/elections products/kitchen/accessories
abcdefghijklmnopqrstuvwxyz 0123456789012345678901234567890 9876543210 1111111111 2222222222 7777777777
article/2024/03/15/story archive/1998/12/31/index 2023-01-01-2023-12-31 2021-06-30 1999-12-31 20240229
""".split() + [symbol * 60 for symbol in "=-_+/0"]


def labelled_strings(spark: SparkSession, random_strings: int = 600) -> DataFrame:
    """The built-in training sample: ``token`` and ``random`` (true for made-up random strings).

    Random strings are digests of numbers in base 64 and in hexadecimal.
    Ordinary identifiers also count in capitals and in small letters, and so do
    long decimal numbers.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(random_strings).select(
        F.when(F.col("id") % 4 == 0, digest).otherwise(F.base64(F.unhex(digest))).alias("token"),
        F.lit(True).alias("random"))
    names = spark.createDataFrame([(name,) for name in ORDINARY_IDENTIFIERS], "name string")
    ordinary = names.select(F.explode(F.array("name", F.upper("name"), F.lower("name"))).alias("token"),
                            F.lit(False).alias("random"))
    numbers = spark.range(random_strings // 4).select(
        F.regexp_replace(F.sha2(F.col("id").cast("string"), 256), "[a-f]", "").alias("token"), F.lit(False).alias("random"))
    return made.union(ordinary).union(numbers)


def _pairs(token: Column) -> Column:
    """Numbers of a token's neighbouring character pairs (0 to 9024); other characters count as spaces."""
    codes = F.transform(F.split(token, "", F.length(token)), lambda c: F.pmod(F.greatest(F.ascii(c) - 32, F.lit(0)), F.lit(SYMBOLS)))
    # An array of one names the codes, so that the token is taken apart once.
    return F.transform(F.array(codes), lambda all_: F.transform(
        F.slice(all_, 1, F.size(all_) - 1), lambda code, i: code * SYMBOLS + F.get(all_, i + 1)))[0]


def train_transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each character following each other one.

    ``samples`` has ``token`` and ``random``. Counts are smoothed by the
    share of each second character. The result has 95 x 95 numbers whatever the
    sample's size; without samples of both kinds it is all zeros.
    """
    pairs = samples.where("length(token) > 1").select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts: dict[bool, list[float]] = {True: [0.0] * SYMBOLS**2, False: [0.0] * SYMBOLS**2}
    for row in pairs.where("random is not null").groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    if not any(counts[True]) or not any(counts[False]):
        return [0.0] * SYMBOLS**2

    def log_shares(seen: list[float]) -> list[float]:
        second = [1 + sum(seen[b::SYMBOLS]) for b in range(SYMBOLS)]
        whole, out = sum(second), []
        for a in range(SYMBOLS):
            row = seen[a * SYMBOLS:(a + 1) * SYMBOLS]
            out += [log((row[b] + 10 * second[b] / whole) / (sum(row) + 10)) for b in range(SYMBOLS)]
        return out

    return [round(r - o, 4) for r, o in zip(log_shares(counts[True]), log_shares(counts[False]), strict=True)]


def _spans(text: Column, pattern: tuple[str, int, int], order: int, kind: str) -> Column:
    """Matches as structs of start, order, end, kind and the matched token, short ones left out."""
    regex, group, least = pattern
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,token:string>>")
    whole, counted = (F.regexp_extract_all(text, F.lit(regex), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, regex, -1).alias("before"), whole.alias("token"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["token"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["token"].alias("token"))
        longer = F.when(F.length(part["counted"]) >= least, F.concat(state["found"], F.array(span)))
        return F.struct(F.coalesce(end, begin).alias("at"), F.coalesce(longer, state["found"]).alias("found"))

    # The text between matches gives their positions. Most texts have no match and are not taken apart.
    return F.when(text.rlike(regex), F.aggregate(parts, start, step)["found"]).otherwise(none)


def _random_spans(tokens: Column, ratios: list[float], threshold: float) -> Column:
    """Spans of the tokens that look random as a whole, and of the random parts of all others.

    A part consists of overlapping windows that look random, and reaches to the
    next separators, so that no end of a secret stays outside.
    """
    table, width = F.array(*[F.lit(r) for r in ratios]), RANDOM_TOKEN[2]

    def is_random(part: Column) -> Column:
        return F.aggregate(part, F.lit(0.0), lambda total, ratio: total + ratio) / F.size(part) >= threshold

    def windows(s: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(s["ratios"]) + 1 - width)
        return F.when(~is_random(s["ratios"]), F.filter(
            starts, lambda i: is_random(F.slice(s["ratios"], i + 1, width - 1))))

    def parts(s: Column) -> Column:
        at, token = s["windows"], s["span"]["token"]
        first = F.filter(at, lambda i, k: (k == 0) | (F.get(at, k - 1) < i - width))
        last = F.filter(at, lambda i, k: (k == F.size(at) - 1) | (F.get(at, k + 1) > i + width))
        return F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda part: to_span(
            s["span"], part["first"] - word_length(F.reverse(before(token, part["first"]))),
            part["last"] + width + word_length(F.substr(token, part["last"] + width + 1, F.lit(REACH)))))

    def before(token: Column, at: Column) -> Column:
        return F.substr(token, F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH)))

    def word_length(text: Column) -> Column:
        return F.length(F.regexp_extract(text, "^[A-Za-z0-9]*", 0))

    def to_span(span: Column, start: Column, end: Column) -> Column:
        return F.struct((span["start"] + start).alias("start"), span["order"].alias("order"),
                        (span["start"] + end).alias("end"), span["kind"].alias("kind"),
                        F.substr(span["token"], start + 1, end - start).alias("token"))

    # Each step reads the one before it through its variable, so nothing is computed twice.
    scored = F.transform(tokens, lambda span: F.struct(span.alias("span"), F.transform(
        _pairs(span["token"]), lambda pair: F.element_at(table, pair + 1)).alias("ratios")))
    judged = F.transform(scored, lambda s: F.struct(s["span"].alias("span"), windows(s).alias("windows")))
    return F.flatten(F.transform(judged, lambda s: F.when(s["windows"].isNull(), F.array(s["span"]))
                                 .otherwise(F.array_distinct(parts(s)))))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _replaced(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """The text with each span replaced; ``filler`` gets what is replaced so far (``at``, ``out``) and the span."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], before, filler(state, span)).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        F.array_sort(spans), start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    ).otherwise(text)


def _blanks(state: Column, span: Column) -> Column:
    return F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(state["at"], span["start"]), F.lit(0)))


def _with_spans(docs: DataFrame, ratios: list[float], threshold: float) -> DataFrame:
    """Documents with a column per kind, ``base`` for the fixed patterns' spans, and ``found`` for all.

    Tokens are looked for beside the fixed patterns' spans, so a key that touches one is judged by itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({kind: _spans(text, pattern, i, kind) for i, (kind, pattern) in enumerate(KINDS.items())})
    rows = rows.withColumn("base", F.concat(*KINDS))
    rows = rows.withColumn("rest", _replaced(text, F.col("base"), _blanks))
    rows = rows.withColumn("tokens", _spans(F.col("rest"), RANDOM_TOKEN, len(KINDS), "random"))
    return rows.withColumn("found", F.concat("base", _random_spans(F.col("tokens"), ratios, threshold)))


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its secrets.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` and
    ``base_sha256`` (of the fixed patterns' spans), ``spans`` (all of them) and
    ``found``, the spans as structs. ``spans`` lists ``kind:start:end`` by start.
    Tokens that only the Markov models find are of the kind ``random``. Null and empty texts have none.
    """
    rows = _with_spans(docs.select("doc_id", "text"), ratios, threshold)
    return rows.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), "found")


def mask_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, mask: str = MASK) -> DataFrame:
    """The documents with ``mask`` in place of each secret, and ``n_chars``, if there is one, counted anew.

    Overlapping secrets become one mask. Texts without any, and null ones, stay as they are.
    """
    inner = docs.select(F.struct("*").alias("row"), "text")
    rows = _with_spans(inner, ratios, threshold)

    def mark(state: Column, span: Column) -> Column:
        return F.when((span["start"] >= state["at"]) | (state["at"] == 0), F.lit(mask)).otherwise(F.lit(""))

    masked = F.when(F.size("found") > 0, _replaced(F.col("text"), F.col("found"), mark)).otherwise(F.col("text"))
    rows = rows.select("row", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
