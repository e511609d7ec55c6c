"""Find personal data: patterns propose spans, checks confirm them, context scores them.

Everything is a column expression, so texts never leave the JVM. The patterns
use possessive repeats and start only where a run of their characters starts:
time stays in proportion to the text, also in runs of thousands of digits.

Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), phone numbers,
bank accounts (IBAN, remainder 1 modulo 97), national identity numbers (Spanish
with their check letter, French with their key modulo 97) and access keys, known
by their issuers' fixed prefixes and lengths. A span's score begins with
its kind's prior and moves with words nearby: 'call' speaks for a phone number,
'version' against an IP address.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import table_path

_MARK = "\x01"
#: Characters of context read on either side of a span.
CONTEXT = 48
#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|BL|CF|CG|CM|DJ|FR|GA|GF|GP|GQ|GR|IT|KM|MC|MF|MG|MQ|MR|NC|PF|PM|RE|SM|TD|TF|WF|YT",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
#: A number ends at its country's length, whatever capitals or digits follow behind a space.
_IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``gate`` is text that every span holds; where there is none, ``hint`` is a cheap pattern found in every span.
    """

    name: str
    gate: str
    pattern: str
    prior: float
    speaks_for: str
    speaks_against: str
    floor: float = 0.0
    hint: str = "[0-9]{2}|[0-9][ -][0-9]"


KINDS = (
    Kind("email", "@",
         # \G lets a match start right behind the previous one.
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, r"(?i)mail|contact|write|reply", r"(?i)noreply|no-reply"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         0.6, r"(?i)\bip\b|address|server|host|login", r"(?i)version|release|section"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         0.7, r"(?i)card|visa|master|pay|credit", r"(?i)order|serial|isbn|tracking"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         0.8, r"(?i)call|phone|tel|mobile|fax|whatsapp", r"(?i)score|points"),
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
         0.9, r"(?i)iban|bank|account|konto|cuenta|compte", r"(?i)example", 0.5),
    Kind("national_id", "", r"(?<![A-Za-z0-9])(?:[0-9XYZ][0-9]{7}-?[A-Z]|(?<![0-9]\x20)[12](?:\x20?[0-9]){14})(?![A-Za-z0-9])",
         0.7, r"(?i)\bdni\b|\bnie\b|\bnir\b|s[ée]cu|identi|passport", r"(?i)order|serial|isbn|tracking", 0.5),
    Kind("access_key", "", r"(?<![A-Za-z0-9_])(?:A[KS]IA[0-9A-Z]{16}|gh[opsru]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9_-])",
         0.9, r"(?i)key|token|secret|credential", r"(?i)example", 0.3, "A[KS]IA|gh[opsru]_|AIza"),
)
#: Kinds whose spans are always reported, whatever their context says.
BASE_KINDS = ("email", "ip", "card", "phone")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _valid_card(value: Column) -> Column:
    return F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value))


def _valid_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


def _valid_iban(value: Column) -> Column:
    """Country and check digits moved to the end, letters as 10 to 35: the remainder modulo 97 is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _valid_national_id(value: Column) -> Column:
    """Spanish: the letter is the number's remainder modulo 23. French: number and two-digit key add up to 97."""
    plain = F.translate(value, "XYZ -", "012")
    letter = F.substring(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), (F.substring(plain, 1, 8).try_cast("int") % 23 + 1), F.lit(1))
    french = F.substring(plain, 1, 13).try_cast("long") % 97 + F.substring(plain, 14, 2).try_cast("long") == 97
    return F.when(value.rlike("[A-Z]$"), F.right(value, F.lit(1)) == letter).otherwise(french)


CHECKS = {"ip": _valid_ip, "card": _valid_card, "phone": _valid_phone, "iban": _valid_iban,
          "national_id": _valid_national_id}
_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string,score:double>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(numbers: Column, first: Column, count: Column) -> Column:
    return F.aggregate(F.slice(numbers, first + 1, count), F.lit(0), lambda total, n: total + n)


def _grouped(numbers: Column) -> Column:
    """Sums of 64 neighbours each."""
    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(numbers) - 1, 6)),
                       lambda group: _sum(numbers, group * 64, F.lit(64)))


def _sum_before(sums: Sequence[Column], place: Column) -> Column:
    """The sum of the first ``place`` numbers, from the numbers, sums of 64 of them, sums of 64 such sums, and so on."""
    total = F.lit(0)
    for level, numbers in enumerate(sums):
        end = F.shiftright(place, 6 * level)
        first = F.shiftleft(F.shiftright(end, 6), 6) if level < len(sums) - 1 else F.lit(0)
        total = total + _sum(numbers, first, end - first)
    return total


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, in code points, end exclusive.

    Marking every match and splitting at the marks leaves gaps and matches in
    turn. A match starts where the pieces before it end; their lengths are
    summed in groups, so a text of many thousand matches takes no long sums.
    """
    pieces = F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    empty = F.array().cast(_SPAN)

    def found(parts: Column) -> Column:
        def span(n: Column, start: Column) -> Column:
            value = F.element_at(parts, n)
            near = F.concat_ws(" ", F.right(F.element_at(parts, n - 1), F.lit(CONTEXT)),
                               F.left(F.element_at(parts, n + 1), F.lit(CONTEXT)))
            score = (F.lit(kind.prior) + F.when(near.rlike(kind.speaks_for), 0.1).otherwise(0.0)
                     - F.when(near.rlike(kind.speaks_against), 0.5).otherwise(0.0))
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                            (start + F.length(value)).alias("end"), value.alias("value"), score.alias("score"))

        # Even places hold the matches.
        places = F.sequence(F.lit(2), F.size(parts) - 1, F.lit(2))
        if kind.name in CHECKS:
            places = F.filter(places, lambda n: CHECKS[kind.name](F.element_at(parts, n)))
        spans = _named(F.transform(parts, F.length), lambda lengths: _named(_grouped(lengths), lambda sums: _named(
            _grouped(sums), lambda tops: F.transform(places, lambda n: _named(
                _sum_before([lengths, sums, tops], n - 1), lambda start: span(n, start))))))
        return (F.filter(spans, lambda s: s["score"] >= kind.floor) if kind.floor else spans).cast(_SPAN)

    cut = _named(pieces, lambda parts: F.when(F.size(parts) > 2, found(parts)).otherwise(empty))
    gate = F.contains(text, F.lit(kind.gate)) if kind.gate else text.rlike(kind.hint)
    return F.when(gate, cut).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS,
                       name: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans (start, rank, kind, end, value, score), by start, then kind.

    Null and empty texts have none. Repeated rows are treated alike.
    """
    # The mark itself may occur in a text: any other control character is as long and matches as little.
    whole = F.coalesce(F.col(text), F.lit(""))
    clean = F.when(F.contains(whole, F.lit(_MARK)), F.translate(whole, _MARK, "\x02")).otherwise(whole)
    # A name that no column of ``docs`` has.
    scratch = "_".join(["_clean", *docs.columns])
    with_text = docs.withColumn(scratch, clean)
    found = [spans_of(F.col(f"`{scratch}`"), k, i) for i, k in enumerate(kinds)]
    return with_text.withColumn(name, F.array_sort(F.concat(*found))).drop(scratch)


def listing(spans: Column) -> Column:
    """'kind:start:end' of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(docs).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listing(base), 256).alias("base_sha256"), listing(spans).alias("spans"))
